import hashlib
import math
import random
import re

import numpy as np
import pytest

from velodeck.llm import bit_planes, runs, whitening

SCHEMA = "vec_id bigint, embedding array<double>, cluster int, component string"


def made_up_vectors(seed, count, width=64, size=0.6):
    rng = random.Random(seed)
    rows = [(i, [rng.uniform(-size, size) * (1 + (k < 9) * (9 - k)) for k in range(width)]) for i in range(count)]
    odd = [None, [], [0.1] * (width - 1), [0.1] * (width - 1) + [None], [float("nan")] * width, [math.inf] + [0.0] * (width - 1)]
    return rows + [rows[3], rows[3], (None, rows[4][1])] + [(1000 + i, v) for i, v in enumerate(odd)]


def table(spark, rows):
    return spark.createDataFrame([(i, v, 7, "x") for i, v in rows], SCHEMA)


def plain_clusters(rows, clusters, rounds, scale):
    """The same k-means over Python's whole numbers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None), key=lambda x: x[0])
    centres = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, own in groups.items():
            centres[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {k: sum(d for _, d, c in found if c == k) for k in range(len(centres))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, d, k in found]


@pytest.mark.parametrize("size", [0.6, 90_000.0])
def test_clusters_equal_plain_k_means(spark, size):
    rows = made_up_vectors(1, 120, size=size)
    found = bit_planes.cluster_vectors(table(spark, rows), clusters=5).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_clusters(rows, 5, 3, 64), key=str)


def test_few_or_no_vectors_to_cluster(spark):
    rows = made_up_vectors(2, 5)[:3]
    assert {r.distance for r in bit_planes.cluster_vectors(table(spark, rows)).collect()} == {0}
    assert bit_planes.cluster_vectors(table(spark, rows).limit(0)).count() == 0


def test_planes_hold_the_numbers():
    numbers = np.random.default_rng(1).integers(-2**27, 2**27, (50, 64))
    words = bit_planes.pack_planes(numbers, 29)
    assert (bit_planes.unpack_planes(words) == numbers).all()
    assert (bit_planes.plane_products(words, words) == numbers @ numbers.T).all()


def check_whitened(found, rows, scale=1024, shift=100_000, width=64):
    """Compare with numpy's eigenvectors of the covariance matrix."""
    kept = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    x = np.array([[math.floor(scale * c) + shift for c in v + [0.0] * (width - len(v))] for _, v in kept])
    n, sums = len(x), x.sum(axis=0)
    exact = n * x - sums
    centred = exact / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 8 * n
    of = {}
    for r in found:
        of.setdefault(r.component, []).append(r)
    for c, own in of.items():
        white = sorted((str(i), int(d), abs(w)) for (i, _), d, w in zip(kept, (exact**2).sum(axis=1), centred @ axes[:, c - 1] / np.sqrt(values[c - 1]), strict=True))
        got = sorted((str(r.vec_id), r.deviation, abs(r.whitened)) for r in own)
        assert [g[:2] for g in got] == [w[:2] for w in white]
        assert np.allclose([g[2] for g in got], [w[2] for w in white], atol=1e-9)
        assert {r.n for r in own} == {n}
        assert own[0].explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-9)
        assert own[0].identity_error < 1e-9


def test_whitened_vectors_equal_numpy(spark):
    rows = made_up_vectors(3, 200)
    check_whitened(whitening.whiten_vectors(table(spark, rows)).collect(), rows)


def test_whitening_of_equal_variances_and_of_none(spark):
    axes = [(2 * i + s, [0.0] * i + [1.0 - 2 * s] + [0.0] * (9 - i)) for i in range(10) for s in (0, 1)]
    found = whitening.whiten_vectors(table(spark, axes), shift=0).collect()
    assert len(found) == 20 * 8
    assert {round(r.explained, 9) for r in found} == {0.1} and found[0].identity_error < 1e-9
    assert whitening.whiten_vectors(table(spark, axes[:1] * 3)).count() == 0
    assert whitening.whiten_vectors(table(spark, axes).limit(0)).count() == 0


def test_bidiagonalisation_finds_all_singular_values():
    x = np.random.default_rng(5).standard_normal((40, 12)) * np.arange(1, 13)
    x[:, 3] = x[:, 4]

    def products(short):
        long = x @ short
        return long.T @ long[:, -1], x.T @ long[:, -1]

    values, axes = whitening.bidiagonal_components(products, 12, 12)
    assert np.allclose(values, np.linalg.svd(x)[1]) and np.allclose(axes.T @ axes, np.eye(12))
    assert np.allclose(np.linalg.norm(x @ axes, axis=0), values)


def test_one_pass_over_the_rows_adds_a_block_of_directions():
    x, passes = np.random.default_rng(5).standard_normal((90, 21)) * np.arange(1, 22), []

    def products(short):
        passes.append(short.shape[1])
        long = x @ short
        return long.T @ long[:, -8:], x.T @ long[:, -8:]

    values, axes = whitening.bidiagonal_components(products, 21, 21, block=8)
    assert passes == [8, 16, 21]
    assert np.allclose(values, np.linalg.svd(x)[1]) and np.allclose(axes.T @ axes, np.eye(21))
    assert np.allclose(np.linalg.norm(x @ axes, axis=0), values)


def test_queries_of_the_stored_vectors(spark, tmp_path):
    rows = made_up_vectors(6, 60)
    table(spark, rows).select("vec_id", "embedding").write.parquet(f"{tmp_path}/embeddings.parquet")
    check_whitened(runs.whitened_vectors(spark, str(tmp_path)).collect(), rows)
    found = runs.vector_clusters(spark, str(tmp_path))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_clusters(rows, 16, 3, 64), key=str)
    assert all(re.fullmatch("[0-9a-f]{64}", r.centroid_sha256) for r in found.collect())
