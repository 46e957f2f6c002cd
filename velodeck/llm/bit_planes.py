"""Clusters of vectors by k-means in whole numbers, on bit planes.

The components of a vector become whole numbers. Bit i of all 64 components is packed into one
64-bit word, the vector's plane i. The inner product with a centroid is then a weighted sum of the
bits that two planes have in common: 2**(i + j) * popcount(plane i AND centroid's plane j), where
the highest plane holds the sign and counts negative. Products and squared distances are exact, so
the result is the same however rows are dealt out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck.llm.batches import schema_with
from velodeck.llm.scratch import Scratch
from velodeck.llm.vectors import is_finite, matrix, total, whole_numbers

WIDTH = 64
#: With components up to this size every squared distance fits 64 bits.
_LIMIT = 2**27


def plane_weights(planes: int) -> np.ndarray:
    """The value of a bit in each plane; the last holds the sign."""
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def pack_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 whole numbers as ``planes`` words each, the lowest bit first."""
    bits = (numbers[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpack_planes(words: np.ndarray) -> np.ndarray:
    """The numbers that ``pack_planes`` packed."""
    count, planes = words.shape
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8).reshape(count, planes, 8), axis=2, bitorder="little")
    return np.einsum("p,npk->nk", plane_weights(planes), bits.astype(np.int64))


def plane_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of every packed row of ``a`` with every packed row of ``b``."""
    weights, out = plane_weights(a.shape[1]), np.zeros((len(a), len(b)), np.int64)
    for i, w in enumerate(weights):
        for j, v in enumerate(weights):
            out += w * v * np.bitwise_count(a[:, i, None] & b[None, :, j]).astype(np.int64)
    return out


def _squares(words: np.ndarray) -> np.ndarray:
    weights, out = plane_weights(words.shape[1]), np.zeros(len(words), np.int64)
    for i, w in enumerate(weights):
        for j, v in enumerate(weights):
            out += w * v * np.bitwise_count(words[:, i] & words[:, j]).astype(np.int64)
    return out


def _nearest(words: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the first on ties, and the squared distance to it."""
    away = _squares(words)[:, None] + _squares(centroids) - 2 * plane_products(words, centroids)
    nearest = away.argmin(axis=1)
    return nearest, away[np.arange(len(words)), nearest]


def cluster_vectors(
    vectors: DataFrame, id_: str = "vec_id", vector: str = "embedding", clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1
) -> DataFrame:
    """One row per vector of 64 finite components: its id, ``cluster`` and squared ``distance``,
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and over all), and
    ``centroid_sha256`` of its centroid's components, written as whole numbers with commas.

    A component counts as floor(``scale`` * x), up to 2**27 in size. Centroids start as the vectors
    whose id, written after ``seed`` and a colon, has the smallest SHA-256. Each of ``rounds``
    rounds moves every centroid to the mean of its vectors, rounded down; one without vectors stays.
    Ties go to the centroid with the smaller number.

    Null vectors, other lengths, and vectors with a null, NaN or infinite component are left out.
    Repeated rows count each time. With fewer vectors than ``clusters`` each starts a cluster. An empty
    table gives an empty result. Rows without an id are clustered, but start no cluster as long
    as others do.
    """
    kept = vectors.where((F.size(vector) == WIDTH) & is_finite(vector)).select(F.col(id_).alias("id"), F.col(vector).alias("v"))
    low, high = kept.agg(F.min(F.array_min("v")).cast("double"), F.max(F.array_max("v")).cast("double")).first()
    largest = int(abs(whole_numbers(np.array([low or 0.0, high or 0.0]), scale, _LIMIT)).max())
    planes = largest.bit_length() + 1

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                words = pack_planes(whole_numbers(matrix(batch.column(1), WIDTH), scale, _LIMIT), planes)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([w.tobytes() for w in words], pa.binary())], names=["id", "planes"])

    def words_of(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u8").reshape(-1, planes)

    with Scratch(vectors.sparkSession, "bit-planes") as scratch:
        packed = scratch.keep(kept.mapInArrow(pack, schema_with(kept, ["id"], {"planes": "binary"})))
        drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
        first = packed.orderBy(drawn.asc_nulls_last(), "planes").limit(clusters).collect()
        centroids = np.frombuffer(b"".join(r.planes for r in first), "<u8").reshape(-1, planes)
        k = len(centroids)

        def gathered(batch: pa.RecordBatch) -> np.ndarray:
            """Per centroid: the sums of its vectors' components, their number and their distances."""
            words = words_of(batch)
            nearest, away = _nearest(words, centroids)
            rows = np.hstack([unpack_planes(words), np.ones((len(words), 1), np.int64), away[:, None]])
            order = np.argsort(nearest, kind="stable")
            found, begins = np.unique(nearest[order], return_index=True)
            out = np.zeros((k, WIDTH + 2), np.int64)
            out[found] = np.add.reduceat(rows[order], begins, axis=0)
            return out

        sums = np.zeros((k, WIDTH + 2), np.int64)
        for step in range(rounds + 1 if k else 0):
            sums = total(packed, gathered, np.zeros((k, WIDTH + 2), np.int64))
            if step < rounds:
                counts = sums[:, WIDTH, None]
                means = np.where(counts > 0, sums[:, :WIDTH] // np.maximum(counts, 1), unpack_planes(centroids))
                centroids = pack_planes(means, planes)
        inertia = sums[:, -1]
        digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in unpack_planes(centroids).tolist()], object)

        def assign(batches):
            for batch in batches:
                if batch.num_rows:
                    nearest, away = _nearest(words_of(batch), centroids)
                    new = [nearest.astype(np.int32), away, inertia[nearest], np.full(len(away), inertia.sum()), digests[nearest]]
                    yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, new)], names=names)

        fields = {"cluster": "int", "distance": "bigint", "cluster_inertia": "bigint", "inertia": "bigint", "centroid_sha256": "string"}
        names = ["id", *fields]
        return scratch.result(packed.mapInArrow(assign, schema_with(packed, ["id"], fields)).withColumnRenamed("id", id_))
