"""Whitening of embeddings: their main components, each brought to unit variance.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred rows X, in blocks. It
alternates two products over all rows, u = Xv and Xᵀu, for a few directions at once, and makes each new
one orthogonal to all earlier ones. X then equals U B Vᵀ with a small B, bidiagonal in blocks, whose singular
value decomposition gives components and deviations. The covariance matrix is never formed.

The long vectors u are as long as the table, so they are not stored: each equals X w for a short w,
and a task computes its part of them anew. One pass over the rows does both products of a step.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from velodeck.llm.batches import schema_with
from velodeck.llm.scratch import Scratch
from velodeck.llm.vectors import is_finite, matrix, total, whole_numbers

_LIMIT = 2**40
#: Directions that one pass over the rows adds.
BLOCK = 8


def _new_direction(wanted: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, float]:
    """``wanted`` made orthogonal to the columns of ``known``, as a unit vector, and its length then."""
    for _ in range(2):
        wanted = wanted - known @ (known.T @ wanted)
    length = float(np.linalg.norm(wanted))
    return wanted / (length or 1.0), length


def bidiagonal_components(products: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], width: int, steps: int, block: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, falling, and right singular vectors (columns) of a tall matrix X.

    ``products`` takes short vectors w as columns and returns, for the long vectors X w, the inner
    products of the last ``block`` with all, and Xᵀ times the last ``block``. Where no direction is left to go on
    with, as with equal singular values, a random one starts anew, so ``width`` steps find all of them.
    """
    random = np.random.default_rng(1)
    directions = short = through = np.empty((width, 0))  # v, and w and Xᵀ X w of every long vector so far
    wanted, largest = random.standard_normal((width, min(block, steps))), 0.0
    while directions.shape[1] < steps:
        done = directions.shape[1]
        for column in wanted.T[: steps - done]:
            v, length = _new_direction(column, directions)
            if length <= 1e-12 * np.linalg.norm(column):
                v, _ = _new_direction(random.standard_normal(width), directions)
            directions = np.column_stack([directions, v])
        new = directions[:, done:] - short @ (through.T @ directions[:, done:])
        count = new.shape[1]
        common, wanted = (found.reshape(len(found), -1)[:, -count:] for found in products(np.column_stack([short, new])))
        others, own = common[:done], common[done:]
        squares, axes = np.linalg.eigh(own - others.T @ others)
        largest = max(largest, squares[-1])
        # What is left out here adds only its square to a variance, which is below rounding.
        scale = axes * np.where(squares > 1e-14 * largest, 1 / np.sqrt(np.maximum(squares, 1e-300)), 0.0)
        short, through = np.column_stack([short, (new - short @ others) @ scale]), np.column_stack([through, (wanted - through @ others) @ scale])
        wanted = through[:, done:]
    _, deviations, turned = np.linalg.svd(through.T @ directions)
    return deviations, directions @ turned.T


def whiten_vectors(
    vectors: DataFrame, id_: str = "vec_id", vector: str = "embedding", components: int = 8, scale: int = 1024, shift: int = 100_000, steps: int | None = None
) -> DataFrame:
    """Per vector and component, numbered from 1 by falling variance: the id, ``component``, ``n``
    (vectors in all), ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    A component c of a vector counts as x = floor(``scale`` * c) + ``shift``, c up to 2**40 after scaling.
    ``deviation`` is the sum of (n * x - S)**2 over the vector's places, S being the sum of all x
    there: exact, or null where it doesn't fit 64 bits. ``whitened`` is the centred vector along the
    component over the component's standard deviation, ``explained`` the component's share of all variance, and
    ``identity_error`` the largest difference between the covariance of all ``whitened`` and the identity.

    By default there are as many steps as dimensions, ``BLOCK`` of them in each pass over the vectors, which finds
    equal variances too. For very wide vectors fewer ``steps``, some twenty per component, come close.

    Null vectors and those with a null, NaN or infinite component are left out. A shorter vector counts as if
    zeros followed. Repeated rows count each time. Components without variance are left out, so equal
    vectors and an empty table give no rows.
    """
    kept = vectors.where(is_finite(vector)).selectExpr(f"`{id_}` AS id", f"`{vector}` AS v")
    with Scratch(vectors.sparkSession, "whitening") as scratch:
        width = kept.selectExpr("max(size(v))").first()[0] or 0

        def to_numbers(batches):
            for batch in batches:
                if batch.num_rows:
                    x = whole_numbers(matrix(batch.column(1), width), scale, _LIMIT) + shift
                    column = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), width).cast(pa.list_(pa.int64())) if width else pa.array([[]] * len(x), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([batch.column(0), column], names=["id", "x"])

        rows = scratch.keep(kept.mapInArrow(to_numbers, schema_with(kept, ["id"], {"x": "array<bigint>"})))
        sums = total(rows, lambda batch: np.append(matrix(batch.column(1), width).sum(axis=0), batch.num_rows), np.zeros(width + 1, np.int64))
        n, sums = int(sums[-1]), sums[:-1]

        def centred(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            """n * x - S, exact, and x - S / n."""
            exact = n * matrix(batch.column(1), width) - sums
            return exact, exact / n

        def products(short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            def both(batch: pa.RecordBatch) -> np.ndarray:
                _, x = centred(batch)
                long = x @ short
                return np.concatenate([long.T @ long[:, -BLOCK:], x.T @ long[:, -BLOCK:]])

            found = total(rows, both, np.zeros((short.shape[1] + width, min(short.shape[1], BLOCK))))
            return found[: short.shape[1]], found[short.shape[1] :]

        steps = min(width, steps or width) if n else 0
        lengths, axes = bidiagonal_components(products, width, steps, BLOCK) if steps else (np.empty(0), np.empty((width, 0)))
        lengths = lengths[:components][lengths[:components] > 1e-10 * max(lengths[:1], default=0)]
        k = len(lengths)
        along = axes[:, :k] / (lengths / np.sqrt(max(n, 1)))

        def spread(batch: pa.RecordBatch) -> np.ndarray:
            _, x = centred(batch)
            white = x @ along
            return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0), [(x**2).sum()]])

        measured = total(rows, spread, np.zeros(k * k + k + 1)) / max(n, 1)
        mean = measured[k * k : -1]
        error = float(np.abs(measured[: k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max()) if k else 0.0
        explained = lengths**2 / max(n, 1) / (measured[-1] or 1.0)

        def whiten(batches):
            for batch in batches:
                if batch.num_rows and k:
                    exact, x = centred(batch)
                    # Sums of squares wrap around 64 bits, which shows in their size as doubles.
                    fits = (exact.astype(float) ** 2).sum(axis=1) < 2.0**63
                    deviation = pa.array(np.repeat((exact * exact).sum(axis=1), k), mask=np.repeat(~fits, k))
                    m = len(x)
                    columns = [np.tile(np.arange(1, k + 1, dtype=np.int32), m), np.full(m * k, n), deviation, (x @ along).ravel(), np.tile(explained, m), np.full(m * k, error)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(np.arange(m), k))), *map(pa.array, columns)], names=names)

        fields = {"component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}
        names = ["id", *fields]
        return scratch.result(rows.mapInArrow(whiten, schema_with(rows, ["id"], fields)).withColumnRenamed("id", id_))
