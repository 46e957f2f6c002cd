"""Tables of vectors: which count, their numpy form, and sums over all tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and holds no null, NaN or infinite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as the rows of a matrix; shorter vectors end in zeros."""
    sizes, values = np.asarray(column.value_lengths()), np.asarray(column.flatten())
    if len(values) == len(column) * width and (sizes == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def whole_numbers(values: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """floor(``scale`` * x) of doubles; results beyond ``limit`` in size count as the limit."""
    return np.clip(np.floor(scale * values.astype(float)), -limit, limit).astype(np.int64)


def total(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], zero: np.ndarray) -> np.ndarray:
    """The sum of ``measure`` over all batches of ``rows``: arrays like ``zero``.

    Each task sends one array, and arrays are added in a tree, so the driver gets a few of them
    however many tasks there are.
    """

    def run(batches):
        own = zero.copy()
        for batch in batches:
            if batch.num_rows:
                own += measure(batch)
        yield pa.RecordBatch.from_arrays([pa.array([own.tobytes()], pa.binary())], names=["sums"])

    parts = rows.mapInArrow(run, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums, zero.dtype).reshape(zero.shape))
    return parts.treeAggregate(zero, np.add, np.add)
