"""Running a function over whole texts in bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 21

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
}


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``limit`` bytes of ``column`` each.

    A single longer text makes a part of its own, so texts are never cut.
    """
    values = batch.column(batch.schema.get_field_index(column))
    start = size = 0
    for i, length in enumerate(pc.binary_length(values).to_pylist()):
        if size and size + (length or 0) > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def utf8_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a string column as UTF-8; a null text is empty."""
    values = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
    return [x or b"" for x in values.to_pylist()]


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a string column; a null text is empty."""
    return [x or "" for x in batch.column(batch.schema.get_field_index(column)).to_pylist()]


def schema_with(df: DataFrame, kept: list[str], fields: dict[str, str]) -> StructType:
    """The columns ``kept`` of ``df``, then new ones given by name and SQL type."""
    new = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in fields.items()))
    return StructType([df.schema[c] for c in kept] + new.fields)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``df.mapInArrow(run, schema)`` in tasks that give Arrow's unused pages back when they end.

    A Python worker lives on for the tasks of other steps, and would else keep room for its largest batch.
    """

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_and_release, schema)


def with_text_columns(
    df: DataFrame,
    text: str,
    fields: dict[str, str],
    start: Callable[[], Callable[[pa.RecordBatch], list]],
    keep_text: bool = False,
    reads: Sequence[str] = (),
) -> DataFrame:
    """``df`` with columns computed from its text column, inside the scan's own tasks.

    ``start`` runs once in each task and returns a function that takes a slice of rows and
    gives the values of each new column. ``fields`` maps the new columns to their SQL types;
    a column of ``df`` with the same name is replaced. The text itself is dropped unless
    ``keep_text``. ``reads`` names columns that are to be replaced but that the function reads.
    """
    gone = {name.lower() for name in fields} | (set() if keep_text else {text.lower()})
    # A replaced column can be the text itself or hide behind another letter case.
    rows = df.select(*[c for c in df.columns if c.lower() not in gone or c == text or c in reads])
    kept = [c for c in rows.columns if c.lower() not in gone]
    schema = schema_with(rows, kept, fields)
    kinds = [_ARROW_TYPES[kind] for kind in fields.values()]
    names = kept + list(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, text):
                new = [pa.array(v, type=k) for v, k in zip(compute(part), kinds, strict=True)]
                old = [part.column(part.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays(old + new, names=names)

    return map_batches(rows, run, schema)


def filled_table(
    rows: DataFrame,
    fill: Callable[[np.ndarray, pa.RecordBatch], None],
    zero: np.ndarray,
    combine: np.ufunc,
    finish: Callable[[np.ndarray], np.ndarray] = lambda block: block,
) -> np.ndarray:
    """A table like ``zero`` that every task fills for its own rows, combined over all tasks.

    Tables are cut into blocks, which tasks combine and ``finish``, so the driver gets each block once
    however many tasks there are.
    """
    size, kind, width = len(zero), zero.dtype, 1 << 11
    schema = "first bigint, cells binary"
    filled = zero if zero.any() else None  # tasks make an empty table themselves, so it isn't sent to them

    def rows_of(cells: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(cells), pa.int64()), pa.array([c.tobytes() for c in cells.values()], pa.binary())], names=["first", "cells"])

    def run(batches):
        own = np.zeros(size, kind) if filled is None else filled.copy()
        for batch in batches:
            for part in slices(batch, batch.schema.names[0]) if pa.types.is_string(batch.column(0).type) else [batch]:
                fill(own, part)
        yield rows_of({first: own[first : first + width] for first in range(0, size, width) if own[first : first + width].any()})

    def merge(batches):
        merged = {}
        for batch in batches:
            for first, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                new = np.frombuffer(cells.as_buffer(), kind)
                merged[first] = combine(merged[first], new) if first in merged else new.copy()
        yield rows_of({first: finish(cells) for first, cells in merged.items()})

    out = np.zeros(size, finish(zero[:1]).dtype)
    found = map_batches(map_batches(rows, run, schema).repartition("first"), merge, schema).toArrow()
    for first, cells in zip(found.column(0).to_pylist(), found.column(1).to_pylist(), strict=True):
        out[first : first + width] = np.frombuffer(cells, out.dtype)
    return out
