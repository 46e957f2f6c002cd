"""Packing documents into training sequences without padding and without mixing documents.

A document of n tokens is cut into pieces whose lengths are the powers of two that add up to
n (pieces of the longest allowed length first). Each piece is a sequence of its own. A
trainer draws batches from buckets of equal length, so no sequence is padded and attention
never crosses from one document into another.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodeck.llm.batches import map_batches, schema_with, slices, texts
from velodeck.llm.encoders import word_ids


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` (one itself) that add up to ``n``, longest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def cut_documents(docs: DataFrame, tokenizer: str, text: str = "text", longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: the other columns of ``docs`` with ``start``, ``length``, ``ids``
    and ``doc_tokens``.

    ``tokenizer`` is the content of the tokenizer file; every document ends with ``end_id``,
    so a null or empty text is the one piece [``end_id``]. ``ids`` holds little-endian
    unsigned 32-bit numbers. ``longest`` is a power of two. Repeated rows are cut each for
    themselves; a column that has a result's name is replaced.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest length must be a power of two")
    new = {"start": "bigint", "length": "bigint", "ids": "binary", "doc_tokens": "bigint"}
    rows = docs.select(*[c for c in docs.columns if c.lower() not in new])
    kept = [c for c in rows.columns if c != text]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        encode = word_ids(shared.value)
        for batch in batches:
            for part in slices(batch, text):
                of, starts, lengths, ids, totals = [], [], [], [], []
                for row, value in enumerate(texts(part, text)):
                    tokens = encode(value) + end
                    n, at = len(tokens) // 4, 0
                    for length in binary_lengths(n, longest):
                        of.append(row)
                        starts.append(at)
                        lengths.append(length)
                        ids.append(tokens[4 * at : 4 * (at + length)])
                        totals.append(n)
                        at += length
                old = [part.column(part.schema.get_field_index(c)).take(pa.array(of, pa.int64())) for c in kept]
                own = [pa.array(v, pa.int64()) for v in (starts, lengths)] + [pa.array(ids, pa.binary()), pa.array(totals, pa.int64())]
                yield pa.RecordBatch.from_arrays(old + own, names=kept + list(new))
        encode.table.clear()  # the worker lives on for the tasks of other steps

    return map_batches(rows, cut, schema_with(rows, kept, new))


def number_sequences(pieces: DataFrame, key: str = "doc_id", shards: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, which is always 0.

    Ids are unique and depend on the pieces alone, so a recomputed task gives them again. The
    remainder of an id by 64 is the binary logarithm of the sequence's length: it names the
    bucket. Pieces of one length are numbered in ``shards`` parts, dealt by their own place
    in the document, so neither a long document nor a common length lands in one task.
    """
    shard = F.pmod(F.xxhash64(key, "start"), F.lit(shards))
    bucket = F.round(F.log2("length")).cast("long")
    place = Window.partitionBy("_bucket", "_shard").orderBy(key, "start")
    numbered = pieces.withColumns({"_bucket": bucket, "_shard": shard}).withColumn("_place", F.row_number().over(place).cast("long"))
    return numbered.withColumns(
        {"sequence_id": ((F.col("_place") - 1) * shards + F.col("_shard")) * 64 + F.col("_bucket"), "offset": F.lit(0).cast("long")}
    ).drop("_bucket", "_shard", "_place")
