"""Token counts of documents, by looking up chunk lengths where the documents are read.

Two tiers answer the lookups. A compact table of the corpus's most frequent chunks (a word
with the white space before it) is broadcast; the rest is encoded on first sight and kept in
a bounded cache of the worker. No chunk is ever shuffled: tasks only send their own short
lists of frequent chunks when the table is made.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck.llm.batches import slices, texts, with_text_columns
from velodeck.llm.encoders import byte_level_chunks, chunk_length, chunk_lengths, load_tokenizer


def frequent_chunks(docs: DataFrame, text: str = "text", table_size: int = 50_000, per_task: int = 10_000) -> list[str]:
    """The chunks that are most frequent over all documents, at most ``table_size``.

    Each task sends its own ``per_task`` most frequent chunks. Which chunks get into the
    table changes the speed of a count, never its result.
    """

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for part in slices(batch, text):
                seen.update(chain.from_iterable(byte_level_chunks(t) or () for t in texts(part, text)))
                if len(seen) > 1_000_000:
                    seen = Counter(dict(seen.most_common(100_000)))
        top = [x for x in seen.most_common(per_task) if len(x[0]) <= 100]
        yield pa.RecordBatch.from_arrays(
            [pa.array([c for c, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["chunk", "n"]
        )

    lists = docs.select(text).mapInArrow(count, "chunk string, n bigint")
    top = lists.groupBy("chunk").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "chunk").limit(table_size)
    return [r.chunk for r in top.collect()]


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 1024, table_size: int = 50_000) -> DataFrame:
    """``docs`` without its text, with ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file. Counts are those of the
    tokenizer without added tokens; a special token's string inside a text counts as the
    tokenizer counts it. A null text is empty: 0 bytes, 0 tokens. Other columns stay as they
    are, repeated rows too; one that has a result's name is replaced. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    model = load_tokenizer(tokenizer)
    frequent = {c: chunk_length(model, c) for c in frequent_chunks(docs, text, table_size)}
    shared = spark.sparkContext.broadcast((tokenizer, frequent))

    def start():
        content, table = shared.value
        own, lengths = chunk_lengths(content)
        lengths.frequent = table
        lengths.update(table)
        line_end = chunk_length(own, "\n")

        def count(value: str) -> int:
            chunks = byte_level_chunks(value)
            if chunks is None:
                return len(own.encode(value, add_special_tokens=False).ids)
            return sum(map(lengths.__getitem__, chunks)) - line_end

        def columns(part):
            values = texts(part, text)
            lengths.trim()
            n = [count(v) for v in values]
            return [[len(v.encode()) for v in values], n, [x > limit for x in n]]

        return columns

    return with_text_columns(docs, text, {"n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean"}, start)
