"""Documents dealt to shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a table of ranges or a
ring. With one shard more, a key either stays or goes to the new shard, and only one in that many
keys goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodeck.llm.scratch import Scratch


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of every 64-bit key.

    Seen over a growing number of shards, a key jumps to the newest one ever more rarely. The
    numbers at which it jumps come from a random sequence that the key starts; the last one within
    ``shards`` is its place.
    """
    state, place = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    going = np.arange(len(keys))
    while len(going):
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        chance = 2.0**31 / ((state[going] >> np.uint64(33)).astype(float) + 1)
        jump = ((place[going] + 1) * chance).astype(np.int64)
        inside = jump < shards
        going = going[inside]
        place[going] = jump[inside]
    return place


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (from 0), ``slot`` (from 0 without gaps in each shard) and
    ``grown_shard``, the row's shard if there were one more.

    The key decides alone, by its value as text: rows with equal keys share a shard, as do all
    without one. Repeated rows get slots of their own. Which slot a row gets depends on how the
    table was read. Columns named like the results are replaced. An empty table gives an empty result.

    Rows are not exchanged: each task numbers its own rows of each shard, and a small table of
    counts tells where its numbers begin. So a key that many rows share does no harm.
    """

    def place(keys: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        met = np.zeros(shards, np.int64)
        for batch in keys:
            values = batch.to_numpy(np.int64).view(np.uint64)
            shard = jump_hash(values, shards)
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            nth = np.empty(len(shard), np.int64)
            nth[order] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pd.DataFrame({"shard": shard.astype(np.int32), "grown": jump_hash(values, shards + 1).astype(np.int32), "nth": met[shard] + nth})
            met += counts

    # Annotations are given here because those above are only text to pandas_udf.
    place.__annotations__ = {"keys": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    placed = F.pandas_udf(place, "shard int, grown int, nth bigint").asNondeterministic()
    new = ("shard", "slot", "grown_shard")
    kept = [c for c in docs.columns if c.lower() not in new]
    with Scratch(docs.sparkSession, "shards") as scratch:
        rows = docs.select(F.struct(*kept).alias("row"), placed(F.xxhash64(F.col(key).cast("string"))).alias("at"), F.spark_partition_id().alias("task"))
        rows = scratch.keep(rows.select("row", "at.*", "task"))
        before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
        counts = rows.groupBy("shard", "task").agg(F.count("*").alias("n"))
        begins = scratch.keep(counts.select("shard", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin")))
        found = rows.join(begins, ["shard", "task"])
        return scratch.result(found.select("row.*", "shard", (F.col("begin") + F.col("nth")).alias("slot"), F.col("grown").alias("grown_shard")))


def write_shards(docs: DataFrame, folder: str, shards: int, key: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder per shard, named ``shard=<number>``."""
    assign_shards(docs, shards, key).drop("slot", "grown_shard").write.partitionBy("shard").parquet(folder)
