"""Exact nearest-rank percentiles over values with few distinct levels.

The ``p`` percentile of a group of ``n`` values is its ``ceil(p * n)``-th smallest value.
Load factors rounded to three digits have about a thousand distinct levels, so the
values are first counted per (group, value) in a fixed-width hash aggregate with
map-side combining; a running sum over each group's sorted levels, at most about a
thousand rows, then finds the level holding the wanted rank. Neither step keeps
per-value state for a whole group in one buffer, however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(
    df: DataFrame,
    keys: list[str],
    value: str,
    p: float,
    sums: dict[str, str] | None = None,
    out: str = "percentile",
    count: str = "n",
) -> DataFrame:
    """Per ``keys``: the nearest-rank ``p`` percentile of ``value`` as ``out``, the row
    count as ``count``, and for each ``name: column`` of ``sums`` the column's sum."""
    sums = sums or {}
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_c"), *[F.sum(col).alias(name) for name, col in sums.items()]
    )
    return rank_of_counts(counted, keys, value, "_c", p, list(sums), out, count)


def rank_of_counts(
    counted: DataFrame, keys: list[str], value: str, times: str, p: float, sums: list[str], out: str = "percentile", count: str = "n"
) -> DataFrame:
    """``nearest_rank`` of rows that were counted before: ``times`` says how often ``value`` occurred."""
    group = Window.partitionBy(*keys)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.select(
        *keys, value, *sums, F.sum(times).over(upto).alias("_cum"), F.sum(times).over(group).alias("_n")
    )
    rank: Column = F.ceil(F.col("_n") * F.lit(float(p)))
    return ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(out),
        F.max("_n").alias(count),
        *[F.sum(name).alias(name) for name in sums],
    )
