"""Load of zones over any period, from stored summaries of single days.

A day's readings of a zone become one KLL sketch: a few kilobytes that give any percentile with
a bounded error in rank, however many readings there were. Sketches of several days merge into
one, so a week, a month or any other period is answered without reading the history again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.functions.columns import calendar_day, epoch_seconds, load_factor_3
from velodeck.functions.zones import assign_zone
from velodeck.operators.admission import admit_hourly

#: With this size the rank of an answer is off by less than half a hundredth of the readings.
SKETCH_SIZE = 1600


def daily_load_summaries(obs: DataFrame, zones: DataFrame) -> DataFrame:
    """Per day and zone: the number of ``samples`` and the ``sketch`` of their load factors."""
    rows = admit_hourly(obs).select("position", calendar_day(epoch_seconds(F.col("last_update"))).alias("day"), load_factor_3().alias("lf"))
    return assign_zone(rows, zones).groupBy("day", "quartier").agg(F.count(F.lit(1)).alias("samples"), F.kll_sketch_agg_double("lf", F.lit(SKETCH_SIZE)).alias("sketch"))


def store_load_summaries(obs: DataFrame, zones: DataFrame, path: str) -> None:
    """Write the summaries of ``obs`` below ``path``, one folder per day; days not in ``obs`` stay."""
    out = daily_load_summaries(obs, zones).repartition("day")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def _answer(summaries: DataFrame, keys: list[str], p: float) -> DataFrame:
    merged = summaries.groupBy(*keys).agg(F.sum("samples").alias("samples"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select(*keys, "samples", F.kll_sketch_get_quantile_double("sketch", F.lit(float(p))).alias("p95_load"))


def load_of_period(summaries: DataFrame, first: str, last: str, p: float = settings.LOAD_PERCENTILE) -> DataFrame:
    """Per zone: samples and load percentile from day ``first`` to day ``last``, both included."""
    return _answer(summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))), ["quartier"], p)


def rolling_load(summaries: DataFrame, days: int = 7, p: float = settings.LOAD_PERCENTILE) -> DataFrame:
    """Per day and zone with readings on it: samples and load percentile of the last ``days`` days."""
    ends = summaries.select("quartier", F.col("day").alias("end"))
    each = summaries.withColumn("end", F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.date_add("day", i))))
    found = each.join(ends, ["quartier", "end"], "left_semi")
    return _answer(found, ["end", "quartier"], p).withColumnRenamed("end", "day")
