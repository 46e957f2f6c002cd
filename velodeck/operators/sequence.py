"""Neighbours and runs in a station's sequence of kept readings, split by time.

Questions about consecutive readings (status changes, a station becoming empty, runs of
empty readings) need each reading's predecessor in update-time order. A window over a
whole station would put a station's entire history into one task, so the history is cut
into time buckets (one day by default):

* a window partitioned by (station, bucket) gives the predecessor inside the bucket;
* a summary with one row per (station, bucket) carries the last reading of the previous
  non-empty bucket, and the latest run start of earlier buckets, over a window whose
  length is the number of buckets of a station;
* the summary is joined back on (station, bucket), a key that spreads a hot station over
  all partitions; the readings side is already partitioned on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def _bucketed(kept: DataFrame, bucket: int) -> DataFrame:
    return kept.withColumn("_b", F.floor(F.col("t") / F.lit(bucket)).cast("long"))


def with_previous(kept: DataFrame, carry: list[str], bucket: int = DAY) -> DataFrame:
    """Kept readings with ``prev_last_update`` and ``prev_<c>`` for each ``c`` of ``carry``.

    ``kept`` has one row per (number, last_update) and a ``t`` column (seconds). The
    previous values are null for a station's first reading.
    """
    cols = ["last_update", *carry]
    k = _bucketed(kept, bucket)
    inside = Window.partitionBy("number", "_b").orderBy("last_update")
    k = k.select("*", F.row_number().over(inside).alias("_pos"), *[F.lag(c).over(inside).alias(f"_in_{c}") for c in cols])
    last = k.groupBy("number", "_b").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), "last_update").alias("_last"))
    before = Window.partitionBy("number").orderBy("_b")
    carried = last.select("number", "_b", F.lag("_last").over(before).alias("_prev"))
    joined = k.join(carried, ["number", "_b"], "left")
    prev = [
        F.when(F.col("_pos") == 1, F.col(f"_prev.{c}")).otherwise(F.col(f"_in_{c}")).alias(f"prev_{c}") for c in cols
    ]
    return joined.select(*kept.columns, *prev)


def runs_of(kept: DataFrame, condition: Column, bucket: int = DAY) -> DataFrame:
    """The kept readings meeting ``condition`` (null counts as not), each with ``run``, a
    key shared by exactly the readings of one run of consecutive such readings.

    The key is the update time of the last reading before the run that does not meet the
    condition (null for a run at the start of a station's history): a running maximum
    inside each bucket, carried across buckets by the per-bucket summary.
    """
    inside = F.coalesce(condition, F.lit(False))
    k = _bucketed(kept, bucket).withColumn("_in", inside).withColumn("_out", F.when(~F.col("_in"), F.col("last_update")))
    upto = Window.partitionBy("number", "_b").orderBy("last_update").rowsBetween(Window.unboundedPreceding, 0)
    k = k.withColumn("_key_in", F.max("_out").over(upto))
    summary = k.groupBy("number", "_b").agg(F.max("_out").alias("_bucket_out"))
    earlier = Window.partitionBy("number").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("number", "_b", F.max("_bucket_out").over(earlier).alias("_key_before"))
    joined = k.where(F.col("_in")).join(carried, ["number", "_b"], "left")
    return joined.select(*kept.columns, F.coalesce(F.col("_key_in"), F.col("_key_before")).alias("run"))
