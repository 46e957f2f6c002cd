"""Daily zone results kept right when late readings arrive.

A batch is first reduced to counts per day, hour, zone and load level, stored under its day and
its own date. A day's result follows from the stored counts alone, so a late reading costs a look at
the counts of the days it touches, never at the raw history. Counts and results lie in one folder
per day, and only folders of touched days are written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.functions.rounding import round_binary
from velodeck.operators.percentile import rank_of_counts
from velodeck.plans.jobs import hourly_rows

KEYS = ["day", "heure", "quartier"]
_COUNTS = "day date, heure string, quartier string, lf double, n bigint, capacity bigint, batch date"
_RESULTS = "day date, heure string, quartier string, p95_load double, nb_stations bigint, capacite_totale bigint, updated_on date, updates bigint"


def _replace(df: DataFrame, path: str, *by: str) -> None:
    """Write ``df`` in place of the folders that its own values of ``by`` name; all others stay."""
    df.repartition(*by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def refresh_days(batch: DataFrame, on: date, zones: DataFrame, store: str, p: float = settings.LOAD_PERCENTILE) -> None:
    """Bring the results below ``store`` up to date with ``batch``, the readings that arrived ``on`` a date.

    Only days for which the batch holds usable readings are written. A date's batch replaces what it
    brought before, so running it again changes nothing.
    """
    spark, counts = batch.sparkSession, f"{store.rstrip('/')}/counts"
    levels = hourly_rows(batch, zones).groupBy(*KEYS, "lf").agg(F.count(F.lit(1)).alias("n"), F.sum("bike_stands").alias("capacity"))
    _replace(levels.withColumn("batch", F.lit(on)), counts, "day", "batch")
    known = spark.read.schema(_COUNTS).parquet(counts)
    touched = [r.day for r in known.where(F.col("batch") == F.lit(on)).select("day").distinct().collect()]
    if not touched:
        return
    days = known.where(F.col("day").isin(touched))
    updates = days.groupBy("day").agg(F.max("batch").alias("updated_on"), F.count_distinct("batch").alias("updates"))
    merged = days.groupBy(*KEYS, "lf").agg(F.sum("n").alias("n"), F.sum("capacity").alias("capacity"))
    ranked = rank_of_counts(merged, KEYS, "lf", "n", p, ["capacity"], out="pct", count="rows")
    result = ranked.select(*KEYS, round_binary(F.col("pct"), 2).alias("p95_load"), F.col("rows").alias("nb_stations"), F.col("capacity").alias("capacite_totale"))
    _replace(result.join(updates, "day"), f"{store.rstrip('/')}/results", "day")


def daily_results(spark: SparkSession, store: str) -> DataFrame:
    """The stored results of all days, with the date of each day's last update and their number.

    Call it again after a refresh, which replaces files.
    """
    stored = spark.read.schema(_RESULTS).parquet(f"{store.rstrip('/')}/results")
    return stored.select("day", *[c for c in stored.columns if c != "day"])
