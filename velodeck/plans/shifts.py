"""Lasting changes of a station's load, such as a station emptied and never refilled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.functions.columns import calendar_day, epoch_seconds, load_factor
from velodeck.operators.admission import admit_hourly


def station_load_shifts(obs: DataFrame, step: float = settings.SHIFT_LOAD, days: int = settings.SHIFT_DAYS) -> DataFrame:
    """Per station, the days from which its mean load stays ``step`` above or below what it was.

    A day is a shift when its load and those of the days after it, ``days`` in all, lie on one side of
    every load of the ``days`` before, ``step`` away or more. Days without readings are skipped. One
    odd day is never a shift. Readings become one row per station and day before any window.
    """
    rows = admit_hourly(obs).where(F.col("number").isNotNull())
    daily = rows.groupBy("number", calendar_day(epoch_seconds(F.col("last_update"))).alias("day")).agg(F.avg(load_factor()).alias("load"))
    by_day = Window.partitionBy("number").orderBy("day")
    before, after = by_day.rowsBetween(-days, -1), by_day.rowsBetween(0, days - 1)
    near = daily.select(
        "number", "day", *[f("load").over(w).alias(f"{name}_{side}") for side, w in (("before", before), ("after", after)) for name, f in (("n", F.count), ("low", F.min), ("high", F.max), ("load", F.avg))]
    )
    moved = (F.col("low_after") - F.col("high_before") >= step) | (F.col("low_before") - F.col("high_after") >= step)
    return near.where((F.col("n_before") == days) & (F.col("n_after") == days) & moved).select("number", "day", "load_before", "load_after")
