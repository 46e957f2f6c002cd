"""Forecasts of a station's bikes, shown beside what happened.

Counts jump around a slowly moving level, so the mean of a station's last half hour says more
about the next one than its last count alone. How far to trust that mean is learned by linear
regression from the readings before a cutoff; the readings after it are forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.operators.current import kept_readings
from velodeck.operators.sequence import DAY

COLUMNS = ["number", "last_update", "collected_at", "available_bikes", "available_bike_stands"]


def poll_cutoff(obs: DataFrame, tenths: int = 8) -> int | None:
    """The poll time that ``tenths`` of ten distinct poll times reach at most; null without polls."""
    polls = obs.select("collected_at").where(F.col("collected_at").isNotNull()).distinct()
    place = -(-tenths * polls.count() // 10)
    row = polls.orderBy("collected_at").offset(max(place - 1, 0)).first()
    return row and row[0]


def with_recent_and_next(readings: DataFrame, ahead: int = settings.FORECAST_SECONDS) -> DataFrame:
    """Readings with ``recent``, their station's mean bikes over the last ``ahead`` seconds, and
    ``next``, its first reading between ``ahead`` and twice as many seconds later, if any.

    A station's history is cut into days. Readings near a day's edge are copied to the day
    beside it, so every day finds its neighbours and no task sorts a whole history.
    """
    day = F.floor(F.col("t") / DAY)
    reach = F.sequence(F.floor((F.col("t") - 2 * ahead) / DAY), F.floor((F.col("t") + ahead) / DAY))
    spread = readings.withColumn("own", day).withColumn("day", F.explode(reach))
    parts = Window.partitionBy("number", "day")
    past = parts.orderBy("last_update").rangeBetween(-1000 * ahead, 0)
    later = parts.orderBy("t").rangeBetween(ahead, 2 * ahead)
    found = spread.withColumn("recent", F.avg("available_bikes").over(past))
    found = found.withColumn("next", F.min(F.struct("last_update", "t", "available_bikes")).over(later))
    return found.where("day = own").drop("day", "own")


def forecast_station_bikes(obs: DataFrame, ahead: int = settings.FORECAST_SECONDS) -> DataFrame:
    """Per reading of the last fifth of polls: bikes forecast and found ``ahead`` seconds later.

    Readings without a later one to compare with are left out. The model learns only from
    readings, and readings after them, before the cutoff; with nothing to learn from, the
    forecast is the present count.
    """
    readings = kept_readings(obs, COLUMNS).where(F.col("available_bikes").isNotNull())
    cutoff = F.lit(poll_cutoff(obs)).cast("long")
    pairs = with_recent_and_next(readings, ahead).where(F.col("next").isNotNull())
    bikes, drift = F.col("available_bikes"), F.col("recent") - F.col("available_bikes")
    change = F.col("next.available_bikes") - bikes
    known = pairs.where((F.col("t") < cutoff) & (F.col("next.t") < cutoff))
    slope, level = known.agg(F.regr_slope(change, drift), F.regr_intercept(change, drift)).first()
    return pairs.where(F.col("t") >= cutoff).select(
        "number",
        "last_update",
        bikes.alias("bikes"),
        F.col("next.last_update").alias("target_update"),
        F.col("next.available_bikes").alias("actual_bikes"),
        (bikes + F.lit(slope or 0.0) * drift + F.lit(level or 0.0)).alias("predicted_bikes"),
    )
