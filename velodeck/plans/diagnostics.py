"""Diagnostics: trends, empty streaks, reliability, per-station revenue and silent stations.

Sequence questions (trend, streak) work on kept readings, one per station and update
time, so repeated polls collapse in a partial aggregate before any window sorts a
station's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.functions.columns import (
    col_cap,
    epoch_seconds,
    full_stands,
    investment_priority,
    load_factor,
    no_update,
    revenue_potential,
    zero_bikes,
)
from velodeck.functions.zones import assign_zone
from velodeck.operators.admission import admit_anomaly, admit_revenue
from velodeck.operators.anomalies import with_events
from velodeck.operators.current import kept_readings, latest_per_station
from velodeck.operators.sequence import DAY, runs_of

TREND_COLUMNS = ["number", "last_update", "collected_at", "available_bikes", "available_bike_stands"]
LATEST_COLUMNS = TREND_COLUMNS


def availability_trend(obs: DataFrame, seconds: int = settings.TREND_SECONDS) -> DataFrame:
    """Per station: bikes now, bikes at the newest reading at least ``seconds`` older, change.

    The earlier reading is the newest one up to a limit: either on the limit's own day, where readings
    are joined to it by station and day, or the last of an earlier day, for which one row per station and
    day is enough. So no task gets a station's whole history.
    """
    kept = kept_readings(obs, TREND_COLUMNS).withColumn("day", F.floor(F.col("t") / DAY))
    reading = F.struct("t", "available_bikes")
    days = kept.groupBy("number", "day").agg(F.max("last_update").alias("last_update"), F.max_by(reading, "last_update").alias("_last"))
    latest = days.groupBy("number").agg(F.max_by("_last", "last_update").alias("_now"))
    limits = latest.select("number", (F.col("_now.t") - F.lit(int(seconds))).alias("_limit")).withColumn("_day", F.floor(F.col("_limit") / DAY))
    own_day = kept.join(limits.withColumnRenamed("_day", "day"), ["number", "day"]).where("t <= _limit").select("number", "last_update", "available_bikes")
    before = days.join(limits, "number").where("day < _day").select("number", "last_update", F.col("_last.available_bikes").alias("available_bikes"))
    earlier = own_day.union(before).groupBy("number").agg(F.max_by("available_bikes", "last_update").alias("earlier_bikes"))
    rows = latest.select("number", F.col("_now.available_bikes").alias("bikes")).join(earlier, "number", "left")
    delta = F.col("bikes") - F.col("earlier_bikes")
    return rows.select(
        "number",
        "bikes",
        "earlier_bikes",
        delta.alias("delta"),
        F.when(delta > 0, "up").when(delta < 0, "down").when(delta == 0, "flat").alias("direction"),
    )


def _streaks(obs: DataFrame, condition, seconds: int, columns: list[str]) -> DataFrame:
    """Maximal runs of consecutive kept readings meeting ``condition`` lasting at least ``seconds``.

    Each reading of a run carries the run's first update time (``runs_of``); runs are then
    reduced by a grouped aggregate with map-side combining, so even a very long run of a
    hot station collapses before its shuffle. A reading whose condition is null ends a run.
    """
    runs = runs_of(kept_readings(obs, columns), condition)
    agg = runs.groupBy("number", "run").agg(
        F.min("t").alias("t0"), F.max("t").alias("t1"), F.count(F.lit(1)).alias("readings")
    )
    return agg.where((F.col("t1") - F.col("t0")) >= F.lit(int(seconds))).select(
        "number",
        F.timestamp_seconds("t0").alias("streak_start"),
        F.timestamp_seconds("t1").alias("streak_end"),
        (F.col("t1") - F.col("t0")).cast("long").alias("duration_s"),
        F.col("readings").cast("long").alias("readings"),
    )


def empty_streaks(obs: DataFrame, seconds: int = settings.STREAK_SECONDS) -> DataFrame:
    """Runs of consecutive empty readings of a station (any status) lasting at least ``seconds``."""
    return _streaks(obs, F.col("available_bikes") == 0, seconds, TREND_COLUMNS)


def full_streaks(obs: DataFrame, seconds: int = settings.STREAK_SECONDS) -> DataFrame:
    """Runs of consecutive readings with no free dock (on a station with docks) lasting at least ``seconds``.

    The docking-side twin of ``empty_streaks``: riders cannot return a bike there.
    """
    condition = (F.col("available_bike_stands") == 0) & (F.col("bike_stands") > 0)
    return _streaks(obs, condition, seconds, TREND_COLUMNS + ["bike_stands"])


def station_reliability(obs: DataFrame, limit: int = settings.NO_UPDATE_SECONDS) -> DataFrame:
    """Per station: admitted samples, anomalous ones (age at poll time) and the clean share."""
    t = epoch_seconds(F.col("last_update"))
    anomalous = (
        F.coalesce(no_update(t, F.col("collected_at"), limit), F.lit(False))
        | F.coalesce(zero_bikes(), F.lit(False))
        | F.coalesce(full_stands(), F.lit(False))
    )
    agg = admit_anomaly(obs).groupBy("number").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(anomalous).alias("anomalous")
    )
    pct = F.call_function("div", (F.col("samples") - F.col("anomalous")) * F.lit(100), F.col("samples"))
    return agg.select("number", "samples", "anomalous", pct.cast("int").alias("reliability_pct"))


def top_unreliable_stations(obs: DataFrame, k: int = settings.UNRELIABLE_K) -> DataFrame:
    """The ``k`` stations with the lowest reliability, most samples first among equals."""
    return station_reliability(obs).orderBy(
        F.col("reliability_pct").asc(), F.col("samples").desc(), F.col("number").asc()
    ).limit(k)


def anomaly_events(obs: DataFrame, as_of: int) -> DataFrame:
    """Every anomaly event of the admitted readings, age measured at ``as_of``."""
    events = with_events(admit_anomaly(obs), as_of, keep=["number", "collected_at"])
    return events.select("number", "event_type", "t", "age_s", "collected_at")


def zone_anomaly_summary(obs: DataFrame, zones: DataFrame, as_of: int) -> DataFrame:
    """Per zone and anomaly type: events and distinct stations affected."""
    events = with_events(admit_anomaly(obs), as_of, keep=["number", "position"])
    zoned = assign_zone(events, zones, out="zone")
    return zoned.groupBy("zone", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("number").alias("stations")
    )


def zone_investment(
    obs: DataFrame,
    zones: DataFrame,
    rate: float = settings.RATE_PER_DAY,
    days: float = settings.DAYS_PER_YEAR,
    threshold: int = settings.PRIORITY_REVENUE,
) -> DataFrame:
    """Per zone over one current reading per station: stations, capacity, revenue, priority."""
    current = admit_revenue(latest_per_station(obs, LATEST_COLUMNS + ["bike_stands", "position"]))
    rows = current.select(
        "position",
        col_cap().alias("cap"),
        revenue_potential(load_factor(), col_cap(), rate, days).alias("revenue"),
    )
    agg = assign_zone(rows, zones, out="zone").groupBy("zone").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("cap").cast("long").alias("capacity"),
        F.sum("revenue").cast("long").alias("revenue"),
    )
    return agg.select(
        "zone", "stations", "capacity", "revenue", investment_priority(F.col("revenue"), threshold).alias("priority")
    )


def silent_stations(obs: DataFrame) -> DataFrame:
    """Stations that never sent an update time, with their sample count."""
    agg = obs.where(F.col("number").isNotNull()).groupBy("number").agg(
        F.count(F.lit(1)).alias("samples"), F.max("last_update").alias("_m")
    )
    return agg.where(F.col("_m").isNull()).select("number", "samples")
