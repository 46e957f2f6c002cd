"""Service and demand from the time between a station's readings.

A reading says what a station held from its update time to the next one. Repeated polls are
reduced to one kept reading first, and neighbours are found within day buckets, so neither
polling more often nor a hub station changes a result or fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.functions.columns import calendar_day, hour_of_day, is_open
from velodeck.functions.zones import assign_zone
from velodeck.operators.current import kept_readings
from velodeck.operators.sequence import with_previous

#: Kept among rows of one station and update time is the greatest by these after the first two.
READING_ORDER = [
    "number", "last_update", "collected_at", "available_bikes", "available_bike_stands", "bike_stands", "status", "lat", "lng",
]


def located_readings(obs: DataFrame) -> DataFrame:
    """One reading per station and update time, with ``lat``, ``lng`` and ``t`` in seconds."""
    flat = obs.withColumns({"lat": F.col("position.lat"), "lng": F.col("position.lng")})
    return kept_readings(flat.select(*READING_ORDER), READING_ORDER)


def zone_service_level(obs: DataFrame, zones: DataFrame, longest: int = settings.HOLD_SECONDS) -> DataFrame:
    """Per day and zone: how long open stations had both a bike to take and a free dock.

    A reading holds until the station's next one, for ``longest`` seconds at most; the last one
    holds for no time. A whole hold counts on the UTC day it starts. Readings of a station that
    is not open, or without its counts, only end the hold before them.
    """
    held = ["t", "status", "available_bikes", "available_bike_stands", "lat", "lng"]
    pairs = with_previous(located_readings(obs), held).where(F.col("prev_last_update").isNotNull())
    holds = pairs.select(
        F.least(F.col("t") - F.col("prev_t"), F.lit(longest)).alias("seconds"), *[F.col(f"prev_{c}").alias(c) for c in held]
    ).where(is_open() & F.col("available_bikes").isNotNull() & F.col("available_bike_stands").isNotNull())
    no_bike, no_dock = F.col("available_bikes") == 0, F.col("available_bike_stands") == 0
    part = lambda condition: F.sum(F.when(condition, F.col("seconds")).otherwise(0)).cast("long")
    totals = (
        assign_zone(holds, zones, "lat", "lng")
        .groupBy(calendar_day(F.col("t")).alias("day"), "quartier")
        .agg(F.sum("seconds").alias("open_s"), part(no_bike).alias("empty_s"), part(no_dock).alias("full_s"), part(~no_bike & ~no_dock).alias("served_s"))
    )
    share = F.col("served_s") * F.lit(100.0) / F.col("open_s")
    return totals.where("open_s > 0").select("day", "quartier", "open_s", "empty_s", "full_s", share.alias("service_pct"))


def reading_pairs(obs: DataFrame, longest: int = settings.HOLD_SECONDS) -> DataFrame:
    """Consecutive readings with a bike count, at most ``longest`` seconds apart.

    One row per pair: its station, the hour and place of the later reading, the ``gap`` in seconds,
    the bikes ``taken`` (a fall of the count) and ``returned`` (a rise), and whether the station was
    ``empty`` or ``full`` during the gap.
    """
    counted = located_readings(obs).where(F.col("available_bikes").isNotNull())
    gap, change = F.col("t") - F.col("prev_t"), F.col("available_bikes") - F.col("prev_available_bikes")
    pairs = with_previous(counted, ["t", "available_bikes", "available_bike_stands"]).where(gap <= longest)
    return pairs.select(
        "number", hour_of_day(F.col("t")).alias("heure"), "lat", "lng", gap.alias("gap"),
        F.greatest(-change, F.lit(0)).alias("taken"), F.greatest(change, F.lit(0)).alias("returned"),
        (F.col("prev_available_bikes") == 0).alias("empty"), F.coalesce(F.col("prev_available_bike_stands") == 0, F.lit(False)).alias("full"),
    )


def hourly_zone_trips(obs: DataFrame, zones: DataFrame, longest: int = settings.HOLD_SECONDS) -> DataFrame:
    """Per hour of day and zone: bikes taken and returned between consecutive readings.

    A pair of readings counts at the hour and place of the later one. Readings without a bike count
    are skipped, and pairs more than ``longest`` seconds apart are left out. ``observed_s`` is the
    time that the pairs cover.
    """
    return (
        assign_zone(reading_pairs(obs, longest), zones, "lat", "lng")
        .groupBy("heure", "quartier")
        .agg(F.sum("taken").alias("taken"), F.sum("returned").alias("returned"), F.sum("gap").alias("observed_s"))
    )


def station_lost_trips(obs: DataFrame, longest: int = settings.HOLD_SECONDS) -> DataFrame:
    """Per station: bikes taken and returned, and how many more would have been.

    While a station is empty nobody can take a bike there. The loss is what is taken in the same
    hour of day while it holds bikes, per second, times the seconds it was empty; the same goes for
    bikes returned and a full station. Hours in which it was always empty (or full) add nothing.
    """
    part = lambda condition, value: F.sum(F.when(condition, F.col(value)).otherwise(0))
    hours = reading_pairs(obs, longest).groupBy("number", "heure").agg(
        F.sum("taken").alias("taken"), F.sum("returned").alias("returned"),
        part(F.col("empty"), "gap").alias("empty_s"), part(~F.col("empty"), "gap").alias("stocked_s"), part(~F.col("empty"), "taken").alias("stocked_taken"),
        part(F.col("full"), "gap").alias("full_s"), part(~F.col("full"), "gap").alias("open_s"), part(~F.col("full"), "returned").alias("open_returned"),
    )
    lost = lambda trips, usable, blocked: F.sum(F.coalesce(F.try_divide(F.col(trips), F.col(usable)) * F.col(blocked), F.lit(0.0)))
    return hours.groupBy("number").agg(
        *[F.sum(c).alias(c) for c in ("taken", "returned", "empty_s", "full_s")],
        lost("stocked_taken", "stocked_s", "empty_s").alias("lost_taken"), lost("open_returned", "open_s", "full_s").alias("lost_returned"),
    )
