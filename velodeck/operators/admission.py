"""Admission filters: each job states which fields a reading must carry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.functions.columns import col_bikes, col_free


def all_present(*cols: str | Column) -> Column:
    """True when every named column (nested paths allowed) is non-null."""
    conds = [(F.col(c) if isinstance(c, str) else c).isNotNull() for c in cols]
    return reduce(lambda a, b: a & b, conds)


def require_fields(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Keep rows where every listed field is non-null."""
    return df.where(all_present(*cols))


def has_docks(bikes: Column | None = None, free: Column | None = None) -> Column:
    """The station reports at least one dock (bikes + free is not 0)."""
    bikes = col_bikes() if bikes is None else bikes
    free = col_free() if free is None else free
    return (bikes + free) != F.lit(0)


# Fields each job requires, by job.
LOAD_FIELDS = ["number", "available_bikes", "available_bike_stands", "bike_stands", "status", "last_update"]
ANOMALY_FIELDS = LOAD_FIELDS
HOURLY_FIELDS = [
    "last_update",
    "available_bikes",
    "available_bike_stands",
    "bike_stands",
    "position.lat",
    "position.lng",
]
REVENUE_FIELDS = ["available_bikes", "available_bike_stands", "bike_stands", "position.lat", "position.lng"]


def admit_load(obs: DataFrame) -> DataFrame:
    """Readings the load metrics use: complete counts, status and time, and docks reported."""
    return obs.where(all_present(*LOAD_FIELDS) & has_docks())


def admit_anomaly(obs: DataFrame) -> DataFrame:
    """Readings the anomaly jobs use: complete counts, status and time; zero docks kept."""
    return obs.where(all_present(*ANOMALY_FIELDS))


def admit_hourly(obs: DataFrame) -> DataFrame:
    """Readings the hourly zone jobs use: counts, time and coordinates, and docks reported."""
    return obs.where(all_present(*HOURLY_FIELDS) & has_docks())


def admit_revenue(obs: DataFrame) -> DataFrame:
    """Readings the revenue job uses: counts and coordinates, and docks reported."""
    return obs.where(all_present(*REVENUE_FIELDS) & has_docks())


def flatten_observations(obs: DataFrame) -> DataFrame:
    """Observations as flat columns: coordinates out of ``position``, the station label
    (``INCONNU`` for a missing name), update time in seconds and the load factor."""
    from velodeck.functions.columns import epoch_seconds, load_factor, station_label

    return obs.select(
        "number",
        F.coalesce(F.col("name"), F.lit(settings.UNKNOWN_LABEL)).alias("name"),
        station_label(F.col("name")).alias("label"),
        F.col("position.lat").alias("lat"),
        F.col("position.lng").alias("lng"),
        "bike_stands",
        "available_bikes",
        "available_bike_stands",
        "status",
        epoch_seconds(F.col("last_update")).alias("t"),
        load_factor().alias("lf"),
        "collected_at",
    )
