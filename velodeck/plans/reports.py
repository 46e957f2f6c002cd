"""Current-state reports: what each station shows at its latest update time.

The current rows of a station are all rows carrying its greatest ``last_update``; repeated
polls and conflicting rows at that time all stay. Filters on the reading itself (empty,
docks reported) apply after choosing the current rows, never before: filtering first
would report a station's last matching reading instead of its current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.functions.columns import (
    col_bikes,
    col_free,
    coverage_pct,
    epoch_seconds,
    format_update_time,
    is_open,
    load_factor,
    update_age,
)
from velodeck.functions.rounding import round_half_up
from velodeck.functions.zones import assign_zone
from velodeck.operators.current import current_rows, keyed, latest_per_station
from velodeck.schema import OBSERVATION_COLUMNS

STATE_COLUMNS = [
    "number",
    "last_update",
    "collected_at",
    "available_bikes",
    "available_bike_stands",
    "bike_stands",
    "status",
]


def current_state(obs: DataFrame) -> DataFrame:
    """All rows at each station's latest update time, the thirteen columns unchanged."""
    return current_rows(obs).select(*OBSERVATION_COLUMNS)


def largest_empty_stations(obs: DataFrame, k: int = settings.EMPTY_STATIONS_K) -> DataFrame:
    """The ``k`` largest stations whose current reading has no bike, whatever their status."""
    rows = current_rows(obs).where(col_bikes() == 0)
    distinct = rows.select("number", "name", "bike_stands", "available_bikes", "available_bike_stands").distinct()
    return distinct.orderBy(
        F.col("bike_stands").desc_nulls_last(),
        F.col("number").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("available_bike_stands").asc_nulls_last(),
    ).limit(k)


def zones_under_pressure(obs: DataFrame, zones: DataFrame, k: int = settings.PRESSURE_ZONES_K) -> DataFrame:
    """Zones with most currently empty stations, then most capacity over their current stations."""
    rows = assign_zone(current_rows(obs), zones)
    distinct = rows.select("number", "bike_stands", "available_bikes", "quartier").distinct()
    agg = distinct.groupBy("quartier").agg(
        F.count_if(F.col("available_bikes") == 0).alias("stations_vides"),
        F.sum("bike_stands").cast("long").alias("capacite_totale"),
    )
    return agg.orderBy(
        F.col("stations_vides").desc_nulls_last(),
        F.col("capacite_totale").desc_nulls_last(),
        F.col("quartier").asc_nulls_last(),
    ).limit(k)


def station_history(obs: DataFrame, number: int = settings.HISTORY_STATION, tz: str = "UTC") -> DataFrame:
    """One station's distinct readings over all history, newest first."""
    rows = obs.where(F.col("number") == F.lit(number)).select(
        "number",
        "name",
        "available_bikes",
        "available_bike_stands",
        format_update_time(epoch_seconds(F.col("last_update")), tz).alias("derniere_maj"),
    )
    return rows.distinct().orderBy(
        F.col("derniere_maj").desc_nulls_last(),
        F.col("available_bikes").asc_nulls_last(),
        F.col("available_bike_stands").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
    )


def stale_or_empty_stations(
    obs: DataFrame, as_of: int, limit: int = settings.STALE_SECONDS, tz: str = "UTC"
) -> DataFrame:
    """Current stations that are stale, or open and empty, with their age in hours (no row limit)."""
    t = epoch_seconds(F.col("last_update"))
    age, hours = update_age(t, as_of)
    rows = current_rows(obs).where((age > F.lit(limit)) | (is_open() & (col_bikes() == 0)))
    return rows.select(
        "number",
        "name",
        "status",
        "available_bikes",
        format_update_time(t, tz).alias("derniere_maj"),
        hours.alias("heures_sans_maj"),
    ).distinct()


def stations_needing_attention(
    obs: DataFrame,
    as_of: int,
    limit: int = settings.STALE_SECONDS,
    k: int = settings.ATTENTION_K,
    tz: str = "UTC",
) -> DataFrame:
    """The ``k`` stale-or-empty current stations with the oldest update."""
    return stale_or_empty_stations(obs, as_of, limit, tz).orderBy(
        F.col("heures_sans_maj").desc_nulls_last(),
        F.col("number").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
        F.col("available_bikes").asc_nulls_last(),
    ).limit(k)


def saturated_zones(
    obs: DataFrame,
    zones: DataFrame,
    load: float = settings.SATURATION_LOAD,
    free: float = settings.SATURATION_FREE,
) -> DataFrame:
    """Zones whose current stations are on average nearly full and short of free docks."""
    rows = current_rows(obs).where(col_bikes().isNotNull() & col_free().isNotNull() & ((col_bikes() + col_free()) > 0))
    rows = assign_zone(rows.withColumn("lf", load_factor()), zones)
    distinct = rows.select("number", "available_bike_stands", "lf", "quartier").distinct()
    agg = distinct.groupBy("quartier").agg(F.avg("lf").alias("m_lf"), F.avg("available_bike_stands").alias("m_free"))
    return agg.where((F.col("m_lf") > F.lit(float(load))) & (F.col("m_free") < F.lit(float(free)))).select(
        "quartier",
        round_half_up(F.col("m_lf"), 2).alias("avg_load"),
        round_half_up(F.col("m_free"), 1).alias("avg_places_libres"),
    )


def metadata_completeness(obs: DataFrame) -> DataFrame:
    """Count and share of current stations reporting coordinates and a status."""
    distinct = current_rows(obs).select(
        "number", F.col("position.lat").alias("lat"), F.col("position.lng").alias("lng"), "status"
    ).distinct()
    agg = distinct.agg(
        F.count(F.lit(1)).alias("total_stations"),
        F.count_if(F.col("lat").isNotNull() & F.col("lng").isNotNull()).alias("avec_gps"),
        F.count_if(F.col("status").isNotNull()).alias("avec_statut"),
    )
    return agg.select(
        "total_stations",
        "avec_gps",
        "avec_statut",
        coverage_pct(F.col("avec_gps"), F.col("total_stations")).alias("pct_gps"),
        coverage_pct(F.col("avec_statut"), F.col("total_stations")).alias("pct_statut"),
    )


def current_zone_report(
    obs: DataFrame,
    zones: DataFrame,
    load: float = settings.SATURATION_LOAD,
    free: float = settings.SATURATION_FREE,
) -> DataFrame:
    """One row per zone over one current row per station: counts, capacity, load, free docks."""
    columns = STATE_COLUMNS + ["position"]
    rows = assign_zone(latest_per_station(obs, columns), zones)
    lf = load_factor()
    agg = rows.groupBy("quartier").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(col_bikes() == 0).alias("empty_stations"),
        F.sum("bike_stands").cast("long").alias("capacity"),
        F.avg(F.when(col_bikes().isNotNull() & col_free().isNotNull() & ((col_bikes() + col_free()) > 0), lf)).alias("avg_load"),
        F.avg("available_bike_stands").alias("avg_free"),
        F.count_if(F.col("status").isNotNull()).alias("with_status"),
    )
    saturated = F.coalesce(
        (F.col("avg_load") > F.lit(float(load))) & (F.col("avg_free") < F.lit(float(free))), F.lit(False)
    )
    return agg.select(
        F.col("quartier").alias("zone"),
        "stations",
        "empty_stations",
        "capacity",
        "avg_load",
        "avg_free",
        saturated.alias("saturated"),
        "with_status",
    )


def state_as_of(obs: DataFrame, at: int) -> DataFrame:
    """Each station's latest reading among those polled by ``at`` (epoch seconds)."""
    polled = keyed(obs).where(F.col("collected_at") <= F.lit(int(at)))
    return latest_per_station(polled, STATE_COLUMNS).select(*STATE_COLUMNS)
