"""The four batch jobs over the observation history, and their variants.

* ``station_load_metrics`` (stored as ``load_metrics``): occupancy mean and deviation.
* ``station_anomalies`` (stored as ``anomalies``): anomaly count and last anomaly type.
* ``hourly_zone_load`` (stored as ``horaire_quartier``): p95 load per hour of day and zone.
* ``zone_revenue_heatmap`` (stored as ``heatmap``): revenue potential per zone.

Each job keeps repeated polls, so its statistics are weighted by poll. Each is one scan,
a partial aggregate, an exchange on the group key and a final aggregate; the percentile
job adds a second, small exchange over counts per distinct load factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.functions.columns import (
    col_bikes,
    col_cap,
    calendar_day,
    compact_amount,
    epoch_seconds,
    hour_of_day,
    implied_capacity,
    investment_priority,
    load_factor,
    load_factor_3,
    reliability_pct,
    revenue_potential,
    sample_ratio,
    utilisation_pct,
    valid_sample,
)
from velodeck.functions.rounding import round_binary, scaled_round
from velodeck.functions.zones import assign_zone
from velodeck.operators.admission import admit_anomaly, admit_hourly, admit_load, admit_revenue
from velodeck.operators.anomalies import event_summary_columns
from velodeck.operators.percentile import nearest_rank


def load_metric_sums(obs: DataFrame) -> DataFrame:
    """Per station: admitted and valid samples, and sums of valid load factors.

    Load factors are rounded to three digits, so they are summed as integer thousandths,
    with their squares, in longs: the sums are exact and do not depend on partitioning
    or arrival order, and the aggregate stays a fixed-width hash aggregate. Works on
    batch and streaming input.
    """
    adm = admit_load(obs)
    milli = scaled_round(load_factor(), 3).cast("long")
    # Thousandths of valid samples only; admitted rows always have a load factor, so
    # count(m) is the number of valid samples.
    rows = adm.select("number", F.when(valid_sample(), milli).alias("m"))
    return rows.groupBy("number").agg(
        F.count(F.lit(1)).alias("admitted"),
        F.count("m").alias("valid"),
        F.sum("m").alias("s"),
        F.sum(F.col("m") * F.col("m")).alias("q"),
    )


def finish_load_metrics(sums: DataFrame) -> DataFrame:
    """The stored ``load_metrics`` columns from ``load_metric_sums``; stations with no valid sample drop out."""
    agg = sums.where(F.col("valid") > 0)
    n = F.col("valid").cast("decimal(38,0)")
    s = F.col("s").cast("decimal(38,0)")
    q = F.col("q").cast("decimal(38,0)")
    nd = F.col("valid").cast("double")
    mean = s.cast("double") / (nd * F.lit(1000.0))
    var = (n * q - s * s).cast("double") / (nd * nd * F.lit(1e6))
    return agg.select(
        F.col("number").cast("string").alias("station_id"),
        round_binary(mean, 2).alias("avg_load_factor"),
        round_binary(F.sqrt(var), 2).alias("std_load"),
        sample_ratio(F.col("valid"), F.col("admitted")).alias("samples_ratio"),
    )


def station_load_metrics(obs: DataFrame) -> DataFrame:
    """Per station: mean and population deviation of valid load factors, and sample counts.

    Only the final mean and deviation are rounded, to two digits.
    """
    return finish_load_metrics(load_metric_sums(obs))


def station_anomalies(obs: DataFrame, as_of: int) -> DataFrame:
    """Per station with an anomaly: event count and type of the latest event.

    ``fiabilite`` follows the stored result's definition, computed over the anomalous
    samples alone, and is therefore always ``0%``; ``station_reliability`` is the measure
    over all samples.
    """
    n, key = event_summary_columns(as_of)
    per_row = admit_anomaly(obs).select("number", n.alias("n"), key.alias("k"))
    agg = per_row.where(F.col("n") > 0).groupBy("number").agg(F.sum("n").alias("events"), F.max("k").alias("k"))
    types = F.array(*[F.lit(t) for t in settings.ANOMALY_TYPES])
    return agg.select(
        F.col("number").cast("string").alias("station_id"),
        reliability_pct(F.col("events"), F.col("events")).alias("fiabilite"),
        F.col("events").cast("long").alias("nb_anomalies"),
        F.element_at(types, (F.pmod(F.col("k"), F.lit(4)) + 1).cast("int")).alias("derniere_panne"),
    )


def hourly_rows(obs: DataFrame, zones: DataFrame, tz: str = "UTC") -> DataFrame:
    """Readings the hourly zone jobs use, with their load factor, day, hour of day and zone."""
    adm = admit_hourly(obs)
    t = epoch_seconds(F.col("last_update"))
    base = adm.select(
        "number",
        "last_update",
        "available_bikes",
        "available_bike_stands",
        "bike_stands",
        "position",
        load_factor_3().alias("lf"),
        hour_of_day(t, tz).alias("heure"),
        calendar_day(t, tz).alias("day"),
    )
    return assign_zone(base, zones)


def _hourly_aggregate(base: DataFrame, keys: list[str], p: float, approx: bool) -> DataFrame:
    if approx:
        agg = base.groupBy(*keys).agg(
            F.percentile_approx("lf", p, 10000).alias("pct"),
            F.count(F.lit(1)).alias("n"),
            F.sum("bike_stands").alias("cap"),
        )
    else:
        agg = nearest_rank(base, keys, "lf", p, {"cap": "bike_stands"}, out="pct")
    return agg.select(
        *keys,
        round_binary(F.col("pct"), 2).alias("p95_load"),
        F.col("n").cast("long").alias("nb_stations"),
        F.col("cap").cast("long").alias("capacite_totale"),
    )


def hourly_zone_load(
    obs: DataFrame, zones: DataFrame, tz: str = "UTC", p: float = settings.LOAD_PERCENTILE
) -> DataFrame:
    """Per hour of day (all dates pooled) and zone: p95 load, samples and summed capacity.

    The percentile is exact nearest rank, the ``ceil(p * n)``-th smallest value, found
    from counts per distinct three-digit load factor (``nearest_rank``).
    """
    return _hourly_aggregate(hourly_rows(obs, zones, tz), ["heure", "quartier"], p, False)


def hourly_zone_load_by_day(
    obs: DataFrame, zones: DataFrame, tz: str = "UTC", p: float = settings.LOAD_PERCENTILE
) -> DataFrame:
    """``hourly_zone_load`` per calendar day of the update time instead of pooling days."""
    out = _hourly_aggregate(hourly_rows(obs, zones, tz), ["day", "heure", "quartier"], p, False)
    return out.select("day", "heure", "quartier", "p95_load", "nb_stations", "capacite_totale")


def hourly_zone_load_approx(
    obs: DataFrame, zones: DataFrame, tz: str = "UTC", p: float = settings.LOAD_PERCENTILE
) -> DataFrame:
    """``hourly_zone_load`` with a fixed-size quantile sketch for the percentile."""
    return _hourly_aggregate(hourly_rows(obs, zones, tz), ["heure", "quartier"], p, True)


def station_p95_load(obs: DataFrame, p: float = settings.LOAD_PERCENTILE) -> DataFrame:
    """Per station: admitted samples and their exact p95 three-digit load factor."""
    adm = admit_hourly(obs).where(F.col("number").isNotNull()).select("number", load_factor_3().alias("lf"))
    agg = nearest_rank(adm, ["number"], "lf", p, out="pct")
    return agg.select("number", F.col("n").cast("long").alias("samples"), round_binary(F.col("pct"), 2).alias("p95_load"))


def station_hourly_load(obs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per station and hour of day: samples, mean unrounded load and share of empty samples."""
    adm = admit_hourly(obs).where(F.col("number").isNotNull())
    t = epoch_seconds(F.col("last_update"))
    base = adm.select("number", hour_of_day(t, tz).alias("heure"), load_factor().alias("lf"), col_bikes().alias("bikes"))
    return base.groupBy("number", "heure").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("lf").alias("avg_load"),
        (F.count_if(F.col("bikes") == 0) / F.count(F.lit(1))).alias("empty_share"),
    )


def hourly_zone_capacity(obs: DataFrame, zones: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per hour of day and zone: distinct stations, each counted once at its greatest capacity."""
    base = hourly_rows(obs, zones, tz).where(F.col("number").isNotNull())
    per_station = base.groupBy("heure", "quartier", "number").agg(F.max("bike_stands").alias("cap"))
    return per_station.groupBy("heure", "quartier").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("cap").cast("long").alias("capacity")
    ).select(F.col("heure").alias("hour"), F.col("quartier").alias("zone"), "stations", "capacity")


def zone_revenue_heatmap(
    obs: DataFrame,
    zones: DataFrame,
    rate: float = settings.RATE_PER_DAY,
    days: float = settings.DAYS_PER_YEAR,
    threshold: int = settings.PRIORITY_REVENUE,
) -> DataFrame:
    """Per zone: samples, capacity rebuilt from truncated revenue, revenue label, priority flag.

    Revenue and capacity are summed over samples, so they grow with polling; the
    per-station measure is ``zone_investment``.
    """
    adm = admit_revenue(obs)
    lf = load_factor()
    base = adm.select("position", lf.alias("lf"), col_cap().alias("cap"))
    base = base.select(
        "position",
        revenue_potential(F.col("lf"), F.col("cap"), rate, days).alias("revenue"),
        utilisation_pct(F.col("lf")).alias("pct"),
    ).withColumn("implied", implied_capacity(F.col("revenue"), F.col("pct"), rate, days))
    agg = assign_zone(base, zones).groupBy("quartier").agg(
        F.count(F.lit(1)).alias("stations_nb"),
        F.sum("implied").cast("long").alias("capacite_totale"),
        F.sum("revenue").cast("long").alias("r"),
    )
    return agg.select(
        "quartier",
        "stations_nb",
        "capacite_totale",
        compact_amount(F.col("r")).alias("ca_potentiel"),
        investment_priority(F.col("r"), threshold).alias("priorite"),
    )
