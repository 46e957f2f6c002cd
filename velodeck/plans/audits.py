"""Audits of the observation history: repeats, disorder, conflicts, lags and defects.

Where a question concerns a station's raw rows in poll order, the rows are first reduced
per (station, poll) with a partial aggregate, so a hub station that repeats inside every
poll never sends all its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.functions.columns import (
    known_position,
    col_bikes,
    col_cap,
    col_free,
    col_status,
    calendar_day,
    epoch_seconds,
    format_update_time,
    station_label,
)
from velodeck.functions.zones import assign_zone
from velodeck.operators.current import kept_readings, keyed
from velodeck.operators.sequence import DAY, with_previous
from velodeck.schema import READING_COLUMNS


def distinct_readings(obs: DataFrame) -> DataFrame:
    """One row per distinct reading (all columns but the poll time) with first/last poll and count.

    A position without coordinates is the same as none.
    """
    return obs.withColumn("position", known_position()).groupBy(*READING_COLUMNS).agg(
        F.min("collected_at").alias("first_collected"),
        F.max("collected_at").alias("last_collected"),
        F.count(F.lit(1)).alias("polls"),
    )


def out_of_order_readings(obs: DataFrame) -> DataFrame:
    """Rows whose update time is older than one already polled for the same station.

    ``prev_max`` is the greatest update time among the station's rows polled strictly
    earlier. Rows are first counted per (station, poll, update time), which collapses a
    hub's repeats inside each poll before the shuffle; a range frame over each
    day's counts gives the running maximum of earlier polls, to which one row per day carries that
    of earlier days. Each out-of-order count is expanded back into its repeated rows. No raw row
    is shuffled or joined, and no task sorts a station's whole history.
    """
    counted = (
        keyed(obs)
        .where(F.col("collected_at").isNotNull())
        .groupBy("number", "collected_at", "last_update")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counted = counted.withColumn("_day", F.floor(F.col("collected_at") / DAY))
    earlier = Window.partitionBy("number", "_day").orderBy("collected_at").rangeBetween(Window.unboundedPreceding, -1)
    days = counted.groupBy("number", "_day").agg(F.max("last_update").alias("_max"))
    before = Window.partitionBy("number").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("number", "_day", F.max("_max").over(before).alias("_carried"))
    rows = counted.withColumn("_inside", F.max("last_update").over(earlier)).join(carried, ["number", "_day"])
    rows = rows.withColumn("prev_max", F.greatest("_inside", "_carried")).where(F.col("last_update") < F.col("prev_max"))
    return rows.select(
        "number",
        "collected_at",
        "last_update",
        "prev_max",
        F.call_function("div", F.col("prev_max") - F.col("last_update"), F.lit(1000)).alias("behind_s"),
        F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int"))).alias("_copy"),
    ).drop("_copy")


def conflicting_readings(obs: DataFrame) -> DataFrame:
    """(station, update time) pairs carrying more than one distinct reading."""
    variant = F.struct(col_bikes().alias("b"), col_free().alias("f"), col_cap().alias("c"), col_status().alias("s"))
    agg = keyed(obs).groupBy("number", "last_update").agg(
        F.count_distinct(variant).alias("variants"),
        F.count(F.lit(1)).alias("rows"),
        F.min("available_bikes").alias("min_bikes"),
        F.max("available_bikes").alias("max_bikes"),
    )
    return agg.where(F.col("variants") > 1)


def capacity_changes(obs: DataFrame) -> DataFrame:
    """Stations with more than one dock count: when each count was first and last seen."""
    per_cap = (
        obs.where(F.col("number").isNotNull() & col_cap().isNotNull())
        .groupBy("number", "bike_stands")
        .agg(F.min("last_update").alias("_first"), F.max("last_update").alias("_last"), F.count(F.lit(1)).alias("rows"))
    )
    caps = F.count(F.lit(1)).over(Window.partitionBy("number"))
    return per_cap.withColumn("_caps", caps).where(F.col("_caps") > 1).select(
        "number",
        "bike_stands",
        F.timestamp_millis("_first").alias("first_seen"),
        F.timestamp_millis("_last").alias("last_seen"),
        "rows",
    )


def update_lag_by_station(obs: DataFrame, limit: int = settings.NO_UPDATE_SECONDS) -> DataFrame:
    """Per station: how old readings are when polled; negative lags are future stamps."""
    lag = F.col("collected_at") - epoch_seconds(F.col("last_update"))
    rows = keyed(obs).select("number", lag.alias("lag"))
    return rows.groupBy("number").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
        F.count_if(F.col("lag") < 0).alias("future_rows"),
        F.count_if(F.col("lag") > F.lit(limit)).alias("stale_rows"),
    )


def reading_quality_report(obs: DataFrame) -> DataFrame:
    """Per station: rows with each kind of defect the jobs guard against."""
    missing = col_bikes().isNull() | col_free().isNull() | col_cap().isNull() | col_status().isNull() | F.col("last_update").isNull()
    no_position = F.col("position").isNull() | F.col("position.lat").isNull() | F.col("position.lng").isNull()
    odd = col_status().isNotNull() & ~col_status().isin(settings.OPEN, settings.CLOSED)
    return obs.where(F.col("number").isNotNull()).groupBy("number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing"),
        F.count_if(no_position).alias("no_position"),
        F.count_if((col_bikes() + col_free()) == 0).alias("zero_docks"),
        F.count_if(col_bikes() > col_cap()).alias("over_capacity"),
        F.count_if(col_status() == F.lit(settings.CLOSED)).alias("closed"),
        F.count_if(odd).alias("odd_status"),
    )


def station_directory(obs: DataFrame, zones: DataFrame) -> DataFrame:
    """A station dimension from each station's most recent row, with its zone and poll span."""
    order = ["last_update", "collected_at", "bike_stands", "name", "address"]
    packed = F.struct(*[F.col(c) for c in order], F.col("position"))
    agg = obs.where(F.col("number").isNotNull()).groupBy("number").agg(
        F.max(packed).alias("_best"),
        F.min("collected_at").alias("first_collected"),
        F.max("collected_at").alias("last_collected"),
    )
    flat = agg.select(
        "number",
        F.col("_best.name").alias("name"),
        F.col("_best.address").alias("address"),
        F.col("_best.bike_stands").alias("bike_stands"),
        F.col("_best.position.lat").alias("lat"),
        F.col("_best.position.lng").alias("lng"),
        "first_collected",
        "last_collected",
    )
    zoned = assign_zone(flat, zones, "lat", "lng", out="zone")
    return zoned.select(
        "number", "name", "address", "bike_stands", "lat", "lng", "zone", "first_collected", "last_collected"
    )


def station_status_changes(obs: DataFrame) -> DataFrame:
    """Every change of status between consecutive kept readings of a station."""
    kept = kept_readings(obs, ["number", "last_update", "collected_at", "available_bikes", "available_bike_stands", "status"])
    rows = with_previous(kept, ["status"])
    changed = F.col("prev_last_update").isNotNull() & ~F.col("status").eqNullSafe(F.col("prev_status"))
    return rows.where(changed).select(
        "number", "last_update", F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")
    )


def station_zone_map(obs: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone of every distinct station position ever reported."""
    points = obs.where(F.col("number").isNotNull()).select(
        "number", F.col("position.lat").alias("lat"), F.col("position.lng").alias("lng")
    ).distinct()
    return assign_zone(points, zones, "lat", "lng", out="zone")


def station_labels(obs: DataFrame) -> DataFrame:
    """Each distinct (station, name) with the label after the number prefix."""
    names = obs.where(F.col("number").isNotNull()).select("number", "name").distinct()
    return names.withColumn("label", station_label(F.col("name")))


def daily_station_summary(obs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per station and poll day: polls, distinct update times, bike range and empty polls."""
    rows = obs.where(F.col("number").isNotNull()).withColumn("day", calendar_day(F.col("collected_at"), tz))
    return rows.groupBy("number", "day").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_distinct("last_update").alias("readings"),
        F.min("available_bikes").alias("min_bikes"),
        F.max("available_bikes").alias("max_bikes"),
        F.count_if(col_bikes() == 0).alias("empty_polls"),
    )


def poll_gaps(obs: DataFrame, min_gap: int = settings.POLL_GAP_SECONDS, bucket: int = 86400) -> DataFrame:
    """Stretches between consecutive distinct poll times longer than ``min_gap`` seconds.

    Poll times are paired within day buckets by a window partitioned on the bucket; the
    pair across each bucket boundary comes from a per-bucket (min, max) summary with
    one row per bucket. No step orders all poll times in a single task.
    """
    polls = obs.select("collected_at").where(F.col("collected_at").isNotNull()).distinct()
    polls = polls.withColumn("_b", F.floor(F.col("collected_at") / F.lit(bucket)).cast("long"))
    inside = polls.select(
        F.lag("collected_at").over(Window.partitionBy("_b").orderBy("collected_at")).alias("a"),
        F.col("collected_at").alias("b"),
    ).where(F.col("a").isNotNull())
    spans = polls.groupBy("_b").agg(F.min("collected_at").alias("lo"), F.max("collected_at").alias("hi"))
    across = spans.select(
        F.lag("hi").over(Window.orderBy("_b")).alias("a"), F.col("lo").alias("b")
    ).where(F.col("a").isNotNull())
    pairs = inside.unionByName(across)
    return pairs.where((F.col("b") - F.col("a")) > F.lit(int(min_gap))).select(
        F.timestamp_seconds("a").alias("gap_start"),
        F.timestamp_seconds("b").alias("gap_end"),
        (F.col("b") - F.col("a")).cast("long").alias("gap_s"),
    )


def feed_ingest_counts(obs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Observations per poll time, plus a total row with null poll time."""
    agg = obs.rollup("collected_at").agg(F.count(F.lit(1)).alias("observations"), F.grouping("collected_at").alias("_g"))
    return agg.select(
        F.when(F.col("_g") == 0, F.col("collected_at")).alias("collected_at"),
        F.when(F.col("_g") == 0, format_update_time(F.col("collected_at"), tz)).alias("poll_time"),
        "observations",
    )
