"""Current state and de-duplicated readings of each station.

Readings are keyed by station ``number`` and ordered by ``last_update``. Polls repeat a
reading many times, and one hub station can hold a large share of all rows, so every
operator here reduces rows before any exchange, with a partially aggregated hash or sort
aggregate; no operator gathers a station's raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck.functions.columns import epoch_seconds
from velodeck.schema import OBSERVATION_COLUMNS

KEPT_ORDER = ["collected_at", "available_bikes", "available_bike_stands"]


def keyed(obs: DataFrame) -> DataFrame:
    """Rows that carry both a station number and an update time."""
    return obs.where(F.col("number").isNotNull() & F.col("last_update").isNotNull())


def current_rows(obs: DataFrame) -> DataFrame:
    """Every row carrying its station's greatest ``last_update``; ties and repeats kept.

    A first pass finds each station's greatest time, one short row per station, which every task
    gets. The rows are then filtered where they are read, so none is sorted or exchanged.
    """
    rows = keyed(obs)
    newest = rows.groupBy(F.col("number").alias("_number")).agg(F.max("last_update").alias("_newest"))
    return rows.join(F.broadcast(newest), (F.col("number") == F.col("_number")) & (F.col("last_update") == F.col("_newest")), "left_semi")


def last_seen(obs: DataFrame) -> DataFrame:
    """Per non-null station number: greatest update time, as epoch ms and as a timestamp, and rows."""
    return (
        obs.where(F.col("number").isNotNull())
        .groupBy("number")
        .agg(F.max("last_update").alias("max_last_update"), F.count(F.lit(1)).alias("rows"))
        .select(
            "number",
            "max_last_update",
            F.timestamp_millis("max_last_update").alias("last_seen"),
            "rows",
        )
    )


def greatest_per_group(
    df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (nulls lowest).

    The remaining columns break any remaining tie, so the choice is deterministic. This
    is a single aggregate with map-side combining; hot keys collapse before the shuffle.
    """
    columns = columns or [c for c in df.columns]
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(*keys).agg(F.max(packed).alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in columns if c not in keys]
    )


def collapse_polls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Repeated polls of one reading reduced to the reading with its latest poll time.

    Polls resend unchanged readings, so this hash aggregate (fixed-width buffer, combined
    map-side) shrinks the input of the row-choosing aggregate by the repeat factor. Among
    rows equal in every other column the greatest by any order is the latest poll, so
    the choice that follows is unchanged.
    """
    rest = [c for c in columns if c != "collected_at"]
    return df.groupBy(*rest).agg(F.max("collected_at").alias("collected_at")).select(*columns)


def kept_readings(obs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One reading per (number, last_update): greatest (collected_at, bikes, free), nulls lowest.

    Rows still tied are told apart by the other requested ``columns`` (default all), in
    column order, so the result is deterministic while the scan reads only the columns
    the caller needs. Adds ``t`` = ``last_update`` in whole seconds.
    """
    columns = columns or OBSERVATION_COLUMNS
    rows = collapse_polls(keyed(obs), columns)
    out = greatest_per_group(rows, ["number", "last_update"], KEPT_ORDER, columns)
    return out.withColumn("t", epoch_seconds(F.col("last_update")))


def latest_per_station(obs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per station with an update time: greatest (last_update, collected_at, bikes, free).

    Remaining ties are told apart by the other requested ``columns``, as for ``kept_readings``.
    """
    columns = columns or OBSERVATION_COLUMNS
    rows = collapse_polls(keyed(obs), columns)
    return greatest_per_group(rows, ["number"], ["last_update"] + KEPT_ORDER, columns)
