"""Empty-station alerts from a stream of observations, independent of arrival order.

A station becomes empty at a kept reading (one per station and update time, the greatest
by poll time, bikes and free docks) with no bike whose previous kept reading, by update
time, had some. A reading that arrives late can insert itself between two readings and
move or cancel an alert that was already emitted, so the sink is a change log, which
``current_alerts`` folds into the alerts that hold now.

State is kept by station and day of the update time, so a batch rewrites only the days it
touches, however long a station's history is. It holds the day's kept readings as sorted arrays
(update time, poll time, bikes, free docks), and alerts are recomputed only at changed readings
and their successors. A day's first reading follows the last one of an earlier day, which is
another state's. Each day therefore also logs its first and last reading whenever they change,
and the fold compares neighbouring days.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from velodeck.operators.current import keyed
from velodeck.operators.sequence import DAY

STATE_SCHEMA = "lu array<bigint>, ca array<double>, b array<double>, f array<double>, seq bigint"
#: A change of an alert, or, where ``end_update`` is not null, a day's first (``last_update``,
#: ``first_bikes``) and last reading. ``seq`` numbers the rows of a station's day.
CHANGE_SCHEMA = (
    "number int, last_update bigint, previous_update bigint, previous_bikes int, active boolean, seq bigint, "
    "day bigint, first_bikes int, end_update bigint, end_bikes int"
)
CHANGE_TYPES = {
    "number": "int32", "last_update": "int64", "previous_update": "Int64", "previous_bikes": "Int32", "active": bool, "seq": "int64",
    "day": "int64", "first_bikes": "Int32", "end_update": "Int64", "end_bikes": "Int32",
}
ALERT_COLUMNS = ["number", "last_update", "previous_update", "previous_bikes"]


def _kept(lu, ca, b, f):
    """Sort readings by update time and keep, per update time, the greatest (ca, b, f), nulls lowest."""
    if len(lu) == 0:
        return lu, ca, b, f
    low = -np.inf
    order = np.lexsort((np.nan_to_num(f, nan=low), np.nan_to_num(b, nan=low), np.nan_to_num(ca, nan=low), lu))
    lu, ca, b, f = lu[order], ca[order], b[order], f[order]
    last = np.r_[lu[1:] != lu[:-1], True]
    return lu[last], ca[last], b[last], f[last]


def _alert_at(lu, b, i):
    """(active, previous_update, previous_bikes) of the alert at index ``i``."""
    if i <= 0 or i >= len(lu):
        return False, None, None
    prev_b = b[i - 1]
    active = bool(b[i] == 0 and not np.isnan(prev_b) and prev_b > 0)
    return active, int(lu[i - 1]), _count(prev_b)


def _count(bikes):
    return None if np.isnan(bikes) else int(bikes)


def _edges(lu, b):
    """First and last reading of a day: update time and bikes of each."""
    return (int(lu[0]), _count(b[0]), int(lu[-1]), _count(b[-1])) if len(lu) else None


def _step(key, batches, state):
    number, day = map(int, key)
    if state.exists:
        lu0, ca0, b0, f0, seq = state.get
        old = (np.array(lu0, dtype=np.int64), np.array(ca0, dtype=float), np.array(b0, dtype=float), np.array(f0, dtype=float))
    else:
        old, seq = (np.array([], dtype=np.int64), np.array([]), np.array([]), np.array([])), 0
    new = pd.concat(list(batches), ignore_index=True)
    merged = _kept(
        np.concatenate([old[0], new["last_update"].to_numpy(dtype=np.int64)]),
        np.concatenate([old[1], new["collected_at"].to_numpy(dtype=float, na_value=np.nan)]),
        np.concatenate([old[2], new["available_bikes"].to_numpy(dtype=float, na_value=np.nan)]),
        np.concatenate([old[3], new["available_bike_stands"].to_numpy(dtype=float, na_value=np.nan)]),
    )
    lu, ca, b, f = merged
    # Readings whose kept values changed: new update times, or a greater reading for an old one.
    pos_old = np.searchsorted(old[0], lu)
    found = (pos_old < len(old[0])) & (old[0][np.minimum(pos_old, max(len(old[0]) - 1, 0))] == lu) if len(old[0]) else np.zeros(len(lu), bool)
    same = np.zeros(len(lu), dtype=bool)
    if len(old[0]):
        j = pos_old[found]
        same[found] = (np.nan_to_num(old[1][j], nan=-1) == np.nan_to_num(ca[found], nan=-1)) & (
            np.nan_to_num(old[2][j], nan=-1) == np.nan_to_num(b[found], nan=-1)
        ) & (np.nan_to_num(old[3][j], nan=-1) == np.nan_to_num(f[found], nan=-1))
    changed = np.flatnonzero(~same)
    touched = np.unique(np.concatenate([changed, changed + 1]))
    touched = touched[touched < len(lu)]
    rows = []
    for i in touched:
        now = _alert_at(lu, b, i)
        if found[i]:
            before = _alert_at(old[0], old[2], pos_old[i])
        else:
            before = (False, None, None)
        if now != before and (now[0] or before[0]):
            seq += 1
            rows.append((number, int(lu[i]), now[1], now[2], now[0], seq, day, None, None, None))
    edges = _edges(lu, b)
    if edges != _edges(old[0], old[2]):
        seq += 1
        first, first_bikes, end, end_bikes = edges
        rows.append((number, first, None, None, False, seq, day, first_bikes, end, end_bikes))
    state.update((lu.tolist(), ca.tolist(), b.tolist(), f.tolist(), seq))
    yield pd.DataFrame(rows, columns=list(CHANGE_TYPES)).astype(CHANGE_TYPES)


def alert_changes(stream: DataFrame) -> DataFrame:
    """The change log of empty-station alerts of a stream of observations.

    The Python step for a station's day is shipped by value, so executors need numpy and pandas
    but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    readings = keyed(stream).select("number", "last_update", "collected_at", "available_bikes", "available_bike_stands")
    return readings.withColumn("day", F.floor(F.col("last_update") / (1000 * DAY))).groupBy("number", "day").applyInPandasWithState(
        _step, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def empty_alert_stream(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append alert changes to a Parquet sink; the checkpoint keeps the state of every station's days."""
    return (
        alert_changes(stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def _latest(log: DataFrame, *key: str) -> DataFrame:
    """The last row of the log for each key."""
    newest = Window.partitionBy(*key).orderBy(F.col("seq").desc())
    return log.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r")


def current_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts that hold after every change in the log.

    Within a day these are the last changes that are active. The first reading of a day is
    compared with the last one of the station's day before, of which the log has one row a day.
    """
    log = spark.read.schema(CHANGE_SCHEMA).parquet(sink)
    within = _latest(log.where("end_update IS NULL"), "number", "last_update").where("active")
    days, before = _latest(log.where("end_update IS NOT NULL"), "number", "day"), Window.partitionBy("number").orderBy("day")
    days = days.select(
        "number", "last_update", "first_bikes",
        F.lag("end_update").over(before).alias("previous_update"), F.lag("end_bikes").over(before).alias("previous_bikes"),
    )
    return within.select(*ALERT_COLUMNS).unionByName(days.where("first_bikes = 0 AND previous_bikes > 0").select(*ALERT_COLUMNS))


def empty_alerts(obs: DataFrame) -> DataFrame:
    """The same alerts computed over a whole table at once."""
    from velodeck.operators.current import kept_readings
    from velodeck.operators.sequence import with_previous

    kept = kept_readings(obs, ["number", "last_update", "collected_at", "available_bikes", "available_bike_stands"])
    rows = with_previous(kept, ["available_bikes"])
    alert = (F.col("available_bikes") == 0) & (F.col("prev_available_bikes") > 0)
    return rows.where(alert).select(
        "number",
        "last_update",
        F.col("prev_last_update").alias("previous_update"),
        F.col("prev_available_bikes").alias("previous_bikes"),
    )
