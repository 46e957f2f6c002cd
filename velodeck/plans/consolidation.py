"""One complete history from every landed copy of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck.schema import OBSERVATION_COLUMNS
from velodeck.session import session_settings

_FLAT = [c for c in OBSERVATION_COLUMNS if c not in ("position", "collected_at")]
FIELDS = [*_FLAT, "lat", "lng", "collected_at"]
#: Stored bytes that one task reads. Readings take some fifty times as much room in a task's table of counts.
TASK_BYTES = 8 << 20


def consolidate_history(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct observation, with how many times each source holds it.

    ``sources`` maps the name of a count column to observations. Observations are the same when
    all fields agree, a null like another null, and a missing position like one without
    coordinates. Copies are counted where they are read, so repeats never travel.
    """
    parts = []
    for name, obs in sources.items():
        flat = obs.select(*_FLAT, F.col("position.lat").alias("lat"), F.col("position.lng").alias("lng"), "collected_at")
        parts.append(flat.select("*", *[F.lit(int(name == other)).cast("long").alias(other) for other in sources]))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy(*FIELDS).agg(*[F.sum(name).alias(name) for name in sources])


def store_history(sources: dict[str, DataFrame], path: str) -> None:
    """Write ``consolidate_history`` of ``sources`` as a table at ``path``.

    Tasks read small parts of the stored tables, as each keeps its different observations in memory.
    """
    history = consolidate_history(sources)
    with session_settings(history.sparkSession, {"spark.sql.files.maxPartitionBytes": TASK_BYTES}):
        history.write.parquet(path)
