"""Reading the stored tables of a data folder, and work folders for jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from velodeck.schema import OBSERVATION_COLUMNS

OBSERVATIONS = "station_readings"
FEED_LINES = "feed_lines"
FEED_MESSAGES = "feed_messages"
FEED_SNAPSHOTS = "feed_snapshots"
ZONE_BOXES = "zone_boxes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Path pattern a file stream reads a stored table from: one file or a folder of files.

    A pattern (rather than the plain path) lets the stream source accept a table stored
    as a single file as well as a folder that later files are added to.
    """
    return f"{table_path(folder, name)}*"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored Parquet table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """The typed observation history, in the observation column order."""
    return read_table(spark, folder, OBSERVATIONS).select(*OBSERVATION_COLUMNS)


def zone_boxes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ZONE_BOXES)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that land files or keep streaming checkpoints write below it, so every executor
    and a restarted driver see the same files.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.split("[")[0] == "local":
        # A single-machine session may keep its checkpoints in a fresh local folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="velodeck-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/velodeck/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed into the shared checkpoint folder: steps after it start from its files."""
    sc = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()
