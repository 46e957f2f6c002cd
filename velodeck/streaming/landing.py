"""Landing jobs: topic records and poll responses appended to the raw history.

Each micro-batch is written by ``foreachBatch`` into a folder named after the checkpoint's
own id and the batch id, in overwrite mode. A batch that is replayed after a failure (Spark
replays the same offsets for the same batch id) therefore rewrites the same folder, so every
accepted message lands exactly once even though ``foreachBatch`` itself is at-least-once. A
new checkpoint has a new id, so it adds to the history and never touches what landed before.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from velodeck.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, TOPIC_RECORD_SCHEMA
from velodeck.sources.feeds import classify_messages, explode_snapshots, snapshot_station_counts

log = logging.getLogger(__name__)

# Files in one micro-batch at most, so that a backlog is drained in batches of bounded size.
FILES_PER_BATCH = 100

SNAPSHOT_SCHEMA = "snapshot_id bigint, collected_at bigint, payload string"


def topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """The topic from its earliest offset (needs the Kafka connector on the classpath).

    ``max_offsets_per_trigger`` bounds each micro-batch, so draining a long backlog runs
    as a series of batches of known size.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Topic records landed as Parquet files (the topic source's columns), as a stream."""
    return spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def snapshot_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Landed poll responses (``snapshot_id``, ``collected_at``, ``payload``) as a stream."""
    return spark.readStream.schema(SNAPSHOT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def batch_folder(batch: DataFrame, checkpoint: str, batch_id: int) -> str:
    """The batch's folder below each output: unique to the checkpoint, the same on a replay."""
    metadata = batch.sparkSession.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return f"landing={json.loads(metadata)['id']}/batch={batch_id:012d}"


def _below(root: str, folder: str) -> str:
    return f"{root.rstrip('/')}/{folder}"


def land_messages(
    records: DataFrame,
    raw: str,
    quarantine: str,
    checkpoint: str,
    progress: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Decode topic records and append accepted observations to the raw history.

    Accepted rows are written as JSON lines (the thirteen fields plus ``partition`` and
    ``offset``); rejected ones go to ``quarantine`` with their raw bytes and reason; an
    optional ``progress`` table gets one row per batch. With ``available_now`` the query
    drains the backlog present at start and stops.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(batch, checkpoint, batch_id)
        classified = classify_messages(batch).persist()
        try:
            accepted = classified.where(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS, "partition", "offset")
            accepted.write.mode("overwrite").json(_below(raw, folder))
            rejected = classified.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
            rejected.write.mode("overwrite").parquet(_below(quarantine, folder))
            if progress:
                counts = classified.agg(
                    F.count(F.lit(1)).alias("arrived"),
                    F.count_if(F.col("reason").isNull()).alias("accepted"),
                    F.count_if(F.col("reason").isNotNull()).alias("rejected"),
                    F.min("offset").alias("first_offset"),
                    F.max("offset").alias("last_offset"),
                )
                counts.select(F.lit(batch_id).cast("long").alias("batch_id"), "*").write.mode("overwrite").parquet(
                    _below(progress, folder)
                )
        finally:
            classified.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def landed_messages(spark: SparkSession, raw: str) -> DataFrame:
    """Observations landed by ``land_messages``, with their partition and offset."""
    schema = T.StructType(
        OBSERVATION_SCHEMA.fields + [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    )
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(raw)


def ingest_snapshots(
    snapshots: DataFrame,
    raw: str,
    failed: str,
    checkpoint: str,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Explode landed poll responses into observations appended to the raw history.

    One micro-batch per ``interval`` of processing time. Unusable responses (error
    objects, torn arrays) are logged, stored in ``failed`` and skipped; they never stop
    the stream.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(batch, checkpoint, batch_id)
        batch = batch.persist()
        try:
            explode_snapshots(batch).write.mode("overwrite").json(_below(raw, folder))
            bad = snapshot_station_counts(batch).where(~F.col("usable")).select("snapshot_id", "collected_at")
            bad.write.mode("overwrite").parquet(_below(failed, folder))
            n_bad = bad.count()
            if n_bad:
                log.warning("batch %d: skipped %d unusable poll responses", batch_id, n_bad)
        finally:
            batch.unpersist()

    return (
        snapshots.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def landed_snapshots(spark: SparkSession, raw: str) -> DataFrame:
    """Observations landed by ``ingest_snapshots``, with snapshot id and element index."""
    schema = T.StructType(
        OBSERVATION_SCHEMA.fields
        + [T.StructField("snapshot_id", T.LongType()), T.StructField("element_index", T.IntegerType())]
    )
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").json(raw)
    return df.select("snapshot_id", "element_index", *OBSERVATION_COLUMNS)
