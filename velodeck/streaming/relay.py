"""The live feed in one stream: polls to messages, messages to the raw history, counts per poll.

Every micro-batch writes folders named after the checkpoint and the batch, so one that is repeated
after a failure replaces what it wrote, and no poll is lost or counted twice. A message broker
may get such a batch's messages again; the history and the report don't.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velodeck.schema import OBSERVATION_COLUMNS
from velodeck.sources.feeds import classify_messages
from velodeck.sources.topics import Topic, poll_elements, poll_messages
from velodeck.streaming.landing import batch_folder

log = logging.getLogger(__name__)


def relay_polls(snapshots: DataFrame, send: Topic, raw: str, report: str, checkpoint: str) -> StreamingQuery:
    """Send every station of each landed poll as a message, and land the messages that are observations.

    Landed observations are appended to ``raw`` as JSON lines. ``report`` gets one row per poll:
    ``snapshot_id``, ``collected_at``, whether it ``failed`` (its payload isn't one JSON array), and the
    messages ``sent`` and ``landed``. Failed polls are logged and skipped. The query ends when
    all polls present at its start are relayed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(batch, checkpoint, batch_id)
        polls = poll_elements(batch)
        sent = classify_messages(send(poll_messages(polls), folder))
        landed = F.col("reason").isNull()
        # The history is written from the same decoded rows that the counts come from.
        lines = sent.where(landed).select("snapshot_id", *OBSERVATION_COLUMNS)
        lines.write.mode("overwrite").json(f"{raw.rstrip('/')}/{folder}")
        counts = sent.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("sent"), F.count_if(landed).alias("landed"))
        known = polls.select("snapshot_id", "collected_at", F.col("elements").isNull().alias("failed")).join(counts, "snapshot_id", "left")
        path = f"{report.rstrip('/')}/{folder}"
        known.fillna(0, ["sent", "landed"]).write.mode("overwrite").parquet(path)
        failed = batch.sparkSession.read.parquet(path).where("failed").count()
        if failed:
            log.warning("batch %d: skipped %d failed polls", batch_id, failed)

    return snapshots.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def relay_report(spark: SparkSession, report: str) -> DataFrame:
    """The rows that ``relay_polls`` reported, over all its batches."""
    return spark.read.option("recursiveFileLookup", "true").parquet(report)
