"""Sending observations to a topic, and the counts of what each poll sent.

Where messages go is a ``Topic``: a function that takes messages (``key``, ``value``, ``topic`` and any
columns that describe them) and the name of the batch, sends them, and returns them as sent. Sending a
batch again under its name must not add messages where the topic can tell.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.schema import OBSERVATION_COLUMNS
from velodeck.sources.decode import is_object, parse

Topic = Callable[[DataFrame, str], DataFrame]


def file_topic(path: str) -> Topic:
    """A topic kept as Parquet files below ``path``, one folder per batch; a batch sent again replaces itself."""

    def send(messages: DataFrame, batch: str) -> DataFrame:
        folder = f"{path.rstrip('/')}/{batch}"
        messages.write.mode("overwrite").parquet(folder)
        return messages.sparkSession.read.schema(messages.schema).parquet(folder)

    return send


def kafka_topic(bootstrap_servers: str) -> Topic:
    """A topic of a message broker (needs the Kafka connector). A batch sent again arrives again."""

    def send(messages: DataFrame, batch: str) -> DataFrame:
        messages.select("key", "value", "topic").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
        return messages

    return send


def encode_messages(obs: DataFrame, topic: str = settings.FEED_TOPIC) -> DataFrame:
    """One unkeyed message per observation: UTF-8 JSON with nulls written as ``null``."""
    body = F.to_json(F.struct(*[F.col(c) for c in OBSERVATION_COLUMNS]), {"ignoreNullFields": "false"})
    return obs.select(F.lit(None).cast("binary").alias("key"), F.encode(body, "UTF-8").alias("value"), F.lit(topic).alias("topic"))


def publish_observations(obs: DataFrame, send: Topic, report: str, batch: str = "all") -> DataFrame:
    """Send one message per observation and return the messages.

    ``report`` gets a table with the number of ``messages`` of each poll (``collected_at``).
    """
    sent = send(encode_messages(obs), batch)
    counts = obs.groupBy("collected_at").agg(F.count(F.lit(1)).alias("messages"))
    counts.write.mode("overwrite").parquet(f"{report.rstrip('/')}/{batch}")
    return sent


def poll_elements(snapshots: DataFrame) -> DataFrame:
    """``snapshots`` with ``elements``, the values of its JSON array; null if the payload is anything else."""
    return snapshots.withColumn("elements", F.try_variant_get(parse(F.col("payload")), "$", "array<variant>"))


def poll_messages(polls: DataFrame, topic: str = settings.FEED_TOPIC) -> DataFrame:
    """One unkeyed message per JSON object in a poll's ``elements``, with its ``snapshot_id``.

    The object gets the poll's ``collected_at``; all its other fields stay, unknown ones included.
    """
    each = polls.select("snapshot_id", "collected_at", F.explode("elements").alias("e")).where(is_object(F.col("e")))
    fields = F.map_filter(F.try_variant_get("e", "$", "map<string,variant>"), lambda name, _: name != "collected_at")
    stamped = F.map_concat(fields, F.create_map(F.lit("collected_at"), F.col("collected_at").cast("variant")))
    body = F.to_json(stamped, {"ignoreNullFields": "false"})
    return each.select("snapshot_id", F.lit(None).cast("binary").alias("key"), F.encode(body, "UTF-8").alias("value"), F.lit(topic).alias("topic"))
