"""Landed JSON lines, topic records and poll responses turned into observations.

All functions take and return DataFrames, batch or streaming: parsing, typing and the
split between accepted and rejected rows are column expressions evaluated per row, so
the work spreads over every partition of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck import settings
from velodeck.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from velodeck.sources.decode import (
    FIELD_KINDS,
    fields_ok,
    is_object,
    kind_columns,
    message_reason,
    observation_fields,
    parse,
    text_reason,
    trimmed,
)

ELEMENT_KINDS = [(n, k) for n, k in FIELD_KINDS if n != "collected_at"]


def _decoded(df: DataFrame, text, v, reason) -> DataFrame:
    """``df`` with ``reason`` and the typed observation fields of ``text``.

    The text is parsed once into a variant ``_v`` whose JSON types decide ``reason``, and
    once by ``from_json`` into the typed fields: for an accepted text every present field
    already has its JSON type, so the two parsers agree on its values, and ``from_json``
    reads all fields in one pass. Reason and fields come out of a one-row ``inline``
    generator, so a later filter on ``reason`` stays above it instead of being pushed down
    and re-deriving the variant for every field it checks.
    """
    parsed = df.withColumn("_v", v).withColumn("_j", F.from_json(trimmed(text), OBSERVATION_SCHEMA))
    typed = parsed.select("*", *kind_columns(F.col("_v")))
    fields = [F.col(f"_j.{c}").alias(c) for c in OBSERVATION_COLUMNS]
    packed = F.array(F.struct(reason(F.col("_v")).alias("reason"), *fields))
    return typed.select(*df.columns, F.inline(packed))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with ``reason`` (null for accepted lines) and the typed fields.

    ``lines`` has a string column ``value``; other columns are kept.
    """
    return _decoded(lines, F.col("value"), parse(F.col("value")), lambda v: text_reason(F.col("value"), v))


def parse_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted lines as typed observations, preceded by the ``keep`` columns."""
    keep = ["file_name", "line_no"] if keep is None else keep
    return classify_lines(lines).where(F.col("reason").isNull()).select(*keep, *OBSERVATION_COLUMNS)


def quarantine_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rejected lines, unchanged, with the reason each one was rejected."""
    keep = ["file_name", "line_no"] if keep is None else keep
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def classify_messages(records: DataFrame) -> DataFrame:
    """Topic records with ``reason`` (null for accepted messages) and the typed fields.

    ``records`` has the columns of a topic source: ``value`` binary, ``partition``,
    ``offset``, ``timestamp`` and so on; they are all kept.
    """
    text = F.col("value").cast("string")
    return _decoded(
        records,
        text,
        F.when(F.is_valid_utf8(text), parse(text)),
        lambda v: message_reason(F.col("value"), v),
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Accepted messages as observations, with their partition and offset."""
    return classify_messages(records).where(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS, "partition", "offset")


def _elements(snapshots: DataFrame) -> DataFrame:
    arr = F.try_variant_get(parse(F.col("payload")), "$", "array<variant>")
    return snapshots.select("snapshot_id", "collected_at", F.posexplode(arr).alias("element_index", "_e"))


def explode_snapshots(snapshots: DataFrame) -> DataFrame:
    """One observation per well-typed object element of each usable poll response.

    ``snapshots`` has ``snapshot_id``, ``collected_at`` and ``payload`` (a JSON array of
    stations). Each element is stamped with its response's ``collected_at``; unusable
    payloads and bad elements give no rows.
    """
    elements = _elements(snapshots)
    elements = elements.select("*", *kind_columns(F.col("_e"), ELEMENT_KINDS))
    e = F.col("_e")
    packed = F.array(
        F.struct(
            (is_object(e) & fields_ok(e, ELEMENT_KINDS)).alias("_ok"),
            *observation_fields(e, ELEMENT_KINDS),
        )
    )
    rows = elements.select("snapshot_id", "element_index", "collected_at", F.inline(packed)).where(F.col("_ok"))
    return rows.select(
        "snapshot_id",
        F.col("element_index").cast("int").alias("element_index"),
        *OBSERVATION_COLUMNS,
    )


def snapshot_station_counts(snapshots: DataFrame) -> DataFrame:
    """Per poll response: usable or not, element count, distinct stations and repeats."""
    arr = F.try_variant_get(parse(F.col("payload")), "$", "array<variant>")

    def station(e):
        n = F.when(
            is_object(e) & (F.schema_of_variant(F.variant_get(e, "$.number", "variant")) == F.lit("BIGINT")),
            F.try_variant_get(e, "$.number", "int"),
        )
        return n

    numbers = F.filter(F.transform(arr, station), lambda x: x.isNotNull())
    elements = F.size(arr)
    stations = F.size(F.array_distinct(numbers))
    usable = arr.isNotNull()
    return snapshots.select(
        "snapshot_id",
        "collected_at",
        usable.alias("usable"),
        F.when(usable, elements).cast("int").alias("elements"),
        F.when(usable, stations).cast("int").alias("stations"),
        F.when(usable, elements - stations).cast("int").alias("repeated"),
    )


def unusable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Poll responses whose payload is not a JSON array (error objects, torn uploads)."""
    return snapshot_station_counts(snapshots).where(~F.col("usable"))


def repeated_messages(records: DataFrame) -> DataFrame:
    """Message values sent more than once to the same partition (at-least-once retries)."""
    agg = records.where(F.col("value").isNotNull()).groupBy("partition", "value").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.where(F.col("copies") > 1).select("partition", "first_offset", "last_offset", "copies")


def late_messages(records: DataFrame, limit: int = settings.LATE_MESSAGE_SECONDS) -> DataFrame:
    """Accepted messages appended more than ``limit`` seconds after their poll."""
    msgs = classify_messages(records).where(F.col("reason").isNull() & F.col("collected_at").isNotNull())
    delay = F.unix_millis(F.col("timestamp")) - F.col("collected_at") * F.lit(1000)
    return msgs.select("partition", "offset", "collected_at", delay.alias("delay_ms")).where(
        F.col("delay_ms") > F.lit(int(limit) * 1000)
    )
