"""The data lake: raw JSON-lines history, stored job results and their SQL tables.

Layout below a lake root::

    <raw>/...                       raw history: UTF-8 JSON lines, any depth of folders
    <lake>/load_metrics/            headerless tab-separated job results
    <lake>/anomalies/
    <lake>/horaire_quartier/
    <lake>/heatmap/

The raw history is read back strictly (blank, torn and wrongly typed lines skipped), so
it can also hold files landed by other writers.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velodeck.functions.columns import calendar_day
from velodeck.plans import jobs
from velodeck.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, RESULT_SCHEMAS
from velodeck.session import session_settings
from velodeck.sources.feeds import classify_lines

log = logging.getLogger(__name__)

RAW_TABLE = "raw_stations"
LINES_PER_FILE = 1_000_000
#: Days that a task of ``compact_raw_history`` writes side by side, and the bytes each may hold in memory.
OPEN_DAYS, DAY_BYTES = 64, 8 << 20


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file below ``path``, with its file name."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(F.input_file_name().alias("file_name"), "value")
    )


def read_observations_json(spark: SparkSession, path: str) -> DataFrame:
    """Typed observations of the raw JSON-lines history; bad lines are skipped."""
    lines = read_raw_lines(spark, path)
    return classify_lines(lines).where(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS)


def skipped_line_counts(spark: SparkSession, path: str) -> DataFrame:
    """How many raw lines were skipped, by reason."""
    lines = read_raw_lines(spark, path)
    return classify_lines(lines).where(F.col("reason").isNotNull()).groupBy("reason").count()


def append_json_lines(df: DataFrame, path: str) -> None:
    """Append rows as UTF-8 JSON lines; accents are written as they are, not escaped.

    Files are compressed, since field names and station texts repeat in every line. A compressed file is
    read by one task, so each holds a bounded number of lines.
    """
    out = df.write.mode("append").option("encoding", "UTF-8").option("compression", "gzip")
    out.option("maxRecordsPerFile", LINES_PER_FILE).json(path)


def _formatted(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(F.format_string("%.2f", F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_result_tsv(df: DataFrame, path: str) -> None:
    """Write a job result as headerless, unquoted tab-separated text; doubles get two decimals."""
    (
        _formatted(df)
        .write.mode("overwrite")
        .option("sep", "\t")
        .option("header", "false")
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_result_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed scan of a stored job result."""
    return spark.read.schema(schema).option("sep", "\t").option("header", "false").option("quote", "").csv(path)


TYPED_HISTORY = "observations"


def write_typed_history(spark: SparkSession, raw: str, path: str) -> DataFrame:
    """Parse the raw history once into a typed Parquet copy at ``path`` and read it back.

    Later jobs scan the copy column by column instead of re-parsing JSON, and its lineage
    starts at the written files.
    """
    read_observations_json(spark, raw).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_lake_jobs(spark: SparkSession, raw: str, zones: DataFrame, lake: str, as_of: int, tz: str = "UTC") -> dict:
    """Run the four jobs over the raw history and store their results below ``lake``.

    The raw history is parsed once into a typed columnar copy (``<lake>/observations``);
    the jobs read it with pruned columns. Returns the result folder of each table.
    """
    obs = write_typed_history(spark, raw, f"{lake.rstrip('/')}/{TYPED_HISTORY}")
    return store_results(obs, zones, lake, as_of, tz)


def store_results(obs: DataFrame, zones: DataFrame, lake: str, as_of: int, tz: str = "UTC") -> dict:
    """Run the four jobs over ``obs`` and store their results; the folder of each table."""
    results = {
        "load_metrics": jobs.station_load_metrics(obs),
        "anomalies": jobs.station_anomalies(obs, as_of),
        "horaire_quartier": jobs.hourly_zone_load(obs, zones, tz),
        "heatmap": jobs.zone_revenue_heatmap(obs, zones),
    }
    paths = {}
    for name, df in results.items():
        paths[name] = f"{lake.rstrip('/')}/{name}"
        write_result_tsv(df, paths[name])
    return paths


def store_lines(lines: DataFrame, path: str) -> DataFrame:
    """Parse landed lines once into a typed columnar copy at ``path``; the stored rows.

    ``lines`` has ``file_name``, ``line_no`` and ``value``. Observations lie under ``accepted=true``, and under
    ``accepted=false`` the rejected lines with their reason. How many lines were read and skipped is logged.
    """
    spark, accepted = lines.sparkSession, F.col("reason").isNull()
    parsed = classify_lines(lines.select("file_name", "line_no", "value")).withColumn("value", F.when(~accepted, F.col("value")))
    parsed.withColumn("accepted", accepted).write.mode("overwrite").partitionBy("accepted").parquet(path)
    stored = spark.read.schema(parsed.schema.add("accepted", "boolean")).parquet(path)
    read, skipped = stored.agg(F.count(F.lit(1)), F.count_if(~F.col("accepted"))).first()
    log.info("%d lines read, %d skipped", read, skipped)
    return stored


def rebuild_results(spark: SparkSession, lines: DataFrame, zones: DataFrame, lake: str, as_of: int, tz: str = "UTC") -> DataFrame:
    """The nightly job: landed JSON lines to the four stored results; their stored lines by table.

    ``store_lines`` parses them into ``<lake>/lines``. Each result is written as tab-separated text and
    can be queried as a view of its table's name.
    """
    stored = store_lines(lines, f"{lake.rstrip('/')}/lines")
    paths = store_results(stored.where("accepted").select(*OBSERVATION_COLUMNS), zones, lake, as_of, tz)
    written = []
    for name, folder in paths.items():
        read_result_tsv(spark, folder, RESULT_SCHEMAS[name]).createOrReplaceTempView(name)
        written.append(spark.read.text(folder).select(F.lit(name).alias("table_name"), F.col("value").alias("line")))
    return reduce(DataFrame.unionByName, written)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_lake_tables(spark: SparkSession, lake: str, database: str = "velodeck") -> DataFrame:
    """Expose the raw history and the four results of ``run_lake_jobs`` as tables of ``database``, if absent.

    The history is its typed copy, so torn and wrongly typed lines add no rows. Registration is idempotent: existing tables are left as they are. Returns one row
    per table with the number of rows a full scan returns.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if not spark.catalog.tableExists(f"{database}.{RAW_TABLE}"):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{RAW_TABLE}` ({_ddl(OBSERVATION_SCHEMA)}) "
            f"USING parquet LOCATION '{lake.rstrip('/')}/{TYPED_HISTORY}'"
        )
    for name, schema in RESULT_SCHEMAS.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) "
                f"USING csv OPTIONS (sep '\\t', header 'false', quote '') LOCATION '{lake.rstrip('/')}/{name}'"
            )
    counts = [
        spark.table(f"`{database}`.`{t}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in [RAW_TABLE, *RESULT_SCHEMAS]
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def compact_raw_history(obs: DataFrame, path: str, tz: str = "UTC") -> None:
    """Append observations to a Parquet table partitioned by collection date.

    Appending writes only the new rows; readers prune partitions on ``collection_date``. A task keeps
    a file open for each day it meets, so rows are written as they are read. Only past ``OPEN_DAYS``
    days in one task are the rest of its rows sorted by day.
    """
    out = obs.select(*OBSERVATION_COLUMNS, calendar_day(F.col("collected_at"), tz).alias("collection_date"))
    with session_settings(obs.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": OPEN_DAYS}):
        out.write.mode("append").option("parquet.block.size", DAY_BYTES).partitionBy("collection_date").parquet(path)


def read_compacted_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*OBSERVATION_COLUMNS, "collection_date")
