"""Physical plans: built-in expressions only, pruned scans, one exchange per job."""

import inspect

import pytest

from velodeck import runs

from samples import sample

BATCH = [
    n
    for n, f in inspect.getmembers(runs, inspect.isfunction)
    if f.__module__ == "velodeck.runs" and not n.startswith("_")
    and not n.endswith("_stream") and n not in {"land_feed_messages", "compact_raw_history"}
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_evaluation(spark, name):
    text = plan(getattr(runs, name)(spark, sample("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("name", ["station_load_metrics", "station_anomalies", "zone_revenue_heatmap"])
def test_jobs_shuffle_once(spark, name):
    text = plan(getattr(runs, name)(spark, sample("sf0.001")))
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("FileScan parquet") == 1


def test_percentile_job_counts_levels_before_ranking(spark):
    text = plan(runs.hourly_zone_load(spark, sample("sf0.001")))
    assert text.count("FileScan parquet") == 1
    assert text.count("Exchange hashpartitioning") == 2
    assert "ObjectHashAggregate" not in text and "SortAggregate" not in text


def test_scan_reads_only_needed_columns(spark):
    spark.catalog.clearCache()
    text = plan(runs.station_load_metrics(spark, sample("sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "name" not in scan.split("ReadSchema")[1] and "address" not in scan


@pytest.mark.parametrize("name", ["current_state", "largest_empty_stations", "stale_or_empty_stations", "metadata_completeness"])
def test_current_rows_scan_once_and_limit_before_the_exchange(spark, name):
    """Every column is scanned once, and only greatest times are exchanged, one per station and task."""
    text = plan(getattr(runs, name)(spark, sample("sf0.001")))
    assert text.count("FileScan parquet") == 2 and "Window" not in text
    assert text.count("BroadcastHashJoin") == 1 and "SortMergeJoin" not in text
    # Below the join: the rows themselves, and one exchange of greatest times.
    rows, times = text[text.index("BroadcastHashJoin") :].split("BroadcastExchange")
    assert "Sort" not in rows and "Exchange" not in rows
    assert "Sort" not in times and times.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["availability_trend", "empty_streaks", "station_status_changes", "zone_investment"])
def test_sequence_queries_do_not_read_text_columns(spark, name):
    spark.catalog.clearCache()
    text = plan(getattr(runs, name)(spark, sample("sf0.001")))
    for line in text.splitlines():
        if "FileScan parquet" in line and "station_readings" in line:
            schema = line.split("ReadSchema:")[1]
            assert "name:" not in schema and "address:" not in schema and "contract_name" not in schema
