"""Lake round trips: raw JSON lines, stored results, registered tables, compacted history."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from velodeck.plans import jobs
from velodeck.schema import LOAD_METRICS_SCHEMA
from velodeck.sources import lake

from fixture import AS_OF, observations, zones


def scratch():
    return tempfile.mkdtemp(prefix="velodeck-test-", dir="/tmp")


def test_json_lines_round_trip_skips_bad_lines(spark):
    obs = observations(spark)
    raw = f"{scratch()}/raw"
    lake.append_json_lines(obs, f"{raw}/a")
    # Made-up damaged lines landed beside the good ones.
    spark.createDataFrame([("",), ("{torn",), ("null",), ('{"number": "7"}',)], "value string").write.text(f"{raw}/b")
    back = lake.read_observations_json(spark, raw)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, obs.collect()))
    skipped = {r.reason: r["count"] for r in lake.skipped_line_counts(spark, raw).collect()}
    assert skipped == {"blank": 1, "malformed": 1, "not_object": 1, "bad_type": 1}


def test_json_lines_are_compressed_in_files_of_bounded_length(spark, monkeypatch):
    monkeypatch.setattr(lake, "LINES_PER_FILE", 5)
    path = f"{scratch()}/raw"
    lake.append_json_lines(observations(spark).coalesce(1), path)
    files = [spark.read.text(str(f)).count() for f in Path(path).glob("part-*.json.gz")]
    assert sum(files) == 12 and max(files) == 5 and not list(Path(path).glob("part-*.json"))


def test_result_tsv_round_trip(spark):
    result = jobs.station_load_metrics(observations(spark))
    path = f"{scratch()}/load_metrics"
    lake.write_result_tsv(result, path)
    text = sorted(r.value for r in spark.read.text(path).collect())
    assert text[0] == "101\t0.44\t0.21\t4/4"
    back = lake.read_result_tsv(spark, path, LOAD_METRICS_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, result.collect()))


def test_register_is_idempotent(spark):
    work = scratch()
    lake.append_json_lines(observations(spark), f"{work}/raw/a")
    spark.createDataFrame([('{"number": 1, "avail',), ("",)], "value string").write.text(f"{work}/raw/torn")
    paths = lake.run_lake_jobs(spark, f"{work}/raw", zones(spark), f"{work}/lake", AS_OF)
    assert sorted(paths) == ["anomalies", "heatmap", "horaire_quartier", "load_metrics"]
    first = sorted(map(tuple, lake.register_lake_tables(spark, f"{work}/lake", "lake_test").collect()))
    again = sorted(map(tuple, lake.register_lake_tables(spark, f"{work}/lake", "lake_test").collect()))
    assert first == again
    assert dict(first) == {"raw_stations": 12, "load_metrics": 3, "anomalies": 5, "horaire_quartier": 7, "heatmap": 4}
    assert spark.sql("SELECT avg_load_factor FROM lake_test.load_metrics WHERE station_id = '105'").first()[0] == 0.95


def test_compaction_appends_only_the_new_batch(spark):
    obs = observations(spark)
    path = f"{scratch()}/history"
    first = obs.where(F.col("number") <= 103)
    lake.compact_raw_history(first, path)
    assert lake.read_compacted_history(spark, path).count() == first.count()
    lake.compact_raw_history(obs.where(F.col("number") > 103), path)
    back = lake.read_compacted_history(spark, path)
    assert sorted(map(tuple, back.drop("collection_date").collect())) == sorted(map(tuple, obs.collect()))
    assert {str(r.collection_date) for r in back.select("collection_date").distinct().collect()} == {"2024-01-01"}


def test_compaction_writes_days_side_by_side_without_sorting(spark):
    days = observations(spark).withColumn("collected_at", F.col("collected_at") + F.col("number") % 3 * 86400)
    path, before = f"{scratch()}/history", spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    lake.compact_raw_history(days, path)
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = next(p for p in (runs.apply(i).physicalPlanDescription() for i in range(runs.size() - 1, -1, -1)) if path in p)
    assert "collection_date" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert sorted(map(tuple, lake.read_compacted_history(spark, path).drop("collection_date").collect())) == sorted(map(tuple, days.collect()))
