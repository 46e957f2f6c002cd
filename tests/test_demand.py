"""Forecasts, the consolidated history and the nightly job, on the sample tables and small rows."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from velodeck import runs
from velodeck.plans.consolidation import consolidate_history, store_history
from velodeck.plans.demand import hourly_zone_trips, zone_service_level
from velodeck.plans.forecast import forecast_station_bikes
from velodeck.schema import OBSERVATION_SCHEMA

from samples import sample

ZONES = "zone_rank int, zone string, lat_min double, lat_max double, lng_min double, lng_max double"


def readings(spark, rows):
    """Observations of (number, seconds, bikes, free docks, status), made up for the tests."""
    place = (1.0, 1.0)
    full = [(n, "net", "x", "y", True, False, 10, free, bikes, status, 1000 * t, place, t + 5) for n, t, bikes, free, status in rows]
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def test_service_and_trips_of_a_small_history(spark):
    rows = [(1, 0, 0, 10, "OPEN"), (1, 600, 4, 6, "OPEN"), (1, 900, 10, 0, "OPEN"), (1, 9000, 7, 3, "CLOSED"), (1, 9100, 5, 5, "OPEN")]
    obs, zones = readings(spark, rows + rows[:2]), spark.createDataFrame([(1, "Port", 0.0, 2.0, 0.0, 2.0)], ZONES)
    service = zone_service_level(obs, zones).drop("day").collect()
    assert [tuple(r) for r in service] == [("Port", 2700, 600, 1800, pytest.approx(100 * 300 / 2700))]
    trips = {r.heure: tuple(r)[1:] for r in hourly_zone_trips(obs, zones).collect()}
    assert trips == {"00": ("Port", 0, 10, 900), "02": ("Port", 2, 0, 100)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_present_count(spark, folder):
    found = runs.forecast_station_bikes(spark, sample(folder)).toPandas()
    assert len(found) and found.predicted_bikes.notna().all()
    assert not found.duplicated(["number", "last_update"]).any()
    gap = found.target_update // 1000 - found.last_update // 1000
    assert gap.between(1800, 3600).all()
    if folder == "sf0.01":
        assert (found.predicted_bikes - found.actual_bikes).abs().mean() < 0.95 * (found.bikes - found.actual_bikes).abs().mean()


def test_forecast_finds_targets_across_midnight_and_survives_no_rows(spark):
    rows = [(1, 86400 - 600 + 60 * k, k % 7, 3, "OPEN") for k in range(90)]
    want = {1000 * t: 1000 * (t + 1800) for _, t, *_ in rows if t + 1800 <= rows[-1][1]}
    found = forecast_station_bikes(readings(spark, [*rows, *[(2, t, 1, 1, "OPEN") for t in range(0, 80000, 250)]])).where("number = 1").collect()
    assert {r.last_update: r.target_update for r in found} == {t: x for t, x in want.items() if t >= min(r.last_update for r in found)}
    assert forecast_station_bikes(readings(spark, [])).collect() == []


def test_consolidated_history_counts_every_copy(spark):
    row = readings(spark, [(1, 60, 2, 3, "OPEN")])
    nowhere = row.withColumn("position", F.lit(None).cast("struct<lat:double,lng:double>"))
    empty = row.withColumn("position", F.struct(F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lng")))
    found = consolidate_history({"a": row.union(row).union(nowhere), "b": empty}).orderBy("a").select("lat", "a", "b").collect()
    assert [tuple(r) for r in found] == [(None, 1, 1), (1.0, 2, 0)]


def test_consolidated_history_loses_no_observation(spark):
    folder = sample("odd")
    sums = runs.consolidate_history(spark, folder).agg(*[F.sum(f"{c}_rows") for c in ("history", "line", "message", "snapshot")]).first()
    parts = [runs.observations, runs.parse_feed_lines, runs.land_feed_messages, runs.explode_snapshots]
    assert list(sums) == [part(spark, folder).count() for part in parts]


def test_tasks_read_small_parts_while_the_history_is_consolidated(spark, tmp_path, monkeypatch):
    write, seen, key = DataFrameWriter.parquet, [], "spark.sql.files.maxPartitionBytes"

    def noting(self, *args, **options):
        seen.append(int(spark.conf.get(key).rstrip("b")))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    before, row = spark.conf.get(key), readings(spark, [(1, 60, 2, 3, "OPEN")])
    store_history({"a": row.union(row), "b": row}, f"{tmp_path}/history")
    assert seen == [8 << 20] and spark.conf.get(key) == before
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/history").select("a", "b").collect()] == [(2, 1)]


def test_nightly_job_stores_each_result_once(spark):
    folder = sample("odd")
    lines = runs.rebuild_results_from_lines(spark, folder)
    assert lines.count() == lines.distinct().count()
    counts = {r.table_name: r["count"] for r in lines.groupBy("table_name").count().collect()}
    assert set(counts) == {"load_metrics", "anomalies", "horaire_quartier", "heatmap"}
    assert {name: spark.table(name).count() for name in counts} == counts
    shape = lines.where("table_name = 'load_metrics'").select(F.col("line").rlike(r"^\d+\t\d\.\d\d\t\d\.\d\d\t\d+/\d+$").alias("ok"))
    assert shape.where("NOT ok").count() == 0
