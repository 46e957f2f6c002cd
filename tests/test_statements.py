"""Every query with a SQL statement matches DuckDB running that statement on the same tables."""

import inspect

import pytest
from pyspark.sql import functions as F

from velodeck import runs
from velodeck.sources import feeds
from velodeck.statements import sql_statements

from compare import diff_rows, duck_rows
from samples import sample

STATEMENTS = sql_statements()
RUNNERS = {
    n: f for n, f in inspect.getmembers(runs, inspect.isfunction) if f.__module__ == "velodeck.runs" and not n.startswith("_")
}
STATED = sorted(n for n in STATEMENTS if n in RUNNERS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", STATED)
def test_query_matches_statement(spark, name, folder):
    path = sample(folder)
    got = RUNNERS[name](spark, path).collect()
    want = duck_rows(path, STATEMENTS[name])
    assert diff_rows(got, want) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_percentile_is_close(spark, folder):
    exact = {(r.heure, r.quartier): r for r in runs.hourly_zone_load(spark, sample(folder)).collect()}
    approx = {(r.heure, r.quartier): r for r in runs.hourly_zone_load_approx(spark, sample(folder)).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.nb_stations, a.capacite_totale) == (e.nb_stations, e.capacite_totale)
        assert abs(a.p95_load - e.p95_load) <= 0.05 * max(e.p95_load, 0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_messages_decode_to_the_input(spark, folder):
    path = sample(folder)
    encoded = runs.publish_observations(spark, path)
    records = encoded.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = feeds.decode_messages(records).drop("partition", "offset")
    original = runs.observations(spark, path)
    assert decoded.count() == original.count()
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0


def test_zone_windows_cover_admitted_rows(spark):
    path = sample("sf0.01")
    windows = runs.zone_load_windows_stream(spark, path)
    hourly = runs.hourly_zone_load(spark, path)
    total = windows.agg(F.sum("samples")).first()[0]
    assert 0 < total <= hourly.agg(F.sum("nb_stations")).first()[0]
    assert windows.where(F.col("window_end") <= F.col("window_start")).count() == 0
