"""Laws: repeated rows, row order and partitioning do not change what the reports say."""

import pytest
from pyspark.sql import functions as F

from velodeck.plans import jobs, reports

from compare import diff_rows
from samples import sample
from velodeck.tables import observations, zone_boxes


@pytest.fixture(scope="module")
def data(spark):
    obs = observations(spark, sample("sf0.001")).cache()
    boxes = zone_boxes(spark, sample("sf0.001")).cache()
    yield obs, boxes
    obs.unpersist()
    boxes.unpersist()


REPORTS = {
    "largest_empty_stations": lambda o, z: reports.largest_empty_stations(o),
    "zones_under_pressure": lambda o, z: reports.zones_under_pressure(o, z),
    "station_history": lambda o, z: reports.station_history(o),
    "stations_needing_attention": lambda o, z: reports.stations_needing_attention(o, 1710738000),
    "saturated_zones": lambda o, z: reports.saturated_zones(o, z),
    "metadata_completeness": lambda o, z: reports.metadata_completeness(o),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_repeated_rows_change_no_report(data, name):
    obs, boxes = data
    assert diff_rows(REPORTS[name](obs.unionByName(obs), boxes).collect(), REPORTS[name](obs, boxes).collect()) == []


def test_repeated_rows_double_job_counts(data):
    obs, boxes = data
    once = {r.station_id: r.nb_anomalies for r in jobs.station_anomalies(obs, 1710738000).collect()}
    twice = {r.station_id: r.nb_anomalies for r in jobs.station_anomalies(obs.unionByName(obs), 1710738000).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}
    once = {(r.heure, r.quartier): (r.nb_stations, r.p95_load) for r in jobs.hourly_zone_load(obs, boxes).collect()}
    twice = {(r.heure, r.quartier): (r.nb_stations, r.p95_load) for r in jobs.hourly_zone_load(obs.unionByName(obs), boxes).collect()}
    assert twice == {k: (2 * n, p) for k, (n, p) in once.items()}


def test_row_order_and_partitioning_change_nothing(data):
    obs, boxes = data
    shuffled = obs.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    for fn in [jobs.station_load_metrics, lambda o: jobs.zone_revenue_heatmap(o, boxes), reports.current_state]:
        assert diff_rows(fn(shuffled).collect(), fn(obs).collect()) == []


def test_p95_is_a_member_of_its_group(data):
    from velodeck.functions.columns import load_factor_3
    from velodeck.functions.rounding import round_binary
    from velodeck.operators.admission import admit_hourly

    obs, _ = data
    members = admit_hourly(obs).select("number", round_binary(load_factor_3(), 2).alias("v")).distinct()
    values = {(r.number, r.v) for r in members.collect()}
    assert all((r.number, r.p95_load) in values for r in jobs.station_p95_load(obs).collect())
