"""Jobs, reports and diagnostics on the hand-made history."""

import pytest

from velodeck.operators.current import current_rows
from velodeck.plans import diagnostics, jobs, reports

from fixture import AS_OF, observations, zones


@pytest.fixture(scope="module")
def obs(spark):
    df = observations(spark).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def boxes(spark):
    df = zones(spark).cache()
    yield df
    df.unpersist()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_metrics(obs):
    assert rows(jobs.station_load_metrics(obs)) == [
        ("101", 0.44, 0.21, "4/4"),
        ("102", 0.0, 0.0, "2/2"),
        ("105", 0.95, 0.0, "1/2"),
    ]


def test_anomalies(obs):
    assert rows(jobs.station_anomalies(obs, AS_OF)) == [
        ("101", "0%", 2, "NO_UPDATE"),
        ("102", "0%", 4, "ZERO_BIKES"),
        ("103", "0%", 1, "NO_UPDATE"),
        ("104", "0%", 1, "ZERO_BIKES"),
        ("105", "0%", 1, "NO_UPDATE"),
    ]


def test_hourly_zone_load(obs, boxes):
    assert rows(jobs.hourly_zone_load(obs, boxes)) == [
        ("08", "Lyon1", 0.25, 2, 40),
        ("08", "Lyon2", 0.0, 1, 30),
        ("08", "Lyon6", 1.0, 1, 20),
        ("11", "Lyon1", 0.06, 1, 16),
        ("12", "Lyon1", 0.75, 2, 40),
        ("12", "Lyon2", 0.0, 1, 30),
        ("12", "Lyon6", 0.95, 1, 20),
    ]


def test_revenue_heatmap(obs, boxes):
    assert rows(jobs.zone_revenue_heatmap(obs, boxes)) == [
        ("Autre", 1, 22, "10k", 0),
        ("Lyon1", 5, 96, "26k", 0),
        ("Lyon2", 2, 0, "0", 0),
        ("Lyon6", 2, 40, "28k", 0),
    ]


def test_largest_empty_stations(obs):
    assert [r.number for r in reports.largest_empty_stations(obs).collect()] == [102, 104]


def test_zones_under_pressure(obs, boxes):
    assert [tuple(r) for r in reports.zones_under_pressure(obs, boxes).collect()] == [
        ("Lyon2", 1, 30),
        ("Lyon3", 1, 25),
        ("Lyon1", 0, 36),
        ("Lyon6", 0, 20),
        ("Autre", 0, 10),
    ]


def test_station_history(obs):
    out = reports.station_history(obs, 101).collect()
    assert [(r.available_bikes, r.derniere_maj) for r in out] == [
        (10, "2024-01-01 12:55:00"),
        (15, "2024-01-01 12:45:00"),
        (5, "2024-01-01 08:00:00"),
    ]


def test_stations_needing_attention(obs):
    out = reports.stations_needing_attention(obs, AS_OF).collect()
    assert [(r.number, r.heures_sans_maj) for r in out] == [(107, 4.0), (102, 0.5), (104, 600 / 3600)]


def test_saturated_zones(obs, boxes):
    assert rows(reports.saturated_zones(obs, boxes)) == [("Lyon6", 0.95, 1.0)]


def test_metadata_completeness(obs):
    assert rows(reports.metadata_completeness(obs)) == [(6, 5, 5, 83.3, 83.3)]


def test_metadata_completeness_of_nothing(obs):
    assert rows(reports.metadata_completeness(obs.limit(0))) == [(0, 0, 0, None, None)]


def test_availability_trend(obs):
    out = {r.number: r.delta for r in diagnostics.availability_trend(obs).collect()}
    assert out == {101: -5, 102: 0, 105: -2, 103: None, 104: None, 107: None}


def test_empty_streaks(obs):
    out = diagnostics.empty_streaks(obs).collect()
    assert [(r.number, r.duration_s, r.readings) for r in out] == [(102, 16200, 2)]


def test_station_reliability(obs):
    assert rows(diagnostics.station_reliability(obs)) == [
        (101, 4, 1, 75),
        (102, 2, 2, 0),
        (103, 1, 0, 100),
        (104, 1, 1, 0),
        (105, 2, 0, 100),
    ]


def test_zone_investment(obs, boxes):
    assert rows(diagnostics.zone_investment(obs, boxes)) == [
        ("Lyon1", 2, 36, 8030, 0),
        ("Lyon2", 1, 30, 0, 0),
        ("Lyon6", 1, 20, 13870, 0),
    ]


def test_hourly_zone_capacity(obs, boxes):
    out = rows(jobs.hourly_zone_capacity(obs, boxes))
    assert [(h, z, s) for h, z, s, _ in out] == [(h, z, 1) for h, z, *_ in rows(jobs.hourly_zone_load(obs, boxes))]
    assert [c for *_, c in out] == [20, 30, 20, 16, 20, 30, 20]


def test_silent_stations(obs):
    assert rows(diagnostics.silent_stations(obs)) == [(106, 1)]


def test_current_rows_keep_ties_and_drop_missing_keys(spark, obs):
    tie = observations(spark, [(101, "101 - ALPHA", 20, 9, 11, "OPEN", 17700, 17770, 45.770, 4.833)])
    missing = observations(spark, [(None, "X", 1, 0, 1, "OPEN", 99999, 99999, None, None)])
    out = current_rows(obs.unionByName(tie).unionByName(missing))
    assert sorted((r.number, r.available_bikes) for r in out.collect() if r.number == 101) == [(101, 9), (101, 10)]
    assert all(r.number is not None for r in out.collect())


def test_full_streaks(spark):
    # Made-up station full (no free dock) from 08:00 to 12:10, then a dock frees up.
    history = observations(
        spark,
        [
            (201, "201 - PLEIN", 10, 10, 0, "OPEN", 0, 60, None, None),
            (201, "201 - PLEIN", 10, 10, 0, "OPEN", 7200, 7260, None, None),
            (201, "201 - PLEIN", 10, 10, 0, "CLOSED", 15000, 15060, None, None),
            (201, "201 - PLEIN", 10, 9, 1, "OPEN", 15600, 15660, None, None),
            (202, "202 - SANS BORNE", 0, 0, 0, "OPEN", 0, 60, None, None),
            (202, "202 - SANS BORNE", 0, 0, 0, "OPEN", 20000, 20060, None, None),
        ],
    )
    out = diagnostics.full_streaks(history).collect()
    assert [(r.number, r.duration_s, r.readings) for r in out] == [(201, 15000, 3)]


@pytest.mark.parametrize("n,rank", [(1, 1), (19, 19), (20, 19), (21, 20), (100, 95)])
def test_p95_is_the_nearest_rank(spark, boxes, n, rank):
    # Made-up station whose load factors are exactly 0.01, 0.02, ..., n / 100.
    history = observations(
        spark, [(301, "301 - RANG", 100, b, 100 - b, "OPEN", 60 * b, 60 * b + 30, 45.770, 4.833) for b in range(1, n + 1)]
    )
    assert [r.p95_load for r in jobs.station_p95_load(history).collect()] == [rank / 100]


def test_no_full_stands_event_without_docks(spark):
    history = observations(spark, [(401, "401 - VIDE", 0, 0, 0, "CLOSED", 17900, 17950, None, None)])
    assert jobs.station_anomalies(history, AS_OF).count() == 0


def test_saturation_thresholds_are_strict(spark, boxes):
    history = observations(spark, [(501, "501 - LIMITE", 20, 17, 3, "OPEN", 100, 160, 45.778, 4.855)])
    assert reports.saturated_zones(history, boxes).count() == 0
