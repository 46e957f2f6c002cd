"""Moves of bikes, flows between zones, shifts and load summaries against plain computations."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from velodeck import runs
from velodeck.plans import flows, groups, load_summaries
from velodeck.plans.rebalancing import match_nearest_first, rebalancing_plan
from velodeck.plans.shifts import station_load_shifts
from velodeck.schema import OBSERVATION_SCHEMA

from samples import sample


def stations(spark, rows):
    """Observations of (number, seconds, bikes, free docks, capacity, lat, lng), made up for the tests."""
    full = [(n, "net", "x", "y", True, False, cap, free, bikes, "OPEN", 1000 * t, (lat, lng), t + 5) for n, t, bikes, free, cap, lat, lng in rows]
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def metres(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in point] for point in (a, b)]
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return round(2 * 6371000 * math.asin(math.sqrt(h)))


def plain_moves(rows, within=2000):
    """All pairs by distance, receiver and giver, one after the other."""
    give = {n: bikes - cap // 2 for n, _, bikes, _, cap, _, _ in rows}
    need = {n: min(cap // 2, free) if bikes == 0 else 0 for n, _, bikes, free, cap, _, _ in rows}
    place = {n: (lat, lng) for n, *_, lat, lng in rows}
    pairs = sorted((metres(place[a], place[b]), b, a) for a in give for b in need if give[a] > 0 and need[b] > 0)
    out = []
    for away, to, source in pairs:
        bikes = min(give[source], need[to])
        if away <= within and bikes > 0:
            give[source] -= bikes
            need[to] -= bikes
            out.append((source, to, away, bikes))
    return sorted(out)


@pytest.mark.parametrize("centre", [(48.85, 2.35), (-17.8, 179.999), (89.99, 10.0)])
def test_moves_equal_going_through_all_pairs(spark, centre):
    rng = random.Random(str(centre))
    rows = []
    for n in range(1, 90):
        cap = rng.randint(0, 30)
        bikes = rng.choice([0, rng.randint(0, cap)])
        lng = centre[1] + rng.uniform(-0.03, 0.03)
        rows.append((n, 100, bikes, max(cap - bikes - rng.randint(0, 2), 0), cap, centre[0] + rng.uniform(-0.02, 0.02), lng - 360 * (lng > 180)))
    rows += [(200 + k, 100, bikes, 10, 20, *centre) for k, bikes in enumerate([20, 20, 0, 0, 0])]  # ties in one place
    found = rebalancing_plan(stations(spark, rows)).collect()
    assert sorted(map(tuple, found)) == plain_moves(rows) != []


def test_no_stations_need_no_moves(spark):
    assert rebalancing_plan(stations(spark, [])).count() == 0
    pairs = spark.createDataFrame([(1, 9, 5, 4, 3), (2, 9, 6, 4, 3), (1, 8, 7, 4, 9)], "from_number int, to_number int, distance_m long, give long, need long")
    assert sorted(map(tuple, match_nearest_first(pairs).collect())) == [(1, 8, 7, 1), (1, 9, 5, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moves_leave_no_pair_to_serve(spark, folder):
    plan = runs.rebalancing_plan(spark, sample(folder))
    assert plan.where("bikes <= 0 OR distance_m > 2000").count() == 0
    assert plan.count() == plan.select("from_number", "to_number").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flows_sum_to_the_bikes_taken_and_returned(spark, folder):
    found = runs.zone_trip_flows(spark, sample(folder)).toPandas()
    trips = runs.hourly_zone_trips(spark, sample(folder)).toPandas().set_index(["heure", "quartier"])
    total = trips.groupby("heure")[["taken", "returned"]].sum()
    sent = found.groupby(["heure", "from_quartier"]).trips.sum()
    received = found.groupby(["heure", "to_quartier"]).trips.sum()
    assert len(found) and (found.trips > 0).all()
    assert np.allclose(sent, trips.taken.loc[sent.index])
    assert np.allclose(received, [trips.returned[k] * total.taken[k[0]] / total.returned[k[0]] for k in received.index])


def test_an_hour_without_returns_has_no_flows(spark):
    obs, zones = stations(spark, [(1, 0, 5, 5, 10, 1.0, 1.0), (1, 60, 3, 7, 10, 1.0, 1.0)]), runs.zone_boxes(spark, sample("sf0.01"))
    assert [(r.taken, r.returned) for r in flows.hourly_zone_trips(obs, zones).collect()] == [(2, 0)]
    assert flows.zone_trip_flows(obs, zones).collect() == []


def test_a_fitted_table_keeps_the_ratios_of_its_weights():
    weights = np.random.default_rng(1).uniform(0.1, 1, (4, 3))
    rows, columns = np.array([1.0, 5, 2, 900]), np.array([8.0, 400, 500])
    found = flows.fit_table(weights, rows, columns)
    assert np.allclose(found.sum(axis=1), rows) and np.allclose(found.sum(axis=0), columns)
    ratio = found / weights
    assert np.allclose(ratio[1:, 1:] * ratio[0, 0], ratio[1:, :1] * ratio[:1, 1:])


def test_shifts_are_lasting_changes_only(spark):
    def days(number, bikes):
        return [(number, 86400 * (3 * d if d > 4 else d), b, 10 - b, 10, 1.0, 1.0) for d, b in enumerate(bikes)]

    rows = days(1, [8, 7, 8, 0, 1, 0, 1]) + days(2, [5, 5, 5, 0, 5, 5, 5]) + days(3, [5, 5, 6, 5, 6, 5]) + days(4, [9, 9, 1, 1, 1])
    found = station_load_shifts(stations(spark, rows)).collect()
    assert [(r.number, str(r.day)) for r in found] == [(1, "1970-01-04")]
    assert (found[0].load_before, found[0].load_after) == (pytest.approx(23 / 30), pytest.approx(1 / 30))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summaries_answer_any_period(spark, folder, tmp_path):
    obs, zones = runs.observations(spark, sample(folder)), runs.zone_boxes(spark, sample(folder))
    load_summaries.store_load_summaries(obs, zones, str(tmp_path / "s"))
    stored = spark.read.parquet(str(tmp_path / "s"))
    rows = load_summaries.admit_hourly(obs).withColumn("day", F.to_date(F.timestamp_seconds(F.floor(F.col("last_update") / 1000))))
    rows = load_summaries.assign_zone(rows.withColumn("lf", load_summaries.load_factor_3()), zones).select("day", "quartier", "lf").toPandas()

    def check(own, samples, p95):
        own = np.sort(own)
        rank = math.ceil(0.95 * len(own))
        low, high = np.searchsorted(own, p95) + 1, np.searchsorted(own, p95, "right")
        assert samples == len(own) and low - 0.005 * len(own) <= rank <= high + 0.005 * len(own)

    weekly = load_summaries.rolling_load(stored).collect()
    assert len(weekly) == len(rows[["day", "quartier"]].drop_duplicates())
    for r in weekly:
        age = np.array([(r.day - d).days for d in rows.day])
        check(rows.lf[(age >= 0) & (age < 7) & (rows.quartier == r.quartier)], r.samples, r.p95_load)
    for r in load_summaries.load_of_period(stored, "2024-03-06", "2024-03-14").collect():
        inside = rows.day.astype(str).between("2024-03-06", "2024-03-14")
        check(rows.lf[inside & (rows.quartier == r.quartier)], r.samples, r.p95_load)


def profiles_of(rows):
    """Mean load per station and hour, missing hours filled with the station's own mean."""
    hours = sorted({r.heure for r in rows})
    own = {}
    for r in rows:
        own.setdefault(r.number, {})[r.heure] = r.avg_load
    return {n: [x.get(h, sum(x.values()) / len(x)) for h in hours] for n, x in own.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_are_near_the_best_choice(spark, folder):
    found = runs.station_groups(spark, sample(folder)).toPandas()
    profiles = profiles_of(runs.station_hourly_load(spark, sample(folder)).collect())
    assert sorted(found.number) == sorted(profiles) and found.model_number.nunique() <= 4
    table = np.array([profiles[n] for n in sorted(profiles)])
    away = np.abs(table[:, None] - table[None]).mean(axis=2)
    place = {n: i for i, n in enumerate(sorted(profiles))}
    assert np.allclose(found.distance, [away[place[n], place[m]] for n, m in zip(found.number, found.model_number, strict=True)])
    assert (found[found.number.isin(found.model_number)].distance == 0).all()
    choices = itertools.combinations(range(len(table)), 4)
    if len(table) > 45:  # all choices are too many here; random starts improved one by one come close
        rng = random.Random(1)
        choices = [rng.sample(range(len(table)), 4) for _ in range(4000)]
    best = min(away[:, list(c)].min(axis=1).sum() for c in choices)
    assert found.distance.sum() <= 1.02 * best


def test_groups_of_planted_days_and_of_few_stations(spark):
    def day(number, level):
        return [(number, 3600 * h, b, 10 - b, 10, 1.0, 1.0) for h in range(6) for b in [(level + (number + h) % 2) if h % 2 else 9 - level]]

    rows = [x for n in range(1, 21) for x in day(n, (n % 4) * 2)]
    random.Random(2).shuffle(rows)
    found = {r.number: r.model_number for r in groups.station_groups(stations(spark, rows)).collect()}
    assert len(set(found.values())) == 4 and all(n % 4 == m % 4 for n, m in found.items())
    few = groups.station_groups(stations(spark, day(5, 1) + day(6, 7))).collect()
    assert sorted(map(tuple, few)) == [(5, 5, 0.0), (6, 6, 0.0)]
    assert groups.station_groups(stations(spark, [])).count() == 0
