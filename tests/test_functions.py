"""Column expressions: rounding, truncation, labels, time formats and zones."""

from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from velodeck.functions import columns as C
from velodeck.functions.rounding import round_binary
from velodeck.functions.zones import assign_zone

from fixture import zones


def one(spark, expr, value, ddl="x double"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first().y


def python_round(x: float, digits: int) -> float:
    # The decimal value of the double itself, rounded half to even.
    return float(Decimal(x).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_EVEN))


@pytest.mark.parametrize(
    "x,digits,want", [(0.0625, 3, 0.062), (0.005, 2, 0.01), (0.015, 2, 0.01), (0.025, 2, 0.03), (1 / 16, 3, 0.062)]
)
def test_round_binary_cases(spark, x, digits, want):
    assert one(spark, round_binary(F.col("x"), digits), x) == want


def test_round_binary_matches_exact_rounding_on_every_small_ratio(spark):
    pairs = [(b, d) for d in range(1, 201) for b in range(0, d + 1)]
    df = spark.createDataFrame(pairs, "b int, d int").select(
        "b", "d", round_binary(F.col("b") / F.col("d"), 3).alias("r3"), round_binary(F.col("b") / F.col("d"), 2).alias("r2")
    )
    bad = [(r.b, r.d) for r in df.collect() if r.r3 != python_round(r.b / r.d, 3) or r.r2 != python_round(r.b / r.d, 2)]
    assert bad == []


def test_round_binary_keeps_nulls(spark):
    assert one(spark, round_binary(F.col("x"), 2), None) is None


def test_load_factor_of_no_docks_is_null(spark):
    df = spark.createDataFrame([(0, 0), (1, 15)], "available_bikes int, available_bike_stands int")
    assert [r.lf for r in df.select(C.load_factor_3().alias("lf")).collect()] == [None, 0.062]


def test_truncations(spark):
    df = spark.createDataFrame([(29, 21, 50), (15, 7, 22)], "b int, f int, cap int")
    lf = C.load_factor(F.col("b"), F.col("f"))
    out = df.select(C.utilisation_pct(lf).alias("pct"), C.revenue_potential(lf, F.col("cap")).alias("rev")).collect()
    assert out[0].pct == 57
    assert out[1].rev == 10949


def test_implied_capacity_and_priority(spark):
    df = spark.createDataFrame([(730, 2), (100, 0)], "rev long, pct int")
    assert [r.c for r in df.select(C.implied_capacity(F.col("rev"), F.col("pct")).alias("c")).collect()] == [50, 0]
    df = spark.createDataFrame([(500000,), (500001,)], "r long")
    assert [r.p for r in df.select(C.investment_priority(F.col("r")).alias("p")).collect()] == [0, 1]


def test_compact_amount(spark):
    values = [999, 1000, 999999, 1000000, 1250000, 0]
    df = spark.createDataFrame([(v,) for v in values], "r long")
    assert [r.s for r in df.select(C.compact_amount(F.col("r")).alias("s")).collect()] == [
        "999",
        "1k",
        "999k",
        "1.0M",
        "1.2M",
        "0",
    ]


def test_station_label(spark):
    names = ["102 - BÊTA - NORD", "GAMMA", "7 - ", None, "8-X", " 9 - \tY "]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r.l for r in df.select(C.station_label().alias("l")).collect()] == [
        "BÊTA - NORD",
        "GAMMA",
        "",
        "INCONNU",
        "8-X",
        "\tY ",
    ]


def test_time_formats_do_not_depend_on_session_zone(spark):
    t = 1704067200 + 3600 * 13 + 61  # 2024-01-01 13:01:01 UTC
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(t,)], "t long")
        r = df.select(
            C.hour_of_day(F.col("t")).alias("h"),
            C.format_update_time(F.col("t")).alias("f"),
            C.calendar_day(F.col("t")).cast("string").alias("d"),
            C.hour_of_day(F.col("t"), "Europe/Paris").alias("hp"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (r.h, r.f, r.d, r.hp) == ("13", "2024-01-01 13:01:01", "2024-01-01", "14")


def test_epoch_seconds_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1999,), (-1999,)], "ms long")
    assert [r.s for r in df.select(C.epoch_seconds(F.col("ms")).alias("s")).collect()] == [1, -1]


POINTS = [
    ((45.740, 4.835), "Lyon2"),  # boxes 2 and 7 overlap; the lower rank wins
    ((45.755, 4.825), "Lyon2"),  # boxes 2 and 5 overlap
    ((45.764, 4.830), "Lyon1"),  # shared edge of boxes 1 and 2, bounds included
    ((45.810, 4.950), "Autre"),
    ((None, 4.830), "Autre"),
    ((45.775, 4.838), "Lyon1"),  # corner of box 1
]


@pytest.mark.parametrize("inline_limit", [256, 0])
def test_assign_zone(spark, inline_limit):
    df = spark.createDataFrame([(i, p[0], p[1]) for i, (p, _) in enumerate(POINTS)], "i int, lat double, lng double")
    out = assign_zone(df, zones(spark), "lat", "lng", inline_limit=inline_limit)
    got = {r.i: r.quartier for r in out.collect()}
    assert got == {i: z for i, (_, z) in enumerate(POINTS)}


def test_update_age(spark):
    df = spark.createDataFrame([(1000,), (None,)], "t long")
    seconds, hours = C.update_age(F.col("t"), 8200)
    assert [(r.s, r.h) for r in df.select(seconds.alias("s"), hours.alias("h")).collect()] == [(7200, 2.0), (None, None)]


def test_flatten_observations(spark):
    from velodeck.operators.admission import flatten_observations

    from fixture import observations

    rows = flatten_observations(observations(spark)).collect()
    flat = {r.number: r for r in rows}
    assert flat[102].label == "BÊTA - NORD" and flat[107].lat is None and flat[104].lf is None
    assert {r.t for r in rows if r.number == 101} == {1704096000, 1704096000 + 17100, 1704096000 + 17700}
    assert len(rows) == 12


def test_round_binary_on_random_doubles(spark):
    from hypothesis import given, settings as hsettings, strategies as st

    values = []

    @hsettings(max_examples=3000, derandomize=True, database=None)
    @given(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False))
    def collect(x):
        values.append(x)

    collect()
    # Exact halves at each precision, where only the binary value decides.
    values += [k / 2000 for k in range(-50, 51)] + [k / 200 for k in range(-50, 51)] + [k / 20 for k in range(-50, 51)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select("x", *[round_binary(F.col("x"), d).alias(f"r{d}") for d in (1, 2, 3)]).collect()
    bad = [(r.x, d) for r in out for d in (1, 2, 3) if r[f"r{d}"] != python_round(r.x, d)]
    assert bad == []


def test_compact_amount_on_random_amounts(spark):
    import random

    rng = random.Random(7)
    amounts = [rng.randrange(0, 10**9) for _ in range(2000)] + [999, 1000, 1049999, 1050000, 1150000, 1250000, 2350000]

    def label(r):
        # The label rule written out in Python: one decimal of millions, whole thousands, or digits.
        if r >= 1000000:
            return f"{r / 1000000:.1f}M"
        if r >= 1000:
            return f"{r // 1000}k"
        return str(r)

    df = spark.createDataFrame([(a,) for a in amounts], "r long")
    got = [row.s for row in df.select(C.compact_amount(F.col("r")).alias("s")).collect()]
    assert got == [label(a) for a in amounts]


@pytest.mark.parametrize("inline_limit", [256, 0])
def test_assign_zone_matches_brute_force(spark, inline_limit):
    import random

    from fixture import ZONES

    rng = random.Random(11)
    edges_lat = sorted({z[2] for z in ZONES} | {z[3] for z in ZONES})
    edges_lng = sorted({z[4] for z in ZONES} | {z[5] for z in ZONES})
    points = []
    for i in range(1500):
        lat = rng.choice(edges_lat) if i % 3 == 0 else rng.uniform(45.71, 45.81)
        lng = rng.choice(edges_lng) if i % 5 == 0 else rng.uniform(4.78, 4.91)
        points.append((i, lat, lng))

    def brute(lat, lng):
        for _, zone, a, b, c, d in sorted(ZONES):
            if a <= lat <= b and c <= lng <= d:
                return zone
        return "Autre"

    df = spark.createDataFrame(points, "i int, lat double, lng double")
    got = {r.i: r.quartier for r in assign_zone(df, zones(spark), "lat", "lng", inline_limit=inline_limit).collect()}
    assert got == {i: brute(lat, lng) for i, lat, lng in points}
