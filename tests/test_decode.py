"""Strict decoding of landed lines, topic messages and poll responses."""

import json

import pytest
from pyspark.sql import functions as F

from velodeck.sources import feeds, topics

# A made-up observation that every test below varies.
GOOD = {
    "number": 101,
    "contract_name": "demo",
    "name": "101 - ÉCOLE",
    "address": "1 Example Street",
    "banking": True,
    "bonus": False,
    "bike_stands": 20,
    "available_bike_stands": 15,
    "available_bikes": 5,
    "status": "OPEN",
    "last_update": 1704096000000,
    "position": {"lat": 45.77, "lng": 4.833},
    "collected_at": 1704096060,
}


def with_(**changes):
    d = dict(GOOD)
    d.update(changes)
    return json.dumps(d, ensure_ascii=False)


# Made-up feed lines, each with the reason it must be rejected (None: accepted).
LINES = [
    (json.dumps(GOOD, ensure_ascii=False), None),
    ("  \t" + json.dumps(GOOD) + " \t", None),  # padding, and accents as \u escapes
    (with_(extra_field=[1, 2]), None),
    (json.dumps({k: v for k, v in GOOD.items() if k != "status"}), None),
    (with_(position=None), None),
    (with_(status=None), None),
    ("", "blank"),
    (" \t ", "blank"),
    (json.dumps(GOOD)[:40], "malformed"),
    ("null", "not_object"),
    ("42", "not_object"),
    ('"OPEN"', "not_object"),
    ("[]", "not_object"),
    (with_(available_bikes="3"), "bad_type"),
    (with_(available_bikes=3.5), "bad_type"),
    (with_(bike_stands=3.0), "bad_type"),
    (with_(banking="true"), "bad_type"),
    (with_(name=123), "bad_type"),
    (with_(position="45.7,4.8"), "bad_type"),
    (with_(position={"lat": "45.7", "lng": 4.8}), "bad_type"),
    (with_(number=30000000000), "bad_type"),
]


def lines_df(spark):
    return spark.createDataFrame(
        [("f", i + 1, v) for i, (v, _) in enumerate(LINES)], "file_name string, line_no long, value string"
    )


def test_reasons(spark):
    out = {r.line_no: r.reason for r in feeds.classify_lines(lines_df(spark)).collect()}
    assert out == {i + 1: reason for i, (_, reason) in enumerate(LINES)}


def test_parse_and_quarantine_split_the_lines(spark):
    parsed = {r.line_no for r in feeds.parse_lines(lines_df(spark)).collect()}
    rejected = {r.line_no for r in feeds.quarantine_lines(lines_df(spark)).collect()}
    assert parsed.isdisjoint(rejected) and parsed | rejected == set(range(1, len(LINES) + 1))


def test_escapes_and_raw_text_decode_alike(spark):
    rows = feeds.parse_lines(lines_df(spark)).where(F.col("line_no") <= 2).collect()
    assert rows[0].name == rows[1].name == "101 - ÉCOLE"
    assert rows[0].position.lat == 45.77


def test_messages(spark):
    # Made-up topic values: a good one, a non-UTF-8 one, a torn one, an error object, a null.
    values = [
        json.dumps(GOOD, ensure_ascii=False).encode("utf-8"),
        b"\xff\xfe{}",
        json.dumps(GOOD).encode()[:30],
        json.dumps({"error": "upstream timeout"}).encode(),
        None,
    ]
    df = spark.createDataFrame(
        [(None, v, "station-feed", 0, i, None, 0) for i, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    reasons = [r.reason for r in feeds.classify_messages(df).orderBy("offset").collect()]
    assert reasons == [None, "not_utf8", "malformed", None, "null_value"]


def test_snapshots(spark):
    element = {k: v for k, v in GOOD.items() if k != "collected_at"}
    # Made-up poll responses: a usable one with repeats and bad elements, an empty one,
    # an error object, a torn upload and a missing payload.
    payloads = [
        (1, json.dumps([element, element, dict(element, number=102), dict(element, available_bikes="x"), 7])),
        (2, "[]"),
        (3, json.dumps({"error": "rate limited"})),
        (4, json.dumps([element])[:25]),
        (5, None),
    ]
    df = spark.createDataFrame([(i, 1704096060 + i, p) for i, p in payloads], "snapshot_id long, collected_at long, payload string")
    exploded = feeds.explode_snapshots(df).collect()
    assert [(r.snapshot_id, r.element_index, r.number) for r in exploded] == [(1, 0, 101), (1, 1, 101), (1, 2, 102)]
    assert all(r.collected_at == 1704096061 for r in exploded)
    counts = {r.snapshot_id: (r.usable, r.elements, r.stations, r.repeated) for r in feeds.snapshot_station_counts(df).collect()}
    assert counts == {
        1: (True, 5, 2, 3),
        2: (True, 0, 0, 0),
        3: (False, None, None, None),
        4: (False, None, None, None),
        5: (False, None, None, None),
    }


def test_publish_round_trip(spark):
    from fixture import observations

    obs = observations(spark)
    encoded = topics.encode_messages(obs)
    records = encoded.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = feeds.decode_messages(records).drop("partition", "offset")
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, obs.collect()))
    assert all(r.key is None and r.topic == "station-feed" for r in encoded.collect())
    assert b'"status":null' in [r.value for r in encoded.collect()][-1]


# The texts below are corrupted on purpose.
@pytest.mark.parametrize("tail", ["", " x", "{\"number\": 2}", "]", "],[1", ",\"x\"", "}"])
def test_only_one_json_value_is_accepted(spark, tail):
    text = '{"number": 1}' + tail
    lines = spark.createDataFrame([(text,)], "value string")
    assert feeds.parse_lines(lines, keep=[]).count() == (tail == "")
    messages = spark.createDataFrame([(bytearray(text.encode()), 0, 1)], "value binary, partition int, offset bigint")
    assert feeds.decode_messages(messages).count() == (tail == "")
    payloads = spark.createDataFrame([(1, 5, f'[{{"number": 1}}]{tail}')], "snapshot_id bigint, collected_at bigint, payload string")
    assert feeds.explode_snapshots(payloads).count() == (tail == "")
    assert feeds.snapshot_station_counts(payloads).first().usable == (tail == "")
