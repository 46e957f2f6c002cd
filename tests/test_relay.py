"""The live feed, incidents and daily results: the same answer for every split, repeat and restart."""

import datetime
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from velodeck import runs
from velodeck.plans import jobs
from velodeck.sources import feeds
from velodeck.sources.topics import file_topic, publish_observations
from velodeck.streaming import daily, landing, relay
from velodeck.tables import read_table

from compare import diff_rows
from samples import sample


def plain_counts(snapshots, landed):
    """Sent messages by Python's own JSON, which takes one value and nothing after it."""
    out = []
    for r in snapshots:
        try:
            polled = json.loads(r.payload or "")
        except ValueError:
            polled = None
        good = isinstance(polled, list)
        out.append((r.snapshot_id, r.collected_at, not good, sum(isinstance(x, dict) for x in polled) if good else 0, landed.get(r.snapshot_id, 0)))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_relay_counts_every_poll_once_over_restarts(spark, folder, tmp_path):
    polls = read_table(spark, sample(folder), "feed_snapshots").cache()
    # Made-up polls: unknown fields, an own poll time, a station that isn't one, and no stations.
    extra = ['[{"number": 7, "collected_at": 1, "späť": {"a": [1, 2.5]}}, 3, null, {"number": "7"}]', "[]", '{"error": "x"}', "[1] 2", None]
    polls = polls.unionByName(spark.createDataFrame([(10**9 + i, 50 + i, p) for i, p in enumerate(extra)], landing.SNAPSHOT_SCHEMA))
    source = str(tmp_path / "polls")
    parts = [F.col("snapshot_id") % 3 == i for i in range(3)]

    def run():
        stream = landing.snapshot_stream(spark, source, max_files_per_trigger=1)
        relay.relay_polls(stream, file_topic(f"{tmp_path}/topic"), f"{tmp_path}/raw", f"{tmp_path}/report", f"{tmp_path}/check").awaitTermination()

    for part in parts:
        polls.where(part).repartition(2).write.mode("append").parquet(source)
        run()
    # The last batch is done again, as after a failure before its commit.
    commits = f"{tmp_path}/check/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    run()

    exploded = feeds.explode_snapshots(polls)
    landed = {r.snapshot_id: r["count"] for r in exploded.groupBy("snapshot_id").count().collect()}
    found = relay.relay_report(spark, f"{tmp_path}/report").select("snapshot_id", "collected_at", "failed", "sent", "landed")
    assert sorted(map(tuple, found.collect())) == plain_counts(polls.collect(), landed)
    stored = spark.read.schema(exploded.drop("element_index").schema).option("recursiveFileLookup", "true").json(f"{tmp_path}/raw")
    assert diff_rows(stored.collect(), exploded.drop("element_index").collect()) == []
    topic = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/topic")
    sent = [json.loads(bytes(r.value)) for r in topic.where(f"snapshot_id = {10**9}").collect()]
    assert {"number": 7, "collected_at": 50, "späť": {"a": [1, 2.5]}} in sent and len(sent) == 2


def test_publishing_reports_messages_per_poll(spark, tmp_path):
    obs = runs.observations(spark, sample("sf0.001"))
    for _ in range(2):  # sending again replaces the batch
        sent = publish_observations(obs, file_topic(f"{tmp_path}/topic"), f"{tmp_path}/report")
    assert sent.columns == ["key", "value", "topic"] and sent.count() == obs.count()
    report = {r.collected_at: r.messages for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/report").collect()}
    assert report == {r.collected_at: r["count"] for r in obs.groupBy("collected_at").count().collect()}


def test_daily_results_touch_only_the_days_of_a_batch(spark, tmp_path):
    folder, store = sample("sf0.001"), str(tmp_path / "store")
    obs, zones = runs.observations(spark, folder), runs.zone_boxes(spark, folder)
    on = F.to_date(F.timestamp_seconds("collected_at"))
    dates = sorted(r[0] for r in obs.select(on).distinct().collect())

    def files():
        return {f"{d}/{f}" for d, _, names in os.walk(f"{store}/results") for f in names if f.startswith("part-")}

    touched = {}
    for date in dates:
        batch, before = obs.where(on == F.lit(date)), files() if touched else set()
        daily.refresh_days(batch, date, zones, store)
        days = {str(r.day) for r in jobs.hourly_rows(batch, zones).select("day").distinct().collect()}
        changed = {f.split("day=")[1][:10] for f in files() ^ before}
        assert changed == days
        for day in days:
            touched.setdefault(day, []).append(date)
    stored = lambda: daily.daily_results(spark, store)
    found = stored().collect()
    want = jobs.hourly_zone_load_by_day(obs, zones)
    assert diff_rows(stored().drop("updated_on", "updates").collect(), want.collect()) == []
    updates = {str(r.day): (r.updated_on, r.updates) for r in found}
    assert updates == {day: (own[-1], len(own)) for day, own in touched.items()}
    daily.refresh_days(obs.where(on == F.lit(dates[-1])), dates[-1], zones, store)
    assert diff_rows(stored().collect(), found) == []
    daily.refresh_days(obs.limit(0), datetime.date(2030, 1, 1), zones, store)
    assert diff_rows(stored().collect(), found) == []
