"""Streaming jobs give the batch answer whatever the split into micro-batches and restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F
from velodeck.plans import jobs
from velodeck.sources import feeds
from velodeck.streaming import landing
from velodeck.tables import observations, read_table

from compare import diff_rows
from samples import sample

PARTS = 4


def scratch():
    return tempfile.mkdtemp(prefix="velodeck-test-", dir="/tmp")


@pytest.fixture(scope="module")
def obs(spark):
    df = observations(spark, sample("sf0.001")).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def arrivals(spark, obs):
    """The history as PARTS files by poll time, newest stretch landed first."""
    src = f"{scratch()}/source"
    lo, hi = obs.agg(F.min("collected_at"), F.max("collected_at")).first()
    part = F.floor((F.col("collected_at") - F.lit(lo)) * PARTS / F.lit(hi - lo + 1))
    for i in reversed(range(PARTS)):
        obs.where(part == i).coalesce(1).write.mode("append").parquet(src)
    return src


def drain(q):
    q.processAllAvailable()
    q.stop()
    assert q.exception() is None


def test_landing_resumes_without_loss_or_repeat(spark):
    records = read_table(spark, sample("sf0.001"), "feed_messages")
    cut = records.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY offset)")).first()[0]
    work = scratch()
    src = f"{work}/source"
    args = (f"{work}/raw", f"{work}/q", f"{work}/c", f"{work}/p")
    records.where(F.col("offset") <= cut).write.parquet(src)
    landing.land_messages(landing.record_stream(spark, src), *args).awaitTermination()
    first = landing.landed_messages(spark, f"{work}/raw").count()
    records.where(F.col("offset") > cut).write.mode("append").parquet(src)
    landing.land_messages(landing.record_stream(spark, src), *args).awaitTermination()
    landing.land_messages(landing.record_stream(spark, src), *args).awaitTermination()
    landed = landing.landed_messages(spark, f"{work}/raw")
    assert 0 < first < landed.count()
    assert landed.groupBy("partition", "offset").count().where("count > 1").count() == 0
    assert diff_rows(landed.collect(), feeds.decode_messages(records).collect()) == []
    progress = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/p")
    assert progress.agg(F.sum("arrived")).first()[0] == records.count()


def test_snapshot_ingest_matches_batch(spark):
    snaps = read_table(spark, sample("sf0.001"), "feed_snapshots")
    work = scratch()
    src = f"{work}/source"
    snaps.write.parquet(src)
    q = landing.ingest_snapshots(landing.snapshot_stream(spark, src), f"{work}/raw", f"{work}/f", f"{work}/c", "1 second")
    drain(q)
    got = landing.landed_snapshots(spark, f"{work}/raw")
    assert diff_rows(got.collect(), feeds.explode_snapshots(snaps).collect()) == []


def test_a_new_checkpoint_adds_to_the_landed_history(spark):
    work = scratch()
    records = read_table(spark, sample("sf0.001"), "feed_messages")
    halves = [records.where(F.col("offset") % 2 == k) for k in (0, 1)]
    for k, half in enumerate(halves):
        half.write.parquet(f"{work}/source{k}")
        for _ in range(2):  # the second run finds nothing new
            q = landing.land_messages(landing.record_stream(spark, f"{work}/source{k}"), f"{work}/raw", f"{work}/bad", f"{work}/c{k}")
            q.awaitTermination()
            assert q.exception() is None
    landed = landing.landed_messages(spark, f"{work}/raw")
    assert landed.count() == feeds.decode_messages(records).count()
    assert diff_rows(landed.select("partition", "offset").collect(), feeds.decode_messages(records).select("partition", "offset").collect()) == []
