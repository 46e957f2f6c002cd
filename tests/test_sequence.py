"""Bucketed neighbours and runs equal a plain window over each station's whole history."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from velodeck.operators.current import kept_readings
from velodeck.operators.sequence import runs_of, with_previous
from velodeck.tables import observations

from compare import diff_rows
from samples import sample

COLUMNS = ["number", "last_update", "collected_at", "available_bikes", "available_bike_stands", "status"]


@pytest.fixture(scope="module")
def kept(spark):
    df = kept_readings(observations(spark, sample("sf0.01")), COLUMNS).cache()
    yield df
    df.unpersist()


@pytest.mark.parametrize("bucket", [60, 3600, 86400, 10**9])
def test_previous_reading(kept, bucket):
    w = Window.partitionBy("number").orderBy("last_update")
    want = kept.select(
        "number", "last_update", F.lag("last_update").over(w).alias("p"), F.lag("status").over(w).alias("s")
    )
    got = with_previous(kept, ["status"], bucket).select(
        "number", "last_update", F.col("prev_last_update").alias("p"), F.col("prev_status").alias("s")
    )
    assert diff_rows(got.collect(), want.collect()) == []


@pytest.mark.parametrize("bucket", [60, 3600, 86400])
def test_runs(kept, bucket):
    condition = F.col("available_bikes") <= 2
    whole = runs_of(kept, condition, 10**9).select("number", "last_update", "run")
    split = runs_of(kept, condition, bucket).select("number", "last_update", "run")
    assert whole.count() > 0
    assert diff_rows(split.collect(), whole.collect()) == []


def test_runs_are_maximal_stretches(kept):
    condition = F.col("available_bikes") <= 2
    w = Window.partitionBy("number").orderBy("last_update")
    flagged = kept.select("number", "last_update", F.coalesce(condition, F.lit(False)).alias("inside"))
    numbered = flagged.select(
        "number", "last_update", "inside", F.sum(F.when(F.col("inside"), 0).otherwise(1)).over(w).alias("brute")
    ).where("inside")
    got = runs_of(kept, condition, 3600).select("number", "last_update", "run")
    pairs = got.join(numbered, ["number", "last_update"])
    # The same readings group together under both numberings, one to one.
    assert pairs.groupBy("number", "run").agg(F.countDistinct("brute").alias("k")).where("k > 1").count() == 0
    assert pairs.groupBy("number", "brute").agg(F.countDistinct(F.coalesce("run", F.lit(-1))).alias("k")).where("k > 1").count() == 0
