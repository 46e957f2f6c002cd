"""Preparing a text corpus for training, stage by stage.

Every stage is a function of (spark, docs, folder), where ``folder`` holds the stored tables.
It works on all documents that the one before kept and returns them with the columns of
``documents``; the last returns the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodeck.llm import decontamination, ngram_join, runs, surrogates, toxicity
from velodeck.llm.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity models reject go.

    Null and empty texts say nothing and stay; repeated rows stay or go together.
    """
    scored = toxicity.score_toxicity(docs, runs.toxicity_model(spark, folder, docs), keep_text=True)
    return scored.where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of texts with 85 % common word 4-grams, the one with the smallest id stays.

    Rows that repeat id and text are one document, of which one row stays. Different texts with one
    id are different documents. Null and empty texts resemble nothing and stay.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = ngram_join.similar_documents(keyed, id_="_key", n=4, percent=85)
    rows = groups.groupBy("_key").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    # Only groups of more than one document need a choice, and that needs their ids.
    crowded = rows.groupBy("component_id").agg(F.count("*").alias("members")).where("members > 1").select("component_id")
    members = rows.join(crowded, "component_id").join(keyed.select("_key", "doc_id").distinct(), "_key")
    chosen = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("first")).select("component_id", "first._key")
    dropped = members.select("_key", "component_id").join(chosen, ["_key", "component_id"], "left_anti").select("_key")
    repeated = rows.where("n > 1").select("_key")
    once = keyed.join(dropped.union(repeated), "_key", "left_anti")
    again = keyed.join(repeated.join(dropped, "_key", "left_anti"), "_key", "left_semi").dropDuplicates(["_key", "doc_id", "text"])
    return once.unionByName(again).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which a twentieth or more repeats benchmark items verbatim go.

    Null and empty texts hold no item and stay; repeated rows stay or go together.
    """
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = decontamination.benchmark_matches(docs, benchmark, window=13, keep_text=True)
    return found.where(~decontamination.is_contaminated(share=20)).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data get surrogates; the text lengths are brought up to date.

    Every row stays, with a null text null and an empty one empty; repeated rows change alike.
    """
    replaced = surrogates.replace_personal_data(docs, runs.SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents become sequences of power-of-two length. A null text is packed like an empty one."""
    return runs.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    with Scratch(spark, "corpus-pipeline") as scratch:
        for _, stage in STAGES:
            docs = scratch.keep(stage(spark, docs, folder))
        return scratch.result(docs)
