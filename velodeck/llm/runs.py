"""Corpus queries: functions of (spark, folder) over the stored tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodeck.llm import (
    bit_planes, decontamination, main_text, maxent, nearest, ngram_join, packing, secret_scan, shards, surrogates, token_counts, toxicity, whitening,
)
from velodeck.llm.encoders import tokenizer_file

#: Surrogates can be undone by whoever knows the key; set your own where that matters.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "velodeck")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds 1024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit=1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into sequences of power-of-two length up to 2048 tokens."""
    return pack(_table(spark, folder, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    """The sequences of ``docs``, each with a checksum of its token ids in place of the ids."""
    pieces = packing.cut_documents(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"), longest=2048)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.number_sequences(digests)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document: texts linked by 85 % common word 4-grams."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"), n=4, percent=85)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat benchmark items verbatim, and which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_matches(docs, _table(spark, folder, "benchmark"), window=13)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        decontamination.is_contaminated(share=20).alias("contaminated"), "match_start", "match_words",
    )


def held_out(parts: int) -> F.Column:
    """Whether a document is kept from learning: one in ``parts``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Learned from the labelled documents that are not held out."""
    return toxicity.learn_toxicity(docs, _table(spark, folder, "labels").where(~held_out(5)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document; a fifth is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, folder, docs))
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, those in encoded layers included, as spans of its text."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("plain_spans", 256).alias("base_sha256"), "spans")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return surrogates.replace_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), SURROGATE_KEY)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a language model of the corpus; a tenth is held out."""
    return maxent.score_texts(_table(spark, folder, "documents"), held_out(10))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product with every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight by its id, and the one it would have of nine."""
    text = F.coalesce("text", F.lit(""))
    measured = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shards.assign_shards(measured, 8).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight main components of all, each with unit variance."""
    return whitening.whiten_vectors(_table(spark, folder, "embeddings"), components=8)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster of sixteen after three rounds of k-means in whole numbers."""
    return bit_planes.cluster_vectors(_table(spark, folder, "embeddings"), clusters=16, rounds=3)
