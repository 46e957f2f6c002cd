import zlib
from collections import Counter

import numpy as np

from velodeck.llm import runs, shards


def plain_jump(key, count):
    """Jump consistent hashing as published, one key at a time."""
    place, jump = -1, 0
    while jump < count:
        place = jump
        key = (key * 2862933555777941757 + 1) % 2**64
        jump = int((place + 1) * (2**31 / ((key >> 33) + 1)))
    return place


def test_jump_hash_equals_the_published_steps():
    keys = np.random.default_rng(1).integers(0, 2**64, 500, dtype=np.uint64)
    for count in (1, 2, 8, 9, 1000):
        assert shards.jump_hash(keys, count).tolist() == [plain_jump(int(k), count) for k in keys]


def test_slots_have_no_gaps_and_a_new_shard_takes_its_share(spark):
    rows = [(i, f"t{i}", "old") for i in range(4000)] + [(7, "again", "old")] * 2000 + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, Shard string").repartition(7)
    found = shards.assign_shards(docs, 8)
    assert found.columns == ["doc_id", "text", "shard", "slot", "grown_shard"]
    found = found.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((i, t) for i, t, _ in rows)
    for shard in range(8):
        own = sorted(r.slot for r in found if r.shard == shard)
        assert own and own == list(range(len(own)))
    moved = {r.doc_id for r in found if r.shard != r.grown_shard}
    assert {r.grown_shard for r in found if r.doc_id in moved} == {8}
    assert 300 < len(moved) < 600  # about a ninth
    assert len({r.shard for r in found if r.doc_id == 7}) == 1
    assert shards.assign_shards(docs.limit(0), 8).count() == 0


def test_query_and_written_shards(spark, tmp_path):
    texts = {1: "née", 2: "", 3: None, 4: "line\nend"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = runs.document_shards(spark, str(tmp_path)).collect()
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
    shards.write_shards(docs, f"{tmp_path}/shards", 8)
    written = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert {(r.doc_id, r.text, r.shard) for r in written} == {(r.doc_id, texts[r.doc_id], r.shard) for r in found}
