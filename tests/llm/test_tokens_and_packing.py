import os
import zlib

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from velodeck.llm import packing, token_counts
from velodeck.llm.encoders import WordIds, tokenizer_file, word_ids
from velodeck.llm.packing import binary_lengths

ODD_TEXTS = [
    None, "", " ", "\n", "a", "The cat's  hat\tand 12 more\n\nlines ", "It's done.\nNext line", "été Straße ÀÉ", "日本語 text",
    "before <|endoftext|> after", "x\x1cy z", "é combined", "word " * 3000, "same text", "same text", " lead", "trail ", "a \n b",
]


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")


def test_counts_equal_the_tokenizer(docs):
    whole = tokenizer("byte_bpe_50k.json")
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit=10).collect()}
    for i, text in enumerate(ODD_TEXTS):
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 10), text


def test_pieces_give_back_every_document(docs):
    whole = tokenizer("word_bpe_49k.json")
    pieces = packing.number_sequences(packing.cut_documents(docs, tokenizer_file("word_bpe_49k.json"), longest=256)).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = b"".join(p.ids for p in own)
        assert ids == b"".join(n.to_bytes(4, "little") for n in [*whole.encode(text or "", add_special_tokens=False).ids, 1])
        assert all(p.length & (p.length - 1) == 0 and p.length <= 256 and p.length * 4 == len(p.ids) for p in own)
        assert zlib.crc32(ids[:4]) >= 0 and own[0].start == 0 and {p.doc_tokens for p in own} == {len(ids) // 4}


def test_words_reach_the_model_without_the_patterns(monkeypatch):
    encoder, slow = WordIds(tokenizer_file("word_bpe_49k.json")), []
    monkeypatch.setattr(encoder, "_encode", lambda chunk, encode=encoder._encode: slow.append(chunk) or encode(chunk))
    text = "Été, straße!? Plain words; (brackets) it's ÿª. x1 end&&& µ, a--b word..."
    ids = b"".join(n.to_bytes(4, "little") for n in tokenizer("word_bpe_49k.json").encode(text, add_special_tokens=False).ids)
    assert encoder(text) == ids
    assert set(slow) == {",", "!?", ";", "(brackets)", "it's", ".", "x1", "&&&", "a--b", "..."}


def test_workers_keep_no_words_after_a_task(spark, docs):
    content = tokenizer_file("word_bpe_49k.json")
    packing.cut_documents(docs, content).collect()

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(word_ids(content).table)] * batch.num_rows)], names=["n"])

    assert {r.n for r in spark.range(8, numPartitions=8).mapInArrow(sizes, "n bigint").collect()} == {0}


def test_binary_lengths_add_up():
    assert binary_lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]
    assert all(sum(binary_lengths(n, 16)) == n for n in range(1, 100))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_counts.count_tokens(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert packing.cut_documents(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
