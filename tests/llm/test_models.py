import math
import random

import numpy as np
from plain_words import spaced
from pyspark.sql import functions as F

from velodeck.llm import maxent, nearest, toxicity


def test_frequencies_are_exact_and_the_model_beats_them_on_held_out_texts(spark):
    rng = random.Random(2)
    follow = {"a": "b", "b": "c", "c": "d", "d": "a"}
    texts = [None, "", "unseen words only"]
    for _ in range(200):
        word, out = rng.choice("abcd"), []
        for _ in range(40):
            out.append(word)
            word = follow[word] if rng.random() < 0.9 else rng.choice("abcd")
        texts.append(" ".join(out))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")
    for table_size in (400_000, 2):
        found = {r.doc_id: r for r in maxent.score_texts(docs, F.col("doc_id") % 5 == 2, table_size=table_size).collect()}
        counts = {}
        for i, text in enumerate(texts):
            for w in [*spaced(text), None] if i % 5 != 2 else []:
                counts[w] = counts.get(w, 0) + 1
        total = sum(counts.values())
        for i, text in enumerate(texts):
            tokens = [*spaced(text), None]
            base = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
            r = found[i]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
            assert math.isclose(r.base_score, base, rel_tol=1e-9)
        held = [r for r in found.values() if r.held_out and r.n_tokens > 10]
        assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert maxent.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_single_words_among_many_are_expected_after_the_words_they_follow(spark):
    rng = random.Random(5)
    words = [f"{i}ing" for i in range(300)]  # equally frequent, with one ending
    texts = []
    for _ in range(500):
        at = rng.randrange(300)
        texts.append(" ".join(words[(at + k) % 300] for k in range(60)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    held = maxent.score_texts(docs, F.col("doc_id") % 5 == 2).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.6 * held[1]


def test_chances_of_all_words_add_up_to_one_in_every_context():
    rng = np.random.default_rng(3)
    tree = maxent.plant_tree(rng.random(22))
    tree = tree._replace(weights=rng.normal(size=tree.cells).astype(np.float32))
    texts = np.array([[a, b, c] for a in (3, 8) for b in (0, 5) for c in range(22)])
    chances = maxent._log_chances(tree, texts.ravel(), np.arange(0, texts.size + 1, 3)).reshape(4, 22, 3)[:, :, 2]
    assert np.allclose(np.exp(chances).sum(axis=1), 1, atol=1e-4)
    assert len({round(c, 3) for c in chances[:, 7]}) == 4


def test_toxic_words_are_learned_and_rare_words_are_not_held_against_a_text(spark):
    rng = random.Random(4)
    plain = [f"word{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(rng.randint(20, 200))] + [f"once{i}"]
        toxic = i % 4 == 0
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["insult", "slur"]))  # stand-ins made up for the test
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (9000, None), (9001, ""), (9002, "never seen before")], "doc_id bigint, text string")
    known = spark.createDataFrame([*labels[:400], (None, 1), (3, None)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(docs, known)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    right = sum(found[i].predicted == toxic for i, toxic in labels[400:])
    assert right >= 0.97 * 200
    assert [found[i].predicted for i in (9000, 9001, 9002)] == [0, 0, 0]
    one_class = toxicity.learn_toxicity(docs, known.where("toxic = 0"))
    assert {r.predicted for r in toxicity.score_toxicity(docs, one_class).collect()} == {0}


def test_neighbours_equal_comparing_with_every_vector(spark):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 340)]  # many equal vectors tie
    odd = [(900, None), (901, [0.1, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [0.5] * 6), (904, [0.5, 0.5])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>")
    found = nearest.nearest_by_product(vectors, vectors.where("vec_id % 20 = 0"), k=5, block=70).collect()
    whole = {i: [math.floor(256 * x) for x in v] + [0] * (6 - len(v)) for i, v in [*rows, odd[-1]]}
    for query in range(0, 340, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert nearest.nearest_by_product(vectors.limit(0), vectors.limit(0)).count() == 0


def test_large_components_and_repeated_ids_take_part(spark):
    rows = [(1, [3e6, 1.0]), (2, [2e6, -5.0]), (2, [-1.0, 2.0]), (3, [1e12, 0.5]), (4, [0.25, 0.5]), (5, [1e300, 0.0]), (4, [0.25, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest.nearest_by_product(vectors, vectors.where("vec_id = 4"), k=9).collect()
    whole = {(i, *(max(min(math.floor(256 * x), 2**63 - 1), -(2**63)) for x in v)) for i, v in rows}
    scores = sorted((-min(64 * a + 128 * b, 2**63 - 1), i) for i, a, b in whole if i != 4)
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]


def test_toxicity_of_empty_tables_and_clashing_columns(spark):
    # The insult is made up for the test.
    rows = [(i, f"some plain words number {i} " + ("you awful blorp" if i % 3 == 0 else "and a friend"), 9.5) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None, 9.5), (901, "", 9.5)], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(180)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert all(found[i].predicted == (i % 3 == 0) for i in range(240))
    assert 0 <= found[900].score == found[901].score < 0.5
    model = toxicity.learn_toxicity(docs.limit(0), labels.limit(0))
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
