import random

from plain_words import lettered, spaced

from velodeck.llm import decontamination, ngram_join


def made_up_texts(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 3, 4, 30, 80]))) for _ in range(30)]
    for text in list(texts[:12]):
        copy = text.split()
        for _ in range(rng.randint(0, 3)):
            if copy:
                copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy).upper())
    return [*texts, None, "", texts[5], texts[5]]


def linked_groups(texts):
    sets = []
    for text in texts:
        w = spaced(text)
        sets.append({tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_groups_equal_comparing_all_pairs(spark):
    texts = made_up_texts(3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, component_id string")
    found = ngram_join.similar_documents(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == linked_groups(texts)


def test_rows_without_id_and_repeated_ids(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (3, text), (9, "else")], "doc_id bigint, text string")
    found = [(r.doc_id, r.component_id) for r in ngram_join.similar_documents(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, None), (7, 3), (7, 3), (3, 3), (9, 9)], key=str)
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_benchmark_words_equal_a_plain_search(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(words, k=k))) for i, k in enumerate([40, 13, 14, 5, 1, 0, 25])] + [(7, None), (None, "w1 w2"), (8, "w3 w4 w5")]
    texts = [" ".join(rng.choices(words, k=50)) for _ in range(20)] + [None, "", items[0][1].upper(), f"x, {items[1][1]}; y {items[6][1]}", "w3 w4"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, items int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    windows = {}
    for i, text in items:
        w = lettered(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(i)
    expected = []
    for i, text in enumerate(texts):
        w, hit, held = lettered(text), set(), set()
        for window, of in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    held |= of
        expected.append((i, len(w), len(hit), sorted(held - {None})))
    for block_bytes in (8_000_000, 60):
        found = decontamination.benchmark_matches(docs, bench, block_bytes=block_bytes).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == expected
    assert {r.n_hit for r in decontamination.benchmark_matches(docs, bench.limit(0)).collect()} == {0}


def test_each_pair_is_verified_once(spark, monkeypatch):
    verified, verify = [], ngram_join._verified

    def seen(pairs, *rest):
        verified.extend(map(tuple, pairs.collect()))
        return verify(pairs, *rest)

    monkeypatch.setattr(ngram_join, "_verified", seen)
    docs = spark.createDataFrame(list(enumerate(made_up_texts(4))), "doc_id bigint, text string")
    ngram_join.similar_documents(docs).count()
    assert verified and len(verified) == len(set(verified)) and all(a < b for a, b in verified)


def test_few_pairs_are_compared_among_copies_that_differ_a_little(spark, monkeypatch):
    rng, texts, compared, all_pairs = random.Random(6), [], [], ngram_join._all_pairs
    for _ in range(300):
        copy = [f"w{i}" for i in range(150)]
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(150)] = f"own{rng.randrange(10**9)}"
        texts.append(" ".join(copy))

    def seen(*rest):
        pairs = all_pairs(*rest)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(ngram_join, "_all_pairs", seen)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = ngram_join.similar_documents(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == linked_groups(texts)
    assert sum(compared) < len(texts)
