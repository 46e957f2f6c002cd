"""Toxic texts told from ordinary ones by two language models.

One Kneser-Ney model is learned from toxic documents and one from ordinary ones. A word counts by
the number of different words before it, and a word pair by the number before the pair, so a
passage that was copied many times counts once. Expressions seen in few contexts fall back on
counts that both models share: they say nothing about the class, however rare they are.

A text is scored by the difference of its two log-likelihoods per word, for the whole text and
for its most toxic passage of a few words, so an insult shows in a text of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck.llm.batches import map_batches, slices, utf8_texts, with_text_columns
from velodeck.llm.scratch import Scratch
from velodeck.llm.words import PUNCTUATION, Words, sequence_hashes

_START = np.uint64(1)
_FEATURES = 4


def _look_up(table: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """The values of the wanted keys in a sorted table."""
    if not len(table):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return np.where(table[at] == wanted, values[at], missing)


def _pairs(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word (a mark at the start of a text), and the hash of both."""
    before = np.concatenate([[_START], words[:-1]]) if len(words) else words
    before[ends[:-1][np.diff(ends) > 0]] = _START
    return before, sequence_hashes(np.stack([before, words], axis=1).ravel(), 2)[::2]


@dataclass
class ToxicityModel:
    """Differences of toxic and ordinary log-probabilities, and how they make a score."""

    words: np.ndarray
    word_values: np.ndarray
    pairs: np.ndarray
    pair_values: np.ndarray
    passage: int
    weights: np.ndarray

    def features(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Per text: 1, the mean difference over the text, that of its most toxic passage, and its length.

        Among more passages one stands out by chance more easily, so the length is held against it.
        """
        _, pairs = _pairs(words, ends)
        known = _look_up(self.pairs, self.pair_values, pairs, np.nan)
        values = np.where(np.isnan(known), _look_up(self.words, self.word_values, words, 0.0), known)
        out = np.zeros((len(ends) - 1, _FEATURES))
        out[:, 0] = 1
        sums = np.concatenate([[0.0], np.cumsum(values)])
        for d in np.flatnonzero(np.diff(ends)):
            own = sums[ends[d] : ends[d + 1] + 1]
            width = min(self.passage, len(own) - 1)
            out[d, 1:] = (own[-1] - own[0]) / (len(own) - 1), (own[width:] - own[:-width]).max() / width, np.log(len(own))
        return out

    def scores(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(words, ends) @ self.weights, -30, 30)))


def _contexts(sample: DataFrame) -> DataFrame:
    """The different triples of a word, the one before and the one before that, by class."""

    def emit(batches):
        split = Words(PUNCTUATION)
        for batch in batches:
            for part in slices(batch, "text"):
                words, ends = split(utf8_texts(part, "text"))
                before, _ = _pairs(words, ends)
                first = np.concatenate([[_START], before[:-1]]) if len(words) else words
                first[ends[:-1][np.diff(ends) > 0]] = _START
                toxic = np.repeat(np.array(part.column(part.schema.get_field_index("toxic")).to_pylist(), np.int32), np.diff(ends))
                columns = [pa.array(toxic)] + [pa.array(x.astype(np.int64)) for x in (first, before, words)]
                yield pa.RecordBatch.from_arrays(columns, names=["toxic", "w0", "w1", "w2"])

    return map_batches(sample.select("text", "toxic"), emit, "toxic int, w0 bigint, w1 bigint, w2 bigint").distinct()


def _by_class(table: pd.DataFrame, key: str, values: list[str]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Keys in order, and each value as a row for ordinary and one for toxic texts."""
    wide = table.pivot(index=key, columns="toxic", values=values).fillna(0.0)
    keys = wide.index.to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(keys)
    rows = {v: np.stack([wide[v, c].to_numpy(float) if (v, c) in wide.columns else np.zeros(len(keys)) for c in (0, 1)])[:, order] for v in values}
    return keys[order], rows


def _fit_weights(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a little shrinkage."""
    w = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weight * (toxic - p)) - 1e-2 * w
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return w


def _model(n: DataFrame, seen: DataFrame, discount: float, trust: float, passage: int) -> ToxicityModel:
    """The differences of both classes' models, from the contexts of pairs (``n``) and of words (``seen``)."""
    sums = seen.groupBy("toxic").agg(F.sum("n").alias("n"), F.sum(F.least("n", F.lit(discount))).alias("rest")).toPandas().set_index("toxic")
    total, rest = (sums.loc[[0, 1], c].to_numpy(float)[:, None] for c in ("n", "rest"))

    # Words and pairs in more contexts than the discount have values of their own, as have the
    # words that such pairs begin with.
    kept = n.where(F.col("n") > discount).select("w1", "w2").distinct()
    frequent = seen.groupBy("w2").agg(F.max("n").alias("most")).where(F.col("most") > discount).select("w2").union(kept.select("w2")).distinct()
    keys, counts = _by_class(seen.join(frequent, "w2").toPandas(), "w2", ["n"])
    shared = counts["n"].sum(axis=0) / total.sum()
    chance = (np.maximum(counts["n"] - discount, 0) + rest * shared) / total
    # A word that only the shared counts speak for is neutral, whatever the classes' sizes.
    neutral = float(np.log(rest[1] / total[1] * total[0] / rest[0])[0])
    word_values = np.log(chance[1] / chance[0]) - neutral

    pairs = n.join(kept, ["w1", "w2"]).toPandas()
    starts = n.join(kept.select("w1").distinct(), "w1").groupBy("toxic", "w1")
    context, found = _by_class(starts.agg(F.sum("n").alias("n"), F.sum(F.least("n", F.lit(discount))).alias("rest")).toPandas(), "w1", ["n", "rest"])
    model = ToxicityModel(keys, word_values, np.empty(0, np.uint64), np.empty(0), passage, np.zeros(_FEATURES))
    if len(pairs):
        both = pairs[["w1", "w2"]].to_numpy(np.int64).astype(np.uint64)
        pairs["pair"] = sequence_hashes(both.ravel(), 2)[::2].astype(np.int64)
        pair, n_pair = _by_class(pairs, "pair", ["n"])
        ends = pairs.drop_duplicates("pair")
        order = np.argsort(ends["pair"].to_numpy(np.int64).astype(np.uint64))
        first, second = (ends[c].to_numpy(np.int64).astype(np.uint64)[order] for c in ("w1", "w2"))
        at = np.searchsorted(context, first)
        lower = np.stack([_look_up(keys, chance[c], second, 0.0) for c in (0, 1)])
        # The word's own chance also counts as if it had been seen ``trust`` times after the first word,
        # so few sightings in one class don't outweigh it. A pair is neutral like a word.
        size, rest = found["n"][:, at] + trust, found["rest"][:, at] + trust
        full = (np.maximum(n_pair["n"] - discount, 0) + rest * lower) / size
        model.pairs, model.pair_values = pair, np.log(full[1] / full[0] * (rest[0] / size[0]) / (rest[1] / size[1])) - neutral
    return model


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_: str = "doc_id", text: str = "text", label: str = "toxic",
    per_class: int = 8000, discounts: tuple[float, ...] = (3.0, 6.0, 12.0, 24.0), trust: float = 1000.0, passage: int = 2,
) -> ToxicityModel:
    """A model from the documents that ``labels`` marks 1 (toxic) or 0.

    At most about ``per_class`` documents of each class are used, chosen by a hash of their id; every
    fifth of them only sets the weights of the score and chooses one of ``discounts``. The more texts
    there are, the more often a word keeps to one class by chance, so larger corpora need a larger
    discount. Rows without an id, text or label teach nothing. Without examples of both classes every text scores the share of toxic labels.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_).alias("doc"), F.col(label).cast("int").alias("toxic")).dropna().distinct()
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_class / max(totals.get(1, 0), 1)).otherwise(per_class / max(totals.get(0, 0), 1))
    drawn = F.pmod(F.xxhash64("doc"), F.lit(1_000_003))
    chosen = known.where(drawn < share * 1_000_003).withColumn("fold", drawn % 5)
    rows = docs.select(F.col(id_).alias("doc"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc").where("text IS NOT NULL")
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.keep(rows.select("text", "toxic", "fold"))
        n = scratch.keep(_contexts(sample.where("fold > 0")).groupBy("toxic", "w1", "w2").agg(F.count("*").alias("n")))
        words = n.groupBy("toxic", "w2").agg(F.count("*").alias("n"))
        seen = scratch.keep(words)
        if {r.toxic for r in seen.select("toxic").distinct().collect()} != {0, 1}:
            prior = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
            none, value = np.empty(0, np.uint64), np.empty(0)
            return ToxicityModel(none, value, none, value, passage, np.array([np.log(prior / (1 - prior)), 0.0, 0.0, 0.0]))
        models = [_model(n, seen, discount, trust, passage) for discount in discounts]

        def measure(batches):
            split = Words(PUNCTUATION)
            for batch in batches:
                for part in slices(batch, "text"):
                    words = split(utf8_texts(part, "text"))
                    features = np.hstack([model.features(*words) for model in models])
                    columns = [part.column(part.schema.get_field_index("toxic")), pa.array(list(features), pa.list_(pa.float64()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["toxic", "features"])

        held = sample.where("fold = 0").mapInArrow(measure, "toxic int, features array<double>").toPandas()
    toxic = held["toxic"].to_numpy(float)
    features = np.stack(held["features"].to_list()) if len(held) else np.zeros((0, _FEATURES * len(models)))
    # Both classes weigh the same, so 0.5 is where a text speaks as much for one as for the other.
    weight = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1)) * len(toxic)
    losses = []
    for k, model in enumerate(models):
        own = features[:, _FEATURES * k : _FEATURES * (k + 1)]
        model.weights = _fit_weights(own, toxic, weight)
        losses.append((weight * np.logaddexp(0, np.where(toxic == 1, -1, 1) * (own @ model.weights))).sum())
    return models[int(np.argmin(losses))]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for toxic texts) and ``predicted`` (1 from 0.5 on).

    Whole texts are scored where they are read. A null or empty text gets the score of a text that
    says nothing. Repeated rows are scored alike; columns named like the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        split, own = Words(PUNCTUATION), shared.value

        def columns(part):
            scores = own.scores(*split(utf8_texts(part, text)))
            return [scores, (scores >= 0.5).astype(np.int32)]

        return columns

    return with_text_columns(docs, text, {"score": "double", "predicted": "int"}, start, keep_text)
