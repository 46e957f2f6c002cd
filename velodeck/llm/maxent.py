"""A hashed maximum-entropy language model, trained and applied where the texts are.

Every frequent word is a leaf of a binary tree, in which words with the same ending stand side by
side; rarer words that fall between two of them share a leaf, in which their frequency decides. So
a word is a path of choices. The odds of each choice are those of the word frequencies, changed by
the summed weights of features of the context: the last word, the one before it (a skip feature),
and, for the first choices, both together. A feature at a choice is hashed to its weight, in a
table that grows with the vocabulary. Weights come from iterative scaling: tasks add up over their
own texts how often each turn was taken and expected, and only these sums travel.

Word counts cover the whole training corpus. A bounded table of frequent words is broadcast,
and the counts of the rest are joined to the few texts' words that need them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodeck.llm.batches import filled_table, map_batches, slices, utf8_texts, with_text_columns
from velodeck.llm.scratch import Scratch
from velodeck.llm.words import SPACES, Words, mix

#: Kinds of features: the last word, the word before it, both together.
LAST, SKIP, BOTH = range(3)
#: Choices for which pairs of words count. They are too rare to tell more than the kind of word.
_PAIRED = 4

_DEPTH = 4  # choices whose weights lie side by side in one row of the table
_ROW = 1 << _DEPTH
_CHUNK = 1 << 12
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA24BAED4963EE407], np.uint64)


class Tree(NamedTuple):
    """The choices that lead to each leaf, and what the model knows of them."""

    levels: int
    #: Logarithm of the odds of going right at each node, by word frequencies; node 1 is the root.
    odds: np.ndarray
    #: None until training.
    weights: np.ndarray | None = None

    @property
    def cells(self) -> int:
        """Size of the table of weights."""
        return _ROW << max(10, self.levels - 2)


def _ordered(words: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Hashes that sort words by their endings."""
    return (endings >> np.uint64(56) << np.uint64(56)) | (words >> np.uint64(8))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` of every different word of the column ``text``."""

    def count(batches):
        split, held, size = Words(SPACES), [], 0

        def counted():
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                words, _, endings = split.with_endings(utf8_texts(part, "text"))
                held.append(_ordered(words, endings))
                size += len(words)
                if size > 3_000_000:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return texts.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _leaves(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaf of each word, and which words are in the sorted table ``known``. Leaf 0 ends a text."""
    at = np.searchsorted(known, words)
    found = known[np.minimum(at, len(known) - 1)] == words if len(known) else np.zeros(len(words), bool)
    return (1 + 2 * at + found).astype(np.int32), found


def plant_tree(mass: np.ndarray) -> Tree:
    """A tree without features over leaves that are as frequent as ``mass`` says."""
    levels = max(1, int(len(mass) - 1).bit_length())
    odds, sums = np.zeros(1 << levels, np.float32), np.zeros(1 << levels)
    sums[: len(mass)] = mass
    for level in range(levels - 1, -1, -1):
        left, right = np.maximum(sums.reshape(-1, 2), 1e-9).T
        odds[1 << level : 2 << level] = np.log(right / left)
        sums = sums.reshape(-1, 2).sum(axis=1)
    return Tree(levels, odds)


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of all texts of a batch, and their bounds. No text is without its end."""
    rows = batch.column(batch.schema.get_field_index("leaves")).to_pylist()
    return np.frombuffer(b"".join(rows), np.int32).astype(np.int64), np.cumsum([0, *(len(r) // 4 for r in rows)])


def _contexts(leaves: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last word and the one before it, for every token; texts begin after two ends."""
    last = np.concatenate([[0], leaves[:-1]])
    last[bounds[:-1]] = 0
    before = np.concatenate([[0], last[:-1]])
    before[bounds[:-1]] = 0
    return last, before


def _log_chances(tree: Tree, leaves: np.ndarray, bounds: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """Logarithm of the probability of each token's leaf in its context.

    Given ``sums``, its first half counts the paths that each row of weights met, and the second
    adds up by how much more often the right turn was taken than expected.
    """
    out, one = np.zeros(len(leaves)), np.float32(1)
    # Arrays that were pickled have a data type of their own, with which numpy's ``at`` takes ten times as long.
    prior, weights, sums = (None if x is None else x.view(np.float32) for x in (tree.odds, tree.weights, sums))
    seen, missed = (None, None) if sums is None else sums.reshape(2, -1)
    shift = np.uint64(64 + _DEPTH - int(tree.cells - 1).bit_length())
    contexts = _contexts(leaves, bounds)
    for start in range(0, len(leaves), _CHUNK):
        part = slice(start, start + _CHUNK)
        path = leaves[part] + (1 << tree.levels)
        last, before = (c[part].view(np.uint64) + np.uint64(1) for c in contexts)
        hashes = {LAST: last * _ODD[0], SKIP: before * _ODD[1], BOTH: (last * _ODD[2]) ^ (before * _ODD[0])}
        hashes = {kind: mix(h) for kind, h in hashes.items()}
        chances = np.ones(len(path), np.float32)
        for level in range(tree.levels):
            node, inside = path >> (tree.levels - level), level % _DEPTH
            if not inside:
                top = node.view(np.uint64) * _ODD[3]
                kinds = (LAST, SKIP, BOTH) if level < _PAIRED else (LAST, SKIP)
                rows = [(((hashes[kind] ^ top) * _ODD[0]) >> shift << np.uint64(_DEPTH)).view(np.int64) for kind in kinds]
                if seen is not None:
                    ahead = tree.levels - level - _DEPTH
                    turns = (path >> ahead if ahead >= 0 else path << -ahead) & (_ROW - 1)
                    for row in rows:
                        np.add.at(seen, row + turns, one)
            cell = (node & ((1 << inside) - 1)) | (1 << inside)
            odds = prior.take(node)
            if weights is not None:
                for row in rows:
                    odds += weights.take(row + cell)
            away = (1 - 2 * ((path >> (tree.levels - level - 1)) & 1)).astype(np.float32)  # -1 to the right
            odds *= away
            np.exp(odds, out=odds)
            either = odds + one
            chances *= either
            if level % 2 or level == tree.levels - 1:
                out[part] -= np.log(chances)
                chances[:] = 1
            if missed is not None:
                odds /= either
                odds *= away
                for row in rows:
                    np.subtract.at(missed, row + cell, odds)
    return out


def _turns(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each choice went left and right, from the counts of the paths through its row."""
    paths = seen.reshape(-1, _ROW)
    left, right = np.zeros_like(paths), np.zeros_like(paths)
    for level in range(_DEPTH):
        sides = paths.reshape(len(paths), 1 << level, 2, -1).sum(axis=3)
        left[:, 1 << level : 2 << level], right[:, 1 << level : 2 << level] = sides[:, :, 0], sides[:, :, 1]
    return left.ravel(), right.ravel()


def train_tree(texts: DataFrame, tree: Tree, tokens: int, rate: float = 0.8) -> Tree:
    """``tree`` with weights learned from texts given as a column ``leaves`` of 32-bit numbers.

    This is one step of iterative scaling over all texts: each weight becomes the logarithm of how
    much oftener its feature met a turn than the word frequencies expect, damped where either is
    rare. ``tokens`` is about how many there are: tasks are few, as each sends a whole table, but
    count too little to overflow it.
    """
    context, cells = texts.sparkSession.sparkContext, tree.cells
    shared = context.broadcast(tree)

    def fill(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in slices(batch, "leaves"):
            _log_chances(shared.value, *_joined(part), sums)

    few = texts.select("leaves").coalesce(max(context.defaultParallelism, tokens >> 26))
    sums = filled_table(few, fill, np.zeros(2 * cells, np.float32), np.add)
    shared.unpersist()
    missed, (left, right) = sums[cells:], _turns(sums[:cells])
    weights = np.log((right + 3) / (np.maximum(right - missed, 0) + 3))
    weights -= np.log((left + 3) / (np.maximum(left + missed, 0) + 3))
    return tree._replace(weights=np.float32(rate) * weights)


def score_texts(docs: DataFrame, held_out: Column, id_: str = "doc_id", text: str = "text", table_size: int = 400_000) -> DataFrame:
    """Log-probabilities of every whole text, under word frequencies and under the model.

    Both learn from the rows where ``held_out`` is false. Tokens are the words between white
    space, A to Z as lower case, and one end. Returned are the id, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that training texts hold), ``train_tokens``, ``base_score`` (each token's
    frequency, 0.1 added to the count of known and of one unknown word) and ``score``, both sums
    of decimal logarithms.

    A null or empty text is just an end. Repeated rows are scored each for themselves, and rows
    without an id too; a null ``held_out`` counts as true. Without training texts every word is
    unknown. At most ``table_size`` words are broadcast.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_).alias("id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(text).alias("text"))
    with Scratch(spark, "language-model") as scratch:
        counts = scratch.keep(count_words(rows.where("NOT held_out")))
        ends = rows.where("NOT held_out").count()
        levels = counts.groupBy("n").count().orderBy(F.desc("n")).toPandas()
        fitting = levels["n"][levels["count"].cumsum() <= table_size]
        least = int(fitting.min()) if len(fitting) else 1 << 62
        table = counts.where(F.col("n") >= least).toArrow()
        known, n_known = table.column("word").to_numpy().view(np.uint64), table.column("n").to_numpy()
        order = np.argsort(known)
        known, n_known = known[order], n_known[order]
        shared = spark.sparkContext.broadcast((known, np.log10(n_known + 0.1)))

        def add_rare(mass: np.ndarray, batch: pa.RecordBatch) -> None:
            words, n = (batch.column(i).to_numpy() for i in range(2))
            np.add.at(mass, _leaves(shared.value[0], words.view(np.uint64))[0], n + 0.1)

        # Each word and the end have 0.1 added to their count, and so has an unknown word in every gap.
        mass = np.full(2 * len(known) + 2, 0.1)
        mass[0] += ends
        mass[2::2] += n_known
        if len(known) < levels["count"].sum():
            mass += filled_table(counts.where(F.col("n") < least).select("word", "n"), add_rare, np.zeros(len(mass)), np.add)
        total = ends + int((levels["n"] * levels["count"]).sum())
        different = int(levels["count"].sum()) + int(ends > 0)

        def start():
            split, (known, logs) = Words(SPACES), shared.value

            def columns(part):
                words, bounds, endings = split.with_endings(utf8_texts(part, "text"))
                words = _ordered(words, endings)
                leaves, found = _leaves(known, words)
                sums = np.zeros(len(words) + 1)
                np.cumsum(np.where(found, logs[np.maximum(leaves // 2 - 1, 0)] if len(logs) else 0.0, 0.0), out=sums[1:])
                own = list(zip(bounds[:-1], bounds[1:], strict=True))
                rare = [words[a:b][~found[a:b]].view(np.int64) for a, b in own]
                return [[leaves[a:b].tobytes() + bytes(4) for a, b in own], np.diff(sums[bounds]), rare]

            return columns

        read = with_text_columns(rows, "text", {"leaves": "binary", "log_counts": "double", "rare": "array<bigint>"}, start)
        read = scratch.keep(read.withColumn("row", F.monotonically_increasing_id()))
        tree = train_tree(read.where("NOT held_out"), plant_tree(mass), total)
        model = spark.sparkContext.broadcast((tree, np.log10(mass)))

        def of_leaves(batches):
            tree, log_mass = model.value
            for batch in batches:
                for part in slices(batch, "leaves"):
                    leaves, bounds = _joined(part)
                    values = _log_chances(tree, leaves, bounds) / np.log(10) - log_mass[leaves]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(part.schema.get_field_index("row")), pa.array(np.add.reduceat(values, bounds[:-1]))], names=["row", "of_leaves"]
                    )

        rare = read.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
        rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("log_rare"), F.count("n").alias("n_rare"))
        parts = read.select("row", "id", "held_out", "log_counts", (F.octet_length("leaves") / 4).cast("bigint").alias("n_tokens"), F.size("rare").alias("looked_up"))
        parts = parts.join(map_batches(read.select("row", "leaves"), of_leaves, "row bigint, of_leaves double"), "row").join(rare, "row", "left")
        logs = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0)) + float(np.log10(ends + 0.1))
        return scratch.result(
            parts.select(
                F.col("id").alias(id_), "held_out", "n_tokens",
                (F.col("n_tokens") - 1 - F.col("looked_up") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).cast("bigint").alias("n_known"),
                F.lit(total).cast("bigint").alias("train_tokens"),
                (logs - F.col("n_tokens") * float(np.log10(total + 0.1 * (different + 1)))).alias("base_score"),
                (logs + F.col("of_leaves")).alias("score"),
            )
        )
