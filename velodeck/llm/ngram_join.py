"""Documents that share most of their word n-grams, linked into groups.

The join follows the prefix-filtering principle. All n-grams are ordered rare first. If two sets
are similar enough, the first few n-grams of each must have one in common, so only these
prefixes are joined. Length, place of the common n-gram and sketches of the sets rule out most
pairs that meet; every pair left is verified once, on its texts.

Equal sets are one node from the start. Copies that differ a little meet in many prefixes, so
each n-gram first links its documents to one hub, and only documents that are still in
different groups are then compared with each other. Every link between groups is found, while
the pairs inside a large group are not listed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodeck.llm.batches import filled_table, map_batches, slices, utf8_texts, with_text_columns
from velodeck.llm.components import connected_components
from velodeck.llm.scratch import Scratch
from velodeck.llm.words import SPACES, Words, mix, sequence_hashes

_SPREAD = 16
#: Longs in the sketch of a set. Each n-gram flips one of their bits, so sets differ in at least as many n-grams as their sketches in bits.
_SKETCH = 8
#: How many hubs a document tries to link to in each round before all remaining pairs are compared.
_TRIES = (1, 6)


def ngram_sets(words: np.ndarray, ends: np.ndarray, n: int) -> list[np.ndarray]:
    """The different n-grams of each text, sorted, as hashes; a shorter text is one n-gram."""
    grams = {k: sequence_hashes(words, k) for k in range(1, n + 1)}
    sets = []
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        size = min(end - start, n)
        if size == n:
            sets.append(np.unique(grams[n][start : end - n + 1]))
        else:
            sets.append(mix(grams[size][start : start + 1] + np.uint64(size)) if size else np.empty(0, np.uint64))
    return sets


def gram_levels(docs: DataFrame, text: str, n: int) -> np.ndarray:
    """How common n-grams are, on a logarithmic scale, by the cell that their hash falls into.

    There is a cell for every fifty to a hundred words of the corpus, up to 2**22 of them. An n-gram that
    many documents share raises its cell, which is enough to put it late in the order.
    """
    size = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    cells = 1 << min(max((size // 600).bit_length(), 12), 22)
    split = Words(SPACES)

    def count(own: np.ndarray, part: pa.RecordBatch) -> None:
        found = np.concatenate(ngram_sets(*split(utf8_texts(part, text)), n) or [np.empty(0, np.uint64)])
        cell, times = np.unique(_cell(found, cells), return_counts=True)
        own[cell] += times.astype(np.uint32)

    return filled_table(docs.select(text), count, np.zeros(cells, np.uint32), np.add, lambda block: np.minimum(8 * np.log2(block + 1.0), 255).astype(np.uint8))


def _cell(grams: np.ndarray, cells: int) -> np.ndarray:
    """The cell, of a power of two, that the highest bits of a hash name."""
    return (grams >> np.uint64(65 - cells.bit_length())).astype(np.int64)


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: size and fingerprint of its set, its rare-first prefix, its spread and its sketch."""
    shared = docs.sparkSession.sparkContext.broadcast(gram_levels(docs, "text", n))
    fields = {"n": "bigint", "print_1": "bigint", "print_2": "bigint", "prefix": "array<bigint>", "spread": "array<int>", "sketch": "array<bigint>"}

    def start():
        split, levels = Words(SPACES), shared.value

        def columns(part):
            sets = ngram_sets(*split(utf8_texts(part, "text")), n)
            prints = [[int(np.bitwise_xor.reduce(mix(s + np.uint64(k))).astype(np.int64)) for s in sets] for k in (1, 2)]
            prefixes, spreads, sketches = [], [], []
            for s in sets:
                order = np.lexsort([s, levels[_cell(s, len(levels))]])
                keep = len(s) - (percent * len(s) + 99) // 100 + 1 if len(s) else 0
                prefixes.append(s[order[:keep]].astype(np.int64))
                spreads.append(np.bincount((s & np.uint64(_SPREAD - 1)).astype(np.int64), minlength=_SPREAD))
                flips = np.bincount((s % np.uint64(64 * _SKETCH)).astype(np.int64), minlength=64 * _SKETCH)
                sketches.append(np.packbits(flips & 1).view(np.int64))
            return [[len(s) for s in sets], *prints, prefixes, spreads, sketches]

        return columns

    return with_text_columns(docs, "text", fields, start)


def _can_link(percent: int, a: str, b: str) -> F.Column:
    """Length and place filters for two documents that meet in a prefix n-gram."""
    n_a, n_b, at_a, at_b = (F.col(x) for x in (f"n_{a}", f"n_{b}", f"at_{a}", f"at_{b}"))
    rest = F.least(n_a - at_a, n_b - at_b)
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & (rest * (100 + percent) >= percent * (n_a + n_b))


def _look_alike(percent: int) -> F.Column:
    """Whether the sketches of a and b leave room for enough common n-grams."""
    apart = sum(F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(_SKETCH))
    both = F.col("n_a") + F.col("n_b")
    return (both - apart) * (100 + percent) >= 2 * percent * both


def _texts_of(pairs: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` without most of those that no pair names.

    Named ids set bits in a small table that goes to every task, so other texts are dropped where
    they are read. The few that share a bit find no pair later.
    """
    bits = 1 << min(max((32 * pairs.count()).bit_length(), 10), 24)
    cell = F.pmod(F.xxhash64("doc"), F.lit(bits))

    def mark(own: np.ndarray, batch: pa.RecordBatch) -> None:
        own[np.asarray(batch.column(0))] = 1

    named = pairs.select(F.explode(F.array("a", "b")).alias("doc")).select(cell)
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(filled_table(named, mark, np.zeros(bits, np.uint8), np.bitwise_or)))

    def is_named(cells: pd.Series) -> pd.Series:
        at = cells.to_numpy(np.int64)
        return pd.Series((shared.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    is_named.__annotations__ = {"cells": pd.Series, "return": pd.Series}
    return scratch.keep(docs.where("doc IS NOT NULL").where(F.pandas_udf(is_named, "boolean")(cell)))


def _verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int, scratch: Scratch) -> DataFrame:
    """Those of the different pairs (a, b) whose sets are similar enough, from their texts."""
    texts = _texts_of(pairs, docs, scratch)
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("doc").alias(side), F.col("text").alias(f"text_{side}")), side)

    def verify(batches):
        split = Words(SPACES)
        for batch in batches:
            for half in slices(batch, "text_a"):
                for part in slices(half, "text_b"):
                    sets_a, sets_b = (ngram_sets(*split(utf8_texts(part, f"text_{side}")), n) for side in "ab")
                    common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(sets_a, sets_b, strict=True)])
                    union = np.array([len(x) + len(y) for x, y in zip(sets_a, sets_b, strict=True)]) - common
                    yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    return map_batches(pairs.select("a", "b", "text_a", "text_b"), verify, "a bigint, b bigint")


def _new_pairs(pairs: DataFrame, tried: DataFrame | None, members: DataFrame, percent: int) -> DataFrame:
    """Pairs that were not verified before and whose sets are spread alike enough."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    if tried is not None:
        pairs = pairs.join(tried, ["a", "b"], "left_anti")
    for side in "ab":
        pairs = pairs.join(members.select(F.col("doc").alias(side), F.col("n").alias(f"n_{side}"), F.col("spread").alias(f"spread_{side}")), side)
    common = F.aggregate(F.zip_with("spread_a", "spread_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    return pairs.where(common * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _between_groups(met: DataFrame, groups: DataFrame) -> DataFrame:
    """The n-grams in which documents of different groups meet, each with its ``hub``.

    The hub is the document that has the fewest rarer n-grams before this one. Among copies that differ
    a little it is the one with the fewest changes of its own, which most of the others resemble enough.
    """
    of_gram = Window.partitionBy("gram")
    left = met.select("gram", "doc", "n", "at").join(groups, "doc")
    hub = F.min(F.struct("at", F.xxhash64("doc", "gram").alias("turn"), "doc", "n", "group")).over(of_gram)
    left = left.withColumns({"low": F.min("group").over(of_gram), "high": F.max("group").over(of_gram), "hub": hub}).where("low < high")
    return left.select("gram", "doc", "n", "at", "group", "hub", (F.col("group") == F.col("hub.group")).alias("main"))


def _merged(groups: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """``groups`` after those that ``links`` connect became one."""
    for side in "ab":
        links = links.join(groups.select(F.col("doc").alias(side), F.col("group").alias(f"group_{side}")), side)
    joined = connected_components(links.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")), scratch)
    moved = groups.join(joined.withColumnRenamed("node", "group"), "group", "left")
    return scratch.keep(moved.select("doc", F.coalesce("component", "group").alias("group")))


def _hub_pairs(left: DataFrame, percent: int, tries: int) -> DataFrame:
    """Pairs of a document with the hubs of n-grams whose hub is in another group, a few for each."""
    near = left.where("NOT main").select(*[F.col(f"hub.{c}").alias(f"{c}_a") for c in ("doc", "n", "at")], *[F.col(c).alias(f"{c}_b") for c in ("doc", "n", "at")])
    near = near.where(_can_link(percent, "a", "b")).groupBy(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).agg(F.min("at_a").alias("at"))
    turn = F.row_number().over(Window.partitionBy("b").orderBy("at", F.xxhash64("a", "b")))
    return near.withColumn("turn", turn).where(F.col("turn") <= tries).select("a", "b")


def _all_pairs(left: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents of different groups that meet and may link."""
    a, b = (left.select("gram", *[F.col(c).alias(f"{c}_{s}") for c in ("doc", "n", "at", "group", "main", "sketch")]) for s in "ab")
    pairs = a.join(b.where("NOT main_b"), "gram").where("group_a != group_b AND (main_a OR doc_a < doc_b)").where(_can_link(percent, "a", "b") & _look_alike(percent))
    return pairs.select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b")).distinct()


def similar_documents(docs: DataFrame, id_: str = "doc_id", text: str = "text", n: int = 4, percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    A document's set holds its different word ``n``-grams, A to Z as lower case; a text of fewer
    words is one n-gram, and one without words or a null text has an empty set and no links. Two
    documents link if their common n-grams are at least ``percent`` in a hundred of those of
    either. ``component_id`` is the smallest id that links lead to, the document's own included.

    Ids are whole numbers. Rows that repeat an id are one document for links. A row without an id
    links with nothing and has no component. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_).cast("bigint").alias("doc"), F.col(text).alias("text"))
    with Scratch(docs.sparkSession, "ngram-join") as scratch:
        signatures = scratch.keep(_signatures(docs, n, percent))
        equal = ["n", "print_1", "print_2"]
        classes = signatures.where("n > 0 AND doc IS NOT NULL").groupBy(*equal).agg(F.min("doc").alias("first"))
        # Sets that are equal share one node: the smallest id among them.
        nodes = signatures.join(classes, equal).where("doc = first").select("doc", "n", "prefix", "spread", "sketch")

        # In order of size a document's best partners in an n-gram are its neighbours.
        met = nodes.select("doc", "n", F.posexplode("prefix").alias("at", "gram"))
        by_size = Window.partitionBy("gram").orderBy("n", "doc")
        met = met.withColumns({"next": F.lead("n").over(by_size), "last": F.lag("n").over(by_size)})
        met = scratch.keep(met.where(f"100 * n >= {percent} * next OR 100 * last >= {percent} * n").select("gram", "doc", "n", "at"))

        members = scratch.keep(nodes.select("doc", "n", "spread", "sketch").join(met.select("doc").distinct(), "doc"))
        groups, tried = members.select("doc", F.col("doc").alias("group")).distinct(), None
        for tries in (*_TRIES, None):
            met = scratch.keep(_between_groups(met, groups))
            pairs = _all_pairs(met.join(members.select("doc", "n", "sketch"), ["doc", "n"]), percent) if tries is None else _hub_pairs(met, percent, tries)
            pairs = scratch.keep(_new_pairs(pairs, tried, members, percent))
            tried = pairs if tried is None else tried.union(pairs)
            links = scratch.keep(_verified(pairs, docs, n, percent, scratch))
            if not links.isEmpty():
                groups = _merged(groups, links, scratch)

        groups = groups.select(F.col("doc").alias("first"), F.col("group").alias("component"))
        found = signatures.select("doc", *equal).join(classes, equal, "left").join(groups, "first", "left")
        return scratch.result(
            found.select(F.col("doc").alias(id_), F.col("n").alias("n_shingles"), F.when(F.col("doc").isNotNull(), F.coalesce("component", "first", "doc")).alias("component_id"))
        )
