"""Finding benchmark passages in training documents with suffix arrays of the training text.

Each task builds suffix arrays over shards of its own documents: the places in the text,
sorted by the words that follow them. Every suffix of a benchmark item is then looked up by
binary search, which gives all places where its next words stand verbatim. Words that no item
holds match nothing, so places that begin with one are left out of the arrays. Documents never
move; the benchmark's texts travel to the tasks in blocks of bounded size, one after the other,
and each worker builds its own lookup tables from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodeck.llm.batches import utf8_texts, with_text_columns
from velodeck.llm.words import PUNCTUATION, Words

FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "items": "array<bigint>",
    "match_start": "bigint",
    "match_words": "bigint",
    "hit_words": "binary",
}


def _packed(codes: np.ndarray, places: np.ndarray, depth: int, bits: int) -> np.ndarray:
    """The next ``depth`` codes from each place as rows of 64-bit keys that sort like them."""
    per_key = 63 // bits
    keys = np.zeros((-(-depth // per_key), len(places)), np.uint64)
    for k in range(len(keys) * per_key):
        row = keys[k // per_key]
        row <<= np.uint64(bits)
        if k < depth:
            row |= codes[places + k]
    return keys


def _below(keys: list[np.ndarray], others: np.ndarray) -> np.ndarray:
    """Whether each column of keys sorts before the other one."""
    less, equal = np.zeros(len(keys[0]), bool), np.ones(len(keys[0]), bool)
    for a, b in zip(keys, others, strict=True):
        less |= equal & (a < b)
        equal &= a == b
    return less


def _first_not_below(table: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Binary search for all ``wanted`` columns at once in the sorted columns of ``table``."""
    low, high = np.zeros(wanted.shape[1], np.int64), np.full(wanted.shape[1], len(order))
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        at = order[np.minimum(middle, len(order) - 1)]
        below = _below([row[at] for row in table], wanted) & open_
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


@dataclass
class Passages:
    """The different windows of a block of benchmark items, ready to be looked up."""

    vocabulary: np.ndarray
    bits: int
    depth: int
    lower: np.ndarray
    upper: np.ndarray
    sizes: np.ndarray
    item_ends: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, ids: list[int | None], texts: list[bytes], window: int) -> Passages:
        """Every ``window`` consecutive words of an item; a shorter item is one window."""
        words, ends = Words(PUNCTUATION)(texts)
        vocabulary, codes = np.unique(words, return_inverse=True)
        bits = max(1, int(len(vocabulary) + 1).bit_length())
        codes = np.concatenate([codes.astype(np.uint64) + np.uint64(1), np.zeros(window, np.uint64)])
        lengths = np.diff(ends)
        counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        item = np.repeat(np.arange(len(texts)), counts)
        starts = ends[item] + np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
        sizes = np.minimum(lengths[item], window)
        lower = np.zeros((len(_packed(codes, starts[:0], window, bits)), len(starts)), np.uint64)
        upper = lower.copy()
        for size in np.unique(sizes):
            of = np.flatnonzero(sizes == size)
            # What follows a short window is free: from all zeros to all ones.
            padded = np.zeros((window, len(of)), np.uint64)
            padded[:size] = codes[starts[of] + np.arange(size)[:, None]]
            ones = padded.copy()
            ones[size:] = (1 << bits) - 1
            for rows, out in ((padded, lower), (ones, upper)):
                flat = rows.T.ravel()
                out[:, of] = _packed(flat, np.arange(len(of)) * window, window, bits)
        order = np.lexsort([sizes, *lower[::-1]])
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(lower[:, order], axis=1) != 0).any(axis=0) | (np.diff(sizes[order]) != 0)
        first = np.flatnonzero(new)
        numbers = np.array([-1 if i is None else i for i in ids], np.int64)
        return cls(vocabulary, bits, window, lower[:, order[first]], upper[:, order[first]], sizes[order[first]], np.append(first, len(order)), numbers[item[order]])

    def find(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All occurrences in a shard: their places, window numbers and documents.

        ``words`` are the shard's hashed words, ``ends`` the bounds of its documents.
        """
        empty = np.empty(0, np.int64)
        if not len(self.sizes) or not len(words):
            return empty, empty, empty
        code = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[code] == words
        # Between documents stand zeros, which no window holds.
        document = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        slots = np.arange(len(words)) + document * self.depth
        codes = np.zeros(len(words) + len(ends) * self.depth, np.uint64)
        codes[slots] = np.where(known, code + 1, 0)
        places = np.flatnonzero(known)
        table = _packed(codes, slots[places], self.depth, self.bits)
        order = np.lexsort(table[::-1])
        low = _first_not_below(table, order, self.lower)
        # Not below the value after the highest: the end of a window's range.
        after = self.upper.copy()
        after[-1] += np.uint64(1)
        found = np.maximum(_first_not_below(table, order, after) - low, 0)
        window = np.repeat(np.arange(len(found)), found)
        rank = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found) + low[window]
        at = places[order[rank]] if len(rank) else empty
        return at, window, document[at]

    def items_of(self, documents: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different (document, item id) pairs behind occurrences; items without id drop out."""
        pairs = np.unique(np.stack([documents, windows]), axis=1)
        counts = np.diff(self.item_ends)[pairs[1]]
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - self.item_ends[pairs[1]], counts)
        both = np.unique(np.stack([np.repeat(pairs[0], counts), self.items[at]]), axis=1)
        return both[0][both[1] >= 0], both[1][both[1] >= 0]


@lru_cache(maxsize=1)
def _passages(block: Broadcast, window: int) -> Passages:
    """The lookup tables of a block, built once by each worker that reads it."""
    return Passages.of(*block.value, window)


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Ids and texts of the benchmark in blocks of at most ``block_bytes`` of text, or one longer text; at least one."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item_id).cast("bigint"), F.col(text)).toLocalIterator():
        value = (row[1] or "").encode()
        if texts and size + len(value) > block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(value)
        size += len(value)
    yield ids, texts


def _longest_runs(marks: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start (in its document) and length of the first longest run of marked words of each."""
    start, length = np.full(len(ends) - 1, -1), np.zeros(len(ends) - 1, np.int64)
    for d in np.unique(np.searchsorted(ends, np.flatnonzero(marks), side="right") - 1):
        edges = np.flatnonzero(np.diff(marks[ends[d] : ends[d + 1]], prepend=False, append=False))
        runs = edges[1::2] - edges[::2]
        start[d], length[d] = edges[2 * runs.argmax()], runs.max()
    return start, length


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    block_bytes: int = 8_000_000,
    keep_text: bool = False,
) -> DataFrame:
    """``docs`` with what of the benchmark each document holds verbatim.

    A word is a run of letters, digits and characters beyond ASCII, A to Z taken as lower case.
    A document word is hit if it lies in ``window`` consecutive words that also stand so in an
    item; an item of fewer words counts if it stands whole. New columns: ``n_words``, ``n_hit``,
    ``items`` (ids of the items, each once, ascending), ``match_start`` and ``match_words`` (the
    longest stretch of hit words; -1 and 0 if there is none) and ``hit_words`` (a bit per word).

    A null or empty text has no words and no hits, as has every text if the benchmark is empty.
    An item without an id hits words but is not listed. Repeated rows are treated each for
    themselves; columns with the names of results are replaced. A benchmark of more than
    ``block_bytes`` of text is looked up block by block.
    """
    context = docs.sparkSession.sparkContext

    def searched(df: DataFrame, shared: Broadcast, again: bool, last: bool) -> DataFrame:
        def start():
            words_of, block = Words(PUNCTUATION), _passages(shared, window)

            def columns(part):
                words, ends = words_of(utf8_texts(part, text))
                at, window_no, document = block.find(words, ends)
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, at, 1)
                np.add.at(steps, at + block.sizes[window_no], -1)
                hit = np.cumsum(steps)[:-1] > 0
                of, item = block.items_of(document, window_no)
                items = [x.tolist() for x in np.split(item, np.searchsorted(of, np.arange(1, len(ends) - 1)))]
                if again:
                    for d, (bits, more) in enumerate(zip(part.column("hit_words").to_pylist(), part.column("items").to_pylist(), strict=True)):
                        own = slice(ends[d], ends[d + 1])
                        hit[own] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=ends[d + 1] - ends[d]).astype(bool)
                        items[d] = sorted({*items[d], *more})
                sums = np.concatenate([[0], np.cumsum(hit)])
                bits = [np.packbits(hit[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                return [np.diff(ends), np.diff(sums[ends]), items, *_longest_runs(hit, ends), bits]

            return columns

        return with_text_columns(df, text, FIELDS, start, keep_text or not last, reads=["hit_words", "items"] if again else [])

    # Once broadcast, a block lies in a file and no longer in this process.
    blocks = [context.broadcast(block) for block in _blocks(benchmark, item_id, item_text, block_bytes)]
    for k, shared in enumerate(blocks):
        docs = searched(docs, shared, again=k > 0, last=k == len(blocks) - 1)
    return docs


def is_contaminated(share: int = 20) -> F.Column:
    """Whether at least one in ``share`` words of a document is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
