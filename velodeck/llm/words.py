"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A to Z count as lower case. Words are runs of bytes other than the separators, which are
ASCII, so they are also runs of characters in UTF-8. The hash of a word is a polynomial over
a random value for each byte; two different words share one with a chance near 2**-58.
"""

from __future__ import annotations

import numpy as np

#: White space that ends a word; everything else belongs to words.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: All ASCII but digits and lower-case letters ends a word.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_BLOCK = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15 | 3)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread differences in any bits of 64-bit values over all bits, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """Splits texts into hashed words; one object serves a whole task."""

    def __init__(self, separators: bytes = SPACES):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        # A to Z are lower case by then, whatever the separators say of them.
        self.inside[ord("A") : ord("Z") + 1] = self.inside[ord("a") : ord("z") + 1]
        self.up = self.down = np.empty(0, np.uint64)

    def _block(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(data) >= len(self.up):
            self.up, self.down = (_powers(b, len(data) + 1) for b in (_ODD, _INVERSE))
        edges = np.flatnonzero(np.diff(self.inside[data], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts]), starts, ends

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin (and the last end)."""
        hashes, bounds, _ = self.with_endings(texts)
        return hashes, bounds

    def with_endings(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes and bounds, and a number for the last two bytes of each word."""
        data = np.frombuffer(b"\n".join([*texts, b""]) or b"\n", np.uint8)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        hashes, places, last, at = [], [], [], 0
        while at < len(data):
            end = min(at + _BLOCK, len(data))
            while end < len(data) and self.inside[data[end - 1]]:  # never cut a word
                gap = np.flatnonzero(~self.inside[data[end : end + _BLOCK]])
                end = end + int(gap[0]) + 1 if len(gap) else min(end + _BLOCK, len(data))
            h, starts, ends = self._block(data[at:end])
            last.append(ends + at - 1)
            hashes.append(h)
            places.append(starts + at)
            at = end
        places = np.concatenate(places)
        ends = np.concatenate(last)
        endings = _BYTES[data[ends]] + np.where(ends > places, _BYTES[data[ends - 1]], 0) * _ODD
        return np.concatenate(hashes), np.searchsorted(places, begins), mix(endings)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = words[:count].copy()
    for k in range(1, n):
        out = out * _ODD + words[k : k + count]
    return mix(out)
