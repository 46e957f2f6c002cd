"""Tokenizer files applied to texts through tables of chunks that were encoded before.

Encoding a text costs far more than splitting it at white space and looking its chunks up,
and most chunks of a corpus repeat. Both encoders give what the tokenizer itself gives:
texts where cutting at white space could change the tokens go to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import islice

from tokenizers import Tokenizer

#: White space that single spaces and line ends don't cover, and marks of special tokens.
_UNCOMMON = re.compile("[\t\x0b\x0c\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|[ \n][ \n]|<\\|")
_CONTROL_OR_SPECIAL = re.compile("[\x1c-\x1f\x85\xa0]|<\\|")
_LETTERS = "".join(c for c in map(chr, range(256)) if c.islower())
_MARKS = "!\"#$%&()*+,-./:;<=>?@[]^_{|}~"
_WORD_AND_MARKS = re.compile(f"([{_LETTERS}]+)([{re.escape(_MARKS)}]*)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, or else in the folder ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(content: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return Tokenizer.from_str(content)


def is_latin(text: str) -> bool:
    """Whether every character is in Latin-1, where normal forms and letter cases are plain."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class ChunkTable(dict):
    """Values by chunk of text: fixed ones of frequent chunks, and those met lately.

    A miss is computed and kept; ``trim`` drops kept ones past ``limit`` entries, so memory is
    bounded whatever the corpus holds.
    """

    def __init__(self, compute, frequent: dict, limit: int = 500_000):
        super().__init__(frequent)
        self.compute, self.frequent, self.limit = compute, frequent, limit

    def __missing__(self, chunk: str):
        value = self.compute(chunk)
        if len(chunk) <= 100:
            self[chunk] = value
        return value

    def trim(self) -> None:
        """Drop the newest half beyond the limit: frequent chunks were met early."""
        if len(self) > self.limit:
            early = dict(islice(self.items(), self.limit // 2))
            self.clear()
            self.update(early)
            self.update(self.frequent)


def byte_level_chunks(text: str) -> list[str] | None:
    """Chunks that a byte-level tokenizer never joins: words with the space before them.

    A chunk that opens a line starts with its line end, which is part of it; every other
    chunk stands for itself after one space. None if the text has other white space or marks
    of special tokens. The text is taken as if a line end came before it.
    """
    if not text or text[0] in " \n" or text[-1] in " \n" or _UNCOMMON.search(text):
        return None
    return ("\n" + text.replace("\n", " \n")).split(" ")


def chunk_length(tokenizer: Tokenizer, chunk: str) -> int:
    """Number of tokens of a chunk of ``byte_level_chunks``."""
    whole = chunk if chunk[0] == "\n" else " " + chunk
    return len(tokenizer.encode(whole, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def chunk_lengths(content: str) -> tuple[Tokenizer, ChunkTable]:
    """The tokenizer and its table of chunk lengths; the tasks of one worker share them."""
    tokenizer = load_tokenizer(content)
    return tokenizer, ChunkTable(lambda chunk: chunk_length(tokenizer, chunk), {})


def letter_forms(tokenizer: Tokenizer) -> dict[int, str] | None:
    """How the tokenizer writes the small Latin-1 letters for its model.

    None if it changes such letters before it splits, splits between them, or doesn't split
    them from the marks that follow.
    """
    normal, split = tokenizer.normalizer, tokenizer.pre_tokenizer
    if split is None or (normal and normal.normalize_str(_LETTERS + _MARKS) != _LETTERS + _MARKS):
        return None
    forms = {ord(c): "".join(piece for piece, _ in split.pre_tokenize_str(c)) for c in _LETTERS}
    whole = all([p for p, _ in split.pre_tokenize_str(_LETTERS + m)] == [_LETTERS.translate(forms), m] for m in (*_MARKS, _MARKS))
    return forms if whole else None


class WordIds:
    """Token ids of whole texts for a tokenizer that lower-cases and drops white space.

    Most chunks are a word of small letters, perhaps with marks after it. Such a word goes
    straight to the model, which takes a fourth of the time of the tokenizer's patterns.
    """

    def __init__(self, content: str):
        self.tokenizer = load_tokenizer(content)
        self.model, self.forms = self.tokenizer.model, letter_forms(self.tokenizer)
        self.table = ChunkTable(self._encode_chunk, {}, limit=200_000)

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        plain = _WORD_AND_MARKS.fullmatch(chunk) if self.forms else None
        if not plain:
            return self._encode(chunk)
        word, marks = plain.groups()
        if marks:
            return self.table[word] + self.table[marks]
        return array("I", [token.id for token in self.model.tokenize(word.translate(self.forms))]).tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids as consecutive little-endian unsigned 32-bit numbers."""
        if _CONTROL_OR_SPECIAL.search(text) or not is_latin(text):
            return self._encode(text)
        self.table.trim()
        return b"".join(map(self.table.__getitem__, text.lower().split()))


@lru_cache(maxsize=1)
def word_ids(content: str) -> WordIds:
    """The encoder of a tokenizer file; the tasks of one worker share it and its table."""
    return WordIds(content)
