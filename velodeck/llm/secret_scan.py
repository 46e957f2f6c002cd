"""Secrets in texts, also inside encoded layers.

The text itself is scanned first. URL and Unicode escapes are decoded in place, with all text
around them, and parts that look like base64 or compressed data are decoded alone. Each decoded
layer is scanned and searched for further layers until nothing new appears. A layer is decoded
once however often it occurs, so encodings that contain themselves end. What is found in a layer
is reported at every place where its encoded form stands in the text.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from velodeck.llm.batches import texts, with_text_columns

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ASSIGN_WORD = re.compile("passw|secret|token|api_?key", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Text without white space around escapes. Runs without an escape match too, so no character is read twice.
_URL = re.compile(r"(?:[^\s%]++|%[0-9A-Fa-f]{2})++")
_URL_PART = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:[^\s\\]++|\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}))++")
_UNICODE_PART = re.compile(r"(?:\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}))+")
_UNICODE_CHAR = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 wrapped over lines, as in mails and key files.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,}+\r?\n)++[A-Za-z0-9+/]++={0,2}")

_PIECE = 1 << 20
_OVERLAP = 1 << 12

Found = tuple[int, str, int]
#: Start and end, in the outer text, of a part of a layer given by its start and end.
Place = Callable[[int, int], tuple[int, int]]


def plain_secrets(text: str) -> Iterator[Found]:
    """Start, kind and end of the secrets that stand openly in a text."""
    if _ASSIGN_WORD.search(text):
        yield from ((m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6)
    if "AKIA" in text:
        yield from ((m.start(), "access", m.end()) for m in _ACCESS.finditer(text))
    yield from ((m.start(), "hex", m.end()) for m in _HEX.finditer(text))


def _unescaped(text: str, escape: re.Pattern, decode: Callable[[str], str]) -> tuple[str, Place]:
    """A text with its escapes decoded in place, and where a part of it stands in the text."""
    out, begins, origins, at, size = [], [], [], 0, 0
    for m in [*escape.finditer(text), None]:
        pieces = [(text[at : m.start() if m else len(text)], at, None)]
        if m:
            pieces.append((decode(m[0]), m.start(), m.end()))
            at = m.end()
        for piece, start, end in pieces:
            out.append(piece)
            begins.append(size)
            origins.append((start, end))
            size += len(piece)

    def place(first: int, last: int) -> tuple[int, int]:
        a, b = bisect_right(begins, first) - 1, bisect_right(begins, last - 1) - 1
        (start, escaped), (other, end) = origins[a], origins[b]
        return start if escaped else start + first - begins[a], end or other + last - begins[b]

    return "".join(out), place


def _from_url(escapes: str) -> str:
    return bytes.fromhex(escapes.replace("%", "")).decode("utf-8", "replace")


def _from_unicode(escapes: str) -> str:
    units = b"".join(int(m[1] or m[2], 16).to_bytes(2, "little") for m in _UNICODE_CHAR.finditer(escapes))
    return units.decode("utf-16-le", "replace")


def _inflated(data: bytes) -> Iterator[bytes]:
    """The content of zlib or gzip data in pieces that overlap, as far as it can be read."""
    stream, tail = zlib.decompressobj(47), b""
    while data and not stream.eof:
        try:
            piece = stream.decompress(data, _PIECE)
        except zlib.error:
            return
        data = stream.unconsumed_tail
        if piece:
            yield tail + piece
            tail = piece[-_OVERLAP:]


def _base64_runs(text: str) -> Iterator[tuple[bytes, tuple[int, int]]]:
    """The bytes behind runs that can be base64, and where each run stands.

    A run with slashes can also be a path, so each part between them counts alone too.
    """
    for run in _BASE64.finditer(text):
        parts, at = [(run[0], run.start())], run.start()
        if "/" in run[0]:
            for part in run[0].split("/"):
                if len(part) >= 16:
                    parts.append((part, at))
                at += len(part) + 1
        for part, start in parts:
            yield _from_base64(part), (start, start + len(part))
    for run in _WRAPPED.finditer(text):
        yield _from_base64("".join(run[0].split())), run.span()


def _from_base64(run: str) -> bytes:
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    run = run[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _is_compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if all(c.isprintable() or c.isspace() for c in text) else None


def _compressed_kinds(data: bytes, known: dict[bytes, set[str]]) -> set[str]:
    """Kinds of secrets in compressed data.

    One piece of the content is held at a time, however far the data expand. ``known`` has what was
    unpacked before, so data that contain themselves end.
    """
    key = hashlib.sha256(data).digest()
    if key not in known:
        known[key] = set()
        for piece in _inflated(data):
            known[key] |= {kind for _, kind, _ in find_secrets(piece.decode("utf-8", "replace"), known)[1]}
    return known[key]


def _layers(text: str) -> Iterator[tuple[str, Place]]:
    """Decoded layers directly inside a text, with the place of their parts in it."""
    for mark, run_of, part_of, decode in (("%", _URL, _URL_PART, _from_url), ("\\", _UNICODE, _UNICODE_PART, _from_unicode)):
        if mark not in text or not part_of.search(text):
            continue
        yield _unescaped(text, part_of, decode)
        # Each run also counts alone, as an assignment before it can take its first word for a value.
        for run in run_of.finditer(text):
            if part_of.search(run[0]):
                layer, place = _unescaped(run[0], part_of, decode)
                yield layer, lambda first, last, at=run.start(), place=place: tuple(at + i for i in place(first, last))


def _order(found: Found) -> tuple[int, int, int]:
    return found[0], KINDS.index(found[1]), found[2]


def find_secrets(text: str, known: dict[bytes, set[str]] | None = None) -> tuple[list[Found], list[Found]]:
    """The open secrets of a text, and all secrets with those of its encoded layers; both sorted."""
    plain = sorted(plain_secrets(text), key=_order)
    found, places, work = {text: set(plain)}, defaultdict(list), [text]
    known = {} if known is None else known

    def reach(layer: str, outer: str, place: Place) -> None:
        if layer not in found:
            found[layer] = set(plain_secrets(layer))
            work.append(layer)
        places[layer].append((outer, place))

    while work:
        outer = work.pop()
        for layer, place in _layers(outer):
            reach(layer, outer, place)
        for data, (start, end) in _base64_runs(outer):
            if _is_compressed(data):
                found[outer] |= {(start, kind, end) for kind in _compressed_kinds(data, known)}
            if layer := _readable(data):
                reach(layer, outer, lambda first, last, start=start, end=end: (start, end))
    # What a layer holds, all texts around it hold too, at every place where it stands.
    work = [(layer, secret) for layer, secrets in found.items() for secret in secrets]
    while work:
        layer, (first, kind, last) = work.pop()
        for outer, place in places[layer]:
            start, end = place(first, last)
            if (start, kind, end) not in found[outer]:
                found[outer].add((start, kind, end))
                work.append((outer, (start, kind, end)))
    return plain, sorted(found[text], key=_order)


def written(found: list[Found]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in found)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets of each whole text in place of the text.

    ``n_assign``, ``n_access`` and ``n_hex`` count the open secrets by kind: assigned
    passwords and keys, access key ids, and long hexadecimal strings. ``plain_spans`` lists
    them and ``spans`` lists all, encoded ones included, as ``kind:start:end`` in characters
    of the text, the end excluded. A null or empty text has none. Repeated rows are scanned
    each for themselves; columns named like the results are replaced.
    """
    fields = {f"n_{kind}": "bigint" for kind in KINDS} | {"plain_spans": "string", "spans": "string"}

    def start():
        def columns(part):
            both = [find_secrets(value) for value in texts(part, text)]
            counts = [[sum(f[1] == kind for f in plain) for plain, _ in both] for kind in KINDS]
            return [*counts, [written(plain) for plain, _ in both], [written(found) for _, found in both]]

        return columns

    return with_text_columns(docs, text, fields, start)
