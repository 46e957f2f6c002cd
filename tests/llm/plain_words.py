"""Words as the corpus operators define them, in plain Python."""

import re

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def lettered(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))
