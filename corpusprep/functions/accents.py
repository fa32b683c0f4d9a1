"""Accent stripping without a Python worker.

Spark has no Unicode normalisation function. Accent stripping is "canonical
decomposition, then drop nonspacing marks (category Mn)", and for almost every
code point that is a fixed map to zero or one other code point, so it becomes a
single ``translate`` call. The table is computed from ``unicodedata`` when the
module is first used.

Characters that decompose into several code points that all survive (Hangul
syllables, some Indic vowel signs) are left as they are: they compare equal to
the decomposed form after canonical composition. The few whose surviving parts
do not recompose to the original are expanded explicitly.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_accents_py(text: str) -> str:
    """Plain-Python definition used to build the table and in tests."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn")


@functools.lru_cache(maxsize=1)
def accent_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(from, to, expansions): ``translate(c, from, to)`` deletes the tail of
    ``from`` beyond ``to``; expansions are (char, replacement) pairs applied first."""
    mapped_from: list[str] = []
    mapped_to: list[str] = []
    deleted: list[str] = []
    expansions: list[tuple[str, str]] = []
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        out = strip_accents_py(ch)
        if out == ch:
            continue
        if out == "":
            deleted.append(ch)
        elif len(out) == 1:
            mapped_from.append(ch)
            mapped_to.append(out)
        elif unicodedata.normalize("NFC", out) != unicodedata.normalize("NFC", ch):
            expansions.append((ch, out))
    return "".join(mapped_from + deleted), "".join(mapped_to), tuple(expansions)


def accent_strip(col: Column) -> Column:
    source, target, expansions = accent_tables()
    for ch, out in expansions:
        col = F.replace(col, F.lit(ch), F.lit(out))
    return F.translate(col, source, target)
