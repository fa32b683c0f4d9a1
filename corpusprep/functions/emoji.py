"""Emoji matching and naming as Spark column expressions.

The inventory is the RGI emoji list shipped with ICU (``data/emoji_sequences.txt``).
Every U+FE0F in a sequence is optional, so ``❤`` and ``❤️`` both match. The
sequences are compiled into a prefix trie so that the regex engine never
backtracks across alternatives, and the longest sequence at a position always
wins (a ZWJ family, a flag or a keycap is one match, never its parts).
Look-aheads let the engine skip ordinary text and plain digits cheaply.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import unicodedata
import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusprep.functions import patterns as P

from corpusprep.functions.patterns import literal_replacement

_DATA = os.path.join(os.path.dirname(os.path.dirname(__file__)), "data", "emoji_sequences.txt")

VS16 = 0xFE0F
ZWJ = 0x200D

# Characters that start no emoji: ASCII except those of keycaps, and most alphabets. The ASCII ones
# are listed one by one, as Java then tests them all at once.
_PLAIN = "[" + "".join(f"\\x{c:02x}" for c in range(128) if chr(c) not in "0123456789#*") + r"\xaf-\x{203b}]"


@functools.lru_cache(maxsize=1)
def emoji_sequences() -> tuple[str, ...]:
    """All RGI emoji sequences, each U+FE0F made optional, longest first."""
    out: set[str] = set()
    with open(_DATA, encoding="ascii") as handle:
        for line in handle:
            line = line.strip()
            if not line or line.startswith("#"):
                continue
            cps = [int(x, 16) for x in line.split()]
            slots = [i for i, cp in enumerate(cps) if cp == VS16]
            for keep in itertools.product((True, False), repeat=len(slots)):
                drop = {s for s, k in zip(slots, keep) if not k}
                seq = "".join(chr(cp) for i, cp in enumerate(cps) if i not in drop)
                if seq:
                    out.add(seq)
    return tuple(sorted(out, key=lambda s: (-len(s), s)))


def _esc(ch: str) -> str:
    return f"\\x{{{ord(ch):x}}}"


def _char_class(chars: list[str]) -> str:
    cps = sorted(ord(c) for c in chars)
    parts = []
    start = prev = cps[0]
    for cp in cps[1:] + [None]:
        if cp is not None and cp == prev + 1:
            prev = cp
            continue
        if start == prev:
            parts.append(_esc(chr(start)))
        elif prev == start + 1:
            parts.append(_esc(chr(start)) + _esc(chr(prev)))
        else:
            parts.append(_esc(chr(start)) + "-" + _esc(chr(prev)))
        if cp is not None:
            start = prev = cp
    return "[" + "".join(parts) + "]"


def _trie_regex(strings, possessive: bool) -> str:
    root: dict = {}
    end = ""  # marks the end of a sequence inside a trie node
    for s in strings:
        node = root
        for ch in s:
            node = node.setdefault(ch, {})
        node[end] = True

    opt = "?+" if possessive else "?"

    def build(node: dict) -> str:
        terminal = end in node
        children = [c for c in node if c != end]
        if not children:
            return ""
        # Characters with the same continuations share one alternative: Java tries alternatives one by one.
        starts: dict[str, list[str]] = {}
        for c in sorted(children):
            starts.setdefault(build(node[c]), []).append(c)
        alts = [(_char_class(chars) if len(chars) > 1 else _esc(chars[0])) + rest for rest, chars in starts.items()]
        body = alts[0] if len(alts) == 1 else "(?:" + "|".join(alts) + ")"
        if terminal:
            if len(alts) == 1 and not body.startswith("(?:"):
                body = "(?:" + body + ")"
            return body + opt
        return body

    return build(root)


@functools.lru_cache(maxsize=2)
def emoji_pattern(guarded: bool = True) -> str:
    """Java regex matching one emoji sequence, longest first.

    ``guarded`` adds look-aheads on the possible first code points and uses
    possessive quantifiers; both are Java-only speed-ups that leave the
    matches unchanged. The unguarded form is also valid RE2 syntax.
    """
    seqs = emoji_sequences()
    trie = _trie_regex(seqs, possessive=guarded)
    if not guarded:
        return trie
    return f"(?!{_PLAIN})(?![0-9#*](?!\\x{{fe0f}}?\\x{{20e3}}))(?={_guard_class({ord(s[0]) for s in seqs})})(?:{trie})"


def _guard_class(first_code_points: set[int], gap: int = 64) -> str:
    """A character class holding every first code point of a sequence.

    Nearby code points are merged into ranges (gaps of at most ``gap``), which
    gives about 20 ranges instead of some 1,400 code points. The look-ahead
    runs at every position of the text, and Java tests a class range by range,
    so the short superset is about three times faster on post text. The trie
    after it still decides every match, so the matches are the same.
    """
    ranges: list[list[int]] = []
    for cp in sorted(first_code_points):
        if ranges and cp - ranges[-1][1] <= gap:
            ranges[-1][1] = cp
        else:
            ranges.append([cp, cp])
    parts = [_esc(chr(a)) if a == b else _esc(chr(a)) + "-" + _esc(chr(b)) for a, b in ranges]
    return "[" + "".join(parts) + "]"


def emoji_remove(col: Column) -> Column:
    return F.regexp_replace(col, F.lit(emoji_pattern()), F.lit(""))


def emoji_replace(col: Column, replacement: str) -> Column:
    return F.regexp_replace(col, F.lit(emoji_pattern()), F.lit(literal_replacement(replacement)))


def emoji_find_all(col: Column) -> Column:
    """Array of the emoji sequences in ``col``, in order; NULL for NULL."""
    return F.regexp_extract_all(col, F.lit(emoji_pattern()), F.lit(0))


def emoji_name(seq: Column) -> Column:
    """``grinning_face`` style name of one emoji sequence.

    Joins the Unicode character names of the code points with ``_``, skipping
    the zero-width joiner and U+FE0F; names are lower-cased with spaces and
    hyphens turned into ``_``. Names come from ICU, which ships with Spark.
    """
    chars = F.regexp_extract_all(seq, F.lit("(?s)."), F.lit(0))
    kept = F.filter(chars, lambda c: ~F.ascii(c).isin(ZWJ, VS16))
    names = F.transform(
        kept,
        lambda c: F.lower(
            F.translate(
                F.call_function(
                    "java_method",
                    F.lit("com.ibm.icu.lang.UCharacter"),
                    F.lit("getName"),
                    F.ascii(c),
                ),
                " -",
                "__",
            )
        ),
    )
    return F.array_join(names, "_")


@functools.lru_cache(maxsize=1)
def _names() -> dict[str, str]:
    """Emoji sequence -> name, for every sequence whose code points
    all have a name in this Python's Unicode tables (the same names ICU gives).
    Sequences with newer code points are named through ICU at run time."""
    names = {}
    for seq in emoji_sequences():
        try:
            parts = [unicodedata.name(ch) for ch in seq if ord(ch) not in (ZWJ, VS16)]
        except ValueError:
            continue
        names[seq] = "_".join(p.lower().replace(" ", "_").replace("-", "_") for p in parts)
    return names


_BUCKETS = 8192


def _name_of(seq: Column, own: Mapping[str, str]) -> Column:
    """The name of an emoji sequence from ``own`` or the Unicode tables; NULL for any other text.

    A map is searched entry by entry, so the names are dealt into many small maps by their checksum. The
    table is one string literal, which Spark parses once per query, not per row.
    """
    buckets: list[dict[str, str] | None] = [None] * _BUCKETS
    for emoji, name in sorted((_names() | dict(own)).items()):
        k = zlib.crc32(emoji.encode()) % _BUCKETS
        buckets[k] = (buckets[k] or {}) | {emoji: name}
    table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,string>>")
    return F.try_element_at(F.get(table, (F.crc32(seq) % _BUCKETS).cast("int")), seq)


def emoji_names(table: DataFrame) -> dict[str, str]:
    """Names for emoji sequences from a user's ``table`` (emoji, name).

    U+FE0F makes no difference. White space, commas and colons go at both ends of a name and become
    ``_`` inside it. Of several names the first in code point order counts. Only rows that name a
    known emoji are read by the driver, at most one for each.
    """
    sequences: dict[str, list[str]] = {}
    for seq in emoji_sequences():
        sequences.setdefault(seq.replace(chr(VS16), ""), []).append(seq)
    known = table.sparkSession.createDataFrame([(s,) for s in sequences], "emoji string")
    gap = f"[{P.WS},:]+"
    name = F.regexp_replace(F.regexp_replace("name", F.lit(f"^{gap}|{gap}$"), F.lit("")), F.lit(gap), F.lit("_"))
    named = table.select(F.replace("emoji", F.lit(chr(VS16)), F.lit("")).alias("emoji"), name.alias("name")).where("name <> ''")
    rows = named.groupBy("emoji").agg(F.min("name").alias("name")).join(known, "emoji").collect()
    return {seq: r["name"] for r in rows for seq in sequences[r["emoji"]]}


def emoji_describe(col: Column, own: Mapping[str, str] | None = None) -> Column:
    """Replace each emoji sequence by ``:name:``, from ``own`` names if it is there (see :func:`emoji_name`)."""
    own = own or {}
    # Each piece is one emoji, or text in which no other emoji starts.
    pieces = F.regexp_extract_all(col, F.lit(f"{emoji_pattern()}|(?s:.){_PLAIN}*+"), F.lit(0))
    unnamed = [seq for seq in emoji_sequences() if seq not in _names() and seq not in own]

    def described(piece: Column) -> Column:
        name = F.coalesce(_name_of(piece, own), F.when(piece.isin(unnamed), emoji_name(piece)))
        return F.coalesce(F.concat(F.lit(":"), name, F.lit(":")), piece)

    return F.array_join(F.transform(pieces, described), "")
