"""Column-level text scrubbers.

Each function takes a string ``Column`` and returns a new string ``Column``
built only from Spark's built-in expressions, so it runs inside whole-stage
code generation with no Python worker. NULL in gives NULL out. Replacement
texts are always inserted literally.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusprep.functions import patterns as P
from corpusprep.functions.accents import accent_strip
from corpusprep.functions.emoji import emoji_describe, emoji_remove, emoji_replace

__all__ = [
    "accent_strip",
    "emoji_describe",
    "emoji_remove",
    "emoji_replace",
    "url_remove",
    "url_replace",
    "mention_hashtag_remove",
    "mention_replace",
    "hashtag_replace",
    "number_remove",
    "number_replace",
    "special_remove",
    "special_replace",
    "whitespace_normalize",
    "lowercase",
    "split_words",
    "utc_day",
    "drop_stopwords",
    "stopword_filter",
]


def _sub(col: Column, pattern: str, replacement: str) -> Column:
    return F.regexp_replace(col, F.lit(pattern), F.lit(P.literal_replacement(replacement)))


def url_remove(col: Column) -> Column:
    return _sub(col, P.URL_FAST, "")


def url_replace(col: Column, replacement: str = "URL") -> Column:
    return _sub(col, P.URL_FAST, replacement)


def mention_hashtag_remove(col: Column) -> Column:
    return _sub(col, P.MENTION_OR_HASHTAG, "")


def mention_replace(col: Column, replacement: str = "MENTION") -> Column:
    return _sub(col, P.MENTION, replacement)


def hashtag_replace(col: Column, replacement: str = "HASHTAG") -> Column:
    return _sub(col, P.HASHTAG, replacement)


def number_remove(col: Column) -> Column:
    return _sub(col, P.DIGITS, "")


def number_replace(col: Column, replacement: str = "NUMBER") -> Column:
    return _sub(col, P.DIGITS, replacement)


def special_remove(col: Column) -> Column:
    return _sub(col, P.SPECIAL_FAST, "")


def special_replace(col: Column, replacement: str = " ") -> Column:
    return _sub(col, P.SPECIAL_FAST, replacement)


def whitespace_normalize(col: Column) -> Column:
    """Collapse whitespace runs to one space and trim both ends."""
    collapsed = F.regexp_replace(col, F.lit(P.SPACES_FAST), F.lit(" "))
    return F.trim(collapsed)


def lowercase(col: Column) -> Column:
    """Unicode default lower-case mapping (not case folding)."""
    return F.lower(col)


def split_words(col: Column) -> Column:
    """Words between runs of whitespace; ``[]`` for a blank text, NULL for NULL."""
    return F.regexp_extract_all(col, F.lit(P.CHUNK_FAST), F.lit(0))


def _is_stopword(word: Column, stopwords: Iterable[str]) -> Column:
    stop = sorted(set(stopwords))
    return F.lower(word).isin(stop) if stop else F.lit(False)


def stopword_filter(words: Column, stopwords: Iterable[str], *, drop_empty: bool = False) -> Column:
    """Keep the words whose lower case is not in ``stopwords`` (order, case and
    duplicates kept). The set becomes a hashed ``InSet`` inside the lambda."""
    if not stopwords and not drop_empty:
        return words

    def keep(w: Column) -> Column:
        cond = ~_is_stopword(w, stopwords)
        return (w != "") & cond if drop_empty else cond

    return F.filter(words, keep)


def is_stopword_in(word: Column, language: Column, lists: dict[str, Iterable[str]],
                   custom: Iterable[str] = ()) -> Column:
    """True when ``lower(word)`` is a stop word of the row's ``language``.

    Each language in ``lists`` gets one branch with its own hashed set; any
    other language value uses English.
    """
    custom = tuple(custom)
    expr = None
    for name in sorted(lists):
        if name == "english":
            continue
        test = _is_stopword(word, tuple(lists[name]) + custom)
        cond = language == F.lit(name)
        expr = F.when(cond, test) if expr is None else expr.when(cond, test)
    english = _is_stopword(word, tuple(lists.get("english", ())) + custom)
    return english if expr is None else expr.otherwise(english)


def drop_stopwords(
    col: Column,
    language: str | Column,
    lists: dict[str, Iterable[str]],
    custom: Iterable[str] = (),
    *,
    normalized: bool = False,
) -> Column:
    """Remove stop words from whitespace-separated text and rejoin with spaces.

    ``language`` is a language name or a column holding one per row. For a
    column, the choice of list happens inside the per-word test, so the text
    expression is referenced only once. ``normalized`` says the text already has
    single spaces and no blanks at the ends (true inside the cleaning pipeline),
    which allows a plain split.
    """
    custom = tuple(custom)
    words = F.split(col, " ") if normalized else split_words(col)
    if isinstance(language, str):
        kept = stopword_filter(words, tuple(lists.get(language, ())) + custom, drop_empty=normalized)
    else:

        def keep(w: Column) -> Column:
            cond = ~is_stopword_in(w, language, lists, custom)
            return (w != "") & cond if normalized else cond

        kept = F.filter(words, keep)
    return F.array_join(kept, " ")


def utc_day(timestamp: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))
