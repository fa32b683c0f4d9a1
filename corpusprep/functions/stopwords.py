"""Stop-word lists.

The default lists are the ones Spark ML ships for ``StopWordsRemover``
(14 languages), bundled as text files in ``corpusprep/data/stopwords``.
Callers can pass their own ``(language, word)`` table instead.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Mapping

SUPPORTED_LANGUAGES = (
    "danish",
    "dutch",
    "english",
    "finnish",
    "french",
    "german",
    "hungarian",
    "italian",
    "norwegian",
    "portuguese",
    "russian",
    "spanish",
    "swedish",
    "turkish",
)

# Declared language code (lower-cased, up to the first '-') to stop-word language.
LANG_CODE_TO_LANGUAGE = {
    "en": "english",
    "de": "german",
    "es": "spanish",
    "fr": "french",
    "pt": "portuguese",
}

_LISTS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "data", "stopwords")


@functools.lru_cache(maxsize=1)
def default_stopwords() -> Mapping[str, tuple[str, ...]]:
    """The bundled stop-word lists, keyed by language name."""
    lists = {}
    for language in SUPPORTED_LANGUAGES:
        with open(os.path.join(_LISTS, f"{language}.txt"), encoding="utf-8") as f:
            lists[language] = tuple(f.read().splitlines())
    return lists


def stopword_table(spark, lists: Mapping[str, Iterable[str]] | None = None):
    """The stop-word lists as a ``(language, word)`` DataFrame."""
    lists = default_stopwords() if lists is None else lists
    rows = [(lang, w) for lang, words in lists.items() for w in words]
    return spark.createDataFrame(rows, "language string, word string")


def stopword_lists_from_table(table) -> dict[str, tuple[str, ...]]:
    """Turn a small ``(language, word)`` table into lists.

    Stop lists are a few hundred words per language and are embedded into the
    plan as literal sets, so the table is read once on the driver. Its size is
    checked first.
    """
    limit = 1_000_000
    rows = table.select("language", "word").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError("stop-word table is too large to embed as literal sets")
    out: dict[str, list[str]] = {}
    for r in rows:
        if r["language"] is not None and r["word"] is not None:
            out.setdefault(r["language"], []).append(r["word"])
    return {k: tuple(dict.fromkeys(v)) for k, v in out.items()}
