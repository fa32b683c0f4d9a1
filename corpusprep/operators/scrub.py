"""The single-purpose text operators over a DataFrame column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusprep.functions import lemmas as L
from corpusprep.functions import text as T
from corpusprep.functions.stopwords import SUPPORTED_LANGUAGES, default_stopwords
from corpusprep.sources.tables import require_string


def _apply(df: DataFrame, input_col: str, output_col: str, fn: Callable[[Column], Column]) -> DataFrame:
    require_string(df, input_col)
    return df.withColumn(output_col, fn(F.col(input_col)))


def emoji_remove(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Delete every RGI emoji sequence."""
    return _apply(df, input_col, output_col, T.emoji_remove)


def emoji_replace(df: DataFrame, input_col: str, output_col: str, replacement: str = "EMOJI") -> DataFrame:
    """Replace each emoji sequence with ``replacement`` (no padding)."""
    return _apply(df, input_col, output_col, lambda c: T.emoji_replace(c, replacement))


def emoji_describe(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Replace each emoji sequence with ``:its_name:``."""
    return _apply(df, input_col, output_col, T.emoji_describe)


def url_remove(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return _apply(df, input_col, output_col, T.url_remove)


def url_replace(df: DataFrame, input_col: str, output_col: str, replacement: str = "URL") -> DataFrame:
    return _apply(df, input_col, output_col, lambda c: T.url_replace(c, replacement))


def mention_hashtag_remove(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return _apply(df, input_col, output_col, T.mention_hashtag_remove)


def mention_replace(df: DataFrame, input_col: str, output_col: str, replacement: str = "MENTION") -> DataFrame:
    return _apply(df, input_col, output_col, lambda c: T.mention_replace(c, replacement))


def hashtag_replace(df: DataFrame, input_col: str, output_col: str, replacement: str = "HASHTAG") -> DataFrame:
    return _apply(df, input_col, output_col, lambda c: T.hashtag_replace(c, replacement))


def number_remove(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return _apply(df, input_col, output_col, T.number_remove)


def number_replace(df: DataFrame, input_col: str, output_col: str, replacement: str = "NUMBER") -> DataFrame:
    return _apply(df, input_col, output_col, lambda c: T.number_replace(c, replacement))


def special_remove(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return _apply(df, input_col, output_col, T.special_remove)


def special_replace(df: DataFrame, input_col: str, output_col: str, replacement: str = " ") -> DataFrame:
    return _apply(df, input_col, output_col, lambda c: T.special_replace(c, replacement))


def accent_strip(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return _apply(df, input_col, output_col, T.accent_strip)


def whitespace_normalize(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return _apply(df, input_col, output_col, T.whitespace_normalize)


def lowercase(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return _apply(df, input_col, output_col, T.lowercase)


def _check_language(language: str, lists: Mapping[str, Iterable[str]]) -> None:
    if language not in lists:
        raise ValueError(f"no stop-word list for {language!r}; have {sorted(lists)}")


def stopword_remove(
    df: DataFrame,
    input_col: str,
    output_col: str,
    language: str = "english",
    lists: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Drop words whose lower case is in ``language``'s list; rejoin with spaces."""
    lists = default_stopwords() if lists is None else lists
    _check_language(language, lists)
    return _apply(df, input_col, output_col, lambda c: T.drop_stopwords(c, language, lists))


def stopword_custom(
    df: DataFrame,
    input_col: str,
    output_col: str,
    custom: Iterable[str],
    language: str = "english",
    lists: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """As :func:`stopword_remove` with extra words. Extra words are compared
    as given, against the word's lower case, so an entry with capitals never
    matches."""
    lists = default_stopwords() if lists is None else lists
    _check_language(language, lists)
    custom = tuple(custom)
    if not all(isinstance(w, str) for w in custom):
        raise TypeError("custom stop words must be strings")
    return _apply(df, input_col, output_col, lambda c: T.drop_stopwords(c, language, lists, custom))


def tokenize(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """English tokens (punctuation included) without stop words."""
    return _apply(df, input_col, output_col, L.tokenize)


def tokenize_lemmas(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """As :func:`tokenize`, each token replaced by its approximate lemma."""
    return _apply(df, input_col, output_col, L.tokenize_lemmas)


def lemmatize(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Approximate lemmas of the non-stop tokens, joined by single spaces."""
    return _apply(df, input_col, output_col, L.lemmatize)


LANGUAGES = SUPPORTED_LANGUAGES
