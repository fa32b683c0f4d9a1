"""The cleaning pipeline: a configuration turned into one column expression.

Stages run in a fixed order, each reading the previous stage's output:

1. emoji (remove, else replace, else describe)
2. links (remove, else replace)
3. mentions and hashtags (remove both, else replace mentions, else hashtags)
4. numbers (remove, else replace)
5. special characters (remove, else replace)
6. accents (optional)
7. whitespace (always)
8. lower case (optional)
9. stop words (optional; one language, or a language column)
10. lemmas (optional, approximate English)

Disabled stages are left out of the expression when it is built, so Spark
evaluates only what the configuration asks for. The whole pipeline is a single
``Project`` with no shuffle and no Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusprep.functions import lemmas as L
from corpusprep.functions import text as T
from corpusprep.functions.stopwords import default_stopwords
from corpusprep.plans.config import CleaningConfig

Stage = tuple[str, Callable[[Column], Column]]

# The configuration the social-text analytics use: strip emoji, links,
# mentions, hashtags, numbers and special characters; lower-case; drop stop
# words in each post's declared language.
SOCIAL_CONFIG = CleaningConfig(
    remove_emojis=True,
    remove_urls=True,
    remove_mentions_and_hashtags=True,
    remove_numbers=True,
    remove_special_characters=True,
    to_lower=True,
    remove_stopwords=True,
)


def stages(
    cfg: CleaningConfig,
    lists: Mapping[str, Iterable[str]] | None = None,
    language: Column | None = None,
) -> list[Stage]:
    """The enabled stages of ``cfg`` as (name, column function) pairs.

    ``language`` is an optional column naming the stop-word language per row;
    without it ``cfg.language`` is used for every row.
    """
    lists = default_stopwords() if lists is None else lists
    out: list[Stage] = []
    if cfg.remove_emojis:
        out.append(("emoji", T.emoji_remove))
    elif cfg.replace_emojis:
        out.append(("emoji", lambda c: T.emoji_replace(c, cfg.emoji_replacement)))
    elif cfg.describe_emojis:
        out.append(("emoji", T.emoji_describe))
    if cfg.remove_urls:
        out.append(("url", T.url_remove))
    elif cfg.replace_urls:
        out.append(("url", lambda c: T.url_replace(c, cfg.url_replacement)))
    if cfg.remove_mentions_and_hashtags:
        out.append(("mention_hashtag", T.mention_hashtag_remove))
    elif cfg.replace_mentions:
        out.append(("mention_hashtag", lambda c: T.mention_replace(c, cfg.mention_replacement)))
    elif cfg.replace_hashtags:
        out.append(("mention_hashtag", lambda c: T.hashtag_replace(c, cfg.hashtag_replacement)))
    if cfg.remove_numbers:
        out.append(("number", T.number_remove))
    elif cfg.replace_numbers:
        out.append(("number", lambda c: T.number_replace(c, cfg.number_replacement)))
    if cfg.remove_special_characters:
        out.append(("special", T.special_remove))
    elif cfg.replace_special_characters:
        out.append(("special", lambda c: T.special_replace(c, cfg.special_character_replacement)))
    if cfg.remove_accents:
        out.append(("accent", T.accent_strip))
    out.append(("whitespace", T.whitespace_normalize))
    if cfg.to_lower:
        out.append(("lowercase", T.lowercase))
    if cfg.remove_stopwords:
        lang: str | Column = cfg.language if language is None else language
        custom = cfg.custom_stopwords
        out.append(
            ("stopword", lambda c: T.drop_stopwords(c, lang, lists, custom, normalized=True))
        )
    if cfg.lemmatize:
        out.append(("lemma", L.lemmatize))
    return out


def stage_keys(cfg: CleaningConfig) -> list[tuple]:
    """One hashable key per stage of :func:`stages`, equal for two
    configurations exactly when that stage does the same thing in both.

    Configurations whose key lists share a prefix produce the same text after
    that prefix, which lets a job running many configurations compute the
    shared stages once.
    """
    keys: list[tuple] = []
    if cfg.remove_emojis:
        keys.append(("emoji", "remove"))
    elif cfg.replace_emojis:
        keys.append(("emoji", "replace", cfg.emoji_replacement))
    elif cfg.describe_emojis:
        keys.append(("emoji", "describe"))
    if cfg.remove_urls:
        keys.append(("url", "remove"))
    elif cfg.replace_urls:
        keys.append(("url", "replace", cfg.url_replacement))
    if cfg.remove_mentions_and_hashtags:
        keys.append(("mention_hashtag", "remove"))
    elif cfg.replace_mentions:
        keys.append(("mention_hashtag", "mention", cfg.mention_replacement))
    elif cfg.replace_hashtags:
        keys.append(("mention_hashtag", "hashtag", cfg.hashtag_replacement))
    if cfg.remove_numbers:
        keys.append(("number", "remove"))
    elif cfg.replace_numbers:
        keys.append(("number", "replace", cfg.number_replacement))
    if cfg.remove_special_characters:
        keys.append(("special", "remove"))
    elif cfg.replace_special_characters:
        keys.append(("special", "replace", cfg.special_character_replacement))
    if cfg.remove_accents:
        keys.append(("accent",))
    keys.append(("whitespace",))
    if cfg.to_lower:
        keys.append(("lowercase",))
    if cfg.remove_stopwords:
        keys.append(("stopword", cfg.language, tuple(cfg.custom_stopwords)))
    if cfg.lemmatize:
        keys.append(("lemma",))
    return keys


def clean_text(
    col: Column,
    cfg: CleaningConfig,
    lists: Mapping[str, Iterable[str]] | None = None,
    language: Column | None = None,
) -> Column:
    """Cleaned text of ``col`` under ``cfg``; NULL for NULL, empty input or empty output."""
    out = col
    for _, fn in stages(cfg, lists, language):
        out = fn(out)
    return F.nullif(out, F.lit(""))


def clean_tokens(
    col: Column,
    cfg: CleaningConfig,
    lists: Mapping[str, Iterable[str]] | None = None,
    language: Column | None = None,
) -> Column:
    """Token list of the cleaned text: NULL for NULL or empty input, ``[]`` when
    cleaning leaves nothing. Tokens are English, stop words dropped, and
    lemmatised when ``cfg.lemmatize`` is set."""
    out = F.nullif(col, F.lit(""))
    for _, fn in stages(cfg, lists, language):
        out = fn(out)
    if cfg.lemmatize:
        return L.tokenize_lemmas(out)
    return L.tokenize(out)


def stop_language(lang: Column) -> Column:
    """Stop-word language from a declared code: lower-cased, up to the first '-';
    en, de, es, fr and pt map to their names and anything else to english."""
    code = F.substring_index(F.lower(lang), "-", 1)
    return (
        F.when(code == "en", "english")
        .when(code == "de", "german")
        .when(code == "es", "spanish")
        .when(code == "fr", "french")
        .when(code == "pt", "portuguese")
        .otherwise("english")
    )
