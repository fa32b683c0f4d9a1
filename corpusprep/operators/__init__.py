"""Table-level operators: ``op(df, input_col, output_col, ...) -> DataFrame``.

Every operator checks that ``input_col`` is a string column before building
the plan, adds (or replaces) ``output_col`` and keeps all other columns and
the row count. They are plain projections, so they compose with
``df.transform`` and work unchanged on streaming DataFrames.
"""

from corpusprep.operators.scrub import (
    accent_strip,
    emoji_describe,
    emoji_remove,
    emoji_replace,
    hashtag_replace,
    lemmatize,
    lowercase,
    mention_hashtag_remove,
    mention_replace,
    number_remove,
    number_replace,
    special_remove,
    special_replace,
    stopword_custom,
    stopword_remove,
    tokenize,
    tokenize_lemmas,
    url_remove,
    url_replace,
    whitespace_normalize,
)

__all__ = [
    "accent_strip",
    "emoji_describe",
    "emoji_remove",
    "emoji_replace",
    "hashtag_replace",
    "lemmatize",
    "lowercase",
    "mention_hashtag_remove",
    "mention_replace",
    "number_remove",
    "number_replace",
    "special_remove",
    "special_replace",
    "stopword_custom",
    "stopword_remove",
    "tokenize",
    "tokenize_lemmas",
    "url_remove",
    "url_replace",
    "whitespace_normalize",
]
