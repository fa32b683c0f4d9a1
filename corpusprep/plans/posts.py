"""Cleaning jobs over post tables.

Posts may be delivered more than once; copies share a ``post_id`` and are
identical, so each job first keeps one row per ``post_id``. That is a single
hash shuffle on ``post_id`` (uniform, so it does not skew even when one author
writes a tenth of all posts), done on the projected columns only. Later
aggregations keyed by ``post_id`` reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusprep.functions.stopwords import default_stopwords
from corpusprep.plans.config import CleaningConfig, RejectedConfigError
from corpusprep.plans.pipeline import SOCIAL_CONFIG, clean_text, clean_tokens, stop_language, stages
from corpusprep.session import materialize
from corpusprep.sources.tables import require_string


#: Posts that one task cleans; cleaning takes long for few bytes, so tasks of equal bytes would be few and long.
SLICE_POSTS = 20_000


def cleaning_slices(posts: DataFrame) -> int:
    """How many tasks should clean ``posts``: all cores get work, and end at about the same time. Counts the rows."""
    return max(posts.sparkSession.sparkContext.defaultParallelism, posts.count() // SLICE_POSTS)


def distinct_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per ``post_id`` (re-deliveries are identical copies)."""
    cols = ["post_id", *[c for c in columns if c != "post_id"]]
    return posts.select(*cols).dropDuplicates(["post_id"])


def _checked(cfg: CleaningConfig) -> CleaningConfig:
    if not isinstance(cfg, CleaningConfig):
        raise RejectedConfigError("a resolved CleaningConfig is required")
    return cfg


def clean_posts(
    posts: DataFrame,
    cfg: CleaningConfig,
    lists: Mapping[str, Iterable[str]] | None = None,
    text_col: str = "body",
    slices: int | None = None,
) -> DataFrame:
    """One cleaned row per post: post_id, author_id, lang, created_at, clean.

    With ``slices``, the distinct posts are dealt by ``post_id`` to so many tasks
    before they are cleaned (see :func:`cleaning_slices`).
    """
    require_string(posts, text_col)
    cfg = _checked(cfg)
    lists = default_stopwords() if lists is None else lists
    base = distinct_posts(posts, "author_id", "lang", "created_at", text_col)
    if slices:
        base = base.repartition(slices, "post_id")
    return base.select(
        "post_id", "author_id", "lang", "created_at",
        clean_text(F.col(text_col), cfg, lists).alias("clean"),
    )


def clean_column(
    df: DataFrame,
    text_col: str,
    cfg: CleaningConfig,
    keep: Iterable[str],
    out_col: str = "clean",
    lists: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Clean ``text_col`` of every row (no de-duplication), keeping ``keep`` columns."""
    require_string(df, text_col)
    cfg = _checked(cfg)
    return df.select(*keep, clean_text(F.col(text_col), cfg, lists).alias(out_col))


def clean_by_language(
    df: DataFrame,
    text_col: str = "body",
    lang_col: str = "lang",
    lists: Mapping[str, Iterable[str]] | None = None,
    cfg: CleaningConfig = SOCIAL_CONFIG,
) -> DataFrame:
    """Adds ``language`` (stop-word language from the declared code) and
    ``clean`` (social cleaning with that language's stop words)."""
    require_string(df, text_col)
    language = stop_language(F.col(lang_col))
    with_lang = df.withColumn("language", language)
    return with_lang.withColumn(
        "clean", clean_text(F.col(text_col), cfg, lists, language=F.col("language"))
    )


def social_posts_clean(
    posts: DataFrame,
    lists: Mapping[str, Iterable[str]] | None = None,
    extra: Iterable[str] = (),
) -> DataFrame:
    """Distinct posts with post_id, lang, language, clean (+ ``extra`` columns)."""
    extra = [c for c in extra if c not in ("post_id", "lang")]
    base = distinct_posts(posts, "lang", "body", *[c for c in extra if c != "body"])
    out = clean_by_language(base, "body", "lang", lists)
    return out.select("post_id", "lang", "language", "clean", *extra)


def clean_with_user_lists(posts: DataFrame, stop_words: DataFrame, cfg: CleaningConfig, default: str = "en") -> DataFrame:
    """post_id, language, clean: posts without the stop words that users list for their language.

    ``stop_words`` has a language code and a word in each row; codes are compared in lower case up
    to the first ``-``. A post whose language has no list uses that of ``default``. A word is
    dropped if it equals an entry as typed. ``cfg`` is the cleaning before that.
    """
    def code(column: str) -> Column:
        return F.substring_index(F.lower(column), "-", 1)

    lists = materialize(stop_words.where("word is not null").groupBy(code("language").alias("language")).agg(F.collect_set("word").alias("stop")))
    known = lists.select(F.col("language").alias("code"), F.lit(True).alias("listed"))
    cleaned = distinct_posts(posts, "lang", "body").select("post_id", code("lang").alias("code"), clean_text(F.col("body"), cfg).alias("clean"))
    chosen = cleaned.join(known, "code", "left").withColumn("language", F.when(F.col("listed"), F.col("code")).otherwise(default))
    words = F.filter(F.split("clean", " "), lambda w: ~F.coalesce(F.array_contains("stop", w), F.lit(False)))
    return chosen.join(lists, "language", "left").select("post_id", "language", F.nullif(F.array_join(words, " "), F.lit("")).alias("clean"))


def post_words(clean_df: DataFrame, *keep: str) -> DataFrame:
    """One row per word of ``clean``: ``keep`` columns, pos (0-based), word.

    A NULL ``clean`` has no words. ``posexplode`` is a generator, so filters on
    the words are not pushed back into the cleaning expression.
    """
    return clean_df.select(*keep, F.posexplode(F.split("clean", " ")).alias("pos", "word"))


def clean_posts_tokens(
    posts: DataFrame,
    cfg: CleaningConfig,
    lists: Mapping[str, Iterable[str]] | None = None,
    text_col: str = "body",
) -> DataFrame:
    """One row per post with ``tokens``: the cleaned text as an English token
    list (lemmatised when ``cfg.lemmatize``); NULL for NULL or empty input."""
    require_string(posts, text_col)
    base = distinct_posts(posts, "author_id", "lang", "created_at", text_col)
    return base.select(
        "post_id", "author_id", "lang", "created_at",
        clean_tokens(F.col(text_col), _checked(cfg), lists).alias("tokens"),
    )


def clean_until_stable(
    posts: DataFrame,
    cfg: CleaningConfig,
    lists: Mapping[str, Iterable[str]] | None = None,
    max_passes: int = 10,
    text_col: str = "body",
) -> DataFrame:
    """Re-apply the cleaning to its own output until it stops changing.

    Returns post_id, clean (last result) and passes: the number of passes after
    which one more changes nothing, 0 for a NULL body and NULL if the text is
    still changing after ``max_passes``. Each round is stored and cleans only the
    texts that the one before still changed, so a stable post is cleaned twice.
    """
    require_string(posts, text_col)
    cfg = _checked(cfg)

    def cleaned(column: str) -> Column:
        return clean_text(F.col(column), cfg, lists)

    stable = F.col("clean").eqNullSafe(F.col("next"))
    active = distinct_posts(posts, text_col).select("post_id", F.col(text_col).isNull().alias("absent"), cleaned(text_col).alias("clean"))
    done = []
    for i in range(1, max_passes + 1):
        active = materialize(active.withColumn("next", cleaned("clean")))
        done.append(active.where(stable).select("post_id", "clean", F.when(F.col("absent"), 0).otherwise(i).alias("passes")))
        changing = active.where(~stable)
        if changing.isEmpty():
            break
        active = changing.select("post_id", "absent", F.col("next").alias("clean"))
    else:
        done.append(changing.select("post_id", "clean", F.lit(None).cast("int").alias("passes")))
    return reduce(DataFrame.unionByName, done)


def stage_effects(posts: DataFrame, lists: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """For each stage of the social cleaning, how many posts it changes.

    Every stage output is a column of one projection; the counts are one
    aggregation with map-side partial sums.
    """
    base = distinct_posts(posts, "lang", "body").where(F.col("body").isNotNull())
    base = base.withColumn("language", stop_language(F.col("lang")))
    named = stages(SOCIAL_CONFIG, lists, language=F.col("language"))
    df = base.withColumn("s0", F.col("body"))
    for i, (_, fn) in enumerate(named, start=1):
        df = df.withColumn(f"s{i}", fn(F.col(f"s{i - 1}")))
    aggs = [
        F.sum(F.when(~F.col(f"s{i}").eqNullSafe(F.col(f"s{i - 1}")), 1).otherwise(0)).alias(f"c{i}")
        for i in range(1, len(named) + 1)
    ]
    counts = df.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("stage"), F.lit(i).alias("position"),
                 F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint").alias("changed"))
        for i, (name, _) in enumerate(named, start=1)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
