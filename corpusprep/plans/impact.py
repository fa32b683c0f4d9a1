"""Comparing stored cleaning configurations on the whole post table.

The configuration table is a small parameter table (it does not grow with the
posts), so it is resolved once up front; configurations that resolve to the
same settings are cleaned once. No cleaning stage looks across white space, so
cleaning a post is the same as cleaning its pieces between white space. Each
distinct piece is cleaned once under every configuration and counts as often
as it occurs. Texts share most of their words, so that is far less work than
cleaning every post under every configuration. Plain words, which no
configuration changes, aren't cleaned at all, and pieces that differ only in
their digits, such as numbers and links with ids, are cleaned as one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusprep.functions.stopwords import default_stopwords
from corpusprep.functions.text import split_words
from corpusprep.plans.config import CleaningConfig, resolve_config_text
from corpusprep.plans.pipeline import stage_keys, stages
from corpusprep.plans.posts import distinct_posts
from corpusprep.session import materialize


# Each configuration becomes columns of one projection, so this many are
# compared at once; more are compared group by group.
GROUP_CONFIGS = 100


def runnable_configs(configs: DataFrame) -> dict[int, CleaningConfig]:
    """config_id -> resolved configuration, for configurations that are not
    rejected and do not lemmatise."""
    out: dict[int, CleaningConfig] = {}
    for row in configs.select("config_id", "config_json").orderBy("config_id").toLocalIterator():
        res = resolve_config_text(row["config_json"])
        if res.state == "rejected":
            continue
        cfg = res.config()
        if not cfg.lemmatize:
            out[int(row["config_id"])] = cfg
    return out


def shared_prefix_clean(
    df: DataFrame,
    text_col: str,
    cfgs: list[CleaningConfig],
    lists: Mapping[str, Iterable[str]] | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """``keep`` and columns c0, c1, ...: ``text_col`` cleaned under each of ``cfgs``.

    Configurations that begin with the same stages share those stages' output:
    the distinct stage prefixes form a tree, and each tree node is computed
    once, as a column of the projection for its depth. Spark keeps the layers
    apart (it does not inline an expensive expression that is read more than
    once), so a stage shared by fifty configurations runs once per text.
    """
    plans = [(stage_keys(cfg), [fn for _, fn in stages(cfg, lists)]) for cfg in cfgs]
    column_of: dict[tuple, str] = {(): text_col}
    depth = 0
    while True:
        depth += 1
        new_cols = []
        for keys, fns in plans:
            prefix = tuple(keys[:depth])
            if len(keys) < depth or prefix in column_of:
                continue
            name = f"_p{len(column_of)}"
            column_of[prefix] = name
            new_cols.append(fns[depth - 1](F.col(column_of[prefix[:-1]])).alias(name))
        if not new_cols:
            break
        df = df.select("*", *new_cols)
    return df.select(
        *keep,
        *[F.nullif(F.col(column_of[tuple(keys)]), F.lit("")).alias(f"c{i}")
          for i, (keys, _) in enumerate(plans)]
    )


def _digits_as_zero(text: Column) -> Column:
    """``text`` with 0 for each of the digits 1 to 9. Cleaning it gives as many characters and words.

    Only keycap emoji (a digit before U+20E3) have names that tell digits apart; texts with one stay as they are.
    """
    return F.when(F.contains(text, F.lit("\u20e3")), text).otherwise(F.translate(text, "123456789", "0" * 9))


def config_impact(
    posts: DataFrame,
    configs: Mapping[int, CleaningConfig],
    lists: Mapping[str, Iterable[str]] | None = None,
    text_col: str = "body",
) -> DataFrame:
    """config_id, posts, nulls, chars, words for every configuration in ``configs``."""
    lists = default_stopwords() if lists is None else lists
    texts = distinct_posts(posts, text_col).where(F.col(text_col) != "")
    stop = {w for cfg in configs.values() if cfg.remove_stopwords for w in (*lists.get(cfg.language, ()), *cfg.custom_stopwords)}
    text = F.col(text_col) if any(c in w for w in stop for c in "0123456789") else _digits_as_zero(F.col(text_col))
    base = materialize(texts.select("post_id", split_words(text).alias("pieces")))
    pieces = materialize(base.select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("n")))

    lemmas = any(cfg.lemmatize for cfg in configs.values())

    def kept_by_all(piece: Column) -> Column:
        return F.lit(not lemmas) & piece.rlike("^[a-z]+$") & ~piece.isin(sorted(stop))

    plain = pieces.where(kept_by_all(F.col("piece"))).agg(
        F.coalesce(F.sum(F.col("n") * (F.char_length("piece") + 1)), F.lit(0)).alias("plain_chars"), F.coalesce(F.sum("n"), F.lit(0)).alias("plain_words"))
    pieces = pieces.where(~kept_by_all(F.col("piece")))
    # Narrow rows, but much work for each: many more tasks than their bytes call for.
    pieces = pieces.repartition(max(2 * posts.sparkSession.sparkContext.defaultParallelism, pieces.count() // 20_000))
    marked = base.select("post_id", "pieces", F.exists("pieces", kept_by_all).alias("kept"))
    # A post with such a word is never emptied; of the others, the pieces tell which configurations empty them.
    total = materialize(marked.agg(F.count(F.lit(1)).alias("posts")).crossJoin(plain))
    doubtful = materialize(marked.where(~F.col("kept")).select("post_id", F.explode_outer(F.array_distinct("pieces")).alias("piece")))
    items = sorted(configs.items())
    groups = [dict(items[k : k + GROUP_CONFIGS]) for k in range(0, max(len(items), 1), GROUP_CONFIGS)]
    return functools.reduce(DataFrame.unionByName, (_group_impact(total, pieces, doubtful, g, lists) for g in groups))


def _group_impact(total: DataFrame, pieces: DataFrame, doubtful: DataFrame, configs: Mapping[int, CleaningConfig],
                  lists: Mapping[str, Iterable[str]]) -> DataFrame:
    distinct_cfgs = list(dict.fromkeys(configs.values()))
    index = {cfg: i for i, cfg in enumerate(distinct_cfgs)}
    cleaned = materialize(shared_prefix_clean(pieces, "piece", distinct_cfgs, lists, keep=("piece", "n")))
    ids = range(len(distinct_cfgs))
    # One row for each piece and configuration: some hundred sums side by side are too many for generated code.
    texts = cleaned.select("n", F.posexplode(F.array(*[f"c{i}" for i in ids])).alias("i", "text"))
    # Joined by single spaces, the cleaned pieces of a post have one space less than words. So has each piece.
    spaces = F.char_length("text") - F.char_length(F.replace("text", F.lit(" "), F.lit("")))
    sums = texts.groupBy("i").agg(F.sum(F.col("n") * (F.char_length("text") + 1)).alias("chars"), F.sum(F.col("n") * (spaces + 1)).alias("words")) \
        .agg(F.sort_array(F.collect_list(F.struct("i", "chars", "words"))).alias("sums"))
    left = cleaned.select("piece", *[F.col(f"c{i}").isNotNull().alias(f"k{i}") for i in ids])
    per_post = doubtful.join(left, "piece", "left").groupBy("post_id").agg(*[F.bool_or(f"k{i}").alias(f"k{i}") for i in ids])
    nulls = per_post.agg(*[F.count_if(~F.coalesce(f"k{i}", F.lit(False))).alias(f"n{i}") for i in ids])

    def row(cid: int, i: int) -> Column:
        chars = F.col("plain_chars") + F.coalesce(F.get("sums", F.lit(i))["chars"], F.lit(0)) - (F.col("posts") - F.col(f"n{i}"))
        values = {"config_id": F.lit(cid), "posts": F.col("posts"), "nulls": F.col(f"n{i}"), "chars": chars,
                  "words": F.col("plain_words") + F.coalesce(F.get("sums", F.lit(i))["words"], F.lit(0))}
        return F.struct(*[v.cast("bigint").alias(k) for k, v in values.items()])

    rows = F.array(*[row(cid, index[cfg]) for cid, cfg in sorted(configs.items())])
    return total.crossJoin(sums).crossJoin(nulls).select(F.explode(rows).alias("r")).select("r.*")
