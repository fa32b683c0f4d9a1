"""Lemmas from a user lexicon, and suffix rules learned from it.

``lexicon_lemmatize`` replaces each word found in a ``(form, lemma)`` table.
The words of every post are exploded with their positions, joined to the
lexicon and regrouped per post in position order. The posts arrive
hash-partitioned by ``post_id`` (from de-duplication) and the lexicon is
broadcast when its row count is proven small, so the regrouping needs no
further shuffle; a larger lexicon falls back to a shuffled join.

``lemma_rules_learned`` learns "strip this suffix, append that one" rules
from the lexicon (the part after the longest common prefix of form and
lemma) and applies, to every word, the rule with the longest matching suffix
and then the most support.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusprep.functions import patterns as P
from corpusprep.functions.stopwords import default_stopwords
from corpusprep.functions.text import whitespace_normalize
from corpusprep.plans.posts import distinct_posts
from corpusprep.session import broadcast_if_small, materialize


def lexicon_lemmatize(posts: DataFrame, lexicon: DataFrame, text_col: str = "body") -> DataFrame:
    """post_id, lemmatized: lower(whitespace_normalize(body)) with each word
    that equals a lexicon form (exactly) replaced by its lemma; NULL for a
    NULL or blank body."""
    base = distinct_posts(posts, text_col).select(
        "post_id", F.lower(whitespace_normalize(F.col(text_col))).alias("t")
    )
    words = base.select(
        "post_id",
        F.posexplode_outer(F.when(F.col("t") != "", F.split("t", " "))).alias("pos", "word"),
    )
    lex = broadcast_if_small(lexicon.select(F.col("form").alias("word"), "lemma"))
    joined = words.join(lex, "word", "left").select(
        "post_id", "pos", F.coalesce("lemma", "word").alias("out")
    )
    ordered = F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "out"))))
    return joined.groupBy("post_id").agg(ordered.alias("parts")).select(
        "post_id",
        F.when(F.size("parts") > 0, F.array_join(F.transform("parts", lambda p: p["out"]), " ")).alias(
            "lemmatized"
        ),
    )


# English endings, and what is put back in their place, in the order in which they are tried.
ENDINGS = (("s", ""), ("es", ""), ("ies", "y"), ("ed", "e"), ("ed", ""), ("ing", "e"), ("ing", ""),
           ("er", "e"), ("er", ""), ("est", "e"), ("est", ""))


def lexicon_tokens(text: Column, stopwords: Iterable[str] | None = None) -> Column:
    """English tokens of ``text`` without clitics and stop words; NULL for NULL."""
    stop = sorted(set(default_stopwords()["english"] if stopwords is None else stopwords))
    tokens = F.regexp_extract_all(F.regexp_replace(text, F.lit(P.DROPPED_CLITIC), F.lit(" ")), F.lit(P.LEXICON_TOKEN), F.lit(0))
    return F.filter(tokens, lambda t: ~F.lower(t).isin(stop))


def word_lemmas(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """word, lemma for those of the lower-case ``words`` (column word) that ``lexicon`` (form, lemma) changes.

    A form of the lexicon has its lemma. Any other word is changed by the first of ``ENDINGS``
    that makes it a lemma of the lexicon, unless it is one already. So no word loses an ending
    that only looks like one.
    """
    words = words.select("word").where("word is not null").distinct()
    forms = lexicon.select(F.col("form").alias("word"), "lemma").dropDuplicates(["word"])
    lemmas = lexicon.select(F.col("lemma").alias("word")).distinct()
    unknown = words.join(forms, "word", "left_anti").join(lemmas, "word", "left_anti")
    stems = F.array(*[F.when(F.endswith("word", F.lit(end)), F.concat(F.expr(f"left(word, length(word) - {len(end)})"), F.lit(back)))
                      for end, back in ENDINGS])
    tried = unknown.select(F.col("word").alias("form"), F.posexplode(stems).alias("turn", "word")).where("word <> ''")
    ruled = tried.join(lemmas, "word").groupBy("form").agg(F.min_by("word", "turn").alias("lemma")).withColumnRenamed("form", "word")
    return words.join(forms, "word").unionByName(ruled).where("lemma <> word")


def lemmatize_tokens(rows: DataFrame, tokens: str, lexicon: DataFrame) -> DataFrame:
    """``rows`` with each of their ``tokens`` replaced by its lemma; repeated rows stay.

    Each distinct token is looked up once. The tokens that change are few, as they come from the lexicon.
    Texts are dealt out whole and then taken apart, which moves less than their single tokens with positions,
    and the other columns join them without the tokens.
    """
    rows = materialize(rows).withColumn("_row", F.monotonically_increasing_id())
    changed = materialize(word_lemmas(rows.select(F.explode(tokens).alias("token")).select(F.lower("token").alias("word")), lexicon))
    each = rows.select("_row", tokens).repartition(max(1, rows.rdd.getNumPartitions()), "_row").select("_row", F.posexplode(tokens).alias("pos", "token"))
    found = each.withColumn("word", F.lower("token")).join(broadcast_if_small(changed), "word", "left") \
        .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("pos", F.coalesce("lemma", "token").alias("lemma"))))["lemma"].alias("_lemmas"))
    # A text without tokens isn't found: it keeps its empty list or NULL.
    none = F.slice(tokens, 1, 0).alias(tokens)
    others = rows.select(*[none if c == tokens else F.col(f"`{c}`") for c in rows.columns])
    kept = [F.coalesce("_lemmas", F.col(tokens)).alias(tokens) if c == tokens else F.col(f"`{c}`") for c in rows.columns if c != "_row"]
    return others.join(found, "_row", "left").select(*kept)


def _common_prefix_length(a: Column, b: Column) -> Column:
    n = F.least(F.char_length(a), F.char_length(b))
    steps = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    return F.when(n == 0, F.lit(0)).otherwise(
        F.aggregate(
            steps,
            F.lit(0),
            lambda acc, i: F.when(
                (acc == i - 1) & (F.substring(a, i, 1) == F.substring(b, i, 1)), i
            ).otherwise(acc),
        )
    )


def learn_suffix_rules(lexicon: DataFrame) -> DataFrame:
    """strip, add, support: one rule per distinct (strip, add) pair of the lexicon."""
    lcp = _common_prefix_length(F.col("form"), F.col("lemma"))
    pairs = lexicon.select("form", "lemma", lcp.alias("k"))
    rules = pairs.select(
        F.expr("substring(form, k + 1)").alias("strip"),
        F.expr("substring(lemma, k + 1)").alias("add"),
    )
    return rules.groupBy("strip", "add").agg(F.count(F.lit(1)).alias("support"))


def apply_suffix_rules(words: DataFrame, rules: DataFrame) -> DataFrame:
    """word, lemma: best rule per word (longest strip, then support, then add).

    Each word is expanded into its suffixes (one row per suffix length, bounded
    by the word's length) and equi-joined to the rules on the suffix, so no
    word is ever compared with every rule. The empty suffix always has a rule
    (identity) so every word gets a non-empty lemma.
    """
    identity = words.sparkSession.createDataFrame([("", "", 0)], "strip string, add string, support bigint")
    all_rules = rules.unionByName(identity)
    expanded = words.select(
        "word",
        F.explode(F.sequence(F.lit(0), F.char_length("word") - 1)).alias("k"),
    ).select("word", F.expr("substring(word, char_length(word) - k + 1, k)").alias("strip"))
    expanded = expanded.withColumn("strip", F.when(F.col("strip").isNull(), "").otherwise(F.col("strip")))
    cand = expanded.join(all_rules, "strip")
    best = F.max(
        F.struct(F.char_length("strip").alias("l"), F.col("support"), F.col("add"))
    ).alias("b")
    chosen = cand.groupBy("word").agg(best)
    stem = F.expr("substring(word, 1, char_length(word) - b.l)")
    return chosen.select("word", F.concat(stem, F.col("b.add")).alias("lemma"))


def lemma_rules_learned(social: DataFrame, lexicon: DataFrame) -> DataFrame:
    """word, lemma, known for every distinct word of English cleaned posts."""
    words = social.where(F.col("language") == "english").select(
        F.explode(F.split("clean", " ")).alias("word")
    ).distinct()
    lex = lexicon.select(F.col("form").alias("word"), F.col("lemma").alias("lex_lemma"))
    rules = learn_suffix_rules(lexicon)
    learned = apply_suffix_rules(words, rules)
    return learned.join(lex, "word", "left").select(
        "word",
        F.coalesce("lex_lemma", "lemma").alias("lemma"),
        F.col("lex_lemma").isNotNull().alias("known"),
    )
