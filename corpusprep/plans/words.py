"""Word statistics over socially cleaned posts.

All jobs start from :func:`corpusprep.plans.posts.social_posts_clean` (one row
per post, cleaned with its language's stop words) and explode the cleaned text
into words. Counting is ordinary Spark aggregation with map-side partial
aggregation, so a hot word or a hot language costs no more than a cold one.
Per-post work (distinct words of a post, a post's top terms) is keyed by
``post_id``, whose hash partitioning is already in place after the
de-duplication of posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusprep.functions.patterns import LETTERS_ONLY
from corpusprep.plans.posts import post_words
from corpusprep.session import broadcast_if_small, materialize


def _per_post_word(words: DataFrame, *keys: str) -> DataFrame:
    """(keys..., post_id, word, c): occurrences of each word in each post."""
    return words.groupBy(*keys, "post_id", "word").agg(F.count(F.lit(1)).alias("c"))


def _counted(items: Column) -> Column:
    """One row per element of a post's array: item, and posts, which is 1 once for each distinct item and else 0.

    With it a post's repeats are known without grouping all words of all posts by post.
    """
    ordered = F.sort_array(items)
    before = F.concat(F.array(F.lit(None).cast("string")), ordered)
    return F.inline(F.zip_with(ordered, before, lambda a, b: F.struct(a.alias("item"), (~a.eqNullSafe(b)).cast("int").alias("posts"))))


def word_counts(social: DataFrame) -> DataFrame:
    """language, word, n (occurrences), posts (posts containing it)."""
    words = social.select("language", _counted(F.split("clean", " "))).where("item is not null")
    return words.groupBy("language", F.col("item").alias("word")).agg(F.count(F.lit(1)).alias("n"), F.sum("posts").alias("posts"))


def top_words_per_language(social: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent letter-only words per language: language, rank, word, n.

    The rank filter lets Spark insert a partial per-partition top-k before the
    shuffle (``WindowGroupLimit``), so no task ever holds a whole language.
    """
    words = post_words(social, "language").where(F.col("word").rlike(LETTERS_ONLY))
    counts = words.groupBy("language", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("language").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("language", "rank", "word", "n")


def word_document_frequency(social: DataFrame) -> DataFrame:
    """word, df (posts containing it), share (df / posts with at least one word)."""
    words = post_words(social, "post_id")
    df = words.select("post_id", "word").distinct().groupBy("word").agg(
        F.count(F.lit(1)).alias("df")
    )
    n_posts = words.agg(F.countDistinct("post_id").alias("n_posts"))
    return df.crossJoin(F.broadcast(n_posts)).select(
        "word", "df", (F.col("df") / F.col("n_posts")).alias("share")
    )


def word_bigram_counts(social: DataFrame) -> DataFrame:
    """first, second, n (occurrences), posts (posts containing the pair)."""
    words = F.split("clean", " ")
    # The last word has no follower and gives NULL. No filter on the cleaned text: it would clean every post once more.
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    counts = social.select(pairs.alias("pairs")).select(_counted(F.col("pairs"))).where("item is not null").groupBy("item").agg(
        F.count(F.lit(1)).alias("n"), F.sum("posts").alias("posts"))
    return counts.select(F.substring_index("item", " ", 1).alias("first"), F.substring_index("item", " ", -1).alias("second"), "n", "posts")


def document_frequency(social: DataFrame) -> DataFrame:
    """word, df over distinct posts."""
    words = post_words(social, "post_id").select("post_id", "word").distinct()
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def vocabulary_build(social: DataFrame, min_df: int = 5) -> DataFrame:
    """Words in at least ``min_df`` posts, numbered from 0 by df desc, word asc.

    The numbering is a global sort: ``row_number`` over an unpartitioned window
    would pull every word into one task, so instead the vocabulary is
    range-partitioned by (df desc, word), each partition is numbered locally,
    and partition offsets (one small row per partition) are added afterwards.
    """
    vocab = document_frequency(social).where(F.col("df") >= min_df)
    return dense_index(vocab, [F.col("df").desc(), F.col("word").asc()], "word_id").select(
        "word", "word_id", "df"
    )


def dense_index(df: DataFrame, order, name: str) -> DataFrame:
    """Add a gap-free 0-based index in ``order`` without a single-task window."""
    # Stored once: a second sort could cut the partitions elsewhere.
    sorted_df = materialize(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    w_local = Window.partitionBy("_part").orderBy(*order)
    local = sorted_df.withColumn("_local", F.row_number().over(w_local) - 1)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).select(
        "_part", "_off"
    )
    return local.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_off") + F.col("_local")).cast("bigint")
    ).drop("_part", "_local", "_off")


def bag_of_words(social: DataFrame, min_df: int = 5) -> DataFrame:
    """post_id, word_id, n: per-post counts of vocabulary words."""
    per_post = _per_post_word(post_words(social, "post_id"))
    vocab = vocabulary_build(social, min_df).select("word", "word_id")
    return per_post.join(vocab, "word").select("post_id", "word_id", F.col("c").alias("n"))


def _terms(social: DataFrame) -> DataFrame:
    """post_id, L (words of the post), word, c (its occurrences there): each distinct word of each post.

    A post's words are sorted and counted in its own row, so nothing is shuffled.
    """
    none = F.array(F.lit(None).cast("string"))
    words = F.sort_array(F.split("clean", " "))
    numbered = F.transform(F.concat(words, none), lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    marked = F.zip_with(numbered, F.concat(none, words), lambda a, before: F.struct(a["word"].alias("word"), a["at"].alias("at"), a["word"].eqNullSafe(before).alias("again")))
    # Where each distinct word begins, and at last the end of the post.
    starts = social.where("clean is not null").select("post_id", F.filter(marked, lambda x: ~x["again"]).alias("starts"))
    counted = F.zip_with("starts", F.slice("starts", 2, F.size("starts")), lambda a, b: F.struct(a["word"].alias("word"), (b["at"] - a["at"]).alias("c")))
    # The plain inline would filter by the number of words, and count them twice for it.
    return starts.select("post_id", F.element_at("starts", -1)["at"].alias("L"), counted.alias("terms")).select(
        "post_id", "L", F.inline_outer("terms")).where("word is not null")


def tfidf_top_terms(social: DataFrame, k: int = 3) -> DataFrame:
    """post_id, rank, word, score: the k best (c/L)*ln(N/df) words of each post."""
    # Stored, so that the join below can split the rows of a frequent word. If it is small enough to go
    # to every task, each task keeps only the best words of its posts before they are shuffled.
    words = social.select(_counted(F.split("clean", " "))).where("item is not null")
    df = materialize(words.groupBy(F.col("item").alias("word")).agg(F.sum("posts").alias("df")))
    n_posts = social.where(F.col("clean").isNotNull()).agg(F.count(F.lit(1)).alias("N"))
    scored = _terms(social.where("post_id is not null")).join(broadcast_if_small(df), "word").crossJoin(F.broadcast(n_posts)).withColumn(
        "score", (F.col("c") / F.col("L")) * F.log(F.col("N") / F.col("df")))
    w = Window.partitionBy("post_id").orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("post_id", "rank", "word", "score")


def distinct_words_approx(social: DataFrame, rsd: float = 0.01) -> DataFrame:
    """language, estimate: HyperLogLog++ count of distinct words (mergeable,
    fixed-size sketches; about 1% relative error at the default)."""
    words = post_words(social, "language")
    return words.groupBy("language").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("estimate")
    )


def word_topk_approx(social: DataFrame, k: int = 100) -> DataFrame:
    """word, n_est for the k most frequent words.

    Counts per word are exact partial aggregates (a word's count is one row
    after the map-side combine), and the top k is taken with a global
    ``orderBy().limit()``, which Spark runs as a per-partition top-k followed
    by one merge of k rows per partition.
    """
    counts = post_words(social).groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("n_est"))
    return counts.orderBy(F.col("n_est").desc(), F.col("word").asc()).limit(k)


def clean_length_quantiles_approx(social: DataFrame, accuracy: int = 10000) -> DataFrame:
    """language, q, value: approximate 0.5/0.9/0.99 quantiles of cleaned length
    (code points, NULL as 0) over posts with a body. ``percentile_approx`` keeps
    a bounded-size quantile summary per group."""
    lengths = social.where(F.col("body").isNotNull()).select(
        "language", F.coalesce(F.char_length("clean"), F.lit(0)).alias("len")
    )
    qs = [0.5, 0.9, 0.99]
    agg = lengths.groupBy("language").agg(
        F.percentile_approx("len", qs, accuracy).alias("vals")
    )
    return agg.select(
        "language",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vals"))).alias("z"),
    ).select("language", F.col("z.q").alias("q"), F.col("z.vals").cast("bigint").alias("value"))


def corpus_stopword_candidates(social: DataFrame, min_share: float = 0.2) -> DataFrame:
    """language, word, df, share: words kept by stop-word removal that still
    occur in at least ``min_share`` of a language's posts with words."""
    words = post_words(social, "post_id", "language").select("language", "post_id", "word").distinct()
    df = words.groupBy("language", "word").agg(F.count(F.lit(1)).alias("df"))
    base = social.where(F.col("clean").isNotNull()).groupBy("language").agg(
        F.count(F.lit(1)).alias("base")
    )
    return (
        df.join(F.broadcast(base), "language")
        .withColumn("share", F.col("df") / F.col("base"))
        .where(F.col("share") >= min_share)
        .select("language", "word", "df", "share")
    )


def text_length_stats(social: DataFrame) -> DataFrame:
    """language, posts, raw_avg, raw_max, clean_avg, words_avg over posts with a body."""
    df = social.where(F.col("body").isNotNull()).select(
        "language",
        F.char_length("body").alias("raw"),
        F.coalesce(F.char_length("clean"), F.lit(0)).alias("cl"),
        F.when(F.col("clean").isNull(), 0).otherwise(F.size(F.split("clean", " "))).alias("nw"),
    )
    return df.groupBy("language").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("raw").alias("raw_avg"),
        F.max("raw").cast("bigint").alias("raw_max"),
        F.avg("cl").alias("clean_avg"),
        F.avg("nw").alias("words_avg"),
    )


def author_clean_volume(social: DataFrame) -> DataFrame:
    """author_id, posts, words, emptied. Partial aggregation keeps the busiest
    author (a tenth of all posts) from becoming one hot task."""
    df = social.select(
        "author_id",
        F.when(F.col("clean").isNull(), 0).otherwise(F.size(F.split("clean", " "))).alias("nw"),
        F.when(F.col("clean").isNull(), 1).otherwise(0).alias("empty"),
    )
    return df.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("nw").cast("bigint").alias("words"),
        F.sum("empty").cast("bigint").alias("emptied"),
    )


def emptied_by_cleaning(social: DataFrame) -> DataFrame:
    """source, posts, no_input (NULL or empty body), emptied (non-empty body, NULL clean)."""
    no_input = F.col("body").isNull() | (F.col("body") == "")
    df = social.select(
        "source",
        F.when(no_input, 1).otherwise(0).alias("ni"),
        F.when(~no_input & F.col("clean").isNull(), 1).otherwise(0).alias("em"),
    )
    return df.groupBy("source").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("ni").cast("bigint").alias("no_input"),
        F.sum("em").cast("bigint").alias("emptied"),
    )


def duplicate_clean_groups(social: DataFrame) -> DataFrame:
    """post_id, group_id, size for posts whose non-NULL clean equals another's.

    Grouping is by a 128-bit digest of the text rather than the text itself,
    so the shuffle moves 16 bytes per post instead of the whole text; the
    group id and size come from one aggregation, then a join back to members.
    A group holding a third of all posts is still one aggregation row. The
    groups are stored first, so that adaptive execution can split the members
    of a large group in the join.
    """
    keyed = social.where(F.col("clean").isNotNull()).select(
        "post_id", F.unhex(F.md5("clean")).alias("h"), F.char_length("clean").alias("len")
    )
    groups = materialize(keyed.groupBy("h", "len").agg(
        F.min("post_id").alias("group_id"), F.count(F.lit(1)).alias("size")
    ).where(F.col("size") >= 2))
    return keyed.join(groups, ["h", "len"]).select("post_id", "group_id", "size")


def dedup_clean_posts(social: DataFrame) -> DataFrame:
    """post_id, created_at, clean, copies: the earliest post of each distinct clean."""
    keyed = social.where(F.col("clean").isNotNull())
    best = F.min(F.struct("created_at", "post_id", "clean")).alias("b")
    return keyed.groupBy("clean").agg(best, F.count(F.lit(1)).alias("copies")).select(
        F.col("b.post_id").alias("post_id"),
        F.col("b.created_at").alias("created_at"),
        F.col("b.clean").alias("clean"),
        "copies",
    )


def stopword_ratio(posts: DataFrame, lists) -> DataFrame:
    """post_id, words, stop_words, ratio: share of a post's whitespace-separated
    words (punctuation attached) that are stop words of its declared language."""
    from corpusprep.functions.text import is_stopword_in, split_words
    from corpusprep.plans.pipeline import stop_language
    from corpusprep.plans.posts import distinct_posts

    base = distinct_posts(posts, "lang", "body").withColumn("language", stop_language(F.col("lang")))
    words = split_words(F.col("body"))
    stop = F.filter(words, lambda w: is_stopword_in(w, F.col("language"), lists))
    df = base.select("post_id", F.size(words).alias("n"), F.size(stop).alias("s"), "body")
    return df.select(
        "post_id",
        F.when(F.col("body").isNotNull(), F.col("n")).cast("int").alias("words"),
        F.when(F.col("body").isNotNull(), F.col("s")).cast("int").alias("stop_words"),
        F.when(F.col("body").isNotNull() & (F.col("n") > 0), F.col("s") / F.col("n")).alias("ratio"),
    )
