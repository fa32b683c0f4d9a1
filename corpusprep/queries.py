"""Ready-to-run jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``social_posts.parquet``, ``authors.parquet`` ...) and returns the
result as a DataFrame. They wire the readers in :mod:`corpusprep.sources`
to the plans in :mod:`corpusprep.plans` with the parameters a social-text
team would use by default; call the plan functions directly for other
parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusprep import jobs
from corpusprep import operators as ops
from corpusprep.functions import patterns as P
from corpusprep.functions.emoji import emoji_describe as emoji_describe_column
from corpusprep.functions.emoji import emoji_names, emoji_pattern
from corpusprep.functions.stopwords import default_stopwords
from corpusprep.plans import configs as C
from corpusprep.plans import ingest as I
from corpusprep.plans import lemmas as L
from corpusprep.plans import posts as PO
from corpusprep.plans import snapshot, threads
from corpusprep.plans import words as W
from corpusprep.plans.config import CleaningConfig, load_config
from corpusprep.session import fresh_folder, materialize
from corpusprep.sources.tables import read_table, table_path

# Settings for social text, as a user would write them.
SOCIAL_CLEANING = os.path.join(os.path.dirname(__file__), "data", "social_cleaning.json")

# Extra stop words for social text used by the custom stop-word job.
SOCIAL_EXTRA_STOPWORDS = ("rt", "via", "amp")

# A configuration that uses every stage except lemmas: placeholders for
# emoji, links, mentions and numbers, special characters replaced by a space,
# accents stripped, lower case and English stop words.
FULL_CONFIG = CleaningConfig(
    replace_emojis=True,
    replace_urls=True,
    replace_mentions=True,
    replace_numbers=True,
    replace_special_characters=True,
    remove_accents=True,
    to_lower=True,
    remove_stopwords=True,
)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts for jobs whose first step is the de-duplicating shuffle on
    post_id; that shuffle already spreads the rows over all cores."""
    return read_table(spark, data_dir, "social_posts", spread=False)


def _posts_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts for per-row jobs, which do not shuffle: spread over all cores."""
    return read_table(spark, data_dir, "social_posts")


def _social(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return PO.social_posts_clean(_posts(spark, data_dir), extra=extra)


def _social_in_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The socially cleaned posts in slices of some 50,000, for jobs whose tasks hold the distinct words of a slice."""
    posts = _posts(spark, data_dir)
    slices = max(spark.sparkContext.defaultParallelism, posts.count() // 50_000)
    return PO.social_posts_clean(posts.repartition(slices, "post_id"))


def _social_once(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """The socially cleaned posts written once, for jobs that read them in
    several branches (counts joined back to posts, a vocabulary joined to
    per-post counts)."""
    return materialize(_social(spark, data_dir, *extra))


def _body_op(spark: SparkSession, data_dir: str, op, *args) -> DataFrame:
    posts = _posts_per_row(spark, data_dir).select("post_id", "body")
    return op(posts, "body", "cleaned", *args).select("post_id", "cleaned")


# --- single operators on post bodies (one row per input row) -------------
# Each ``*_SQL`` constant is the same query in DuckDB SQL over the tables
# registered as views under their names; the tests compare both engines.


def _body_sql(expr: str) -> str:
    return f"SELECT post_id, {expr} AS cleaned FROM social_posts"


def emoji_remove(spark, data_dir):
    return _body_op(spark, data_dir, ops.emoji_remove)


def emoji_replace(spark, data_dir):
    return _body_op(spark, data_dir, ops.emoji_replace)


def emoji_describe(spark, data_dir):
    return _body_op(spark, data_dir, ops.emoji_describe)


def url_remove(spark, data_dir):
    return _body_op(spark, data_dir, ops.url_remove)


def url_replace(spark, data_dir):
    return _body_op(spark, data_dir, ops.url_replace)


def mention_hashtag_remove(spark, data_dir):
    return _body_op(spark, data_dir, ops.mention_hashtag_remove)


def mention_replace(spark, data_dir):
    return _body_op(spark, data_dir, ops.mention_replace)


def hashtag_replace(spark, data_dir):
    return _body_op(spark, data_dir, ops.hashtag_replace)


def number_remove(spark, data_dir):
    return _body_op(spark, data_dir, ops.number_remove)


def number_replace(spark, data_dir):
    return _body_op(spark, data_dir, ops.number_replace)


def special_remove(spark, data_dir):
    return _body_op(spark, data_dir, ops.special_remove)


def special_replace(spark, data_dir):
    return _body_op(spark, data_dir, ops.special_replace)


def accent_strip(spark, data_dir):
    return _body_op(spark, data_dir, ops.accent_strip)


def whitespace_normalize(spark, data_dir):
    return _body_op(spark, data_dir, ops.whitespace_normalize)


def lowercase(spark, data_dir):
    return _body_op(spark, data_dir, ops.lowercase)


def stopword_remove(spark, data_dir):
    return _body_op(spark, data_dir, ops.stopword_remove)


def stopword_custom(spark, data_dir):
    return _body_op(spark, data_dir, ops.stopword_custom, SOCIAL_EXTRA_STOPWORDS)


def tokenize(spark, data_dir):
    """post_id, pos, token: English tokens of each post body in order."""
    posts = _posts_per_row(spark, data_dir).select("post_id", "body")
    out = ops.tokenize(posts, "body", "tokens")
    return out.select("post_id", F.posexplode("tokens").alias("pos", "token"))


def _body_lemmas(spark, data_dir):
    posts = _posts_per_row(spark, data_dir).select("post_id", L.lexicon_tokens(F.col("body")).alias("lemmas"))
    return L.lemmatize_tokens(posts, "lemmas", read_table(spark, data_dir, "lemma_lexicon"))


def tokenize_lemmas(spark, data_dir):
    """post_id, pos, lemma: lemmas of each post body's tokens, by the user's lexicon."""
    return _body_lemmas(spark, data_dir).select("post_id", F.posexplode("lemmas").alias("pos", "lemma"))


def lemmatize(spark, data_dir):
    """post_id, cleaned: the lemmas of each post body joined by single spaces."""
    return _body_lemmas(spark, data_dir).select("post_id", F.array_join("lemmas", " ").alias("cleaned"))


# --- cleaning jobs -------------------------------------------------------

def clean_posts(spark, data_dir):
    posts = _posts(spark, data_dir)
    return PO.clean_posts(posts, FULL_CONFIG, slices=PO.cleaning_slices(posts))


# What is cleaned away before lemmas are looked up; punctuation and accents stay.
LEMMA_CONFIG = CleaningConfig(remove_emojis=True, remove_urls=True, remove_mentions_and_hashtags=True, to_lower=True)


def _clean_lemmas(spark, data_dir, cfg):
    posts = _posts(spark, data_dir)
    posts = PO.clean_posts(posts, cfg, slices=PO.cleaning_slices(posts))
    tokens = posts.withColumn("clean", L.lexicon_tokens(F.col("clean")))
    return L.lemmatize_tokens(tokens, "clean", read_table(spark, data_dir, "lemma_lexicon"))


def clean_posts_lemmatized(spark, data_dir):
    """Cleaned posts as the lemmas of their non-stop English tokens, joined by single spaces; NULL if none is left."""
    return _clean_lemmas(spark, data_dir, LEMMA_CONFIG).withColumn("clean", F.nullif(F.array_join("clean", " "), F.lit("")))


def clean_table(spark, data_dir, config_path: str = SOCIAL_CLEANING, out_path: str | None = None):
    """All posts, repeated rows included, with their cleaned text added as a configuration file says."""
    out_path = out_path or fresh_folder(spark, "clean_table")
    jobs.clean_table(spark, table_path(data_dir, "social_posts"), out_path, "body", config_path, table_path(data_dir, "lemma_lexicon"))
    return spark.read.parquet(out_path)


def clean_posts_custom_lists(spark, data_dir, out_path: str | None = None):
    """Posts cleaned with the users' own stop-word lists, written to ``out_path`` or a new shared folder and read back."""
    cfg = CleaningConfig(remove_emojis=True, remove_urls=True, remove_mentions_and_hashtags=True, remove_numbers=True, to_lower=True)
    out_path = out_path or fresh_folder(spark, "custom_list_posts")
    PO.clean_with_user_lists(_posts(spark, data_dir), read_table(spark, data_dir, "stop_words"), cfg).write.parquet(out_path)
    return spark.read.parquet(out_path)


def emoji_describe_names(spark, data_dir):
    """post_id, cleaned: each emoji of a post as ``:name:``, named by the users' table where it can."""
    names = emoji_names(read_table(spark, data_dir, "emoji_names"))
    posts = _posts_per_row(spark, data_dir)
    return posts.select("post_id", emoji_describe_column(F.col("body"), names).alias("cleaned"))


def clean_posts_daily_partitions(spark, data_dir, out_path: str | None = None):
    """Write the cleaned posts partitioned by creation day and read them back.

    Without ``out_path`` a new folder under the shared checkpoint folder is used.
    """
    from corpusprep.plans import daily

    out_path = out_path or fresh_folder(spark, "daily_clean_posts")
    daily.write_daily(daily.clean_posts_daily(_posts(spark, data_dir), FULL_CONFIG), out_path)
    return daily.read_daily(spark, out_path)


def corpus_snapshot(spark, data_dir, out_path: str | None = None):
    """The current cleaned corpus from stored posts, deliveries, edits and deletions, kept as a snapshot at ``out_path``.

    Without ``out_path`` a new folder under the shared checkpoint folder is used.
    """
    out_path = out_path or fresh_folder(spark, "corpus_snapshot")
    feed, updates = read_table(spark, data_dir, "post_feed"), read_table(spark, data_dir, "post_updates", spread=False)
    snapshot.update_snapshot(_posts(spark, data_dir), feed, updates, out_path)
    return snapshot.read_snapshot(spark, out_path)


def reply_thread_turns(spark, data_dir):
    """Posts of reply threads as ordered turns, without links, mentions and hashtags."""
    return threads.reply_thread_turns(_posts(spark, data_dir), CleaningConfig(remove_urls=True, remove_mentions_and_hashtags=True))


def clean_posts_by_language(spark, data_dir):
    return _social(spark, data_dir)


def clean_corpus_tokens(spark, data_dir):
    """post_id, pos, token: the cleaned posts as lists of lemmas."""
    return _clean_lemmas(spark, data_dir, FULL_CONFIG).select("post_id", F.posexplode("clean").alias("pos", "token"))


def clean_until_stable(spark, data_dir):
    cfg = FULL_CONFIG.with_flags(
        "replace_hashtags", url_replacement="<URL>", number_replacement="#0"
    )
    return PO.clean_until_stable(_posts(spark, data_dir), cfg)


def clean_documents_multilang(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    out = PO.clean_by_language(docs, "text", "lang")
    return out.select("doc_id", "clean")


def clean_conversation_turns(spark, data_dir):
    conv = read_table(spark, data_dir, "conversations")
    return PO.clean_column(conv, "text", FULL_CONFIG, ["conv_id", "turn", "role"])


def resolve_configs(spark, data_dir):
    return C.resolve_configs(read_table(spark, data_dir, "clean_configs"))


def clean_posts_from_config(spark, data_dir, config_id: int | None = None):
    """Clean all posts with one stored configuration, resolved once up front.

    Without ``config_id`` the lowest id whose configuration is runnable (not
    rejected, no lemmas) is used.
    """
    configs = read_table(spark, data_dir, "clean_configs")
    if config_id is None:
        ids = C.runnable_config_ids(C.resolve_configs(configs))
        config_id = ids.agg(F.min("config_id")).first()[0]
    row = configs.where(F.col("config_id") == config_id).select("config_json").first()
    if row is None:
        raise KeyError(f"no configuration with config_id {config_id}")
    cfg = load_config(row["config_json"])
    posts = _posts(spark, data_dir)
    return PO.clean_posts(posts, cfg, slices=PO.cleaning_slices(posts))


def stage_effect_counts(spark, data_dir):
    return PO.stage_effects(_posts(spark, data_dir))


# --- word statistics -------------------------------------------------------

def top_words_per_language(spark, data_dir):
    return W.top_words_per_language(_social(spark, data_dir))


def word_counts(spark, data_dir):
    return W.word_counts(_social_in_slices(spark, data_dir))


def word_document_frequency(spark, data_dir):
    return W.word_document_frequency(_social_once(spark, data_dir))


def word_bigram_counts(spark, data_dir):
    return W.word_bigram_counts(_social_in_slices(spark, data_dir))


def vocabulary_build(spark, data_dir):
    return W.vocabulary_build(_social_once(spark, data_dir))


def bag_of_words(spark, data_dir):
    return W.bag_of_words(_social_once(spark, data_dir))


def tfidf_top_terms(spark, data_dir):
    return W.tfidf_top_terms(_social_once(spark, data_dir))


def distinct_words_approx(spark, data_dir):
    return W.distinct_words_approx(_social(spark, data_dir))


def word_topk_approx(spark, data_dir):
    return W.word_topk_approx(_social(spark, data_dir))


def clean_length_quantiles_approx(spark, data_dir):
    return W.clean_length_quantiles_approx(_social(spark, data_dir, "body"))


def corpus_stopword_candidates(spark, data_dir):
    return W.corpus_stopword_candidates(_social_once(spark, data_dir))


def text_length_stats(spark, data_dir):
    return W.text_length_stats(_social(spark, data_dir, "body"))


def author_clean_volume(spark, data_dir):
    return W.author_clean_volume(_social(spark, data_dir, "author_id"))


def emptied_by_cleaning(spark, data_dir):
    return W.emptied_by_cleaning(_social(spark, data_dir, "source", "body"))


def duplicate_clean_groups(spark, data_dir):
    return W.duplicate_clean_groups(_social_once(spark, data_dir))


def dedup_clean_posts(spark, data_dir):
    return W.dedup_clean_posts(_social_once(spark, data_dir, "created_at"))


def stopword_ratio(spark, data_dir):
    return W.stopword_ratio(_posts(spark, data_dir), default_stopwords())


# --- inventories -----------------------------------------------------------


# --- feed intake -----------------------------------------------------------

def ingest_post_feed(spark, data_dir):
    return I.ingest_post_feed(read_table(spark, data_dir, "post_feed"))


def quarantine_post_feed(spark, data_dir):
    return I.quarantine_post_feed(read_table(spark, data_dir, "post_feed"))


# --- updates and lemmas ------------------------------------------------------

def merge_post_updates(spark, data_dir):
    from corpusprep.plans import merge as M

    updates = read_table(spark, data_dir, "post_updates")
    return M.merge_post_updates(_posts(spark, data_dir), updates, FULL_CONFIG)


def lexicon_lemmatize(spark, data_dir):
    return L.lexicon_lemmatize(_posts(spark, data_dir), read_table(spark, data_dir, "lemma_lexicon"))


def lemma_rules_learned(spark, data_dir):
    return L.lemma_rules_learned(_social(spark, data_dir), read_table(spark, data_dir, "lemma_lexicon"))


# --- near duplicates -------------------------------------------------------------


def config_impact_summary(spark, data_dir):
    from corpusprep.plans import impact

    configs = impact.runnable_configs(read_table(spark, data_dir, "clean_configs"))
    return impact.config_impact(_posts(spark, data_dir), configs)


# --- streaming jobs ----------------------------------------------------------------
# Each call streams the table folder from the start into new sink and
# checkpoint folders below the shared checkpoint folder, then returns the
# published table. Call the functions in corpusprep.streaming.jobs with fixed
# folders to resume a stopped run.

def _stream(spark, data_dir, name, max_files=None):
    from corpusprep.sources.tables import stream_table

    return stream_table(spark, data_dir, name, max_files)


def clean_posts_stream(spark, data_dir):
    from corpusprep.streaming import jobs as S

    out, ck = fresh_folder(spark, "clean_posts"), fresh_folder(spark, "clean_posts_ck")
    S.clean_posts_stream(_stream(spark, data_dir, "social_posts"), out, ck, FULL_CONFIG)
    return S.read_clean_posts(spark, out)


def hashtag_window_counts_stream(spark, data_dir):
    from corpusprep.streaming import jobs as S

    log, ck = fresh_folder(spark, "hashtag_windows"), fresh_folder(spark, "hashtag_windows_ck")
    S.hashtag_window_counts_stream(_stream(spark, data_dir, "social_posts"), log, ck)
    return S.read_hashtag_window_counts(spark, log)


def emoji_sliding_counts_stream(spark, data_dir):
    from corpusprep.streaming import jobs as S

    log, ck = fresh_folder(spark, "emoji_windows"), fresh_folder(spark, "emoji_windows_ck")
    S.emoji_sliding_counts_stream(_stream(spark, data_dir, "social_posts"), log, ck)
    return S.read_emoji_sliding_counts(spark, log)


def mention_window_counts_stream(spark, data_dir):
    from corpusprep.streaming import jobs as S

    log, ck = fresh_folder(spark, "mention_windows"), fresh_folder(spark, "mention_windows_ck")
    S.mention_window_counts_stream(_stream(spark, data_dir, "social_posts"), log, ck)
    return S.read_mention_window_counts(spark, log)


def author_session_stream(spark, data_dir):
    from corpusprep.streaming import jobs as S

    log, ck = fresh_folder(spark, "author_sessions"), fresh_folder(spark, "author_sessions_ck")
    S.author_session_stream(_stream(spark, data_dir, "social_posts"), log, ck)
    return S.read_author_sessions(spark, log)


def ingest_post_feed_stream(spark, data_dir):
    from corpusprep.streaming import jobs as S

    valid, quarantine = fresh_folder(spark, "feed_valid"), fresh_folder(spark, "feed_quarantine")
    ck = fresh_folder(spark, "feed_ck")
    S.ingest_post_feed_stream(_stream(spark, data_dir, "post_feed"), valid, quarantine, ck)
    return S.read_valid_posts(spark, valid)


def merge_post_updates_stream(spark, data_dir):
    from corpusprep.streaming import jobs as S

    log, ck = fresh_folder(spark, "post_changes"), fresh_folder(spark, "post_changes_ck")
    S.merge_post_updates_stream(_stream(spark, data_dir, "post_updates"), log, ck)
    return S.read_merged_posts(spark, _posts(spark, data_dir), log, FULL_CONFIG)
