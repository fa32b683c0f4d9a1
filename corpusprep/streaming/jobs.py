"""Structured Streaming jobs over the post, feed and update tables.

Every job reads its table as a file stream (any number of files, in any
order, ``maxFilesPerTrigger`` to split it), keeps its progress and state in a
checkpoint folder, and runs with ``trigger(availableNow=True)`` so a rerun
with the same checkpoint resumes where the last run stopped.

* ``clean_posts_stream`` de-duplicates ``post_id`` with stream state and
  appends cleaned rows to a Parquet file sink, whose commit log makes each
  micro-batch land exactly once.
* The windowed counts and sessions admit a row only when it arrived at most
  two hours after it was created, whenever it is read. They drop re-delivered
  posts with state per ``post_id`` and log per-batch partial results
  (:mod:`corpusprep.streaming.logs`); their published tables merge the
  partials, so older rows read later correct the windows they belong to.
* The intake and update jobs log each batch's best row per key and publish a
  latest-wins view, i.e. an upsert keyed by ``post_id``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusprep.functions import patterns as P
from corpusprep.functions.emoji import emoji_find_all
from corpusprep.functions.text import utc_day
from corpusprep.plans import ingest as I
from corpusprep.plans import merge as M
from corpusprep.plans.config import CleaningConfig
from corpusprep.plans.pipeline import clean_text
from corpusprep.plans.posts import clean_by_language
from corpusprep.streaming.logs import read_log, run_available, write_batch

LATE_AFTER = "2 hours"
SESSION_GAP_MINUTES = 30


# --- cleaned posts -------------------------------------------------------------

def clean_posts_stream(stream: DataFrame, out_path: str, checkpoint: str, cfg: CleaningConfig,
                       lists: Mapping[str, Iterable[str]] | None = None) -> None:
    """Clean a stream of posts into a Parquet table at ``out_path``.

    Posts may arrive in any order, so re-deliveries are dropped with
    unbounded per-``post_id`` state rather than a watermark, which could
    drop a first delivery that arrives late. Use the RocksDB state store
    provider for large inputs; its state lives in the checkpoint.
    """
    first = stream.select("post_id", "author_id", "lang", "created_at", "body").dropDuplicates(["post_id"])
    out = first.select(
        "post_id", "author_id", "lang", "created_at", clean_text(F.col("body"), cfg, lists).alias("clean")
    )
    writer = out.writeStream.format("parquet").outputMode("append").option("path", out_path)
    run_available(writer, checkpoint)


def read_clean_posts(spark: SparkSession, out_path: str) -> DataFrame:
    """The cleaned table written by ``clean_posts_stream`` (committed files only)."""
    schema = "post_id BIGINT, author_id BIGINT, lang STRING, created_at TIMESTAMP, clean STRING"
    return spark.read.schema(schema).parquet(out_path)


# --- windowed counts -------------------------------------------------------------

def admitted_posts(stream: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """Posts that arrived at most ``late_after`` after creation, each post once.

    Lateness is a property of the row, not of when its file is read, so there is
    no watermark: one would drop older files that are read after newer ones. The
    state is one small entry per ``post_id``; use the RocksDB state store
    provider for large inputs.
    """
    on_time = stream.where(F.col("ingested_at") <= F.col("created_at") + F.expr(f"INTERVAL {late_after}"))
    return on_time.dropDuplicates(["post_id"])


def _run_logged(rows: DataFrame, partial, log_path: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial(batch), log_path, batch_id)

    run_available(rows.writeStream.foreachBatch(write), checkpoint)


def _hashtag_partial(batch: DataFrame) -> DataFrame:
    tags = batch.select(
        F.window("created_at", "1 hour").start.alias("window_start"),
        F.explode(F.regexp_extract_all("body", F.lit(P.HASHTAG_GROUP), F.lit(1))).alias("tag"),
    )
    return tags.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("uses"))


def hashtag_window_counts_stream(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    rows = admitted_posts(stream).select("post_id", "created_at", "body")
    _run_logged(rows, _hashtag_partial, log_path, checkpoint)


def read_hashtag_window_counts(spark: SparkSession, log_path: str) -> DataFrame:
    log = read_log(spark, log_path, "window_start TIMESTAMP, tag STRING, uses BIGINT")
    return log.groupBy("window_start", "tag").agg(F.sum("uses").cast("bigint").alias("uses"))


def _emoji_partial(batch: DataFrame) -> DataFrame:
    found = batch.select("created_at", F.explode(emoji_find_all(F.col("body"))).alias("emoji"))
    windows = found.select(F.window("created_at", "1 hour", "15 minutes").start.alias("window_start"), "emoji")
    return windows.groupBy("window_start", "emoji").agg(F.count(F.lit(1)).alias("uses"))


def emoji_sliding_counts_stream(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    rows = admitted_posts(stream).select("post_id", "created_at", "body")
    _run_logged(rows, _emoji_partial, log_path, checkpoint)


def read_emoji_sliding_counts(spark: SparkSession, log_path: str) -> DataFrame:
    log = read_log(spark, log_path, "window_start TIMESTAMP, emoji STRING, uses BIGINT")
    return log.groupBy("window_start", "emoji").agg(F.sum("uses").cast("bigint").alias("uses"))


def _mention_partial(batch: DataFrame) -> DataFrame:
    found = batch.select(
        "post_id",
        F.window("created_at", "10 minutes").start.alias("window_start"),
        F.explode(F.regexp_extract_all("body", F.lit(P.MENTION_GROUP), F.lit(1))).alias("handle"),
    )
    per_post = found.groupBy("window_start", "handle", "post_id").agg(F.count(F.lit(1)).alias("c"))
    return per_post.groupBy("window_start", "handle").agg(
        F.sum("c").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("posts")
    )


def mention_window_counts_stream(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    rows = admitted_posts(stream).select("post_id", "created_at", "body")
    _run_logged(rows, _mention_partial, log_path, checkpoint)


def read_mention_window_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """A post lands in exactly one micro-batch, so per-batch post counts add up."""
    log = read_log(spark, log_path, "window_start TIMESTAMP, handle STRING, mentions BIGINT, posts BIGINT")
    return log.groupBy("window_start", "handle").agg(
        F.sum("mentions").cast("bigint").alias("mentions"), F.sum("posts").cast("bigint").alias("posts")
    )


# --- author sessions -------------------------------------------------------------

def merge_sessions(parts: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Merge partial sessions (author_id, first_at, last_at, posts, words) into
    sessions: a part joins the previous one unless it starts more than the gap
    after the latest post seen so far for that author.

    Output: author_id, session_start, session_end (last post plus the gap),
    posts, words.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    w = Window.partitionBy("author_id").orderBy("first_at", "last_at")
    prev_last = F.max("last_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn(
        "new", F.when(prev_last.isNull() | (F.col("first_at") > prev_last + gap), 1).otherwise(0)
    )
    numbered = starts.withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("author_id", "sid").agg(
        F.min("first_at").alias("session_start"),
        (F.max("last_at") + gap).alias("session_end"),
        F.sum("posts").cast("bigint").alias("posts"),
        F.sum("words").cast("bigint").alias("words"),
    ).drop("sid")


def partial_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions within each (author, UTC day), as mergeable parts.

    Splitting by day first keeps a very busy author from putting all of its
    posts into one window partition; ``merge_sessions`` then joins parts
    across day boundaries on far fewer rows.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    day = utc_day("created_at")
    w = Window.partitionBy("author_id", "day").orderBy("created_at", "post_id")
    prev = F.lag("created_at").over(w)
    marked = events.withColumn("day", day).withColumn(
        "new", F.when(prev.isNull() | (F.col("created_at") > prev + gap), 1).otherwise(0)
    )
    numbered = marked.withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("author_id", "day", "sid").agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("words").cast("bigint").alias("words"),
    ).drop("day", "sid")


def author_session_stream(stream: DataFrame, log_path: str, checkpoint: str,
                          lists: Mapping[str, Iterable[str]] | None = None) -> None:
    posts = admitted_posts(stream).select("post_id", "author_id", "lang", "created_at", "body")
    cleaned = clean_by_language(posts, "body", "lang", lists)
    events = cleaned.select(
        "post_id", "author_id", "created_at",
        F.coalesce(F.array_size(F.split("clean", " ")), F.lit(0)).alias("words"),
    )
    _run_logged(events, partial_sessions, log_path, checkpoint)


def read_author_sessions(spark: SparkSession, log_path: str) -> DataFrame:
    log = read_log(
        spark, log_path,
        "author_id BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, posts BIGINT, words BIGINT",
    )
    return merge_sessions(log.drop("batch_id"))


# --- feed intake ---------------------------------------------------------------

VALID_LOG_SCHEMA = (
    "post_id BIGINT, author_id BIGINT, lang STRING, text STRING, created_at TIMESTAMP, "
    "feed_id BIGINT, received_at TIMESTAMP"
)
QUARANTINE_SCHEMA = "feed_id BIGINT, received_at TIMESTAMP, reason STRING, payload STRING"


def ingest_post_feed_stream(stream: DataFrame, valid_path: str, quarantine_path: str,
                            checkpoint: str) -> None:
    """Parse each micro-batch once; log its best delivery per valid post_id and
    its invalid deliveries (the quarantine sink)."""
    parsed = I.parse_feed(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(I.valid_posts(batch), valid_path, batch_id)
            write_batch(I.quarantine(batch), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    run_available(parsed.writeStream.foreachBatch(write), checkpoint)


def read_valid_posts(spark: SparkSession, valid_path: str) -> DataFrame:
    """Latest delivery per post_id over all batches (received_at, then feed_id)."""
    log = read_log(spark, valid_path, VALID_LOG_SCHEMA)
    best = F.max(F.struct("received_at", "feed_id", "author_id", "lang", "text", "created_at")).alias("b")
    return log.groupBy("post_id").agg(best).select(
        "post_id", "b.author_id", "b.lang", "b.text", "b.created_at", "b.feed_id", "b.received_at"
    )


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return read_log(spark, quarantine_path, QUARANTINE_SCHEMA).drop("batch_id")


# --- edit and delete feed --------------------------------------------------------

CHANGE_SCHEMA = "post_id BIGINT, updated_at TIMESTAMP, update_id BIGINT, action STRING, body STRING"


def merge_post_updates_stream(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Log each micro-batch's last change per post_id."""
    _run_logged(stream, M.latest_changes, log_path, checkpoint)


def read_merged_posts(spark: SparkSession, posts: DataFrame, log_path: str, cfg: CleaningConfig,
                      lists: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """The cleaned post table with every logged change applied, latest wins."""
    log = read_log(spark, log_path, CHANGE_SCHEMA).drop("batch_id")
    return M.merge_post_updates(posts, log, cfg, lists)

