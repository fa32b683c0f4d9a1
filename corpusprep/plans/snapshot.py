"""The current cleaned corpus as a stored table that each run brings up to date.

Posts are kept in buckets by their id. A run works out the present state of all posts, but cleans
and writes only buckets in which something has changed. Three tables lie below the snapshot's folder:

* ``rows``: the cleaned posts, by the run that wrote them and by bucket.
* ``versions``: for each version and bucket, a digest of its posts and the run that holds them.
* ``quarantine``: deliveries that are no valid posts, each with the reason.

Files are only added, and a version is listed last, in one file. So readers never see half a run, a
run that was broken off can be repeated, and earlier versions stay readable. Runs on the
same folder must not overlap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusprep.plans.config import CleaningConfig
from corpusprep.plans.ingest import parse_feed, quarantine, valid_posts
from corpusprep.plans.merge import latest_changes
from corpusprep.plans.pipeline import SOCIAL_CONFIG
from corpusprep.plans.posts import clean_by_language, distinct_posts
from corpusprep.session import materialize
from corpusprep.sources.tables import path_exists

#: Buckets of a snapshot. A change rewrites its whole bucket, so take more for larger corpora.
BUCKETS = 64

_ROWS = "post_id bigint, author_id bigint, lang string, created_at timestamp, updated_at timestamp, clean string"
_STATE = ["post_id", "author_id", "lang", "created_at", "updated_at", "body"]


def current_posts(posts: DataFrame, deliveries: DataFrame, updates: DataFrame) -> DataFrame:
    """post_id, author_id, lang, created_at, updated_at, body of every post that isn't deleted.

    ``deliveries`` is the output of ``parse_feed``; a stored post comes before a delivery with its id.
    The last change of each post counts, whatever its time. An edit of an unknown post adds it.
    """
    stored = distinct_posts(posts, "author_id", "lang", "created_at", "body")
    delivered = valid_posts(deliveries).withColumnRenamed("text", "body").select(stored.columns) \
        .join(posts.select("post_id"), "post_id", "left_anti")
    changes = latest_changes(updates).select("post_id", F.struct("action", "updated_at", "body").alias("change"))
    changed = F.col("change").isNotNull()
    return stored.unionByName(delivered).join(changes, "post_id", "full_outer") \
        .where(~F.col("change.action").eqNullSafe("delete")) \
        .withColumn("body", F.when(changed, F.col("change.body")).otherwise(F.col("body"))) \
        .withColumn("updated_at", F.col("change.updated_at")).select(_STATE)


def _latest(spark: SparkSession, path: str) -> DataFrame:
    """version, bucket, digest and run of the latest version; no rows before the first."""
    if not path_exists(spark, f"{path}/versions"):
        return spark.createDataFrame([], "version bigint, bucket int, digest bigint, run string")
    versions = spark.read.parquet(f"{path}/versions")
    return versions.join(versions.agg(F.max("version").alias("version")), "version", "left_semi")


def update_snapshot(posts: DataFrame, feed: DataFrame, updates: DataFrame, path: str,
                    cfg: CleaningConfig = SOCIAL_CONFIG, buckets: int = BUCKETS) -> None:
    """Bring the snapshot at ``path`` up to date, or begin it. The same input again adds nothing."""
    spark = posts.sparkSession
    deliveries = materialize(parse_feed(feed))
    _add_invalid(quarantine(deliveries), f"{path}/quarantine")

    state = materialize(current_posts(posts, deliveries, updates)
                        .withColumn("bucket", F.pmod(F.xxhash64("post_id"), F.lit(buckets)).cast("int")))
    # Hashing skips nulls, so where they are is hashed too.
    row = F.xxhash64(F.lit(repr(cfg)), *_STATE, *(F.col(c).isNull() for c in _STATE))
    digests = spark.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(
        state.groupBy("bucket").agg(F.bit_xor(row).alias("digest")), "bucket", "left")
    before = materialize(_latest(spark, path))
    run = f"run-{uuid.uuid4().hex}"
    same = F.col("old.run").isNotNull() & F.col("new.digest").eqNullSafe(F.col("old.digest"))
    version = materialize(digests.alias("new").join(before.alias("old"), "bucket", "left").select(
        "bucket", "new.digest", F.when(same, F.col("old.run")).otherwise(run).alias("run")))
    changed = version.where(F.col("run") == run).select("bucket", "run")
    if changed.isEmpty():
        return
    cleaned = clean_by_language(state.join(F.broadcast(changed), "bucket"), cfg=cfg)
    cleaned.select("post_id", "author_id", "lang", "created_at", "updated_at", "clean", "run", "bucket") \
        .hint("rebalance", "bucket").write.mode("append").partitionBy("run", "bucket").parquet(f"{path}/rows")
    number = (before.agg(F.max("version")).first()[0] or 0) + 1
    version.withColumn("version", F.lit(number).cast("bigint")).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _add_invalid(invalid: DataFrame, path: str) -> None:
    """Add those deliveries to the table at ``path`` that it doesn't have yet."""
    spark = invalid.sparkSession
    known = path_exists(spark, path)
    if known:
        invalid = materialize(invalid.join(spark.read.parquet(path).select("feed_id"), "feed_id", "left_anti"))
    if not known or not invalid.isEmpty():
        invalid.write.mode("append").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """post_id, author_id, lang, created_at, updated_at, clean: the latest version of the snapshot at ``path``."""
    rows = spark.read.schema(f"{_ROWS}, run string, bucket int").parquet(f"{path}/rows")
    return rows.join(F.broadcast(_latest(spark, path).select("run", "bucket")), ["run", "bucket"]).drop("run", "bucket")
