"""Applying the edit/delete feed to the cleaned post table.

The target keeps, per post_id, the change that produced its current row
(``updated_at``, ``update_id``) and a ``deleted`` flag. Deleted posts stay as
tombstones so that an older edit arriving later cannot bring them back; the
published view filters them out. A change replaces the target row only when it
is strictly later (larger ``updated_at``, then larger ``update_id``), so
applying the same changes twice leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusprep.plans.config import CleaningConfig
from corpusprep.plans.pipeline import clean_text
from corpusprep.plans.posts import clean_posts, cleaning_slices

TARGET_COLUMNS = (
    "post_id", "author_id", "lang", "created_at", "updated_at", "update_id", "deleted", "clean",
)
PUBLISHED_COLUMNS = ("post_id", "author_id", "lang", "created_at", "updated_at", "clean")


def latest_changes(updates: DataFrame) -> DataFrame:
    """The last change per post_id: post_id, updated_at, update_id, action, body.

    ``max`` over a struct ordered by (updated_at, update_id) is a plain
    aggregate with a partial step, so a post with many changes is one row per
    partition before the shuffle, and re-delivered copies cannot change it.
    """
    best = F.max(F.struct("updated_at", "update_id", "action", "body")).alias("c")
    return updates.groupBy("post_id").agg(best).select(
        "post_id",
        F.col("c.updated_at").alias("updated_at"),
        F.col("c.update_id").alias("update_id"),
        F.col("c.action").alias("action"),
        F.col("c.body").alias("body"),
    )


def initial_target(posts: DataFrame, cfg: CleaningConfig,
                   lists: Mapping[str, Iterable[str]] | None = None, slices: int | None = None) -> DataFrame:
    """The target before any change: clean_posts with no update applied."""
    return clean_posts(posts, cfg, lists, slices=slices).select(
        "post_id", "author_id", "lang", "created_at",
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(False).alias("deleted"),
        "clean",
    )


def upsert(target: DataFrame, changes: DataFrame, cfg: CleaningConfig,
           lists: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Apply the last change per post (``latest_changes`` output) to ``target``.

    A full outer join on post_id: both sides are keyed by post_id, so the join
    needs one shuffle of the changes at most. Posts the target does not know
    are inserted with NULL author_id, lang and created_at.
    """
    t = target.alias("t")
    c = changes.alias("c")
    j = t.join(c, F.col("t.post_id") == F.col("c.post_id"), "full_outer")
    later = F.col("c.updated_at").isNotNull() & (
        F.col("t.updated_at").isNull()
        | (F.struct(F.col("c.updated_at"), F.col("c.update_id"))
           > F.struct(F.col("t.updated_at"), F.col("t.update_id")))
    )
    edited = F.when(F.col("c.action") == "edit", clean_text(F.col("c.body"), cfg, lists))
    return j.select(
        F.coalesce(F.col("t.post_id"), F.col("c.post_id")).alias("post_id"),
        F.col("t.author_id").alias("author_id"),
        F.col("t.lang").alias("lang"),
        F.col("t.created_at").alias("created_at"),
        F.when(later, F.col("c.updated_at")).otherwise(F.col("t.updated_at")).alias("updated_at"),
        F.when(later, F.col("c.update_id")).otherwise(F.col("t.update_id")).alias("update_id"),
        F.when(later, F.col("c.action") == "delete").otherwise(F.col("t.deleted")).alias("deleted"),
        F.when(later, edited).otherwise(F.col("t.clean")).alias("clean"),
    )


def published(target: DataFrame) -> DataFrame:
    """The visible table: one row per post that is not deleted."""
    return target.where(~F.col("deleted")).select(*PUBLISHED_COLUMNS)


def merge_post_updates(posts: DataFrame, updates: DataFrame, cfg: CleaningConfig,
                       lists: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """clean_posts with the edit/delete feed applied (see module docstring)."""
    slices = cleaning_slices(posts)
    target = initial_target(posts, cfg, lists, slices)
    # Dealt like the posts, so that the join moves neither side again and edits are cleaned in as many tasks.
    changes = latest_changes(updates).repartition(slices, "post_id")
    return published(upsert(target, changes, cfg, lists))
