"""Reply threads: which posts belong together, and in what order they were written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusprep.plans.config import CleaningConfig
from corpusprep.plans.pipeline import clean_text
from corpusprep.plans.posts import distinct_posts
from corpusprep.plans.setjoin import connected_components
from corpusprep.session import materialize


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with their place in their group, from 1, as ``name``; ``order`` must leave no ties.

    No group has to fit in one task. Rows are dealt by ranges of group and order and numbered
    within each range; a group that goes on in later ranges carries its count there. Only the
    first group of a range can come from an earlier one, so there are at most as many carried
    counts as ranges, and they are broadcast.
    """
    ranged = materialize(rows.repartitionByRange(group, *order).withColumn("__range", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(group, "__range").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("carried", F.sum("n").over(earlier)).where("carried > 0").drop("n")
    place = F.row_number().over(Window.partitionBy("__range", group).orderBy(*order))
    return ranged.withColumn(name, place.cast("bigint")).join(F.broadcast(carried), [group, "__range"], "left") \
        .withColumn(name, F.col(name) + F.coalesce("carried", F.lit(0))).select(*rows.columns, name)


def post_threads(posts: DataFrame) -> DataFrame:
    """thread_id, created_at, post_id, turn for every post that replies to another or has a reply.

    A thread is all posts connected by replies, directly or by way of others, loops included; its id
    is its smallest ``post_id``. Turns go by ``created_at``, then ``post_id``. A reply to a post that
    isn't in the table, or to itself, connects nothing.
    """
    # Stored, so that the join can split the replies to one much-answered post.
    nodes = materialize(distinct_posts(posts, "created_at", "reply_to"))
    replies = nodes.where("reply_to <> post_id").select(F.col("post_id").alias("src"), F.col("reply_to").alias("dst"))
    links = replies.join(nodes.select(F.col("post_id").alias("dst")), "dst", "left_semi")
    threads = connected_components(links).select(F.col("node").alias("post_id"), F.col("label").alias("thread_id"))
    return numbered(nodes.join(threads, "post_id").select("thread_id", "created_at", "post_id"), "thread_id", ["created_at", "post_id"], "turn")


def reply_thread_turns(posts: DataFrame, cfg: CleaningConfig) -> DataFrame:
    """thread_id, turn, post_id, author_id, clean: the posts of :func:`post_threads` with their cleaned texts."""
    texts = distinct_posts(posts, "author_id", "body")
    return post_threads(posts).join(texts, "post_id").select(
        "thread_id", "turn", "post_id", "author_id", clean_text(F.col("body"), cfg).alias("clean"))
