"""Cleaned posts stored in one folder per creation day.

The table is partitioned by ``day`` (UTC date of ``created_at``), so a late
row lands in the day it was created, whatever its arrival time. Writes use
dynamic partition overwrite: a rerun for some days replaces exactly the day
folders present in its input and leaves every other day untouched, which makes
a rerun of a day idempotent and lets a failed day be redone on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusprep.functions.text import utc_day
from corpusprep.plans.config import CleaningConfig
from corpusprep.plans.posts import clean_posts


def clean_posts_daily(posts: DataFrame, cfg: CleaningConfig,
                      lists: Mapping[str, Iterable[str]] | None = None,
                      text_col: str = "body") -> DataFrame:
    """post_id, day, clean: clean_posts with the UTC creation day."""
    cleaned = clean_posts(posts, cfg, lists, text_col)
    return cleaned.select("post_id", utc_day("created_at").alias("day"), "clean")


def write_daily(cleaned: DataFrame, path: str) -> None:
    """Write ``cleaned`` (with a ``day`` column) under ``path/day=YYYY-MM-DD``,
    replacing only the days present in ``cleaned``.

    Rows are shuffled by day first so each day folder gets few files; a day with
    many rows is written by several tasks.
    """
    (
        cleaned.hint("rebalance", F.col("day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_daily(spark, path: str) -> DataFrame:
    """The stored table as post_id, day, clean."""
    return spark.read.parquet(path).select("post_id", "day", "clean")
