"""Results don't depend on the session's time zone or ANSI mode, and hot keys are split."""

import contextlib
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from corpusprep.plans.config import CleaningConfig
from corpusprep.plans.daily import clean_posts_daily, read_daily, write_daily
from corpusprep.plans.impact import config_impact

SCHEMA = "post_id bigint, author_id bigint, lang string, created_at timestamp, body string"


@contextlib.contextmanager
def settings(spark, **values):
    """Spark settings for one test; two underscores stand for a dot."""
    names = {k.replace("__", "."): v for k, v in values.items()}
    before = {k: spark.conf.get(k, None) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def posts_at(spark, *seconds):
    rows = [(k, 1, "en", f"#tag{k} words", s) for k, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "post_id bigint, author_id bigint, lang string, body string, s bigint") \
        .withColumn("created_at", F.timestamp_seconds("s")).drop("s")


def test_null_texts_have_no_words_without_ansi_mode(spark):
    posts = spark.createDataFrame([(1, 1, "en", None, "two words"), (2, 1, "en", None, None), (3, 1, "en", None, "one")], SCHEMA)
    rows = []
    for ansi in ("true", "false"):
        with settings(spark, spark__sql__ansi__enabled=ansi, spark__sql__legacy__sizeOfNull="true"):
            nulls = posts.select(F.sum(F.array_size(F.split("body", " "))).alias("n")).first()["n"]
            rows.append((nulls, config_impact(posts, {1: CleaningConfig()}).first().asDict()))
    assert rows[0] == rows[1] and rows[0][0] == 3 and rows[0][1]["words"] == 3


def test_a_day_with_many_posts_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(40_000).select(
        F.col("id").alias("post_id"), F.when(F.col("id") % 100 == 0, F.lit("2024-01-02")).otherwise(F.lit("2024-01-01")).cast("date").alias("day"),
        F.sha2(F.col("id").cast("string"), 256).alias("clean"))
    with settings(spark, spark__sql__adaptive__advisoryPartitionSizeInBytes="200k", spark__sql__adaptive__coalescePartitions__minPartitionSize="10k"):
        write_daily(rows.repartition(6), scratch + "/daily")
    files = {d: len([f for f in os.listdir(f"{scratch}/daily/{d}") if f.endswith(".parquet")]) for d in ("day=2024-01-01", "day=2024-01-02")}
    assert files["day=2024-01-01"] > 2 and files["day=2024-01-02"] <= 2
    assert read_daily(spark, scratch + "/daily").exceptAll(rows.select("post_id", "day", "clean")).isEmpty()
