"""Physical plans: the cleaning operators stay projections inside the JVM, the
cleaning job shuffles once, and scans are spread only when they are narrow."""

import pytest

from corpusprep import operators as ops
from corpusprep.plans.pipeline import SOCIAL_CONFIG
from corpusprep.plans.posts import clean_posts
from corpusprep.sources.tables import spread_for_cpu

SCRUBBERS = [
    "emoji_remove", "emoji_replace", "emoji_describe", "url_remove", "url_replace",
    "mention_hashtag_remove", "mention_replace", "hashtag_replace", "number_remove",
    "number_replace", "special_remove", "special_replace", "accent_strip",
    "whitespace_normalize", "lowercase", "stopword_remove", "tokenize", "lemmatize",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _posts(spark, partitions):
    rows = [(i, f"post {i} with #tag @who http://x.example/{i} 😀") for i in range(40)]
    return spark.createDataFrame(rows, "post_id bigint, body string").repartition(partitions)


@pytest.mark.parametrize("name", SCRUBBERS)
def test_operator_is_a_projection(spark, name):
    df = _posts(spark, 4)
    plan = _plan(getattr(ops, name)(df, "body", "out"))
    # the only exchange is the one the test input was built with
    assert plan.count("Exchange") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_job_shuffles_once(spark):
    df = _posts(spark, 4).selectExpr(
        "post_id", "post_id AS author_id", "'en' AS lang", "current_timestamp() AS created_at", "body"
    )
    plan = _plan(clean_posts(df, SOCIAL_CONFIG))
    assert plan.count("Exchange") == 2  # the input's own and the post_id de-duplication
    assert "EvalPython" not in plan


def test_narrow_scan_is_spread(spark):
    narrow = _posts(spark, 1)
    assert spread_for_cpu(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_wide_scan_is_left_alone(spark):
    wide = _posts(spark, spark.sparkContext.defaultParallelism)
    assert spread_for_cpu(wide) is wide
