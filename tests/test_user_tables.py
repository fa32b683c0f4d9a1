"""Cleaning with the users' own tables, on rows made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from corpusprep.functions.emoji import emoji_describe, emoji_names
from corpusprep.plans.config import CleaningConfig
from corpusprep.plans.posts import clean_with_user_lists


def test_names_from_a_table(spark):
    rows = [("❤️", " :Red,  heart: "), ("❤", "zz"), ("😀", "a$1\\b"), ("👍", None), ("👍🏽", ",: "), ("x", "letter"), ("🎉", "b"), ("🎉️", "Ab")]
    names = emoji_names(spark.createDataFrame(rows, "emoji string, name string"))
    texts = [("❤ ❤️!",), ("😀👍x",), ("👍🏽🎉",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(emoji_describe(F.col("t"), names)).collect()]
    assert got == [":Red_heart: :Red_heart:!", ":a$1\\b::thumbs_up_sign:x",
                   ":thumbs_up_sign_emoji_modifier_fitzpatrick_type_4::Ab:", None, ""]


def test_user_stop_lists(spark):
    stop = [(1, "EN", "the"), (2, "en-GB", "The"), (3, "en", None), (4, "de", "für"), (5, "de", "für"), (6, "fr", None), (7, "de", " und"), (8, "es", "für")]
    posts = [(1, "en", "The cat, the DOG 12"), (2, "de-AT", "Für und für the x"), (3, None, "the"), (4, "fr", "the für"), (5, "ES", "für the"), (6, "en", None), (7, "en", "")]
    df = spark.createDataFrame([(*p[:2], datetime(2026, 3, 1), p[2]) for p in posts + posts[:1]], "post_id bigint, lang string, created_at timestamp, body string")
    found = clean_with_user_lists(df, spark.createDataFrame(stop, "entry_id bigint, language string, word string"),
                                  CleaningConfig(remove_numbers=True, to_lower=True))
    assert sorted(map(tuple, found.collect())) == [
        (1, "en", "cat, dog"), (2, "de", "und the x"), (3, "en", None), (4, "en", "für"), (5, "es", "für the"), (6, "en", None), (7, "en", None)]
