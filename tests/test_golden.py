"""Expected outputs of each operator and of the cleaning pipeline on
hand-made strings, including the awkward ones (placeholders rewritten by
later stages, attached punctuation, separators that are not spaces)."""

import pytest

from corpusprep import operators as ops
from corpusprep.plans.config import CleaningConfig
from corpusprep.plans.pipeline import clean_text, clean_tokens
from pyspark.sql import functions as F

OPERATOR_CASES = [
    ("emoji_remove", None, "hi 😀 there", "hi  there"),
    ("emoji_remove", None, "1 # * 1\ufe0f\u20e3", "1 # * "),
    ("emoji_replace", None, "hi😀😀", "hiEMOJIEMOJI"),
    ("emoji_replace", None, "\U0001f468\u200d\U0001f469\u200d\U0001f467 \U0001f44d\U0001f3fd \U0001f1ea\U0001f1f8", "EMOJI EMOJI EMOJI"),
    ("emoji_describe", None, "hi 😀", "hi :grinning_face:"),
    ("url_remove", None, "see https://a.example/x?y=1, ok", "see  ok"),
    ("url_remove", None, "awww.nice", "a"),
    ("url_replace", None, "HTTP://A.EXAMPLE ftp://b www.c.example", "HTTP://A.EXAMPLE ftp://b URL"),
    ("url_replace", None, '<a href="http://a.example">', '<a href="URL">'),
    ("url_replace", None, "http://a.example\u00a0next", "URL\u00a0next"),
    ("mention_hashtag_remove", None, "@José likes #año_1!", " likes !"),
    ("mention_hashtag_remove", None, "bo@mail.example C# @", "bo.example C# @"),
    ("mention_replace", None, "@a@b #c", "MENTIONMENTION #c"),
    ("mention_replace", None, "@Jose\u0301", "MENTION\u0301"),
    ("hashtag_replace", None, "@a #1 #m²", "@a HASHTAG HASHTAG"),
    ("number_remove", None, "a1b ३४ m²", "ab  m²"),
    ("number_replace", None, "-3.14 1,000", "-NUMBER.NUMBER NUMBER,NUMBER"),
    ("number_replace", "$NUM", "pay 5", "pay $NUM"),
    ("special_remove", None, "don't a_b niño 中文!", "dont ab nio "),
    ("special_remove", None, "a\u00a0b", "a\u00a0b"),
    ("special_replace", None, "a!!b", "a  b"),
    ("accent_strip", None, "Canci\u00f3n ni\u00f1o e\u0301", "Cancion nino e"),
    ("accent_strip", None, "ß ø Ł ﬁ ²", "ß ø Ł ﬁ ²"),
    ("whitespace_normalize", None, "\t a\u00a0\u2003b\u001fc\n", "a b c"),
    ("whitespace_normalize", None, "a\u200bb", "a\u200bb"),
    ("lowercase", None, "ÉCOLE Straße", "école straße"),
    ("stopword_remove", None, "The Cat and the, Cat", "Cat the, Cat"),
    ("stopword_remove", "spanish", "El gato y the casa", "gato the casa"),
    ("stopword_remove", None, "the and", ""),
    ("stopword_custom", ["rt", "Via"], "RT Via via the cat", "Via via cat"),
    ("lemmatize", None, "The children were running.", "child run ."),
]


def _run(spark, fn, text):
    df = spark.createDataFrame([(text,)], "t string")
    return fn(df).select("out").first()[0]


@pytest.mark.parametrize("name,arg,text,expected", OPERATOR_CASES)
def test_operator(spark, name, arg, text, expected):
    op = getattr(ops, name)
    args = () if arg is None else (arg,)
    assert _run(spark, lambda df: op(df, "t", "out", *args), text) == expected


@pytest.mark.parametrize("name", sorted(ops.__all__))
def test_null_gives_null(spark, name):
    op = getattr(ops, name)
    args = (["x"],) if name == "stopword_custom" else ()
    assert _run(spark, lambda df: op(df, "t", "out", *args), None) is None


@pytest.mark.parametrize("name", ["url_remove", "whitespace_normalize", "tokenize"])
def test_non_string_column_is_refused(spark, name):
    df = spark.createDataFrame([(1,)], "t int")
    with pytest.raises(TypeError):
        getattr(ops, name)(df, "t", "out")


def test_tokens(spark):
    df = spark.createDataFrame([("The cats don't pay 3.50!", "The cats chased mice.")], "a string, b string")
    row = ops.tokenize_lemmas(ops.tokenize(df, "a", "ta"), "b", "tb").first()
    assert row["ta"] == ["cats", "pay", "3.50", "!"]
    assert row["tb"] == ["cat", "chase", "mouse", "."]


PIPELINE_CASES = [
    ([], {}, None, None),
    ([], {}, "", None),
    ([], {}, "  \n", None),
    ([], {}, " Hi  @a 1! ", "Hi @a 1!"),
    (["remove_numbers", "replace_numbers"], {}, "a 1 b", "a b"),
    (["remove_numbers"], {}, "123", None),
    (["replace_mentions", "replace_hashtags"], {}, "@a #b", "MENTION #b"),
    (["remove_special_characters", "remove_accents"], {}, "canción", "cancin"),
    (["replace_urls", "remove_numbers", "remove_special_characters", "to_lower"],
     {"url_replacement": "<URL1>"}, "Go www.a.example", "go url"),
    (["replace_emojis", "replace_hashtags"], {}, "#😀", "HASHTAG"),
    (["remove_accents", "remove_stopwords"], {"language": "german"}, "für die Katze", "fur Katze"),
    (["remove_emojis", "remove_urls", "remove_mentions_and_hashtags", "remove_numbers",
      "remove_special_characters", "to_lower", "remove_stopwords"], {},
     "@bo The 2 CATS are here!! 😀 https://a.example #wow", "cats"),
]


@pytest.mark.parametrize("flags,values,text,expected", PIPELINE_CASES)
def test_pipeline(spark, flags, values, text, expected):
    cfg = CleaningConfig().with_flags(*flags, **values)
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clean_text(F.col("t"), cfg).alias("c")).first()[0] == expected


def test_token_mode_empty_inputs(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",)], "t string")
    got = [r[0] for r in df.select(clean_tokens(F.col("t"), CleaningConfig()).alias("c")).collect()]
    assert got == [None, None, []]
