"""Large tables: what a job cleans, groups and joins grows no faster than the texts."""

from pyspark.sql import functions as F

from corpusprep.functions import patterns as P
from corpusprep.functions.emoji import emoji_describe
from corpusprep.functions.text import split_words, url_replace, whitespace_normalize
from corpusprep.plans import impact, merge, words
from corpusprep.plans import posts as posts_module
from corpusprep.plans.config import CleaningConfig
from corpusprep.plans.posts import clean_posts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _cleaned(spark, *texts):
    return spark.createDataFrame([(i, "english", t) for i, t in enumerate(texts)], "post_id bigint, language string, clean string")


def test_configurations_are_compared_on_distinct_pieces(spark, monkeypatch):
    texts = ["the cats 42", "42   7", " \n", "", None, "the", "@who http://x.example/1", "Été 😀 3x", "the cats 42"]
    posts = spark.createDataFrame([(i, i, "en", None, t) for i, t in enumerate(texts * 20)],
                                  "post_id bigint, author_id bigint, lang string, created_at timestamp, body string")
    configs = {
        1: CleaningConfig(),
        2: CleaningConfig(remove_numbers=True, to_lower=True, remove_stopwords=True),
        3: CleaningConfig(replace_emojis=True, emoji_replacement=" a  b ", remove_urls=True, remove_mentions_and_hashtags=True,
                          remove_special_characters=True, remove_stopwords=True, custom_stopwords=("cats",)),
    }
    cleaned = []
    real = impact.shared_prefix_clean
    monkeypatch.setattr(impact, "shared_prefix_clean", lambda df, *args, **more: cleaned.append(df.count()) or real(df, *args, **more))
    got = {r["config_id"]: tuple(r)[1:] for r in impact.config_impact(posts, configs).collect()}
    for key, cfg in configs.items():
        clean = [r["clean"] for r in clean_posts(posts.where("body <> ''"), cfg).collect()]
        kept = [c for c in clean if c is not None]
        assert got[key] == (len(clean), len(clean) - len(kept), sum(map(len, kept)), sum(len(c.split(" ")) for c in kept))
    assert cleaned == [len({p for t in texts if t for p in t.split()})]


def test_plain_words_and_other_digits_are_not_cleaned_again(spark, monkeypatch):
    texts = ["plain words", "plain 11 22 x.example/71", "x.example/35 33", "1\ufe0f\u20e3 2\ufe0f\u20e3 5", "3x 4x", "44", " ", "", None]
    rows = [(i, i, "en", None, t) for i, t in enumerate(texts)]
    posts = spark.createDataFrame(rows + rows[:3], "post_id bigint, author_id bigint, lang string, created_at timestamp, body string")
    configs = {1: CleaningConfig(describe_emojis=True), 2: CleaningConfig(replace_numbers=True, number_replacement="7 8", replace_special_characters=True)}
    stop = {3: CleaningConfig(remove_stopwords=True, custom_stopwords=("3x", "44"))}
    cleaned = []
    real = impact.shared_prefix_clean
    monkeypatch.setattr(impact, "shared_prefix_clean", lambda df, *args, **more: cleaned.append({r["piece"] for r in df.collect()}) or real(df, *args, **more))
    for some in (configs, configs | stop):
        got = {r["config_id"]: tuple(r)[1:] for r in impact.config_impact(posts, some).collect()}
        for key, cfg in some.items():
            clean = [r["clean"] for r in clean_posts(posts.where("body <> ''"), cfg).collect()]
            kept = [c for c in clean if c is not None]
            assert got[key] == (len(clean), len(clean) - len(kept), sum(map(len, kept)), sum(len(c.split(" ")) for c in kept))
    # Digits count where a keycap emoji is named by its digit, and where a stop word has some.
    assert cleaned[0] == {"00", "x.example/00", "1\ufe0f\u20e3", "2\ufe0f\u20e3", "5", "0x"}
    assert {"3x", "4x", "11", "22", "33", "44"} < cleaned[1] and "plain" not in cleaned[1]
    assert [tuple(r) for r in impact.config_impact(posts.where("body is null"), {1: CleaningConfig()}).collect()] == [(1, 0, 0, 0, 0)]


def test_posts_are_merged_in_slices(spark, monkeypatch):
    monkeypatch.setattr(posts_module, "SLICE_POSTS", 10)
    posts = spark.range(400).selectExpr("id % 390 AS post_id", "id % 390 AS author_id", "'en' AS lang", "timestamp '2024-01-01' AS created_at",
                                        "concat('Post ', id % 390) AS body")
    updates = spark.createDataFrame([(1, 5, "edit", "New  text"), (2, 6, "delete", None), (3, 1000, "edit", "Other")],
                                    "update_id bigint, post_id bigint, action string, body string") \
        .withColumn("updated_at", F.lit("2024-01-02").cast("timestamp"))
    merged = merge.merge_post_updates(posts, updates, CleaningConfig(to_lower=True))
    want = {k: f"post {k}" for k in range(390) if k != 6} | {5: "new text", 1000: "other"}
    assert {r["post_id"]: r["clean"] for r in merged.collect()} == want and merged.count() == len(want)
    assert merged.rdd.getNumPartitions() == 40


def test_word_pairs_are_not_grouped_by_post(spark):
    pairs = words.word_bigram_counts(_cleaned(spark, "a a a b", "a b", "b", None))
    assert sorted(map(tuple, pairs.collect())) == [("a", "a", 2, 1), ("a", "b", 2, 2)]
    assert "post_id" not in _plan(pairs).split("Scan")[0]


def test_posts_are_cleaned_once_for_word_pairs(spark):
    posts = spark.createDataFrame([(1, "en", "Blue sky, blue sky"), (1, "en", "Blue sky, blue sky"), (2, None, "blue SKY"), (3, "de", None), (4, "en", " "), (5, "en", "sky")],
                                  "post_id bigint, lang string, body string")
    pairs = words.word_bigram_counts(posts_module.social_posts_clean(posts))
    assert sorted(map(tuple, pairs.collect())) == [("blue", "sky", 3, 2), ("sky", "blue", 1, 1)]
    assert _plan(pairs).partition("== Initial Plan ==")[0].count("lower(trim(") == 1


def test_words_are_not_grouped_by_post(spark):
    counts = words.word_counts(_cleaned(spark, "b a b", "b", None))
    assert sorted(map(tuple, counts.collect())) == [("english", "a", 1, 1), ("english", "b", 3, 2)]
    assert "post_id" not in _plan(counts).split("Scan")[0]


def test_emoji_are_named_in_one_pass(spark):
    df = spark.createDataFrame([("1 #1️⃣\n😀😀x",)], "body string")
    own = df.select(emoji_describe(F.col("body"), {"😀": "grin"}).alias("named"))
    plain = df.select(emoji_describe(F.col("body")).alias("named"))
    assert own.first()["named"] == "1 #:digit_one_combining_enclosing_keycap:\n:grin::grin:x"
    assert plain.first()["named"] == "1 #:digit_one_combining_enclosing_keycap:\n:grinning_face::grinning_face:x"
    # split() would compile the emoji pattern again for each text
    assert all("split(" not in _plan(named) for named in (own, plain))


def test_quick_pattern_finds_the_same_special_characters(spark):
    every = spark.createDataFrame([(chr(i),) for i in (*range(0x3100), *range(0x1f5f0, 0x1f650))], "c string")
    assert every.where(F.col("c").rlike(P.SPECIAL) != F.col("c").rlike(P.SPECIAL_FAST)).isEmpty()


def test_quick_patterns_replace_the_same_links_and_spaces(spark):
    spaces = [a + b for a in (" ", "\t", " ", "  ", " \n", "\n ") for b in ("", "a", "-", "é", " ")]
    links = ["http", "https:// x", "https://a<b", "www.", "www.é　www.x", "xhttp://www.a>", 'http://a"http://b', "www.\x1fa", "http://😀.example/é?q#1"]
    texts = spark.createDataFrame([(s + a + t + a,) for s in spaces for a in links for t in spaces], "t string").union(
        spark.createDataFrame([("http://" + "aé" * 200_000 + " x",), *[(f"a{chr(i)}b www.a{chr(i)}b",) for i in range(1, 0x3100)]], "t string"))
    links_same = F.regexp_replace("t", F.lit(P.URL), F.lit("URL")) == url_replace(F.col("t"))
    spaces_same = F.btrim(F.regexp_replace("t", F.lit(P.SPACES), F.lit(" ")), F.lit(" ")) == whitespace_normalize(F.col("t"))
    assert texts.where(~links_same | ~spaces_same).isEmpty()


def test_quick_pattern_finds_the_same_words(spark):
    texts = ["", " \n", "a", " one, two\u3000thr\xe9e\x1f4\x7f5 ", "\U0001f600a\u200bb \U0001f600", "x\xe9" * 200_000 + " y", None]
    rows = spark.createDataFrame([(t,) for t in texts + [f"a{chr(i)}{chr(i)}b" for i in range(0x3100)]], "t string")
    plain = F.regexp_extract_all("t", F.lit(P.CHUNK), F.lit(0))
    assert rows.where(~split_words(F.col("t")).eqNullSafe(plain)).isEmpty()
    assert P.CHUNK_FAST in _plan(rows.select(split_words(F.col("t"))))


def test_words_between_single_spaces_are_not_rewritten(spark):
    row = spark.createDataFrame([("two words or 3",)], "t string").select(F.regexp_count("t", F.lit(P.SPACES_FAST)).alias("n"))
    assert row.first()["n"] == 0


def test_top_terms_are_counted_without_grouping_words_by_post(spark):
    social = _cleaned(spark, "b a b c", "a", None, "c c")
    terms = words._terms(social)
    assert sorted(map(tuple, terms.collect())) == [(0, 4, "a", 1), (0, 4, "b", 2), (0, 4, "c", 1), (1, 1, "a", 1), (3, 2, "c", 2)]
    assert "Exchange" not in _plan(terms)
    best = [(r["post_id"], r["rank"], r["word"]) for r in words.tfidf_top_terms(social, 2).collect()]
    assert sorted(best) == [(0, 1, "b"), (0, 2, "a"), (1, 1, "a"), (3, 1, "c")]
