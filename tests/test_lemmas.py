"""Lemmas from a lexicon against plain Python, on posts and common words made up for the tests."""

import re

import pytest

from corpusprep import queries as Q
from corpusprep.functions.stopwords import default_stopwords
from corpusprep.plans.lemmas import ENDINGS, lemmatize_tokens, lexicon_tokens, word_lemmas
from corpusprep.plans.posts import clean_posts
from corpusprep.sources.tables import read_table

LEXICON = [("children", "child"), ("went", "go"), ("Paris", "paris"), ("better", "good"), ("news", "news"), ("movies", "movie"),
           ("hoping", "hope"), ("hopping", "hop"), ("walked", "walk"), ("cities", "city"), ("box", "box"), ("large", "large"), ("tall", "tall"),
           ("bake", "bake"), ("miss", "miss"), ("ring", "ring"), ("note", "note"), ("need", "need"), ("use", "use"), ("user", "user")]


def lemma(word, lexicon):
    forms, lemmas = dict(lexicon), {m for _, m in lexicon}
    if word in forms or word in lemmas:
        return forms.get(word, word)
    stems = (word[: -len(end)] + back for end, back in ENDINGS if word.endswith(end))
    return next((s for s in stems if s and s in lemmas), word)


def test_common_words(spark):
    survive = "speed morning hundred news king bus this sing during spring thing bed red boss class glass less species series shed"
    change = {"movies": "movie", "boxes": "box", "cities": "city", "baked": "bake", "baking": "bake", "walks": "walk", "walking": "walk", "notes": "note",
              "larger": "large", "largest": "large", "taller": "tall", "tallest": "tall", "missing": "miss", "misses": "miss", "rings": "ring",
              "needed": "need", "uses": "use", "used": "use", "using": "use", "users": "user", "went": "go", "paris": "paris", "children": "child"}
    words = [*survive.split(), *change, "s", "es", "ing", "", None]
    lexicon = spark.createDataFrame(LEXICON, "form string, lemma string")
    found = {r["word"]: r["lemma"] for r in word_lemmas(spark.createDataFrame([(w,) for w in words * 2], "word string"), lexicon).collect()}
    assert found == {w: m for w, m in change.items() if w != m}
    assert all(lemma(w, LEXICON) == found.get(w, w) for w in words if w)


def test_tokens_and_rows(spark):
    rows = [(1, "The children weren't walking, they'd BAKED 3.14 cakes!"), (1, "The children weren't walking, they'd BAKED 3.14 cakes!"),
            (2, None), (3, ""), (4, "the"), (5, "John’s 's'x www.a.b/c?x=1 2nd")]
    df = spark.createDataFrame(rows, "id int, text string").withColumn("tokens", lexicon_tokens("text"))
    got = [(r["id"], r["tokens"]) for r in lemmatize_tokens(df, "tokens", spark.createDataFrame(LEXICON, "form string, lemma string")).collect()]
    first = (1, ["child", "walk", ",", "bake", "3.14", "cakes", "!"])
    assert sorted(got, key=str) == sorted([first, first, (2, None), (3, []), (4, []), (5, ["John", "'", "x", "www.a.b/c?x=1", "2nd"])], key=str)


def test_texts_are_dealt_out_before_they_are_taken_apart(spark):
    rows = [(1, ["Cats", "x"], {"a": 1}), (1, ["Cats", "x"], {"a": 1}), (None, [], None), (2, None, None), (3, [None, "cats"], {})]
    df = spark.createDataFrame(rows, "id int, tokens array<string>, other map<string,int>")
    out = lemmatize_tokens(df, "tokens", spark.createDataFrame([("cats", "cat")], "form string, lemma string"))
    assert out.columns == df.columns
    want = [(1, ["cat", "x"], {"a": 1})] * 2 + [(None, [], None), (2, None, None), (3, [None, "cat"], {})]
    assert sorted(map(repr, map(tuple, out.collect()))) == sorted(map(repr, want))
    # Tokens are grouped where they were taken apart: none is moved between the two steps of the grouping.
    plan = out._jdf.queryExecution().executedPlan().toString()
    grouping = plan[plan.index("collect_list("):plan.index("partial_collect_list(")]
    assert "Exchange" not in grouping


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_posts_equal_plain_python(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    lexicon = [(r["form"], r["lemma"]) for r in read_table(spark, data, "lemma_lexicon").collect()]
    stop = set(default_stopwords()["english"])
    cleaned = clean_posts(read_table(spark, data, "social_posts"), Q.LEMMA_CONFIG).collect()
    cache = {}

    def expected(text):
        text = re.sub(r"(?:n['’]t|['’](?:s|re|ve|ll|d|m))(?!\w)", " ", text or "", flags=re.I)
        tokens = re.findall(r"https?://[^\s<>\"]+|www\.[^\s<>\"]+|\d+(?:[.,]\d+)+|(?:\w|[̀-ͯ])+|\S", text)
        kept = [t for t in tokens if t.lower() not in stop]
        return " ".join(m if (m := cache.setdefault(t, lemma(t.lower(), lexicon))) != t.lower() else t for t in kept) or None

    want = {r["post_id"]: expected(r["clean"]) for r in cleaned}
    got = {r["post_id"]: r["clean"] for r in Q.clean_posts_lemmatized(spark, data).collect()}
    assert got.keys() == want.keys()
    assert {k: (want[k], got[k]) for k in want if want[k] != got[k]} == {}
