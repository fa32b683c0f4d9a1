"""Repeated cleaning against a loop in plain Python over single cleanings."""

from pyspark.sql import functions as F

from corpusprep.plans.config import CleaningConfig
from corpusprep.plans.pipeline import clean_text
from corpusprep.plans.posts import clean_until_stable


def test_rounds_equal_single_cleanings(spark):
    # A removed link can leave the parts of another, so texts need different numbers of passes.
    texts = [None, "", " ", "plain", "two  words", "5 apples", "#tag 1", "@you 22 http://a.b"]
    cfg = CleaningConfig(replace_numbers=True, number_replacement="#0", replace_hashtags=True, hashtag_replacement="x7", replace_urls=True)
    for rules, passes in ((cfg, 4), (CleaningConfig(replace_numbers=True, number_replacement="a1"), 3)):
        seen = {None: None}

        def clean(text):
            if text not in seen:
                seen[text] = spark.createDataFrame([(text,)], "t string").select(clean_text(F.col("t"), rules)).first()[0]
            return seen[text]

        wanted = {}
        for i, text in enumerate(texts):
            last = clean(text)
            n = 1
            while clean(last) != last and n < passes:
                last, n = clean(last), n + 1
            wanted[i] = (last, 0 if text is None else n if clean(last) == last else None)
        rows = spark.createDataFrame(list(enumerate(texts)), "post_id bigint, body string")
        got = {r["post_id"]: (r["clean"], r["passes"]) for r in clean_until_stable(rows.union(rows), rules, max_passes=passes).collect()}
        assert got == wanted
    assert None in {n for _, n in wanted.values()}
