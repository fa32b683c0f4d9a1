"""Properties of the operators over generated texts.

The texts are made up for the test: mixtures of words, stop words, emoji,
unusual whitespace, digits of several scripts and punctuation. Each example is
a batch of texts cleaned in one Spark job.
"""

from hypothesis import given, settings
from hypothesis import strategies as st

from corpusprep import operators as ops
from corpusprep.functions.patterns import WS_CODEPOINTS
from corpusprep.functions.stopwords import default_stopwords

PIECES = [
    "the", "The", "THE", "and", "of,", "word", "Café", "naïve", "straße", "Łódź", "ø",
    "😀", "👍🏽", "👨‍👩‍👧", "🇫🇷", "1️⃣", "#tag", "@who", "http://x.example/a?b=1", "www.site.example",
    "3.14", "١٢٣", "۴۵", "१२३", "１２", "$NUM", "\\", "’", "\"", "-", "...",
    " ", "  ", "\t", "\n", "\r\n", "\u00a0", "\u202f", "\u3000", "\u2003", "\u2028", "\u0085",
    "\u001f", "\u000b", "\u200b",
]

texts = st.lists(st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=12).map("".join)),
                 min_size=1, max_size=20)

IDEMPOTENT = ["number_remove", "special_remove", "whitespace_normalize", "stopword_remove",
              "emoji_remove", "url_remove", "mention_hashtag_remove"]


def _run(spark, values, op):
    df = spark.createDataFrame(list(enumerate(values)), "id int, t string")
    out = op(df, "t", "o").orderBy("id").collect()
    return [(r.t, r.o) for r in out]


@settings(max_examples=8, deadline=None)
@given(values=texts)
def test_idempotent_and_row_preserving(spark, values):
    for name in IDEMPOTENT:
        op = getattr(ops, name)
        once = _run(spark, values, op)
        assert len(once) == len(values)
        for (t, o) in once:
            assert (o is None) == (t is None)
        twice = _run(spark, [o for _, o in once], op)
        assert [o for _, o in twice] == [o for _, o in once], name


def _is_subsequence(small, big):
    it = iter(big)
    return all(any(x == y for y in it) for x in small)


@settings(max_examples=8, deadline=None)
@given(values=texts)
def test_stopword_output_is_subsequence_of_input_words(spark, values):
    stop = set(default_stopwords()["english"])
    ws = {chr(c) for c in WS_CODEPOINTS}
    for t, o in _run(spark, values, ops.stopword_remove):
        if t is None:
            assert o is None
            continue
        words = "".join(" " if ch in ws else ch for ch in t).split()
        kept = o.split(" ") if o else []
        assert _is_subsequence(kept, words)
        assert all(w.lower() not in stop for w in kept)
        assert [w for w in words if w.lower() not in stop] == kept
