"""Main text of web pages whose markup is made up for the tests."""

import pytest
from pyspark.sql import functions as F

from corpusprep.llm.main_text import Weights, extract, learn_weights, main_text

MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/c'>Contact</a></li></ul>"
STORY = "<h1>A title</h1><p>The first paragraph has <b>many</b> words in it.</p><p>So has the second one, near the end.</p>"
TEXT = "A title\nThe first paragraph has many words in it.\nSo has the second one, near the end."


@pytest.mark.parametrize("page", [
    f"<body><nav>{MENU}</nav><article>{STORY}</article><footer>All rights reserved by someone or other</footer></body>",
    f"<body><div>{MENU}</div><div id=content>{STORY}</div><div>{MENU}</div></body>",
    f"<body class='has-sidebar'><header>The site of sites</header><main>{STORY}<section class=comments><p>I like this very much indeed</p></section></main>",
    f"<article><header><h1>A title</h1></header>{STORY[16:]}<aside>Buy this now, it is very cheap</aside></article><div class='related'>{STORY}</div>",
    f"<div class='cookie-notice'>We use cookies, as everybody does these days.</div><article>{STORY}<form>Your mail <input></form></article>",
    f"<html><head><title>A title</title><script>if (a<b) '</p>'</script><style>p{{}}</style><body><!-- <p>no</p> -->{STORY}",
])
def test_layouts(page):
    assert extract(page, Weights()) == TEXT


def test_blocks_and_characters():
    page = "<article><p>a\n\t b&nbsp;&amp;&lt;<i>c</i>d<p>1 < 2 <br>x&#233;<ul><li>one<li>two</ul><p>last</article>"
    assert extract(page, Weights()) == "a b &<cd\n1 < 2\nxé\none\ntwo\nlast"


@pytest.mark.parametrize("page", [None, "", " ", "<p>", "<!-- never ends", "<script>x", "<nav>menu</nav>", "<", "<a href='x", "<![ x"])
def test_pages_without_text(page):
    assert extract(page, Weights()) in ("", "<")


def test_learned_kinds_are_left_out(spark):
    rows = [(k, f"<div class='zebra'>Read what others read {k} times</div><article>{STORY}</article>", "x") for k in range(40)]
    rows += [(100, f"<div class='zebra'>Read what others read, with very many words</div><div>{STORY}</div>", "x"), (101, None, "x"), (101, None, "x"),
             (102, "<article>" + "<p>word word</p>" * 30_000, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string").repartition(3)
    weights = learn_weights(pages)
    assert "zebra" in weights.outside
    found = {r[0]: r[1] for r in pages.select("page_id", main_text(F.col("html"), weights)).collect()}
    assert found[1] == found[100] == TEXT and found[101] == ""
    assert found[102] == "\n".join(["word word"] * 30_000)
    assert learn_weights(pages.limit(0)) == Weights()
