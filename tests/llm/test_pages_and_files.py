"""Site boilerplate, revisits and token files, on small rows made up for the tests."""

import datetime
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpusprep.llm.boilerplate import drop_site_boilerplate, html_lines, text_lines, url_host
from corpusprep.llm.idcoder import decode_ids, encode_ids
from corpusprep.llm.revisits import resolve_revisits
from corpusprep.llm.tokenfiles import read_token_files, write_token_files


def test_boilerplate_is_judged_by_site(spark):
    rows = [(k, f"http://www.A.com/{k}", f"Menu\nstory {k}\n\nMenu") for k in range(10)]
    rows += [(k, f"http://b.com/{k}", "Menu\nother" if k == 20 else f"news {k}") for k in range(20, 40)]
    rows += [(50, None, "Menu"), (51, "http://a.com", None), (51, "http://a.com", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, text string")
    got = {r["page_id"]: r for r in drop_site_boilerplate(pages, text_lines(F.col("text")), url_host(F.col("url"))).collect()}
    assert got[3]["text"] == "story 3" and got[3]["n_dropped"] == 2
    assert got[20]["text"] == "Menu\nother" and got[50]["text"] == "Menu" and got[51]["text"] == ""


def test_html_lines(spark):
    html = "<html><script>var a='<p>';</script><nav><a href='x'>Home</a></nav><p>One <b>two</b></p><!-- no --><p> </p>"
    assert spark.createDataFrame([(html,)], "h string").select(html_lines(F.col("h"))).first()[0] == ["Home", "One two"]


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day: datetime.datetime(2026, 1, day)
    one = {"ETag": '"a"', "Content-Length": "5", "Expires": "1"}
    rows = [
        (1, "http://x.org/p?b=1&a=2", at(1), 200, one), (2, "https://X.org/p/?a=2&b=1#top", at(2), 304, {"etag": 'W/"a"', "expires": "2", "content-length": "0"}),
        (3, "http://x.org/p?a=2&b=1", at(3), 200, {"etag": '"b"'}), (4, "http://x.org/p?a=2&b=1", at(4), 304, {"etag": '"a"'}),
        (5, "http://x.org/p?a=2&b=1", at(5), 304, None), (6, "http://y.org/", at(1), 304, None), (7, None, at(1), 304, None),
        (8, "http://x.org/p?a=2&b=1", None, 304, None), (9, "http://x.org/p?a=2&b=1", at(6), 404, None),
    ]
    captures = spark.createDataFrame(rows, "record_id bigint, url string, captured_at timestamp, status int, headers map<string,string>")
    got = {r["record_id"]: r for r in resolve_revisits(captures).collect()}
    assert {k: (r["outcome"], r["response_id"]) for k, r in got.items()} == {
        2: ("resolved", 1), 4: ("changed", None), 5: ("resolved", 3), 6: ("unknown", None), 7: ("unknown", None), 8: ("unknown", None)}
    assert got[2]["headers"] == {"content-length": "5", "etag": 'W/"a"', "expires": "2"}


def test_one_address_over_many_ranges(spark):
    """Half of all captures are of one address, with one response at its start."""
    rows = spark.range(4000).select(
        F.col("id").alias("record_id"), F.when(F.col("id") % 2 == 0, "http://hot.org/").otherwise(F.concat(F.lit("http://h.org/"), "id")).alias("url"),
        F.timestamp_seconds(F.col("id")).alias("captured_at"), F.when(F.col("id") == 0, 200).otherwise(304).alias("status"),
        F.lit(None).cast("map<string,string>").alias("headers"))
    assert dict(resolve_revisits(rows).groupBy("outcome").count().collect()) == {"resolved": 1999, "unknown": 2000}
    assert resolve_revisits(rows.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 255, 257, 5000, 300_000])
def test_coder_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.4, n) % 49_000
    data = encode_ids(ids)
    assert (decode_ids(data) == ids).all()


def test_coder_finds_damage_and_decodes_single_blocks():
    ids = np.tile(np.arange(1000), 5)
    data = bytearray(encode_ids(ids))
    assert (decode_ids(bytes(data), only=[3]) == ids[3 * 256 : 4 * 256]).all()
    data[-9] ^= 255
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(bytes(data))


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    texts = ["Hello, World! it's <|endoftext|> don't,'s", None, "", "  été é,e 12ab|c's '", "a b " * 5000, "x", "x", "中文。!?"]
    rows = [(None if k == 5 else 7 - k, t) for k, t in enumerate(texts)]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = str(tmp_path / "ids")
    write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), path, file, end_id=2, lower_case=True)
    tokenizer, start = Tokenizer.from_file(file), 0
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert len(got) == len(want)
    for row, (doc_id, text) in zip(got, want):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["ids"]) == (doc_id, start, ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_no_documents(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path / "ids"), file, 2, True)
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0
