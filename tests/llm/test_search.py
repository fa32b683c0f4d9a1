"""Lexical search against a brute-force version, on rows made up for the tests."""

import collections
import math
import re

import numpy as np
import pytest

from corpusprep.llm import lexical_search
from corpusprep.llm.lexical_search import search_documents


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    counts = [(row[0], collections.Counter(terms(row[1]))) for row in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n_docs // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc is not None, doc or 0))
        out += [(item, rank, doc if has_id else None, -score) for rank, (score, has_id, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


def words(rng, n, vocabulary=900):
    return " ".join(f"w{k}" for k in (vocabulary * rng.random(n) ** 3).astype(int))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    docs = [(k, words(rng, int(rng.integers(1, 400)))) for k in range(900)]
    docs += [(1000, docs[0][1]), (1001, docs[0][1]), (1001, docs[0][1]), (1002, None), (1003, ""), (1004, " .\n"), (None, docs[3][1]),
             (1005, words(rng, 60_000)), (1006, "Ünïcode W1_w2 w3\x00w4")]
    items = [(k, words(rng, int(rng.integers(1, 40)))) for k in range(25)]
    items += [(100, docs[0][1][:80]), (101, "w1 w1 W1"), (102, None), (103, ""), (104, "unheard"), (105, "ünïcode Ünïcode"), (100, "w5")]
    return docs, items


@pytest.mark.parametrize("bucket", [256, 7])
def test_search_equals_brute_force(spark, rows, monkeypatch, bucket):
    monkeypatch.setattr(lexical_search, "BUCKET_DOCS", bucket)
    monkeypatch.setattr(lexical_search, "TILE_QUERIES", 8)
    docs, items = rows
    docs_df = spark.createDataFrame([(*r, "x") for r in docs], "doc_id bigint, text string, score string").repartition(3)
    found = search_documents(docs_df, spark.createDataFrame(items, "item_id int, text string"), 20)
    assert found.dtypes == [("item_id", "int"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    got = [tuple(r) for r in found.collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected(docs, items, 20)))


def test_queries_in_several_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 1500)
    docs, items = rows
    found = search_documents(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id int, text string"), 3)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected(docs, items, 3)))


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows[0][:5], "doc_id bigint, text string")
    items = spark.createDataFrame(rows[1][:5], "item_id int, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
