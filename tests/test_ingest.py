"""Validity of raw deliveries, on payloads made up for the test."""

import json

import pytest
from corpusprep.plans.ingest import parse_feed

CASES = [
    ('{"post_id": 1, "text": "a"}', None),
    (' {"text": "", "post_id": -5, "extra": {"k": [1, "]}"]}} \n', None),
    ('{"post_id": 1, "text": "a"} xyz', "unreadable"),
    ('{"post_id": 1, "text": "a"} {"post_id": 2, "text": "b"}', "unreadable"),
    ('{"post_id": 1, "text": "a"}, {"post_id": 2, "text": "b"}', "unreadable"),
    ('{"post_id": 1, "text": "a"}] xyz', "unreadable"),
    ('{"post_id": 1, "text": "a"}} xyz', "unreadable"),
    ('{"post_id": 1, "text": "a"}, "k": 1', "unreadable"),
    ("{'post_id': 1, 'text': 'a'}", "unreadable"),
    ('{"post_id": 1, "text": "a", "k": NaN}', "unreadable"),
    ('{"post_id": 1, "text": "a"', "unreadable"),
    ('[{"post_id": 1, "text": "a"}]', "unreadable"),
    ("null", "unreadable"),
    ("", "unreadable"),
    (None, "unreadable"),
    ("{}", "bad_post_id"),
    ('{"post_id": "1", "text": "a"}', "bad_post_id"),
    ('{"post_id": 1.0, "text": "a"}', "bad_post_id"),
    ('{"post_id": 9223372036854775808, "text": "a"}', "bad_post_id"),
    ('{"post_id": 9223372036854775807, "text": "a"}', None),
    ('{"post_id": 1, "text": null}', "bad_text"),
    ('{"post_id": 1}', "bad_text"),
    ('{"post_id": 1, "text": 5}', "bad_text"),
    ('{"post_id": 7, "post_id": 8, "text": "x", "text": "\\u00e9", "lang": "en", "lang": "de"}', None),
    ('{"post_id": 1, "lang": {"a": 1, "a": 2}, "text": "a"}', None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    feed = spark.createDataFrame([(i, None, p) for i, (p, _) in enumerate(CASES)], "feed_id bigint, received_at timestamp, payload string")
    return {r["feed_id"]: r for r in parse_feed(feed).collect()}


def test_reasons(parsed):
    assert {CASES[i][0]: r["reason"] for i, r in parsed.items()} == dict(CASES)


def test_values_are_those_of_a_json_parser(parsed):
    for i, (payload, reason) in enumerate(CASES):
        if reason is None:
            value = json.loads(payload)
            lang = value.get("lang")
            assert (parsed[i]["post_id"], parsed[i]["text"]) == (value["post_id"], value["text"])
            assert parsed[i]["lang"] == (lang if isinstance(lang, str) else None)
