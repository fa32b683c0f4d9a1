"""The stored snapshot of the corpus, on rows made up for the tests."""

import os
from datetime import datetime

from corpusprep.plans.snapshot import read_snapshot, update_snapshot

T1, T2, T3 = (datetime(2026, 3, d) for d in (1, 2, 3))
POSTS = [(1, 10, "en", T2, "Hello http://a.b World"), (1, 10, "en", T2, "Hello http://a.b World"), (2, 11, "de", T2, "und Haus"),
         (3, 12, None, T2, None), (4, 13, "en", T2, "gone"), (5, 14, "en", T2, "old text")]
FEED = [(1, T1, '{"post_id": 2, "author_id": 9, "lang": "en", "text": "hidden"}'), (2, T1, '{"post_id": 7, "author_id": 9, "lang": "en", "text": "Fresh"}'),
        (3, T1, "[]"), (4, T1, '{"post_id": "8", "text": "x"}'), (5, T1, None)]
UPDATES = [(1, 4, "edit", T1, "again"), (2, 4, "delete", T1, None), (3, 5, "delete", T1, None), (4, 5, "edit", T3, "New text"),
           (5, 6, "edit", T1, "Unknown post"), (5, 6, "edit", T1, "Unknown post"), (6, 99, "delete", T1, None)]
WANTED = [(1, 10, "en", T2, None, "hello world"), (2, 11, "de", T2, None, "haus"), (3, 12, None, T2, None, None),
          (5, 14, "en", T2, T3, "new text"), (6, None, None, None, T1, "unknown post"), (7, 9, "en", None, None, "fresh")]


def update(spark, path, posts=POSTS, feed=FEED, updates=UPDATES):
    update_snapshot(spark.createDataFrame(posts, "post_id bigint, author_id bigint, lang string, created_at timestamp, body string"),
                    spark.createDataFrame(feed, "feed_id bigint, received_at timestamp, payload string"),
                    spark.createDataFrame(updates, "update_id bigint, post_id bigint, action string, updated_at timestamp, body string"), path, buckets=8)
    return sorted(map(tuple, read_snapshot(spark, path).collect()))


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_snapshot_follows_its_input(spark, scratch):
    path = os.path.join(scratch, "snapshot")
    assert update(spark, path) == WANTED
    invalid = spark.read.parquet(f"{path}/quarantine")
    assert {r["feed_id"]: r["reason"] for r in invalid.collect()} == {3: "unreadable", 4: "bad_post_id", 5: "unreadable"}

    first = files(path)
    assert update(spark, path) == WANTED
    assert files(path) == first  # the same input writes nothing

    assert update(spark, path, updates=[*UPDATES, (7, 1, "edit", T3, "Garden")]) == [(1, 10, "en", T2, T3, "garden"), *WANTED[1:]]
    added = {f for f in files(path) - first if "/rows/" in f}
    assert len({os.path.dirname(f) for f in added}) == 1  # one bucket

    assert update(spark, path, feed=[*FEED, (6, T1, "{")]) == WANTED
    assert spark.read.parquet(f"{path}/quarantine").count() == 4


def test_snapshot_can_become_empty(spark, scratch):
    path = os.path.join(scratch, "snapshot")
    assert update(spark, path, [], [], []) == []
    assert update(spark, path) == WANTED
    assert update(spark, path, [], [], []) == []
