"""Reply threads against plain Python, on posts made up for the tests."""

import random
from datetime import datetime, timedelta

from corpusprep.plans.config import CleaningConfig
from corpusprep.plans.threads import reply_thread_turns

SCHEMA = "post_id bigint, author_id bigint, created_at timestamp, reply_to bigint, body string"


def expected(posts):
    posts = {p[0]: p for p in posts}
    near = {i: set() for i in posts}
    for i, _, _, to, _ in posts.values():
        if to in posts and to != i:
            near[i].add(to)
            near[to].add(i)
    rows, seen = [], set()
    for first in sorted(posts):
        if first in seen or not near[first]:
            continue
        thread, todo = {first}, [first]
        while todo:
            for other in near[todo.pop()] - thread:
                thread.add(other)
                todo.append(other)
        seen |= thread
        for turn, i in enumerate(sorted(thread, key=lambda i: (posts[i][2], i)), 1):
            rows.append((first, turn, i, posts[i][1], posts[i][4]))
    return sorted(rows)


def test_turns_equal_plain_python(spark):
    rng = random.Random(5)
    start = datetime(2026, 3, 1)
    posts = []
    for i in range(1500):
        # A third answer one post, some form chains and loops, some name themselves or no post.
        to = 7 if i % 3 == 0 else rng.choice([None, None, i, i + 1, i - 1, rng.randrange(1500), 10**6])
        posts.append((i, i % 9, start + timedelta(minutes=rng.randrange(200)), to, rng.choice(["hello", None])))
    posts += [(2000, 1, start, 2001, "a loop"), (2001, 1, start, 2000, "of two"), (2002, 1, start, 2002, "itself")]
    df = spark.createDataFrame(posts + posts[:50], SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that the large thread spans ranges
    try:
        got = sorted(map(tuple, reply_thread_turns(df, CleaningConfig()).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r[:4] for r in got] == [r[:4] for r in expected(posts)]
    assert [r[4] for r in got] == [r[4] for r in expected(posts)]


def test_turns_clean_texts_and_no_threads(spark):
    at = datetime(2026, 3, 1)
    df = spark.createDataFrame([(5, 1, at, None, "See  http://a.b @you now"), (3, 2, at, 5, "#tag")], SCHEMA)
    cfg = CleaningConfig(remove_urls=True, remove_mentions_and_hashtags=True)
    assert sorted(map(tuple, reply_thread_turns(df, cfg).collect())) == [(3, 1, 3, 2, None), (3, 2, 5, 1, "See now")]
    assert reply_thread_turns(df.where("post_id = 3"), cfg).count() == 0
    assert reply_thread_turns(df.limit(0), cfg).count() == 0
