"""Streaming jobs: the published tables after a stopped and resumed run over
input split into several files equal the batch results, and re-delivered
posts count once."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpusprep import queries as Q
from corpusprep.sources.tables import read_table, stream_table
from corpusprep.streaming import jobs as S


# Column holding each table's arrival time.
ARRIVAL_COLUMN = {"social_posts": "ingested_at", "post_feed": "received_at"}


def _split(src_dir, name, out_dir, parts):
    """Copy one table into ``parts`` files, the latest arrivals first, so that older
    rows are read after newer ones; returns the folder layout used by stream_table
    (``<out_dir>/<name>.parquet/part-i.parquet``)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    arrival = ARRIVAL_COLUMN.get(name)
    if arrival:
        table = table.sort_by([(arrival, "descending")])
    folder = os.path.join(out_dir, "in", f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        files.append((os.path.join(folder, f"part-{i}.parquet"), chunk))
    return os.path.join(out_dir, "in"), files


def _two_runs(spark, scratch, small, name, start_job):
    """Write the first half of the files, run, write the rest, run again with
    the same checkpoint."""
    data_dir, files = _split(small, name, scratch, 4)
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    start_job(stream_table(spark, data_dir, name, max_files=1))
    for path, chunk in files[2:]:
        pq.write_table(chunk, path)
    start_job(stream_table(spark, data_dir, name, max_files=1))


def _same(a, b):
    """Equal as multisets of rows (the test tables are small enough to collect)."""
    cols = a.columns
    assert sorted(cols) == sorted(b.columns)
    left = sorted(map(repr, a.collect()))
    right = sorted(map(repr, b.select(*cols).collect()))
    assert left == right


def test_clean_posts_stream_equals_batch(spark, scratch, small):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _two_runs(spark, scratch, small, "social_posts",
              lambda s: S.clean_posts_stream(s, out, ck, Q.FULL_CONFIG))
    got = S.read_clean_posts(spark, out)
    assert got.count() == got.select("post_id").distinct().count()
    _same(got, Q.clean_posts(spark, small))


def _admitted_batch(spark, small):
    posts = read_table(spark, small, "social_posts")
    return posts.where(F.col("ingested_at") <= F.col("created_at") + F.expr("INTERVAL 2 HOURS"))


def test_sessions_equal_batch(spark, scratch, small):
    log, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    _two_runs(spark, scratch, small, "social_posts", lambda s: S.author_session_stream(s, log, ck))
    got = {(r.author_id, r.session_start): (r.session_end, r.posts, r.words)
           for r in S.read_author_sessions(spark, log).collect()}
    posts = _admitted_batch(spark, small).dropDuplicates(["post_id"])
    from corpusprep.plans.posts import clean_by_language

    rows = clean_by_language(posts).select(
        "author_id", "created_at", F.coalesce(F.size(F.split("clean", " ")), F.lit(0)).alias("w")
    ).orderBy("author_id", "created_at").collect()
    import datetime

    gap = datetime.timedelta(minutes=30)
    want = {}
    cur = None
    for r in rows:
        if cur and cur[0] == r.author_id and r.created_at <= cur[2] + gap:
            cur = (cur[0], cur[1], r.created_at, cur[3] + 1, cur[4] + r.w)
        else:
            if cur:
                want[(cur[0], cur[1])] = (cur[2] + gap, cur[3], cur[4])
            cur = (r.author_id, r.created_at, r.created_at, 1, r.w)
    if cur:
        want[(cur[0], cur[1])] = (cur[2] + gap, cur[3], cur[4])
    assert got == want


def test_feed_stream_equals_batch(spark, scratch, small):
    valid, quarantine, ck = (os.path.join(scratch, x) for x in ("v", "q", "ck"))
    _two_runs(spark, scratch, small, "post_feed", lambda s: S.ingest_post_feed_stream(s, valid, quarantine, ck))
    _same(S.read_valid_posts(spark, valid), Q.ingest_post_feed(spark, small))
    _same(S.read_quarantine(spark, quarantine), Q.quarantine_post_feed(spark, small))


def test_update_stream_equals_batch(spark, scratch, small):
    log, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    _two_runs(spark, scratch, small, "post_updates", lambda s: S.merge_post_updates_stream(s, log, ck))
    posts = read_table(spark, small, "social_posts")
    _same(S.read_merged_posts(spark, posts, log, Q.FULL_CONFIG), Q.merge_post_updates(spark, small))


@pytest.mark.parametrize("job", ["emoji_sliding_counts_stream"])
def test_registered_stream_runs(spark, small, job):
    df = getattr(Q, job)(spark, small)
    assert df.count() > 0
