"""Each query with reference SQL returns the same rows in Spark and in DuckDB.

The SQL reads the same Parquet tables, registered as views under their names.
Rows are compared as multisets; doubles to nine decimal places.
"""

import datetime
import math
import os

import duckdb
import pytest

from corpusprep import queries as Q

TABLES = (
    "social_posts", "authors", "post_updates", "post_feed", "clean_configs", "lemma_lexicon",
    "documents", "pages", "conversations",
)

WITH_SQL = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(Q)
    if name.endswith("_SQL") and callable(getattr(Q, name[: -len("_SQL")].lower(), None))
)


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duckdb_rows(data_dir, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.select(*[f'"{c}"' for c in columns]).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", WITH_SQL)
def test_spark_matches_reference_sql(spark, folder, name):
    df = getattr(Q, name)(spark, folder)
    got = _rows(df.collect())
    want = _rows(_duckdb_rows(folder, getattr(Q, name.upper() + "_SQL"), df.columns))
    assert len(got) == len(want)
    assert got == want
