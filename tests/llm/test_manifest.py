"""The manifest against a tree of digests built in plain Python, on rows made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from corpusprep.llm.manifest import folded, prove_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, root string, rank int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The root, and for each node the digests beside its path."""
    beside = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            other = place ^ 1
            beside[k].append((nodes[other] if other < len(nodes) else "", place % 2 == 1))
            at[k] = place // 2
        nodes = [sha(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], beside


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = []
    for name in names:
        leaves = [leaf(r) for r in sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]
        trees.append((leaves, *climb(leaves)))
    root, tops = climb([t[1] for t in trees])
    return sorted((digest, subroot, root, path + top) for (leaves, subroot, paths), top in zip(trees, tops, strict=True)
                  for digest, path in zip(leaves, paths, strict=True))


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = prove_rows(docs).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) for r in found) == expected(rows)
    assert all(r["folded_root"] == r["root"] for r in found)


def test_proofs_equal_plain_python(spark):
    rows = [(k, "a", "en", k % 9, f"text {k}") for k in range(700)]  # more than one record, and an odd number of runs
    rows += [(k, "a", "de", k, "ä" * k) for k in range(257)]
    rows += [(1, None, "fr", None, None), (2, "", "FR", 0, ""), (3, "a", None, 1, "x"), (4, "a", None, 1, "long " * 50_000)]
    rows += [(5, "a", "en", 1, "same")] * 5 + [(None, "a", "en", 1, "no id"), (None, "a", "en", 2, "no id")]
    check(spark, rows)


def test_one_row_and_one_group(spark):
    check(spark, [(7, "a", "en", 1, "x")])
    check(spark, [(k, "a", "en", 1, "x") for k in range(3)])


def test_false_claims_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(k, "a", "en", k, "x", "x", 1) for k in range(10)], SCHEMA)
    claimed = F.when(F.col("doc_id") == 4, 99).otherwise(F.col("n_chars"))
    found = prove_rows(docs, {"n_chars": claimed})
    assert [r["doc_id"] for r in found.where("folded_root <> root").collect()] == [4]
    assert found.where(folded(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0


def test_empty_table(spark):
    assert prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0
