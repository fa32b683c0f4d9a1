"""A manifest of a dataset: a tree of digests in which each row can be proven and checked.

Rows are leaves. Those of one group (a language, say) stand in order and are hashed in pairs,
the pairs' digests again in pairs, up to the group's subroot; the subroots lead to the root
in the same way. Whoever trusts the root can check a row with the few digests beside its path.

What is stored are records from the digest of a node to the digests ``LEVELS`` levels below
it. Requests for leaves descend from the root, at each record by the next digits of their
ranks. Requests below the same node descend together, so no record is asked for twice, and a
record holds at most 2 ** ``LEVELS`` digests however large the group is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusprep.plans.words import dense_index
from corpusprep.session import fresh_folder, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of the tree between a record's digest and the digests it lists.
LEVELS = 8

_PATH = "array<struct<digest: string, left: boolean>>"


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each field as its length in UTF-8 bytes, a colon and its value; ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it in a loop."""
    return F.transform(F.array(value), use)[0]


def _layers(nodes: Column, levels: Column) -> Column:
    """``nodes``, the digests of their pairs, the digests of those pairs, and so on ``levels`` times."""
    def pairs(row: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(row) - 1) / 2).cast("int"))
        return F.transform(starts, lambda k: F.sha2(F.concat(row[2 * k], F.coalesce(F.get(row, 2 * k + 1), F.lit(""))), 256))

    grown = F.aggregate(F.sequence(F.lit(1), F.greatest(levels, F.lit(1))), F.array(nodes),
                        lambda rows, _: F.concat(rows, F.array(pairs(F.element_at(rows, -1)))))
    return F.when(levels > 0, grown).otherwise(F.array(nodes))


def _beside(layers: Column, levels: Column, digit: Column) -> Column:
    """The digests beside the path of the node ``digit``, from the bottom up; empty where it stands alone."""
    def at(level: Column) -> Column:
        place = F.floor(digit / F.pow(F.lit(2), level)).cast("int")
        return F.struct(F.coalesce(F.get(layers[level], place.bitwiseXOR(F.lit(1))), F.lit("")).alias("digest"), (place % 2 == 1).alias("left"))

    return F.when(levels > 0, F.transform(F.sequence(F.lit(0), F.greatest(levels, F.lit(1)) - 1), at)).otherwise(F.array().cast(_PATH))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the digests beside its path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.when(s["left"], F.concat(s["digest"], node)).otherwise(F.concat(node, s["digest"])), 256))


def write_nodes(leaves: DataFrame, path: str) -> DataFrame:
    """Write the records of all trees of ``leaves`` (tree, size, rank, digest) below ``path``.

    Ranks of a tree run from 0 to its size - 1. Returns tree, digest: the root of each tree.
    """
    spark = leaves.sparkSession
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    nodes = leaves.select("tree", height.alias("height"), "rank", "digest")
    roots = nodes.where("height = 0")
    highest = nodes.agg(F.max("height")).first()[0] or 0
    for step, below in enumerate(range(0, max(highest, 1), LEVELS)):
        levels = F.least(F.col("height") - below, F.lit(LEVELS))
        records = nodes.where(F.col("height") > below) \
            .groupBy("tree", "height", F.shiftright("rank", LEVELS).alias("rank")) \
            .agg(F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("nodes")) \
            .withColumn("levels", levels) \
            .withColumn("digest", F.element_at(_layers(F.col("nodes"), F.col("levels")), -1)[0])
        records.write.parquet(f"{path}/{step}")
        nodes = spark.read.parquet(f"{path}/{step}")
        roots = roots.unionByName(nodes.where(F.col("height") <= below + LEVELS).select(roots.columns))
    return roots.select("tree", "digest")


def _below(at: DataFrame, *keep: str) -> DataFrame:
    """The nodes that ``digits`` name below each node: ``asked`` (the entry of ``digits``), digest and beside."""
    levels = F.coalesce("levels", F.lit(0))  # a tree that has no record at this step waits
    nodes = F.coalesce("nodes", F.array("digest"))
    found = _let(_layers(nodes, levels), lambda layers: F.transform("digits", lambda d: F.struct(
        d.alias("asked"), nodes[d["digit"]].alias("digest"), F.concat(_beside(layers, levels, d["digit"]), F.col("beside")).alias("beside"))))
    return at.select(*keep, F.explode(found).alias("below")).select(*keep, "below.*")


def descend(starts: DataFrame, requests: DataFrame, path: str, steps: int) -> DataFrame:
    """The digests beside the path of each requested leaf, from the leaf up.

    ``starts`` has tree, digest (its root) and beside (the path above it); ``requests`` has tree,
    rank and other columns, which are returned with the other columns of ``starts`` and ``path``.
    """
    kept = [c for c in starts.columns if c not in ("tree", "digest", "beside")]

    def gathered(rows: DataFrame, place: str, *columns: str) -> DataFrame:
        digit = F.col(place).bitwiseAND(F.lit((1 << LEVELS) - 1)).cast("int").alias("digit")
        return rows.groupBy("tree", F.shiftright(place, LEVELS).alias("at")).agg(F.collect_list(F.struct(digit, *columns)).alias("digits"))

    asked = [gathered(requests, "rank", *requests.columns)]
    for _ in range(1, steps):
        asked.append(gathered(asked[-1], "at"))

    at = starts.withColumn("at", F.lit(0).cast("bigint"))
    for step in reversed(range(steps)):
        # Equal digests have equal records.
        records = starts.sparkSession.read.parquet(f"{path}/{step}").select("digest", "nodes", "levels").dropDuplicates(["digest"])
        at = _below(at.join(records, "digest", "left").join(asked[step], ["tree", "at"]), "tree", "at", *kept)
        if step:
            at = at.withColumn("at", F.shiftleft("at", LEVELS) + F.col("asked.digit")).drop("asked")
    return at.select(*kept, *[F.col(f"asked.{c}") for c in requests.columns], F.col("beside").alias("path"))


def _steps(sizes: DataFrame) -> int:
    """How many records lie between the root and the leaves of the largest tree."""
    most = sizes.agg(F.max("size")).first()[0] or 0
    return max(1, -(-max(most - 1, 0).bit_length() // LEVELS))


def prove_rows(docs: DataFrame, claimed: Mapping[str, Column] | None = None, fields: Sequence[str] = FIELDS,
               group: str = "lang", order: str = "doc_id", path: str | None = None) -> DataFrame:
    """Write the manifest of ``docs`` and return each row's proof.

    ``claimed`` holds other values of some fields, as a copy of the dataset might show them.
    Each row's claimed fields are then checked against the manifest.

    Returns for each row, repeated rows included: ``order`` and ``leaf`` (its digest), ``subroot``
    of its group, ``root``, ``path`` (the digests beside its way to the root, and whether they
    stand left of it) and ``folded_root``, which equals ``root`` if the claimed fields are true.
    Groups are ordered by name, null first, and rows in them by ``order``; equal rows have equal
    digests, so their order is of no account. A null field differs from an empty one. Texts of
    any length are hashed whole. An empty table has no rows to prove. Other columns are left out.
    """
    spark = docs.sparkSession
    path = path or fresh_folder(spark, "manifest")
    claims = row_digest([(claimed or {}).get(f, F.col(f"`{f}`")) for f in fields])
    rows = materialize(docs.select(
        F.col(order).alias("id"), F.col(group).alias("name"), row_digest([F.col(f"`{f}`") for f in fields]).alias("digest"), claims.alias("claim")))
    rows = rows.withColumn("row", F.monotonically_increasing_id())  # cuts a large group of equal rows
    placed = dense_index(rows, [F.col("name").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest"), F.col("row")], "place")

    sizes = dense_index(placed.groupBy("name").agg(F.count(F.lit(1)).alias("size"), F.min("place").alias("first")),
                        [F.col("name").asc_nulls_first()], "tree")
    sizes = materialize(sizes)
    ranked = placed.join(sizes.withColumnRenamed("name", "group"), F.col("name").eqNullSafe(F.col("group"))) \
        .select("tree", "size", (F.col("place") - F.col("first")).alias("rank"), "id", "digest", "claim")
    ranked = materialize(ranked)

    subroots = materialize(write_nodes(ranked, f"{path}/rows"))
    groups = subroots.select(F.lit(0).cast("bigint").alias("tree"), F.lit(sizes.count()).alias("size"), F.col("tree").alias("rank"), "digest")
    root = write_nodes(groups, f"{path}/groups").withColumn("root", F.col("digest")).withColumn("beside", F.array().cast(_PATH))
    tops = descend(root, groups, f"{path}/groups", _steps(groups)) \
        .select(F.col("rank").alias("tree"), "digest", F.col("digest").alias("subroot"), "root", F.col("path").alias("beside"))
    found = descend(materialize(tops), ranked.select("tree", "rank", "id", "digest", "claim"), f"{path}/rows", _steps(sizes))
    return found.select(F.col("id").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "path",
                        folded(F.col("claim"), F.col("path")).alias("folded_root"))
