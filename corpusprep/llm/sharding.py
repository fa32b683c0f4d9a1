"""Shards of a corpus that are even in bytes, tokens and rows at once.

Documents with equal texts stay together. Large groups are placed one by one and
all others in bundles, always in the shard where the weighted dot product of the
sizes with what the shard still lacks is highest. The driver sees only the large groups and
the bundles, whose numbers depend on the number of shards and not on the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from corpusprep.session import shared_dir

#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: Bundles of small groups for each shard; a group larger than a bundle is placed on its own.
BUNDLES_PER_SHARD = 256

_SIZES = ("size", "tokens", "rows")
#: Bytes count most, as they decide how long a shard takes to read.
_WEIGHTS = np.array([4.0, 1.0, 1.0])


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``sizes`` (one column for each measure), largest rows first."""
    need = sizes / np.maximum(sizes.sum(0), 1)
    free = np.full((shards, sizes.shape[1]), 1 / shards)
    out = np.zeros(len(sizes), np.int64)
    for k in np.argsort(-need.sum(1), kind="stable"):
        out[k] = shard = np.argmax(free @ (need[k] * _WEIGHTS))
        free[shard] -= need[k]
    return out


def shard_documents(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A shard and a place in it for every document.

    Returns for each row of ``docs``, repeated rows included: ``doc_id``, ``size``
    (UTF-8 bytes of the text, and 16), ``tokens`` (words between blanks),
    ``text_crc32``, ``shard`` from 0 to ``shards`` - 1, and ``slot``, which counts the
    rows of a shard from 0 without gaps. A null text takes no bytes and counts as
    empty. Rows with equal texts share a shard unless together they exceed one
    shard's share; then they are spread in equal parts. Other columns are left out.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    shared_dir(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + ROW_BYTES).cast("bigint").alias("size"),
        F.regexp_count(body, F.lit(r"\S+")).cast("bigint").alias("tokens"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("group"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundles = shards * BUNDLES_PER_SHARD
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]

    # Groups above a bundle's mean size: fewer than there are bundles.
    large = rows.groupBy("group").agg(*sums).where(F.col("size") * bundles > total).orderBy("group").collect()
    pieces = [-(-r["size"] * bundles // total) for r in large]
    known = docs.sparkSession.createDataFrame(
        [(r["group"], bundles + k, min(n, r["rows"])) for k, (r, n) in enumerate(zip(large, pieces, strict=True))],
        "group bigint, bundle bigint, pieces bigint")
    bundled = rows.join(F.broadcast(known), "group", "left").withColumns({
        "bundle": F.coalesce("bundle", F.pmod("group", F.lit(bundles))),
        "piece": F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1))),
    })

    parts = bundled.groupBy("bundle", "piece").agg(*sums).orderBy("bundle", "piece").collect()
    placed = docs.sparkSession.createDataFrame(_placed(parts, shards, total),
                                               "bundle bigint, piece bigint, shard int, first bigint")
    order = Window.partitionBy("bundle", "piece").orderBy("doc_id", "size")
    return bundled.join(F.broadcast(placed), ["bundle", "piece"]).select(
        "doc_id", "size", "tokens", "text_crc32", "shard",
        (F.col("first") + F.row_number().over(order) - 1).alias("slot"))


def _placed(parts: list[T.Row], shards: int, total: int) -> list[tuple[int, int, int, int]]:
    """bundle, piece, shard and first slot of each part. The pieces of a bundle stay together if they fit."""
    if not parts:
        return []
    sizes = np.array([[r[s] for s in _SIZES] for r in parts], float)
    bundle = np.array([r["bundle"] for r in parts])
    names, own = np.unique(bundle, return_inverse=True)
    whole = np.bincount(own, sizes[:, 0])[own] * shards <= total
    unit = np.unique(np.where(whole, own, len(names) + np.arange(len(parts))), return_inverse=True)[1]
    together = np.stack([np.bincount(unit, column) for column in sizes.T], 1)
    shard = place(together, shards)[unit]
    first, used = np.zeros(len(parts), np.int64), np.zeros(shards, np.int64)
    for k, r in enumerate(parts):
        first[k] = used[shard[k]]
        used[shard[k]] += r["rows"]
    return [(r["bundle"], r["piece"], int(s), int(f)) for r, s, f in zip(parts, shard, first, strict=True)]
