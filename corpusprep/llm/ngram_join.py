"""Documents whose sets of word n-grams nearly agree, joined by a blocked sparse product.

The number of n-grams that two documents share is an entry of the product of the
document by n-gram incidence matrix with its transpose. Only few entries are computed:

* Rows with the same n-grams are one row.
* Each row's columns are put in order, those that few rows have first. Rows that share none
  of their first columns can't be linked, nor rows whose first common column comes too late
  for their sizes, nor rows whose sketches differ in more bits than the rows may in columns.
* What is left is multiplied row by row, in blocks of columns. Overlaps add up from block to
  block, and a pair is discarded as soon as the rest can't lift it to the bound that
  follows from the two sizes.

No link is lost, and large families of near copies are not multiplied whole: see
:mod:`corpusprep.plans.setjoin`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusprep.llm.textarrays import Runs, Texts, chunks, lists, mix64
from corpusprep.plans.setjoin import linked_sets, needed_overlap
from corpusprep.session import broadcast_if_small, materialize

#: Linked documents share this percentage of the n-grams that either has.
PERCENT = 90
#: Words in an n-gram.
N = 3
#: Frequencies are counted in one document in ``SAMPLE``, and kept for the most frequent n-grams.
#: They decide only the order of columns, and so how much is multiplied.
SAMPLE, FREQUENT = 20, 1_000_000
#: Rows that are multiplied with one row in the same task, and columns that are multiplied at once.
TILE_ROWS, TILE_COLUMNS = 256, 4096
#: Integers of 64 bits in a row's sketch.
SKETCH = 16


def ngram_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct n-grams, ascending, and how many each text has.

    A text with fewer than ``n`` words has its whole sequence as one n-gram.
    """
    texts = Texts(column, fold=True)
    at, hashes = texts.word_runs(n)
    counts = np.diff(texts.word_offsets)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        starts = texts.word_offsets[short]
        at = np.concatenate([at, starts])
        hashes = np.concatenate([hashes, Runs(texts.hashes)(starts, starts + counts[short])])
    owners = texts.word_text[at]
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(owners[new], minlength=len(texts))


def _frequent(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams of a sample, ascending, and how often they occur there."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (c for b in batches for c in chunks(b, "text")):
            hashes, times = np.unique(ngram_sets(batch.column("text"), n)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times)], ["hash", "times"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(SAMPLE)) == 0)
    found = sample.select("text").mapInArrow(read, "hash bigint, times bigint").groupBy("hash").agg(F.sum("times").alias("times")) \
        .where("times > 1").orderBy(F.col("times").desc(), "hash").limit(FREQUENT).toArrow()
    hashes = found.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found.column("times").to_numpy()[order]


def _first_columns(hashes: np.ndarray, sizes: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first columns of each row that another row must share one of, and their rows."""
    known, times = frequent
    count = np.zeros(len(hashes), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        count = np.where(known[at] == hashes, times[at], 0)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((count, owners))  # stable, so equal counts stay in the order of their hashes
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = place < (sizes + (-sizes * percent // 100) + 1)[owners]
    return hashes[order][first], owners[first]


def _sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``SKETCH`` integers for each set, whose bits tell whether an even number of its elements falls on them.

    Two sets differ in at least as many elements as their sketches differ in bits.
    """
    out = np.zeros(len(sizes) * SKETCH, np.uint64)
    word = np.repeat(np.arange(len(sizes)) * SKETCH, sizes) + ((hashes >> np.uint64(6)) % np.uint64(SKETCH)).astype(np.int64)
    np.bitwise_xor.at(out, word, np.uint64(1) << (hashes & np.uint64(63)))
    return out


def _rows(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_id, the first columns and the sketch of each document."""
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, n))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (c for b in batches for c in chunks(b, "text")):
            hashes, sizes = ngram_sets(batch.column("text"), n)
            ends = np.cumsum(sizes)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(hashes))])
            ids = mix64(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)
            columns, owners = _first_columns(hashes, sizes, frequent.value, percent)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"), pa.array(sizes.astype(np.int64)), pa.array(ids, mask=sizes == 0),
                lists(owners, pa.array(columns.view(np.int64)), len(sizes)),
                pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * SKETCH, pa.array(_sketches(hashes, sizes).view(np.int64)))],
                names=["doc_id", "text_key", "n_shingles", "set_id", "columns", "sketch"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        read, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key bigint, n_shingles bigint, set_id bigint, columns array<bigint>, sketch array<bigint>")


def linked(row: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets of ``sizes``, one after another in ``hashes``, are linked to the set ``row``. All sets ascend."""
    need = -(-(len(row) + sizes) * percent // (100 + percent))
    owners = np.repeat(np.arange(len(sizes)), sizes)
    overlap, left = np.zeros(len(sizes), np.int64), sizes.copy()
    alive = np.minimum(len(row), sizes) >= need
    for start in range(0, len(row), TILE_COLUMNS):
        columns = row[start : start + TILE_COLUMNS]
        after = row[start + TILE_COLUMNS] if start + TILE_COLUMNS < len(row) else None
        now = np.ones(len(hashes), bool) if after is None else hashes < after
        block, own = hashes[now & alive[owners]], owners[now & alive[owners]]
        at = np.minimum(np.searchsorted(columns, block), len(columns) - 1)
        overlap += np.bincount(own[columns[at] == block], minlength=len(sizes))
        left -= np.bincount(owners[now], minlength=len(sizes))
        hashes, owners = hashes[~now], owners[~now]
        alive &= overlap + np.minimum(len(row) - start - len(columns), left) >= need
        if not alive.any():
            break
    return overlap >= need


def _multiply(pairs: DataFrame, docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (src, dst) of sets that are linked."""
    for end in ("src", "dst"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(end), F.struct("size", "sketch").alias(f"{end}_set")), end)
    sizes = F.col("src_set.size"), F.col("dst_set.size")
    differ = F.aggregate(F.zip_with("src_set.sketch", "dst_set.sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, m: n + m)
    pairs = materialize(pairs.where(differ <= sizes[0] + sizes[1] - 2 * needed_overlap(*sizes, percent)).select("src", "dst"))
    tiles = materialize(pairs.groupBy("dst").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("tiles")))
    sided = pairs.join(tiles, "dst").select("dst", F.pmod(F.xxhash64("src"), "tiles").alias("tile"), F.col("src").alias("set_id")).unionByName(
        tiles.select("dst", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)).alias("tile"), F.col("dst").alias("set_id")))
    sided = materialize(sided)
    # Texts are read again instead of kept: only those of sets in pairs are shuffled.
    asked = materialize(sided.select("set_id").distinct().join(sets.select("set_id", "rep"), "set_id")
                        .select("set_id", F.col("rep.doc_id").alias("id"), F.col("rep.text_key").alias("key")))
    texts = docs.join(broadcast_if_small(asked), (F.xxhash64("text") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))).select("set_id", "text")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, row = None, np.zeros(0, np.uint64)
        for batch in (c for b in batches for c in chunks(b, "text")):
            hashes, sizes = ngram_sets(batch.column("text"), n)
            ends = np.cumsum(sizes)
            dst, tile, ids = (batch.column(c).to_numpy() for c in ("dst", "tile", "set_id"))
            new = np.flatnonzero(np.concatenate([[True], (dst[1:] != dst[:-1]) | (tile[1:] != tile[:-1])]))
            src, to = [], []
            for a, b in zip(new, np.append(new[1:], len(dst)), strict=True):
                if (dst[a], tile[a]) != key:  # the tile's own row comes first
                    key, row = (dst[a], tile[a]), hashes[ends[a] - sizes[a] : ends[a]]
                hit = linked(row, hashes[ends[a] - sizes[a] : ends[b - 1]], sizes[a:b], percent) & (ids[a:b] != dst[a])
                src.append(ids[a:b][hit])
                to.append(dst[a:b][hit])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(to))], ["src", "dst"])

    return sided.join(texts, "set_id").repartition("dst", "tile").sortWithinPartitions("dst", "tile", F.col("set_id") != F.col("dst")) \
        .select("dst", "tile", "set_id", "text").mapInArrow(multiply, "src bigint, dst bigint").distinct()


def ngram_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = N, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by their n-grams, directly or by way of others.

    Words are anything but white space, with A to Z in lower case. Two documents are
    linked if the n-grams that both have are at least ``percent`` percent of those that
    either has.

    Returns for each row of ``docs``, repeated rows included: ``doc_id``, ``text_key`` (a
    hash of the text), ``n_shingles`` (distinct n-grams) and ``component_id``, the
    smallest ``doc_id`` of the group; for a document without a link that is its own.
    Null texts and texts without words have no n-grams and no links. Texts of any length
    are read whole. Other columns are left out.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = materialize(_rows(docs, n, percent))
    # A struct with a null id would be the least of all.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    sets = materialize(rows.where("set_id is not null").groupBy("set_id").agg(
        F.min(order).alias("rep"), F.any_value("n_shingles").alias("size"), F.any_value("columns").alias("columns"),
        F.any_value("sketch").alias("sketch")))
    index = sets.select("set_id", "size", F.posexplode("columns").alias("place", "key"))
    found = linked_sets(index, lambda pairs: _multiply(pairs, docs, sets, n, percent), percent).withColumnRenamed("node", "set_id")

    reps = sets.select("set_id", "rep")
    named = materialize(found.join(reps, "set_id"))
    # Stored before the joins, which can then split the rows of a large group or a frequent set.
    least = materialize(named.groupBy("label").agg(F.min("rep.doc_id").alias("least")))
    groups = materialize(reps.join(named.join(least, "label").select("set_id", "least"), "set_id", "left")
                         .select("set_id", F.coalesce("least", "rep.doc_id").alias("least")))
    return rows.join(groups, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = N, percent: int = PERCENT) -> DataFrame:
    """One row for each group of :func:`ngram_components`, that of the smallest ``doc_id``, with all columns of ``docs``.

    Documents without n-grams are no group and all stay, as do rows without an id unless a
    row with one is in their group. Of rows with the same id and text one stays.
    """
    groups = ngram_components(docs, doc_id, text, n, percent)
    stays = groups.where("n_shingles = 0 or doc_id <=> component_id").select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    kept = docs.join(stays, F.col(doc_id).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__key")))
    return kept.dropDuplicates(["__id", "__key"]).select(*(F.col(f"`{c}`") for c in docs.columns))
