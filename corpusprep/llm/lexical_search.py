"""The documents that match each query best, by the words they share.

A document is a vector of impacts: for each word, how much its occurrences there add to the
score of a query that asks for it. The score is the inner product with the query's word
counts. Tasks search for the largest ones exactly, without comparing all:

* Documents are put in order of the lengths of their vectors and cut into buckets. No score in
  a bucket exceeds the product of the query's length and the bucket's greatest (Cauchy and
  Schwarz), so most short documents are never looked at.
* In a bucket, the query's rarest words are multiplied out, and the others count with their
  greatest impact in the bucket. Documents that stay below the query's worst hit are left out.
* What survives is scored again in whole numbers.

Documents aren't shuffled. A search of a small sample first gives every task a score to beat, so
that each hands over few hits. The sample decides only how much is pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusprep.llm.textarrays import ALPHANUMERIC, Texts, chunks

#: Characters of queries that one pass over the documents answers, and queries that are multiplied at once.
BLOCK_CHARS, TILE_QUERIES = 5_000_000, 256
#: Documents sorted together, documents of a bucket, and numbers that a bucket's matrix may hold.
SORTED_DOCS, BUCKET_DOCS, BUCKET_CELLS = 8192, 256, 8_000_000
#: One document in this many is searched first.
SAMPLE = 64

_NO_ID = np.iinfo(np.int64).min
_SLACK = 1 + 1e-6  # bounds are computed in floating point


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of runs of ``sizes`` that begin at ``starts``, run after run."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _term_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word hash and occurrences of each distinct word of each text, ascending."""
    order = np.lexsort((texts.hashes, texts.word_text))
    owner, hashes = texts.word_text[order], texts.hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])])[: len(order)])
    return owner[new], hashes[new], np.diff(np.append(new, len(order)))


class Queries:
    """Distinct words of each query with their counts, as rows of a sparse matrix."""

    def __init__(self, ids: list[str | None], texts: list[str | None]):
        self.ids = pa.array(ids, pa.string())
        owner, hashes, self.times = _term_counts(Texts(pa.array(texts, pa.large_string()), ALPHANUMERIC, fold=True))
        self.words, self.terms = np.unique(hashes, return_inverse=True)
        self.weights = np.zeros(len(self.words), np.int64)
        self.starts = np.searchsorted(owner, np.arange(len(ids)))
        self.sizes = np.bincount(owner, minlength=len(ids))
        self.lengths = np.sqrt(np.bincount(owner, self.times.astype(float) ** 2, len(ids)))

    def weigh(self, documents: int, holding: np.ndarray) -> None:
        """Weights of words by how many of the ``documents`` hold them."""
        self.weights[:] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are words of a query, and which words."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = np.flatnonzero(self.words[at] == hashes)
        return known, at[known]


class Tile:
    """Some queries, with the columns of their words, rarest half of each query apart."""

    def __init__(self, queries: Queries, chosen: np.ndarray):
        self.queries, self.lengths, self.sizes = chosen, queries.lengths[chosen], queries.sizes[chosen]
        at = _spans(queries.starts[chosen], self.sizes)
        self.words, self.columns = np.unique(queries.terms[at], return_inverse=True)
        self.times, self.starts = queries.times[at], np.cumsum(self.sizes) - self.sizes
        row = np.repeat(np.arange(len(chosen)), self.sizes)
        order = np.lexsort((-queries.weights[queries.terms[at]], row))
        rare = np.zeros(len(at), bool)
        rare[order] = np.arange(len(at)) - self.starts[row] < (self.sizes[row] + 1) // 2
        self.rare, self.common = (np.zeros((len(self.words), len(chosen)), np.float32) for _ in range(2))
        for part, where in ((self.rare, rare), (self.common, ~rare)):
            part[self.columns[where], row[where]] = self.times[where]

    def scores(self, impacts: np.ndarray, docs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a row of ``impacts`` and a query of this tile."""
        out = np.zeros(len(docs), np.int64)
        ends = np.cumsum(self.sizes[rows])
        start = 0
        while start < len(docs):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + BUCKET_CELLS // 8, "right")))
            sizes = self.sizes[rows[start:stop]]
            at = _spans(self.starts[rows[start:stop]], sizes)
            parts = impacts[np.repeat(docs[start:stop], sizes), self.columns[at]] * self.times[at]
            out[start:stop] = np.add.reduceat(parts, np.cumsum(sizes) - sizes)
            start = stop
        return out


class Best:
    """The ``k`` best documents found so far for each query; equal scores by ascending id."""

    def __init__(self, k: int, beat: np.ndarray):
        self.k, self.beat = k, beat.copy()
        self.query, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = (np.concatenate(p) for p in ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        stays = order[rank < self.k]
        worst = rank == self.k - 1
        self.beat[query[worst]] = np.maximum(self.beat[query[worst]], score[order[worst]])
        self.query, self.score, self.doc = query[rank < self.k], score[stays], doc[stays]


def _search_block(tiles: list[Tile], best: Best, ids: np.ndarray, doc: np.ndarray, word: np.ndarray, impact: np.ndarray) -> None:
    """Offer the documents ``ids`` to all queries; entry by entry, ``doc`` has ``impact`` at ``word``."""
    lengths = np.sqrt(np.bincount(doc, impact.astype(float) ** 2, len(ids)))
    ranked = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    place = np.empty(len(ids), np.int64)
    place[ranked] = np.arange(len(ranked))
    order = np.argsort(place[doc], kind="stable")
    doc, word, impact = place[doc][order], word[order], impact[order]
    for tile in tiles:
        if not len(tile.words):
            continue
        column = np.minimum(np.searchsorted(tile.words, word), len(tile.words) - 1)
        own = np.flatnonzero(tile.words[column] == word)
        row, column, value = doc[own], column[own], impact[own]
        rows = max(1, min(BUCKET_DOCS, BUCKET_CELLS // len(tile.words)))
        for first in range(0, len(ranked), rows):
            beat = best.beat[tile.queries]
            live = np.flatnonzero(tile.lengths * lengths[ranked[first]] * _SLACK >= np.maximum(beat, 1))
            if not len(live):
                break  # later buckets hold shorter vectors only
            a, b = np.searchsorted(row, (first, first + rows))
            impacts = np.zeros((min(rows, len(ranked) - first), len(tile.words)), np.int64)
            impacts[row[a:b] - first, column[a:b]] = value[a:b]
            most = impacts.max(0).astype(np.float32) @ tile.common[:, live]
            bound = (impacts.astype(np.float32) @ tile.rare[:, live] + most) * np.float32(1 + 1e-4)
            docs, which = np.nonzero(bound >= np.maximum(beat[live], 1))
            scores = tile.scores(impacts, docs, live[which])
            hits = scores >= np.maximum(beat[live[which]], 1)
            best.add(tile.queries[live[which[hits]]], scores[hits], ids[ranked[first + docs[hits]]])


def _corpus(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a word, words in all documents, and for each word of ``queries`` how many documents hold it."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        seen = np.zeros(len(words.words) + 2, np.int64)
        for batch in (c for b in batches for c in chunks(b, "text")):
            texts = Texts(batch.column("text"), ALPHANUMERIC, fold=True)
            known, which = words.find(_term_counts(texts)[1])
            seen[:-2] += np.bincount(which, minlength=len(words.words))
            seen[-2:] += np.count_nonzero(np.diff(texts.word_offsets)), len(texts.hashes)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["at", "n"])

    found = docs.select("text").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    seen = np.zeros(len(queries.words) + 2, np.int64)
    for row in found.collect():  # at most one row for each word of the block of queries
        seen[row["at"]] = row["n"]
    return int(seen[-2]), int(seen[-1]), seen[:-2]


def _hits(docs: DataFrame, queries: Queries, documents: int, total: int, k: int, beat: np.ndarray) -> DataFrame:
    """query (its number), item_id, doc_id, score, rank: the ``k`` best of ``docs`` for each query, none below ``beat``."""
    shared = docs.sparkSession.sparkContext.broadcast((queries, beat))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, beat = shared.value
        tiles = [Tile(queries, np.arange(s, min(s + TILE_QUERIES, len(queries.ids)))) for s in range(0, len(queries.ids), TILE_QUERIES)]
        best, block, held = Best(k, beat), [], 0

        def close() -> None:
            firsts = np.cumsum([0] + [len(b[0]) for b in block])
            _search_block(tiles, best, np.concatenate([b[0] for b in block]), np.concatenate([b[1] + f for b, f in zip(block, firsts, strict=False)]),
                          *(np.concatenate([b[c] for b in block]) for c in (2, 3)))

        for batch in (c for b in batches for c in chunks(b, "text")):
            texts = Texts(batch.column("text"), ALPHANUMERIC, fold=True)
            owner, hashes, times = _term_counts(texts)
            known, word = queries.find(hashes)
            owner, times = owner[known], times[known]
            damping = 75 + 25 * np.diff(texts.word_offsets) * documents // max(total, 1)
            impact = queries.weights[word] * (1_000_000_000 * times // (1000 * times + 12 * damping[owner]))
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            block.append((ids, owner, word, impact))
            held += len(ids) + len(word) // 64
            if held >= SORTED_DOCS:
                close()
                block, held = [], 0
        if block:
            close()
        yield pa.RecordBatch.from_arrays([
            pa.array(best.query), queries.ids.take(pa.array(best.query)), pa.array(best.doc, mask=best.doc == _NO_ID), pa.array(best.score)],
            ["query", "item_id", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(search, "query bigint, item_id string, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that match each row of ``items`` best.

    Words are runs of ASCII letters, digits and any characters beyond ASCII, with A to Z in lower
    case. A word scores more if few documents hold it, if it is frequent in the document, and if
    the document is short; a word that an item repeats counts as often.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, highest first and equal scores by
    ascending ``doc_id``, a null one first. Documents without a common word aren't returned, so an
    item can have fewer than ``k``, or none if its text is null, empty or unknown. Repeated rows of
    ``docs`` each take a rank, and repeated items each have their results. ``doc_id`` must be a whole
    number. Texts of any length are read whole. Other columns are left out.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    blocks = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) or 1
    out = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        queries = Queries([r["id"] for r in rows], [r["text"] for r in rows])
        documents, total, holding = _corpus(docs, queries)
        queries.weigh(documents, holding)
        beat = np.zeros(len(rows), np.int64)
        sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
        for row in _hits(sample, queries, documents, total, k, beat).where(F.col("rank") == k).select("query", "score").collect():
            beat[row["query"]] = row["score"]
        out.append(_hits(docs, queries, documents, total, k, beat))
    found = out[0]
    for more in out[1:]:
        found = found.unionByName(more)
    return found.select(F.col("item_id").cast(items.schema[item_id].dataType), "rank", "doc_id", "score")
