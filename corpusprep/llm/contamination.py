"""Documents that hold passages of benchmark items.

Every batch of documents is a shard with its own word-level suffix array: the
start positions of all its suffixes, in the order of their first ten words. Each
suffix of a benchmark item is looked up there by binary search, which gives all
places where the item's words stand verbatim. Work grows with the documents, and
documents are never shuffled: only the benchmark travels, in blocks of bounded
size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusprep.llm.textarrays import ALPHANUMERIC, Runs, Texts, chunks, lists
from corpusprep.session import shared_dir

#: Length of the passages that count, in words.
WINDOW = 10
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000

_HALF, _BITS = WINDOW // 2, np.uint64(12)


def _letters(hashes: np.ndarray) -> np.ndarray:
    """Words as letters from 1 to 2048; 0 stands for the end of a text. Different
    words may share a letter, so matches are confirmed by full hashes."""
    return (hashes >> np.uint64(53)) + np.uint64(1)


def _pack(letters: np.ndarray) -> np.ndarray:
    """Each run of five letters as one integer, in dictionary order."""
    padded = np.concatenate([letters, np.zeros(_HALF, np.uint64)])
    out = np.zeros(len(letters), np.uint64)
    for k in range(_HALF):
        out = (out << _BITS) | padded[k : k + len(letters)]
    return out


class SuffixArray:
    """The suffixes of a batch of texts, in the order of their first ten words."""

    def __init__(self, texts: Texts):
        at = np.arange(len(texts.hashes)) + WINDOW * texts.word_text
        letters = np.zeros(len(at) + WINDOW * len(texts) + WINDOW, np.uint64)
        letters[at] = _letters(texts.hashes)
        fives = _pack(letters)
        order = np.argsort(fives)
        fives = fives[order]
        new = np.concatenate([[True], fives[1:] != fives[:-1]])
        rank = np.empty(len(order), np.uint64)
        rank[order] = np.cumsum(new) - 1
        self._fives = fives[new]
        tens = (rank[at] << np.uint64(32)) | rank[at + _HALF]
        self.suffixes = np.argsort(tens)
        self._tens = tens[self.suffixes]

    def _ranks(self, letters: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of the runs of five letters that begin with the ``known`` first of ``letters``."""
        free = (np.uint64(1) << (_BITS * (_HALF - known).astype(np.uint64))) - np.uint64(1)
        return np.searchsorted(self._fives, letters), np.searchsorted(self._fives, letters | free, "right")

    def find(self, first: np.ndarray, second: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of ``suffixes`` that begin with each query of ``n`` letters, given as two runs of five."""
        low, high = (x.astype(np.uint64) for x in self._ranks(first, np.minimum(n, _HALF)))
        low2, high2 = (x.astype(np.uint64) for x in self._ranks(second, np.maximum(n - _HALF, 0)))
        up = np.uint64(32)
        whole = n > _HALF
        start = np.searchsorted(self._tens, np.where(whole, (low << up) | low2, low << up))
        end = np.searchsorted(self._tens, np.where(whole, (low << up) | high2, high << up))
        return start, np.where(low < high, np.maximum(start, end), start)


class Passages:
    """The distinct passages of a block of benchmark items, ready to look up."""

    def __init__(self, ids: list[str | None], texts: list[str | None]):
        words = Texts(pa.array(texts, pa.large_string()), ALPHANUMERIC, fold=True)
        total = np.diff(words.word_offsets)[words.word_text]
        at = np.flatnonzero((words.words_left >= WINDOW) | (words.words_left == total))
        n = np.minimum(words.words_left[at], WINDOW)
        self._words = words
        runs = Runs(words.hashes)(at, at + n)
        self.hashes, first, which = np.unique(runs, return_index=True, return_inverse=True)
        self.n = n[first]
        letters = _letters(words.hashes)
        padded = np.concatenate([letters, np.zeros(WINDOW, np.uint64)])[at[first][:, None] + np.arange(WINDOW)]
        padded[np.arange(WINDOW) >= self.n[:, None]] = 0
        self.first, self.second = (
            sum((part[:, k] << (_BITS * np.uint64(_HALF - 1 - k)) for k in range(_HALF)), np.zeros(len(part), np.uint64))
            for part in (padded[:, :_HALF], padded[:, _HALF:])
        )
        pairs = np.unique(np.stack([which, words.word_text[at]], 1), axis=0) if len(at) else np.zeros((0, 2), int)
        self._items = pairs[:, 1]
        self._of = np.searchsorted(pairs[:, 0], np.arange(len(self.hashes) + 1))
        self.ids = pa.array(ids, pa.string())

    def items(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All items that hold each of ``passages``, with its index there."""
        counts = np.diff(self._of)[passages]
        which = np.repeat(np.arange(len(passages)), counts)
        step = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        return which, self._items[self._of[passages][which] + step]

    @cached_property
    def _suffixes(self) -> np.ndarray:
        """First words of all suffixes of the items, in the order of their words' hashes.

        Each pass doubles the number of words that count, so long items take few passes.
        """
        words, known = self._words, 1
        rank = np.unique(words.hashes, return_inverse=True)[1]
        while known < words.words_left.max(initial=0):
            follows = np.zeros(len(rank), np.int64)
            at = np.flatnonzero(words.words_left > known)
            follows[at] = rank[at + known] + 1
            rank = np.unique(rank * (len(rank) + 1) + follows, return_inverse=True)[1]
            known *= 2
        return np.argsort(rank)

    def longest(self, texts: Texts, at: np.ndarray) -> np.ndarray:
        """For each word position of ``texts``, how many words from there on stand in one item, too."""
        words, order = self._words, self._suffixes
        here, there = Runs(texts.hashes), Runs(words.hashes)
        left, last = texts.words_left[at], len(order) - 1
        best, low, high = (np.full(len(at), n) for n in (0, 0, len(order)))
        while (low < high).any():  # the longest match is next to where the position would stand among the suffixes
            middle = np.minimum((low + high) // 2, last)
            to = order[middle]
            limit = words.words_left[to]
            same, most = np.zeros(len(at), np.int64), np.minimum(left, limit)
            while (same < most).any():
                half = (same + most + 1) // 2
                equal = here(at, at + half) == there(to, to + half)
                same, most = np.where(equal, half, same), np.where(equal, most, half - 1)
            best = np.maximum(best, same)
            next_here = texts.hashes[np.minimum(at + same, len(texts.hashes) - 1)]
            before = (same == limit) | ((same < left) & (words.hashes[np.minimum(to + same, last)] < next_here))
            low, high = np.where((low < high) & before, middle + 1, low), np.where((low < high) & ~before, middle, high)
        return best


def _matches(texts: Texts, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where passages begin, and which passages."""
    if not len(texts.hashes) or not len(passages.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    array = SuffixArray(texts)
    start, end = array.find(passages.first, passages.second, passages.n)
    which = np.repeat(np.arange(len(start)), end - start)
    step = np.arange(len(which)) - np.repeat(np.cumsum(end - start) - (end - start), end - start)
    at = array.suffixes[start[which] + step]
    inside = texts.words_left[at] >= passages.n[which]
    at, which = at[inside], which[inside]
    same = Runs(texts.hashes)(at, at + passages.n[which]) == passages.hashes[which]
    return at[same], which[same]


def _longest(texts: Texts, passages: Passages, at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each text, the length of its longest verbatim match in words."""
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, texts.word_text[at], n)
    at = np.unique(at[n == WINDOW])
    if len(at):
        np.maximum.at(longest, texts.word_text[at], passages.longest(texts, at))
    return longest


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Passages]:
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-chars // BLOCK_CHARS) or 1
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()
        yield Passages([r["id"] for r in rows], [r["text"] for r in rows])


def _each_block(docs: DataFrame, benchmark: DataFrame, item_id: str, text: str,
                make: Callable[[object], Callable], schema) -> DataFrame:
    """``docs`` after one pass for each block of the benchmark."""
    spark = docs.sparkSession
    for k, passages in enumerate(_blocks(benchmark, item_id, text)):
        if k:
            shared_dir(spark)
            docs = docs.checkpoint()
        docs = docs.mapInArrow(make(spark.sparkContext.broadcast(passages)), schema)
    return docs


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Where documents repeat benchmark items verbatim.

    Words are runs of ASCII letters, digits and any characters beyond ASCII, in
    lower case. A passage is any ten consecutive words of an item, or the whole of
    a shorter item.

    Returns one row for each row of ``docs``, repeated rows included: ``doc_id``;
    ``n_words``; ``spans`` (first and past-the-end word of each stretch covered by
    passages, ascending); ``items`` (ids of the items found, as strings, ascending,
    each once; an item without id counts as one null); ``longest_match`` in words.
    Other columns are left out. Null and empty texts, and texts without words,
    match nothing, as do items without words and an empty benchmark.
    """
    schema = ("doc_id {}, text string, n_words bigint, spans array<struct<start:bigint,end:bigint>>, "
              "items array<string>, longest_match bigint").format(docs.schema[doc_id].dataType.simpleString())
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"), F.lit(0).cast("bigint").alias("longest_match"))

    def make(shared):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages: Passages = shared.value
            for batch in (c for b in batches for c in chunks(b, "text")):
                texts = Texts(batch.column("text"), ALPHANUMERIC, fold=True)
                at, which = _matches(texts, passages)
                n = len(texts.hashes)
                earlier, owner = batch.column("spans"), texts.word_offsets
                ends = at + passages.n[which]
                marks = np.bincount(at, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
                if len(flat := earlier.flatten()):
                    base = owner[np.repeat(np.arange(len(texts)), earlier.value_lengths().to_numpy(zero_copy_only=False))]
                    for field, sign in (("start", 1), ("end", -1)):
                        np.add.at(marks, base + flat.field(field).to_numpy(), sign)
                hit = np.concatenate([[False], np.cumsum(marks)[:n] > 0, [False]])
                new = np.zeros(n + 1, bool)
                new[owner] = True  # a stretch never spans two texts
                starts = np.flatnonzero(hit[1:] & (~hit[:-1] | new))[: n + 1]
                stops = np.flatnonzero(hit[:-1] & (~hit[1:] | new))
                doc = texts.word_text[starts]
                spans = pa.StructArray.from_arrays([pa.array(starts - owner[doc]), pa.array(stops - owner[doc])], ["start", "end"])
                index, item = passages.items(which)
                found = np.unique(np.stack([texts.word_text[at][index], item], 1), axis=0) if len(at) else np.zeros((0, 2), np.int64)
                longest = _longest(texts, passages, at, passages.n[which])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("text"), pa.array(np.diff(owner).astype(np.int64)),
                    lists(doc, spans, len(texts)),
                    _joined(batch.column("items"), lists(found[:, 0], passages.ids.take(pa.array(found[:, 1])), len(texts))),
                    pa.array(np.maximum(longest, batch.column("longest_match").to_numpy())),
                ], names=batch.schema.names)
        return find

    found = _each_block(rows, benchmark, item_id, item_text, make, schema)
    return found.withColumn("items", F.array_sort(F.array_distinct("items"))).drop("text")


def _joined(a: pa.ListArray, b: pa.ListArray) -> pa.ListArray:
    """Each list of ``a`` followed by the list of ``b`` in the same row."""
    if not len(a.flatten()):
        return b
    return pa.array([x + y for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.list_(pa.string()))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without the rows in which :func:`benchmark_passages` finds anything, with all their columns."""
    def make(shared):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (c for b in batches for c in chunks(b, text)):
                texts = Texts(batch.column(text), ALPHANUMERIC, fold=True)
                clean = np.ones(len(texts), bool)
                clean[texts.word_text[_matches(texts, shared.value)[0]]] = False
                yield batch.filter(pa.array(clean))
        return keep

    return _each_block(docs, benchmark, item_id, item_text, make, docs.schema)
