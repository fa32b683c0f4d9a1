"""Token ids of a corpus in files: written in document order, read back by segment.

A table of coded ids has one row for each segment of some million ids. Segments follow
each other in the order of the documents and can be read alone. Spark writes and
commits the files, so they may lie in any store that Spark reaches.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from corpusprep.llm.idcoder import decode_ids, encode_ids
from corpusprep.llm.textarrays import Texts, chunks

#: A segment ends with the document that reaches so many ids.
SEGMENT_IDS = 4_000_000
#: Bytes of text that are looked up at once: more than elsewhere, as each distinct word is looked up once.
CHUNK_BYTES = 4 << 20
#: Words whose ids a Python worker remembers.
MEMORY_WORDS = 2_000_000

_SEGMENTS = "part int, segment int, documents bigint, ids bigint, doc_ids array<{}>, lengths array<bigint>, data binary"


#: Words are cut between ASCII letters (1) and other ASCII characters (2), as tokenizers do, so that
#: fewer of them differ. Not beside an apostrophe or a bar, which contractions and special tokens hold.
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = 2
_KINDS[np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)] = 1
_KINDS[np.frombuffer(b"'|", np.uint8)] = 0


class WordTokens:
    """Token ids of texts by way of their distinct words.

    For tokenizers that drop white space, and that join neither what it separates nor
    letters with other signs. A word that was met before costs a look-up;
    ``lower_case`` says that A to Z count as a to z.
    """

    def __init__(self, definition: str, lower_case: bool):
        self._tokenizer, self._fold = Tokenizer.from_str(definition), lower_case
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # of the known words, ascending
        self._starts, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids, self._used = np.zeros(1 << 16, np.int32), 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        parts = (words[k : k + 1000] for k in range(0, len(words), 1000))
        found = [x.ids for part in parts for x in self._tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        total = int(sizes.sum())
        while self._used + total > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used : self._used + total] = np.fromiter(chain.from_iterable(found), np.int32, total)
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._starts = np.insert(self._starts, at, self._used + np.cumsum(sizes) - sizes)
        self._sizes = np.insert(self._sizes, at, sizes)
        self._used += total

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has."""
        texts = Texts(column, fold=self._fold, kinds=_KINDS)
        if len(self._hashes) > MEMORY_WORDS:
            self._forget()
        hashes, first, which = np.unique(texts.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, hashes)
        new = np.flatnonzero(self._hashes[np.minimum(at, len(self._hashes) - 1)] != hashes) if len(self._hashes) else np.arange(len(hashes))
        if len(new):
            data, (starts, ends) = texts.bytes.tobytes(), texts.words
            cuts = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(hashes[new], [data[a:b].decode() for a, b in cuts])
            at = np.searchsorted(self._hashes, hashes)
        starts, sizes = self._starts[at][which], self._sizes[at][which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[texts.word_offsets])


_workers: dict[int, WordTokens] = {}


def _word_tokens(definition: str, lower_case: bool) -> WordTokens:
    """The same object for all tasks of a Python worker."""
    key = zlib.crc32(definition.encode()) * 2 + lower_case
    if key not in _workers:
        _workers[key] = WordTokens(definition, lower_case)
    return _workers[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, lower_case: bool,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents to new files at ``path``, in ascending order of ``doc_id``.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library on the driver's
    disk; see :class:`WordTokens` for what it must keep to. Each document ends with
    ``end_id``, so null and empty texts have that id alone. Null ids come first, and
    repeated ids follow each other in the order of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        tokens = _word_tokens(definition.value, lower_case)
        part, segment = TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            ids, lengths = (np.concatenate([x[k] for x in held]) for k in (1, 2))
            names = pa.concat_arrays([x[0] for x in held])
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([len(names)]), pa.array([len(ids)]),
                whole(names), whole(pa.array(lengths)), pa.array([encode_ids(ids)], pa.binary())],
                names=["part", "segment", "documents", "ids", "doc_ids", "lengths", "data"])

        for batch in (c for b in batches for c in chunks(b, "text", CHUNK_BYTES)):
            ids, lengths = tokens.encode(batch.column("text"))
            held.append((batch.column("doc_id"), np.insert(ids, np.cumsum(lengths), end_id), lengths + 1))
            if sum(len(x[1]) for x in held) >= SEGMENT_IDS:
                yield close()
                held, segment = [], segment + 1
        if held:
            yield close()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, _SEGMENTS.format(docs.schema[doc_id].dataType.simpleString())).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents from :func:`write_token_files`: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and ``ids``.

    Without ``with_ids`` the last is left out; the ids are decoded and checked all the same.
    """
    segments = spark.read.parquet(path)
    # Two sums, over the parts and in each part, so that no task gets a row for every segment.
    parts = segments.groupBy("part").agg(F.sum("ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("ids")
    starts = segments.select("part", "segment", "ids").withColumn("inside", inside).join(before, "part") \
        .select("part", "segment", (F.col("before") + F.col("inside")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                lengths = row.column("lengths").flatten().to_numpy()
                ids = decode_ids(row.column("data")[0].as_buffer().to_pybytes()).astype("<u4")
                ends = np.cumsum(lengths)
                data = memoryview(ids).cast("B")
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                out = {"part": row.column("part")[0].as_py(), "segment": row.column("segment")[0].as_py()}
                columns = [pa.array(np.full(len(ends), v, np.int32)) for v in out.values()]
                columns += [row.column("doc_ids").flatten(), pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                if with_ids:
                    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
                    columns.append(pa.ListArray.from_arrays(offsets, pc.cast(pa.array(ids), pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"part int, segment int, doc_id {kind}, at bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    names = [x.split()[0] for x in schema.split(", ")]
    found = segments.select("part", "segment", "doc_ids", "lengths", "data").mapInArrow(decode, schema)
    return found.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
