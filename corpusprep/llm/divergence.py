"""Rules that tell ordinary prose from noise by how its characters and common words are distributed.

A document's histograms over character classes and over common words are compared
with those of its own language and of the corpus's large ones by the Jensen-Shannon
distance. Noise differs from every language. Counts of repetition and symbols, and a
rule on them, come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusprep.functions.stopwords import default_stopwords
from corpusprep.llm.textarrays import ALPHANUMERIC, Texts, byte_set, chunks, mix64
from corpusprep.session import shared_dir

#: Documents with fewer words, or with a larger percentage of words in repeated runs, fail.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEATED_RUN = 8
#: Shorter documents have histograms too coarse to judge.
MIN_CHARS_JUDGED = 200
MIN_WORDS_JUDGED = 40
#: Largest distances to a text's language, between 0 and 1.
MAX_CLASS_DISTANCE = 0.18
MAX_WORD_DISTANCE = 0.45
#: Texts with a larger percentage of symbols don't count for a language's histograms.
MAX_REFERENCE_SYMBOLS_PERCENT = 1
#: Words that a language needs for histograms of its own.
MIN_REFERENCE_WORDS = 2000
#: Most frequent languages whose histograms every task holds; those of others travel with their documents.
HELD_LANGUAGES = 100
#: Texts whose histograms are held at once.
ROWS_AT_ONCE = 1000

SYMBOLS = byte_set(b"#*$%&|<>")

#: 0 other, 1 lower case, 2 upper case, 3 digit, 4 white space, 5 punctuation of sentences, 6 other ASCII signs,
#: 7 first byte of any character beyond ASCII; the bytes that continue one count as 8, which is left out.
BYTE_CLASSES = np.zeros(256, np.uint8)
BYTE_CLASSES[33:127] = 6
for _class, _chars in ((1, b"abcdefghijklmnopqrstuvwxyz"), (2, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (3, b"0123456789"),
                       (4, b" \t\n\v\f\r"), (5, b".,;:'\"?!()-")):
    BYTE_CLASSES[np.frombuffer(_chars, np.uint8)] = _class
BYTE_CLASSES[128:192] = 8
BYTE_CLASSES[192:] = 7
N_CLASSES = 8


class CommonWords:
    """Stop words of all bundled languages, by hash."""

    def __init__(self) -> None:
        words = sorted({w for ws in default_stopwords().values() for w in ws})
        texts = Texts(pa.array(words, pa.large_string()), ALPHANUMERIC, fold=True)
        self.hashes = np.unique(texts.hashes)

    def find(self, texts: Texts) -> np.ndarray:
        """For each word, its index among the common words, or their number."""
        at = np.minimum(np.searchsorted(self.hashes, texts.hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == texts.hashes, at, len(self.hashes))

    def histograms(self, texts: Texts) -> np.ndarray:
        """For each text, how often it has each common word, and at the end any other."""
        at = self.find(texts)
        return _histograms(texts.word_text, at, len(texts), len(self.hashes) + 1)


def _histograms(owners: np.ndarray, values: np.ndarray, n: int, size: int) -> np.ndarray:
    return np.bincount(owners * size + values, minlength=n * size)[: n * size].reshape(n, size)


def _class_histograms(texts: Texts) -> np.ndarray:
    owners = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    return _histograms(owners, BYTE_CLASSES[texts.bytes], len(texts), N_CLASSES + 1)[:, :N_CLASSES]


def equal_things(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts equal things of one text next to each other, and where one equals the one before."""
    keys = hashes ^ mix64(owners.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    return order, np.concatenate([[False], keys[order][1:] == keys[order][:-1]])[: len(order)]


def repeated_words(texts: Texts) -> np.ndarray:
    """For each word, whether it is in a run of eight words that its text has twice or more."""
    at, runs = texts.word_runs(REPEATED_RUN)
    order, again = equal_things(texts.word_text[at], runs)
    repeated = at[order[again | np.concatenate([again[1:], [False]])[: len(again)]]]
    n = len(texts.hashes)
    cover = np.bincount(repeated, minlength=n + 1) - np.bincount(repeated + REPEATED_RUN, minlength=n + 1)
    return np.cumsum(cover)[:n] > 0


def base_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Counts for each text; words are anything but white space."""
    first, last = texts.words
    inside = np.zeros(len(texts.bytes) + 1, np.int8)
    inside[first] += 1
    inside[last] -= 1
    in_words = np.cumsum(inside[:-1], dtype=np.int8) > 0
    starts, ends = texts.lines
    worded = np.searchsorted(first, starts) < np.searchsorted(first, ends)
    owners = np.searchsorted(texts.offsets, starts[worded], "right") - 1
    order, again = equal_things(owners, texts.line_hashes()[worded])
    duplicates = np.bincount(owners[order[again]], minlength=len(texts))
    covered = texts.word_text[repeated_words(texts)]
    return {
        "n_words": np.diff(texts.word_offsets),
        "word_chars": texts.count(in_words & ((texts.bytes & 0xC0) != 0x80)),
        "n_symbols": texts.count(SYMBOLS[texts.bytes]),
        "n_dup_lines": duplicates,
        "n_repeat_words": np.bincount(covered, minlength=len(texts)),
    }


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    words = counts["n_words"]
    return (words < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * words)


def jensen_shannon(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance from 0 to 1 of each row of counts to the reference counts; 1 for a row without any."""
    total = rows.sum(1, keepdims=True)
    p, q = rows / np.maximum(total, 1), reference / max(reference.sum(), 1)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(1)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip((left + right) / 2, 0, 1)), 1.0)


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Character classes and common words of each language, over all documents that pass the base rule
    and have few symbols.

    Returns ``lang``, ``docs`` (the number of those documents) and ``bins`` (counts by
    position in the histograms, one after the other) for each language with
    ``MIN_REFERENCE_WORDS``. Null is no language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = CommonWords()
        size = N_CLASSES + len(common.hashes) + 1
        sums: dict[str, np.ndarray] = {}
        for batch in (c for b in batches for c in chunks(b, "text", rows=ROWS_AT_ONCE)):
            texts = Texts(batch.column("text"))
            counts = base_counts(texts)
            good = ~base_failed(counts) & (100 * counts["n_symbols"] <= MAX_REFERENCE_SYMBOLS_PERCENT * counts["word_chars"])
            folded = Texts(batch.column("text"), ALPHANUMERIC, fold=True)
            rows = np.concatenate([_class_histograms(texts), common.histograms(folded)], 1)
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for name in set(langs[good]) - {None}:
                own = good & (langs == name)
                sums.setdefault(name, np.zeros(size + 1, np.int64))
                sums[name] += np.append(rows[own].sum(0), own.sum())
            if len(sums) > 1000:
                yield from _sums(sums)
                sums = {}
        yield from _sums(sums)

    def _sums(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for name, values in sums.items():
            at = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(values[at])], ["lang", "bin", "n"])

    counted = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).mapInArrow(
        count, "lang string, bin bigint, n bigint").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    last = N_CLASSES + len(CommonWords().hashes) + 1
    of_words = (F.col("bin") >= N_CLASSES) & (F.col("bin") < last)
    return counted.groupBy("lang").agg(
        F.sum(F.when(F.col("bin") == last, F.col("n"))).alias("docs"), F.sum(F.when(of_words, F.col("n"))).alias("words"),
        F.map_from_entries(F.collect_list(F.when(F.col("bin") < last, F.struct("bin", "n")))).alias("bins")) \
        .where(F.col("words") >= MIN_REFERENCE_WORDS).drop("words")


def _dense(bins: dict[int, int], size: int) -> tuple[np.ndarray, np.ndarray]:
    values = np.zeros(size)
    values[list(bins)] = list(bins.values())
    return values[:N_CLASSES], values[N_CLASSES:]


def judge_documents(docs: DataFrame, references: DataFrame | None = None,
                    doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts, distances and verdict for every document.

    ``references`` are those of :func:`language_references`, by default learned from
    ``docs``. Returns for each row, repeated rows included: ``doc_id``, ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in runs of eight that the text has twice or more),
    ``base_failed``, ``class_distance`` and ``word_distance`` to its language (null where the
    text is too short to judge, or its language has no reference; then they don't count)
    and ``kept``. Null and empty texts count as having no words, and fail. Other columns
    are left out.
    """
    if references is None:
        references = language_references(docs, text, lang)
    shared_dir(docs.sparkSession)
    references = references.checkpoint()
    size = N_CLASSES + len(CommonWords().hashes) + 1
    held = references.orderBy(F.desc("docs"), "lang").limit(HELD_LANGUAGES).collect()
    shared = {row["lang"]: _dense(row["bins"], size) for row in held}
    schema = ("doc_id {}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
              "base_failed boolean, class_distance double, word_distance double, kept boolean"
              ).format(docs.schema[doc_id].dataType.simpleString())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = CommonWords()
        for batch in (c for b in batches for c in chunks(b, "text", rows=ROWS_AT_ONCE)):
            texts = Texts(batch.column("text"))
            counts = base_counts(texts)
            failed = base_failed(counts)
            classes = _class_histograms(texts)
            words = common.histograms(Texts(batch.column("text"), ALPHANUMERIC, fold=True))
            near = [np.full(len(texts), np.nan) for _ in range(2)]
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for name in set(langs) - {None}:
                own = np.flatnonzero(langs == name)
                bins = None if name in shared else batch.column("bins")[int(own[0])].as_py()
                reference = _dense(dict(bins), size) if bins else shared.get(name)
                if reference:
                    for k, rows in enumerate((classes, words)):
                        near[k][own] = jensen_shannon(rows[own], reference[k])
            near[0][classes.sum(1) < MIN_CHARS_JUDGED] = np.nan
            near[1][counts["n_words"] < MIN_WORDS_JUDGED] = np.nan
            kept = ~failed & ~(near[0] > MAX_CLASS_DISTANCE) & ~(near[1] > MAX_WORD_DISTANCE)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v.astype(np.int64)) for v in counts.values()), pa.array(failed),
                 *(pa.array(d, from_pandas=True) for d in near), pa.array(kept)],
                names=["doc_id", *counts, "base_failed", "class_distance", "word_distance", "kept"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    no_bins = F.lit(None).cast(references.schema["bins"].dataType).alias("bins")
    if len(held) < HELD_LANGUAGES:
        return rows.select("*", no_bins).mapInArrow(judge, schema)
    # Only documents of rarer languages are joined, so the texts of the others aren't shuffled.
    joined = F.col("lang").isNotNull() & ~F.col("lang").isin(*shared)
    own = rows.where(joined).join(references.select("lang", "bins"), "lang", "left").select("doc_id", "text", "lang", "bins")
    return rows.where(~joined).select("*", no_bins).unionByName(own).mapInArrow(judge, schema)
