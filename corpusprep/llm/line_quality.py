"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are the line's own features, those
of the lines next to it, and the label of the line before. The quality of a document
is the mean probability of a good line, weighted by the lines' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusprep.llm.divergence import BYTE_CLASSES, SYMBOLS, CommonWords, repeated_words
from corpusprep.llm.textarrays import ALPHANUMERIC, Texts, chunks

#: Most labelled documents that the model is fitted on, drawn by a hash of their ids.
MAX_TRAINING_DOCUMENTS = 6000
#: Most lines of one document that the model is fitted on; of a longer one, those in the middle.
MAX_TRAINING_LINES = 150
TRAINING_STEPS = 150
#: A document with a lower score is rejected.
MIN_SCORE = 0.3


def line_features(texts: Texts, folded: Texts, common: CommonWords) -> np.ndarray:
    """One row for each line, of values from 0 to about 1. ``folded`` has the same texts in lower case."""
    starts, ends = texts.lines
    chars = np.maximum(ends - starts, 1)

    def share(where: np.ndarray, at: np.ndarray, total: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(where)])
        return (sums[at[1]] - sums[at[0]]) / total

    classes = BYTE_CLASSES[texts.bytes]
    words = [np.searchsorted(texts.words[0], x) for x in (starts, ends)]
    n_words = np.maximum(words[1] - words[0], 1)
    tokens = [np.searchsorted(folded.words[0], x) for x in (starts, ends)]
    same = np.concatenate([[False], folded.hashes[1:] == folded.hashes[:-1]])[: len(folded.hashes)]
    n_tokens = np.maximum(tokens[1] - tokens[0], 1)
    own = np.stack([
        *(share(classes == k, (starts, ends), chars) for k in (2, 3, 5, 6, 7)),
        share(SYMBOLS[texts.bytes], (starts, ends), chars),
        share(repeated_words(texts), words, n_words),
        share(same, tokens, n_tokens),
        share(common.find(folded) < len(common.hashes), tokens, n_tokens),
        np.log1p(n_words) / 5,
        np.log1p(chars / n_words) / 3,
        words[1] == words[0],
    ], 1)
    first = np.isin(starts, texts.offsets[:-1])
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], 1).astype(np.float32)


def _products(matrices: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each 2 x 2 matrix, the product of its chain's matrices up to it, scaled.

    ``place`` is each matrix's index in its chain. The span of the products doubles
    with every pass, so long chains take few passes.
    """
    out, step = matrices, 1
    while step <= place.max(initial=0):
        at = np.flatnonzero(place >= step)
        joined = np.einsum("nab,nbc->nac", out[at - step], out[at])
        out = out.copy()
        out[at] = joined / joined.sum((1, 2), keepdims=True)
        step *= 2
    return out


class LineField:
    """The random field: weights of the features for a good line, and of pairs of labels."""

    def __init__(self, weights: np.ndarray, pairs: np.ndarray):
        self.weights, self.pairs = weights, pairs

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each line's label, and of its label with that of the line before
        (zeros for a first line). ``lengths`` are the numbers of lines of the chains."""
        ends = np.cumsum(lengths)
        place = np.arange(len(features)) - np.repeat(ends - lengths, lengths)
        left = np.repeat(lengths, lengths) - 1 - place
        score = np.clip(features @ self.weights, -30, 30)
        emitted = np.stack([np.exp(-np.maximum(score, 0)), np.exp(np.minimum(score, 0))], 1)
        step = np.exp(self.pairs - self.pairs.max())
        matrices = np.where((place == 0)[:, None, None], 1.0, step) * emitted[:, None, :]
        forward = _products(matrices, place)[:, 0, :]
        back = _products(matrices[::-1].transpose(0, 2, 1), left[::-1])[::-1].transpose(0, 2, 1).sum(2)
        after = np.ones_like(forward)
        inner = np.flatnonzero(left > 0)
        after[inner] = back[inner + 1]
        single = forward * after
        single /= single.sum(1, keepdims=True)
        both = np.zeros((len(features), 2, 2))
        inner = np.flatnonzero(place > 0)
        both[inner] = forward[inner - 1][:, :, None] * step * (emitted * after)[inner][:, None, :]
        both[inner] /= both[inner].sum((1, 2), keepdims=True)
        return single, both

    @classmethod
    def fit(cls, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = TRAINING_STEPS) -> LineField:
        """Fit to chains whose lines all have the chain's label (0 or 1), each chain counting alike,
        and both labels alike."""
        field = cls(np.zeros(features.shape[1]), np.zeros((2, 2)))
        if not len(features):
            return field
        totals = np.maximum(np.bincount(labels, minlength=2), 1)
        weight = np.repeat(1 / lengths / totals[labels] / 2, lengths)
        truth = np.repeat(labels, lengths)
        inner = np.repeat(np.cumsum(lengths) - lengths, lengths) != np.arange(len(features))
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[inner], truth[inner]), weight[inner])
        values = np.concatenate([field.weights, field.pairs.ravel()])
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for k in range(1, steps + 1):
            single, both = field.marginals(features, lengths)
            slope = np.concatenate([
                ((truth - single[:, 1]) * weight) @ features,
                (seen - (both * weight[:, None, None]).sum(0)).ravel(),
            ]) - 1e-4 * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            values = values + 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
            field = cls(values[:-4], values[-4:].reshape(2, 2))
        return field


def _features(batch: pa.RecordBatch, common: CommonWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, the lines' lengths in bytes, and the number of lines of each text."""
    texts = Texts(batch.column("text"))
    starts, ends = texts.lines
    features = line_features(texts, Texts(batch.column("text"), ALPHANUMERIC, fold=True), common)
    feeds = texts.count(texts.bytes == 10)
    return features, ends - starts, feeds + 1


def train_line_field(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     label: str = "quality", max_documents: int = MAX_TRAINING_DOCUMENTS,
                     max_lines: int = MAX_TRAINING_LINES) -> LineField:
    """Fit the field to labelled documents; a document's label holds for all its lines.

    At most ``max_documents`` are used, the same ones in every run, and of each at most
    ``max_lines`` consecutive lines, so that the driver's memory has a bound. Rows without id or
    label, and ids without a document, don't count; of several labels the lowest does.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id")) \
        .agg(F.min(label).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_documents)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = CommonWords()
        for batch in (c for b in batches for c in chunks(b, "text")):
            features, _, lengths = _features(batch, common)
            skipped = np.maximum(lengths - max_lines, 0) // 2
            parts = [p[k : k + max_lines] for p, k in zip(np.split(features, np.cumsum(lengths)[:-1]), skipped, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("label"), pa.array([p.tobytes() for p in parts], pa.binary())],
                names=["id", "label", "features"])

    found = rows.mapInArrow(read, rows.select("id", "label", F.lit(b"").alias("features")).schema) \
        .dropDuplicates(["id"]).orderBy("id").toArrow()
    width = line_features(*[Texts(pa.array([""]))] * 2, CommonWords()).shape[1]
    parts = [np.frombuffer(x, np.float32).reshape(-1, width) for x in found["features"].to_pylist()]
    return LineField.fit(np.concatenate([np.zeros((0, width), np.float32), *parts]), np.array([len(p) for p in parts], int),
                         found["label"].to_numpy().astype(int))


def _scores(field: LineField, batch: pa.RecordBatch, common: CommonWords) -> np.ndarray:
    features, chars, lengths = _features(batch, common)
    good = field.marginals(features, lengths)[0][:, 1]
    first = np.cumsum(lengths) - lengths
    return np.add.reduceat(good * (chars + 1), first) / np.add.reduceat(chars + 1, first)


def score_documents(docs: DataFrame, field: LineField, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for each row, repeated rows included.

    Null and empty texts are one empty line. Other columns are left out.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = CommonWords()
        for batch in (c for b in batches for c in chunks(b, "text")):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(field, batch, common))], ["doc_id", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, score double")


def good_documents(docs: DataFrame, field: LineField, text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that score at least ``min_score``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = CommonWords()
        for batch in (c for b in batches for c in chunks(b, text)):
            only = pa.RecordBatch.from_arrays([batch.column(text)], ["text"])
            yield batch.filter(pa.array(_scores(field, only, common) >= min_score))

    return docs.mapInArrow(keep, docs.schema)
