"""Log-likelihood of whole documents under a gated recurrent language model.

The model predicts the class of each word from all words before it in the document, and
the word from its class. Frequent words have classes of their own; others share one with
words of like frequency and shape. Counts come from all training documents. So do the
weights: starting from a common first fit, each task trains on its own documents, and
the results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusprep.llm.textarrays import ALPHANUMERIC, Texts, chunks
from corpusprep.session import shared_dir

#: Most frequent words that every task knows; counts of all others are joined.
KNOWN_WORDS = 1 << 18
#: Words with a class of their own, and classes by frequency; each of the latter has four shapes.
OWN_CLASSES, BANDS = 39, 5
N_CLASSES = 1 + OWN_CLASSES + 4 * (BANDS + 1)
HIDDEN = 24
#: Words over which errors are carried back.
WINDOW = 16
#: Texts whose steps through a window are kept at once; they take about 1 KB for each word of the window.
SIDE_BY_SIDE = 2048
#: Words whose class probabilities are computed at once, so that they stay in the processor's cache.
CACHED_ROWS = 1024
#: Documents for the common first fit, with the lowest hashes of their texts.
FIRST_DOCUMENTS = 3000
END = np.uint64(0)


@dataclass
class Vocabulary:
    """Known words by hash, ascending, with their counts and classes; and totals over all words."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    words: int
    class_totals: np.ndarray


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens with an end after each text, their shapes (0 to 3), and the number in each text."""
    texts = Texts(batch.column("text"), fold=True)
    starts, ends = texts.words
    signs = np.concatenate([[0], np.cumsum(~ALPHANUMERIC[texts.bytes])])
    wide = np.concatenate([[0], np.cumsum(texts.bytes > 127)])
    shapes = 2 * (signs[ends] > signs[starts]) + (wide[ends] > wide[starts])
    at = texts.word_offsets[1:]
    return np.insert(texts.hashes, at, END), np.insert(shapes, at, 0), np.diff(texts.word_offsets) + 1


def _distinct(batch: pa.RecordBatch) -> pa.RecordBatch:
    """word, shape and n for the words of a batch, which is hashed in parts, as that takes far more memory."""
    hashes, shapes = (np.concatenate(x) for x in zip(*(_tokens(c)[:2] for c in chunks(batch, "text")), strict=True))
    words, first, n = np.unique(hashes, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(shapes[first].astype(np.int32)), pa.array(n)], ["word", "shape", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """word (a hash), shape and n for all words of the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_distinct(c) for b in batches for c in chunks(b, "text", 8 << 20))

    return docs.select("text").mapInArrow(count, "word bigint, shape int, n bigint") \
        .groupBy("word", "shape").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The known words and totals; at most ``KNOWN_WORDS`` words reach the driver.

    Words are taken by level of frequency, each about 1 % above the one below, as far as whole levels fit.
    """
    level = F.floor(F.log2("n") * 64).cast("int")
    levels = counts.groupBy("shape", level.alias("level")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    so_far = levels.groupby("level")["words"].sum().sort_index(ascending=False).cumsum()
    lowest = so_far.index[so_far <= KNOWN_WORDS].min() if len(so_far) else 0
    top = counts.where(level >= F.lit(int(lowest))).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    totals = levels.groupby("shape")[["n", "words"]].sum()
    hashes, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    rank = np.arange(len(top))
    band = np.minimum(np.log2((rank + 1) / OWN_CLASSES).clip(0) * BANDS / np.log2(KNOWN_WORDS / OWN_CLASSES), BANDS - 1).astype(int)
    classes = np.where(rank < OWN_CLASSES, 1 + rank, 1 + OWN_CLASSES + 4 * band + top["shape"].to_numpy(int))
    classes[hashes == END] = 0
    # Each class has one more word, which was never seen, so that every text has a probability.
    sums = np.bincount(classes, n + 1, N_CLASSES) + (np.arange(N_CLASSES) > OWN_CLASSES)
    for shape, row in totals.iterrows():
        own = top["shape"] == shape
        sums[N_CLASSES - 4 + int(shape)] += row["n"] - n[own].sum() + row["words"] - own.sum()
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], classes[order], int(totals["n"].sum()), int(totals["words"].sum()), np.maximum(sums, 1))


def _look_up(words: Vocabulary, hashes: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each token, and its count, or -1 if the task doesn't know it."""
    if not len(words.hashes):
        return np.where(hashes == END, 0, N_CLASSES - 4 + shapes).astype(np.uint8), np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(words.hashes, hashes), len(words.hashes) - 1)
    known = words.hashes[at] == hashes
    classes = np.where(known, words.classes[at], np.where(hashes == END, 0, N_CLASSES - 4 + shapes)).astype(np.uint8)
    return classes, np.where(known, words.counts[at], -1)


class GatedNetwork:
    """A gated recurrent unit over classes, with a softmax for the next class."""

    SHAPES = ((N_CLASSES, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, N_CLASSES), (N_CLASSES,))

    def __init__(self, values: np.ndarray | None = None):
        sizes = [int(np.prod(s)) for s in self.SHAPES]
        if values is None:
            values = np.random.default_rng(1).normal(0, 0.1, sum(sizes))
        self.values = values.astype(np.float32)
        parts = np.split(self.values, np.cumsum(sizes)[:-1])
        self.inputs, self.carry, self.output, self.bias = (p.reshape(s) for p, s in zip(parts, self.SHAPES, strict=True))

    def run(self, classes: np.ndarray, lengths: np.ndarray, learn: float = 0.0) -> np.ndarray:
        """Natural log-probability of each text's classes; texts are one after another in ``classes``.

        All texts go on side by side, the longest first; the state is carried from window
        to window. With ``learn`` as step size, the weights change after each window.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        total = np.zeros(len(lengths))
        state = np.zeros((len(lengths), HIDDEN), np.float32)
        last = np.zeros(len(lengths), classes.dtype)  # an end comes before every text
        mean, square, step = np.zeros_like(self.values), np.zeros_like(self.values), 0
        for first in range(0, int(sizes.max(initial=0)), WINDOW):
            live = int(np.searchsorted(-sizes, -first, "left"))  # texts longer than first
            slope, n_words = np.zeros_like(self.values), int(np.minimum(sizes[:live] - first, WINDOW).sum())
            for a in range(0, live, SIDE_BY_SIDE):
                rows = slice(a, min(a + SIDE_BY_SIDE, live))
                slope += self._window(classes, starts[rows] + first, sizes[rows] - first, state[rows], last[rows], total[rows], learn > 0)
            if learn:
                step += 1
                slope /= max(n_words, 500)
                mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
                self.values -= learn * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        out = np.zeros(len(lengths))
        out[order] = total
        return out

    def _window(self, classes: np.ndarray, starts: np.ndarray, left: np.ndarray, state: np.ndarray, last: np.ndarray,
                total: np.ndarray, learn: bool) -> np.ndarray | float:
        """Take texts with ``left`` words from ``starts`` on through one window; returns the slope of the weights.

        ``state``, ``last`` (the class before) and ``total`` are changed in place.
        """
        past, live, after, word = [], [], state, last
        for t in range(min(WINDOW, int(left[0]))):
            n = int(np.searchsorted(-left, -t, "left"))  # texts with more than t words left
            mixed, h = self.inputs[word[:n]], after[:n]
            carried = h @ self.carry
            gates = mixed[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN]
            np.exp(np.negative(gates, out=gates), out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            new = np.tanh(mixed[:, 2 * HIDDEN :] + gates[:, HIDDEN:] * carried[:, 2 * HIDDEN :])
            after = h + gates[:, :HIDDEN] * (new - h)
            if learn:
                past.append((word[:n], h, carried[:, 2 * HIDDEN :], gates, new))
            live.append(after)
            word = classes[starts[:n] + t]
        ends = np.cumsum([len(x) for x in live])
        hidden = np.concatenate(live)
        targets = np.concatenate([classes[starts[: len(x)] + k] for k, x in enumerate(live)])
        logs, errors = np.empty(len(targets), np.float32), np.empty((len(targets) if learn else 0, N_CLASSES), np.float32)
        ones = np.ones(N_CLASSES, np.float32)
        for a in range(0, len(targets), CACHED_ROWS):
            rows = slice(a, a + CACHED_ROWS)
            scores = hidden[rows] @ self.output
            scores += self.bias
            scores -= scores.max(1, keepdims=True)
            at = np.arange(len(scores)), targets[rows]
            hits = scores[at]
            np.exp(scores, out=scores)
            sums = scores @ ones
            logs[rows] = hits - np.log(sums)
            if learn:
                np.divide(scores, sums[:, None], out=errors[rows])
                errors[rows][at] -= 1
        for x, part in zip(live, np.split(logs, ends[:-1]), strict=True):
            total[: len(x)] += part
        slope = self._slope(past, np.split(hidden, ends[:-1]), np.split(errors, ends[:-1])) if learn else 0.0
        state[: len(after)], last[: len(word)] = after, word
        return slope

    def _slope(self, past: list, hidden: list[np.ndarray], errors: list[np.ndarray]) -> np.ndarray:
        inputs, carry = np.zeros_like(self.inputs), np.zeros_like(self.carry)
        back = np.zeros((0, HIDDEN), np.float32)
        for (word, h, carried, gates, new), error in zip(reversed(past), reversed(errors), strict=True):
            grad = error @ self.output.T
            grad[: len(back)] += back
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            inner = grad * update * (1 - new**2)
            pre = np.concatenate([grad * (new - h) * update * (1 - update), inner * carried * reset * (1 - reset), inner], 1)
            through = pre.copy()
            through[:, 2 * HIDDEN :] *= reset
            hot = np.zeros((len(word), N_CLASSES), np.float32)
            hot[np.arange(len(word)), word] = 1
            inputs += hot.T @ pre
            carry += h.T @ through
            back = grad * (1 - update) + through @ self.carry.T
        every, wrong = np.concatenate(hidden), np.concatenate(errors)
        return np.concatenate([inputs.ravel(), carry.ravel(), (every.T @ wrong).ravel(), wrong.sum(0)])


def train_network(docs: DataFrame, words: Vocabulary, first_documents: int = FIRST_DOCUMENTS) -> GatedNetwork:
    """Fit to all documents in the column ``text``, task by task from a first fit to ``first_documents`` of them."""
    shared = docs.sparkSession.sparkContext.broadcast(words)
    # Each task hands on as many rows as are asked for, so texts with far higher hashes are left out before.
    place, ends = F.xxhash64("text"), int(words.counts[words.hashes == END].sum())
    near = docs.where(place < int(2**65 * first_documents / ends) - 2**63) if ends > 2 * first_documents else docs

    def fit(start: np.ndarray | None, step: float):
        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network, seen = GatedNetwork(start), 0
            for batch in batches:
                parts = []
                for hashes, shapes, lengths in (_tokens(c) for c in chunks(batch, "text")):
                    parts.append((_look_up(shared.value, hashes, shapes)[0], lengths))
                if parts:
                    classes, lengths = (np.concatenate(x) for x in zip(*parts, strict=True))
                    network.run(classes, lengths, step)
                    seen += len(classes)
            if seen:
                at = np.arange(len(network.values))
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(network.values.astype(float) * seen), pa.array(np.full(len(at), float(seen)))],
                                                 ["at", "value", "weight"])
        return train

    start = None
    for part, step in ((near.orderBy(place).limit(first_documents).coalesce(1), 0.01), (docs, 0.002)):
        sums = part.select("text").mapInArrow(fit(start, step), "at bigint, value double, weight double") \
            .groupBy("at").agg((F.sum("value") / F.sum("weight")).alias("value")).orderBy("at").toPandas()
        start = sums["value"].to_numpy() if len(sums) else start
    return GatedNetwork(start)


def score_likelihood(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How likely every document is under a model of the ``training`` documents.

    Tokens are anything but white space, with A to Z in lower case, and an end after each
    text. Returns for each row of ``docs``, repeated rows included: ``doc_id``; ``n_tokens``;
    ``n_known`` (tokens that occur in ``training``); ``train_tokens``; ``base_score``, the log10
    probability under counts alone, each raised by one; and ``score``, that under the
    recurrent model. Null and empty texts are an end alone. Other columns are left out.
    """
    shared_dir(docs.sparkSession)
    training = training.select(F.col(text).alias("text"))
    counts = count_words(training).checkpoint()
    words = build_vocabulary(counts)
    network = train_network(training, words)
    shared = docs.sparkSession.sparkContext.broadcast((words, network.values))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, values = shared.value
        network = GatedNetwork(values)
        logs = np.log10(words.class_totals)
        for batch in batches:
            parts = []
            for hashes, shapes, lengths in (_tokens(c) for c in chunks(batch, "text")):
                classes, counts = _look_up(words, hashes, shapes)
                first, rare = np.cumsum(lengths) - lengths, counts < 0
                parts.append((
                    classes, lengths, np.add.reduceat(counts > 0, first, dtype=np.int64), np.add.reduceat(np.log10(np.maximum(counts, 0) + 1.0), first),
                    np.add.reduceat(logs[classes], first), np.add.reduceat(rare, first, dtype=np.int64), hashes[rare].view(np.int64)))
            if not parts:
                continue
            classes, lengths, n_known, known, in_class, n_rare, rare = (np.concatenate(x) for x in zip(*parts, strict=True))
            likely = network.run(classes, lengths) / np.log(10)
            ends = np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("doc_id"), pa.array(lengths.astype(np.int64)), pa.array(n_known),
                pa.array(known), pa.array(likely - in_class), pa.ListArray.from_arrays(ends, pa.array(rare))],
                names=["row", "doc_id", "n_tokens", "n_known", "counted", "likely", "rare"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    scored = rows.mapInArrow(score, f"row bigint, doc_id {kind}, n_tokens bigint, n_known bigint, counted double, likely double, rare array<bigint>").checkpoint()
    # Words that no task knows are rare, so none of them is a hot key.
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word") \
        .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counted"))
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(words.tokens).cast("bigint").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(words.tokens + words.words + 1))).alias("base_score"),
        (counted + F.col("likely")).alias("score"))
