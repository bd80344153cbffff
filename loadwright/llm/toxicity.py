"""Score texts for toxicity by the character n-grams of their words.

A word's vector is the mean of the vectors of its n-grams, and a text's vector that of its words. A
linear softmax on top is trained jointly with the n-gram vectors, in numpy. Since all of it is linear
up to the softmax, a trained model comes down to one number per n-gram, and a misspelt word gets its
score from the n-grams that it shares with known ones. A bounded sample of labelled texts is reduced to
word counts where the texts lie, and one task fits the model to those.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from loadwright.llm.arrow_text import bounded, mixed, split_words

BUCKETS = 1 << 17
LENGTHS = (3, 4, 5)
SIGNS = ".,;:!?\"'()[]#*%&$-"
TRAINING_DOCS = 3000  # labelled documents of each class that a model is fitted on at most
THRESHOLD = 0.3
RARE = 1 / 750  # words in a smaller share of the labelled texts than this aren't learnt from
PADDING = 30  # words that say nothing, added to each text so that a word of a short one doesn't weigh too much
DIMENSIONS, STEPS, RATE, SCALE = 4, 50, 0.05, 200.0
DECAY = 2e-4  # pulls n-grams that few texts speak for towards saying nothing


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct lower-case words, the place among them of every word, and where each text starts."""
    words, starts = split_words(texts)
    written = words.dictionary_encode()
    coded = pc.utf8_lower(pc.utf8_trim(written.dictionary, SIGNS)).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()[written.indices.to_numpy()], starts


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the words, marked at both ends, word after word; and how many each has."""
    chars = np.frombuffer("".join(f"<{w}>" for w in words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(chars))  # characters up to the word's end
    found, counts = np.zeros((len(LENGTHS), len(chars)), np.int32), np.zeros(len(chars), np.int64)
    for row, n in enumerate(LENGTHS):
        gram = np.zeros(len(chars), np.uint64)
        for i in range(min(n, len(chars))):
            gram[:len(chars) - i] = gram[:len(chars) - i] * np.uint64(0x100000001B3) + chars[i:]
        found[row] = np.where(left >= n, (mixed(gram, n) % np.uint64(BUCKETS)).astype(np.int32), -1)
        counts += left >= n
    flat = found.T.ravel()
    ends = np.cumsum(sizes)
    total = np.concatenate([[0], np.cumsum(counts)])
    return flat[flat >= 0], total[ends] - total[ends - sizes]


def _word_counts(places: np.ndarray, starts: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text and distinct word in it: the text, the word, and how often it occurs there."""
    doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    pairs, times = np.unique(doc * max(n_words, 1) + places, return_counts=True)
    return pairs // max(n_words, 1), pairs % max(n_words, 1), times


def _weights(doc: np.ndarray, times: np.ndarray, n_docs: int) -> np.ndarray:
    """The weight of each text's words in its mean.

    It grows with the logarithm of a word's repeats, so one word said over and over isn't all.
    """
    weight = 1 + np.log(times)
    return weight / (np.bincount(doc, weight, n_docs) + PADDING)[doc]


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of rows; an empty group gives 0."""
    before = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, dtype=np.float64, out=before[1:])
    ends = np.cumsum(counts)
    return before[ends] - before[ends - counts]


def _weighted_sums(matrix: np.ndarray, rows: np.ndarray, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of weighted rows, one column after the other, which bounds the memory taken."""
    out = np.empty((len(counts), matrix.shape[1]), np.float32)
    for i, column in enumerate(np.ascontiguousarray(matrix.T)):
        out[:, i] = _sums(column[rows] * weights, counts)
    return out


class _Mean:
    """Means of rows of a matrix over groups of indices, and the way back for gradients."""

    def __init__(self, indices: np.ndarray, counts: np.ndarray, weights: np.ndarray, n_rows: int):
        group = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        order = np.argsort(indices, kind="stable")
        self.indices, self.counts, self.weights = indices, counts, weights.astype(np.float32)
        self.back, self.back_weights = group[order], self.weights[order]
        self.back_counts = np.bincount(indices, minlength=n_rows)

    def forward(self, matrix: np.ndarray) -> np.ndarray:
        return _weighted_sums(matrix, self.indices, self.weights, self.counts)

    def backward(self, gradient: np.ndarray) -> np.ndarray:
        return _weighted_sums(gradient, self.back, self.back_weights, self.back_counts)


@dataclass(frozen=True)
class ToxicityModel:
    """The log-odds that each n-gram adds to a word's, and those of a text without words."""

    grams: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        words, places, starts = _distinct_words(texts)
        if len(words) == 0:
            return np.full(len(texts), 1 / (1 + np.exp(-self.bias)))
        grams, counts = subwords(words)
        by_word = _sums(self.grams[grams], counts) / np.maximum(counts, 1)
        doc, word, times = _word_counts(places, starts, len(words))
        odds = self.bias + np.bincount(doc, by_word[word] * _weights(doc, times, len(texts)), len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, toxic, and the distinct words of each `text` with their numbers."""
    for batch in bounded(batches, "text"):
        words, places, starts = _distinct_words(batch.column("text"))
        doc, word, times = _word_counts(places, starts, len(words))
        ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=batch.num_rows))]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, words.take(pa.array(word))), pa.ListArray.from_arrays(ends, pa.array(times))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), *lists], names=["doc_id", "toxic", "words", "times"])


def _common_words(counted: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The words that enough texts hold; and for each text and such word in it: the text, the word, and its weight there."""
    lists = counted["words"].combine_chunks()
    coded = lists.flatten().dictionary_encode()
    words, word, doc = coded.dictionary, coded.indices.to_numpy(), pc.list_parent_indices(lists).to_numpy()
    weight = _weights(doc, counted["times"].combine_chunks().flatten().to_numpy(), len(counted))
    common = np.bincount(word, minlength=len(words)) >= RARE * len(counted)
    held = common[word]
    return words.filter(pa.array(common)), doc[held], (np.cumsum(common) - 1)[word[held]], weight[held]


def fit(counted: pa.Table, class_sizes: dict[int, int]) -> ToxicityModel:
    """A model from the word counts of labelled texts, which stand for `class_sizes` documents of each label."""
    order = pc.sort_indices(counted["doc_id"])
    toxic = counted["toxic"].take(order).to_numpy().astype(np.float32)
    found = {label: max(int((toxic == label).sum()), 1) for label in class_sizes}
    weights = np.array([class_sizes[int(label)] / found[int(label)] for label in toxic], np.float32)
    share = float(np.clip((toxic * weights).sum() / max(weights.sum(), 1e-9), 1e-3, 1 - 1e-3))
    prior = float(np.log(share / (1 - share)))
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), prior)
    words, doc, word, weight = _common_words(counted.select(["words", "times"]).take(order))
    grams, counts = subwords(words)
    to_words = _Mean(grams, counts, np.repeat(1 / np.maximum(counts, 1), counts), BUCKETS)
    to_docs = _Mean(word, np.bincount(doc, minlength=len(toxic)), weight * SCALE, len(words))
    rng = np.random.default_rng(1)
    values = [np.zeros((BUCKETS, DIMENSIONS), np.float32),  # so that an n-gram never met says nothing
              rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.array([0.0, prior], np.float32)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    wanted, weights = np.stack([1 - toxic, toxic], 1), weights[:, None] / weights.sum()
    for step in range(1, STEPS + 1):
        vectors = to_docs.forward(to_words.forward(values[0]))
        odds = vectors @ values[1] + values[2]
        chance = np.exp(odds - odds.max(1, keepdims=True))
        error = ((chance / chance.sum(1, keepdims=True) - wanted) * weights).astype(np.float32)
        slopes = [to_words.backward(to_docs.backward(error @ values[1].T)), vectors.T @ error, error.sum(0)]
        slopes[0] += DECAY * values[0]
        for value, slope, (mean, square) in zip(values, slopes, moments):  # Adam
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    vectors, softmax, bias = values
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]) * SCALE, float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit on up to `limit` labelled documents of each class, chosen by a hash of doc_id.

    docs: doc_id, text; labels: doc_id, toxic (0 or 1). Rows with a NULL in either label column are
    ignored; a doc_id with both labels counts as toxic. With one class only, every text
    gets that class's share as its score.
    """
    labels = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {row["toxic"]: row["n"] for row in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    nothing = ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(1e-3 / (1 - 1e-3))))
    if not sizes:
        return nothing
    chosen = reduce(DataFrame.unionByName, (labels.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
                                            for label in sorted(sizes)))
    counted = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text").mapInArrow(
        count_words, "doc_id long, toxic int, words array<string>, times array<long>")

    def fit_sample(sample: pa.Table) -> pa.Table:
        model = fit(sample, sizes)
        return pa.table({"grams": pa.array([model.grams.astype(np.float32).tobytes()], pa.binary()), "bias": [model.bias]})

    row = counted.groupBy().applyInArrow(fit_sample, "grams binary, bias double").first()
    return nothing if row is None else ToxicityModel(np.frombuffer(row["grams"], np.float32), row["bias"])


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """docs with `score` (0 to 1) and `predicted` (1 from `threshold` on).

    Every whole text is scored; a NULL or empty one gets the score of a text without words. Columns of docs that
    have these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sent.value.scores(batch.column("text")).astype(np.float64))],
                                             names=[*batch.schema.names, "score"])

    docs = docs.drop("score", "predicted")
    scored = docs.mapInArrow(score, StructType([*docs.schema, StructField("score", DoubleType())]))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
