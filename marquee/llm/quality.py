"""Text quality scores from random-indexing word vectors and a small neural network.

Each word bucket has a fixed random index vector; its word vector adds up the index vectors of its
neighbours over the whole corpus. A document is the mean of its words' vectors, plus the share of
words that only repeat the one before. A two-layer network turns that into a probability, which a temperature fitted on rows kept out of training calibrates.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marquee.llm.batches import by_text_size, tidy, with_columns, with_fields

#: Words share this many buckets, so the vectors have the same, small size for every corpus.
BUCKETS, SIZE = 8192, 64
#: Non-zero places of an index vector.
PLACES = 2
#: Labelled documents that the network is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 6000
HIDDEN = 16

WORD = re.compile(r"\w+|[^\w\s]+")


class _Buckets(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS
        return bucket


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of each bucket's index vector."""
    random = np.random.default_rng(7)
    return random.integers(0, SIZE, (BUCKETS, PLACES)), random.choice([-1.0, 1.0], (BUCKETS, PLACES))


def _word_buckets(text: str | None, buckets: _Buckets) -> np.ndarray:
    return np.fromiter(map(buckets.__getitem__, WORD.findall(text or "")), np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of each word bucket, from the neighbours of its words in all of ``docs``.

    Partitions add up their own table, and the tables are added in a tree, so what reaches one place
    doesn't grow with the corpus.
    """

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        buckets, table = _Buckets(), np.zeros(BUCKETS * SIZE)
        for batch in by_text_size(batches):
            for text in batch["text"]:
                words = _word_buckets(text.as_py(), buckets)
                if len(words) > 1:
                    a, b = words[:-1], words[1:]
                    at = np.concatenate([(a[:, None] * SIZE + places[b]).ravel(), (b[:, None] * SIZE + places[a]).ravel()])
                    np.add.at(table, at, np.concatenate([signs[b].ravel(), signs[a].ravel()]))
        yield pa.RecordBatch.from_arrays([pa.array([table.astype(np.float32).tobytes()], pa.binary())], ["sums"])

    tables = docs.select(F.col("text").cast("string")).mapInArrow(run, "sums binary").rdd
    add = lambda a, b: (np.frombuffer(a, np.float32) + np.frombuffer(b, np.float32)).tobytes()
    none = np.zeros(BUCKETS * SIZE, np.float32).tobytes()
    sums = np.frombuffer(tables.map(lambda row: bytes(row.sums)).treeAggregate(none, add, add, 3), np.float32).reshape(BUCKETS, SIZE)
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    places, signs = _index_vectors()
    np.add.at(vectors, (np.arange(BUCKETS)[:, None], places), signs)  # a word counts as its own neighbour, too
    return vectors


def document_vector(text: str | None, vectors: np.ndarray, buckets: _Buckets) -> np.ndarray:
    """The mean of the words' vectors and the share of repeated words; zeros for a text without words."""
    words = _word_buckets(text, buckets)
    if not len(words):
        return np.zeros(vectors.shape[1] + 1)
    repeated = np.count_nonzero(words[1:] == words[:-1]) / len(words)
    held = np.bincount(words, minlength=len(vectors)) if len(words) > len(vectors) else None
    pooled = held @ vectors / len(words) if held is not None else vectors[words].mean(axis=0)
    return np.append(pooled, repeated)


@dataclass
class Network:
    """Two layers: tanh, then a logit that is divided by the temperature."""

    mean: np.ndarray
    spread: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(_with_one((x - self.mean) / self.spread) @ self.inner)
        return hidden, _with_one(hidden) @ self.outer

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x)[1] / self.temperature)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.clip(x, -60, 60) / 2))


def fit_network(x: np.ndarray, y: np.ndarray, steps: int = 600) -> Network:
    """Fit on four fifths of the rows (Adam on the log loss), the temperature on the rest.

    With one label only, or no rows, every score is that label's share (0.5 without rows).
    """
    random = np.random.default_rng(11)
    if len(set(y.tolist())) < 2:
        share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        outer = np.r_[np.zeros(HIDDEN), np.log(share / (1 - share))]
        width = x.shape[1] if x.ndim == 2 and x.size else SIZE + 1
        return Network(np.zeros(width), np.ones(width), np.zeros((width + 1, HIDDEN)), outer)
    kept_out = np.arange(len(y)) % 5 == 4
    if len(set(y[~kept_out].tolist())) < 2:
        kept_out[:] = False
    net = Network(x.mean(0), x.std(0) + 1e-6, random.normal(0, 0.2, (x.shape[1] + 1, HIDDEN)), random.normal(0, 0.2, HIDDEN + 1))
    inputs, labels = x[~kept_out], y[~kept_out]
    first, second = [np.zeros_like(net.inner), np.zeros_like(net.outer)], [np.zeros_like(net.inner), np.zeros_like(net.outer)]
    scaled = _with_one((inputs - net.mean) / net.spread)
    for step in range(1, steps + 1):
        hidden, logits = net.logits(inputs)
        error = (_sigmoid(logits) - labels) / len(labels)
        back = np.outer(error, net.outer[:-1]) * (1 - hidden**2)
        slopes = [scaled.T @ back + 1e-4 * net.inner, _with_one(hidden).T @ error + 1e-4 * net.outer]
        for k, (value, slope) in enumerate(zip((net.inner, net.outer), slopes)):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            value -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    if kept_out.any():
        logits, truth = net.logits(x[kept_out])[1], y[kept_out]
        choices = np.geomspace(0.25, 8, 41)
        loss = [-np.mean(np.log(np.where(truth == 1, p := _sigmoid(logits / t), 1 - p) + 1e-9)) for t in choices]
        net.temperature = float(choices[int(np.argmin(loss))])
    return net


def _with_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for batch in batches:
            made = [document_vector(t.as_py(), shared.value, buckets).tolist() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(made, pa.list_(pa.float64()))], ["label", "vector"])

    return docs.select("label", "text").mapInArrow(run, "label int, vector array<double>")


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, Network]:
    """Word vectors of all ``docs`` and a network fitted on ``labels`` (doc_id, label 0 or 1).

    At most ``training_rows`` labels are used, those with the smallest hash of their id.
    """
    vectors = word_vectors(docs)
    known = labels.where("label in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "label").limit(training_rows)
    rows = _with_vectors(docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id"), vectors).collect()
    rows.sort(key=lambda r: (r.vector, r.label))  # the same order however the tasks ended
    np.random.default_rng(3).shuffle(rows)
    x = np.array([r.vector for r in rows]).reshape(len(rows), SIZE + 1)
    return vectors, fit_network(x, np.array([r.label for r in rows], float))


def score(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """Add ``score`` (0 to 1) for the column ``text``; a null text scores as an empty one.

    Every row stays, with its columns; one named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (table, net), buckets = shared.value, _Buckets()
        for batch in by_text_size(batches):
            x = np.array([document_vector(t.as_py(), table, buckets) for t in batch["text"]])
            yield with_columns(batch, {"score": pa.array(net.scores(x))})

    docs = docs.withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(run, with_fields(docs.schema, StructType([StructField("score", DoubleType())])))
