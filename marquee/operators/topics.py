"""Topic clustering of plots with latent Dirichlet allocation, fitted by expectation-maximization.

Documents are the hashed term counts of the plot index: a record's (bucket, count) pairs
become one sparse vector whose indices are the buckets themselves, so feature numbers are
stable from run to run and topics can be described by bucket directly.

The model is a small table, the weight of each bucket in each topic. It goes to every task; in a
round, tasks split the terms of their plots among the topics, and only sums per bucket are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.text_index import NUM_FEATURES

TOPICS = 10
SEED = 7
MAX_ITER = 20

#: Times that a plot's topic mixture is brought in line with the topics of its terms, in each round.
MIXTURE_STEPS = 5
#: Plots whose terms a task splits at a time.
TOGETHER = 1000
#: Shares are added up as whole multiples of 1 / UNIT, so that their order doesn't change a sum.
UNIT = 1 << 20


def bucket_vectors(tf: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """(record_id, title, features): each record's bucket counts as a sparse vector.

    The bucket numbers are a fixed vocabulary for MLlib's own count vectorizer, so place i of a
    vector is bucket i. A record's entries are bounded by its own terms.
    """
    repeated = F.array_repeat(F.col("bucket").cast("string"), F.col("tf").cast("int"))
    names = tf.groupBy("record_id", "title").agg(F.flatten(F.collect_list(repeated)).alias("names"))
    counter = CountVectorizerModel.from_vocabulary([str(i) for i in range(num_features)], "names", "features")
    return counter.transform(names).select("record_id", "title", "features")


def _split_terms(features: pa.StructArray, model: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The topic mixture of each plot; the buckets of all terms, and how often each occurs by topic.

    ``model`` has a row per bucket. Mixtures start even, so equal plots get equal ones.
    """
    indices, counts = features.field("indices"), features.field("values").flatten().to_numpy()
    sizes = np.diff(indices.offsets.to_numpy())
    buckets, starts = indices.flatten().to_numpy(), np.cumsum(sizes) - sizes
    topics = model.shape[1]
    mixture = np.ones((len(sizes), topics))
    for _ in range(MIXTURE_STEPS):
        shares = np.repeat(mixture, sizes, axis=0) * model[buckets]
        shares *= (counts / shares.sum(axis=1))[:, None]
        mixture = np.add.reduceat(shares, starts, axis=0) + 50 / topics
    return mixture, buckets, shares


def _some(vectors: DataFrame, *columns: str) -> DataFrame:
    return vectors.select(*columns, F.unwrap_udt("features").alias("features")).where(F.size("features.indices") > 0)


def fit_topics(vectors: DataFrame, k: int = TOPICS, seed: int = SEED, max_iter: int = MAX_ITER) -> np.ndarray:
    """Fit LDA on a ``features`` vector column: the weight of each bucket (row) in each of ``k`` topics.

    The priors are the usual ones of expectation-maximization, 50 / k + 1 for mixtures and 1.1 for terms;
    they spread plots over the topics although a few very common terms dominate the text.
    """
    first = vectors.select("features").first()
    model = np.random.default_rng(seed).exponential(size=(len(first["features"]) if first else NUM_FEATURES, k)) + 0.1
    model /= model.sum(axis=0)
    for _ in range(max_iter):
        shared = vectors.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shared.value.shape)
            for batch in batches:
                for at in range(0, batch.num_rows, TOGETHER):
                    _, buckets, shares = _split_terms(batch["features"].slice(at, TOGETHER), shared.value)
                    for topic, share in enumerate(np.rint(shares * UNIT).T):
                        total[:, topic] += np.bincount(buckets, share, len(total))
            seen = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[seen].astype(np.int64).T)], ["bucket", *names])

        names = [f"topic_{i}" for i in range(k)]
        parts = _some(vectors).mapInArrow(run, ", ".join(f"{c} long" for c in ["bucket", *names]))
        sums = parts.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
        model = np.full(model.shape, 0.1)
        model[sums["bucket"].to_numpy()] += np.column_stack([sums[c].to_numpy() for c in names]) / UNIT
        model /= model.sum(axis=0)
        shared.destroy()
    return model


def dominant_topics(model: np.ndarray, vectors: DataFrame) -> DataFrame:
    """(record_id, title, cluster): the topic of largest weight, ties to the lower number."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                topic = _split_terms(part["features"], shared.value)[0].argmax(axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part["record_id"], part["title"], pa.array(topic)], ["record_id", "title", "cluster"])

    return _some(vectors, "record_id", "title").mapInArrow(run, "record_id long, title string, cluster int")


def topic_terms(model: np.ndarray, bucket_terms: DataFrame, n: int = 10) -> DataFrame:
    """(topic, rank, bucket, term, weight): each topic's ``n`` heaviest buckets and a
    representative term (the most frequent stem of that bucket)."""
    best = np.argsort(-model, axis=0, kind="stable")[:n]
    rows = [(t, i + 1, int(b), float(model[b, t])) for t in range(model.shape[1]) for i, b in enumerate(best[:, t])]
    topics = bucket_terms.sparkSession.createDataFrame(rows, "topic int, rank int, bucket int, weight double")
    return topics.join(bucket_terms, "bucket", "left").select("topic", "rank", "bucket", "term", "weight")
