"""The TF-IDF plot index: tokens, stems, hashed term counts, IDF and weighted postings.

The index is relational: one posting ``(record_id, title, bucket, tf, weight)`` per plot
record and hash bucket, not a vector column. Each plot record is its own document even when
titles repeat. A record's terms are counted where its tokens are, so no token is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from marquee.functions.hashing import hash_bucket, string_hash
from marquee.functions.stemming import stem, stem_column

NUM_FEATURES = 10000

# The 98 stop words removed from plot tokens before stemming, matched exactly and
# case-sensitively. The list stops at 'ours', so 'the', 'to' and 'with' are kept.
STOP_WORDS = [
    "a", "about", "above", "after", "again", "against", "all", "am", "an", "and", "any", "are",
    "aren't", "as", "at", "be", "because", "been", "before", "being", "below", "between", "both",
    "but", "by", "can't", "cannot", "could", "couldn't", "did", "didn't", "do", "does", "doesn't",
    "doing", "don't", "down", "during", "each", "few", "for", "from", "further", "had", "hadn't",
    "has", "hasn't", "have", "haven't", "having", "he", "he'd", "he'll", "he's", "her", "here",
    "here's", "hers", "herself", "him", "himself", "his", "how", "how's", "i", "i'd", "i'll", "i'm",
    "i've", "if", "in", "into", "is", "isn't", "it", "it's", "its", "itself", "let's", "me", "more",
    "most", "mustn't", "my", "myself", "no", "nor", "not", "of", "off", "on", "once", "only", "or",
    "other", "ought", "our", "ours",
]


def split_terms(text: Column) -> Column:
    """Split at every single space; trailing empty strings are removed, leading and inner kept."""
    trimmed = F.rtrim(text)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def drop_stop_words(tokens: Column, stop_words: list[str] = STOP_WORDS) -> Column:
    return F.filter(tokens, lambda t: ~t.isin(*stop_words))


def tokenize_plots(plots: DataFrame, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """(record_id, title, tokens): plot split on single spaces, stop words removed, order kept."""
    return plots.select("record_id", "title", drop_stop_words(split_terms(F.col("plot")), stop_words).alias("tokens"))


def token_counts(tokens: DataFrame) -> DataFrame:
    """(token, n): occurrences of each token in all records."""
    return tokens.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))


def stem_vocabulary(tokens: DataFrame) -> DataFrame:
    """(token, stem): every distinct token with its stem."""
    vocab = tokens.select(F.explode("tokens").alias("token")).distinct()
    return stem_column(vocab, "token", "stem")


def term_buckets(vocabulary: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """(token, stem, bucket) with the bucket of each stem."""
    return vocabulary.select("token", "stem", hash_bucket("stem", num_features).alias("bucket"))


@lru_cache(maxsize=200_000)
def _stem_hash(token: str) -> int:
    return string_hash(stem(token))


def hashed_term_counts(tokens: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """(record_id, title, bucket, tf): stemmed term counts per record and hash bucket.

    Colliding terms add up in their bucket. Each row of ``tokens`` is counted on its own, and its
    postings follow each other. Records without terms give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["tokens"].flatten().dictionary_encode()
            hashes = np.array([_stem_hash(w) for w in words.dictionary.to_pylist()], np.int64)
            rows = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(batch["tokens"]), 0))
            places = rows * num_features + hashes[words.indices] % num_features
            places, tf = np.unique(places, return_counts=True)
            row, bucket = np.divmod(places, num_features)
            columns = [batch["record_id"].take(pa.array(row)), batch["title"].take(pa.array(row)), pa.array(bucket.astype(np.int32)), pa.array(tf)]
            yield pa.RecordBatch.from_arrays(columns, ["record_id", "title", "bucket", "tf"])

    lower = tokens.select("record_id", "title", F.transform("tokens", F.lower).alias("tokens"))
    schema = StructType([*lower.schema[:2], StructField("bucket", IntegerType()), StructField("tf", LongType())])
    return lower.mapInArrow(run, schema)


def idf_table(tf: DataFrame, n_docs: Column | int) -> DataFrame:
    """(bucket, df, idf) with idf = ln((N + 1) / (df + 1)); at most ``num_features`` rows."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return (
        tf.groupBy("bucket")
        .agg(F.count("*").alias("df"))
        .select("bucket", "df", F.log((n + 1) / (F.col("df") + 1)).alias("idf"))
    )


def weighted_postings(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """(record_id, title, bucket, tf, weight = tf * idf). The IDF table has at most
    ``num_features`` rows, so it is broadcast."""
    return tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        "record_id", "title", "bucket", "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def record_norms(postings: DataFrame) -> DataFrame:
    """(record_id, title, norm): Euclidean norm of each record's weight vector."""
    return postings.groupBy("record_id", "title").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
