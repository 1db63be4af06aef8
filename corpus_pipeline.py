"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept and is stored before the next begins. The first
four return documents with the columns they got; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, near_duplicates, packing, quality, repeats, secrets
from marquee.llm.batches import documents, sent_if_few, stored
from marquee.llm.queries import END_OF_DOCUMENT, LEAST_QUALITY, SEQUENCE_TOKENS, quality_labels


def _apart(docs: DataFrame) -> DataFrame:
    """The id and text of each document, with its other columns where no step can replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(0).alias("__")).alias("__others"))


def _together(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the number of characters brought up to date if there is one."""

    def column(name: str) -> Column:
        if name in ("doc_id", "text"):
            return F.col(name)
        same = F.col("__others")[name]
        return (F.length("text").cast(docs.schema[name].dataType) if name == "n_chars" else same).alias(name)

    return found.select(*map(column, docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality.score(_apart(docs), *quality.train(docs, quality_labels(spark, data_dir)))
    return _together(scored.where(F.col("score") >= LEAST_QUALITY), docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id."""
    classes = stored(near_duplicates.near_duplicate_classes(docs), "near-duplicate-classes")
    others = classes.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(sent_if_few(others), "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages out that an earlier document has; a document that had nothing else becomes empty."""
    return _together(repeats.remove_repeats(_apart(docs)), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens by their kind in brackets."""
    found = secrets.find(_apart(docs))
    return _together(found.withColumn("text", secrets.redacted(F.col("text"), F.col("secrets"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    vocabulary = bpe.read_vocabulary("word_bpe_49k.json")
    return packing.pack(packing.tokenized_pieces(docs, vocabulary, END_OF_DOCUMENT, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", remove_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored as Parquet and read again."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
