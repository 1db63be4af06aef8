"""The jobs over the shared tables: each applies one operator of this package to its whole table.

``data_dir`` holds the tables as Parquet. Long results (token ids, whole texts) are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    alignment, bpe, fingerprints, licenses, middles, near_duplicates, neighbours, packing, pages, quality, repeats, secrets, text_rules,
)
from marquee.llm.batches import documents

#: Documents that score at least this count as good.
LEAST_QUALITY = 0.7
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as SHA-256 digests."""
    vocabulary = bpe.read_vocabulary("byte_bpe_50k.json", tokenizer_dir)
    coded = bpe.encode(documents(spark, data_dir).select("doc_id", "text"), vocabulary).drop("text")
    return bpe.decode(coded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, tokenized and packed into sequences of 4096 tokens."""
    vocabulary = bpe.read_vocabulary("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.tokenized_pieces(documents(spark, data_dir), vocabulary, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document (or place) has already."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "text", "removed")


def _listed(spans: Column) -> Column:
    places = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(places, ",")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base rules, and the places of all."""
    found = secrets.find(documents(spark, data_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["rank"] < len(secrets.BASE_RULES))
    return found.select(
        "doc_id",
        *(count(r.kind).alias(f"n_{r.kind}") for r in secrets.BASE_RULES),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan(documents(spark, data_dir))
    return found.select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter comes from the next document."""
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = fingerprints.with_next_text(documents(spark, data_dir), ranges)
    placed = placed.withColumn("fingerprint", fingerprints.fingerprint("text"))
    placed = placed.withColumn("next_fingerprint", F.lead("fingerprint").over(fingerprints.range_order()))
    docs = fingerprints.own_rows(placed).withColumn("n_chars", F.length("text"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - quarter), F.substring("next_text", F.lit(1), quarter))
    docs = docs.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprints.fingerprint("edited"))
    return docs.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality labels to learn from; a quarter of the ids is kept out to measure the scores."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that aren't held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scored = quality.score(docs, *quality.train(docs, quality_labels(spark, data_dir)))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of each document under links of three quarters of their five-word shingles."""
    return near_duplicates.near_duplicate_classes(documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0, 10)


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = pages.extract(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def cut_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fill-in-the-middle sample of every document and the text restored from it, as SHA-256 digests."""
    samples = middles.fill_in_middle(documents(spark, data_dir).select("doc_id", "text"))
    return middles.restore(samples.drop("text")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("sample", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def judge_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats of every document, and whether the quality rules keep it."""
    return text_rules.judge(documents(spark, data_dir).select("doc_id", "text")).drop("text")


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the matches are in all of them."""
    models = [alignment.read_model(n, tokenizer_dir) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align(documents(spark, data_dir).select("doc_id", "text"), *models)
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counted = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", groups, "links")
    return alignment.rate_links(counted).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
