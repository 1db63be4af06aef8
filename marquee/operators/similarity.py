"""Duplicate and near-duplicate plot detection.

Exact duplicates group records by their cleaned plot text. Near duplicates use MinHash with
banding (locality-sensitive hashing): records whose term sets agree on every minimum hash of
one band become candidate pairs, and each candidate's exact Jaccard similarity decides
whether it is reported. With 20 bands of 5 hashes a pair of similarity 0.8 becomes a
candidate with probability above 0.999, so the miss rate stays far below 10%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BANDS = 20
ROWS_PER_BAND = 5


def duplicate_groups(plots: DataFrame) -> DataFrame:
    """(record_id, title, group_id, size) for records whose plot text occurs two or more times.

    group_id is the smallest record_id of the group. Group statistics are a partial
    aggregate, so a text that many records share is reduced before the shuffle.
    """
    groups = (
        plots.groupBy("plot")
        .agg(F.min("record_id").alias("group_id"), F.count("*").alias("size"))
        .where(F.col("size") >= 2)
    )
    return plots.select("record_id", "title", "plot").join(groups, "plot").select(
        "record_id", "title", "group_id", "size"
    )


def term_sets(terms: DataFrame) -> DataFrame:
    """(record_id, terms): the distinct terms of each record as a sorted array.

    A record's set is bounded by the length of its own text.
    """
    return terms.groupBy("record_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def minhash_bands(sets: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """(record_id, band, signature): one banded MinHash signature per record and band.

    Hash function i is xxhash64 of the term seeded with i. The minima are computed inside
    each record's own term array, so no term-level rows are shuffled; each band's ``rows``
    minima are then hashed into one signature.
    """
    n = bands * rows
    mins = F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.array_min(F.transform("terms", lambda t: F.xxhash64(t, i))),
    )
    signatures = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.struct(b.alias("band"), F.xxhash64(F.slice(F.col("mins"), b * rows + 1, rows)).alias("signature")),
    )
    return (
        sets.where(F.size("terms") > 0)
        .select("record_id", mins.alias("mins"))
        .select("record_id", F.explode(signatures).alias("s"))
        .select("record_id", "s.band", "s.signature")
    )


def similar_pairs(sets: DataFrame, min_jaccard: float = 0.8, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """(id_a, id_b, jaccard) for candidate pairs whose exact Jaccard is at least ``min_jaccard``.

    Records with equal sets are compared once, by the smallest of their ids, and paired at the end.
    """
    firsts = sets.where(F.size("terms") > 0).groupBy("terms").agg(F.min("record_id").alias("record_id"))
    members = sets.join(firsts.withColumnRenamed("record_id", "first"), "terms").select("first", "record_id")
    sig = minhash_bands(firsts, bands, rows)
    a = sig.select(F.col("record_id").alias("first_a"), "band", "signature")
    b = sig.select(F.col("record_id").alias("first_b"), "band", "signature")
    candidates = a.join(b, ["band", "signature"]).where(F.col("first_a") < F.col("first_b")).select("first_a", "first_b").distinct()
    sa = firsts.select(F.col("record_id").alias("first_a"), F.col("terms").alias("ta"))
    sb = firsts.select(F.col("record_id").alias("first_b"), F.col("terms").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    jac = inter / (F.size("ta") + F.size("tb") - inter)
    similar = candidates.join(sa, "first_a").join(sb, "first_b").select("first_a", "first_b", jac.alias("jaccard"))
    equal = firsts.select(F.col("record_id").alias("first_a"), F.col("record_id").alias("first_b"), F.lit(1.0).alias("jaccard"))
    pairs = (
        similar.where(F.col("jaccard") >= min_jaccard)
        .unionByName(equal)
        .join(members.select(F.col("first").alias("first_a"), F.col("record_id").alias("a")), "first_a")
        .join(members.select(F.col("first").alias("first_b"), F.col("record_id").alias("b")), "first_b")
        .where((F.col("first_a") != F.col("first_b")) | (F.col("a") < F.col("b")))
    )
    return pairs.select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "jaccard")
