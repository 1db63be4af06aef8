"""Plot index and search on three hand-made plot records (made up for the tests)."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.functions.hashing import hash_bucket
from marquee.functions.stemming import stem
from pyspark.sql import functions as F
from marquee.operators import text_index as ti

PLOTS = [
    (1, "Iron Comet", " rebels fight a war  in the stars.  by: kim "),
    (2, "Night Harbor", " the war of wars  by: lee "),
    (3, "Lone Dune", " the rider  by: kim"),
]


def java_hash(s: str) -> int:
    """String.hashCode over UTF-16 code units, written out directly."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def index(spark):
    plots = spark.createDataFrame(PLOTS, "record_id long, title string, plot string")
    tokens = ti.tokenize_plots(plots)
    tf = ti.hashed_term_counts(tokens)
    idf = ti.idf_table(tf, plots.count())
    return tokens, tf, idf, ti.weighted_postings(tf, idf)


def test_tokens_keep_empty_and_punctuation(spark):
    tokens, _, _, _ = index(spark)
    got = {r.record_id: r.tokens for r in tokens.collect()}
    assert got[1] == ["", "rebels", "fight", "war", "", "the", "stars.", "", "by:", "kim"]
    assert got[3] == ["", "the", "rider", "", "by:", "kim"]


def test_golden_stems():
    cases = {
        "caresses": "caress", "ponies": "poni", "hopping": "hop", "happy": "happi", "relational": "relat",
        "stars": "star", "force": "forc", "empire": "empir", "rebels": "rebel", "rider": "rider",
        "feed": "fe", "agreed": "agr", "crying": "crying", "snowing": "snowe", "boxed": "boxe", "element": "elem",
    }
    assert {w: stem(w) for w in cases} == cases


def test_bucket_examples(spark):
    words = ["", "war", "jedi", "núñez", "polygenelubricants", "Aa", "BB"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: r.b for r in df.select("w", hash_bucket("w").alias("b")).collect()}
    assert got == {"": 0, "war": 7480, "jedi": 8112, "núñez": 9914, "polygenelubricants": 6352, "Aa": 2112, "BB": 2112}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_bucket_matches_jvm_hash(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.b for r in df.select(hash_bucket("w").alias("b")).collect()]
    assert got == [java_hash(w) % 10000 for w in words]


def test_idf_formula(spark):
    _, _, idf, _ = index(spark)
    by_df = {r.df: r.idf for r in idf.collect()}
    assert math.isclose(by_df[1], math.log(2))
    assert math.isclose(by_df[2], math.log(4 / 3))
    assert by_df[3] == 0.0


def test_only_trailing_spaces_end_a_text(spark):
    texts = spark.createDataFrame([("foo  \r",), (" a  b  ",), ("",)], "t string")
    assert [r.w for r in texts.select(ti.split_terms(F.col("t")).alias("w")).collect()] == [["foo", "", "\r"], ["", "a", "", "b"], []]


def test_terms_are_counted_without_a_shuffle(spark):
    tokens = spark.createDataFrame([(1, "A", ["wars", "war", "", "Aa", "BB"]), (2, "B", []), (3, "C", None)], "record_id long, title string, tokens array<string>")
    counts = ti.hashed_term_counts(tokens)
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {(r.record_id, r.bucket): r.tf for r in counts.collect()} == {(1, 0): 1, (1, 7480): 2, (1, 3104): 1, (1, 3136): 1}


def test_occurrences_are_counted_per_token(spark):
    tokens = spark.createDataFrame([(1, "A", ["war", "war", "hope"]), (2, "B", ["war"])], "record_id long, title string, tokens array<string>")
    assert {tuple(r) for r in ti.token_counts(tokens).collect()} == {("war", 3), ("hope", 1)}
