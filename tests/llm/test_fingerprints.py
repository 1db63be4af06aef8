"""Fingerprints: equal for equal texts alone, close after small edits, next documents by id."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import fingerprints
from tests.llm.helpers import by_id, documents


def test_equal_texts_and_no_others_have_equal_fingerprints(spark):
    chance = random.Random(8)
    texts = ["".join(chance.choice(["a", "b", " ", "\n", "\n\n", "word "]) for _ in range(chance.randrange(12))) for _ in range(500)] + [""]
    rows = documents(spark, list(enumerate(texts))).select("text", fingerprints.fingerprint("text").alias("print")).distinct().collect()
    assert len({r.print for r in rows}) == len(rows) == len(set(texts))
    null = documents(spark, {1: None, 2: ""}).select(fingerprints.fingerprint("text")).distinct()
    assert null.count() == 1


def test_an_edit_touches_few_passages_and_its_own_sections(spark):
    lines = [f"line {i} has some seven words here" for i in range(200)]
    edited = [*lines[:100], "another line", *lines[100:]]
    rows = spark.createDataFrame([("\n".join(lines), "\n".join(edited), "\n".join(reversed(lines)))], "a string, b string, c string")
    prints = rows.select(*(fingerprints.fingerprint(c).alias(c) for c in "abc"))
    r = prints.select(fingerprints.likeness("a", "b").alias("near"), fingerprints.changed_sections(F.col("b"), F.col("a")).alias("changed")).first()
    assert r.near > 0.98 and 1 <= len(r.changed) <= 2


@pytest.mark.parametrize("ranges", [1, 3, 50])
def test_next_text_follows_the_ids_around(spark, ranges):
    ids = random.Random(9).sample(range(10**12), 60)
    placed = fingerprints.own_rows(fingerprints.with_next_text(documents(spark, {i: f"t{i}" for i in ids}), ranges))
    order = sorted(ids)
    assert {r.doc_id: r.next_text for r in placed.collect()} == {i: f"t{j}" for i, j in zip(order, order[1:] + order[:1])}


def test_repeated_ids_single_rows_and_no_rows(spark):
    rows = fingerprints.own_rows(fingerprints.with_next_text(documents(spark, [(1, "a"), (1, "a"), (2, None), (None, "x")]), 4)).collect()
    assert len(rows) == 4
    assert by_id(fingerprints.own_rows(fingerprints.with_next_text(documents(spark, {5: "only"}), 4)))[5].next_text == "only"
    assert fingerprints.with_next_text(documents(spark, {}), 4).count() == 0
