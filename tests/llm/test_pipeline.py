"""The corpus pipeline on a small corpus that the test builds; the key in it is made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.helpers import documents

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    chance = random.Random(14)
    word = lambda: "".join(chance.choice("aeioulnrst") for _ in range(chance.randrange(1, 9)))
    passage = " ".join(word() for _ in range(60)) + "."
    texts = {i: "\n".join(" ".join(word() for _ in range(30)) + "." for _ in range(4)) for i in range(120)}
    texts |= {i: " $$$ ".join(word() for _ in range(60)) for i in range(200, 260)}  # junk
    texts |= {300: texts[5] + " end", 301: texts[5]}  # copies
    texts |= {i: f"{texts[i]}\n{passage}" for i in (20, 21)}
    texts |= {30: texts[30] + " password=" + "a1B2" * 4}
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in texts if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, passage


def test_each_stage_takes_effect(spark, corpus):
    folder, texts, passage = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == COLUMNS
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    good = set(range(120)) | {300, 301}
    assert kept["quality classifier"].keys() == good
    assert kept["near duplicates"].keys() == set(range(120))
    assert passage in kept["repeated passages"][20] and passage not in kept["repeated passages"][21]
    assert kept["secrets"][30].endswith("[assign]") and kept["secrets"][40] == texts[40]


def test_run_packs_what_is_left(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus[0]).collect()
    assert {r.doc_id for r in rows} == set(range(120)) and all(r.offset + r.length <= 4096 for r in rows)


def test_own_columns_nulls_and_repeated_rows_pass(spark, corpus, tmp_path):
    """Columns named like those that steps add keep their values; a table needs no column but id and text."""
    folder, texts, _ = corpus
    rows = [(i, texts[i], f"own {i}", "mine") for i in range(60)] + [(0, texts[0], "own 0", "mine"), (None, texts[70], "none", "mine"), (900, None, "null", "mine"), (901, "", "empty", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, secrets string")
    for table in (docs, docs.limit(0)):
        left = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, folder)
            assert left.columns == docs.columns
        kept = left.collect()
        assert all(r.secrets == "mine" and r.score == (f"own {r.doc_id}" if r.doc_id is not None and r.doc_id < 900 else r.score) for r in kept)
        assert {r.doc_id for r in kept} >= (set(range(60)) if table is docs else set())
        assert corpus_pipeline.STAGES[-1][1](spark, left, folder).count() >= len(kept)
