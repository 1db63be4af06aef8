"""Packed sequences: every token once, no gaps, few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import packing
from marquee.llm.bpe import read_vocabulary
from tests.llm.helpers import documents


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_vocabulary("word_bpe_49k.json")


def test_same_ids_as_the_library(vocabulary):
    chance = random.Random(4)
    texts = ["", "Words, words.. İ. ΑΣ. don't <|endoftext|>. x<|ENDOFTEXT|>", "é é, ̇. ﬁ", "a\x1cb c　d"]
    texts += ["".join(chance.choice(" \n'abestlé1٣!<|>.,.\x1f漢ÉΣİ") for _ in range(40)) for _ in range(1500)]
    expected = [e.ids for e in Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in packing.WordCoder(vocabulary).encode([t.encode() for t in texts])] == expected


def check_sequences(rows, length):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= length
    return len(sequences)


def test_documents_become_pieces(spark, vocabulary):
    texts = {1: "one two three", 2: None, 3: "", 4: "word " * 100}
    rows = packing.pack(packing.tokenized_pieces(documents(spark, [*texts.items(), (3, "")]), vocabulary, 1, 32), 32).collect()
    pieces = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        pieces[r.doc_id].append(r)
    assert [r.length for r in pieces[4]] == [32, 32, 32, 5] and [r.start for r in pieces[4]] == [0, 32, 64, 96]
    assert [r.length for r in pieces[2]] == [1] and len(pieces[3]) == 2
    ids = np.array([*Tokenizer.from_str(vocabulary).encode(texts[1], add_special_tokens=False).ids, 1], "<u4")
    assert pieces[1][0].ids_crc32 == zlib.crc32(ids.tobytes())
    assert check_sequences(rows, 32) == 4


def test_rounds_over_many_partitions_fill_sequences(spark):
    chance = random.Random(5)
    sizes = [chance.randint(1, 60) for _ in range(4000)]
    rows = [(i, 0, 0, size, 0) for i, size in enumerate(sizes)]
    packed = packing.pack(spark.createDataFrame(rows, packing.PIECES).repartition(40), 100).collect()
    assert sorted(r.doc_id for r in packed) == list(range(4000))
    assert check_sequences(packed, 100) <= 1.01 * sum(sizes) / 100 + 1


def test_items_that_cannot_share_a_sequence(spark):
    rows = [(i, 0, 0, 60, 0) for i in range(50)]
    assert check_sequences(packing.pack(spark.createDataFrame(rows, packing.PIECES).repartition(9), 100).collect(), 100) == 50


def test_empty_table(spark, vocabulary):
    assert packing.pack(packing.tokenized_pieces(documents(spark, {}), vocabulary, 1, 32), 32).count() == 0


def test_best_fit_takes_the_fullest_sequence_with_room():
    assert sorted(map(sorted, packing.best_fit([50, 60, 40, 45], 100))) == [[0, 3], [1, 2]]
