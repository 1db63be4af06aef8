"""Byte-level BPE against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import bpe
from tests.llm.helpers import by_id, documents

TEXTS = [
    None, "", " ", "It's a  test\n\n of 12³ words. ", "<|endoftext|> inside <|endoftext|>", "aaaaaaaaaaa aaaa", "a\x1cb\x85c　d e", "naïve café – 漢字 🙂‍👩",
    "\x00\x01 �", "----====----", "ab" * 4000,
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_vocabulary("byte_bpe_50k.json")


def test_same_ids_and_texts_as_the_library(vocabulary):
    chance = random.Random(3)
    texts = TEXTS + ["".join(chance.choice(" \n\t'abestlé1٣!<|>\x1f​漢") for _ in range(30)) for _ in range(800)]
    texts += [chance.choice("ab-=*") * chance.randrange(80) for _ in range(100)]
    library, own = Tokenizer.from_str(vocabulary), bpe.BytePairCoder(vocabulary)
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [x.tolist() for x in own.encode(texts)] == expected
    cut = [ids[:-1] for ids in expected]  # may end within a character
    assert [own.decode(np.array(ids, int)) for ids in cut] == [library.decode(ids, skip_special_tokens=False) for ids in cut]


def test_round_trip_keeps_rows_and_replaces_clashing_columns(spark, vocabulary):
    docs = documents(spark, list(enumerate(TEXTS)) + [(1, ""), (None, "no id")]).withColumnRenamed("source", "Token_Ids")
    coded = bpe.encode(docs, vocabulary)
    assert coded.columns == ["doc_id", "text", "lang", "n_chars", "token_ids"]
    rows = bpe.decode(coded, vocabulary).collect()
    assert len(rows) == len(TEXTS) + 2
    assert all(r.decoded == (r.text or "") for r in rows)


def test_empty_table(spark, vocabulary):
    assert bpe.decode(bpe.encode(documents(spark, {}), vocabulary), vocabulary).count() == 0


def test_vocabulary_with_merges_out_of_order_is_refused():
    letters = {c: i for i, c in enumerate(bpe._byte_letters())}
    model = {"vocab": letters | {"abc": 256, "ab": 257}, "merges": [["ab", "c"], ["a", "b"]]}
    with pytest.raises(ValueError, match="each merge"):
        bpe.BytePairCoder(__import__("json").dumps({"model": model, "added_tokens": []}))


def test_ids_come_by_id(spark, vocabulary):
    assert list(by_id(bpe.encode(documents(spark, {7: "hello"}), vocabulary))[7].token_ids) == Tokenizer.from_str(vocabulary).encode("hello").ids
