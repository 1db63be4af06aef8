"""Fill-in-the-middle samples against a plain version, and their way back to the text."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from marquee.llm import middles
from tests.llm.helpers import by_id, documents

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id: int | None, text: str, unit: str) -> tuple:
    units = WORD.findall(text) if unit == "words" else list(text)
    h = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if h4 % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", ["words", "characters"])
def test_samples_match_a_plain_version(spark, unit):
    chance = random.Random(3)
    letters = "abc  \n\t\r\x0b\x0c \u0085 éß語𝒳👍́<>PSM"
    texts = {i: "".join(chance.choice(letters) for _ in range(chance.randrange(40))) for i in range(300)}
    texts |= {1000: "", 1001: "  ", 1002: "a <M> b", 1003: "word", 1004: "語 " * 20_000, -5: "a b c", 1005: "<P", 1006: "x  "}
    rows = [*texts.items(), (None, "one two three"), (None, "four"), (7, texts[7])]
    found = middles.restore(middles.fill_in_middle(documents(spark, rows).withColumnRenamed("source", "Form"), unit)).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.sample) == expected(r.doc_id, r.text, unit)
        assert r.restored == r.text


def test_null_texts_and_no_rows(spark):
    found = by_id(middles.restore(middles.fill_in_middle(documents(spark, {1: None}))))
    assert (found[1].n_units, found[1].form, found[1].sample, found[1].restored) == (0, "plain", "", "")
    assert middles.fill_in_middle(documents(spark, {})).count() == 0
    with pytest.raises(ValueError):
        middles.fill_in_middle(documents(spark, {}), "lines")


def test_places_convert_both_ways():
    text = "aé語𝒳b" * 50
    points = middles.CodePoints(np.frombuffer(text.encode(), np.uint8))
    ends = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert points.of_bytes(ends).tolist() == list(range(len(text) + 1))
    assert points.to_bytes(np.arange(len(text) + 1)).tolist() == ends.tolist()
