"""Quality rules against a plain version, and compression limits on made-up good and bad texts."""

from __future__ import annotations

import base64
import random
import re

from marquee.llm import text_rules
from tests.llm.helpers import by_id, documents


def counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    phrases = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, p in enumerate(phrases) if phrases.count(p) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_match_a_plain_version(spark):
    chance = random.Random(4)
    texts = {i: "".join(chance.choice(["a", "b", "é", " ", " ", "\n", "#", "語", "\x0b", " ", "<"]) for _ in range(chance.randrange(160))) for i in range(200)}
    texts |= {1000: "", 1001: " \n\n ", 1002: "a b c d e " * 3, 1003: "a b c d e", 1004: "same\nsame\n \n \nsame"}
    rows = [*texts.items(), (7, texts[7]), (None, "no id")]
    found = text_rules.judge(documents(spark, rows).withColumnRenamed("source", "KEPT")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(r.text)
        assert not (r.base_failed and r.kept)


def test_compression_tells_prose_from_repetition_and_noise(spark):
    chance = random.Random(5)
    stems = ["".join(chance.choice("aeioulnrstdm") for _ in range(chance.randrange(2, 9))) for _ in range(3000)]
    common = [1 / (i + 3) for i in range(len(stems))]
    prose = lambda n: " ".join(w + chance.choice(["", "", "", ",", "."]) for w in chance.choices(stems, common, k=n))
    noise = lambda n: base64.b64encode(chance.randbytes(n)).decode()
    counted = lambda n: " ".join(f"row {i} is empty," for i in range(n))  # no phrase recurs word for word
    texts = {1: prose(60), 2: prose(400), 3: prose(6000), 4: noise(3000) + " a" * 12, 5: counted(800), 6: prose(1500) + counted(2000), 7: None}
    texts[4] = " ".join(texts[4][i : i + 40] for i in range(0, len(texts[4]), 40))
    found = by_id(text_rules.judge(documents(spark, texts)))
    assert {i: r.kept for i, r in found.items()} == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False, 7: False}
    assert [i for i, r in found.items() if r.base_failed] == [7]
    assert text_rules.judge(documents(spark, {})).count() == 0
