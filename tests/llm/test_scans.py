"""Secret and license scans against plain Python searches. All keys and passwords are made up."""

from __future__ import annotations

import random
import re

from marquee.llm import licenses, secrets
from tests.llm.helpers import by_id, documents

KEY, HASH = "AKIA" + "Q7RT" * 4, "0123456789abcdef" * 2
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def expected_secrets(text: str) -> list[tuple[int, str, int]]:
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(s, kind, e) for s, _, kind, e in sorted(spans)]


def test_secrets_match_a_plain_search(spark):
    chance = random.Random(6)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ": ", '"', "'", " ", "\n", "é🙂", "short", "longenough99", KEY, KEY[:15], HASH, HASH[:31], "x", "=="]
    texts = dict(enumerate("".join(chance.choice(parts) for _ in range(chance.randrange(25))) for _ in range(400)))
    texts |= {900: None, 901: "", 902: f"{HASH}{HASH} token='{HASH}'", 903: "token=secret:abcdefgh", 904: KEY * 3}
    found = by_id(secrets.find(documents(spark, texts), secrets.BASE_RULES))
    for i, text in texts.items():
        assert [(s.start, s.kind, s.end) for s in found[i].secrets] == expected_secrets(text or ""), text


def test_every_row_stays_and_more_rules_only_add(spark):
    rows = [(1, "ghp_" + "a1B2" * 9), (1, "ghp_" + "a1B2" * 9), (None, f"password={HASH}"), (2, "-----BEGIN RSA PRIVATE KEY-----")]
    docs = documents(spark, rows).withColumnRenamed("source", "secrets")
    found = secrets.find(docs).collect()
    assert sorted(s.kind for r in found for s in r.secrets) == ["assign", "code_host", "code_host", "hex", "private_key"]
    assert len(found) == 4 and secrets.find(documents(spark, {})).count() == 0


def test_trigram_queries_come_from_the_patterns():
    assert secrets.trigram_query("AKIA[A-Z0-9]{12,}") == [[{"aki", "kia"}]]
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    words = secrets.trigram_query(secrets.BASE_RULES[0].pattern)
    assert len(words) == 1 and {"tok", "oke", "ken"} in words[0] and {"api", "pi_", "i_k", "_ke", "key"} in words[0]


def test_redaction(spark):
    text = f"a password={HASH} b {KEY}é"
    found = secrets.find(documents(spark, {1: text, 2: "clean", 3: None}))
    texts = {r.doc_id: r.t for r in found.select("doc_id", secrets.redacted(found["text"], found["secrets"]).alias("t")).collect()}
    assert texts == {1: "a [assign] b [access]é", 2: "clean", 3: None}


def test_license_phrases_match_a_plain_search(spark):
    chance = random.Random(7)
    parts = "under the MIT license apache License version 2 cc by NC é x1 , - \n".split(" ") + ["Under the MIT License.", "Apache License, Version 2.0", "CC BY-NC 4.0"]
    texts = dict(enumerate(" ".join(chance.choice(parts) for _ in range(chance.randrange(30))) for _ in range(300))) | {900: None, 901: "", 902: "mit"}
    found = by_id(licenses.scan(documents(spark, texts)))
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    for i, text in texts.items():
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places, labels = [], set()
        for phrase, label in licenses.PHRASES.items():
            own = phrase.split()
            here = [k for k in range(len(words)) if words[k : k + len(own)] == own]
            places += here
            labels |= {label} if here else set()
        r = found[i]
        assert (r.n_words, r.n_places, r.first_word, r.last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))
        assert r.phrase_labels == sorted(labels) and labels <= set(r.labels) and 0 <= r.score <= 1


def test_altered_notice_is_found_and_repeated_rows_stay(spark):
    notice = "Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software and its associated documentation files"
    rows = licenses.scan(documents(spark, [(1, notice), (1, notice), (2, "nothing here at all")])).collect()
    assert [(r.doc_id, r.labels, r.n_places) for r in sorted(rows, key=lambda r: r.doc_id)] == [(1, ["mit"], 0), (1, ["mit"], 0), (2, [], 0)]
    assert licenses.scan(documents(spark, {})).count() == 0


def test_notices_that_differ_by_a_word_are_told_apart(spark):
    gpl, lgpl = (next(n for n, label in licenses.NOTICES.items() if label == wanted) for wanted in ("gpl", "lgpl"))
    altered = lgpl.replace("as published", "as it was published")
    texts = {1: f"Use it {gpl}.", 2: f"Use it {lgpl}.", 3: f"{gpl} or {'some other words ' * 9} {lgpl}", 4: altered, 5: gpl.replace("gnu", "new")}
    found = by_id(licenses.scan(documents(spark, texts)))
    assert {i: r.labels for i, r in found.items()} == {1: ["gpl"], 2: ["lgpl"], 3: ["gpl", "lgpl"], 4: ["lgpl"], 5: []}
