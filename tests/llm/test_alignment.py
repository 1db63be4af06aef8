"""Token groups and link counts of two public tokenizers against a plain version."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
import tokenizers

from marquee.llm import alignment
from tests.llm.helpers import documents

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def plain_groups(texts: list[str | None]) -> list[list[tuple[list[int], list[int]]]]:
    one = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], FILES[1]))
    letters, out = alignment.byte_letters(), []
    for text in texts:
        groups, whole = [], f" {text}".encode()
        a = one.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        sides = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in a], [
            (i, bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode()) for i in b
        ]
        if text and all(b"".join(t for _, t in side) == whole for side in sides):
            ends = [[sum(len(t) for _, t in side[: k + 1]) for k in range(len(side))] for side in sides]
            start = [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                stop = [e.index(end) + 1 for e in ends]
                groups.append(tuple([i for i, _ in side[x:y]] for side, x, y in zip(sides, start, stop)))
                start = stop
        out.append(groups)
    return out


def test_groups_and_links_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 300)  # so that there are many blocks
    chance = random.Random(6)
    parts = ["the house", " of", "Übermäßig", "niño ", "12345", "  ", "\n", "語学", "👍🏽", "<|endoftext|>", "<s>", "á", "====", "x" * 9, ", ", "\t", "é", "ing"]
    texts: list[str | None] = ["".join(chance.choice(parts) for _ in range(chance.randrange(1, 30))) for _ in range(150)]
    texts += [None, "", " ", "▁", "a ▁", "=" * 3000, "the house", "the house"]
    ids = [*range(len(texts) - 3), None, 9, 9]
    models = [alignment.read_model(n) for n in FILES]
    rows = documents(spark, list(zip(ids, texts))).withColumnRenamed("source", "Links")
    rows = rows.withColumn("n_chars", rows["n_chars"])
    found = sorted(alignment.rate_links(alignment.align(rows, *models)).collect(), key=lambda r: (r.text is None, r.text or "", r.groups))
    groups = dict(zip(texts, plain_groups(texts)))
    held = Counter(pair for t in texts for pair in {(a, b) for x, y in groups[t] for a in x for b in y})
    most = {a: max(n for (c, _), n in held.items() if c == a) for a, _ in held}
    assert len(found) == len(texts) and sum(r.n_groups for r in found) > 500
    for r in found:
        links = [(a, b) for x, y in groups[r.text] for a in x for b in y]
        assert r.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups[r.text])
        assert (r.n_a, r.n_b) == tuple(sum(len(g[i]) for g in groups[r.text]) for i in (0, 1))
        assert (r.n_groups, r.n_links) == (len(groups[r.text]), len(links))
        assert (r.n_best, r.count_sum) == (sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links))


def test_no_rows(spark):
    models = [alignment.read_model(n) for n in FILES]
    assert alignment.rate_links(alignment.align(documents(spark, {}), *models)).count() == 0


def test_common_places_of_lists():
    chance = np.random.default_rng(8)
    for n, m in ((0, 5), (1, 1), (1, 900), (40, 41), (3, 5000), (700, 900)):
        one, other = (np.unique(chance.choice(np.r_[:2000, 10**6 : 10**6 + 4000], k, replace=False)) if k else np.empty(0, int) for k in (n, m))
        want = np.intersect1d(one, other, return_indices=True)[1:]
        for got in (alignment.common_ends(one, other), alignment.common_ends(other, one)[::-1]):
            assert all(np.array_equal(x, y) for x, y in zip(got, want))


def test_remembered_words_are_bounded_by_their_length():
    pieces = alignment.SentencePieces(alignment.read_model(FILES[1]))
    for i in range(8):
        pieces.encode([f"{i}" + "語" * 1_000_000])
    assert sum(map(len, pieces.numbers)) <= alignment.REMEMBERED_CHARS + 2_000_000


def test_blocks_are_rated_one_at_a_time(spark):
    models = [alignment.read_model(n) for n in FILES]
    plan = alignment.rate_links(alignment.align(documents(spark, {1: "the house"}), *models))._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "collect_list" not in plan
