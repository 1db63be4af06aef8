"""Near-duplicate classes and repeated passages against brute force."""

from __future__ import annotations

import random
import re

from marquee.llm import near_duplicates, repeats
from marquee.operators.components import connected_components
from tests.llm.helpers import by_id, documents


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_classes(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingle_set(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if label[a] < label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[b] = label[a]
                    changed = True
                elif label[b] < label[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b]
                    changed = True
    return label


def test_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 12)  # so that a group spans several blocks
    chance = random.Random(10)
    word = lambda: chance.choice("abcdefgh") + str(chance.randrange(60))
    passage, texts = [word() for _ in range(30)], {}
    for family in range(14):
        base = [word() for _ in range(chance.randrange(3, 90))]
        for _ in range(chance.choice([1, 2, 5, 40])):
            copy = [word() if chance.random() < chance.choice([0, 0.01, 0.04]) else w for w in base]
            texts[len(texts) * 7 % 1009] = " ".join(copy + (passage if family % 3 == 0 else []))
    texts |= {2001: None, 2002: "", 2003: " \n", 2004: "One two", 2005: "one\ttwo ", 2006: "two one", 2007: "é É", 2008: "É é"}
    found = by_id(near_duplicates.near_duplicate_classes(documents(spark, texts)))
    assert {i: r.component_id for i, r in found.items()} == expected_classes(texts)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(shingle_set(t)) for i, t in texts.items()}


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (3, "A b c d e f"), (None, "a b c d e f")]
    found = near_duplicates.near_duplicate_classes(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (4, 3), (4, 3)]
    assert near_duplicates.near_duplicate_classes(documents(spark, {})).count() == 0


def test_components_of_a_long_chain(spark):
    order = random.Random(11).sample(range(600), 600)
    edges = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (901, 900), (950, 950), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == dict.fromkeys(range(600), 0) | {900: 900, 901: 900}


PASSAGE = " ".join(f"shared{i}" + "." * (i % 9 == 8) for i in range(60)) + "."


def test_later_copies_of_a_passage_go(spark):
    texts = {
        1: f"Own start. {PASSAGE} Own end.",
        2: f"Other start.\n{PASSAGE.upper()}\nOther end of it.",
        3: "A short line.\nOwn words only.",
        4: "A short line.\nOther words only.",
        5: PASSAGE,
        6: None,
        7: "",
        8: f"{PASSAGE}\n\nAgain: \n{PASSAGE}",
    }
    found = by_id(repeats.remove_repeats(documents(spark, texts).withColumnRenamed("source", "Removed")))
    assert found[1].text == texts[1] and found[3].text == texts[3] and found[4].text == texts[4]
    assert found[2].text == "Other start.\nOther end of it."
    assert found[5].text == "" and found[8].text.split() == ["Again:"]
    assert found[6].text is None and found[7].text == ""
    for i, r in found.items():  # what is left and what was removed make up the original
        left, at = "", 0
        for place in r.removed:
            left, at = left + texts[i][at : place.start], place.end
        assert not r.removed or left + texts[i][at:] == r.text
    assert repeats.remove_repeats(documents(spark, {})).count() == 0


def test_repeated_lines_go_however_short(spark):
    notice = "Share  this page with friends."
    long = " ".join(f"long{i}" for i in range(40))
    texts = {
        1: f"{notice}\nOwn words of one.\nBye now",
        2: f"First words of two.\n{notice.upper()} \nOwn {long} two.\nBye now",
        3: f"x\n{notice}\n{notice}\nOther {long} three.\nshare this page with friends.",
        4: f"{notice}",
        5: "\n\n",
    }
    found = by_id(repeats.remove_repeats(documents(spark, texts)))
    assert {i: r.text for i, r in found.items()} == {
        1: texts[1], 2: f"First words of two.\nOwn {long} two.\nBye now", 3: "x\nOther three.\n", 4: "", 5: "\n\n",
    }
    for i, r in found.items():
        assert repeats._without(texts[i], [(p.start, p.end) for p in r.removed]) == r.text


def test_places_of_two_removals_join():
    chance = random.Random(16)
    for _ in range(300):
        text = [*range(40)]
        cuts = lambda n: [(a, b) for a, b in zip(*[iter(sorted(chance.sample(range(n + 1), 2 * min(3, n // 4))))] * 2)]
        first = cuts(len(text))
        left = [x for x in text if not any(a <= x < b for a, b in first)]
        then = cuts(len(left))
        gone = set(text) - {x for i, x in enumerate(left) if not any(a <= i < b for a, b in then)}
        joined = repeats.joined_places(first, then)
        assert {x for a, b in joined for x in range(a, b)} == gone and sum(b - a for a, b in joined) == len(gone)


def test_repeated_rows_stay(spark):
    found = repeats.remove_repeats(documents(spark, [(1, PASSAGE), (1, PASSAGE), (None, "x")])).collect()
    assert sorted(r.text for r in found) == sorted([PASSAGE, PASSAGE, "x"])


def test_passages_set_into_running_text_go(spark):
    own = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long = own("long", 40)  # a single sentence, so no whole sentence recurs
    texts = {
        1: f"Own start. {PASSAGE} Own end. {long}",
        2: f"{own('a', 9)} {PASSAGE[:-1]} {own('b', 9)}",
        3: f"{own('c', 9)} {long} {own('d', 9)}",
        4: f"{own('e', 9)} {own('long', 24)} {own('f', 9)}",
        5: " ".join(["again"] * 90),
    }
    found = {i: r.text for i, r in by_id(repeats.remove_repeats(documents(spark, texts))).items()}
    assert found[1] == texts[1] and found[4] == texts[4]
    assert found[2] == f"{own('a', 9)} shared59 {own('b', 9)}"  # without its full stop, the last word differs
    assert found[3] == f"{own('c', 9)} {own('d', 9)}"
    assert found[5].split() == ["again"] * 25


def test_removed_words_match_brute_force(spark):
    chance, least = random.Random(14), 12
    passages = [[f"w{chance.randrange(50)}" for _ in range(chance.randrange(8, 40))] for _ in range(12)]
    texts = {}
    for i in range(60):
        words = []
        for _ in range(chance.randrange(5)):
            passage = chance.choice(passages)
            words += [f"own{chance.randrange(10**6)}" for _ in range(chance.randrange(6))] + passage[chance.randrange(5) :]
        texts[i] = " ".join(words)
    seen, expected = {}, {}
    for i, text in texts.items():
        words = text.split()
        gone = set()
        for at in range(len(words) - least + 1):
            doc, first = seen.setdefault(tuple(words[at : at + least]), (i, at))
            gone |= set(range(max(at, first + least) if doc == i and first != at else at, at + least)) if (doc, first) != (i, at) else set()
        expected[i] = [w for at, w in enumerate(words) if at not in gone]
    found = by_id(repeats.remove_repeats(documents(spark, texts), least))
    assert {i: r.text.split() for i, r in found.items()} == expected
    assert sum(map(len, expected.values())) < 0.7 * sum(len(t.split()) for t in texts.values())


def test_passages_in_scripts_without_spaces_go(spark):
    chance = random.Random(15)
    letters = lambda first, n: "".join(chr(first + chance.randrange(40)) for _ in range(n))
    chinese, thai, short = letters(0x4E00, 60), letters(0x0E01, 120), letters(0x0E01, 60)
    texts = {1: f"{chinese}。{thai} {short}", 2: f"一二三{chinese}四五六", 3: f"one {thai} two", 4: f"one {short} two"}
    found = {i: r.text for i, r in by_id(repeats.remove_repeats(documents(spark, texts))).items()}
    assert found == {1: texts[1], 2: "一二三四五六", 3: "one two", 4: texts[4]}


def test_different_texts_under_one_id_or_none(spark):
    own = " ".join(f"own{i}" for i in range(80))
    rows = [(1, PASSAGE), (5, f"Start. {PASSAGE} End."), (5, own), (None, own.replace("own", "other")), (None, f"{own.replace('own', 'third')}")]
    found = repeats.remove_repeats(documents(spark, rows)).collect()
    assert sorted(r.text for r in found) == sorted([PASSAGE, "Start. End.", own, rows[3][1], rows[4][1]])
