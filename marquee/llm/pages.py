"""Main text of web pages: a recurrent network labels every block of a page as article or not.

A page is read as its sequence of text blocks. A bidirectional LSTM sees, for each block, the path of
tags and class names above it and its hashed words, and so judges a block by all that stands before and after.
It is trained on page layouts generated here, whose blocks are known to be article text or not.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.llm.batches import by_text_size, with_columns, with_fields

#: Buckets for the names above a block, for each name with the one above it, and for the block's words.
NAMES, STEPS, WORDS = 160, 96, 64
#: Cells of each direction.
CELLS = 16
#: Generated pages and passes over them in training.
LAYOUTS, PASSES = 1500, 8
#: Blocks labelled together, those that fill up shorter pages included.
LABELLED_TOGETHER = 8192

WIDTH = NAMES + STEPS + WORDS + 2

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|</?[a-zA-Z][^>]*\Z", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements without an end tag; elements whose content is no text of the page; elements inside a line.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_UNSEEN = frozenset("script style template noscript title textarea iframe svg object".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that end with the next of their kind.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that an open one of the same kind outside of them doesn't close.
_SCOPES = frozenset("ul ol dl table article section aside nav div body main header footer form".split())


def blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """Each text block in page order: names above it, its text, and the share of it that is links.

    Names are tags and the words of class, id and role. White space is folded, character references
    are decoded. Tags that are never closed or opened do no harm.
    """
    found, stack, text, linked, at = [], [("html", ())], [], 0, 0

    def close() -> None:
        nonlocal text, linked
        raw = html.unescape("".join(text))
        if words := raw.split():
            names = dict.fromkeys(n for tag, more in stack if tag not in _INLINE for n in (tag, *more))
            found.append((tuple(names), " ".join(words), min(1.0, linked / len(raw))))
        text, linked = [], 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        if any(tag == "a" for tag, _ in stack):
            linked += len(piece)

    while m := _TOKEN.search(page, at):
        if m.start() > at:
            add(page[at : m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close()
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in _UNSEEN:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in _VOID or m[3].endswith("/"):
            continue
        if tag in _SIBLINGS or tag not in _INLINE:
            ends = _SIBLINGS.get(tag, {"p"})
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ends:
                    del stack[i:]
                    break
                if stack[i][0] in _SCOPES:
                    break
        more = _NAME.findall(" ".join(map("".join, _NAMED.findall(m[3])))) if m[3] else ()
        stack.append((tag, tuple(map(str.lower, more))))
    if at < len(page):
        add(page[at:])
    close()
    return found


def _bucket(word: str, buckets: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % buckets


@lru_cache(maxsize=50_000)
def _names_vector(names: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(NAMES + STEPS, np.float32)
    vector[[_bucket(n, NAMES) for n in names]] = 1
    vector[[NAMES + _bucket(f"{a}>{b}", STEPS) for a, b in zip(names, names[1:])]] = 1
    return vector


@lru_cache(maxsize=200_000)
def _word_bucket(word: str) -> int:
    return _bucket(word, WORDS)


def features(page: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row per block: names above it and their order, shares of hashed words, length, links."""
    out = np.zeros((len(page), WIDTH), np.float32)
    for row, (names, text, linked) in zip(out, page):
        words = text.split(" ")
        row[: NAMES + STEPS] = _names_vector(names)
        row[NAMES + STEPS : -2] = np.bincount(np.fromiter(map(_word_bucket, words), np.int64), minlength=WORDS) / len(words)
        row[-2:] = min(np.log1p(len(words)) / 5, 1.5), linked
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class Labeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 1):
        random, width = np.random.default_rng(seed), WIDTH
        make = lambda *shape: random.normal(0, 0.15, shape).astype(np.float32)
        self.weights = [make(width, 4 * CELLS), make(CELLS, 4 * CELLS), make(4 * CELLS), make(width, 4 * CELLS), make(CELLS, 4 * CELLS), make(4 * CELLS), make(2 * CELLS + 1)]

    @staticmethod
    def _walk(x: np.ndarray, there: np.ndarray, inner: np.ndarray, back: np.ndarray, bias: np.ndarray, training: bool):
        """States of one direction, with all that led to them in training; where ``there`` is 0 (padding) a state stays as it was."""
        steps, pages = there.shape[:2]
        hidden, cell, kept = np.zeros((pages, CELLS), np.float32), np.zeros((pages, CELLS), np.float32), []
        given = x @ inner + bias
        for t in range(steps):
            gates = given[t] + hidden @ back
            i, f, o = (_sigmoid(gates[:, k * CELLS : (k + 1) * CELLS]) for k in range(3))
            g = np.tanh(gates[:, 3 * CELLS :])
            new = f * cell + i * g
            before = (hidden, cell, i, f, o, g, new) if training else ()
            cell = np.where(there[t], new, cell)
            hidden = np.where(there[t], o * np.tanh(new), hidden)
            kept.append((*before, hidden))
        return kept

    def scores(self, x: np.ndarray, there: np.ndarray, training: bool = False):
        """Probability that each block is article text; x and there are (blocks, pages, ...)."""
        a = self._walk(x, there, *self.weights[:3], training)
        b = self._walk(x[::-1], there[::-1], *self.weights[3:6], training)
        both = np.concatenate([np.stack([s[-1] for s in a]), np.stack([s[-1] for s in b])[::-1], np.ones((*there.shape[:2], 1), np.float32)], 2)
        return _sigmoid(both @ self.weights[6]), both, a, b

    def slopes(self, x: np.ndarray, there: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss."""
        scores, both, a, b = self.scores(x, there, training=True)
        error = (scores - truth) * there[:, :, 0] / there.sum()
        out = [np.tensordot(error, both, ([0, 1], [0, 1]))]
        above = error[:, :, None] * self.weights[6][:-1]
        for kept, given, mask, slope, (_, back, _) in (
            (b, x[::-1], there[::-1], above[::-1, :, CELLS:], self.weights[3:6]),
            (a, x, there, above[:, :, :CELLS], self.weights[:3]),
        ):
            to_hidden, to_cell = np.zeros_like(kept[0][0]), np.zeros_like(kept[0][0])
            gates, to_back = np.zeros((*mask.shape[:2], 4 * CELLS), np.float32), np.zeros_like(back)
            for t in range(len(kept) - 1, -1, -1):
                hidden, cell, i, f, o, g, new, _ = kept[t]
                own = to_hidden + slope[t]
                live, squashed = own * mask[t], np.tanh(new)
                inner = to_cell * mask[t] + live * o * (1 - squashed**2)
                gates[t] = np.hstack([inner * g * i * (1 - i), inner * cell * f * (1 - f), live * squashed * o * (1 - o), inner * i * (1 - g**2)])
                to_back += hidden.T @ gates[t]
                to_hidden = gates[t] @ back.T + own * (1 - mask[t])
                to_cell = inner * f + to_cell * (1 - mask[t])
            out = [np.tensordot(given, gates, ([0, 1], [0, 1])), to_back, gates.sum((0, 1)), *out]
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different lengths as one array (blocks, pages, features), and where it has blocks."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    there = np.zeros((*x.shape[:2], 1), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i], there[: len(page), i] = page, 1
    return x, there


#: Class names of article bodies, and elements with class names that pages put around them.
_BODIES = "article;main;article content;div content;div post;div entry content;div article body;div body content;div parser output;section story;div text;main content;div post content;section article;div main;td content;div page body".split(";")
_AROUND = (
    "nav;nav menu;header;header site;div header;div menu;div navigation;div navbar;div breadcrumb;div top bar;div cookie notice;div cookie banner;div notice;div alert;"
    "div ad;div ads;div advert;div advertisement;div banner;div sponsored;div promo;aside;aside sidebar;div sidebar;div widget;div related;div related posts;div share;"
    "div social;form;form newsletter;form search;div subscribe;div login;section comments;div comments;div comment;ol comment list;div respond;footer;footer site;div footer;div copyright;div tags;div pagination"
).split(";")
_AROUND_WORDS = "home about contact login menu search share subscribe newsletter cookies accept copyright © rights reserved privacy terms advert sponsored related more reply comment comments posted by read next previous".split()
_MARK = "\ue000"  # begins article text in generated pages


def generated_page(random: np.random.Generator) -> str:
    """A made-up page for training: article text, each block marked, among everything else."""
    pick = lambda options: options[random.integers(len(options))]
    word = lambda: "".join(pick("aeiourstnlbdmch") for _ in range(random.integers(1, 11)))

    def sentence(most: int) -> str:
        words = [word() for _ in range(random.integers(1, most))]
        return " ".join(words).capitalize() + pick([".", ".", "", ","])

    def element(spec: str, content: str) -> str:
        tag, *names = spec.split()
        joined = names[0] + "".join(map(str.capitalize, names[1:])) if names and random.random() < 0.15 else pick(["-", " ", "_"]).join(names)
        return f'<{tag} {pick(["class", "class", "id"])}="{joined}">{content}</{tag}>' if names else f"<{tag}>{content}</{tag}>"

    unnamed = lambda: " ".join([pick(["div", "div", "section"]), *(word() for _ in range(random.integers(0, 3)))])  # names that mean nothing

    def other() -> str:
        text = lambda: pick([sentence(6), sentence(30), pick(_AROUND_WORDS) + " " + sentence(5), pick(_AROUND_WORDS)])
        kind = random.integers(5)
        if kind == 0:
            return element(unnamed() if random.random() < 0.2 else pick(_AROUND), "<ul>" + "".join(f"<li><a>{text()}</a></li>" for _ in range(random.integers(1, 9))) + "</ul>")
        if kind == 1:
            return element(pick(_AROUND), "".join(f"<p>{sentence(60)}</p>" for _ in range(random.integers(1, 4))))
        if kind == 2:
            return element(pick(_AROUND), f"<h3>{text()}</h3>" + element("div", text()))
        return element(pick(_AROUND), pick([text(), f"<a>{text()}</a>", f"<span>{text()}</span>"]))

    def article() -> str:
        parts = [f"<{h}>{_MARK}{sentence(14)}</{h}>" for h in [pick(["h1", "h1", "h2"])] if random.random() < 0.9]
        for _ in range(random.integers(1, 14)):
            kind = random.random()
            marked = lambda tag, most: f"<{tag}>{_MARK}{sentence(most)}</{tag}>"
            several = lambda make, most: "".join(make() for _ in range(random.integers(1, most)))
            if kind < 0.70:
                parts.append(marked("p", pick([4, 20, 90])))
            elif kind < 0.76:
                parts.append(marked(pick(["h2", "h3"]), 9))
            elif kind < 0.80:
                parts.append(pick(["<ul>{}</ul>", "<ol>{}</ol>"]).format(several(lambda: marked("li", 12), 6)))
            elif kind < 0.84:
                row = lambda: "<tr>" + several(lambda: marked(pick(["td", "td", "th"]), 4), 5) + "</tr>"
                parts.append(f"<table>{several(row, 6)}</table>")
            elif kind < 0.88:
                parts.append(pick([marked("pre", 30), f"<pre><code>{_MARK}{sentence(20)}</code></pre>", f"<dl>{marked('dt', 3)}{marked('dd', 20)}</dl>"]))
            elif kind < 0.90:
                parts.append(f"<figure><img src=x>{marked('figcaption', 12)}</figure>")
            elif kind < 0.92:
                parts.append(element(unnamed(), several(lambda: marked("p", 40), 4)))
            elif kind < 0.95:
                parts.append(marked("blockquote", 40))
            else:
                parts.append(other())
        inside = "".join(parts)
        for _ in range(pick([0, 0, 0, 1, 2])):
            inside = element(unnamed(), inside)
        return element(unnamed() if random.random() < 0.15 else pick(_BODIES), inside)

    before, after = ("".join(other() for _ in range(random.integers(0, 6))) for _ in range(2))
    body = before + article() + after
    return f"<html><body>{element(pick(['div', 'div wrapper', 'div container', 'div page']), body) if random.random() < 0.4 else body}</body></html>"


@lru_cache(maxsize=1)
def trained_labeller() -> Labeller:
    """Train on generated pages; the result is the same each time."""
    random, labeller = np.random.default_rng(2), Labeller()
    pages = []
    for _ in range(LAYOUTS):
        found = blocks(generated_page(random))
        truth = np.array([text.startswith(_MARK) for _, text, _ in found], np.float32)
        pages.append((features([(names, text.lstrip(_MARK) or "-", linked) for names, text, linked in found]), truth))
    first, second, step = [np.zeros_like(w) for w in labeller.weights], [np.zeros_like(w) for w in labeller.weights], 0
    for _ in range(PASSES):
        order = random.permutation(len(pages))
        for start in range(0, len(order), 32):
            chosen = [pages[i] for i in order[start : start + 32]]
            x, there = padded([p for p, _ in chosen])
            truth = padded([t[:, None] for _, t in chosen])[0][:, :, 0]
            step += 1
            for k, slope in enumerate(labeller.slopes(x, there, truth)):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                labeller.weights[k] -= 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return labeller


def article_texts(pages: list[str | None], labeller: Labeller, together: int = LABELLED_TOGETHER) -> list[str]:
    """The article text of each page; pages of similar length are labelled together, a very long one alone."""
    found = [blocks(p or "") for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if found[i]), key=lambda i: -len(found[i]))
    while order:
        count = max(1, together // len(found[order[0]]))
        chosen, order = order[:count], order[count:]
        scores = labeller.scores(*padded([features(found[i]) for i in chosen]))[0]
        for column, i in enumerate(chosen):
            out[i] = " ".join(text for (_, text, _), score in zip(found[i], scores[:, column]) if score >= 0.5)
    return out


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of the column ``html``; a null or empty page gives an empty text.

    Every row stays, with its columns; one named text is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_labeller().weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller()
        labeller.weights = shared.value
        for batch in by_text_size(batches, "html"):
            yield with_columns(batch, {"text": pa.array(article_texts(batch["html"].to_pylist(), labeller), pa.string())})

    pages = pages.withColumn("html", F.col("html").cast("string"))
    return pages.mapInArrow(run, with_fields(pages.schema, StructType([StructField("text", StringType())])))
