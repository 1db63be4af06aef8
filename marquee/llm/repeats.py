"""Removal of lines and passages that a corpus repeats: the earliest copy stays, the others go.

Lines go first. Each is stood for by a digest of its words; equal digests are grouped over the whole
corpus, and all but the earliest line (by document id and position) are taken out.

What is left may still repeat a passage in running text, which can begin and end anywhere, also in the
middle of a sentence. A passage has at least LEAST_WORDS words. Every window of that many words is looked
up by its digest, and words go that lie in a window with an earlier copy. Few windows recur, so a first
pass finds out which can: each window is stood for by the smallest hash of the short word runs in it, and
only windows whose hash occurs at two places or more are compared.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from marquee.llm.batches import by_text_size, stored, tidy, with_columns, with_fields

#: Words that a whole line must have to be removed; shorter ones recur by chance.
LEAST_LINE_WORDS = 5
#: Words that a passage in running text must have to be removed.
LEAST_WORDS = 25
#: Words of the short runs that stand for a window.
GRAM = 8
#: Words at either edge of a passage that may be equal by chance: they stay if a sentence or line ends between.
BY_CHANCE = 2
SENTENCE_END = re.compile(r"[.!?]+\s+|[。！？｡]+\s*|\n\s*")
#: Bits of the table of recurring runs for each run, so that few others pass; the table has 2 ** MOST_BITS
#: bits at most (64 MB), and a full one lets more windows pass.
RUN_BITS = 64
MOST_BITS = 29

# Scripts without spaces: each character is a word (Chinese, Japanese), or a quarter of one (Thai, Lao, Tibetan, Burmese, Khmer).
_WHOLE = "⺀-⿟々-〇ぁ-ヿㇰ-ㇿ㐀-䶿一-鿿豈-﫿ｦ-ﾟ\U00020000-\U0003ffff"
_QUARTER = "ก-႟ក-៿"
_MARKS = "".join(chr(c) for c in range(0x300, 0x3100) if unicodedata.category(chr(c))[0] == "M") + "︀-️\U000e0100-\U000e01ef"
_UNSPACED = re.compile(f"[{_WHOLE}{_QUARTER}]")
_IS_QUARTER = re.compile(f"[{_QUARTER}]")
WORD = re.compile(rf"[{_WHOLE}{_QUARTER}][{_MARKS}]*|[^\s{_WHOLE}{_QUARTER}]+")

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLACED = "digest long, place struct<doc_id:long,copy:long,start:int>"
_PLACES = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return found


def _rolled(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    out = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for i in range(length if len(out) else 0):
        out = out * _FACTOR + hashes[i : i + len(out)]
    out = (out ^ (out >> np.uint64(32))) * _FACTOR
    return out ^ (out >> np.uint64(29))


def _windows(text: str, length: int, hashes: _Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the text's words and of its short runs, and for each window the run that stands for it.

    Case and the kind and amount of white space don't count.
    """
    lowered = text.lower()
    words = WORD.findall(lowered) if not text.isascii() and _UNSPACED.search(text) else lowered.split()
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(own) < length:
        return own, own[:0], np.empty(0, np.int64)
    runs = _rolled(own, min(GRAM, length))
    around = np.lib.stride_tricks.sliding_window_view(runs, len(runs) - (len(own) - length))
    return own, runs, around.argmin(axis=1) + np.arange(len(around))


def _recurring_runs(docs: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """A table of bits, set for the runs that stand for windows at two places or more, and the bits of its index."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            hashes, found = _Hashes(), [np.empty(0, np.uint64)]
            for text in batch["text"]:
                if text.is_valid:
                    _, runs, chosen = _windows(text.as_py(), length, hashes)
                    found.append(runs[np.unique(chosen)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["run"])

    recurring = stored(docs.select("text").mapInArrow(run, "run long").groupBy("run").count().where("count > 1").select("run"), "recurring-runs")
    bits = min(MOST_BITS, max(15, math.ceil(math.log2(RUN_BITS * recurring.count() + 1))))
    slot = F.shiftrightunsigned("run", 64 - bits) + 1
    parts = recurring.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((1 << bits - 15, 4096), np.uint8)
    for row in parts.toLocalIterator():
        table[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1), bits


def _placed(batch: pa.RecordBatch, digests: list[np.ndarray], rows: list[int], starts: list[np.ndarray]) -> pa.RecordBatch:
    """``digest`` and ``place`` of units that begin at ``starts`` in the given rows."""
    row = pa.array(np.repeat(np.array(rows, np.int64), [len(x) for x in starts]) if rows else np.empty(0, np.int64))
    start = pa.array(np.concatenate([np.empty(0, np.int32), *starts]).astype(np.int32))
    place = pa.StructArray.from_arrays([batch["doc_id"].take(row), batch["copy"].take(row), start], ["doc_id", "copy", "start"])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *digests]).view(np.int64)), place], ["digest", "place"])


def _compared_windows(docs: DataFrame, length: int) -> DataFrame:
    """``digest`` and ``place`` (document and first word) of all windows that may recur, stored."""
    table, bits = _recurring_runs(docs, length)
    sent = docs.sparkSession.sparkContext.broadcast(table)

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, chars=1_000_000):
            hashes, digests, rows, starts = _Hashes(), [], [], []
            for row, text in enumerate(batch["text"]):
                if not text.is_valid:
                    continue
                own, runs, chosen = _windows(text.as_py(), length, hashes)
                slots = runs >> np.uint64(64 - bits)
                recurs = (sent.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1
                at = np.flatnonzero(recurs[chosen])
                if len(at):
                    digests.append(_rolled(own, length)[at])
                    rows.append(row)
                    starts.append(at)
            yield _placed(batch, digests, rows, starts)

    windows = stored(docs.mapInArrow(run, _PLACED), "compared-windows")
    sent.destroy()
    return windows


def _copy(text: Column | str) -> Column:
    """Tells apart different texts under one id, or without one."""
    return F.xxhash64(text)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("copy", _copy("text"))


def _with_earlier(found: DataFrame) -> DataFrame:
    """The rows of ``found`` (digest, place) that have an earlier place with the same digest, as ``first``.

    Hot digests are counted before the shuffle. The first places are stored, as Spark splits a hot digest
    in a join only where both sides come fresh from a shuffle.
    """
    first = found.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return found.join(stored(first, "first-places"), "digest").where("place > first")


def later_lines(docs: DataFrame, least_words: int = LEAST_LINE_WORDS) -> DataFrame:
    """``doc_id``, ``copy`` and ``lines``: the numbers of the lines that an earlier line equals, but for case and white space."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            digests, rows, starts = [], [], []
            for row, text in enumerate(batch["text"]):
                lines = [line.lower().split() for line in text.as_py().split("\n")] if text.is_valid else []
                at = [i for i, words in enumerate(lines) if len(words) >= least_words or _has_words(words, least_words)]
                if at:
                    digests.append(np.array([xxhash.xxh64_intdigest(" ".join(lines[i]).encode("utf-8", "replace")) for i in at], np.uint64))
                    rows.append(row)
                    starts.append(np.array(at))
            yield _placed(batch, digests, rows, starts)

    later = _with_earlier(stored(_keyed(docs).mapInArrow(run, _PLACED), "lines"))
    return later.groupBy("place.doc_id", "place.copy").agg(F.collect_list("place.start").alias("lines"))


def _has_words(words: list[str], least: int) -> bool:
    """Whether words without spaces between them add up to ``least``."""
    text = " ".join(words)
    return bool(not text.isascii() and _UNSPACED.search(text)) and len(WORD.findall(text)) - 0.75 * len(_IS_QUARTER.findall(text)) >= least


def later_copies(docs: DataFrame, length: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``copy`` and ``copies``: the stretches (first word, word after the last) with an earlier copy.

    Documents without such stretches are left out. Where a window overlaps its own earlier copy, only
    the words after that copy count.
    """
    copies = _with_earlier(_compared_windows(_keyed(docs), length))
    same = F.col("place.doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("place.copy") == F.col("first.copy"))
    start = F.when(same, F.greatest("place.start", F.col("first.start") + length)).otherwise(F.col("place.start"))
    stretch = F.struct(start.alias("start"), (F.col("place.start") + length).alias("end"))
    return copies.groupBy("place.doc_id", "place.copy").agg(F.array_sort(F.collect_list(stretch)).alias("copies"))


def copied_passages(text: str, copies: list[tuple[int, int]], least_words: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Start and end in ``text`` of each run of copied stretches (in words) with at least ``least_words`` words."""
    runs: list[list[int]] = []
    for start, end in copies:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    quarters = lambda a, b: len(_IS_QUARTER.findall(text[starts[a] : starts[b]]))
    runs = [[a, b] for a, b in runs if b - a - 0.75 * quarters(a, b) >= least_words]
    edges = {0, starts[0], len(text), *(m.end() for m in SENTENCE_END.finditer(text))} if runs else set()
    first = lambda places, otherwise: next((starts[i] for i in places if starts[i] in edges), starts[otherwise])
    return [(first(range(a, a + BY_CHANCE + 1), a), first(range(b, b - BY_CHANCE - 1, -1), b)) for a, b in runs]


def _found_for(docs: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """``docs`` with the ``column`` that ``found`` has for their id and text."""
    found = found.select(F.col("doc_id").alias("__doc"), F.col("copy").alias("__copy"), F.col(column).alias(f"__{column}"))
    same = docs["doc_id"].eqNullSafe(found["__doc"]) & (_copy(docs["text"]) == found["__copy"])
    return docs.join(found, same, "left").drop("__doc", "__copy")


def _without(text: str, places: list[tuple[int, int]]) -> str:
    cuts = [0, *(x for place in places for x in place), len(text)]
    return "".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def _line_places(text: str, lines: list[int]) -> list[tuple[int, int]]:
    """Start and end of the lines with the given numbers, with the line break that ends them."""
    sizes = [len(line) + 1 for line in text.split("\n")]
    ends = np.minimum(np.cumsum(sizes), len(text)).tolist()
    return [(ends[i - 1] if i else 0, ends[i]) for i in sorted(lines)]


def joined_places(first: list[tuple[int, int]], then: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """All places taken out of a text: ``first``, and then others, which count in what was left after that."""
    cuts, gone = list(first), 0
    ahead = iter([*first, (None, None)])
    start, end = next(ahead)
    for a, b in then:
        while start is not None and start - gone <= a:
            gone += end - start
            start, end = next(ahead)
        first_part = a + gone
        while start is not None and start - gone < b:
            cuts.append((first_part, start))
            gone, first_part = gone + end - start, end
            start, end = next(ahead)
        cuts.append((first_part, b + gone))
    joined: list[list[int]] = []
    for a, b in sorted(cuts):
        if joined and a <= joined[-1][1]:
            joined[-1][1] = max(b, joined[-1][1])
        elif a < b:
            joined.append([a, b])
    return [(a, b) for a, b in joined]


def _as_places(column: list[list[tuple[int, int]]]) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[{"start": a, "end": b} for a, b in places] for places in column], kind)


def remove_lines(docs: DataFrame, least_words: int = LEAST_LINE_WORDS) -> DataFrame:
    """Take lines out of ``text`` that an earlier line equals; ``removed`` lists their places (start, end)."""
    docs = docs.withColumn("text", F.col("text").cast("string")).drop("removed")
    joined = _found_for(docs, later_lines(docs, least_words), "lines")

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            texts, removed = [], []
            for text, lines in zip(batch["text"].to_pylist(), batch["__lines"].to_pylist()):
                removed.append(_line_places(text, lines) if lines else [])
                texts.append(_without(text, removed[-1]) if lines else text)
            yield with_columns(batch.drop_columns(["__lines"]), {"text": pa.array(texts, pa.string()), "removed": _as_places(removed)})

    more = StructType([StructField("text", StringType()), StructField("removed", _PLACES)])
    return joined.mapInArrow(run, with_fields(docs.schema, more))


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS, least_line_words: int = LEAST_LINE_WORDS) -> DataFrame:
    """Take later copies of lines and passages out of ``text``; ``removed`` lists their places (start, end).

    Places count code points of the original text. Documents are ranked by doc_id, and rows
    without an id first; rows with equal ids and texts count as one document. Every row stays, with its
    columns (one named removed is replaced); a text that only repeats others becomes empty, a null
    text stays null.
    """
    docs = stored(remove_lines(docs, least_line_words), "distinct-lines")
    joined = _found_for(docs, later_copies(docs, least_words), "copies")

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            texts, removed = batch["text"].to_pylist(), [[(p["start"], p["end"]) for p in places] for places in batch["removed"].to_pylist()]
            for i, copies in enumerate(batch["__copies"].to_pylist()):
                if texts[i] and copies:
                    places = copied_passages(texts[i], [(c["start"], c["end"]) for c in copies], least_words)
                    texts[i], removed[i] = _without(texts[i], places), joined_places(removed[i], places)
            yield with_columns(batch.drop_columns(["__copies"]), {"text": pa.array(texts, pa.string()), "removed": _as_places(removed)})

    return joined.mapInArrow(run, docs.schema)
