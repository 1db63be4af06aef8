"""Fill-in-the-middle samples: a text cut in three, with its middle moved to the end.

A model trained on such samples learns to write what belongs between two given parts. Cuts are made in
the bytes of a whole batch. To tell characters from bytes, only characters of several bytes are
indexed, with the bytes that each has beyond one; between them both counts run in step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.llm.batches import by_text_size, with_columns, with_fields

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: A text with one of these stays plain, as it couldn't be told from a sample.
MARKS = (PREFIX, SUFFIX, MIDDLE)

_ADDED = StructType(
    [StructField("n_units", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
     StructField("middle_chars", LongType()), StructField("sample", StringType())]
)


class CodePoints:
    """Converts places in UTF-8 text between bytes and code points, by an index of the characters that aren't ASCII."""

    def __init__(self, text: np.ndarray):
        self.bytes = np.flatnonzero(text >= 0xC0)  # where a character of several bytes begins
        first = text[self.bytes]
        self.excess = np.cumsum(np.r_[0, 1 + (first >= 0xE0) + (first >= 0xF0)])
        self.points = self.bytes - self.excess[:-1]

    def of_bytes(self, places: np.ndarray) -> np.ndarray:
        """The number of code points before each byte."""
        return places - self.excess[np.searchsorted(self.bytes, places)]

    def to_bytes(self, points: np.ndarray) -> np.ndarray:
        """The number of bytes before each code point."""
        return points + self.excess[np.searchsorted(self.points, points)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each begins (and the last ends)."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.empty(0, np.uint8)
    return held, starts - starts[0]


def word_ends(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each word ends, in bytes. White space (ASCII) belongs to the word after it, or is the last word."""
    space = (text == 0x20) | ((text >= 0x09) & (text <= 0x0D))
    last = ~space & np.r_[space[1:], True][: len(text)]
    last[starts[1:][np.diff(starts) > 0] - 1] = True
    return np.flatnonzero(last) + 1


def _draws(seed: int, doc_id: object) -> tuple[int, int, int, int]:
    """Four numbers that depend on the seed and the document's id only."""
    found = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(found[i : i + 4], "big") for i in (0, 4, 8, 12))


def fill_in_middle(docs: DataFrame, unit: str = "words", cut_percent: int = 50, suffix_first_percent: int = 80, seed: int = 42) -> DataFrame:
    """Add ``sample``, its ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars`` for the column ``text``.

    ``unit`` tells where texts may be cut: "words" or "characters". ``cut_percent`` of the texts are cut at
    two random places, of these ``suffix_first_percent`` in the form spm (suffix, prefix, middle), the
    others in the form psm (prefix, suffix, middle). Other texts have the form plain and stay as they are,
    as do empty ones and those that hold one of MARKS; they have no prefix_chars and middle_chars. The
    same id and text always give the same sample; rows without an id share one draw. A null text counts
    as empty. Every row stays, with its columns; those named like a new one are replaced.
    """
    if unit not in ("words", "characters"):
        raise ValueError(f"unit must be 'words' or 'characters', not {unit!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            text, starts = text_bytes(batch["text"])
            points = CodePoints(text)
            if unit == "words":
                ends = word_ends(text, starts)
                before = np.searchsorted(ends, starts, side="right")
            else:
                ends, before = None, points.of_bytes(starts)
            sizes = np.diff(before)
            drawn = np.array([_draws(seed, i) for i in batch["doc_id"].to_pylist()], np.int64).reshape(-1, 4)
            units = np.sort(drawn[:, :2] % (sizes[:, None] + 1), axis=1)  # of the prefix, and of prefix and middle
            place = before[:-1, None] + units
            if ends is None:
                cuts = points.to_bytes(place)
            else:
                cuts = np.where(units > 0, np.r_[0, ends][place], starts[:-1, None])
            chars = np.diff(points.of_bytes(np.hstack([starts[:-1, None], cuts])), axis=1)
            form, samples, data = [], [], text.tobytes()
            for (a, b), (p, m), (_, _, cut, order) in zip(zip(starts[:-1].tolist(), starts[1:].tolist()), cuts.tolist(), drawn.tolist()):
                whole = data[a:b]
                if not whole or cut % 100 >= cut_percent or any(mark in whole for mark in MARKS):
                    form.append("plain")
                    samples.append(whole)
                    continue
                prefix, middle, suffix = data[a:p], data[p:m], data[m:b]
                form.append("spm" if order % 100 < suffix_first_percent else "psm")
                first = [SUFFIX, suffix, PREFIX, prefix] if form[-1] == "spm" else [PREFIX, prefix, SUFFIX, suffix]
                samples.append(b"".join([*first, MIDDLE, middle]))
            plain = np.array([f == "plain" for f in form], bool)
            yield with_columns(
                batch,
                {"n_units": pa.array(sizes), "form": pa.array(form, pa.string()), "prefix_chars": pa.array(chars[:, 0], mask=plain),
                 "middle_chars": pa.array(chars[:, 1], mask=plain), "sample": pa.array(samples, pa.binary()).cast(pa.string())},
            )

    docs = docs.withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(run, with_fields(docs.schema, _ADDED))


def original(sample: bytes, form: str) -> bytes:
    """The text that a sample was made of."""
    if form == "plain":
        return sample
    first, middle = sample.split(MIDDLE)
    one, other = first[len(PREFIX) :].split(SUFFIX if form == "psm" else PREFIX)
    return one + middle + other if form == "psm" else other + middle + one


def restore(samples: DataFrame) -> DataFrame:
    """Add ``restored``, the text that each ``sample`` of the given ``form`` was made of; null without a sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "sample"):
            pairs = zip(batch["sample"].cast(pa.binary()).to_pylist(), batch["form"].to_pylist())
            texts = [None if s is None else original(s, f) for s, f in pairs]
            yield with_columns(batch, {"restored": pa.array(texts, pa.binary()).cast(pa.string())})

    return samples.mapInArrow(run, with_fields(samples.schema, StructType([StructField("restored", StringType())])))
