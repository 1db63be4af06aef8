"""Quality rules that need no model: word counts, repeated phrases, and how well a text compresses.

Prose of a given length compresses to much the same share of its size in any language. Repetitive text
compresses further, and random letters, encoded data or word salad less. The ratios are taken over the
whole text and over fixed chunks of it, as a good half can hide a bad one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from marquee.llm.batches import by_text_size, with_columns, with_fields

#: Length in bytes from which a row holds, and the smallest and largest ratio of compressed to plain size.
#: The longer a text, the more of it zstandard has seen before. Short texts mostly measure its header.
BANDS = [
    (0, 0.0, float("inf")),
    (100, 0.35, 1.20),
    (250, 0.40, 0.95),
    (500, 0.40, 0.85),
    (1_000, 0.38, 0.75),
    (2_000, 0.36, 0.70),
    (4_000, 0.34, 0.66),
    (8_000, 0.32, 0.64),
    (16_000, 0.30, 0.62),
    (64_000, 0.25, 0.60),
]
#: Bytes of a chunk; a rest of less than half a chunk belongs to the chunk before it.
CHUNK = 2048
#: A text fails if more than this share of its chunks lies outside the limits.
MOST_ODD_CHUNKS = 0.25
LEVEL = 3

#: A text fails with fewer words, or with a larger percentage of words in repeated phrases.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
PHRASE_WORDS = 5

_SPACE, _SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
_STARTS = np.array([b[0] for b in BANDS])
_LONG = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_ADDED = StructType(
    [StructField(n, LongType()) for n in _LONG]
    + [StructField("base_failed", BooleanType()), StructField("ratio", DoubleType()), StructField("odd_chunks", DoubleType()), StructField("kept", BooleanType())]
)


def within_limits(sizes: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Whether each ratio is one that prose of that size (in bytes) has."""
    band = np.searchsorted(_STARTS, sizes, side="right") - 1
    return (ratios >= np.array([b[1] for b in BANDS])[band]) & (ratios <= np.array([b[2] for b in BANDS])[band])


def compression(text: bytes, coder: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """The ratio of the whole text, the share of odd chunks, and whether both are as in prose (an empty text has ratio 1)."""
    if not text:
        return 1.0, 0.0, True
    cuts = [*range(0, max(1, len(text) - CHUNK // 2), CHUNK), len(text)]
    parts = [text, *(text[a:b] for a, b in zip(cuts, cuts[1:]))]
    sizes = np.array([len(p) for p in parts])
    ratios = np.array([len(coder.compress(p)) for p in parts]) / sizes
    fits = within_limits(sizes, ratios)
    odd = float(np.mean(~fits[1:]))
    return float(ratios[0]), odd, bool(fits[0] and odd <= MOST_ODD_CHUNKS)


def _numbered(keys: np.ndarray) -> np.ndarray:
    """Equal numbers, counted from 0, for equal keys."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def repeated_words(texts: list[list[bytes]], length: int = PHRASE_WORDS) -> np.ndarray:
    """How many words of each text lie in a phrase of ``length`` words that the text has twice or more."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts, n = np.zeros(len(texts), np.int64), int(sizes.sum())
    if n < length:
        return counts
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words = np.fromiter((numbers[w] for t in texts for w in t), np.int64, n)
    text = np.repeat(np.arange(len(texts)), sizes)
    starts = np.flatnonzero(text[: n - length + 1] == text[length - 1 :])  # a phrase doesn't cross into the next text
    phrases = text[starts]
    for i in range(length):
        phrases = _numbered(phrases * len(numbers) + words[starts + i])
    repeated = starts[np.bincount(phrases, minlength=1)[phrases] > 1] if len(starts) else starts
    marked = np.zeros(n, bool)
    for i in range(length):
        marked[repeated + i] = True
    return np.bincount(text[marked], minlength=len(texts))


def judge(docs: DataFrame) -> DataFrame:
    """Add counts, compression ratios and the verdict ``kept`` for the column ``text``.

    ``base_failed``: too few words, or too many in repeated phrases. ``ratio``: compressed size of the
    whole text by its size; ``odd_chunks``: the share of chunks outside the limits. Words are what stands
    between ASCII white space. A null text counts as empty and fails. Every row stays, with its columns;
    those named like a new one are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdCompressor(level=LEVEL)
        for batch in by_text_size(batches, chars=2_000_000):
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            words = [t.split() for t in texts]
            solid = [t.translate(None, _SPACE) for t in texts]
            found = {
                "n_words": np.array([len(w) for w in words], np.int64),
                "word_chars": np.array([len(s.decode()) for s in solid], np.int64),
                "n_symbols": np.array([len(s) - len(s.translate(None, _SYMBOLS)) for s in solid], np.int64),
                "n_dup_lines": np.array([len(x) - len(set(x)) for x in ([y for y in t.split(b"\n") if y.strip()] for t in texts)], np.int64),
                "n_repeat_words": repeated_words(words),
            }
            failed = (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])
            ratio, odd, fits = zip(*(compression(t, coder) for t in texts)) if texts else ((), (), ())
            more = {n: pa.array(v, pa.int64()) for n, v in found.items()}
            more |= {"base_failed": pa.array(failed), "ratio": pa.array(ratio, pa.float64()), "odd_chunks": pa.array(odd, pa.float64())}
            yield with_columns(batch, more | {"kept": pa.array(~failed & np.array(fits, bool))})

    docs = docs.withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(run, with_fields(docs.schema, _ADDED))
