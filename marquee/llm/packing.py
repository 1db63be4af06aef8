"""Packing tokenized documents into training sequences of a fixed length, by best fit.

Each partition packs its own pieces. Sequences that are nearly full are final; the others go on, as
single items, to a round with fewer partitions, which packs them again. So no task ever holds more
than its share, and the number of rounds grows with the logarithm of the number of partitions.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import by_text_size, segments, stored, tidy

#: How many partitions of one round meet in one partition of the next.
FAN_IN = 8
#: Items that one task packs in memory.
TASK_ITEMS = 100_000
#: A sequence with fewer free places than this is final at once.
NEARLY_FULL = 4
#: Distinct words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_BINS = f"sequence_id long, used int, full boolean, pieces array<struct<{PIECES.replace(' ', ':').replace(',:', ',')}>>"


class WordCoder:
    """Token ids of whole texts from a `tokenizers` file whose words never span ASCII white space.

    A word that the worker has met is looked up. New ones of letters alone go to the tokenizer as one
    text, in which the vocabulary's word ends show where each stops; the rest go one by one.
    """

    def __init__(self, vocabulary_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = json.loads(vocabulary_json)["model"]["end_of_word_suffix"]
        vocab = self.tokenizer.get_vocab()
        self.word_end = np.zeros(max(vocab.values()) + 1, bool)
        self.word_end[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        """Start with no remembered words."""
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__  # each new word gets the next number
        self.ids, self.starts, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [c.ids for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(map(len, ids), np.int64)

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if words:
            (coded,) = self.tokenizer.encode_batch_fast(["\n".join(words)], add_special_tokens=False)
            ids = np.array(coded.ids, "<u4")
            ends = np.flatnonzero(self.word_end[ids])
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=-1)
        return self._one_by_one(words)

    def _learn(self, new: list[bytes]) -> None:
        """Code new words: letters and the stops after them apart, as both recur in other words."""
        letters: dict[str, int] = {}
        others: dict[str, int] = {"": 0}
        parts = []
        for word in new:
            text = word.decode("utf-8", "replace")
            core = text.rstrip(".,")
            if core.isalpha() and core.lower().isalpha():  # else a mark at the end would join the stops
                core = core.lower() if core.isascii() else core
                stops = text[len(core) :]
                parts.append((letters.setdefault(core, len(letters)), others.setdefault(stops, len(others))))
            else:
                parts.append((-1, others.setdefault(text, len(others))))
        (ids, sizes), (more_ids, more_sizes) = self._letters(list(letters)), self._one_by_one(list(others))
        pool = np.concatenate([ids, more_ids])
        starts = np.r_[np.cumsum(sizes) - sizes, len(ids) + np.cumsum(more_sizes) - more_sizes, 0]
        sizes = np.r_[sizes, more_sizes, 0]
        pairs = np.array(parts) + [0, len(letters)]  # -1 is the empty stretch at the end
        self.starts = np.concatenate([self.starts, len(self.ids) + np.r_[0, np.cumsum(sizes[pairs].sum(1))[:-1]]])
        self.sizes = np.concatenate([self.sizes, sizes[pairs].sum(1)])
        self.ids = np.concatenate([self.ids, segments(pool, starts[pairs].ravel(), sizes[pairs].ravel())])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Unsigned 32-bit ids of each text."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()
        numbers, had = self.numbers, len(self.numbers)
        split = [np.fromiter(map(numbers.__getitem__, t.split()), np.int32) for t in texts]
        if len(numbers) > had:
            self._learn(list(islice(numbers, had, None)))
        return [segments(self.ids, self.starts[words], self.sizes[words]) for words in split]


@lru_cache(maxsize=2)
def _coder(vocabulary_json: str) -> WordCoder:
    return WordCoder(vocabulary_json)


def tokenized_pieces(docs: DataFrame, vocabulary_json: str, end_id: int, length: int) -> DataFrame:
    """The pieces of each document: its token ids plus ``end_id``, cut only where longer than ``length``.

    A null or empty text is one piece that holds ``end_id`` alone. Repeated rows give repeated pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = _coder(shared.value), np.array([end_id], "<u4").tobytes()
        for batch in by_text_size(batches):
            texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), coder.encode(texts)):
                ids = ids.tobytes() + end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [x.split()[0] for x in PIECES.split(", ")])
        coder.forget()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Items by sequence: largest first, each into the fullest sequence that still has room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set if a sequence has r free places
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, own = length, len(bins)
            bins.append([])
        bins[own].append(item)
        if left := room - size:
            with_room[left].append(own)
            rooms |= 1 << left
    return bins


def _packed(items: DataFrame, length: int, round_number: int) -> DataFrame:
    """One round: best fit within each partition; items are sequences of earlier rounds."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = round_number << 56 | TaskContext.get().partitionId() << 32

        def pack(used: list[int], pieces: list) -> pd.DataFrame:
            nonlocal made
            rows = []
            for bin_ in best_fit(used, length):
                total = sum(used[i] for i in bin_)
                rows.append((made, total, length - total < NEARLY_FULL, [p for i in bin_ for p in pieces[i]]))
                made += 1
            return pd.DataFrame(rows, columns=["sequence_id", "used", "full", "pieces"])

        used, pieces = [], []
        for batch in batches:
            used += batch["used"].tolist()
            pieces += batch["pieces"].tolist()
            if len(used) >= TASK_ITEMS:
                yield pack(used, pieces)
                used, pieces = [], []
        if used:
            yield pack(used, pieces)

    return items.select("used", "pieces").mapInPandas(run, _BINS)


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    Every piece is placed once; the pieces of a sequence follow each other without a gap from 0.
    An empty table gives an empty result. The pieces are stored first: a task that tokenizes and packs
    at once needs two Python processes.
    """
    pieces = stored(pieces, "pieces")
    names = [x.split()[0] for x in PIECES.split(", ")]
    items = pieces.select(F.col("length").cast("int").alias("used"), F.array(F.struct(*names)).alias("pieces"))
    final, round_number = [], 0
    while True:
        bins = stored(_packed(items, length, round_number), f"packing-{round_number}")
        if not round_number:
            parts = bins.select(F.shiftright("sequence_id", 32).alias("part")).distinct().count()
        if parts <= 1:
            final.append(bins)
            break
        final.append(bins.where("full"))
        items, round_number, parts = bins.where("not full"), round_number + 1, -(-parts // FAN_IN)
        items = items.repartition(max(parts, -(-items.count() // TASK_ITEMS)))
    sequences = final[0]
    for more in final[1:]:
        sequences = sequences.unionByName(more)
    before = F.expr("aggregate(slice(pieces, 1, i), 0L, (total, p) -> total + p.length)")
    return (
        sequences.select("sequence_id", "pieces", F.posexplode("pieces").alias("i", "p"))
        .select("p.*", "sequence_id", before.alias("offset"))
    )
