"""Byte-level BPE encoding and decoding of whole texts.

The words of a batch are merged together, not one by one: an index maps each mergeable pair to all
its positions in the batch's distinct words. Pairs are merged in ascending rank; every merge touches
only its own positions and enters the two new neighbour pairs in the index.
"""

from __future__ import annotations

import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from marquee.llm.batches import by_text_size, segments, with_columns, with_fields

#: How byte-level BPE cuts a text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Distinct words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

#: Bytes of text whose new words are merged together.
ENCODED_TOGETHER = 4_000_000

_END = -1  # stands between two words
_GONE = -2  # the right half of a merged pair


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies use for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCoder:
    """Encodes and decodes with a byte-level BPE vocabulary in the JSON format of `tokenizers`."""

    def __init__(self, vocabulary_json: str):
        import regex

        spec = json.loads(vocabulary_json)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        self.ranks = {a << 32 | b: r for r, (a, b, _) in enumerate(self.rules)}
        made = {new: r for r, (_, _, new) in enumerate(self.rules)}
        if len(made) < len(self.rules) or any(made.get(x, -1) >= r for r, rule in enumerate(self.rules) for x in rule[:2]):
            raise ValueError("each merge must make a token of its own, from tokens that earlier merges made")
        self.words = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pairs = np.array(sorted(self.ranks), np.int64)
        self.pair_ranks = np.array([self.ranks[k] for k in self.pairs.tolist()], np.int64)
        self.forget()

    def split(self, text: str | None) -> list[str]:
        """The words of a text; special tokens in it are words of their own."""
        if not text:
            return []
        if self.specials is None or not self.specials.search(text):
            return self.words.findall(text)
        parts = self.specials.split(text)
        return list(chain.from_iterable([p] if i % 2 else self.words.findall(p) for i, p in enumerate(parts)))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and how many each word has.

        ``positions`` is the index: from the rank of a pair to all its positions. Ranks are applied
        in ascending order, each to all its positions at once.
        """
        text = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
        ends = np.cumsum([0, *(len(w) + 1 for w in words)])
        symbols = self.byte_ids[text]
        symbols[ends] = _END
        n, ranks = len(symbols), self.ranks
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        pairs = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        found = np.flatnonzero(self.pairs[at] == pairs)
        rank = self.pair_ranks[at[found]]
        order = np.argsort(rank, kind="stable")
        cuts = np.flatnonzero(np.diff(rank[order], prepend=-1))
        positions = dict(zip(rank[order][cuts].tolist(), map(list, np.split(found[order], cuts[1:])))) if len(found) else {}
        active = list(positions)
        heapq.heapify(active)
        while active:
            r = heapq.heappop(active)
            a, b, new = self.rules[r]
            p = np.array(positions.pop(r))
            p = p[(symbols[p] == a) & (symbols[after[p]] == b)]  # earlier merges took the others
            if a == b and len(p) > 1:  # of overlapping pairs every other one, from the left
                p = np.unique(p)
                i = np.arange(len(p))
                first = np.r_[True, after[p[:-1]] != p[1:]]
                p = p[(i - np.maximum.accumulate(np.where(first, i, 0))) % 2 == 0]
            if not len(p):
                continue
            q = after[p]
            right = after[q]
            symbols[p], symbols[q] = new, _GONE
            after[p], before[right] = right, p
            left = before[p]
            for places, keys in ((left, symbols[left] << 32 | new), (p, new << 32 | symbols[right])):
                for place, key in zip(places.tolist(), keys.tolist()):
                    s = ranks.get(key)
                    if s is None:
                        continue
                    if s in positions:
                        positions[s].append(place)
                    else:
                        positions[s] = [place]
                        heapq.heappush(active, s)
        kept = symbols >= 0
        return symbols[kept].astype(np.int32), np.diff(np.cumsum(kept)[ends])

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The token ids (int32) of each text; a null text has none."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()
        numbers, had = self.numbers, len(self.numbers)
        split = [np.fromiter(map(numbers.__getitem__, words), np.int32) for words in map(self.split, texts)]
        if new := list(islice(numbers, had, None)):
            ids, sizes = self.merge([w.encode("utf-8", "replace") for w in new])
            if special := [i for i, w in enumerate(new) if w in self.special]:
                parts = np.split(ids, np.cumsum(sizes)[:-1])
                for i in special:
                    parts[i] = np.array([self.special[new[i]]], np.int32)
                ids, sizes = np.concatenate(parts), np.array([len(x) for x in parts])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
        return [segments(self.ids, self.starts[words], self.sizes[words]) for words in split]

    def forget(self) -> None:
        """Start with no remembered words."""
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__  # each new word gets the next number
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _coder(vocabulary_json: str) -> BytePairCoder:
    return BytePairCoder(vocabulary_json)


def read_vocabulary(file_name: str, tokenizer_dir: str | None = None) -> str:
    """A tokenizer file's content, read where the job starts; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """Add ``token_ids`` (array of int) for the column ``text``.

    Special tokens in a text become their own id; none are added. A null or empty text gives an
    empty array. Rows are kept as they are, repeated ones too; a column named token_ids is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in by_text_size(batches, chars=ENCODED_TOGETHER):
            ids = coder.encode(x.as_py() for x in batch["text"])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32))
            yield with_columns(batch, {"token_ids": pa.ListArray.from_arrays(pa.array(ends), flat)})

    more = StructType([StructField("token_ids", ArrayType(IntegerType()))])
    return docs.mapInArrow(run, with_fields(docs.schema, more))


def decode(encoded: DataFrame, vocabulary_json: str) -> DataFrame:
    """Add ``decoded`` (string) for the column ``token_ids``; null or no ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in by_text_size(batches, "token_ids", 1_000_000):
            texts = [coder.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch["token_ids"]]
            yield with_columns(batch, {"decoded": pa.array(texts, pa.string())})

    more = StructType([StructField("decoded", StringType())])
    return encoded.mapInArrow(run, with_fields(encoded.schema, more))
