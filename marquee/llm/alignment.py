"""Which tokens of two tokenizers stand for the same text, per document and over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, both texts can be cut,
and the tokens between two such places form a group: they say the same in both vocabularies. Over a
whole corpus the groups tell which token of one vocabulary best stands for a token of the other, as is
needed to carry embeddings or distilled probabilities from one model to another.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.llm.batches import by_text_size, segments, stored, tidy, with_columns, with_fields

#: Bytes of text aligned together, and links that one block of documents holds.
ALIGNED_TOGETHER = 500_000
BLOCK_LINKS = 500_000
#: Distinct words whose ids a Python worker remembers before it starts afresh, and their characters together.
REMEMBERED_WORDS = 100_000
REMEMBERED_CHARS = 5_000_000

#: How a byte-level BPE cuts a text into words before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: What no token of a sentencepiece model crosses: spaces and what follows them.
SPACED = re.compile(" +[^ ]*")

_LINKS = "array<struct<a:int,b:int,times:int>>"
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b != 0xAD]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The bytes of each token id, their lengths, and the id with each sign that may follow it in a list."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.written = np.array([f"{i}{end}" for end in ",|;" for i in range(len(tokens))], object)

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """The ids of a space and each text; None where the tokens' bytes aren't those of the text."""
        raise NotImplementedError


class BytePieces(Vocabulary):
    """A byte-level BPE vocabulary in the JSON format of ``tokenizers``; special tokens are plain text to it."""

    def __init__(self, content: bytes):
        import tiktoken

        spec, letters = json.loads(content), byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.coder = tiktoken.Encoding("byte pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        super().__init__(tokens)

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        return [self.coder.encode_to_numpy(f" {t}", disallowed_special=()).astype(np.int32) for t in texts]


class SentencePieces(Vocabulary):
    """A ``sentencepiece`` model, which puts a space before each text by itself.

    Each distinct word is encoded once and remembered, as most words of a corpus recur.
    """

    def __init__(self, content: bytes):
        import sentencepiece

        self.coder = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [self.coder.id_to_piece(i) for i in range(self.coder.get_piece_size())]
        if any(re.search("[^▁]▁", n) for n in names):
            raise ValueError("the model has pieces that go on into the next word")
        self.space = self.coder.piece_to_id("▁")
        super().__init__([bytes([int(n[3:5], 16)]) if self.coder.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)])
        self.forget()

    def forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.chars = 0
        self.ids, self.starts, self.counts, self.altered = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def _learn(self, words: list[str]) -> None:
        self.chars += sum(map(len, words))
        found = self.coder.encode([w[1:] for w in words], num_threads=1)
        found = [x if w != " " else [self.space] for w, x in zip(words, found)]
        altered = [b"".join(map(self.tokens.__getitem__, x)) != w.encode() for w, x in zip(words, found)]
        ids, counts = np.fromiter(chain.from_iterable(found), np.int32), np.array([len(x) for x in found], np.int64)
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(counts) - counts]
        self.ids, self.counts, self.altered = np.r_[self.ids, ids], np.r_[self.counts, counts], np.r_[self.altered, altered]

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        if len(self.numbers) > REMEMBERED_WORDS or self.chars > REMEMBERED_CHARS:
            self.forget()
        known, number = len(self.numbers), self.numbers.__getitem__
        words = [np.fromiter(map(number, SPACED.findall(f" {t}")), np.int32) for t in texts]
        if new := list(islice(self.numbers, known, None)):
            self._learn(new)
        return [None if self.altered[w].any() else segments(self.ids, self.starts[w], self.counts[w]) for w in words]


@lru_cache(maxsize=1)
def _vocabularies(byte_pieces: bytes, sentence_pieces: bytes) -> tuple[Vocabulary, Vocabulary]:
    return BytePieces(byte_pieces), SentencePieces(sentence_pieces)


def common_ends(one: np.ndarray, other: np.ndarray, sizes: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The places in two ascending lists that hold the same value.

    Each value of the shorter list is looked up in the longer one: from where it would stand if both were
    even, steps that double lead past it on either side, and halving finds it between them. ``sizes``
    gives the lengths of parts that begin and end at the same values, where the lists are known to have such.
    """
    if len(one) > len(other):
        return common_ends(other, one, sizes and sizes[::-1])[::-1]
    if not len(one):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    top = len(other) - 1
    here, there = sizes or (np.array([len(one)]), np.array([len(other)]))
    slope, first = there / here, np.cumsum(there) - there
    low = (np.repeat(first - slope * (np.cumsum(here) - here), here) + np.arange(len(one)) * np.repeat(slope, here)).astype(np.int64)
    low = np.clip(low, 0, top)
    high = low.copy()
    for bound, beyond, way in ((low, np.greater, -1), (high, np.less, 1)):
        left, step = np.flatnonzero(beyond(other[bound], one)), 1
        while len(left):
            bound[left] = np.clip(bound[left] + way * step, 0, top)
            ends = bound[left]
            left = left[beyond(other[ends], one[left]) & (ends > 0 if way < 0 else ends < top)]
            step *= 2
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        past = other[middle] < one[left]
        low[left[past]] = middle[past] + 1
        high[left[~past]] = middle[~past]
        left = left[low[left] < high[left]]
    found = np.flatnonzero(other[low] == one)
    return found, low[found]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and how often each occurs."""
    return np.unique(keys, return_counts=True)


def linked_ids(groups_a: np.ndarray, a: np.ndarray, groups_b: np.ndarray, b: np.ndarray, text: np.ndarray, sizes: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """Text, id a, id b and number of links of each id pair in each text, in that order.

    Ids that a group repeats are counted before pairs are formed, so a long run of one character stays small.
    ``text`` gives the text of each group.
    """
    keys_a, times_a = _distinct(groups_a * sizes[0] + a)
    keys_b, times_b = _distinct(groups_b * sizes[1] + b)
    group_a, group_b = keys_a // sizes[0], keys_b // sizes[1]
    first = np.searchsorted(group_b, group_a)
    partners = np.searchsorted(group_b, group_a, side="right") - first
    left = np.repeat(np.arange(len(keys_a)), partners)
    right = np.arange(len(left)) + np.repeat(first - np.cumsum(partners) + partners, partners)
    keys = (text[group_a[left]] * sizes[0] + keys_a[left] % sizes[0]) * sizes[1] + keys_b[right] % sizes[1]
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], (times_a[left] * times_b[right])[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.add.reduceat(times, starts) if len(starts) else times
    rest, ids_b = np.divmod(keys[starts], sizes[1])
    return *np.divmod(rest, sizes[0]), ids_b, times


def _written(groups_a: np.ndarray, a: np.ndarray, groups_b: np.ndarray, b: np.ndarray, names: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of both sides in the order of their groups, each with the sign that follows it."""
    last_a, last_b = np.diff(groups_a, append=-1) != 0, np.diff(groups_b, append=-1) != 0
    out = np.empty(len(a) + len(b), object)
    out[np.arange(len(a)) + np.searchsorted(groups_b, groups_a)] = names[0][a + last_a * (len(names[0]) // 3)]
    out[np.arange(len(b)) + np.searchsorted(groups_a, groups_b, side="right")] = names[1][b + last_b * 2 * (len(names[1]) // 3)]
    return out


def align_texts(texts: list[str | None], one: Vocabulary, other: Vocabulary) -> dict[str, pa.Array]:
    """The columns that ``align`` adds, for some texts."""
    filled = [i for i, t in enumerate(texts) if t]
    coded = zip(filled, *(v.encode([texts[i] for i in filled]) for v in (one, other)))
    kept = [row for row in coded if row[1] is not None and row[2] is not None]
    number = np.array([row[0] for row in kept], np.int64)
    sizes = tuple(np.array([len(row[k]) for row in kept], np.int64) for k in (1, 2))
    a, b = (np.concatenate([np.empty(0, np.int64), *(row[k] for row in kept)]) for k in (1, 2))
    # Both sides add up to the same bytes, so the texts can be aligned as one.
    at_a, at_b = common_ends(np.cumsum(one.sizes[a]), np.cumsum(other.sizes[b]), sizes)
    tokens_a, tokens_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
    groups_a, groups_b = np.repeat(np.arange(len(at_a)), tokens_a), np.repeat(np.arange(len(at_b)), tokens_b)
    text = number[np.searchsorted(np.cumsum(sizes[0]), at_a, side="right")] if len(number) else np.empty(0, np.int64)
    counts = dict.fromkeys(_COUNTS) | {
        "n_a": np.bincount(number, sizes[0], len(texts)),
        "n_b": np.bincount(number, sizes[1], len(texts)),
        "n_groups": np.bincount(text, minlength=len(texts)),
        "n_links": np.bincount(text, tokens_a * tokens_b, len(texts)),
    }
    written = _written(groups_a, a, groups_b, b, (one.written, other.written)).tolist()
    ends = np.cumsum(counts["n_a"] + counts["n_b"]).astype(np.int64).tolist()
    in_text, ids_a, ids_b, times = linked_ids(groups_a, a, groups_b, b, text, (len(one.tokens), len(other.tokens)))
    links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (ids_a, ids_b, times)], ["a", "b", "times"])
    offsets = np.searchsorted(in_text, np.arange(len(texts) + 1)).astype(np.int32)
    return {n: pa.array(c.astype(np.int64)) for n, c in counts.items()} | {
        "groups": pa.array(["".join(written[x:y])[:-1] for x, y in zip([0, *ends], ends)], pa.string()),
        "links": pa.ListArray.from_arrays(pa.array(offsets), links),
    }


def read_model(file_name: str, tokenizer_dir: str | None = None) -> bytes:
    """A tokenizer file's content, read where the job starts; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name), "rb") as f:
        return f.read()


def align(docs: DataFrame, byte_pieces: bytes, sentence_pieces: bytes) -> DataFrame:
    """Add the token groups of each ``text`` under a byte-level BPE (a) and a sentencepiece model (b).

    ``groups`` lists the ids, as in ``a1,a2|b1;a3|b2,b3``; ``links`` has each id pair that shares a group,
    with the number of its occurrences; ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups
    and occurrences of pairs. A text that is null or empty, or that one of the tokenizers alters, has no
    groups. Every row stays, with its columns; those named like a new one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_pieces, sentence_pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(*shared.value)
        for batch in by_text_size(batches, chars=ALIGNED_TOGETHER):
            yield with_columns(batch, align_texts(batch["text"].to_pylist(), *vocabularies))

    docs = docs.withColumn("text", F.col("text").cast("string"))
    added = StructType([StructField(n, LongType()) for n in _COUNTS] + [StructField("groups", StringType())]).add("links", _type(_LINKS))
    return docs.mapInArrow(tidy(run), with_fields(docs.schema, added))


def _type(ddl: str):
    return StructType.fromDDL(f"x {ddl}")["x"].dataType


def _blocks(aligned: DataFrame) -> DataFrame:
    """Documents in blocks, with a list of the block's distinct id pairs.

    ``documents`` holds the rows, ``pairs`` and ``times`` the place in that list and the occurrences of each
    pair of each document, ``ends`` where each document's pairs end. a, b and ``held`` are the list itself:
    ids and the number of documents that hold them.
    """
    rows = StructType([f for f in aligned.schema if f.name != "links"])
    numbers = "pairs array<int>, times array<int>, ends array<int>, list array<struct<a:int,b:int,held:int>>"
    schema = StructType([StructField("block", LongType())]).add("documents", _type(f"array<{rows.simpleString()}>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in by_text_size(batches, "links", BLOCK_LINKS):
            links = batch["links"]
            ends = np.cumsum(links.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int32)
            a, b, times = (x.to_numpy(zero_copy_only=False) for x in links.flatten().flatten())
            keys, pairs, held = np.unique(a.astype(np.int64) << 32 | b, return_inverse=True, return_counts=True)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            ids = [pa.array(x.astype(np.int32)) for x in (keys >> 32, keys & 0xFFFFFFFF, held)]
            columns = [pa.array([block]), one(batch.drop_columns(["links"]).to_struct_array())]
            columns += [one(pa.array(x.astype(np.int32))) for x in (pairs, times, ends)]
            yield pa.RecordBatch.from_arrays([*columns, one(pa.StructArray.from_arrays(ids, ["a", "b", "held"]))], [*schema.names, "pairs", "times", "ends", "list"])
            block += 1

    return aligned.mapInArrow(tidy(run), StructType([*schema, *StructType.fromDDL(numbers)]))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_best`` and ``count_sum``, from how many documents of all hold each id pair.

    ``count_sum`` adds up that number over the document's links, ``n_best`` counts the links whose number is
    the highest that their id a has with any partner. Repeated rows count as documents of their own.
    Documents are handled in blocks: a pair goes through a shuffle once per block that has it, not once per
    document. Rows without links get 0.
    """
    blocks = stored(_blocks(aligned), "aligned-documents")
    listed = blocks.select("block", F.posexplode("list").alias("at", "pair")).select("block", "at", "pair.*")
    counts = listed.groupBy("a", "b").agg(F.sum("held").alias("documents"))
    best = F.col("documents") == F.max("documents").over(Window.partitionBy("a"))
    counts = stored(counts.select("a", "b", "documents", best.alias("best")), "linked-ids")
    rated = listed.join(counts, ["a", "b"]).select(F.col("block").alias("rated_block"), "at", "documents", "best")
    more = StructType([StructField("n_best", LongType()), StructField("count_sum", LongType())])

    def run(blocks: pa.Table, rated: pa.Table) -> pa.Table:
        order = np.argsort(rated["at"].to_numpy())
        rated = [rated[n].to_numpy().astype(np.int64)[order] for n in ("best", "documents")]
        tables = []
        for block in blocks.drop_columns(["block"]).to_batches(max_chunksize=1):
            pairs, times, ends = (block[n][0].values.to_numpy() for n in ("pairs", "times", "ends"))
            sums = [np.diff(np.r_[0, np.cumsum(times * values[pairs])][np.r_[0, ends]]) for values in rated]
            rows = pa.RecordBatch.from_struct_array(block["documents"][0].values)
            tables.append(pa.Table.from_batches([with_columns(rows, dict(zip(more.names, map(pa.array, sums))))]))
        return pa.concat_tables(tables)

    # One block at a time is in memory, however many a task has.
    pairs = blocks.drop("list").groupBy("block").cogroup(rated.groupBy("rated_block"))
    return pairs.applyInArrow(run, with_fields(StructType([f for f in aligned.schema if f.name != "links"]), more))
