"""Exact near-duplicate classes: documents whose five-word shingles overlap by three quarters.

The global order of shingle hashes is cut into fragments. Each fragment counts by itself how many of
a document's shingles another document has, and the counts are summed per document: fewer than three
quarters, and it has no partner. What is left (copies and near copies, mostly) is joined on its rarest
shingles, of which every linked pair shares one. That gives groups, in which partial overlaps are
counted per fragment again and summed per pair. No pair is ever written out; a group of any size gives
only as many links as it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import by_text_size, sent_if_few, stored, tidy
from marquee.operators.components import connected_components

SHINGLE = 5
#: Documents link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Documents and shingles that meet in one task when pairs of a group are counted.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1_000_000
#: Shingles per fragment when the pairs of two blocks are counted.
FRAGMENT = 4096

_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: bytes, hashes: _WordHashes) -> np.ndarray:
    """Sorted hashes (64 bits) of the distinct shingles of a text in UTF-8.

    Words are what ASCII white space separates, A-Z in lower case. With fewer than five words all of
    them are one shingle; without any there is none.
    """
    words = np.fromiter(map(hashes.__getitem__, text.lower().split()), np.uint64)
    if not len(words):
        return words
    length = min(SHINGLE, len(words))
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ words[i : i + len(mixed)]) * _FACTORS[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _cut(docs: DataFrame, fragments: int) -> DataFrame:
    """The shingles of blocks of documents, by fragment: 24 more bits of each, and each document's number.

    The ids and set sizes of a block go with its first fragment.
    """

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, block = _WordHashes(), TaskContext.get().partitionId() << 32
        for batch in by_text_size(batches):
            sets = [shingles(t.as_py() or b"", hashes) for t in batch["text"].cast(pa.binary())]
            sizes = np.array(list(map(len, sets)), np.int64)
            every = np.concatenate(sets)
            fragment = (every % np.uint64(fragments)).astype(np.int64)
            order = np.argsort(fragment, kind="stable")
            keys = (every[order] >> np.uint64(40)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
            owner = np.repeat(np.arange(len(sets)), sizes)
            held = np.bincount(fragment * len(sets) + owner, minlength=fragments * len(sets)).astype(np.uint32).reshape(fragments, -1)
            ends = np.cumsum(held.sum(1))
            documents = [batch["doc_id"].to_numpy().astype(np.int64).tobytes() + sizes.tobytes()] + [None] * (fragments - 1)
            columns = [
                pa.array(np.arange(fragments), pa.int32()),
                pa.array(np.full(fragments, block)),
                pa.array(documents, pa.binary()),
                pa.array([h.tobytes() for h in held], pa.binary()),
                pa.array([keys[a:b].tobytes() for a, b in zip(np.r_[0, ends[:-1]], ends)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["fragment", "block", "documents", "held", "keys"])
            block += 1

    return docs.mapInArrow(run, "fragment int, block long, documents binary, held binary, keys binary")


def _count_shared(group: pa.Table) -> pa.Table:
    """In one fragment: how many shingles of each document another document has, too."""
    keys = []
    for x in group["keys"]:
        wide = np.zeros((len(x.as_py()) // 3, 4), np.uint8)
        wide[:, :3] = np.frombuffer(x.as_py(), np.uint8).reshape(-1, 3)
        keys.append(wide.view("<u4").ravel())
    every = np.sort(np.concatenate(keys))
    repeated = np.zeros(1 << 24, bool)
    repeated[every[1:][every[1:] == every[:-1]]] = True
    counts = []
    for own, held in zip(keys, group["held"]):
        held = np.frombuffer(held.as_py(), np.uint32)
        shared = np.bincount(np.repeat(np.arange(len(held)), held), repeated[own], len(held))
        counts.append(shared.astype(np.uint32).tobytes())
    return pa.table({"block": group["block"], "documents": group["documents"], "shared": pa.array(counts, pa.binary())})


def _sum_shared(group: pa.Table) -> pa.Table:
    """The sums of a block's fragments, one row for each document."""
    shared = sum(np.frombuffer(x.as_py(), np.uint32).astype(np.int64) for x in group["shared"])
    ids, sizes = np.frombuffer(next(x.as_py() for x in group["documents"] if x.is_valid), np.int64).reshape(2, -1)
    return pa.table({"doc_id": ids, "n_shingles": sizes, "shared": shared})


def shared_shingles(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` (set size) and ``shared``: how many of them other documents have.

    ``shared`` may be a little too high, as it goes by shortened hashes, but is never too low.
    """
    fragments = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = _cut(docs, fragments).groupBy("fragment").applyInArrow(_count_shared, "block long, documents binary, shared binary")
    return counts.groupBy("block").applyInArrow(_sum_shared, "doc_id long, n_shingles long, shared long")


def _sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n``, the shingles and a hash of the whole set."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in by_text_size(batches):
            sets = [shingles(t.as_py() or b"", hashes) for t in batch["text"].cast(pa.binary())]
            whole = [xxhash.xxh128_digest(s.tobytes()) for s in sets]
            ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            flat = pa.array(np.concatenate(sets).view(np.int64))
            columns = [batch["doc_id"], pa.array(list(map(len, sets)), pa.int32()), pa.array(whole, pa.binary()), pa.ListArray.from_arrays(ends, flat)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "whole", "shingles"])

    return docs.mapInArrow(run, "doc_id long, n int, whole binary, shingles array<long>")


def _rare_links(sets: DataFrame) -> DataFrame:
    """Edges that connect all documents that share one of their rarest shingles.

    Shingles are ordered by how many documents have them. Two sets that overlap by PERCENT share one
    of the first n - PERCENT% * n + 1 of either; those of a single document are counted, not joined.
    """
    each = sets.select("doc_id", "n", F.explode("shingles").alias("shingle"))
    times = each.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    order = Window.partitionBy("doc_id").orderBy("times", "shingle")
    alone = F.col("n") - F.count("*").over(Window.partitionBy("doc_id"))
    ranked = each.join(times, "shingle").withColumn("place", F.row_number().over(order) + alone)
    first = ranked.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1).select("doc_id", "shingle")
    heads = first.groupBy("shingle").agg(F.min("doc_id").alias("a"))
    return first.join(heads, "shingle").where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()


def linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which sets at ``left`` link to those at ``right``; overlaps are counted per fragment and summed."""
    sizes = np.array(list(map(len, sets)))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    held = np.flatnonzero(common[column])
    column = (np.cumsum(common) - 1)[column[held]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], np.repeat(np.arange(len(sets)), sizes)[held[order]]
    overlap = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(common.sum()), FRAGMENT):
        a, b = np.searchsorted(column, [start, start + FRAGMENT])
        has = np.zeros((len(sets), FRAGMENT), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        overlap += has[left] @ has[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - overlap
    return 100 * overlap >= PERCENT * union


def _verified_links(group: pa.Table) -> pa.Table:
    """Edges that connect what links between (or within) two blocks of a group: one per document at most."""
    ids, block = group["doc_id"].to_numpy(), group["block"].to_numpy()
    sets = [x.values.to_numpy() for x in group["shingles"]]
    first, second = group["first"][0].as_py(), group["second"][0].as_py()
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    none = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    if not len(left) or not len(right) or len(ids) < 2:
        return none
    links = linked(sets, left, right)
    label = ids.copy()
    while True:  # the smallest id spreads along the links
        before = label.copy()
        top = np.iinfo(np.int64).max
        label[left] = np.minimum(label[left], np.where(links, label[right][None, :], top).min(1))
        label[right] = np.minimum(label[right], np.where(links, label[left][:, None], top).min(0))
        if (label == before).all():
            break
    moved = label != ids
    return pa.table({"a": label[moved], "b": ids[moved]})


def _count_groups(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links within each group (``node``, ``component``); large groups are dealt out as pairs of blocks."""
    members = stored(sets.join(groups, sets["doc_id"] == groups["node"]).select("doc_id", "component", "n", "shingles"), "near-duplicate-groups")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    dealt = members.join(members.groupBy("component").agg(blocks.alias("blocks")), "component")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("doc_id", "shingles", "component", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return pairs.groupBy("component", "first", "second").applyInArrow(_verified_links, "a long, b long")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    ``docs`` (doc_id, text) must be a stored table, as it is read twice. Null and empty texts have no
    shingles and are alone. Rows with equal ids count as one document with several texts; rows
    without an id are left out. Other columns don't matter.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = stored(shared_shingles(docs), "shared-shingles")
    own = counted.select("doc_id", "n_shingles")
    partnered = counted.where(f"n_shingles > 0 and 100 * shared >= {PERCENT} * n_shingles").select("doc_id").distinct()
    sets = stored(_sets(docs.join(sent_if_few(partnered), "doc_id", "left_semi")), "shingle-sets")
    equal = stored(sets.groupBy("whole").agg(F.min("doc_id").alias("first")), "equal-sets")
    distinct = sets.join(equal.select("first").distinct(), F.col("doc_id") == F.col("first"), "left_semi")
    links = _count_groups(distinct, connected_components(_rare_links(distinct)))
    copies = sets.join(equal, "whole").where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    classes = connected_components(links.unionByName(copies))
    return own.join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
