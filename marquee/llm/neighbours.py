"""Approximate nearest neighbours: a graph built by NN-descent, searched greedily.

Each distinct vector is a node. Nodes that share a neighbour are compared and keep the nearest they
meet, round after round, until few lists change. The first lists come from cells between random
planes. A search walks the graph: it looks at the neighbours of the nearest nodes found so far until
none of those is left to look at. Equal vectors are one node, so copies cost nothing.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.batches import stored, with_columns, with_fields

#: Neighbours kept per node, and nodes that a search keeps in view.
DEGREE, WIDTH = 20, 200
#: Sets of random planes for the first lists, and nodes that a cell has on average.
TABLES, CELL = 4, 200
#: Nodes around one neighbour that are compared at a time; more are dealt out at random.
TOGETHER = 256
#: Nodes whose lists one task holds.
TASK_NODES = 4000
#: Rounds end when fewer than this share of all list places changed, or after MOST_ROUNDS, but not
#: before each node has a full list: a search finds nothing from a node without neighbours.
LEAST_CHANGE, MOST_ROUNDS = 0.02, 8

_MET = "node long, near long, distance double"
_MEMBER = ["place", "member", "code", "scale", "worst"]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of rows that can be compared, repeated rows once.

    Vectors that are null, zero, of another length than most, or hold null or non-finite components
    take no part; neither do rows without an id.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )
    length = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return vectors.where(F.size("vector") == (length["size"] if length else 0)).distinct()


def _bucket(node: Column | str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(buckets)).alias("bucket")


def _coded(nodes: DataFrame) -> DataFrame:
    """``node`` and its vector in one byte per component, times ``scale``.

    The graph is built from these, which takes a quarter of the shuffles; searches use the vectors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            scale = np.abs(x).max(axis=1, initial=0) / 127
            codes = np.rint(x / scale[:, None]).astype(np.int8)
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale)], ["node", "code", "scale"])

    return nodes.mapInArrow(run, "node long, code binary, scale double")


def _decoded(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.int8)
    return codes.reshape(rows.num_rows, -1) * rows["scale"].to_numpy()[:, None]


def _compare(group: pa.Table) -> pa.Table:
    """All members of each place against each other; each keeps those nearer than its worst so far."""
    place, node = group["place"].to_numpy(), group["member"].to_numpy()
    vectors = _decoded(group)
    worst = group["worst"].to_numpy()
    order = np.lexsort((np.random.default_rng(len(node)).random(len(node)), place))
    cuts = np.r_[0, np.flatnonzero(np.diff(place[order])) + 1, len(node)]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start, end in zip(cuts[:-1], cuts[1:]):
        for rows in np.array_split(order[start:end], math.ceil((end - start) / TOGETHER)):
            if len(rows) < 2:
                continue
            x = vectors[rows]
            square = np.einsum("ij,ij->i", x, x)
            distance = np.maximum(square[:, None] + square[None, :] - 2 * x @ x.T, 0)
            distance[node[rows][:, None] == node[rows][None, :]] = np.inf
            if len(rows) > DEGREE + 1:  # a list has no room for more, also of equal distance
                np.put_along_axis(distance, np.argpartition(distance, DEGREE - 1, axis=1)[:, DEGREE:], np.inf, axis=1)
            i, j = np.nonzero(distance < worst[rows][:, None])
            found.append((node[rows[i]], node[rows[j]], distance[i, j]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    return pa.table(dict(zip(("node", "near", "distance"), columns)))


def _keep_nearest(lists: pa.Table, met: pa.Table) -> pa.Table:
    """The nearest of a node's old list and those it met; ``fresh`` marks the new ones."""
    node, near, distance = (np.concatenate([lists[c].to_numpy(), met[c].to_numpy()]) for c in ("node", "near", "distance"))
    fresh = np.arange(len(node)) >= lists.num_rows
    order = np.lexsort((fresh, near, node))  # each pair once, the old entry first
    order = order[np.r_[True, (np.diff(node[order]) != 0) | (np.diff(near[order]) != 0)]] if len(order) else order
    order = order[np.lexsort((near[order], distance[order], node[order]))]
    first = np.r_[True, np.diff(node[order]) != 0] if len(order) else np.empty(0, bool)
    at = np.arange(len(order))
    order = order[at - np.maximum.accumulate(np.where(first, at, 0)) < DEGREE] if len(order) else order
    return pa.table({"node": node[order], "near": near[order], "distance": distance[order], "fresh": fresh[order].astype(np.int32)})


def _dealt(members: DataFrame, member: str, number: int) -> DataFrame:
    """Cut each ``place`` of more than TOGETHER members into random ones of that many at most.

    So no task gets all members of a dense region, or of a node that very many others list: tasks take
    ranges of the places and, within a place, of its members in random order. The place at the edge
    of a range is cut there; the edges move with ``number``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, size = None, 0  # the place that the batch before ended in, and its members so far
        for batch in batches:
            if not batch.num_rows:
                continue
            place, at = batch["place"].to_numpy(), np.arange(batch.num_rows)
            begins = np.r_[place[0] != last, place[1:] != place[:-1]]
            counted = at - np.maximum.accumulate(np.where(begins, at, -size))
            last, size = place[-1], int(counted[-1]) + 1
            yield with_columns(batch, {"part": pa.array(counted // TOGETHER)})

    order = [F.xxhash64("place", F.lit(number)), F.col("place"), F.xxhash64(member, F.lit(number))]
    ranges = members.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = ranges.mapInArrow(cut, with_fields(members.schema, StructType().add("part", "long")))
    return parts.withColumn("place", F.xxhash64("place", "part", F.spark_partition_id())).drop("part")


def _random_places(open_: DataFrame, coded: DataFrame, count: int, number: int) -> DataFrame:
    """``node`` and ``place``: the nodes of ``open_`` dealt out at random, each place with many other nodes."""
    places = math.ceil(open_.count() / (TOGETHER // 4))
    place = F.xxhash64(F.lit("random"), F.pmod(F.xxhash64("node", F.lit(number)), F.lit(places))).alias("place")
    others = coded.where(F.pmod(F.xxhash64(F.lit(number), "node"), F.lit(count)) < places * (TOGETHER * 3 // 4))
    return open_.select("node", place).unionByName(others.select("node", place))


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """``node``, ``near`` and squared ``distance``: about the DEGREE nearest of each node (node, vector)."""
    count = nodes.count()
    buckets = max(1, math.ceil(count / TASK_NODES))
    size = F.size("vector")
    coded = stored(_coded(nodes), "coded-vectors")
    planes = max(0, math.ceil(math.log2(max(count, 1) / CELL)))
    width = nodes.select(size.alias("size")).first()
    normals = np.random.default_rng(5).normal(size=(TABLES, planes, width["size"] if width else 1)).round(4)
    middle = np.zeros(normals.shape[2])
    if planes:
        at = nodes.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col").alias("mean")).collect()
        middle[[r["pos"] for r in at]] = [r["mean"] for r in at]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _decoded(batch) - middle
            for table in range(TABLES):
                sides = (x @ normals[table].T > 0) @ (1 << np.arange(planes)) if planes else np.zeros(len(x))
                place = pa.array(sides.astype(np.int64) * TABLES + table)
                yield pa.RecordBatch.from_arrays([place, batch["node"], batch["code"], batch["scale"], pa.array(np.full(len(x), np.inf))], _MEMBER)

    members = _dealt(coded.mapInArrow(cells, "place long, member long, code binary, scale double, worst double"), "member", 0)
    lists = nodes.sparkSession.createDataFrame([], f"{_MET}, fresh int")
    for number in itertools.count():
        met = members.groupBy(_bucket("place", buckets)).applyInArrow(_compare, _MET)
        lists = lists.groupBy(_bucket("node", buckets)).cogroup(met.groupBy(_bucket("node", buckets))).applyInArrow(_keep_nearest, f"{_MET}, fresh int")
        lists = stored(lists, f"neighbour-lists-{number}")
        full = lists.groupBy("node").count().where(F.col("count") >= min(DEGREE, count - 1))
        open_ = coded.select("node").join(full, "node", "left_anti") if count > 1 else coded.limit(0)
        some_open = not open_.isEmpty()
        if not some_open and (number >= MOST_ROUNDS or (lists.agg(F.sum("fresh")).first()[0] or 0) < LEAST_CHANGE * count * DEGREE):
            break
        # Around each node meet the node, those in its list and those that list it.
        worst = F.when(F.count("*") < DEGREE, F.lit(float("inf"))).otherwise(F.max("distance")).alias("worst")
        known = coded.join(lists.groupBy("node").agg(worst), "node", "left").fillna(float("inf"), "worst")
        around = lists.select("node", F.col("near").alias("place")).unionByName(lists.select(F.col("near").alias("node"), F.col("node").alias("place")))
        around = around.unionByName(coded.select("node", F.col("node").alias("place")))
        if some_open:
            around = around.unionByName(_random_places(open_, coded, count, number))
        around = _dealt(around.distinct(), "node", number + 1)
        members = around.join(known, "node").select("place", F.col("node").alias("member"), "code", "scale", "worst")
    return lists.drop("fresh")


def _distance(a: str, b: str) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, width: int = WIDTH) -> DataFrame:
    """``query``, ``node`` and ``distance``: the ``width`` nearest nodes that each query's walk finds.

    ``queries`` has query, target (the vector looked for) and start (the node where the walk begins).
    """
    targets = queries.select("query", "target")
    place = F.row_number().over(Window.partitionBy("query").orderBy("distance", "node"))
    start = queries.join(nodes, F.col("start") == F.col("node"))
    view = stored(start.select("query", "node", _distance("target", "vector").alias("distance"), F.lit(False).alias("seen")), "search")
    ways = graph.select("node", "near").unionByName(graph.select(F.col("near").alias("node"), F.col("node").alias("near")))
    while not view.where("not seen").isEmpty():
        ahead = view.where("not seen").join(ways, "node").select("query", F.col("near").alias("node")).distinct()
        new = ahead.join(view, ["query", "node"], "left_anti").join(nodes, "node").join(targets, "query")
        new = new.select("query", "node", _distance("target", "vector").alias("distance"), F.lit(False).alias("seen"))
        both = view.withColumn("seen", F.lit(True)).unionByName(new)
        view = stored(both.withColumn("place", place).where(F.col("place") <= width).drop("place"), "search")
    return view.drop("seen")


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` nearest other rows found for each row (vec_id, vector) that ``is_query`` picks.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance; equal distances go to
    the smaller vec_id. See ``usable`` for rows that take no part.
    """
    rows = stored(usable(vectors), "vectors")
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    # Of equal vectors, the k + 1 smallest ids are all that a result can need.
    copies = rows.withColumn("place", order).where(F.col("place") <= k + 1)
    first = F.min("vec_id").over(Window.partitionBy("vector")).alias("node")
    copies = stored(copies.select("vec_id", "vector", "place", first), "vector-copies")
    nodes = copies.where("place = 1").select("node", "vector")
    queries = rows.where(is_query).join(nodes, "vector").select(F.col("vec_id").alias("query"), F.col("vector").alias("target"), F.col("node").alias("start"))
    found = search(neighbour_graph(nodes), nodes, queries, max(WIDTH, 2 * k))
    found = found.join(copies.select("vec_id", "node"), "node").where("vec_id <> query")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "vec_id"))
    return found.select(F.col("query").alias("query_id"), rank.alias("rank"), "vec_id", F.col("distance").alias("score")).where(F.col("rank") <= k)
