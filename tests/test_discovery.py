"""Graph, duplicate, near-duplicate and topic jobs checked against brute force on small inputs."""

from __future__ import annotations

import itertools
import random
from collections import deque

from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.operators import graph, similarity, topics

EDGES = [
    ("actors", "A", "t1"), ("actresses", "B", "t1"), ("actors", "C", "t2"), ("actresses", "B", "t2"),
    ("actors", "D", "t3"), ("actresses", "E", "t3"), ("actors", "F", "t4"), ("actors", "C", "t5"),
    ("actresses", "G", "t5"), ("actors", "A", "t6"),
]


def brute_components():
    nodes = {(l, p) for l, p, _ in EDGES}
    by_title = {}
    for l, p, t in EDGES:
        by_title.setdefault(t, set()).add((l, p))
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for members in by_title.values():
        first, *rest = sorted(members)
        for m in rest:
            parent[find(m)] = find(first)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    return {n: min((p, l) for l, p in groups[find(n)])[0] for n in nodes}


def test_components_match_union_find(spark):
    edges = spark.createDataFrame(EDGES, "list string, person string, title string")
    got = {(r.list, r.person): r.component for r in graph.costar_groups(edges).collect()}
    assert got == brute_components()


def test_hops_match_breadth_first_search(spark):
    edges = spark.createDataFrame(EDGES, "list string, person string, title string")
    got = {(r.list, r.person): r.hops for r in graph.hop_distances(edges, "actors", "A").collect()}
    links = {}
    by_title = {}
    for l, p, t in EDGES:
        by_title.setdefault(t, set()).add((l, p))
    for members in by_title.values():
        for a, b in itertools.permutations(members, 2):
            links.setdefault(a, set()).add(b)
    want, queue = {("actors", "A"): 0}, deque([("actors", "A")])
    while queue:
        n = queue.popleft()
        for m in links.get(n, ()):
            if m not in want:
                want[m] = want[n] + 1
                queue.append(m)
    assert got == want


def test_duplicate_groups(spark):
    plots = spark.createDataFrame(
        [(1, "A", "same text"), (2, "B", "same text"), (3, "C", "other"), (4, "D", "same text")],
        "record_id long, title string, plot string",
    )
    got = sorted(map(tuple, similarity.duplicate_groups(plots).collect()))
    assert got == [(1, "A", 1, 3), (2, "B", 1, 3), (4, "D", 1, 3)]


def test_near_duplicate_pairs_recall_and_precision(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [rng.sample(words, 30) for _ in range(12)]
    sets = []
    for i, b in enumerate(base):
        sets.append((i * 10, sorted(set(b))))
        sets.append((i * 10 + 1, sorted(set(b[:-2] + ["x1", "x2"]))))
        sets.append((i * 10 + 2, sorted(set(rng.sample(words, 30)))))
    df = spark.createDataFrame(sets, "record_id long, terms array<string>")
    got = {(r.id_a, r.id_b): r.jaccard for r in similarity.similar_pairs(df).collect()}
    truth = {}
    for (a, sa), (b, sb) in itertools.combinations(sets, 2):
        j = len(set(sa) & set(sb)) / len(set(sa) | set(sb))
        if j >= 0.8:
            truth[(min(a, b), max(a, b))] = j
    assert all(j >= 0.8 for j in got.values())
    assert all(abs(got[p] - truth[p]) < 1e-12 for p in got)
    assert len(set(got) & set(truth)) >= 0.9 * len(truth)


def test_topic_clusters_follow_the_laws(spark):
    rows = []
    for i in range(40):
        buckets = range(0, 5) if i % 2 == 0 else range(100, 105)
        rows.extend((i, f"T{i}", b, 3) for b in buckets)
    tf = spark.createDataFrame(rows, "record_id long, title string, bucket int, tf long")
    vectors = topics.bucket_vectors(tf)
    model = topics.fit_topics(vectors, k=2, seed=3, max_iter=30)
    first = {r.record_id: r.cluster for r in topics.dominant_topics(model, vectors).collect()}
    assert set(first.values()) == {0, 1}
    assert len({first[i] for i in range(0, 40, 2)}) == 1 and len({first[i] for i in range(1, 40, 2)}) == 1
    again = {r.record_id: r.cluster for r in topics.dominant_topics(topics.fit_topics(vectors, k=2, seed=3, max_iter=30), vectors).collect()}
    assert again == first


def test_a_long_chain_is_one_component(spark):
    order = random.Random(1).sample(range(2000), 2000)
    edges = spark.createDataFrame([*zip(order, order[1:]), (9000, 9001), (9001, 9000), (9500, 9500)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == dict.fromkeys(range(2000), 0) | {9000: 9000, 9001: 9000}


def test_identical_plots_are_compared_once(spark):
    rows = [(i, ["a", "b", "c"]) for i in range(60)] + [(100, ["a", "b", "c", "d"]), (101, []), (102, [])]
    sets = spark.createDataFrame(rows, "record_id long, terms array<string>")
    got = [(r.id_a, r.id_b, r.jaccard) for r in similarity.similar_pairs(sets, 0.7).collect()]
    equal = {(a, b, 1.0) for a in range(60) for b in range(a + 1, 60)}
    assert len(got) == len(set(got)) and set(got) - {(a, 100, 0.75) for a in range(60)} == equal


def test_topic_vectors_have_a_place_per_bucket(spark):
    tf = spark.createDataFrame([(1, "A", 3, 2), (1, "A", 9, 1), (2, "B", 0, 4)], "record_id long, title string, bucket int, tf long")
    got = {r.record_id: dict(zip(r.features.indices.tolist(), r.features.values)) for r in topics.bucket_vectors(tf, 10).collect()}
    assert got == {1: {3: 2.0, 9: 1.0}, 2: {0: 4.0}}


def test_topics_do_not_depend_on_how_plots_are_dealt(spark):
    rows = [(i, f"T{i}", (i * j) % 90, j) for i in range(60) for j in range(1, 9)]
    tf = spark.createDataFrame(rows, "record_id long, title string, bucket int, tf long").groupBy("record_id", "title", "bucket").agg(F.sum("tf").alias("tf"))
    vectors = topics.bucket_vectors(tf, 100)
    models = [topics.fit_topics(vectors.repartition(n), k=3, max_iter=4) for n in (1, 5)]
    assert (models[0] == models[1]).all()
