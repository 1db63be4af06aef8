"""Search and similarity jobs on the sf0.001 folder against brute-force scoring of the
stored postings."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from marquee.plans import search as ps
from tests.test_search import java_hash


def split(q: str) -> list[str]:
    q = q.rstrip(" ")
    return [] if q == "" else q.split(" ")


def bucket(t: str) -> int:
    return java_hash(t) % 10000


@pytest.fixture(scope="module")
def index(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    idx = ps.plot_index(spark, data_dir)
    post, title = defaultdict(dict), {}
    for r in idx.postings.collect():
        post[r.record_id][r.bucket] = r.weight
        title[r.record_id] = r.title
    return data_dir, post, title


def top_pairs(scores, title, k=20):
    pairs = {(round(v, 12), title[r]) for r, v in scores.items() if v > 0}
    return sorted(pairs, key=lambda p: (-p[0], [-ord(c) for c in p[1]]))[:k]


def test_search_log_matches_brute_force(spark, index):
    data_dir, post, title = index
    log = {r.search_id: r.terms for r in spark.read.parquet(f"{data_dir}/plot_searches.parquet").collect()}
    want = set()
    for sid, terms in log.items():
        qb = {bucket(t) for t in split(terms)}
        scores = {r: sum(p.get(b, 0.0) for b in qb) / 10000 for r, p in post.items()}
        want |= {(sid, i + 1, t, v) for i, (v, t) in enumerate(top_pairs(scores, title))}
    got = {(r.search_id, r["rank"], r.title, round(r.score, 12)) for r in ps.search_log_results(spark, data_dir).collect()}
    assert got == want


def test_similar_plots_match_brute_force(spark, index):
    data_dir, post, title = index
    norm = {k: math.sqrt(sum(w * w for w in v.values())) for k, v in post.items()}
    want = set()
    for c in sorted(k for k in post if norm[k] > 0)[:5]:
        scored = []
        for o in post:
            if o != c and norm[o] > 0:
                cos = sum(w * post[o].get(b, 0.0) for b, w in post[c].items()) / (norm[c] * norm[o])
                if cos > 0:
                    scored.append((-cos, o))
        want |= {(c, i + 1, o, round(-v, 9)) for i, (v, o) in enumerate(sorted(scored)[:20])}
    got = {(r.record_id, r["rank"], r.other_id, round(r.score, 9)) for r in ps.similar_plots(spark, data_dir).collect()}
    assert got == want
