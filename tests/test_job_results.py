"""Jobs without reference SQL, on the smallest data folder: error bounds, brute force, equal results."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from marquee.operators import recommend as rec
from marquee.plans import lists, ratings, search


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


def test_estimates_per_title_keep_their_bounds(spark, data_dir):
    raters, values = defaultdict(set), defaultdict(list)
    for r in ratings.load_ratings(spark, data_dir).select("movie_id", "user_id", "rating").collect():
        raters[r.movie_id].add(r.user_id)
        values[r.movie_id].append(r.rating)
    found = {r.movie_id: r.raters for r in ratings.approx_raters_per_title(spark, data_dir).collect()}
    errors = [abs(found[m] / len(users) - 1) for m, users in raters.items()]
    assert found.keys() == raters.keys() and max(errors) <= 0.15 and np.mean(np.array(errors) <= 0.05) >= 0.95
    for r in ratings.approx_median_rating_per_title(spark, data_dir).collect():
        own = sorted(values[r.movie_id])
        middle, slack = math.ceil(len(own) / 2), max(1, len(own) // 100)
        assert r.median in own[max(0, middle - slack - 1) : middle + slack]


def test_a_search_reads_its_own_buckets_only(spark, data_dir):
    plan = search.search_plots(spark, data_dir)._jdf.queryExecution().toString()
    assert "In(bucket" in plan.split("PushedFilters")[1]


def test_record_queries_filter_in_the_scan(spark, data_dir):
    for job in (lists.records_containing, lists.records_sql_like, lists.first_matching_names):
        assert "StringContains(genres," in job(spark, data_dir)._jdf.queryExecution().toString()


def test_recommendations_for_all_are_the_largest_products(spark):
    rows = [(u, m, float((u * m) % 5 + 1)) for u in range(12) for m in range(15) if (u + m) % 3]
    model = rec.train_als(spark.createDataFrame(rows, "user_id int, movie_id int, rating double"))
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    found = defaultdict(list)
    for r in rec.recommend_all(model, 5).orderBy("user_id", "rank").collect():
        found[r.user_id].append(r.score)
        assert r.score == pytest.approx(users[r.user_id] @ items[r.movie_id], abs=1e-4)
    assert found.keys() == users.keys()
    for user, scores in found.items():
        assert scores == pytest.approx(sorted((users[user] @ v for v in items.values()), reverse=True)[:5], abs=1e-4)


def test_most_alike_factors(spark):
    random = np.random.default_rng(2)
    vectors = {i: random.normal(size=4).round(2).tolist() for i in range(60)} | {60: [0.0] * 4}
    vectors[7] = vectors[3]
    table = spark.createDataFrame(list(vectors.items()), "id int, features array<float>")
    chosen = spark.createDataFrame([(3,), (3,), (10,), (60,), (99,)], "id int")
    found = rec.most_alike(table, chosen, 5).orderBy("id", "rank").collect()
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    for own in (3, 10):
        best = sorted((-round(cosine(vectors[own], vectors[o]), 5), o) for o in range(60) if o != own)[:5]
        assert [r.other_id for r in found if r.id == own] == [o for _, o in best]
    assert {r.id for r in found} == {3, 10} and found[0].other_id == 7 and found[0].score == 1
