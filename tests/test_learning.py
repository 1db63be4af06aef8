"""Jobs that learn from the data and measure themselves: the recommender's errors and genres told from plots."""

from __future__ import annotations

import math
import random

import numpy as np

from marquee.operators import best_products
from marquee.operators import recommend as rec
from marquee.operators.order import with_ranks
from marquee.plans import ratings
from marquee.session import ensure_checkpoint_dir


def test_ranks_follow_the_order(spark):
    chance = random.Random(1)
    rows = [(chance.randrange(40), i) for i in range(2000)]
    chance.shuffle(rows)
    found = with_ranks(spark.createDataFrame(rows, "a int, b long").repartition(7), ["a", "b"]).collect()
    assert [(r.a, r.b) for r in sorted(found, key=lambda r: r["rank"])] == sorted(rows)
    assert sorted(r["rank"] for r in found) == list(range(1, 2001))
    assert with_ranks(spark.createDataFrame([], "a int, b long"), ["a", "b"]).count() == 0


def test_the_latest_fifth_is_kept_out(spark):
    rows = [(i, i % 7, i % 5, 3.0, None if i % 10 == 0 else (1000 - i) // 3) for i in range(200)]
    table = spark.createDataFrame(rows, "line_id long, user_id int, movie_id int, rating double, at long")
    split = ratings.split_by_time(table.selectExpr("line_id", "user_id", "movie_id", "cast(line_id as double) rating", "timestamp_seconds(at) rated_at"))
    timed = sorted((r[4], r[0]) for r in rows if r[4] is not None)
    want = {line for _, line in timed[len(timed) - len(timed) // 5 :]}
    assert {int(r.rating) for r in split.where("test").collect()} == want and split.count() == 200


def test_errors_match_numpy(spark):
    ensure_checkpoint_dir(spark)
    chance = random.Random(2)
    taste = lambda u, m: 1 + 4 * ((u * 7 + m * 3) % 11) / 10
    rows = [(u, m, taste(u, m), chance.random() < 0.2) for u in range(30) for m in range(20) if chance.random() < 0.7]
    rows += [(99, 3, 1.0, True), (4, 99, 1.0, True)]  # unknown to the model
    table = spark.createDataFrame(rows, "user_id int, movie_id int, rating double, test boolean")
    model = rec.train_als(table.where("not test"))
    found = rec.prediction_errors(model, table, 2.5).first()
    u, m = ({r.id: np.array(r.features) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    errors = {t: [(u[a] @ m[b] - x, x - 2.5) for a, b, x, test in rows if test == t and a in u and b in m] for t in (True, False)}
    root_mean = lambda t, k: math.sqrt(np.mean([e[k] ** 2 for e in errors[t]]))
    assert found.predicted == len(errors[True]) == sum(r[3] for r in rows) - 2
    assert np.allclose([found.train_rmse, found.rmse, found.baseline_rmse], [root_mean(False, 0), root_mean(True, 0), root_mean(True, 1)], atol=1e-5)


def test_evaluation_of_a_data_folder(spark, data_root):
    found = ratings.evaluate_recommender(spark, f"{data_root}/sf0.001", (0.01, 1.0)).collect()
    assert sorted(r.regularization for r in found) == [0.01, 1.0]
    assert len({(r.train_rows, r.test_rows, r.predicted, r.baseline_rmse) for r in found}) == 1
    rows = [r.rating for r in ratings.ratings_table(spark, f"{data_root}/sf0.001").collect()]
    assert found[0].train_rows + found[0].test_rows == len(rows)
    assert min(found, key=lambda r: r.regularization).train_rmse < np.std(rows)


def test_best_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(best_products, "BLOCK_MOVIES", 150)
    chance = np.random.default_rng(5)
    movies = chance.normal(size=(700, 4)) * chance.pareto(2, (700, 1))
    movies[100:110] = movies[3]  # equal vectors: ties
    users = np.vstack([chance.normal(size=(40, 4)), np.zeros((1, 4))])
    table = lambda rows: spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows.astype(np.float32))], "id int, features array<float>")
    found = best_products.best_products(table(users), table(movies), 5).collect()
    products = users.astype(np.float32) @ movies.astype(np.float32).T
    for user, row in enumerate(products):
        mine = sorted((r["rank"], r.movie_id, r.score) for r in found if r.user_id == user)
        order = np.lexsort([np.arange(len(row)), -np.round(row, 4)])[:5]
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([s for _, _, s in mine], row[order], atol=1e-4)
        assert not user == 40 or [m for _, m, _ in mine] == [0, 1, 2, 3, 4]
    few = best_products.best_products(table(users), table(movies[:3]), 5)
    assert few.count() == 3 * len(users)


def test_a_new_user_gets_the_vector_that_training_would_give(spark):
    ensure_checkpoint_dir(spark)
    chance = random.Random(6)
    rows = [(u, m, float(chance.randrange(1, 6))) for u in range(40) for m in range(25) if chance.random() < 0.6]
    ratings_of = lambda rows: spark.createDataFrame(rows, "user_id int, movie_id int, rating double")
    model = rec.train_als(ratings_of(rows))
    new = [(1000 + u, m, x) for u, m, x in rows if u < 5] + [(1000, 999, 5.0), (2000, 999, 5.0)]
    found = {r.id: np.array(r.features) for r in rec.fold_in(ratings_of(new), model.itemFactors).collect()}
    trained = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, float) for r in model.itemFactors.collect()}
    assert found.keys() == {1000 + u for u in range(5)}
    for u in range(5):
        v, x = np.array([items[m] for a, m, _ in rows if a == u]), np.array([x for a, _, x in rows if a == u])
        want = np.linalg.solve(v.T @ v + 0.01 * len(x) * np.eye(10), v.T @ x)
        assert np.allclose(found[1000 + u], want, rtol=1e-4, atol=1e-5) and np.allclose(v @ trained[u], v @ want, rtol=1e-2, atol=1e-2)


def test_new_users_are_answered_one_by_one(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    together = ratings.recommend_from_stored_model(spark, data_dir).collect()
    user = together[0].user_id
    alone = ratings.recommend_from_stored_model(spark, data_dir, [user]).collect()
    places = lambda rows: {r["rank"]: (r.movie_id, r.title, round(r.score, 4)) for r in rows if r.user_id == user}
    assert places(alone) == places(together) and len(alone) == len(places(alone)) == 5


def test_errors_are_the_same_on_a_finer_grid(spark, monkeypatch):
    ensure_checkpoint_dir(spark)
    rows = [(u, m, 1.0 + (u * 7 + m * 3) % 5, (u + m) % 4 == 0) for u in range(20) for m in range(15)]
    table = spark.createDataFrame(rows, "user_id int, movie_id int, rating double, test boolean")
    model = rec.train_als(table.where("not test"))
    whole = rec.prediction_errors(model, table, 2.5).first()
    monkeypatch.setattr(rec, "TASK_RATINGS", 20)
    assert np.allclose(whole, rec.prediction_errors(model, table, 2.5).first())
