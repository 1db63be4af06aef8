"""Recommendations with explicit-feedback alternating least squares (MLlib's ALS).

The model is trained on (user_id, movie_id, rating) rows. A new user is served by appending
their taste profile to the ratings and retraining, or at once from a stored model by ``fold_in``. Top-n lists take the
largest factor dot products; already rated movies stay eligible unless excluded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.best_products import best_products

RANK = 10
MAX_ITER = 10
REG_PARAM = 0.01
SEED = 42
#: Ratings whose predictions one task checks.
TASK_RATINGS = 500_000


def train_als(
    ratings: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM, seed: int = SEED
) -> ALSModel:
    """Fit explicit ALS on ``ratings`` (user_id, movie_id, rating).

    Lineage is cut every few iterations through the context's checkpoint folder, so a lost
    executor does not replay all iterations.
    """
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        seed=seed,
        userCol="user_id",
        itemCol="movie_id",
        ratingCol="rating",
        implicitPrefs=False,
        coldStartStrategy="drop",
        checkpointInterval=5,
    )
    return als.fit(ratings.select("user_id", "movie_id", F.col("rating").cast("float").alias("rating")))


def factor_table(model: ALSModel) -> DataFrame:
    """(side, id, features): one row per trained user ('user') and movie ('item')."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id"), F.col("features"))
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id"), F.col("features"))
    return users.unionByName(items)


def store_model(model: ALSModel, path: str) -> ALSModel:
    """Save the model and load it back."""
    model.write().overwrite().save(path)
    return ALSModel.load(path)


def append_ratings(ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """UNION ALL of two (user_id, movie_id, rating) tables; nothing is deduplicated."""
    cols = ["user_id", "movie_id", "rating"]
    return ratings.select(*cols).unionByName(new_ratings.select(*cols))


def retrain_with_user(ratings: DataFrame, new_ratings: DataFrame, **params) -> ALSModel:
    """Serve a new user by appending their ratings and retraining from scratch (no fold-in)."""
    return train_als(append_ratings(ratings, new_ratings), **params)


def prediction_errors(model: ALSModel, rows: DataFrame, mean: float) -> DataFrame:
    """One row (predicted, train_rmse, rmse, baseline_rmse) over ``rows`` (user_id, movie_id, rating, test).

    Only rows whose user and movie the model knows are predicted. ``rmse`` and ``baseline_rmse``, the error
    of always guessing ``mean``, are over the test rows; they are null without any. Ratings are dealt into a
    grid by user and movie, and factors go to their line of it, so no rating is shuffled with its factors.
    """
    side = max(1, math.ceil(math.sqrt(rows.count() / TASK_RATINGS)))
    part = lambda c: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(side))
    each = F.explode(F.sequence(F.lit(0), F.lit(side - 1))).alias("each")
    users = model.userFactors.select("id", "features", each).select(F.lit(True).alias("user"), "id", "features", (part("id") * side + F.col("each")).alias("cell"))
    movies = model.itemFactors.select("id", "features", each).select(F.lit(False).alias("user"), "id", "features", (F.col("each") * side + part("id")).alias("cell"))
    placed = rows.select("user_id", "movie_id", "test", F.col("rating").cast("double"), (part("user_id") * side + part("movie_id")).alias("cell"))

    def run(rated: pa.Table, factors: pa.Table) -> pa.Table:
        vectors, known = [], np.ones(rated.num_rows, bool)
        for column, own in (("user_id", factors["user"]), ("movie_id", pc.invert(factors["user"]))):
            found = factors.filter(own)
            at = pc.index_in(rated[column].cast(pa.int64()), found["id"].cast(pa.int64()))
            known &= at.is_valid().to_numpy()
            vectors.append((found["features"].combine_chunks().flatten().to_numpy().astype(float).reshape(found.num_rows, -1), at.fill_null(0).to_numpy()))
        (u, i), (v, j) = vectors
        test, rating = rated["test"].to_numpy()[known], rated["rating"].to_numpy()[known]
        error = np.einsum("ij,ij->i", u[i[known]], v[j[known]]) - rating if known.any() else rating
        sums = [test.sum(), (~test).sum(), (error[~test] ** 2).sum(), (error[test] ** 2).sum(), ((rating[test] - mean) ** 2).sum()]
        return pa.table({name: [float(x)] for name, x in zip(names, sums)})

    names = ["tested", "trained", "train", "test", "baseline"]
    sums = placed.groupBy("cell").cogroup(users.unionByName(movies).groupBy("cell")).applyInArrow(run, ", ".join(f"{n} double" for n in names))
    root_mean = lambda squares, number: F.sqrt(F.try_divide(F.sum(squares), F.sum(number)))
    return sums.agg(
        F.coalesce(F.sum("tested"), F.lit(0)).cast("long").alias("predicted"),
        root_mean("train", "trained").alias("train_rmse"),
        root_mean("test", "tested").alias("rmse"),
        root_mean("baseline", "tested").alias("baseline_rmse"),
    )


def recommend_top_n(model: ALSModel, users: DataFrame, n: int = 5) -> DataFrame:
    """(user_id, rank, movie_id, score) for the given users' top ``n`` movies.

    Unknown users give no rows. Scores are the raw factor dot products.
    """
    recs = model.recommendForUserSubset(users.select(F.col("user_id")).distinct(), n)
    return recs.select("user_id", F.posexplode("recommendations").alias("pos", "rec")).select(
        "user_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("rec.movie_id").alias("movie_id"),
        F.col("rec.rating").alias("score"),
    )


def recommend_all(model: ALSModel, n: int = 5) -> DataFrame:
    """Top ``n`` movies for every trained user."""
    return best_products(model.userFactors, model.itemFactors, n)


def fold_in(entries: DataFrame, movies: DataFrame, reg_param: float = REG_PARAM) -> DataFrame:
    """(id, features) of users who weren't in the training, from their ``entries`` (user_id, movie_id, rating).

    ``movies`` (id, features) stays as it is: each user's vector is the least-squares solution that training
    would give it next to these movies. The sums of a user's equations are added up before the shuffle, so
    only one row per user, of a fixed size, is solved. Users without a known movie give no row.
    """
    rank = len(movies.select("features").first()["features"]) if not movies.isEmpty() else 0
    rated = entries.join(movies.select(F.col("id").alias("movie_id"), F.col("features").cast("array<double>").alias("v")), "movie_id")
    at = lambda i: F.col("v")[i]
    pairs = [(i, j) for i in range(rank) for j in range(i + 1)]
    sums = [F.sum(at(i) * at(j)) for i, j in pairs] + [F.sum(at(i) * F.col("rating")) for i in range(rank)]
    equations = rated.groupBy("user_id").agg(F.count("*").alias("n"), F.array(*sums).cast("array<double>").alias("sums"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solved = []
            for n, values in zip(batch["n"].to_pylist(), batch["sums"].to_pylist()):
                square = np.zeros((rank, rank))
                for (i, j), value in zip(pairs, values):
                    square[i, j] = square[j, i] = value
                solved.append(np.linalg.solve(square + reg_param * n * np.eye(rank), values[len(pairs) :]).tolist())
            yield pa.RecordBatch.from_arrays([batch["user_id"], pa.array(solved, pa.list_(pa.float32()))], ["id", "features"])

    return equations.mapInArrow(run, "id int, features array<float>")


def recommend_unseen(model: ALSModel, user_id: int, seen: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` movies for one user among the movies it has not rated.

    Every trained movie is scored against the user's factors (the one user row is broadcast
    and matched on user_id), the seen movies are removed, and a distributed top-n keeps the
    best ``n``.
    """
    user = model.userFactors.where(F.col("id") == user_id).select(
        F.col("id").alias("user_id"), F.col("features").alias("u")
    )
    items = model.itemFactors.select(
        F.lit(user_id).alias("user_id"), F.col("id").alias("movie_id"), F.col("features").alias("v")
    )
    dot = F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0).cast("float"), lambda acc, x: acc + x)
    scored = (
        items.join(F.broadcast(user), "user_id")
        .join(seen.select("movie_id").distinct(), "movie_id", "left_anti")
        .select("user_id", "movie_id", dot.alias("score"))
    )
    order = [F.desc("score"), F.asc("movie_id")]
    top = scored.orderBy(*order).limit(n)
    return top.select("user_id", F.row_number().over(Window.orderBy(*order)).alias("rank"), "movie_id", "score")


def name_recommendations(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach movie titles after the cut (inner join): missing ids drop out, doubled ids repeat."""
    return recs.join(movies.select("movie_id", "title"), "movie_id").select(
        "user_id", "rank", "movie_id", "title", "score"
    )


def most_alike(factors: DataFrame, chosen: DataFrame, k: int = 20) -> DataFrame:
    """(id, rank, other_id, score): for each chosen id the ``k`` others with the closest factors.

    ``factors`` is (id, features) of one side of a model. score = cosine of the two vectors, rounded
    to 6 decimals; ties go to the smaller other_id, zero vectors take no part. Every chosen id is
    scored against all others: the factor rows are dealt into parts, the chosen ones go to each part,
    and only a part's own best ``k`` are shuffled.
    """
    parts = int(factors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    rows = factors.select("id", F.col("features").cast("array<double>").alias("v"))
    rows = rows.withColumn("norm", F.sqrt(dot("v", "v"))).where("norm > 0")
    queries = rows.join(chosen.select("id").distinct(), "id", "left_semi").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    others = rows.select(F.col("id").alias("other_id"), F.col("v").alias("w"), F.col("norm").alias("other_norm"))
    others = others.withColumn("part", F.pmod(F.hash("other_id"), F.lit(parts)))
    score = F.round(dot("v", "w") / (F.col("norm") * F.col("other_norm")), 6).alias("score")
    scored = queries.join(others, "part").where("id <> other_id").select("id", "other_id", score)
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("id", "rank", "other_id", "score")
