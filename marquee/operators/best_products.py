"""The movies with the largest factor products for many users, without forming every product.

A product can't exceed the lengths of both vectors multiplied. Movies are taken in blocks of falling
length, and a user is done once the best movies found beat what any shorter vector could reach. The
result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.order import with_ranks
from marquee.session import fresh_path
from marquee.sources.sinks import store_table

#: Movies sent to all tasks at a time (about 5 MB of factors).
BLOCK_MOVIES = 100_000
#: Movies and users multiplied at a time.
TOGETHER = 512
#: Products are rounded to single precision, so a bound only counts if it is lower by more than this share.
ROUNDING = 1e-5

_BEST = "id int, features array<float>, movies array<int>, scores array<float>, done boolean"


def _merged(best: tuple[np.ndarray, np.ndarray], products: np.ndarray, movies: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best movies of each user so far (ids and scores, -inf where there are fewer) with new products added."""
    ids, scores = best
    scores = np.hstack([scores, products])
    width = ids.shape[1]
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    user, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    movie = np.where(column < width, ids[user, np.minimum(column, width - 1)], movies[np.maximum(column - width, 0)])
    order = np.lexsort([movie, -scores[user, column], user])
    user, column, movie = user[order], column[order], movie[order]
    place = np.arange(len(user)) - np.searchsorted(user, user)
    kept = place < k
    new_ids, new_scores = np.zeros_like(ids), np.full(ids.shape, -np.inf, np.float32)
    new_ids[user[kept], place[kept]] = movie[kept]
    new_scores[user[kept], place[kept]] = scores[user[kept], column[kept]]
    return new_ids, new_scores


def best_of_block(users: np.ndarray, best: tuple[np.ndarray, np.ndarray], factors: np.ndarray, movies: np.ndarray, after: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``best`` with a block of movies (longest vectors first) taken in, and which users are done.

    ``after`` is the length of the longest vector that comes after this block.
    """
    ids, scores = best[0].copy(), best[1].copy()
    lengths = np.linalg.norm(users.astype(np.float64), axis=1)
    limits = np.append(np.linalg.norm(factors[::TOGETHER].astype(np.float64), axis=1), after)
    open_users = np.arange(len(users))
    for i, start in enumerate(range(0, len(factors), TOGETHER)):
        part = slice(start, start + TOGETHER)
        ids[open_users], scores[open_users] = _merged((ids[open_users], scores[open_users]), users[open_users] @ factors[part].T, movies[part], k)
        bound = lengths[open_users] * limits[i + 1]
        open_users = open_users[scores[open_users, k - 1] <= bound + ROUNDING * np.abs(bound)]
        if not len(open_users):
            break
    done = np.ones(len(users), bool)
    done[open_users] = False
    return ids, scores, done


def best_products(users: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """(user_id, rank, movie_id, score): for each of ``users`` the ``k`` of ``movies`` with the largest products.

    Both are (id, features). Ties go to the smaller movie_id. Each step sends one block of movies to the users
    that aren't done; the results of a step are stored.
    """
    spark = users.sparkSession
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    ranked = with_ranks(movies.select("id", "features", (-length).alias("shortness")), ["shortness", "id"])
    ranked = ranked.withColumn("block", F.floor((F.col("rank") - 1) / BLOCK_MOVIES).cast("int"))
    ranked = store_table(ranked, fresh_path(spark, "ranked_movies"))
    longest = {r["block"]: -r["s"] for r in ranked.groupBy("block").agg(F.min("shortness").alias("s")).collect()}
    empty = lambda kind: F.array().cast(f"array<{kind}>")
    left = users.select("id", F.col("features").cast("array<float>").alias("features"), empty("int").alias("movies"), empty("float").alias("scores"), F.lit(False).alias("done"))
    found = spark.createDataFrame([], _BEST)
    for block in sorted(longest):
        rows = ranked.where(F.col("block") == block).orderBy("rank").select("id", "features").toArrow()
        factors = np.array(rows["features"].to_pylist(), np.float32)
        sent = spark.sparkContext.broadcast((factors, rows["id"].to_numpy(), longest.get(block + 1, -1.0)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            factors, names, after = sent.value
            for batch in batches:
                for start in range(0, batch.num_rows, TOGETHER):
                    part = batch.slice(start, TOGETHER)
                    ids, scores = np.zeros((part.num_rows, k), np.int64), np.full((part.num_rows, k), -np.inf, np.float32)
                    for i, (m, s) in enumerate(zip(part["movies"].to_pylist(), part["scores"].to_pylist())):
                        ids[i, : len(m)], scores[i, : len(s)] = m, s
                    own = np.array(part["features"].to_pylist(), np.float32)
                    ids, scores, done = best_of_block(own, (ids, scores), factors, names, after, k)
                    held = scores > -np.inf
                    lists = [pa.array([x[h].tolist() for x, h in zip(values, held)], pa.list_(kind)) for values, kind in ((ids, pa.int32()), (scores, pa.float32()))]
                    yield pa.RecordBatch.from_arrays([part["id"], part["features"], *lists, pa.array(done | (after < 0))], ["id", "features", "movies", "scores", "done"])

        step = store_table(left.mapInArrow(run, _BEST), fresh_path(spark, "best_movies"))
        sent.destroy()
        found, left = found.unionByName(step.where("done")), step.where("not done")
        if left.isEmpty():
            break
    best = F.posexplode(F.arrays_zip("movies", "scores")).alias("place", "best")
    return found.select(F.col("id").alias("user_id"), best).select(
        "user_id", (F.col("place") + 1).alias("rank"), F.col("best.movies").alias("movie_id"), F.col("best.scores").alias("score")
    )
