"""Jobs over the rating site's tables of a data folder: parsing, summaries and recommendations.

Tables: ``rating_rows`` (line_id, line, landed_at), ``movie_rows`` (line_id, line) and
``taste_profiles`` (entry_id, user_id, movie_id, rating).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ratings as rt
from marquee.operators import recommend as rec
from marquee.operators.best_products import best_products
from marquee.operators.order import with_ranks
from marquee.session import ensure_checkpoint_dir, fresh_path
from marquee.sources.files import read_table, table_path
from marquee.sources.sinks import delimited_line, store_table, stored_once, write_quarantine, write_text_lines

RATING_ROWS = "rating_rows"
MOVIE_ROWS = "movie_rows"
TASTE_PROFILES = "taste_profiles"


def parsed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.parse_rating_lines(read_table(spark, data_dir, RATING_ROWS))


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ratings, one row per line_id."""
    return rt.accepted_ratings(parsed_ratings(spark, data_dir))


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rating rows with repeated deliveries still present (for summaries that drop
    the copies inside their own grouping)."""
    return rt.accepted_lines(parsed_ratings(spark, data_dir))


def rating_line_count(spark: SparkSession, data_dir: str) -> int:
    """Lines of the ratings table, copies and rejects included; Spark reads only the ends of its files for it."""
    return spark.read.parquet(table_path(data_dir, RATING_ROWS)).count()


def movies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.parse_movie_rows(read_table(spark, data_dir, MOVIE_ROWS))


def load_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ratings, one per line_id, stored as Parquet; rejected lines go to a quarantine."""
    out_dir = out_dir or fresh_path(spark, "load_ratings")
    parsed = parsed_ratings(spark, data_dir)
    write_quarantine(rt.rating_rejects(parsed), f"{out_dir}/rejects")
    return store_table(rt.accepted_ratings(parsed), f"{out_dir}/ratings")


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.rating_rejects(parsed_ratings(spark, data_dir))


def load_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_table(spark, data_dir).select("line_id", "movie_id", "title")


def join_ratings_titles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings with cleaned titles; also written as 'title,user_id,rating' text lines."""
    out_dir = out_dir or fresh_path(spark, "join_ratings_titles")
    joined = store_table(
        rt.ratings_with_titles(ratings_table(spark, data_dir), movies_table(spark, data_dir)), f"{out_dir}/table"
    )
    write_text_lines(
        joined.select(delimited_line(["title", F.col("user_id").cast("string"), F.col("rating").cast("string")], ",")),
        f"{out_dir}/text",
    )
    return joined


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.orphan_ratings(ratings_table(spark, data_dir), movies_table(spark, data_dir))


def upsert_latest_ratings(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the latest rating per (user, movie) into a stored current-ratings table.

    The stored table is merged with the new rows by the same latest-wins rule and written as a
    new version, so merging the same input again leaves it unchanged.
    """
    from marquee.operators.tables import merge_latest

    table_dir = table_dir or fresh_path(spark, "current_ratings")
    return merge_latest(spark, rt.latest_ratings(ratings_table(spark, data_dir)), table_dir)


def title_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = rating_line_count(spark, data_dir)
    return rt.title_rating_summary(rating_lines(spark, data_dir), movies_table(spark, data_dir), rows)


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = rating_line_count(spark, data_dir)
    return rt.genre_rating_summary(rating_lines(spark, data_dir), movies_table(spark, data_dir), rows)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.user_activity_summary(rating_lines(spark, data_dir), rating_line_count(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.rating_histogram(ratings_table(spark, data_dir))


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.monthly_rating_counts(ratings_table(spark, data_dir))


def top_rated_titles(spark: SparkSession, data_dir: str, min_ratings: int = 50, k: int = 20) -> DataFrame:
    return rt.top_rated(title_rating_summary(spark, data_dir), min_ratings, k)


def approx_raters_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.approx_raters(ratings_table(spark, data_dir))


def approx_median_rating_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.approx_median_rating(ratings_table(spark, data_dir))


# --- recommendations -----------------------------------------------------------------------


def _training_ratings(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The parsed ratings, stored once so every ALS iteration reads files, not the parse plan."""
    return store_table(ratings_table(spark, data_dir).select("user_id", "movie_id", "rating"), f"{out_dir}/training")


def train_recommender(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train ALS on all parsed ratings, save the model, and return its factor table."""
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or fresh_path(spark, "train_recommender")
    model = rec.train_als(_training_ratings(spark, data_dir, out_dir))
    model = rec.store_model(model, f"{out_dir}/model")
    return rec.factor_table(model)


def _retrained_for(spark: SparkSession, data_dir: str, user: int, out_dir: str):
    profile = read_table(spark, data_dir, TASTE_PROFILES).where(F.col("user_id") == user)
    model = rec.store_model(rec.retrain_with_user(_training_ratings(spark, data_dir, out_dir), profile), f"{out_dir}/model")
    return model, profile


def recommend_for_new_user(spark: SparkSession, data_dir: str, user: int = 0, out_dir: str | None = None) -> DataFrame:
    """Add the user's taste profile, retrain, save the model and name the top five movies."""
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or fresh_path(spark, "recommend_for_new_user")
    model, _ = _retrained_for(spark, data_dir, user, out_dir)
    users = spark.range(1).select(F.lit(user).cast("int").alias("user_id"))
    top = rec.recommend_top_n(model, users, 5)
    return rec.name_recommendations(top, load_movie_titles(spark, data_dir))


def recommend_unseen_for_new_user(
    spark: SparkSession, data_dir: str, user: int = 0, out_dir: str | None = None
) -> DataFrame:
    """As ``recommend_for_new_user``, with the movies of the user's profile excluded first."""
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or fresh_path(spark, "recommend_unseen_for_new_user")
    model, profile = _retrained_for(spark, data_dir, user, out_dir)
    top = rec.recommend_unseen(model, user, profile, 5)
    return rec.name_recommendations(top, load_movie_titles(spark, data_dir))


def recommend_all_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top five movies for every user of the ratings."""
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or fresh_path(spark, "recommend_all_users")
    model = rec.train_als(_training_ratings(spark, data_dir, out_dir))
    return rec.recommend_all(model, 5)


def rerating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest rating of every movie a user rated more than once."""
    return rt.rerating_changes(ratings_table(spark, data_dir))


def _chosen(spark: SparkSession, data_dir: str, column: str, ids: list[int] | None) -> DataFrame:
    """The given ids, or all that occur in the taste profiles."""
    if ids is not None:
        return spark.createDataFrame([(int(i),) for i in ids], f"{column} int")
    return read_table(spark, data_dir, TASTE_PROFILES).select(column).where(F.col(column).isNotNull()).distinct()


def similar_movies_by_ratings(
    spark: SparkSession, data_dir: str, movies: list[int] | None = None, k: int = 20, out_dir: str | None = None
) -> DataFrame:
    """For chosen movies (default: those in the taste profiles), the ``k`` that the same people like."""
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or fresh_path(spark, "similar_movies_by_ratings")
    model = rec.train_als(_training_ratings(spark, data_dir, out_dir))
    chosen = _chosen(spark, data_dir, "movie_id", movies).select(F.col("movie_id").alias("id"))
    alike = rec.most_alike(model.itemFactors, chosen, k)
    titles = load_movie_titles(spark, data_dir).groupBy("movie_id").agg(F.min_by("title", "line_id").alias("title"))
    named = alike.join(titles.withColumnRenamed("movie_id", "other_id"), "other_id", "left")
    return named.select(F.col("id").alias("movie_id"), "rank", "other_id", "title", "score")


def similar_users(
    spark: SparkSession, data_dir: str, users: list[int] | None = None, k: int = 20, out_dir: str | None = None
) -> DataFrame:
    """For chosen users (default: those with a taste profile), the ``k`` users with the closest tastes.

    The chosen users' taste profiles are added to the ratings before training.
    """
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or fresh_path(spark, "similar_users")
    chosen = _chosen(spark, data_dir, "user_id", users)
    finite = ~F.isnan("rating") & (F.abs("rating") < float("inf"))
    profiles = read_table(spark, data_dir, TASTE_PROFILES).where(finite).join(chosen, "user_id", "left_semi")
    model = rec.retrain_with_user(_training_ratings(spark, data_dir, out_dir), profiles)
    alike = rec.most_alike(model.userFactors, chosen.select(F.col("user_id").alias("id")), k)
    return alike.select(F.col("id").alias("user_id"), "rank", "other_id", "score")


#: Of the ratings with a time, one in so many is kept out of training: the latest ones.
TEST_SHARE = 5


def split_by_time(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, test): the latest fifth of the ratings that have a time is the test part.

    Ratings of the same moment are ordered by line_id.
    """
    order = ["rated_at", "line_id"]
    timed = ratings.where(F.col("rated_at").isNotNull()).select(*order)
    n = timed.count()
    last = with_ranks(timed, order).where(F.col("rank") == n - n // TEST_SHARE).select(F.struct(*order).alias("last"))
    later = F.col("rated_at").isNotNull() & (F.struct(*order) > F.col("last"))
    rows = ratings.join(F.broadcast(last), how="left")  # one row, or none if no rating has a time
    return rows.select("user_id", "movie_id", "rating", F.coalesce(later, F.lit(False)).alias("test"))


def evaluate_recommender(
    spark: SparkSession, data_dir: str, regularizations: tuple[float, ...] = (0.01, 0.1, 1.0), out_dir: str | None = None
) -> DataFrame:
    """How well the recommender predicts later ratings that it hasn't seen, per regularization.

    Each model learns from the earlier ratings only. Its error on the later ones stands beside that of
    always guessing the mean, and beside its error on the ratings it learnt from.
    """
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or fresh_path(spark, "evaluate_recommender")
    ratings = ratings_table(spark, data_dir).select("line_id", "user_id", "movie_id", "rating", "rated_at")
    rows = store_table(split_by_time(store_table(ratings, f"{out_dir}/ratings")), f"{out_dir}/split")
    parts = rows.agg(F.count_if(~F.col("test")).alias("train"), F.count_if("test").alias("test"), F.avg(F.when(~F.col("test"), F.col("rating"))).alias("mean")).first()
    found = spark.createDataFrame([], "regularization double, train_rows long, test_rows long, predicted long, train_rmse double, rmse double, baseline_rmse double")
    for regularization in regularizations if parts["train"] else ():
        model = rec.train_als(rows.where(~F.col("test")), reg_param=regularization)
        errors = rec.prediction_errors(model, rows, parts["mean"])
        sizes = [F.lit(float(regularization)).alias("regularization"), F.lit(parts["train"]).cast("long").alias("train_rows"), F.lit(parts["test"]).cast("long").alias("test_rows")]
        found = found.unionByName(errors.select(*sizes, "predicted", "train_rmse", "rmse", "baseline_rmse"))
    return store_table(found, f"{out_dir}/errors")


def stored_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor table of the recommender (side, id, features), trained once per version of the ratings."""
    ensure_checkpoint_dir(spark)
    build = lambda: rec.factor_table(rec.train_als(_training_ratings(spark, data_dir, fresh_path(spark, "recommender"))))
    return stored_once(spark, [table_path(data_dir, RATING_ROWS)], "recommender", build)


def recommend_from_stored_model(spark: SparkSession, data_dir: str, users: list[int] | None = None, k: int = 5) -> DataFrame:
    """The ``k`` best movies for new users (default: all with a taste profile), without training again.

    Each user's vector is solved from their own ratings against the stored movies, so one user's
    answer doesn't depend on the others. Movies the user has rated may be among them.
    """
    movies = stored_recommender(spark, data_dir).where("side = 'item'").select("id", "features")
    chosen = _chosen(spark, data_dir, "user_id", users)
    finite = ~F.isnan("rating") & (F.abs("rating") < float("inf"))
    entries = read_table(spark, data_dir, TASTE_PROFILES).where(finite).join(chosen, "user_id", "left_semi")
    best = best_products(rec.fold_in(entries.select("user_id", "movie_id", "rating"), movies), movies, k)
    titles = load_movie_titles(spark, data_dir).groupBy("movie_id").agg(F.min_by("title", "line_id").alias("title"))
    return best.join(titles, "movie_id", "left").select("user_id", "rank", "movie_id", "title", "score")
