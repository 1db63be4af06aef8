"""Parsing and summarizing the rating site's CSV lines.

Rating lines land as raw text, sometimes twice, with headers mixed in and broken fields.
``parse_rating_lines`` types every line and gives the first reason it is unusable; the
accepted rows, one per ``line_id``, are the ratings table every other job starts from.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import cut, field, split_literal, strip_blanks, title_key, unquote

HEADER = "header"
BLANK = "blank"
TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
BAD_RATING = "bad_rating"

_INT_TEXT = r"^[+-]?[0-9]+\z"
# A finite decimal number, optionally with an exponent, with blanks (U+0000-U+0020) around it.
_NUMBER_TEXT = r"^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*\z"
# Epoch seconds beyond year 9999 are not timestamps.
_MAX_EPOCH_SECONDS = 253402300799


def int32_field(c: Column) -> Column:
    """The field as int when it is a decimal integer within 32-bit range, else null."""
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Type every rating line: (line_id, user_id, movie_id, rating, rated_at, landed_at, line, reason).

    Fields are split at every comma. Reasons, first match wins: header (starts with 'u'),
    blank, too_few_fields (< 3), bad_id (user or movie id not a 32-bit integer), bad_rating
    (not a finite number). rated_at is the fourth field as epoch seconds when there are
    exactly four fields and it is an integer.
    """
    line = F.col("line")
    fields = split_literal(line, ",")
    user_id = int32_field(field(fields, 1))
    movie_id = int32_field(field(fields, 2))
    rating_text = field(fields, 3)
    rating = F.when(rating_text.rlike(_NUMBER_TEXT), strip_blanks(rating_text).try_cast("double"))
    rating = F.when(F.abs(rating) < float("inf"), rating)  # '1e999' is a number, but too large for one
    epoch_text = field(fields, 4)
    epoch = F.when((F.size(fields) == 4) & epoch_text.rlike(_INT_TEXT), epoch_text.try_cast("long"))
    rated_at = F.when(F.abs(epoch) <= _MAX_EPOCH_SECONDS, F.timestamp_seconds(epoch))
    reason = (
        F.when(line.startswith("u"), F.lit(HEADER))
        .when(line.rlike(r"^\s*$"), F.lit(BLANK))
        .when(F.size(fields) < 3, F.lit(TOO_FEW_FIELDS))
        .when(user_id.isNull() | movie_id.isNull(), F.lit(BAD_ID))
        .when(rating.isNull(), F.lit(BAD_RATING))
    )
    return lines.select(
        "line_id",
        user_id.alias("user_id"),
        movie_id.alias("movie_id"),
        rating.alias("rating"),
        rated_at.alias("rated_at"),
        "landed_at",
        "line",
        reason.alias("reason"),
    )


RATING_COLUMNS = ["line_id", "user_id", "movie_id", "rating", "rated_at", "landed_at"]


def accepted_ratings(parsed: DataFrame) -> DataFrame:
    """One row per accepted line_id (a line delivered twice counts once)."""
    return accepted_lines(parsed).dropDuplicates(["line_id"])


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Accepted rows with repeated deliveries still present.

    Summaries keyed by movie or user remove the copies inside their own grouping: a copy has
    the same movie and user as the original, so one shuffle serves both.
    """
    return parsed.where(F.col("reason").isNull()).select(*RATING_COLUMNS)


#: Lines, or pairs, that one task groups.
TASK_ROWS = 250_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks for grouping ``rows`` rows: more for a larger table, so that none of them needs more memory."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / TASK_ROWS))


def per_pair(lines: DataFrame, first: str, second: str, rows: int = 0) -> DataFrame:
    """(first, second, n, total, first_at, last_at) per pair of keys, each line_id counted once.

    The lines are shuffled once by the pair; the de-duplication by line_id and the per-pair
    aggregate then run in the same tasks. Pairing with the second key spreads a movie rated by
    everyone, or a user who rated everything, over many tasks. Their number is given, as Spark would
    join small shuffled parts into few tasks, whose tables of pairs take many times the room. It
    follows ``rows``, the number of lines that there are at most.
    """
    once = (
        lines.repartition(task_count(lines.sparkSession, rows), first, second)
        .groupBy(first, second, "line_id")
        .agg(F.first("rating").alias("rating"), F.first("rated_at").alias("rated_at"))
    )
    return once.groupBy(first, second).agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )


def rating_rejects(parsed: DataFrame) -> DataFrame:
    """One (line_id, line, reason) row per rejected line_id (copies are identical rows)."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason").distinct()


# Options for one CSV record per line: quoted fields, doubled quotes inside them, and an empty
# field read as '' rather than null.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0000"}


def parse_movie_rows(lines: DataFrame) -> DataFrame:
    """(line_id, movie_id, title, genres) for every movie line that has an id and a title.

    Each line is one CSV record with Spark's own CSV parser; the header (first field
    'movieId'), lines whose first field is not a 32-bit integer and lines without a title
    field are skipped. ``genres`` is the third field split at '|' (empty when absent).
    """
    rec = F.from_csv(F.col("line"), "id string, title string, genres string", _CSV_OPTIONS)
    parsed = lines.select("line_id", rec.alias("r"))
    movie_id = int32_field(F.col("r.id"))
    return parsed.where(movie_id.isNotNull() & F.col("r.title").isNotNull()).select(
        "line_id",
        movie_id.alias("movie_id"),
        F.col("r.title").alias("title"),
        F.when(F.col("r.genres").isNull(), F.array().cast("array<string>"))
        .otherwise(F.split(F.col("r.genres"), r"\|", -1))
        .alias("genres"),
    )


def clean_rated_title(c: Column | str) -> Column:
    """A rating-site title as a catalog-style name: cut before '(', blanks stripped, quotes removed."""
    return unquote(strip_blanks(cut(c)))


def ratings_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings joined to every movie line of their id (inner), with the cleaned title."""
    m = movies.select("movie_id", clean_rated_title("title").alias("title"))
    return ratings.select("line_id", "movie_id", "user_id", "rating").join(m, "movie_id").select(
        "line_id", "title", "user_id", "rating"
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Accepted ratings whose movie id has no movie line (the id list is deduplicated first)."""
    ids = movies.select("movie_id").distinct()
    return ratings.join(ids, "movie_id", "left_anti").select("line_id", "user_id", "movie_id")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating per (user_id, movie_id): latest rated_at, ties to the larger line_id.

    The max of a (rated_at, line_id, rating) struct is a partial aggregate, so a user with a
    large share of all ratings is pre-reduced on every task before the shuffle.
    """
    timed = ratings.where(F.col("rated_at").isNotNull())
    best = F.max(F.struct("rated_at", "line_id", "rating"))
    return timed.groupBy("user_id", "movie_id").agg(best.alias("b")).select(
        "user_id", "movie_id", F.col("b.rating").alias("rating"), F.col("b.rated_at").alias("rated_at"),
        F.col("b.line_id").alias("line_id"),
    )


def title_rating_summary(lines: DataFrame, movies: DataFrame, rows: int = 0) -> DataFrame:
    """Per rated movie: ratings, distinct raters, mean, and the title of its first movie line.

    ``rows``, here and in the summaries below, is as in ``per_pair``.
    """
    stats = per_pair(lines, "movie_id", "user_id", rows).groupBy("movie_id").agg(
        F.sum("n").alias("ratings"),
        F.count("*").alias("raters"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )
    first_title = movies.groupBy("movie_id").agg(F.min(F.struct("line_id", "title")).alias("m")).select(
        "movie_id", F.col("m.title").alias("title")
    )
    return stats.join(first_title, "movie_id", "left").select("movie_id", "title", "ratings", "raters", "mean_rating")


def pooled_title_ratings(lines: DataFrame, movies: DataFrame, rows: int = 0) -> DataFrame:
    """Per title key: ratings, distinct raters and mean over all movie ids that have the key.

    ``movies`` is (movie_id, title). An id with several lines of one key counts once, an id with two keys
    counts for both. Ratings are reduced to one row per movie and user before they meet the titles.
    """
    keys = movies.select("movie_id", title_key("title").alias("title")).distinct()
    per_user = per_pair(lines, "movie_id", "user_id", rows).select("movie_id", "user_id", "n", "total").join(keys, "movie_id")
    per_user = per_user.repartition(task_count(lines.sparkSession, rows), "title", "user_id")
    per_user = per_user.groupBy("title", "user_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return per_user.groupBy("title").agg(
        F.sum("n").alias("ratings"), F.count("*").alias("raters"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )


def genre_rating_summary(lines: DataFrame, movies: DataFrame, rows: int = 0) -> DataFrame:
    """Per rating-site genre: the number and mean of ratings of movies carrying it.

    Ratings are first reduced to (movie_id, count, sum), so the genre join works on one row
    per movie instead of one per rating.
    """
    per_movie = per_pair(lines, "movie_id", "user_id", rows).groupBy("movie_id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("s")
    )
    genres = movies.select("movie_id", F.explode("genres").alias("genre")).distinct()
    return (
        per_movie.join(genres, "movie_id")
        .groupBy("genre")
        .agg(F.sum("n").alias("ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating"))
    )


def user_activity_summary(lines: DataFrame, rows: int = 0) -> DataFrame:
    """Per user: ratings, distinct movies, mean rating and first and last rating time."""
    return per_pair(lines, "user_id", "movie_id", rows).groupBy("user_id").agg(
        F.sum("n").alias("ratings"),
        F.count("*").alias("movies"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("rating").agg(F.count("*").alias("ratings"))


def utc_month_start(ts: Column) -> Column:
    """The first instant of the UTC calendar month of ``ts``, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.timestamp_seconds(F.unix_date(F.trunc(day, "month")).cast("long") * 86400)


def utc_floor(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since the epoch (hours, days)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    timed = ratings.where(F.col("rated_at").isNotNull())
    return timed.groupBy(utc_month_start(F.col("rated_at")).alias("month")).agg(
        F.count("*").alias("ratings"), F.countDistinct("user_id").alias("users")
    )


def top_rated(summary: DataFrame, min_ratings: int = 50, k: int = 20) -> DataFrame:
    order = [F.desc("mean_rating"), F.desc("ratings"), F.asc("movie_id")]
    top = summary.where(F.col("ratings") >= min_ratings).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "movie_id", "title", "ratings", "mean_rating"
    )


def approx_raters(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog distinct raters per movie; ``rsd`` 0.01 keeps estimates well inside 5%.

    A sketch takes no more room than the movie's raters need, and Spark sorts by movie where many
    sketches would be open at once, so memory doesn't grow with the number of movies.
    """
    width = math.ceil(2 * math.log2(1.04 / rsd))
    return ratings.groupBy("movie_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", width)).alias("raters"))


def approx_median_rating(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """A median per movie from a mergeable quantile sketch (rank error about 1/accuracy).

    ``percentile_approx`` returns an element of the input, so the value is always one of the
    movie's actual ratings.
    """
    return ratings.groupBy("movie_id").agg(F.percentile_approx("rating", 0.5, accuracy).alias("median"))


def rerating_changes(ratings: DataFrame) -> DataFrame:
    """Movies a user rated more than once: first and latest rating and the change between them.

    Over ratings with a rating time, per (user_id, movie_id) with two or more lines: ratings =
    lines, first_rating = rating of the earliest (rated_at, line_id), latest_rating = rating of
    the latest, change = latest_rating - first_rating. Both ends are partial aggregates.
    """
    timed = ratings.where(F.col("rated_at").isNotNull())
    return (
        timed.groupBy("user_id", "movie_id")
        .agg(
            F.count("*").alias("ratings"),
            F.min(F.struct("rated_at", "line_id", "rating")).alias("a"),
            F.max(F.struct("rated_at", "line_id", "rating")).alias("b"),
        )
        .where(F.col("ratings") >= 2)
        .select(
            "user_id",
            "movie_id",
            "ratings",
            F.col("a.rating").alias("first_rating"),
            F.col("b.rating").alias("latest_rating"),
            (F.col("b.rating") - F.col("a.rating")).alias("change"),
        )
    )
