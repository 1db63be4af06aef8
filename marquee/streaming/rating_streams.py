"""Structured Streaming jobs over landed rating lines.

Landed lines (line_id, line, landed_at) arrive roughly in landed_at order; a line may be
delivered twice as an identical row, in the same micro-batch or much later. Every job parses lines
with the batch parser and keeps those it has taken in, sorted by the time they landed. A line counts only
if no other micro-batch has stored its id. Copies landed at the same time, so only stored lines from the
span of the new ones are looked up: the statistics of the sorted files rule out the others. No line
is ever too late. Restarting a job from its checkpoint neither loses nor repeats a line.

The ``*_query`` functions start a query and return the running ``StreamingQuery``: with
``available_now`` it processes what has landed and stops, otherwise it keeps running on a
30-second trigger. ``read_*`` functions fold the stored micro-batches into the maintained
result, and the ``stream_*`` jobs do both for the landed table of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import ratings as rt
from marquee.operators.tables import merge_latest, read_current
from marquee.session import fresh_path
from marquee.streaming.sinks import read_batch, read_batches, source_glob, write_batch

LANDED_SCHEMA = "line_id bigint, line string, landed_at timestamp"
RATING_SCHEMA = (
    "line_id bigint, user_id int, movie_id int, rating double, rated_at timestamp, landed_at timestamp"
)
COUNT_SCHEMA = "movie_id int, n bigint, total double"
HOURLY_SCHEMA = "hour timestamp, user_id int, n bigint"
LATEST_SCHEMA = "user_id int, movie_id int, rating double, rated_at timestamp, line_id bigint"
TAKEN_SCHEMA = (
    "line_id bigint, user_id int, movie_id int, rating double, rated_at timestamp, landed_at timestamp, "
    "line string, reason string, landed_us bigint"
)

# A rating is late when it lands more than this long after it was made.
LATE_AFTER_SECONDS = 24 * 3600


def landed_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed rating lines from a folder (or glob) of Parquet files."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def take_new_lines(batch: DataFrame, taken_dir: str, batch_id: int) -> DataFrame:
    """Store and return the parsed lines of a micro-batch that no other micro-batch has taken in.

    The lines lie under ``taken_dir`` by micro-batch, in files sorted by landing time. A replayed
    micro-batch replaces what it stored before.
    """
    spark = batch.sparkSession
    # A number, as files keep no statistics for timestamps; lines without a time share one value.
    landed = F.coalesce(F.unix_micros("landed_at"), F.lit(-1)).alias("landed_us")
    lines = rt.parse_rating_lines(batch.dropDuplicates(["line_id"])).select("*", landed).persist()
    first, last = lines.agg(F.min("landed_us"), F.max("landed_us")).first()
    if first is not None:
        taken = read_batches(spark, taken_dir, f"{TAKEN_SCHEMA}, batch bigint", keep_batch=True)
        taken = taken.where((F.col("batch") != batch_id) & F.col("landed_us").between(first, last)).select("line_id")
        new = lines.join(taken, "line_id", "left_anti")
        write_batch(new.repartitionByRange("landed_us").sortWithinPartitions("landed_us"), taken_dir, batch_id)
    else:
        write_batch(lines, taken_dir, batch_id)
    lines.unpersist()
    return read_batch(spark, taken_dir, batch_id, TAKEN_SCHEMA).drop("landed_us")


def _start(lines: DataFrame, sink, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Run ``sink(new_lines, batch_id)`` on each micro-batch; the ids taken in lie beside the checkpoint."""

    def take(batch: DataFrame, batch_id: int) -> None:
        sink(take_new_lines(batch, f"{checkpoint_dir.rstrip('/')}_lines", batch_id), batch_id)

    writer = lines.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- ingest --------------------------------------------------------------------------------


def ingest_query(
    spark: SparkSession, source: str, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append accepted ratings to ``table_dir`` and rejected lines to ``quarantine_dir``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("reason").isNull()).select(*rt.RATING_COLUMNS), table_dir, batch_id)
        write_batch(batch.where(F.col("reason").isNotNull()).select("line_id", "line", "reason"), quarantine_dir, batch_id)

    return _start(landed_lines(spark, source, max_files_per_trigger), sink, checkpoint_dir, available_now)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, table_dir, RATING_SCHEMA)


# --- running counts per movie ------------------------------------------------------------


def title_counts_query(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Store each micro-batch's (movie_id, count, sum of ratings)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        deltas = batch.where(F.col("reason").isNull()).groupBy("movie_id").agg(
            F.count("*").alias("n"), F.sum("rating").alias("total")
        )
        write_batch(deltas, table_dir, batch_id)

    return _start(landed_lines(spark, source, max_files_per_trigger), sink, checkpoint_dir, available_now)


def read_title_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """(movie_id, ratings, mean_rating) folded from the stored per-batch counts."""
    return read_batches(spark, table_dir, COUNT_SCHEMA).groupBy("movie_id").agg(
        F.sum("n").alias("ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )


# --- ratings per event-time hour ------------------------------------------------------------


def hourly_activity_query(
    spark: SparkSession, source: str, table_dir: str, late_dir: str, checkpoint_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Store per-batch (hour, user_id, count) of on-time ratings; late ratings go to ``late_dir``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("reason").isNull() & F.col("rated_at").isNotNull()).select(*rt.RATING_COLUMNS)
        lag = F.unix_micros("landed_at") - F.unix_micros("rated_at")
        late = lag > LATE_AFTER_SECONDS * 1_000_000
        timed = timed.withColumn("late", late).persist()
        write_batch(timed.where(F.col("late")).drop("late"), late_dir, batch_id)
        on_time = timed.where(~F.col("late")).groupBy(rt.utc_floor(F.col("rated_at"), 3600).alias("hour"), "user_id").agg(
            F.count("*").alias("n")
        )
        write_batch(on_time, table_dir, batch_id)
        timed.unpersist()

    return _start(landed_lines(spark, source, max_files_per_trigger), sink, checkpoint_dir, available_now)


def read_hourly_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """(hour, ratings, users) folded from the stored per-batch counts."""
    per_user = read_batches(spark, table_dir, HOURLY_SCHEMA).groupBy("hour", "user_id").agg(F.sum("n").alias("n"))
    return per_user.groupBy("hour").agg(F.sum("n").alias("ratings"), F.count("*").alias("users"))


# --- current rating per user and movie ------------------------------------------------------


def latest_ratings_query(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the stored table of current ratings per (user_id, movie_id).

    The per-key winner is order-independent (latest rated_at, then larger line_id), so the table
    is the same whatever order the lines arrived in, and merging a micro-batch twice does no harm.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        ratings = batch.where(F.col("reason").isNull()).select(*rt.RATING_COLUMNS)
        merge_latest(spark, rt.latest_ratings(ratings), table_dir)

    return _start(landed_lines(spark, source, max_files_per_trigger), sink, checkpoint_dir, available_now)


def read_latest_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    current = read_current(spark, table_dir)
    return spark.createDataFrame([], LATEST_SCHEMA) if current is None else current


# --- jobs over a data folder ---------------------------------------------------------------


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def rating_source(data_dir: str) -> str:
    return source_glob(data_dir, "rating_rows.parquet")


def stream_ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landed rating lines of a data folder into a typed ratings table."""
    out = out_dir or fresh_path(spark, "stream_ingest_ratings")
    _run(ingest_query(spark, rating_source(data_dir), f"{out}/ratings", f"{out}/rejects", f"{out}/checkpoint"))
    return read_ingested(spark, f"{out}/ratings")


def stream_title_rating_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_path(spark, "stream_title_rating_counts")
    _run(title_counts_query(spark, rating_source(data_dir), f"{out}/counts", f"{out}/checkpoint"))
    return read_title_counts(spark, f"{out}/counts")


def stream_hourly_rating_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_path(spark, "stream_hourly_rating_activity")
    _run(hourly_activity_query(spark, rating_source(data_dir), f"{out}/hourly", f"{out}/late", f"{out}/checkpoint"))
    return read_hourly_activity(spark, f"{out}/hourly")


def stream_latest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_path(spark, "stream_latest_ratings")
    _run(latest_ratings_query(spark, rating_source(data_dir), f"{out}/latest", f"{out}/checkpoint"))
    return read_latest_ratings(spark, f"{out}/latest")
