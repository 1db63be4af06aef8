"""Streaming jobs over landed rating lines: several micro-batches, a restart, repeated lines."""

from __future__ import annotations

import datetime as dt


from marquee.operators import ratings as rt
from marquee.streaming import rating_streams as rs

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def landed_files(spark, folder, batches):
    """Write each batch of (line_id, line, minutes after T0) as its own landed file."""
    for i, batch in enumerate(batches):
        rows = [(lid, line, T0 + dt.timedelta(minutes=m)) for lid, line, m in batch]
        spark.createDataFrame(rows, rs.LANDED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part={i:03d}")


BATCHES = [
    [(0, "userId,movieId,rating,timestamp", 0), (1, "1,1,4.0,1577836800", 1), (2, "1,2,3.0,1577836860", 2)],
    [(2, "1,2,3.0,1577836860", 2), (3, "2,1,5.0,1577836900", 3), (4, "bad line", 4)],
    [(5, "1,1,2.0,1577840000", 60), (6, "3,1,1.0,1577000000", 70)],
]


def batch_ratings(spark):
    rows = [(lid, line, T0 + dt.timedelta(minutes=m)) for b in BATCHES for lid, line, m in b]
    lines = spark.createDataFrame(rows, rs.LANDED_SCHEMA)
    return rt.accepted_ratings(rt.parse_rating_lines(lines))


def test_ingest_survives_restart_without_duplicates(spark, scratch_dir):
    src, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    landed_files(spark, src, BATCHES[:2])
    rs.ingest_query(spark, src, f"{out}/t", f"{out}/q", f"{out}/cp", max_files_per_trigger=1).awaitTermination()
    spark.createDataFrame(
        [(lid, line, T0 + dt.timedelta(minutes=m)) for lid, line, m in BATCHES[2]], rs.LANDED_SCHEMA
    ).coalesce(1).write.parquet(f"{src}/part=002")
    rs.ingest_query(spark, src, f"{out}/t", f"{out}/q", f"{out}/cp", max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, rs.read_ingested(spark, f"{out}/t").collect()))
    want = sorted(map(tuple, batch_ratings(spark).collect()))
    assert got == want
    rejects = sorted(r.line_id for r in spark.read.parquet(f"{out}/q").collect())
    assert rejects == [0, 4]


def test_running_counts_and_latest_match_batch(spark, scratch_dir):
    src, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    landed_files(spark, src, BATCHES)
    rs.title_counts_query(spark, src, f"{out}/c", f"{out}/cp1", max_files_per_trigger=1).awaitTermination()
    rs.latest_ratings_query(spark, src, f"{out}/l", f"{out}/cp2", max_files_per_trigger=1).awaitTermination()
    rs.hourly_activity_query(spark, src, f"{out}/h", f"{out}/late", f"{out}/cp3", max_files_per_trigger=1).awaitTermination()
    ratings = batch_ratings(spark)
    counts = {r.movie_id: (r.ratings, r.mean_rating) for r in rs.read_title_counts(spark, f"{out}/c").collect()}
    assert counts == {1: (4, 3.0), 2: (1, 3.0)}
    latest = sorted(map(tuple, rs.read_latest_ratings(spark, f"{out}/l").collect()))
    assert latest == sorted(map(tuple, rt.latest_ratings(ratings).select("user_id", "movie_id", "rating", "rated_at", "line_id").collect()))
    late = [r.line_id for r in spark.read.parquet(f"{out}/late").collect()]
    assert late == [6]
    hourly = sorted((r.hour.astimezone(dt.timezone.utc), r.ratings, r.users) for r in rs.read_hourly_activity(spark, f"{out}/h").collect())
    assert hourly == [(T0, 4, 2)]


def test_lines_landing_days_out_of_order_are_kept(spark, scratch_dir):
    """One file per micro-batch, days apart and out of order, with copies across files and a restart."""
    src, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    day = 24 * 60
    batches = [[(0, "1,1,4.0,100", 5 * day)], [(1, "1,2,3.0,100", 3 * day), (0, "1,1,4.0,100", 5 * day)], [(2, "1,1,2.0,200", 0)], [(3, "2,1,1.0,50", 6 * day), (2, "1,1,2.0,200", 0), (3, "2,1,1.0,50", 6 * day)]]
    for stop in (2, 4):
        for i in range(stop - 2, stop):
            rows = [(lid, line, T0 + dt.timedelta(minutes=m)) for lid, line, m in batches[i]]
            spark.createDataFrame(rows, rs.LANDED_SCHEMA).coalesce(1).write.parquet(f"{src}/part={i:03d}")
        rs.ingest_query(spark, src, f"{out}/t", f"{out}/q", f"{out}/cp", max_files_per_trigger=1).awaitTermination()
        rs.latest_ratings_query(spark, src, f"{out}/l", f"{out}/cp2", max_files_per_trigger=1).awaitTermination()
    assert sorted(r.line_id for r in rs.read_ingested(spark, f"{out}/t").collect()) == [0, 1, 2, 3]
    assert sorted((r.user_id, r.movie_id, r.rating) for r in rs.read_latest_ratings(spark, f"{out}/l").collect()) == [(1, 1, 2.0), (1, 2, 3.0), (2, 1, 1.0)]


def test_lines_of_many_days_lie_in_few_sorted_files(spark, scratch_dir):
    rows = [(i, f"{i},1,4.0,100", T0 + dt.timedelta(days=i * 7 % 1000)) for i in range(1000)] + [(5000, "1,1,1.0,5", None)]
    lines = spark.createDataFrame(rows, rs.LANDED_SCHEMA)
    assert rs.take_new_lines(lines.where("line_id % 2 = 0"), f"{scratch_dir}/lines", 0).count() == 501
    assert rs.take_new_lines(lines, f"{scratch_dir}/lines", 1).count() == 500
    files = spark.read.parquet(f"{scratch_dir}/lines").inputFiles()
    assert len(files) <= 16
    for file in files:
        landed = [r.landed_us for r in spark.read.parquet(file).collect()]
        assert landed == sorted(landed)


def test_a_replayed_micro_batch_counts_once(spark, scratch_dir):
    lines = spark.createDataFrame([(1, "1,1,4.0,100", T0), (2, "2,1,4.0,100", T0)], rs.LANDED_SCHEMA)
    for batch_id, rows in ((0, lines), (0, lines), (1, lines)):
        left = rs.take_new_lines(rows, f"{scratch_dir}/lines", batch_id).count()
        assert left == (2 if batch_id == 0 else 0)
