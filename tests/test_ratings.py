"""Rating-site parsing, summaries and recommendations on small made-up tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import ratings as rt
from marquee.operators import recommend as rec
from marquee.operators.tables import _published, merge_latest
from marquee.plans import ratings as plans

MOVIE_LINES = [
    "movieId,title,genres",
    "1,Iron Comet (1997),Sci-Fi",
    '2,"Long Road, The (1995)",Drama',
    '3,"Blue (Bleu, Le) (1993)",Drama',
    "4,Unrated (2000),Comedy",
    '73,"Say ""Final Lantern"" (2017)",Comedy|Thriller',
    "",
    "x,No Id (2001),Drama",
    "5",
]

LANDED = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

RATING_LINES = [
    "userId,movieId,rating,timestamp",
    "1,1,4.0,100",
    "1,2,3.5,101",
    "2,3,5.0,102",
    "2,9,1.0,103",
    "",
    "   ",
    "3,4",
    "3,x,4.0,1",
    "3,99999999999,4.0,1",
    "3,4,four,1",
    "3,4,NaN,1",
    "3,4, 4.5 ,1,extra",
    "+4,-2,10,1",
]


def movies(spark):
    return rt.parse_movie_rows(spark.createDataFrame(list(enumerate(MOVIE_LINES)), "line_id long, line string"))


def parsed(spark, lines=RATING_LINES):
    rows = [(i, line, LANDED) for i, line in enumerate(lines)]
    return rt.parse_rating_lines(spark.createDataFrame(rows, "line_id long, line string, landed_at timestamp"))


def test_movie_csv_honours_quotes(spark):
    got = {r.movie_id: (r.title, r.genres) for r in movies(spark).collect()}
    assert got == {
        1: ("Iron Comet (1997)", ["Sci-Fi"]),
        2: ("Long Road, The (1995)", ["Drama"]),
        3: ("Blue (Bleu, Le) (1993)", ["Drama"]),
        4: ("Unrated (2000)", ["Comedy"]),
        73: ('Say "Final Lantern" (2017)', ["Comedy", "Thriller"]),
    }


def test_rating_reasons(spark):
    got = {r.line: r.reason for r in parsed(spark).collect()}
    assert got["userId,movieId,rating,timestamp"] == "header"
    assert got[""] == "blank" and got["   "] == "blank"
    assert got["3,4"] == "too_few_fields"
    assert got["3,x,4.0,1"] == "bad_id" and got["3,99999999999,4.0,1"] == "bad_id"
    assert got["3,4,four,1"] == "bad_rating" and got["3,4,NaN,1"] == "bad_rating"
    assert got["3,4, 4.5 ,1,extra"] is None and got["+4,-2,10,1"] is None


def test_accepted_ratings_types_and_time(spark):
    rows = {r.line_id: r for r in rt.accepted_ratings(parsed(spark)).collect()}
    assert rows[1].rated_at == dt.datetime(1970, 1, 1, 0, 1, 40)
    assert rows[12].rating == 4.5 and rows[12].rated_at is None
    assert (rows[13].user_id, rows[13].movie_id, rows[13].rating) == (4, -2, 10.0)


def test_ratings_with_clean_titles(spark):
    ratings = rt.accepted_ratings(parsed(spark, RATING_LINES[:5]))
    got = sorted((r.title, r.user_id, r.rating) for r in rt.ratings_with_titles(ratings, movies(spark)).collect())
    assert got == [("Blue", 2, 5.0), ("Iron Comet", 1, 4.0), ("Long Road, The", 1, 3.5)]
    orphans = [(r.user_id, r.movie_id) for r in rt.orphan_ratings(ratings, movies(spark)).collect()]
    assert orphans == [(2, 9)]


def test_latest_rating_wins_and_merge_is_idempotent(spark, scratch_dir):
    lines = ["1,1,2.0,100", "1,1,4.0,200", "1,1,3.0,200", "1,2,5.0,50"]
    latest = rt.latest_ratings(rt.accepted_ratings(parsed(spark, lines)))
    got = {(r.user_id, r.movie_id): (r.rating, r.line_id) for r in latest.collect()}
    assert got == {(1, 1): (3.0, 2), (1, 2): (5.0, 3)}
    first = merge_latest(spark, latest, f"{scratch_dir}/current")
    second = merge_latest(spark, latest, f"{scratch_dir}/current")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_merge_goes_ahead_after_a_failed_one(spark, scratch_dir):
    table, schema = f"{scratch_dir}/current", "user_id int, movie_id int, rating double, rated_at int, line_id long"
    merge_latest(spark, spark.createDataFrame([(u, 1, 3.0, 10, u) for u in range(200)], schema), table)

    def failing(batches):
        for batch in batches:
            yield batch
            raise RuntimeError("made to fail")

    broken = spark.createDataFrame([(1, 1, 9.0, 99, 5)], schema).mapInArrow(failing, schema)
    with pytest.raises(Exception, match="made to fail"):
        merge_latest(spark, broken, table)
    rows = merge_latest(spark, spark.createDataFrame([(7, 1, 5.0, 11, 900), (7, 2, 1.0, 1, 901), (8, 1, 1.0, 9, 902)], schema), table).collect()
    assert {(r.user_id, r.movie_id): r.rating for r in rows} == {(u, 1): 3.0 for u in range(200)} | {(7, 1): 5.0, (7, 2): 1.0}
    assert len(rows) == 201


def test_small_merges_rewrite_little_and_runs_stay_few(spark, scratch_dir):
    table, schema = f"{scratch_dir}/current", "user_id int, movie_id int, rating double, rated_at int, line_id long"
    want, runs = {}, []
    for step, n in enumerate([400, 3, 4, 1, 90, 2, 0, 500]):
        rows = [((step * 31 + i) % 450, i % 2, float(step), step % 5, 1000 * step + i) for i in range(n)]
        for user, movie, rating, at, line in rows:
            want[user, movie] = max(want.get((user, movie), (-1,)), (at, line, rating))
        current = merge_latest(spark, spark.createDataFrame(rows, schema), table)
        runs.append([r["rows"] for r in _published(spark, table)[1]])
        assert {(r.user_id, r.movie_id): (r.rated_at, r.line_id, r.rating) for r in current.collect()} == want
    assert runs[1][0] == runs[3][0] == 400  # the large run isn't written again
    assert len(runs[-1]) == 1 and max(map(len, runs)) <= 4


def test_lines_that_only_look_like_ratings(spark):
    rows = parsed(spark, ["1,1,1e999,100", "1,2\n,3.0,100", "1,1,-1e999,5", "1,1,3.5,100\n"]).orderBy("line_id").collect()
    assert [r.reason for r in rows] == ["bad_rating", "bad_id", "bad_rating", None] and rows[3].rated_at is None


def test_utc_month_is_independent_of_session_zone(spark):
    ts = spark.createDataFrame([(dt.datetime(2021, 3, 31, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        month = ts.select(rt.utc_month_start(F.col("t")).alias("m")).collect()[0].m
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert month.astimezone(dt.timezone.utc) == dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def planted(spark):
    """Two taste groups: users 1-20 love movies 1-10, users 21-40 love 11-20."""
    rows = []
    for u in range(1, 41):
        for m in range(1, 21):
            likes = (u <= 20) == (m <= 10)
            rows.append((u, m, 5.0 if likes else 1.0))
    ratings = spark.createDataFrame(rows, "user_id int, movie_id int, rating double")
    new_user = spark.createDataFrame([(0, m, 5.0) for m in range(1, 8)], "user_id int, movie_id int, rating double")
    return ratings, new_user


def test_new_user_gets_their_group(spark, planted):
    ratings, new_user = planted
    model = rec.train_als(rec.append_ratings(ratings, new_user))
    top = rec.recommend_top_n(model, new_user.select("user_id"), 5).collect()
    assert len(top) == 5 and all(1 <= r.movie_id <= 10 for r in top)
    scores = [r.score for r in sorted(top, key=lambda r: r.rank)]
    assert scores == sorted(scores, reverse=True)
    unseen = rec.recommend_unseen(model, 0, new_user, 3).collect()
    assert {r.movie_id for r in unseen} == {8, 9, 10}


def test_factor_laws_and_reload(spark, planted, scratch_dir):
    ratings, _ = planted
    model = rec.train_als(ratings)
    factors = rec.factor_table(model).collect()
    assert len([f for f in factors if f.side == "user"]) == 40
    assert len([f for f in factors if f.side == "item"]) == 20
    assert all(len(f.features) == 10 and np.all(np.isfinite(f.features)) for f in factors)
    users = {f.id: np.array(f.features) for f in factors if f.side == "user"}
    items = {f.id: np.array(f.features) for f in factors if f.side == "item"}
    truth = [(r.user_id, r.movie_id, r.rating) for r in ratings.collect()]
    rmse = np.sqrt(np.mean([(users[u] @ items[m] - y) ** 2 for u, m, y in truth]))
    mean = np.mean([y for _, _, y in truth])
    assert rmse < np.sqrt(np.mean([(mean - y) ** 2 for _, _, y in truth]))
    reloaded = rec.store_model(model, f"{scratch_dir}/model")
    users_df = spark.createDataFrame([(1,), (30,)], "user_id int")
    before = sorted(map(tuple, rec.recommend_top_n(model, users_df, 3).collect()))
    after = sorted(map(tuple, rec.recommend_top_n(reloaded, users_df, 3).collect()))
    assert before == after
    brute = sorted((users[1] @ v for v in items.values()), reverse=True)[:3]
    mine = [r[3] for r in sorted((r for r in before if r[0] == 1), key=lambda r: r[1])]
    assert np.allclose(mine, brute, rtol=1e-4)


def test_rating_file_is_read_and_parsed(spark, scratch_dir):
    from marquee.sources.files import read_landed_lines

    path = f"{scratch_dir}/ratings.csv"
    with open(path, "w") as fh:
        fh.write("userId,movieId,rating,timestamp\n1,1,4.0,100\n1,2,3.5,101\nbroken\n")
    parsed = rt.parse_rating_lines(read_landed_lines(spark, path))
    got = sorted((r.user_id, r.movie_id, r.rating) for r in rt.accepted_ratings(parsed).collect())
    assert got == [(1, 1, 4.0), (1, 2, 3.5)]
    assert sorted(r.reason for r in rt.rating_rejects(parsed).collect()) == ["header", "too_few_fields"]
    assert all(r.landed_at is not None for r in parsed.collect())


def test_estimated_raters_are_close_and_sketches_sorted_by_movie(spark):
    ratings = spark.range(6000).selectExpr("cast(sqrt(id) / 8 as int) as movie_id", "cast(id % 2500 as int) as user_id")
    exact = {r.movie_id: r.n for r in ratings.groupBy("movie_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    estimated = rt.approx_raters(ratings)
    assert all(abs(r.raters - exact[r.movie_id]) <= 0.05 * exact[r.movie_id] for r in estimated.collect())
    # Unlike a plain hash aggregate, this one sorts when too many movies are open.
    assert "ObjectHashAggregate" in estimated._jdf.queryExecution().executedPlan().toString()


def test_pairs_stay_dealt_over_all_parts(spark):
    lines = spark.range(1000).selectExpr("id line_id", "id % 50 user_id", "id % 20 movie_id", "3.0D rating", "timestamp_seconds(id) rated_at")
    pairs = rt.per_pair(lines, "user_id", "movie_id")
    assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_longer_rating_tables_are_grouped_by_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(rt, "TASK_ROWS", 10)
    lines = [(i, f"{i % 50},{i % 4},3.0,{i}", LANDED) for i in range(205)]
    spark.createDataFrame(lines, "line_id long, line string, landed_at timestamp").write.parquet(f"{scratch_dir}/rating_rows.parquet")
    spark.createDataFrame(list(enumerate(MOVIE_LINES)), "line_id long, line string").write.parquet(f"{scratch_dir}/movie_rows.parquet")
    for summary in (plans.title_rating_summary, plans.genre_rating_summary, plans.top_rated_titles, plans.user_activity_summary):
        assert ", 21), REPARTITION_BY_NUM" in summary(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert {r.movie_id: (r.ratings, r.raters) for r in plans.title_rating_summary(spark, scratch_dir).collect()} == {
        0: (52, 25), 1: (51, 25), 2: (51, 25), 3: (51, 25)
    }


def test_pooled_ratings_are_grouped_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(rt, "TASK_ROWS", 1)
    titles = spark.createDataFrame([(1, "Blue (1993)"), (2, "Blue (2001)")], "movie_id int, title string")
    lines = rt.accepted_lines(parsed(spark, ["1,1,4.0,100", "1,2,2.0,101", "2,2,3.0,102"]))
    pooled = rt.pooled_title_ratings(lines, titles, 30)
    assert pooled._jdf.queryExecution().executedPlan().toString().count(", 30), REPARTITION_BY_NUM") == 2
    assert [tuple(r) for r in pooled.collect()] == [("Blue", 3, 2, 3.0)]
