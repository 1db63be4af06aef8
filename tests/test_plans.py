"""Plan properties: shuffles, pushdown, no Python on the hot paths, and independence from
partitioning and row order."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.operators import catalog as cat
from marquee.operators import cleaning as cl

from tests.test_lists import ACTOR_RECORDS, ACTRESS_RECORDS, GENRE_LINES


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def catalog_of(spark, genre_lines, actor_records, actress_records, partitions=None):
    def table(values, id_col, text_col):
        df = spark.createDataFrame(list(enumerate(values)), f"{id_col} long, {text_col} string")
        return df.repartition(partitions) if partitions else df

    genres = cat.genre_pairs(cl.accepted(cl.parse_genre_lines(table(genre_lines, "line_id", "line"))))
    actors = cat.credit_pairs(cl.accepted(cl.parse_person_records(table(actor_records, "record_id", "record"))))
    actresses = cat.credit_pairs(cl.accepted(cl.parse_person_records(table(actress_records, "record_id", "record"))))
    return cat.build_catalog(genres, actors, actresses)


def test_catalog_groups_with_one_shuffle_and_no_python(spark):
    plan = physical(catalog_of(spark, GENRE_LINES, ACTOR_RECORDS, ACTRESS_RECORDS))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_substring_filter_reaches_the_parquet_scan(spark, scratch_dir):
    records = spark.createDataFrame(
        [("X", "Horror", "Vale, Tom (I)", "")], "name string, genres string, actors string, actresses string"
    )
    records.write.parquet(f"{scratch_dir}/records")
    stored = spark.read.parquet(f"{scratch_dir}/records")
    plan = physical(cat.records_containing(stored, "Horror", "Vale, Tom"))
    assert "StringContains(genres,Horror)" in plan and "StringContains(actors," in plan


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=7))
def test_catalog_ignores_row_order_and_partitioning(spark, seed, partitions):
    rng = random.Random(seed)
    shuffled = [rng.sample(x, len(x)) for x in (GENRE_LINES, ACTOR_RECORDS, ACTRESS_RECORDS)]
    base = sorted(map(tuple, catalog_of(spark, GENRE_LINES, ACTOR_RECORDS, ACTRESS_RECORDS).collect()))
    other = sorted(map(tuple, catalog_of(spark, *shuffled, partitions=partitions).collect()))
    assert other == base


def test_couples_are_never_shuffled(spark):
    genres = spark.createDataFrame([("t", "Drama")], "title string, genre string")
    people = spark.createDataFrame([("t", "a"), ("t", "b")], "title string, person string")
    plan = physical(cat.movie_couples(genres, people, people))
    shuffled = plan[plan.index("Exchange") :].splitlines()
    assert not [line for line in shuffled if "actor#" in line and "actress#" in line]
