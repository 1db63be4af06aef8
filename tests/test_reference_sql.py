"""Every job that has reference SQL beside its code gives the same rows as DuckDB running it."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import marquee.plans as plans_pkg
from marquee.plans import lists, ratings, search
from marquee.streaming import rating_streams

SQL_DIR = Path(plans_pkg.__file__).parent
MODULES = [lists, ratings, search, rating_streams]
TABLES = [
    "movie_lines", "genre_lines", "actor_records", "actress_records", "plot_records", "movie_rows",
    "rating_rows", "plot_searches", "taste_profiles",
]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


CASES = [p for p in sorted(SQL_DIR.glob("*.sql")) if job(p.stem) is not None]


def canonical(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(canonical(x) for x in r) for r in rows)


# The smallest scale, and a copy of the tables with repeated rows and repeated keys.
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = Path(data_root) / request.param
    if not path.exists():
        pytest.skip(f"{request.param} is not in TEST_DATA_DIR")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return str(path), con


@pytest.mark.parametrize("sql_file", CASES, ids=[p.stem for p in CASES])
def test_job_matches_reference_sql(spark, folder, sql_file):
    data_dir, duck = folder
    got = bag(tuple(r) for r in job(sql_file.stem)(spark, data_dir).collect())
    want = bag(duck.execute(sql_file.read_text()).fetchall())
    assert got == want
