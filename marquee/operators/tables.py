"""Stored tables that are merged into rather than overwritten.

A merged table is a list of runs, each a folder with one row per key. A merge writes the new rows as a
run of their own, together with the last runs as long as these aren't much larger. So a small merge
writes little, however large the table is, and there are never more runs than the logarithm of its rows.
Readers take the best row per key over all runs.

A merge publishes the new list of runs last. One that fails before leaves only a folder that no list
names, so the table stays as it was and the next merge goes ahead.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A merge also rewrites the run before it if that has at most so many times the rows.
REWRITTEN = 2


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _published(spark: SparkSession, table_dir: str) -> tuple[int, list[dict]]:
    """Number of the newest list (0 without any) and its runs, the oldest first: folder in the table, and rows."""
    fs, hpath = _fs_and_path(spark, f"{table_dir}/lists")
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    numbers = [int(n) for n in names if n.isdigit()]
    if not numbers:
        return 0, []
    rows = spark.read.text(f"{table_dir}/lists/{max(numbers):08d}", wholetext=True).collect()
    return max(numbers), json.loads(rows[0]["value"])


def _publish(spark: SparkSession, table_dir: str, number: int, runs: list[dict]) -> None:
    """Write the list under another name first, so that it appears whole or not at all."""
    fs, draft = _fs_and_path(spark, f"{table_dir}/lists/draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(runs).encode()))
    out.close()
    if not fs.rename(draft, _fs_and_path(spark, f"{table_dir}/lists/{number:08d}")[1]):
        raise RuntimeError(f"another merge has published version {number} of {table_dir}")


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the largest ``order`` tuple (a partial aggregate)."""
    others = [c for c in rows.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others if c not in order]))
    return rows.groupBy(*keys).agg(best.alias("__b")).select(*keys, *[F.col(f"__b.{c}").alias(c) for c in others])


def read_current(
    spark: SparkSession, table_dir: str, keys: tuple[str, ...] = ("user_id", "movie_id"), order: tuple[str, ...] = ("rated_at", "line_id")
) -> DataFrame | None:
    """The table as the last complete merge left it; None before the first."""
    _, runs = _published(spark, table_dir)
    if not runs:
        return None
    rows = spark.read.parquet(*(f"{table_dir}/{r['folder']}" for r in runs))
    return rows if len(runs) == 1 else latest_per_key(rows, list(keys), list(order)).select(*rows.columns)


def merge_latest(
    spark: SparkSession,
    new_rows: DataFrame,
    table_dir: str,
    keys: tuple[str, ...] = ("user_id", "movie_id"),
    order: tuple[str, ...] = ("rated_at", "line_id"),
) -> DataFrame:
    """Merge ``new_rows`` into the stored table: per key the row with the largest ``order`` wins."""
    new_rows = new_rows.persist()
    size = new_rows.count()
    number, runs = _published(spark, table_dir)
    if size:
        rows, kept, folder = new_rows, list(runs), f"data/{uuid.uuid4().hex}"
        while kept and kept[-1]["rows"] <= REWRITTEN * size:
            size += kept[-1]["rows"]
            rows = rows.unionByName(spark.read.parquet(f"{table_dir}/{kept.pop()['folder']}"))
        latest_per_key(rows, list(keys), list(order)).select(*new_rows.columns).write.parquet(f"{table_dir}/{folder}")
        written = spark.read.parquet(f"{table_dir}/{folder}").count()
        _publish(spark, table_dir, number + 1, [*kept, {"folder": folder, "rows": written}])
    new_rows.unpersist()
    current = read_current(spark, table_dir, keys, order)
    return new_rows.limit(0) if current is None else current.select(*new_rows.columns)
