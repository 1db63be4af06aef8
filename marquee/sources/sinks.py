"""Writers: delimited text outputs, stored columnar tables and quarantine tables.

Every writer writes in parallel, one file per task; nothing is funnelled through one task.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import completed_build, input_version, mark_completed, shared_root


def write_text_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-string-column DataFrame as text lines, one file per partition."""
    lines.write.mode(mode).text(path)


def delimited_line(parts: list[Column | str], sep: str) -> Column:
    """One text line: ``parts`` joined by ``sep`` (wrap list columns in ``joined_list`` first).

    No quoting is added, as the cleaned list outputs are read back by splitting on ``sep``."""
    return F.concat_ws(sep, *[F.col(p) if isinstance(p, str) else p for p in parts])


def joined_list(c: Column | str, list_sep: str = ";;") -> Column:
    """An array column as one string joined by ``list_sep`` (an empty array gives '')."""
    return F.array_join(F.col(c) if isinstance(c, str) else c, list_sep)


def store_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the stored table read back.

    Reading back cuts the lineage, so later steps start from the stored files instead of
    recomputing the plan, and a lost executor only costs the tasks of the current stage.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_quarantine(rejects: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store rejected input rows with their reason for later inspection."""
    rejects.write.mode(mode).parquet(path)


#: Bumped whenever a parser or the layout of a stored table changes, so that older tables aren't read again.
STORED_FORMAT = 2


def stored_once(spark: SparkSession, sources: list[str], name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` derives from the files ``sources``, built once per version of them.

    It is kept under the shared folder; a source that is rewritten gives a new table.
    """
    key = f"{STORED_FORMAT}|" + "|".join(f"{s}|{input_version(spark, s)}" for s in sources)
    home = f"{shared_root(spark)}/marquee/{name}/{hashlib.sha1(key.encode()).hexdigest()}"
    done = completed_build(spark, home)
    if done is None:
        done = uuid.uuid4().hex
        build().write.parquet(f"{home}/{done}")
        mark_completed(spark, home, done)
    return spark.read.parquet(f"{home}/{done}")
