"""Readers for the raw list files and the stored tables of a data folder.

Raw lists come as text: one title or genre line per line, person records separated by a blank
line, plot records separated by a line of 79 hyphens. Spark's text source splits files on the
record delimiter itself, across HDFS blocks, so records are never cut at a split boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PERSON_DELIMITER = "\n\n"
# A plot record ends where a line of exactly 79 hyphens starts.
PLOT_DELIMITER = "-" * 79


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``name`` of a data folder, read in parallel."""
    return spread(spark.read.parquet(table_path(data_dir, name)))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Deal out a table that arrives in a single split (128 MB at most by default), so text parsing
    and tokenizing don't run on one core. Tables of several splits pass through unchanged."""
    if df.rdd.getNumPartitions() == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per UTF-8 text line, column ``value``.

    Lines end at '\\n', '\\r\\n' or '\\r'; the terminator is not part of the value. Blank lines are
    kept.
    """
    return spark.read.text(path)


def read_records(spark: SparkSession, path: str | list[str], delimiter: str) -> DataFrame:
    """One row per record between consecutive ``delimiter`` occurrences, column ``value``.

    The delimiter is found left to right without overlap; text between delimiters is kept
    exactly, including leading and trailing newlines. A file that starts with the delimiter
    gives an empty first record.
    """
    return spark.read.option("lineSep", delimiter).text(path)


def read_keyed_text(spark: SparkSession, path: str | list[str], sep: str = ":::") -> DataFrame:
    """Cleaned 'key:::value' text read back: key before the first ``sep``, value up to the second.

    Fields after the second separator are ignored, as the cleaned outputs only carry two.
    """
    parts = F.split(F.col("value"), "".join("\\" + ch if not ch.isalnum() else ch for ch in sep), 3)
    return spark.read.text(path).select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))


def read_landed_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(line_id, line, landed_at) for the lines of text files such as a ratings or movies CSV.

    line_id is unique and stable for the same files and splits (partition-based ids);
    landed_at is the file's modification time. The result feeds the same parsers as the
    landed tables, so header lines and broken lines are quarantined, not fatal.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
