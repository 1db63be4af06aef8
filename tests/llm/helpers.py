"""Small tables that the tests of this folder build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: A table with an extra column of the given name; jobs must replace or keep it.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple[int | None, str | None]]) -> DataFrame:
    """Rows of ``documents``; a list of pairs may repeat ids or leave them out."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(i, t, "en", "made up", len(t) if t is not None else None) for i, t in pairs]
    return spark.createDataFrame(rows, DOCUMENTS)


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {r[key]: r for r in df.collect()}
