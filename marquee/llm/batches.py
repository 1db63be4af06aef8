"""Small helpers shared by the jobs that work on Arrow batches or keep a table between two steps."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the steps before the table.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Ids that are sent to all tasks at most (some tens of MB); more are joined by a shuffle.
SENT_IDS = 1_000_000


def sent_if_few(ids: DataFrame) -> DataFrame:
    """``ids``, to be broadcast in a join if they are few; reads them once to count."""
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def return_memory() -> None:
    """Give free memory back to the machine: Python workers live on and share it with later steps."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that returns its memory when its task ends."""

    @wraps(run)
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        return_memory()

    return task


def with_fields(schema: StructType, more: StructType) -> StructType:
    """``schema`` plus the fields of ``more``, which replace fields of the same name (in any case)."""
    new = {f.name.lower() for f in more}
    return StructType([f for f in schema if f.name.lower() not in new] + list(more))


def with_columns(batch: pa.RecordBatch, more: dict[str, pa.Array]) -> pa.RecordBatch:
    """The Arrow counterpart of ``with_fields``."""
    new = {n.lower() for n in more}
    kept = [i for i, n in enumerate(batch.schema.names) if n.lower() not in new]
    names = [batch.schema.names[i] for i in kept] + list(more)
    return pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + list(more.values()), names)


def by_text_size(batches: Iterator[pa.RecordBatch], column: str = "text", chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``chars`` bytes of text, or places of arrays (one row at least)."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        sizes = pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False)
        first = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > chars:
                yield batch.slice(first, i - first)
                first, total = i, 0
            total += int(size)
        if first < batch.num_rows:
            yield batch.slice(first)


def segments(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given stretches of ``pool``, one after the other."""
    begin = np.cumsum(sizes) - sizes
    return pool[np.repeat(starts - begin, sizes) + np.arange(sizes.sum())]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
