"""Positions in a total order of all rows, without one task that sorts them all."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import fresh_path
from marquee.sources.sinks import store_table


def with_ranks(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``: the place of each row, from 1, in ascending ``order`` of the given columns.

    Rows are dealt into ranges of the order. A row's rank is its place in its range plus the rows of all
    ranges before; only one count per range passes through the driver. The ranges are stored, so that a
    repeated task finds the same ones.
    """
    spark = rows.sparkSession
    dealt = rows.repartitionByRange(*order).withColumn("__range", F.spark_partition_id())
    dealt = store_table(dealt, fresh_path(spark, "ranges"))
    sizes = sorted((r["__range"], r["count"]) for r in dealt.groupBy("__range").count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    starts = spark.createDataFrame([(part, n) for (part, _), n in zip(sizes, before)], "__range int, __before long")
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return dealt.join(F.broadcast(starts), "__range").withColumn("rank", place + F.col("__before")).drop("__range", "__before")
