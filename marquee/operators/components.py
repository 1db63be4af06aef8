"""Connected components of a graph that is too large for one machine.

Every node is moved to its smallest neighbour in two alternating steps. The first ("large star") links
a node's larger neighbours to the smallest node around it, the second ("small star") its smaller ones.
Neither adds edges, and the number of rounds grows with the logarithm of the graph, not its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import fresh_path


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_path(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For each node ``a``: its neighbours ``b`` and the smallest node among them and itself."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least.select("a", F.least("a", "least").alias("least")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for edges ``a``, ``b`` of one type.

    Loops and repeated edges do no harm; edges with a null end are ignored. Nodes without an edge to
    another node are left out.
    """
    stars = _stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        nearest = _to_smallest(large)
        small = nearest.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(nearest.select("a", F.col("least").alias("b")))
        stars = _stored(small.where("a <> b").distinct())
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
