"""Co-appearance graph of performers: connected components and degrees of separation.

Two performers are linked when a title credits both. Instead of forming every pair of
performers of a title (a long series credits thousands), the graph is kept bipartite:
performer -- title -- performer. Components and hop counts over performers are read off the
bipartite graph, where one performer-to-performer hop is two edges.

Both algorithms iterate joins and aggregates until nothing changes. The edges and each round's state
are stored in the shared checkpoint folder, so no round reads the cast lists again and a lost
executor only costs the current round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.session import ensure_checkpoint_dir


def _cut_lineage(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def costar_groups(edges: DataFrame) -> DataFrame:
    """(list, person, component) for a bipartite ``edges`` table (list, person, title).

    component = the person of the smallest (person, list) of the performer's component. Nodes are
    texts, in which performers sort before titles and by person first.
    """
    performer = F.concat(F.lit("p"), "person", F.lit("\0"), "list")
    found = connected_components(edges.select(performer.alias("a"), F.concat(F.lit("t"), "title").alias("b")))
    person = lambda node: F.substring_index(F.substring(node, 2, 1 << 30), "\0", 1)
    return found.where(F.col("node").startswith("p")).select(
        F.substring_index("node", "\0", -1).alias("list"), person(F.col("node")).alias("person"), person(F.col("component")).alias("component")
    )


def hop_distances(edges: DataFrame, source_list: str, source_person: str) -> DataFrame:
    """(list, person, hops): fewest shared-title hops from the source performer.

    Breadth-first search: each round moves the frontier to the unvisited titles of its
    performers and then to their unvisited performers. Unreachable performers give no row.
    """
    e = _cut_lineage(edges.select("list", "person", "title").distinct())
    spark = edges.sparkSession
    visited = _cut_lineage(
        e.where((F.col("list") == source_list) & (F.col("person") == source_person))
        .select("list", "person")
        .distinct()
        .select("list", "person", F.lit(0).alias("hops"))
    )
    frontier = visited
    seen_titles = spark.createDataFrame([], "title string")
    for hop in count(1):
        titles = (
            e.join(frontier.select("list", "person"), ["list", "person"], "left_semi")
            .select("title")
            .distinct()
            .join(seen_titles, "title", "left_anti")
        )
        titles = _cut_lineage(titles)
        if titles.isEmpty():
            break
        seen_titles = _cut_lineage(seen_titles.unionByName(titles))
        reached = (
            e.join(titles, "title", "left_semi")
            .select("list", "person")
            .distinct()
            .join(visited.select("list", "person"), ["list", "person"], "left_anti")
            .select("list", "person", F.lit(hop).alias("hops"))
        )
        reached = _cut_lineage(reached)
        if reached.isEmpty():
            break
        visited = _cut_lineage(visited.unionByName(reached))
        frontier = reached
    return visited
