"""The movie catalog: genres, actors and actresses grouped by title key.

The catalog has two shapes. Its relational shape is three pair tables keyed by title,
``(title, genre)``, ``(title, person)`` for actors and for actresses; lookups and counts work
on these, so filters reach the pairs before anything is grouped. Its nested shape is one row
per title with three sorted arrays, built with a single shuffle by ``build_catalog``; that is
the stored, user-facing catalog. Title keys are ``norm``-ed titles; empty keys are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import norm
from marquee.operators.skew import salted_join
from marquee.session import fresh_path
from marquee.sources.sinks import store_table

ACTORS = "actors"
ACTRESSES = "actresses"
GENRES = "genres"


def genre_pairs(genres: DataFrame) -> DataFrame:
    """(title, genre) with the title normalized to the catalog key; repeats kept."""
    return genres.select(norm("title").alias("title"), "genre").where(F.col("title") != "")


def credit_pairs(filmographies: DataFrame) -> DataFrame:
    """(title, person): a filmography inverted into one row per distinct credit.

    Credits repeated within a record count once; the distinct is taken before the title is
    normalized, so '"X" ' and 'X ' both give a pair for 'X'.
    """
    return (
        filmographies.select("person", F.explode(F.array_distinct("titles")).alias("title"))
        .select(norm("title").alias("title"), "person")
        .where(F.col("title") != "")
    )


def build_catalog(genres: DataFrame, actors: DataFrame, actresses: DataFrame) -> DataFrame:
    """One row per title found in any pair table, with its three value lists.

    Full outer semantics in one shuffle: the pair tables are tagged, unioned and grouped by
    title. Lists keep duplicates and are sorted by code point; a side without pairs is an
    empty list. ``collect_list`` is partially aggregated before the shuffle.
    """
    tagged = (
        genres.select("title", F.lit(GENRES).alias("tag"), F.col("genre").alias("value"))
        .unionByName(actors.select("title", F.lit(ACTORS).alias("tag"), F.col("person").alias("value")))
        .unionByName(actresses.select("title", F.lit(ACTRESSES).alias("tag"), F.col("person").alias("value")))
    )
    return tagged.groupBy("title").agg(
        *[
            F.sort_array(F.collect_list(F.when(F.col("tag") == tag, F.col("value")))).alias(tag)
            for tag in (GENRES, ACTORS, ACTRESSES)
        ]
    )


def _titles_with(pairs: DataFrame, value_col: str, value: str) -> DataFrame:
    return pairs.where(F.col(value_col) == value).select("title").distinct()


def catalog_for(keys: DataFrame, genres: DataFrame, actors: DataFrame, actresses: DataFrame) -> DataFrame:
    """Catalog rows of the titles in ``keys`` only.

    Optimizers do not move a join below ``collect_list`` (its element order is not
    deterministic), so the pair tables are restricted to the wanted titles before grouping.
    """
    return build_catalog(
        genres.join(keys, "title", "left_semi"),
        actors.join(keys, "title", "left_semi"),
        actresses.join(keys, "title", "left_semi"),
    )


def titles_by_genre(genres: DataFrame, actors: DataFrame, actresses: DataFrame, genre: str) -> DataFrame:
    """Catalog rows whose genres contain ``genre`` as a whole element (case-sensitive).

    The genre pairs pick the titles first, and only those titles are grouped.
    """
    keys = _titles_with(genres, "genre", genre)
    return catalog_for(keys, genres, actors, actresses).where(F.array_contains(GENRES, genre))


def titles_by_genre_and_actor(genres: DataFrame, actors: DataFrame, genre: str, actor: str) -> DataFrame:
    """Titles that have ``genre`` and feature ``actor``, both matched as whole elements."""
    return _titles_with(genres, "genre", genre).join(_titles_with(actors, "person", actor), "title")


def titles_for_couple(
    genres: DataFrame, actors: DataFrame, actresses: DataFrame, actor: str, actress: str, genre: str
) -> DataFrame:
    """Catalog rows featuring ``actor`` and ``actress`` together in ``genre``."""
    keys = (
        _titles_with(actors, "person", actor)
        .join(_titles_with(actresses, "person", actress), "title")
        .join(_titles_with(genres, "genre", genre), "title")
    )
    return catalog_for(keys, genres, actors, actresses).where(
        F.array_contains(ACTORS, actor) & F.array_contains(ACTRESSES, actress) & F.array_contains(GENRES, genre)
    )


def genres_of_actor(genres: DataFrame, actors: DataFrame, actor: str) -> DataFrame:
    """Distinct genres over all titles ``actor`` appears in."""
    return genres.join(_titles_with(actors, "person", actor), "title", "left_semi").select("genre").distinct()


def plots_of_actor(plots: DataFrame, actors: DataFrame, actor: str) -> DataFrame:
    """Plot records whose title is one of ``actor``'s catalog titles."""
    return plots.join(_titles_with(actors, "person", actor), "title", "left_semi").select("record_id", "title", "plot")


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """Flat string records: each list joined by ';;' (an empty list gives '')."""
    return catalog.select(
        F.col("title").alias("name"),
        *[F.array_join(c, ";;").alias(c) for c in (GENRES, ACTORS, ACTRESSES)],
    )


def records_containing(records: DataFrame, genre: str, actor: str) -> DataFrame:
    """Flat records whose genres and actors strings contain the given literal substrings.

    ``contains`` reaches a Parquet scan as a pushed ``StringContains`` filter.
    """
    return records.where(F.col(GENRES).contains(F.lit(genre)) & F.col(ACTORS).contains(F.lit(actor)))


# Names of flat records whose genres and actors contain the :genre and :actor substrings.
# Both parameters are escaped so that '%', '_' and '\' in them match literally.
RECORDS_LIKE_SQL = """
SELECT name
FROM records
WHERE genres LIKE '%' || replace(replace(replace(:genre, '\\\\', '\\\\\\\\'), '%', '\\\\%'), '_', '\\\\_') || '%'
  AND actors LIKE '%' || replace(replace(replace(:actor, '\\\\', '\\\\\\\\'), '%', '\\\\%'), '_', '\\\\_') || '%'
"""


def records_sql_like(records: DataFrame, genre: str, actor: str, view: str = "records") -> DataFrame:
    """Register ``records`` under ``view`` and answer the LIKE question in SQL."""
    records.createOrReplaceTempView(view)
    sql = RECORDS_LIKE_SQL if view == "records" else RECORDS_LIKE_SQL.replace("FROM records", f"FROM {view}")
    return records.sparkSession.sql(sql, args={"genre": genre, "actor": actor})


def first_names(records: DataFrame, n: int = 13) -> DataFrame:
    """The first ``n`` names in code-point order, with their 1-based rank (a top-n report)."""
    top = records.select("name").orderBy("name").limit(n)
    return top.select(F.row_number().over(Window.orderBy("name")).alias("rank"), "name")


def movie_couples(genres: DataFrame, actors: DataFrame, actresses: DataFrame) -> DataFrame:
    """Every distinct (title, actor, actress, genre) of the catalog.

    The result is the product of the three lists per title, so a title with thousands of
    credits would put millions of rows in one task; the join spreads each title over enough
    tasks. Each actress brings the title's genres along, so the couples are formed where they
    are returned and never pass through a shuffle.
    """
    a = actors.select("title", F.col("person").alias("actor")).distinct()
    b = actresses.select("title", F.col("person").alias("actress")).distinct()
    g = genres.groupBy("title").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    couples = salted_join(a, b.join(g, "title"), ["title"])
    return couples.select("title", "actor", "actress", F.explode("genres").alias("genre"))


def couples_per_title(actors: DataFrame, actresses: DataFrame) -> DataFrame:
    """Per title with both actors and actresses: distinct counts of each and their product."""
    a = actors.groupBy("title").agg(F.countDistinct("person").alias("actors"))
    b = actresses.groupBy("title").agg(F.countDistinct("person").alias("actresses"))
    return a.join(b, "title").select(
        "title", "actors", "actresses", (F.col("actors") * F.col("actresses")).alias("couples")
    )


def frequent_couples(actors: DataFrame, actresses: DataFrame, k: int = 100, min_titles: int = 2) -> DataFrame:
    """Actor-actress pairs sharing at least ``min_titles`` titles, the top ``k`` by that count.

    A pair can't share more titles than either performer has. So the pairs of the busiest performers are
    counted first, and performers with fewer titles are taken in only while their pairs could still be among
    the top ``k``. The result is exact.
    """
    spark = actors.sparkSession

    def credits(people: DataFrame, name: str) -> DataFrame:
        people = people.select("title", F.col("person").alias(name)).distinct()
        counts = people.groupBy(name).agg(F.count("*").alias("credits")).where(F.col("credits") >= min_titles)
        return store_table(people.join(counts, name), fresh_path(spark, f"{name}_credits"))

    a, b = credits(actors, "actor"), credits(actresses, "actress")
    order = [F.desc("titles"), F.asc("actor"), F.asc("actress")]
    least = max(min_titles, min(side.agg(F.max("credits")).first()[0] or 0 for side in (a, b)) // 2)
    while True:
        busy = [side.where(F.col("credits") >= least).drop("credits") for side in (a, b)]
        pairs = salted_join(*busy, ["title"]).groupBy("actor", "actress").agg(F.count("*").alias("titles"))
        top = store_table(pairs.where(F.col("titles") >= min_titles).orderBy(*order).limit(k), fresh_path(spark, "top_couples"))
        found = top.agg(F.count("*").alias("n"), F.min("titles").alias("last")).first()
        reached = found["last"] if found["n"] == k else min_titles
        if reached >= least or least == min_titles:
            return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "actor", "actress", "titles")
        least = max(reached, least // 2)


def performer_titles(actors: DataFrame, actresses: DataFrame) -> DataFrame:
    """Distinct (list, person, title) over both credit tables."""
    return (
        actors.select(F.lit(ACTORS).alias("list"), "person", "title")
        .unionByName(actresses.select(F.lit(ACTRESSES).alias("list"), "person", "title"))
        .distinct()
    )


def prolific_performers(actors: DataFrame, actresses: DataFrame, k: int = 20) -> DataFrame:
    """Performers ranked by distinct catalog titles, top ``k`` with rank."""
    counts = performer_titles(actors, actresses).groupBy("list", "person").agg(F.count("*").alias("titles"))
    order = [F.desc("titles"), F.asc("list"), F.asc("person")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "list", "person", "titles")


def actor_genre_profile(genres: DataFrame, actors: DataFrame) -> DataFrame:
    """Per (actor, genre): the number of distinct titles that have both."""
    a = actors.select("title", F.col("person").alias("actor")).distinct()
    g = genres.select("title", "genre").distinct()
    return a.join(g, "title").groupBy("actor", "genre").agg(F.count("*").alias("titles"))


def genre_title_counts(genres: DataFrame) -> DataFrame:
    """Per genre value: the number of distinct titles carrying it."""
    return genres.groupBy("genre").agg(F.countDistinct("title").alias("titles"))


def catalog_coverage(genres: DataFrame, actors: DataFrame, actresses: DataFrame) -> DataFrame:
    """Titles in total, titles lacking each side, and complete titles, as one row.

    Works on per-title presence flags instead of the nested lists, so no list is built.
    """
    flags = (
        genres.select("title", F.lit(1).alias("g"), F.lit(0).alias("a"), F.lit(0).alias("s"))
        .unionByName(actors.select("title", F.lit(0).alias("g"), F.lit(1).alias("a"), F.lit(0).alias("s")))
        .unionByName(actresses.select("title", F.lit(0).alias("g"), F.lit(0).alias("a"), F.lit(1).alias("s")))
        .groupBy("title")
        .agg(F.max("g").alias("g"), F.max("a").alias("a"), F.max("s").alias("s"))
    )
    return flags.agg(
        F.count("*").alias("titles"),
        F.coalesce(F.sum(1 - F.col("g")), F.lit(0)).cast("long").alias("no_genre"),
        F.coalesce(F.sum(1 - F.col("a")), F.lit(0)).cast("long").alias("no_actor"),
        F.coalesce(F.sum(1 - F.col("s")), F.lit(0)).cast("long").alias("no_actress"),
        F.coalesce(F.sum(F.col("g") * F.col("a") * F.col("s")), F.lit(0)).cast("long").alias("complete"),
    )
