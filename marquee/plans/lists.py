"""Jobs over the raw movie lists of a data folder: cleaning, catalog building and lookups.

Each job takes the SparkSession and the folder holding the raw tables (``movie_lines``,
``genre_lines``, ``actor_records``, ``actress_records``, ``plot_records``) and returns a
DataFrame. Jobs that store results write under ``out_dir``; when it is not given they take a
fresh folder under the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as cat
from marquee.operators import cleaning as cl
from marquee.session import fresh_path
from marquee.sources.files import read_table, table_path
from marquee.sources.sinks import delimited_line, joined_list, store_table, stored_once, write_quarantine, write_text_lines

# The source tables of the raw lists and their id columns.
GENRE_LINES = "genre_lines"
ACTOR_RECORDS = "actor_records"
ACTRESS_RECORDS = "actress_records"
PLOT_RECORDS = "plot_records"
MOVIE_LINES = "movie_lines"


def parsed_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.parse_genre_lines(read_table(spark, data_dir, GENRE_LINES))


def parsed_people(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return cl.parse_person_records(read_table(spark, data_dir, table))


def parsed_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.parse_plot_records(read_table(spark, data_dir, PLOT_RECORDS))


def catalog_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The catalog in relational form: genre, actor and actress pair tables.

    They are parsed and stored once per version of the raw lists; filters on them reach the scan.
    """

    def pairs(table: str, build) -> DataFrame:
        return stored_once(spark, [table_path(data_dir, table)], f"pairs_{table}", build)

    return (
        pairs(GENRE_LINES, lambda: cat.genre_pairs(cl.accepted(parsed_genres(spark, data_dir)))),
        pairs(ACTOR_RECORDS, lambda: cat.credit_pairs(cl.accepted(parsed_people(spark, data_dir, ACTOR_RECORDS)))),
        pairs(ACTRESS_RECORDS, lambda: cat.credit_pairs(cl.accepted(parsed_people(spark, data_dir, ACTRESS_RECORDS)))),
    )


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.build_catalog(*catalog_pairs(spark, data_dir))


def first_person(spark: SparkSession, data_dir: str, table: str = ACTOR_RECORDS) -> str | None:
    """The person of the accepted record with the smallest record_id (a one-row top-1)."""
    row = (
        cl.accepted(parsed_people(spark, data_dir, table))
        .orderBy("record_id")
        .select("person")
        .first()
    )
    return None if row is None else row["person"]


def without_numeral_suffix(person: str | None) -> str | None:
    """'Vale, Tom (II)' -> 'Vale, Tom': drops a trailing ' (' roman numeral ')' suffix."""
    import re

    return None if person is None else re.sub(r" \([IVXLCDM]+\)$", "", person)


# --- cleaning jobs -----------------------------------------------------------------------


def clean_movie_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct title keys of the title list, also written as text, one title per line."""
    out_dir = out_dir or fresh_path(spark, "clean_movie_list")
    titles = store_table(cl.clean_titles(read_table(spark, data_dir, MOVIE_LINES)), f"{out_dir}/table")
    write_text_lines(titles, f"{out_dir}/text")
    return titles


def _clean_and_store(parsed: DataFrame, id_col: str, out_dir: str, line) -> DataFrame:
    stored = store_table(parsed, f"{out_dir}/parsed")
    write_quarantine(cl.rejected(stored, id_col), f"{out_dir}/rejects")
    good = cl.accepted(stored)
    write_text_lines(good.select(line), f"{out_dir}/text")
    return good


def clean_genre_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(line_id, title, genre) of accepted genre lines; text 'title:::genre' and a quarantine are stored."""
    out_dir = out_dir or fresh_path(spark, "clean_genre_list")
    line = delimited_line(["title", "genre"], ":::")
    return _clean_and_store(parsed_genres(spark, data_dir), "line_id", out_dir, line)


def _clean_people(spark: SparkSession, data_dir: str, table: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or fresh_path(spark, f"clean_{table}")
    line = delimited_line(["person", joined_list("titles")], ":::")
    return _clean_and_store(parsed_people(spark, data_dir, table), "record_id", out_dir, line)


def clean_actor_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(record_id, person, titles) of accepted actor records; text and quarantine are stored."""
    return _clean_people(spark, data_dir, ACTOR_RECORDS, out_dir)


def clean_actress_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(record_id, person, titles) of accepted actress records; text and quarantine are stored."""
    return _clean_people(spark, data_dir, ACTRESS_RECORDS, out_dir)


def clean_plot_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(record_id, title, plot) of accepted plot records; text 'title:::plot' and quarantine stored."""
    out_dir = out_dir or fresh_path(spark, "clean_plot_list")
    line = delimited_line(["title", "plot"], ":::")
    return _clean_and_store(parsed_plots(spark, data_dir), "record_id", out_dir, line)


def _catalog_lists(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, str]]:
    """The parsed lists that make up the catalog, each with its id column."""
    people = {t: (parsed_people(spark, data_dir, t), "record_id") for t in (ACTOR_RECORDS, ACTRESS_RECORDS)}
    return {GENRE_LINES: (parsed_genres(spark, data_dir), "line_id")} | people


def malformed_list_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected genre line, person record and plot record with its first failing reason."""
    return cl.malformed_records(_catalog_lists(spark, data_dir) | {PLOT_RECORDS: (parsed_plots(spark, data_dir), "record_id")})


def merged_title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title keys that several distinct raw title lines share."""
    return cl.merged_title_keys(read_table(spark, data_dir, MOVIE_LINES))


# --- catalog jobs ------------------------------------------------------------------------


def group_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the catalog from the three lists, store it as nested Parquet and read it back.

    The rows that its lists reject, with the reasons, are stored beside it in a folder named like it with
    ``_rejects`` at the end.
    """
    out_dir = out_dir or fresh_path(spark, "group_catalog")
    sources = [table_path(data_dir, t) for t in (GENRE_LINES, ACTOR_RECORDS, ACTRESS_RECORDS)]
    rejects = stored_once(spark, sources, "catalog_rejects", lambda: cl.malformed_records(_catalog_lists(spark, data_dir)))
    write_quarantine(rejects, f"{out_dir.rstrip('/')}_rejects")
    return store_table(catalog(spark, data_dir), out_dir)


def flatten_catalog_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flat ';;'-joined catalog records, stored as Parquet and registered as the view ``records``."""
    out_dir = out_dir or fresh_path(spark, "flatten_catalog_records")
    records = store_table(cat.flatten_catalog(catalog(spark, data_dir)), out_dir)
    records.createOrReplaceTempView("records")
    return records


def titles_by_genre(spark: SparkSession, data_dir: str, genre: str = "Horror") -> DataFrame:
    return cat.titles_by_genre(*catalog_pairs(spark, data_dir), genre)


def titles_by_genre_and_actor(
    spark: SparkSession, data_dir: str, genre: str = "Horror", actor: str | None = None
) -> DataFrame:
    genres, actors, _ = catalog_pairs(spark, data_dir)
    actor = actor if actor is not None else first_person(spark, data_dir)
    return cat.titles_by_genre_and_actor(genres, actors, genre, actor)


def titles_for_couple(
    spark: SparkSession, data_dir: str, actor: str | None = None, actress: str | None = None, genre: str = "Drama"
) -> DataFrame:
    genres, actors, actresses = catalog_pairs(spark, data_dir)
    actor = actor if actor is not None else first_person(spark, data_dir)
    actress = actress if actress is not None else first_person(spark, data_dir, ACTRESS_RECORDS)
    return cat.titles_for_couple(genres, actors, actresses, actor, actress, genre)


def _flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat catalog records, stored once per version of the raw lists."""
    sources = [table_path(data_dir, t) for t in (GENRE_LINES, ACTOR_RECORDS, ACTRESS_RECORDS)]
    return stored_once(spark, sources, "flat_records", lambda: cat.flatten_catalog(catalog(spark, data_dir)))


def _substring_params(spark: SparkSession, data_dir: str, actor: str | None) -> str:
    return actor if actor is not None else without_numeral_suffix(first_person(spark, data_dir))


def records_containing(spark: SparkSession, data_dir: str, genre: str = "Horror", actor: str | None = None) -> DataFrame:
    return cat.records_containing(_flat_records(spark, data_dir), genre, _substring_params(spark, data_dir, actor))


def records_sql_like(spark: SparkSession, data_dir: str, genre: str = "Horror", actor: str | None = None) -> DataFrame:
    return cat.records_sql_like(_flat_records(spark, data_dir), genre, _substring_params(spark, data_dir, actor))


def first_matching_names(
    spark: SparkSession, data_dir: str, genre: str = "Horror", actor: str | None = None, n: int = 13
) -> DataFrame:
    matches = cat.records_containing(_flat_records(spark, data_dir), genre, _substring_params(spark, data_dir, actor))
    return cat.first_names(matches, n)


def genres_of_actor(spark: SparkSession, data_dir: str, actor: str | None = None) -> DataFrame:
    genres, actors, _ = catalog_pairs(spark, data_dir)
    actor = actor if actor is not None else first_person(spark, data_dir)
    return cat.genres_of_actor(genres, actors, actor)


def plots_of_actor(spark: SparkSession, data_dir: str, actor: str | None = None) -> DataFrame:
    _, actors, _ = catalog_pairs(spark, data_dir)
    actor = actor if actor is not None else first_person(spark, data_dir)
    return cat.plots_of_actor(cl.accepted(parsed_plots(spark, data_dir)), actors, actor)


def movie_couples(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.movie_couples(*catalog_pairs(spark, data_dir))


def couples_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    _, actors, actresses = catalog_pairs(spark, data_dir)
    return cat.couples_per_title(actors, actresses)


def frequent_couples(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    _, actors, actresses = catalog_pairs(spark, data_dir)
    return cat.frequent_couples(actors, actresses, k)


def genre_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    genres, _, _ = catalog_pairs(spark, data_dir)
    return cat.genre_title_counts(genres)


def prolific_actors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    _, actors, actresses = catalog_pairs(spark, data_dir)
    return cat.prolific_performers(actors, actresses, k)


def actor_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    genres, actors, _ = catalog_pairs(spark, data_dir)
    return cat.actor_genre_profile(genres, actors)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_coverage(*catalog_pairs(spark, data_dir))


def read_cleaned_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the genre cleaner, then read its 'title:::genre' text output back as (key, value)."""
    from marquee.sources.files import read_keyed_text

    out_dir = out_dir or fresh_path(spark, "read_cleaned_pairs")
    clean_genre_list(spark, data_dir, out_dir)
    return read_keyed_text(spark, f"{out_dir}/text")


def series_episode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct episode lines per series key of the title list."""
    return cl.series_episode_counts(read_table(spark, data_dir, MOVIE_LINES))


def title_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release years found under every title key of the title list."""
    return cl.title_release_years(read_table(spark, data_dir, MOVIE_LINES))
