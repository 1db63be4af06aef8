"""Cleaning and catalog jobs on small hand-made list files (made up for the tests)."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from marquee.operators import catalog as cat
from marquee.operators import cleaning as cl
from marquee.operators.cleaning import title_release_years
from marquee.plans import lists

MOVIE_LINES = [
    "Night Harbor (1980)\t\t1980",
    "Night Harbor (2004)\t\t2004",
    '"Night Harbor" (1999) {Pilot (#1.1)}\t1999',
    "(9) Lives (2009)\t2009",
    "Untitled\t????",
]

GENRE_LINES = [
    "Night Harbor (1980)\t\tHorror",
    "Night Harbor (2004)\t\tHorror",
    '"Night Harbor" (1999)\tDrama',
    "Iron Comet (1997)\t\tSci-Fi",
    "Cold Attic (1988)\tHorror",
    "Lone Dune (2001)\tWestern",
    "Lone Dune (2001)",
]

ACTOR_RECORDS = [
    "Vale, Tom (I)\tNight Harbor (1980)  [Keeper]  <1>\n\t\t\tNight Harbor (2004)\n\t\t\t\"Night Harbor\" (1999) {Pilot (#1.1)}\n\t\t\tIron Comet (1997)",
    "Vale, Tom (II)\t\tCold Attic (1988)",
    "Orr, Ben\t(9) Lives (2009)",
    "stray line without a tab",
    "Orr, Ben\tUntitled",
    "",
]

ACTRESS_RECORDS = ["Reed, Ana\tIron Comet (1997)\n\t\t\tPaper Sky (2010)"]

PLOT_RECORDS = [
    "MV: Iron Comet (1997)\n\nPL: Rebels fight a war\nPL: in the stars.\n\nBY: Kim\n\n",
    '\nMV: "Night Harbor" (1999)\n\nPL: The war of wars\n\nBY: Lee\n\n',
    "\nMV: Lone Dune (2001)\n\nPL: The rider\n\nBY: Kim\n",
    "MV: Lone Dune (2001)\n",
    "MV: Untitled\n\nPL: text\n",
    "",
]


def lines(spark, values, id_col="line_id", text_col="line"):
    return spark.createDataFrame(list(enumerate(values)), f"{id_col} long, {text_col} string")


def pairs(spark):
    genres = cat.genre_pairs(cl.accepted(cl.parse_genre_lines(lines(spark, GENRE_LINES))))
    actors = cat.credit_pairs(cl.accepted(cl.parse_person_records(lines(spark, ACTOR_RECORDS, "record_id", "record"))))
    actresses = cat.credit_pairs(
        cl.accepted(cl.parse_person_records(lines(spark, ACTRESS_RECORDS, "record_id", "record")))
    )
    return genres, actors, actresses


def test_clean_titles_keep_quotes_and_spaces(spark):
    got = {r.title for r in cl.clean_titles(lines(spark, MOVIE_LINES)).collect()}
    assert got == {"Night Harbor ", '"Night Harbor" ', "", "Untitled\t????"}


def test_person_records_are_parsed_and_rejected(spark):
    parsed = cl.parse_person_records(lines(spark, ACTOR_RECORDS, "record_id", "record"))
    rows = {r.record_id: r for r in parsed.collect()}
    assert rows[0].person == "Vale, Tom (I)"
    assert rows[0].titles == ["Night Harbor ", "Night Harbor ", '"Night Harbor" ', "Iron Comet "]
    assert rows[1].titles == ["Cold Attic "]
    assert rows[2].titles == [""]
    assert rows[3].reason == "missing_credits"
    assert rows[4].reason == "missing_year"
    assert rows[5].reason == "empty"
    assert all(rows[i].reason is None for i in (0, 1, 2))


def test_cleaned_filmography_lines(spark):
    parsed = cl.accepted(cl.parse_person_records(lines(spark, ACTOR_RECORDS, "record_id", "record")))
    got = {r[0] for r in parsed.select(cl.credit_line("person", "titles")).collect()}
    assert got == {
        'Vale, Tom (I):::Night Harbor ;;Night Harbor ;;"Night Harbor" ;;Iron Comet ',
        "Vale, Tom (II):::Cold Attic ",
        "Orr, Ben:::",
    }


def test_plot_records(spark):
    parsed = cl.parse_plot_records(lines(spark, PLOT_RECORDS, "record_id", "record"))
    rows = {r.record_id: r for r in parsed.collect()}
    assert (rows[0].title, rows[0].plot) == ("Iron Comet", " rebels fight a war  in the stars.  by: kim ")
    assert (rows[1].title, rows[1].plot) == ("Night Harbor", " the war of wars  by: lee ")
    assert (rows[2].title, rows[2].plot) == ("Lone Dune", " the rider  by: kim")
    assert [rows[i].reason for i in (3, 4, 5)] == ["missing_plot", "missing_year", "empty"]


def test_genre_line_without_tab_is_quarantined(spark):
    parsed = cl.parse_genre_lines(lines(spark, GENRE_LINES))
    rejects = [tuple(r) for r in cl.rejected(parsed, "line_id").collect()]
    assert rejects == [(6, "missing_field")]


def test_catalog_full_outer_with_duplicates(spark):
    got = {
        r.title: (r.genres, r.actors, r.actresses) for r in cat.build_catalog(*pairs(spark)).collect()
    }
    assert got == {
        "Cold Attic": (["Horror"], ["Vale, Tom (II)"], []),
        "Iron Comet": (["Sci-Fi"], ["Vale, Tom (I)"], ["Reed, Ana"]),
        "Lone Dune": (["Western"], [], []),
        "Night Harbor": (["Drama", "Horror", "Horror"], ["Vale, Tom (I)", "Vale, Tom (I)"], []),
        "Paper Sky": ([], [], ["Reed, Ana"]),
    }


def test_catalog_lookups(spark):
    genres, actors, actresses = pairs(spark)
    catalog = cat.build_catalog(genres, actors, actresses)

    def titles(df):
        return sorted(r.title for r in df.collect())

    assert titles(cat.titles_by_genre(genres, actors, actresses, "Horror")) == ["Cold Attic", "Night Harbor"]
    assert titles(cat.titles_by_genre_and_actor(genres, actors, "Horror", "Vale, Tom (I)")) == ["Night Harbor"]
    assert titles(cat.titles_by_genre_and_actor(genres, actors, "Horror", "Vale, Tom")) == []
    couple = cat.titles_for_couple(genres, actors, actresses, "Vale, Tom (I)", "Reed, Ana", "Sci-Fi")
    assert titles(couple) == ["Iron Comet"]
    genre_set = sorted(r.genre for r in cat.genres_of_actor(genres, actors, "Vale, Tom (I)").collect())
    assert genre_set == ["Drama", "Horror", "Sci-Fi"]
    records = cat.flatten_catalog(catalog)
    names = sorted(r.name for r in cat.records_containing(records, "Horror", "Vale, Tom").collect())
    assert names == ["Cold Attic", "Night Harbor"]
    sql_names = sorted(r.name for r in cat.records_sql_like(records, "Horror", "Vale, Tom").collect())
    assert sql_names == names
    couples = [tuple(r) for r in cat.movie_couples(genres, actors, actresses).collect()]
    assert couples == [("Iron Comet", "Vale, Tom (I)", "Reed, Ana", "Sci-Fi")]


def test_like_parameters_are_literal(spark):
    records = spark.createDataFrame(
        [("a", "Horror", "Vale, Tom"), ("b", "Horror", "Vale_ Tom"), ("c", "Horror", "100% Tom")],
        "name string, genres string, actors string",
    ).withColumn("actresses", F.lit(""))
    assert [r.name for r in cat.records_sql_like(records, "Horror", "Vale_").collect()] == ["b"]
    assert [r.name for r in cat.records_sql_like(records, "Horror", "0%").collect()] == ["c"]


def test_coverage_counts(spark):
    row = cat.catalog_coverage(*pairs(spark)).collect()[0]
    assert tuple(row) == (5, 1, 2, 3, 1)


def test_release_year_comes_from_the_first_bracket(spark):
    lines = ['"Show" (????) {Ep (2005)}\t2005', "Film (1999/II)\t1999", "Film (2001)"]
    rows = title_release_years(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [(r.title_key, r.years) for r in rows] == [("Film", [1999, 2001])]


def test_catalog_job_keeps_what_its_lists_reject(spark, data_root, scratch_dir):
    catalog = lists.group_catalog(spark, f"{data_root}/sf0.001", f"{scratch_dir}/catalog")
    found = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/catalog_rejects").collect()}
    want = {tuple(r) for r in lists.malformed_list_records(spark, f"{data_root}/sf0.001").collect()}
    assert found == {r for r in want if r[0] != lists.PLOT_RECORDS} and found and catalog.count()


def test_frequent_couples_are_those_of_all_pairs(spark, monkeypatch):
    chance = random.Random(3)
    names = [f"p{i:02d}" for i in range(40)]
    casts = {t: [chance.sample(names[: chance.randrange(2, 40)], 2) for _ in "ab"] for t in range(150)}
    sides = [spark.createDataFrame([(str(t), p) for t, c in casts.items() for p in c[i]], "title string, person string") for i in (0, 1)]
    shared = Counter((x, y) for a, b in casts.values() for x in a for y in b)
    want = sorted(((-n, x, y) for (x, y), n in shared.items() if n >= 2))
    joined = []
    monkeypatch.setattr(cat, "salted_join", lambda a, b, keys: joined.append(a.join(b, keys)) or joined[-1])
    for k in (3, 30, 5000):
        joined.clear()
        found = cat.frequent_couples(*sides, k).orderBy("rank").collect()
        assert [(-r.titles, r.actor, r.actress) for r in found] == want[:k]
        if k == 3:  # pairs of people with few titles aren't formed
            assert joined[-1].count() < sum(shared.values())
