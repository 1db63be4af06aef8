"""Cleaning jobs for the raw movie lists: titles, genres, cast filmographies and plots.

Every parser returns all input rows with a ``reason`` column: null for accepted rows, else the
first rule the row breaks. ``accepted`` and ``rejected`` split that into the clean table and
its quarantine, so one bad record never fails a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import cut, field, norm, split_literal, split_tab_runs, title_key

# Reasons a raw list row is rejected.
MISSING_FIELD = "missing_field"
EMPTY = "empty"
MISSING_CREDITS = "missing_credits"
MISSING_YEAR = "missing_year"
MISSING_PLOT = "missing_plot"

# A continuation line of a person record: newline and three tabs, then the next credit.
CREDIT_CONTINUATION = "\n\t\t\t"


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed table that passed every rule, without the ``reason`` column."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame, id_col: str) -> DataFrame:
    """The quarantine of a parsed table: ``(id, reason)`` of every rejected row."""
    return parsed.where(F.col("reason").isNotNull()).select(F.col(id_col).alias("id"), "reason")


def clean_titles(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Distinct title keys of the title list: each line cut before its first '('.

    Nothing is trimmed or unquoted, so '"Night Harbor" ' and 'Night Harbor ' stay apart; blank
    lines give ''. The distinct is partially aggregated before the shuffle.
    """
    return lines.select(cut(text_col).alias("title")).distinct()


def merged_title_keys(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Title keys that several distinct raw title lines collapse into.

    key = line cut before '(' with quotes removed and blanks stripped. Remakes, episodes and
    quoting variants of one name all share a key; keys from two or more distinct lines are
    reported with that number. Counting distinct lines groups by (key, line) first, so one
    series with thousands of episode lines is spread over many tasks.
    """
    keyed = lines.select(title_key(text_col).alias("title_key"), F.col(text_col).alias("line"))
    return (
        keyed.where(F.col("title_key") != "")
        .groupBy("title_key")
        .agg(F.countDistinct("line").alias("lines"))
        .where(F.col("lines") >= 2)
    )


def parse_genre_lines(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> DataFrame:
    """(id, title, genre, reason) for every genre line.

    Fields are split at tab runs; title = cut(field 1) as written, genre = field 2 exactly.
    A line with fewer than two fields is rejected as missing_field.
    """
    fields = split_tab_runs(text_col)
    return lines.select(
        F.col(id_col),
        cut(field(fields, 1)).alias("title"),
        field(fields, 2).alias("genre"),
        F.when(F.size(fields) < 2, F.lit(MISSING_FIELD)).alias("reason"),
    )


def parse_person_records(records: DataFrame, id_col: str = "record_id", text_col: str = "record") -> DataFrame:
    """(id, person, titles, reason) for every actor or actress record.

    Continuation lines are folded into one ';;'-separated credit field, then the record is
    split at tab runs: field 1 is the person, field 2 the credits; later fields are lost.
    Each credit is cut before its first '(' (trailing space and quotes kept, repeats kept).
    Rejected: empty records, records without a credit field (missing_credits) and records
    with a credit lacking '(' (missing_year).
    """
    record = F.col(text_col)
    fields = split_tab_runs(F.replace(record, F.lit(CREDIT_CONTINUATION), F.lit(";;")))
    credits = split_literal(field(fields, 2), ";;")
    reason = (
        F.when(record == "", F.lit(EMPTY))
        .when(F.size(fields) < 2, F.lit(MISSING_CREDITS))
        .when(F.exists(credits, lambda c: F.instr(c, "(") == 0), F.lit(MISSING_YEAR))
    )
    return records.select(
        F.col(id_col),
        field(fields, 1).alias("person"),
        F.transform(credits, lambda c: cut(c)).alias("titles"),
        reason.alias("reason"),
    )


def parse_plot_records(records: DataFrame, id_col: str = "record_id", text_col: str = "record") -> DataFrame:
    """(id, title, plot, reason) for every plot record.

    Newlines become spaces. The heading is the text before the first 'PL:' without any 'MV:';
    title = heading cut before '(', unquoted and stripped. The plot runs from the first 'PL:'
    to the end minus its last character, with every 'PL:' removed, lower-cased; author lines
    and several summaries stay in it. Rejected: empty records, records without 'PL:'
    (missing_plot) and headings without '(' (missing_year).
    """
    record = F.col(text_col)
    s = F.translate(record, "\n", " ")
    at = F.instr(s, "PL:")
    heading = F.replace(F.substring(s, F.lit(1), at - 1), F.lit("MV:"), F.lit(""))
    plot = F.lower(F.replace(F.substring(s, at, F.length(s) - at), F.lit("PL:"), F.lit("")))
    reason = (
        F.when(record == "", F.lit(EMPTY))
        .when(at == 0, F.lit(MISSING_PLOT))
        .when(F.instr(heading, "(") == 0, F.lit(MISSING_YEAR))
    )
    return records.select(
        F.col(id_col),
        norm(cut(heading)).alias("title"),
        plot.alias("plot"),
        reason.alias("reason"),
    )


def malformed_records(parsed_by_source: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One (source, id, reason) row per rejected row, over several parsed tables.

    ``parsed_by_source`` maps a source name to its parsed table and id column.
    """
    parts = [
        rejected(parsed, id_col).select(F.lit(source).alias("source"), "id", "reason")
        for source, (parsed, id_col) in parsed_by_source.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def credit_line(person: Column | str, titles: Column | str) -> Column:
    """'person:::t1;;t2', the cleaned filmography text line."""
    p = F.col(person) if isinstance(person, str) else person
    t = F.col(titles) if isinstance(titles, str) else titles
    return F.concat(p, F.lit(":::"), F.array_join(t, ";;"))


def series_episode_counts(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Episodes per series in the title list: (series, episodes).

    A series line is quoted ('"Name" (1994) ...') and an episode line also carries a
    '{Episode}' part. series = the line's title key (cut before '(', unquoted, stripped);
    episodes = distinct episode lines. Counting distinct lines groups by (series, line)
    first, so a series with thousands of episodes is spread over many tasks.
    """
    line = F.col(text_col)
    episodes = lines.where(line.startswith('"') & line.contains("{")).select(
        title_key(line).alias("series"), line.alias("line")
    )
    return (
        episodes.where(F.col("series") != "")
        .groupBy("series")
        .agg(F.countDistinct("line").alias("episodes"))
    )


# The release year in a title line: four digits in the first bracket, optionally followed by a
# roman-numeral remake marker ('(1999)', '(1999/II)'); '(????)' has no year.
YEAR_PATTERN = r"\A[^(]*\(([0-9]{4})(/[IVXLCDM]+)?\)"


def title_release_years(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Per title key of the title list: the distinct release years its lines carry.

    Remakes and series share a key, so one key can span decades. (title_key, years sorted,
    first_year, last_year, lines = distinct lines with a year). Distinct (key, year) pairs are
    reduced before the years of a key are gathered, so a key's list is bounded by the number
    of distinct years.
    """
    line = F.col(text_col)
    dated = lines.select(
        title_key(line).alias("title_key"),
        F.regexp_extract(line, YEAR_PATTERN, 1).alias("y"),
        line.alias("line"),
    ).where((F.col("title_key") != "") & (F.col("y") != ""))
    return dated.groupBy("title_key").agg(
        F.sort_array(F.collect_set(F.col("y").cast("int"))).alias("years"),
        F.min(F.col("y").cast("int")).alias("first_year"),
        F.max(F.col("y").cast("int")).alias("last_year"),
        F.countDistinct("line").alias("lines"),
    )
