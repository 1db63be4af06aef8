"""Document fingerprints: a Merkle tree over the passages and sections of a text.

A leaf is a passage: a line, long lines being cut after every fifth word. A section is a run of
passages that ends where a passage's own digest says so, so an edit moves no later boundary. The root
hashes the sections. Two roots are equal if and only if the texts are; where they differ, sections and
then passages that only one side has show where. All of it is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Up to five words with the blanks after them and the line's end, or white space before a line's first word.
PASSAGE = r"(?:\S++[^\S\n]*+){1,5}+\n?|\s++"
#: A passage whose digest begins with one of these ends its section: one passage in eight.
SECTION_END = "01"
_SHOWN = 8  # hex digits kept of a passage's digest


def fingerprint(text: Column | str) -> Column:
    """``root:section|section...``, each section its passages' short digests, separated by blanks.

    A null text has the fingerprint of an empty one, a root alone.
    """
    text = F.col(text) if isinstance(text, str) else text
    passages = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0))
    leaves = F.transform(passages, F.md5)
    # After a closing passage the blank becomes a bar: sections are then what stands between bars.
    tree = F.regexp_replace(F.array_join(leaves, " "), rf"\b([{SECTION_END}]\w{{31}}) ", "$1|")
    root = F.md5(F.array_join(F.transform(F.split(tree, r"\|"), F.md5), ""))
    return F.concat(root, F.lit(":"), F.regexp_replace(tree, rf"(\w{{{_SHOWN}}})\w{{{32 - _SHOWN}}}", "$1"))


def _passages(print_: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.substring_index(print_, ":", -1), r"[ |]"), lambda x: x != ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of passages that two fingerprints have in common, of the longer one: 0 to 1, 1 for equal texts."""
    a, b = F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b
    shared = F.size(F.array_intersect(_passages(a), _passages(b)))
    return F.when(a == b, F.lit(1.0)).otherwise(shared / F.greatest(F.size(_passages(a)), F.size(_passages(b)), F.lit(1)))


def changed_sections(a: Column, b: Column) -> Column:
    """The sections of ``a`` (passage digests) that ``b`` doesn't have: the branches that hold an edit."""
    sections = [F.split(F.substring_index(x, ":", -1), r"\|") for x in (a, b)]
    return F.array_except(*sections)


def with_next_text(docs: DataFrame, ranges: int) -> DataFrame:
    """``doc_id``, ``text`` and the following document's text, by ascending doc_id; the first follows the last.

    The ids are cut into ranges of about equal size, so no task sorts the whole table; each range
    also gets the first document of the next one. Equal ids are ordered by text, rows without an id
    come first. The result is a window per range: add others over ``range_order()`` before calling
    ``own_rows()`` to drop the borrowed documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    steps = [i / ranges for i in range(1, ranges)]
    bounds = sorted({int(x) for x in docs.approxQuantile("doc_id", steps, 1 / (8 * ranges))}) if steps else []
    cuts = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    docs = docs.withColumn("range", F.size(F.filter(cuts, lambda c: c <= F.col("doc_id"))))
    firsts = {r["range"]: r["first"] for r in docs.groupBy("range").agg(F.min("doc_id").alias("first")).collect()}
    order = sorted(firsts)
    lender = F.lit(None).cast("int")
    before = {firsts[r]: order[i - 1] for i, r in enumerate(order) if firsts[r] is not None}
    if before:
        lender = F.element_at(F.create_map(*[F.lit(x) for item in before.items() for x in item]), F.col("doc_id"))
    own = F.struct(F.col("range"), F.lit(False).alias("borrowed"))
    lent = F.struct(lender.alias("range"), F.lit(True).alias("borrowed"))
    places = F.filter(F.array(own, lent), lambda p: p["range"].isNotNull())
    placed = docs.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")
    return placed.withColumn("next_text", F.lead("text").over(range_order()))


def range_order():
    return Window.partitionBy("range").orderBy("borrowed", "doc_id", "text")


def own_rows(placed: DataFrame) -> DataFrame:
    return placed.where(~F.col("borrowed")).drop("range", "borrowed")
