"""Secret scan: passwords, keys and tokens in whole texts, with their exact places.

Each rule's pattern is turned into a Boolean query over trigrams that every match must contain. An
inverted index (trigram to documents) answers the queries, and only the documents found are searched
with the pattern itself. A pattern without such trigrams is searched for in every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``group`` of each match must have ``least`` characters; shorter matches are dropped."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: The rules that are always on, in the order in which equal starts are listed.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

#: Well-known formats besides.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"),
)

RULES = BASE_RULES + MORE_RULES
_MOST_FORMS = 64
_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What a match must contain: all of these clauses, each by one alternative with all its trigrams.

    Lower case throughout, as the index is. Only literal text counts: characters, small classes,
    alternatives and optional parts; anything else ends a literal. No clause means no condition.
    """
    from re import _parser as parser  # the parse tree of Python's own patterns

    clauses: list[list[set[str]]] = []

    def close(forms: set[str]) -> set[str]:
        if forms and all(len(f) >= 3 for f in forms):
            clauses.append([{f[i : i + 3] for i in range(len(f) - 2)} for f in sorted(forms)])
        return {""}

    def literal(nodes) -> set[str] | None:
        """All texts that the nodes match, if these are few."""
        forms = {""}
        for op, arg in nodes:
            name = str(op)
            if name == "LITERAL":
                part = {chr(arg).lower()}
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
                part = {chr(a).lower() for _, a in arg}
            elif name == "BRANCH":
                ways = [literal(way) for way in arg[1]]
                part = None if None in ways else set().union(*ways)
            elif name == "SUBPATTERN":
                part = literal(arg[3])
            elif name == "MAX_REPEAT" and arg[1] == 1:
                part = literal(arg[2])
                part = part if part is None or arg[0] else part | {""}
            else:
                part = None
            if part is None or len(forms) * len(part) > _MOST_FORMS:
                return None
            forms = {a + b for a, b in product(forms, part)}
        return forms

    forms = {""}
    for node in parser.parse(pattern):
        part = literal([node])
        if part is None or len(forms) * len(part) > _MOST_FORMS:
            forms = close(forms)
            continue
        forms = {a + b for a, b in product(forms, part)}
    close(forms)
    return clauses


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``kinds``: the rules whose trigram query the document answers; others are left out.

    The index holds the postings of the queries' own trigrams alone.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    needed = sorted({t for q in queries.values() for clause in q for way in clause for t in way})
    text = F.lower(F.col("text").cast("string"))
    present = F.filter(F.array(*map(F.lit, needed)), lambda t: F.contains(F.col("lowered"), t))
    postings = docs.select("doc_id", text.alias("lowered")).select(F.explode(present).alias("trigram"), "doc_id")
    held = F.collect_set("trigram").alias("held")

    def answered(query: list[list[set[str]]]) -> Column:
        met = F.lit(True)
        for clause in query:
            ways = F.lit(False)
            for way in clause:
                ways = ways | (F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(way))))) == len(way))
            met = met & ways
        return met

    kinds = F.array_compact(F.array(*(F.when(answered(q), F.lit(kind)) for kind, q in queries.items())))
    return postings.groupBy("doc_id").agg(held).select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The places of a rule's matches, leftmost first and without overlap, in code points."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    held = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
    steps = F.arrays_zip(
        F.transform(between, F.length).alias("gap"), F.transform(found, F.length).alias("long"), F.transform(held, F.length).alias("held")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + step["gap"]
        end = begin + step["long"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        more = F.when(step["held"] >= rule.least, F.array(span)).otherwise(F.array().cast(_SPANS))
        return F.struct(end.alias("at"), F.concat(done["spans"], more).alias("spans"))

    return F.aggregate(steps, start, add, lambda done: done["spans"])


def find(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: an array of (start, rank, kind, end), by start and the rules' order.

    Starts and ends count code points, the end is exclusive. Every row of ``docs`` stays, with its
    columns; one named secrets is replaced. A null or empty text has none.
    """
    whole = {r.kind for r in rules if not trigram_query(r.pattern)}
    docs = docs.drop("secrets")
    text, none = F.coalesce(F.col("text").cast("string"), F.lit("")), F.array().cast(_SPANS)
    found = candidates(docs, rules).select(F.col("doc_id").alias("__doc"), F.col("kinds").alias("__kinds"))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["__doc"]), "left")
    spans = [
        _spans(text, r, i) if r.kind in whole else F.when(F.array_contains("__kinds", r.kind), _spans(text, r, i)).otherwise(none)
        for i, r in enumerate(rules)
    ]
    return joined.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("__doc", "__kinds")


def redacted(text: Column, secrets: Column) -> Column:
    """The text with each secret replaced by ``[kind]``; of overlapping ones the first stands for all."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when(s["start"] >= done["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], before, mark).alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)
