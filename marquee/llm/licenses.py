"""License scan: which license notices a text holds, exact or altered.

Every run of three words is joined to its places in the notices below. Hits of one copy lie on one
diagonal (word in the text minus word in the notice); a word more or less moves the rest to a
neighbouring diagonal, so neighbours are merged before the share of the notice is taken. The words
that stand there are then compared with the notice's, and of several notices for the same words the
nearest is kept, as some differ by one word only. All steps are DataFrame operations; the notices are
a fixed, small table, which is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
#: Share of a notice's word runs that a text must hold, and diagonals that count as neighbours.
LEAST_SHARE, NEAR = 0.75, 3
#: Likeness (one minus the edit distance by length) that the words found must have to the notice.
LEAST_LIKENESS = 0.75

#: Phrases that count wherever their words stand together.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Opening words of well-known license notices, found in altered form as well.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Words without which a text is not under the license, however alike the rest is.
DISTINCTIVE = {
    "mit": ["permission"], "apache-2": ["apache"], "bsd": ["redistribution"], "mpl-2": ["mozilla"], "gpl-3": ["gnu", "3"], "gpl": ["gnu"],
    "lgpl": ["gnu", "lesser"], "cc-by": ["commons", "attribution"], "unlicense": ["unencumbered"],
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_DOCUMENT = 0  # stands for a run of words in the row that each document has


def words(text: Column) -> Column:
    """Lower-cased (A-Z) words: runs of ASCII letters, digits and all characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.filter(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _grams(column: str) -> Column:
    """A hash of each run of three words; the last two places have shorter runs, which match nothing."""
    more = [lambda i, k=k: F.get(F.col(column), i + k) for k in range(1, GRAM)]
    return F.transform(F.col(column), lambda w, i: F.xxhash64(w, *(m(i) for m in more)))


def _notice_grams(spark: SparkSession) -> DataFrame:
    rows = [(i, text, label, text in PHRASES) for i, (text, label) in enumerate((PHRASES | NOTICES).items())]
    table = spark.createDataFrame(rows, "notice int, text string, label string, exact boolean")
    table = table.withColumn("words", F.split("text", " ")).withColumn("runs", F.size("words") - (GRAM - 1))
    grams = table.select("notice", "label", "exact", "runs", F.posexplode(F.slice(_grams("words"), F.lit(1), F.col("runs"))).alias("at", "gram"))
    document = spark.createDataFrame([(None, None, None, None, 0, _DOCUMENT)], grams.schema)
    return grams.unionByName(document)


def _verified(text: Column, spans: Column) -> Column:
    """Labels of the spans whose words are like the notice's, the nearest notice for the same words."""
    own = words(text)
    notices = F.array(*(F.lit(n) for n in (PHRASES | NOTICES)))
    distinctive = F.array(*(F.array(*(F.lit(w) for w in DISTINCTIVE.get(label, []))).cast("array<string>") for label in (PHRASES | NOTICES).values()))

    def compared(s: Column) -> Column:
        start = F.greatest(s["start"], F.lit(0))
        found, notice = F.slice(own, start + 1, F.greatest(s["end"] - start, F.lit(0))), F.get(notices, s["notice"])
        joined = F.array_join(found, " ")
        likeness = 1 - F.levenshtein(joined, notice) / F.greatest(F.length(joined), F.length(notice))
        has_all = F.size(F.array_except(F.get(distinctive, s["notice"]), found)) == 0
        return F.struct(F.when(has_all, likeness).otherwise(0.0).alias("likeness"), s["notice"].alias("notice"), s["label"].alias("label"), start.alias("start"), s["end"].alias("end"))

    def same_words(a: Column, b: Column) -> Column:
        shared = F.least(a["end"], b["end"]) - F.greatest(a["start"], b["start"])
        return 2 * shared > F.least(a["end"] - a["start"], b["end"] - b["start"])

    def nearer(a: Column, b: Column) -> Column:
        return (a["likeness"] > b["likeness"]) | ((a["likeness"] == b["likeness"]) & (a["notice"] < b["notice"]))

    alike = F.filter(F.transform(spans, compared), lambda s: s["likeness"] >= LEAST_LIKENESS)
    # A one-element array binds the spans once, so that they are not compared anew for each pair.
    best = F.transform(F.array(alike), lambda all_: F.filter(all_, lambda s: ~F.exists(all_, lambda o: same_words(o, s) & nearer(o, s))))
    return F.transform(F.get(best, F.lit(0)), lambda s: s["label"])


def scan(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): word count, phrase places and license labels.

    ``labels`` has the phrases' labels and those of notices of which the text holds enough; ``score``
    is the largest share of any notice. Texts that are null, empty or too short have no labels and a
    score of 0. Rows with equal ids stay apart.
    """
    notices = _notice_grams(docs.sparkSession)
    known = [r["gram"] for r in notices.where(~F.col("exact")).select("gram").distinct().collect()]
    fewest = math.ceil(LEAST_SHARE * min(len(n.split()) - (GRAM - 1) for n in NOTICES))
    split = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"), words(F.col("text")).alias("words"))
    split = split.select("row", "doc_id", "text", F.size("words").alias("n_words"), _grams("words").alias("grams"))
    # Only texts that can hold a notice are carried along, once each.
    text = F.when(F.size(F.filter("grams", lambda g: g.isin(known))) >= fewest, F.col("text"))
    run = lambda gram, text: F.struct(gram.alias("gram"), text.alias("text"))
    places = F.concat(F.transform("grams", lambda g: run(g, F.lit(None).cast("string"))), F.array(run(F.lit(_DOCUMENT).cast("long"), text)))
    runs = split.select("row", "doc_id", "n_words", F.posexplode(places).alias("place", "run")).select("row", "doc_id", "n_words", "place", "run.*")
    hits = runs.join(F.broadcast(notices), "gram")
    document = ["row", "doc_id", "n_words", "text"]
    diagonals = hits.groupBy(*document, "notice", "label", "exact", "runs", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count_distinct("at").alias("found"), F.min("at").alias("low"), F.max("at").alias("high")
    )
    by_notice = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_notice) > NEAR, F.lit(False)) | F.col("exact")
    spans = (
        diagonals.withColumn("span", F.sum(apart.cast("int")).over(by_notice))
        .groupBy(*document, "notice", "label", "exact", "runs", "span")
        .agg(
            F.when(F.col("notice").isNotNull(), F.least(F.sum("found") / F.col("runs"), F.lit(1.0))).alias("share"),
            F.min("diagonal").alias("start"),
            F.min_by("diagonal", "low").alias("from"),
            (F.max_by("diagonal", "high") + F.col("runs") + (GRAM - 1)).alias("to"),
        )
    )
    base = F.col("exact") & (F.col("share") == 1)
    altered = ~F.col("exact") & (F.col("share") >= LEAST_SHARE)
    span = F.struct("notice", "label", F.col("from").alias("start"), F.col("to").alias("end"))
    found = spans.groupBy("row", "doc_id", F.col("n_words").cast("long").alias("n_words")).agg(
        F.count_if(F.coalesce(base, F.lit(False))).alias("n_places"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(base, F.col("label")))).alias("phrase_labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.collect_list(F.when(altered, span)).alias("spans"),
        F.get(F.collect_list("text"), F.lit(0)).alias("text"),
    )
    verified = F.when(F.size("spans") > 0, _verified(F.col("text"), F.col("spans"))).otherwise(F.array().cast("array<string>"))
    labels = F.array_sort(F.array_union("phrase_labels", verified)).alias("labels")
    return found.select("doc_id", "n_words", "n_places", "first_word", "last_word", "phrase_labels", labels, "score")
