"""Models measured on rows they haven't seen, and nearest neighbours against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import neighbours, pages, quality
from tests.llm.helpers import by_id, documents


def test_quality_scores_of_unseen_texts(spark):
    chance = random.Random(12)
    word = lambda: "".join(chance.choice("aeioulnrst") for _ in range(chance.randrange(1, 8)))

    def text(good: bool) -> str:
        words = [word() for _ in range(chance.randrange(8, 60))]
        return " ".join(words) + "." if good else chance.choice(["!! ", "$$$ ", " | "]).join(words)

    truth = {i: int(chance.random() < 0.7) for i in range(900)}
    texts = {i: text(bool(t)) for i, t in truth.items()} | {2000: None, 2001: ""}
    docs = documents(spark, texts).withColumnRenamed("source", "score")
    labels = spark.createDataFrame([(i, t) for i, t in truth.items() if i < 600] + [(None, 1), (5000, 0)], "doc_id long, label int")
    found = by_id(quality.score(docs, *quality.train(docs, labels)))
    right = [(found[i].score >= 0.5) == (t == 1) for i, t in truth.items() if i >= 600]
    assert np.mean(right) > 0.97
    assert found[2000].score == found[2001].score and all(0 <= r.score <= 1 for r in found.values())
    none = docs.limit(0)
    assert quality.score(none, *quality.train(none, labels)).count() == 0


def test_one_label_alone_gives_its_share():
    network = quality.fit_network(np.ones((5, quality.SIZE + 1)), np.ones(5))
    assert network.scores(np.zeros((2, quality.SIZE + 1))).tolist() == [0.99, 0.99]


def test_nearest_neighbours_reach_nine_tenths(spark):
    random_ = np.random.default_rng(13)
    centres = random_.normal(size=(12, 24))
    x = (centres[random_.integers(12, size=3000)] + random_.normal(size=(3000, 24)) * 0.6).astype(np.float32)
    x[100:200] = x[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(9000, None), (9001, [0.0] * 24), (9002, [None] * 24), (9003, [float("nan")] * 24), (9004, [float("inf")] * 24), (9005, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + rows[:3] + bad, "vec_id long, vector array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0, 10).toPandas()
    assert sorted(found.query_id.unique()) == list(range(0, 3000, 100))
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((x.astype(float) - x[query].astype(float)) ** 2).sum(1))
        others = np.delete(np.arange(3000), query)
        best = others[np.lexsort((others, distance[others]))][:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, distance[own.vec_id], rtol=1e-12)
        assert list(zip(own.score, own.vec_id)) == sorted(zip(own.score, own.vec_id))
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * 300
    assert found[found.query_id == 100].vec_id.tolist() == list(range(101, 111))


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 3.0])], "vec_id long, vector array<float>")
    found = neighbours.nearest(few, F.col("vec_id") == 0, 10).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 2**0.5), (2, 10**0.5)]
    assert neighbours.nearest(few.limit(0), F.lit(True), 10).count() == 0


def test_outliers_beside_tight_clusters_have_neighbours(spark):
    random_ = np.random.default_rng(16)
    centres = random_.normal(size=(4, 16))
    x = centres[random_.integers(4, size=1500)] + random_.normal(size=(1500, 16)) * 0.05
    x[:6] = random_.normal(size=(6, 16)) * 50
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "node long, vector array<double>")
    found = neighbours.neighbour_graph(table).groupBy("node").count().collect()
    assert {r["node"]: r["count"] for r in found} == dict.fromkeys(range(1500), neighbours.DEGREE)


def test_members_of_a_crowded_place_are_dealt_out(spark):
    members = spark.range(20_000).select(F.when(F.col("id") < 19_900, 1).otherwise(F.col("id")).cast("long").alias("place"), F.col("id").alias("member"))
    sizes = [r["count"] for r in neighbours._dealt(members, "member", 0).groupBy("place").count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 2 * neighbours.TOGETHER and sizes.count(1) == 100


def test_places_are_dealt_without_a_join_and_small_ones_stay_whole(spark):
    members = spark.range(60_000).selectExpr("id % 1500 place", "id member")
    dealt = neighbours._dealt(members, "member", 1)
    assert "Join" not in dealt._jdf.queryExecution().executedPlan().toString()
    edges = int(spark.conf.get("spark.sql.shuffle.partitions")) - 1
    assert 1500 <= dealt.select("place").distinct().count() <= 1500 + edges


def test_article_text_of_unseen_layouts():
    labeller, chance = pages.trained_labeller(), np.random.default_rng(77)
    right = total = 0
    for _ in range(150):
        found = pages.blocks(pages.generated_page(chance))
        plain = [(names, text.lstrip(pages._MARK) or "-", linked) for names, text, linked in found]
        scores = labeller.scores(*pages.padded([pages.features(plain)]))[0][:, 0]
        right += sum((score >= 0.5) == text.startswith(pages._MARK) for score, (_, text, _) in zip(scores, found))
        total += len(found)
    assert right / total > 0.98


AROUND = "<nav><ul><li><a href=/>Home</a><li><a>Contents</a></ul></nav>{}<aside><h3>Related</h3><ul><li><a>Moon phases</a></ul></aside><footer>© 2024 Harbor News. All rights reserved.</footer>"


def test_articles_of_other_layouts_come_whole():
    """Pages written for the test: nested bodies, tables, code and names that say nothing."""
    table = "<table><tr><th>Day</th><th>Height</th></tr><tr><td>Monday</td><td>2 m</td></tr></table>"
    text = f"<h1>Reading a tide table</h1><p>Look up the day first, then the height.</p>{table}<pre>for day in week: print(day)</pre><p>That is all there is to it.</p>"
    want = "Reading a tide table Look up the day first, then the height. Day Height Monday 2 m for day in week: print(day) That is all there is to it."
    layouts = ['<div id="bodyContent"><div class="mw-parser-output">{}</div></div>', "<article>{}</article>", '<main><div class="x1 kq">{}</div></main>']
    found = pages.article_texts([f"<html><body>{AROUND.format(x.format(text))}</body></html>" for x in layouts], pages.trained_labeller())
    assert found == [want] * 3


def test_a_page_of_many_blocks_is_labelled_alone(monkeypatch):
    labeller = pages.trained_labeller()  # training pads pages, too
    sizes, padded = [], pages.padded
    monkeypatch.setattr(pages, "padded", lambda given: sizes.append([len(p) for p in given]) or padded(given))
    long = "<article>" + "<p>Some words of an article.</p>" * 9000 + "</article>"
    found = pages.article_texts([long, None, *["<article><p>Some words of an article.</p></article>"] * 5], labeller)
    assert sizes == [[9000], [1] * 5] and found[1] == "" and found[0].count("Some") == 9000


def test_blocks_of_untidy_pages():
    page = "<body><script>var t='</p>';</script><p>One <b>bo</b>ld&amp;\n two<p>Next<br>line<!-- no --><ul><li>a<li>b</ul><a href='>'>link</a>&eacute;</body"
    assert [(text, names[-1]) for names, text, _ in pages.blocks(page)] == [
        ("One bold& two", "p"), ("Next", "p"), ("line", "p"), ("a", "li"), ("b", "li"), ("linké", "body"),
    ]


def test_pages_keep_their_rows(spark):
    page = "<html><body><nav><a>Home</a></nav><article><h1>Title</h1><p>Some text, long enough to read.</p></article><footer>© us</footer></body></html>"
    rows = [(1, page), (1, page), (2, None), (3, ""), (4, "<div class=")]
    found = pages.extract(spark.createDataFrame(rows, "page_id long, html string").withColumn("Text", F.lit("x"))).collect()
    assert [r.text for r in found if r.page_id == 1] == ["Title Some text, long enough to read."] * 2
    assert [r.text for r in found if r.page_id in (2, 3)] == ["", ""] and len(found) == 5
