"""Plot indexing and search jobs over a data folder (``plot_records``, ``plot_searches``).

The index (accepted plots, tokens, stemmed vocabulary, bucket counts, IDF and weighted
postings) is built once per version of the plot records and stored; every search job reads
the stored postings. ``index_plots_tfidf`` builds and stores a fresh copy on request.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning as cl
from marquee.operators import search as se
from marquee.operators import text_index as ti
from marquee.operators.search_blocks import best_scores
from marquee.plans.lists import PLOT_RECORDS, parsed_plots
from marquee.session import completed_build, fresh_path, input_version, mark_completed, shared_root
from marquee.sources.files import read_table, table_path
from marquee.sources.sinks import store_table, write_quarantine

PLOT_SEARCHES = "plot_searches"
DEFAULT_QUERY = "war rebels hope"


@dataclass
class PlotIndex:
    plots: DataFrame
    tokens: DataFrame
    vocabulary: DataFrame
    tf: DataFrame
    idf: DataFrame
    postings: DataFrame
    norms: DataFrame


_PARTS = ("plots", "tokens", "vocabulary", "tf", "idf", "postings", "norms")
# Bumped whenever the stored layout or the text analysis changes, so older builds are not reused.
INDEX_FORMAT = 3


def build_plot_index(spark: SparkSession, data_dir: str, out_dir: str) -> PlotIndex:
    """Build the TF-IDF plot index from raw plot records, storing each stage under ``out_dir``.

    Every stage reads the stored output of the one before, so no stage recomputes the text
    pipeline and a lost executor costs only the stage it was in.
    """
    plots = store_table(cl.accepted(parsed_plots(spark, data_dir)), f"{out_dir}/plots")
    tokens = store_table(ti.tokenize_plots(plots), f"{out_dir}/tokens")
    vocabulary = store_table(ti.term_buckets(ti.stem_vocabulary(tokens)), f"{out_dir}/vocabulary")
    tf = store_table(ti.hashed_term_counts(tokens), f"{out_dir}/tf")
    idf = store_table(ti.idf_table(tf, plots.count()), f"{out_dir}/idf")
    postings = ti.weighted_postings(tf, idf)
    postings.repartitionByRange("bucket").sortWithinPartitions("bucket", "record_id").write.parquet(
        f"{out_dir}/postings"
    )
    # A record's rows are still together here, so they are added up before the shuffle.
    store_table(ti.record_norms(postings), f"{out_dir}/norms")
    return load_plot_index(spark, out_dir)


def load_plot_index(spark: SparkSession, index_dir: str) -> PlotIndex:
    return PlotIndex(*[spark.read.parquet(f"{index_dir}/{part}") for part in _PARTS])


def plot_index(spark: SparkSession, data_dir: str) -> PlotIndex:
    """The stored plot index of a data folder, built on first use.

    Indexes are kept under the shared folder, keyed by the index format and the plot table's
    location, size and modification time, so every search job reuses one build until the plot
    records (or the analysis) change.
    """
    home = _index_home(spark, data_dir)
    done = completed_build(spark, home)
    if done is not None:
        return load_plot_index(spark, f"{home}/{done}")
    return _build_shared_index(spark, data_dir)


def _index_home(spark: SparkSession, data_dir: str) -> str:
    source = table_path(data_dir, PLOT_RECORDS)
    key = hashlib.sha1(f"{INDEX_FORMAT}|{source}|{input_version(spark, source)}".encode()).hexdigest()
    return f"{shared_root(spark)}/marquee/plot_index/{key}"


def _build_shared_index(spark: SparkSession, data_dir: str) -> PlotIndex:
    """Build an index and make it the one that later searches read."""
    home, build = _index_home(spark, data_dir), uuid.uuid4().hex
    index = build_plot_index(spark, data_dir, f"{home}/{build}")
    mark_completed(spark, home, build)
    return index


def searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per search_id (logged copies of a search are identical rows, so a plain
    distinct removes them with a hash aggregate)."""
    return read_table(spark, data_dir, PLOT_SEARCHES).distinct()


def plot_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return plot_index(spark, data_dir).tokens


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return plot_index(spark, data_dir).vocabulary.select("token", "stem")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return plot_index(spark, data_dir).tf.select("record_id", "bucket", "tf")


def plot_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return plot_index(spark, data_dir).idf


def index_plots_tfidf(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the plots (quarantining rejects) and build and store the TF-IDF postings.

    Without an ``out_dir`` the new index is the one that searches use from now on. Posting files are
    sorted by bucket, so a search that filters on a few buckets skips row groups.
    """
    rejects = cl.rejected(parsed_plots(spark, data_dir), "record_id")
    write_quarantine(rejects, f"{out_dir or fresh_path(spark, 'index_plots_tfidf')}/rejects")
    index = build_plot_index(spark, data_dir, f"{out_dir}/index") if out_dir else _build_shared_index(spark, data_dir)
    return index.postings


def _one_query_result(top: DataFrame) -> DataFrame:
    return top.select("rank", "title", "score")


def search_plots(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY, k: int = 20) -> DataFrame:
    """Top ``k`` titles for a raw keyword query, scored as stored index weights / 10,000."""
    index = plot_index(spark, data_dir)
    buckets = se.query_buckets(se.single_query(spark, q))
    return _one_query_result(se.top_titles(se.score_postings(se.postings_of(index.postings, buckets), buckets), k))


def search_plots_analyzed(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY, k: int = 20) -> DataFrame:
    """As ``search_plots`` with the query lower-cased, stop words dropped and stemmed."""
    index = plot_index(spark, data_dir)
    buckets = se.analyzed_query_buckets(se.single_query(spark, q))
    return _one_query_result(se.top_titles(se.score_postings(se.postings_of(index.postings, buckets), buckets), k))


def search_plots_cosine(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY, k: int = 20) -> DataFrame:
    """Top ``k`` titles by true cosine between the analyzed query's TF-IDF vector and each plot's."""
    index = plot_index(spark, data_dir)
    qvec = se.query_vectors(se.analyzed_query_terms(se.single_query(spark, q)), index.idf)
    scores = se.cosine_scores(se.postings_of(index.postings, qvec), index.norms, qvec)
    return _one_query_result(se.top_titles(scores, k))


def query_texts(spark: SparkSession, log: DataFrame) -> DataFrame:
    """Each distinct search text once with a numeric query id, stored so the ids stay fixed.

    A search's answer depends only on its text, and a few popular phrases make up a large
    share of the log, so each text is scored once; numeric ids keep the long texts out of
    the scoring shuffles.
    """
    texts = log.select("terms").distinct().withColumn("query_id", F.monotonically_increasing_id())
    return store_table(texts, fresh_path(spark, "query_texts"))


def _search_ids(spark: SparkSession, log: DataFrame, texts: DataFrame) -> DataFrame:
    """(search_id, query_id), stored."""
    ids = log.select("search_id", "terms").join(texts, "terms").select("search_id", "query_id")
    return store_table(ids, fresh_path(spark, "search_ids"))


def _answers_by_search(spark: SparkSession, index: PlotIndex, log: DataFrame, k: int) -> DataFrame:
    log = store_table(log.select("search_id", "terms"), fresh_path(spark, "search_log"))
    texts = query_texts(spark, log)
    ids = _search_ids(spark, log, texts)
    answers = se.top_titles(best_scores(index.postings, se.query_buckets(texts), k), k)
    return ids.join(answers, "query_id").select("search_id", "rank", "title", "score")


def search_log_results(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Every logged search answered in one batch: top ``k`` titles per search_id.

    Each distinct search text is scored once; the answers are then attached to every
    search_id with that text.
    """
    return _answers_by_search(spark, plot_index(spark, data_dir), searches(spark, data_dir), k)


def zero_hit_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches for which no plot scores above zero (empty searches included).

    Weights are never negative, so a search finds something exactly when one of its buckets has a
    positive weight; the small IDF table tells that without scoring any plot.
    """
    index = plot_index(spark, data_dir)
    log = store_table(searches(spark, data_dir), fresh_path(spark, "search_log"))
    texts = query_texts(spark, log)
    found = index.idf.where("df > 0 and idf > 0").select("bucket")
    hit_texts = se.query_buckets(texts).join(found, "bucket", "left_semi").select("query_id").distinct()
    hits = texts.join(hit_texts, "query_id", "left_semi").select("terms")
    return log.join(hits, "terms", "left_anti").select("search_id", "searched_at", "user_id", "terms")


def similar_plots(spark: SparkSession, data_dir: str, ids: list[int] | None = None, k: int = 20) -> DataFrame:
    """For chosen record ids (default: the 5 smallest with a non-zero vector), the ``k`` most
    similar other plot records by cosine of TF-IDF vectors."""
    index = plot_index(spark, data_dir)
    norms = index.norms
    if ids is None:
        chosen = norms.where(F.col("norm") > 0).select("record_id").orderBy("record_id").limit(5)
    else:
        chosen = spark.createDataFrame([(int(i),) for i in ids], "record_id long")
    return se.similar_records(index.postings, norms, chosen, k)


def search_term_popularity(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most searched phrases after light normalization, with distinct users."""
    from pyspark.sql import Window

    phrases = searches(spark, data_dir).select("search_id", "user_id", se.search_phrase(F.col("terms")).alias("phrase"))
    counts = (
        phrases.where(F.col("phrase") != "")
        .groupBy("phrase")
        .agg(F.count("*").alias("searches"), F.countDistinct("user_id").alias("users"))
    )
    order = [F.desc("searches"), F.asc("phrase")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "phrase", "searches", "users")
