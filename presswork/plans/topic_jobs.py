"""Topic jobs: embeddings of the latest accepted snapshot to neighbour graph,
clusters, keywords, labels and the published catalog.

Each takes (spark, base folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import corpus as cp
from presswork.operators import neighbours as nb
from presswork.operators import topics as tp
from presswork.operators.rag import template_client
from presswork.session import scratch_path
from presswork.sources.snapshots import read_catalog, write_catalog
from presswork.sources.tables import read_table


def _corpus(spark, base):
    return cp.build_corpus(read_table(spark, base, "article_snapshots"))


def topic_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Latest accepted articles that have a body, with their search doc_id."""
    return cp.topic_corpus(_corpus(spark, base))


def _topic_vectors(spark, base):
    return tp.topic_vectors(cp.topic_corpus(_corpus(spark, base)), read_table(spark, base, "article_vectors"))


def knn_graph(spark: SparkSession, base: str) -> DataFrame:
    """The four most similar other topic-corpus articles of each article (exact)."""
    return nb.exact_knn(_topic_vectors(spark, base), tp.NEIGHBOURS)


def approx_knn_graph(spark: SparkSession, base: str) -> DataFrame:
    """The four-neighbour graph from lists of nearby vectors: exact scores, bounded recall, no all-pairs pass."""
    return nb.approx_knn(_topic_vectors(spark, base), tp.NEIGHBOURS)


def project_2d(spark: SparkSession, base: str) -> DataFrame:
    """Two-dimensional coordinates of the topic embeddings for display."""
    return tp.project_2d(_topic_vectors(spark, base))


def cluster_topics(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Density topics on the exact neighbour graph; outliers are -1."""
    path = path or scratch_path(spark, "components")
    knn_graph(spark, base).write.mode("overwrite").parquet(f"{path}/knn")
    return tp.cluster_topics(spark.read.parquet(f"{path}/knn"), f"{path}/rounds")


def topics_of(snapshots: DataFrame, vectors: DataFrame, stop_words: DataFrame, templates: DataFrame,
              path: str, client=template_client, approximate: bool = True) -> DataFrame:
    """Topic catalog of the snapshots' latest accepted date, written as JSON under ``path``.

    Neighbours (from lists of nearby vectors, or exact when not ``approximate``), clusters, keywords,
    representative documents, labels from the chat model, then the catalog
    written as one JSON array and read back.
    """
    spark = snapshots.sparkSession
    corpus = cp.topic_corpus(cp.build_corpus(snapshots))
    corpus.write.mode("overwrite").parquet(f"{path}/corpus")
    corpus = spark.read.parquet(f"{path}/corpus")
    vecs = tp.topic_vectors(corpus, vectors)
    knn = nb.approx_knn(vecs, tp.NEIGHBOURS) if approximate else nb.exact_knn(vecs, tp.NEIGHBOURS)
    knn.write.mode("overwrite").parquet(f"{path}/knn")
    assignments = tp.cluster_topics(spark.read.parquet(f"{path}/knn"), f"{path}/components")
    assignments.write.mode("overwrite").parquet(f"{path}/assignments")
    assignments = spark.read.parquet(f"{path}/assignments")
    doc_terms = tp.document_terms(corpus, stop_words)
    counts = tp.topic_term_counts(doc_terms, assignments)
    keywords = tp.topic_keywords(counts)
    reps = tp.representative_docs(doc_terms, assignments, counts)
    prompts = tp.topic_prompts(keywords, reps, corpus, templates)
    labels = tp.label_topics(prompts, client)
    catalog = tp.topic_catalog(corpus, assignments, labels)
    write_catalog(catalog, f"{path}/catalog.json")
    return read_catalog(spark, f"{path}/catalog.json")


def model_topics(spark: SparkSession, base: str, path: str | None = None, client=template_client,
                 approximate: bool = True) -> DataFrame:
    """The whole topic job, from the latest snapshot to the published catalog."""
    path = path or scratch_path(spark, "topics")
    return topics_of(read_table(spark, base, "article_snapshots"), read_table(spark, base, "article_vectors"),
                     read_table(spark, base, "stop_words"), read_table(spark, base, "prompt_templates"),
                     path, client, approximate)


def _dated_topics(spark, base, snapshots):
    return tp.dated_topics(cp.dated_corpora(snapshots), read_table(spark, base, "topic_vectors"), scratch_path(spark, "dated-topics"))


def topic_stability(spark: SparkSession, base: str) -> DataFrame:
    """For every topic of every snapshot date, how many of its articles share a topic again on the next date."""
    snapshots = read_table(spark, base, "article_snapshots")
    return tp.topic_stability(_dated_topics(spark, base, snapshots), snapshots)


def topic_demand(spark: SparkSession, base: str) -> DataFrame:
    """What readers search for against what the desk publishes: articles, search hits and their ratio per topic.

    Topics are those of the newest snapshot; its articles without one count under -1. ``demand`` is the topic's
    share of all hits over its share of all articles, null when there are no hits. Hits are counted as they are
    found, so their snippets are neither made nor stored.
    """
    from presswork.plans.search_jobs import answered_requests
    latest = cp.latest_snapshot(read_table(spark, base, "article_snapshots"))
    found = _dated_topics(spark, base, latest).select("url", "topic_id")
    articles = latest.select("url").distinct().join(found, "url", "left").select("url", F.coalesce("topic_id", F.lit(-1)).alias("topic_id"))
    return tp.topic_demand(articles, answered_requests(spark, base))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _corpus_sql() -> str:
    from presswork.plans.search_jobs import CORPUS_SQL
    return CORPUS_SQL


# Latest accepted articles with a body.
TOPIC_CORPUS_SQL = ("WITH " + _corpus_sql()
                    + " SELECT doc_id, headline, url, full_text FROM corpus WHERE full_text IS NOT NULL")

# Exact four nearest other articles by dot product of topic vectors.
KNN_GRAPH_SQL = "WITH " + _corpus_sql() + r""",
vec AS (SELECT url, max_by(embedding, struct_pack(made_at, vector_id)) AS emb
        FROM article_vectors WHERE model = 'enc-topic-v1' GROUP BY url),
d AS (SELECT c.doc_id, v.emb FROM corpus c JOIN vec v ON c.url = v.url WHERE c.full_text IS NOT NULL),
p AS (SELECT a.doc_id, b.doc_id AS neighbour_id,
             list_dot_product(CAST(a.emb AS DOUBLE[]), CAST(b.emb AS DOUBLE[])) AS similarity
      FROM d a JOIN d b ON a.doc_id <> b.doc_id),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY similarity DESC, neighbour_id) AS rank FROM p)
SELECT doc_id, rank::INTEGER AS rank, neighbour_id, similarity FROM r WHERE rank <= 4
"""
