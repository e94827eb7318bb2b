"""Each query that SQL can state exactly is compared with its DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from presswork.plans import crawl_jobs, define_jobs, request_jobs, search_jobs, snapshot_jobs, topic_jobs
from tests.sql_compare import diff, duck, rows_of_spark, rows_of_sql

CASES = [
    ("crawl_health", crawl_jobs.crawl_health, crawl_jobs.CRAWL_HEALTH_SQL),
    ("retry_hotspots", crawl_jobs.retry_hotspots, crawl_jobs.RETRY_HOTSPOTS_SQL),
    ("document_sentiment", crawl_jobs.document_sentiment, crawl_jobs.DOCUMENT_SENTIMENT_SQL),
    ("sentiment_gate", crawl_jobs.sentiment_gate, crawl_jobs.SENTIMENT_GATE_SQL),
    ("latest_snapshot", snapshot_jobs.latest_snapshot, snapshot_jobs.LATEST_SNAPSHOT_SQL),
    ("load_snapshots_validated", snapshot_jobs.load_snapshots_validated, snapshot_jobs.LOAD_SNAPSHOTS_VALIDATED_SQL),
    ("retain_snapshots", snapshot_jobs.retain_snapshots, snapshot_jobs.RETAIN_SNAPSHOTS_SQL),
    ("split_by_gate", snapshot_jobs.split_by_gate, snapshot_jobs.SPLIT_BY_GATE_SQL),
    ("sentiment_by_category", snapshot_jobs.sentiment_by_category, snapshot_jobs.SENTIMENT_BY_CATEGORY_SQL),
    ("snapshot_changes", snapshot_jobs.snapshot_changes, snapshot_jobs.SNAPSHOT_CHANGES_SQL),
    ("upsert_article_master", snapshot_jobs.upsert_article_master, snapshot_jobs.UPSERT_ARTICLE_MASTER_SQL),
    ("chunk_text", snapshot_jobs.chunk_text, snapshot_jobs.CHUNK_TEXT_SQL),
    ("compose_content", search_jobs.compose_content, search_jobs.COMPOSE_CONTENT_SQL),
    ("tokenize_corpus", search_jobs.tokenize_corpus, search_jobs.TOKENIZE_CORPUS_SQL),
    ("build_vocabulary", search_jobs.build_vocabulary, search_jobs.BUILD_VOCABULARY_SQL),
    ("semantic_search", search_jobs.semantic_search, search_jobs.SEMANTIC_SEARCH_SQL),
    ("session_activity", request_jobs.session_activity, request_jobs.SESSION_ACTIVITY_SQL),
    ("trending_queries", request_jobs.trending_queries, request_jobs.TRENDING_QUERIES_SQL),
    ("query_mode_mix", request_jobs.query_mode_mix, request_jobs.QUERY_MODE_MIX_SQL),
    ("read_context_lines", define_jobs.read_context_lines, define_jobs.READ_CONTEXT_LINES_SQL),
    ("classify_gibberish", define_jobs.classify_gibberish, define_jobs.CLASSIFY_GIBBERISH_SQL),
    ("topic_corpus", topic_jobs.topic_corpus, topic_jobs.TOPIC_CORPUS_SQL),
    ("knn_graph", topic_jobs.knn_graph, topic_jobs.KNN_GRAPH_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path, duck(path)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, job, sql):
    path, con = tables
    got = rows_of_spark(job(spark, path))
    want = rows_of_sql(con, sql)
    assert got == want, diff(got, want)
