"""Approximate queries stay within their error bounds of exact answers computed by DuckDB."""

from __future__ import annotations

import os

import numpy as np
import pytest
from presswork.plans import request_jobs, search_jobs, snapshot_jobs, topic_jobs
from presswork.sources.tables import read_table
from tests.sql_compare import duck

EXACT_DAILY = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests)
SELECT CAST(requested_at AS DATE) AS day, count(DISTINCT session_id) AS sessions,
       count(DISTINCT lower(regexp_replace(regexp_replace(coalesce(query, ''),
             '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
             '[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'))) AS queries
FROM r GROUP BY day
"""

LENGTHS = r"""
WITH p AS (SELECT url, full_text,
                  first(category ORDER BY snapshot_date DESC, category DESC NULLS LAST) AS category,
                  length(full_text) AS n
           FROM article_snapshots WHERE full_text IS NOT NULL GROUP BY url, full_text)
SELECT category, list(n ORDER BY n) AS ns FROM p GROUP BY category
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, duck(path)


def test_daily_distinct_counts_within_five_percent(spark, tables):
    path, con = tables
    exact = {d: (s, q) for d, s, q in con.execute(EXACT_DAILY).fetchall()}
    got = {r.day: (r.sessions, r.queries) for r in request_jobs.approx_daily_sessions(spark, path).collect()}
    assert set(got) == set(exact)
    for d, (s, q) in exact.items():
        assert abs(got[d][0] - s) <= 0.05 * s and abs(got[d][1] - q) <= 0.05 * q


def test_length_quantile_ranks_within_one_percent(spark, tables):
    path, con = tables
    groups = {c: ns for c, ns in con.execute(LENGTHS).fetchall()}
    got = {r.category: r for r in snapshot_jobs.approx_length_quantiles(spark, path).collect()}
    assert set(got) == set(groups)
    for c, ns in groups.items():
        n = len(ns)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            v = got[c][name]
            lo = sum(1 for x in ns if x < v)
            hi = sum(1 for x in ns if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (c, name)


def test_approximate_neighbours_and_search_recall(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1")
    exact = {(r.doc_id, r.neighbour_id) for r in topic_jobs.knn_graph(spark, path).collect()}
    approx = topic_jobs.approx_knn_graph(spark, path).collect()
    assert len(exact & {(r.doc_id, r.neighbour_id) for r in approx}) >= 0.9 * len(exact)
    s_exact = {(r.request_id, r.doc_id) for r in search_jobs.semantic_search(spark, path).collect()}
    s_approx = {(r.request_id, r.doc_id) for r in search_jobs.approx_semantic_search(spark, path).collect()}
    assert len(s_exact & s_approx) >= 0.9 * len(s_exact)
