"""Request-log jobs: each takes (spark, base folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import requests as rq
from presswork.session import materialize
from presswork.sources.tables import read_table


def _requests(spark, base):
    return rq.distinct_requests(read_table(spark, base, "search_requests"))


def _searches(spark, base):
    return rq.with_normalised_query(_requests(spark, base).filter(F.col("endpoint") == "search"))


def session_activity(spark: SparkSession, base: str) -> DataFrame:
    """Visits per browser session, split at 30 minutes of inactivity.

    The de-duplicated log is stored once: the ordered scans read it twice.
    """
    reqs = materialize(_requests(spark, base).select("request_id", "session_id", "requested_at", "endpoint"))
    return rq.session_visits(reqs).select(
        "session_id", "visit_start", "visit_end", "requests", "searches", "defines")


def trending_queries(spark: SparkSession, base: str) -> DataFrame:
    """Ten most requested normalised queries in each six-hour window sliding by one hour."""
    return rq.trending_queries(_searches(spark, base))


def approx_daily_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct sessions and normalised queries per day."""
    return rq.approx_daily_distincts(_requests(spark, base))


def query_mode_mix(spark: SparkSession, base: str) -> DataFrame:
    """Share of each retrieval route per day among search requests."""
    return rq.query_mode_mix(_requests(spark, base).filter(F.col("endpoint") == "search"))


def zero_hit_queries(spark: SparkSession, base: str) -> DataFrame:
    """Normalised queries whose routed search returned no hits, with their miss share."""
    from presswork.plans.search_jobs import routed_hits, search_index
    searches = _requests(spark, base).filter(F.col("endpoint") == "search")
    reqs = materialize(searches.select("request_id", F.coalesce("query", F.lit("")).alias("query"), "mode", "top_k"))
    hits = routed_hits(reqs, search_index(spark, base), read_table(spark, base, "query_vectors"))
    return rq.zero_hit_queries(reqs, hits)


def search_latency_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """How many index rows the requests of each day and route could touch: total, mean, 95th percentile and maximum."""
    from presswork.operators.search import candidate_rows
    from presswork.plans.search_jobs import search_index
    reqs = materialize(_requests(spark, base).select("request_id", F.to_date("requested_at").alias("day"), F.coalesce("query", F.lit("")).alias("query"), "mode"))
    counted = candidate_rows(reqs, search_index(spark, base), read_table(spark, base, "query_vectors"))
    return rq.candidate_summary(counted.join(reqs.select("request_id", "day"), "request_id"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# White space as Python's str.isspace sees it, in RE2 syntax.
_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]"
_NORMALISED = ("lower(regexp_replace(regexp_replace(coalesce(query, ''), '^" + _WS + "+|" + _WS + "+$', '', 'g'), '"
               + _WS + "+', ' ', 'g'))")

# Visits per session split at 30 minutes of inactivity.
SESSION_ACTIVITY_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
g AS (SELECT *, lag(requested_at) OVER (PARTITION BY session_id ORDER BY requested_at, request_id) AS prev FROM r),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(requested_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS nv
      FROM g),
v AS (SELECT *, sum(nv) OVER (PARTITION BY session_id ORDER BY requested_at, request_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM f)
SELECT session_id, min(requested_at) AS visit_start, max(requested_at) AS visit_end, count(*)::BIGINT AS requests,
       sum(CASE WHEN endpoint = 'search' THEN 1 ELSE 0 END)::BIGINT AS searches,
       sum(CASE WHEN endpoint = 'define' THEN 1 ELSE 0 END)::BIGINT AS defines
FROM v GROUP BY session_id, visit
"""

# Top ten normalised queries per six-hour window sliding by one hour.
TRENDING_QUERIES_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
s AS (SELECT requested_at, """ + _NORMALISED + r""" AS q FROM r WHERE endpoint = 'search'),
h AS (SELECT date_trunc('hour', requested_at) AS hour, q, count(*) AS n FROM s WHERE q <> '' GROUP BY ALL),
w AS (SELECT hour - to_hours(i) AS window_start, q, n FROM h CROSS JOIN range(0, 6) t(i)),
c AS (SELECT window_start, q AS query, sum(n)::BIGINT AS requests FROM w GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, query ASC) AS rank FROM c)
SELECT window_start, rank::INTEGER AS rank, query, requests FROM k WHERE rank <= 10
"""

# Daily share of each retrieval route among search requests.
QUERY_MODE_MIX_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests WHERE endpoint = 'search'),
c AS (SELECT CAST(requested_at AS DATE) AS day,
             CASE WHEN mode = 'boolean' THEN 'boolean' WHEN mode = 'semantic' THEN 'semantic'
                  WHEN mode IS NULL OR mode = 'tfidf' THEN 'tfidf' ELSE 'tfidf_fallback' END AS route,
             count(*)::BIGINT AS requests
      FROM r GROUP BY ALL)
SELECT day, route, requests, (requests / sum(requests) OVER (PARTITION BY day))::DOUBLE AS share FROM c
"""
