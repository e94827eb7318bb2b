"""Snapshot jobs: each takes (spark, base folder) and returns a DataFrame.

They read ``article_snapshots`` with its declared schema (never inferred).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import corpus as cp
from presswork.operators import sentiment as se
from presswork.operators import snapshots as sn
from presswork.session import scratch_path
from presswork.sources.article_master import ArticleMaster
from presswork.sources.tables import read_table


def _snapshots(spark, base):
    return read_table(spark, base, "article_snapshots")


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Accepted articles of the newest snapshot date, repeated rows once."""
    return cp.latest_snapshot(_snapshots(spark, base))


def load_snapshots_validated(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Validate every snapshot row; invalid rows are written to a quarantine table with their reason."""
    path = path or scratch_path(spark, "quarantine")
    checked = sn.validate_snapshots(_snapshots(spark, base))
    checked.filter(~F.col("valid")).write.mode("overwrite").parquet(path)
    return checked.select("url", "snapshot_date", "category", "headline", "valid", "reason")


def retain_snapshots(spark: SparkSession, base: str, as_of=None, days: int = 1) -> DataFrame:
    return sn.retain_snapshots(_snapshots(spark, base), as_of, days)


def upsert_article_master(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merge the snapshot dates into one article table keyed by url, stored under ``path``.

    A store that exists is added to: only dates that it does not hold yet are read and merged, all in one pass.
    """
    master = ArticleMaster(spark, path or scratch_path(spark, "article-master"))
    master.merge(_snapshots(spark, base))
    return master.rows().select(*[c for c in sn.MASTER_COLUMNS if c != "seen_dates"])


def split_by_gate(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Accepted and rejected counts per date; the two sets are written as separate outputs."""
    path = path or scratch_path(spark, "gate-split")
    outcomes = sn.gate_outcomes(_snapshots(spark, base))
    outcomes.filter(F.col("outcome") == "accepted").write.mode("overwrite").parquet(f"{path}/accepted")
    outcomes.filter(F.col("outcome") == "rejected").write.mode("overwrite").parquet(f"{path}/rejected")
    return sn.split_by_gate(outcomes)


def snapshot_changes(spark: SparkSession, base: str) -> DataFrame:
    return sn.snapshot_changes(_snapshots(spark, base))


def sentiment_by_category(spark: SparkSession, base: str) -> DataFrame:
    return sn.sentiment_by_category(_snapshots(spark, base))


def approx_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sn.length_quantiles(_snapshots(spark, base))


def chunk_text(spark: SparkSession, base: str) -> DataFrame:
    """512-code-point chunks of every distinct recorded text."""
    return se.chunk_text(se.distinct_texts(_snapshots(spark, base))).select(
        "url", "text_hash", "chunk_no", "chunk", "chunk_chars")


def score_chunks(spark: SparkSession, base: str, scorer=se.lexicon_scorer) -> DataFrame:
    """Star rating of every chunk with the supplied scorer (offline word-list stand-in by default)."""
    chunks = chunk_text(spark, base)
    return se.score_chunks(chunks, scorer).select("url", "text_hash", "chunk_no", "label", "rating")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Accepted rows of the newest date, repeated rows once.
LATEST_SNAPSHOT_SQL = r"""
SELECT DISTINCT snapshot_date, published_at, category, headline, full_text, url, sentiment, passes_threshold
FROM article_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM article_snapshots) AND passes_threshold = 1
"""

# Row-level validation with the first failing check.
LOAD_SNAPSHOTS_VALIDATED_SQL = r"""
WITH v AS (
  SELECT *, CASE
    WHEN NOT coalesce(starts_with(url, 'http'), false) THEN 'url'
    WHEN NOT coalesce(length(full_text) > 100, false) THEN 'text'
    WHEN NOT coalesce(sentiment = 0 OR (sentiment >= 1 AND sentiment <= 5), false) THEN 'sentiment'
    WHEN NOT coalesce(passes_threshold = CASE WHEN sentiment > 1 THEN 1 ELSE 0 END, false) THEN 'gate'
    WHEN NOT coalesce(published_at <= CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP), false) THEN 'future'
  END AS reason FROM article_snapshots)
SELECT url, snapshot_date, coalesce(category, '') AS category, coalesce(headline, '') AS headline,
       reason IS NULL AS valid, reason
FROM v
"""

# Snapshot dates kept when only the newest day is retained.
RETAIN_SNAPSHOTS_SQL = r"""
SELECT snapshot_date, count(*)::BIGINT AS rows,
       snapshot_date > (SELECT max(snapshot_date) FROM article_snapshots) - INTERVAL 1 DAY AS keep
FROM article_snapshots GROUP BY snapshot_date
"""

_ONE_PER_DATE_URL = r"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, url
                                 ORDER BY category ASC NULLS LAST, headline ASC NULLS LAST,
                                          published_at, full_text, sentiment, passes_threshold) AS rn
    FROM (SELECT DISTINCT * FROM article_snapshots)) WHERE rn = 1
"""

# Accepted, rejected and other articles per date.
SPLIT_BY_GATE_SQL = r"""
WITH one AS (""" + _ONE_PER_DATE_URL + r""")
SELECT snapshot_date,
       CASE WHEN passes_threshold = 1 THEN 'accepted' WHEN passes_threshold = 0 THEN 'rejected' ELSE 'other' END
         AS outcome,
       count(*)::BIGINT AS articles, avg(sentiment)::DOUBLE AS mean_sentiment
FROM one GROUP BY ALL
"""

# Per date and category: size, mean sentiment, rejects and long texts.
SENTIMENT_BY_CATEGORY_SQL = r"""
SELECT snapshot_date, category, count(*)::BIGINT AS articles, avg(sentiment)::DOUBLE AS mean_sentiment,
       sum(CASE WHEN passes_threshold = 0 THEN 1 ELSE 0 END)::BIGINT AS rejected,
       sum(CASE WHEN length(full_text) > 5000 THEN 1 ELSE 0 END)::BIGINT AS long_articles
FROM (SELECT DISTINCT * FROM article_snapshots) GROUP BY snapshot_date, category
"""

# Added, dropped and changed urls between consecutive dates.
SNAPSHOT_CHANGES_SQL = r"""
WITH vals AS (
  SELECT DISTINCT snapshot_date, url,
         sha256(coalesce('V' || headline, 'N') || chr(1) || coalesce('V' || full_text, 'N') || chr(1)
                || coalesce('V' || category, 'N')) AS h
  FROM article_snapshots),
ver AS (SELECT snapshot_date, url, string_agg(h, ',' ORDER BY h) AS v FROM vals GROUP BY snapshot_date, url),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
          FROM (SELECT DISTINCT snapshot_date FROM article_snapshots)),
cur AS (SELECT d.snapshot_date, v.url, v.v FROM dates d JOIN ver v ON v.snapshot_date = d.snapshot_date
        WHERE d.prev_date IS NOT NULL),
prev AS (SELECT d.snapshot_date, v.url, v.v AS pv FROM dates d JOIN ver v ON v.snapshot_date = d.prev_date)
SELECT coalesce(c.snapshot_date, p.snapshot_date) AS snapshot_date, coalesce(c.url, p.url) AS url,
       CASE WHEN p.pv IS NULL THEN 'added' WHEN c.v IS NULL THEN 'dropped' ELSE 'changed' END AS change
FROM cur c FULL OUTER JOIN prev p ON c.snapshot_date = p.snapshot_date AND c.url = p.url
WHERE p.pv IS NULL OR c.v IS NULL OR c.v <> p.pv
"""

# One row per url: the newest date's version, with first and last seen dates.
UPSERT_ARTICLE_MASTER_SQL = r"""
WITH one AS (""" + _ONE_PER_DATE_URL.replace("FROM (SELECT DISTINCT * FROM article_snapshots)",
                                           "FROM article_snapshots") + r"""),
seen AS (SELECT url, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
                count(DISTINCT snapshot_date)::BIGINT AS times_seen FROM article_snapshots GROUP BY url)
SELECT o.url, o.published_at, o.category, o.headline, o.full_text, o.sentiment, o.passes_threshold,
       s.first_seen, s.last_seen, s.times_seen
FROM one o JOIN seen s ON o.url = s.url AND o.snapshot_date = s.last_seen
"""

# 512-code-point chunks of every distinct text.
CHUNK_TEXT_SQL = r"""
WITH t AS (SELECT DISTINCT url, full_text FROM article_snapshots WHERE full_text IS NOT NULL AND length(full_text) > 0),
c AS (SELECT url, full_text, unnest(range(0, CAST(ceil(length(full_text) / 512.0) AS BIGINT))) AS chunk_no FROM t)
SELECT url, sha256(full_text) AS text_hash, chunk_no::INTEGER AS chunk_no,
       substring(full_text, chunk_no * 512 + 1, 512) AS chunk,
       length(substring(full_text, chunk_no * 512 + 1, 512))::INTEGER AS chunk_chars
FROM c
"""
