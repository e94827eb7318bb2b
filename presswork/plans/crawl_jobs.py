"""Crawl jobs over the stored crawl log: each takes (spark, base folder) and returns a DataFrame.

They bind the extraction and sentiment operators to ``site_pages`` and
``chunk_ratings``, read with their declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import extract as ex
from presswork.operators import sentiment as se
from presswork.session import scratch_path
from presswork.sources.snapshots import ARTICLE_RECORD, read_snapshot, write_snapshot
from presswork.sources.tables import read_table

ARTICLE_COLUMNS = ["crawl_id", "snapshot_date", "published_at", "category", "headline", "full_text",
                   "url", "sentiment", "passes_threshold"]


def _pages(spark, base):
    return read_table(spark, base, "site_pages")


def _home(pages: DataFrame) -> DataFrame:
    return ex.read_pages(pages.filter(ex.is_home("url")))


def _sections(pages: DataFrame) -> DataFrame:
    return ex.read_pages(pages.filter(ex.is_section("url")))


def _articles(pages: DataFrame) -> DataFrame:
    return ex.read_pages(ex.article_pages(pages))


def discover_sections(spark: SparkSession, base: str) -> DataFrame:
    """English sections linked from every home-page fetch, in page order."""
    return ex.discover_sections(_home(_pages(spark, base)))


def extract_article_links(spark: SparkSession, base: str) -> DataFrame:
    """Article links on every section-page fetch, in page order, with canonical URLs."""
    return ex.extract_article_links(_sections(_pages(spark, base)))


def canonical_url(spark: SparkSession, base: str) -> DataFrame:
    """Every anchor of every fetched page with the absolute URL a crawler would request."""
    return ex.anchor_urls(ex.read_pages(_pages(spark, base)))


def extract_publish_time(spark: SparkSession, base: str) -> DataFrame:
    return ex.publish_time(_articles(_pages(spark, base)))


def extract_headline(spark: SparkSession, base: str) -> DataFrame:
    return ex.headline(_articles(_pages(spark, base)))


def extract_body(spark: SparkSession, base: str) -> DataFrame:
    return ex.body(_articles(_pages(spark, base)))


def filter_recent(spark: SparkSession, base: str) -> DataFrame:
    """Dated article fetches at most 30 days old at their own fetch time."""
    fields = ex.article_fields(_articles(_pages(spark, base)))
    return ex.filter_recent(fields.filter(F.col("published_at").isNotNull())).select(
        "fetch_id", "url", "published_at", "fetched_at", "age_days")


def filter_valid_articles(spark: SparkSession, base: str) -> DataFrame:
    fields = ex.article_fields(_articles(_pages(spark, base)))
    return ex.filter_valid(fields).select("fetch_id", "url", "headline", "full_text")


# ---------------------------------------------------------------- whole crawl

# What a crawl's pages say, in the columns of each table that :func:`crawl_parts` gives.
CRAWL_PARTS = {
    "sections": "crawl_id bigint, url string, home_at timestamp_ntz, home_id bigint, category_pos int, category string",
    "links": "crawl_id bigint, section_url string, link_pos int, url string",
    "fetches": ("crawl_id bigint, url string, fetched_at timestamp_ntz, fetch_id bigint, recorded boolean, published_at timestamp_ntz, "
                "headline string, full_text string"),
    "starts": "crawl_id bigint, started_at timestamp_ntz",
}


def crawl_parts(pages: DataFrame) -> dict[str, DataFrame]:
    """Read each page once, into the tables of ``CRAWL_PARTS``.

    The parts of two sets of pages can be put together: everything that depends on the whole crawl is left to :func:`articles_from`.
    ``fetches`` has the first status-200 attempt at each article, ``recorded`` when it makes one: it must be dated, recent at its
    fetch time, have a content container and pass the headline and length checks.
    """
    home = pages.filter(ex.is_home("url"))
    first = ex.first_success(pages).select("fetch_id")
    fetches = (ex.article_fields(_articles(pages.join(first, "fetch_id", "left_semi")))
               .withColumn("recorded", ex.article_outcome() == "recorded"))
    text = F.when(F.col("recorded"), F.col("full_text")).alias("full_text")
    return {
        "sections": ex.listed_sections(ex.discover_sections(ex.read_pages(home)), home),
        "links": ex.extract_article_links(_sections(pages)).select("crawl_id", "section_url", "link_pos", "url"),
        "fetches": fetches.select("crawl_id", "url", "fetched_at", "fetch_id", "recorded", "published_at", "headline", text),
        "starts": pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("started_at")),
    }


def recorded_articles(fetches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every (crawl_id, url) whose first successful fetch makes an article, linked or not, with sentiment and gate from its chunk ratings."""
    first = ex.first_by(fetches, ["crawl_id", "url"], ["fetched_at", "fetch_id"], ["recorded"]).filter("recorded").select("fetch_id")
    arts = fetches.join(first, "fetch_id", "left_semi")
    return (arts.join(se.document_sentiment(arts.select("fetch_id"), ratings), "fetch_id")
            .withColumn("passes_threshold", se.gate("sentiment")))


def dedup_by_url(spark: SparkSession, base: str) -> DataFrame:
    """One recorded article per (crawl_id, url): the one at the highest place of a section page."""
    parts = crawl_parts(_pages(spark, base))
    recorded = recorded_articles(parts["fetches"], read_table(spark, base, "chunk_ratings")).select("crawl_id", "url", "fetch_id")
    rec = ex.crawl_links(ex.crawl_sections(parts["sections"]), parts["links"]).join(recorded, ["crawl_id", "url"])
    return ex.dedup_by_url(rec).select("crawl_id", "url", "fetch_id", "category", "category_pos", "link_pos")


def crawl_dates(pages: DataFrame) -> DataFrame:
    """(crawl_id, snapshot_date): the date of each crawl's earliest fetch."""
    return pages.groupBy("crawl_id").agg(F.to_date(F.min("fetched_at")).alias("snapshot_date"))


def articles_from(parts: dict[str, DataFrame], ratings: DataFrame) -> DataFrame:
    """The seven-field article records of every crawl, one per linked (crawl_id, url), from what its pages say."""
    links = ex.crawl_links(ex.crawl_sections(parts["sections"]), parts["links"])
    dates = parts["starts"].groupBy("crawl_id").agg(F.to_date(F.min("started_at")).alias("snapshot_date"))
    return (recorded_articles(parts["fetches"], ratings)
            .join(ex.first_categories(links), ["crawl_id", "url"]).join(dates, "crawl_id").select(*ARTICLE_COLUMNS))


def articles_of(pages: DataFrame, ratings: DataFrame) -> DataFrame:
    """The article records of every crawl in ``pages``."""
    return articles_from(crawl_parts(pages), ratings)


def build_articles(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Whole ingest: crawl log and chunk ratings to article records, written as snapshots.

    All, accepted and rejected articles are one table partitioned by
    ``snapshot_date`` (accepted and rejected are filters on
    ``passes_threshold``); a rerun replaces only the dates it writes, and a
    crawl that records nothing writes nothing. Returns the written rows.
    """
    path = path or scratch_path(spark, "snapshots")
    arts = articles_of(_pages(spark, base), read_table(spark, base, "chunk_ratings"))
    write_snapshot(arts, path)
    return read_snapshot(spark, path, ARTICLE_RECORD).select(*ARTICLE_COLUMNS)


def unseen_urls(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl, linked URLs still needing a fetch when linked, with how often that happened.

    An attempt settles a URL when its page is undated, stale or recorded. A failure, an
    unreadable time or a page without a usable article may pass, so these don't. The k-th link to a URL leads to
    its k-th attempt by time, so the links before the URL is settled are the first k
    (all of them if it never is). Only aggregates and a many-to-one join are
    used: a URL linked everywhere never sends its rows to one task.
    """
    pages = _pages(spark, base)
    occurrences = (ex.extract_article_links(_sections(pages))
                   .groupBy("crawl_id", "url").agg(F.count(F.lit(1)).alias("n_links")))
    settling = ex.article_fields(_articles(pages)).filter(ex.article_outcome().isin(*ex.SETTLED))
    seen_at = ex.first_by(settling, ["crawl_id", "url"], ["fetched_at", "fetch_id"], [])
    attempts = pages.filter(ex.is_article("url")).select("crawl_id", "url", "fetched_at", "fetch_id")
    k = (attempts.join(seen_at.withColumnRenamed("fetched_at", "s_at").withColumnRenamed("fetch_id", "s_id"),
                       ["crawl_id", "url"])
         .filter(F.struct("fetched_at", "fetch_id") <= F.struct("s_at", "s_id"))
         .groupBy("crawl_id", "url").agg(F.count(F.lit(1)).alias("k")))
    return (occurrences.join(k, ["crawl_id", "url"], "left")
            .select("crawl_id", "url",
                    F.when(F.col("k").isNull(), F.col("n_links"))
                    .otherwise(F.least("k", "n_links")).cast("bigint").alias("link_count")))


# ---------------------------------------------------------------- sentiment

def _article_fetches(pages: DataFrame) -> DataFrame:
    return pages.filter((F.col("status") == 200) & ex.is_article("url")).select("fetch_id")


def document_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Mean chunk rating of every successful article fetch (0.0 when unrated)."""
    return se.document_sentiment(_article_fetches(_pages(spark, base)), read_table(spark, base, "chunk_ratings"))


def sentiment_gate(spark: SparkSession, base: str) -> DataFrame:
    """Publish flag per article fetch: 0 when every rated chunk is one star, or none is rated."""
    return se.sentiment_gate(document_sentiment(spark, base))


# ---------------------------------------------------------------- monitoring

def crawl_health(spark: SparkSession, base: str) -> DataFrame:
    """Fetch outcomes per crawl run, page kind and outcome."""
    p = _pages(spark, base).select(
        "crawl_id", "url", "fetched_at", ex.page_kind("url").alias("kind"),
        F.when(F.col("status") == 200, "ok").when(F.col("status").isNotNull(), "http_error")
        .otherwise("no_response").alias("outcome"))
    # Distinct URLs first, then counts: a two-level aggregate instead of count(distinct).
    per_url = p.groupBy("crawl_id", "kind", "outcome", "url").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("a"), F.max("fetched_at").alias("b"))
    return per_url.groupBy("crawl_id", "kind", "outcome").agg(
        F.sum("n").cast("bigint").alias("attempts"), F.count(F.lit(1)).alias("urls"),
        F.min("a").alias("first_at"), F.max("b").alias("last_at"))


def retry_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """URLs fetched more than once in a crawl, with the time their failures wasted.

    A failed attempt wastes the gap to the next row of the crawl log. The
    next row comes from a range-partitioned sequence scan, so one long crawl
    is spread over all tasks rather than held by one.
    """
    from presswork.functions.sequence import next_values
    p = _pages(spark, base).select("crawl_id", "url", "fetched_at", "fetch_id", "status")
    nxt = next_values(p, ["crawl_id"], ["fetched_at", "fetch_id"], ["fetched_at"], prefix="next_")
    failed = F.col("status").isNull() | (F.col("status") != 200)
    gap = F.coalesce(F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("next_fetched_at")) / 1e6,
                     F.lit(0.0))
    return (nxt.groupBy("crawl_id", "url")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.sum(failed.cast("long")).cast("bigint").alias("failures"),
                 F.max((F.col("status") == 200)).alias("succeeded"),
                 F.sum(F.when(failed, gap).otherwise(0.0)).cast("double").alias("wasted_seconds"))
            .filter(F.col("attempts") > 1)
            .withColumn("succeeded", F.coalesce("succeeded", F.lit(False))))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Fetch outcomes per crawl, page kind and outcome.
CRAWL_HEALTH_SQL = r"""
WITH p AS (
  SELECT crawl_id, url, fetched_at,
         CASE WHEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) = '/news' THEN 'home'
              WHEN url LIKE '%/t/%' THEN 'section'
              WHEN url LIKE '%/a/%' THEN 'article' ELSE 'other' END AS kind,
         CASE WHEN status = 200 THEN 'ok' WHEN status IS NOT NULL THEN 'http_error' ELSE 'no_response' END AS outcome
  FROM site_pages)
SELECT crawl_id, kind, outcome, count(*)::BIGINT AS attempts, count(DISTINCT url)::BIGINT AS urls,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM p GROUP BY crawl_id, kind, outcome
"""

# URLs fetched more than once per crawl, with seconds lost to failed attempts.
RETRY_HOTSPOTS_SQL = r"""
WITH p AS (
  SELECT crawl_id, url, fetched_at, status,
         lead(fetched_at) OVER (PARTITION BY crawl_id ORDER BY fetched_at, fetch_id) AS nxt
  FROM site_pages)
SELECT crawl_id, url, count(*)::BIGINT AS attempts,
       sum(CASE WHEN status IS NULL OR status <> 200 THEN 1 ELSE 0 END)::BIGINT AS failures,
       coalesce(bool_or(status = 200), false) AS succeeded,
       sum(CASE WHEN status IS NULL OR status <> 200
                THEN coalesce((epoch_us(nxt) - epoch_us(fetched_at)) / 1e6, 0) ELSE 0 END)::DOUBLE AS wasted_seconds
FROM p GROUP BY crawl_id, url HAVING count(*) > 1
"""

# Mean chunk rating per successful article fetch (latest scoring per chunk, lowest on a tie).
DOCUMENT_SENTIMENT_SQL = r"""
WITH r AS (
  SELECT fetch_id, chunk_no, scored_at, TRY_CAST(split_part(label, ' ', 1) AS INTEGER) AS rating FROM chunk_ratings),
latest AS (SELECT fetch_id, chunk_no, max(scored_at) AS m FROM r GROUP BY fetch_id, chunk_no),
best AS (
  SELECT r.fetch_id, r.chunk_no, min(r.rating) AS rating
  FROM r JOIN latest l ON r.fetch_id = l.fetch_id AND r.chunk_no = l.chunk_no AND r.scored_at = l.m
  GROUP BY r.fetch_id, r.chunk_no),
per AS (SELECT fetch_id, count(rating) AS n, avg(rating) AS s FROM best GROUP BY fetch_id)
SELECT p.fetch_id, coalesce(per.n, 0)::BIGINT AS n_chunks, coalesce(per.s, 0.0)::DOUBLE AS sentiment
FROM site_pages p LEFT JOIN per ON p.fetch_id = per.fetch_id
WHERE p.status = 200 AND p.url LIKE '%/a/%'
"""

# Publish flag per article fetch.
SENTIMENT_GATE_SQL = ("SELECT fetch_id, sentiment, CASE WHEN sentiment > 1 THEN 1 ELSE 0 END AS passes_threshold "
                      "FROM (" + DOCUMENT_SENTIMENT_SQL + ")")
