"""A live crawl: home pages, their sections, and every linked article that still needs a fetch."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.operators import extract as ex
from presswork.sources.fetch import ARTICLE_TIMEOUT, LISTING_TIMEOUT, live_web
from presswork.sources.tables import SITE_PAGES

# The crawl log: the columns of ``site_pages``, and which attempt at its URL a row is.
CRAWL_LOG = T.StructType([*SITE_PAGES, T.StructField("attempt", T.IntegerType())])


def crawl_site(home_urls: DataFrame, crawl_id: int, path: str, web: Callable = live_web(), known: DataFrame | None = None) -> DataFrame:
    """Crawl from the home pages ``home_urls`` (url) and log every attempt under ``path``.

    Home pages and the sections they list are requested once. An article is requested once for every link to it,
    until its page settles it: one that is undated, stale or recorded is not requested again, while a failure, an unreadable
    time or an unusable page may pass. Articles whose url is in ``known`` are left out. ``web`` answers the
    requests (see :mod:`presswork.sources.fetch`).

    The frontier is a table with one row per waiting URL. Each round requests all of them, and those with links left that
    are not settled wait for the next one; there are as many rounds as links to one bad page at most. Every
    step is written before the next reads it, so no page is requested again by later steps.

    Returns the log with a ``kind`` of home, section or article; its files can be read as a ``site_pages`` table.
    """
    spark = home_urls.sparkSession

    def logged(requests: DataFrame, kind: str, step: int, timeout: int) -> DataFrame:
        place = f"{path}/kind={kind}/step={step}"
        (web(requests, timeout)
         .withColumn("crawl_id", F.lit(crawl_id).cast("bigint"))
         .withColumn("fetch_id", F.xxhash64("crawl_id", F.lit(kind), "url", "attempt"))
         .select(*CRAWL_LOG.names).write.parquet(place))
        return spark.read.schema(CRAWL_LOG).parquet(place)

    def once(urls: DataFrame) -> DataFrame:
        return urls.filter("url is not null").select("url", F.lit(0).alias("done"), F.lit(1).alias("tries")).distinct()

    home = logged(once(home_urls), "home", 0, LISTING_TIMEOUT)
    sections = logged(once(ex.discover_sections(ex.read_pages(home))), "section", 0, LISTING_TIMEOUT)
    links = ex.extract_article_links(ex.read_pages(sections))
    if known is not None:
        links = links.join(known.select("url"), "url", "left_anti")
    waiting = links.groupBy("url").agg(F.lit(0).alias("done"), F.count(F.lit(1)).cast("int").alias("tries"))
    pages = home.withColumn("kind", F.lit("home")).unionByName(sections.withColumn("kind", F.lit("section")))
    for step in count():
        waiting.write.parquet(f"{path}-frontier/step={step}")
        waiting = spark.read.schema(waiting.schema).parquet(f"{path}-frontier/step={step}")
        if step and waiting.isEmpty():
            return pages
        fetched = logged(waiting, "article", step, ARTICLE_TIMEOUT)
        pages = pages.unionByName(fetched.withColumn("kind", F.lit("article")))
        unsettled = article_outcomes(fetched).filter(~F.col("outcome").isin(*ex.SETTLED)).select("url", F.col("attempt").alias("done"))
        waiting = waiting.drop("done").join(unsettled, "url").filter("done < tries").select("url", "done", "tries")


def article_outcomes(log: DataFrame) -> DataFrame:
    """(fetch_id, url, attempt, outcome) of every article page that came with status 200."""
    read = ex.read_pages(log.filter("status = 200"))
    fields = ex.article_fields(read).withColumn("outcome", ex.article_outcome()).select("fetch_id", "outcome")
    return log.select("fetch_id", "url", "attempt").join(fields, "fetch_id")


def crawl_outcomes(log: DataFrame) -> DataFrame:
    """(kind, url, attempts, status, outcome) of every URL that a crawl requested, by its last answer.

    Home pages and sections are ``listed`` when they had a body. Articles are undated, bad_date, stale, recorded or rejected
    when a page came. Everything else has ``failed``.
    """
    last = (log.groupBy("kind", "url").agg(F.count(F.lit(1)).alias("attempts"),
                                           F.max_by(F.struct("fetch_id", "status", F.col("html").isNotNull().alias("has_body")), "attempt").alias("last"))
            .select("kind", "url", "attempts", "last.*"))
    articles = log.filter("kind = 'article'").join(last.select("fetch_id"), "fetch_id", "left_semi")
    outcome = F.when(F.col("kind") != "article", F.when(F.col("has_body"), "listed")).otherwise(F.col("outcome"))
    return (last.join(article_outcomes(articles).select("fetch_id", "outcome"), "fetch_id", "left")
            .select("kind", "url", "attempts", "status", F.coalesce(outcome, F.lit("failed")).alias("outcome")))
