"""Streaming jobs over stored tables read as file streams.

Each takes (spark, base folder) and returns the final result once the
stream has consumed all available input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.session import scratch_path
from presswork.sources.snapshots import ARTICLE_RECORD, read_snapshot
from presswork.sources.tables import read_table, table_exists
from presswork.streaming import alerts, ingest


def request_volume_stream(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Requests and distinct sessions per hour and endpoint, from the request log read as a stream."""
    path = path or scratch_path(spark, "request-volume")
    ingest.request_volume_stream(ingest.stream_table(spark, base, "search_requests"),
                                 f"{path}/log", f"{path}/checkpoint")
    return ingest.request_volume(spark.read.schema(ingest.REQUEST_LOG).parquet(f"{path}/log"))


def search_alerts(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """New articles per snapshot date that each standing Boolean search finds, from the snapshots read as a stream."""
    path = path or scratch_path(spark, "search-alerts")
    alerts.alert_stream(ingest.stream_table(spark, base, "article_snapshots"), read_table(spark, base, "search_requests"),
                        f"{path}/log", f"{path}/checkpoint")
    return alerts.alerts(spark, f"{path}/log")


def refresh_corpus_stream(spark: SparkSession, base: str, path: str | None = None, as_of=None,
                          rebuild: bool = True) -> DataFrame:
    """Incremental crawl ingest, then publication, index and topic rebuild.

    Ingest runs only when the snapshot of ``as_of`` (default: the date of the
    newest crawl in the log) is missing. Once the stream has consumed the
    log, the recorded articles are published as snapshots, and the search
    index and topic catalog are rebuilt from them. A missing catalog is rebuilt
    even when nothing was ingested.
    """
    from presswork.plans.search_jobs import index_snapshots
    from presswork.plans.topic_jobs import topics_of
    path = path or scratch_path(spark, "refresh")
    pages = read_table(spark, base, "site_pages")
    day = (F.lit(as_of).cast("date") if as_of is not None
           else pages.agg(F.to_date(F.max("fetched_at"))).scalar())
    day_value = spark.range(1).select(day.alias("d")).first()["d"]
    snapshots = f"{path}/snapshots"
    stale = not ingest.snapshot_present(spark, snapshots, day_value)
    if stale:
        ingest.refresh_corpus_stream(ingest.stream_table(spark, base, "site_pages"),
                                     read_table(spark, base, "chunk_ratings"),
                                     f"{path}/log", f"{path}/checkpoint")
        ingest.publish_snapshot(ingest.article_log(spark, f"{path}/log"), snapshots)
    if rebuild:
        published = read_snapshot(spark, snapshots, ARTICLE_RECORD)
        vectors = read_table(spark, base, "article_vectors")
        if stale:
            index_snapshots(published, vectors, f"{path}/index")
        if stale or not table_exists(spark, f"{path}/topics/catalog.json"):
            topics_of(published, vectors, read_table(spark, base, "stop_words"),
                      read_table(spark, base, "prompt_templates"), f"{path}/topics")
    return ingest.article_log(spark, f"{path}/log")
