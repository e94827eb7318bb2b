"""What the service does when it starts: fetch the day's news if they are missing, drop other days, renew the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.operators.rag import template_client
from presswork.plans.crawl_jobs import ARTICLE_COLUMNS, articles_of, crawl_dates
from presswork.plans.search_jobs import index_snapshots
from presswork.plans.topic_jobs import topics_of
from presswork.session import scratch_path
from presswork.sources.snapshots import ARTICLE_RECORD, read_snapshot, write_snapshot
from presswork.sources.tables import read_table


def replay_starts(starts: DataFrame, stored_dates: DataFrame) -> DataFrame:
    """Decide for every start-up what it expires, ingests and rebuilds, given what the ones before left.

    ``starts`` has order_no, crawl_id, day and available (articles that an ingest would record); ``stored_dates`` has
    snapshot_date of the snapshots stored at first, when there is no topic catalog.

    After a start-up only its own day can be stored. So start-ups in a row on one day share a snapshot, which
    the first of them with any article ingests, and each such row of days depends on the last one only by whether that left a snapshot.
    There is one row per start-up, a few a day, so one task can order them.
    """
    order = Window.orderBy("order_no")
    first_dates = stored_dates.select("snapshot_date").distinct()
    n_first = first_dates.agg(F.count(F.lit(1))).scalar()
    at_first = starts.join(first_dates.select(F.col("snapshot_date").alias("day"), F.lit(True).alias("at_first")), "day", "left")
    numbered = (at_first.withColumn("start_no", F.row_number().over(order).cast("bigint") - 1)
                .withColumn("days_no", F.sum(F.coalesce((F.col("day") != F.lag("day").over(order)).cast("int"), F.lit(0))).over(order)))
    same_day = Window.partitionBy("days_no").orderBy("order_no")
    # The day's snapshot is there before a start-up if the first start-up of all found it, or an earlier one on the day made it.
    found = (F.col("days_no") == 0) & F.coalesce("at_first", F.lit(False))
    made = F.coalesce(F.max(F.col("available") > 0).over(same_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    decided = numbered.withColumn("ingested", ~(found | made)).withColumn("stays", found | made | (F.col("available") > 0))
    left_before = F.lag(F.col("stays").cast("bigint")).over(order)
    new_day = F.col("days_no") != F.lag("days_no").over(order)
    return decided.select(
        "start_no", "crawl_id", "day",
        F.when(F.col("start_no") == 0, n_first - F.coalesce("at_first", F.lit(False)).cast("bigint"))
        .when(new_day, left_before).otherwise(0).cast("bigint").alias("expired"),
        "ingested", F.when(F.col("ingested"), F.col("available")).otherwise(0).cast("bigint").alias("recorded"),
        (F.col("ingested") | (F.col("start_no") == 0)).alias("topics_rebuilt"))


def daily_refresh(spark: SparkSession, base: str, path: str | None = None, client=template_client) -> DataFrame:
    """Replay all start-ups and leave the snapshot, topic catalog and search index of the last one under ``path``.

    The service first starts on the newest stored snapshot's day, then at every crawl of the log. A start-up expires the snapshots of
    other days, records the crawl's articles when the day has no snapshot, and rebuilds topics and index after an
    ingest or when there is no catalog. Articles of all crawls are extracted in one job. Only the last rebuild's
    outputs outlive the replay, so these alone are built. Nothing in ``base`` changes.

    Returns start_no, crawl_id (null for the first), day, expired, ingested, recorded and topics_rebuilt.
    """
    path = path or scratch_path(spark, "daily-refresh")
    pages, snapshots = read_table(spark, base, "site_pages"), read_table(spark, base, "article_snapshots")
    articles_of(pages, read_table(spark, base, "chunk_ratings")).write.parquet(f"{path}/articles")
    articles = spark.read.schema(f"{ARTICLE_RECORD}").parquet(f"{path}/articles").select(*ARTICLE_COLUMNS)

    available = articles.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("available"))
    began = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("began"))
    crawls = (began.join(crawl_dates(pages), "crawl_id").join(available, "crawl_id", "left")
              .select(F.struct(F.lit(1).alias("is_crawl"), "began", "crawl_id").alias("order_no"), "crawl_id", F.col("snapshot_date").alias("day"),
                      F.coalesce("available", F.lit(0)).alias("available")))
    newest = snapshots.agg(F.max("snapshot_date").alias("day")).filter("day is not null")
    first = newest.select(F.struct(F.lit(0).alias("is_crawl"), F.lit(None).cast("timestamp_ntz").alias("began"), F.lit(None).cast("bigint").alias("crawl_id")).alias("order_no"),
                          F.lit(None).cast("bigint").alias("crawl_id"), "day", F.lit(0).cast("bigint").alias("available"))
    replay_starts(first.unionByName(crawls), snapshots).write.parquet(f"{path}/starts")
    starts = spark.read.parquet(f"{path}/starts")

    last = starts.filter("topics_rebuilt").orderBy(F.col("start_no").desc()).first()
    if last:
        kept = (articles.filter(F.col("crawl_id") == last["crawl_id"]).drop("crawl_id") if last["ingested"]
                else snapshots.filter(F.col("snapshot_date") == F.lit(last["day"])))
        write_snapshot(kept, f"{path}/snapshots")
        stored = read_snapshot(spark, f"{path}/snapshots", snapshots.schema)
        vectors = read_table(spark, base, "article_vectors")
        topics_of(stored, vectors, read_table(spark, base, "stop_words"), read_table(spark, base, "prompt_templates"), f"{path}/topics", client)
        index_snapshots(stored, vectors, f"{path}/index")
    return starts
