"""Structured Streaming jobs: incremental crawl ingest and live request counts.

Both read a stored table as a file stream and keep their progress in a
checkpoint, so a restart resumes where it stopped. Each micro-batch writes
its own ``batch_id`` partition with overwrite, so a replayed batch rewrites
the same rows instead of adding them; de-duplication against the past only
looks at *earlier* batch ids for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators.requests import hour_of
from presswork.sources.snapshots import ARTICLE_RECORD, write_snapshot
from presswork.sources.tables import SCHEMAS, table_exists

REQUEST_LOG = "request_id bigint, endpoint string, session_id bigint, window_start timestamp_ntz, batch_id bigint"
ARTICLE_LOG = f"{ARTICLE_RECORD}, batch_id bigint"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet`` as a file stream with its declared schema.

    A folder of files streams file by file; a single file is addressed
    through a one-file glob, which the file source accepts.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    if _is_file(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def _write_batch(df: DataFrame, path: str, batch_id: int, by: tuple = ()) -> None:
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by, "batch_id").parquet(path))


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame | None:
    if not table_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).filter(F.col("batch_id") < batch_id)


# ---------------------------------------------------------------- request counts

def request_volume_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Run the request-count stream to the end of its input.

    Each micro-batch appends the requests that no earlier batch logged, as
    (hour, endpoint, session), to a request log. A late row counts however
    late it is.
    """
    s = stream.select("request_id", "endpoint", "session_id", hour_of("requested_at").alias("window_start"))

    def record(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["request_id"])
        seen = _earlier(spark, out, REQUEST_LOG, batch_id)
        if seen is not None:
            rows = rows.join(seen.select("request_id"), "request_id", "left_anti")
        _write_batch(rows, out, batch_id)

    q = (s.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def request_volume(log: DataFrame) -> DataFrame:
    """(window_start, endpoint, requests, sessions) from the recorded request log."""
    per_session = log.groupBy("window_start", "endpoint", "session_id").agg(F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("window_start", "endpoint").agg(
        F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("sessions"))


# ---------------------------------------------------------------- crawl ingest

ARTICLE_LOG_COLUMNS = ["url", "crawl_id", "snapshot_date", "published_at", "category", "headline",
                       "full_text", "sentiment", "passes_threshold"]


def refresh_corpus_stream(stream: DataFrame, ratings: DataFrame, out: str, checkpoint: str) -> None:
    """Run the crawl-log stream to the end of its input, recording each unseen article once.

    Each micro-batch reads its own pages only and keeps what they say, by crawl: sections, links and articles. The
    crawls that it touched are then put together from these tables, and articles
    whose url no earlier batch recorded are added. Crawls arrive in log order, so the
    first crawl to record a url keeps it.
    """
    from presswork.plans.crawl_jobs import CRAWL_PARTS, articles_from, crawl_parts
    articles_path = f"{out}/articles"

    def record(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        touched = [r[0] for r in batch.select("crawl_id").distinct().collect()]  # a crawl is one run over the site
        known = {}
        for name, part in crawl_parts(batch).items():
            path = f"{out}/{name}"
            _write_batch(part, path, batch_id, by=("crawl_id",))
            # Partitioned by crawl, so only the files of the touched ones are read.
            schema = f"{CRAWL_PARTS[name]}, batch_id bigint"
            logged = spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)
            known[name] = logged.filter(F.col("crawl_id").isin(touched) & (F.col("batch_id") <= batch_id)).drop("batch_id")
        batch.unpersist()
        arts = articles_from(known, ratings)
        prior = _earlier(spark, articles_path, ARTICLE_LOG, batch_id)
        if prior is not None:
            arts = arts.join(prior.select("url"), "url", "left_anti")
        first = (arts.groupBy("url").agg(F.min(F.struct(*[c for c in ARTICLE_LOG_COLUMNS if c != "url"]))
                                         .alias("a"))
                 .select("url", *[F.col(f"a.{c}").alias(c) for c in ARTICLE_LOG_COLUMNS if c != "url"]))
        _write_batch(first, articles_path, batch_id)

    q = (stream.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def article_log(spark: SparkSession, out: str) -> DataFrame:
    """The recorded articles, one per url (the earliest crawl that recorded it)."""
    path = f"{out}/articles"
    if not table_exists(spark, path):
        return spark.createDataFrame([], ARTICLE_RECORD)
    log = spark.read.schema(ARTICLE_LOG).parquet(path)
    best = log.groupBy("url").agg(F.min(F.struct("crawl_id", "batch_id", *[c for c in ARTICLE_LOG_COLUMNS
                                                                          if c not in ("url", "crawl_id")]))
                                  .alias("a"))
    return best.select("url", *[F.col(f"a.{c}").alias(c) for c in ARTICLE_LOG_COLUMNS if c != "url"])


def publish_snapshot(articles: DataFrame, snapshot_path: str) -> None:
    """Write the recorded articles as snapshots by date (accepted and rejected together)."""
    write_snapshot(articles.drop("crawl_id"), snapshot_path)


def snapshot_present(spark: SparkSession, snapshot_path: str, day) -> bool:
    """True when the snapshot table already holds ``day``."""
    if not table_exists(spark, snapshot_path):
        return False
    return spark.read.schema(ARTICLE_RECORD).parquet(snapshot_path).filter(F.col("snapshot_date") == F.lit(day).cast("date")) \
        .limit(1).count() > 0
