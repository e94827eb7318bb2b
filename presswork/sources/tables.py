"""Declared schemas of the stored tables and readers that never infer a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SITE_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
])

CHUNK_RATINGS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("confidence", T.FloatType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

ARTICLE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("headline", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("passes_threshold", T.IntegerType()),
])

ARTICLE_VECTORS = T.StructType([
    T.StructField("vector_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("made_at", T.TimestampNTZType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

TOPIC_VECTORS = T.StructType([
    T.StructField("vector_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("made_at", T.TimestampNTZType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("top_k", T.IntegerType()),
])

QUERY_VECTORS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

CONTEXT_NOTES = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("added_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

PROMPT_TEMPLATES = T.StructType([
    T.StructField("route", T.StringType()),
    T.StructField("system_text", T.StringType()),
    T.StructField("user_template", T.StringType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "site_pages": SITE_PAGES,
    "chunk_ratings": CHUNK_RATINGS,
    "article_snapshots": ARTICLE_SNAPSHOTS,
    "article_vectors": ARTICLE_VECTORS,
    "topic_vectors": TOPIC_VECTORS,
    "search_requests": SEARCH_REQUESTS,
    "query_vectors": QUERY_VECTORS,
    "context_notes": CONTEXT_NOTES,
    "prompt_templates": PROMPT_TEMPLATES,
    "stop_words": STOP_WORDS,
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Hadoop-compatible path exists (works for any file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
