"""Snapshot storage: date-partitioned article tables, the topic catalog and context files.

A snapshot is one table partitioned by ``snapshot_date`` with a
``passes_threshold`` column, so accepted and rejected articles are two
filters of the same files. Writes use dynamic partition overwrite: a rerun
replaces only the dates it writes and never touches other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.sources.tables import table_exists

ARTICLE_RECORD = ("url string, crawl_id bigint, snapshot_date date, published_at timestamp_ntz, category string, headline string, "
                  "full_text string, sentiment double, passes_threshold int")

CATALOG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("articles", T.ArrayType(T.StructType([
        T.StructField("headline", T.StringType()), T.StructField("url", T.StringType())]))),
    T.StructField("count", T.LongType()),
])


def write_snapshot(articles: DataFrame, path: str) -> None:
    """Write articles under their ``snapshot_date``, replacing only those dates.

    An empty input writes no date folder, so an earlier snapshot survives a
    crawl that recorded nothing.
    """
    (articles.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date")
     .parquet(path))


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a written snapshot table (partition column restored)."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def accepted(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter(F.col("passes_threshold") == 1)


def rejected(snapshot: DataFrame) -> DataFrame:
    """Articles held back by the sentiment gate, kept for review."""
    return snapshot.filter(F.col("passes_threshold") == 0)


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Write the topic catalog as one JSON array file, labels ascending, non-ASCII kept.

    Each topic becomes one JSON line, serialised in parallel; the lines are
    then streamed in label order by one writer (the published form is a single
    file), prefixed with '[' or ',' and closed by ']'. No row is gathered in
    memory.
    """
    first = catalog.agg(F.min("topic")).scalar()
    lines = (catalog
             .select("topic", F.concat(F.when(F.col("topic") == first, "[").otherwise(","),
                                       F.to_json(F.struct("topic", "articles", "count"))).alias("value"),
                     F.lit(0).alias("_last")))
    spark = catalog.sparkSession
    closing = (spark.range(1).select(F.lit(None).cast("string").alias("topic"),
                                     F.lit("]").alias("value"), F.lit(1).alias("_last")))
    empty = spark.range(1).select(F.lit(None).cast("string").alias("topic"), F.lit("[").alias("value"),
                                  F.lit(-1).alias("_last")).join(catalog.limit(1), how="left_anti")
    (lines.unionByName(closing).unionByName(empty)
     .orderBy("_last", "topic").coalesce(1).select("value")
     .write.mode("overwrite").text(path))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog written by :func:`write_catalog`; a missing one reads as empty."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], CATALOG)
    raw = spark.read.text(path, wholetext=True)
    return (raw.select(F.explode(F.from_json("value", T.ArrayType(CATALOG))).alias("t"))
            .select("t.topic", "t.articles", "t.count"))


def read_context_files(spark: SparkSession, path: str) -> DataFrame:
    """Read uploaded text files as (file_name, body), one row per file."""
    return (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("file_name"), F.col("value").alias("body")))


# ---------------------------------------------------------------- CSV exchange format

# Column names of the CSV article files, in file order.
CSV_COLUMNS = ["Time", "Category", "Headline", "Full_Text", "URL", "Sentiment", "Passes_threshold"]
CSV_SCHEMA = T.StructType([
    T.StructField("Time", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("Headline", T.StringType()),
    T.StructField("Full_Text", T.StringType()),
    T.StructField("URL", T.StringType()),
    T.StructField("Sentiment", T.StringType()),
    T.StructField("Passes_threshold", T.StringType()),
])


def read_articles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed UTF-8 article CSV files (BOM, quoted fields, embedded newlines) into article columns.

    Values are read as text and cast with ``try_cast``, so a malformed value
    becomes null instead of failing the job; a leading byte-order mark on
    the first header is ignored.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("encoding", "UTF-8").schema(CSV_SCHEMA).csv(path))
    return raw.select(
        F.col("Time").try_cast("timestamp_ntz").alias("published_at"),
        F.col("Category").alias("category"),
        F.col("Headline").alias("headline"),
        F.col("Full_Text").alias("full_text"),
        F.col("URL").alias("url"),
        F.col("Sentiment").try_cast("double").alias("sentiment"),
        F.col("Passes_threshold").try_cast("int").alias("passes_threshold"))


def write_articles_csv(articles: DataFrame, path: str) -> None:
    """Export articles as headed, quoted UTF-8 CSV with times as ``yyyy-MM-dd HH:mm:ss``."""
    (articles.select(
        F.date_format("published_at", "yyyy-MM-dd HH:mm:ss").alias("Time"),
        F.col("category").alias("Category"), F.col("headline").alias("Headline"),
        F.col("full_text").alias("Full_Text"), F.col("url").alias("URL"),
        F.col("sentiment").alias("Sentiment"), F.col("passes_threshold").alias("Passes_threshold"))
     .write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", True)
     .csv(path))
