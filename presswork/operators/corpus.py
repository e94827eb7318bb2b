"""The search and topic corpus: newest accepted snapshot, document ids and content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.ids import with_dense_index

SNAPSHOT_COLUMNS = ["snapshot_date", "published_at", "category", "headline", "full_text", "url",
                    "sentiment", "passes_threshold"]


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Accepted rows of the newest snapshot date, repeated identical rows once.

    The newest date comes from an aggregate over the date column alone (a
    cheap scan of one column) and is applied as a join filter, which Spark
    turns into a dynamic partition-pruning filter on date-partitioned tables.
    """
    newest = snapshots.agg(F.max("snapshot_date").alias("snapshot_date"))
    return (snapshots.select(*SNAPSHOT_COLUMNS)
            .join(F.broadcast(newest), "snapshot_date", "left_semi")
            .filter(F.col("passes_threshold") == 1)
            .dropDuplicates())


def corpus_order() -> list:
    """Total order of corpus rows: url, headline (nulls first), then every other field."""
    return [F.col("url").asc_nulls_first(), F.col("headline").asc_nulls_first(),
            F.col("category").asc_nulls_first(), F.col("published_at").asc_nulls_first(),
            F.col("full_text").asc_nulls_first(), F.col("sentiment").asc_nulls_first()]


def assign_doc_ids(corpus: DataFrame) -> DataFrame:
    """0-based ``doc_id`` by (url, headline nulls first)."""
    return with_dense_index(corpus, corpus_order(), "doc_id")


def content_expr() -> F.Column:
    """``time | category | headline``, a blank line, then the body; nulls become ''."""
    time = F.coalesce(F.substring(F.col("published_at").cast("string"), 1, 19), F.lit(""))
    return F.concat(time, F.lit(" | "), F.coalesce("category", F.lit("")), F.lit(" | "),
                    F.coalesce("headline", F.lit("")), F.lit("\n\n"),
                    F.coalesce("full_text", F.lit("")))


def build_corpus(snapshots: DataFrame) -> DataFrame:
    """Corpus rows with doc_id and content: the input of every index."""
    return assign_doc_ids(latest_snapshot(snapshots)).withColumn("content", content_expr())


def compose_content(corpus: DataFrame) -> DataFrame:
    return corpus.select("doc_id", "url", "content")


def topic_corpus(corpus: DataFrame) -> DataFrame:
    """Topic-modelling corpus: rows with a body, keeping the search doc ids."""
    return corpus.filter(F.col("full_text").isNotNull()).select("doc_id", "headline", "url", "full_text")


def dated_corpora(snapshots: DataFrame) -> DataFrame:
    """The topic corpus of every snapshot date: (snapshot_date, doc_id, url), numbered over all dates.

    Within a date, ids rise as those of :func:`assign_doc_ids` do for the newest one.
    """
    rows = snapshots.select(*SNAPSHOT_COLUMNS).filter("passes_threshold = 1 and full_text is not null").dropDuplicates()
    return with_dense_index(rows, [F.col("snapshot_date"), *corpus_order()], "doc_id").select("snapshot_date", "doc_id", "url")
