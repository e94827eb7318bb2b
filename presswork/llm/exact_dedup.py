"""Exact de-duplication against a persistent digest index.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by digest. A batch of documents is reduced to one row per digest
before anything is shuffled by it, the digests that the index already holds
are removed by a sort-merge anti join, and the rest are appended. Everything
runs as DataFrame operations.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.common import ascii_lower, stored, texts
from presswork.sources.tables import table_exists


class DigestIndex:
    """The digests of all texts seen so far, and the document that stands for each.

    ``path`` is a folder that driver and executors share. An index that
    exists there is reopened with the number of buckets that it was made with, which is kept beside
    it; ``buckets`` is for new ones.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        if not table_exists(spark, f"{path}-buckets"):
            n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.range(1).select(F.lit(n).alias("buckets")).write.parquet(f"{path}-buckets")
        self.buckets = spark.read.parquet(f"{path}-buckets").first()["buckets"]
        self.table = f"digests_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
                      LOCATION '{path}'""")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append the digests of ``groups`` (digest, keep_id) that are new."""
        new = groups.select("digest", "keep_id").join(self.rows().hint("merge"), "digest", "left_anti")
        # One task per bucket, so that a batch adds one sorted file to each bucket.
        (new.repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .select("digest", "keep_id").write.insertInto(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every document which one of its equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text counts as empty, and all empty texts are equal. A text that the index
    knows keeps its earlier document; of new equal texts the row with the
    largest doc_id stays. Running a batch again gives the same decisions.
    Repeated rows of one doc_id get one row each, with the same decision; rows
    without a doc_id get none. An empty table gives no rows.

    Returns doc_id, keep_id, group_size (rows of this batch with the text),
    kept, text_sha256.
    """
    digests = stored(texts(docs).select("doc_id", F.unhex(F.sha2(ascii_lower("text"), 256)).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    index.add(groups)
    # Stored, so that the join below shuffles both sides and can split a text with very many copies.
    standing = stored(groups.select("digest", "group_size").join(index.rows(), "digest"), "standing")
    return (digests.join(standing, "digest")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def without_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, once each, with all their columns.

    Different texts under one doc_id are different rows, which stay or go each by itself. Rows without a doc_id go.
    """
    decided = stored(deduplicate(docs, index).select("doc_id", "kept", "text_sha256"), "decided")
    ids = decided.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows_of_id"), F.max("kept").alias("some_kept"))
    kept = stored(ids.filter("some_kept").select("doc_id", "rows_of_id"), "kept")
    once = docs.join(kept.filter("rows_of_id = 1"), "doc_id", "left_semi").select(*docs.columns)
    # Few ids repeat, if any; only their rows are hashed again.
    several = stored(decided.filter("kept").join(kept.filter("rows_of_id > 1"), "doc_id", "left_semi")
                     .select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text")).distinct(), "kept-texts")
    repeated = docs.join(several.select("_id").distinct(), F.col("doc_id") == F.col("_id"), "left_semi").withColumn(
        "_digest", F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256))
    stays = repeated.join(several, (F.col("doc_id") == F.col("_id")) & (F.col("_digest") == F.col("_text")), "left_semi")
    return once.unionByName(stays.dropDuplicates(["doc_id", "_digest"]).select(*docs.columns))
