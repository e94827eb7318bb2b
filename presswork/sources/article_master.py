"""The long-lived article table: one row per url, merged from the snapshots of many dates.

A store is a folder. Every merge writes a new version of the table, bucketed and sorted by url, and then notes
in ``merges`` which dates it holds. So a date is merged once, a merge reads the last version once
and without shuffling it, and an interrupted merge leaves the last version in place.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import snapshots as sn
from presswork.sources.tables import table_exists

ROW = ("url string, published_at timestamp_ntz, category string, headline string, full_text string, sentiment double, passes_threshold int, "
       "first_seen date, last_seen date, times_seen bigint, seen_dates array<date>")
MERGES = "version int, folder string, buckets int, snapshot_date date"


class ArticleMaster:
    """The article table stored under ``path``, a folder that driver and executors share. ``buckets`` is for a new one."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def merges(self) -> DataFrame:
        """One row per merged snapshot date, with the version that brought it."""
        if not table_exists(self.spark, f"{self.path}/merges"):
            return self.spark.createDataFrame([], MERGES)
        return self.spark.read.schema(MERGES).parquet(f"{self.path}/merges")

    def _table(self, folder: str, buckets: int) -> str:
        """Name of the table in ``folder``, known to this session's catalog from now on."""
        name = f"articles_{hashlib.sha256(f'{self.path}/{folder}'.encode()).hexdigest()[:16]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ROW}) USING parquet CLUSTERED BY (url) SORTED BY (url) INTO {buckets} BUCKETS "
                       f"LOCATION '{self.path}/{folder}'")
        return name

    def rows(self) -> DataFrame:
        """The last complete version; no rows before the first merge."""
        last = self.merges().orderBy(F.col("version").desc()).first()
        return self.spark.table(self._table(last["folder"], last["buckets"])) if last else self.spark.createDataFrame([], ROW)

    def merge(self, snapshots: DataFrame) -> int:
        """Merge all dates of ``snapshots`` that are not merged yet, in one pass; returns how many."""
        known = self.merges()
        new = snapshots.select("snapshot_date").distinct().join(known, "snapshot_date", "left_anti").collect()  # one row per date
        if not new:
            return 0
        last = known.orderBy(F.col("version").desc()).first()
        buckets = last["buckets"] if last else self.buckets
        versions = sn.latest_versions(snapshots.filter(F.col("snapshot_date").isin([r["snapshot_date"] for r in new])))
        merged = sn.merge_into_master(self.rows(), versions) if last else versions
        version, folder = (last["version"] + 1 if last else 1), f"articles-{uuid.uuid4().hex[:12]}"
        (merged.select(*sn.MASTER_COLUMNS).repartition(buckets, "url").sortWithinPartitions("url")
         .write.insertInto(self._table(folder, buckets)))
        (self.spark.createDataFrame([(version, folder, buckets, r["snapshot_date"]) for r in new], MERGES).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/merges"))
        return len(new)
