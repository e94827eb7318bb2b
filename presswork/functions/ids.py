"""Dense 0-based positions for a total order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_dense_index(df: DataFrame, order: list, name: str = "doc_id",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (add tie-breakers) so a recomputation
    gives the same ids. Rows are range-partitioned and sorted; each row's id
    is its partition's offset plus its place inside the partition. Only the
    per-partition counts (one row per partition, a proven bound) are brought
    together, so no task ever holds the whole input. The numbered ranges are
    checkpointed once so both uses read identical rows.
    """
    from presswork.session import materialize
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: the counts and the numbering must see the same ranges and row ids.
    s = materialize(df.repartitionByRange(n, *order)
                    .sortWithinPartitions(*order)
                    .withColumn("_part", F.spark_partition_id())
                    .withColumn("_mono", F.monotonically_increasing_id()))
    counts = s.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (s.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("bigint"))
            .drop("_part", "_mono", "_first", "_offset"))
