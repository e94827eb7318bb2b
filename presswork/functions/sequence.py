"""Ordered scans that stay balanced when one key holds a large share of the rows.

A window partitioned by a key sends all of that key's rows to one task. For
"previous row", "next row" and "running total" over a long ordered sequence
(one crawl run, one busy browser session) these helpers instead
range-partition on the whole ordering (stored once, so every branch sees the
same ranges), compute the answer inside each range, and repair the range
edges from a summary with one row per range. That summary is bounded by the
number of partitions, so it is broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PID = "_seq_pid"


def _partitions(df: DataFrame, n: int | None) -> int:
    return n or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order: list, n: int | None) -> DataFrame:
    """Range-partitioned rows tagged with their range number, stored once.

    The in-range scan and the per-range summary must see the same ranges;
    re-running the range partitioning in each branch could sample different
    bounds, so the tagged rows are checkpointed to the shared folder first.
    """
    from presswork.session import materialize
    return materialize(df.repartitionByRange(_partitions(df, n), *order).withColumn(_PID, F.spark_partition_id()))


def _same_keys(struct_col: str, keys: list) -> F.Column:
    cond = F.col(struct_col).isNotNull()
    for i, k in enumerate(keys):
        cond = cond & F.col(f"{struct_col}.k{i}").eqNullSafe(F.col(k))
    return cond


def _neighbour_values(df: DataFrame, keys: list, order: list, cols: list, prefix: str,
                      forward: bool, n: int | None) -> DataFrame:
    r = _ranged(df, [*keys, *order], n)
    w = Window.partitionBy(_PID, *keys).orderBy(*order)
    step = F.lead if forward else F.lag
    local = r.select("*", *[step(c).over(w).alias(f"{prefix}{c}") for c in cols],
                     step(F.lit(1)).over(w).isNull().alias("_seq_edge"))
    edge_row = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)],
                        *[F.col(o).alias(f"o{i}") for i, o in enumerate(order)],
                        *[F.col(c).alias(f"v{i}") for i, c in enumerate(cols)])
    summary = r.groupBy(_PID).agg((F.min(edge_row) if forward else F.max(edge_row)).alias("_seq_row"))
    # The neighbouring non-empty range: one row per range, so this window is small.
    wp = Window.orderBy(_PID)
    nb = summary.select(_PID, (F.lead if forward else F.lag)("_seq_row").over(wp).alias("_seq_nb"))
    joined = local.join(F.broadcast(nb), _PID, "left")
    use_nb = F.col("_seq_edge") & _same_keys("_seq_nb", keys)
    out = joined.select(*df.columns, *[
        F.when(use_nb, F.col(f"_seq_nb.v{i}")).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
        for i, c in enumerate(cols)])
    return out


def prev_values(df: DataFrame, keys: list, order: list, cols: list, prefix: str = "prev_",
                partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` on the previous row of the same key in ``order``."""
    return _neighbour_values(df, keys, order, cols, prefix, False, partitions)


def next_values(df: DataFrame, keys: list, order: list, cols: list, prefix: str = "next_",
                partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` on the next row of the same key in ``order``."""
    return _neighbour_values(df, keys, order, cols, prefix, True, partitions)


def running_totals(df: DataFrame, order: list, cols: list, prefix: str = "run_",
                   partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c``: the sum of numeric ``c`` over all rows up to this one in ``order``.

    ``order`` must be a total order. Sums run inside each range; each range
    then adds the totals of all earlier ranges (a window over one row per range).
    """
    r = _ranged(df, order, partitions)
    w = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = r.select("*", *[F.sum(c).over(w).alias(f"_seq_loc_{c}") for c in cols])
    totals = r.groupBy(_PID).agg(*[F.sum(c).alias(f"_seq_tot_{c}") for c in cols])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *[F.coalesce(F.sum(f"_seq_tot_{c}").over(before), F.lit(0))
                                    .alias(f"_seq_off_{c}") for c in cols])
    joined = local.join(F.broadcast(offsets), _PID, "left")
    return joined.select(*df.columns, *[(F.col(f"_seq_loc_{c}") + F.col(f"_seq_off_{c}")).alias(f"{prefix}{c}")
                                        for c in cols])
