"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.session import scratch_path


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of every row with a doc_id; a null text counts as empty."""
    return (docs.filter(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("bigint").alias("doc_id"),
                    F.coalesce(F.col("text"), F.lit("")).alias("text")))


def ascii_lower(col) -> F.Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before, and several branches see the same rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack(values: np.ndarray) -> bytes:
    """Compressed unsigned integers: the lowest bytes of all, then the next, so that unused bytes take no room."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every value of ``label``, chosen by a hash of doc_id.

    Only the counts per label reach the driver. Labels with fewer rows give
    all of them; rows without a label give none.
    """
    rows = rows.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0)
    for value, n in sorted(counts.items()):
        share = F.when(F.col(label) == F.lit(value), F.lit(int(min(1.0, per_label / n) * (1 << 30)))).otherwise(share)
    return rows.filter(F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(1 << 30)) < share)


def keep_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The whole rows of ``docs`` whose doc_id is in ``ids``."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The whole rows of ``docs`` whose doc_id is not in ``ids``."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
