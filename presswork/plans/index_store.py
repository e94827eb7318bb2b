"""Build the search index once per corpus version and reuse the stored tables.

The index of a table folder is stored under the session's checkpoint folder,
in a subfolder named by a fingerprint of the input files (path, size and
modification time of the snapshot and vector tables). A completed build
leaves a marker file; later jobs over the same inputs load the stored
tables instead of rebuilding, and changed inputs get a fresh index.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from presswork.operators import index as ix
from presswork.session import checkpoint_dir

DONE = "_INDEX_COMPLETE"
FORMAT = 2  # raise it when tokens, stems or stored columns change


def _fs(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _fingerprint(spark: SparkSession, paths: list[str]) -> str:
    parts = [f"format {FORMAT}"]
    for path in paths:
        p, fs = _fs(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        listing = fs.listFiles(p, True)
        while listing.hasNext():
            st = listing.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:20]


def _exists(spark, path) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _mark(spark, path) -> None:
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


def index_folder(spark: SparkSession, base: str) -> str:
    """Where the index of ``base``'s current snapshot and vector tables is stored."""
    root = base.rstrip("/")
    key = _fingerprint(spark, [f"{root}/article_snapshots.parquet", f"{root}/article_vectors.parquet"])
    return f"{checkpoint_dir(spark)}/search-index-{key}"


def publish_index(spark: SparkSession, base: str):
    """Build and store the index of ``base``; returns (index_name, rows) of the stored tables."""
    from presswork.plans.search_jobs import build_search_index
    folder = index_folder(spark, base)
    counts = build_search_index(spark, base, folder)
    counts.collect()
    _mark(spark, f"{folder}/{DONE}")
    return counts


def stored_index(spark: SparkSession, base: str) -> ix.SearchIndex:
    """The search index of ``base``'s latest accepted snapshot, built at most once per input version."""
    folder = index_folder(spark, base)
    if not _exists(spark, f"{folder}/{DONE}"):
        publish_index(spark, base)
    return ix.load_index(spark, folder)
