"""The stored search index reloads unchanged and survives a missing vector table."""

from __future__ import annotations

import os
import shutil

from presswork.operators import index as ix
from presswork.plans import search_jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reload_gives_identical_tables(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    folder = f"{scratch}/index"
    counts = {r.index_name: r.rows for r in search_jobs.build_search_index(spark, base, folder).collect()}
    assert set(counts) == {"postings", "vocabulary", "idf", "weights", "vectors", "docs"}
    lazy = search_jobs.load_search_index(spark, base, True)
    stored = ix.load_index(spark, folder)
    assert _rows(stored.postings) == _rows(lazy.postings)
    assert _rows(stored.idf) == _rows(lazy.idf)
    assert _rows(stored.vocabulary) == _rows(lazy.vocabulary)
    assert _rows(stored.vectors) == _rows(lazy.vectors)
    # A fresh computation may differ in the last bits (sum order); the stored copy reloads exactly.
    fresh = {(r.doc_id, r.term): r.weight for r in lazy.weights.collect()}
    kept = {(r.doc_id, r.term): r.weight for r in stored.weights.collect()}
    assert fresh.keys() == kept.keys() and all(abs(fresh[k] - kept[k]) < 1e-12 for k in kept)
    ix.save_index(stored, f"{scratch}/again").collect()
    again = ix.load_index(spark, f"{scratch}/again")
    for name in ("docs", "postings", "vocabulary", "idf", "weights", "vectors"):
        assert _rows(getattr(again, name)) == _rows(getattr(stored, name)), name


def test_lexical_index_without_vectors(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.01")
    base = f"{scratch}/tables"
    os.makedirs(base)
    for name in ("article_snapshots.parquet",):
        shutil.copy(os.path.join(src, name), os.path.join(base, name))
    counts = {r.index_name: r.rows for r in search_jobs.build_search_index(spark, base, f"{scratch}/idx").collect()}
    assert "vectors" not in counts and counts["postings"] > 0 and counts["weights"] > 0


def test_counts_are_shuffled_once_for_idf_and_weights(spark, capsys):
    counts = spark.createDataFrame([(0, "a", 1, 2), (0, "b", 1, 1), (1, "a", 1, 1)], "doc_id bigint, term string, n int, tf bigint")
    graded = ix.graded_counts(counts, spark.createDataFrame([(3,)], "n bigint"))
    assert {(r.term, r.df, round(r.idf, 6)) for r in ix.idf_table(graded).collect()} == {("a", 2, 1.287682), ("b", 1, 1.693147)}
    capsys.readouterr()
    ix.idf_table(graded).explain()
    plan = capsys.readouterr().out
    assert plan.count("rangepartitioning(term") == 1 and "hashpartitioning" not in plan
