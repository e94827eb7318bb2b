"""Balanced ordered scans and blocked nearest neighbours against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from presswork.functions.ids import with_dense_index
from presswork.functions.sequence import next_values, prev_values, running_totals


def _events(spark):
    rnd = random.Random(5)
    # One hot key holds most rows; ties in time are broken by the id.
    rows = [(i, 0 if i % 3 else rnd.randint(1, 9), rnd.randint(0, 50), rnd.randint(0, 1)) for i in range(600)]
    return spark.createDataFrame(rows, "id long, k long, t long, flag long")


def test_prev_next_match_window(spark):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = {r.id: (r.p, r.n) for r in df.select("id", F.lag("t").over(w).alias("p"),
                                                  F.lead("t").over(w).alias("n")).collect()}
    for parts in (1, 3, 16):
        got = next_values(prev_values(df, ["k"], ["t", "id"], ["t"], "p_", parts), ["k"], ["t", "id"], ["t"],
                          "n_", parts)
        assert {r.id: (r.p_t, r.n_t) for r in got.collect()} == want


def test_running_totals_match_window(spark):
    df = _events(spark)
    w = Window.orderBy("k", "t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = {r.id: r.s for r in df.select("id", F.sum("flag").over(w).alias("s")).collect()}
    for parts in (1, 7):
        got = running_totals(df, ["k", "t", "id"], ["flag"], "run_", parts)
        assert {r.id: r.run_flag for r in got.collect()} == want


def test_dense_index_is_a_permutation(spark):
    df = _events(spark)
    ids = with_dense_index(df, [F.col("t").desc(), F.col("id").asc()], "pos", partitions=5)
    rows = sorted(ids.collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(600))
    assert [(r.t, r.id) for r in rows] == sorted(((r.t, r.id) for r in rows), key=lambda x: (-x[0], x[1]))


def _vectors(spark, n=300, dim=16, groups=6, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((groups, dim))
    v = centres[np.arange(n) % groups] + 0.35 * rng.standard_normal((n, dim))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    rows = [(int(i), [float(x) for x in v[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, embedding array<float>"), v.astype(np.float32).astype(np.float64)


def _brute(v, k):
    s = v @ v.T
    np.fill_diagonal(s, -np.inf)
    out = {}
    for i in range(len(v)):
        order = sorted(range(len(v)), key=lambda j: (-s[i, j], j))[:k]
        out[i] = order
    return out
