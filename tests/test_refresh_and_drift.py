"""Start-up replay, topic drift and demand, against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from presswork.operators import topics as tp
from presswork.plans.refresh_jobs import daily_refresh, replay_starts
from presswork.sources.snapshots import read_catalog, read_snapshot
from presswork.sources.tables import table_exists

DAY = date(2025, 10, 1)


def plain_replay(starts, stored):
    stored, catalog, out = set(stored), False, []
    for no, (_, crawl, day, available) in enumerate(sorted(starts)):
        expired = len(stored - {day})
        stored &= {day}
        ingest = day not in stored
        if ingest and available:
            stored.add(day)
        out.append((no, crawl, day, expired, ingest, available if ingest else 0, ingest or not catalog))
        catalog = True
    return out


@pytest.mark.parametrize("seed", range(4))
def test_replay_follows_what_each_start_left(spark, seed):
    rng = random.Random(seed)
    day, starts = DAY, []
    for i in range(40):
        day += timedelta(days=rng.choice([0, 0, 1, 1, -1]))
        starts.append((i, 100 + i, day, rng.choice([0, 0, 3, 8])))
    stored = [DAY + timedelta(days=i) for i in rng.sample(range(-3, 4), seed)]
    got = replay_starts(spark.createDataFrame(starts, "order_no int, crawl_id bigint, day date, available bigint"),
                        spark.createDataFrame([(d,) for d in stored * 2], "snapshot_date date"))
    assert sorted(map(tuple, got.collect())) == plain_replay(starts, stored)


def test_refresh_leaves_the_last_snapshot_topics_and_index(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    starts = [r for r in daily_refresh(spark, base, f"{scratch}/refresh").orderBy("start_no").collect()]
    assert starts[0].crawl_id is None and starts[0].topics_rebuilt and not starts[0].ingested
    last = [r for r in starts if r.topics_rebuilt][-1]
    snapshot = read_snapshot(spark, f"{scratch}/refresh/snapshots")
    assert last.ingested and {r.snapshot_date for r in snapshot.collect()} == {last.day} and snapshot.count() == last.recorded
    assert table_exists(spark, f"{scratch}/refresh/topics/catalog.json") and read_catalog(spark, f"{scratch}/refresh/topics/catalog.json").columns
    assert spark.read.parquet(f"{scratch}/refresh/index/docs").count() == snapshot.filter("passes_threshold = 1").count()


# ---------------------------------------------------------------- topic drift

def plain_topics(docs, vectors):
    """{date: {url: topic}} by the definition, one date at a time."""
    out = {}
    for day in {d for d, *_ in docs}:
        own = sorted((i, u) for d, i, u in docs if d == day and (d, u) in vectors)
        if len(own) < 2:
            out[day] = {}
            continue
        v = np.array([vectors[day, u] for _, u in own], dtype=np.float32).astype(float)
        near = v @ v.T
        np.fill_diagonal(near, -9)
        best = np.lexsort((np.broadcast_to(np.arange(len(own)), near.shape), -near), axis=1)[:, :min(4, len(own) - 1)]
        core = {i for i in range(len(own)) if len(own) > 4 and near[i, best[i, 3]] >= 0.7}
        label = {i: i for i in core}
        for _ in own:
            for a in core:
                for b in core & set(best[a].tolist()):
                    label[a] = label[b] = min(label[a], label[b])
        sizes = Counter(label.values())
        names = {c: n for n, c in enumerate(sorted((c for c in sizes if sizes[c] >= 5), key=lambda c: (-sizes[c], c)))}
        topics: dict[str, int] = {}
        for i, (_, url) in enumerate(own):
            topics.setdefault(url, names.get(label.get(i), -1))
        out[day] = topics
    return out


def test_topics_of_every_date_and_their_drift(spark, scratch):
    rng = np.random.default_rng(8)
    middles = rng.normal(0, 1, (4, 12))
    days = [DAY + timedelta(days=i) for i in (0, 1, 2, 5)]
    docs, vectors, rows = [], {}, []
    for day in days:
        for url in (f"u{i}" for i in range(60) if rng.random() < 0.8):
            docs.append((day, len(docs), url))
            if rng.random() < 0.1:
                docs.append((day, len(docs), url))  # one article in two documents
            if rng.random() < 0.95:
                group = int(url[1:]) % 4 if rng.random() < 0.8 else rng.integers(4)
                for k in range(2):  # encoded twice; the later one counts
                    v = middles[group] + rng.normal(0, 0.45, 12)
                    v = (v / np.linalg.norm(v)).astype(np.float32)
                    rows.append((len(rows), day, url, datetime(2025, 10, 9, k), v.tolist()))
                vectors[day, url] = v
    found = tp.dated_topics(spark.createDataFrame(docs, "snapshot_date date, doc_id bigint, url string"),
                            spark.createDataFrame(rows, "vector_id bigint, snapshot_date date, url string, made_at timestamp, embedding array<float>"), f"{scratch}/topics")
    got = defaultdict(dict)
    for r in found.collect():
        got[r.snapshot_date][r.url] = r.topic_id
    want = plain_topics(docs, vectors)
    assert dict(got) == want and max(t for day in want.values() for t in day.values()) > 0

    drift = {(r.snapshot_date, r.topic_id): tuple(r)[2:] for r in tp.topic_stability(found, spark.createDataFrame([(d,) for d in days], "snapshot_date date")).collect()}
    plain = {}
    for day, after in zip(days, days[1:]):
        for topic in set(want[day].values()) - {-1}:
            own = [u for u, t in want[day].items() if t == topic]
            then = [want[after][u] for u in own if u in want[after]]
            together = max(Counter(t for t in then if t != -1).values(), default=0)
            plain[day, topic] = (after, len(own), len(then), together, together / len(then) if then else None)
    assert drift == plain


def test_demand_compares_shares_of_hits_and_articles(spark):
    articles = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("d", -1)], "url string, topic_id int")
    hits = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "a", 1), (2, "d", 2), (2, "a", 3)], "request_id bigint, url string, rank int")
    got = {r.topic_id: tuple(r)[1:] for r in tp.topic_demand(articles, hits).collect()}
    assert got == {0: (2, 2, 4, 2, 0.8 / 0.5), 1: (1, 0, 0, 0, 0.0), -1: (1, 1, 1, 0, 0.2 / 0.25)}
    assert {r.demand for r in tp.topic_demand(articles, hits.limit(0)).collect()} == {None}
