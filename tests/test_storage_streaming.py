"""Snapshot writes, the catalog file, the article master and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from presswork.operators import snapshots as sn
from presswork.sources.snapshots import read_catalog, read_snapshot, write_catalog, write_snapshot
from presswork.sources.tables import ARTICLE_SNAPSHOTS, SCHEMAS
from presswork.sources.article_master import ArticleMaster
from presswork.streaming import ingest


def _snap(spark, rows):
    return spark.createDataFrame(rows, ARTICLE_SNAPSHOTS)


def _row(day, url, gate, text="t" * 120, cat="News"):
    return (dt.date(2025, 10, day), dt.datetime(2025, 10, day, 8), cat, "H", text, url, 3.0 if gate else 1.0, gate)


def test_rerun_replaces_only_its_date(spark, scratch):
    path = f"{scratch}/snap"
    write_snapshot(_snap(spark, [_row(1, "u1", 1), _row(2, "u2", 1), _row(2, "u3", 0)]), path)
    write_snapshot(_snap(spark, [_row(2, "u4", 1)]), path)
    write_snapshot(_snap(spark, []), path)
    got = sorted((r.snapshot_date.day, r.url, r.passes_threshold) for r in read_snapshot(spark, path).collect())
    assert got == [(1, "u1", 1), (2, "u4", 1)]


def test_catalog_round_trip_keeps_non_ascii(spark, scratch):
    cat = spark.createDataFrame([("Zeta: ö", [("Hää", "u1")], 1), ("Alpha", [(None, "u2"), ("B", "u3")], 2)],
                                "topic string, articles array<struct<headline:string,url:string>>, count long")
    path = f"{scratch}/catalog.json"
    write_catalog(cat, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text.startswith("[") and text.rstrip().endswith("]") and "Hää" in text
    back = read_catalog(spark, path).collect()
    assert [r.topic for r in back] == ["Alpha", "Zeta: ö"]
    assert read_catalog(spark, f"{scratch}/missing").count() == 0


def test_master_merge_replay_changes_nothing(spark):
    snaps = _snap(spark, [_row(1, "u1", 1, cat="A"), _row(2, "u1", 0, cat="B"), _row(2, "u2", 1)])
    d1 = sn.day_versions(snaps.filter(F.col("snapshot_date") == dt.date(2025, 10, 1)))
    d2 = sn.day_versions(snaps.filter(F.col("snapshot_date") == dt.date(2025, 10, 2)))
    m = sn.merge_into_master(d1, d2)
    again = sn.merge_into_master(m, d2)

    def rows(df):
        return sorted((r.url, r.category, r.first_seen.day, r.last_seen.day, r.times_seen) for r in df.collect())
    assert rows(m) == rows(again) == [("u1", "B", 1, 2, 2), ("u2", "News", 2, 2, 1)]


def test_a_stored_master_merges_each_date_once(spark, scratch, capsys):
    rows = [_row(d, f"u{i}", 1, cat=f"day {d}") for d in range(1, 8) for i in range(12) if (i + d) % 3 or i == 5]
    late, first, rest = (_snap(spark, [r for r in rows if r[0].day in days]) for days in ((2,), (1, 3, 4), (5, 6, 7)))
    master = ArticleMaster(spark, f"{scratch}/master", buckets=4)
    assert master.rows().count() == 0
    merged = [master.merge(first), master.merge(first.unionByName(rest)), master.merge(late), master.merge(first), master.merge(_snap(spark, rows))]
    assert merged == [3, 3, 1, 0, 0] and master.merges().select("version").distinct().count() == 3
    again = ArticleMaster(spark, f"{scratch}/master", buckets=7)  # opened with another setting
    got = {r.url: (r.category, r.first_seen.day, r.last_seen.day, r.times_seen) for r in again.rows().collect()}
    days = {u: sorted(r[0].day for r in rows if r[5] == u) for u in {r[5] for r in rows}}
    assert got == {u: (f"day {d[-1]}", d[0], d[-1], len(d)) for u, d in days.items()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    sn.merge_into_master(again.rows(), sn.latest_versions(late)).explain("formatted")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in capsys.readouterr().out  # the stored table is not shuffled


def _write_requests(folder, rows, name):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("request_id", pa.int64()), ("session_id", pa.int64()), ("requested_at", pa.timestamp("us")),
                        ("endpoint", pa.string()), ("query", pa.string()), ("mode", pa.string()),
                        ("top_k", pa.int32())])
    cols = list(zip(*rows))
    pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                   os.path.join(folder, name))


def test_request_stream_late_rows_and_restart(spark, scratch):
    src = f"{scratch}/search_requests.parquet"
    t0 = dt.datetime(2025, 10, 6, 10, 15)
    _write_requests(src, [(1, 7, t0, "search", "a", "tfidf", 5), (2, 8, t0 + dt.timedelta(hours=5), "search", "b",
                                                                  None, 5)], "part-0.parquet")
    out, ck = f"{scratch}/log", f"{scratch}/ck"
    ingest.request_volume_stream(ingest.stream_table(spark, scratch, "search_requests"), out, ck)
    # A second file arrives: a repeat of request 1 and a row five hours late.
    _write_requests(src, [(1, 7, t0, "search", "a", "tfidf", 5), (3, 7, t0 + dt.timedelta(minutes=5), "define", "c",
                                                                  None, 3)], "part-1.parquet")
    ingest.request_volume_stream(ingest.stream_table(spark, scratch, "search_requests"), out, ck)
    ingest.request_volume_stream(ingest.stream_table(spark, scratch, "search_requests"), out, ck)
    got = sorted((r.window_start.hour, r.endpoint, r.requests, r.sessions)
                 for r in ingest.request_volume(spark.read.parquet(out)).collect())
    assert got == [(10, "define", 1, 1), (10, "search", 1, 1), (15, "search", 1, 1)]


def test_stream_schema_is_declared():
    assert SCHEMAS["search_requests"]["requested_at"].dataType.typeName() == "timestamp_ntz"


def test_crawl_stream_matches_batch_ingest_and_restarts(spark, data_dir, scratch):
    import pyarrow.compute as pc
    from presswork.plans.crawl_jobs import articles_of
    from presswork.sources.tables import read_table

    base = os.path.join(data_dir, "sf0.1")
    table = pq.read_table(os.path.join(base, "site_pages.parquet"))
    src = f"{scratch}/site_pages.parquet"
    os.makedirs(src)
    crawls = sorted(set(table.column("crawl_id").to_pylist()))
    # One file per crawl, written in log order, so each micro-batch is one crawl run.
    for i, c in enumerate(crawls):
        part = table.filter(pc.equal(table.column("crawl_id"), c)).sort_by("fetch_id")
        pq.write_table(part, os.path.join(src, f"part-{i:03d}.parquet"))
    ratings = read_table(spark, base, "chunk_ratings")
    out, ck = f"{scratch}/log", f"{scratch}/ck"
    ingest.refresh_corpus_stream(ingest.stream_table(spark, scratch, "site_pages", max_files=1), ratings, out, ck)
    first = sorted(tuple(r) for r in ingest.article_log(spark, out).collect())
    ingest.refresh_corpus_stream(ingest.stream_table(spark, scratch, "site_pages", max_files=1), ratings, out, ck)
    again = sorted(tuple(r) for r in ingest.article_log(spark, out).collect())
    assert first == again

    batch = articles_of(read_table(spark, base, "site_pages"), ratings)
    best = (batch.groupBy("url").agg(F.min(F.struct("crawl_id", *[c for c in ingest.ARTICLE_LOG_COLUMNS
                                                                   if c not in ("url", "crawl_id")])).alias("a"))
            .select("url", *[F.col(f"a.{c}").alias(c) for c in ingest.ARTICLE_LOG_COLUMNS if c != "url"]))
    want = sorted(tuple(r) for r in best.collect())
    assert len(crawls) > 1 and first == want


def test_a_batch_reads_only_its_own_pages(spark, data_dir, scratch, monkeypatch):
    """One crawl in two files: the second batch puts the article together from what the first one kept."""
    from presswork.operators import extract as ex
    from presswork.sources.tables import read_table

    base = os.path.join(data_dir, "sf0.01")
    table = pq.read_table(os.path.join(base, "site_pages.parquet")).sort_by("fetch_id")
    os.makedirs(f"{scratch}/site_pages.parquet")
    half = table.num_rows // 2
    for i, part in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(part, f"{scratch}/site_pages.parquet/part-{i}.parquet")
    read, plain = [], ex.read_pages
    monkeypatch.setattr(ex, "read_pages", lambda pages, *a: read.append(pages.count()) or plain(pages, *a))
    ratings = read_table(spark, base, "chunk_ratings")
    ingest.refresh_corpus_stream(ingest.stream_table(spark, scratch, "site_pages", max_files=1), ratings, f"{scratch}/log", f"{scratch}/ck")
    assert len(read) == 6 and sum(read) <= table.num_rows
    from presswork.plans.crawl_jobs import articles_of
    want = {r.url: (r.category, r.headline) for r in articles_of(read_table(spark, base, "site_pages"), ratings).collect()}
    assert {r.url: (r.category, r.headline) for r in ingest.article_log(spark, f"{scratch}/log").collect()} == want and want
