"""Inputs that once stopped a job or lost data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from presswork.functions.html import read_page
from presswork.operators import extract, search
from presswork.operators.corpus import content_expr
from presswork.operators.requests import hour_of
from presswork.plans import crawl_jobs
from presswork.sources.snapshots import ARTICLE_RECORD, read_snapshot, write_snapshot
from presswork.sources.tables import SCHEMAS


def test_malformed_urls_have_a_kind(spark):
    urls = spark.createDataFrame([("https://h/a/x y",), ("https://h/news",), ("http://[bad",)], "url string")
    got = urls.select(extract.page_kind("url").alias("kind"), extract.is_home("url").alias("home")).collect()
    assert [(r.kind, r.home) for r in got] == [("article", False), ("home", True), ("other", False)]


def test_paragraph_ends_with_the_element_around_it():
    page = read_page("<main><div><p>first <b>para</b>graph</div>tail outside<p>second</i> one</main>")
    assert page["paragraphs"] == ["first paragraph", "second one"]


def test_unknown_markup_loses_no_paragraph():
    page = read_page('<main><p>one</p><![foo]><p>two</p><![if x]><a href="/t/1/en">link</a><p>three</p></main>')
    assert page["paragraphs"] == ["one", "two", "three"] and len(page["anchors"]) == 1


def test_a_crawl_without_articles_reads_back_empty(spark, scratch):
    write_snapshot(spark.createDataFrame([], ARTICLE_RECORD), f"{scratch}/snapshots")
    assert read_snapshot(spark, f"{scratch}/snapshots", ARTICLE_RECORD).count() == 0
    for name in ("site_pages", "chunk_ratings"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    assert crawl_jobs.build_articles(spark, scratch).count() == 0


def test_no_semantic_hits_without_vectors(spark):
    reqs = spark.createDataFrame([(1, "tax", 5)], "request_id bigint, query string, top_k int")
    vectors = spark.createDataFrame([(1, [1.0])], "request_id bigint, embedding array<float>")
    assert search.semantic_search(reqs, vectors, None).count() == 0


def test_best_hits_are_limited_before_the_shuffle(spark, capsys):
    scored = spark.range(100).select((F.col("id") % 2).alias("query"), F.col("id").alias("doc_id"), F.rand(1).alias("score"), F.lit(3).alias("k"))
    best = search.top_k(scored, "query", 5)
    best.explain()
    assert "WindowGroupLimit" in capsys.readouterr().out and best.count() == 6


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_wall_clock_times_in_any_session_zone(spark, zone):
    """02:30 does not exist in New York on this day; stored times are wall-clock times all the same."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = (spark.sql("select timestamp_ntz'2025-03-09 02:30:05.5' as published_at, 'c' as category, 'h' as headline, 't' as full_text")
               .select(hour_of("published_at").alias("hour"), content_expr().alias("content")).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.hour == dt.datetime(2025, 3, 9, 2) and row.content == "2025-03-09 02:30:05 | c | h\n\nt"
