"""Crawl extraction rules on small hand-made pages (made up for the test)."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from presswork.functions import html
from presswork.functions.html import read_page
from presswork.operators import extract as ex
from presswork.sources.tables import SITE_PAGES

ORIGIN = "https://site.example"


def page(source):
    return read_page(source)


def test_reader_skips_script_text_and_closes_open_paragraphs():
    p = page("<html><head><script>var x='</p><p>not text</p>';</script></head><body>"
             "<main><p>first paragraph that is long<p>second &amp; one<script>no</script></p></main></body></html>")
    assert p["has_container"]
    assert p["paragraphs"] == ["first paragraph that is long", "second & one"]


def test_reader_first_time_element_only():
    p = page("<time>undated</time><time datetime='2025-01-01'>x</time>")
    assert p["has_time"] and p["time_attr"] is None


def test_reader_anchor_text_and_container_order():
    p = page("<a href='/t/1/en'><svg></svg></a><a href='/t/1/en'>  Politics\n</a><a>no href</a>"
             "<article><p>in article</p></article><main><p>in main</p></main>")
    assert [a["href"] for a in p["anchors"]] == ["/t/1/en", "/t/1/en"]
    assert p["anchors"][1]["text"] == "  Politics\n"
    assert p["paragraphs"] == ["in article"]


def _pages(spark, rows):
    return spark.createDataFrame(rows, SITE_PAGES)


def _row(fid, url, html, status=200, crawl=1, at=dt.datetime(2025, 10, 1, 12)):
    return (fid, crawl, at, url, status, html, None)


def test_discover_sections_first_named_anchor(spark):
    html = ("<a href='/t/1/en'><svg></svg></a><a href='https://site.example/t/1/en'>Politics</a>"
            "<a href='/t/2/en'>Economy</a><a href='/t/2/en'>Economy again</a><a href='/t/3/fi'>Talous</a>"
            "<a href='/t/4/en#top'> Sport </a><a href='/t/5/EN'>Caps</a>")
    df = _pages(spark, [_row(1, f"{ORIGIN}/news", html)])
    out = ex.discover_sections(ex.read_pages(df)).orderBy("category_pos").collect()
    assert [(r.category_pos, r.category, r.url) for r in out] == [
        (0, "Politics", f"{ORIGIN}/t/1/en"), (1, "Economy", f"{ORIGIN}/t/2/en")]


def test_article_links_keep_order_and_cut_fragments(spark):
    html = ("<a href='/a/1#comments'>x</a><a href='/privacy'>p</a><a href='https://other.example/a/2?x=1'>y</a>"
            "<a href='/a/1'>again</a>")
    df = _pages(spark, [_row(7, f"{ORIGIN}/t/9/en", html)])
    out = ex.extract_article_links(ex.read_pages(df)).orderBy("link_pos").collect()
    assert [(r.link_pos, r.href, r.url) for r in out] == [
        (0, "/a/1#comments", f"{ORIGIN}/a/1"), (1, "https://other.example/a/2?x=1", "https://other.example/a/2?x=1"),
        (2, "/a/1", f"{ORIGIN}/a/1")]


def test_headline_rules(spark):
    cases = [
        ("<meta property='og:title' content='Snow day | Site'>", "Snow day"),
        ("<h1>News</h1><h1>Snow day</h1>", "Snow day"),
        ("<meta property='og:title' content='Tidings News'><h1> news </h1><h1> Rain </h1>", "Rain"),
        ("<meta property='og:title' content='News'><h1>News</h1>", "News"),
        ("<meta property='og:title' content='| Site'>", ""),
        ("<meta property='og:title' content=''><h1>Only h1</h1>", "Only h1"),
        ("", "N/A"),
    ]
    rows = [_row(i, f"{ORIGIN}/a/{i}", h) for i, (h, _) in enumerate(cases)]
    got = dict(ex.headline(ex.read_pages(_pages(spark, rows))).select("fetch_id", "headline").collect())
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_body_paragraph_and_length_boundaries(spark):
    p20, p21 = "a" * 20, "b" * 21
    rows = [_row(1, f"{ORIGIN}/a/1", f"<main><p>{p20}</p><p> {p21} </p><p>{p21}</p></main>"),
            _row(2, f"{ORIGIN}/a/2", "<div><p>no container here at all</p></div>")]
    got = {r.fetch_id: (r.full_text, r.n_paragraphs) for r in ex.body(ex.read_pages(_pages(spark, rows))).collect()}
    assert got[1] == (f"{p21} {p21}", 2)
    assert got[2] == (None, None)


def test_publish_time_forms(spark):
    cases = {
        "2026-02-25T15:34:08+02:00": dt.datetime(2026, 2, 25, 15, 34, 8),
        "2025-10-10T06:13:55.000Z": dt.datetime(2025, 10, 10, 6, 13, 55),
        "2025-10-11": dt.datetime(2025, 10, 11),
        "eilen 10.28": None,
        "2026": None,
        "None": None,
    }
    rows = [_row(i, f"{ORIGIN}/a/{i}", f"<time datetime='{raw}'>t</time>") for i, raw in enumerate(cases)]
    rows.append(_row(99, f"{ORIGIN}/a/99", "<p>no time</p>"))
    got = {r.raw: r.published_at for r in ex.publish_time(ex.read_pages(_pages(spark, rows))).collect()}
    for raw, want in cases.items():
        assert got[raw] == want, raw
    assert got[None] is None


def test_recent_boundary(spark):
    at = dt.datetime(2025, 10, 31, 12)
    df = spark.createDataFrame([
        (1, at - dt.timedelta(days=30)), (2, at - dt.timedelta(days=30, microseconds=1)),
        (3, at + dt.timedelta(days=2))], "fetch_id long, published_at timestamp_ntz"
    ).withColumn("fetched_at", F.lit(at).cast("timestamp_ntz"))
    kept = {r.fetch_id: r.age_days for r in ex.filter_recent(df).collect()}
    assert set(kept) == {1, 3}
    assert kept[1] == 30.0 and kept[3] == -2.0


def test_valid_article_boundaries(spark):
    df = spark.createDataFrame([
        (1, "Story", "x" * 100), (2, "Story", "x" * 101), (3, "News", "x" * 200), (4, "n/a", "x" * 200),
        (5, "Tidings News", "x" * 200), (6, "", "x" * 200), (7, "Story", None)],
        "fetch_id long, headline string, full_text string")
    assert sorted(r.fetch_id for r in ex.filter_valid(df).collect()) == [2, 5, 6]


def test_first_by_is_min_of_struct(spark):
    df = spark.createDataFrame([("u", 2, 5, 9, "b"), ("u", 1, 7, 8, "a"), ("u", 1, 7, 3, "c"), ("v", 0, 0, 1, "d")],
                               "url string, category_pos int, link_pos int, fetch_id long, category string")
    out = {r.url: (r.category_pos, r.link_pos, r.fetch_id, r.category)
           for r in ex.first_by(df, ["url"], ["category_pos", "link_pos", "fetch_id"], ["category"]).collect()}
    assert out == {"u": (1, 7, 3, "c"), "v": (0, 0, 1, "d")}


def test_memory_for_reading_pages_does_not_grow_with_the_batch():
    page = "<p>" + "".join(f'<a href="/a/{i}">made-up link {i}</a>' for i in range(100))
    read = html._reader_udf(html.ARTICLE_SECTION_CLASS).func
    peaks = []
    for n in (html.PAGES_AT_ONCE, 6 * html.PAGES_AT_ONCE):
        tracemalloc.start()  # counts Python objects, not the Arrow columns
        found = read(pa.array([page] * (n - 1) + [None]))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert len(found) == n and found[n - 2].as_py()["anchors"][99] == {"href": "/a/99", "text": "made-up link 99"}
        assert found[n - 1].as_py() == dict.fromkeys(found.type.names)
    assert peaks[1] < 1.5 * peaks[0]
