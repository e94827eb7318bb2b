"""Crawl order, settled URLs and recorded articles on small made-up crawl logs."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from presswork.plans import crawl_jobs
from presswork.sources.tables import CHUNK_RATINGS, SITE_PAGES

SITE = "https://n.example"
START = datetime(2025, 10, 5, 8)
BODY = "<h1>A headline</h1><article><p>" + "Words of a made-up article. " * 6 + "</p></article>"


def article(time: str | None = "2025-10-04T12:00:00+03:00", body: str = BODY) -> str:
    return (f"<time datetime='{time}'></time>" if time is not None else "") + body


@pytest.fixture()
def log(spark, scratch):
    """Stores (url, status, html) rows, a minute apart, as the crawl log of one crawl; returns its folder."""

    def store(rows, ratings=()):
        pages = [(i, 1, START + timedelta(minutes=i), SITE + url, status, html, None if status else "timeout") for i, (url, status, html) in enumerate(rows)]
        spark.createDataFrame(pages, SITE_PAGES).write.parquet(f"{scratch}/site_pages.parquet")
        spark.createDataFrame(list(ratings), CHUNK_RATINGS).write.parquet(f"{scratch}/chunk_ratings.parquet")
        return scratch

    return store


def listing(*hrefs: str) -> str:
    return "".join(f"<a href='{h}'>{h.upper()}</a>" for h in hrefs)


def test_only_a_settling_page_ends_the_need_for_a_fetch(spark, log):
    names = ["unreadable", "empty-time", "undated", "stale", "thin", "good", "down", "late"]
    folder = log([("/t/1/en", 200, listing(*[f"/a/{n}" for n in names] * 3)),
                  *[("/a/unreadable", 200, article("yesterday"))] * 3, ("/a/empty-time", 200, article("")), ("/a/undated", 200, article(None)),
                  ("/a/stale", 200, article("2025-08-01")), ("/a/thin", 200, article(body="<article>short</article>")), ("/a/thin", 200, article()),
                  ("/a/good", 200, article()), ("/a/down", None, None), ("/a/down", 500, article()), ("/a/late", None, None), ("/a/late", 503, None), ("/a/late", 200, article()),
                  *[("/a/late", None, None)] * 2])
    got = {r.url.rsplit("/", 1)[1]: r.link_count for r in crawl_jobs.unseen_urls(spark, folder).collect()}
    assert got == {"unreadable": 3, "empty-time": 1, "undated": 1, "stale": 1, "thin": 2, "good": 1, "down": 3, "late": 3}


def test_category_comes_from_the_first_home_page_that_lists_a_section(spark, log):
    ratings = [(5, 0, "1 star", 0.9, START), (5, 1, "1 star", 0.9, START), (6, 0, "4 stars", 0.9, START)]
    folder = log([("/news", 200, listing("/t/1/en", "/t/2/en")), ("/news", 200, listing("/t/3/en", "/t/1/en", "/t/2/en")),
                  ("/t/1/en", 200, listing("/x", "/a/other")), ("/t/2/en", 200, listing("/a/other", "/a/one", "/a/one#c")), ("/t/3/en", 200, listing("/a/one")),
                  ("/a/one", 200, article()), ("/a/other", 200, article()), ("/a/unlinked", 200, article()), ("/a/one", 200, article("2025-10-01"))], ratings)
    got = {r.url.rsplit("/", 1)[1]: r for r in crawl_jobs.build_articles(spark, folder).collect()}
    # Section 3 is first on the second home page, but the crawl had reached section 2 from the first one before.
    assert {u: (r.category, r.sentiment, r.passes_threshold) for u, r in got.items()} == {"one": ("/T/2/EN", 1.0, 0), "other": ("/T/1/EN", 4.0, 1)}
    assert got["one"].published_at == datetime(2025, 10, 4, 12) and got["one"].snapshot_date == START.date()
    places = {r.url.rsplit("/", 1)[1]: (r.fetch_id, r.category, r.category_pos, r.link_pos) for r in crawl_jobs.dedup_by_url(spark, folder).collect()}
    assert places == {"one": (5, "/T/3/EN", 0, 0), "other": (6, "/T/1/EN", 0, 0)}
