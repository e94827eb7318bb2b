"""A live crawl against a made-up site; no network is used."""

from __future__ import annotations

import time
import urllib.request
from datetime import datetime, timedelta, timezone

from presswork.plans.live_crawl import CRAWL_LOG, crawl_outcomes, crawl_site
from presswork.sources.fetch import USER_AGENT, fetch_pages, http_get, live_web
from presswork.sources.tables import SITE_PAGES

NOW = datetime.now(timezone.utc)
BODY = "<h1>A headline</h1><article><p>" + "Words of a made-up article. " * 6 + "</p></article>"


def dated(days: int) -> str:
    return f"<time datetime='{(NOW - timedelta(days=days)).isoformat()}'></time>"


SITE = {  # made-up pages
    "https://n.example/": "<a href='/t/1/en'>Politics</a><a href='/t/2/en'>Sport</a><a href='/t/3/de'>Sport</a><a href='/t/4/en'>Gone</a>",
    "https://n.example/t/1/en": "<a href='/a/known#top'>k</a>" + "".join(f"<a href='/a/{n}'>x</a><a href='/a/{n}#c'>x</a>" for n in
                                                                       ("good", "old", "undated", "bad-date", "thin", "gone", "flaky")),
    "https://n.example/t/2/en": "<a href='/a/good'>x</a><a href='https://n.example/a/thin'>x</a>",
    "https://n.example/a/good": dated(1) + BODY,
    "https://n.example/a/old": dated(31) + BODY,
    "https://n.example/a/undated": BODY,
    "https://n.example/a/bad-date": "<time datetime='yesterday'></time>" + BODY,
    "https://n.example/a/thin": dated(1) + "<h1>A headline</h1>",
}


def fake(url, timeout):
    assert timeout == (10 if "/a/" in url else 15)
    if url.endswith("flaky"):
        return 503, "busy"
    if url not in SITE:
        raise ConnectionError("no such page")
    return 200, SITE[url]


def test_articles_are_requested_until_they_are_settled(spark, scratch):
    home = spark.createDataFrame([("https://n.example/",), ("https://n.example/",), (None,)], "url string")
    known = spark.createDataFrame([("https://n.example/a/known",)], "url string")
    log = crawl_site(home, 7, f"{scratch}/crawl", live_web(fake, tasks=2, per_second=None), known)
    rows = log.collect()
    assert log.columns == [*CRAWL_LOG.names, "kind"]
    assert len({r.fetch_id for r in rows}) == len(rows) and {r.crawl_id for r in rows} == {7}
    assert {r.error for r in rows if r.url.endswith("gone")} == {"ConnectionError: no such page"}
    got = {(r.kind, r.url.rsplit("/", 1)[1] if r.kind == "article" else r.url): (r.attempts, r.status, r.outcome) for r in crawl_outcomes(log).collect()}
    assert got == {
        ("home", "https://n.example/"): (1, 200, "listed"), ("section", "https://n.example/t/1/en"): (1, 200, "listed"),
        ("section", "https://n.example/t/2/en"): (1, 200, "listed"), ("section", "https://n.example/t/4/en"): (1, None, "failed"),
        ("article", "good"): (1, 200, "recorded"), ("article", "old"): (1, 200, "stale"), ("article", "undated"): (1, 200, "undated"),
        ("article", "bad-date"): (2, 200, "bad_date"), ("article", "thin"): (3, 200, "rejected"),
        ("article", "gone"): (2, None, "failed"), ("article", "flaky"): (2, 503, "failed")}
    stored = spark.read.schema(SITE_PAGES).parquet(f"{scratch}/crawl/kind=article/step=*")
    assert stored.count() == sum(r.kind == "article" for r in rows)


def test_tasks_share_the_request_limit(spark):
    urls = spark.createDataFrame([("https://n.example/a/good#" + str(i), 0, 1) for i in range(12)], "url string, done int, tries int")
    before = time.monotonic()
    assert fetch_pages(urls, fake, 10, tasks=2, per_second=10).count() == 12
    assert time.monotonic() - before >= 0.9


def test_requests_name_the_crawler(monkeypatch):
    sent = []

    def refuse(request, timeout):
        sent.append((request.full_url, request.get_header("User-agent"), timeout))
        raise urllib.error.URLError("no network in tests")

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    try:
        http_get("https://n.example/news", 15)
    except urllib.error.URLError:
        pass
    assert sent == [("https://n.example/news", USER_AGENT, 15)]
