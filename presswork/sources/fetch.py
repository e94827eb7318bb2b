"""Fetching pages for a live crawl.

A crawl asks a *web*: a function ``web(requests, timeout)`` from a table of requests to a table with a row for
each attempt. :func:`live_web` makes one from any function that fetches one URL. It spreads the URLs over
tasks which share one limit on requests a second, so a single large site is fetched in
parallel and still politely. A failure becomes a row with an ``error`` and touches no other URL.
A web can also be a join with stored answers.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCHED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])
LISTING_TIMEOUT, ARTICLE_TIMEOUT = 15, 10
USER_AGENT = "Mozilla/5.0 (compatible; presswork news crawler)"


def http_get(url: str, timeout: int) -> tuple[int, str]:
    """Status and body of one request, sent with the crawler's fixed User-Agent."""
    try:
        answer = urllib.request.urlopen(urllib.request.Request(url, headers={"User-Agent": USER_AGENT}), timeout=timeout)
    except urllib.error.HTTPError as refused:  # an answer, if not the page
        answer = refused
    with answer:
        return answer.status, answer.read().decode(answer.headers.get_content_charset() or "utf-8", "replace")


def fetch_pages(requests: DataFrame, fetcher: Callable = http_get, timeout: int = ARTICLE_TIMEOUT, tasks: int = 8,
                per_second: float | None = 2.0) -> DataFrame:
    """A ``FETCHED`` row for every attempt at the distinct URLs of ``requests``.

    ``requests`` has url, done (attempts made before) and tries (attempts allowed in all); with a url alone, there is one attempt. A URL is tried until a page comes (status 200 and a body) or no attempt is left. ``fetcher(url, timeout)``
    gives (status, html) or raises. ``per_second`` limits the requests of all ``tasks`` together; times are in UTC.
    """
    pause = tasks / per_second if per_second else 0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_at = 0.0
        for b in batches:
            for url, done, tries in zip(b["url"], b["done"], b["tries"]):
                rows, page = [], False
                while not page and done < tries:
                    done += 1
                    time.sleep(max(0.0, free_at - time.monotonic()))
                    free_at = time.monotonic() + pause
                    at = datetime.now(timezone.utc).replace(tzinfo=None)
                    try:
                        status, html = fetcher(url, timeout)
                        page = status == 200 and html is not None
                        rows.append((url, done, int(status) if status is not None else None, html, None, at))
                    except Exception as e:
                        rows.append((url, done, None, None, f"{type(e).__name__}: {e}", at))
                yield pd.DataFrame(rows, columns=FETCHED.names)

    if "tries" not in requests.columns:
        requests = requests.select("url", F.lit(0).alias("done"), F.lit(1).alias("tries"))
    return requests.select("url", "done", "tries").dropDuplicates(["url"]).repartition(tasks, "url").mapInPandas(run, FETCHED)


def live_web(fetcher: Callable = http_get, tasks: int = 8, per_second: float | None = 2.0) -> Callable[[DataFrame, int], DataFrame]:
    """A web that sends every request to ``fetcher``; see :func:`fetch_pages`."""
    return lambda requests, timeout: fetch_pages(requests, fetcher, timeout, tasks, per_second)
