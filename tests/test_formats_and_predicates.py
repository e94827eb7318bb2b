"""CSV article files, the fetcher hook and Column-form Boolean predicates."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from presswork.operators import index as ix
from presswork.operators import search as se
from presswork.sources.fetch import fetch_pages
from presswork.sources.snapshots import read_articles_csv, write_articles_csv


def test_csv_with_bom_quotes_and_newlines(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    # Made-up articles for the test, written the way the exchange files are: BOM, header, quoted fields.
    text = ('﻿Time,Category,Headline,Full_Text,URL,Sentiment,Passes_threshold\n'
            '2026-03-03 10:00:00,Nordics,"Snow, ice and ""more""","Line one\nline two ä ö é",'
            'https://x.example/a/1,1.0,0\n'
            '2026-03-03 11:30:00,,N/A,Short,https://x.example/a/2,3.5,1\n')
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    rows = sorted(read_articles_csv(spark, folder).collect(), key=lambda r: r.url)
    assert rows[0].headline == 'Snow, ice and "more"'
    assert rows[0].full_text == "Line one\nline two ä ö é"
    assert rows[0].published_at == dt.datetime(2026, 3, 3, 10)
    assert rows[1].category is None and rows[1].sentiment == 3.5 and rows[1].passes_threshold == 1
    out = os.path.join(scratch, "export")
    write_articles_csv(read_articles_csv(spark, folder), out)
    back = sorted(read_articles_csv(spark, out).collect(), key=lambda r: r.url)
    assert [tuple(r) for r in back] == [tuple(r) for r in rows]


def test_fetcher_failures_become_rows(spark):
    urls = spark.createDataFrame([("https://a.example/a/1",), ("https://a.example/a/2",), ("https://a.example/a/1",),
                                  ("https://b.example/a/3",)], "url string")

    def fake(url, timeout):
        # Made-up responses for the test; no network is used.
        if url.endswith("/2"):
            raise TimeoutError(f"read timed out ({timeout} s)")
        return 200, f"<html>{url}</html>"
    got = {r.url: (r.status, r.html, r.error) for r in fetch_pages(urls, fake).collect()}
    assert len(got) == 3
    assert got["https://a.example/a/1"] == (200, "<html>https://a.example/a/1</html>", None)
    assert got["https://a.example/a/2"][0] is None and "timed out" in got["https://a.example/a/2"][2]


DOCS = [(0, "tax cut tax plan"), (1, "train tax"), (2, "train strike train delay"), (3, "snow storm"),
        (4, "taxi strike"), (5, "!!!")]


def test_column_predicates_agree_with_query_strings(spark):
    corpus = spark.createDataFrame([(i, f"u{i}", None, c) for i, c in DOCS],
                                   "doc_id long, url string, headline string, content string")
    idx = ix.build_index(corpus)
    postings = idx.postings.cache()
    words = ["tax", "train", "strike", "zebra"]
    queries, preds = [], []
    for a, b in itertools.permutations(words, 2):
        queries += [f"{a} AND NOT {b}", f"NOT ( {a} OR {b} )", f"NOT {a} AND NOT {b}"]
        preds += [se.has_term(a) & ~se.has_term(b), ~(se.has_term(a) | se.has_term(b)),
                  ~se.has_term(a) & ~se.has_term(b)]
    reqs = spark.createDataFrame([(i, q, "boolean", 10) for i, q in enumerate(queries)],
                                 "request_id long, query string, mode string, top_k int")
    by_string = {}
    for r in se.boolean_search(reqs, idx).collect():
        if r.doc_id is not None:
            by_string.setdefault(r.request_id, set()).add(r.doc_id)
    for i, p in enumerate(preds):
        got = {r.doc_id for r in se.filter_documents(idx.docs, postings, p).collect()}
        assert got == by_string.get(i, set()), queries[i]
    # De Morgan: the second and third forms always agree.
    for i in range(1, len(queries), 3):
        assert by_string.get(i, set()) == by_string.get(i + 1, set())
