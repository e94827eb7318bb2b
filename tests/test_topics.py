"""Class-based TF-IDF keywords, density clusters and the catalog on small made-up inputs."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from presswork.operators import topics as tp
from presswork.plans import stream_jobs
from presswork.sources.tables import table_exists


def test_keyword_weights(spark):
    counts = spark.createDataFrame([(0, "tax", 3), (0, "plan", 1), (0, "news", 1), (1, "train", 2), (1, "news", 2),
                                    (-1, "snow", 1), (-1, "news", 1)], "topic_id int, term string, tf long")
    got = {(r.topic_id, r.rank): (r.term, r.weight) for r in tp.topic_keywords(counts).collect()}
    assert got == {(0, 1): ("tax", 0.415888), (0, 2): ("plan", 0.277259), (0, 3): ("news", 0.111923),
                   (1, 1): ("train", 0.458145), (1, 2): ("news", 0.279808)}


def test_document_terms_ascii_and_stop_words(spark):
    docs = spark.createDataFrame([(1, "The Tax-cut, tax 2025! a é"), (2, None)], "doc_id long, full_text string")
    stops = spark.createDataFrame([("the",)], "word string")
    got = {(r.doc_id, r.term): r.tf for r in tp.document_terms(docs, stops).collect()}
    assert got == {(1, "tax"): 2, (1, "cut"): 1, (1, "2025"): 1}


def test_catalog_and_entries(spark):
    docs = spark.createDataFrame([(0, "A", "u0"), (1, None, "u1"), (2, "n/A", "u2"), (3, "D", "u3"), (4, "E", "u4")],
                                 "doc_id long, headline string, url string")
    assign = spark.createDataFrame([(0, 1), (1, 0), (2, 1), (3, -1), (4, 2)], "doc_id long, topic_id int")
    labels = spark.createDataFrame([(0, "Tax: money gone"), (1, "Tax: money gone"), (2, "Plain"), (-1, "x")],
                                   "topic_id int, label string")
    cat = tp.topic_catalog(docs, assign, labels)
    got = {r.topic: ([(a.headline, a.url) for a in r.articles], r["count"]) for r in cat.collect()}
    assert got == {"Tax: money gone": ([("A", "u0"), (None, "u1"), ("n/A", "u2")], 3), "Plain": ([("E", "u4")], 1)}
    entries = {(r.topic, r.pos): (r.term, r.definition, r.headline) for r in tp.catalog_entries(cat).collect()}
    assert entries[("Tax: money gone", 1)] == ("Tax", "money gone", "Untitled")
    assert entries[("Tax: money gone", 2)] == ("Tax", "money gone", "Untitled")
    assert entries[("Plain", 0)] == ("Plain", "", "E")


def test_missing_catalog_is_rebuilt_without_new_pages(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    stream_jobs.refresh_corpus_stream(spark, base, scratch, rebuild=False)
    assert not table_exists(spark, f"{scratch}/topics/catalog.json")
    stream_jobs.refresh_corpus_stream(spark, base, scratch)
    assert table_exists(spark, f"{scratch}/topics/catalog.json")
