"""Index and retrieval on a five-document corpus with hand-checked answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from presswork.functions.stemmer import stem
from presswork.operators import index as ix
from presswork.operators import search as se

DOCS = [(0, "tax cut tax plan"), (1, "train tax"), (2, "train strike train delay"), (3, "snow storm"),
        (4, "taxi strike")]


@pytest.fixture(scope="module")
def index(spark):
    corpus = spark.createDataFrame([(i, f"https://x.example/a/{i}", None, c) for i, c in DOCS],
                                   "doc_id long, url string, headline string, content string")
    idx = ix.build_index(corpus)
    for name in ("postings", "vocabulary", "stems", "idf", "weights"):
        setattr(idx, name, getattr(idx, name).cache())
    return idx


def _requests(spark, queries, mode):
    return spark.createDataFrame([(i, q, mode, 5) for i, q in enumerate(queries)],
                                 "request_id long, query string, mode string, top_k int")


def test_stems_of_known_words():
    pairs = {"caresses": "caress", "ponies": "poni", "ties": "tie", "running": "run", "hopping": "hop",
             "hoping": "hope", "generously": "generous", "skies": "sky", "dying": "die", "news": "news",
             "agreed": "agre", "relational": "relat", "happily": "happili", "consistency": "consist",
             "abilities": "abil", "taxes": "tax", "yelling": "yell"}
    assert {w: stem(w) for w in pairs} == pairs


def test_tfidf_scores(spark, index):
    queries = ["tax", "train strike", "tax zebra", "snow storm", "zebra", ""]
    hits = se.tfidf_search(_requests(spark, queries, "tfidf"), index).collect()
    got = {}
    for r in hits:
        got.setdefault(r.request_id, []).append((r.rank, r.doc_id, r.score))
    assert sorted(got[0]) == [(1, 1, 0.531772), (2, 0, 0.458768)]
    assert sorted(got[1]) == [(1, 2, 0.62177), (2, 1, 0.282782), (3, 4, 0.263506)]
    assert sorted(got[2]) == sorted(got[0])
    assert sorted(got[3]) == [(1, 3, 1.0)]
    assert 4 not in got and 5 not in got


def test_weights_have_unit_norm(index):
    norms = index.weights.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("n")).collect()
    assert all(abs(r.n - 1.0) < 1e-9 for r in norms)


@pytest.mark.parametrize("query,want", [
    ("tax AND train", [1]), ("tax OR train AND strike", [0, 1, 2]), ("( tax OR train ) AND strike", [2]),
    ("NOT tax", [2, 3, 4]), ("NOT zebra", [0, 1, 2, 3, 4]), ("tax*", [0, 1, 4]), ("tax* AND strike", [4]),
    ("NOT tax*", [2, 3]), ("t* AND snow", []), ("not tax and not train", [3, 4]),
])
def test_boolean_answers(spark, index, query, want):
    hits = se.boolean_search(_requests(spark, [query], "boolean"), index).collect()
    assert all(r.valid for r in hits)
    assert sorted(r.doc_id for r in hits if r.doc_id is not None) == want


@pytest.mark.parametrize("query", ["tax train", "tax NOT train", "( tax", "tax )", "AND tax", "", "tax AND"])
def test_invalid_boolean_queries(spark, index, query):
    hits = se.boolean_search(_requests(spark, [query], "boolean"), index).collect()
    assert [(r.valid, r.doc_id) for r in hits] == [(False, None)]


def test_boolean_top_k_smallest_ids(spark, index):
    reqs = spark.createDataFrame([(0, "NOT zebra", "boolean", 2)], "request_id long, query string, mode string, top_k int")
    hits = se.boolean_search(reqs, index).orderBy("rank").collect()
    assert [(r.rank, r.doc_id, r.score) for r in hits] == [(1, 0, 1.0), (2, 1, 1.0)]


def test_wildcard_expansion_is_whole_token_and_literal(spark, index):
    reqs = _requests(spark, ["ta*", "t*x", "*", "s.ow*"], "boolean")
    got = {}
    for r in se.expand_wildcards(reqs, index.vocabulary).collect():
        got.setdefault(r.request_id, set()).add(r.token)
    assert got[0] == {"tax", "taxi"}
    assert got[1] == {"tax"}
    assert got[2] == {"tax", "cut", "plan", "train", "strike", "delay", "snow", "storm", "taxi"}
    assert 3 not in got


def test_expand_query_sorted_or_raw(spark, index):
    reqs = _requests(spark, ["ta* news", "zz*", "plain words"], "tfidf")
    got = {r.request_id: r.expanded for r in se.expand_query(reqs, index.vocabulary).collect()}
    assert got == {0: "tax taxi news", 1: "zz*", 2: "plain words"}


def test_snippet_rules(spark):
    content = "2025-01-01 00:00:00 | Cat | Head\n\n" + "a" * 100 + " Tax and tax policy " + "b" * 100
    df = spark.createDataFrame([(content, "tax"), (content, "AND ( zebra"), (content, ""), ("no blank line", "line"),
                                (content, "NOT and")],
                               "content string, query string")
    out = [r.s for r in df.select(se.snippet_expr("content", "query").alias("s")).collect()]
    body = content.split("\n\n", 1)[1]
    start = body.lower().find("tax")
    piece = body[start - 80:start + 3 + 80].replace("Tax", "<b>Tax</b>")
    assert out[0] == "[2025-01-01 00:00:00 | Cat | Head]\n\n..." + piece + "..."
    assert out[1] == "[2025-01-01 00:00:00 | Cat | Head]\n\n" + body[:160] + "..."
    assert out[2] == out[1]
    assert out[3] == "[no blank line]\n\nno blank <b>line</b>"
    assert out[4] == out[1]
