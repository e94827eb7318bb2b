"""Wildcard lookup, free ids and candidate counts, against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from datetime import date


from presswork.operators import index as ix
from presswork.operators import requests as rq
from presswork.operators import search as se


def test_wildcards_match_as_a_plain_search(spark, capsys):
    rng = random.Random(3)
    vocabulary = sorted({"".join(rng.choices("abcé_1", k=rng.randint(1, 7))) for _ in range(400)})
    patterns = ["*", "**", "a*", "*b", "a*b", "*abc*", "ab*c1", "é*", "*é_*1*", "abc*abc*a", "a.*", "\\e*", "*bcab", "", *["".join(rng.choices("abcé_1***", k=5)) + "*" for _ in range(60)]]
    patterns = sorted({p for p in patterns if "*" in p})
    voc = spark.createDataFrame([(t,) for t in vocabulary], "token string")
    pats = spark.createDataFrame([(p,) for p in patterns], "pattern string")
    found = se.expand_patterns(pats, voc)
    want = {(p, t) for p in patterns for t in vocabulary if re.fullmatch(re.escape(p).replace(r"\*", r"\w*"), t)}
    assert sorted(map(tuple, found.collect())) == sorted(want)
    found.explain()
    assert capsys.readouterr().out.count("NestedLoop") <= 2  # only for patterns of stars alone


def test_free_ids_lie_between_the_taken_ones(spark):
    rng = random.Random(9)
    queries = [(f"q{i}", rng.randint(0, 6), 12) for i in range(40)] + [("none taken", 5, 3), ("all taken", 5, 12), ("no documents", 5, 0)]
    taken = {q: rng.sample(range(n), rng.randint(0, n)) for q, _, n in queries[:40]} | {"all taken": range(12)}
    got = defaultdict(list)
    free = se.first_free_ids(spark.createDataFrame([(q, i) for q, ids in taken.items() for i in ids] + [("other", 0)], "query string, doc_id bigint"),
                             spark.createDataFrame(queries, "query string, k int, n bigint"))
    for r in free.collect():
        got[r.query].append(r.doc_id)
    for q, k, n in queries:
        assert sorted(got[q]) == [i for i in range(n) if i not in set(taken.get(q, ()))][:k], q


def small_index(spark) -> ix.SearchIndex:
    texts = ["taxes rise again", "tax cut and tax rise", "the markets fall", "falling taxes", ""]
    docs = spark.createDataFrame([(i, f"u{i}", "h", t) for i, t in enumerate(texts)], "doc_id bigint, url string, headline string, content string")
    vectors = spark.createDataFrame([(i, f"u{i}", "m", None, [1.0]) for i in range(3)], "vector_id bigint, url string, model string, made_at timestamp, embedding array<float>")
    return ix.build_index(docs, vectors, "m")


def test_candidates_are_the_index_rows_of_a_request(spark):
    idx = small_index(spark)
    reqs = spark.createDataFrame([
        (1, "tax rise", None), (2, "tax tax", "tfidf"), (3, "unknown", "Boolean"), (4, "tax AND NOT fall", "boolean"), (5, "tax* OR taxes", "boolean"),
        (6, "tax rise", "boolean"), (7, "tax", "semantic"), (8, "tax", "semantic"), (9, "", None), (10, "ri*", None)], "request_id bigint, query string, mode string")
    vectors = spark.createDataFrame([(7, [1.0]), (1, [1.0])], "request_id bigint, embedding array<float>")
    got = {r.request_id: (r.route, r.candidates) for r in se.candidate_rows(reqs, idx, vectors).collect()}
    # "tax" and "taxes" share a stem held by three documents, "fall" and "falling" one held by two, "rise" is in two, "tax rise" in two.
    assert got == {1: ("tfidf", 7), 2: ("tfidf", 3), 3: ("tfidf", 0), 4: ("boolean", 5), 5: ("boolean", 3), 6: ("boolean", 0),
                   7: ("semantic", 3), 8: ("semantic", 0), 9: ("tfidf", 0), 10: ("tfidf", 2)}
    terms = se.query_terms(reqs.filter("request_id = 1"), idx)
    assert idx.weights.join(terms, "term").count() == 7


def test_summary_percentile_is_exact(spark):
    rng = random.Random(4)
    rows = [(date(2025, 10, 1 + i % 3), "tfidf", rng.choice([0, 1, 2, 50, 900])) for i in range(200)] + [(date(2025, 10, 9), "boolean", 7)]
    got = {(r.day, r.route): tuple(r)[2:] for r in rq.candidate_summary(spark.createDataFrame(rows, "day date, route string, candidates bigint")).collect()}
    for key in {r[:2] for r in rows}:
        own = sorted(r[2] for r in rows if r[:2] == key)
        requests, total, mean, p95, most = got[key]
        assert (requests, total, p95, most) == (len(own), sum(own), own[math.ceil(0.95 * len(own) - 1e-9) - 1], own[-1]) and abs(mean - total / requests) < 1e-9


def test_boolean_not_takes_the_first_free_documents(spark):
    idx = small_index(spark)
    reqs = spark.createDataFrame([(1, "NOT tax", 2), (2, "NOT unknown", 3), (3, "NOT tax AND fall", 5), (4, "tax OR NOT fall", 9)], "request_id bigint, query string, top_k int")
    got = defaultdict(list)
    for r in se.boolean_search(reqs, idx).orderBy("rank").collect():
        got[r.request_id].append(r.doc_id)
    assert got == {1: [2, 4], 2: [0, 1, 2], 3: [2], 4: [0, 1, 3, 4]}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_words_equal_a_full_comparison(spark):
    rng = random.Random(6)
    vocabulary = {"".join(rng.choices("abé", k=rng.randint(1, 9))): rng.randint(1, 4) for _ in range(250)}
    words = sorted({"".join(rng.choices("abéx", k=rng.randint(1, 10))) for _ in range(250)} | {"x", "zzzzzz", "a" * 40})
    got = {r.word: tuple(r)[1:] for r in se.closest_words(spark.createDataFrame([(w,) for w in words], "word string"),
                                                          spark.createDataFrame(list(vocabulary.items()), "token string, df bigint")).collect()}
    want = {}
    for w in words:
        best = min((edits(w, t), -df, t) for t, df in vocabulary.items())
        if best[0] <= (1 if len(w) <= 5 else 2):
            want[w] = (best[2], best[0], -best[1])
    assert got == want and len(want) < len(words)


def test_only_words_unknown_to_the_corpus_get_a_suggestion(spark):
    reqs = spark.createDataFrame([(1, "Rize taxes"), (2, "rize, rize qqqqqq"), (3, "taxi* market"), (4, "")], "request_id bigint, query string")
    got = {r.word: tuple(r)[1:] for r in se.suggest_spellings(reqs, small_index(spark)).collect()}
    assert got == {"qqqqqq": (1, None, None, None), "rize": (2, "rise", 1, 2)}


def test_modes_are_compared_over_all_requests(spark):
    hits = [(1, "boolean", 1, 10), (1, "boolean", 2, 11), (1, "tfidf", 1, 10), (1, "tfidf", 2, 12), (2, "tfidf", 1, 5), (3, "semantic", 1, 7), (3, "tfidf", 1, 8)]
    reqs = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "request_id bigint")
    frame = spark.createDataFrame(hits, "request_id bigint, mode string, rank int, doc_id bigint")
    got = {(r.mode_a, r.mode_b): tuple(r)[2:] for r in se.compare_modes(reqs, frame).collect()}
    assert got == {("boolean", "semantic"): (4, 0, 1, 1, 2, 0, None), ("boolean", "tfidf"): (4, 1, 0, 2, 1, 1, 1 / 3), ("semantic", "tfidf"): (4, 1, 0, 2, 1, 0, 0.0)}
    assert [r.requests for r in se.compare_modes(reqs.limit(0), frame.limit(0)).collect()] == [0, 0, 0]
