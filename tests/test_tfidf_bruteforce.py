"""TF-IDF search over the request log against a plain-Python scorer on the same index."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import regex

from presswork.functions.stemmer import stem
from presswork.plans import search_jobs

WORD = regex.compile(r"[\p{L}\p{N}_]+")


def test_tfidf_matches_python_scorer(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    idx = search_jobs.search_index(spark, base)
    idf = {r.term: r.idf for r in idx.idf.collect()}
    doc_w = defaultdict(dict)
    for r in idx.weights.collect():
        doc_w[r.term][r.doc_id] = r.weight
    expanded = {r.request_id: r.expanded for r in search_jobs.expand_query(spark, base).collect()}
    top = {r.request_id: r.top_k for r in search_jobs._requests(spark, base).collect()}
    want = {}
    for rid, text in expanded.items():
        stems = [stem(t) for t in WORD.findall(text.lower())]
        grams = Counter()
        for i in range(len(stems)):
            for n in (1, 2, 3):
                if i + n <= len(stems):
                    grams[" ".join(stems[i:i + n])] += 1
        raw = {g: (1 + math.log(c)) * idf[g] for g, c in grams.items() if g in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        scores = defaultdict(float)
        for g, v in raw.items():
            for d, w in doc_w[g].items():
                scores[d] += v / norm * w
        ranked = sorted(((round(s, 6), d) for d, s in scores.items() if round(s, 6) > 0), key=lambda x: (-x[0], x[1]))
        for rank, (s, d) in enumerate(ranked[:top[rid]], 1):
            want[(rid, rank)] = (d, s)
    got = {(r.request_id, r.rank): (r.doc_id, r.score) for r in search_jobs.tfidf_search(spark, base).collect()}
    assert set(got) == set(want)
    mismatched = [k for k in want if got[k][0] != want[k][0] or abs(got[k][1] - want[k][1]) > 2e-6]
    assert not mismatched, mismatched[:5]
