"""Property tests: column expressions agree with plain-Python statements of the same rules."""

from __future__ import annotations

import re
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from presswork.operators import search as se

OPERATORS = {"AND", "OR", "NOT", "and", "or", "not"}


def snippet_rule(content: str, query: str, window: int = 80) -> str:
    """The keyword-in-context rules, written out in Python."""
    header, sep, rest = content.partition("\n\n")
    body = rest if sep else content
    words = [w for w in query.split() if w not in OPERATORS]
    word = words[0] if words else query
    m = re.search(re.escape(word), body, re.IGNORECASE) if word else None
    if not m:
        return f"[{header}]\n\n{body[:2 * window]}..."
    s0, e0 = max(0, m.start() - window), min(len(body), m.end() + window)
    spelled = body[m.start():m.end()]
    piece = body[s0:e0].replace(spelled, f"<b>{spelled}</b>")
    return f"[{header}]\n\n{'...' if s0 > 0 else ''}{piece}{'...' if e0 < len(body) else ''}"


def gibberish_rule(term: str):
    """The gibberish rules, written out in Python."""
    if term == "":
        return None
    punct = sum(1 for c in term if c in string.punctuation)
    run = re.search(r"[^\W0-9aeiouyAEIOUY]{4,}", term) is not None
    if punct / len(term) > 0.3 or run:
        return "pet" if punct > 0 else "acronym"
    return None


ALPHABET = "abcdeTAXtax äÄöÖéÉ åÅ.,!?*()_-0123456789\n"
words = st.text(alphabet=ALPHABET, min_size=0, max_size=12)
bodies = st.lists(st.sampled_from(["tax", "Tax", "TAX", "tåx", "Åland", "ö", "and", "NOT", "x" * 30, "\n", ",", "  "]),
                  min_size=0, max_size=60).map(" ".join)


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(words, bodies, st.sampled_from(["", "tax", "TAX and", "NOT Åland", "( tax", "and or",
                                                          "ö", "x*", "  "])), min_size=5, max_size=5))
def test_snippets_follow_the_rules(spark, cases):
    rows = [(f"{h}\n\n{b}" if i % 2 else h + b, q) for i, (h, b, q) in enumerate(cases)]
    df = spark.createDataFrame(rows, "content string, query string")
    got = [r.s for r in df.select(se.snippet_expr("content", "query").alias("s")).collect()]
    staged = [r.snippet for r in se.with_snippet(df).collect()]
    want = [snippet_rule(c, q) for c, q in rows]
    assert got == want and staged == want
