"""Cutting repeated byte strings, against a plain search for every string."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest

from presswork.llm import suffix_family


def made_text(rng: random.Random, n: int) -> str:
    return "".join(rng.choices(string.ascii_lowercase + " é\n", k=n))


def plainly_cut(texts: dict[int, str | None], match: int) -> dict[int, tuple[bytes, int]]:
    """(kept bytes, spans) of every document."""
    seen: set[bytes] = set()
    out = {}
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        own = [text[i:i + match] for i in range(len(text) - match + 1)]
        gone = {j for i, s in enumerate(own) if s in seen for j in range(i, i + match)}
        out[doc_id] = bytes(b for i, b in enumerate(text) if i not in gone), len([i for i in gone if i - 1 not in gone])
        seen.update(own)
    return out


@pytest.mark.parametrize("match", [50, 33])
def test_cuts_equal_a_plain_search(documents, clashing, match):
    rng = random.Random(match)
    shared = [made_text(rng, n) for n in (49, 50, 51, 90, 400)]
    texts: dict[int, str | None] = {i: "".join(rng.choice([made_text(rng, rng.randint(0, 90)), *shared, shared[4][100:170]]) for _ in range(6)) for i in range(60)}
    texts |= {70: None, 71: "", 72: "short", 73: "short", 74: "a" * 300, 75: "b" + "a" * 80, 76: texts[5], 77: texts[5][:120], 78: "\0" * 60, 79: "x" + "\0" * 55,
              80: shared[1][:25], 81: shared[1][25:]}  # the last two hold a string only together
    got = suffix_family.cut_repeats(clashing(documents(texts)).repartition(3), match, batches=5).collect()
    assert {r.doc_id: (bytes(r.kept), len(r.lengths)) for r in got} == plainly_cut(texts, match)
    for r in got:
        text = (texts[r.doc_id] or "").encode()
        cut = [text[s:s + n] for s, n in zip(r.starts, r.lengths)]
        assert r.n_bytes == len(text) == len(r.kept) + sum(map(len, cut)) and all(len(c) >= match for c in cut)


def test_repeated_rows_and_empty_tables(documents):
    text = made_text(random.Random(1), 200)
    got = suffix_family.cut_repeats(documents([(4, text), (4, text), (9, text), (None, text)])).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in got) == [(4, len(text.encode())), (4, len(text.encode())), (9, 0)]
    assert suffix_family.cut_repeats(documents({})).count() == 0


def test_a_family_merges_equal_levels_and_knows_the_first_document():
    family = suffix_family.SuffixFamily()
    rng = np.random.default_rng(2)
    first: dict[bytes, int] = {}
    for batch in range(11):
        suffixes, ids = rng.integers(0, 60, 40).astype("S50"), batch * 100 + np.arange(40)
        for s, i in zip(suffixes.tolist(), ids.tolist()):
            first.setdefault(s, i)
        assert family.add(suffixes, ids).tolist() == [first[s] for s in suffixes.tolist()]
        assert sum(size for size, *_ in family.levels) == batch + 1 and len(family.levels) <= 5
