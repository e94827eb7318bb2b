"""Vector codes and conversation tries, against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from presswork.llm import prefix_trie, vector_codes

VECTORS = "vec_id bigint, embedding array<float>, label int"
TURNS = "conv_id bigint, turn bigint, role string, text string"


# ---------------------------------------------------------------- vector codes

def plain_codes(rows, parts: int, entries: int, rounds: int):
    """The same codes with every distance computed."""
    rows = sorted(rows, key=lambda r: r[0])
    x = np.floor(np.array([r[1] for r in rows], dtype=np.float32).astype(float) * 4096).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def nearest():
        apart = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = nearest()
        for p, k in itertools.product(range(parts), range(books.shape[1])):
            own = codes[:, p] == k
            if own.any():
                books[p, k] = x[own, p].sum(axis=0) // own.sum()
    codes, error = nearest()
    return books, {r[0]: ("".join(f"{c:02x}" for c in code), int(e)) for r, code, e in zip(rows, codes, error)}


def test_codes_equal_those_from_all_distances(spark):
    rng = np.random.default_rng(4)
    middles = rng.normal(0, 1, (5, 16))
    rows = [(i, [round(float(v), 1) for v in middles[i % 5] + rng.normal(0, 0.2, 16)], i % 3) for i in range(300)]  # rounded, so distances tie
    rows += [(300 + i, rows[0][1], None) for i in range(40)]
    odd = [(900, None, 1), (901, [float("nan")] * 16, 1), (902, [None] + [0.0] * 15, 1), (903, [float("inf")] * 16, 1), (None, [0.0] * 16, 1), (904, [1.0], 1)]
    frame = spark.createDataFrame(rows + odd, VECTORS).selectExpr("*", "'x' as code", "1 as error", "2 as numbers").repartition(3)
    coded, books = vector_codes.encode(frame, parts=4, entries=8, rounds=3)
    want_books, want = plain_codes(rows, 4, 8, 3)
    assert (books == want_books).all()
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want


def test_any_earlier_choice_gives_the_nearest_entries():
    rng = np.random.default_rng(6)
    parts, entries = rng.integers(-30, 30, (2000, 2)), rng.integers(-30, 30, (16, 2))
    entries[9] = entries[3]
    apart = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    for codes in (np.zeros(2000, np.int64), rng.integers(0, 16, 2000), apart.argmin(axis=1)):
        best, least = vector_codes.nearest_entries(parts, entries, codes)
        assert (best == apart.argmin(axis=1)).all() and (least == apart.min(axis=1)).all()


def test_few_repeated_and_unusable_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 1.0], None), (1, [0.5, 1.0], None), (2, [-0.5, 0.0], 7)], VECTORS)
    coded, books = vector_codes.encode(few, parts=2, entries=16, rounds=2)
    assert books.shape == (2, 3, 1) and sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == [(1, "0000", 0), (1, "0000", 0), (2, "0202", 0)]
    assert vector_codes.encode(few.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.encode(few, parts=8)


# ---------------------------------------------------------------- conversation tries

def plain_trie(turns, conv_ids) -> list[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own[c])) for c in {*own, *conv_ids}}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in sorted(paths.items()):
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, of in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(of) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted((m[0], len(p), m[0] if not p else members[p[:-1]][0], len(m), children.get(p, 0), leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, ends.get(p, []))).encode()).hexdigest()) for p, m in members.items())


def test_trie_equals_brute_force(spark):
    rng = random.Random(2)
    turns = [(c, t, rng.choice(["user", "bot", None]), rng.choice(["a", "é", "", None])) for c in range(90) for t in range(rng.randint(0, 5))]  # made up
    turns += [(200 + c, t, "user", f"long {t}") for c in range(2) for t in range(40)]
    turns += [(300, None, "user", "first"), (300, 5, "user", "b"), (300, 5, "user", "b"), (None, 1, "user", "lost")]
    conv_ids = [*range(90), 400]
    rng.shuffle(turns)
    frame = spark.createDataFrame(turns, TURNS).selectExpr("*", "'x' as node", "1 as place", "2 as depth")
    got = prefix_trie.build(frame, spark.createDataFrame([(c,) for c in conv_ids], "conv_id bigint")).collect()
    assert [r.parent_conv_id for r in got if r.depth == 0] == [None]
    assert sorted((r[0], r[1], r[0] if r[2] is None else r[2], *r[3:]) for r in map(tuple, got)) == plain_trie(turns, conv_ids)


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie.build(spark.createDataFrame([], TURNS)).count() == 0


def test_a_list_is_ranked_in_few_rounds(spark):
    order = random.Random(1).sample(range(500), 500)
    links = [(bytes([a // 256, a % 256]), bytes([b // 256, b % 256])) for a, b in zip(order, order[1:])] + [(bytes([order[-1] // 256, order[-1] % 256]), None)]
    got = {r.arc[0] * 256 + r.arc[1]: r.after for r in prefix_trie.rank_list(spark.createDataFrame(links, "arc binary, next binary")).collect()}
    assert got == {a: 499 - i for i, a in enumerate(order)}
