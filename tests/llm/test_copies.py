"""Exact copies, near copies and repeated passages, against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import string

import numpy as np
import pytest
import xxhash

from presswork.llm import exact_dedup, paragraphs, simhash
from presswork.llm.shingles import shingle_hashes, shingle_set, word_hashes, words
from presswork.session import scratch_path


def made_text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))) for _ in range(n))


def index(spark, buckets=3):
    return exact_dedup.DigestIndex(spark, scratch_path(spark, "test-index"), buckets)


# ---------------------------------------------------------------- exact copies

def test_largest_id_of_equal_texts_stays(spark, documents):
    texts = {1: "One Text", 2: "one text", 3: "ÉCOLE", 4: "école", 5: None, 6: "", 7: "one  text", 9: "ONE TEXT"}
    got = {r.doc_id: r for r in exact_dedup.deduplicate(documents(texts), index(spark)).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        1: (9, 3, False), 2: (9, 3, False), 9: (9, 3, True), 3: (3, 1, True), 4: (4, 1, True),
        5: (6, 2, False), 6: (6, 2, True), 7: (7, 1, True)}
    # Only A-Z are folded, so the accented capital keeps its own digest.
    assert got[3].text_sha256 == hashlib.sha256("École".encode()).hexdigest()
    assert got[5].text_sha256 == hashlib.sha256(b"").hexdigest()


def test_index_remembers_earlier_batches(spark, documents):
    path = scratch_path(spark, "test-index")
    first = exact_dedup.DigestIndex(spark, path, 4)
    exact_dedup.deduplicate(documents({1: "a", 2: "b"}), first).collect()
    spark.sql(f"DROP TABLE {first.table}")  # as in a new session: the files stay, the catalog entry doesn't
    again = exact_dedup.DigestIndex(spark, path, 4)
    batch = documents({5: "A", 6: "c", 7: "c"})
    for _ in range(2):  # the second time is a replay
        got = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(batch, again).collect()}
        assert got == {5: (1, False), 6: (7, False), 7: (7, True)}
        assert again.rows().count() == 3


@pytest.mark.parametrize("partitions", ["3", "5"])
def test_a_reopened_index_keeps_its_buckets(spark, documents, partitions):
    path = scratch_path(spark, "test-index")
    batch = documents({i: f"text {i % 40}" for i in range(80)})
    first = exact_dedup.DigestIndex(spark, path)
    want = sorted(map(tuple, exact_dedup.deduplicate(batch, first).collect()))
    spark.sql(f"DROP TABLE {first.table}")  # as in a new session
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        again = exact_dedup.DigestIndex(spark, path)
        assert sorted(map(tuple, exact_dedup.deduplicate(batch, again).collect())) == want
        assert again.rows().count() == again.rows().select("digest").distinct().count() == 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_different_texts_of_one_id_stay_or_go_by_themselves(spark, documents):
    docs = documents([(1, "a"), (1, "b"), (1, "B"), (2, "a"), (3, "c"), (4, None)])
    left = exact_dedup.without_copies(docs, index(spark)).collect()
    assert sorted((r.doc_id, (r.text or "").lower()) for r in left) == [(1, "b"), (2, "a"), (3, "c"), (4, "")]


def test_new_digests_are_found_by_a_sort_merge_anti_join(spark, documents, capsys):
    known = index(spark)
    groups = exact_dedup.texts(documents({1: "a"})).selectExpr("unhex(sha2(text, 256)) as digest", "doc_id as keep_id")
    groups.join(known.rows().hint("merge"), "digest", "left_anti").explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "LeftAnti" in plan


def test_repeated_rows_and_empty_tables(spark, documents, clashing):
    docs = clashing(documents([(1, "a"), (1, "a"), (2, "b"), (None, "c")]))
    left = exact_dedup.without_copies(docs, index(spark))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2]
    assert exact_dedup.without_copies(documents({}), index(spark)).count() == 0


# ---------------------------------------------------------------- near copies

def plain_fingerprint(text: str, k: int = 3) -> int:
    """The fingerprint by its definition, one bit at a time."""
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\v\f\r":
        folded = folded.replace(c, " ")
    found = [w for w in folded.split(" ") if w]
    shingles = [" ".join(found[i:i + k]) for i in range(len(found) - k + 1)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids: list[int], links) -> dict[int, int]:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("text", ["", "one", "Two Words", "a b c", "a b c a b c a b c", "É\x1cé\xa0x y z \tÄ b", "x " * 500])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text, 3) == plain_fingerprint(text)


def test_near_copies_equal_brute_force(documents, clashing):
    rng = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE"}
    for i in range(5, 200, 5):
        found = made_text(rng, 150).split()
        for j in range(5):
            texts[i + j] = " ".join(found)
            found[rng.randrange(len(found))] = "changed"
    got = {r.doc_id: r for r in simhash.near_duplicates(clashing(documents(texts))).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t in texts.items()}
    want = components(list(texts), [(a, b) for a, b in itertools.combinations(texts, 2) if (prints[a] ^ prints[b]).bit_count() <= 3])
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert simhash.near_duplicates(documents({})).count() == 0


def test_tree_search_misses_no_pair():
    """Many random fingerprints with a tight group among them, over all shards of both trees."""
    rng = np.random.default_rng(3)
    points = rng.integers(0, 1 << 63, 6000, dtype=np.uint64)
    group = points[0] ^ np.array([sum(1 << int(b) for b in rng.choice(12, 4)) for _ in range(2500)], dtype=np.uint64)
    near = points[:1500] ^ np.uint64(1 << 60 | 1 << 31 | 1)
    points = rng.permutation(np.unique(np.concatenate([points, group, near])))
    links = []
    for mask in simhash.HALVES:
        tree = simhash.fit_tree(points[:2000], mask, 1, 100)
        rows, shard = simhash.shards_of(points, tree, mask, 1)
        assert shard.max() > 8
        for s in np.unique(shard):
            own = rows[shard == s]
            links += zip(own.tolist(), own[simhash.linked(points[own], mask, 3)].tolist())
    a, b = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 3, 1))
    every = list(range(len(points)))
    assert components(every, links) == components(every, list(zip(a.tolist(), b.tolist())))


# ---------------------------------------------------------------- repeated passages

def plain_passages(text: str, least: int) -> list[str]:
    lines = [x for x in text.split("\n") if x]
    out = []
    for i, line in enumerate(lines):
        for j in range(i, len(lines)):
            run = lines[i:j + 1]
            if j > i and (len(words(lines[j])) >= least or not words(line)):
                break
            if sum(len(words(x)) for x in run) >= least:
                out.append("\n".join(run))
                break
        places = [m.span() for m in re.finditer(r"\w+", line)]
        hashes = shingle_hashes(word_hashes(words(line)), 5).tolist()[:max(len(places) - least + 1, 0)]
        if len(places) > least:
            n = min(25, len(hashes))
            starts = {min(range(k, k + n), key=hashes.__getitem__) for k in range(len(hashes) - n + 1)}
            out += [line[places[k][0]:places[k + least - 1][1]] for k in starts]
    return out


def test_repeated_passages_equal_brute_force(documents, clashing):
    rng = random.Random(8)
    shared = made_text(rng, 70)
    short = [made_text(rng, 18) for _ in range(3)]
    texts: dict[int, str | None] = {i: "\n".join(made_text(rng, rng.choice([5, 30, 60])) for _ in range(4)) for i in range(30)}
    for i in (3, 9, 14):
        texts[i] += "\n" + " ".join(w if rng.random() > 0.02 else "other" for w in shared.split()) + "\n" + made_text(rng, 9)
    for i in (4, 20):
        texts[i] = made_text(rng, 12) + "\n" + "\n".join(short) + "\n" + made_text(rng, 80)
    texts |= {40: None, 41: "", 42: "few words", 43: "few words", 44: texts[7] + "\n" + texts[7]}
    got = paragraphs.repeated_passages(clashing(documents(texts))).collect()

    every = [(i, p) for i, t in texts.items() for p in plain_passages(t or "", 50)]
    sets = [shingle_set(words(p), 5) for _, p in every]
    links = [(a, b) for a, b in itertools.combinations(range(len(every)), 2)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and (every[a][0] != every[b][0] or sets[a] == sets[b])]
    label = components(list(range(len(every))), links)
    groups: dict[int, set[int]] = {}
    for k, c in label.items():
        groups.setdefault(c, set()).add(every[k][0])
    want = sorted((every[k][0], every[k][1], min(groups[c]), every[k][0] != min(groups[c])) for k, c in label.items() if len(groups[c]) > 1)
    assert sorted((r.doc_id, texts[r.doc_id][r.start:r.start + r.length], r.keep_id, r.removed) for r in got) == want
    assert {r.doc_id for r in got} == {3, 9, 14, 4, 20, 7, 44}


def test_a_part_repeated_inside_long_lines_is_found(documents):
    rng = random.Random(12)
    shared = made_text(rng, 90)
    texts = {i: made_text(rng, 400 + 30 * i) for i in range(6)}
    for i in (1, 4):
        texts[i] = f"{made_text(rng, 150 * i)} İİ {shared.upper() if i == 4 else shared} {made_text(rng, 300)}"
    got = paragraphs.repeated_passages(documents(texts)).collect()
    assert {(r.doc_id, r.keep_id, r.removed) for r in got} == {(1, 1, False), (4, 1, True)}
    found = {i: {texts[i][r.start:r.start + r.length].lower() for r in got if r.doc_id == i} for i in (1, 4)}
    assert any(p in shared.lower() and len(words(p)) == 50 for p in found[1] & found[4])


def test_many_variants_of_one_template_are_linked(documents):
    """Most pairs of these passages are just not alike, so one comparison a band would leave many links out."""
    rng = random.Random(21)
    template = made_text(rng, 50).split()
    texts = {i: " ".join(w if rng.random() > 0.028 else f"other{rng.randrange(10**6)}" for w in template) for i in range(500)}
    sets = {i: shingle_set(words(t), 5) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(texts, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    label = components(list(texts), links)
    want = {i for i, c in label.items() if i != c}
    got = {r.doc_id for r in paragraphs.repeated_passages(documents(texts)).collect() if r.removed}
    assert got == want


def test_bands_reach_the_recall_they_are_tuned_for():
    """The bands of similar sets always share as many hashes as are asked for, whatever differs."""
    rng = np.random.default_rng(5)
    for similarity in (0.5, 0.8, 0.95):
        for _ in range(2000):
            n, m, both = rng.integers(1, 90), rng.integers(1, 90), rng.integers(1, 90)
            if both > min(n, m) or both < similarity * (n + m - both):
                continue
            values = rng.permutation(1000)
            a, b = np.sort(values[:n]), np.sort(np.append(values[:both], values[n:n + m - both]))
            (common_a, size_a), (common_b, size_b) = (paragraphs.band_sizes(np.array(k), similarity) for k in (n, m))
            assert len(np.intersect1d(a[:size_a], b[:size_b])) >= max(common_a, common_b)
            assert len(np.intersect1d(a[:size_a - common_a + 1], b[:size_b - common_b + 1]))
    assert paragraphs.repeated_passages.__defaults__ == (50, 5, 0.8)
