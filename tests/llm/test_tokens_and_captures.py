"""Packing, the token store, archive revisits and the whole pipeline."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from presswork.llm import packing, revisits, token_store
from presswork.llm.tokens import encoder
from presswork.session import scratch_path

ODD_TEXTS = {1: None, 2: "", 3: " \n", 4: "It's we'LL x_y a²b 3¾ l'été", 5: "ŒUVRE Straße İstanbul Σας", 6: "<|endoftext|> hi",
             7: "a\xa0b\x1cc\x85d “quotes” — 漢字 🙂", 8: "word " * 9000, 10: "é ﬁn"}


def library_ids(tokenizer: str, text: str | None, end: int) -> np.ndarray:
    return np.array([*Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, end], dtype="<u4")


def test_words_are_encoded_as_by_the_library(tokenizer):
    library = Tokenizer.from_file(tokenizer)
    texts = [t or "" for t in ODD_TEXTS.values()] + [f"ab{c}de {c}{c} {c.upper()}1" for c in map(chr, [*range(32, 127), *range(161, 592)])]
    for text in texts:
        assert encoder(tokenizer).encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes(), text


def test_a_tokenizer_with_other_rules_gets_whole_texts(tokenizer):
    other = os.path.join(os.path.dirname(tokenizer), "byte_bpe_50k.json")
    library = Tokenizer.from_file(other)
    assert encoder(tokenizer).words is not None and encoder(other).words is None
    for text in ("Two  words.", "it's 12", "É\n\nx"):
        assert encoder(other).encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


# ---------------------------------------------------------------- packing

def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    gaps: list[int] = []
    for n in sorted(lengths, reverse=True):
        fit = [g for g in gaps if g >= n]
        if fit:
            gaps.remove(min(fit))
        gaps.append((min(fit) if fit else capacity) - n)
    return len(gaps)


@pytest.mark.parametrize("capacity,count", [(10, 400), (64, 900), (4096, 700), (7, 1), (5, 0)])
def test_runs_are_placed_as_by_plain_best_fit(capacity, count):
    rng = random.Random(capacity)
    lengths = sorted((min(capacity, int(rng.lognormvariate(np.log(capacity) - 1.5, 1)) + 1) for _ in range(count)), reverse=True)
    runs = packing.best_fit(Counter(lengths), capacity)
    used: dict[int, list[tuple[int, int]]] = {}
    for position, length in enumerate(lengths):
        first, size, each, sequence, offset = runs[np.searchsorted(runs[:, 0], position, side="right") - 1]
        assert size == length
        nth = position - first
        used.setdefault(int(sequence + nth // each), []).append((int(offset + nth % each * length), length))
    for places in used.values():
        places.sort()
        assert [p for p, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= capacity
    assert len(used) == best_fit_decreasing(lengths, capacity)


def test_packed_documents_can_be_put_together_again(documents, clashing, tokenizer):
    rows = packing.pack(clashing(documents(ODD_TEXTS)), tokenizer).collect()
    sequences: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 4096
    for doc_id, text in ODD_TEXTS.items():
        ids = library_ids(tokenizer, text, 1)
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(range(0, len(ids), 4096))
        assert [(r.length, r.ids_crc32) for r in pieces] == [(len(p), zlib.crc32(p.tobytes())) for p in (ids[r.start:r.start + 4096] for r in pieces)]
    assert packing.pack(documents({}), tokenizer).count() == 0


# ---------------------------------------------------------------- token store

@pytest.mark.parametrize("more", [0, 300])
def test_token_store_round_trip(spark, documents, clashing, tokenizer, more):
    rng = random.Random(2)
    texts = ODD_TEXTS | {1000 + i: " ".join(rng.choices(["some", "common", "words", "here", "again"], k=rng.randint(1, 90))) for i in range(more)}
    path = scratch_path(spark, "test-tokens")
    token_store.write_tokens(clashing(documents(texts)), path, tokenizer)
    got = {r.doc_id: r for r in token_store.read_tokens(spark, path).collect()}
    before = 0
    for doc_id, text in sorted(texts.items()):
        ids = library_ids(tokenizer, text, 2)
        assert (got[doc_id].start, got[doc_id].n_tokens, bytes(got[doc_id].ids)) == (before, len(ids), ids.tobytes())
        before += len(ids)
    assert spark.read.parquet(f"{path}/dictionary").first().dictionary or not more
    assert [r.doc_id for r in token_store.read_tokens(spark, path, [4, 77]).collect()] == [4]


def test_empty_token_store(spark, documents, tokenizer):
    path = scratch_path(spark, "test-tokens")
    token_store.write_tokens(documents({}), path, tokenizer)
    assert token_store.read_tokens(spark, path).count() == 0


# ---------------------------------------------------------------- revisits

def capture(i, url, at, headers, kind="revisit", status=304):
    return i, url, f"2024-01-01 {at}", kind, status, headers


# Made-up captures of an archive.
CAPTURES = [
    capture(1, "http://Site.example:80", "01:00:00", {"ETag": '"a"', "Content-Length": "9", "X": "old"}, "response", 200),
    capture(2, "http://site.example/#top", "02:00:00", {"etag": 'W/"a"', "content-length": "0", "x": "new", "ETAG": '"a"'}),
    capture(3, "http://site.example/", "03:00:00", {"etag": '"b"'}),
    capture(4, "http://site.example/", "03:30:00", {}, "response", 404),
    capture(5, "http://site.example/", "04:00:00", {"Last-Modified": "Mon"}, "response", 200),
    capture(6, "http://site.example/", "04:00:00", {"last-modified": "Mon", "etag": '"a"'}),
    capture(7, "http://site.example/", "05:00:00", None),
    capture(8, "http://site.example/", "00:30:00", {"etag": '"a"'}),
    capture(9, "http://site.example/other", "09:00:00", {"etag": '"a"'}),
    capture(10, "not a url ", "09:00:00", {}, "response", 200),
    capture(11, "not a url", "09:30:00", {}),
    capture(12, None, "09:00:00", {}),
]
TYPES = "record_id bigint, url string, fetched_at string, record_type string, status int, headers map<string,string>"


def test_revisits_take_the_latest_earlier_response(spark):
    got = {r.record_id: r for r in revisits.resolve(spark.createDataFrame(CAPTURES, TYPES).withColumn("extra", revisits.F.lit(1))).collect()}
    assert {i: (r.response_id, r.outcome) for i, r in got.items()} == {
        2: (1, "matched"), 3: (None, "changed"), 6: (5, "matched"), 7: (5, "unverified"), 8: (None, "missing"), 9: (None, "missing"), 11: (10, "unverified")}
    assert got[2].headers == {"content-length": "9", "etag": got[2].headers["etag"], "x": "new"}
    assert got[2].url == "http://site.example/" and got[3].headers is None
    assert revisits.resolve(spark.createDataFrame([], TYPES)).count() == 0


def test_revisits_of_one_url_over_many_ranges(spark):
    rng = random.Random(3)
    rows = [capture(i, f"http://h/{0 if rng.random() < 0.7 else rng.randrange(9)}", f"{i // 3600:02}:{i // 60 % 60:02}:{i % 60:02}", {},
                    *(("response", 200) if rng.random() < 0.01 else ("revisit", 304))) for i in range(3000)]
    latest: dict[str, int] = {}
    want = {}
    for i, url, _, kind, *_ in rows:
        if kind == "response":
            latest[url] = i
        else:
            want[i] = latest.get(url)
    assert {r.record_id: r.response_id for r in revisits.resolve(spark.createDataFrame(rows, TYPES)).collect()} == want


# ---------------------------------------------------------------- pipeline

def test_every_stage_does_its_part(spark, documents, tokenizer, tmp_path):
    rng = random.Random(7)
    fresh = lambda n=120: " ".join(rng.choices([a + b + c for a in "bdgk" for b in "aeiou" for c in ("", "n", "st", "ra")], k=n))
    item, near = fresh(30), fresh(300)
    texts = {i: fresh() for i in range(40)} | {50: None, 51: "123", 52: "", 60: "Same text here", 61: "same text here", 62: "same text here",
                                               70: near, 71: near + " end", 80: fresh() + " " + item + " " + fresh()}
    docs = documents(list(texts.items()) + [(5, texts[5])])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r.doc_id for r in docs.collect()))
    gone = [set(a) - set(b) for a, b in zip([[*texts], *left], left)]
    assert gone == [{50, 51, 52}, {60, 61}, {71}, {80}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(left[-1])


def test_pipeline_on_an_empty_table(spark, documents, tokenizer, tmp_path):
    documents({}).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
