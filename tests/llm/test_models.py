"""Learned operators, on held-out rows, and the benchmark search against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from presswork.llm import decontaminate, language, lm_scores, quality
from presswork.llm.shingles import shingle_set, words

# Letters of three invented languages.
SYLLABLES = {"aa": ["ka", "mo", "tu", "ri"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ço", "ão", "lh", "que"]}


def made(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(1)
    rows = [(i, made(rng, lang, rng.randint(20, 80)), lang) for i, lang in enumerate(random.Random(2).choices(list(SYLLABLES), k=240))]
    return spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34", "bb"), (902, "no label", None)], "doc_id bigint, text string, lang string")


def test_languages_of_held_out_documents(spark, documents, languages, clashing):
    model = language.train(languages.filter("doc_id % 4 != 2"), per_language=50)
    assert set(model.languages) == set(SYLLABLES)
    got = {r.doc_id: r for r in language.identify(languages, model).collect()}
    truth = {r.doc_id: r.lang for r in languages.filter("doc_id < 900 and doc_id % 4 = 2").collect()}
    assert all(got[i].lang_pred == lang and got[i].accepted and 0 <= got[i].score <= 1 for i, lang in truth.items())
    odd = {1: None, 2: "", 3: "123 !?", 4: "ka", 5: made(random.Random(3), "bb", 30_000), 6: "漢字仮名" * 30}
    got = {r.doc_id: r for r in language.identify(clashing(documents(odd)), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 5)] == ["und", "und", "und", "bb"]
    assert [got[i].accepted for i in (1, 2, 3, 5, 6)] == [False, False, False, True, False]
    assert language.identify(documents({}), model).count() == 0


def test_without_a_language_to_learn_none_is_known(documents):
    docs = documents({1: "some words", 2: "12 ½", 3: None})
    for labelled in (documents({}), documents({1: "12 ½ ² 3", 2: None, 3: ""}), documents({1: "unlabelled"}, lang=None)):
        got = language.identify(docs, language.train(labelled)).collect()
        assert {(r.lang_pred, r.score, r.accepted) for r in got} == {("und", 0.0, False)} and len(got) == 3


def test_digits_of_any_kind_are_no_letters(languages, documents):
    got = {r.doc_id: r.lang_pred for r in language.identify(documents({1: "12 ½", 2: "² 3", 3: "_", 4: "Ⅷ", 5: "ß"}), language.train(languages, per_language=20)).collect()}
    assert [i for i, lang in got.items() if lang == "und"] == [1, 2, 3, 4]


def test_quality_of_held_out_documents(spark, documents):
    rng = random.Random(4)
    texts, labels = {}, []
    for i in range(300):
        good = rng.random() < 0.5
        text = made(rng, "aa", rng.randint(30, 200))
        texts[i] = text if good else " ".join(w.upper() + "!!" for w in text.split())
        labels.append((i, int(good)))
    docs, known = documents(texts), spark.createDataFrame(labels, "doc_id bigint, quality int")
    network = quality.train(docs, known.filter("doc_id % 3 != 1"), per_class=80)
    got = {r.doc_id: r for r in quality.score(docs, network).collect()}
    assert np.mean([got[i].predicted == label for i, label in labels if i % 3 == 1]) > 0.97
    odd = {r.doc_id: r for r in quality.score(documents({1: None, 2: "", 3: "é", 4: "ka mo " * 20_000}), network).collect()}
    assert odd[1].score == odd[2].score and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in odd.values())
    assert quality.score(documents({}), network).count() == 0


def test_filters_see_every_byte():
    text = "é" + "abcdefg" * 900
    seen = quality.chunks(text)
    data = text.encode()
    flat = np.concatenate([seen[:-1, :quality.STEP].reshape(-1), seen[-1]])
    assert bytes(flat[:len(data)]) == data and not flat[len(data):].any()
    network = quality.QualityNetwork()
    best, places = network.pooled(seen)
    response = sum(network.table[c][seen[:, c]] for c in range(quality.CHUNK))
    for k in range(len(best)):
        segment = response[k * quality.SEGMENT:(k + 1) * quality.SEGMENT]
        assert np.allclose(best[k], np.maximum(segment.max(axis=0), 0), atol=1e-5)


def test_target_documents_score_lowest(spark, documents):
    rng = random.Random(6)
    vocabulary = [[made(rng, lang, 1) + str(i) for i in range(40)] for lang in ("aa", "bb")]
    texts = {i: " ".join(rng.choices(vocabulary[i % 2], k=60)) for i in range(80)} | {90: None, 91: "", 92: "unseen"}
    target = spark.createDataFrame([(i,) for i in range(0, 40, 2)] + [(0,), (None,)], "doc_id bigint")
    got = {r.doc_id: r for r in lm_scores.score(documents(texts), target).collect()}
    assert max(got[i].score for i in range(40, 80, 2)) < min(got[i].score for i in range(41, 80, 2))
    assert got[90].score == got[91].score == 0 and got[90].n_tokens == 0
    assert all(abs(r.score - (r.target_loss - r.background_loss)) < 1e-9 for r in got.values())


def test_losses_follow_the_counts(spark, documents):
    """Two equal texts, by hand: each is scored by the counts of the other."""
    docs = documents({1: "a b", 2: "a b"})
    got = lm_scores.score(docs, spark.createDataFrame([(1,)], "doc_id bigint")).first()
    assert got.background_loss == pytest.approx(-np.log(0.6 * 1 + 0.4 * 2 / (2 + 2)), rel=1e-5)  # two distinct words
    got = {r.doc_id: r.target_loss for r in lm_scores.score(docs, spark.createDataFrame([(1,)], "doc_id bigint")).collect()}
    assert got == pytest.approx({1: np.log(2), 2: -np.log(0.8)})  # without document 1 the target is empty


def test_named_targets_score_like_others_of_their_kind(spark, documents):
    rng = random.Random(16)
    vocabulary = [[made(rng, lang, 2) + str(i) for i in range(3000)] for lang in ("aa", "bb")]
    texts = {i: " ".join(rng.choices(vocabulary[i % 2], k=120)) for i in range(300)}
    got = {r.doc_id: r.score for r in lm_scores.score(documents(texts), spark.range(0, 150, 2).toDF("doc_id")).collect()}
    named, unnamed, other = ([got[i] for i in ids] for ids in (range(0, 150, 2), range(150, 300, 2), range(1, 300, 2)))
    assert abs(np.mean(named) - np.mean(unnamed)) < 0.05 * (np.mean(other) - np.mean(unnamed))
    assert max(named + unnamed) < min(other)


def test_every_word_and_pair_has_its_own_count(spark, documents, monkeypatch):
    monkeypatch.setattr(lm_scores, "BLOCK", 1 << 10)
    monkeypatch.setattr(lm_scores, "GROUP", 1 << 12)
    rng = random.Random(8)
    texts = {i: [f"w{int(rng.paretovariate(0.3)) % 20_000}" for _ in range(rng.choice([0, 1, 300]))] for i in range(200)}
    got = {r.doc_id: r for r in lm_scores.score(documents({i: " ".join(t) for i, t in texts.items()}), spark.range(50).toDF("doc_id")).collect()}
    n_words = len({w for t in texts.values() for w in t})
    for model, known in (("target_loss", range(50)), ("background_loss", range(200))):
        single = Counter(w for i in known for w in ["<s>", *texts[i]])
        pair = Counter(p for i in known for p in zip(["<s>", *texts[i]], texts[i]))
        total = sum(len(texts[i]) for i in known)
        for i, text in texts.items():
            own = [Counter(), Counter()] if i not in known else [Counter(["<s>", *text]), Counter(zip(["<s>", *text], text))]
            want = []
            for a, b in zip(["<s>", *text], text):
                word = (single[b] - own[0][b] + 1) / (total - (len(text) if i in known else 0) + n_words)
                before = single[a] - own[0][a]
                want.append(-np.log(0.6 * (pair[a, b] - own[1][a, b]) / before + 0.4 * word if before else word))
            assert got[i][model] == pytest.approx(np.mean(want) if want else 0) and got[i].n_tokens == len(text)


def test_benchmark_items_equal_brute_force(spark, documents, clashing):
    rng = random.Random(9)
    items = [(i, made(rng, "cc", n)) for i, n in enumerate([2, 4, 5, 3, 12, 20, 40, 80, 80])] + [(20, None), (21, ""), (22, "!?")]
    texts: dict[int, str | None] = {}
    for i in range(60):
        text = made(rng, "aa", rng.choice([3, 50, 2000]))
        if i % 2:
            item = items[i % 9][1].split()
            if i % 3 == 0 and len(item) > 30:
                item[len(item) // 2] = "changed"
            elif i % 5 == 0:
                item = item[:len(item) // 2]
            text += ", " + " ".join(item).upper() + "\n" + made(rng, "bb", 20)
        texts[i] = text
    texts |= {100: None, 101: "", 102: items[0][1].upper() + "!"}
    got = {(r.doc_id, r.item_id): r.containment
           for r in decontaminate.find_items(clashing(documents(texts)), spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    want = {}
    for item, item_text in items:
        shingles = shingle_set(words(item_text or ""), 5)
        n = len(words(item_text or ""))
        for i, text in texts.items():
            own = shingle_set(words(text or ""), n if n in (3, 4) else 5)
            if shingles and len(shingles & own) >= 0.8 * len(shingles):
                want[i, item] = len(shingles & own) / len(shingles)
    assert got == want and (102, 0) in got and len(got) > 15
    assert sum(item == 1 for _, item in got) > 2 and sum(item == 3 for _, item in got) > 2  # short items inside longer texts
    assert decontaminate.find_items(documents({}), spark.createDataFrame(items, "item_id bigint, text string")).count() == 0
    assert decontaminate.find_items(documents({1: "x"}), spark.createDataFrame([], "item_id bigint, text string")).count() == 0


def test_quality_is_learned_from_whole_texts(spark, documents):
    """What tells good from bad stands at the very end of long texts only."""
    rng = random.Random(14)
    body = made(rng, "aa", 5000)
    texts = {i: body + (" zzz zzz zzz zzz" if i % 2 else " !!! !!! !!! !!!") for i in range(80)}
    network = quality.train(documents(texts), spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id bigint, quality int"))
    assert [r.predicted == r.doc_id % 2 for r in quality.score(documents(texts), network).collect() if r.doc_id >= 60] == [True] * 20
