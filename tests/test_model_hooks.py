"""Sentence encoder, star ratings, contexts, prompts and labels on small made-up tables."""

from __future__ import annotations

import numpy as np

from presswork.functions.embed import embed, hashing_encoder
from presswork.operators import sentiment as se
from presswork.operators import topics as tp


def test_each_distinct_text_is_encoded_once_to_a_unit_vector(spark):
    texts = spark.createDataFrame([(1, "Tax rise"), (2, "tax RISE"), (3, "Tax rise"), (4, None), (5, "")], "id int, text string")
    got = {r.id: r.embedding for r in embed(texts, hashing_encoder(16)).collect()}
    assert got[1] == got[2] == got[3] and got[4] == got[5] == [0.0] * 16
    assert abs(np.linalg.norm(got[1]) - 1) < 1e-6
    calls = spark.sparkContext.accumulator(0)

    def counted(series):
        calls.add(len(series))
        return [[1.0]] * len(series)

    embed(texts, counted).collect()
    assert calls.value == 3  # two spellings and the empty text


def test_scorer_rates_every_chunk(spark):
    chunks = spark.createDataFrame([(1, "dead war"), (2, "plain words"), (3, "dead war"), (4, None)], "id int, chunk string")
    got = {r.id: (r.label, r.rating) for r in se.score_chunks(chunks).collect()}
    assert got == {1: ("1 star", 1), 2: ("3 stars", 3), 3: ("1 star", 1), 4: (None, None)}


TOPIC = [(1, 0, "tax tax rise"), (2, 0, "tax rise vote"), (3, 0, "rain"), (4, 1, "match goal goal"), (5, 1, "goal match win"), (6, -1, "odd tax")]


def test_topics_get_samples_prompts_and_labels(spark):
    docs = spark.createDataFrame([(i, t) for i, _, t in TOPIC], "doc_id bigint, full_text string")
    topics = spark.createDataFrame([(i, t) for i, t, _ in TOPIC], "doc_id bigint, topic_id int")
    terms = tp.document_terms(docs, spark.createDataFrame([("odd",)], "word string"))
    counts = tp.topic_term_counts(terms, topics)
    samples = tp.representative_docs(terms, topics, counts)
    best = {(r.topic_id, r["rank"]): r.doc_id for r in samples.collect()}
    assert best[0, 1] in (1, 2) and best[0, 2] in (1, 2) and {best[1, 1], best[1, 2]} == {4, 5} and len(best) == 4
    templates = spark.createDataFrame([("topic_label", "Be brief.", "Words: %s\nSamples:\n%s")], "route string, system_text string, user_template string")
    prompts = tp.topic_prompts(tp.topic_keywords(counts, 2), samples, docs, templates)
    text = {r.topic_id: r.prompt for r in prompts.collect()}
    assert text[1].startswith("Words: goal, match\nSamples:\n- ") and text[1].count("...") == 2

    def client(messages):
        if "goal" in messages[1]["content"]:
            raise TimeoutError("no answer")
        return ' "Money talk" \n'

    labels = {r.topic_id: (r.label, r.error) for r in tp.label_topics(prompts, client).collect()}
    assert labels[0] == ("Money talk", None) and labels[-1] == (tp.OUTLIER_LABEL, None)
    assert labels[1][0].startswith("Topic 1") and labels[1][1] == "TimeoutError: no answer"


def test_projection_keeps_the_widest_directions(spark):
    points = [(i, [float(10 * np.cos(i)), float(3 * np.sin(i)), 0.01 * (i % 2)]) for i in range(40)]
    got = {r.doc_id: (r.x, r.y) for r in tp.project_2d(spark.createDataFrame(points, "doc_id bigint, embedding array<double>")).collect()}
    for i, (x, y, _) in points:
        assert abs(abs(got[i][0]) - abs(x)) < 0.3 and abs(abs(got[i][1]) - abs(y)) < 0.3
