"""Sentiment: 512-character chunks, star ratings, per-article mean and the publish gate.

The rating model is a hook: any function from a pandas Series of chunk texts
to a Series of labels such as ``'4 stars'``. It runs Arrow-batched over
distinct chunks only. :func:`lexicon_scorer` is an offline stand-in.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_CHARS = 512
GATE_THRESHOLD = 1.0


def text_hash(col) -> F.Column:
    """Hex SHA-256 of a text: tells two versions of one URL's text apart."""
    return F.sha2(F.col(col) if isinstance(col, str) else col, 256)


def chunk_text(texts: DataFrame, text_col: str = "full_text", size: int = CHUNK_CHARS,
               keys: tuple = ("url", "text_hash")) -> DataFrame:
    """Consecutive ``size``-code-point slices of each text; empty text has none.

    Runs inside each row (``sequence`` + ``posexplode``): no shuffle.
    """
    n = F.length(F.col(text_col))
    starts = F.when(n > 0, F.sequence(F.lit(0), ((n - 1) / size).cast("int")))\
        .otherwise(F.array().cast("array<int>"))
    return (texts.select(*keys, text_col, F.explode(starts).alias("chunk_no"))
            .select(*keys, F.col("chunk_no").cast("int"),
                    F.substring(F.col(text_col), F.col("chunk_no") * size + 1, size).alias("chunk"))
            .withColumn("chunk_chars", F.length("chunk").cast("int")))


def distinct_texts(snapshots: DataFrame) -> DataFrame:
    """Distinct (url, full_text) pairs with a text hash; deduplicated on the hash."""
    return (snapshots.filter(F.col("full_text").isNotNull())
            .select("url", "full_text", text_hash("full_text").alias("text_hash"))
            .dropDuplicates(["url", "text_hash"]))


def rating_of(label) -> F.Column:
    """Leading integer of a label such as ``'3 stars'``."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.split_part(lab, F.lit(" "), F.lit(1)).try_cast("int")


# Made-up word lists for the offline stand-in scorer; they are not a model.
_NEGATIVE = ("crash", "dead", "death", "war", "fraud", "crisis", "fail", "failed", "loss", "attack")
_POSITIVE = ("win", "won", "record", "success", "growth", "celebrate", "best", "new", "open", "free")


def lexicon_scorer(texts: pd.Series) -> pd.Series:
    """Deterministic stand-in rating: 3 stars, moved by positive and negative words."""
    def one(t):
        if t is None:
            return None
        words = t.lower().split()
        score = 3 + sum(w in _POSITIVE for w in words) - sum(w in _NEGATIVE for w in words)
        score = max(1, min(5, score))
        return "1 star" if score == 1 else f"{score} stars"
    return texts.map(one)


def score_chunks(chunks: DataFrame, scorer: Callable[[pd.Series], pd.Series] = lexicon_scorer,
                 chunk_col: str = "chunk") -> DataFrame:
    """Add ``label`` and ``rating`` from the scorer, called once per distinct chunk text."""
    fn = F.pandas_udf(scorer, T.StringType())
    labels = (chunks.select(F.col(chunk_col).alias("_chunk")).distinct()
              .withColumn("label", fn("_chunk")))
    return (chunks.join(labels, chunks[chunk_col] == labels["_chunk"], "left").drop("_chunk")
            .withColumn("rating", rating_of("label")))


def chunk_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (fetch_id, chunk_no): the latest scoring, lowest rating on a tie.

    ``max(struct(scored_at, -rating))`` picks both in one partial-friendly aggregate.
    """
    r = ratings.select("fetch_id", "chunk_no", "scored_at", rating_of("label").alias("rating"))
    best = r.groupBy("fetch_id", "chunk_no").agg(
        F.max(F.struct("scored_at", (-F.col("rating")).alias("neg"))).alias("b"))
    return best.select("fetch_id", "chunk_no", (-F.col("b.neg")).alias("rating"))


def document_sentiment(fetches: DataFrame, ratings: DataFrame) -> DataFrame:
    """(fetch_id, n_chunks, sentiment): mean chunk rating per fetch, 0.0 without ratings."""
    per_fetch = chunk_ratings(ratings).groupBy("fetch_id").agg(
        F.count("rating").alias("n_chunks"), F.avg("rating").alias("sentiment"))
    return (fetches.select("fetch_id").join(per_fetch, "fetch_id", "left")
            .select("fetch_id", F.coalesce("n_chunks", F.lit(0)).cast("bigint").alias("n_chunks"),
                    F.coalesce("sentiment", F.lit(0.0)).cast("double").alias("sentiment")))


def gate(sentiment="sentiment", threshold: float = GATE_THRESHOLD) -> F.Column:
    """1 when the mean rating is above the threshold, else 0 (all chunks one star, or none)."""
    s = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    return (s > F.lit(threshold)).cast("int")


def sentiment_gate(sentiments: DataFrame, threshold: float = GATE_THRESHOLD) -> DataFrame:
    return sentiments.select("fetch_id", "sentiment", gate("sentiment", threshold).alias("passes_threshold"))
