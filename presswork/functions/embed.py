"""Sentence-encoder hook: texts to unit vectors, run Arrow-batched over distinct texts.

An encoder is any function from a pandas Series of texts to a list of
float vectors. :func:`hashing_encoder` is an offline stand-in that hashes
word tokens into a fixed number of signed buckets and L2-normalises them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIM = 384
_WORD = regex.compile(r"[\p{L}\p{N}_]+")


def hashing_encoder(dim: int = DIM, seed: int = 7) -> Callable[[pd.Series], list]:
    """Feature-hashing stand-in encoder: signed token counts, L2-normalised."""
    def encode(texts: pd.Series) -> list:
        out = []
        for t in texts:
            v = np.zeros(dim, dtype=np.float64)
            for w in _WORD.findall((t or "").lower()):
                h = xxhash.xxh64_intdigest(w, seed=seed)
                v[h % dim] += 1.0 if (h >> 63) else -1.0
            n = np.linalg.norm(v)
            out.append((v / n if n > 0 else v).astype(np.float32))
        return out
    return encode


def embed(texts: DataFrame, encoder: Callable[[pd.Series], list], text_col: str = "text") -> DataFrame:
    """Add ``text_hash`` and ``embedding``; the encoder sees each distinct text once."""
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def run(s: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(v, dtype=np.float32) for v in encoder(s)])

    keyed = texts.withColumn("text_hash", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    vectors = (keyed.select("text_hash", F.coalesce(F.col(text_col), F.lit("")).alias("_t"))
               .dropDuplicates(["text_hash"])
               .select("text_hash", run("_t").alias("embedding")))
    return keyed.join(vectors, "text_hash")
