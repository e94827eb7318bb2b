"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed three-byte n-grams of its lower-cased
letters, weighted by TF-IDF and scaled to length one. Each language has a few
centroids, found by clustering sample documents, so that a language with
several kinds of text is not squeezed into one mean. The language of the most
similar centroid wins, unless the text is too far from all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.common import labelled_sample, texts

WIDTH = 4096            # hashed n-grams
PER_LANGUAGE = 400      # about so many sample documents of each language
CENTROIDS = 4           # per language
UNKNOWN = "und"
has_letter = regex.compile(r"\p{L}").search
# White space instead of all ASCII characters but letters; bytes of other scripts stay.
LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def counts(text: str) -> np.ndarray:
    """How often each hashed three-byte n-gram occurs in the whole text."""
    b = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "surrogatepass").translate(LETTERS), dtype=np.uint8).astype(np.uint32)
    code = (b[:-2] * np.uint32(65536) + b[1:-1] * np.uint32(256) + b[2:]) * np.uint32(2654435761)
    return np.bincount(code >> np.uint32(20), minlength=WIDTH)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]      # of each centroid
    centroids: np.ndarray     # unit rows
    idf: np.ndarray
    least_similarity: float   # texts less similar than this to all centroids are rejected

    def similarities(self, rows: list[np.ndarray]) -> np.ndarray:
        return _unit(np.log1p(np.array(rows, dtype=np.float32)) * self.idf) @ self.centroids.T


def cluster(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to ``k`` unit centroids of unit rows by cosine k-means, started far from each other."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.concatenate([centres, rows[[np.argmin((rows @ centres.T).max(axis=1))]]])
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = _unit(np.array([rows[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of every language in ``labelled`` (doc_id, text, lang).

    Rows without a language or without a letter are ignored; when none is left, the model
    knows no language and accepts no text. The rejection limit is a quarter of the lowest
    similarity that a sample document has to its own language, so that very short texts stay.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b = b[[t is not None and has_letter(t) is not None for t in b["text"]]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "lang": b["lang"], "vector": [counts(t).astype("<f4").tobytes() for t in b["text"]]})

    rows = (labelled_sample(labelled.select("doc_id", "text", "lang"), "lang", per_language)
            .mapInPandas(run, "doc_id bigint, lang string, vector binary").collect())
    if not rows:
        return LanguageModel([UNKNOWN], np.zeros((1, WIDTH), np.float32), np.ones(WIDTH, np.float32), 1.0)
    rows.sort(key=lambda r: (r["lang"], r["doc_id"]))
    found = np.array([np.frombuffer(r["vector"], "<f4") for r in rows])
    lang = np.array([r["lang"] for r in rows])
    idf = (np.log((1 + len(found)) / (1 + (found > 0).sum(axis=0))) + 1).astype(np.float32)
    found = _unit(np.log1p(found) * idf)
    languages, centroids, least = [], [], 1.0
    for name in sorted(set(lang)):
        own = cluster(found[lang == name], CENTROIDS)
        least = min(least, float((found[lang == name] @ own.T).max(axis=1).min()))
        languages += [name] * len(own)
        centroids.append(own)
    return LanguageModel(languages, np.concatenate(centroids).astype(np.float32), idf, least / 4)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns doc_id, lang_pred, score (cosine to the nearest centroid, 0 to 1)
    and accepted. A null text and one without a letter get ``und``, score 0 and
    are not accepted; a text that is far from every centroid keeps the nearest
    language but is not accepted. Ties go to the first language by name.
    Repeated rows get a row each; rows without a doc_id get none.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for part in (b[i:i + 512] for i in range(0, len(b), 512)):
                like = model.similarities([counts(t) for t in part["text"]])
                known = np.array([has_letter(t) is not None for t in part["text"]])
                score = np.where(known, np.clip(like.max(axis=1), 0, 1), 0).astype(float)
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": np.where(known, np.array(model.languages, dtype=object)[like.argmax(axis=1)], UNKNOWN),
                                    "score": score, "accepted": known & (score >= model.least_similarity)})

    return texts(docs).mapInPandas(run, "doc_id bigint, lang_pred string, score double, accepted boolean")
