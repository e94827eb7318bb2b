"""A byte-level convolutional network that scores the quality of texts.

Learned filters slide over the bytes of the whole document in overlapping
chunks. Each filter keeps its strongest response in every segment of the
document; the means and the extremes over the segments are combined into one
probability. The network is trained with plain numpy on a bounded sample and then
applied to every document in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.common import labelled_sample, texts

CHUNK = 12          # bytes that a filter sees
STEP = 4            # bytes from one chunk to the next
SEGMENT = 128       # chunks that are max-pooled together
FILTERS = 24
BYTE_WIDTH = 8      # size of a byte's learned vector
PER_CLASS = 600     # about so many sample documents of each class
EPOCHS = 8


def chunks(text: str) -> np.ndarray:
    """Overlapping chunks of a text's UTF-8 bytes, padded with zeros at the end."""
    b = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    full = max(CHUNK, -(-len(b) // STEP) * STEP + CHUNK - STEP)
    return np.lib.stride_tricks.sliding_window_view(np.pad(b, (0, full - len(b))), CHUNK)[::STEP]


class QualityNetwork:
    """Byte vectors, filters and an output layer, trained by Adam on the logistic loss."""

    def __init__(self, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.weights = {"bytes": rng.normal(0, 0.5, (256, BYTE_WIDTH)), "filters": rng.normal(0, 0.2, (CHUNK, BYTE_WIDTH, FILTERS)),
                        "bias": np.zeros(FILTERS), "out": rng.normal(0, 0.1, 3 * FILTERS), "out_bias": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.steps = 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self.prepare()

    def prepare(self) -> None:
        """The response of every filter to every byte at every place of a chunk."""
        self.table = np.einsum("bw,cwf->cbf", self.weights["bytes"], self.weights["filters"]).astype(np.float32)

    def pooled(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(segment, filter) strongest responses, and the chunks that gave them."""
        best, places = [], []
        for at in range(0, len(seen), 64 * SEGMENT):  # a bounded part of a long text at a time
            part = seen[at:at + 64 * SEGMENT]
            response = self.table[0][part[:, 0]]
            for c in range(1, CHUNK):
                response += self.table[c][part[:, c]]
            for first in range(0, len(part), SEGMENT):
                segment = response[first:first + SEGMENT]
                place = segment.argmax(axis=0)
                best.append(segment[place, np.arange(FILTERS)])
                places.append(at + first + place)
        return np.maximum(np.array(best) + self.weights["bias"], 0), np.array(places)

    @staticmethod
    def combined(best: np.ndarray) -> np.ndarray:
        return np.concatenate([best.mean(axis=0), best.max(axis=0), best.min(axis=0)])

    def score(self, text: str) -> float:
        best, _ = self.pooled(chunks(text))
        return float(1 / (1 + np.exp(-np.clip(self.combined(best) @ self.weights["out"] + self.weights["out_bias"][0], -30, 30))))

    def learn(self, batch: list[tuple[np.ndarray, float]], rate: float) -> None:
        """One step on (chunks, label) pairs."""
        slopes = {k: np.zeros_like(v) for k, v in self.weights.items()}
        by_table = np.zeros_like(self.table)
        out, every = self.weights["out"].reshape(3, FILTERS), np.arange(FILTERS)
        for seen, label in batch:
            best, places = self.pooled(seen)
            mixed = self.combined(best)
            error = (1 / (1 + np.exp(-np.clip(mixed @ self.weights["out"] + self.weights["out_bias"][0], -30, 30))) - label) / len(batch)
            slopes["out"] += error * mixed
            slopes["out_bias"] += error
            back = np.repeat(error * out[:1] / len(best), len(best), axis=0)
            back[best.argmax(axis=0), every] += error * out[1]
            back[best.argmin(axis=0), every] += error * out[2]
            back *= best > 0
            slopes["bias"] += back.sum(axis=0)
            for c in range(CHUNK):
                np.add.at(by_table[c], (seen[places, c], every), back)
        slopes["bytes"] = np.einsum("cbf,cwf->bw", by_table, self.weights["filters"])
        slopes["filters"] = np.einsum("cbf,bw->cwf", by_table, self.weights["bytes"])
        self.steps += 1
        for k, g in slopes.items():
            m, v = self.moments[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            self.weights[k] -= rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(v / (1 - 0.999 ** self.steps)) + 1e-8)
        self.prepare()


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, seed: int = 42) -> QualityNetwork:
    """Fit on the whole texts of about ``per_class`` documents of each value of quality in ``labels`` (doc_id, quality).

    Rows without a label are ignored; without any labelled row the network
    stays as it started and scores close to one half.
    """
    chosen = labelled_sample(labels.select("doc_id", "quality").distinct(), "quality", per_class)
    rows = sorted(texts(docs).join(F.broadcast(chosen), "doc_id")  # the sample is bounded by ``per_class``
                  .collect(), key=lambda r: r["doc_id"])
    network, rng = QualityNetwork(seed), np.random.default_rng(seed)
    seen = [(chunks(r["text"]), float(r["quality"])) for r in rows]
    for epoch in range(EPOCHS):
        order = rng.permutation(len(seen))
        for at in range(0, len(order), 16):
            network.learn([seen[i] for i in order[at:at + 16]], 0.01 * (1 - epoch / EPOCHS))
    return network


def score(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1, higher is better), predicted (1 from a half up).

    Null and empty texts are scored as a text of zero bytes. Repeated rows get a
    row each; rows without a doc_id get none.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            scores = np.array([network.score(t) for t in b["text"]], dtype=float)
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": scores, "predicted": (scores >= 0.5).astype(np.int32)})

    return texts(docs).mapInPandas(run, "doc_id bigint, score double, predicted int")
