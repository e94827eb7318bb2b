"""Short codes for vectors, with codebooks trained by ball k-means.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. Codebooks are trained on all
vectors, in whole numbers, so the result does not depend on how they are partitioned.

Ball k-means avoids most distances without changing any assignment. The parts
that chose an entry lie in a ball around it. Another entry can only be as near
to one of them if it lies within twice the ball's radius: these are the entry's
neighbours. Parts closer to their entry than half way to its nearest neighbour
form a stable core, which keeps its entry unseen. Around the core, each neighbour
is compared only with the ring of parts that are at least half way to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.common import pack, stored, unpack

BLOCK = 16_384       # vectors that a task works on at a time
LARGEST = 1 << 27    # whole numbers from here on would overflow the distances
BLOCK_ROW = "vec_ids binary, labels array<string>, numbers binary, codes binary, errors binary, sums array<bigint>"


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, numbers): floor(scale * component) of every usable vector."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(usable)
            .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("numbers")))


def nearest_entries(parts: np.ndarray, entries: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, given an earlier choice ``codes``.

    Ties go to the lower entry. The earlier choice saves work and has no effect on the result.
    """
    apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    error = ((parts - entries[codes]) ** 2).sum(axis=1)
    best, least = codes.copy(), error.copy()
    for entry in np.unique(codes):
        ball = np.flatnonzero(codes == entry)
        ball = ball[np.argsort(-error[ball])]
        reach = -4 * error[ball]  # ascending; twice a distance is four times its square
        for other in np.flatnonzero(apart[entry] <= -reach[0]):
            if other == entry:
                continue
            ring = ball[:np.searchsorted(reach, -apart[entry, other], side="right")]
            distance = ((parts[ring] - entries[other]) ** 2).sum(axis=1)
            wins = (distance < least[ring]) | ((distance == least[ring]) & (other < best[ring]))
            best[ring[wins]], least[ring[wins]] = other, distance[wins]
    return best, least


def _blocks(numbers: DataFrame, n_parts: int) -> DataFrame:
    """Vectors in blocks, each part with the first entry as its choice."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0

        def block() -> pd.DataFrame:
            b = pd.concat(held)
            values = np.stack(b["numbers"].to_numpy()).astype(np.int64)
            if np.abs(values).max() >= LARGEST:
                raise ValueError("a component is too large for exact distances")
            return pd.DataFrame({"vec_ids": [b["vec_id"].to_numpy(np.int64).tobytes()], "labels": [b["label"].to_numpy(object)],
                                 "numbers": [pack(values)], "codes": [bytes(len(b) * n_parts)], "errors": [b""], "sums": [[]]})

        for b in batches:
            for part in (b[i:i + BLOCK] for i in range(0, len(b), BLOCK)):
                held.append(part)
                rows += len(part)
                if rows >= BLOCK:
                    yield block()
                    held, rows = [], 0
        if rows:
            yield block()

    return numbers.mapInPandas(run, BLOCK_ROW)


def _assign(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The blocks with the nearest entries of ``codebooks`` (part, entry, position), and the sums of what chose each."""
    n_parts, n_entries, length = codebooks.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples(index=False):
                values = unpack(row.numbers).view(np.int64).reshape(-1, n_parts, length)
                codes = np.frombuffer(row.codes, np.uint8).reshape(-1, n_parts).copy()
                errors = np.zeros(len(values), np.int64)
                sums = np.zeros((n_parts, n_entries, length + 1), np.int64)
                for p in range(n_parts):
                    best, least = nearest_entries(values[:, p], codebooks[p], codes[:, p].astype(np.int64))
                    codes[:, p] = best
                    errors += least
                    np.add.at(sums[p], best, np.pad(values[:, p], ((0, 0), (0, 1)), constant_values=1))
                yield pd.DataFrame({"vec_ids": [row.vec_ids], "labels": [row.labels], "numbers": [row.numbers], "codes": [codes.tobytes()],
                                    "errors": [errors.tobytes()], "sums": [sums.reshape(-1)]})

    return blocks.mapInPandas(run, BLOCK_ROW)


def encode(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (vec_id, embedding, label), and the codebooks (part, entry, position).

    Components become floor(scale * x). Codebooks start as the parts of the
    vectors with the smallest vec_ids. Each round assigns every part to its nearest
    entry, ties to the lower one, and replaces entries by the floor of
    their parts' mean; unused ones stay. Then parts are assigned once more.

    Returns vec_id, label (as text), code (two hexadecimal digits a part) and error
    (squared distance to the chosen entries). Vectors that are null or hold a null or
    non-finite component are left out, and so are rows without a vec_id and those of
    another length than the first vector. Repeated rows count and are returned each. Fewer
    vectors than entries give smaller codebooks; an empty table gives no rows. A length
    that can't be cut into equal parts and components of 2^27 / scale or more raise an error.
    """
    numbers = whole_numbers(vectors, scale)
    one = numbers.orderBy("vec_id", "numbers").first()
    width = len(one["numbers"]) if one else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    numbers = numbers.filter(F.size("numbers") == width)
    first = [r["numbers"] for r in numbers.orderBy("vec_id", "numbers").limit(entries).collect()]
    codebooks = np.array(first, dtype=np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2).copy()
    blocks = stored(_blocks(numbers, parts), "vector-blocks")
    for _ in range(rounds if first else 0):
        blocks = stored(_assign(blocks, codebooks), "vector-blocks")
        totals = dict(blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect())
        sums = np.array([totals[i] for i in range(len(totals))], dtype=np.int64).reshape(parts, -1, width // parts + 1)
        codebooks = np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(sums[..., -1:], 1), codebooks)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples(index=False):
                codes = row.codes.hex()
                yield pd.DataFrame({"vec_id": np.frombuffer(row.vec_ids, np.int64), "label": row.labels,
                                    "code": [codes[i:i + 2 * parts] for i in range(0, len(codes), 2 * parts)], "error": np.frombuffer(row.errors, np.int64)})

    return _assign(blocks, codebooks).mapInPandas(rows, "vec_id bigint, label string, code string, error bigint"), codebooks
