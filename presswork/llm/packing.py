"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are range-sorted by token count, longest first. All documents of
one length form a run, and so do all sequences with the same gap. A sweep
takes the next run of documents and looks up its successor among the gaps: the
smallest one that it fits. The documents of a run are matched with the sequences
of a gap by rank, so no two claim the same place; then the gaps are updated and
the sweep is repeated, until only new sequences can take what is left. This is
exactly best-fit decreasing. Its state has one entry per length and gap, a few
thousand at most whatever the number of documents, while the sorting and placing
of the documents themselves is spread over the cluster.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.ids import with_dense_index
from presswork.llm.common import stored, texts
from presswork.llm.tokens import encoder

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of every tokenised document; only documents over ``capacity`` ids have several."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts(docs).mapInPandas(run, PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length in sequences of ``capacity``.

    Returns one row per placed run: first position among all pieces sorted by
    falling length, length, pieces per sequence, first sequence, offset of
    the first piece there.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by size: (first sequence, sequences)
    runs = []
    position = opened = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        gap = length
        while left:
            while gap < capacity and not gaps[gap]:
                gap += 1
            if not gaps[gap]:  # none fits: open as many sequences as these pieces fill
                gaps[gap].append((opened, -(-left // (capacity // length))))
                opened += gaps[gap][0][1]
            first, sequences = gaps[gap].pop()
            each = min(gap // length, left)
            used = min(sequences, left // each)
            runs.append((position, length, each, first, capacity - gap))
            gaps[gap - each * length].append((first, used))
            if used < sequences:
                gaps[gap].append((first + used, sequences - used))
            position += used * each
            left -= used * each
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` token ids as best fit finds.

    Every document's ids end with ``end_id``; a null or empty text is that id
    alone. Repeated rows are packed each; rows without a doc_id are not packed.
    An empty table gives no rows. ``tokenizer`` is the path of a tokenizer
    file, the same on all machines.

    Returns one row per piece: doc_id, piece, start (the document's ids before
    it), length, ids_crc32, sequence_id, offset (its place there, without gaps).
    """
    pieces = stored(cut(docs, tokenizer, end_id, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placed = docs.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(position: pd.Series) -> pd.DataFrame:
        runs = placed.value
        run = runs[np.searchsorted(runs[:, 0], position, side="right") - 1]
        sequence, nth = np.divmod(position.to_numpy() - run[:, 0], run[:, 2])
        return pd.DataFrame({"sequence_id": run[:, 3] + sequence, "offset": run[:, 4] + nth * run[:, 1]})

    order = [F.col("length").desc(), F.col("doc_id"), F.col("piece"), F.col("ids_crc32")]
    return (with_dense_index(pieces, order, "position").withColumn("place", place("position"))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))
