"""Find benchmark items inside documents by MinHash containment search.

An item is found in a document when the document holds enough of the item's
word shingles. Items are grouped by size, since a short item leaves few
traces in a long document. For each group a document is sketched by one-permutation
MinHash: its shingle hashes fall into bins by their leading bits, and the least of each
bin is kept. The number of bins follows from the document's size and the
group's, so that an item is missed less than once in ``1 / MISS`` times. A
shared least hash makes a candidate, and candidates are verified on the
shingles themselves. An item with fewer words than a shingle is one run of words, which
is looked up among all runs of that length.

The items are the queries and are searched in blocks of bounded size, each
against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.common import texts
from presswork.llm.shingles import shingle_hashes, shingle_set, word_hashes, words

BLOCK_CHARACTERS = 1 << 23  # of item texts that are searched at a time
MISS = 1e-9


class ItemIndex:
    """Items grouped by size, with the hashes of their shingles."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, least: float, least_words: int):
        self.ids = [i for i, _ in items]
        self.shingles = [shingle_set(words(t), shingle_words) for _, t in items]
        self.hashes = [np.unique(shingle_hashes(word_hashes(words(t)), shingle_words)) for _, t in items]
        self.least = least
        groups: dict[int, list[int]] = {}
        runs: dict[int, list[int]] = {}
        self.length = [shingle_words] * len(items)  # words of the shingles that documents are compared by
        for place, hashed in enumerate(self.hashes):
            n = max(map(len, self.shingles[place]), default=0)
            if least_words <= n < shingle_words:
                self.length[place] = n
                runs.setdefault(n, []).append(place)
            elif len(hashed):
                groups.setdefault(len(hashed).bit_length(), []).append(place)
        self.groups = []
        for size, places in sorted(groups.items()):
            values = np.concatenate([self.hashes[p] for p in places])
            order = np.argsort(values, kind="stable")
            owners = np.repeat(places, [len(self.hashes[p]) for p in places])[order]
            shared = max(1, int(np.ceil(least * (1 << (size - 1)))))  # shingles that a document must hold at least
            self.groups.append((values[order], owners, 0.5 * MISS ** (-1 / shared)))

        self.runs = {n: (np.concatenate([self.hashes[p] for p in places]), np.array(places)) for n, places in runs.items()}

    def short_candidates(self, hashed: np.ndarray) -> set[int]:
        """Items below a shingle's length that a document, given by the hashes of its words, seems to hold."""
        found: set[int] = set()
        for n, (values, places) in self.runs.items():
            if len(hashed) >= n:
                found.update(places[np.isin(values, shingle_hashes(hashed, n))].tolist())
        return found

    def candidates(self, distinct: np.ndarray) -> set[int]:
        """Items that share a least hash with a document's sorted distinct hashes."""
        found: set[int] = set()
        for values, owners, bins_each in self.groups:
            bits = min(63, int(np.ceil(np.log2(len(distinct) * bins_each + 1))))
            bins = distinct >> np.uint64(64 - bits) if bits else np.zeros_like(distinct)
            sketch = distinct[np.concatenate([[True], bins[1:] != bins[:-1]])]
            first, last = np.searchsorted(values, sketch, "left"), np.searchsorted(values, sketch, "right")
            for a, b in zip(first[last > first], last[last > first]):
                found.update(owners[a:b].tolist())
        return found


def find_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, least: float = 0.8, least_words: int = 3) -> DataFrame:
    """(doc_id, item_id, containment) of every item found in a document.

    ``containment`` is the share of the item's distinct shingles that the document
    holds, ``least`` or more. Words are compared in lower case without
    punctuation. An item with fewer words than a shingle is found wherever they follow each other. Below ``least_words``
    words, which ordinary texts share by chance, it is found only in documents that consist of it. Null and empty texts,
    of items or documents, match nothing. Repeated rows
    give repeated matches; rows without an id give none.
    """
    items = items.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("bigint"), "text")
    size = items.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    blocks = -(-size // BLOCK_CHARACTERS)
    rows = texts(docs)

    def search(block: int) -> DataFrame:
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = rows.sparkSession.sparkContext.broadcast(
            ItemIndex([(r["item_id"], r["text"]) for r in own.collect()], shingle_words, least, least_words))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = index.value
            for b in batches:
                out = []
                for doc_id, text in zip(b["doc_id"], b["text"]):
                    found = words(text)
                    hashed = word_hashes(found)
                    distinct = np.unique(shingle_hashes(hashed, shingle_words))
                    places = known.candidates(distinct) | known.short_candidates(hashed) if len(distinct) else ()
                    own = {n: shingle_set(found, n) for n in {known.length[place] for place in places}}
                    for place in sorted(places):
                        wanted = known.shingles[place]
                        share = len(wanted & own[known.length[place]]) / len(wanted)
                        if share >= known.least:
                            out.append((doc_id, known.ids[place], share))
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "containment"])

        return rows.mapInPandas(run, "doc_id bigint, item_id bigint, containment double")

    if not blocks:
        return rows.limit(0).select("doc_id", F.col("doc_id").alias("item_id"), F.lit(0.0).alias("containment"))
    return reduce(DataFrame.unionByName, (search(b) for b in range(blocks)))
