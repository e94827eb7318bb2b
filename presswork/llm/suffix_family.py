"""Remove long byte strings that an earlier document already has, with a logarithmic family of suffix arrays.

Documents come in batches of rising doc_id. The suffixes of a batch, cut to the length of a match, are
sorted into a suffix array. Merge scans against the arrays of the earlier batches find every match. The new array
then joins the family, where two arrays of equally many batches are merged into one. A
suffix is thus merged a logarithmic number of times, and a batch meets few arrays.

Most suffixes of a corpus match nothing and never get that far. Every string of match length has one seed: of the
places where a seed fits in it, the one with the least hash. Equal strings have equal seeds at the same place.
Documents first ask, in a few bits a seed, which seeds occur in other documents too. Only the
strings of these seeds go to a family, of which there is one for every range of seed hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.common import pack, stored, texts, unpack

SEED = 24           # bytes
BLOCK = 1 << 23     # bytes of text after which a block of documents ends
SLAB = 1 << 18      # bytes of text that are searched for seeds at a time, so that they stay in the processor's cache
SEEDS = 1 << 22     # seeds that are compared in one group
SUFFIXES = 1 << 22  # suffixes of documents to a family; most have no known seed and stay away
SPARE_BITS = 10     # of a seed's name, beyond those that tell all seeds apart
BATCHES = 4
MIX = np.random.default_rng(5).integers(1, 1 << 63, 4, dtype=np.uint64) | np.uint64(1)
BLOCK_ROW = ("block bigint, batch int, doc_ids array<bigint>, lengths array<bigint>, text binary, places binary, before binary, counts binary, "
             "n_seeds bigint, n_bytes bigint")


def seeds_of(text: np.ndarray, lengths: np.ndarray, match: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, first, count) of every seed in a ``text`` of documents with these ``lengths``.

    A seed stands for the ``count`` strings of ``match`` bytes that start from ``first`` on. No string crosses documents.
    """
    if len(text) < match:
        return (np.zeros(0, np.int64),) * 3
    eight = np.pad(text, (0, 7)).astype(np.uint64)
    for step in (1, 2, 4):
        eight = (eight[:-step] << np.uint64(8 * step)) | eight[step:]
    eight *= MIX[0]
    least = (eight & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(eight), dtype=np.uint64)  # of equal hashes, the first place
    width, reach = 1, match - SEED + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(np.repeat(np.cumsum(lengths), lengths)[:len(least)] - np.arange(len(least)) >= match)
    chosen = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    return chosen[new], starts[new], np.diff(new, append=len(chosen))


class Block:
    """A stored block of documents, opened."""

    def __init__(self, row, match: int):
        self.match, self.reach = match, match - SEED + 1
        self.number, self.batch = row.block, row.batch
        self.doc_ids, self.lengths = np.asarray(row.doc_ids, np.int64), np.asarray(row.lengths, np.int64)
        self.text = np.frombuffer(zstandard.decompress(row.text), np.uint8)
        self.places = np.cumsum(unpack(row.places)).astype(np.int64)
        self.firsts = self.places - unpack(row.before).astype(np.int64)
        self.counts = unpack(row.counts).astype(np.int64)
        self.owners = self.doc_ids[np.searchsorted(np.cumsum(self.lengths), self.places, side="right")] if len(self.places) else self.places
        words = (sliding_window_view(self.text, SEED)[self.places] if len(self.places) else np.zeros((0, SEED), np.uint8)).copy().view("<u8")
        names = (words * MIX[1:]).sum(axis=1, dtype=np.uint64)
        names ^= names >> np.uint64(32)
        self.names = names * MIX[0]

    def ask_seeds(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct names cut to ``bits``, whether several documents of the block have each, and every seed's place among them."""
        cut = self.names >> np.uint64(64 - bits)
        order = np.lexsort((self.owners, cut))
        names, first, places = np.unique(cut[order], return_index=True, return_inverse=True)
        last = np.append(first[1:], len(order)) - 1
        back = np.empty_like(places)
        back[order] = places
        owners = self.owners[order]
        return names, owners[first] != owners[last], back

    def ask_strings(self, known: np.ndarray, families: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What surrounds the ``known`` seeds: distinct records in the order of families, their smallest doc_id, each seed's record, its family.

        A record has four bytes for the family, two for the first string's place and the number of strings, and the bytes that these strings cover.
        """
        wide = self.match + self.reach - 1
        padded = np.pad(self.text, (self.reach - 1, self.match))
        around = sliding_window_view(padded, wide)[self.places[known]].copy()
        low = self.firsts[known] - self.places[known] + self.reach - 1
        counts = self.counts[known]
        column = np.arange(wide)
        around[(column < low[:, None]) | (column >= (low + counts + self.match - 1)[:, None])] = 0
        family = ((self.names[known] >> np.uint64(32)) * np.uint64(families)) >> np.uint64(32)
        records = np.concatenate([family.astype(">u4").view(np.uint8).reshape(-1, 4), low.astype(np.uint8)[:, None], counts.astype(np.uint8)[:, None], around], axis=1)
        order = np.argsort(flat := records.view(f"S{wide + 6}").reshape(-1), kind="stable")
        first = np.flatnonzero(np.concatenate([[True], flat[order][1:] != flat[order][:-1]]))[:len(order)]
        back = np.empty(len(order), np.int64)
        back[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(order)))
        smallest = np.minimum.reduceat(self.owners[known][order], first) if len(first) else first
        return records[order[first]], smallest, back, family[order[first]].astype(np.int64)


def blocks_of(docs: DataFrame, limits: list[int], match: int) -> DataFrame:
    """Documents (doc_id, text) in blocks of one batch each, with their seeds. ``limits`` are the last doc_ids of all batches but the last."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        held: dict[int, list[tuple[int, bytes]]] = {}
        sizes: dict[int, int] = {}

        def block(batch: int) -> pd.DataFrame:
            ids, found = zip(*held.pop(batch))
            lengths = np.array([len(t) for t in found])
            text = b"".join(found)
            ends = np.cumsum(lengths)
            slabs = [0, *(np.flatnonzero(np.diff(ends // SLAB)) + 1), len(ends)]
            found = [seeds_of(np.frombuffer(text, np.uint8)[ends[i] - lengths[i]:ends[j - 1]], lengths[i:j], match) for i, j in zip(slabs, slabs[1:])]
            places, firsts, counts = (np.concatenate(x) for x in zip(*((p + ends[i] - lengths[i], f + ends[i] - lengths[i], n) for i, (p, f, n) in zip(slabs, found))))
            return pd.DataFrame({"block": [number], "batch": batch, "doc_ids": [ids], "lengths": [lengths], "text": [zstandard.compress(text, 3)],
                                 "places": [pack(np.diff(places, prepend=0))], "before": [pack(places - firsts)], "counts": [pack(counts)],
                                 "n_seeds": [len(places)], "n_bytes": [len(text)]})

        for b in batches:
            for doc_id, text, batch in zip(b["doc_id"], b["text"], np.searchsorted(limits, b["doc_id"]).tolist()):
                held.setdefault(batch, []).append((doc_id, text.encode("utf-8", "surrogatepass")))
                sizes[batch] = sizes.get(batch, 0) + len(held[batch][-1][1])
                if sizes[batch] >= BLOCK:
                    yield block(batch)
                    number, sizes[batch] = number + 1, 0
        for batch in sorted(held):
            yield block(batch)
            number += 1

    return docs.mapInPandas(run, BLOCK_ROW)


def shared_seeds(blocks: DataFrame, n_seeds: int, match: int) -> tuple[DataFrame, int]:
    """(block, part, seeds): a bit for every seed name of a block, set if another document has it too; and the bits of a name."""
    groups = math.ceil((n_seeds + 1) / SEEDS)
    bits = min(64, n_seeds.bit_length() + SPARE_BITS)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples(index=False):
                names, several, _ = Block(row, match).ask_seeds(bits)
                edges = np.searchsorted(names, [(g << bits) // groups for g in range(1, groups)])
                parts = zip(np.split(names, edges), np.split(several, edges))
                yield pd.DataFrame([(row.block, i, pack(np.diff(n, prepend=np.uint64(0))), np.packbits(s).tobytes()) for i, (n, s) in enumerate(parts) if len(n)],
                                   columns=["block", "part", "names", "several"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asked = [np.cumsum(unpack(n), dtype=np.uint64) for n in group["names"]]
        several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(a)) for s, a in zip(group["several"], asked)]
        _, places = np.unique(np.concatenate(asked), return_inverse=True)
        shared = (np.bincount(places, weights=1 + np.concatenate(several)) > 1)[places]
        edges = np.cumsum([len(a) for a in asked])[:-1]
        return pd.DataFrame({"block": group["block"], "part": group["part"], "seeds": [np.packbits(s).tobytes() for s in np.split(shared, edges)],
                             "n_names": [len(a) for a in asked]})

    return (blocks.mapInPandas(split, "block bigint, part int, names binary, several binary").groupBy("part")
            .applyInPandas(compare, "block bigint, part int, seeds binary, n_names bigint")), bits


def known_seeds(block: Block, replies: pd.DataFrame, bits: int) -> np.ndarray:
    """The places of the block's seeds that other documents have, from the replies to its question."""
    replies = replies.sort_values("part")
    bitmaps = [np.unpackbits(np.frombuffer(s, np.uint8), count=int(n)) for s, n in zip(replies["seeds"], replies["n_names"])]
    return np.flatnonzero(np.concatenate(bitmaps)[block.ask_seeds(bits)[2]]) if bitmaps else np.zeros(0, np.int64)


def suffixes_of(records: np.ndarray, match: int) -> tuple[np.ndarray, np.ndarray]:
    """All strings of the records, one record after another, and the record of each."""
    low, counts = records[:, 4].astype(np.int64), records[:, 5].astype(np.int64)
    owner = np.repeat(np.arange(len(records)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + low[owner]
    return sliding_window_view(records[:, 6:], match, axis=1)[owner, start].copy().view(f"S{match}").reshape(-1), owner


def suffix_array(suffixes: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct suffixes, the smallest doc_id of each, and every suffix's place among them."""
    array, places = np.unique(suffixes, return_inverse=True)
    smallest = np.full(len(array), np.iinfo(np.int64).max)
    np.minimum.at(smallest, places, doc_ids)
    return array, smallest, places


def merged(old: list[np.ndarray], new: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One suffix array of two; of equal suffixes the older one stays, whose documents come first."""
    array = np.concatenate([old[0], new[0]])
    order = np.argsort(array, kind="stable")  # merges the two sorted runs
    array = array[order]
    first = np.concatenate([[True], array[1:] != array[:-1]])
    return array[first], np.concatenate([old[1], new[1]])[order[first]]


class SuffixFamily:
    """Suffix arrays of earlier batches, the oldest first. Before a batch is added, arrays of equally many batches are merged."""

    def __init__(self):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """The smallest doc_id that has each suffix of a new batch, in this batch or an earlier one."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, *new), (_, *old) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, *merged(old, new)))
        array, smallest, places = suffix_array(suffixes, doc_ids)
        earliest = smallest.copy()
        for _, known, known_ids in self.levels:
            at = np.minimum(np.searchsorted(known, array), len(known) - 1)
            hit = known[at] == array
            earliest[hit] = np.minimum(earliest[hit], known_ids[at[hit]])
        self.levels.append((1, array, smallest))
        return earliest[places]


def cut_repeats(docs: DataFrame, match: int = 50, batches: int = BATCHES) -> DataFrame:
    """Cut every byte that is part of a string of ``match`` bytes which a document with a smaller doc_id has as well.

    Texts are UTF-8 bytes, compared as they came: a string counts even if it is cut from the earlier document
    too. Matches don't cross documents. Null and empty texts have no bytes. Rows that
    repeat a doc_id don't match each other, and get a row each; rows without a doc_id get none.

    Returns doc_id, n_bytes, starts and lengths (of what is cut, in bytes, ascending, apart from each other) and kept (the remaining bytes).
    ``match`` can be 32 to 200.
    """
    if not 32 <= match <= 200:
        raise ValueError("a match must have 32 to 200 bytes")
    rows = texts(docs)
    limits = rows.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    blocks = stored(blocks_of(rows, sorted(set(limits)), match), "text-blocks")
    n_seeds, n_bytes = (n or 0 for n in blocks.agg(F.sum("n_seeds"), F.sum("n_bytes")).first())
    replies, bits = shared_seeds(blocks, n_seeds, match)
    replies = stored(replies, "shared-seeds")
    families = math.ceil((n_bytes + 1) / SUFFIXES)

    def ask(own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        block = Block(next(own.itertuples(index=False)), match)
        records, smallest, _, family = block.ask_strings(known_seeds(block, found, bits), families)
        edges = [0, *(np.flatnonzero(np.diff(family)) + 1), len(family)] if len(family) else [0]
        return pd.DataFrame([(int(family[i]), block.number, block.batch, zstandard.compress(records[i:j].tobytes(), 3), pack(smallest[i:j])) for i, j in zip(edges, edges[1:])],
                            columns=["family", "block", "batch", "records", "doc_ids"])

    def search(group: pd.DataFrame) -> pd.DataFrame:
        family, out = SuffixFamily(), []
        for _, batch in group.groupby("batch"):
            asked = [suffixes_of(np.frombuffer(zstandard.decompress(r), np.uint8).reshape(-1, 2 * match - SEED + 6), match) for r in batch["records"]]
            ids = [unpack(i).view(np.int64)[owner] for i, (_, owner) in zip(batch["doc_ids"], asked)]
            earliest = family.add(np.concatenate([s for s, _ in asked]), np.concatenate(ids))
            out += zip(batch["block"], batch["family"], map(pack, np.split(earliest, np.cumsum([len(i) for i in ids])[:-1])))
        return pd.DataFrame(out, columns=["block", "part", "earliest"])

    def cut(own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        block = Block(next(own.itertuples(index=False)), match)
        seeds = known_seeds(block, found[found["earliest"].isna()], bits)
        _, _, record, _ = block.ask_strings(seeds, families)
        answers = found[found["earliest"].notna()].sort_values("part")
        earliest = np.concatenate([np.zeros(0, np.uint64), *map(unpack, answers["earliest"])]).view(np.int64)
        # Each record's answers lie together; seeds with equal records read the same ones.
        counts = block.counts[seeds]
        of_record = np.zeros(record.max(initial=-1) + 1, np.int64)
        of_record[record] = counts
        string = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        seen_in = earliest[np.repeat((np.cumsum(of_record) - of_record)[record], counts) + string]
        starts = (np.repeat(block.firsts[seeds], counts) + string)[seen_in < np.repeat(block.owners[seeds], counts)]
        change = np.zeros(len(block.text) + 1, np.int64)
        change[starts] += 1
        change[starts + match] -= 1
        gone = np.cumsum(change)[:-1] > 0
        out = []
        for doc_id, end, n in zip(block.doc_ids, np.cumsum(block.lengths), block.lengths):
            own_gone = gone[end - n:end]
            edges = np.flatnonzero(np.diff(own_gone.astype(np.int8), prepend=0, append=0))
            out.append((doc_id, n, edges[::2], edges[1::2] - edges[::2], block.text[end - n:end][~own_gone].tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "starts", "lengths", "kept"])

    strings = (blocks.groupBy("block").cogroup(replies.groupBy("block"))
               .applyInPandas(ask, "family int, block bigint, batch int, records binary, doc_ids binary"))
    answers = stored(strings.groupBy("family").applyInPandas(search, "block bigint, part int, earliest binary"), "earliest-documents")
    every = replies.withColumn("earliest", F.lit(None).cast("binary")).unionByName(answers, allowMissingColumns=True)
    return (blocks.groupBy("block").cogroup(every.groupBy("block"))
            .applyInPandas(cut, "doc_id bigint, n_bytes bigint, starts array<bigint>, lengths array<bigint>, kept binary"))
