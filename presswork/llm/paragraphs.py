"""Passages that repeat across documents, alike or equal.

A passage is a line with at least ``least_words`` words, or a run of shorter lines
that has as many together. Such a run starts at every short line, so a repeated part
is found whatever surrounds it. Longer lines are also cut into overlapping passages of
``least_words`` words, which start where the words themselves say so, so that a part repeated
in the middle of them is found too.

Two passages are alike if their sets of word shingles have at least the wanted Jaccard similarity. Each passage has a band: the
first shingles of its set, so many that the bands of alike passages always have some in common. Shingles with the most letters
come first, since long words are rare. So passages whose bands hold too few shingles of other documents are
dropped early, and only those that share one are compared. Similar passages form components, of which one document keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.common import pack, stored, texts, unpack
from presswork.llm.shingles import shingle_hashes, shingle_set, word_hashes, words
from presswork.operators.topics import connected_components
from presswork.session import scratch_path

COMMON = 16       # shingles that the bands of two alike passages share, unless the passages share fewer altogether
SPACING = 25      # a passage starts within any so many words of a long line
BLOCK = 1 << 21   # characters that are hashed together
SETS = 1 << 22    # shingles of passages that are sorted together
GROUP = 1 << 23   # hashes that are compared at a time
BITS = 40         # of a shingle's hash that travel when documents are compared; fewer can only let more through
BLOCKS = "doc_ids array<bigint>, sizes array<int>, texts binary"
PASSAGE = "doc_id bigint, text_id bigint, start int, length int, passage binary, words string, band array<bigint>, common int, n int, near array<binary>"


def band_sizes(n: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For sets of ``n`` hashes: how many hashes their bands share at least with those of similar sets, and the bands' sizes.

    A similar set has at least n * similarity of the hashes. The others, if all of them come first, take up the rest of the band.
    """
    shared = np.maximum(np.ceil(n * similarity - 1e-6), 1).astype(np.int64)
    return np.minimum(shared, COMMON), np.minimum(n, n - shared + COMMON)


@lru_cache(1)
def _word_characters() -> np.ndarray:
    return np.array([chr(i).isalnum() or chr(i) == "_" for i in range(0x110000)])


def hashed_words(lower: str, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends) of the words of a lower-cased text; ``codes`` are its characters. Each distinct word is hashed once."""
    edges = np.flatnonzero(np.diff(_word_characters()[codes], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    base = 0x9E3779B97F4A7C15
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    powers = np.cumprod(np.full(len(codes) + 1, base, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((mixed ^ (mixed >> np.uint64(32))) * powers[:-1])])
    back = np.cumprod(np.full(len(codes) + 1, pow(base, -1, 1 << 64), np.uint64))
    _, first, which = np.unique((sums[ends] - sums[starts]) * back[starts], return_index=True, return_inverse=True)
    return word_hashes([lower[i:j] for i, j in zip(starts[first].tolist(), ends[first].tolist())])[which], starts, ends


class Passages(NamedTuple):
    """The passages of some texts: text number, place in all texts joined by line breaks, and first and end word."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, which: np.ndarray) -> Passages:
        return Passages(*(c[which] for c in self))


def starts_within(shingles: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where passages start inside long lines, whose possible starts are ``first`` to ``end``.

    These are the places of the least shingle hash among any ``SPACING`` neighbouring ones, so a part of
    ``least_words + SPACING - 1`` words gives at least one equal passage wherever it stands.
    """
    narrow = end - first < SPACING
    found = [i + int(shingles[i:j].argmin()) for i, j in zip(first[narrow].tolist(), end[narrow].tolist())]
    if narrow.all():
        return np.array(found, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(shingles, SPACING)
    least = np.concatenate([windows[i:i + (1 << 15)].argmin(axis=1) for i in range(0, len(windows), 1 << 15)]) + np.arange(len(windows))
    return np.unique(np.concatenate([np.array(found, np.int64), least[_ranges(first[~narrow], end[~narrow] - SPACING + 1)]]))


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``end``, one range after the other."""
    sizes = end - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def find_passages(found: list[str], least_words: int, shingle_words: int) -> tuple[Passages, np.ndarray, np.ndarray]:
    """(passages, word hashes, shingles) of some texts. A shingle is a number, less for more letters, then by hash."""
    text = "\n".join(found)
    lower = text.lower()
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes, starts, ends = hashed_words(lower, codes)
    shingles = shingle_hashes(hashes, shingle_words)
    letters = np.convolve(ends - starts, np.ones(min(shingle_words, len(starts)), np.int64), "valid") if len(starts) else ends
    ordered = ((255 - np.minimum(letters, 255)).astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))
    line = np.flatnonzero(np.diff(codes != 10, prepend=False, append=False))
    line_start, line_end = line[::2], line[1::2]
    before = np.append(np.searchsorted(starts, line_start), len(starts))
    if len(lower) != len(text):  # some letters have a longer lower case
        sizes = {c: len(c.lower()) for c in set(text)}
        origin = np.repeat(np.arange(len(text)), [sizes[c] for c in text])
        starts, ends, line_start, line_end = origin[starts], origin[ends - 1] + 1, origin[line_start], origin[line_end - 1] + 1
    of_line = np.searchsorted(np.cumsum([len(t) + 1 for t in found]), line_start, side="right")
    # A short line is joined with the short lines after it in its text, until they have enough words.
    counts, numbers = np.diff(before), np.arange(len(line_start))
    long = np.flatnonzero(counts >= least_words)
    stop = np.minimum(np.append(long, len(numbers))[np.searchsorted(long, numbers, side="right")], np.searchsorted(of_line, of_line, side="right"))
    until = np.searchsorted(before, before[:-1] + least_words)
    whole = np.flatnonzero((counts > 0) & (until <= stop))
    until = until[whole]
    cut = np.flatnonzero(counts > least_words)
    inner = starts_within(shingles, before[cut], before[cut + 1] - least_words + 1)
    of_inner = of_line[np.searchsorted(before, inner, side="right") - 1]
    return Passages(np.append(of_line[whole], of_inner), np.append(line_start[whole], starts[inner]), np.append(line_end[until - 1], ends[inner + least_words - 1]),
                    np.append(before[whole], inner), np.append(before[until], inner + least_words)), hashes, ordered


def sets_of(passages: Passages, ranks: np.ndarray, shingle_words: int) -> np.ndarray:
    """The distinct shingles of every passage, as sorted numbers: the passage's in the high half, the shingle's rank in the low one."""
    end = passages.last - shingle_words + 1
    sets = (np.repeat(np.arange(len(end)), end - passages.first) << 32) | ranks[_ranges(passages.first, end)]
    sets.sort()
    return sets[np.diff(sets, prepend=-1) != 0]


def bands_of(sets: np.ndarray, n_passages: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``sets`` that are in their passage's band, and how many hashes each passage's band has in common with similar ones."""
    n = np.bincount(sets >> 32, minlength=n_passages)
    common, size = band_sizes(n, similarity)
    return sets[np.arange(len(sets)) - np.repeat(np.cumsum(n) - n, n) < np.repeat(size, n)], common


def alike_within(sets: np.ndarray, bands: np.ndarray, of_text: np.ndarray, similarity: float) -> np.ndarray:
    """Pairs (i, j) of alike passages of one text."""
    n, found = np.bincount(sets >> 32, minlength=len(of_text)), [np.empty((0, 2), np.int64)]
    own = bands >> 32
    order = np.lexsort((own, bands & 0xFFFFFFFF, of_text[own]))
    own, rank = own[order], (bands & 0xFFFFFFFF)[order]
    first = np.cumsum(n) - n
    left = np.arange(len(own))
    for step in range(1, len(own)):
        left = left[left + step < len(own)]
        left = left[(rank[left] == rank[left + step]) & (of_text[own[left]] == of_text[own[left + step]])]
        if not len(left):
            break
        i, j = np.divmod(np.unique(own[left] * len(n) + own[left + step]), len(n))
        near = np.minimum(n[i], n[j]) >= similarity * np.maximum(n[i], n[j])
        i, j = i[near], j[near]
        for k in range(0, len(i), 1 << 14):
            a, b = i[k:k + (1 << 14)], j[k:k + (1 << 14)]
            asked = (np.repeat(b, n[a]) << 32) | (sets[_ranges(first[a], first[a] + n[a])] & 0xFFFFFFFF)
            there = sets[np.minimum(np.searchsorted(sets, asked), len(sets) - 1)] == asked
            both = np.bincount(np.repeat(np.arange(len(a)), n[a]), weights=there, minlength=len(a))
            found.append(np.stack([a, b], axis=1)[both >= similarity * (n[a] + n[b] - both)])
    return np.unique(np.concatenate(found), axis=0)


def in_blocks(docs: DataFrame) -> DataFrame:
    """The texts, compressed in blocks of about ``BLOCK`` characters."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sizes = b["text"].str.len().to_numpy(np.int64)
            for _, own in b.groupby((np.cumsum(sizes) - sizes) // BLOCK):
                data = [t.encode("utf-8", "surrogatepass") for t in own["text"]]
                yield pd.DataFrame({"doc_ids": [own["doc_id"].to_numpy()], "sizes": [np.array([len(d) for d in data], np.int32)], "texts": [zstandard.compress(b"".join(data), 3)]})

    return texts(docs).mapInPandas(run, BLOCKS).select(F.monotonically_increasing_id().alias("block"), "*")


def _texts_of(row) -> list[str]:
    data, ends = zstandard.decompress(row.texts), np.cumsum(row.sizes).tolist()
    return [data[i:j].decode("utf-8", "surrogatepass") for i, j in zip([0, *ends], ends)]


def shared_passages(docs: DataFrame, least_words: int, shingle_words: int, similarity: float) -> DataFrame:
    """The passages whose bands share enough hashes with those of other documents to be alike or equal to one of them.

    Most passages don't. First only the distinct hashes of each block's bands travel, packed, and the shared ones come back to the block.
    ``near`` has the passages of the same text that are alike. Of equal passages of a text only the first has words, band, common and near.
    """
    blocks = stored(in_blocks(docs), "text-blocks")
    groups = int(blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()[0] or 0) // (12 * GROUP) + 1

    def short(values: np.ndarray) -> np.ndarray:
        return (values << np.uint64(8)) >> np.uint64(64 - BITS)

    def parts(passages: Passages) -> Iterator[Passages]:
        part = np.cumsum(passages.last - passages.first) // SETS
        for k in np.unique(part):
            yield passages.take(np.flatnonzero(part == k))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for b in batches for row in b.itertuples()):
            passages, _, shingles = find_passages(_texts_of(row), least_words, shingle_words)
            if not len(passages.text):
                continue
            values, ranks = np.unique(shingles, return_inverse=True)
            hashes, ids, held = short(values), np.unique(row.doc_ids, return_inverse=True)[1], []
            for own in parts(passages):
                bands, _ = bands_of(sets_of(own, ranks, shingle_words), len(own.text), similarity)
                held.append(np.unique((hashes[bands & 0xFFFFFFFF] << np.uint64(64 - BITS)) | ids[own.text[bands >> 32]].astype(np.uint64)))
            keys, n_docs = np.unique(np.unique(np.concatenate(held)) >> np.uint64(64 - BITS), return_counts=True)
            part = (keys * np.uint64(groups)) >> np.uint64(BITS)
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(keys)]
            yield pd.DataFrame([(row.block, int(part[i]), pack(np.diff(keys[i:j], prepend=np.uint64(0))), pack(np.minimum(n_docs[i:j], 2))) for i, j in zip(edges, edges[1:])],
                               columns=["block", "part", "keys", "n_docs"])

    def shared(group: pd.DataFrame) -> pd.DataFrame:
        asked = [np.cumsum(unpack(k), dtype=np.uint64) for k in group["keys"]]
        _, places = np.unique(np.concatenate(asked), return_inverse=True)
        several = (np.bincount(places, weights=np.concatenate([unpack(n) for n in group["n_docs"]])) > 1)[places]
        edges = np.cumsum([len(a) for a in asked])[:-1]
        return pd.DataFrame({"block": group["block"], "keys": [pack(np.diff(a[s], prepend=np.uint64(0))) for a, s in zip(asked, np.split(several, edges))]})

    def keep(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in block.itertuples() if len(found) else ():
            own_texts = _texts_of(row)
            passages, hashes, shingles = find_passages(own_texts, least_words, shingle_words)
            values, ranks = np.unique(shingles, return_inverse=True)
            hit = np.isin(short(values), np.concatenate([np.cumsum(unpack(k), dtype=np.uint64) for k in found["keys"]]))
            kept = []
            for own in parts(passages):
                bands, common = bands_of(sets_of(own, ranks, shingle_words), len(own.text), similarity)
                kept.append(own.take(np.bincount((bands >> 32)[hit[bands & 0xFFFFFFFF]], minlength=len(common)) >= common))
            passages = Passages(*map(np.concatenate, zip(*kept)))
            if not len(passages.text):
                continue
            digests = np.array([xxhash.xxh3_128_digest(hashes[i:j].tobytes()) for i, j in zip(passages.first.tolist(), passages.last.tolist())], dtype=object)
            start, length = passages.start - np.cumsum([0] + [len(t) + 1 for t in own_texts])[passages.text], passages.end - passages.start
            rows = pd.DataFrame({"doc_id": np.asarray(row.doc_ids)[passages.text], "text_id": (row.block << 16) + passages.text, "start": start, "length": length, "passage": digests})
            first = np.flatnonzero(~rows.duplicated(["text_id", "passage"]))
            own, digests = passages.take(first), digests[first]
            sets = sets_of(own, ranks, shingle_words)
            bands, common = bands_of(sets, len(first), similarity)
            near: list[list[bytes]] = [[] for _ in first]
            for i, j in alike_within(sets, bands, own.text, similarity).tolist():
                near[i].append(digests[j])
            out += [rows.iloc[first].assign(
                words=[own_texts[t][i:i + n] for t, i, n in zip(own.text.tolist(), start[first].tolist(), length[first].tolist())],
                band=np.array([*np.split(values[bands & 0xFFFFFFFF].view(np.int64), np.flatnonzero(np.diff(bands >> 32)) + 1), None], dtype=object)[:-1], common=common, n=np.bincount(sets >> 32), near=near),
                rows.drop(rows.index[first]).assign(words="", band=[()] * (len(rows) - len(first)), common=0, n=0, near=[()] * (len(rows) - len(first)))]
        return pd.concat(out) if out else pd.DataFrame(columns=[c.split()[0] for c in PASSAGE.split(", ")])

    found = (blocks.mapInPandas(split, "block bigint, part bigint, keys binary, n_docs binary")
             .groupBy("part").applyInPandas(shared, "block bigint, keys binary"))
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(keep, PASSAGE)


def _similar(pairs: DataFrame, rows: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Those of ``pairs`` (src, dst) whose shingle sets have at least the Jaccard ``similarity``."""

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        out, shingles = [], lru_cache(1 << 12)(lambda x: shingle_set(words(x), shingle_words))
        for x, y in zip(a, b):
            p, q = shingles(x), shingles(y)
            out.append(len(p & q) >= similarity * len(p | q))
        return pd.Series(out, dtype=bool)

    wanted = stored(pairs.select(F.explode(F.array("src", "dst")).alias("passage")).distinct(), "wanted-passages")
    read = stored(rows.select("passage", "words").join(wanted, "passage").dropDuplicates(["passage"]), "passage-texts")
    return (pairs.join(read.select(F.col("passage").alias("src"), F.col("words").alias("a")), "src")
            .join(read.select(F.col("passage").alias("dst"), F.col("words").alias("b")), "dst")
            .filter(alike("a", "b")).select("src", "dst"))


def _may_be_alike(a: str, b: str, similarity: float) -> F.Column:
    """Whether two passages of different documents can have the wanted similarity, as far as their bands tell.

    What they share is in both bands, or lies behind the end of the band that ends first.
    """
    col = lambda x, name: F.col(f"{x}.{name}")
    behind = F.greatest(*[col(x, "n") - F.size(col(x, "band")) for x in (a, b)])
    return ((F.least(col(a, "first_id"), col(b, "first_id")) < F.greatest(col(a, "last_id"), col(b, "last_id")))
            & (F.size(F.array_intersect(col(a, "band"), col(b, "band"))) + behind + 1e-6 >= (col(a, "n") + col(b, "n")) * (similarity / (1 + similarity))))


def _one_each(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (src, dst) of every passage in ``members`` (key, p) with one of those that share its key, another one for each key."""
    one = members.groupBy("key").agg(F.min(F.struct(F.xxhash64("p.passage", "key").alias("rank"), "p")).alias("one")).select("key", F.col("one.p").alias("q"))
    return (members.join(one, "key").filter("p.passage != q.passage").filter(_may_be_alike("p", "q", similarity))
            .select(F.least("p.passage", "q.passage").alias("src"), F.greatest("p.passage", "q.passage").alias("dst")).distinct())


def _across(members: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (src, dst) of all passages in ``members`` that share a key and may be alike, but have no class in common yet."""
    named = members.join(classes.withColumnRenamed("passage", "of"), F.col("p.passage") == F.col("of"), "left").select("key", "p", F.coalesce("class", "p.passage").alias("class"))
    a, b = (named.select("key", F.col("p").alias(x), F.col("class").alias(f"class_{x}")) for x in "pq")
    return (a.join(b, "key").filter("p.passage < q.passage and class_p != class_q").filter(_may_be_alike("p", "q", similarity))
            .select(F.col("p.passage").alias("src"), F.col("q.passage").alias("dst")).distinct())


def _components(links: DataFrame) -> DataFrame:
    """(passage, class_id) of all passages with a link."""
    both = stored(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))), "passage-links")
    found = connected_components(both.select(F.col("src").alias("doc_id")).distinct(), both,
                                 scratch_path(links.sparkSession, "passages"))
    return found.select(F.col("doc_id").alias("passage"), F.col("component").alias("class"))


def repeated_passages(docs: DataFrame, least_words: int = 50, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Every passage that also occurs, alike or equal, in another document.

    Returns doc_id, start and length (in characters), class_id (hexadecimal,
    shared by all passages that links connect), keep_id (the smallest doc_id of
    the class) and removed (true in every other document). Passages that repeat
    within one document only are left alone, and so are texts below
    ``least_words`` words, empty and null ones. Rows without a doc_id give nothing.

    Only passages of different documents are linked, and no such link is left out: those that share a hash are first compared with one
    of them, and then with all that are not in the same class by then. The shingles are at most as long as the shortest passage.
    """
    shingle_words = min(shingle_words, least_words)
    rows = stored(shared_passages(docs, least_words, shingle_words, similarity), "shared-passages")
    first = rows.filter("common > 0")
    distinct = stored(first.groupBy("passage").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.min("text_id").alias("text_id"), F.first("band").alias("band"),
                                                  F.first("common").alias("common"), F.first("n").alias("n")), "distinct-passages")
    a, b = (distinct.select(F.col("passage").alias(x), F.col("first_id").alias(f"first_{x}"), F.col("last_id").alias(f"last_{x}")) for x in ("src", "dst"))
    within = stored(first.select(F.col("passage").alias("src"), F.explode("near").alias("dst")).distinct().join(a, "src").join(b, "dst")
                    .filter("least(first_src, first_dst) < greatest(last_src, last_dst)").select("src", "dst"), "links-within")
    # Passages with the same first text were compared there.
    keys = distinct.select("passage", "text_id", F.explode(F.expr("slice(band, 1, size(band) - common + 1)")).alias("key"))
    several = keys.groupBy("key").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).filter("low < high").select("key")
    members = stored(keys.join(several, "key").select("passage", "key").join(distinct, "passage")
                     .select("key", F.struct("passage", "first_id", "last_id", "n", "band").alias("p")), "passages-by-key")
    links = stored(within.unionByName(_similar(stored(_one_each(members, similarity), "first-pairs"), first, shingle_words, similarity)), "first-links")
    further = stored(_across(members, _components(links), similarity), "further-pairs")
    classes = _components(links.unionByName(_similar(further, first, shingle_words, similarity)))
    named = rows.select("doc_id", "start", "length", "passage").join(classes, "passage", "left").withColumn("class", F.coalesce("class", "passage"))
    groups = named.groupBy("class").agg(F.min("doc_id").alias("keep_id"), F.max("doc_id").alias("last_id")).filter("keep_id < last_id")
    return (named.join(groups, "class")
            .select("doc_id", "start", "length", F.lower(F.hex("class")).alias("class_id"), "keep_id",
                    (F.col("doc_id") != F.col("keep_id")).alias("removed")))
