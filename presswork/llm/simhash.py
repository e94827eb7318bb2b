"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A 64-bit fingerprint is taken from the word shingles of each whole text.
Documents are linked when their fingerprints differ in a few bits only, and
linked documents form components.

Equal fingerprints are merged first. The distinct ones are then dealt to
shards by a vantage-point tree: a node keeps one fingerprint and a radius,
and sends the others inside or outside by their Hamming distance to it. By the
triangle inequality, two fingerprints at most ``r`` bits apart have distances
to any vantage point that differ by ``r`` at most, so only fingerprints within
``r`` of the boundary go to both sides. Every shard goes on splitting in the
same way and compares the rest directly: no pair is missed.

Random 64-bit fingerprints nearly all lie close to 32 bits from any vantage
point, which would put most of them on the boundary. Two trees are therefore
used, each over one half of the bits: of two fingerprints that differ in up to
``d`` bits, one half differs in ``d // 2`` bits at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.common import stored, texts
from presswork.operators.topics import connected_components
from presswork.session import scratch_path

SEED = 42
HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)
DIRECT = 512          # so many fingerprints are compared directly
SHARD_ROWS = 20_000   # aim for the size of a shard
SAMPLE_ROWS = 100_000  # most fingerprints that the upper tree is fitted on


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of one text: a bit is set when over half of the shingle hashes have it set."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint bigint) of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in b["text"]), dtype=np.uint64, count=len(b))
            yield pd.DataFrame({"doc_id": b["doc_id"], "fingerprint": values.view(np.int64)})

    return texts(docs).mapInPandas(run, "doc_id bigint, fingerprint bigint")


def _split(points: np.ndarray, mask: np.uint64, radius: int):
    """The best vantage point of a few and its radius, with the two sides; None if none splits well."""
    best = None
    for vantage in points[np.linspace(0, len(points) - 1, 5).astype(int)]:
        distance = np.bitwise_count((points ^ vantage) & mask)
        inside = np.cumsum(np.bincount(distance, minlength=65))
        outside = len(points) - np.concatenate([np.zeros(radius, inside.dtype), inside])[:65]  # by limit: distance over limit - radius
        limit = int(np.argmin(np.maximum(inside, outside)))
        larger = max(inside[limit], outside[limit])
        if best is None or larger < best[0]:
            best = (larger, vantage, limit, distance)
    larger, vantage, limit, distance = best
    if larger > 0.85 * len(points):
        return None
    return vantage, limit, distance <= limit, distance > limit - radius


def fit_tree(sample: np.ndarray, mask: np.uint64, radius: int, leaf_rows: float) -> list[tuple]:
    """Nodes (vantage, limit, inside, outside) of a vantage-point tree; leaves are (None, shard, 0, 0)."""
    nodes: list[tuple] = []
    shards = 0

    def grow(points: np.ndarray) -> int:
        nonlocal shards
        place = len(nodes)
        nodes.append(())
        found = _split(points, mask, radius) if len(points) > max(leaf_rows, 16) else None
        if found is None:
            nodes[place] = (None, shards, 0, 0)
            shards += 1
        else:
            vantage, limit, inside, outside = found
            nodes[place] = (vantage, limit, grow(points[inside]), grow(points[outside]))
        return place

    grow(sample)
    return nodes


def shards_of(points: np.ndarray, nodes: list[tuple], mask: np.uint64, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, shard) of every shard that each fingerprint belongs to."""
    found = []
    todo = [(0, np.arange(len(points)))]
    while todo:
        place, rows = todo.pop()
        vantage, limit, inside, outside = nodes[place]
        if vantage is None:
            found.append((rows, np.full(len(rows), limit)))
        elif len(rows):
            distance = np.bitwise_count((points[rows] ^ vantage) & mask)
            todo += [(inside, rows[distance <= limit]), (outside, rows[distance > limit - radius])]
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _direct_links(points: np.ndarray, rows: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is linked among ``rows``.

    Grows one component at a time and compares its newest members only with
    fingerprints that have no component yet, so a dense group takes few steps.
    """
    if len(rows) <= DIRECT:
        a, b = np.nonzero(np.triu(np.bitwise_count(points[rows, None] ^ points[None, rows]) <= distance, 1))
        return rows[a], rows[b]
    links_a, links_b = [], []
    rest = rows
    while len(rest):
        first, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            now, front = front[:64], front[64:]
            near = (np.bitwise_count(points[now, None] ^ points[None, rest]) <= distance).any(axis=0)
            links_a.append(np.full(near.sum(), first))
            links_b.append(rest[near])
            front, rest = np.concatenate([front, rest[near]]), rest[~near]
    return (np.concatenate(links_a), np.concatenate(links_b)) if links_a else (rows[:0], rows[:0])


def linked(points: np.ndarray, mask: np.uint64, distance: int) -> np.ndarray:
    """For each of the distinct fingerprints the first position that it is linked with, itself included.

    Finds every pair of at most ``distance`` bits whose bits under ``mask``
    differ in ``distance // 2`` at most.
    """
    links_a, links_b = [], []
    todo = [(np.arange(len(points)), ((mask, distance // 2), (ALL_BITS, distance)))]
    while todo:
        rows, ways = todo.pop()
        found = None
        while len(rows) > DIRECT and ways and found is None:
            found = _split(points[rows], *ways[0])
            ways = ways if found else ways[1:]  # many share these bits: go on with all bits
        if found is None:
            a, b = _direct_links(points, rows, distance)
            links_a.append(a)
            links_b.append(b)
        else:
            todo += [(rows[found[2]], ways), (rows[found[3]], ways)]
    a, b = np.concatenate(links_a), np.concatenate(links_b)
    label = np.arange(len(points))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Give every document its fingerprint and the component of near copies that it is in.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked; a component holds all that can be reached over links. Texts with
    fewer words than a shingle are one shingle; empty and null texts have
    fingerprint zero and are linked like any other. Repeated rows get a row
    each; rows without a doc_id get none; an empty table gives no rows.

    The upper tree is fitted on up to SAMPLE_ROWS fingerprints; all of them are
    dealt out and searched. A shard that one tight group fills stays small: at
    most 43,745 fingerprints lie within three bits of any one.

    Returns doc_id, fingerprint (16 hex digits), component_id (the smallest
    doc_id that can be reached, itself included).
    """
    spark = docs.sparkSession
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    total = distinct.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = (distinct.select("fingerprint")
              .filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).toPandas())
    sample = np.sort(sample["fingerprint"].to_numpy(dtype=np.int64)).view(np.uint64)
    sample = np.random.default_rng(SEED).permutation(sample)
    radius = max_bits // 2
    trees = spark.sparkContext.broadcast([fit_tree(sample, m, radius, SHARD_ROWS * share) for m in HALVES])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            points = b["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
            for half, mask in enumerate(HALVES):
                rows, shard = shards_of(points, trees.value[half], mask, radius)
                yield pd.DataFrame({"half": np.int32(half), "shard": shard.astype(np.int64),
                                    "fingerprint": points[rows].view(np.int64), "doc_id": b["doc_id"].to_numpy()[rows]})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("doc_id")
        ids = shard["doc_id"].to_numpy(dtype=np.int64)
        first = linked(shard["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64), HALVES[shard["half"].iloc[0]], max_bits)
        joined = first != np.arange(len(ids))
        return pd.DataFrame({"src": ids[joined], "dst": ids[first[joined]]})

    links = (distinct.mapInPandas(deal, "half int, shard bigint, fingerprint bigint, doc_id bigint")
             .groupBy("half", "shard").applyInPandas(search, "src bigint, dst bigint"))
    links = stored(links, "fingerprint-links").distinct()
    both = stored(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))), "both-ways")
    components = connected_components(both.select(F.col("src").alias("doc_id")).distinct(), both,
                                      scratch_path(spark, "near-copies"))
    groups = (distinct.join(components, "doc_id", "left")
              .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return (marked.join(groups, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
