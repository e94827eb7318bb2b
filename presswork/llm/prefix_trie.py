"""The trie of conversation beginnings: which conversations share their first turns, and what that saves.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it. A model that keeps its state at every node reads
each shared turn once, so a node saves the bytes of its last turn for every member but one.

Sums over subtrees come from an Euler tour. Every node gets an arc that enters
it and one that leaves it, and every arc knows the next one. Pointer jumping
ranks this list in rounds that double the distance covered, in all partitions at
once. A running total over the arcs in tour order then gives what lies between a
node's two arcs: its subtree. No task holds a tree, a conversation or a tour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.ids import with_dense_index
from presswork.functions.sequence import next_values, running_totals
from presswork.llm.common import stored

PIECE = 50_000  # ids that are written together before they are hashed
ENTER, LEAVE = b"\x00", b"\x01"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): every turn with its place in the conversation, from 0.

    Turns are ordered by ``turn``, null first, and at equal turns by role and text. A null role or text is
    empty. Rows without a conv_id are left out.
    """
    rows = (conversations.filter("conv_id is not null")
            .select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]))
    numbered = with_dense_index(rows, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "row_no")
    first = numbered.groupBy("conv_id").agg(F.min("row_no").alias("first_row"))
    return numbered.join(first, "conv_id").select("conv_id", (F.col("row_no") - F.col("first_row")).alias("place"), "role", "text")


def _beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, n_bytes, is_last): the node that every turn leads to.

    A node is named by two sums of 64-bit hashes over its turns, each hashed with its place. Sums can be taken
    over ranges, so a conversation of any length is spread over many tasks.
    """
    hashed = turns.select("conv_id", "place", F.octet_length("text").cast("bigint").alias("n_bytes"),
                          *[F.xxhash64(F.lit(i), "place", "role", "text").cast("decimal(20,0)").alias(f"h{i}") for i in (1, 2)])
    summed = stored(running_totals(hashed, ["conv_id", "place"], ["h1", "h2"]), "turn-sums")
    before = [(F.col(f"run_h{i}") - F.col(f"h{i}")).alias(f"before{i}") for i in (1, 2)]
    ends = summed.groupBy("conv_id").agg(F.max("place").alias("last_place"))
    starts = summed.filter("place = 0").select("conv_id", *before).join(ends, "conv_id")

    def name(depth, *sums) -> F.Column:
        return F.unhex(F.md5(F.concat_ws(" ", depth, *[s.cast("decimal(38,0)") for s in sums])))

    here = [F.col(f"run_h{i}") - F.col(f"before{i}") for i in (1, 2)]
    return summed.join(starts, "conv_id").select(
        "conv_id", (F.col("place") + 1).alias("depth"), name(F.col("place") + 1, *here).alias("node"),
        name(F.col("place"), *[h - F.col(f"h{i}") for i, h in enumerate(here, 1)]).alias("parent"),
        "n_bytes", (F.col("place") == F.col("last_place")).alias("is_last"))


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the hash of the ascending, comma-joined conv_ids of every node.

    Ids are joined in pieces in parallel. Only the pieces of a node meet in one task, which reads them one by one.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for part in (b[i:i + PIECE] for i in range(0, len(b), PIECE)):
                groups = part.groupby("node", sort=False)["conv_id"]
                yield pd.DataFrame([(node, ids.iloc[0], ",".join(map(str, ids))) for node, ids in groups], columns=["node", "first_id", "ids"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for b in batches:
            done = []
            for own, ids in zip(b["node"], b["ids"]):
                if own == node:
                    state.update(b"," + ids.encode())
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = (ends.repartitionByRange(parts, "node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInPandas(join, "node binary, first_id bigint, ids string"))
    return (pieces.repartition(parts, "node").sortWithinPartitions("node", "first_id")
            .mapInPandas(digest, "node binary, ends_sha256 string"))


def _arc(node, kind: bytes) -> F.Column:
    return F.concat(node, F.lit(kind))


def euler_tour(nodes: DataFrame) -> DataFrame:
    """(arc, next): the arcs of a depth-first tour over ``nodes`` (node, parent; null for the root). The last arc has no next."""
    first_child = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.min("node").alias("child"))
    around = next_values(nodes, ["parent"], ["node"], ["node"]).join(first_child, "node", "left")
    enter = F.struct(_arc(F.col("node"), ENTER).alias("arc"),
                     F.coalesce(_arc(F.col("child"), ENTER), _arc(F.col("node"), LEAVE)).alias("next"))
    leave = F.struct(_arc(F.col("node"), LEAVE).alias("arc"),
                     F.when(F.col("parent").isNotNull(), F.coalesce(_arc(F.col("next_node"), ENTER), _arc(F.col("parent"), LEAVE))).alias("next"))
    return around.select(F.explode(F.array(enter, leave)).alias("a")).select("a.*")


def rank_list(links: DataFrame) -> DataFrame:
    """(arc, after): how many arcs follow each one in the list ``links`` (arc, next).

    Every round replaces an arc's next one by the next one's next, so the rounds grow with the logarithm of the
    list. Arcs that have reached the end leave the joins, which keeps these free of hot keys.
    """
    state = stored(links.select("arc", "next", F.when(F.col("next").isNotNull(), 1).otherwise(0).cast("bigint").alias("after")), "arcs")
    while not (open_arcs := state.filter("next is not null")).isEmpty():
        ahead = state.select(F.col("arc").alias("next"), F.col("next").alias("then"), F.col("after").alias("further"))
        jumped = open_arcs.join(ahead, "next").select("arc", F.col("then").alias("next"), (F.col("after") + F.col("further")).alias("after"))
        state = stored(state.filter("next is null").unionByName(jumped), "arcs")
    return state.select("arc", "after")


def build(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Every node of the trie over ``conversations`` (conv_id, turn, role, text).

    ``conv_ids`` may name conversations without any turn, which belong to the root only. See
    :func:`ordered_turns` for nulls and ties. Repeated rows are repeated turns. Without a conversation there is no node.

    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's; null for the root), n_convs (members),
    n_children, n_leaves and saved_tokens (over the subtree, in bytes) and ends_sha256 (of the sorted, comma-joined
    conv_ids that end at the node).
    """
    turns = stored(_beginnings(ordered_turns(conversations)), "beginnings")
    every = turns.filter("depth = 1").select("conv_id")
    if conv_ids is not None:
        every = every.unionByName(conv_ids.filter("conv_id is not null").select(F.col("conv_id").cast("bigint"))).distinct()
    root = F.unhex(F.md5(F.lit("0 0 0")))
    members = turns.select("conv_id", "depth", "node", "parent", "n_bytes", "is_last").unionByName(
        every.join(turns.filter("depth = 1").select("conv_id", F.lit(True).alias("goes_on")), "conv_id", "left")
        .select("conv_id", F.lit(0).cast("bigint").alias("depth"), root.alias("node"), F.lit(None).cast("binary").alias("parent"),
                F.lit(0).cast("bigint").alias("n_bytes"), F.col("goes_on").isNull().alias("is_last")))
    nodes = stored(members.groupBy("node", "parent", "depth", "n_bytes").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), "nodes")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("n_beside"))
    nodes = stored(nodes.join(parents, "parent", "left"), "linked-nodes")
    # Below a node with one member lies a single path, with one leaf and nothing to save: the tour only needs its top.
    toured = nodes.filter("parent is null or n_convs > 1 or n_beside > 1")
    after = rank_list(euler_tour(toured.select("node", "parent")))
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    own = toured.select("node", "n_convs", "n_bytes").join(children, "node", "left").select(
        _arc(F.col("node"), ENTER).alias("arc"), (F.col("n_children").isNull() | (F.col("n_convs") == 1)).cast("bigint").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    weighed = after.join(own, "arc", "left").select((-F.col("after")).alias("position"), F.substring("arc", 1, 16).alias("node"),
                                                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("leaf", "saved")])
    totals = running_totals(weighed, ["position"], ["leaf", "saved"])
    below = totals.groupBy("node").agg(*[(F.max(f"run_{c}") - F.min(F.col(f"run_{c}") - F.col(c))).alias(c) for c in ("leaf", "saved")])
    return (nodes.join(below, "node", "left").join(_hashed_ids(members.filter("is_last").select("node", "conv_id")), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("leaf", F.lit(1)).cast("bigint").alias("n_leaves"),
                    F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
