"""Token ids on disk: one small compressed frame per document, with a shared dictionary.

A store is a folder with three Parquet tables:

* ``blocks``: documents in ascending doc_id order, about a megabyte of frames to
  a row, with the offset index of the block: each document's place, compressed
  size, token count and number of ids before it;
* ``ranges``: the number of ids before each range of blocks;
* ``dictionary``: the zstandard dictionary, its hash, and the width of an id.

A frame can be read alone, so one short document costs one small read and no
decompression of its neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.common import texts
from presswork.llm.tokens import encoder

BLOCK_BYTES = 1 << 20
SAMPLE_DOCUMENTS = 1000  # the dictionary is trained on so many documents, chosen by hash,
SAMPLE_IDS = 8192        # and on so many ids of each
DICTIONARY_BYTES = 64 << 10
LISTS = {"doc_ids": "bigint", "places": "bigint", "sizes": "bigint", "tokens": "bigint", "starts": "bigint"}
BLOCK = "range_no int, dictionary_hash string, frames binary, " + ", ".join(f"{k} array<{v}>" for k, v in LISTS.items())


def train_dictionary(rows: DataFrame, tokenizer: str, width: str) -> bytes:
    """A zstandard dictionary from the serialised ids of a bounded sample; empty for very small tables."""
    chosen = [r[0] for r in rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect()]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"ids": [np.frombuffer(encoder(tokenizer).encode(t), "<u4")[:SAMPLE_IDS].astype(width).tobytes()
                                        for t in b["text"]]})

    samples = [bytes(r[0]) for r in rows.filter(F.col("doc_id").isin(chosen)).select("text").mapInPandas(run, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(samples)).as_bytes()
    except zstandard.ZstdError:  # too few samples to find common parts in
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode all documents and write them as a store at the new folder ``path``.

    Each document's ids end with ``end_id``; a null or empty text is that id
    alone. Repeated rows of a doc_id are all kept, side by side; rows without a
    doc_id are left out. An empty table gives an empty store.
    """
    spark = docs.sparkSession
    rows = texts(docs)
    width = "<u2" if max(end_id, encoder(tokenizer).library.get_vocab_size()) < 1 << 16 else "<u4"
    dictionary = train_dictionary(rows, tokenizer, width)
    name = hashlib.sha256(dictionary).hexdigest()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        before, place, frames, lists = 0, 0, [], {k: [] for k in LISTS}

        def block() -> pd.DataFrame:
            return pd.DataFrame({"range_no": [TaskContext.get().partitionId()], "dictionary_hash": name,
                                 "frames": [b"".join(frames)]} | {k: [np.array(v)] for k, v in lists.items()})

        for b in batches:
            for doc_id, text in zip(b["doc_id"], b["text"]):
                ids = np.frombuffer(encode(text) + end, dtype="<u4")
                frames.append(packer.compress(ids.astype(width).tobytes()))
                for k, v in zip(LISTS, (doc_id, place, len(frames[-1]), len(ids), before)):
                    lists[k].append(v)
                before += len(ids)
                place += len(frames[-1])
                if place >= BLOCK_BYTES:
                    yield block()
                    place, frames, lists = 0, [], {k: [] for k in LISTS}
        if frames:
            yield block()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(run, BLOCK).write.parquet(f"{path}/blocks"))
    totals = (spark.read.parquet(f"{path}/blocks").select("range_no", F.explode("tokens").alias("n"))
              .groupBy("range_no").agg(F.sum("n").alias("ids")))
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    totals.select("range_no", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("ids_before")).write.parquet(f"{path}/ranges")
    (spark.createDataFrame([(name, bytearray(dictionary), width)], "hash string, dictionary binary, width string")
     .coalesce(1).write.parquet(f"{path}/dictionary"))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a store, all documents or only ``doc_ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids. Only the frames of
    the wanted documents are decompressed.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    name, dictionary, width = stored["hash"], bytes(stored["dictionary"]), stored["width"]
    if hashlib.sha256(dictionary).hexdigest() != name:
        raise ValueError(f"the dictionary of {path} is damaged")
    wanted = None if doc_ids is None else np.array(sorted(set(doc_ids)), dtype=np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")
    if wanted is not None:
        blocks = blocks.filter(F.arrays_overlap("doc_ids", F.lit([int(x) for x in wanted]).cast("array<bigint>")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for b in batches:
            for row in b.itertuples():
                if row.dictionary_hash != name:
                    raise ValueError("a block was written with another dictionary")
                take = np.arange(len(row.doc_ids)) if wanted is None else np.flatnonzero(np.isin(row.doc_ids, wanted))
                frames = memoryview(row.frames)
                ids = [np.frombuffer(reader.decompress(frames[p:p + s]), dtype=width).astype("<u4").tobytes()
                       for p, s in zip(row.places[take], row.sizes[take])]
                yield pd.DataFrame({"doc_id": row.doc_ids[take], "start": row.ids_before + row.starts[take],
                                    "n_tokens": row.tokens[take], "ids": ids})

    ranges = spark.read.parquet(f"{path}/ranges")
    return blocks.join(ranges, "range_no").mapInPandas(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
