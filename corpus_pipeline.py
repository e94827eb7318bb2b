"""From raw documents to packed training sequences, one stored stage at a time.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the
documents table and ``folder`` holds the other tables. All stages but the last return
the documents that stay, with the same columns. A stage's result is written as
Parquet before the next one reads it, so an interrupted run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.llm import decontaminate, exact_dedup, language, packing, simhash
from presswork.llm.common import drop_documents, keep_documents, stored
from presswork.llm.queries import tokenizer_file
from presswork.session import scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; if none has a label, all stay."""
    model = language.train(docs)
    if model.languages == [language.UNKNOWN]:
        return docs
    return keep_documents(docs, language.identify(docs, model).filter("accepted"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_copies(docs, exact_dedup.DigestIndex(spark, scratch_path(spark, "digest-index")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return keep_documents(docs, simhash.near_duplicates(docs, shingle_words=3, max_bits=3).filter("doc_id = component_id"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_documents(docs, decontaminate.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file(), end_id=1, capacity=4096)


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", remove_exact_copies),
    ("SimHash near-dedup", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
