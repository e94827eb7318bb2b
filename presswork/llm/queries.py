"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm import (decontaminate, exact_dedup, language, lm_scores, packing, paragraphs, quality, simhash,
                           suffix_family, token_store, vector_codes)
from presswork.llm.common import stored
from presswork.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level BPE tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(count: int) -> F.Column:
    """A fixed fold of every document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def _held_out(scored: DataFrame, held_out: F.Column) -> DataFrame:
    first, *rest = scored.columns
    return scored.select(first, held_out.alias("held_out"), *rest)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of training."""
    docs = _table(spark, folder, "documents")
    network = quality.train(docs, _table(spark, folder, "labels").filter(_fold(3) != 1))
    return _held_out(quality.score(docs, network), _fold(3) == 1)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    docs = _table(spark, folder, "documents")
    return _held_out(language.identify(docs, language.train(docs.filter(_fold(4) != 2))), _fold(4) == 2)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found inside a document."""
    return decontaminate.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def target_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the good and harmless ones, by token loss."""
    good = _table(spark, folder, "labels").filter("quality = 1 and toxic = 0")
    return lm_scores.score(_table(spark, folder, "documents"), good)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in sequences of 4096 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file(), end_id=1, capacity=4096)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, against a new digest index."""
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "digest-index"))
    return exact_dedup.deduplicate(_table(spark, folder, "documents"), index)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and read them back."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), path, tokenizer_file(), end_id=2)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that several documents share."""
    return paragraphs.repeated_passages(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy component of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def cut_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the strings of 50 bytes that an earlier one has."""
    return suffix_family.cut_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n_removed"),
        F.size("lengths").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding, its error, and the error of all embeddings with its label."""
    coded, codebooks = vector_codes.encode(_table(spark, folder, "embeddings"))
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
