"""Score documents by the cross-entropy difference of two n-gram models.

A target model is counted on chosen documents and a background model on all of
them. Both are interpolated bigram models of the same form over the corpus's
own vocabulary. Each token has a loss under either model; a document's score is
the mean difference, which is lowest for documents that resemble the target
more than the corpus as a whole. A document is never scored by its own words: its
counts are taken out of both models first, so documents named as targets score like others of their kind.

Every word and every pair of words has a count of its own, however many there
are. Documents are taken in blocks. A block passes on its distinct words and pairs
with their counts, these are added up in as many groups as the corpus needs, and
the sums go back to the blocks that asked for them. Words and pairs are
named by 63-bit hashes: among a billion of them, two share a name with a chance of about 5%.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.common import pack, stored, texts, unpack
from presswork.llm.shingles import shingle_hashes, word_hashes, words

PAIR_WEIGHT = 0.6      # of the bigram estimate, after words that the model knows; the rest is the unigram's
BLOCK = 1 << 20        # tokens after which a block of documents ends
GROUP = 1 << 22        # tokens whose counts are added up at a time
START = np.uint64(1)   # mark before every text
ODD = np.uint64(1)     # names of words are odd, those of pairs even


def blocks_of(docs: DataFrame) -> DataFrame:
    """Blocks of whole documents (doc_id, text, in_target), with their tokens as places in the block's own vocabulary."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        ids, chosen, tokens, size = [], [], [], 0

        def block() -> pd.DataFrame:
            vocabulary, places = np.unique(np.concatenate(tokens), return_inverse=True)
            lengths = np.array([len(t) - 1 for t in tokens])
            return pd.DataFrame({"block": [number], "doc_ids": [ids], "in_target": [chosen], "vocabulary": [pack(vocabulary)], "tokens": [pack(places)],
                                 "n_target": [lengths[chosen].sum()], "n_all": [lengths.sum()]})

        for b in batches:
            for doc_id, text, in_target in zip(b["doc_id"], b["text"], b["in_target"]):
                ids.append(doc_id)
                chosen.append(in_target)
                tokens.append(np.concatenate([[START], word_hashes(words(text)) | ODD]))
                size += len(tokens[-1])
                if size >= BLOCK:
                    yield block()
                    number += 1
                    ids, chosen, tokens, size = [], [], [], 0
        if ids:
            yield block()

    return docs.mapInPandas(run, "block bigint, doc_ids array<bigint>, in_target array<boolean>, vocabulary binary, tokens binary, "
                                 "n_target bigint, n_all bigint")


def names_of(vocabulary: bytes, tokens: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted names of a block's words and pairs; the place of each token's and each pair's name; the document of each token.

    A start mark has no token before it. Its pair is that of the mark with itself, which nothing reads.
    """
    found = unpack(vocabulary)[unpack(tokens)]
    starts = found == START
    pairs = shingle_hashes(np.concatenate([[START], found]), 2) & ~ODD
    pairs[starts] = 0
    names, places = np.unique(np.concatenate([found, pairs]), return_inverse=True)
    return names, places[:len(found)], places[len(found):], np.cumsum(starts) - 1


def own_counts(places: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """How often each token's name occurs in the token's own document."""
    _, same, counts = np.unique(doc * (places.max() + 1) + places, return_inverse=True, return_counts=True)
    return counts[same]


def count_names(blocks: DataFrame, groups: int) -> DataFrame:
    """Counts in the target and in all documents of every name in every block, in the order of the names.

    Returns block, part (its place among the block's parts), target, background, and n_words: distinct words
    of the corpus, each counted in one row.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for block, in_target, vocabulary, tokens in zip(b["block"], b["in_target"], b["vocabulary"], b["tokens"]):
                names, single, pair, doc = names_of(vocabulary, tokens)
                chosen = np.asarray(in_target, dtype=bool)[doc]
                background = np.bincount(single, minlength=len(names)) + np.bincount(pair, minlength=len(names))
                target = np.bincount(single[chosen], minlength=len(names)) + np.bincount(pair[chosen], minlength=len(names))
                part = ((names >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
                edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(names)]
                yield pd.DataFrame([(block, int(part[i]), pack(np.diff(names[i:j], prepend=np.uint64(0))), pack(target[i:j]), pack(background[i:j]))
                                    for i, j in zip(edges, edges[1:])], columns=["block", "part", "names", "target", "background"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        asked = [np.cumsum(unpack(n), dtype=np.uint64) for n in group["names"]]
        names, places = np.unique(np.concatenate(asked), return_inverse=True)
        edges = np.cumsum([len(a) for a in asked])[:-1]
        out = group[["block", "part"]].copy()
        for model in ("target", "background"):
            total = np.bincount(places, weights=np.concatenate([unpack(c) for c in group[model]]))
            out[model] = [pack(total[p]) for p in np.split(places, edges)]
        out["n_words"] = [int((names[names != START] & ODD).sum())] + [0] * (len(group) - 1)
        return out

    parts = blocks.select("block", "in_target", "vocabulary", "tokens").mapInPandas(split, "block bigint, part bigint, names binary, target binary, background binary")
    return parts.groupBy("part").applyInPandas(add, "block bigint, part bigint, target binary, background binary, n_words bigint")


def score(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Score every whole text against the documents named in ``target_ids`` (doc_id).

    Returns doc_id, n_tokens, target_loss and background_loss (mean nats per
    token) and score (their difference; lower is closer to the target). Each document is
    scored by the counts of all others. Null and empty texts have no tokens and score 0. Without any other target document
    the target model is uniform. Repeated rows are counted and scored each;
    rows without a doc_id are neither.
    """
    # Texts are shuffled to the ids, never ids sent to all texts: the target may grow with the corpus.
    chosen = target_ids.filter("doc_id is not null").select(F.col("doc_id").cast("bigint")).distinct().withColumn("in_target", F.lit(True))
    marked = (texts(docs).join(chosen.hint("shuffle_hash"), "doc_id", "left")
              .select("doc_id", "text", F.coalesce("in_target", F.lit(False)).alias("in_target")))
    blocks = stored(blocks_of(marked), "token-blocks")
    sizes = [n or 0 for n in blocks.agg(F.sum("n_target"), F.sum("n_all")).first()]
    counted = stored(count_names(blocks, math.ceil((sizes[1] + 1) / GROUP)), "token-counts")
    n_words = counted.agg(F.sum("n_words")).first()[0] or 0

    def losses(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        _, single, pair, doc = names_of(block["vocabulary"][0], block["tokens"][0])
        ids, chosen = block["doc_ids"][0], np.asarray(block["in_target"][0], dtype=bool)[doc]
        follows = np.flatnonzero(np.diff(doc, prepend=-1) == 0)  # every token but the start marks
        n_tokens = np.bincount(doc[follows], minlength=len(ids))
        out = {"doc_id": ids, "n_tokens": n_tokens}
        counts = counts.sort_values("part")
        own_single, own_pair = own_counts(single, doc), own_counts(pair, doc)
        for model, size, counted in zip(("target", "background"), sizes, (chosen, np.ones(len(doc), dtype=bool))):
            count = np.concatenate([unpack(c) for c in counts[model]]).astype(float)
            word, both = count[single] - own_single * counted, (count[pair] - own_pair * counted)[follows]
            before = word[follows - 1]
            others = size - (n_tokens[doc] * counted)[follows]
            likely = (word[follows] + 1) / (others + n_words)
            likely = np.where(before > 0, PAIR_WEIGHT * both / np.maximum(before, 1) + (1 - PAIR_WEIGHT) * likely, likely)
            out[model + "_loss"] = np.bincount(doc[follows], weights=-np.log(likely), minlength=len(ids)) / np.maximum(n_tokens, 1)
        return pd.DataFrame(out | {"score": out["target_loss"] - out["background_loss"]})

    return (blocks.select("block", "doc_ids", "in_target", "vocabulary", "tokens").groupBy("block").cogroup(counted.drop("n_words").groupBy("block"))
            .applyInPandas(losses, "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double"))
