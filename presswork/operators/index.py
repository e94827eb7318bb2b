"""Index building: tokens, vocabulary, stems, postings, n-grams, idf and TF-IDF weights.

Everything is a long-form table keyed by term and document, built from one
tokenisation pass. Stemming runs once per distinct token and is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions import text
from presswork.functions.stemmer import stem_col


def tokenize(docs: DataFrame, text_col: str = "content", key: str = "doc_id") -> DataFrame:
    """One row per token: (key, pos, token), pos 0-based within the text."""
    return docs.select(key, F.posexplode(text.tokens(text_col)).alias("pos", "token"))


def build_vocabulary(tokens: DataFrame) -> DataFrame:
    """Distinct unstemmed tokens with document frequency and total occurrences.

    Two-level aggregate: (token, doc) partials first, so a very common
    token never sends all its occurrences to one task.
    """
    per_doc = tokens.groupBy("token", "doc_id").agg(F.count(F.lit(1)).alias("c"))
    return per_doc.groupBy("token").agg(F.count(F.lit(1)).alias("df"), F.sum("c").alias("occurrences"))


def stem_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Map each distinct token to its English stem."""
    return vocabulary.select("token").distinct().withColumn("stem", stem_col("token"))


def stemmed_tokens(tokens: DataFrame, stems: DataFrame) -> DataFrame:
    """Tokens with their stems: (doc_id, pos, stem)."""
    return tokens.join(stems, "token").select("doc_id", "pos", "stem")


def build_postings(stemmed: DataFrame) -> DataFrame:
    """Boolean inverted index: (term, doc_id, tf)."""
    return (stemmed.groupBy(F.col("stem").alias("term"), "doc_id")
            .agg(F.count(F.lit(1)).alias("tf")))


def ngram_rows(stemmed: DataFrame, key: str = "doc_id", max_n: int = 3) -> DataFrame:
    """Every 1..max_n-gram of consecutive stems: (key, term, n).

    ``lead`` over the key's tokens in pos order; the key partitioning carries
    over to the following (key, term) aggregate without another shuffle.
    """
    w = Window.partitionBy(key).orderBy("pos")
    names = [f"_next{i}" for i in range(1, max_n)]
    ahead = stemmed.select(key, "stem", *[F.lead("stem", i).over(w).alias(c) for i, c in enumerate(names, 1)])
    nexts = [F.col(c) for c in names]
    grams = [F.struct(F.col("stem").alias("term"), F.lit(1).alias("n"))]
    for n in range(2, max_n + 1):
        term = F.concat_ws(" ", F.col("stem"), *nexts[: n - 1])
        grams.append(F.when(nexts[n - 2].isNotNull(),
                            F.struct(term.alias("term"), F.lit(n).alias("n"))))
    g = ahead.select(key, F.explode(F.array(*grams)).alias("g")).filter(F.col("g").isNotNull())
    return g.select(key, "g.term", "g.n")


def ngram_counts(stemmed: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, term, n, tf): counts of 1-, 2- and 3-grams per document."""
    return ngram_rows(stemmed, key).groupBy(key, "term", "n").agg(F.count(F.lit(1)).alias("tf"))


def graded_counts(counts: DataFrame, n_docs: DataFrame) -> DataFrame:
    """(doc_id, term, df, idf, raw, first): every count with its term's idf and its weight before normalising.

    Smoothed idf, ln((1 + N) / (1 + df)) + 1, no frequency cut-off; raw is (1 + ln tf) * idf, and ``first`` marks one row of each
    term. ``n_docs`` has the corpus size, token-less documents included, as ``n``. The counts travel once, to ranges of terms, where a term's
    rows are counted in place; they stay sorted by term and doc_id.
    """
    n = n_docs.select(F.col("n").cast("double")).scalar()
    w = Window.partitionBy("term").orderBy("doc_id")
    return (counts.select("doc_id", "term", "tf").repartitionByRange("term")
            .select("*", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("df"),
                    (F.row_number().over(w) == 1).alias("first"))
            .withColumn("idf", F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + 1.0)
            .select("doc_id", "term", "df", "idf", ((1.0 + F.log(F.col("tf").cast("double"))) * F.col("idf")).alias("raw"), "first"))


def idf_table(graded: DataFrame) -> DataFrame:
    """(term, df, idf) of every term."""
    return graded.filter("first").select("term", "df", "idf")


def document_norms(graded: DataFrame) -> DataFrame:
    """(doc_id, norm): the L2 norm of each document's raw weights over all orders."""
    return graded.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))


def tfidf_weights(graded: DataFrame, norms: DataFrame) -> DataFrame:
    """(doc_id, term, weight): raw weights, L2-normalised per document."""
    return graded.join(norms, "doc_id").select("doc_id", "term", (F.col("raw") / F.col("norm")).alias("weight"))


class SearchIndex:
    """Named index tables over one corpus; each is a lazy DataFrame."""

    TABLES = ("docs", "postings", "vocabulary", "idf", "weights", "vectors")

    def __init__(self, docs, tokens, vocabulary, stems, postings, counts, idf, weights, vectors,
                 n_docs, graded=None):
        self.docs = docs
        self.tokens = tokens
        self.vocabulary = vocabulary
        self.stems = stems
        self.postings = postings
        self.counts = counts
        self.idf = idf
        self.weights = weights
        self.vectors = vectors
        self.n_docs = n_docs
        self.graded = graded


def document_vectors(vectors: DataFrame | None, docs: DataFrame, model: str) -> DataFrame | None:
    """One embedding per doc_id: the model's latest vector for the doc's url."""
    if vectors is None:
        return None
    w = Window.partitionBy("url").orderBy(F.col("made_at").desc(), F.col("vector_id").desc())
    latest = (vectors.filter(F.col("model") == model)
              .withColumn("_r", F.row_number().over(w)).filter("_r = 1")
              .select("url", "embedding"))
    return docs.select("doc_id", "url").join(latest, "url").select("doc_id", "embedding")


def build_index(corpus: DataFrame, vectors: DataFrame | None = None,
                model: str = "enc-search-v1") -> SearchIndex:
    """All indexes from one corpus (doc_id, url, content, ...).

    Vectors are optional: without them the lexical indexes still build.
    """
    docs = corpus.select("doc_id", "url", "headline", "content")
    toks = tokenize(docs)
    vocab = build_vocabulary(toks)
    stems = stem_vocabulary(vocab)
    stemmed = stemmed_tokens(toks, stems)
    postings = build_postings(stemmed)
    counts = ngram_counts(stemmed)
    n_docs = docs.agg(F.count(F.lit(1)).alias("n"))
    graded = graded_counts(counts, n_docs)
    idf = idf_table(graded)
    weights = tfidf_weights(graded, document_norms(graded))
    vecs = document_vectors(vectors, docs, model)
    return SearchIndex(docs, toks, vocab, stems, postings, counts, idf, weights, vecs, n_docs, graded)


def save_index(index: SearchIndex, path: str) -> DataFrame:
    """Persist the index tables as Parquet under ``path``; return (index_name, rows).

    postings and weights are written sorted by term, so literal term filters
    skip row groups on reload.
    """
    spark = index.docs.sparkSession
    # Several stored tables share the token pass and the graded counts; keep them for the duration of the writes.
    shared = [t for t in (index.docs, index.tokens, index.stems, index.graded) if t is not None]
    for t in shared:
        t.persist()
    out = {
        "docs": index.docs,
        "postings": index.postings.repartitionByRange("term").sortWithinPartitions("term", "doc_id"),
        "vocabulary": index.vocabulary.join(index.stems, "token"),
        "idf": index.idf,
        "n_docs": index.n_docs,
    }
    if index.vectors is not None:
        out["vectors"] = index.vectors
    for name, df in out.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")
    weights = index.weights
    if index.graded is not None:
        # Read back, the norms have a known size: while they are small, the weights need no further shuffle.
        document_norms(index.graded).write.mode("overwrite").parquet(f"{path}/norms")
        weights = tfidf_weights(index.graded, spark.read.parquet(f"{path}/norms"))
    weights.sortWithinPartitions("term", "doc_id").write.mode("overwrite").parquet(f"{path}/weights")
    for t in shared:
        t.unpersist()
    rows = []
    for name in ("postings", "vocabulary", "idf", "weights", "vectors", "docs"):
        if name in out or name == "weights":
            rows.append(spark.read.parquet(f"{path}/{name}")
                        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("index_name"), "rows"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def load_index(spark, path: str) -> SearchIndex:
    """Reload a saved index; the vectors table is optional."""
    from presswork.sources.tables import table_exists
    docs = spark.read.parquet(f"{path}/docs")
    vocab_stems = spark.read.parquet(f"{path}/vocabulary")
    vectors = spark.read.parquet(f"{path}/vectors") if table_exists(spark, f"{path}/vectors") else None
    return SearchIndex(
        docs=docs, tokens=None,
        vocabulary=vocab_stems.select("token", "df", "occurrences"),
        stems=vocab_stems.select("token", "stem"),
        postings=spark.read.parquet(f"{path}/postings"),
        counts=None,
        idf=spark.read.parquet(f"{path}/idf"),
        weights=spark.read.parquet(f"{path}/weights"),
        vectors=vectors,
        n_docs=spark.read.parquet(f"{path}/n_docs"),
    )
