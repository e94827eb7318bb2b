"""Search jobs over stored tables: each takes (spark, base folder) and returns a DataFrame.

They bind the corpus, index and retrieval operators to the snapshot, vector
and request tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import corpus as cp
from presswork.operators import index as ix
from presswork.operators import search as se
from presswork.session import materialize, scratch_path
from presswork.sources.tables import read_table, table_exists

SEARCH_MODEL = "enc-search-v1"


def load_corpus(spark: SparkSession, base: str) -> DataFrame:
    return cp.build_corpus(read_table(spark, base, "article_snapshots"))


def load_search_index(spark: SparkSession, base: str, with_vectors: bool = True) -> ix.SearchIndex:
    """The index tables built lazily from the base tables (one plan, nothing stored)."""
    vectors = read_table(spark, base, "article_vectors") if with_vectors else None
    return ix.build_index(load_corpus(spark, base), vectors, SEARCH_MODEL)


def search_index(spark: SparkSession, base: str) -> ix.SearchIndex:
    """The stored index of ``base``, built once per version of its snapshot and vector tables."""
    from presswork.plans.index_store import stored_index
    return stored_index(spark, base)


def _requests(spark, base):
    """Search requests, a repeated request_id once, stored once for the job's many branches."""
    reqs = se.search_requests(read_table(spark, base, "search_requests"))
    return materialize(reqs.select("request_id", "session_id", "requested_at", "query", "mode", "top_k"))


def compose_content(spark: SparkSession, base: str) -> DataFrame:
    return cp.compose_content(load_corpus(spark, base))


def tokenize_corpus(spark: SparkSession, base: str) -> DataFrame:
    return ix.tokenize(load_corpus(spark, base)).select("doc_id", F.col("pos").cast("int"), "token")


def build_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return load_search_index(spark, base, False).vocabulary


def stem_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return load_search_index(spark, base, False).stems


def build_postings(spark: SparkSession, base: str) -> DataFrame:
    return load_search_index(spark, base, False).postings.select("term", "doc_id", "tf")


def ngram_counts(spark: SparkSession, base: str) -> DataFrame:
    return load_search_index(spark, base, False).counts.select(
        "doc_id", "term", F.col("n").cast("int"), "tf")


def idf_table(spark: SparkSession, base: str) -> DataFrame:
    return load_search_index(spark, base, False).idf


def tfidf_weights(spark: SparkSession, base: str) -> DataFrame:
    return load_search_index(spark, base, False).weights


def index_snapshots(snapshots: DataFrame, vectors: DataFrame | None, path: str) -> DataFrame:
    """Build every index over the snapshots' latest accepted date and store it under ``path``.

    Returns (index_name, rows) read back from the stored tables.
    """
    idx = ix.build_index(cp.build_corpus(snapshots), vectors, SEARCH_MODEL)
    return ix.save_index(idx, path)


def build_search_index(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Build every index over the latest accepted snapshot and store it.

    Without a vector table (the encoder has not run) the lexical indexes are
    stored alone; a vector table that can't be read is an error.
    """
    if path is None:
        from presswork.plans.index_store import publish_index
        return publish_index(spark, base)
    there = table_exists(spark, f"{base.rstrip('/')}/article_vectors.parquet")
    vectors = read_table(spark, base, "article_vectors") if there else None
    return index_snapshots(read_table(spark, base, "article_snapshots"), vectors, path)


def expand_wildcards(spark: SparkSession, base: str) -> DataFrame:
    idx = search_index(spark, base)
    return se.expand_wildcards(_requests(spark, base), idx.vocabulary).select(
        "request_id", F.col("word_pos").cast("int"), "pattern", "token")


def match_terms(spark: SparkSession, base: str) -> DataFrame:
    idx = search_index(spark, base)
    return se.match_terms(_requests(spark, base), idx.postings).select(
        "request_id", F.col("word_pos").cast("int"), "stem", "doc_id")


def match_wildcards(spark: SparkSession, base: str) -> DataFrame:
    idx = search_index(spark, base)
    exp = se.expand_wildcards(_requests(spark, base), idx.vocabulary)
    return se.match_wildcards(exp, idx.stems, idx.postings).select(
        "request_id", F.col("word_pos").cast("int"), "doc_id")


def boolean_search(spark: SparkSession, base: str) -> DataFrame:
    idx = search_index(spark, base)
    reqs = _requests(spark, base).filter(F.col("mode") == "boolean")
    return se.boolean_search(reqs, idx)


def _tfidf_requests(spark, base):
    return _requests(spark, base).filter(se.route_of("mode") == "tfidf")


def expand_query(spark: SparkSession, base: str) -> DataFrame:
    idx = search_index(spark, base)
    return se.expand_query(_tfidf_requests(spark, base), idx.vocabulary)


def tfidf_search(spark: SparkSession, base: str) -> DataFrame:
    idx = search_index(spark, base)
    return se.tfidf_search(_tfidf_requests(spark, base), idx)


def semantic_search(spark: SparkSession, base: str) -> DataFrame:
    idx = search_index(spark, base)
    reqs = _requests(spark, base).filter(F.col("mode") == "semantic")
    return se.semantic_search(reqs, read_table(spark, base, "query_vectors"), idx.vectors)


def approx_semantic_search(spark: SparkSession, base: str) -> DataFrame:
    """Semantic requests answered from the nearest lists of documents: exact scores, bounded recall."""
    idx = search_index(spark, base)
    reqs = _requests(spark, base).filter(F.col("mode") == "semantic")
    return se.approx_semantic_search(reqs, read_table(spark, base, "query_vectors"), idx.vectors)


def embed_texts(spark: SparkSession, base: str, encoder=None) -> DataFrame:
    """Unit vectors of every corpus document and every distinct search text, from the encoder hook.

    (kind, id, text_hash, embedding): kind is 'document' (id = doc_id) or
    'query' (id = request_id). Each distinct text is encoded once.
    """
    from presswork.functions.embed import embed, hashing_encoder
    encoder = encoder or hashing_encoder()
    docs = load_corpus(spark, base).select(F.lit("document").alias("kind"), F.col("doc_id").alias("id"),
                                           F.col("content").alias("text"))
    reqs = (read_table(spark, base, "search_requests").dropDuplicates(["request_id"])
            .select(F.lit("query").alias("kind"), F.col("request_id").alias("id"), F.coalesce("query", F.lit("")).alias("text")))
    return embed(docs.unionByName(reqs), encoder).select("kind", "id", "text_hash", "embedding")


def routed_hits(reqs: DataFrame, idx: ix.SearchIndex, query_vectors: DataFrame) -> DataFrame:
    """(request_id, route, rank, doc_id, score) for every routed request."""
    routed = reqs.withColumn("route", se.route_of("mode"))
    b = (se.boolean_search(routed.filter(F.col("route") == "boolean"), idx)
         .filter("valid").drop("valid").withColumn("route", F.lit("boolean")))
    s = se.semantic_search(routed.filter(F.col("route") == "semantic"), query_vectors, idx.vectors) \
        .withColumn("route", F.lit("semantic"))
    t = se.tfidf_search(routed.filter(F.col("route") == "tfidf"), idx).withColumn("route", F.lit("tfidf"))
    return b.unionByName(s).unionByName(t)


def answered_requests(spark: SparkSession, base: str) -> DataFrame:
    """(request_id, route, rank, doc_id, url, score, snippet): the hits of every search in the request log, from the stored index."""
    idx = search_index(spark, base)
    reqs = _requests(spark, base)
    hits = routed_hits(reqs, idx, read_table(spark, base, "query_vectors"))
    joined = (hits.join(reqs.select("request_id", "query"), "request_id")
              .join(idx.docs.select("doc_id", "url", "content"), "doc_id"))
    return se.with_snippet(joined).select("request_id", "route", "rank", "doc_id", "url", "score", "snippet")


def routed_search(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The search service over the request log: stored index, routed hits, snippets.

    The index is loaded from storage (built only when its inputs changed);
    hits are written per request under ``path`` and returned from there.
    """
    path = path or scratch_path(spark, "routed-search")
    answered_requests(spark, base).write.mode("overwrite").parquet(f"{path}/hits")
    return spark.read.parquet(f"{path}/hits")


def search_snippets(spark: SparkSession, base: str) -> DataFrame:
    idx = search_index(spark, base)
    reqs = _requests(spark, base)
    hits = routed_hits(reqs, idx, read_table(spark, base, "query_vectors"))
    return se.search_snippets(hits.join(reqs.select("request_id", "query"), "request_id"), idx.docs)


def compare_search_modes(spark: SparkSession, base: str) -> DataFrame:
    """Answer the searches that have a vector in all three modes, and compare what each pair of modes finds."""
    idx, vectors = search_index(spark, base), read_table(spark, base, "query_vectors")
    reqs = materialize(_requests(spark, base).join(vectors.select("request_id"), "request_id", "left_semi"))
    hits = [routed_hits(reqs.withColumn("mode", F.lit(m)), idx, vectors).withColumn("mode", F.lit(m)) for m in se.MODES]
    hits = materialize(hits[0].unionByName(hits[1]).unionByName(hits[2]).select("request_id", "mode", "rank", "doc_id"))
    return se.compare_modes(reqs, hits)


def suggest_spellings(spark: SparkSession, base: str) -> DataFrame:
    """The closest corpus word for every searched word that the corpus lacks."""
    return se.suggest_spellings(_requests(spark, base), search_index(spark, base))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The search corpus: newest date's accepted rows, repeated rows once, numbered by url then headline.
CORPUS_SQL = r"""
corpus AS (
  SELECT *, (row_number() OVER (ORDER BY url ASC NULLS FIRST, headline ASC NULLS FIRST, category ASC NULLS FIRST,
                                published_at ASC NULLS FIRST, full_text ASC NULLS FIRST,
                                sentiment ASC NULLS FIRST) - 1)::BIGINT AS doc_id
  FROM (SELECT DISTINCT snapshot_date, published_at, category, headline, full_text, url, sentiment, passes_threshold
        FROM article_snapshots
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM article_snapshots) AND passes_threshold = 1)),
content AS (
  SELECT doc_id, url,
         coalesce(strftime(published_at, '%Y-%m-%d %H:%M:%S'), '') || ' | ' || coalesce(category, '') || ' | '
         || coalesce(headline, '') || chr(10) || chr(10) || coalesce(full_text, '') AS content
  FROM corpus)"""

# Searchable text of each corpus document.
COMPOSE_CONTENT_SQL = "WITH " + CORPUS_SQL + " SELECT doc_id, url, content FROM content"

_TOKENS_SQL = CORPUS_SQL + r""",
tok AS (SELECT doc_id, regexp_extract_all(lower(content), '[\p{L}\p{N}_]+') AS toks FROM content),
tokens AS (SELECT doc_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token FROM tok)"""

# Lower-cased word tokens with positions.
TOKENIZE_CORPUS_SQL = "WITH " + _TOKENS_SQL + " SELECT doc_id, pos, token FROM tokens"

# Distinct tokens with document frequency and occurrences.
BUILD_VOCABULARY_SQL = ("WITH " + _TOKENS_SQL + " SELECT token, count(DISTINCT doc_id)::BIGINT AS df, "
                        "count(*)::BIGINT AS occurrences FROM tokens GROUP BY token")

# Exact dot-product ranking of semantic requests against stored document vectors.
SEMANTIC_SEARCH_SQL = "WITH " + CORPUS_SQL + r""",
vec AS (SELECT url, max_by(embedding, struct_pack(made_at, vector_id)) AS emb
        FROM article_vectors WHERE model = 'enc-search-v1' GROUP BY url),
d AS (SELECT c.doc_id, v.emb FROM corpus c JOIN vec v ON c.url = v.url),
r AS (SELECT DISTINCT ON (request_id) request_id, top_k FROM search_requests
      WHERE endpoint = 'search' AND mode = 'semantic'),
q AS (SELECT r.request_id, r.top_k, qv.embedding AS qe FROM r JOIN query_vectors qv ON r.request_id = qv.request_id),
s AS (SELECT q.request_id, q.top_k, d.doc_id,
             round(list_dot_product(CAST(q.qe AS DOUBLE[]), CAST(d.emb AS DOUBLE[])), 6) AS score
      FROM q CROSS JOIN d),
f AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id) AS rank
      FROM s WHERE score > 0.1)
SELECT request_id, rank::INTEGER AS rank, doc_id, score FROM f WHERE rank <= top_k
"""
