"""Retrieval over a table of requests: wildcards, term matching, Boolean, TF-IDF,
semantic search, top-k and snippets.

Expensive work runs once per *distinct* query text (a trending query can be
a tenth of all requests); hits are joined back to the requests at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions import boolean, text
from presswork.functions.stemmer import stem_col
from presswork.operators import blocks
from presswork.operators import index as ix
from presswork.session import materialize

KNOWN_ROUTES = ("boolean", "semantic")
VECTOR_BLOCK = 1 << 14  # requests or documents whose vectors meet in one task; each travels once to every block of the other side


def search_requests(requests: DataFrame, endpoint: str = "search") -> DataFrame:
    """Requests of one endpoint, a repeated request_id once, null query as ''."""
    return (requests.filter(F.col("endpoint") == endpoint)
            .dropDuplicates(["request_id"])
            .withColumn("query", F.coalesce("query", F.lit(""))))


def route_of(mode) -> F.Column:
    """Exact, case-sensitive routing: boolean, semantic, else tfidf."""
    m = F.col(mode) if isinstance(mode, str) else mode
    return F.when(m == "boolean", "boolean").when(m == "semantic", "semantic").otherwise("tfidf")


def request_words(reqs: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, word_pos, word): the query split on white space."""
    return reqs.select(key, F.posexplode(text.split_words("query")).alias("word_pos", "word"))


def largest_k(reqs: DataFrame) -> int:
    """The largest number of hits that any request asks for."""
    return int(reqs.agg(F.max("top_k")).first()[0] or 0)


def top_k(scored: DataFrame, key, most: int, k_col: str = "k", score: str = "score",
          ascending_ids: bool = False) -> DataFrame:
    """Keep the k best rows per key: score descending, doc_id ascending; add 1-based rank.

    ``most`` is the largest k of any key. With it, every partition keeps only
    its own best rows before the shuffle, so a key with very many candidates
    stays cheap.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col("doc_id").asc()] if ascending_ids else [F.col(score).desc(), F.col("doc_id").asc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (scored.withColumn("rank", F.row_number().over(w))
            .filter((F.col("rank") <= most) & (F.col("rank") <= F.col(k_col))))


# ---------------------------------------------------------------- wildcards

def _sequences(col, length: int) -> F.Column:
    """The distinct sequences of ``length`` characters in a text that has as many."""
    c = F.col(col) if isinstance(col, str) else col
    n = F.length(c)
    return F.when(n >= length, F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(n - length + 1, F.lit(1))),
                                                            lambda i: F.substring(c, i, F.lit(length)))))


def expand_patterns(patterns: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(pattern, token) for distinct lower-case wildcard patterns.

    A token that matches holds every literal part of the pattern. So a pattern is looked up by three characters of its longest part, or as
    many as that has, in an index from character sequences to tokens, and only what it finds there is matched. Patterns
    of stars alone match every token.
    """
    pats = (patterns.select("pattern").distinct().withColumn("regex", text.wildcard_regex("pattern"))
            .withColumn("part", F.reduce(F.split("pattern", r"\*"), F.lit(""), lambda a, x: F.when(F.length(x) > F.length(a), x).otherwise(a)))
            .withColumn("seq", F.substring("part", 1, 3)))
    voc = vocabulary.select("token")
    found = []
    for length in (1, 2, 3):
        own = pats.filter(F.length("seq") == length)
        index = voc.select("token", F.explode(_sequences("token", length)).alias("seq"))
        found.append(own.join(index, "seq").filter(F.regexp_like("token", "regex")).select("pattern", "token"))
    every = pats.filter("part = ''").select("pattern").join(voc)
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(every)


def expand_wildcards(reqs: DataFrame, vocabulary: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, word_pos, pattern, token) for each wildcard word and matching token."""
    words = (request_words(reqs, key).filter(F.col("word").contains("*"))
             .withColumn("pattern", F.lower("word")))
    return words.join(expand_patterns(words, vocabulary), "pattern").select(key, "word_pos", "pattern", "token")


# ---------------------------------------------------------------- matching

def stem_words(words: DataFrame) -> DataFrame:
    """(word, stem) for the distinct words of ``words``: lower-cased, not tokenised."""
    return words.select("word").distinct().withColumn("stem", stem_col(F.lower("word")))


def match_terms(reqs: DataFrame, postings: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, word_pos, stem, doc_id): documents holding each plain word's stem."""
    words = (request_words(reqs, key)
             .filter(~text.is_operator("word") & ~F.col("word").isin("(", ")")
                     & ~F.col("word").contains("*")))
    stems = stem_words(words)
    return (words.join(stems, "word")
            .join(postings.select(F.col("term").alias("stem"), "doc_id"), "stem")
            .select(key, "word_pos", "stem", "doc_id"))


def match_wildcards(expanded: DataFrame, stems: DataFrame, postings: DataFrame,
                    key: str = "request_id") -> DataFrame:
    """(key, word_pos, doc_id): documents holding a stem of any expanded token."""
    word_stems = expanded.join(stems, "token").select(key, "word_pos", "stem").distinct()
    return (word_stems.join(postings.select(F.col("term").alias("stem"), "doc_id"), "stem")
            .select(key, "word_pos", "doc_id").distinct())


# ---------------------------------------------------------------- Boolean

def first_free_ids(taken: DataFrame, queries: DataFrame) -> DataFrame:
    """(query, doc_id): the ``k`` smallest ids below ``n`` that a query has not ``taken``; ``queries`` has query, k and n.

    The ids up to a taken one, less the taken ones before it, are free. So each gap between neighbours knows how many free ids lie before
    it, and only gaps that hold some of the first k are spelled out, k ids at most.
    """
    w = Window.partitionBy("query").orderBy("doc_id")
    ends = queries.select("query", F.col("n").alias("doc_id"))  # closes the last gap
    gaps = (taken.join(queries.select("query"), "query", "left_semi").unionByName(ends)
            .select("query", "doc_id", (F.coalesce(F.lag("doc_id").over(w), F.lit(-1)) + 1).alias("first"), (F.row_number().over(w) - 1).alias("taken_before"))
            .join(queries.select("query", "k"), "query")
            .withColumn("wanted", F.least(F.col("doc_id") - F.col("first"), F.col("k") - (F.col("first") - F.col("taken_before"))))
            .filter("wanted > 0"))
    return gaps.select("query", F.explode(F.sequence("first", (F.col("first") + F.col("wanted") - 1).cast("bigint"))).alias("doc_id"))


def corpus_size(idx: ix.SearchIndex) -> int:
    """One more than the largest doc_id; ids count from 0."""
    last = idx.docs.agg(F.max("doc_id")).first()[0]
    return 0 if last is None else int(last) + 1


def boolean_search(reqs: DataFrame, idx: ix.SearchIndex) -> DataFrame:
    """(request_id, valid, rank, doc_id, score) for Boolean requests.

    Parsing and matching run per distinct query string. Each query is evaluated on blocks of
    documents, which also hold those without any of its words, as ``NOT common`` needs them.
    """
    reqs = reqs.select("request_id", "query", "top_k")
    queries = materialize(reqs.groupBy("query").agg(F.max("top_k").alias("k"))
                          .withColumn("p", boolean.parse_col("query"))
                          .select("query", "k", "p.valid", "p.program", "p.operands"))
    valid_q = queries.filter("valid")
    ops = valid_q.select("query", F.explode("operands").alias("o")).select(
        "query", "o.word_pos", "o.word", "o.wild")
    plain = ops.filter(~F.col("wild"))
    plain_t = plain.join(stem_words(plain), "word").select("query", "word_pos", F.col("stem").alias("term"))
    wild = ops.filter(F.col("wild")).withColumn("pattern", F.lower("word"))
    wild_t = (wild.join(expand_patterns(wild, idx.vocabulary), "pattern").join(idx.stems, "token")
              .select("query", "word_pos", F.col("stem").alias("term")).distinct())
    asked = valid_q.select("query", "program", "k").join(plain_t.unionByName(wild_t), "query", "left")
    hits = (top_k(blocks.first_matches(asked, idx.postings, corpus_size(idx)).join(valid_q.select("query", "k"), "query"),
                  "query", largest_k(reqs), ascending_ids=True)
            .select("query", F.col("rank").alias("qrank"), "doc_id"))
    valid_hits = (reqs.join(hits, "query")
                  .filter(F.col("qrank") <= F.col("top_k"))
                  .select("request_id", F.lit(True).alias("valid"), F.col("qrank").cast("int").alias("rank"),
                          "doc_id", F.lit(1.0).alias("score")))
    invalid = (reqs.join(queries.filter(~F.col("valid")).select("query"), "query", "left_semi")
               .select("request_id", F.lit(False).alias("valid"), F.lit(None).cast("int").alias("rank"),
                       F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("double").alias("score")))
    return valid_hits.unionByName(invalid)


# ---------------------------------------------------------------- Boolean predicates as Columns

def document_stems(postings: DataFrame) -> DataFrame:
    """(doc_id, stems): each document's distinct stems, for Column predicates."""
    return postings.groupBy("doc_id").agg(F.collect_set("term").alias("stems"))


def has_term(word: str, stems_col: str = "stems") -> F.Column:
    """True for documents holding the stem of ``word`` (lower-cased, not tokenised)."""
    from presswork.functions.stemmer import stem
    return F.array_contains(F.col(stems_col), stem(word.lower()))


def filter_documents(docs: DataFrame, postings: DataFrame, predicate: F.Column) -> DataFrame:
    """Documents satisfying a Column predicate built from :func:`has_term` with ``&``, ``|`` and ``~``.

    Every corpus document is tested, including ones without any stem, so a
    negated term matches them too.
    """
    stems = document_stems(postings)
    return (docs.select("doc_id").join(stems, "doc_id", "left")
            .withColumn("stems", F.coalesce("stems", F.array().cast("array<string>")))
            .filter(predicate).select("doc_id"))


# ---------------------------------------------------------------- TF-IDF

def expand_query_texts(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(query, expanded) for distinct query texts.

    Wildcard words become their matching tokens sorted ascending, or vanish
    when nothing matches; if no word remains the raw query is kept.
    """
    qs = queries.select("query").distinct()
    words = request_words(qs, "query")
    wild = words.filter(F.col("word").contains("*")).withColumn("pattern", F.lower("word"))
    exp = (wild.join(expand_patterns(wild, vocabulary), "pattern")
           .groupBy("query", "word_pos")
           .agg(F.array_join(F.array_sort(F.collect_list("token")), " ").alias("repl")))
    parts = (words.join(exp, ["query", "word_pos"], "left")
             .select("query", "word_pos",
                     F.when(F.col("word").contains("*"), F.col("repl")).otherwise(F.col("word")).alias("part"))
             .filter(F.col("part").isNotNull())
             .groupBy("query")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("word_pos", "part"))),
                                           lambda s: s["part"]), " ").alias("expanded")))
    return qs.join(parts, "query", "left").select(
        "query", F.coalesce(F.nullif("expanded", F.lit("")), F.col("query")).alias("expanded"))


def expand_query(reqs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(request_id, query, expanded) for TF-IDF requests."""
    return reqs.select("request_id", "query").join(expand_query_texts(reqs, vocabulary), "query")


def expanded_tokens(queries: DataFrame, vocabulary: DataFrame, key: str = "query") -> DataFrame:
    """(key, word_pos, sub, token): each distinct query's tokens after wildcard expansion, as rows.

    Plain words give their own tokens; a wildcard word gives its matching
    vocabulary tokens in ascending order (``sub`` 0, ordered by token); a
    query with nothing left is used as typed. Expansions stay rows, so a
    pattern matching most of the vocabulary is never gathered into one value.
    """
    qs = queries.select(*dict.fromkeys([key, "query"])).distinct()
    words = request_words(qs, key)
    plain_words = words.filter(~F.col("word").contains("*"))
    plain = plain_words.select(key, "word_pos", F.posexplode(text.tokens("word")).alias("sub", "token"))
    wild = words.filter(F.col("word").contains("*")).withColumn("pattern", F.lower("word"))
    matched = (wild.join(expand_patterns(wild, vocabulary), "pattern")
               .select(key, "word_pos", F.lit(0).alias("sub"), "token"))
    kept = plain_words.select(key).unionByName(matched.select(key)).distinct()
    raw = (qs.join(kept, key, "left_anti")
           .select(key, F.lit(0).alias("word_pos"), F.posexplode(text.tokens("query")).alias("sub", "token")))
    return (plain.unionByName(matched).unionByName(raw)
            .select(key, F.col("word_pos").cast("int"), F.col("sub").cast("int"), "token"))


def query_terms(queries: DataFrame, idx: ix.SearchIndex, key: str = "query") -> DataFrame:
    """(key, term, tf, df, idf): the 1- to 3-grams of each query's expanded text that the corpus knows.

    Queries are short, so their n-grams come from a plain window. Only a wildcard makes a long one, of
    the vocabulary's size at most, which the window's sort can spill.
    """
    toks = expanded_tokens(queries, idx.vocabulary, key)
    stems = toks.select("token").distinct().withColumn("stem", stem_col("token"))
    w = Window.partitionBy(key).orderBy("word_pos", "sub", "token")
    ahead = toks.join(stems, "token").select(key, "stem", *[F.lead("stem", i).over(w).alias(f"next{i}") for i in (1, 2)])
    grams = F.array("stem", F.when(F.col("next1").isNotNull(), F.concat_ws(" ", "stem", "next1")),
                    F.when(F.col("next2").isNotNull(), F.concat_ws(" ", "stem", "next1", "next2")))
    return (ahead.select(key, F.explode(grams).alias("term")).filter("term is not null")
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
            .join(idx.idf.select("term", "df", "idf"), "term"))


def query_weights(queries: DataFrame, idx: ix.SearchIndex, key: str = "query") -> DataFrame:
    """(key, term, qw): each query's expanded text weighted like a document with the corpus idf.

    N-grams unknown to the corpus are dropped before normalising.
    """
    raw = query_terms(queries, idx, key).select(key, "term", ((1.0 + F.log(F.col("tf").cast("double"))) * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("qw"))


def tfidf_search(reqs: DataFrame, idx: ix.SearchIndex) -> DataFrame:
    """(request_id, rank, doc_id, score): cosine of TF-IDF vectors, top_k per request.

    Scoring runs once per distinct query text (a trending query is scored
    once), on blocks of documents that each keep a query's best ones. Texts
    are numbered first: a wildcard can give thousands of rows, which carry the number alone.
    """
    texts = materialize(reqs.groupBy("query").agg(F.max("top_k").alias("k")).withColumn("query_no", F.monotonically_increasing_id()))
    numbered = texts.select(F.col("query_no").alias("query"), "k")
    asked = query_weights(texts, idx, "query_no").withColumnRenamed("query_no", "query").join(numbered, "query")
    scores = blocks.best_documents(asked, idx.weights, corpus_size(idx))
    best = top_k(scores.join(numbered, "query"), "query", largest_k(reqs)).select(
        F.col("query").alias("query_no"), F.col("rank").alias("qrank"), "doc_id", "score")
    return (reqs.select("request_id", "query", "top_k").join(best.join(texts.select("query_no", "query"), "query_no"), "query")
            .filter(F.col("qrank") <= F.col("top_k"))
            .select("request_id", F.col("qrank").cast("int").alias("rank"), "doc_id", "score"))


# ---------------------------------------------------------------- candidates

def candidate_rows(reqs: DataFrame, idx: ix.SearchIndex, query_vectors: DataFrame) -> DataFrame:
    """(request_id, route, candidates): how many index rows could bear on each request of ``reqs`` (request_id, query, mode).

    Those are the weight rows of a TF-IDF query's terms, the postings of a Boolean query's stems (0 if it is invalid), and all document vectors for
    a semantic request that has a vector. A term's rows are as many as its documents, so counts
    are added up and no candidate is listed. Each distinct query is counted once.
    """
    routed = reqs.select("request_id", "query", route_of("mode").alias("route"))
    df = idx.idf.select("term", "df")
    tfidf = query_terms(routed.filter("route = 'tfidf'"), idx).groupBy("query").agg(F.sum("df").alias("n"))
    parsed = (routed.filter("route = 'boolean'").select("query").distinct().withColumn("p", boolean.parse_col("query"))
              .filter("p.valid").select("query", F.explode("p.operands").alias("o")).select("query", "o.word", "o.wild"))
    plain = parsed.filter("not wild")
    wild = parsed.filter("wild").select("query", F.lower("word").alias("pattern")).distinct()
    stems = (plain.join(stem_words(plain), "word").select("query", F.col("stem").alias("term"))
             .unionByName(wild.join(expand_patterns(wild, idx.vocabulary), "pattern").join(idx.stems, "token").select("query", F.col("stem").alias("term"))))
    matched = stems.distinct().join(df, "term").groupBy("query").agg(F.sum("df").alias("n"))
    by_query = tfidf.withColumn("route", F.lit("tfidf")).unionByName(matched.withColumn("route", F.lit("boolean")))
    n_vectors = idx.vectors.agg(F.count(F.lit(1))).scalar() if idx.vectors is not None else F.lit(0)
    semantic = (routed.filter("route = 'semantic'").join(query_vectors.select("request_id", F.lit(True).alias("has_vector")).distinct(), "request_id", "left")
                .select("request_id", "route", F.when(F.col("has_vector"), n_vectors).otherwise(0).cast("bigint").alias("candidates")))
    return (routed.filter("route != 'semantic'").join(by_query, ["query", "route"], "left")
            .select("request_id", "route", F.coalesce("n", F.lit(0)).cast("bigint").alias("candidates"))).unionByName(semantic)


# ---------------------------------------------------------------- semantic

def dot(a, b) -> F.Column:
    """Dot product of two float arrays, accumulated in double."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def semantic_search(reqs: DataFrame, query_vectors: DataFrame, doc_vectors: DataFrame,
                    min_score: float = 0.1, max_k: int | None = None) -> DataFrame:
    """(request_id, rank, doc_id, score): exact dot product against every document.

    Requests and documents are cut into bounded blocks; each block pair is
    multiplied in one task, keeping only each request's best ``max_k``
    documents above ``min_score`` (scores rounded to 6 places first). No
    request-document pair is ever emitted as a row.
    """
    from presswork.operators.neighbours import block_pair_topk
    q = (reqs.select("request_id", "top_k")
         .join(query_vectors.select("request_id", "embedding"), "request_id"))
    if max_k is None:
        max_k = largest_k(reqs)
    if max_k <= 0 or doc_vectors is None:
        return reqs.sparkSession.createDataFrame(
            [], "request_id bigint, rank int, doc_id bigint, score double")
    cands = block_pair_topk(q.select(F.col("request_id").alias("doc_id"), "embedding"),
                            doc_vectors.select("doc_id", "embedding"), max_k, block_rows=VECTOR_BLOCK,
                            exclude_self=False, round_digits=6, min_score=min_score)
    scored = (cands.select(F.col("doc_id").alias("request_id"), F.col("neighbour_id").alias("doc_id"),
                           F.col("similarity").alias("score"))
              .join(q.select("request_id", "top_k"), "request_id"))
    return top_k(scored, "request_id", max_k, "top_k").select(
        "request_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def approx_semantic_search(reqs: DataFrame, query_vectors: DataFrame, doc_vectors: DataFrame,
                           min_score: float = 0.1, max_k: int | None = None) -> DataFrame:
    """Like :func:`semantic_search`, but each request meets only the documents in its nearest lists."""
    from presswork.operators.neighbours import approx_search
    q = (reqs.select("request_id", "top_k")
         .join(query_vectors.select("request_id", "embedding"), "request_id"))
    if max_k is None:
        max_k = largest_k(reqs)
    if max_k <= 0 or doc_vectors is None:
        return reqs.sparkSession.createDataFrame(
            [], "request_id bigint, rank int, doc_id bigint, score double")
    cands = approx_search(q.select(F.col("request_id").alias("doc_id"), "embedding"),
                          doc_vectors.select("doc_id", "embedding"), max_k, min_score=min_score)
    scored = (cands.select(F.col("doc_id").alias("request_id"), F.col("neighbour_id").alias("doc_id"),
                           F.col("similarity").alias("score"))
              .join(q.select("request_id", "top_k"), "request_id"))
    return top_k(scored, "request_id", max_k, "top_k").select(
        "request_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


# ---------------------------------------------------------------- snippets

def _snippet_parts(content: F.Column, query: F.Column) -> dict:
    has_blank = F.instr(content, "\n\n") > 0
    header = F.when(has_blank, F.substring_index(content, "\n\n", 1)).otherwise(content)
    body = F.when(has_blank, F.substring(content, F.instr(content, "\n\n") + 2, F.lit(1 << 30))
                  ).otherwise(content)
    words = F.filter(text.split_words(query), lambda w: ~text.is_operator(w))
    word = F.coalesce(F.get(words, 0), query)
    return {"header": header, "body": body, "word": word}


def _match_upto(body: F.Column, word: F.Column) -> F.Column:
    """Body text up to and including the first case-insensitive match of the word; '' without one."""
    quoted = F.concat(F.lit("\\Q"), F.replace(word, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.call_function("regexp_extract", body, F.concat(F.lit("(?isu)^.*?"), quoted), F.lit(0))


def _assemble(header, body, word, upto, window: int) -> F.Column:
    # A literal matched case-insensitively has the word's length: the spelling is the tail of ``upto``.
    found = (word != "") & (upto != "")
    start = F.length(upto) - F.length(word)
    spelled = F.substring(upto, start + 1, F.length(word))
    s0 = F.greatest(F.lit(0), start - window)
    e0 = F.least(F.length(body), start + F.length(word) + window)
    piece = F.substring(body, s0 + 1, e0 - s0)
    hl = F.concat(F.when(s0 > 0, "...").otherwise(""),
                  F.replace(piece, spelled, F.concat(F.lit("<b>"), spelled, F.lit("</b>"))),
                  F.when(e0 < F.length(body), "...").otherwise(""))
    fallback = F.concat(F.substring(body, 1, 2 * window), F.lit("..."))
    return F.concat(F.lit("["), header, F.lit("]\n\n"), F.when(found, hl).otherwise(fallback))


def snippet_expr(content, query, window: int = 80) -> F.Column:
    """Keyword-in-context snippet with the matched spelling wrapped in <b></b> (one expression).

    :func:`with_snippet` gives the same text and evaluates the match once per row.
    """
    content = F.col(content) if isinstance(content, str) else content
    query = F.coalesce(F.col(query) if isinstance(query, str) else query, F.lit(""))
    p = _snippet_parts(content, query)
    return _assemble(p["header"], p["body"], p["word"], _match_upto(p["body"], p["word"]), window)


def with_snippet(df: DataFrame, content: str = "content", query: str = "query", name: str = "snippet",
                 window: int = 80) -> DataFrame:
    """Add the snippet column, computing header, body, word and the regex match in separate steps.

    Staging keeps the regex evaluation to one per row: inside a single
    conditional expression Spark would repeat it in each branch.
    """
    p = _snippet_parts(F.col(content), F.coalesce(F.col(query), F.lit("")))
    staged = (df.withColumn("_s_header", p["header"]).withColumn("_s_body", p["body"])
              .withColumn("_s_word", p["word"]))
    staged = staged.withColumn("_s_upto", _match_upto(F.col("_s_body"), F.col("_s_word")))
    return (staged.withColumn(name, _assemble(F.col("_s_header"), F.col("_s_body"), F.col("_s_word"),
                                              F.col("_s_upto"), window))
            .drop("_s_header", "_s_body", "_s_word", "_s_upto"))


def search_snippets(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """(request_id, rank, snippet) for hits (request_id, rank, doc_id, query)."""
    joined = hits.join(docs.select("doc_id", "content"), "doc_id")
    return with_snippet(joined).select("request_id", "rank", "snippet")


# ---------------------------------------------------------------- comparing modes

MODES = ("boolean", "semantic", "tfidf")


def compare_modes(reqs: DataFrame, hits: DataFrame) -> DataFrame:
    """How the hits of each pair of modes agree over the requests ``reqs`` (request_id).

    ``hits`` has request_id, mode, rank and doc_id, at most a few per request and mode. Always gives one row per pair: requests; both_found,
    a_only, b_only and none_found (requests with hits in these modes); same_first (equal best hit); and mean_overlap (shared documents over
    all documents, over the requests that both modes answered).
    """
    found = hits.groupBy("request_id").agg(*[f(F.when(F.col("mode") == m, F.col("doc_id"))).alias(f"{m}_{name}") for m in MODES for name, f in (
        ("docs", F.collect_set), ("first", lambda d: F.min_by(d, F.when(d.isNotNull(), F.col("rank")))))])
    rows = reqs.select("request_id").distinct().join(found, "request_id", "left")
    out = []
    for a, b in (("boolean", "semantic"), ("boolean", "tfidf"), ("semantic", "tfidf")):
        x, y = (F.coalesce(f"{m}_docs", F.array().cast("array<bigint>")) for m in (a, b))
        has_a, has_b = F.size(x) > 0, F.size(y) > 0
        overlap = F.size(F.array_intersect(x, y)) / F.size(F.array_union(x, y))
        out.append(rows.agg(F.count(F.lit(1)).alias("requests"), F.count_if(has_a & has_b).alias("both_found"), F.count_if(has_a & ~has_b).alias("a_only"),
                            F.count_if(~has_a & has_b).alias("b_only"), F.count_if(~has_a & ~has_b).alias("none_found"),
                            F.count_if(F.col(f"{a}_first") == F.col(f"{b}_first")).alias("same_first"),
                            F.avg(F.when(has_a & has_b, overlap)).alias("mean_overlap"))
                   .select(F.lit(a).alias("mode_a"), F.lit(b).alias("mode_b"), "*"))
    return out[0].unionByName(out[1]).unionByName(out[2])


# ---------------------------------------------------------------- spelling

SHORT_WORD = 5  # characters up to which a correction may differ in one place only; longer words may in two


def _parts(word, length, pieces: int) -> F.Column:
    """Array of (piece, start, size): a word of ``length`` characters cut into ``pieces`` parts."""
    return F.array(*[F.struct(F.lit(i).alias("piece"), F.floor(length * i / pieces).cast("int").alias("start"),
                              (F.floor(length * (i + 1) / pieces) - F.floor(length * i / pieces)).cast("int").alias("size")) for i in range(pieces)])


def closest_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, suggestion, distance, df): the nearest vocabulary token of every word that has one in reach.

    ``words`` has word; ``vocabulary`` has token and df. Distance counts inserted, deleted and replaced characters: up to one
    for words of ``SHORT_WORD`` characters, else up to two. Ties go to the larger df, then to the first token.

    If a token cut into one part more than there are changes is near a word, some part of it stands unchanged in
    the word, moved by as many characters at most. So words look tokens up by such parts, and only these pairs are compared.
    """
    found = []
    for changes in (1, 2):
        own = words.filter((F.length("word") <= SHORT_WORD) == (changes == 1)).select("word", F.length("word").alias("n"))
        tokens = (vocabulary.select("token", "df", F.length("token").alias("length")).select("token", "df", "length", F.explode(_parts("token", F.col("length"), changes + 1)).alias("p"))
                  .select("token", "df", "length", "p.piece", F.substring("token", F.col("p.start") + 1, F.col("p.size")).alias("part")))
        reach = [F.lit(i) for i in range(-changes, changes + 1)]
        asked = (own.select("word", "n", F.explode(F.array(*[F.col("n") + i for i in reach])).alias("length")).filter("length > 0")
                 .select("word", "n", "length", F.explode(_parts("word", F.col("length"), changes + 1)).alias("p"))
                 .select("word", "length", "n", "p.piece", "p.size", F.explode(F.array(*[F.col("p.start") + i for i in reach])).alias("start"))
                 .filter("start >= 0 and start + size <= n")
                 .select("word", "length", "piece", F.substring("word", F.col("start") + 1, F.col("size")).alias("part")).distinct())
        near = asked.join(tokens, ["length", "piece", "part"]).select("word", "token", "df", F.levenshtein("word", "token").alias("distance"))
        found.append(near.filter(F.col("distance") <= changes))
    best = found[0].unionByName(found[1]).groupBy("word").agg(F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "token")).alias("b"))
    return best.select("word", F.col("b.token").alias("suggestion"), F.col("b.distance").cast("int").alias("distance"), (-F.col("b.rarity")).alias("df"))


def suggest_spellings(reqs: DataFrame, idx: ix.SearchIndex) -> DataFrame:
    """(word, requests, suggestion, distance, df) for every searched token whose stem the corpus lacks; wildcard words are left out."""
    used = (request_words(reqs).filter(~F.col("word").contains("*"))
            .select("request_id", F.explode(text.tokens("word")).alias("word")).distinct()
            .groupBy("word").agg(F.count(F.lit(1)).alias("requests")))
    unknown = (used.withColumn("stem", stem_col("word")).join(idx.stems.select("stem").distinct(), "stem", "left_anti").select("word", "requests"))
    return unknown.join(closest_words(unknown, idx.vocabulary), "word", "left").select("word", "requests", "suggestion", "distance", "df")
