"""Define-service jobs: context, routing, prompts and generation over the define requests.

Each takes (spark, base folder) and returns a DataFrame. Retrieval for a
definition is the TF-IDF search with three hits per term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions import text
from presswork.operators import rag
from presswork.operators import search as se
from presswork.plans.search_jobs import routed_hits, search_index
from presswork.session import materialize
from presswork.sources.tables import read_table


def _define_requests(spark, base):
    """Define requests with their terms, stored once for the job's branches."""
    reqs = rag.define_requests(read_table(spark, base, "search_requests"))
    return materialize(reqs.select("request_id", "query", "mode", "top_k", "term"))


def read_context_lines(spark: SparkSession, base: str) -> DataFrame:
    """One stripped context chunk per non-blank line of every uploaded note."""
    return rag.context_lines(read_table(spark, base, "context_notes"))


def classify_gibberish(spark: SparkSession, base: str) -> DataFrame:
    """Kind of each define term: 'pet', 'acronym' or null for a normal word."""
    return _define_requests(spark, base).select("request_id", "term", rag.gibberish_kind("term").alias("kind"))


def _searched(spark, base):
    """The define requests, the hits of their terms, and the searched articles."""
    idx = search_index(spark, base)
    reqs = _define_requests(spark, base)
    hits = se.tfidf_search(reqs.select("request_id", F.col("term").alias("query"),
                                       F.lit(rag.CONTEXT_HITS).alias("top_k")), idx)
    return reqs, hits, idx.docs


def build_context(spark: SparkSession, base: str) -> DataFrame:
    """Context of every define request: full text of its top three TF-IDF hits."""
    return rag.build_context(*_searched(spark, base))


def build_prompts(spark: SparkSession, base: str) -> DataFrame:
    """Route and chat messages of every define request."""
    templates = read_table(spark, base, "prompt_templates")
    return rag.route_prompts(build_context(spark, base), templates).select("request_id", "route", "messages")


def generate_definitions(spark: SparkSession, base: str, client=rag.template_client) -> DataFrame:
    """Every built prompt sent to the chat model; answers and failures both kept."""
    answers = rag.answer_requests(*_searched(spark, base), read_table(spark, base, "prompt_templates"), client)
    return answers.select("request_id", "route", "response", "error")


def define_terms(spark: SparkSession, base: str, client=rag.template_client) -> DataFrame:
    """The whole define service: retrieve, build context, route, prompt, generate, trim."""
    answers = rag.answer_requests(*_searched(spark, base), read_table(spark, base, "prompt_templates"), client)
    return answers.select("request_id", "term", "route", rag.final_definition("response").alias("definition"), "error")


def define_searches(spark: SparkSession, base: str, client=rag.template_client) -> DataFrame:
    """Define every searched term from the three best articles that its user's own search mode finds.

    Searches without a term are left out. A failed or empty answer gives a fallback text. The messages, which
    hold whole articles, are added last.
    """
    idx, templates = search_index(spark, base), read_table(spark, base, "prompt_templates")
    term = text.strip(F.coalesce("query", F.lit("")))
    reqs = materialize(se.search_requests(read_table(spark, base, "search_requests")).filter(term != "")
                       .select("request_id", term.alias("query"), "mode", F.lit(rag.CONTEXT_HITS).alias("top_k")))
    hits = rag.hit_lists(routed_hits(reqs, idx, read_table(spark, base, "query_vectors")))
    asked = reqs.select("request_id", F.col("query").alias("term"), se.route_of("mode").alias("search_route"))
    answers = rag.answer_requests(asked, hits, idx.docs, templates, client).select("request_id", "response", "error")
    keep = ("search_route", "response", "error")
    found = rag.build_context(asked.join(answers, "request_id", "left"), hits, idx.docs, keep=keep)
    return rag.route_prompts(found, templates, keep=(*keep, "n_items")).select(
        "request_id", "term", "search_route", "n_items", F.col("route").alias("prompt_route"), "messages",
        rag.final_definition("response").alias("definition"), "error")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]"
def _strip(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"

# Stripped non-blank lines of each note, numbered among all lines.
READ_CONTEXT_LINES_SQL = r"""
WITH l AS (SELECT note_id, regexp_split_to_array(body, '\r?\n') AS lines FROM context_notes),
e AS (SELECT note_id, (generate_subscripts(lines, 1) - 1)::INTEGER AS line_no, unnest(lines) AS line FROM l),
s AS (SELECT note_id, line_no, """ + _strip("line") + r""" AS chunk FROM e)
SELECT note_id, line_no, chunk FROM s WHERE chunk <> ''
"""

# Gibberish kind of each define term.
CLASSIFY_GIBBERISH_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, query FROM search_requests WHERE endpoint = 'define'),
t AS (SELECT request_id, """ + _strip("coalesce(query, '')") + r""" AS term FROM r),
k AS (SELECT request_id, term,
             length(regexp_replace(term, '[^!-/:-@\[-`{-~]', '', 'g')) AS punct,
             regexp_matches(regexp_replace(term, '[aeiouyAEIOUY0-9]', ' ', 'g'), '[\p{L}\p{N}_]{4,}') AS run
      FROM t)
SELECT request_id, term,
       CASE WHEN term = '' THEN NULL
            WHEN (punct / length(term) > 0.3 OR run) AND punct > 0 THEN 'pet'
            WHEN punct / length(term) > 0.3 OR run THEN 'acronym' END AS kind
FROM k
"""
