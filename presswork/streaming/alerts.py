"""Alerts on new articles: every standing Boolean search is matched with what a snapshot first brings.

The search engine turned round. The new texts of a batch are split into words, and each search looks its
operands up among them. Searches then meet blocks of texts, as in a Boolean search, and only count what
they find there, so no row is made per search and matching article.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions import boolean, text
from presswork.functions.ids import with_dense_index
from presswork.operators import blocks
from presswork.operators import index as ix
from presswork.operators.corpus import content_expr
from presswork.operators.search import expand_patterns, stem_words
from presswork.session import materialize
from presswork.sources.tables import table_exists
from presswork.streaming.ingest import _earlier, _write_batch

ALERT_LOG = "snapshot_date date, query string, new_matches bigint, newest_at timestamp_ntz, newest_url string, batch_id bigint"
SEEN_LOG = "url string, batch_id bigint"


def standing_searches(requests: DataFrame) -> DataFrame:
    """(query, program, operands) of every distinct valid Boolean search, its words joined by one space."""
    return (requests.filter("endpoint = 'search' and mode = 'boolean'")
            .select(F.array_join(text.split_words("query"), " ").alias("query")).distinct()
            .withColumn("p", boolean.parse_col("query")).filter("p.valid").select("query", "p.program", "p.operands"))


def first_texts(snapshots: DataFrame) -> DataFrame:
    """(url, snapshot_date, published_at, content): an article's accepted rows on the first date that has any."""
    accepted = snapshots.filter("passes_threshold = 1")
    first = accepted.groupBy("url").agg(F.min("snapshot_date").alias("snapshot_date"))
    return (accepted.join(first, ["url", "snapshot_date"])
            .select("url", "snapshot_date", "published_at", content_expr().alias("content")).distinct())


def searched_words(searches: DataFrame, words: DataFrame) -> DataFrame:
    """(query, word_pos, token): the words of the new texts that each operand of a search stands for.

    A text is judged by its own words alone: a wildcard matches the words that the text has, not other words of the same stem.
    """
    stems = ix.stem_vocabulary(words)
    operands = searches.select("query", F.explode("operands").alias("o")).select("query", "o.word_pos", "o.word", "o.wild")
    plain = operands.filter("not wild")
    wild = operands.filter("wild").withColumn("pattern", F.lower("word"))
    return (plain.join(stem_words(plain), "word").join(stems, "stem").select("query", "word_pos", "token")
            .unionByName(wild.join(expand_patterns(wild, words), "pattern").select("query", "word_pos", "token")))


def match_articles(searches: DataFrame, texts: DataFrame) -> DataFrame:
    """(snapshot_date, query, new_matches, newest_at, newest_url) of the articles in ``texts`` that each search finds.

    ``texts`` is as :func:`first_texts` gives it. An article matches when any of its texts does. The newest one has the
    latest published_at, and of equal ones the smallest url.
    """
    articles = texts.groupBy("url", "snapshot_date").agg(F.max("published_at").alias("newest_at"))
    # Numbered from the newest on within a date, so the smallest number that matches is the newest match.
    numbered = materialize(with_dense_index(articles, [F.col("snapshot_date"), F.col("newest_at").desc(), F.col("url")], "article"))
    texts = materialize(with_dense_index(texts.join(numbered.select("url", "article", "snapshot_date"), ["url", "snapshot_date"])
                                         .select("article", "published_at", "content"), ["article", "published_at", "content"]))
    dates = np.sort([r[0] for r in numbered.groupBy("snapshot_date").agg(F.min("article")).select("min(article)").collect()])  # one number a day

    tokens = materialize(ix.tokenize(texts).select("doc_id", "token").distinct())
    # Every text also has the term '', which tells its article to searches that hold without any word, such as ``NOT sport``.
    postings = (tokens.unionByName(texts.select("doc_id", F.lit("").alias("token"))).join(texts.select("doc_id", "article"), "doc_id")
                .select(F.col("token").alias("term"), "doc_id", F.col("article").alias("weight")))
    asked = (searched_words(searches, tokens.select("token").distinct())
             .unionByName(searches.select("query", F.lit(-1).alias("word_pos"), F.lit("").alias("token")))
             .join(searches.select("query", "program"), "query").withColumnRenamed("token", "term"))
    n_texts = texts.count()

    def count(queries: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        """For each query and date, the number of matching articles and the first; one whose texts may go on in the next block has its own row."""
        out = []
        if len(queries) and len(lists):
            every = lists.loc[lists["term"] == ""].iloc[0]
            articles = np.empty(len(every["docs"]), np.int64)
            articles[every["docs"]] = every["weights"]
            for first, places in blocks.matches(queries, lists, n_texts):
                found = np.unique(articles[places])
                edge = (found == articles[0]) | (found == articles[-1])
                inner = found[~edge]
                _, starts, sizes = np.unique(np.searchsorted(dates, inner, side="right"), return_index=True, return_counts=True)
                query = queries["query"].iloc[first]
                out += [(query, a, n) for a, n in zip(inner[starts].tolist(), sizes.tolist())] + [(query, a, 1) for a in found[edge].tolist()]
        return pd.DataFrame(out, columns=["query", "article", "n"])

    counted = blocks.meet(asked, postings, n_texts, count, "query string, article bigint, n bigint").distinct()
    return (counted.join(numbered, "article").groupBy("snapshot_date", "query")
            .agg(F.sum("n").alias("new_matches"), F.min(F.struct("article", "newest_at", "url")).alias("newest"))
            .select("snapshot_date", "query", "new_matches", "newest.newest_at", F.col("newest.url").alias("newest_url")))


def alert_stream(stream: DataFrame, requests: DataFrame, out: str, checkpoint: str) -> None:
    """Run a stream of snapshots to the end of its input and log the alerts of each batch under ``out``.

    Snapshots arrive in the order of their dates. An article is new in the first batch that has an accepted row of it. A batch that
    is replayed after a restart writes its own alerts and articles again, in place of the ones it left.
    """

    def record(batch: DataFrame, batch_id: int) -> None:
        texts = first_texts(batch)
        seen = _earlier(batch.sparkSession, f"{out}/seen", SEEN_LOG, batch_id)
        if seen is not None:
            texts = texts.join(seen, "url", "left_anti")
        texts = materialize(texts)
        _write_batch(match_articles(materialize(standing_searches(requests)), texts), f"{out}/alerts", batch_id)
        _write_batch(texts.select("url").distinct(), f"{out}/seen", batch_id)

    (stream.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def alerts(spark: SparkSession, out: str) -> DataFrame:
    """(snapshot_date, query, new_matches, newest_url) of all logged alerts; a date that came in several batches is added up."""
    logged = spark.read.schema(ALERT_LOG).parquet(f"{out}/alerts") if table_exists(spark, f"{out}/alerts") else spark.createDataFrame([], ALERT_LOG)
    newest = F.min(F.struct((-F.unix_micros(F.col("newest_at").cast("timestamp"))).alias("age"), "newest_url"))
    return (logged.groupBy("snapshot_date", "query").agg(F.sum("new_matches").alias("new_matches"), newest.alias("newest"))
            .select("snapshot_date", "query", "new_matches", "newest.newest_url"))
