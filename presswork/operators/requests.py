"""Analytics over the search request log: visits, trending queries, daily
distinct counts, retrieval-mode mix and queries that find nothing.

The log is heavy-tailed (one session or one trending query can hold a large
share of rows), so every grouping here either pre-aggregates before the
shuffle or uses the balanced ordered scans of
:mod:`presswork.functions.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions import text
from presswork.functions.sequence import prev_values, running_totals

VISIT_GAP_SECONDS = 30 * 60


def hour_of(time) -> F.Column:
    """Start of the hour of a wall-clock time, whatever the session's time zone."""
    t = F.col(time) if isinstance(time, str) else time
    return t - F.make_dt_interval(mins=F.minute(t), secs=F.extract(F.lit("SECOND"), t))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """The log with a repeated request_id once (repeats are exact copies)."""
    return requests.dropDuplicates(["request_id"])


def with_normalised_query(requests: DataFrame, name: str = "nquery") -> DataFrame:
    return requests.withColumn(name, text.normalise_query("query"))


def session_visits(requests: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """One row per visit: a session's requests split where the gap exceeds ``gap_seconds``.

    Previous-request times and a running count of visit starts come from
    range-partitioned scans, giving every request a global visit number; the
    visit totals are then a plain partial-aggregated group-by. A session with
    a huge share of the log is spread over all tasks.
    """
    r = requests.select("request_id", "session_id", "requested_at",
                        (F.col("endpoint") == "search").cast("long").alias("is_search"),
                        (F.col("endpoint") == "define").cast("long").alias("is_define"))
    order = ["requested_at", "request_id"]
    p = prev_values(r, ["session_id"], order, ["requested_at"], "prev_")
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_requested_at"), F.col("requested_at"))
    starts = p.withColumn("new_visit", (F.col("prev_requested_at").isNull()
                                        | (gap > gap_seconds * 1_000_000)).cast("long"))
    numbered = running_totals(starts, ["session_id", *order], ["new_visit"], "run_")
    return (numbered.groupBy("session_id", F.col("run_new_visit").alias("visit_no"))
            .agg(F.min("requested_at").alias("visit_start"), F.max("requested_at").alias("visit_end"),
                 F.count(F.lit(1)).alias("requests"),
                 F.sum("is_search").cast("bigint").alias("searches"),
                 F.sum("is_define").cast("bigint").alias("defines"))
            .drop("visit_no"))


def trending_queries(searches: DataFrame, window_hours: int = 6, slide_hours: int = 1,
                     top: int = 10) -> DataFrame:
    """Top queries per sliding window, from per-hour counts.

    Requests are first counted per (hour, query), a partial aggregate; each
    hour's counts are then added into the windows covering it, so the
    expansion is per distinct (hour, query), never per request.
    """
    hourly = (searches.filter(F.col("nquery") != "")
              .groupBy(hour_of("requested_at").alias("hour"),
                       F.col("nquery").alias("query"))
              .agg(F.count(F.lit(1)).alias("n")))
    k = window_hours // slide_hours
    windows = hourly.select(
        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("i"), "hour", "query", "n"
    ).select((F.col("hour") - F.make_dt_interval(hours=F.col("i") * slide_hours)).alias("window_start"),
             "query", "n")
    counts = windows.groupBy("window_start", "query").agg(F.sum("n").cast("bigint").alias("requests"))
    w = Window.partitionBy("window_start").orderBy(F.col("requests").desc(), F.col("query").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select(F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                    F.col("rank").cast("int"), "query", "requests"))


def approx_daily_distincts(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct sessions and normalised queries per day."""
    return (with_normalised_query(requests)
            .groupBy(F.to_date("requested_at").alias("day"))
            .agg(F.approx_count_distinct("session_id", rsd).alias("sessions"),
                 F.approx_count_distinct("nquery", rsd).alias("queries")))


def route_label(mode) -> F.Column:
    """boolean/semantic when exact, tfidf for exact 'tfidf' or null, else tfidf_fallback."""
    m = F.col(mode) if isinstance(mode, str) else mode
    return (F.when(m == "boolean", "boolean").when(m == "semantic", "semantic")
            .when(m.isNull() | (m == "tfidf"), "tfidf").otherwise("tfidf_fallback"))


def query_mode_mix(searches: DataFrame) -> DataFrame:
    per = (searches.groupBy(F.to_date("requested_at").alias("day"), route_label("mode").alias("route"))
           .agg(F.count(F.lit(1)).alias("requests")))
    day_total = per.groupBy("day").agg(F.sum("requests").alias("_total"))
    return (per.join(day_total, "day")
            .select("day", "route", "requests", (F.col("requests") / F.col("_total")).alias("share")))


def zero_hit_queries(searches: DataFrame, hits: DataFrame) -> DataFrame:
    """Normalised queries with at least one request that got no hit."""
    hit_ids = hits.select("request_id").distinct()
    flagged = (with_normalised_query(searches)
               .join(hit_ids.withColumn("_hit", F.lit(True)), "request_id", "left")
               .select(F.col("nquery").alias("query"), F.col("_hit").isNull().cast("long").alias("miss")))
    return (flagged.groupBy("query").agg(F.sum("miss").cast("bigint").alias("misses"),
                                         F.count(F.lit(1)).alias("requests"))
            .filter(F.col("misses") > 0)
            .withColumn("share", F.col("misses") / F.col("requests")))


def candidate_summary(candidates: DataFrame) -> DataFrame:
    """Requests, sum, mean, 95th percentile and maximum of ``candidates`` per (day, route).

    Equal values are counted first, so the percentile is exact and costs one row per distinct value.
    """
    values = candidates.groupBy("day", "route", "candidates").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("day", "route").orderBy("candidates")
    every = Window.partitionBy("day", "route")
    ranked = values.withColumn("covers", 100 * F.sum("n").over(upto) >= 95 * F.sum("n").over(every))
    return ranked.groupBy("day", "route").agg(
        F.sum("n").alias("requests"), F.sum(F.col("candidates") * F.col("n")).alias("candidates"),
        (F.sum(F.col("candidates") * F.col("n")) / F.sum("n")).alias("mean_candidates"),
        F.min(F.when(F.col("covers"), F.col("candidates"))).alias("p95_candidates"), F.max("candidates").alias("max_candidates"))
