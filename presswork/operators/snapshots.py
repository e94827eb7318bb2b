"""Operators over the daily article snapshots: validation, retention, change tracking,
the long-lived article master and per-category statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["snapshot_date", "published_at", "category", "headline", "full_text", "url",
                    "sentiment", "passes_threshold"]
MIN_BODY_CHARS = 100


# ---------------------------------------------------------------- validation

def validation_reason(min_chars: int = MIN_BODY_CHARS) -> F.Column:
    """Name of the first failing check: url, text, sentiment, gate, future; null when valid."""
    s = F.col("sentiment")
    sentiment_ok = (s == 0) | s.between(1, 5)
    gate_ok = F.col("passes_threshold") == F.when(s > 1, 1).otherwise(0)
    not_future = F.col("published_at") <= F.date_add("snapshot_date", 1).cast("timestamp_ntz")
    return (F.when(~F.coalesce(F.col("url").startswith("http"), F.lit(False)), "url")
            .when(~F.coalesce(F.length("full_text") > min_chars, F.lit(False)), "text")
            .when(~F.coalesce(sentiment_ok, F.lit(False)), "sentiment")
            .when(~F.coalesce(gate_ok, F.lit(False)), "gate")
            .when(~F.coalesce(not_future, F.lit(False)), "future"))


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every row with ``valid`` and ``reason``; null category and headline read as ''."""
    return snapshots.select(
        "*", validation_reason().alias("reason")).select(
        *SNAPSHOT_COLUMNS, F.col("reason").isNull().alias("valid"), "reason"
    ).withColumn("category", F.coalesce("category", F.lit(""))
                 ).withColumn("headline", F.coalesce("headline", F.lit("")))


# ---------------------------------------------------------------- retention

def retain_snapshots(snapshots: DataFrame, as_of=None, days: int = 1) -> DataFrame:
    """(snapshot_date, rows, keep): dates kept when newer than ``as_of - days``.

    ``as_of`` defaults to the newest date. Nothing is deleted: the expired
    dates are returned for the caller to act on.
    """
    per_date = snapshots.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
    ref = (snapshots.agg(F.max("snapshot_date")).scalar() if as_of is None
           else F.lit(as_of).cast("date"))
    return per_date.select("snapshot_date", "rows", (F.col("snapshot_date") > F.date_sub(ref, days)).alias("keep"))


# ---------------------------------------------------------------- one row per (date, url)

def first_per_date_url(snapshots: DataFrame) -> DataFrame:
    """One row per (snapshot_date, url): smallest (category, headline), nulls last.

    ``min`` over a struct whose leading flags put nulls last: a partial
    aggregate, so no (date, url) group is ever gathered in one place.
    """
    key = F.struct(F.col("category").isNull().alias("c0"), F.col("category").alias("c"),
                   F.col("headline").isNull().alias("h0"), F.col("headline").alias("h"),
                   *[F.col(c).alias(c) for c in ("published_at", "full_text", "sentiment", "passes_threshold")])
    best = snapshots.groupBy("snapshot_date", "url").agg(F.min(key).alias("b"))
    return best.select("snapshot_date", "url", F.col("b.c").alias("category"), F.col("b.h").alias("headline"),
                       "b.published_at", "b.full_text", "b.sentiment", "b.passes_threshold")


# ---------------------------------------------------------------- article master

MASTER_COLUMNS = ["url", "published_at", "category", "headline", "full_text", "sentiment",
                  "passes_threshold", "first_seen", "last_seen", "times_seen", "seen_dates"]


def day_versions(snapshots: DataFrame) -> DataFrame:
    """Each date's version of each url, shaped like the master table."""
    return (first_per_date_url(snapshots)
            .select("url", "published_at", "category", "headline", "full_text", "sentiment", "passes_threshold",
                    F.col("snapshot_date").alias("first_seen"), F.col("snapshot_date").alias("last_seen"),
                    F.lit(1).cast("bigint").alias("times_seen"),
                    F.array("snapshot_date").alias("seen_dates")))


def latest_versions(snapshots: DataFrame) -> DataFrame:
    """One row per url over several dates, shaped like the master table: the newest date's version and all dates seen."""
    fields = [c for c in MASTER_COLUMNS if c not in ("url", "first_seen", "last_seen", "times_seen", "seen_dates")]
    per_url = day_versions(snapshots).groupBy("url").agg(
        F.max(F.struct("last_seen", *fields)).alias("v"), F.min("first_seen").alias("first_seen"),
        F.count(F.lit(1)).alias("times_seen"), F.array_sort(F.collect_set("last_seen")).alias("seen_dates"))
    return per_url.select("url", *[f"v.{c}" for c in fields], "first_seen", "v.last_seen", "times_seen", "seen_dates")


def merge_into_master(master: DataFrame, day: DataFrame) -> DataFrame:
    """Merge one date's versions into the master by url.

    The newer date's version wins; first and last seen widen; times_seen
    counts distinct dates, so replaying a date changes nothing.
    """
    m = master.alias("m")
    d = day.alias("d")
    j = m.join(d, F.col("m.url") == F.col("d.url"), "full_outer")
    newer = F.col("m.url").isNull() | (F.col("d.url").isNotNull() & (F.col("d.last_seen") >= F.col("m.last_seen")))
    pick = {c: F.when(newer, F.col(f"d.{c}")).otherwise(F.col(f"m.{c}"))
            for c in ("url", "published_at", "category", "headline", "full_text", "sentiment", "passes_threshold")}
    dates = F.array_distinct(F.concat(F.coalesce("m.seen_dates", F.array().cast("array<date>")),
                                      F.coalesce("d.seen_dates", F.array().cast("array<date>"))))
    return j.select(*[pick[c].alias(c) for c in pick],
                    F.least("m.first_seen", "d.first_seen").alias("first_seen"),
                    F.greatest("m.last_seen", "d.last_seen").alias("last_seen"),
                    F.size(dates).cast("bigint").alias("times_seen"),
                    dates.alias("seen_dates"))


# ---------------------------------------------------------------- changes between dates

def version_hash() -> F.Column:
    """Hash of one (headline, full_text, category) value with explicit null markers."""
    def part(c):
        return F.when(F.col(c).isNull(), F.lit("\u0000N")).otherwise(F.concat(F.lit("\u0000V"), F.col(c)))
    return F.sha2(F.concat(part("headline"), F.lit("\u0001"), part("full_text"), F.lit("\u0001"),
                           part("category")), 256)


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """(snapshot_date, url, change): added, dropped or changed against the previous date.

    A url's version on a date is its set of distinct values, compared as a
    sorted array of value hashes. The date list is one row per day, so the
    previous-date lookup is a window over a tiny table, broadcast back.
    """
    versions = (snapshots.select("snapshot_date", "url", version_hash().alias("h"))
                .groupBy("snapshot_date", "url").agg(F.array_sort(F.collect_set("h")).alias("v")))
    dates = snapshots.select("snapshot_date").distinct()
    nxt = dates.select("snapshot_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
                       .alias("next_date"))
    prev = (versions.join(F.broadcast(nxt), "snapshot_date")
            .filter(F.col("next_date").isNotNull())
            .select(F.col("next_date").alias("snapshot_date"), "url", F.col("v").alias("pv")))
    cur = versions.filter(F.col("snapshot_date") > dates.agg(F.min("snapshot_date")).scalar())
    j = cur.join(prev, ["snapshot_date", "url"], "full_outer")
    change = (F.when(F.col("pv").isNull(), "added").when(F.col("v").isNull(), "dropped")
              .when(F.col("v") != F.col("pv"), "changed"))
    return j.select("snapshot_date", "url", change.alias("change")).filter(F.col("change").isNotNull())


# ---------------------------------------------------------------- statistics

def sentiment_by_category(snapshots: DataFrame, long_chars: int = 5000) -> DataFrame:
    rows = snapshots.select(*SNAPSHOT_COLUMNS).dropDuplicates()
    return rows.groupBy("snapshot_date", "category").agg(
        F.count(F.lit(1)).alias("articles"), F.avg("sentiment").alias("mean_sentiment"),
        F.sum((F.col("passes_threshold") == 0).cast("long")).cast("bigint").alias("rejected"),
        F.sum((F.length("full_text") > long_chars).cast("long")).cast("bigint").alias("long_articles"))


def gate_outcomes(snapshots: DataFrame) -> DataFrame:
    """Distinct rows, one per (date, url), with an ``outcome`` of the gate."""
    one = first_per_date_url(snapshots.select(*SNAPSHOT_COLUMNS).dropDuplicates())
    return one.withColumn("outcome", F.when(F.col("passes_threshold") == 1, "accepted")
                          .when(F.col("passes_threshold") == 0, "rejected").otherwise("other"))


def split_by_gate(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("snapshot_date", "outcome").agg(
        F.count(F.lit(1)).alias("articles"), F.avg("sentiment").alias("mean_sentiment"))


def length_quantiles(snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of text length per category.

    Texts are distinct (url, full_text) pairs labelled with the category of
    their latest snapshot row; ``percentile_approx`` keeps a bounded sketch
    per category, so a category holding most texts costs no more memory.
    """
    pairs = (snapshots.filter(F.col("full_text").isNotNull())
             .select("url", F.sha2("full_text", 256).alias("h"), F.length("full_text").alias("n"),
                     "snapshot_date", "category")
             .groupBy("url", "h").agg(F.max(F.struct("snapshot_date", "category", "n")).alias("b"))
             .select(F.col("b.category").alias("category"), F.col("b.n").alias("n")))
    q = F.percentile_approx("n", [0.25, 0.5, 0.75, 0.99], accuracy)
    return pairs.groupBy("category").agg(q.alias("q")).select(
        "category", *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))])
