"""Resolve "not modified" captures of a web archive to the response that they stand for.

A revisit record has no body of its own: the server said that nothing had
changed. It is resolved by an as-of join to the latest earlier full response
with the same canonical URL. The validators of both are compared, and the
stored headers are updated with those that a "not modified" answer may change.

The as-of join is an ordered scan: captures are range-sorted by URL and time, the
latest response is carried forward within each range, and a summary of one row
per range carries it over the edges. A URL with a large share of all captures
is therefore spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.llm.common import stored

# Headers that describe the stored body or one connection; a revisit never changes them.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")
URL = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"


def canonical_url(url) -> F.Column:
    """Lower-case scheme and host, no default port, no fragment, and at least ``/`` as path; other text is only trimmed."""
    part = lambda i: F.regexp_extract(url, URL, i)
    scheme = F.lower(part(1))
    host = F.regexp_replace(F.lower(part(2)), r":$", "")
    host = (F.when(scheme == "http", F.regexp_replace(host, r":80$", ""))
            .when(scheme == "https", F.regexp_replace(host, r":443$", "")).otherwise(host))
    path = F.when(part(3) == "", F.lit("/")).otherwise(F.rtrim(part(3)))
    return F.when(url.rlike(URL), F.concat(scheme, F.lit("://"), host, path, F.rtrim(part(4)))).otherwise(F.trim(url))


def _lower_names(headers) -> F.Column:
    """Header entries with lower-case names; of repeated names the last stays."""
    named = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(F.trim(e["key"])).alias("key"), e["value"].alias("value")))
    later = lambda i: F.slice(named, i + 2, F.greatest(F.size(named), F.lit(1)))
    return F.map_from_entries(F.filter(named, lambda e, i: ~F.exists(later(i), lambda x: x["key"] == e["key"])))


def _validator(headers, name: str) -> F.Column:
    return F.nullif(F.regexp_replace(F.trim(headers[name]), "^W/", ""), F.lit(""))


def resolve(captures: DataFrame) -> DataFrame:
    """Resolve all revisit records of ``captures``.

    ``captures`` has record_id, url, fetched_at, record_type, status and headers
    (a map). A full response is a record of type ``response`` with status 200; a
    revisit has type ``revisit``. Other records are ignored, and so are those without
    a URL or time. At equal times the smaller record_id is earlier.

    Returns one row per revisit: record_id, url (canonical), fetched_at,
    response_id (the record whose body it stands for, or null), outcome and
    headers. The outcome is ``matched`` when a validator that both have agrees
    (the entity tag, or else the modification time), ``unverified`` when they have
    none in common, ``changed`` when it differs, and ``missing`` without an earlier
    response; response_id and merged headers are given for the first two.
    """
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    revisit = F.col("record_type") == "revisit"
    known = (captures.filter((full | revisit) & F.col("url").isNotNull() & F.col("fetched_at").isNotNull())
             .select("record_id", canonical_url(F.col("url")).alias("url"), "fetched_at", revisit.alias("is_revisit"),
                     _lower_names(F.coalesce("headers", F.expr("map()").cast("map<string,string>"))).alias("headers")))
    order = ["url", "fetched_at", "record_id"]
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(known.repartitionByRange(parts, *order).withColumn("range_no", F.spark_partition_id()), "captures")

    response = F.when(~F.col("is_revisit"), F.struct("record_id", "headers"))
    so_far = Window.partitionBy("range_no", "url").orderBy("fetched_at", "record_id")
    local = ranged.withColumn("response", F.last(response, ignorenulls=True).over(so_far))

    # One row per range: its first and last URL, and the last response of the last URL.
    last = ranged.groupBy("range_no").agg(F.min("url").alias("first_url"), F.max("url").alias("last_url"))
    latest = (ranged.filter(~F.col("is_revisit")).groupBy("range_no")
              .agg(F.max_by(F.struct("url", "record_id", "headers"), F.struct(*order)).alias("latest")))
    edges = last.join(latest, "range_no", "left").withColumn(
        "latest", F.when(F.col("latest.url") == F.col("last_url"), F.struct("latest.record_id", "latest.headers")))
    carried = edges.withColumn("latest", F.last("latest", ignorenulls=True).over(Window.partitionBy("last_url").orderBy("range_no")))
    before = Window.orderBy("range_no")
    entering = carried.select("range_no", F.col("first_url").alias("entering_url"),
                              F.when(F.lag("last_url").over(before) == F.col("first_url"), F.lag("latest").over(before)).alias("entering"))

    joined = (local.filter("is_revisit").join(entering, "range_no", "left")
              .withColumn("response", F.coalesce("response", F.when(F.col("url") == F.col("entering_url"), F.col("entering")))))
    theirs = F.col("response.headers")
    tags = _validator(F.col("headers"), "etag"), _validator(theirs, "etag")
    times = _validator(F.col("headers"), "last-modified"), _validator(theirs, "last-modified")
    agree = F.coalesce(tags[0] == tags[1], times[0] == times[1])
    outcome = (F.when(F.col("response").isNull(), "missing").when(agree, "matched").when(~agree, "changed").otherwise("unverified"))
    permitted = F.map_filter("headers", lambda k, _: ~k.isin(*FIXED_HEADERS))
    merged = F.map_concat(F.map_filter(theirs, lambda k, _: ~F.array_contains(F.map_keys(permitted), k)), permitted)
    usable = F.col("outcome").isin("matched", "unverified")
    return (joined.withColumn("outcome", outcome)
            .select("record_id", "url", "fetched_at", F.when(usable, F.col("response.record_id")).alias("response_id"), "outcome",
                    F.when(usable, merged).alias("headers")))
