"""Crawl extraction: from the raw crawl log to article records.

The crawl log (``site_pages``) holds one row per HTTP attempt. Each page kind
is read once by :func:`presswork.functions.html.page_struct`; every rule below
is a column expression over that struct, so filters on status and URL kind run
before any page is parsed, and per-page work (anchors, sections, links) stays
inside the page's row with no shuffle.

Whenever "first in crawl order" is needed, it is a ``min`` over a struct of
the ordering columns: an aggregate with map-side partial results, so a URL
that holds a large share of the log (a live blog retried all day) never sends
all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions import text
from presswork.functions.html import ARTICLE_SECTION_CLASS, page_struct

# Site-wide titles that say nothing about one article (lower case).
GENERIC_TITLES = ("news", "tidings news", "n/a")
GENERIC_H1S = ("news", "tidings news")
# Headlines that make an article useless for topics and search (lower case).
USELESS_HEADLINES = ("news", "n/a")
MIN_PARAGRAPH_CHARS = 20
MIN_BODY_CHARS = 100
MAX_AGE_DAYS = 30
HOME_PATH = "/news"
SECTION_MARK, SECTION_SUFFIX = "/t/", "/en"
ARTICLE_MARK = "/a/"

_ISO_DATE_TIME = (r"^\d{4}-\d{2}-\d{2}"
                  r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"
                  r"(Z|[+-]\d{2}(:?\d{2})?)?$")


# ---------------------------------------------------------------- URL rules

def origin(url) -> F.Column:
    """Scheme and host of an absolute URL, e.g. ``https://host``."""
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(u, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)


def canonical_url(href, base_origin, strip_fragment) -> F.Column:
    """The URL a crawler requests for an href: absolute as is, else origin + href.

    ``strip_fragment`` (a boolean column or literal) cuts at the first '#'.
    """
    h = F.col(href) if isinstance(href, str) else href
    o = F.col(base_origin) if isinstance(base_origin, str) else base_origin
    absolute = F.when(h.startswith("http"), h).otherwise(F.concat(o, h))
    cut = F.lit(strip_fragment) if isinstance(strip_fragment, bool) else strip_fragment
    return F.when(cut, F.substring_index(absolute, "#", 1)).otherwise(absolute)


def page_kind(url) -> F.Column:
    """home, section, article or other, from the URL."""
    u = F.col(url) if isinstance(url, str) else url
    return (F.when(F.try_parse_url(u, F.lit("PATH")) == HOME_PATH, "home")
            .when(u.contains(SECTION_MARK), "section")
            .when(u.contains(ARTICLE_MARK), "article")
            .otherwise("other"))


def is_home(url) -> F.Column:
    u = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.try_parse_url(u, F.lit("PATH")) == HOME_PATH, F.lit(False))


def is_section(url) -> F.Column:
    u = F.col(url) if isinstance(url, str) else url
    return u.contains(SECTION_MARK) & u.endswith(SECTION_SUFFIX)


def is_article(url) -> F.Column:
    u = F.col(url) if isinstance(url, str) else url
    return u.contains(ARTICLE_MARK)


# ---------------------------------------------------------------- page reading

def read_pages(pages: DataFrame, section_class: str = ARTICLE_SECTION_CLASS) -> DataFrame:
    """Pages with a ``page`` struct column; rows with null html are dropped first."""
    return pages.filter(F.col("html").isNotNull()).withColumn("page", page_struct("html", section_class))


def article_pages(pages: DataFrame) -> DataFrame:
    """Successful article fetches: status 200, a body and '/a/' in the URL."""
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull() & is_article("url"))


# ---------------------------------------------------------------- anchors

def anchor_urls(read: DataFrame) -> DataFrame:
    """Every anchor with an href: (fetch_id, anchor_pos, href, url).

    Article links lose their fragment; other links keep it.
    """
    a = read.select("fetch_id", origin("url").alias("_origin"),
                    F.posexplode("page.anchors").alias("anchor_pos", "a"))
    href = F.col("a.href")
    return a.select("fetch_id", F.col("anchor_pos").cast("int"), href.alias("href"),
                    canonical_url(href, "_origin", href.contains(ARTICLE_MARK)).alias("url"))


def discover_sections(read_home: DataFrame) -> DataFrame:
    """English sections linked from home pages, in page order.

    Anchors whose href contains '/t/' and ends with '/en', named by their
    stripped text (nameless ones skipped), first named anchor per URL kept.
    All per page inside the row: no shuffle.
    """
    cands = F.transform(
        F.filter("page.anchors", lambda a: a["href"].contains(SECTION_MARK) & a["href"].endswith(SECTION_SUFFIX)),
        lambda a: F.struct(canonical_url(a["href"], F.col("_origin"), False).alias("url"),
                           text.strip(a["text"]).alias("name")))
    named = F.filter(cands, lambda c: c["name"] != "")
    first = F.filter(named, lambda c, i: ~F.exists(F.slice(named, 1, i), lambda p: p["url"] == c["url"]))
    return (read_home.select("crawl_id", "fetch_id", origin("url").alias("_origin"), "page")
            .select("crawl_id", "fetch_id", F.posexplode(first).alias("category_pos", "s"))
            .select("crawl_id", "fetch_id", F.col("category_pos").cast("int"),
                    F.col("s.name").alias("category"), F.col("s.url").alias("url")))


def extract_article_links(read_sections: DataFrame) -> DataFrame:
    """Article links on section pages, in page order, fragment cut from the URL."""
    links = F.filter("page.anchors", lambda a: a["href"].contains(ARTICLE_MARK))
    return (read_sections.select("crawl_id", "fetch_id", F.col("url").alias("section_url"),
                                 origin("url").alias("_origin"), F.posexplode(links).alias("link_pos", "a"))
            .select("crawl_id", "fetch_id", "section_url", F.col("link_pos").cast("int"),
                    F.col("a.href").alias("href"),
                    canonical_url(F.col("a.href"), F.col("_origin"), True).alias("url")))


# ---------------------------------------------------------------- article fields

def parse_publish_time(raw) -> F.Column:
    """ISO 8601 date or date-time, offset dropped (wall-clock digits kept); else null.

    The regex demands a full date, since a plain cast also accepts a bare year.
    """
    r = F.col(raw) if isinstance(raw, str) else raw
    return F.when(r.rlike(_ISO_DATE_TIME), r.try_cast("timestamp_ntz"))


def publish_time(read_articles: DataFrame) -> DataFrame:
    """(fetch_id, url, raw, published_at, ok) from the first <time> element."""
    return (read_articles.select("fetch_id", "url", F.col("page.time_attr").alias("raw"))
            .withColumn("published_at", parse_publish_time("raw"))
            .withColumn("ok", F.col("published_at").isNotNull()))


def headline_expr(og_title="page.og_title", h1s="page.h1s") -> F.Column:
    """og:title up to its first '|', stripped; a specific <h1> when that is generic."""
    og = F.col(og_title) if isinstance(og_title, str) else og_title
    h = F.col(h1s) if isinstance(h1s, str) else h1s
    start = F.when(og.isNotNull() & (og != ""), text.strip(F.substring_index(og, "|", 1))).otherwise(F.lit("N/A"))
    specific = F.get(F.filter(F.transform(h, lambda x: text.strip(x)),
                              lambda x: ~F.lower(x).isin(*GENERIC_H1S)), 0)
    return F.when(F.lower(start).isin(*GENERIC_TITLES), F.coalesce(specific, start)).otherwise(start)


def headline(read_articles: DataFrame) -> DataFrame:
    """(fetch_id, url, headline)."""
    return read_articles.select("fetch_id", "url", headline_expr().alias("headline"))


def body_expr(paragraphs="page.paragraphs", has_container="page.has_container",
              min_chars: int = MIN_PARAGRAPH_CHARS) -> tuple[F.Column, F.Column]:
    """(full_text, n_paragraphs): stripped container paragraphs over ``min_chars`` joined by a space."""
    p = F.col(paragraphs) if isinstance(paragraphs, str) else paragraphs
    c = F.col(has_container) if isinstance(has_container, str) else has_container
    kept = F.filter(F.transform(p, lambda x: text.strip(x)), lambda x: F.length(x) > min_chars)
    return (F.when(c, F.array_join(kept, " ")), F.when(c, F.size(kept)))


def body(read_articles: DataFrame) -> DataFrame:
    """(fetch_id, url, full_text, n_paragraphs); null full_text without a container."""
    full_text, n = body_expr()
    return read_articles.select("fetch_id", "url", full_text.alias("full_text"),
                                n.cast("int").alias("n_paragraphs"))


def article_fields(read_articles: DataFrame) -> DataFrame:
    """Every field of an article fetch in one projection over the parsed page."""
    full_text, n = body_expr()
    raw = F.col("page.time_attr")
    return read_articles.select(
        "fetch_id", "crawl_id", "url", "fetched_at",
        raw.alias("raw"),
        parse_publish_time(raw).alias("published_at"),
        headline_expr().alias("headline"),
        full_text.alias("full_text"), n.cast("int").alias("n_paragraphs"))


def age_micros(as_of, published_at) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(published_at), F.col(as_of))


def recent(as_of="fetched_at", published_at="published_at", days: int = MAX_AGE_DAYS) -> F.Column:
    """True when the article is at most ``days`` old at ``as_of`` (future dates kept)."""
    return age_micros(as_of, published_at) <= F.lit(days * 86_400_000_000)


def filter_recent(dated: DataFrame, days: int = MAX_AGE_DAYS) -> DataFrame:
    """Rows with published_at no more than ``days`` before fetched_at; age_days added."""
    return (dated.filter(recent("fetched_at", "published_at", days))
            .withColumn("age_days", age_micros("fetched_at", "published_at") / F.lit(86_400_000_000.0)))


def useful(headline_col="headline", body_col="full_text", min_chars: int = MIN_BODY_CHARS) -> F.Column:
    """Headline is not generic and the body is longer than ``min_chars``."""
    return (~F.lower(F.col(headline_col)).isin(*USELESS_HEADLINES)
            & (F.length(F.col(body_col)) > min_chars))


def article_outcome() -> F.Column:
    """What a page with the columns of :func:`article_fields` comes to: undated, bad_date, stale, recorded or rejected."""
    return (F.when(F.coalesce("raw", F.lit("")) == "", "undated").when(F.col("published_at").isNull(), "bad_date")
            .when(~recent(), "stale").when(F.col("full_text").isNotNull() & useful(), "recorded").otherwise("rejected"))


# Outcomes after which a crawl doesn't request a URL again; others may be passing faults.
SETTLED = ("undated", "stale", "recorded")


def filter_valid(articles: DataFrame, min_chars: int = MIN_BODY_CHARS) -> DataFrame:
    return articles.filter(F.col("full_text").isNotNull() & useful("headline", "full_text", min_chars))


# ---------------------------------------------------------------- crawl order

def first_by(df: DataFrame, keys: list, order: list, keep: list, name: str = "_first") -> DataFrame:
    """One row per key: the row smallest in ``order``, as a skew-safe ``min(struct)``."""
    agg = df.groupBy(*keys).agg(F.min(F.struct(*order, *keep)).alias(name))
    return agg.select(*keys, *[F.col(f"{name}.{c}").alias(c) for c in list(order) + list(keep)])


def listed_sections(sections: DataFrame, home_pages: DataFrame) -> DataFrame:
    """Discovered sections with when their home page was fetched (home_at) and its fetch_id (home_id)."""
    return (sections.join(home_pages.select("fetch_id", F.col("fetched_at").alias("home_at")), "fetch_id")
            .select("crawl_id", "url", "home_at", F.col("fetch_id").alias("home_id"), "category_pos", "category"))


def crawl_sections(listed: DataFrame) -> DataFrame:
    """Per crawl, each section URL once, as on the crawl's first home page that lists it.

    (crawl_id, section_url, home_at, home_id, category_pos, category); the three in the middle are the order in
    which a crawl visits its sections.
    """
    return (first_by(listed, ["crawl_id", "url"], ["home_at", "home_id", "category_pos"], ["category"])
            .withColumnRenamed("url", "section_url"))


def crawl_links(sections: DataFrame, links: DataFrame) -> DataFrame:
    """Article links of a crawl's known sections, with the section's columns and link_pos."""
    return links.join(sections, ["crawl_id", "section_url"]).select(
        "crawl_id", "home_at", "home_id", "category_pos", "category", "link_pos", "url")


def first_categories(links: DataFrame) -> DataFrame:
    """(crawl_id, url, category): the section that a crawl reaches each linked article by first."""
    return first_by(links, ["crawl_id", "url"], ["home_at", "home_id", "category_pos", "link_pos"], ["category"]).select("crawl_id", "url", "category")


def first_success(pages: DataFrame) -> DataFrame:
    """Per (crawl_id, url), the first status-200 article attempt (fetched_at, then fetch_id)."""
    ok = article_pages(pages).select("crawl_id", "url", "fetched_at", "fetch_id")
    return first_by(ok, ["crawl_id", "url"], ["fetched_at", "fetch_id"], [])


def dedup_by_url(recorded: DataFrame) -> DataFrame:
    """One row per (crawl_id, url): smallest (category_pos, link_pos, fetch_id)."""
    return first_by(recorded, ["crawl_id", "url"], ["category_pos", "link_pos", "fetch_id"], ["category"])
