"""One-pass HTML reading for crawled pages.

A page is read once, by a small helper built on the standard library's
``html.parser``, into a struct of the few things the crawl rules need: its
anchors, the first ``<time>`` element, the ``og:title`` meta tag, the ``<h1>``
texts and the paragraphs of the main content container. Every rule on top of
that struct is a Spark column expression. The helper runs Arrow-batched, and
callers filter pages (status, URL kind) before it so only needed pages are read.

Text is an element's text content with entities decoded; ``<script>`` and
``<style>`` contents are not text; a new ``<p>`` closes an open one.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANCHOR = T.StructType([T.StructField("href", T.StringType()), T.StructField("text", T.StringType())])

PAGE = T.StructType([
    T.StructField("anchors", T.ArrayType(ANCHOR)),
    T.StructField("has_time", T.BooleanType()),
    T.StructField("time_attr", T.StringType()),
    T.StructField("og_title", T.StringType()),
    T.StructField("h1s", T.ArrayType(T.StringType())),
    T.StructField("has_container", T.BooleanType()),
    T.StructField("paragraphs", T.ArrayType(T.StringType())),
])

# Class of the <section> element that holds an article's body on the site.
ARTICLE_SECTION_CLASS = "article__content"
PAGES_AT_ONCE = 128  # pages held as Python objects

_NOT_TEXT = {"script", "style"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
         "track", "wbr"}


class _PageReader(HTMLParser):
    def __init__(self, section_class: str):
        super().__init__(convert_charrefs=True)
        self.section_class = section_class
        self.anchors: list[dict] = []
        self.has_time = False
        self.time_attr = None
        self.og_title = None
        self.h1s: list[str] = []
        self.has_container = False
        self.paragraphs: list[str] = []
        self._skip = 0
        self._open_a: list[dict] = []
        self._open_h1: list[list[str]] = []
        self._container_tag = None
        self._container_depth = 0
        self._container_done = False
        self._p: list[str] | None = None
        self._open: list[str] = []  # elements open inside the container
        self._p_place = 0

    def _close_p(self):
        if self._p is not None:
            self.paragraphs.append("".join(self._p))
            self._p = None
            del self._open[self._p_place:]

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag in _NOT_TEXT:
            self._skip += 1
            return
        if tag == "a":
            if "href" in a:
                rec = {"href": a["href"] if a["href"] is not None else "", "text": [], "done": False}
                self.anchors.append(rec)
                self._open_a.append(rec)
        elif tag == "time":
            if not self.has_time:
                self.has_time = True
                self.time_attr = a.get("datetime")
        elif tag == "meta":
            if self.og_title is None and a.get("property") == "og:title" and a.get("content") is not None:
                self.og_title = a.get("content")
        elif tag == "h1":
            self._open_h1.append([])
        if self._container_tag is not None:
            if tag == self._container_tag:
                self._container_depth += 1
            if tag == "p":
                self._close_p()
                self._p = []
                self._p_place = len(self._open)
            if tag not in _VOID:
                self._open.append(tag)
        elif not self._container_done and self._is_container(tag, a):
            self.has_container = True
            self._container_tag = tag
            self._container_depth = 1

    def _is_container(self, tag, attrs) -> bool:
        if tag in ("article", "main"):
            return True
        if tag == "section":
            return self.section_class in (attrs.get("class") or "").split()
        return False

    def handle_startendtag(self, tag, attrs):
        if tag in _VOID or tag in ("time", "meta"):
            self.handle_starttag(tag, attrs)
            if tag == "a" and self._open_a:
                self._open_a.pop()["done"] = True
            return
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in _NOT_TEXT:
            self._skip = max(0, self._skip - 1)
            return
        if tag == "a" and self._open_a:
            self._open_a.pop()["done"] = True
        elif tag == "h1" and self._open_h1:
            self.h1s.append("".join(self._open_h1.pop()))
        if self._container_tag is not None:
            if tag == "p":
                self._close_p()
            elif tag in self._open:
                place = len(self._open) - 1 - self._open[::-1].index(tag)
                if place < self._p_place:  # an element around the paragraph ends, and the paragraph with it
                    self._close_p()
                del self._open[place:]
            if tag == self._container_tag:
                self._container_depth -= 1
                if self._container_depth == 0:
                    self._close_p()
                    self._container_tag = None
                    self._container_done = True

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>``, whatever it holds, as browsers do."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_data(self, data):
        if self._skip:
            return
        for rec in self._open_a:
            rec["text"].append(data)
        for buf in self._open_h1:
            buf.append(data)
        if self._p is not None:
            self._p.append(data)

    def result(self) -> dict:
        self._close_p()
        while self._open_h1:
            self.h1s.append("".join(self._open_h1.pop(0)))
        return {
            "anchors": [{"href": r["href"], "text": "".join(r["text"])} for r in self.anchors],
            "has_time": self.has_time,
            "time_attr": self.time_attr,
            "og_title": self.og_title,
            "h1s": self.h1s,
            "has_container": self.has_container,
            "paragraphs": self.paragraphs if self.has_container else [],
        }


def read_page(html: str | None, section_class: str = ARTICLE_SECTION_CLASS) -> dict | None:
    """Read one page into the ``PAGE`` struct (a dict); None for a null body."""
    if html is None:
        return None
    r = _PageReader(section_class)
    r.feed(html)
    r.close()
    return r.result()


def _reader_udf(section_class: str):
    empty = dict.fromkeys(f.name for f in PAGE.fields)
    text = pa.string()
    page = pa.struct([("anchors", pa.list_(pa.struct([("href", text), ("text", text)]))), ("has_time", pa.bool_()), ("time_attr", text),
                      ("og_title", text), ("h1s", pa.list_(text)), ("has_container", pa.bool_()), ("paragraphs", pa.list_(text))])

    @F.arrow_udf(PAGE)
    def read_pages(pages: pa.Array) -> pa.Array:
        # A few pages at a time: as Python objects, what they hold takes several times the room.
        done = [pa.array([], page)]
        for i in range(0, len(pages), PAGES_AT_ONCE):
            done.append(pa.array([read_page(h, section_class) or empty for h in pages.slice(i, PAGES_AT_ONCE).to_pylist()], page))
        return pa.concat_arrays(done)
    return read_pages


def page_struct(html, section_class: str = ARTICLE_SECTION_CLASS) -> Column:
    """Struct column with the page's anchors, time, og:title, h1s and body paragraphs."""
    return _reader_udf(section_class)(F.col(html) if isinstance(html, str) else html)
