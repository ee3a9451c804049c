"""Advert text from fetched advert pages.

The advert body is the first element whose ``class`` attribute equals a given
class name exactly. Its text content (descendants included, tags removed,
entities decoded, script and style contents left out) is extracted on the
executors with the standard library's HTML tokenizer, one Arrow batch of pages
at a time (``mapInPandas``). Only the tokenizer's callbacks run per page; the
selection of pages to parse and everything after it are Spark operators.

Unclosed tags end where their parent ends: an end tag closes every element
opened after the matching start tag.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                           "param", "source", "track", "wbr"])
# Elements whose content is never part of the text.
HIDDEN_ELEMENTS = frozenset(["script", "style"])


class _BodyText(HTMLParser):
    """Collects the text of the first element with ``class`` equal to the target."""

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.stack: list[str] = []
        self.capture_depth: int | None = None
        self.found = False
        self.done = False
        self.hidden = 0
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag in VOID_ELEMENTS:
            if not self.found and dict(attrs).get("class") == self.css_class:
                self.found = True
                self.done = True
            return
        self.stack.append(tag)
        if tag in HIDDEN_ELEMENTS:
            self.hidden += 1
        if not self.found and dict(attrs).get("class") == self.css_class:
            self.found = True
            self.capture_depth = len(self.stack)

    def handle_startendtag(self, tag, attrs):
        if not self.done and not self.found and dict(attrs).get("class") == self.css_class:
            self.found = True
            self.done = True

    def handle_endtag(self, tag):
        if self.done or tag not in self.stack:
            return
        while self.stack:
            closed = self.stack.pop()
            if closed in HIDDEN_ELEMENTS:
                self.hidden -= 1
            if self.capture_depth is not None and len(self.stack) < self.capture_depth:
                self.done = True
            if closed == tag:
                break

    def handle_data(self, data):
        if self.capture_depth is not None and not self.done and self.hidden == 0:
            self.parts.append(data)


def body_text(html: str | None, css_class: str) -> tuple[bool | None, str | None]:
    """(found, text) of one page; (None, None) for a NULL page."""
    if html is None:
        return None, None
    parser = _BodyText(css_class)
    parser.feed(html)
    parser.close()
    if not parser.found:
        return False, ""
    return True, "".join(parser.parts).strip()


def _extract(css_class: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found, text = [], []
            for html in pdf["html"]:
                f, t = body_text(html, css_class)
                found.append(f)
                text.append(t)
            out = pdf.drop(columns=["html"])
            out["found"] = pd.array(found, dtype="boolean")
            out["body_text"] = pd.array(text, dtype="string")
            yield out
    return run


def extract_html_text(pages: DataFrame, css_class: str = "advert-body", html_col: str = "html") -> DataFrame:
    """Adds ``found`` and ``body_text`` for every page and drops the HTML.

    ``found`` is NULL and ``body_text`` NULL for a NULL page, ``found`` false
    and ``body_text`` '' when the page has no such element."""
    keep = [c for c in pages.columns if c != html_col]
    narrow = pages.select(*keep, F.col(html_col).alias("html"))
    schema = narrow.drop("html").schema.add("found", "boolean").add("body_text", "string")
    return narrow.mapInPandas(_extract(css_class), schema)


def extract_description_text(html: DataFrame, css_class: str = "advert-body") -> DataFrame:
    """Body text of every fetched page, keeping fetch identity and status."""
    pages = html.select("fetch_id", "id", "http_status", "html")
    return extract_html_text(pages, css_class).select("fetch_id", "id", "http_status", "found", "body_text")


def latest_good_fetch(html: DataFrame, seen_ids: DataFrame | None = None) -> DataFrame:
    """Per advert, its latest successful fetch (status 200 with a page; ties:
    lowest fetch_id), skipping adverts already described.

    The pick is an aggregation over the narrow (id, time, fetch_id) columns;
    only the picked pages are then joined to their HTML."""
    ok = html.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    if seen_ids is not None:
        seen = seen_ids.select(F.col("id").alias("__seen")).where(F.col("__seen").isNotNull()).distinct()
        ok = ok.join(seen, ok["id"] == seen["__seen"], "left_anti")
    picked = ok.groupBy("id").agg(F.min(F.struct((-F.unix_micros("fetched_at")).alias("t"),
                                                  F.col("fetch_id").alias("f"))).alias("p"))
    ids = picked.select(F.col("p.f").alias("fetch_id"))
    return ok.join(ids, "fetch_id", "left_semi")


def stage_descriptions(html: DataFrame, seen_ids: DataFrame | None = None,
                       css_class: str = "advert-body") -> DataFrame:
    """The staged description batch: advert text of each not-yet-described
    advert's latest good fetch, stamped with that fetch's time. Failed
    fetches are left out so that a later run retries them."""
    pages = latest_good_fetch(html, seen_ids).select("fetch_id", "id", "fetched_at", "html")
    text = extract_html_text(pages, css_class)
    return text.select("id", F.coalesce("body_text", F.lit("")).alias("full_description"),
                       F.col("fetched_at").alias("extraction_time_utc"))
