"""Search pages to the staged listing batch.

The search service answers a paged search with JSON bodies
``{"count": n, "results": [advert, ...]}``; an empty ``results`` array ends the
search. Landed pages form a table ``(page_id, search_id, page_no,
requested_at, body, ...)``. Staging keeps, per search, the pages before its
first empty page (the lowest ``page_id`` of a repeated page number counts),
reads every body against a fixed advert schema and writes one conformed row
per advert result, stamped with the latest request time of that UTC day.

Every step is an aggregate or a join on ids, so a search with very many
pages is reduced map-side. Listings, stamps and rejects all come from the parsed
bodies; a caller that writes several of them can have the parsed pages stored first.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertlake.functions.parsing import fill_defaults, parse_created
from advertlake.schemas import LISTING_COLUMNS, SEARCH_PAGE_BODY


@dataclass
class StagedPages:
    """Staged listing rows, and the pages set aside as unreadable."""

    listings: DataFrame
    rejected: DataFrame


def _members(*pairs: tuple[str, Column]) -> Column:
    """``{k=v, k=v}`` text of the non-NULL members, in the given order."""
    parts = [F.when(value.isNotNull(), F.concat(F.lit(f"{key}="), value)) for key, value in pairs]
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))


def location_text(loc: Column) -> Column:
    """The service's location object as ``{area=[a, b], display_name=.., __class__=..}``."""
    area = F.concat(F.lit("["), F.array_join(loc["area"], ", "), F.lit("]"))
    text = _members(("area", F.when(loc["area"].isNotNull(), area)),
                    ("display_name", loc["display_name"]), ("__class__", loc["__class__"]))
    return F.when(loc.isNotNull(), text)


def company_text(company: Column) -> Column:
    """``{display_name=.., __class__=..}``. The name comes first and is always
    followed by another member, so the cleaned layer's rule (name up to the
    last comma) gives the name back even when it holds commas."""
    cls = F.coalesce(company["__class__"], F.lit("company"))
    text = _members(("display_name", company["display_name"]), ("__class__", cls))
    return F.when(company.isNotNull(), text)


def category_text(category: Column) -> Column:
    """``{label=.., tag=.., __class__=..}``."""
    text = _members(("label", category["label"]), ("tag", category["tag"]),
                    ("__class__", category["__class__"]))
    return F.when(category.isNotNull(), text)


def conform_advert(a: Column) -> list[Column]:
    """One parsed advert struct to the 17 staged listing fields (without the
    extraction time). Salaries are truncated toward zero;
    one too large for an integer becomes NULL."""
    return [
        a["id"].alias("id"),
        a["title"].alias("title"),
        a["description"].alias("description"),
        location_text(a["location"]).alias("location"),
        a["redirect_url"].alias("redirect_url"),
        a["salary_is_predicted"].alias("salary_is_predicted"),
        company_text(a["company"]).alias("company"),
        a["__class__"].alias("__class__"),
        a["adref"].alias("adref"),
        category_text(a["category"]).alias("category"),
        a["created"].alias("created"),
        a["latitude"].cast("float").alias("latitude"),
        a["longitude"].cast("float").alias("longitude"),
        a["salary_min"].try_cast("int").alias("salary_min"),
        a["salary_max"].try_cast("int").alias("salary_max"),
        a["contract_type"].alias("contract_type"),
        a["contract_time"].alias("contract_time"),
    ]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with their body read against the advert schema: ``results`` (NULL
    when the body is not JSON or has none) and ``unreadable``, the reason for that."""
    reason = F.when(F.json_object_keys("body").isNull(), F.lit("not_json")).otherwise(F.lit("no_results"))
    parsed = pages.withColumn("results", F.from_json("body", SEARCH_PAGE_BODY, {"mode": "PERMISSIVE"})["results"])
    return parsed.select("page_id", "search_id", "page_no", "requested_at", "results",
                         F.when(F.col("results").isNull(), reason).alias("unreadable"))


def first_copies(pages: DataFrame) -> DataFrame:
    """One page per (search, page number): the lowest page_id."""
    firsts = pages.groupBy("search_id", "page_no").agg(F.min("page_id").alias("page_id"))
    return pages.join(firsts.select("page_id"), "page_id", "left_semi")


def before_end(parsed: DataFrame) -> DataFrame:
    """Parsed pages before their search's first empty page."""
    ends = parsed.where(F.size("results") == 0).groupBy(F.col("search_id").alias("ended")).agg(F.min("page_no").alias("end_page"))
    return parsed.join(ends, (F.col("search_id") == F.col("ended")) & (F.col("page_no") >= F.col("end_page")), "left_anti")


def stage_listings(pages: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda parsed: parsed) -> StagedPages:
    """The staged listing batch of a set of landed search pages.

    Each row is stamped with the latest request time among counted pages of
    its page's UTC day (the per-day table has one row per day, so it is
    broadcast). ``store`` may write the parsed pages and return them read
    back, so that no body is parsed twice."""
    return stage_parsed(store(parse_pages(first_copies(pages))))


def _stamped_adverts(counted: DataFrame) -> DataFrame:
    """(a, extraction_time_utc): every advert object of the counted pages."""
    day = F.to_date("requested_at")
    stamps = counted.groupBy(day.alias("__day")).agg(F.max("requested_at").alias("extraction_time_utc"))
    adverts = counted.select(day.alias("__day"), F.explode("results").alias("a"))
    return adverts.join(F.broadcast(stamps), "__day").select("a", "extraction_time_utc")


def clean_listings(pages: DataFrame) -> DataFrame:
    """Cleaned listings straight from the service's nested objects. The text form in which
    listings are staged cuts category labels at signs such as ``&`` and puts a space before all
    but the first part of a place; here names stay exactly as they are."""
    a = F.col("a")
    places = [F.coalesce(F.try_element_at(a["location"]["area"], F.lit(i + 1)), F.lit("N/A")).alias(name)
              for i, name in enumerate(("country", "state", "region", "city"))]
    return _stamped_adverts(before_end(parse_pages(first_copies(pages)))).select(
        a["id"].alias("id"), a["title"].alias("title"), a["category"]["label"].alias("category"), a["company"]["display_name"].alias("company"), *places,
        parse_created(a["created"]).alias("ad_creation_time_utc"), fill_defaults(a["contract_type"]).alias("contract_type"),
        fill_defaults(a["contract_time"]).alias("contract_time"), a["salary_min"].try_cast("int").alias("salary_min"),
        a["salary_max"].try_cast("int").alias("salary_max"), "extraction_time_utc")


def _count_fields(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (day, body) to (day, field, type, adverts); field '' counts the adverts themselves."""
    kinds = {bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}

    def fields(members: dict, prefix: str = "") -> Iterator[tuple[str, str | None]]:
        for name, value in members.items():
            yield prefix + name, kinds.get(type(value))
            if isinstance(value, dict):
                yield from fields(value, f"{prefix}{name}.")

    for batch in batches:
        counts: Counter = Counter()
        for day, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            try:
                page = json.loads(body or "")
            except (ValueError, RecursionError):
                continue
            results = page.get("results") if isinstance(page, dict) else None
            for advert in results if isinstance(results, list) else ():
                if isinstance(advert, dict):
                    counts[day, "", None] += 1
                    counts.update({(day, *field) for field in fields(advert)})
        rows = [(*key, n) for key, n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.date32(), pa.string(), pa.string(), pa.int64()))],
                                         ["day", "field", "type", "adverts"])


def reply_fields(pages: DataFrame) -> DataFrame:
    """Per day and advert field of the service's replies: adverts that have it, the types of
    its values, and whether it is new, vanished, retyped or the same as on the previous day
    with adverts. Members of nested objects are named with dots; the schema that listings are
    staged by plays no part, so fields it doesn't know show up here first."""
    found = pages.select(F.to_date("requested_at").alias("day"), "body").mapInArrow(_count_fields, "day date, field string, type string, adverts long")
    per_day = found.groupBy("day", "field").agg(F.sum("adverts").alias("adverts"), F.array_join(F.array_sort(F.collect_set("type")), "|").alias("types"))
    # One row per day, and per day and field: small whatever the pages' number.
    days = per_day.where("field = ''").select("day", F.lead("day").over(Window.orderBy("day")).alias("next_day"))
    fields = per_day.where("field != ''")
    before = fields.join(days, "day").where("next_day is not null").select(F.col("next_day").alias("day"), "field", F.col("types").alias("types_before"))
    both = fields.join(before, ["day", "field"], "full")
    change = F.when(F.col("types_before").isNull(), "new").when(F.col("adverts").isNull(), "vanished") \
              .when(F.col("types") != F.col("types_before"), "retyped").otherwise("same")
    return both.select("day", "field", F.coalesce("adverts", F.lit(0)).alias("adverts"), "types", change.alias("change"))


def stage_parsed(parsed: DataFrame) -> StagedPages:
    """As :func:`stage_listings`, from parsed pages without second copies."""
    counted = before_end(parsed)
    rows = _stamped_adverts(counted).select(*conform_advert(F.col("a")), "extraction_time_utc")
    rejected = counted.where(F.col("unreadable").isNotNull()).select(
        "page_id", "search_id", "page_no", "requested_at", F.col("unreadable").alias("reason"))
    return StagedPages(rows.select(*LISTING_COLUMNS), rejected)
