"""Column functions that parse the service's text forms of nested fields.

The search service's nested objects (location, company, category) are staged
as text of the form ``{key=value, key=value}``. The rules below are those of
the cleaned layer; they are deliberately literal (see each docstring), so that
keys hashed from the parsed values stay stable across loads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_category(col) -> Column:
    """The category label: after the first ``label=``, the longest run of ASCII
    word characters, white space or ``|``. ``Sales & Marketing`` gives
    ``'Sales '``; no ``label=`` gives ``''``; NULL stays NULL."""
    return F.regexp_extract(_col(col), r"label=([A-Za-z0-9_\s|]*)", 1)


def parse_company(col) -> Column:
    """The company name: from after ``display_name=`` up to the last comma after
    it (greedy, so it may swallow later fields); ``''`` when no comma follows."""
    return F.regexp_extract(_col(col), r"(?s)display_name=(.*),", 1)


def area_parts(col) -> Column:
    """The ``area=[...]`` list of a location as an array split at every comma,
    parts untrimmed; ``['']`` when the text has no area; NULL for NULL."""
    inner = F.regexp_extract(_col(col), r"(?s)area=\[(.*)\]", 1)
    return F.split(inner, ",", -1)


def parse_location(col) -> dict[str, Column]:
    """Country, state, region and city from a location's area path; missing
    levels are ``'N/A'``, deeper levels are dropped."""
    parts = area_parts(col)
    names = ["country", "state", "region", "city"]
    return {name: F.coalesce(F.get(parts, i), F.lit(NOT_AVAILABLE)) for i, name in enumerate(names)}


# Accepted creation-time texts: ISO date and time, 'T' or a space between, an
# optional 'Z' and optional fractional seconds. Anything else reads as NULL.
_CREATED_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"


def parse_created(col) -> Column:
    """Creation text to a UTC timestamp, NULL when it is not ISO date-time text."""
    c = _col(col)
    normalised = F.regexp_replace(F.regexp_replace(c, "T", " "), "Z$", "")
    return F.when(c.rlike(_CREATED_PATTERN), F.try_to_timestamp(normalised))


def fill_defaults(col, value: str = NOT_AVAILABLE) -> Column:
    """NULL becomes ``value``; ``''`` stays."""
    return F.coalesce(_col(col), F.lit(value))


def strip_url_query(col) -> Column:
    """The URL up to, not including, the first ``?``."""
    return F.substring_index(_col(col), "?", 1)


def id_from_url(col) -> Column:
    """The last ``/`` segment of the URL without its query."""
    return F.substring_index(strip_url_query(col), "/", -1)


def title_matches(col, pattern: str) -> Column:
    """Case-insensitive SQL ``LIKE`` on a title, without trimming."""
    return F.lower(_col(col)).like(pattern.lower())


def normalise_title(col) -> Column:
    """Lower case, trimmed, inner white space collapsed: for comparing titles."""
    return F.regexp_replace(F.trim(F.lower(_col(col))), r"\s+", " ")


def period_label(start, end) -> Column:
    """``start: YYYY-MM-DD, end: YYYY-MM-DD``."""
    return F.concat(F.lit("start: "), F.date_format(_col(start), "yyyy-MM-dd"),
                    F.lit(", end: "), F.date_format(_col(end), "yyyy-MM-dd"))


def week_start(col) -> Column:
    """The Monday on or before a day."""
    return F.date_trunc("week", _col(col)).cast("date")
