"""Column functions for the skill extractor's raw replies.

A reply is meant to be ``Skill | Skill | Skill`` but may carry a preamble line,
a trailing note or too few items. The cleaned layer keeps the first line that
holds at least ``min_items`` items separated by space-pipe-space, deletes the
``Result: `` marker, splits it and lower-cases each item (no trimming, repeats
kept). A reply without such a line gives the single empty skill ``''``, which
still links the job to the skill dimension; a NULL reply gives no skill.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a line of a reply: tab, line feed, vertical tab, form
# feed and carriage return.
LINE_BREAKS = r"[\t\n\u000B\f\r]"
SEPARATOR = r" \| "
RESULT_MARKER = "Result: "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_skill_reply(col, min_items: int = 3) -> Column:
    """The first line with at least ``min_items`` items, ``Result: `` removed;
    ``''`` when there is none; NULL for a NULL reply."""
    lines = F.split(_col(col), LINE_BREAKS, -1)
    listed = F.filter(lines, lambda line: F.size(F.split(line, SEPARATOR, -1)) >= min_items)
    chosen = F.coalesce(F.get(listed, 0), F.lit(""))
    return F.when(_col(col).isNotNull(), F.replace(chosen, F.lit(RESULT_MARKER), F.lit("")))


def skill_items(col, min_items: int = 3) -> Column:
    """The reply's items as an array of lower-cased strings (``['']`` when the
    reply has no list; NULL for NULL)."""
    cleaned = clean_skill_reply(col, min_items)
    return F.transform(F.split(cleaned, SEPARATOR, -1), lambda item: F.lower(item))
