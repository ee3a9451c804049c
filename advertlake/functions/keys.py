"""Hash keys of the star schema.

Keys are the lower-case hex MD5 of the attribute values concatenated without a
separator, so the fact can compute its dimension keys from its own columns
instead of looking them up (no join). A NULL part gives a NULL key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols, sep: str = "") -> Column:
    """MD5 hex of the parts joined by ``sep`` (default none); NULL if any part is NULL."""
    parts = [_col(c).cast("string") for c in cols]
    if sep and len(parts) > 1:
        joined = []
        for i, p in enumerate(parts):
            if i:
                joined.append(F.lit(sep))
            joined.append(p)
        parts = joined
    return F.md5(F.concat(*parts)) if len(parts) > 1 else F.md5(parts[0])


def day_label(col) -> Column:
    """A day as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(col), "yyyy-MM-dd")


def date_key(col) -> Column:
    """The key of a calendar day: MD5 of its ``yyyy-MM-dd`` label."""
    return F.md5(day_label(col))
