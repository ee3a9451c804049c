"""Incremental-load operators: high-water marks, unseen rows and upserts.

A high-water mark is the latest day already loaded into a target. It is read
as one scalar, so the filter on the source becomes a literal predicate that
Parquet partition pruning and predicate pushdown can use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_mark(target: DataFrame | None, col) -> dt.date | None:
    """The latest day of ``col`` in ``target``; None for an absent or empty target."""
    if target is None:
        return None
    row = target.agg(F.max(F.to_date(_col(col))).alias("m")).first()
    return row["m"] if row else None


def after_watermark(source: DataFrame, target: DataFrame | None, col,
                    target_col=None) -> DataFrame:
    """Source rows whose day is strictly after the target's latest day, so a
    same-day rerun adds nothing. No mark (absent or empty target) loads all."""
    mark = day_mark(target, target_col if target_col is not None else col)
    if mark is None:
        return source
    return source.where(F.to_date(_col(col)) > F.lit(mark))


def from_watermark(source: DataFrame, target: DataFrame | None, col,
                   target_col=None) -> DataFrame:
    """As :func:`after_watermark` but keeping the target's latest day, so rows of
    that day are merged again."""
    mark = day_mark(target, target_col if target_col is not None else col)
    if mark is None:
        return source
    return source.where(F.to_date(_col(col)) >= F.lit(mark))


def unseen_rows(source: DataFrame, seen: DataFrame, key: str, seen_key: str | None = None) -> DataFrame:
    """Source rows whose key does not occur in ``seen`` (a plain anti join, so a
    NULL on the seen side hides nothing)."""
    seen_key = seen_key or key
    keys = seen.select(F.col(seen_key).alias("__k")).where(F.col("__k").isNotNull())
    return source.join(keys, source[key] == keys["__k"], "left_anti")


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key the source does not hold, plus every source row
    (matched keys take the source row; unmatched source rows are inserted,
    repeats included; nothing is deleted)."""
    if target is None:
        return source
    source_keys = source.select(*keys).distinct()
    kept = target.join(source_keys, list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))
