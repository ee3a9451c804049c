"""Checksums of a table's days that do not depend on the order of rows.

Two copies of a day are compared by a few numbers first: the rows, the sum and the
XOR of their hashes. Each task reduces its rows to these before anything is shuffled,
so only days that differ ever need a comparison row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """64-bit hash of a row. NULLs take part by their place, as the hash function skips them."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.xxhash64(F.lit(seed), nulls, *columns)


def day_checksums(rows: DataFrame, day: str, columns: Sequence[str]) -> DataFrame:
    """(day, row_count, total, mixed) of each day; a NULL day is one of its own."""
    return rows.groupBy(day).agg(F.count(F.lit(1)).alias("row_count"), F.sum(row_hash(columns, 1).cast("decimal(20,0)")).alias("total"),
                                 F.bit_xor(row_hash(columns, 2)).alias("mixed"))


def differing_days(first: DataFrame, second: DataFrame, day: str, columns: Sequence[str]) -> DataFrame:
    """(day, rows_first, rows_second) of the days whose rows are not the same on both sides."""
    a = day_checksums(first, day, columns).select(F.col(day).alias("a"), F.struct("row_count", "total", "mixed").alias("sum_a"))
    b = day_checksums(second, day, columns).select(F.col(day).alias("b"), F.struct("row_count", "total", "mixed").alias("sum_b"))
    both = a.join(b, F.col("a").eqNullSafe(F.col("b")), "full").where(~F.col("sum_a").eqNullSafe(F.col("sum_b")))
    rows = [F.coalesce(F.col(f"{side}.row_count"), F.lit(0)).alias(name) for side, name in (("sum_a", "rows_first"), ("sum_b", "rows_second"))]
    return both.select(F.coalesce("a", "b").alias(day), *rows)


def on_days(rows: DataFrame, days: DataFrame, day: str) -> DataFrame:
    """Rows of the listed days. There are no more of them than days, so they are broadcast."""
    listed = F.broadcast(days.select(F.col(day).alias("__listed")))
    return rows.join(listed, F.col(day).eqNullSafe(F.col("__listed")), "left_semi")
