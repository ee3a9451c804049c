"""Storing a table so that filters on several columns each read a small part of it.

Rows are ordered along a curve: each column's values are ranked into ranges of about
equally many rows, and the bits of the range numbers are interleaved and read as a Gray code.
Files then hold rows that are close in all columns at once, and their minima and maxima let Spark
skip most of them for a filter on any one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertlake.operators.relational import rows_below_in_ranges

#: Each column is cut into 2**BITS ranges.
BITS = 8


def interleaved(ranges: Sequence[Column], bits: int = BITS) -> Column:
    """One number from the bits of several, highest bits first."""
    code = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for number in ranges:
            code = F.shiftleft(code, 1).bitwiseOR(F.shiftright(number, bit).bitwiseAND(F.lit(1).cast("long")))
    return code


def gray_place(code: Column, bits: int) -> Column:
    """The place of a number in the Gray code. Neighbours there differ in one bit, so a file that
    ends a little beyond a range takes in other values of one column only."""
    return reduce(Column.bitwiseXOR, [F.shiftright(code, shift) for shift in range(bits)])


def clustered(rows: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """``rows`` in ``files`` partitions along the curve over ``columns``, ready to be written.
    Rows without a value lie at the beginning. No row is added, lost or changed."""
    placed = rows
    for name in columns:
        counts = rows.where(F.col(name).isNotNull()).groupBy(name).count()
        share = F.floor(F.col("below") / F.col("total") * (1 << BITS)).cast("long")
        places = rows_below_in_ranges(counts, name).select(F.col(name).alias(f"__value_{name}"), share.alias(f"__range_{name}"))
        placed = placed.join(places, F.col(name) == F.col(f"__value_{name}"), "left")
    curve = interleaved([F.coalesce(f"__range_{name}", F.lit(0).cast("long")) for name in columns])
    # Rows of one very common place on the curve are spread by their hash.
    placed = placed.select(*rows.columns, curve.alias("__curve"), F.xxhash64(*rows.columns).alias("__spread"))
    placed = placed.withColumn("__curve", gray_place(F.col("__curve"), BITS * len(columns)))
    return placed.repartitionByRange(files, "__curve", "__spread").sortWithinPartitions("__curve").select(*rows.columns)


def files_to_read(stored: DataFrame, lookups: dict[str, tuple[object, object]]) -> DataFrame:
    """(column_name, files, files_to_read, rows_found): for a lookup of values from low to high
    in one column, the files whose range of values it meets."""
    file, parts = F.col("_metadata.file_path"), []
    for name, (low, high) in lookups.items():
        per_file = stored.groupBy(file.alias("file")).agg(
            F.min(name).alias("low"), F.max(name).alias("high"), F.count_if(F.col(name).between(F.lit(low), F.lit(high))).alias("found"))
        parts.append(per_file.agg(F.count(F.lit(1)).alias("files"), F.count_if((F.col("low") <= F.lit(high)) & (F.col("high") >= F.lit(low))).alias("files_to_read"),
                                  F.sum("found").alias("rows_found")).select(F.lit(name).alias("column_name"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
