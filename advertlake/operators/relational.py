"""Reusable relational operators, written for skewed data at scale.

Design rules used throughout:

* "Newest row per key" is an aggregation (``min`` over a struct whose leading
  fields encode the ordering), not a window: the aggregation combines map-side,
  so a key holding a third of all rows is reduced before the shuffle.
* A global rank never runs in one partition. Rows are first reduced to counts
  per distinct value; running counts are then taken in three levels of value
  buckets, each window partition holding at most a few thousand values.
* Scalars such as "the latest day of the whole fact" are one-row aggregates
  joined by equality (broadcast, size one), never cross joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advertlake.session import shared_dir


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Newest / first row per key


def _ascending_key(df: DataFrame, name: str, descending: bool) -> Column:
    """A column that sorts ascending in the wanted direction of ``name``."""
    c = F.col(name)
    if not descending:
        return c
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType) or isinstance(dtype, T.TimestampNTZType):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return -c.cast("long")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return -c.cast("double")
    if isinstance(dtype, T.BooleanType):
        return ~c
    raise TypeError(f"descending order on {dtype} is not supported for {name}")


def first_per_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[tuple[str, bool, bool]]) -> DataFrame:
    """One row per key: the first row under ``order``.

    ``order`` is a list of ``(column, descending, nulls_last)``. Rows tied on
    every ordering column are resolved by the remaining columns, so the answer
    is deterministic. Runs as a two-phase aggregation (partial per map task,
    final per key), which tolerates hot keys.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    sort_fields, places = [], {}
    for i, (name, descending, nulls_last) in enumerate(order):
        null_flag = F.col(name).isNull() if nulls_last else F.col(name).isNotNull()
        sort_fields.append(null_flag.alias(f"__n{i}"))
        sort_fields.append(_ascending_key(df, name, descending).alias(f"__v{i}"))
        if not descending:
            places[name] = f"__v{i}"
    # A column that orders as it stands is in the struct already: a long text is not sent twice.
    rest = [F.col(c).alias(f"__c{i}") for i, c in enumerate(payload) if c not in places]
    places = {c: f"__c{i}" for i, c in enumerate(payload)} | places
    picked = df.groupBy(*keys).agg(F.min(F.struct(*sort_fields, *rest)).alias("__pick"))
    return picked.select(*keys, *[F.col("__pick")[places[c]].alias(c) for c in payload]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   tie_breakers: Sequence[tuple[str, bool, bool]] = ()) -> DataFrame:
    """The newest row per key by ``order_col`` (NULL oldest), then ``tie_breakers``."""
    return first_per_key(df, keys, [(order_col, True, True), *tie_breakers])


# ---------------------------------------------------------------------------
# Rows on the latest day


def latest_rows(df: DataFrame, day_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows on the latest ``day_col``, overall or per group of ``by`` (NULL is a group).

    The per-group maxima are a small aggregate joined back by equality
    (null-safe on the group columns); overall it is a one-row aggregate.
    """
    by = list(by)
    marks = df.groupBy(*by).agg(F.max(day_col).alias("__latest"))
    if not by:
        return df.join(F.broadcast(marks), F.col(day_col) == F.col("__latest"), "left_semi")
    cond = [df[c].eqNullSafe(marks[c]) for c in by] + [df[day_col] == marks["__latest"]]
    return df.join(marks, cond, "left_semi")


def latest_day_per_group(daily: DataFrame, by: Sequence[str], day_col: str,
                         values: Sequence[str]) -> DataFrame:
    """From per-(group, day) aggregates, the values of each group's latest day.

    A second small aggregation instead of a join back to the detail rows.
    """
    packed = F.struct(F.col(day_col), *[F.col(v) for v in values])
    out = daily.groupBy(*by).agg(F.max(packed).alias("__last"))
    return out.select(*by, F.col("__last")[day_col].alias(day_col),
                      *[F.col("__last")[v].alias(v) for v in values])


# ---------------------------------------------------------------------------
# Exact global percent rank


# Bit widths of the three value levels: a level-2 bucket spans 2**10 values and
# a level-1 bucket 2**21, so for 32-bit values every window partition below
# holds at most 2**11 rows and the top level at most 2**11 rows as well.
_LOW_BITS = 10
_MID_BITS = 21


def rows_below(counts: DataFrame, value_col: str, count_col: str = "count") -> DataFrame:
    """For a table of (value, count) with distinct values: the number of rows
    with a strictly smaller value (``below``) and the total (``total``).

    Running sums are taken per level of value buckets, so no window partition
    grows with the data: the top level has one row per 2**21-wide bucket, the
    middle level one row per 2**10-wide bucket inside its top bucket, the
    bottom level one row per value inside its 2**10-wide bucket.
    """
    v = F.col(value_col).cast("long")
    base = counts.select(F.col(value_col), F.col(count_col).cast("long").alias("__c"),
                         F.shiftright(v, _MID_BITS).alias("__top"),
                         F.shiftright(v, _LOW_BITS).alias("__mid"))
    earlier = Window.unboundedPreceding, -1

    top = base.groupBy("__top").agg(F.sum("__c").alias("__tc"))
    w_top = Window.orderBy("__top")
    top = top.select(
        "__top",
        F.coalesce(F.sum("__tc").over(w_top.rowsBetween(*earlier)), F.lit(0)).alias("__below_top"),
        F.sum("__tc").over(Window.partitionBy(F.lit(1))).alias("total"),
    )

    mid = base.groupBy("__top", "__mid").agg(F.sum("__c").alias("__mc"))
    w_mid = Window.partitionBy("__top").orderBy("__mid")
    mid = mid.select("__top", "__mid",
                     F.coalesce(F.sum("__mc").over(w_mid.rowsBetween(*earlier)), F.lit(0)).alias("__below_mid"))

    w_low = Window.partitionBy("__mid").orderBy(value_col)
    low = base.select(value_col, "__c", "__top", "__mid",
                      F.coalesce(F.sum("__c").over(w_low.rowsBetween(*earlier)), F.lit(0)).alias("__below_low"))

    out = (low.join(mid, ["__top", "__mid"])
              .join(F.broadcast(top), "__top")
              .select(value_col, F.col("__c").alias(count_col),
                      (F.col("__below_top") + F.col("__below_mid") + F.col("__below_low")).alias("below"),
                      "total"))
    return out


def rows_below_in_ranges(counts: DataFrame, value_col: str, count_col: str = "count") -> DataFrame:
    """:func:`rows_below` for values of any type that has an order.

    The distinct values are dealt into ranges of about equal size; running counts are
    taken within each range, and a range starts from the sum of all lower ones. Windows
    thus hold one range, or one row per range. Which range a value fell into must not
    change afterwards, so the ranges are written to the checkpoint folder."""
    shared_dir(counts.sparkSession)
    ranges = counts.select(value_col, count_col).repartitionByRange(value_col).withColumn("__range", F.spark_partition_id()).checkpoint()
    earlier = Window.unboundedPreceding, -1
    sums = ranges.groupBy("__range").agg(F.sum(count_col).alias("__n"))
    lower = F.coalesce(F.sum("__n").over(Window.orderBy("__range").rowsBetween(*earlier)), F.lit(0))
    offsets = sums.select("__range", lower.alias("__lower"), F.sum("__n").over(Window.partitionBy(F.lit(1))).alias("total"))
    within = F.coalesce(F.sum(count_col).over(Window.partitionBy("__range").orderBy(value_col).rowsBetween(*earlier)), F.lit(0))
    placed = ranges.withColumn("__within", within).join(F.broadcast(offsets), "__range")
    return placed.select(value_col, count_col, (F.col("__lower") + F.col("__within")).alias("below"), "total")


def global_percent_rank(df: DataFrame, value_col: str, out_col: str = "pct_rank") -> DataFrame:
    """Attach ``(rows with a smaller value) / (rows - 1)`` over the whole input,
    ascending; ties share the lowest rank; a single row gets 0. NULL values get
    NULL. Same answer as ``percent_rank()`` over an unpartitioned window, but
    computed on distinct values in bounded partitions: in fixed buckets for whole
    numbers of up to 32 bits (see :func:`rows_below`), else in ranges of the values
    found (see :func:`rows_below_in_ranges`, which writes them when called)."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(value_col).count()
    small = isinstance(df.schema[value_col].dataType, (T.ByteType, T.ShortType, T.IntegerType))
    ranks = (rows_below if small else rows_below_in_ranges)(counts, value_col).select(
        value_col,
        F.when(F.col("total") > 1, F.col("below") / (F.col("total") - 1)).otherwise(F.lit(0.0)).alias(out_col),
    )
    return df.join(ranks, value_col, "left").select(*df.columns, out_col)


# ---------------------------------------------------------------------------
# Runs of consecutive days (gaps and islands)


def consecutive_runs(df: DataFrame, key: str, day_col: str, repeats_start_runs: bool = False) -> DataFrame:
    """One row per run of consecutive days per key: key, run_no (from 1), start_day,
    end_day, days. A day lies in one run only, however many rows it has. A day
    without the day before starts a run; with ``repeats_start_runs``, so does a
    day with several rows."""
    days = df.groupBy(key, day_col).agg(F.count(F.lit(1)).alias("rows"))
    in_order = Window.partitionBy(key).orderBy(day_col)
    follows = F.coalesce(F.datediff(F.col(day_col), F.lag(day_col).over(in_order)) == 1, F.lit(False))
    if repeats_start_runs:
        follows = follows & (F.col("rows") == 1)
    numbered = days.withColumn("start", F.when(follows, 0).otherwise(1)).withColumn("run_no", F.sum("start").over(in_order).cast("int"))
    runs = numbered.groupBy(key, "run_no").agg(F.min(day_col).alias("start_day"), F.max(day_col).alias("end_day"))
    return runs.withColumn("days", (F.datediff("end_day", "start_day") + 1).cast("int"))


# ---------------------------------------------------------------------------
# Small helpers


def distinct_dimension(df: DataFrame, cols: Sequence[str], key_name: str, key: Column) -> DataFrame:
    """Distinct attribute tuples plus their hash key (computed after the distinct)."""
    return df.select(*cols).distinct().select(key.alias(key_name), *cols)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def exact_median(col) -> Column:
    """Exact median (mean of the two middle values when their number is even).

    Built on ``percentile``, whose buffer holds one count per distinct value
    and merges map-side, so hot groups do not gather their rows in one task.
    """
    return F.percentile(_col(col).cast("double"), F.lit(0.5))
