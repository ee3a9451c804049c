"""Calendar dimension, its two date roles and the report's date hierarchy.

The calendar is generated with ``spark.range`` (one row per day; 5,479 rows for
the default 2020-2034 span), so it is small enough to broadcast by
construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.functions.keys import date_key

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2034, 12, 31)


def _sunday_week_start(d):
    # dayofweek: Sunday = 1, so subtract (dayofweek - 1) days.
    return F.date_sub(d, F.dayofweek(d) - 1)


def _sunday_week_of_year(d):
    # Sunday-based week number with week 1 holding 1 January.
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    return (F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")


def _calendar_columns(d, y, w):
    iso_start = F.date_trunc("week", d).cast("date")
    w_iso_start = F.date_trunc("week", w).cast("date")
    q_start = F.date_trunc("quarter", d).cast("date")
    return [
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        y.alias("prior_year_date_day"),
        w.alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        _sunday_week_start(d).alias("week_start_date"),
        F.date_add(_sunday_week_start(d), 6).alias("week_end_date"),
        _sunday_week_of_year(d).alias("week_of_year"),
        iso_start.alias("iso_week_start_date"),
        F.date_add(iso_start, 6).alias("iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        _sunday_week_start(w).alias("prior_year_week_start_date"),
        F.date_add(_sunday_week_start(w), 6).alias("prior_year_week_end_date"),
        _sunday_week_of_year(w).alias("prior_year_week_of_year"),
        w_iso_start.alias("prior_year_iso_week_start_date"),
        F.date_add(w_iso_start, 6).alias("prior_year_iso_week_end_date"),
        F.weekofyear(w).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.date_trunc("month", d).cast("date").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.date_trunc("month", y).cast("date").alias("prior_year_month_start_date"),
        F.last_day(y).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        q_start.alias("quarter_start_date"),
        F.date_sub(F.add_months(q_start, 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.date_trunc("year", d).cast("date").alias("year_start_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
    ]


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Daily calendar from ``start`` to ``end`` inclusive with 36 attributes."""
    days = (end - start).days + 1
    base = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    d = F.col("d")
    return base.select(*_calendar_columns(d, F.add_months(d, -12), F.date_sub(d, 364)))


def date_role(calendar: DataFrame, role: str) -> DataFrame:
    """The calendar under a role: every column prefixed ``<role>_`` plus
    ``<role>_date_key`` (MD5 of the ``yyyy-MM-dd`` label)."""
    return calendar.select(date_key("date_day").alias(f"{role}_date_key"),
                           *[F.col(c).alias(f"{role}_{c}") for c in calendar.columns])


def dim_ad_creation_date(calendar: DataFrame) -> DataFrame:
    return date_role(calendar, "ad_creation")


def dim_extraction_date(calendar: DataFrame) -> DataFrame:
    return date_role(calendar, "extraction")


def date_hierarchy(df: DataFrame, col: str) -> DataFrame:
    """Whole-year calendar spanning ``col``'s range: one row per day from
    1 January of the earliest year to 31 December of the latest, with year,
    month number and name, quarter number and ``Qtr n`` label, day of month.
    The span comes from a one-row aggregate exploded into days."""
    span = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    days = span.select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)))).alias("date_day"))
    d = F.col("date_day")
    return days.select(
        d,
        F.year(d).alias("year_number"),
        F.month(d).alias("month_no"),
        F.date_format(d, "MMMM").alias("month"),
        F.quarter(d).alias("quarter_no"),
        F.concat(F.lit("Qtr "), F.quarter(d).cast("string")).alias("quarter"),
        F.dayofmonth(d).alias("day_of_month"),
    )
