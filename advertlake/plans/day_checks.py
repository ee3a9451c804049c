"""Data checks of a warehouse that grows by days, without reading checked days again.

Of the 25 checks, those that concern sightings look at one day at a time, so their result
is kept with the day:

* repeated grains and differences between layers are settled within the day;
* rows that refer to something missing (a dimension row, a text, a skill reply, a bridge
  row) are kept as the missing keys with their number of rows. The key may still turn up
  on a later day, so every report compares what is kept with the keys there are now.

A load adds keys and never takes any away, so rows that found theirs stay settled. Whoever
changes or removes stored days calls :func:`forget` first; these days are then checked anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.operators.relational import union_all
from advertlake.plans import quality
from advertlake.plans.star import Star
from advertlake.sources.tables import Warehouse

DAY_RESULTS = "check_results_by_day"
RESULT = "check string, key string, violations long, day date"
#: Stands for "this day has been checked", so that a day without violations is known too.
CHECKED = "checked"


def day_results(wh: Warehouse) -> DataFrame:
    """(check, key, violations, day) as kept; empty before the first report."""
    if not wh.exists(DAY_RESULTS):
        return wh.spark.createDataFrame([], RESULT)
    return wh.spark.read.schema(RESULT).parquet(wh.path(DAY_RESULTS))


def checked_days(wh: Warehouse) -> set[dt.date]:
    return {r["day"] for r in day_results(wh).where(F.col("check") == CHECKED).select("day").collect()}


def _markers(wh: Warehouse, days: Sequence[dt.date | None]) -> DataFrame:
    return wh.spark.createDataFrame([(CHECKED, None, 0, day) for day in days], RESULT)


def forget(wh: Warehouse, day: dt.date | None = None) -> None:
    """Have a day, or all of them, checked anew by the next report."""
    if not wh.exists(DAY_RESULTS):
        return
    if day is None:
        wh.overwrite(_markers(wh, [None]), DAY_RESULTS, ["day"])
    else:
        wh.replace_day(day_results(wh).limit(0), DAY_RESULTS, "day", day)


def _references(rows: DataFrame, day: str, columns: dict[str, str]) -> DataFrame:
    """(day, check, key): what each row refers to."""
    each = F.array(*[F.struct(F.lit(check).alias("check"), F.col(column).cast("string").alias("key")) for check, column in columns.items()])
    return rows.select(F.col(day).alias("day"), F.inline(each))


def _missing(references: DataFrame, lacking: DataFrame) -> DataFrame:
    """(check, key, violations, day): the rows of each day that refer to a key which ``lacking`` lists."""
    absent = lacking.select(F.col("check").alias("__check"), F.col("key").alias("__key"))
    found = references.join(absent, (F.col("check") == F.col("__check")) & F.col("key").eqNullSafe(F.col("__key")), "left_semi")
    return found.groupBy("day", "check", "key").agg(F.count(F.lit(1)).alias("violations")).select("check", "key", "violations", "day")


def _present_keys(star: Star, descriptions: DataFrame, replies: DataFrame) -> DataFrame:
    """(check, key): what the rows of each check may refer to."""
    dims = star.dimensions()
    tables = {f"fk_{check}": dims[name][0].select(key) for check, key, name in quality.FOREIGN_KEYS}
    tables |= {"bridge": star.bridge_job_skill.select("job_key"), "coverage_description": descriptions.select("id"),
               "coverage_skill": replies.select("id")}
    return union_all(*[keys.select(F.lit(check).alias("check"), F.col(keys.columns[0]).cast("string").alias("key")) for check, keys in tables.items()])


def _repeated(rows: DataFrame, day: str, key: str, check: str) -> DataFrame:
    grains = rows.groupBy(F.col(day).alias("day"), key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return grains.select(F.lit(check).alias("check"), "day")


def _within_days(listings: DataFrame, silver: DataFrame, fact: DataFrame) -> DataFrame:
    """(check, key, violations, day) of the checks that a day settles by itself."""
    layers = quality.reconcile_bronze_silver(listings, silver).select(F.lit("reconcile_bronze_silver").alias("check"), F.to_date("extraction_time_utc").alias("day"))
    facts = quality.reconcile_silver_fact(silver, fact).select(F.lit("reconcile_silver_fact").alias("check"), "day")
    found = union_all(_repeated(listings.withColumn("day", F.to_date("extraction_time_utc")), "day", "id", "grain_bronze_listing"),
                      _repeated(fact, "extraction_date_day", "job_key", "grain_fact"), layers, facts)
    return found.groupBy("check", "day").agg(F.count(F.lit(1)).alias("violations")).select("check", F.lit(None).cast("string").alias("key"), "violations", "day")


def check_days(wh: Warehouse, days: Sequence[dt.date], star: Star, listings: DataFrame, descriptions: DataFrame,
               replies: DataFrame, silver: DataFrame) -> None:
    """Check the rows of ``days`` and keep the results; ``star``'s fact and the listings hold
    these days only. Rows without a time count as a day of their own, checked every time."""
    columns = {f"fk_{check}": key for check, key, _ in quality.FOREIGN_KEYS} | {"bridge": "job_key"}
    seen = listings.withColumn("day", F.to_date("extraction_time_utc"))
    references = _references(star.fact, "extraction_date_day", columns).unionByName(
        _references(seen, "day", {"coverage_description": "id", "coverage_skill": "id"}))
    # An advert is seen on many days, so its keys are compared once, without the days. How many keys
    # are missing is then known: rows only travel to meet them if they are too many for every task.
    lacking = references.select("check", "key").distinct().join(_present_keys(star, descriptions, replies), ["check", "key"], "left_anti").persist()
    try:
        lacking.count()
        found = _missing(references, lacking).unionByName(_within_days(listings, silver, star.fact))
        wh.replace_partitions(found.unionByName(_markers(wh, [None, *days])), DAY_RESULTS, ["day"])
    finally:
        lacking.unpersist()


def report(wh: Warehouse, star: Star, descriptions: DataFrame, replies: DataFrame) -> DataFrame:
    """All 25 checks as (check, violations, passed), from the kept results of the days and the
    dimensions and bridge as they are now."""
    kept = day_results(wh).where(F.col("check") != CHECKED)
    open_ones = kept.join(_present_keys(star, descriptions, replies), ["check", "key"], "left_anti").select("check", "violations")
    return quality.report(union_all(open_ones, quality.check_members(star)))
