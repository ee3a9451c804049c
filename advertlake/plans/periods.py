"""The market over any stretch of days, from one small summary per day and category.

Distinct adverts and companies can't be added up over days, and neither can medians.
Each day therefore keeps mergeable sketches (HyperLogLog for distinct counts, KLL for
quantiles) beside its row count. A stretch merges the summaries of its days and never
reads a snapshot row again; a new day adds its own summaries and nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.plans.measures import DAY, named
from advertlake.sources.tables import Warehouse

SUMMARIES = "market_days"
#: 2**14 registers: a standard error of 0.8 %, and exact counts up to some thousands.
HLL_BITS = 14
#: Ranks are off by about 0.4 % at most.
KLL_SIZE = 800


def summarise_days(fact: DataFrame) -> DataFrame:
    """One row per snapshot day and category, with its sketches."""
    paid = F.when(F.col("salary_max") > 0, F.col("salary_max").cast("long"))
    return fact.groupBy(DAY, "category_key").agg(
        F.count(F.lit(1)).alias("snapshot_rows"), F.hll_sketch_agg("job_key", F.lit(HLL_BITS)).alias("adverts"),
        F.hll_sketch_agg("company_key", F.lit(HLL_BITS)).alias("companies"), F.kll_sketch_agg_bigint(paid, F.lit(KLL_SIZE)).alias("salaries"))


def add_new_days(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Bring the stored summaries up to date: only days after the latest one are read
    and written. Returns all summaries."""
    latest = wh.latest_day(SUMMARIES, DAY)
    wh.replace_partitions(summarise_days(fact if latest is None else fact.where(F.col(DAY) > F.lit(latest))), SUMMARIES, [DAY])
    return wh.read(SUMMARIES)


def market_by_period(summaries: DataFrame, dim_category: DataFrame, stretches: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Per stretch of days (both ends included) and category: snapshot rows, distinct
    adverts and companies, and the median of advertised maximum salaries."""
    given = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in stretches])
    first, last = (F.lit(f(days)) for f, days in ((min, [a for a, _ in stretches]), (max, [b for _, b in stretches])))
    within = F.filter(given, lambda s: F.col(DAY).between(s["first_day"], s["last_day"]))
    merged = summaries.where(F.col(DAY).between(first, last)).withColumn("stretch", F.explode(within)).groupBy("stretch", "category_key").agg(
        F.sum("snapshot_rows").alias("snapshot_rows"), F.hll_sketch_estimate(F.hll_union_agg("adverts")).alias("adverts"),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("companies"), F.kll_merge_agg_bigint("salaries").alias("salaries"))
    median = F.when(F.kll_sketch_get_n_bigint("salaries") > 0, F.kll_sketch_get_quantile_bigint("salaries", F.lit(0.5)))
    return named(merged, dim_category, "category_key").select(
        "stretch.first_day", "stretch.last_day", "category_description", "snapshot_rows", "adverts", "companies", median.cast("int").alias("median_salary_max"))
