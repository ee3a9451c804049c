"""Approximate summaries against exact answers within their error bounds."""

import math

from pyspark.sql import functions as F

from advertlake import jobs
from advertlake.plans import layers, market


def test_distinct_companies_within_bound(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = {r["day"]: r["companies"] for r in jobs.approx_distinct_companies_by_day(spark, folder).collect()}
        silver = layers.parse_listings(spark.read.parquet(f"{folder}/listing_snapshots.parquet"))
        exact = (silver.where(F.col("company").isNotNull() & (F.col("company") != ""))
                       .groupBy(F.to_date("extraction_time_utc").alias("day"))
                       .agg(F.countDistinct("company").alias("n")).collect())
        for r in exact:
            n = r["n"]
            assert got[r["day"]] == n if n < 100 else abs(got[r["day"]] - n) <= 0.05 * n


def test_salary_quantiles_are_observed_values_of_the_right_rank(spark, odd_dir):
    got = {r["category"]: r for r in jobs.approx_salary_quantiles_by_category(spark, odd_dir).collect()}
    current = market.latest_listing_per_job(spark.read.parquet(f"{odd_dir}/listing_snapshots.parquet"))
    rows = current.where(F.col("salary_max") > 0).select(
        layers.parsing.parse_category("category").alias("category"), "salary_max").collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r["category"], []).append(r["salary_max"])
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat]["jobs"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got[cat][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (cat, col, v)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1) + 1e-9 or math.isclose(v, values[-1])
