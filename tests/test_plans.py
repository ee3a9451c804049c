"""Physical plans: column pruning, no Python or cross joins in the analyses,
partition pruning on day-partitioned tables."""

import datetime as dt

from pyspark.sql import functions as F

from advertlake import jobs
from advertlake.plans import loads
from advertlake.sources.tables import Warehouse


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_no_advert_text_and_stays_in_the_jvm(spark, small_dir):
    plan = executed(jobs.high_salary_skills(spark, small_dir))
    scans = [line for line in plan.splitlines() if "description_scrapes" in line]
    assert scans and all("full_description" not in line for line in scans)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_day_filter_prunes_partitions(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    listings = spark.read.parquet(f"{small_dir}/listing_snapshots.parquet")
    wh.replace_partitions(loads.with_day(listings), loads.BRZ_LISTING, [loads.DAY])
    day = wh.read(loads.BRZ_LISTING).where(F.col(loads.DAY) == F.lit(dt.date(2024, 5, 1)))
    plan = executed(day.select("id"))
    assert "PartitionFilters: [isnotnull(extraction_day" in plan
    assert "ReadSchema: struct<id:string>" in plan
