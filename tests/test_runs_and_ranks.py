"""Runs of days, percent ranks of any type and report filters on rows built here."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from advertlake.operators.relational import consecutive_runs, global_percent_rank, latest_per_key
from advertlake.plans.measures import cross_filter
from advertlake.plans.star import Star


def day(n):
    return dt.date(2024, 5, n)


@pytest.mark.parametrize(("days", "runs"), [
    ([1, 2, 3], [(1, 3)]),
    ([1, 2, 2, 3], [(1, 1), (2, 3)]),  # repeated inside a run
    ([1, 1, 2], [(1, 2)]),  # repeated at its start
    ([1, 2, 3, 3, 3], [(1, 2), (3, 3)]),  # repeated at its end
    ([1, 3, 3, 4], [(1, 1), (3, 4)]),
])
def test_a_repeated_day_starts_a_run_and_lies_in_no_other(spark, days, runs):
    rows = spark.createDataFrame([("a", day(d)) for d in days], "job string, seen date")
    got = consecutive_runs(rows, "job", "seen", repeats_start_runs=True).orderBy("run_no").collect()
    assert [(r["start_day"], r["end_day"]) for r in got] == [(day(a), day(b)) for a, b in runs]
    plain = consecutive_runs(rows, "job", "seen")
    assert plain.count() == (2 if 2 not in days else 1)


@pytest.mark.parametrize(("kind", "make"), [
    ("decimal(20,2)", lambda i: Decimal(i * i % 97) / 4), ("date", lambda i: day(1) + dt.timedelta(i * 7 % 50)),
    ("bigint", lambda i: (i * 37 % 61) << 40), ("double", lambda i: float("nan") if i == 9 else (i % 40) / 7 - 2), ("string", lambda i: f"v{i % 90}")])
def test_percent_rank_of_any_type_equals_a_global_window(spark, kind, make):
    rows = spark.createDataFrame([(i, make(i)) for i in range(300)] + [(999, None)], f"id int, v {kind}").repartition(4)
    got = {r["id"]: r["pct_rank"] for r in global_percent_rank(rows, "v").collect()}
    ranked = rows.where("v is not null").withColumn("p", F.percent_rank().over(Window.orderBy("v")))
    assert got.pop(999) is None
    assert got == {r["id"]: r["p"] for r in ranked.collect()}


def test_date_filters_read_only_the_days_that_pass(spark, scratch_dir):
    rows = [(f"j{d}", day(d), dt.date(2024, 4, d)) for d in range(1, 29)]
    spark.createDataFrame(rows, "job_key string, extraction_date_day date, ad_creation_date date") \
         .write.partitionBy("extraction_date_day").parquet(f"{scratch_dir}/fact")
    star = Star(fact=spark.read.parquet(f"{scratch_dir}/fact"))
    kept = cross_filter(star, {"extraction_day_of_week_name": ["Monday"], "ad_creation_day_of_month": [6, 7, 13]})
    assert {r["job_key"] for r in kept.collect()} == {"j6", "j13"}
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()
    with pytest.raises(ValueError, match="no filter named"):
        cross_filter(star, {"extraction_moon": ["full"]})


def test_newest_row_sends_a_long_text_once(spark):
    rows = spark.createDataFrame([("a", 1, "y", 5), ("a", 2, "z", 6), ("a", 2, "x", 7), ("b", None, None, 8)], "id string, at int, words string, n int")
    newest = latest_per_key(rows, ["id"], "at", [("words", False, True)])
    assert sorted(map(tuple, newest.collect())) == [("a", 2, "x", 7), ("b", None, None, 8)]
    plan = newest._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r", words#\d+", plan[plan.index("min(struct("):].split(" AS __pick")[0])) == 1
