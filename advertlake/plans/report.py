"""The tables a report imports, under the names its readers see."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.operators.relational import union_all
from advertlake.plans import calendar as cal
from advertlake.plans.analyses import job_skill_titles, salary_percent_rank
from advertlake.plans.measures import DAY
from advertlake.plans.star import Star
from advertlake.sources.tables import Warehouse

#: Names for readers, in every table that has the column.
NAMES = {"company": "Company", "contract_type": "Contract Type", "region": "Region", "skill": "Skill", "pct_rank": "PCT Rank"}
#: Names that only one table uses.
OWN_NAMES = {"dim_job_description": {"title": "Title"}, "fact_daily_snapshot": {"id": "ID"}}


def report_tables(star: Star, cutoff: dt.date) -> dict[str, DataFrame]:
    """The nine imported tables. The fact starts at ``cutoff``; everything else rests on all of it."""
    is_new = F.when(F.col("ad_creation_date") == F.col(DAY), 1).otherwise(0)
    tables = {name: getattr(star, name) for name in ("dim_category", "dim_company", "dim_contract_type", "dim_location", "dim_skill", "dim_job_description")}
    tables |= {"job_skill_titles": job_skill_titles(star), "salary_percent_rank": salary_percent_rank(star),
               "fact_daily_snapshot": star.fact.where(F.col(DAY) >= F.lit(cutoff)).withColumn("is_new_job", is_new)}
    return {name: rows.withColumnsRenamed(NAMES | OWN_NAMES.get(name, {})) for name, rows in tables.items()}


def refresh_report_tables(wh: Warehouse, star: Star, cutoff: dt.date) -> DataFrame:
    """Write the report's tables and both date tables into ``wh``, which holds nothing else.
    Returns (table_name, column_name, row_count, filled) of the imported ones, counted as written."""
    counts = []
    for name, rows in report_tables(star, cutoff).items():
        stored = wh.overwrite(rows, name)
        filled = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(F.col(f"`{c}`")).alias("filled")) for c in stored.columns])
        per_table = stored.agg(F.count(F.lit(1)).alias("row_count"), filled.alias("f")).select("row_count", F.explode("f").alias("f"))
        counts.append(per_table.select(F.lit(name).alias("table_name"), "f.column_name", "row_count", "f.filled"))
    calendar = cal.dim_date(wh.spark)
    wh.overwrite(cal.dim_extraction_date(calendar), "dim_extraction_date")
    wh.overwrite(cal.dim_ad_creation_date(calendar), "dim_ad_creation_date")
    return union_all(*counts)
