"""The daily load: staging, raw history, cleaned layer, star schema, checks.

Tables live in a :class:`~advertlake.sources.tables.Warehouse` (a folder of
Parquet tables). Every step is safe to run again:

* listing history, cleaned listings and the fact are partitioned by day and
  take only days after their latest loaded day (high-water mark), written
  with dynamic partition overwrite, so a rerun replaces what it wrote;
* descriptions and skill replies are merged by id (newest wins); an advert
  stays in the day partition it first came to, so a merge only writes the
  partitions that hold one of its adverts;
* exploded skills are appended only for ids not yet exploded;
* dimensions and bridge are rebuilt in full;
* checks read the sightings of new days only and keep their results by day.

A run log records the steps each load has finished, so a load stopped midway
resumes at its first unfinished step (:func:`run_daily_load` with the same
``run_id``). Nothing here collects data rows to the driver: the only values
read on the driver are the high-water marks (one date each).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.operators.incremental import day_mark
from advertlake.operators.relational import union_all
from advertlake.plans import calendar as cal
from advertlake.plans import day_checks, layers, quality, star
from advertlake.plans.star import Star
from advertlake.schemas import DESCRIPTION, LISTING_COLUMNS, SKILL_REPLY
from advertlake.sources.tables import Warehouse

DAY = "extraction_day"
FACT_DAY = "extraction_date_day"

STG_LISTING, STG_DESCRIPTION, STG_SKILLS = "staged_listings", "staged_descriptions", "staged_skill_replies"
PARSED_PAGES, STG_REJECTED = "parsed_pages", "rejected_pages"
BRZ_LISTING, BRZ_DESCRIPTION, BRZ_SKILLS = "raw_listings", "raw_descriptions", "raw_skill_replies"
SLVR_LISTING, SLVR_DESCRIPTION, SLVR_SKILLS = "silver_listings", "silver_descriptions", "silver_skills"
FACT = "fact_daily_snapshot"
BRIDGE = "bridge_job_skill"
DIMENSIONS = ("dim_category", "dim_company", "dim_contract_type", "dim_location", "dim_skill",
              "dim_job_description")
CHECKS = "check_report"
FIRST_DAY = "first_day"
RUN_LOG, RUN_MARKS, MERGED_DAYS = "run_log", "run_marks", "merged_days"
#: Tables that take only new days, with their day partition.
MARKED = {BRZ_LISTING: DAY, SLVR_LISTING: DAY, FACT: FACT_DAY}
#: Tables of one current row per advert, with the column that newer rows bring.
MERGED = {BRZ_DESCRIPTION: "full_description", BRZ_SKILLS: "skill"}


def with_day(df: DataFrame, col: str = "extraction_time_utc") -> DataFrame:
    return df.withColumn(DAY, F.to_date(F.col(col)))


# ---------------------------------------------------------------------------
# Raw history


def bootstrap(wh: Warehouse, listings: DataFrame, descriptions: DataFrame, replies: DataFrame) -> None:
    """Create the raw history tables from existing raw rows (a first load)."""
    wh.replace_partitions(with_day(listings.select(*LISTING_COLUMNS)), BRZ_LISTING, [DAY])
    load_bronze_descriptions(wh, descriptions)
    load_bronze_skills(wh, replies)


Marks = dict[str, dt.date | None]


def current_marks(wh: Warehouse) -> Marks:
    """Latest loaded day of each table that takes only new days, or merges them."""
    return {name: wh.latest_day(name, column) for name, column in MARKED.items()} | \
           {name: merged_mark(wh, name) for name in MERGED}


def merged_mark(wh: Warehouse, name: str) -> dt.date | None:
    """The latest day merged into a table. Merges log it, so the table, which is not stored
    by that day, is only scanned if it was filled in another way."""
    log = wh.read_or_none(MERGED_DAYS)
    logged = log.where(F.col("table_name") == name).agg(F.max("latest_day")).first()[0] if log is not None else None
    return logged or day_mark(wh.read_or_none(name), "extraction_time_utc")


def run_marks(wh: Warehouse, run_id: str) -> Marks:
    """The marks as they were when the run began. They are recorded before its
    first write, so a run restarted after an interrupted write loads all of its
    days again instead of taking a half-written day for its starting mark."""
    log = wh.read_or_none(RUN_MARKS)
    rows = log.where(F.col("run_id") == run_id).collect() if log is not None else []
    if rows:
        return {r["table_name"]: r["latest_day"] for r in rows}
    marks = current_marks(wh)
    wh.append(wh.spark.createDataFrame([(run_id, n, d) for n, d in marks.items()],
                                       "run_id string, table_name string, latest_day date").coalesce(1), RUN_MARKS)
    return marks


def _after(rows: DataFrame, marks: Marks, name: str) -> DataFrame:
    """Rows of day partitions after the table's mark."""
    return rows if marks[name] is None else rows.where(F.col(DAY) > F.lit(marks[name]))


def load_bronze_listings(wh: Warehouse, staged: DataFrame, marks: Marks | None = None) -> DataFrame:
    """Add staged rows of days after the history's latest day; rows of other
    days (same-day rerun, late earlier day) are not added. Returns the rows
    added. A rerun adds nothing (the mark has moved) and, were it to run on
    the same days again, would replace exactly those day partitions."""
    new_rows = _after(with_day(staged.select(*LISTING_COLUMNS)), marks if marks is not None else current_marks(wh), BRZ_LISTING)
    wh.replace_partitions(new_rows, BRZ_LISTING, [DAY])
    return new_rows.drop(DAY)


def merge_by_id(wh: Warehouse, name: str, staged: DataFrame, marks: Marks | None = None) -> None:
    """Merge staged rows of the table's latest day or later into its one row per
    advert. Only ids and partition days of the whole table are read to find
    the partitions that hold a staged advert; these are merged and written anew."""
    mark = (marks if marks is not None else current_marks(wh))[name]
    if mark is not None:
        staged = staged.where(F.to_date("extraction_time_utc") >= F.lit(mark))
    own_day = F.coalesce(F.to_date("extraction_time_utc"), F.lit(dt.date(1970, 1, 1)))
    existing = wh.read_or_none(name)
    if existing is None:
        merged = layers.fold_latest(staged, MERGED[name]).withColumn(FIRST_DAY, own_day)
    else:
        touched = existing.select("id", FIRST_DAY).join(staged.select("id"), "id", "left_semi").select(FIRST_DAY).distinct()
        held = existing.where(F.col(FIRST_DAY).isin([r[0] for r in touched.collect()]))
        newest = layers.fold_latest(held.drop(FIRST_DAY).unionByName(staged), MERGED[name])
        merged = newest.join(held.select("id", FIRST_DAY), "id", "left").withColumn(FIRST_DAY, F.coalesce(FIRST_DAY, own_day))
    wh.replace_partitions(merged, name, [FIRST_DAY])
    # A merge that stops before this line is done again from the older mark, with the same result.
    latest = day_mark(staged, "extraction_time_utc")
    if latest is not None:
        wh.append(wh.spark.createDataFrame([(name, latest)], "table_name string, latest_day date").coalesce(1), MERGED_DAYS)


def load_bronze_descriptions(wh: Warehouse, staged: DataFrame, marks: Marks | None = None) -> None:
    merge_by_id(wh, BRZ_DESCRIPTION, staged.select(*DESCRIPTION.names), marks)


def load_bronze_skills(wh: Warehouse, staged: DataFrame, marks: Marks | None = None) -> None:
    merge_by_id(wh, BRZ_SKILLS, staged.select(*SKILL_REPLY.names), marks)


# ---------------------------------------------------------------------------
# Cleaned layer and star schema


def load_silver_listings(wh: Warehouse, marks: Marks | None = None) -> None:
    """Parse raw days after the cleaned table's latest day."""
    rows = _after(wh.read(BRZ_LISTING), marks if marks is not None else current_marks(wh), SLVR_LISTING)
    wh.replace_partitions(with_day(layers.silver_listings(rows.drop(DAY))), SLVR_LISTING, [DAY], in_place=True)


def load_silver_descriptions(wh: Warehouse) -> None:
    """Rebuild current texts from all raw descriptions."""
    wh.overwrite(layers.silver_descriptions(wh.read(BRZ_DESCRIPTION)), SLVR_DESCRIPTION)


def load_silver_skills(wh: Warehouse) -> None:
    """Append exploded skills of replies whose id is not yet exploded."""
    existing = wh.read_or_none(SLVR_SKILLS)
    rows = layers.silver_skills(wh.read(BRZ_SKILLS), existing)
    if existing is None:
        wh.overwrite(rows, SLVR_SKILLS)
    else:
        wh.append(rows, SLVR_SKILLS)


def silver_listings_table(wh: Warehouse) -> DataFrame:
    return wh.read(SLVR_LISTING).drop(DAY)


def rebuild_dimensions(wh: Warehouse) -> None:
    """Rebuild all dimensions and the bridge from the cleaned layer."""
    silver = silver_listings_table(wh)
    skills = wh.read(SLVR_SKILLS)
    built = Star.build(silver, wh.read(SLVR_DESCRIPTION), skills)
    tables = {"dim_category": built.dim_category, "dim_company": built.dim_company,
              "dim_contract_type": built.dim_contract_type, "dim_location": built.dim_location,
              "dim_skill": built.dim_skill, "dim_job_description": built.dim_job_description,
              BRIDGE: built.bridge_job_skill}
    for name, df in tables.items():
        wh.overwrite(df, name)


def load_star(wh: Warehouse, marks: Marks | None = None) -> None:
    """Rebuild dimensions and bridge; add fact days after the fact's latest day."""
    rebuild_dimensions(wh)
    new = _after(wh.read(SLVR_LISTING), marks if marks is not None else current_marks(wh), FACT)
    wh.replace_partitions(star.fact_rows(new.drop(DAY)), FACT, [FACT_DAY], in_place=True)


def stored_star(wh: Warehouse) -> Star:
    """The star schema as stored in the warehouse."""
    return Star(fact=wh.read(FACT).select(*star.FACT_COLUMNS), dim_category=wh.read("dim_category"),
                dim_company=wh.read("dim_company"), dim_contract_type=wh.read("dim_contract_type"),
                dim_location=wh.read("dim_location"), dim_skill=wh.read("dim_skill"),
                dim_job_description=wh.read("dim_job_description"), bridge_job_skill=wh.read(BRIDGE))


def run_all_checks(wh: Warehouse, marks: Marks | None = None) -> DataFrame:
    """All 25 checks over the stored tables; the report is written and returned. Given the
    marks of a load, sightings are only read of days after them and of days not yet
    checked; earlier results stand for the others. Without marks all days are checked."""
    stored = set().union(*[wh.days(name, column) for name, column in MARKED.items()])
    if marks is not None and all(marks[name] for name in MARKED):
        first_mark = min(marks[name] for name in MARKED)
        stored -= {day for day in day_checks.checked_days(wh) if day is not None and day <= first_mark}
    else:
        day_checks.forget(wh)
    days = sorted(stored)

    def of_days(name: str) -> DataFrame:
        column = F.col(MARKED[name])
        return wh.read(name).where(column.isin(days) | column.isNull())
    whole, descriptions, replies = stored_star(wh), wh.read(BRZ_DESCRIPTION), wh.read(BRZ_SKILLS)
    day_checks.check_days(wh, days, whole.with_fact(of_days(FACT)), of_days(BRZ_LISTING), descriptions, replies, of_days(SLVR_LISTING))
    return wh.overwrite(day_checks.report(wh, whole, descriptions, replies), CHECKS)


# ---------------------------------------------------------------------------
# The daily load


@dataclass
class DailyInputs:
    """What one day's load reads: landed search pages, fetched advert pages
    and a skill extractor (see :func:`advertlake.plans.enrich.stage_skill_replies`)."""

    pages: DataFrame
    html: DataFrame
    extractor: Callable
    at: dt.datetime | None = None


def _stage_listings(wh: Warehouse, inputs: DailyInputs, marks: Marks) -> None:
    from advertlake.sources.pages import stage_listings
    staged = stage_listings(inputs.pages, lambda parsed: wh.overwrite(parsed, PARSED_PAGES))
    wh.overwrite(staged.listings, STG_LISTING)
    wh.overwrite(staged.rejected, STG_REJECTED)


def _stage_descriptions(wh: Warehouse, inputs: DailyInputs, marks: Marks) -> None:
    from advertlake.sources.html import stage_descriptions
    seen = wh.read_or_none(BRZ_DESCRIPTION)
    wh.overwrite(stage_descriptions(inputs.html, seen), STG_DESCRIPTION)


def _stage_skills(wh: Warehouse, inputs: DailyInputs, marks: Marks) -> None:
    from advertlake.plans.enrich import stage_skill_replies
    wh.overwrite(stage_skill_replies(wh.read(STG_DESCRIPTION), inputs.extractor, inputs.at), STG_SKILLS)


STEPS: list[tuple[str, Callable[[Warehouse, DailyInputs, Marks], object]]] = [
    ("stage_listings", _stage_listings),
    ("stage_descriptions", _stage_descriptions),
    ("stage_skills", _stage_skills),
    ("bronze_listings", lambda wh, _, marks: load_bronze_listings(wh, wh.read(STG_LISTING), marks)),
    ("bronze_descriptions", lambda wh, _, marks: load_bronze_descriptions(wh, wh.read(STG_DESCRIPTION), marks)),
    ("bronze_skills", lambda wh, _, marks: load_bronze_skills(wh, wh.read(STG_SKILLS), marks)),
    ("silver_listings", lambda wh, _, marks: load_silver_listings(wh, marks)),
    ("silver_descriptions", lambda wh, *_: load_silver_descriptions(wh)),
    ("silver_skills", lambda wh, *_: load_silver_skills(wh)),
    ("star", lambda wh, _, marks: load_star(wh, marks)),
    ("checks", lambda wh, _, marks: run_all_checks(wh, marks)),
]
STEP_NAMES = [name for name, _ in STEPS]


def finished_steps(wh: Warehouse, run_id: str) -> set[str]:
    log = wh.read_or_none(RUN_LOG)
    if log is None:
        return set()
    return {r["step"] for r in log.where(F.col("run_id") == run_id).select("step").distinct().collect()}


def _log_step(wh: Warehouse, run_id: str, step: str) -> None:
    spark = wh.spark
    row = spark.createDataFrame([(run_id, step)], "run_id string, step string") \
               .withColumn("finished_at", F.current_timestamp())
    wh.append(row, RUN_LOG)


def run_daily_load(wh: Warehouse, inputs: DailyInputs, run_id: str,
                   steps: Sequence[str] | None = None) -> list[str]:
    """Run the load's steps in order, skipping those the run log shows as
    finished for ``run_id``; ``steps`` limits the run to some of them. Returns
    the steps run now. Restarting a stopped load with the same ``run_id``
    finishes it without repeating finished steps."""
    done, marks = finished_steps(wh, run_id), run_marks(wh, run_id)
    wanted = set(steps) if steps is not None else set(STEP_NAMES)
    ran = []
    for name, step in STEPS:
        if name in done or name not in wanted:
            continue
        step(wh, inputs, marks)
        _log_step(wh, run_id, name)
        ran.append(name)
    return ran


def table_counts(wh: Warehouse, names: Sequence[str]) -> DataFrame:
    """(table_name, rows) for the given stored tables, one aggregate each."""
    parts = [wh.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n in names if wh.exists(n)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LAYER_TABLES = [STG_LISTING, STG_DESCRIPTION, STG_SKILLS, BRZ_LISTING, BRZ_DESCRIPTION, BRZ_SKILLS, SLVR_LISTING,
                SLVR_DESCRIPTION, SLVR_SKILLS, *DIMENSIONS, BRIDGE, FACT, CHECKS]


# ---------------------------------------------------------------------------
# Backfill of a skipped day


def backfill_day(wh: Warehouse, staged: DataFrame, day: dt.date) -> DataFrame:
    """Reload one extraction day that the high-water mark skipped.

    The staged rows of ``day`` replace that day's partition of listing
    history; the cleaned layer and the fact then rebuild that partition from
    it. A layer left without rows for the day keeps none of its old ones; other
    days are never rewritten. Returns the fact rows of ``day``."""
    day_checks.forget(wh, day)
    source = staged.select(*LISTING_COLUMNS).where(F.to_date("extraction_time_utc") == F.lit(day))
    wh.replace_day(with_day(source), BRZ_LISTING, DAY, day)
    history = wh.read(BRZ_LISTING).where(F.col(DAY) == F.lit(day)).drop(DAY)
    wh.replace_day(with_day(layers.silver_listings(history)), SLVR_LISTING, DAY, day)
    silver_day = wh.read(SLVR_LISTING).where(F.col(DAY) == F.lit(day)).drop(DAY)
    wh.replace_day(star.fact_rows(silver_day), FACT, FACT_DAY, day)
    return wh.read(FACT).where(F.col(FACT_DAY) == F.lit(day)).select(*star.FACT_COLUMNS)


def skipped_day(staged: DataFrame, history: DataFrame) -> dt.date | None:
    """The earliest staged day on or before the history's latest day (a day
    the high-water mark would skip), or None."""
    mark = day_mark(history, "extraction_time_utc")
    if mark is None:
        return None
    row = staged.where(F.to_date("extraction_time_utc") <= F.lit(mark)) \
                .agg(F.min(F.to_date("extraction_time_utc"))).first()
    return row[0] if row else None


def build_listing_layers(spark: SparkSession, root: str, listings: DataFrame) -> Warehouse:
    """A warehouse with listing history, cleaned listings and the fact built
    from the given raw listing rows (what a backfill touches)."""
    wh = Warehouse(spark, root)
    wh.replace_partitions(with_day(listings.select(*LISTING_COLUMNS)), BRZ_LISTING, [DAY])
    load_silver_listings(wh)
    rows = star.fact_rows(silver_listings_table(wh))
    wh.replace_partitions(rows, FACT, [FACT_DAY], in_place=True)
    return wh


# ---------------------------------------------------------------------------
# Full refresh

CALENDARS = {"dim_date": lambda days: days, "dim_ad_creation_date": cal.dim_ad_creation_date,
             "dim_extraction_date": cal.dim_extraction_date}
#: Every table that a full refresh writes, with the column that identifies its subject.
REBUILT = {SLVR_LISTING: "id", SLVR_DESCRIPTION: "id", SLVR_SKILLS: "id", "dim_category": "category_key",
           "dim_company": "company_key", "dim_contract_type": "contract_type_key", "dim_location": "location_key",
           "dim_skill": "skill_key", "dim_job_description": "job_description_key", BRIDGE: "job_key", FACT: "job_key",
           "dim_date": "date_day", "dim_ad_creation_date": "ad_creation_date_key", "dim_extraction_date": "extraction_date_key"}


def rebuild_warehouse(wh: Warehouse, listings: DataFrame, descriptions: DataFrame, replies: DataFrame) -> DataFrame:
    """Full refresh after a change of rules: write every cleaned and star table
    anew from raw history, nothing of the old contents left, then run all checks.
    Returns (table_name, row_count, distinct_keys) of what was written."""
    day_checks.forget(wh)
    wh.overwrite(with_day(layers.silver_listings(listings)), SLVR_LISTING, [DAY])
    wh.overwrite(layers.silver_descriptions(layers.bronze_descriptions(descriptions)), SLVR_DESCRIPTION)
    wh.overwrite(layers.silver_skills(layers.bronze_skills(replies)), SLVR_SKILLS)
    rebuild_dimensions(wh)
    wh.overwrite(star.fact_rows(silver_listings_table(wh)), FACT, [FACT_DAY], in_place=True)
    for name, role in CALENDARS.items():
        wh.overwrite(role(cal.dim_date(wh.spark)), name)
    wh.overwrite(quality.run_checks(stored_star(wh), listings, descriptions, replies, silver_listings_table(wh)), CHECKS)
    counts = [wh.read(name).agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys"))
                .select(F.lit(name).alias("table_name"), "row_count", "distinct_keys") for name, key in REBUILT.items()]
    return union_all(*counts)
