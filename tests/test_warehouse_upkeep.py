"""Removing a company, refreshing report tables, clustering, and a resumed load against a whole one."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from advertlake import jobs
from advertlake.plans import clustering, enrich, layers, loads, report
from advertlake.plans.build import star_from_folder
from advertlake.plans.removal import BY_ADVERT, remove_company_adverts
from advertlake.schemas import LISTING
from advertlake.sources.tables import RAW_TABLES, Warehouse, read_table


def same(a, b):
    columns = sorted(set(a.columns) & set(b.columns))
    assert columns
    a, b = a.select(columns), b.select(columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_removal_leaves_what_a_rebuild_gives_for_the_rest(spark, odd_dir, scratch_dir):
    company = "Harbourline Talent Group"
    wh = Warehouse(spark, f"{scratch_dir}/all")
    raw = [wh.overwrite(read_table(spark, odd_dir, name), name) for name in RAW_TABLES[:3]]
    loads.rebuild_warehouse(wh, *raw)
    planned = sorted(map(tuple, remove_company_adverts(wh, f" {company.upper()} ", dry_run=True).collect()))
    assert all(same(wh.read(name), read_table(spark, odd_dir, name)) for name in RAW_TABLES[:3])
    assert sorted(map(tuple, remove_company_adverts(wh, company).collect())) == planned
    assert any(before > after for _, before, after in planned)

    theirs = jobs.silver_listings(spark, odd_dir).where(F.lower(F.trim("company")) == company.lower()).select("id").distinct()
    rest, kept = Warehouse(spark, f"{scratch_dir}/rest"), [read_table(spark, odd_dir, name).join(theirs, "id", "left_anti") for name in RAW_TABLES[:3]]
    loads.rebuild_warehouse(rest, *kept)
    for name, rows in zip(RAW_TABLES, kept):
        assert same(wh.read(name), rows), name
    for name, *_ in planned:
        if name not in RAW_TABLES:
            assert same(wh.read(name), rest.read(name)), name
    assert all(r["rows_before"] == r["rows_after"] for r in remove_company_adverts(wh, company).collect())
    assert len(planned) == len(BY_ADVERT) + 7


def test_removal_reads_a_table_once_to_count_and_once_to_write(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    shown = [("1", "Acme", 1), ("1", None, 2), ("2", "Other", 2), ("2", "Other", 2), ("3", " ACME ", 3), ("4", None, 4)]
    sightings = [{"id": i, "title": "t", "company": c and f"{{display_name={c},}}", "created": "2024-01-01T00:00:00Z",
                  "extraction_time_utc": dt.datetime(2024, 5, day)} for i, c, day in shown]
    texts = spark.createDataFrame([(i, "text", dt.datetime(2024, 5, 1)) for i in "1244"], "id string, full_description string, extraction_time_utc timestamp")
    replies = texts.select("id", F.concat(F.lit("a | b | only "), "id").alias("skill"), "extraction_time_utc")
    raw = [wh.overwrite(rows, name) for name, rows in zip(RAW_TABLES, (spark.createDataFrame(sightings, LISTING), texts, replies))]
    loads.load_bronze_descriptions(wh, texts)
    loads.load_bronze_skills(wh, replies)
    wh.overwrite(loads.with_day(layers.silver_listings(raw[0])), loads.SLVR_LISTING, [loads.DAY])
    loads.load_silver_descriptions(wh)
    loads.load_silver_skills(wh)
    loads.load_star(wh)
    read = []
    wh.read = lambda name: read.append(name) or Warehouse.read(wh, name)
    planned = remove_company_adverts(wh, "acme", dry_run=True).collect()
    read.clear()
    found = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in remove_company_adverts(wh, "acme").collect()}
    assert read.count(loads.FACT) == 2
    assert found == {name: (before, after) for name, before, after in planned}
    assert found == {name: (found[name][0], Warehouse.read(wh, name).count()) for name in found}
    assert found[loads.FACT] == found[loads.SLVR_LISTING] == (6, 3) and found["dim_skill"] == (5, 4)
    assert {r["id"] for r in Warehouse.read(wh, loads.FACT).collect()} == {"2", "4"}


def test_a_rewritten_table_is_written_once(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.overwrite(spark.range(100).repartition(3), "t")
    written = []
    wh.overwrite = lambda rows, name: written.append(rows.count()) or Warehouse.overwrite(wh, rows, name)
    wh.rewrite("t", lambda rows: rows.where("id < 40"))
    assert same(wh.read("t"), spark.range(40)) and sum(written) == 0


def test_rows_already_stored_by_day_stay_where_they_are_read(spark, scratch_dir):
    rows = spark.range(300).selectExpr("id", "date'2024-05-01' day")
    rows.repartition(3).write.partitionBy("day").parquet(f"{scratch_dir}/raw")
    wh = Warehouse(spark, scratch_dir)
    wh.replace_partitions(wh.read("raw"), "cleaned", ["day"], in_place=True)
    assert same(wh.read("cleaned"), rows) and len(wh.read("cleaned").inputFiles()) == 3


def test_report_tables_bear_their_readers_names(spark, small_dir, scratch_dir):
    star, wh, cutoff = star_from_folder(spark, small_dir), Warehouse(spark, scratch_dir), dt.date(2024, 4, 26)
    rows = {(r["table_name"], r["column_name"]): (r["row_count"], r["filled"]) for r in report.refresh_report_tables(wh, star, cutoff).collect()}
    fact = star.fact.where(F.col("extraction_date_day") >= cutoff)
    assert rows["fact_daily_snapshot", "ID"] == (fact.count(), fact.count())
    assert rows["fact_daily_snapshot", "salary_max"][1] == fact.where("salary_max is not null").count()
    assert {name for _, name in rows} >= {"Company", "Contract Type", "Region", "Skill", "Title", "PCT Rank", "title", "id", "is_new_job"}
    assert len({table for table, _ in rows}) == 9 and wh.exists("dim_extraction_date") and wh.exists("dim_ad_creation_date")


def test_clustered_rows_are_the_same_and_lookups_read_less(spark, scratch_dir):
    rows = spark.range(20_000).select(F.concat(F.lit("c"), F.pmod(F.xxhash64("id"), F.lit(50))).alias("company"),
                                      F.pmod(F.xxhash64("id", F.lit(1)), F.lit(40)).alias("place"), F.when(F.col("id") % 100 != 0, F.col("id") % 90).alias("day"))
    before = rows.repartition(64)
    stored = Warehouse(spark, scratch_dir).overwrite(clustering.clustered(before, ["company", "place", "day"], files=64), "t")
    assert same(stored, rows)
    for r in clustering.files_to_read(stored, {"company": ("c7", "c7"), "place": (3, 3), "day": (10, 16)}).collect():
        assert r["rows_found"] > 0 and r["files_to_read"] <= r["files"] / 2


@pytest.fixture(scope="module")
def loaded(spark, small_dir, tmp_path_factory):
    """One warehouse loaded in one go, and one whose load stopped after raw history."""
    inputs = loads.DailyInputs(read_table(spark, small_dir, "search_pages"), read_table(spark, small_dir, "advert_html"),
                               enrich.vocabulary_extractor(read_table(spark, small_dir, "skill_terms")), dt.datetime(2024, 9, 2))
    out = []
    for stop in (None, loads.STEP_NAMES.index("silver_listings")):
        wh = Warehouse(spark, str(tmp_path_factory.mktemp("load")))
        loads.bootstrap(wh, *(read_table(spark, small_dir, name) for name in RAW_TABLES[:3]))
        if stop:
            loads.run_daily_load(wh, inputs, "run", steps=loads.STEP_NAMES[:stop])
        assert loads.run_daily_load(wh, inputs, "run") == loads.STEP_NAMES[stop or 0:]
        out.append(wh)
    return out


@pytest.mark.parametrize("name", loads.LAYER_TABLES)
def test_a_resumed_load_leaves_every_table_as_a_whole_one(loaded, name):
    whole, resumed = loaded
    assert whole.read(name).count() > 0
    assert same(whole.read(name), resumed.read(name))
