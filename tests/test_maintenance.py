"""Upkeep of a catalog database on rows built here."""

import datetime as dt
import uuid

import pytest

from advertlake.plans.maintenance import RetentionRule, clone_database, maintain_database, maintain_table, with_dropped

ROWS = [("a", "x", 1), ("a", "", 40), ("b", "x", 2), ("b", "x", 60), ("c", "x", 10), ("c", "x", 10), ("d", "x", None)]


@pytest.fixture()
def database(spark, scratch_dir):
    name = f"upkeep_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir}/{name}'")
    return name


def store(spark, table, partitioned):
    """Each row in a file of its own; the partition is the day number."""
    start = dt.datetime(2024, 1, 1)
    rows = [(i, text, None if day is None else start + dt.timedelta(days=day), day) for i, text, day in ROWS]
    writer = spark.createDataFrame(rows, "id string, text string, at timestamp, day int").repartition(7).write
    (writer.partitionBy("day") if partitioned else writer).saveAsTable(table)


def contents(spark, table):
    return sorted(((r["id"], r["text"], r["day"]) for r in spark.table(table).collect()), key=str)


@pytest.mark.parametrize("partitioned", [False, True])
def test_retention_spares_last_sightings(spark, database, partitioned):
    table = f"{database}.seen"
    store(spark, table, partitioned)
    before = contents(spark, table)
    # The latest time is day 60, so days up to 30 are old; a was last seen with text on day 1, c on day 10.
    rule = RetentionRule("at", group="id", keep_filter="text <> ''")
    assert maintain_table(spark, table, rule, dry_run=True) == (7, 1)
    assert contents(spark, table) == before
    assert maintain_table(spark, table, rule) == (7, 1)
    assert contents(spark, table) == [r for r in before if r != ("b", "x", 2)]
    assert maintain_table(spark, table, RetentionRule("at")) == (6, 3)
    assert contents(spark, table) == sorted([("a", "", 40), ("b", "x", 60), ("d", "x", None)], key=str)


def test_database_upkeep_merges_files_and_leaves_views_alone(spark, database):
    store(spark, f"{database}.whole", False)
    spark.sql(f"CREATE TABLE {database}.nothing (id string, at timestamp) USING parquet")
    spark.sql(f"CREATE VIEW {database}.seen AS SELECT id FROM {database}.whole")
    report = maintain_database(spark, database, {"nothing": RetentionRule("at")})
    assert sorted(map(tuple, report.collect())) == [("nothing", 0, 0, 0), ("whole", 7, 0, 7)]
    files = spark.table(f"{database}.whole").inputFiles()
    assert len(files) == 1
    maintain_database(spark, database, {})
    assert spark.table(f"{database}.whole").inputFiles() == files


def test_clone_copies_missing_tables_only(spark, database, scratch_dir):
    target = f"{database}_copy"
    spark.sql(f"CREATE DATABASE {target} LOCATION '{scratch_dir}/copy'")
    store(spark, f"{database}.days", True)
    store(spark, f"{database}.held", False)
    spark.sql(f"CREATE TABLE {target}.held (id string) USING parquet")
    got = sorted(map(tuple, clone_database(spark, database, target).collect()))
    assert got == [("days", 7, True, 7), ("held", 7, False, 0)]
    assert contents(spark, f"{target}.days") == contents(spark, f"{database}.days")


def test_merged_files_take_stored_files_as_they_are(spark, database):
    table = f"{database}.numbers"
    spark.range(0, 80_000, 1, 8).selectExpr("id", "id div 10000 as stored_file").write.saveAsTable(table)
    size = sum(r[0] for r in spark.table(table).select("_metadata.file_path", "_metadata.file_size").distinct().select("file_size").collect())
    assert maintain_table(spark, table, file_bytes=size // 2 + 1) == (80_000, 0)
    spark.catalog.refreshTable(table)
    places = spark.table(table).select("_metadata.file_path", "stored_file").distinct().collect()
    assert len({r[0] for r in places}) == 2 and len(places) == 8


def test_retention_never_brings_rows_together_by_time(spark, scratch_dir):
    # Far more rows than times at which an advert was last seen.
    seen = spark.range(20_000).selectExpr("cast(id % 10 as string) id", "repeat(uuid(), 3) text", "timestamp'2024-01-01' + make_dt_interval(id % 60) at")
    seen.write.parquet(f"{scratch_dir}/seen")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)
    try:
        with with_dropped(spark.read.parquet(f"{scratch_dir}/seen"), RetentionRule("at", age_days=1, group="id")) as marked:
            plan = marked._jdf.queryExecution().executedPlan().toString()
            assert marked.where("__dropped").agg({"at": "max"}).first()[0] == dt.datetime(2024, 2, 19)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
