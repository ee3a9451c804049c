"""Incremental loads: marks, reruns, merges and backfills on rows built here
(advert ids and texts are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from advertlake.plans import loads
from advertlake.schemas import LISTING
from advertlake.sources.tables import Warehouse


def listing(i, day, hour=15, title="Data Engineer", salary=100):
    t = dt.datetime(2024, 1, day, hour)
    return (str(i), title, "teaser", "{area=[A, B]}", f"https://x.example/ad/{i}", "0",
            "{display_name=Acme, kind=company}", "job", "r", "{label=IT, tag=it}", "2024-01-01T01:00:00Z",
            1.0, 2.0, salary, salary, "permanent", "full_time", t)


def frame(spark, rows):
    return spark.createDataFrame(rows, LISTING)


def test_bronze_listings_marks_and_reruns(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    loads.load_bronze_listings(wh, frame(spark, [listing(1, 1), listing(2, 1), listing(2, 1)]))
    assert wh.read(loads.BRZ_LISTING).count() == 3
    batch = frame(spark, [listing(1, 2), listing(3, 2), listing(9, 1, hour=16)])
    loads.load_bronze_listings(wh, batch)
    loads.load_bronze_listings(wh, batch)
    history = wh.read(loads.BRZ_LISTING)
    assert history.count() == 5
    assert history.where(F.col("id") == "9").count() == 0
    days = {r[0] for r in history.select(loads.DAY).distinct().collect()}
    assert days == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}


def test_descriptions_merge_and_skills_append_once(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    d1 = spark.createDataFrame([("1", "old text", dt.datetime(2024, 1, 1, 16)),
                                ("2", "", dt.datetime(2024, 1, 1, 16))], "id string, full_description string, "
                                                                         "extraction_time_utc timestamp")
    loads.load_bronze_descriptions(wh, d1)
    d2 = spark.createDataFrame([("1", "new text", dt.datetime(2024, 1, 2, 16))], d1.schema)
    loads.load_bronze_descriptions(wh, d2)
    loads.load_bronze_descriptions(wh, d2)
    got = {r["id"]: r["full_description"] for r in wh.read(loads.BRZ_DESCRIPTION).collect()}
    assert got == {"1": "new text", "2": ""}

    r1 = spark.createDataFrame([("1", "Python | SQL | Spark", dt.datetime(2024, 1, 1, 17))],
                               "id string, skill string, extraction_time_utc timestamp")
    loads.load_bronze_skills(wh, r1)
    loads.load_silver_skills(wh)
    r2 = spark.createDataFrame([("1", "Java | Go | Rust", dt.datetime(2024, 1, 2, 17)),
                                ("2", "Scala | Kafka", dt.datetime(2024, 1, 2, 17))], r1.schema)
    loads.load_bronze_skills(wh, r2)
    loads.load_silver_skills(wh)
    loads.load_silver_skills(wh)
    rows = sorted((r["id"], r["skill"]) for r in wh.read(loads.SLVR_SKILLS).collect())
    assert rows == [("1", "python"), ("1", "spark"), ("1", "sql"), ("2", "")]


def texts(spark, rows):
    return spark.createDataFrame([(i, text, dt.datetime(2024, 1, day, 16)) for i, text, day in rows],
                                 "id string, full_description string, extraction_time_utc timestamp")


def test_a_merge_writes_only_partitions_of_its_adverts(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    files = lambda: {r[0].split("first_day=")[1].split("/")[0]: r[0] for r in
                     wh.read(loads.BRZ_DESCRIPTION).select("_metadata.file_path").distinct().collect()}
    loads.load_bronze_descriptions(wh, texts(spark, [("1", "a", 1), ("2", "b", 2), ("3", "c", 3)]))
    before = files()
    loads.load_bronze_descriptions(wh, texts(spark, [("2", "new b", 4), ("4", "d", 4), ("1", "too late", 2)]))
    after = files()
    assert {day for day in after if after[day] != before.get(day)} == {"2024-01-02", "2024-01-04"}
    rows = sorted((r["id"], r["full_description"]) for r in wh.read(loads.BRZ_DESCRIPTION).collect())
    assert rows == [("1", "a"), ("2", "new b"), ("3", "c"), ("4", "d")]


def test_an_interrupted_merge_is_finished_by_its_restart(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    loads.load_bronze_descriptions(wh, texts(spark, [("1", "a", 1), ("2", "b", 2)]))
    marks, staged = loads.run_marks(wh, "run"), [("1", "new a", 3), ("3", "c", 3), ("4", "d", 4)]
    # The run stopped when only the partition of the last day was in place.
    loads.load_bronze_descriptions(wh, texts(spark, staged[2:]))
    loads.load_bronze_descriptions(wh, texts(spark, staged), loads.run_marks(wh, "run"))
    assert marks[loads.BRZ_DESCRIPTION] == dt.date(2024, 1, 2)
    rows = sorted((r["id"], r["full_description"]) for r in wh.read(loads.BRZ_DESCRIPTION).collect())
    assert rows == [("1", "new a"), ("2", "b"), ("3", "c"), ("4", "d")]


def test_fact_and_backfill(spark, scratch_dir):
    rows = [listing(1, 1), listing(1, 2), listing(2, 2), listing(1, 3)]
    wh = loads.build_listing_layers(spark, scratch_dir, frame(spark, rows))
    assert wh.read(loads.FACT).count() == 4
    rerun = frame(spark, [listing(1, 2, hour=18, salary=300), listing(5, 2, hour=18)])
    fact_day = loads.backfill_day(wh, rerun, dt.date(2024, 1, 2))
    assert sorted((r["id"], r["salary_max"]) for r in fact_day.collect()) == [("1", 300), ("5", 100)]
    other = wh.read(loads.FACT).where(F.col(loads.FACT_DAY) != dt.date(2024, 1, 2))
    assert sorted(r["id"] for r in other.collect()) == ["1", "1"]
    assert wh.read(loads.BRZ_LISTING).count() == 4


def test_cross_filter_never_repeats_fact_rows(spark):
    from advertlake.plans.measures import cross_filter
    from advertlake.plans.star import Star
    from advertlake.plans import layers
    rows = [listing(1, 1), listing(1, 2), listing(2, 2, title="Data Analyst")]
    silver = layers.parse_listings(frame(spark, rows))
    replies = spark.createDataFrame([("1", "Python | SQL | Spark"), ("2", "Python | Excel | SQL")], "id string, skill string")
    descriptions = spark.createDataFrame([("1", "text"), ("2", "text")], "id string, job_description string")
    star = Star.build(silver, descriptions, layers.explode_replies(replies))
    assert cross_filter(star, skills=["python", "sql"]).count() == 3
    assert cross_filter(star, {"title": ["Data Engineer"]}, skills=["python"]).count() == 2
    assert cross_filter(star, {"state": [" B"], "category": ["IT"]}, skills=["excel"]).count() == 1


def staged_days(spark, days):
    return frame(spark, [listing(d * 10 + k, d) for d in days for k in range(2)])


def layer_days(wh):
    return {name: {r[0].day for r in wh.read(name).select(column).distinct().collect()} for name, column in loads.MARKED.items()}


def test_restart_after_an_interrupted_write_loses_no_day(spark, scratch_dir):
    wh = loads.build_listing_layers(spark, scratch_dir, staged_days(spark, [1]))
    marks = loads.run_marks(wh, "run")
    # The run stopped while it put days 2 and 3 in place: only day 3 got there, in each layer.
    half = staged_days(spark, [3])
    loads.load_bronze_listings(wh, half)
    loads.load_silver_listings(wh)
    wh.replace_partitions(loads.star.fact_rows(wh.read(loads.SLVR_LISTING).where("extraction_day = '2024-01-03'").drop(loads.DAY)),
                          loads.FACT, [loads.FACT_DAY])
    again = loads.run_marks(wh, "run")
    assert again == marks and {marks[name] for name in loads.MARKED} == {dt.date(2024, 1, 1)}
    loads.load_bronze_listings(wh, staged_days(spark, [2, 3]), again)
    loads.load_silver_listings(wh, again)
    new = loads._after(wh.read(loads.SLVR_LISTING), again, loads.FACT)
    wh.replace_partitions(loads.star.fact_rows(new.drop(loads.DAY)), loads.FACT, [loads.FACT_DAY])
    assert layer_days(wh) == {name: {1, 2, 3} for name in loads.MARKED}
    assert [wh.read(name).count() for name in loads.MARKED] == [6, 6, 6]


def test_backfill_with_nothing_leaves_the_day_empty(spark, scratch_dir):
    wh = loads.build_listing_layers(spark, scratch_dir, staged_days(spark, [1, 2, 3]))
    unreadable = staged_days(spark, [2]).withColumn("created", F.lit("some day"))
    assert loads.backfill_day(wh, unreadable, dt.date(2024, 1, 2)).count() == 0
    assert [wh.read(name).count() for name in loads.MARKED] == [6, 6, 4]
    assert loads.backfill_day(wh, staged_days(spark, [3]), dt.date(2024, 1, 2)).count() == 0
    assert layer_days(wh) == {name: {1, 3} for name in loads.MARKED}


def test_cleaned_load_reads_only_new_day_partitions(spark, scratch_dir):
    wh = loads.build_listing_layers(spark, scratch_dir, staged_days(spark, [1, 2]))
    new = loads._after(wh.read(loads.BRZ_LISTING), loads.current_marks(wh), loads.SLVR_LISTING)
    assert "PartitionFilters: [isnotnull(extraction_day" in new._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert new.count() == 0


def test_colliding_keys_repeat_no_row(spark):
    from advertlake.plans import analyses, layers, measures
    from advertlake.plans.star import Star
    rows = [listing(1, 1), listing(2, 1), listing(3, 1)]
    rows[0] = (*rows[0][:15], "ab", "c", rows[0][17])
    rows[1] = (*rows[1][:15], "a", "bc", rows[1][17])
    silver = layers.parse_listings(frame(spark, rows))
    replies = spark.createDataFrame([("1", "a | b | c")], "id string, skill string")
    star = Star.build(silver, spark.createDataFrame([("1", "text")], "id string, job_description string"), layers.explode_replies(replies))
    assert analyses.denormalized_view(star).count() == 3
    got = [tuple(r) for r in measures.openings_by_company(star).collect()]
    assert got == [("Acme", dt.date(2024, 1, 1), 3)]
    assert [tuple(r)[1:] for r in measures.average_salary_by_category(star).collect()] == [(100.0, 100.0)]
