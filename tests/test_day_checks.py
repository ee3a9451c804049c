"""Checks that keep their results by day equal checks of everything, whatever happened to
the tables in between, and leave checked days alone. Adverts and texts are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from advertlake.plans import loads, quality
from advertlake.schemas import LISTING
from advertlake.sources.tables import Warehouse


def sighting(advert, day, company="Acme", hour=15):
    return (advert, "Data Engineer", "teaser", "{area=[A, B]}", f"https://x.example/ad/{advert}", "0",
            f"{{display_name={company}, kind=company}}", "job", "r", "{label=IT, tag=it}", "2024-01-01T01:00:00Z",
            1.0, 2.0, 100, 100, "permanent", "full_time", day and dt.datetime(2024, 1, day, hour))


def load(spark, wh, sightings, texts=(), replies=()):
    """One load from staged rows on, checks included: its report."""
    marks = loads.current_marks(wh)
    loads.load_bronze_listings(wh, spark.createDataFrame(sightings, LISTING), marks)
    loads.load_bronze_descriptions(wh, spark.createDataFrame(texts, "id string, full_description string, extraction_time_utc timestamp"), marks)
    loads.load_bronze_skills(wh, spark.createDataFrame(replies, "id string, skill string, extraction_time_utc timestamp"), marks)
    loads.load_silver_listings(wh, marks)
    loads.load_silver_descriptions(wh)
    loads.load_silver_skills(wh)
    loads.load_star(wh, marks)
    return rows(loads.run_all_checks(wh, marks))


def rows(report):
    return {r["check"]: r["violations"] for r in report.collect()}


def over_everything(wh):
    return rows(quality.run_checks(loads.stored_star(wh), wh.read(loads.BRZ_LISTING).drop(loads.DAY), wh.read(loads.BRZ_DESCRIPTION),
                                   wh.read(loads.BRZ_SKILLS), loads.silver_listings_table(wh)))


@pytest.fixture(scope="module")
def grown(spark, tmp_path_factory):
    """A warehouse after two loads, with the report of each and what all rows give."""
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("grown")))
    at = dt.datetime(2024, 1, 2, 18)
    reports = [load(spark, wh, [sighting("1", 1), sighting("1", 1), sighting("2", 1), sighting("3", 2), sighting(None, 2), sighting("4", None)],
                    [("1", "text", at)], [("1", "a | b | c", at)])]
    expected = [over_everything(wh)]
    later = dt.datetime(2024, 1, 3, 18)
    reports.append(load(spark, wh, [sighting("2", 3), sighting("5", 3), sighting("5", 3), sighting("5", 3, hour=16)],
                        [("2", "late text", later)], [("2", "a | d | e", later), ("3", "b | c | d", later)]))
    expected.append(over_everything(wh))
    return wh, reports, expected


def test_reports_equal_checks_of_all_rows(grown):
    _, reports, expected = grown
    assert reports == expected and len(reports[0]) == 25
    # The text of advert 2 came a load later than its first sighting, which then counts no more.
    assert [r["coverage_description"] for r in reports] == [4, 6]
    assert [r["grain_bronze_listing"] for r in reports] == [1, 2]


def test_changed_days_are_checked_anew_and_others_not_read(spark, grown):
    wh, reports, _ = grown
    loads.backfill_day(wh, spark.createDataFrame([sighting("6", 2), sighting("6", 2)], LISTING), dt.date(2024, 1, 2))
    after = rows(loads.run_all_checks(wh, loads.current_marks(wh)))
    assert after == over_everything(wh) != reports[1]
    # Rows put into a checked day behind the library's back only show in a check of everything.
    day = wh.read(loads.FACT).where(F.col(loads.FACT_DAY) == dt.date(2024, 1, 1))
    wh.append(day.limit(1).withColumn("company_key", F.lit("none")), loads.FACT, [loads.FACT_DAY])
    assert rows(loads.run_all_checks(wh, loads.current_marks(wh))) == after
    everything = rows(loads.run_all_checks(wh))
    assert everything == over_everything(wh) and everything["fk_company"] == after["fk_company"] + 1
