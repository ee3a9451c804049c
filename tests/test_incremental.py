"""High-water marks and upserts on rows built here."""

import datetime as dt

from advertlake.operators.incremental import after_watermark, from_watermark, merge_upsert, unseen_rows

SCHEMA = "id string, v string, extraction_time_utc timestamp"


def at(day, hour=15):
    return dt.datetime(2024, 1, day, hour)


def ids(df):
    return sorted((r["id"], r["v"]) for r in df.collect())


def test_marks_absent_empty_rerun_and_late_day(spark):
    source = spark.createDataFrame([("1", "a", at(1)), ("2", "b", at(2)), ("3", "c", at(3))], SCHEMA)
    assert after_watermark(source, None, "extraction_time_utc").count() == 3
    empty = spark.createDataFrame([], SCHEMA)
    assert after_watermark(source, empty, "extraction_time_utc").count() == 3
    target = spark.createDataFrame([("9", "z", at(2, 10))], SCHEMA)
    assert ids(after_watermark(source, target, "extraction_time_utc")) == [("3", "c")]
    assert ids(from_watermark(source, target, "extraction_time_utc")) == [("2", "b"), ("3", "c")]


def test_merge_upsert_replaces_matches_and_keeps_repeats(spark):
    target = spark.createDataFrame([("1", "old", at(1)), ("2", "keep", at(1))], SCHEMA)
    source = spark.createDataFrame([("1", "new", at(2)), ("3", "x", at(2)), ("3", "x", at(2))], SCHEMA)
    assert ids(merge_upsert(target, source, ["id"])) == [("1", "new"), ("2", "keep"), ("3", "x"), ("3", "x")]
    assert ids(merge_upsert(None, source, ["id"])) == ids(source)


def test_unseen_rows_ignores_null_keys(spark):
    source = spark.createDataFrame([("1", "a", at(1)), ("2", "b", at(1)), (None, "c", at(1))], SCHEMA)
    seen = spark.createDataFrame([("1",), (None,)], "id string")
    got = sorted((r["id"] or "", r["v"]) for r in unseen_rows(source, seen, "id").collect())
    assert got == [("", "c"), ("2", "b")]
