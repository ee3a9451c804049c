"""Streams against their batch equivalents, with a restart in the middle.

The raw tables are landed in the test's own scratch folder in two waves; the
second run restarts from the first run's checkpoint."""

import datetime as dt
import os

from pyspark.sql import functions as F

from advertlake.operators.relational import consecutive_runs
from advertlake.plans import layers
from advertlake.sources.pages import stage_listings
from advertlake.sources.tables import Warehouse
from advertlake.streaming import streams


def land_twice(df, time_col, landing, run):
    middle = df.agg(F.percentile_approx(F.unix_micros(time_col), 0.5)).first()[0]
    early = F.unix_micros(time_col) <= F.lit(middle)
    result = None
    for cond in [early, ~early]:
        df.where(cond).repartition(3).write.mode("append").parquet(landing)
        result = run()
    return result


def folders(base):
    return [os.path.join(base, p) for p in ("landing", "sink", "checkpoint")]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_new_ads_per_day(spark, small_dir, scratch_dir):
    landing, sink, ck = folders(scratch_dir)
    listings = spark.read.parquet(os.path.join(small_dir, "listing_snapshots.parquet"))
    got = land_twice(listings, "extraction_time_utc", landing,
                     lambda: streams.run_new_ads_per_day(spark, landing, sink, ck, max_files=2))
    silver = layers.parse_listings(listings)
    day = F.to_date("extraction_time_utc")
    want = silver.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.count(F.when(F.to_date("ad_creation_time_utc") == day, 1)).alias("new_job_ads"))
    assert same(got, want)


def test_a_stream_stores_few_files(spark, scratch_dir):
    landing, sink, ck = folders(scratch_dir)
    rows = spark.range(4000).selectExpr("cast(id as string) id", "'a | b | c' skill", "timestamp'2024-05-01' extraction_time_utc")
    rows.coalesce(1).write.parquet(landing)
    assert streams.run_skill_counts(spark, landing, sink, ck).where("adverts = 4000").count() == 3
    assert len(Warehouse(spark, sink).read(streams.NEWEST).inputFiles()) == streams.BUCKETS


def test_advert_sessions(spark, small_dir, scratch_dir):
    landing, sink, ck = folders(scratch_dir)
    listings = spark.read.parquet(os.path.join(small_dir, "listing_snapshots.parquet"))
    got = land_twice(listings, "extraction_time_utc", landing,
                     lambda: streams.run_advert_sessions(spark, landing, sink, ck, max_files=1))
    days = listings.select("id", F.to_date("extraction_time_utc").alias("d"))
    want = consecutive_runs(days, "id", "d").select("id", "start_day", "end_day", "days")
    assert same(got.drop("open"), want)


def test_skill_counts(spark, small_dir, scratch_dir):
    landing, sink, ck = folders(scratch_dir)
    replies = spark.read.parquet(os.path.join(small_dir, "skill_replies.parquet"))
    got = land_twice(replies, "extraction_time_utc", landing,
                     lambda: streams.run_skill_counts(spark, landing, sink, ck, max_files=1))
    earliest = replies.groupBy("id").agg(F.min("extraction_time_utc").alias("extraction_time_utc"))
    first = replies.join(earliest, ["id", "extraction_time_utc"])
    exploded = layers.explode_replies(first)
    want = exploded.groupBy("skill").agg(F.countDistinct("id").alias("adverts"))
    assert same(got, want)


def test_listing_ingest(spark, small_dir, scratch_dir):
    landing, work, ck = folders(scratch_dir)
    pages = spark.read.parquet(os.path.join(small_dir, "search_pages.parquet"))
    got = land_twice(pages, "requested_at", landing,
                     lambda: streams.run_listing_ingest(spark, landing, work, ck, max_files=1))
    assert same(got, stage_listings(pages).listings)


def test_listing_ingest_drops_rows_after_a_late_end_page(spark, scratch_dir):
    # Made-up pages: a stray page 2 lands before the empty page 1 that ends
    # its search, so the day first stages a row and then none.
    import json
    schema = ("page_id bigint, search_id bigint, search_phrase string, search_where string, page_no int, "
              "requested_at timestamp, body string")
    t = dt.datetime(2024, 9, 2, 14, 0)
    stray = (2, 77, "data engineer", None, 2, t, json.dumps({"count": 1, "results": [{"id": "1", "title": "x"}]}))
    end = (1, 77, "data engineer", None, 1, t, json.dumps({"count": 0, "results": []}))
    landing, work, ck = folders(scratch_dir)
    results = []
    for wave in ([stray], [end]):
        spark.createDataFrame(wave, schema).write.mode("append").parquet(landing)
        results.append(streams.run_listing_ingest(spark, landing, work, ck).count())
    assert results == [1, 0]


def test_keyed_table_keeps_the_newest_rows(spark, scratch_dir):
    wh, schema = Warehouse(spark, scratch_dir), spark.createDataFrame([], "id int, value int").schema
    assert streams.newest_rows(wh, "t", schema).count() == 0
    for n in (0, 1, 2, 2, 3, 4):  # a batch is repeated, as after a failure
        streams.keep_newest(wh, "t", ["id"], buckets=4)(spark.createDataFrame([(0, n), (n + 1, n)] if n != 3 else [], schema), n)
    assert sorted(tuple(r) for r in streams.newest_rows(wh, "t", schema).collect()) == [(0, 4), (1, 0), (2, 1), (3, 2), (5, 4)]


def test_missing_texts_in_any_order(spark, scratch_dir):
    t = dt.datetime(2024, 5, 1, 12)
    seen = [("a", t), ("b", t), ("c", t), ("a", t - dt.timedelta(days=1)), ("d", t), (None, t), ("e", t + dt.timedelta(days=9))]
    texts = [("a", t), ("b", t + dt.timedelta(hours=48)), ("b", t + dt.timedelta(hours=49)), ("c", t - dt.timedelta(seconds=1)), ("d", t + dt.timedelta(hours=49)), ("x", t)]
    want = {"a": t, "b": t + dt.timedelta(hours=48), "c": None, "d": None, "e": None}
    for order in (1, -1):
        base = os.path.join(scratch_dir, str(order))
        for wave in (slice(0, 3), slice(3, None)):
            spark.createDataFrame(seen[::order][wave], "id string, extraction_time_utc timestamp").write.mode("append").parquet(f"{base}/seen")
            spark.createDataFrame(texts[::order][wave], "id string, extraction_time_utc timestamp").write.mode("append").parquet(f"{base}/texts")
            got = streams.run_missing_texts(spark, f"{base}/seen", f"{base}/texts", f"{base}/work", f"{base}/checkpoint")
        assert {r["id"]: r["described_at"] for r in got.collect()} == want
        assert {r["id"] for r in streams.overdue(got, F.lit(t + dt.timedelta(days=3))).collect()} == {"c", "d"}
