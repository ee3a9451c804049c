"""Structured Streaming versions of ingestion and running counts.

Raw batches land as Parquet files in a folder; each stream reads that folder
(``maxFilesPerTrigger`` files per micro-batch), keeps its progress in a
checkpoint folder and lets Spark hold the state. Small results, such as counts per
day, are put out whole after every micro-batch; rows per advert go to a table that
keeps the newest row per key (:func:`keep_newest`). A micro-batch retried after a failure or
a restart replaces its own rows, so nothing is held twice.

The streams do not rely on files arriving in time order: per-advert state
is the set of sighting days, the skill stream keeps
each advert's earliest reply seen so far, and page staging recomputes every
day a micro-batch touches from all pages landed for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from advertlake.functions.parsing import parse_created
from advertlake.functions.skills import skill_items
from advertlake.operators.relational import consecutive_runs
from advertlake.schemas import DESCRIPTION, LISTING, SKILL_REPLY
from advertlake.sources import pages as page_staging
from advertlake.sources.tables import Warehouse

BATCH = "batch_id"
BUCKET, BUCKETS, NEWEST = "key_bucket", 16, "newest_rows"

SEARCH_PAGE = "page_id bigint, search_id bigint, search_phrase string, search_where string, page_no int, " \
              "requested_at timestamp, body string"


def file_stream(spark: SparkSession, source_dir: str, schema, max_files: int = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``source_dir``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def keep_newest(wh: Warehouse, name: str, keys: Sequence[str], buckets: int = BUCKETS):
    """A function for ``foreachBatch`` that keeps one row per key in a table: the one of the
    latest batch. The table is partitioned by a hash of the first key, and a batch reads and
    replaces only the partitions its keys fall into. A batch that is repeated after a failure
    replaces its own rows, so nothing is held twice."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BUCKET, F.pmod(F.xxhash64(keys[0]), F.lit(buckets)).cast("int")).persist()
        touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
        if touched:
            merged = rows
            if wh.exists(name):
                held = wh.spark.read.schema(rows.schema).parquet(wh.path(name)).where(F.col(BUCKET).isin(touched))
                merged = rows.unionByName(held.join(rows.select(*keys), list(keys), "left_anti").select(*rows.columns))
            wh.replace_partitions(merged, name, [BUCKET])
        rows.unpersist()
    return write


def newest_rows(wh: Warehouse, name: str, schema: StructType) -> DataFrame:
    """The rows that :func:`keep_newest` keeps; none before the first batch."""
    if not wh.exists(name):
        return wh.spark.createDataFrame([], schema)
    return wh.spark.read.schema(schema).parquet(wh.path(name)).select(*schema.names)


def _run(stream: DataFrame, sink_dir: str, checkpoint_dir: str, keys: Sequence[str]) -> DataFrame:
    """Take in what has landed; returns the newest row per key."""
    wh = Warehouse(stream.sparkSession, sink_dir)
    query = (stream.writeStream.outputMode("update").foreachBatch(keep_newest(wh, NEWEST, keys))
                   .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return newest_rows(wh, NEWEST, stream.schema)


# ---------------------------------------------------------------------------
# New adverts per day: a streaming aggregation (state: one row per day)

PER_DAY = "ads_per_day"


def new_ads_per_day_stream(listings: DataFrame) -> DataFrame:
    day = F.to_date("extraction_time_utc")
    created_day = F.to_date(parse_created("created"))
    rows = listings.select(day.alias("day"), F.coalesce(created_day == day, F.lit(False)).alias("is_new"))
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("snapshot_rows"),
                                   F.count(F.when(F.col("is_new"), 1)).alias("new_job_ads"))


def run_new_ads_per_day(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                        max_files: int = 1) -> DataFrame:
    """Running per-day counts; no row is ever dropped as late (no watermark:
    the state is one row per calendar day). Returns the current counts."""
    wh, counts = Warehouse(spark, sink_dir), new_ads_per_day_stream(file_stream(spark, source_dir, LISTING, max_files))
    query = (counts.writeStream.outputMode("complete").foreachBatch(lambda batch, _: wh.overwrite(batch.repartition(1), PER_DAY) and None)
                   .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return newest_rows(wh, PER_DAY, counts.schema)


# ---------------------------------------------------------------------------
# Advert sessions: runs of consecutive sighting days per advert


def advert_sessions_stream(listings: DataFrame) -> DataFrame:
    """(id, days): the distinct days each advert was seen on so far."""
    days = listings.select("id", F.to_date("extraction_time_utc").alias("day")).where(F.col("id").isNotNull() & F.col("day").isNotNull())
    return days.groupBy("id").agg(F.collect_set("day").alias("days"))


def run_advert_sessions(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                        max_files: int = 1) -> DataFrame:
    """Per-advert runs of consecutive sighting days. Each micro-batch emits
    all days of every advert it touched, and reading joins them into runs;
    ``open`` marks runs ending on the latest day seen by the stream."""
    days = _run(advert_sessions_stream(file_stream(spark, source_dir, LISTING, max_files)), sink_dir, checkpoint_dir, ["id"])
    seen = days.select("id", F.explode("days").alias("day"))
    runs = consecutive_runs(seen, "id", "day")
    latest = runs.agg(F.max("end_day")).scalar()
    return runs.select("id", "start_day", "end_day",
                       (F.datediff("end_day", "start_day") + 1).cast("int").alias("days"),
                       (F.col("end_day") == latest).alias("open"))


# ---------------------------------------------------------------------------
# Skill counts: each advert's earliest reply, exploded once


def earliest_reply_stream(replies: DataFrame) -> DataFrame:
    """(id, skill): each advert's earliest reply so far; of equally early ones the smallest."""
    rows = replies.where(F.col("id").isNotNull() & F.col("extraction_time_utc").isNotNull())
    first = rows.groupBy("id").agg(F.min(F.struct("extraction_time_utc", "skill")).alias("first"))
    return first.select("id", "first.skill")


def run_skill_counts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                     max_files: int = 1) -> DataFrame:
    """Adverts per skill, each advert counted from its earliest reply
    (exploded by the cleaned layer's rules); later replies are ignored."""
    chosen = _run(earliest_reply_stream(file_stream(spark, source_dir, SKILL_REPLY, max_files)), sink_dir, checkpoint_dir, ["id"])
    exploded = chosen.select("id", F.explode(skill_items("skill")).alias("skill"))
    return exploded.groupBy("skill").agg(F.countDistinct("id").alias("adverts"))


# ---------------------------------------------------------------------------
# Listing ingestion from landing search pages


PAGES, STAGED, SEARCH_DAYS = "landed_pages", "staged_listings", "search_days"
REQUEST_DAY, DAY = "request_day", "extraction_day"


def _days(rows: DataFrame, column: str) -> list:
    """The distinct days of a column, one value per calendar day at most."""
    return [r[0] for r in rows.select(column).where(F.col(column).isNotNull()).distinct().collect()]


def _restage_touched_days(wh: Warehouse):
    index = keep_newest(wh, SEARCH_DAYS, ["search_id", REQUEST_DAY])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Pages land parsed, so no body is read again when their day is staged anew.
        # A retried batch replaces only its own partitions.
        arrived = batch.withColumn(REQUEST_DAY, F.to_date("requested_at"))
        parsed = page_staging.parse_pages(batch).withColumn(REQUEST_DAY, F.to_date("requested_at"))
        wh.replace_partitions(parsed.withColumn(BATCH, F.lit(batch_id)), PAGES, [REQUEST_DAY, BATCH])
        searches = arrived.select("search_id", REQUEST_DAY).distinct()
        index(searches, batch_id)
        # Touched are all days with a page of a search in this batch. Staging them takes
        # every search with a page on those days, and these searches' pages of other days.
        known = newest_rows(wh, SEARCH_DAYS, searches.schema)
        days = _days(known.join(batch.select("search_id"), "search_id", "left_semi"), REQUEST_DAY)
        if not days:
            return
        involved = known.where(F.col(REQUEST_DAY).isin(days)).select("search_id").distinct()
        span = _days(known.join(involved, "search_id", "left_semi"), REQUEST_DAY)
        pages = wh.read_days(PAGES, REQUEST_DAY, span).join(involved, "search_id", "left_semi").dropDuplicates(["page_id"])
        listings = page_staging.stage_parsed(page_staging.first_copies(pages)).listings
        rows = listings.withColumn(DAY, F.to_date("extraction_time_utc")).where(F.col(DAY).isin(days))
        wh.replace_partitions(rows, STAGED, [DAY])
        for emptied in set(days).difference(_days(rows, DAY)):
            wh.replace_day(rows, STAGED, DAY, emptied)
    return write


def run_listing_ingest(spark: SparkSession, source_dir: str, work_dir: str, checkpoint_dir: str,
                       max_files: int = 1) -> DataFrame:
    """Stage landing search pages continuously.

    Every micro-batch lands its pages (idempotently, by batch id), then
    re-stages each UTC day its searches touch from all pages landed for
    those searches, replacing those days of the staged table. The staged
    table therefore always equals the batch staging of the pages landed so
    far. Unreadable pages stay among the landed ones, with the reason. A small
    index of searches and their days tells which pages to read."""
    wh, stream = Warehouse(spark, work_dir), file_stream(spark, source_dir, SEARCH_PAGE, max_files)
    query = (stream.writeStream.foreachBatch(_restage_touched_days(wh))
                   .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    if not wh.exists(STAGED):
        return spark.createDataFrame([], LISTING)
    return spark.read.schema(LISTING).parquet(wh.path(STAGED)).select(*LISTING.names)


# ---------------------------------------------------------------------------
# Adverts and their texts, as both arrive

def run_missing_texts(spark: SparkSession, listings_dir: str, texts_dir: str, work_dir: str, checkpoint_dir: str,
                      wait: str = "2 days", max_files: int = 1) -> DataFrame:
    """(id, first_seen, described_at) for every advert listed so far: its first sighting and the
    first text scraped within the waiting time after it, NULL if there is none.

    Both folders are read by one stream, so a checkpoint covers them together. Its state holds the
    earliest sighting of each advert and the times of its texts; what arrives late, in whatever
    order, still finds its place. :func:`overdue` tells which adverts have waited too long."""
    seen = file_stream(spark, listings_dir, LISTING, max_files).select("id", "extraction_time_utc", F.lit(None).cast("timestamp").alias("text_time"))
    texts = file_stream(spark, texts_dir, DESCRIPTION, max_files).select(
        "id", F.lit(None).cast("timestamp").alias("extraction_time_utc"), F.col("extraction_time_utc").alias("text_time"))
    known = seen.unionByName(texts).where("id is not null").groupBy("id").agg(
        F.min("extraction_time_utc").alias("first_seen"), F.collect_set("text_time").alias("text_times"))
    rows = _run(known, work_dir, checkpoint_dir, ["id"])
    in_time = F.filter("text_times", lambda t: (t >= F.col("first_seen")) & (t <= F.col("first_seen") + F.expr(f"interval {wait}")))
    return rows.where("first_seen is not null").select("id", "first_seen", F.array_min(in_time).alias("described_at"))


def overdue(adverts: DataFrame, now: Column, wait: str = "2 days") -> DataFrame:
    """Adverts of :func:`run_missing_texts` without a text whose waiting time is over at ``now``."""
    return adverts.where(F.col("described_at").isNull() & (F.col("first_seen") + F.expr(f"interval {wait}") < now))
