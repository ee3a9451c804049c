"""Table maintenance and validation: URL-derived ids, quarantine of bad raw
rows, and the upkeep of a catalog database (retention, merging of small files,
cloning).
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from advertlake.functions.parsing import id_from_url, parse_company, parse_created, strip_url_query
from advertlake.plans import calendar as cal
from advertlake.session import run_dir
from advertlake.sources.tables import Warehouse, laid_out, remove_own_folder


def advert_ids_from_urls(html: DataFrame) -> DataFrame:
    """Per fetch: the URL without its query, the id it names and whether that
    equals the id carried with the fetch."""
    return html.select("fetch_id", strip_url_query("url").alias("stripped_url"),
                       id_from_url("url").alias("url_id"),
                       (id_from_url("url") == F.col("id")).alias("id_matches"))


# Validation rules for raw listing rows: (reason, predicate marking a failure).
def _rules():
    created = parse_created("created")
    created_day = F.to_date(created)
    company = parse_company("company")
    return [
        ("created_unreadable", created.isNull()),
        ("created_out_of_calendar", created.isNotNull() & ~created_day.between(F.lit(cal.CALENDAR_START),
                                                                               F.lit(cal.CALENDAR_END))),
        ("created_after_extraction", created.isNotNull() & (created > F.col("extraction_time_utc"))),
        ("salary_min_above_max", F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
         & (F.col("salary_min") > F.col("salary_max"))),
        ("no_company", company.isNull() | (company == "")),
    ]


def quarantine_reasons(listings: DataFrame) -> DataFrame:
    """One row per (raw row, failed rule): id, extraction_time_utc, reason.

    All rules are evaluated in one pass: the failed reasons of a row form an
    array that is exploded, so the table is scanned once."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in _rules()]))
    return (listings.select("id", "extraction_time_utc", F.explode(reasons).alias("reason")))


def passing_rows(listings: DataFrame) -> DataFrame:
    """Raw rows breaking no rule, unchanged."""
    any_fail = F.lit(False)
    for _, cond in _rules():
        any_fail = any_fail | F.coalesce(cond, F.lit(False))
    return listings.where(~any_fail)


def quarantine_bad_listings(listings: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Failing rows with their reasons; when a warehouse is given, the reasons
    go to its ``quarantine__listing`` table and passing rows to
    ``validated__listing``."""
    reasons = quarantine_reasons(listings)
    if warehouse is None:
        return reasons
    warehouse.overwrite(reasons, "quarantine__listing")
    warehouse.overwrite(passing_rows(listings), "validated__listing")
    return warehouse.read("quarantine__listing")


# ---------------------------------------------------------------------------
# Upkeep of a database: retention and merging of small files

FILE_BYTES = 128 * 1024 * 1024
#: Neighbouring rows of a file that stay together when it is merged with others.
CHUNK_ROWS = 65_536


@dataclass(frozen=True)
class RetentionRule:
    """Drop rows whose time is ``age_days`` or more before the table's latest time.

    With a ``group`` column, the times at which some group was last seen are
    spared, for all rows; ``keep_filter`` (an SQL condition) limits the rows that
    count as a sighting. Rows without a time stay."""

    time_column: str
    age_days: int = 30
    group: str | None = None
    keep_filter: str | None = None


@contextmanager
def with_dropped(rows: DataFrame, rule: RetentionRule | None):
    """``rows`` with a boolean ``__dropped``: whether the rule drops the row. The times
    that the rule spares are held until the context ends."""
    nothing = rows.withColumn("__dropped", F.lit(False))
    time = None if rule is None else F.col(rule.time_column).cast("timestamp")
    latest = None if rule is None else rows.agg(F.max(F.unix_micros(time))).first()[0]
    if latest is None:
        yield nothing
        return
    cutoff = F.timestamp_micros(F.lit(latest - rule.age_days * 86_400_000_000))
    old = F.coalesce(time <= cutoff, F.lit(False))
    if rule.group is None:
        yield rows.withColumn("__dropped", old)
        return
    sightings = rows.where(rule.keep_filter) if rule.keep_filter else rows
    finals = sightings.groupBy(rule.group).agg(F.max(time).alias("__final")) \
                      .where(F.col("__final") <= cutoff).select("__final").distinct().persist()
    try:
        # Once counted, their size is known: few times go to every task, and whole rows are not
        # brought together by time. A time shared by very many rows would fill one task.
        finals.count()
        yield rows.join(finals, time == F.col("__final"), "left") \
                  .withColumn("__dropped", old & F.col("__final").isNull()).drop("__final")
    finally:
        finals.unpersist()


def base_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of a database's tables, views left out."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary and t.tableType != "VIEW")


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _drop_partition(spark: SparkSession, table: str, parts: list[str], state: Row) -> None:
    values = ", ".join(f"`{c}` = null" if state[c] is None else f"`{c}` = '{str(state[c]).replace(chr(39), chr(92) + chr(39))}'"
                       for c in parts)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({values})")


def maintain_table(spark: SparkSession, table: str, rule: RetentionRule | None = None, dry_run: bool = False,
                   file_bytes: int = FILE_BYTES) -> tuple[int, int]:
    """Apply retention to a Parquet table of the catalog and merge its small
    files. Returns the number of rows before, and of those dropped.

    Only partitions that lose rows or hold more files than their size asks for
    are written anew, so a table kept in order costs one narrow scan. A table
    without partitions is written through a staging folder, as it cannot
    be overwritten while it is read."""
    rows = spark.table(table)
    stored = rows.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_size").alias("__size"),
                         F.col("_metadata.row_index").alias("__row"))
    with with_dropped(stored, rule) as marked:
        return _maintain_marked(spark, table, rows, marked, dry_run, file_bytes)


def _maintain_marked(spark: SparkSession, table: str, rows: DataFrame, marked: DataFrame, dry_run: bool,
                     file_bytes: int) -> tuple[int, int]:
    parts = partition_columns(spark, table)
    files = marked.groupBy(*parts, "__file").agg(F.count(F.lit(1)).alias("rows"), F.count_if("__dropped").alias("dropped"),
                                                 F.first("__size").alias("size"))
    states = files.groupBy(*parts).agg(F.sum("rows").alias("__rows"), F.sum("dropped").alias("__lost"),
                                       F.count(F.lit(1)).alias("__files"),
                                       F.ceil(F.sum("size") / file_bytes).cast("int").alias("__wanted"))
    # One row for each partition of the table, as many as the catalog itself lists.
    found = states.where(F.col("__rows").isNotNull()).collect()
    due = [s for s in found if s["__lost"] or s["__files"] > s["__wanted"]]
    if due and not dry_run:
        kept = marked.where(~F.col("__dropped"))
        if parts:
            _write_partitions(spark, table, rows.columns, parts, kept, spark.createDataFrame(due, states.schema))
            for state in due:
                if state["__lost"] == state["__rows"]:
                    _drop_partition(spark, table, parts, state)
        else:
            staging = run_dir(spark, "maintenance")
            kept.select(*rows.columns).write.parquet(staging)
            with _overwrite_mode(spark, "static"):
                # Stored files are joined as they are: a shuffled row takes many times its space in a file.
                spark.read.schema(rows.schema).parquet(staging).coalesce(due[0]["__wanted"]) \
                     .write.insertInto(table, overwrite=True)
            remove_own_folder(spark, staging)
    return sum(s["__rows"] for s in found), sum(s["__lost"] for s in found)


def _write_partitions(spark: SparkSession, table: str, columns: list[str], parts: list[str], kept: DataFrame,
                      due: DataFrame) -> None:
    """Write the due partitions anew, each in as many files as its size asks for."""
    first = [r[0] for r in due.select(parts[0]).distinct().collect()]
    pruned = kept.where(F.col(parts[0]).isin([v for v in first if v is not None]) | (F.col(parts[0]).isNull() & F.lit(None in first)))
    sizes = due.select(*[F.col(c).alias(f"__due_{c}") for c in parts], "__wanted")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__due_{c}")) for c in parts])
    chunk = F.xxhash64("__file", F.floor(F.col("__row") / CHUNK_ROWS))
    laid = pruned.join(F.broadcast(sizes), same).withColumn("__part", F.pmod(chunk, F.col("__wanted")))
    writers = due.agg(F.sum("__wanted")).first()[0]
    with _overwrite_mode(spark, "dynamic"):
        laid.repartition(writers, *parts, "__part").select(*columns).write.insertInto(table, overwrite=True)


def maintain_database(spark: SparkSession, database: str, rules: dict[str, RetentionRule], dry_run: bool = False,
                      file_bytes: int = FILE_BYTES) -> DataFrame:
    """Upkeep of every base table of a database: drop what the table's retention
    rule (by table name) gives up, merge small files. Returns (table_name,
    rows_before, rows_dropped, rows_after); a dry run reports the same and changes
    nothing."""
    report = []
    for name in base_tables(spark, database):
        before, dropped = maintain_table(spark, f"{database}.{name}", rules.get(name), dry_run, file_bytes)
        report.append((name, before, dropped, before - dropped))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_dropped long, rows_after long")


def clone_database(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy every base table of one database into another, with its partitioning.
    Tables that the target already has are never changed. Returns one row per
    table: source rows, whether it was copied, target rows after the run."""
    report = []
    for name in base_tables(spark, source):
        rows, copy = spark.table(f"{source}.{name}"), f"{target}.{name}"
        missing = not spark.catalog.tableExists(copy)
        if missing:
            parts = partition_columns(spark, f"{source}.{name}")
            laid_out(rows, parts).write.partitionBy(*parts).saveAsTable(copy)
        report.append((name, rows.count(), missing, spark.table(copy).count()))
    return spark.createDataFrame(report, "table_name string, source_rows long, copied boolean, target_rows long")
