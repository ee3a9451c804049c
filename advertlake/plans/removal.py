"""Taking a company's adverts out of a whole warehouse, raw and derived tables alike."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.operators.relational import union_all
from advertlake.plans.day_checks import forget
from advertlake.plans.loads import BRIDGE, DAY, DIMENSIONS, FACT, FACT_DAY, SLVR_DESCRIPTION, SLVR_LISTING, SLVR_SKILLS, table_counts
from advertlake.plans.star import Star
from advertlake.plans.vocabulary import plain
from advertlake.sources.tables import RAW_TABLES, Warehouse

#: Tables with one or more rows per advert, in the order in which they lose them. The cleaned listings,
#: which tell whose adverts they are, come last: a stopped removal that is run again finds them still.
BY_ADVERT = (*RAW_TABLES[:3], FACT, SLVR_SKILLS, SLVR_DESCRIPTION, SLVR_LISTING)
DAYS = {FACT: FACT_DAY, SLVR_LISTING: DAY}
#: So many adverts every task can hold; then no table is shuffled to find the rows of a company.
HELD_IDS = 1_000_000


Sizes = dict[dt.date | None, tuple[int, int]]


def _sizes(wh: Warehouse, ids: DataFrame, held: bool) -> dict[str, Sizes]:
    """Rows, and rows of the adverts, by day of each table; a table not stored by day has one entry.
    They tell what to write and what to report, so each table is read for them once."""
    marked = ids.select("id", F.lit(True).alias("theirs"))
    marked = F.broadcast(marked) if held else marked

    def counted(name: str) -> DataFrame:
        day = F.col(DAYS[name]) if name in DAYS else F.lit(None).cast("date")
        rows = wh.read(name).select("id", day.alias("day")).join(marked, "id", "left")
        counts = rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.count("theirs").alias("theirs"))
        return counts.select(F.lit(name).alias("table_name"), "day", "rows", "theirs")
    sizes: dict[str, Sizes] = {name: {} for name in BY_ADVERT}
    for name, day, rows, theirs in union_all(*map(counted, BY_ADVERT)).collect():
        sizes[name][day] = rows, theirs
    return sizes


def _drop_adverts(wh: Warehouse, name: str, ids: DataFrame, held: bool, sizes: Sizes) -> None:
    """Write a table without the adverts; of one stored by day, only the days that hold any.
    ``held`` tells that every task has the ids, so rows stay where they are read."""
    touched = [day for day, (_, theirs) in sizes.items() if theirs]
    if not touched:
        return
    if name not in DAYS:
        wh.rewrite(name, lambda rows: rows.join(ids, "id", "left_anti"))
        return
    day = DAYS[name]
    kept = wh.read(name).where(F.col(day).isin(touched)).join(ids, "id", "left_anti")
    wh.replace_partitions(kept, name, [day], in_place=held)
    for emptied in (d for d in touched if sizes[d][0] == sizes[d][1]):
        wh.replace_day(kept.limit(0), name, day, emptied)


def remove_company_adverts(wh: Warehouse, company: str, dry_run: bool = False) -> DataFrame:
    """Remove every advert that was ever shown under ``company`` (in any case, without surrounding
    spaces), also its sightings under other names. Returns (table_name, rows_before, rows_after).

    The raw tables lose all rows of these adverts. Dimensions and bridge are built anew from the
    adverts that stay, so a skill, place or category goes if nobody else has it. A dry run reports
    the same and changes nothing; a second run finds nothing more."""
    ids = wh.read(SLVR_LISTING).where(plain(F.col("company")) == plain(F.lit(company))).select("id").distinct()
    found = ids.persist()
    adverts = found.count()
    held = adverts <= HELD_IDS
    ids = F.broadcast(found) if held else found
    kept = {name: wh.read(name).join(ids, "id", "left_anti") for name in (SLVR_LISTING, SLVR_DESCRIPTION, SLVR_SKILLS)}
    star = Star.build(kept[SLVR_LISTING].drop(DAY), kept[SLVR_DESCRIPTION], kept[SLVR_SKILLS])
    built = {name: star.bridge_job_skill if name == BRIDGE else getattr(star, name) for name in (*DIMENSIONS, BRIDGE)}
    sizes = _sizes(wh, found, held)
    before = {name: sum(rows for rows, _ in days.values()) for name, days in sizes.items()} | dict(table_counts(wh, list(built)).collect())
    after = {name: before[name] - sum(theirs for _, theirs in days.values()) for name, days in sizes.items()}
    if dry_run or not adverts:
        after |= {name: rows.count() for name, rows in built.items()}
    else:
        forget(wh)
        for name, rows in built.items():
            wh.overwrite(rows, name)
        for name in BY_ADVERT:
            _drop_adverts(wh, name, ids, held, sizes[name])
        after |= dict(table_counts(wh, list(built)).collect())
    found.unpersist()
    return wh.spark.createDataFrame([(name, before[name], after[name]) for name in (*BY_ADVERT, *built)], "table_name string, rows_before long, rows_after long")
