"""Data checks run after every load. Each returns its violations; an empty
result is a pass. :func:`run_checks` folds all 25 into one report.

Checks report bad data; they never block a load. Every check is an aggregate
or an anti join, so each is one or two shuffles regardless of data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.functions.keys import day_label
from advertlake.operators.checksums import differing_days, on_days
from advertlake.operators.relational import union_all
from advertlake.plans import calendar as cal
from advertlake.plans.star import Star

DIMENSIONS = ["category", "company", "contract_type", "location", "skill", "job_description"]


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` held by more than one row, with their count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """One row with the number of NULL values, when there are any."""
    return (df.agg(F.count(F.when(F.col(col).isNull(), 1)).alias("rows"))
              .where(F.col("rows") > 0))


def check_dimension_keys(star: Star) -> DataFrame:
    parts = []
    for name, (dim, key) in star.dimensions().items():
        table = f"dim_{name}"
        keys = dim.select(F.col(key).alias("key_value"))
        parts.append(check_unique(keys, "key_value").select(
            F.lit(table).alias("dimension"), F.lit("unique").alias("kind"), "key_value", "rows"))
        parts.append(check_not_null(keys, "key_value").select(
            F.lit(table).alias("dimension"), F.lit("not_null").alias("kind"),
            F.lit(None).cast("string").alias("key_value"), "rows"))
    return union_all(*parts)


def check_grain(df: DataFrame, exprs: list, check: str) -> DataFrame:
    """Grain values (parts joined by ``|``) held by more than one row."""
    grain = F.concat_ws("|", *exprs)
    return (df.groupBy(grain.alias("grain")).agg(F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") > 1).select(F.lit(check).alias("check"), "grain", "rows"))


def check_grains(star: Star, bronze_listings: DataFrame) -> DataFrame:
    return union_all(
        check_grain(star.bridge_job_skill, [F.col("job_key"), F.col("skill_key")], "bridge"),
        check_grain(bronze_listings, [F.col("id"), day_label(F.to_date("extraction_time_utc"))], "bronze_listing"),
        check_grain(star.fact, [F.col("job_key"), day_label("extraction_date_day")], "fact"),
    )


FOREIGN_KEYS = [
    ("category", "category_key", "category"),
    ("company", "company_key", "company"),
    ("contract_type", "contract_type_key", "contract_type"),
    ("description", "job_description_key", "job_description"),
    ("location", "location_key", "location"),
]


def check_foreign_key(fact: DataFrame, dim: DataFrame, key: str, check: str) -> DataFrame:
    """Fact rows whose key is NULL or has no (non-NULL) dimension row. The fact's
    distinct keys are compared first; its rows only meet the few keys that are missing."""
    keys = dim.select(key).where(F.col(key).isNotNull())
    lacking = fact.select(F.col(key).alias("lacking")).distinct().join(keys, F.col("lacking") == F.col(key), "left_anti")
    missing = fact.select("id", "extraction_date_day", key).join(lacking, F.col(key).eqNullSafe(F.col("lacking")), "left_semi")
    return missing.select(F.lit(check).alias("check"), "id", "extraction_date_day")


def check_foreign_keys(star: Star) -> DataFrame:
    dims = star.dimensions()
    return union_all(*[check_foreign_key(star.fact, dims[d][0], key, check) for check, key, d in FOREIGN_KEYS])


def check_coverage(listings: DataFrame, descriptions: DataFrame, replies: DataFrame) -> DataFrame:
    """Raw listing rows lacking a raw description, or a raw skill reply."""
    def missing(other: DataFrame, check: str) -> DataFrame:
        ids = other.select("id").where(F.col("id").isNotNull())
        lacking = listings.select("id").join(ids, "id", "left_anti")
        return (lacking.agg(F.count(F.lit(1)).alias("violations"))
                       .where(F.col("violations") > 0).select(F.lit(check).alias("check"), "violations"))
    return union_all(missing(descriptions, "description"), missing(replies, "skill"))


def _total(df: DataFrame, check: str) -> DataFrame:
    return (df.agg(F.count(F.lit(1)).alias("violations")).where(F.col("violations") > 0)
              .select(F.lit(check).alias("check"), "violations"))


def bridge_without_skill(star: Star) -> DataFrame:
    """Bridge rows whose skill has no dimension row."""
    return star.bridge_job_skill.select("skill_key").join(
        star.dim_skill.select("skill_key").where(F.col("skill_key").isNotNull()), "skill_key", "left_anti")


def check_bridge(star: Star) -> DataFrame:
    """Fact rows whose job has no bridge row; bridge rows whose skill has no
    dimension row."""
    no_bridge = star.fact.select("job_key").join(star.bridge_job_skill.select("job_key"), "job_key", "left_anti")
    return union_all(_total(no_bridge, "fact_without_skill"), _total(bridge_without_skill(star), "bridge_without_skill"))


def reconcile_counts(a: DataFrame, b: DataFrame, keys: list[str], day: str, a_name: str, b_name: str) -> DataFrame:
    """Per-key row counts present on one side only (set difference both ways,
    NULLs equal). Keys include the time that ``day`` comes from, so days with equal
    checksums hold no difference, and keys are only counted on the others."""
    changed = differing_days(a, b, day, keys)
    a, b = on_days(a, changed, day), on_days(b, changed, day)
    ca = a.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    cb = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return union_all(ca.subtract(cb).select(F.lit(a_name).alias("only_in"), *keys, "row_count"),
                     cb.subtract(ca).select(F.lit(b_name).alias("only_in"), *keys, "row_count"))


def reconcile_bronze_silver(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    a, b = (t.select("id", "extraction_time_utc", F.to_date("extraction_time_utc").alias("day")) for t in (bronze, silver))
    return reconcile_counts(a, b, ["id", "extraction_time_utc"], "day", "bronze", "silver")


def reconcile_silver_fact(silver: DataFrame, fact: DataFrame) -> DataFrame:
    day = F.to_date("extraction_time_utc")
    s = (silver.select("id", day.alias("day"))
               .where(F.col("day").between(F.lit(cal.CALENDAR_START), F.lit(cal.CALENDAR_END))))
    f = fact.select("id", F.col("extraction_date_day").alias("day"))
    return reconcile_counts(s, f, ["id", "day"], "day", "silver", "fact")


def _rows(df: DataFrame, name, violations=None) -> DataFrame:
    """Violations as (check, violations) to be summed by name."""
    count = F.lit(1) if violations is None else F.col(violations)
    return df.select(name.alias("check"), count.cast("long").alias("violations"))


def _key_checks(star: Star) -> DataFrame:
    return _rows(check_dimension_keys(star), F.concat_ws("_", "kind", F.expr("substring(dimension, 5)")))


def check_members(star: Star) -> DataFrame:
    """(check, violations) of the checks that read dimensions and bridge only."""
    pairs = check_grain(star.bridge_job_skill, [F.col("job_key"), F.col("skill_key")], "bridge")
    return union_all(_key_checks(star), _rows(pairs, F.lit("grain_bridge")), _rows(_total(bridge_without_skill(star), "bridge"), F.col("check"), "violations"))


def report(found: DataFrame) -> DataFrame:
    """(check, violations, passed), one row for each of the 25 checks, from (check,
    violations) rows. The names are a fixed list, so a passing check still has its row."""
    names = [f"{kind}_{d}" for d in DIMENSIONS for kind in ("unique", "not_null")]
    names += [f"grain_{g}" for g in ("bridge", "bronze_listing", "fact")] + [f"fk_{check}" for check, _, _ in FOREIGN_KEYS]
    names += ["coverage_description", "coverage_skill", "bridge", "reconcile_bronze_silver", "reconcile_silver_fact"]
    listed = found.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("check"))
    counted = listed.join(found.groupBy("check").agg(F.sum("violations").alias("violations")), "check", "left")
    counted = counted.select("check", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
    return counted.withColumn("passed", F.col("violations") == 0)


def run_checks(star: Star, bronze_listings: DataFrame, bronze_descriptions: DataFrame,
               bronze_replies: DataFrame, silver_listings: DataFrame) -> DataFrame:
    """All 25 checks as (check, violations, passed), one row each. Each check runs
    once over all rows."""
    return report(union_all(
        _key_checks(star),
        _rows(check_grains(star, bronze_listings), F.concat(F.lit("grain_"), "check")),
        _rows(check_foreign_keys(star), F.concat(F.lit("fk_"), "check")),
        _rows(check_coverage(bronze_listings, bronze_descriptions, bronze_replies), F.concat(F.lit("coverage_"), "check"), "violations"),
        _rows(check_bridge(star), F.lit("bridge"), "violations"),
        _rows(reconcile_bronze_silver(bronze_listings, silver_listings), F.lit("reconcile_bronze_silver")),
        _rows(reconcile_silver_fact(silver_listings, star.fact), F.lit("reconcile_silver_fact"))))
