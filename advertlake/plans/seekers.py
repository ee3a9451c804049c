"""Questions of job seekers and report readers: openings by skill and words, the
next skill to learn, what filters leave to choose from, and how adverts changed."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertlake.operators.relational import exact_median, first_per_key, latest_rows
from advertlake.plans.analyses import job_skill_titles, salary_percent_rank
from advertlake.plans.measures import cross_filter
from advertlake.plans.star import Star

DAY = "extraction_date_day"
#: What an advert shows and may change, in order of precedence among rows of one moment.
TRACKED = ["title", "company", "category", "country", "state", "region", "city", "contract_type", "contract_time",
           "salary_min", "salary_max"]


def advert_versions(silver: DataFrame) -> DataFrame:
    """Each advert's history as versions without gaps: (id, version_no, valid_from,
    valid_to, shown values). A version lasts until the day before the next one; the
    last is open. Days on which the advert was not seen change nothing."""
    daily = first_per_key(silver.select("id", F.to_date("extraction_time_utc").alias("day"), "extraction_time_utc", *TRACKED),
                          ["id", "day"], [("extraction_time_utc", True, True), *((c, False, True) for c in TRACKED)])
    # A window holds one advert's days.
    days = Window.partitionBy("id").orderBy("day")
    shown = F.struct(*TRACKED)
    changed = daily.withColumn("changed", ~shown.eqNullSafe(F.lag(shown).over(days)) | (F.row_number().over(days) == 1))
    starts = changed.where("changed")
    return starts.select("id", F.row_number().over(days).alias("version_no"), F.col("day").alias("valid_from"),
                         F.date_sub(F.lead("day").over(days), 1).alias("valid_to"), *TRACKED)


def skills_worth_learning(star: Star, held: Sequence[str]) -> DataFrame:
    """(skill, openings, median_salary_max) of each skill that alone separates
    someone with the ``held`` skills from current openings."""
    lacking = star.dim_skill.where((F.col("skill") != "") & ~F.col("skill").isin(list(held)))
    short_of = star.bridge_job_skill.join(lacking, "skill_key").groupBy("job_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("skill").alias("skill")).where("n = 1")
    today = latest_rows(star.fact.select("job_key", DAY, "salary_max"), DAY)
    openings = today.groupBy("job_key").agg(F.max(F.when(F.col("salary_max") != 0, F.col("salary_max"))).alias("salary_max"))
    return openings.join(short_of, "job_key").groupBy("skill").agg(
        F.count(F.lit(1)).alias("openings"), exact_median("salary_max").alias("median_salary_max"))


def holds_word(text: Column, word: str) -> Column:
    """The text holds the word in any case, with no letter or digit next to it."""
    return text.rlike(rf"(?iu)(?<![\p{{L}}\p{{N}}]){re.escape(word)}(?![\p{{L}}\p{{N}}])")


def search_open_jobs(star: Star, skills: Sequence[str], words: Sequence[str], posted_within: int = 30) -> DataFrame:
    """Current openings that ask for all ``skills``, were posted within so many days
    of the latest snapshot and hold all ``words`` in their full text; newest first."""
    recent = latest_rows(star.fact.select("job_key", "id", "ad_creation_date", DAY, "salary_min", "salary_max"), DAY) \
        .where(F.col("ad_creation_date") >= F.date_sub(DAY, posted_within))
    wanted = star.dim_skill.where(F.col("skill").isin(list(skills)))
    fitting = star.bridge_job_skill.join(wanted, "skill_key").groupBy("job_key").agg(F.count_distinct("skill").alias("n")) \
                  .where(F.col("n") == len(set(skills)))
    newest = [(c, True, True) for c in ("ad_creation_date", "salary_max", "salary_min")]
    jobs = first_per_key(recent.join(fitting, "job_key", "left_semi") if skills else recent, ["job_key"], newest)
    texts = star.dim_job_description.select(F.col("job_description_key").alias("job_key"), "title", "job_description")
    found = jobs.join(texts, "job_key")
    for word in words:
        found = found.where(holds_word(F.col("job_description"), word))
    return found.select("id", "title", "ad_creation_date", "salary_min", "salary_max").orderBy(F.desc("ad_creation_date"))


def report_filter_choices(star: Star, filters: dict[str, Sequence[str]] | None = None, skills: Sequence[str] | None = None) -> DataFrame:
    """(element, member): titles, locations, contracts, job-skill pairs and salary
    ranks that a report still offers under its filters (see
    :data:`advertlake.plans.measures.FILTERS`). A further filter never adds one."""
    pairs = job_skill_titles(star)
    kept = cross_filter(star, filters)
    if skills:
        pairs = pairs.where(F.col("skill").isin(list(skills)))
        kept = kept.join(pairs.select("job_key"), "job_key", "left_semi")

    def offered(element: str, rows: DataFrame, member: Column) -> DataFrame:
        return rows.select(F.lit(element).alias("element"), member.alias("member")).where(F.col("member").isNotNull())
    jobs = kept.select("job_key")
    titled = kept.join(star.job_titles.select("job_description_key"), "job_description_key", "left_semi")
    parts = [offered("title", titled, F.col("job_description_key")), offered("location", kept, F.col("location_key")),
             offered("contract", kept, F.col("contract_type_key")),
             offered("job_skill", pairs.join(jobs, "job_key", "left_semi"), F.concat_ws("|", "job_key", "skill_key")),
             offered("salary_rank", salary_percent_rank(star).join(jobs, "job_key", "left_semi"), F.col("job_key"))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()
