"""Job-market analyses over the star schema.

Each function takes a :class:`~advertlake.plans.star.Star` (or the layer it
needs) and returns a DataFrame. Joins to dimensions select only the key and
the attribute they need; fan-outs through the job-skill bridge happen after
the job set has been reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.functions.parsing import period_label, title_matches, week_start
from advertlake.operators.relational import (
    consecutive_runs,
    exact_median,
    first_per_key,
    global_percent_rank,
    latest_rows,
    rows_below,
)
from advertlake.plans.star import Star, one_per_key

DATA_ENGINEER = "%data%engineer"


def _titles(star: Star) -> DataFrame:
    return star.job_titles.select(F.col("job_description_key").alias("job_key"), "title")


def _skills_of(jobs: DataFrame, star: Star) -> DataFrame:
    """(job columns..., skill_key, skill): fan-out of a reduced job set."""
    return (jobs.join(star.bridge_job_skill, "job_key")
                .join(star.dim_skill.select("skill_key", "skill"), "skill_key"))


def high_salary_skills(star: Star, title_pattern: str = DATA_ENGINEER, threshold: float = 0.5) -> DataFrame:
    """How many of the better-paid matching jobs ask for each skill.

    Salaried snapshot rows; each job's newest; jobs with a title and a
    company; title filter; exact percent rank of salary_max over those jobs;
    rank strictly above ``threshold``; jobs per skill, most asked first.
    """
    salaried = star.fact.where(F.col("salary_max") > 0).select(
        "job_key", "company_key", "extraction_date_day", "salary_max")
    newest = first_per_key(salaried, ["job_key"],
                           [("extraction_date_day", True, True), ("salary_max", True, True)])
    companies = star.dim_company.select("company_key").where(F.col("company_key").isNotNull())
    jobs = (newest.join(_titles(star), "job_key")
                  .join(companies, "company_key", "left_semi")
                  .where(title_matches("title", title_pattern)))
    ranked = global_percent_rank(jobs.select("job_key", "salary_max"), "salary_max")
    kept = ranked.where(F.col("pct_rank") > F.lit(threshold)).select("job_key")
    per_skill = _skills_of(kept, star).groupBy("skill").agg(F.count(F.lit(1)).alias("job_required_count"))
    return per_skill.orderBy(F.desc("job_required_count"), "skill")


def readvertised_jobs(star: Star, title_pattern: str = DATA_ENGINEER) -> DataFrame:
    """Matching jobs with more than one run of consecutive days whose latest run
    ends on the latest day of the whole fact; runs listed newest first.

    A day with several rows starts a new run, and a missed load day splits
    every run.
    """
    latest = star.fact.agg(F.max("extraction_date_day").alias("last_end"))
    rows = (star.fact.select("job_key", "extraction_date_day")
                .join(_titles(star), "job_key")
                .where(title_matches("title", title_pattern)))
    runs = consecutive_runs(rows.select("job_key", "extraction_date_day"), "job_key",
                            "extraction_date_day", repeats_start_runs=True)
    label = period_label("start_day", "end_day")
    order = F.struct(-F.unix_date("end_day"), -F.unix_date("start_day"))
    per_job = runs.groupBy("job_key").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("end_day").alias("last_end"),
        F.sort_array(F.collect_list(F.struct(order.alias("o"), label.alias("l")))).alias("periods"),
    )
    chosen = (per_job.where(F.col("runs") > 1)
                     .join(F.broadcast(latest), "last_end", "left_semi"))
    return chosen.join(_titles(star), "job_key").select(
        "job_key", "title",
        F.array_join(F.transform("periods", lambda p: p["l"]), "\n").alias("details"))


def salary_percent_rank(star: Star) -> DataFrame:
    """Percent rank of salary_max among salaried rows on the latest snapshot day."""
    today = latest_rows(star.fact.select("id", "job_key", "salary_max", "extraction_date_day"),
                        "extraction_date_day")
    salaried = today.where(F.col("salary_max") > 0).select("id", "job_key", "salary_max")
    return global_percent_rank(salaried, "salary_max")


def job_skill_titles(star: Star) -> DataFrame:
    """Distinct (job, title, skill) for jobs present in the fact; mention = 1."""
    in_fact = star.fact.select("job_key")
    pairs = star.bridge_job_skill.join(in_fact, "job_key", "left_semi")
    out = (pairs.join(_titles(star), "job_key")
                .join(star.dim_skill.select("skill_key", "skill"), "skill_key")
                .select("job_key", "title", "skill_key", "skill").distinct())
    return out.withColumn("mention", F.lit(1))


def advert_runs(star: Star) -> DataFrame:
    """Every run of consecutive sighting days of every job (repeats of a day once)."""
    runs = consecutive_runs(star.fact.select("job_key", "extraction_date_day"), "job_key", "extraction_date_day")
    return runs.select("job_key", "run_no", "start_day", "end_day", "days")


def _jobs_in_fact_skills(star: Star) -> DataFrame:
    pairs = star.bridge_job_skill.join(star.fact.select("job_key"), "job_key", "left_semi")
    return pairs.join(star.dim_skill.select("skill_key", "skill"), "skill_key")


def dense_rank_desc(df: DataFrame, value_col: str, out_col: str = "rank") -> DataFrame:
    """Dense rank by ``value_col`` descending (1 = largest) without a global
    window: the distinct values are ranked with :func:`rows_below`."""
    distinct_values = df.select(value_col).distinct().withColumn("count", F.lit(1))
    ranks = rows_below(distinct_values, value_col).select(
        value_col, (F.col("total") - F.col("below")).cast("int").alias(out_col))
    return df.join(ranks, value_col)


def skill_demand_ranking(star: Star) -> DataFrame:
    """Skills by number of distinct jobs in the fact asking for them."""
    counts = _jobs_in_fact_skills(star).groupBy("skill").agg(F.countDistinct("job_key").alias("jobs"))
    return dense_rank_desc(counts, "jobs").select("skill", "jobs", "rank")


def salary_by_skill(star: Star) -> DataFrame:
    """Median and mean salary_max of current salaried jobs per skill."""
    return _skills_of(current_salaried_jobs(star), star).groupBy("skill").agg(
        F.count(F.lit(1)).alias("jobs"),
        exact_median("salary_max").alias("median_salary_max"),
        F.avg("salary_max").alias("mean_salary_max"))


def openings_by_state_and_skill(star: Star) -> DataFrame:
    """Distinct jobs per (state, skill) on the latest day of the whole fact."""
    today = latest_rows(star.fact.select("job_key", "location_key", "extraction_date_day"), "extraction_date_day")
    states = today.join(one_per_key(star.dim_location, "location_key").select("location_key", "state"), "location_key") \
                  .select("job_key", "state").distinct()
    return _skills_of(states, star).groupBy("state", "skill").agg(F.countDistinct("job_key").alias("openings"))


def skill_demand_trend(star: Star) -> DataFrame:
    """Weekly (Monday) count of live jobs asking for each non-empty skill."""
    weeks = star.fact.select(week_start("extraction_date_day").alias("week_start"), "job_key").distinct()
    per = _skills_of(weeks, star).where(F.col("skill") != "")
    return per.groupBy("week_start", "skill").agg(F.countDistinct("job_key").alias("live_jobs"))


def weekly_salary_trend(star: Star) -> DataFrame:
    """Weekly median salary_max of live jobs per category (each job's row on its
    latest day of the week, highest salary on ties; salaried only)."""
    rows = star.fact.select("job_key", "category_key", "extraction_date_day", "salary_max") \
                    .withColumn("week_start", week_start("extraction_date_day"))
    newest = first_per_key(rows, ["week_start", "job_key"],
                           [("extraction_date_day", True, True), ("salary_max", True, True)])
    kept = newest.where(F.col("salary_max") > 0)
    named = kept.join(star.dim_category.where(F.col("category_key").isNotNull()), "category_key", "left")
    return named.groupBy("week_start", "category_description").agg(
        F.count(F.lit(1)).alias("jobs"), exact_median("salary_max").alias("median_salary_max"))


def denormalized_view(star: Star) -> DataFrame:
    """Every fact row with its dimension attributes attached.

    Left joins on keys that are unique in each dimension (NULL keys excluded
    from the dimension side), so fact rows are never dropped or repeated;
    calendar attributes are computed from the day instead of joined.
    """
    def dim(df: DataFrame, key: str) -> DataFrame:
        return df.where(F.col(key).isNotNull())

    f = star.fact
    out = (f.join(dim(star.dim_category, "category_key"), "category_key", "left")
            .join(dim(star.dim_company, "company_key"), "company_key", "left")
            .join(one_per_key(star.dim_location, "location_key"), "location_key", "left")
            .join(one_per_key(star.dim_contract_type, "contract_type_key"), "contract_type_key", "left")
            .join(dim(star.job_titles, "job_description_key"),
                  "job_description_key", "left"))
    return out.select(
        "job_key", "id", "extraction_date_day", "ad_creation_date", "category_description", "company",
        "country", "state", "region", "city", "contract_type", "contract_time", "title",
        F.year("extraction_date_day").alias("year_number"), F.month("extraction_date_day").alias("month_of_year"),
        "salary_min", "salary_max")


def skill_cooccurrence(skills: DataFrame) -> DataFrame:
    """Pairs of different non-empty skills asked for by the same advert, with
    the number of adverts holding both and their lift.

    Pairs are formed inside each advert's own (short) skill list by a
    self-join on the advert id; the per-skill totals are a small aggregate
    and the number of adverts is a scalar subquery."""
    pairs = skills.where(F.col("skill") != "").select("id", "skill").distinct()
    a = pairs.select("id", F.col("skill").alias("skill_a"))
    b = pairs.select("id", F.col("skill").alias("skill_b"))
    both = (a.join(b, "id").where(F.col("skill_a") < F.col("skill_b"))
             .groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("jobs")))
    per_skill = pairs.groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    ids = pairs.select(F.count_distinct("id")).scalar()
    out = (both.join(per_skill.select(F.col("skill").alias("skill_a"), F.col("n").alias("jobs_a")), "skill_a")
               .join(per_skill.select(F.col("skill").alias("skill_b"), F.col("n").alias("jobs_b")), "skill_b"))
    lift = F.col("jobs") * ids.cast("double") / (F.col("jobs_a") * F.col("jobs_b"))
    return out.select("skill_a", "skill_b", "jobs", lift.alias("lift"))


def current_salaried_jobs(star: Star) -> DataFrame:
    """(job_key, salary_max) of each job's row on its latest day (highest
    salary_max on ties), salaried jobs only."""
    newest = first_per_key(star.fact.select("job_key", "extraction_date_day", "salary_max"), ["job_key"],
                           [("extraction_date_day", True, True), ("salary_max", True, True)])
    return newest.where(F.col("salary_max") > 0).select("job_key", "salary_max")


def skill_salary_premium(star: Star) -> DataFrame:
    """Per non-empty skill: how much more the current salaried jobs asking for
    it advertise than those that do not (means of salary_max and their ratio
    minus one). The complement's totals come from one global aggregate, so no
    job is compared with every skill."""
    jobs = current_salaried_jobs(star)
    totals = jobs.agg(F.count(F.lit(1)).alias("n"), F.sum("salary_max").cast("double").alias("s"))
    n_all = totals.select("n").scalar()
    s_all = totals.select("s").scalar()
    per = _skills_of(jobs, star).where(F.col("skill") != "").groupBy("skill").agg(
        F.count(F.lit(1)).alias("jobs_with"), F.sum("salary_max").cast("double").alias("sum_with"))
    without = F.try_divide(s_all - F.col("sum_with"), (n_all - F.col("jobs_with")).cast("double"))
    out = per.select("skill", "jobs_with", (F.col("sum_with") / F.col("jobs_with")).alias("mean_salary_with"),
                     without.alias("mean_salary_without"))
    return out.withColumn("premium", F.try_divide(F.col("mean_salary_with"), F.col("mean_salary_without")) - F.lit(1))
