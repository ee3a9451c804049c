"""Report measures: openings, salaries, new adverts and their moving averages.

A report evaluates a measure per group of a dimension attribute. "Latest"
means the latest snapshot day *within each group*, so a company whose adverts
have all closed still shows the openings of its own last day. Measures on the
latest day are computed as per-(group, day) partial aggregates followed by a
pick of each group's last day: two small aggregations and no join back to the
fact rows. Exact medians need the rows of that day, so they semi-join the
fact to the per-group latest day instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertlake.operators.relational import exact_median, latest_day_per_group, latest_rows
from advertlake.plans import calendar as cal
from advertlake.plans.star import Star, one_per_key

DAY = "extraction_date_day"


def with_category(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with ``category_description`` (NULL key: NULL group)."""
    fact = star.fact if fact is None else fact
    dim = star.dim_category.where(F.col("category_key").isNotNull())
    return fact.join(dim, "category_key", "left")


def named(grouped: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Measures grouped by a dimension's key with its attributes attached. The
    fact is reduced before the join, so a key holding much of it is not shuffled
    row by row."""
    return grouped.join(one_per_key(dim, key), key, "left")


def report_fact(star: Star, cutoff=None) -> DataFrame:
    """Fact rows handed to reports, from ``cutoff`` (inclusive) on, with
    ``is_new_job`` = 1 when the advert was created on the snapshot day."""
    fact = star.fact
    if cutoff is not None:
        fact = fact.where(F.col(DAY) >= F.lit(cutoff))
    return fact.select(
        "job_key", "id", "category_key", "company_key", "location_key", "contract_type_key",
        "ad_creation_date", DAY, "salary_min", "salary_max",
        F.when(F.col("ad_creation_date") == F.col(DAY), F.lit(1)).otherwise(F.lit(0)).alias("is_new_job"))


def openings(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: its latest day (``updated_date``) and the rows on that day."""
    daily = rows.groupBy(*by, DAY).agg(F.count(F.lit(1)).alias("job_openings"))
    out = latest_day_per_group(daily, by, DAY, ["job_openings"])
    return out.withColumnRenamed(DAY, "updated_date")


def openings_by_company(star: Star) -> DataFrame:
    by_key = openings(star.fact, ["company_key"])
    return named(by_key, star.dim_company, "company_key").select("company", "updated_date", "job_openings")


def average_salary(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean salary_min and salary_max over all snapshots (NULL skipped, zero counted)."""
    return rows.groupBy(*by).agg(F.avg("salary_min").alias("average_min_salary"),
                                 F.avg("salary_max").alias("average_max_salary"))


def average_salary_by_category(star: Star) -> DataFrame:
    by_key = average_salary(star.fact, ["category_key"])
    return named(by_key, star.dim_category, "category_key").select("category_description", "average_min_salary", "average_max_salary")


def median_salary_by_state(star: Star) -> DataFrame:
    """Exact medians of salary_min and salary_max on each state's latest day. That day
    follows from the latest day per place, so only its rows are joined."""
    places = one_per_key(star.dim_location, "location_key").select("location_key", "state")
    seen = star.fact.groupBy("location_key").agg(F.max(DAY).alias("seen")).join(places, "location_key")
    latest = seen.groupBy("state").agg(F.max("seen").alias(DAY)).withColumnRenamed("state", "of_state")
    today = star.fact.select("location_key", DAY, "salary_min", "salary_max").join(
        seen.join(latest, F.col("state").eqNullSafe(F.col("of_state"))).select("location_key", "state", DAY), ["location_key", DAY])
    return today.groupBy("state").agg(F.max(DAY).alias("updated_date"),
                                      exact_median("salary_min").alias("median_min_salary"),
                                      exact_median("salary_max").alias("median_max_salary"))


def salary_shown_share(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Openings on each group's latest day, how many show a salary, and the share."""
    daily = rows.groupBy(*by, DAY).agg(F.count(F.lit(1)).alias("job_openings"),
                                       F.count("salary_max").alias("jobs_with_salary"))
    out = latest_day_per_group(daily, by, DAY, ["job_openings", "jobs_with_salary"])
    return out.select(*by, "job_openings", "jobs_with_salary",
                      F.try_divide(F.col("jobs_with_salary").cast("double"), F.col("job_openings")).alias("salary_shown_share"))


def salary_shown_share_by_category(star: Star) -> DataFrame:
    by_key = salary_shown_share(star.fact, ["category_key"])
    return named(by_key, star.dim_category, "category_key").select(
        "category_description", "job_openings", "jobs_with_salary", "salary_shown_share")


def latest_salary_range(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Lowest salary_min and highest salary_max on each group's latest day."""
    daily = rows.groupBy(*by, DAY).agg(F.min("salary_min").alias("updated_min_salary"),
                                       F.max("salary_max").alias("updated_max_salary"))
    out = latest_day_per_group(daily, by, DAY, ["updated_min_salary", "updated_max_salary"])
    return out.withColumnRenamed(DAY, "updated_date")


def latest_salary_range_by_contract(star: Star) -> DataFrame:
    by_key = latest_salary_range(star.fact, ["contract_type_key"])
    return named(by_key, star.dim_contract_type, "contract_type_key").select(
        "contract_type", "contract_time", "updated_date", "updated_min_salary", "updated_max_salary")


def _job_categories(star: Star) -> DataFrame:
    """Distinct (job_key, category_key): a job belongs to every category of any
    of its fact rows."""
    return star.fact.select("job_key", "category_key").distinct()


def skill_mentions_by_category(star: Star, job_skills: DataFrame) -> DataFrame:
    """Distinct jobs mentioning each skill within each category."""
    per = job_skills.select("job_key", "skill").join(_job_categories(star), "job_key")
    by_key = per.groupBy("category_key", "skill").agg(F.countDistinct("job_key").alias("jobs_mentioned"))
    return named(by_key, star.dim_category, "category_key").select("category_description", "skill", "jobs_mentioned")


def new_ads_by_day(star: Star) -> DataFrame:
    """Per snapshot day: rows, and rows created that day."""
    rf = report_fact(star)
    return rf.groupBy(DAY).agg(F.count(F.lit(1)).alias("snapshot_rows"),
                               F.sum("is_new_job").cast("long").alias("new_job_ads"))


def max_salary_rank_by_category(star: Star, ranks: DataFrame) -> DataFrame:
    """Highest precomputed percent rank among each category's jobs."""
    best = ranks.groupBy("job_key").agg(F.max("pct_rank").alias("pct_rank"))
    per = _job_categories(star).join(best, "job_key", "left")
    by_key = per.groupBy("category_key").agg(F.max("pct_rank").alias("max_pct_rank"))
    return named(by_key, star.dim_category, "category_key").select("category_description", "max_pct_rank")


def date_drilldown(star: Star) -> DataFrame:
    """Sums of salaries and new adverts at year > quarter > month > day, with a
    grand total."""
    return drilldown(star, DAY, "")


def creation_date_drilldown(star: Star) -> DataFrame:
    """The same sums by the date the adverts were created; an advert counts once
    per snapshot it appears in."""
    return drilldown(star, "ad_creation_date", "ad_creation_")


def drilldown(star: Star, day: str, prefix: str) -> DataFrame:
    """Sums at each level of the date ``day`` (one ``rollup``, one partial
    aggregation); level columns start with ``prefix``."""
    levels = [prefix + c for c in ("year_number", "quarter_of_year", "month_of_year", "date_day")]
    rf = report_fact(star).select(*(f(day).alias(c) for f, c in zip((F.year, F.quarter, F.month, F.col), levels)),
                                  "salary_min", "salary_max", "is_new_job")
    out = rf.rollup(*levels).agg(
        F.sum("salary_min").cast("long").alias("sum_salary_min"),
        F.sum("salary_max").cast("long").alias("sum_salary_max"),
        F.sum("is_new_job").cast("long").alias("new_job_ads"),
        F.grouping_id().alias("__g"))
    level = (F.when(F.col("__g") == 0, "day").when(F.col("__g") == 1, "month")
             .when(F.col("__g") == 3, "quarter").when(F.col("__g") == 7, "year").otherwise("all"))
    return out.select(level.alias("level"), *levels, "sum_salary_min", "sum_salary_max", "new_job_ads")


def _range_frame(days: int):
    return Window.orderBy(F.unix_date(DAY)).rangeBetween(1 - days, 0)


def new_ads_moving_average(star: Star) -> DataFrame:
    """7- and 30-day moving averages of daily new adverts over days present.

    The window runs over the per-day aggregate, one row per snapshot day, so
    its single partition is bounded by the calendar, not by the data.
    """
    daily = new_ads_by_day(star)
    return daily.select(DAY, "new_job_ads",
                        F.avg("new_job_ads").over(_range_frame(7)).alias("avg_7"),
                        F.avg("new_job_ads").over(_range_frame(30)).alias("avg_30"))


def new_ads_momentum(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: latest 7- and 30-day averages of daily new adverts (over the
    group's own days, ending on its latest day) and their relative difference.

    The window runs over the per-(group, day) aggregate, so each window
    partition holds one group's days, never its fact rows."""
    daily = rows.groupBy(*by, DAY).agg(F.sum("is_new_job").cast("long").alias("n"))
    last = F.max(DAY).over(Window.partitionBy(*by))
    gap = F.datediff(F.col("__last"), F.col(DAY))
    out = daily.withColumn("__last", last).groupBy(*by).agg(
        F.max("__last").alias("updated_date"),
        F.avg(F.when(gap < 7, F.col("n"))).alias("latest_avg_7"),
        F.avg(F.when(gap < 30, F.col("n"))).alias("latest_avg_30"))
    return out.withColumn("momentum", F.try_divide(F.col("latest_avg_7"), F.col("latest_avg_30")) - F.lit(1))


def new_ads_momentum_by_category(star: Star) -> DataFrame:
    by_key = new_ads_momentum(report_fact(star), ["category_key"])
    return named(by_key, star.dim_category, "category_key").select(
        "category_description", "updated_date", "latest_avg_7", "latest_avg_30", "momentum")


# Filterable attributes: name -> (dimension member of the star, key, attribute).
FILTERS = {
    "category": ("dim_category", "category_key", "category_description"),
    "company": ("dim_company", "company_key", "company"),
    "contract_type": ("dim_contract_type", "contract_type_key", "contract_type"),
    "contract_time": ("dim_contract_type", "contract_type_key", "contract_time"),
    "country": ("dim_location", "location_key", "country"),
    "state": ("dim_location", "location_key", "state"),
    "region": ("dim_location", "location_key", "region"),
    "city": ("dim_location", "location_key", "city"),
    "title": ("job_titles", "job_description_key", "title"),
}

# The two dates of a fact row. Any calendar attribute filters either of them,
# such as ``extraction_quarter_of_year`` or ``ad_creation_month_name``.
DATE_ROLES = {"extraction": DAY, "ad_creation": "ad_creation_date"}


def _passing_days(spark: SparkSession, name: str, values: Sequence) -> tuple[str, DataFrame]:
    """The fact's date column that a filter means, and the calendar days that pass."""
    calendar = cal.dim_date(spark)
    for role, day in DATE_ROLES.items():
        attribute = name.removeprefix(f"{role}_")
        if attribute != name and attribute in calendar.columns:
            return day, calendar.where(F.col(attribute).isin(list(values))).select(F.col("date_day").alias(day))
    raise ValueError(f"no filter named {name}; there are {sorted(FILTERS)} and, after {' or '.join(DATE_ROLES)}_, {calendar.columns}")


def cross_filter(star: Star, filters: dict[str, Sequence] | None = None,
                 skills: Sequence[str] | None = None) -> DataFrame:
    """Fact rows passing every filter, each row kept at most once.

    ``filters`` maps an attribute (see ``FILTERS`` and ``DATE_ROLES``) to its
    allowed values; ``skills`` keeps jobs with a bridge pair to any of the given
    skills. Every filter is a semi join of the fact with the matching keys, so the
    many-to-many bridge never repeats a fact row. Filters on the extraction date
    become a set of days, and a fact stored by day is read for these days only."""
    fact = star.fact
    for name, values in (filters or {}).items():
        if name not in FILTERS:
            day, days = _passing_days(fact.sparkSession, name, values)
            fact = fact.join(F.broadcast(days), day, "left_semi")  # at most the calendar's 5,479 days
            continue
        member, key, attribute = FILTERS[name]
        keys = getattr(star, member).where(F.col(attribute).isin(list(values))).select(key)
        fact = fact.join(keys, key, "left_semi")
    if skills:
        wanted = star.dim_skill.where(F.col("skill").isin(list(skills))).select("skill_key")
        jobs = star.bridge_job_skill.join(wanted, "skill_key", "left_semi").select("job_key")
        fact = fact.join(jobs, "job_key", "left_semi")
    return fact


def skill_filtered_openings(star: Star, skill: str = "python") -> DataFrame:
    """Openings, salaried openings and median salary_max per category on its
    latest day, over fact rows of jobs asking for ``skill`` (semi join: a fact
    row is never repeated by the bridge)."""
    kept = cross_filter(star, skills=[skill])
    rows = with_category(star, kept).select("category_description", DAY, "salary_max")
    today = latest_rows(rows, DAY, ["category_description"])
    return today.groupBy("category_description").agg(
        F.max(DAY).alias("updated_date"),
        F.count(F.lit(1)).alias("job_openings"),
        F.count("salary_max").alias("jobs_with_salary"),
        exact_median("salary_max").alias("median_max_salary"))


def report_measures(star: Star, job_skills: DataFrame, ranks: DataFrame, filters: dict[str, Sequence] | None = None,
                    skills: Sequence[str] | None = None) -> DataFrame:
    """The report's measures per category under its filters (see :func:`cross_filter`).

    Openings, salaried openings, median and range of salaries come from each category's
    latest remaining day; average salary and new adverts from all remaining rows; skill
    mentions (``job_skills``) and the highest salary rank (``ranks``, over all adverts)
    from the remaining jobs. The fact is reduced to one row per category and day in one pass."""
    kept = cross_filter(star, filters, skills)
    daily = kept.groupBy("category_key", DAY).agg(
        F.count(F.lit(1)).alias("job_openings"), F.count("salary_max").alias("jobs_with_salary"),
        exact_median("salary_max").alias("median_max_salary"), F.min("salary_min").alias("updated_min_salary"),
        F.max("salary_max").alias("updated_max_salary"), F.sum("salary_max").alias("paid"),
        F.count_if(F.col("ad_creation_date") == F.col(DAY)).alias("new"))
    latest = ["job_openings", "jobs_with_salary", "median_max_salary", "updated_min_salary", "updated_max_salary"]
    by_key = daily.groupBy("category_key").agg(
        F.max(F.struct(DAY, *latest)).alias("last"), F.sum("new").alias("new_job_ads"),
        F.try_divide(F.sum("paid").cast("double"), F.sum("jobs_with_salary")).alias("average_max_salary"))

    jobs = kept.select("job_key", F.coalesce("category_key", F.lit("")).alias("category")).distinct()
    mentions = job_skills.where(F.col("skill").isin(list(skills))) if skills else job_skills
    mentioned = mentions.join(jobs, "job_key").groupBy("category").agg(F.count(F.lit(1)).alias("jobs_mentioned"))
    best = ranks.groupBy("job_key").agg(F.max("pct_rank").alias("rank"))
    ranked = best.join(jobs, "job_key").groupBy("category").agg(F.max("rank").alias("max_salary_rank"))
    out = by_key.withColumn("category", F.coalesce("category_key", F.lit(""))).join(mentioned, "category", "left").join(ranked, "category", "left")
    return named(out, star.dim_category, "category_key").select(
        "category_description", F.col(f"last.{DAY}").alias("updated_date"), *(f"last.{c}" for c in latest), "average_max_salary", "new_job_ads",
        F.coalesce("jobs_mentioned", F.lit(0)).alias("jobs_mentioned"), "max_salary_rank")
