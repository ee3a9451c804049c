"""Star schema: dimensions, job-skill bridge and the daily snapshot fact.

Dimension keys are MD5 hashes of their attribute values, so the fact computes
its keys from its own columns and never joins a dimension to find them. The
fact keeps one row per cleaned listing row whose creation and extraction days
lie inside the calendar; the calendar test is a range predicate rather than a
join with the calendar table (same rows, no shuffle).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.functions.keys import date_key, surrogate_key
from advertlake.operators.relational import distinct_dimension, latest_per_key
from advertlake.plans import calendar as cal
from advertlake.schemas import FACT_COLUMNS


def dim_category(silver: DataFrame) -> DataFrame:
    """Distinct categories (NULL a row of its own) with their hash key."""
    return distinct_dimension(silver.select(F.col("category").alias("category_description")),
                              ["category_description"], "category_key",
                              surrogate_key("category_description"))


def dim_company(silver: DataFrame) -> DataFrame:
    """Distinct company names, case- and space-sensitive, with their hash key."""
    return distinct_dimension(silver, ["company"], "company_key", surrogate_key("company"))


def dim_contract_type(silver: DataFrame) -> DataFrame:
    """Observed (contract_type, contract_time) pairs with their hash key."""
    return distinct_dimension(silver, ["contract_type", "contract_time"], "contract_type_key",
                              surrogate_key("contract_type", "contract_time"))


def dim_location(silver: DataFrame) -> DataFrame:
    """Distinct four-level location paths (parts untrimmed) with their hash key."""
    cols = ["country", "state", "region", "city"]
    return distinct_dimension(silver, cols, "location_key", surrogate_key(*cols))


def dim_skill(skills: DataFrame) -> DataFrame:
    """Distinct exploded skills, the empty skill included, with their hash key."""
    return distinct_dimension(skills, ["skill"], "skill_key", surrogate_key("skill"))


def newest_titles(silver: DataFrame) -> DataFrame:
    """(id, title): each advert's title on its latest row (ties: smallest)."""
    return latest_per_key(silver.select("id", "extraction_time_utc", "title"), ["id"],
                          "extraction_time_utc", [("title", False, True)]).select("id", "title")


def dim_job_description(silver: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Each advert's newest title with its current full text.

    The newest title is picked first (an aggregation over the narrow
    (id, time, title) projection) and the long text is joined afterwards,
    so descriptions are shuffled once and never sorted.
    """
    joined = newest_titles(silver).join(descriptions.select("id", "job_description"), "id")
    return joined.select(surrogate_key("id").alias("job_description_key"), "title", "job_description")


def job_titles(silver: DataFrame, description_ids: DataFrame) -> DataFrame:
    """The description dimension without its text: (job_description_key,
    title) of adverts that have a description. Jobs that only need titles
    use this, so advert texts are never read or shuffled for them."""
    ids = description_ids.select("id").where(F.col("id").isNotNull()).distinct()
    kept = newest_titles(silver).join(ids, "id", "left_semi")
    return kept.select(surrogate_key("id").alias("job_description_key"), "title")


def bridge_job_skill(skills: DataFrame) -> DataFrame:
    """Distinct hashed (job, skill) pairs."""
    pairs = skills.select("id", "skill").distinct()
    return pairs.select(surrogate_key("id").alias("job_key"), surrogate_key("skill").alias("skill_key"))


def fact_rows(silver: DataFrame, start: dt.date = cal.CALENDAR_START,
              end: dt.date = cal.CALENDAR_END) -> DataFrame:
    """Fact rows of cleaned listing rows (no watermark)."""
    created_day = F.to_date("ad_creation_time_utc")
    extracted_day = F.to_date("extraction_time_utc")
    in_calendar = (created_day.between(F.lit(start), F.lit(end))
                   & extracted_day.between(F.lit(start), F.lit(end)))
    rows = silver.where(in_calendar)
    return rows.select(
        surrogate_key("id").alias("job_key"),
        "id",
        surrogate_key("category").alias("category_key"),
        surrogate_key("company").alias("company_key"),
        surrogate_key("country", "state", "region", "city").alias("location_key"),
        surrogate_key("contract_type", "contract_time").alias("contract_type_key"),
        surrogate_key("id").alias("job_description_key"),
        date_key(created_day).alias("ad_creation_date_key"),
        created_day.alias("ad_creation_date"),
        date_key(extracted_day).alias("extraction_date_key"),
        extracted_day.alias("extraction_date_day"),
        "salary_min", "salary_max",
    ).select(*FACT_COLUMNS)


def one_per_key(dim: DataFrame, key: str) -> DataFrame:
    """A dimension with one row per key, without the NULL key. Keys hash the
    joined attribute values, so two members can share one: the smaller stays,
    and a join on the key never repeats a fact row."""
    rest = [c for c in dim.columns if c != key]
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*rest)).alias("m")).select(key, "m.*")


class Star:
    """The star schema's tables, built from the cleaned layer or read from a
    warehouse. Members are DataFrames (lazy plans); a member given as a
    zero-argument function is built on first use, so a job that reads two
    tables of the star never plans the others."""

    MEMBERS = ("fact", "dim_category", "dim_company", "dim_contract_type", "dim_location", "dim_skill",
               "dim_job_description", "bridge_job_skill", "job_titles")

    def __init__(self, **members):
        unknown = set(members) - set(self.MEMBERS)
        if unknown:
            raise TypeError(f"unknown star members: {sorted(unknown)}")
        self._members = {k: v for k, v in members.items() if v is not None}

    def __getattr__(self, name: str) -> DataFrame:
        members = self.__dict__.get("_members", {})
        if name == "job_titles" and name not in members and "dim_job_description" in members:
            return self.dim_job_description.select("job_description_key", "title")
        if name not in members:
            raise AttributeError(name)
        value = members[name]
        if not isinstance(value, DataFrame):
            value = value()
            members[name] = value
        return value

    def with_fact(self, fact: DataFrame) -> Star:
        """The same star with other fact rows, such as those of some days."""
        return Star(**(self._members | {"fact": fact}))

    @classmethod
    def build(cls, silver_listings, silver_descriptions, silver_skills, description_ids=None) -> Star:
        """The star over the cleaned layer. Each argument is a DataFrame or a
        zero-argument function returning one. ``description_ids`` (any table
        with the ids that have a description, such as the raw descriptions)
        lets title-only jobs skip the texts."""
        def get(x):
            return x if isinstance(x, DataFrame) or x is None else x()

        ids = description_ids if description_ids is not None else silver_descriptions
        return cls(
            fact=lambda: fact_rows(get(silver_listings)),
            dim_category=lambda: dim_category(get(silver_listings)),
            dim_company=lambda: dim_company(get(silver_listings)),
            dim_contract_type=lambda: dim_contract_type(get(silver_listings)),
            dim_location=lambda: dim_location(get(silver_listings)),
            dim_skill=lambda: dim_skill(get(silver_skills)),
            dim_job_description=lambda: dim_job_description(get(silver_listings), get(silver_descriptions)),
            bridge_job_skill=lambda: bridge_job_skill(get(silver_skills)),
            job_titles=lambda: job_titles(get(silver_listings), get(ids)),
        )

    def dimensions(self) -> dict[str, tuple[DataFrame, str]]:
        """Dimension tables with their key column."""
        return {
            "category": (self.dim_category, "category_key"),
            "company": (self.dim_company, "company_key"),
            "contract_type": (self.dim_contract_type, "contract_type_key"),
            "location": (self.dim_location, "location_key"),
            "skill": (self.dim_skill, "skill_key"),
            "job_description": (self.job_titles, "job_description_key"),
        }
