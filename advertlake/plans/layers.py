"""Raw (bronze) and cleaned (silver) layers.

Bronze keeps the staged batches as they came: listings accumulate one batch
per day, descriptions and skill replies are folded into one current row per
advert. Silver parses the listings' text fields into typed, defaulted
columns, renames the description text and explodes skill replies.

Each builder takes the new rows and, optionally, the table's existing rows and
returns the rows of the new table state (the caller writes them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.functions import parsing, skills
from advertlake.operators.incremental import after_watermark, from_watermark, unseen_rows
from advertlake.operators.relational import latest_per_key
from advertlake.schemas import SILVER_LISTING_COLUMNS


def extraction_day(df: DataFrame, col: str = "extraction_time_utc", name: str = "extraction_day") -> DataFrame:
    """Adds the UTC day of the extraction time (the partition column of the
    day-partitioned layers)."""
    return df.withColumn(name, F.to_date(F.col(col)))


# ---------------------------------------------------------------------------
# Bronze


def fold_latest(rows: DataFrame, value_col: str) -> DataFrame:
    """One row per advert: the latest extraction time wins; exact repeats collapse; a
    tie between different values keeps the longest (then smallest) value."""
    ranked = rows.withColumn("__len", F.length(value_col))
    out = latest_per_key(ranked, ["id"], "extraction_time_utc",
                         [("__len", True, True), (value_col, False, True)])
    return out.drop("__len")


def bronze_descriptions(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One current raw description per advert: staged batches of the target's
    latest day or later are merged by id, the newer extraction time winning."""
    cols = ["id", "full_description", "extraction_time_utc"]
    staged = from_watermark(staged.select(*cols), existing, "extraction_time_utc")
    combined = staged if existing is None else existing.select(*cols).unionByName(staged)
    return fold_latest(combined, "full_description")


def bronze_skills(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One current raw skill reply per advert, merged like descriptions."""
    cols = ["id", "skill", "extraction_time_utc"]
    staged = from_watermark(staged.select(*cols), existing, "extraction_time_utc")
    combined = staged if existing is None else existing.select(*cols).unionByName(staged)
    return fold_latest(combined, "skill")


# ---------------------------------------------------------------------------
# Silver


def parse_listings(bronze: DataFrame) -> DataFrame:
    """Typed, flattened, defaulted listing rows, one per raw row."""
    loc = parsing.parse_location("location")
    return bronze.select(
        "id", "title",
        parsing.parse_category("category").alias("category"),
        parsing.parse_company("company").alias("company"),
        loc["country"].alias("country"), loc["state"].alias("state"),
        loc["region"].alias("region"), loc["city"].alias("city"),
        parsing.parse_created("created").alias("ad_creation_time_utc"),
        "salary_is_predicted",
        parsing.fill_defaults("contract_type").alias("contract_type"),
        parsing.fill_defaults("contract_time").alias("contract_time"),
        "salary_min", "salary_max", "description", "extraction_time_utc",
    )


def silver_listings(bronze: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Silver rows to add: raw rows of days after the silver table's latest day,
    parsed. The row count is unchanged by parsing."""
    new_rows = after_watermark(bronze, existing, "extraction_time_utc")
    return parse_listings(new_rows).select(*SILVER_LISTING_COLUMNS)


def silver_descriptions(bronze: DataFrame) -> DataFrame:
    """Current full text per advert under the cleaned name; rebuilt from all of
    bronze on every run. Bronze already holds one row per id (the newest), so
    this is a projection: the texts are not shuffled again."""
    return bronze.select("id", F.col("full_description").alias("job_description"))


def explode_replies(replies: DataFrame, min_items: int = 3) -> DataFrame:
    """One lower-cased skill row per listed item of each reply (id, skill)."""
    return replies.select("id", F.explode(skills.skill_items("skill", min_items)).alias("skill"))


def silver_skills(bronze: DataFrame, existing: DataFrame | None = None, min_items: int = 3) -> DataFrame:
    """Skill rows to append: each raw reply of an id not yet exploded. A revised
    reply of an id already exploded never changes its rows. Exploded ids are left
    out first, so a daily load only groups the replies of new adverts."""
    replies = bronze.select("id", "skill", "extraction_time_utc")
    if existing is not None:
        replies = unseen_rows(replies, existing, "id")
    return explode_replies(fold_latest(replies, "skill"), min_items)
