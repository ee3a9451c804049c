"""Snapshots as they were: each day's rows with the title and text of that day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertlake.operators.relational import first_per_key

DAY = "extraction_date_day"


def listing_view_as_of_day(fact: DataFrame, silver: DataFrame, descriptions: DataFrame, with_text: bool = False) -> DataFrame:
    """Every fact row with the advert's title on that day and the description that was
    valid then: the latest one scraped on or before the day. A text stays valid until the
    next one, also over days without a sighting; a later text never fills an earlier day.
    ``with_text`` adds the text itself as ``full_description``.

    Sightings and texts are first reduced to one row per advert and day and laid into one
    order by time, in which each text is carried forward. A fact row then finds its day by an
    equality, so none is lost or multiplied, and texts are only joined if asked for."""
    titles = first_per_key(silver.select("id", F.to_date("extraction_time_utc").alias(DAY), "extraction_time_utc", "title"), ["id", DAY],
                           [("extraction_time_utc", True, True), ("title", False, True)]).select("id", DAY, "title")
    text = F.struct(F.col("extraction_time_utc").alias("described_at"), F.char_length("full_description").alias("description_chars"))
    texts = descriptions.groupBy("id", F.to_date("extraction_time_utc").alias(DAY)).agg(F.max(text).alias("text"))
    line = titles.select("*", F.lit(None).cast(texts.schema["text"].dataType).alias("text"), F.lit(True).alias("seen")).unionByName(
        texts.select("id", DAY, F.lit(None).cast("string").alias("title"), "text", F.lit(False).alias("seen")))
    # A window holds one advert's days; a text of the same day comes before the sighting.
    so_far = Window.partitionBy("id").orderBy(DAY, "seen").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = line.withColumn("text", F.last("text", ignorenulls=True).over(so_far)).where("seen").drop("seen")
    view = fact.join(valid, ["id", DAY], "left").select("job_key", "id", DAY, "title", "text.*", "salary_min", "salary_max")
    if not with_text:
        return view
    longest = F.struct(F.char_length("full_description"), "full_description")
    whole = descriptions.groupBy("id", F.col("extraction_time_utc").alias("described_at")).agg(F.max(longest)["full_description"].alias("full_description"))
    return view.join(whole, ["id", "described_at"], "left").select(*view.columns, "full_description")
