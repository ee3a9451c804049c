"""Full builds from a folder of raw tables.

A full build is the first load of every layer as one lazy plan: raw history
as given, the cleaned layer parsed from it, the star schema from that. The
analyses then read the star; Catalyst prunes each branch to the columns it
needs, so e.g. the company dimension scans one column of the listings.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from advertlake.plans import layers
from advertlake.plans.star import Star
from advertlake.sources.tables import read_table


class Raw:
    """Raw history tables of a folder: listing batches, descriptions and skill
    replies, each read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Raw:
        return cls(spark, folder)

    @cached_property
    def listings(self) -> DataFrame:
        return read_table(self.spark, self.folder, "listing_snapshots")

    @cached_property
    def descriptions(self) -> DataFrame:
        return read_table(self.spark, self.folder, "description_scrapes")

    @cached_property
    def replies(self) -> DataFrame:
        return read_table(self.spark, self.folder, "skill_replies")


class Silver:
    """The cleaned layer over raw history, each table planned on first use."""

    def __init__(self, raw: Raw):
        self.raw = raw

    @classmethod
    def from_raw(cls, raw: Raw) -> Silver:
        return cls(raw)

    @cached_property
    def listings(self) -> DataFrame:
        return layers.silver_listings(self.raw.listings)

    @cached_property
    def descriptions(self) -> DataFrame:
        return layers.silver_descriptions(layers.bronze_descriptions(self.raw.descriptions))

    @cached_property
    def skills(self) -> DataFrame:
        return layers.silver_skills(layers.bronze_skills(self.raw.replies))


def star_from_folder(spark: SparkSession, folder: str) -> Star:
    raw = Raw.read(spark, folder)
    s = Silver.from_raw(raw)
    return Star.build(lambda: s.listings, lambda: s.descriptions, lambda: s.skills,
                      description_ids=lambda: raw.descriptions.select("id"))
