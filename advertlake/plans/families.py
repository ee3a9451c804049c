"""Job families: adverts whose titles word the same job differently.

"Senior Data Engineer", "DATA ENGINEER (Contract)" and "Data Engineer II" are one
family, "data engineer". No list of ranks or contract words is kept: a family
is named by a phrase that is itself the whole title of many adverts, and a title
belongs to the shortest such phrase that it contains, so that a rank in front of a name
never makes a family, however common it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths, in words, of the phrases that can name a family.
PHRASE_WORDS = (2, 3, 4)
#: A phrase names a family if at least this many adverts bear it as their whole title.
MIN_ADVERTS = 5


def title_words(title: Column) -> Column:
    """Lower-cased words of a title; signs as in ``c++``, ``c#`` and ``.net`` belong to the word."""
    return F.filter(F.split(F.lower(title), r"[^\p{L}\p{N}+#.]+"), lambda w: w != "")


def _phrases(words: Column) -> Column:
    """All runs of words that could name the title's family."""
    def runs(length: int) -> Column:
        starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(F.array())
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " "))
    return F.array_distinct(F.concat(*[runs(length) for length in PHRASE_WORDS]))


def title_families(titles: DataFrame, min_adverts: int = MIN_ADVERTS) -> DataFrame:
    """(wording, family) for every distinct wording in ``titles`` (one row per
    advert, column ``wording``). A wording that contains no family's name is a
    family of its own. Of names with equally many words the most common one counts,
    then the first in the alphabet."""
    counts = titles.groupBy("wording").agg(F.count(F.lit(1)).alias("adverts"))
    names = counts.where(F.col("adverts") >= min_adverts).select(F.col("wording").alias("phrase"), "adverts")
    parts = counts.select("wording", F.split("wording", " ").alias("words")) \
                  .select("wording", F.explode(_phrases(F.col("words"))).alias("phrase"))
    order = F.struct(F.size(F.split("phrase", " ")).alias("words"), (-F.col("adverts")).alias("rarity"), "phrase")
    chosen = parts.join(names, "phrase").groupBy("wording").agg(F.min(order)["phrase"].alias("family"))
    return counts.select("wording").join(chosen, "wording", "left") \
                 .select("wording", F.coalesce("family", "wording").alias("family"))


def job_families(adverts: DataFrame, min_adverts: int = MIN_ADVERTS) -> DataFrame:
    """(id, title, job_family, family_adverts) for every advert of ``adverts``
    (id, title; one row each). An advert without a title, or without a word in
    it, is in the family ``''``."""
    worded = adverts.select("id", "title", F.coalesce(F.array_join(title_words(F.col("title")), " "), F.lit("")).alias("wording"))
    families = title_families(worded, min_adverts)
    sizes = worded.groupBy("wording").agg(F.count(F.lit(1)).alias("n")).join(families, "wording") \
                  .groupBy("family").agg(F.sum("n").alias("family_adverts"))
    return worded.join(families.join(sizes, "family"), "wording") \
                 .select("id", "title", F.col("family").alias("job_family"), "family_adverts")


def skills_by_job_family(families: DataFrame, skills: DataFrame) -> DataFrame:
    """Per job family and skill, how many of the family's adverts ask for it
    and their share of the family. ``skills`` holds (id, skill)."""
    asked = skills.where(F.col("skill") != "").select("id", "skill").distinct()
    counted = families.join(asked, "id").groupBy("job_family", "skill", "family_adverts") \
                      .agg(F.count(F.lit(1)).alias("adverts"))
    return counted.select("job_family", "skill", "adverts", (F.col("adverts") / F.col("family_adverts")).alias("share"))
