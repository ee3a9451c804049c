"""Extracted skills against the standard vocabulary: spellings, gaps and trust.

The extractor writes skills as it likes. A misspelling is found by the deletion
neighbourhood: two words one edit apart share a form when one character is left out of
either, so they meet in an equality join, and no skill is compared with every term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertlake.plans.enrich import vocabulary_mentions

#: Shorter skills are too easily one edit from another.
MIN_LENGTH = 5


def plain(text: Column) -> Column:
    """Lower-cased, without surrounding white space."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def spellings(terms: DataFrame) -> DataFrame:
    """(spelling, standard_skill): each term, and each skill's own name."""
    rows = terms.where(F.col("skill").isNotNull())
    listed = rows.select(F.explode(F.array("term", "skill")).alias("spelling"), F.col("skill").alias("standard_skill"))
    return listed.select(plain(F.col("spelling")).alias("spelling"), "standard_skill").where("spelling != ''").distinct()


def _shortened(text: Column) -> Column:
    """The text itself and every form with one character left out."""
    return F.array_distinct(F.concat(F.array(text), F.transform(
        F.sequence(F.lit(1), F.char_length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))))


def one_edit_apart(a: Column, b: Column) -> Column:
    """One character added, left out or replaced, or two neighbours swapped."""
    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.char_length(a)))
    neighbours = F.when(F.char_length(a) > 1, F.sequence(F.lit(1), F.char_length(a) - 1)).otherwise(F.array())
    return (F.levenshtein(a, b) == 1) | ((F.levenshtein(a, b) == 2) & F.exists(neighbours, lambda i: swapped(i) == b))


def nearest_standard(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(text, standard_skill, edits) of each distinct ``text`` that equals a spelling
    or is one edit from it; of several skills the smallest by code point."""
    known = spellings(terms)
    exact = texts.join(known, F.col("text") == F.col("spelling")).select("text", "standard_skill", F.lit(0).alias("edits"))
    long = texts.where(F.char_length("text") >= MIN_LENGTH).select("text", F.explode(_shortened(F.col("text"))).alias("form"))
    near = long.join(known.select("*", F.explode(_shortened(F.col("spelling"))).alias("form")), "form") \
               .where(one_edit_apart(F.col("text"), F.col("spelling"))).select("text", "standard_skill", F.lit(1).alias("edits"))
    best = exact.unionByName(near).groupBy("text").agg(F.min(F.struct("edits", "standard_skill")).alias("best"))
    return best.select("text", "best.standard_skill", "best.edits")


def standard_skill_names(skills: DataFrame, terms: DataFrame) -> DataFrame:
    """(skill, adverts, standard_skill, edits) for every extracted skill. Where the whole
    skill fits nothing and holds a preamble (``tools: python``), what follows the last
    colon is looked up."""
    found = skills.where(F.col("skill") != "").groupBy("skill").agg(F.count_distinct("id").alias("adverts"))
    tail = F.when(F.col("skill").contains(": "), plain(F.substring_index("skill", ": ", -1)))
    tried = found.withColumn("whole", plain(F.col("skill"))).withColumn("tail", tail)
    texts = tried.select(F.explode(F.array("whole", "tail")).alias("text")).where("text != ''").distinct()
    nearest = nearest_standard(texts, terms)
    whole, rest = (nearest.select(F.col("text").alias(name), F.struct("standard_skill", "edits").alias(f"by_{name}")) for name in ("whole", "tail"))
    return tried.join(whole, "whole", "left").join(rest, "tail", "left").withColumn("best", F.coalesce("by_whole", "by_tail")) \
                .select("skill", "adverts", "best.standard_skill", "best.edits")


def skill_reply_audit(texts: DataFrame, skills: DataFrame, terms: DataFrame) -> DataFrame:
    """(skill, in_both, only_in_reply, only_in_text): adverts by where a vocabulary skill is
    named. Counted are adverts with a text (``texts``: id, text) and a usable reply
    (``skills``: id, skill)."""
    replied = skills.where(F.col("skill") != "")
    audited = texts.where(F.col("text") != "").select("id").join(replied, "id", "left_semi").distinct()
    in_text = vocabulary_mentions(texts.join(audited, "id", "left_semi"), terms)
    in_reply = replied.join(audited, "id", "left_semi").select("id", plain(F.col("skill")).alias("spelling")).join(spellings(terms), "spelling") \
                      .select("id", F.col("standard_skill").alias("skill"))
    named = in_text.select("id", "skill", F.lit(1).alias("where")).unionByName(in_reply.select("id", "skill", F.lit(2).alias("where")))
    each = named.groupBy("skill", "id").agg(F.bit_or("where").alias("where"))
    return each.groupBy("skill").agg(F.count_if(F.col("where") == 3).alias("in_both"), F.count_if(F.col("where") == 2).alias("only_in_reply"),
                                     F.count_if(F.col("where") == 1).alias("only_in_text"))


def missing_skills(listings: DataFrame, skills: DataFrame, texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, skill) for listed adverts without a usable reply, from their own text."""
    lacking = listings.select("id").join(skills.where(F.col("skill") != ""), "id", "left_anti").distinct()
    found = vocabulary_mentions(texts.where(F.col("text") != "").join(lacking, "id", "left_semi"), terms)
    return found.select("id", F.lower("skill").alias("skill")).distinct()


def with_filled_skills(skills: DataFrame, filled: DataFrame) -> DataFrame:
    """The cleaned skills after filling: an advert's empty row gives way to what its
    text names. Applied again, it changes nothing."""
    kept = skills.join(filled.select("id").distinct(), "id", "left_anti")
    return kept.unionByName(filled)
