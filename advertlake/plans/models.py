"""Learned models over the listing history, trained and applied with Spark ML.

* Salary estimate: a ridge regression of log advertised maximum salary on
  the normalised title, category, state, contract fields and the
  advert's skills, for adverts that show no salary. Held-out adverts (those
  whose id hash ends in 0 or 1) are never trained on and are estimated too,
  so the estimate's accuracy can be read off the output.
* Skill tagger: learns, from past extractor replies, which words of a
  description announce a skill (the share of descriptions holding the word
  whose reply lists the skill), and tags new descriptions with every skill
  one of their words announces. All counting is joins and aggregations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertlake.functions.parsing import normalise_title, parse_category, parse_location
from advertlake.plans.enrich import TERM_START, text_pieces

CATEGORICAL = ["title_norm", "category", "state", "contract_type", "contract_time"]
MISSING = "(none)"


def held_out(id_col: Column) -> Column:
    """Adverts kept out of training: MD5 hex of the id ends in 0 or 1."""
    return F.substring(F.md5(id_col), -1, 1).isin("0", "1")


def salary_features(current: DataFrame, skills: DataFrame) -> DataFrame:
    """One row per advert of ``current`` (latest raw listing rows) with the
    model's inputs; ``skills`` holds (id, skill) rows of the cleaned layer."""
    loc = parse_location("location")
    base = current.select(
        "id", "salary_max", "salary_is_predicted",
        normalise_title(F.col("title")).alias("title_norm"),
        F.coalesce(parse_category("category"), F.lit("")).alias("category"),
        loc["state"].alias("state"),
        F.coalesce("contract_type", F.lit("N/A")).alias("contract_type"),
        F.coalesce("contract_time", F.lit("N/A")).alias("contract_time"))
    per_id = skills.where(F.col("skill") != "").groupBy("id").agg(F.collect_set("skill").alias("skills"))
    # Feature values name vector attributes, which may not be empty.
    named = [F.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit(MISSING)).otherwise(F.col(c)).alias(c)
             for c in CATEGORICAL]
    out = (base.join(per_id, "id", "left")
               .withColumn("skills", F.coalesce("skills", F.array().cast("array<string>"))))
    return out.select("id", "salary_max", "salary_is_predicted", *named, "skills")


def salary_estimates(current: DataFrame, skills: DataFrame, reg: float = 0.1) -> DataFrame:
    """(id, estimated_salary_max) for adverts with no salary (NULL or 0) and
    for held-out labelled adverts."""
    rows = salary_features(current, skills)
    labelled = (F.col("salary_max") > 0) & (F.col("salary_is_predicted") == "0")
    train = rows.where(labelled & ~held_out(F.col("id"))).withColumn("label", F.log(F.col("salary_max")))
    # Hashed to a fixed width: no list of titles or skills grows on the driver.
    stages = [FeatureHasher(inputCols=CATEGORICAL, outputCol="attributes_v", numFeatures=1 << 15),
              HashingTF(inputCol="skills", outputCol="skills_v", binary=True, numFeatures=1 << 13),
              VectorAssembler(inputCols=["attributes_v", "skills_v"], outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0)]
    model = Pipeline(stages=stages).fit(train)
    wanted = rows.where(F.col("salary_max").isNull() | (F.col("salary_max") == 0)
                        | (labelled & held_out(F.col("id"))))
    return model.transform(wanted).select("id", F.exp("prediction").alias("estimated_salary_max"))


# ---------------------------------------------------------------------------
# Skill tagger


def description_words(texts: DataFrame) -> DataFrame:
    """Distinct (id, word) of each text: runs of letters, digits, + # .
    (lower-cased), the units skill names are written in. Other columns stay."""
    others = [c for c in texts.columns if c != "text"]
    pieces = texts.select(*others, text_pieces(F.lower("text")).alias("p"))
    return pieces.select(*others, F.explode(F.array_distinct(F.filter("p", lambda w: w.rlike(TERM_START)))).alias("word"))


def train_skill_tagger(texts: DataFrame, skills: DataFrame, min_docs: int = 5,
                       min_precision: float = 0.8) -> DataFrame:
    """Rules (word, skill, docs, precision): among training descriptions
    holding ``word`` (at least ``min_docs``), the share whose reply lists
    ``skill`` is ``precision`` (at least ``min_precision``)."""
    words = description_words(texts)
    labels = skills.where(F.col("skill") != "").groupBy("id").agg(F.collect_set("skill").alias("skills"))
    doc_freq = words.groupBy("word").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= min_docs)
    # Texts meet their skills before they are cut into words, so no table of words is sorted by advert.
    labelled = description_words(texts.join(labels, "id")).select("word", F.explode("skills").alias("skill"))
    together = labelled.groupBy("word", "skill").agg(F.count(F.lit(1)).alias("both"))
    rules = together.join(doc_freq, "word").withColumn("precision", F.col("both") / F.col("docs"))
    return rules.where(F.col("precision") >= min_precision).select("word", "skill", "docs", "precision")


def tag_skills(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """(id, skill) for every skill announced by a word of the text."""
    return description_words(texts).join(rules.select("word", "skill"), "word").select("id", "skill").distinct()


def skill_tagger_evaluation(texts: DataFrame, skills: DataFrame) -> DataFrame:
    """Train on adverts outside the held-out set, tag the held-out ones and
    compare with their extractor replies: per held-out advert the tagged and
    the extracted skills (sorted, joined by `` | ``) and the counts of
    agreeing, extra and missed skills."""
    train_ids = texts.where(~held_out(F.col("id"))).select("id")
    rules = train_skill_tagger(texts.join(train_ids, "id", "left_semi"), skills.join(train_ids, "id", "left_semi"))
    test = texts.where(held_out(F.col("id")))
    tagged = tag_skills(test, rules).groupBy("id").agg(F.collect_set("skill").alias("tagged"))
    actual = skills.where(F.col("skill") != "").join(test.select("id"), "id", "left_semi") \
                   .groupBy("id").agg(F.collect_set("skill").alias("extracted"))
    empty = F.array().cast("array<string>")
    both = test.select("id").join(tagged, "id", "left").join(actual, "id", "left").select(
        "id", F.array_sort(F.coalesce("tagged", empty)).alias("t"), F.array_sort(F.coalesce("extracted", empty)).alias("e"))
    return both.select(
        "id", F.array_join("t", " | ").alias("tagged_skills"), F.array_join("e", " | ").alias("extracted_skills"),
        F.size(F.array_intersect("t", "e")).cast("long").alias("agreeing"),
        F.size(F.array_except("t", "e")).cast("long").alias("extra"),
        F.size(F.array_except("e", "t")).cast("long").alias("missed"))
