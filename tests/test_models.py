"""The learned models against adverts that they did not learn from."""

import os

from pyspark.sql import functions as F

from advertlake import jobs
from advertlake.plans.models import train_skill_tagger


def test_salary_estimates_of_held_out_adverts(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    shown = jobs.latest_listing_per_job(spark, folder).where("salary_max > 0").select("id", "salary_max")
    error = F.abs(F.col("estimated_salary_max") / F.col("salary_max") - 1)
    row = jobs.salary_estimate_model(spark, folder).join(shown, "id").agg(F.percentile(error, 0.5), F.count("id")).first()
    assert row[1] > 20 and row[0] <= 0.25


def test_texts_meet_their_skills_before_they_are_cut_into_words(spark):
    texts = spark.createDataFrame([(str(i), "knows kafka well" if i < 6 else "knows little") for i in range(12)], "id string, text string")
    skills = spark.createDataFrame([(str(i), "kafka") for i in range(6)] * 2 + [("7", "")], "id string, skill string")
    rules = train_skill_tagger(texts, skills)
    assert sorted(tuple(r) for r in rules.collect()) == [("kafka", "kafka", 6, 1.0), ("well", "kafka", 6, 1.0)]
    plan = rules._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(array_distinct") < plan.index("Join Inner, (id#")
