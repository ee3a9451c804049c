"""Job families on made-up titles."""

from advertlake.plans.families import job_families


def test_titles_join_the_most_common_title_they_contain(spark):
    titles = (["Data Engineer"] * 6 + ["DATA ENGINEER (Contract)", "Senior Data-Engineer II"] + ["Lead Data Engineer"] * 5
              + ["C++ Developer"] * 5 + ["Junior C++ Developer", "C Developer", "Data", "", None, "   "])
    adverts = spark.createDataFrame(list(enumerate(titles)), "id int, title string")
    got = {r["id"]: (r["job_family"], r["family_adverts"]) for r in job_families(adverts).collect()}
    want = [("data engineer", 13)] * 13 + [("c++ developer", 6)] * 6 + [("c developer", 1), ("data", 1)] + [("", 3)] * 3
    assert got == dict(enumerate(want))


def test_a_common_rank_names_no_family(spark):
    titles = ["Data Engineer"] * 5 + ["Senior Data Engineer"] * 9 + ["Lead Data Engineer"] * 6 + ["Senior Data Engineer (Remote)"]
    adverts = spark.createDataFrame(list(enumerate(titles)), "id int, title string")
    assert {tuple(r) for r in job_families(adverts).select("job_family", "family_adverts").collect()} == {("data engineer", 21)}


def test_no_adverts_no_families(spark):
    assert job_families(spark.createDataFrame([], "id int, title string")).count() == 0
