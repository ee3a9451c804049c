"""Column functions of the cleaned layer on hand-written values."""

import pytest
from pyspark.sql import functions as F

from advertlake.functions import parsing, skills
from advertlake.functions.keys import surrogate_key


def one(spark, value, col_fn, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col_fn(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,want", [
    ("{label=IT Jobs, tag=it}", "IT Jobs"),
    ("{label=Sales & Marketing, tag=s}", "Sales "),
    ("{tag=x}", ""),
    (None, None),
])
def test_category(spark, text, want):
    assert one(spark, text, parsing.parse_category) == want


@pytest.mark.parametrize("text,want", [
    ("{display_name=Acme, kind=company}", "Acme"),
    ("{display_name=Acme, a=1, b=2}", "Acme, a=1"),
    ("{kind=company, display_name=Acme}", ""),
    ("{kind=company}", ""),
])
def test_company(spark, text, want):
    assert one(spark, text, parsing.parse_company) == want


@pytest.mark.parametrize("text,want", [
    ("{area=[Australia, Victoria]}", ["Australia", " Victoria", "N/A", "N/A"]),
    ("{display_name=Remote}", ["", "N/A", "N/A", "N/A"]),
    (None, ["N/A", "N/A", "N/A", "N/A"]),
    ("{area=[A, B, C, D, E]}", ["A", " B", " C", " D"]),
])
def test_location(spark, text, want):
    df = spark.createDataFrame([(text,)], "v string")
    loc = parsing.parse_location("v")
    row = df.select(*[loc[k] for k in ["country", "state", "region", "city"]]).first()
    assert list(row) == want


@pytest.mark.parametrize("reply,want", [
    ("Result: Python | SQL | Spark", ["python", "sql", "spark"]),
    ("Found:\nC++ | C# | .NET", ["c++", "c#", ".net"]),
    ("Tools: Go | R | R", ["tools: go", "r", "r"]),
    ("Python | SQL", [""]),
    ("", [""]),
    ("Python|SQL|Spark", [""]),
    (None, None),
])
def test_skill_items(spark, reply, want):
    assert one(spark, reply, skills.skill_items) == want


@pytest.mark.parametrize("text,want", [
    ("2024-01-01T03:00:00Z", "2024-01-01 03:00:00"),
    ("2024-01-01 03:00:00", "2024-01-01 03:00:00"),
    ("yesterday", None),
    ("2024-02-30T03:00:00Z", None),
])
def test_created(spark, text, want):
    got = one(spark, text, parsing.parse_created)
    assert (str(got) if got is not None else None) == want


def test_url_id(spark):
    url = "https://jobs.example.com/d/101?a=b/c"
    assert one(spark, url, parsing.id_from_url) == "101"
    assert one(spark, "https://x.example/ad/7#frag", parsing.strip_url_query) == "https://x.example/ad/7#frag"


def test_keys_have_no_separator_and_null_propagates(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "c")], "x string, y string")
    keys = [r["k"] for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    assert keys[0] == keys[1] and keys[2] is None
