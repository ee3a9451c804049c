"""Vocabulary skill extraction against a direct search for each term.

Descriptions and terms are made up for the tests."""

from pyspark.sql import functions as F

from advertlake.plans import enrich
from advertlake.plans.enrich import vocabulary_replies

TERMS = [("python", "Python"), ("Python ", "Python"), ("c++", "C++"), (".net", ".NET"), ("r", "R"),
         ("apache spark", "Spark"), ("spark", "Spark"), ("power bi", "Power BI"), ("bi", "BI"), ("k8s", "Kubernetes")]
TEXTS = [
    ("1", "We use Python, C++ and .NET daily."),
    ("2", "Rust and Ruby; no R here? Actually R, yes."),
    ("3", "APACHE SPARK pipelines and Power BI dashboards"),
    ("4", "python3 and c+++ and x.net and sparkling"),
    ("5", "Ünïcode: k8s—k8s"),
    ("6", ""),
    ("7", "apache  spark (two spaces)"),
]


def brute(text, terms):
    text = text.lower()

    def ok(c):
        return c is None or not (c.isalpha() or c.isdigit() or c in "+#.")
    found = set()
    for term, skill in terms:
        term = term.strip().lower()
        start = text.find(term)
        while start >= 0:
            end = start + len(term)
            if ok(text[start - 1] if start else None) and ok(text[end] if end < len(text) else None):
                found.add(skill)
                break
            start = text.find(term, start + 1)
    return " | ".join(sorted(found))


def test_vocabulary_matches_direct_search(spark):
    texts = spark.createDataFrame(TEXTS, "id string, text string")
    terms = spark.createDataFrame(TERMS, "term string, skill string")
    got = {r["id"]: r["skill"] for r in vocabulary_replies(texts, terms).collect()}
    want = {i: brute(t, TERMS) for i, t in TEXTS}
    assert got == want
    assert got["4"] == ""
    assert got["7"] == "Spark"


def test_ngrams_are_only_made_where_a_term_may_start(spark):
    texts = spark.createDataFrame([("1", "(power) we use power bi, and power tools"), ("2", ""), ("3", None), ("4", "bi")], "id string, text string")
    terms = spark.createDataFrame([("power bi", "Power BI"), ("(we", "none")], "term string, skill string")
    pieces = texts.select(F.col("id").alias("__id"), enrich.text_pieces(F.col("text")).alias("__p"))
    stretches = enrich.term_stretches(pieces, terms, 2).select("__id", F.array_join("__p", "")).collect()
    assert sorted(map(tuple, stretches)) == [("1", "power bi"), ("1", "power tools"), ("1", "power) we")]


def test_a_vocabulary_too_large_for_every_task_finds_the_same(spark, monkeypatch):
    texts = spark.createDataFrame([*TEXTS, TEXTS[2], ("8", None), (None, "spark")], "id string, text string")
    terms = spark.createDataFrame([*TERMS, (None, "none"), ("(r", "none"), ("actually r", "Yes")], "term string, skill string")
    held = sorted(map(str, vocabulary_replies(texts, terms).collect()))
    monkeypatch.setattr(enrich, "BROADCAST_TERMS_LIMIT", 0)
    assert sorted(map(str, vocabulary_replies(texts, terms).collect())) == held
    assert any("Yes" in row for row in held)
