"""Stored day summaries, the text index, day checksums and search replies on rows built here."""

import datetime as dt
import json
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from advertlake.plans import periods, search
from advertlake.plans.comparison import compare_tables
from advertlake.plans.vocabulary import missing_skills, skill_reply_audit, standard_skill_names, with_filled_skills
from advertlake.sources.pages import clean_listings, reply_fields
from advertlake.sources.tables import Warehouse


def day(n):
    return dt.date(2024, 5, n)


def test_day_summaries_grow_by_day_and_answer_any_stretch(spark, scratch_dir):
    rng = random.Random(3)
    rows = [(f"job{rng.randrange(9000)}", f"c{rng.randrange(300)}" if rng.random() < 0.9 else None, rng.choice("ab"), day(rng.randrange(1, 20)),
             rng.choice([None, 0, rng.randrange(1, 90_000)])) for _ in range(30_000)]
    fact = spark.createDataFrame(rows, "job_key string, company_key string, category_key string, extraction_date_day date, salary_max int")
    wh = Warehouse(spark, scratch_dir)
    periods.add_new_days(wh, fact.where(F.col("extraction_date_day") < day(15)))
    old = spark.read.parquet(f"{scratch_dir}/{periods.SUMMARIES}").select(F.input_file_name()).distinct().collect()
    summaries = periods.add_new_days(wh, fact)
    assert {r[0] for r in old} <= {r[0] for r in summaries.select(F.input_file_name()).distinct().collect()}
    names = spark.createDataFrame([("a", "A"), ("b", "B")], "category_key string, category_description string")
    stretches = [(day(1), day(19)), (day(3), day(3)), (day(14), day(16)), (day(25), day(28))]
    got = {(r["first_day"], r["last_day"], r["category_description"]): r for r in periods.market_by_period(summaries, names, stretches).collect()}
    assert len(got) == 6
    for (first, last, name), r in got.items():
        kept = [x for x in rows if first <= x[3] <= last and x[2] == name.lower()]
        jobs, companies, paid = {x[0] for x in kept}, {x[1] for x in kept} - {None}, sorted(x[4] for x in kept if x[4])
        assert r["snapshot_rows"] == len(kept)
        assert abs(r["adverts"] - len(jobs)) <= 0.05 * len(jobs) and abs(r["companies"] - len(companies)) <= 0.05 * len(companies)
        assert abs(paid.index(r["median_salary_max"]) - len(paid) / 2) <= 0.02 * len(paid) + 1


def test_search_takes_in_new_and_revised_texts(spark, scratch_dir):
    first = [("a", "Kafka kafka and AWS"), ("b", "pipelines on aws"), ("c", ""), ("d", None), ("e", "Café Österreich, data")]
    later = [("a", "nothing left of it"), ("c", "KAFKA pipelines"), ("f", "kafka, " * 5), ("b", "pipelines on aws"), ("e", "Café Österreich, data")]
    wh, schema = Warehouse(spark, scratch_dir), "id string, text string"
    search.index_texts(wh, spark.createDataFrame(first, schema))
    search.index_texts(wh, spark.createDataFrame(later, schema))
    assert wh.read(search.INDEXED).where("batch = 1").count() == 3
    texts = {i: [w.lower() for w in re.findall(r"[^\W_]+", t or "")] for i, t in {**dict(first), **dict(later)}.items() if t}

    def score(words, i):
        mean, total = sum(map(len, texts.values())) / len(texts), 0
        for w in words:
            n, f = sum(w in t for t in texts.values()), texts[i].count(w)
            total += math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(texts[i]) / mean))
        return round(total, 6)

    ids = spark.createDataFrame([(i,) for i in "abcdf"], "id string")
    for words in (["kafka", "AWS"], ["österreich"], ["missing"]):
        want = sorted(((-score([w.lower() for w in words], i), i) for i in texts if i in "abcdf"))
        got = search.ranked_search(wh, words, ids, most=2).orderBy("rank").collect()
        assert [(r["rank"], r["id"], r["score"]) for r in got] == [(k + 1, i, -s) for k, (s, i) in enumerate(w for w in want if w[0] < 0)][:2]


def test_texts_are_counted_one_by_one(spark, scratch_dir):
    texts = [("a", ["x", "y", "x", "x"]), ("b", []), ("c", ["z"]), ("d", ["y", "x", "y"])]
    got = search.word_counts(spark.createDataFrame(texts, "id string, words array<string>"), "words")
    assert Counter(map(tuple, got.collect())) == Counter((i, w, n) for i, words in texts for w, n in Counter(words).items())
    assert "Aggregate" not in got._jdf.queryExecution().executedPlan().toString()


def test_tables_compare_like_multisets(spark):
    rng = random.Random(7)
    schema = "id string, v int, at timestamp"
    for _ in range(3):
        rows = [(rng.choice("abc"), rng.choice([None, 1, 2]), dt.datetime(2024, 5, rng.randrange(1, 6), 12)) for _ in range(60)]
        other = [r for r in rows if rng.random() < 0.97] + rng.sample(rows, 2) + [("z", None, None)]
        a, b = Counter(rows), Counter(other)
        want = {}
        for d in {r[2] and r[2].date() for r in rows + other}:
            of_day = [Counter({r: n for r, n in c.items() if (r[2] and r[2].date()) == d}) for c in (a, b)]
            counts = tuple(c.total() for c in (*of_day, of_day[0] - of_day[1], of_day[1] - of_day[0]))
            want |= {d: counts} if counts[2] or counts[3] else {}
        got = compare_tables(spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema), "at").collect()
        assert {r[0]: tuple(r)[1:] for r in got} == want
    # A value that moves to another column changes the row, though hashes skip NULLs.
    a, b = (spark.createDataFrame([r], "x int, y int, at timestamp") for r in ((1, None, None), (None, 1, None)))
    assert [tuple(r) for r in compare_tables(a, b, "at").collect()] == [(None, 1, 1, 1, 1)]
    assert compare_tables(a, a, "at").count() == 0


def pages(spark, *bodies):
    """Made-up replies, one page each: (search, page number, day, body)."""
    rows = [(i, s, n, dt.datetime(2024, 5, d, 8), b if isinstance(b, str) else json.dumps(b)) for i, (s, n, d, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, search_id long, page_no int, requested_at timestamp, body string")


def test_reply_fields_tell_changes_from_day_to_day(spark):
    got = reply_fields(pages(
        spark, (1, 1, 1, {"results": [{"id": "1", "pay": 5, "company": {"name": "A"}}, {"id": "2", "pay": None, "tags": []}, "no advert"]}), (1, 2, 1, "{cut"),
        (2, 1, 2, {"results": []}), (3, 1, 4, {"results": [{"id": 3, "pay": None, "company": None, "Id": True}]}))).collect()
    assert sorted(tuple(r)[1:] for r in got if r["day"] == day(1)) == [
        ("company", 1, "object", "new"), ("company.name", 1, "string", "new"), ("id", 2, "string", "new"), ("pay", 2, "number", "new"), ("tags", 1, "array", "new")]
    assert sorted(tuple(r)[1:] for r in got if r["day"] == day(4)) == [
        ("Id", 1, "boolean", "new"), ("company", 1, "", "retyped"), ("company.name", 0, None, "vanished"), ("id", 1, "number", "retyped"),
        ("pay", 1, "", "retyped"), ("tags", 0, None, "vanished")]
    assert len(got) == 11


def test_listings_keep_exact_names(spark):
    advert = {"id": "7", "title": " T ", "category": {"label": "Sales & Marketing"}, "company": {"display_name": "A, B & Co"}, "created": "2024-05-01T10:00:00Z",
              "location": {"area": ["UK", "London", None, "Soho, W1", "deep"]}, "contract_time": "", "salary_min": 10.9, "salary_max": 1e12}
    a, b = clean_listings(pages(spark, (1, 1, 2, {"results": [advert, {"id": "8"}]}), (1, 2, 2, {"results": []}), (1, 3, 2, {"results": [advert]}))).orderBy("id").collect()
    assert tuple(a) == ("7", " T ", "Sales & Marketing", "A, B & Co", "UK", "London", "N/A", "Soho, W1", dt.datetime(2024, 5, 1, 10), "N/A", "", 10, None, dt.datetime(2024, 5, 2, 8))
    assert tuple(b)[:9] == ("8", None, None, None, "N/A", "N/A", "N/A", "N/A", None)


def test_skills_find_their_standard_names(spark):
    terms = spark.createDataFrame([("Python ", "Python", "x"), ("apache spark", "Spark", "x"), ("golang", "Go", None)], "term string, skill string, family string")
    skills = ["python", "pyhton", "pythn", "pythons", "pytkon", "pyt", "og", "tools: python", "tools: pythom", "x: y: apache  spark", "", "sparc", "rust", "gp", "pytohn: golang"]
    rows = spark.createDataFrame([(str(i), s) for i, s in enumerate(skills)], "id string, skill string")
    got = {r["skill"]: (r["standard_skill"], r["edits"]) for r in standard_skill_names(rows, terms).collect()}
    none = (None, None)
    assert got == {"python": ("Python", 0), "pyhton": ("Python", 1), "pythn": ("Python", 1), "pythons": ("Python", 1), "pytkon": ("Python", 1), "pyt": none, "og": none,
                   "tools: python": ("Python", 0), "tools: pythom": ("Python", 1), "x: y: apache  spark": ("Spark", 1), "sparc": ("Spark", 1), "rust": none, "gp": none,
                   "pytohn: golang": ("Go", 0)}


def test_texts_fill_and_audit_replies(spark):
    terms = spark.createDataFrame([("python", "Python", "x"), ("spark", "Spark", "x")], "term string, skill string, family string")
    texts = spark.createDataFrame([("1", "python, spark"), ("2", "python"), ("3", "spark"), ("4", ""), ("5", "java")], "id string, text string")
    skills = spark.createDataFrame([("1", "python"), ("1", " SPARK"), ("2", "spark"), ("3", ""), ("4", "python")], "id string, skill string")
    assert {tuple(r) for r in skill_reply_audit(texts, skills, terms).collect()} == {("Python", 1, 0, 1), ("Spark", 1, 1, 0)}
    filled = missing_skills(texts.select("id"), skills, texts, terms)
    assert {tuple(r) for r in filled.collect()} == {("3", "spark")}
    after = with_filled_skills(skills, filled)
    assert sorted(map(tuple, after.collect())) == [("1", " SPARK"), ("1", "python"), ("2", "spark"), ("3", "spark"), ("4", "python")]
    assert missing_skills(texts.select("id"), after, texts, terms).count() == 0


def test_only_fingerprints_of_changed_rows_are_sent(spark):
    schema = "id string, text string, at timestamp"
    changed = compare_tables(*[spark.createDataFrame([("a", text, dt.datetime(2024, 1, 1))], schema) for text in ("long", "longer")], "at")
    assert [tuple(r) for r in changed.collect()] == [(dt.date(2024, 1, 1), 1, 1, 1, 1)]
    counts = [line for line in changed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "sum(__sign" in line]
    assert counts and not any("text#" in line for line in counts)
