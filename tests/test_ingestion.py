"""Staging from search pages and advert pages, on pages built here.

All page bodies, HTML and advert ids below are made up for the tests."""

import datetime as dt
import json

from advertlake.plans import layers
from advertlake.sources.html import body_text
from advertlake.sources.pages import stage_listings

T0 = dt.datetime(2024, 9, 1, 14, 0, 0)


def advert(i, **extra):
    a = {"__class__": "job.listing", "id": str(i), "title": f"Data Engineer {i}", "created": "2024-08-30T01:02:03Z",
         "salary_min": 1000.9, "salary_max": -5.7,
         "location": {"area": ["Vestria", "North"], "display_name": "North", "__class__": "location"},
         "company": {"display_name": "Smith, Jones & Co", "__class__": "company"},
         "category": {"label": "IT & Data", "tag": "it", "__class__": "category"}, "unknown_field": 1}
    a.update(extra)
    return a


def page(pid, search, no, minutes, results):
    body = results if isinstance(results, str) else json.dumps({"count": 9, "results": results})
    return (pid, search, "data engineer", None, no, T0 + dt.timedelta(minutes=minutes), body)


PAGES = [
    page(1, 10, 1, 0, [advert(1), advert(2)]),
    page(2, 10, 2, 1, []),                      # ends search 10
    page(3, 10, 2, 5, [advert(99)]),            # same page number, higher page_id: ignored
    page(4, 10, 3, 2, [advert(98)]),            # after the end: ignored
    page(5, 11, 1, 3, '{"exception": "TIMEOUT"}'),
    page(6, 11, 2, 4, '{"count": 3, "results": [{"id": "5"'),   # truncated
    page(7, 11, 3, 6, [advert(3, location=None), advert(3, location=None)]),
]
SCHEMA = ("page_id bigint, search_id bigint, search_phrase string, search_where string, page_no int, "
          "requested_at timestamp, body string")


def test_stage_listings_rules(spark):
    staged = stage_listings(spark.createDataFrame(PAGES, SCHEMA))
    rows = staged.listings.orderBy("id").collect()
    assert [r["id"] for r in rows] == ["1", "2", "3", "3"]
    assert {r["extraction_time_utc"] for r in rows} == {T0 + dt.timedelta(minutes=6)}
    assert rows[0]["salary_min"] == 1000 and rows[0]["salary_max"] == -5
    assert rows[2]["location"] is None
    assert sorted(r["page_id"] for r in staged.rejected.collect()) == [5, 6]
    parsed = layers.parse_listings(staged.listings).orderBy("id").first()
    assert parsed["company"] == "Smith, Jones & Co"
    assert parsed["category"] == "IT "
    assert [parsed["country"], parsed["state"], parsed["region"]] == ["Vestria", " North", "N/A"]


def test_body_text():
    html = ("<html><head><script>var t = \"</p><div class='advert-body'>\";</script></head><body>"
            "<div class=\"advert-body-meta\">Posted</div><section class=\"advert-body\"><p>Build &amp; run"
            "<p>Caf&#233;&nbsp;team<style>p {}</style><ul><li>SQL<li>Spark</ul></section><p>footer</p></body></html>")
    found, text = body_text(html, "advert-body")
    assert found is True
    assert "".join(text.replace("\xa0", " ").split()) == "Build&runCaféteamSQLSpark"
    assert "footer" not in text and "Posted" not in text and "p {}" not in text
    assert body_text("<div class='x'>no body</div>", "advert-body") == (False, "")
    assert body_text(None, "advert-body") == (None, None)


def test_unclosed_tags_end_with_parent():
    found, text = body_text("<div><div class='advert-body'><p>one<p>two</div><p>after</div>", "advert-body")
    assert found and text == "onetwo"
