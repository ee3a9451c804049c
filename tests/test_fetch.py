"""Fetching on executors with a client built here (no network: the client
answers from a dictionary of made-up pages)."""

from advertlake.sources.fetch import _fetch, fetch_pages, unseen_advert_urls

PAGES = {"https://x.example/ad/1": (200, "<div class='advert-body'>one</div>"),
         "https://x.example/ad/2": (404, "gone")}


def client_factory(pages):
    """A factory defined inside a call, so it is shipped to workers by value."""
    def make_client():
        def get(url):
            if url not in pages:
                raise ConnectionError("unreachable")
            return pages[url]
        return get
    return make_client


def test_fetch_pages_keeps_errors(spark):
    make_client = client_factory(dict(PAGES))
    urls = spark.createDataFrame([("1", "https://x.example/ad/1"), ("2", "https://x.example/ad/2"),
                                  ("3", "https://x.example/ad/3")], "id string, url string")
    got = {r["id"]: r for r in fetch_pages(urls, make_client, concurrency=2, pause=0.0).collect()}
    assert got["1"]["http_status"] == 200 and "one" in got["1"]["html"] and got["1"]["error"] is None
    assert got["2"]["http_status"] == 404
    assert got["3"]["http_status"] is None and got["3"]["error"].startswith("ConnectionError")
    assert all(r["fetched_at"] is not None for r in got.values())


def test_unseen_urls(spark):
    listings = spark.createDataFrame([("1", "https://x.example/ad/1?a=b"), ("2", "https://x.example/ad/2"),
                                      ("2", "https://x.example/ad/2?z=1"), ("3", None)],
                                     "id string, redirect_url string")
    described = spark.createDataFrame([("2",), (None,)], "id string")
    rows = sorted(tuple(r) for r in unseen_advert_urls(listings, described).collect())
    assert rows == [("1", "https://x.example/ad/1")]


def recovering_client():
    """Answers each URL with a server error, then not at all, then with its page (all made up)."""
    answers = {}

    def get(url):
        answers[url] = answers.get(url, 0) + 1
        if answers[url] == 2:
            raise ConnectionError("unreachable")
        return (503, None) if answers[url] == 1 else (200, "page")
    return get


def test_failed_requests_are_tried_again():
    assert _fetch(recovering_client(), ("u",), attempts=3, pause=0.0) == (200, "page", None)
    assert _fetch(recovering_client(), ("u",), attempts=1, pause=0.0) == (503, None, None)
    assert _fetch(recovering_client(), ("u",), attempts=2, pause=0.0) == (None, None, "ConnectionError: unreachable")
