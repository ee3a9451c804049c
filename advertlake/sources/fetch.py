"""Fetching advert pages on the executors.

Each task builds one client (a user-supplied factory, so credentials and
sessions stay out of the plan) and fetches the URLs of its Arrow batches.
The number of partitions bounds how many fetches run at once, i.e. the
request rate. A request without an answer or with a server error is tried
again after a growing pause; if it still fails, the row carries its error instead of failing
the task, so one bad page never stops a load and the next run retries it.

Only URLs of adverts not yet described are fetched (an anti join first), and
callers should write the result before using it: Spark may run a task again,
and a stored result is never fetched twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.functions.parsing import strip_url_query

FETCH_SCHEMA = "id string, url string, fetched_at timestamp, http_status int, html string, error string"


Client = Callable[..., tuple[int, str]]


def _fetch(client: Client, request: tuple, attempts: int, pause: float) -> tuple[int | None, str | None, str | None]:
    """(status, body, error) of the first attempt that the server answers
    without an error of its own, else of the last."""
    for attempt in range(attempts):
        if attempt:
            time.sleep(pause * 2 ** (attempt - 1))
        try:
            status, body = client(*request)
        except Exception as exc:
            answer = None, None, f"{type(exc).__name__}: {exc}"
        else:
            answer = status, body, None
            if status < 500:
                break
    return answer


def _fetcher(make_client: Callable[[], Client], attempts: int, pause: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_client()
        for pdf in batches:
            rows = []
            for advert, url, *more in pdf.itertuples(index=False):
                answer = _fetch(client, (url, *more), attempts, pause)
                rows.append((advert, url, pd.Timestamp.now(tz="UTC").tz_localize(None), *answer))
            out = pd.DataFrame(rows, columns=["id", "url", "fetched_at", "http_status", "html", "error"])
            yield out.astype({"http_status": "Int32", "html": "string", "error": "string"})
    return run


def fetch_pages(urls: DataFrame, make_client: Callable[[], Client], concurrency: int = 8, attempts: int = 3,
                pause: float = 1.0, details: Sequence[str] = ()) -> DataFrame:
    """(id, url, fetched_at, http_status, html, error) for every (id, url) row.

    ``make_client()`` returns a function ``url -> (status, body)``; it runs
    once per task. ``concurrency`` is the number of partitions fetching at
    once, ``pause`` the seconds before the second attempt. ``details`` names further
    columns of ``urls`` that the client gets after the URL."""
    return urls.select("id", "url", *details).repartition(concurrency).mapInPandas(_fetcher(make_client, attempts, pause), FETCH_SCHEMA)


def unseen_advert_urls(listings: DataFrame, described: DataFrame) -> DataFrame:
    """(id, url) of adverts with no description yet: each advert's redirect
    URL without its query string (one per advert, smallest)."""
    seen = described.select(F.col("id").alias("__seen")).where(F.col("__seen").isNotNull()).distinct()
    fresh = listings.join(seen, listings["id"] == seen["__seen"], "left_anti")
    return (fresh.where(F.col("redirect_url").isNotNull())
                 .groupBy("id").agg(F.min(strip_url_query("redirect_url")).alias("url")))
