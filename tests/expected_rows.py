"""Running reference SQL over the raw tables and comparing rows with it."""

from __future__ import annotations

import datetime as dt
import math
import os

RAW_TABLES = ("listing_snapshots", "description_scrapes", "skill_replies", "search_pages",
              "advert_html", "skill_terms")


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement over the raw tables of ``folder`` (as views)."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(df, expected_cols: list[str], expected_rows: list[tuple]) -> None:
    """The DataFrame holds exactly the expected rows (multiset, columns by name)."""
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_cols], (df.columns, expected_cols)
    got = normalise(df.collect())
    want = normalise(expected_rows)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}")
