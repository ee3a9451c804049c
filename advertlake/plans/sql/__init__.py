"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file is a statement over the raw tables registered as views
under their names. ``star.sql`` holds the shared definitions of the cleaned
layer and star schema as common table expressions; a job file starting with
``{star}`` gets them spliced in. The tests compare each job with its SQL.
"""

from __future__ import annotations

from importlib import resources

SHARED = "star"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    text = _read(name)
    if "{star}" in text:
        text = text.replace("{star}", _read(SHARED).strip().rstrip(","))
    return text


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB statement, for every job with a reference file."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        name = entry.name
        if name.endswith(".sql") and name[:-4] != SHARED:
            out[name[:-4]] = statement(name[:-4])
    return out
