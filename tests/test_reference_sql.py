"""Each job with a reference statement returns exactly that statement's rows,
on the small tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from advertlake import jobs
from advertlake.plans.sql import reference_sql
from expected_rows import assert_same_rows, duck_rows

STATEMENTS = reference_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    cols, rows = duck_rows(STATEMENTS[name], path)
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(df, cols, rows)
