"""Every job with reference SQL returns, over the shared tables, what DuckDB computes from that SQL.

Runs on sf0.01 and on the small ``odd`` copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from cloudtally import jobs
from cloudtally.reference_sql import all_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

SQL = all_sql()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} data")
    df = getattr(jobs, name)(spark, path)
    cols, expected = duckdb_rows(path, SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], f"{name}: columns {df.columns} vs {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, name)
