"""Every query with a reference SQL statement returns the same rows as the
statement run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from shoplens.reference import reference_sql, reference_sql_names
from shoplens.plans import accounts, jobs, pipelines, reports
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]
if os.environ.get("SHOPLENS_FULL_TESTS"):
    FOLDERS.append("sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    job = next(getattr(m, name) for m in (jobs, pipelines, reports, accounts) if hasattr(m, name))
    df = job(spark, root)
    assert_same_rows(df, root, reference_sql(name))
