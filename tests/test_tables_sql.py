"""Maintenance and staging-scan queries against their reference SQL."""

from __future__ import annotations

import pytest

from finmart.operators.tables_sql import TABLE_SQL
from finmart.plans import load_jobs
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", sorted(TABLE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_table_query_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    df = getattr(load_jobs, name)(spark, root)
    assert_same(df, duck(root), TABLE_SQL[name])
