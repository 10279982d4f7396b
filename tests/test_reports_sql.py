"""Reports against their reference SQL, on the stored tables and the odd copy."""

from __future__ import annotations

import pytest

from finmart.operators.reports_sql import REPORT_SQL
from finmart.plans import report_jobs
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    df = getattr(report_jobs, name)(spark, root)
    assert_same(df, duck(root), REPORT_SQL[name])
