"""Reports are stored by tenant and counted without opening the tenants' folders."""

from __future__ import annotations

import os

from finmart.plans.refresh import _write_partitioned
from finmart.session import run_dir


def test_report_is_written_by_tenant_with_its_counts(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "empresa_id string, valor int")
    run = run_dir(spark, "refresh_test")
    _write_partitioned(rows, os.path.join(run, "report"), os.path.join(run, "counts"))
    stored = spark.read.parquet(os.path.join(run, "report"))
    assert sorted(map(tuple, stored.select("empresa_id", "valor").collect())) == [("a", 1), ("a", 2), ("b", 3)]
    assert all("/empresa_id=" in path for path in stored.inputFiles())
    assert sorted(map(tuple, spark.read.parquet(os.path.join(run, "counts")).collect())) == [("a", 2), ("b", 1)]
