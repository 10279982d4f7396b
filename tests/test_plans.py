"""Physical-plan properties: no Python in the JVM-side jobs, no report
funnelled through one partition, top-k limits applied before the shuffle and
filters pushed into the Parquet scan."""

from __future__ import annotations

import pytest

from finmart.plans import load_jobs, report_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroups")
REPORTS = ("daily_cash_flow", "cash_flow_series", "cash_flow_totals", "running_balance",
           "cash_flow_horizon", "receivables_aging", "aging_detail", "installment_status",
           "latest_installments", "installment_totals", "financial_kpis",
           "monthly_income_statement", "realized_by_category", "top_categories", "latest_sales",
           "sales_kpis", "sync_history", "sync_eligibility")
LOADS = ("unwrap_envelope", "extract_external_id", "fingerprint_payloads", "latest_per_key",
         "staging_change_counts", "scan_staging", "fact_installments_build", "fact_sales_build",
         "constraint_violations", "legacy_sales_v1", "legacy_sales_v2")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution() \
        .optimizedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_and_partitioned(spark, sf001, name):
    text = plan(getattr(report_jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
    assert "SinglePartition" not in text


@pytest.mark.parametrize("name", LOADS)
def test_loads_stay_in_the_jvm(spark, sf001, name):
    text = plan(getattr(load_jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
    assert "SinglePartition" not in text


@pytest.mark.parametrize("name", ["latest_installments", "latest_sales", "sync_history"])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, name):
    df = getattr(report_jobs, name)(spark, sf001)
    df.explain()  # plan the query once
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_horizon_pushes_dates_to_the_scan(spark, sf001):
    text = report_jobs.cash_flow_horizon(spark, sf001)._jdf.queryExecution().executedPlan() \
        .toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(data_pagamento" in text


def test_staging_scan_pushes_feeds(spark, sf001):
    text = load_jobs.scan_staging(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "In(endpoint, [contas_pagar,contas_receber])" in text
    assert "ReadSchema: struct<empresa_id:string,endpoint:string" in text
