"""Report publishing: the nightly refresh of every BI report, and the JSON
exports the dashboard and other consumers read.

Reports are written as Parquet tables partitioned by tenant. Rows are
hash-distributed on the tenant before the write so each tenant's folder gets
few files; reports are per-tenant aggregates or capped top-k lists, so no
tenant's slice is large.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.operators import reports as R
from finmart.operators.tables import export_json
from finmart.plans import params
from finmart.plans.concurrency import run_all
from finmart.session import apply_defaults, run_dir
from finmart.sources.tables import mark_committed, read_table


def all_reports(tables: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """Every BI report with its default parameters, keyed by report name."""
    facts, cats = tables["fato_parcela"], tables["dim_categoria"]
    statement = R.monthly_income_statement(facts, cats)
    latest_sales = R.latest_sales(tables["fato_venda"], 500)
    return {
        "daily_cash_flow": R.daily_cash_flow(facts),
        "cash_flow_horizon": R.cash_flow_horizon(facts, as_of, 30),
        "receivables_aging": R.receivables_aging(facts, as_of),
        "aging_detail": R.aging_detail(facts, as_of),
        "financial_kpis": R.financial_kpis(facts, tables["empresas"], as_of),
        "monthly_income_statement": statement,
        "realized_by_category": R.realized_by_category(facts, cats, as_of, 30),
        "top_categories": R.top_categories(statement, "RECEITA", 10),
        "latest_installments": R.latest_installments(facts, as_of, 500),
        "latest_sales": latest_sales,
        "sales_kpis": R.sales_kpis(latest_sales),
        "sync_history": R.sync_history(tables["sync_control"], 20),
    }


def _write_partitioned(df: DataFrame, path: str, counts_path: str) -> None:
    """Write a report as a table partitioned by tenant, and its rows per tenant.

    Most of the time goes into making the tenants' folders. So every core gets its
    share of tenants, however small the report, and tasks move their own files
    into place (a run counts only once it is marked as committed). Rows are
    counted as they are kept for the write, without opening the folders again.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism
    rows = df.repartition(tasks, "empresa_id").persist()
    try:
        (rows.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .partitionBy("empresa_id").parquet(path))
        (rows.groupBy("empresa_id").agg(F.count(F.lit(1)).alias("linhas"))
         .write.mode("errorifexists").parquet(counts_path))
    finally:
        rows.unpersist()


def report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every report for all tenants; per report and tenant, the rows
    written."""
    apply_defaults(spark)
    tables = {n: read_table(spark, root, n) for n in
              ("empresas", "fato_parcela", "fato_venda", "dim_categoria", "sync_control")}
    run = run_dir(spark, "report_refresh")
    reports = all_reports(tables, params.as_of(spark))
    counts = os.path.join(run, "linhas")

    def writer(name, df):
        return lambda: _write_partitioned(df, os.path.join(run, name), os.path.join(counts, f"relatorio={name}"))

    run_all({name: writer(name, df) for name, df in reports.items()})
    mark_committed(spark, run)
    return (spark.read.schema("empresa_id string, linhas long, relatorio string").parquet(counts)
            .select("relatorio", "empresa_id", "linhas"))


def cash_flow_export(spark: SparkSession, root: str) -> DataFrame:
    """Cash-flow series as JSON records per tenant, ISO dates and floats."""
    apply_defaults(spark)
    series = R.cash_flow_series(read_table(spark, root, "fato_parcela"))
    shaped = R.cash_flow_export(series)
    run = run_dir(spark, "cash_flow_export")
    path = export_json(shaped.repartition("empresa_id"), os.path.join(run, "fluxo_caixa"),
                       ("empresa_id",))
    mark_committed(spark, run)
    schema = "data string, entrada_realizada double, saida_realizada double, " \
             "entrada_prevista double, saida_prevista double, empresa_id string"
    back = spark.read.schema(schema).json(path)
    return back.select("empresa_id", "data", *R.MEASURES)


def cash_flow_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's cash-flow page for every tenant: daily series with the
    running balance, and the totals, both written as JSON records per tenant."""
    apply_defaults(spark)
    facts = read_table(spark, root, "fato_parcela")
    series = R.cash_flow_series(facts)
    balance = R.running_balance(series)
    page = series.join(balance.select("empresa_id", "posicao", "saldo_acumulado"),
                       ["empresa_id", "posicao"])
    run = run_dir(spark, "cash_flow_dashboard")
    export_json(page.repartition("empresa_id"), os.path.join(run, "serie"), ("empresa_id",))
    export_json(R.cash_flow_totals(facts).repartition("empresa_id"),
                os.path.join(run, "totais"), ("empresa_id",))
    mark_committed(spark, run)
    return page.select("empresa_id", "data", *R.MEASURES, "saldo_acumulado")
