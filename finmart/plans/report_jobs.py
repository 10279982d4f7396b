"""Report and tenant-listing jobs over the stored mart and control tables.

Every function takes ``(spark, root)``: ``root`` is the folder holding the
tables as ``<name>.parquet``. Reports use the session's ``as_of`` / ``now``
(see ``finmart.plans.params``) and the default limits of the dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finmart.operators import categories as C
from finmart.operators import reports as R
from finmart.operators import tenants as T
from finmart.plans import params
from finmart.sources.tables import read_table
from finmart.session import apply_defaults


def _facts(spark: SparkSession, root: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, root, "fato_parcela")


def daily_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Daily actual and forecast inflows and outflows per tenant."""
    return R.daily_cash_flow(_facts(spark, root))


def cash_flow_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily cash flow as the dashboard plots it, numbered by date."""
    return R.cash_flow_series(_facts(spark, root))


def cash_flow_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cash-flow totals and net balances per tenant."""
    return R.cash_flow_totals(_facts(spark, root))


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Accumulated actual balance along the cash-flow series."""
    return R.running_balance(R.cash_flow_series(_facts(spark, root)))


def cash_flow_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day cash-flow outlook from the reporting day."""
    return R.cash_flow_horizon(_facts(spark, root), params.as_of(spark), 30)


def receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    """Open receivables by days overdue at the reporting day."""
    return R.receivables_aging(_facts(spark, root), params.as_of(spark))


def aging_detail(spark: SparkSession, root: str) -> DataFrame:
    """Aging of payables and receivables by bucket."""
    return R.aging_detail(_facts(spark, root), params.as_of(spark))


def installment_status(spark: SparkSession, root: str) -> DataFrame:
    """Every installment with open balance, situation and days overdue."""
    return R.installment_status(_facts(spark, root), params.as_of(spark))


def latest_installments(spark: SparkSession, root: str) -> DataFrame:
    """The 500 installments with the latest due dates per tenant."""
    return R.latest_installments(_facts(spark, root), params.as_of(spark), 500)


def installment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Installment panel totals per tenant and type over the latest 500."""
    latest = R.latest_installments(_facts(spark, root), params.as_of(spark), 500)
    return R.installment_totals(latest)


def financial_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Financial summary per tenant, zeros for tenants without installments."""
    return R.financial_kpis(_facts(spark, root), read_table(spark, root, "empresas"),
                            params.as_of(spark))


def collection_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Delinquency rate and average collection and payment periods per tenant."""
    return R.collection_kpis(_facts(spark, root), read_table(spark, root, "empresas"),
                             params.as_of(spark))


def monthly_income_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly income statement by category type and name."""
    return R.monthly_income_statement(_facts(spark, root),
                                      read_table(spark, root, "dim_categoria"))


def income_statement_tree(spark: SparkSession, root: str) -> DataFrame:
    """Monthly income statement of every category, alone and with all categories below it."""
    return C.income_statement_tree(_facts(spark, root), read_table(spark, root, "dim_categoria"))


def realized_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Amounts paid in the last 30 days by category."""
    return R.realized_by_category(_facts(spark, root), read_table(spark, root, "dim_categoria"),
                                  params.as_of(spark), 30, params.collation(spark))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 revenue categories per tenant by realized amount."""
    statement = R.monthly_income_statement(_facts(spark, root),
                                           read_table(spark, root, "dim_categoria"))
    return R.top_categories(statement, "RECEITA", 10, params.collation(spark))


def latest_sales(spark: SparkSession, root: str) -> DataFrame:
    """The 500 most recent sales per tenant."""
    apply_defaults(spark)
    return R.latest_sales(read_table(spark, root, "fato_venda"), 500)


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Sales KPIs per tenant over the latest 500 sales."""
    apply_defaults(spark)
    return R.sales_kpis(R.latest_sales(read_table(spark, root, "fato_venda"), 500))


def sync_history(spark: SparkSession, root: str) -> DataFrame:
    """The 20 latest run-log rows per tenant."""
    apply_defaults(spark)
    return R.sync_history(read_table(spark, root, "sync_control"), 20)


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Since when each feed of every synced tenant is out of date."""
    apply_defaults(spark)
    return R.feed_freshness(read_table(spark, root, "empresas"), read_table(spark, root, "sync_control"))


def tenants_due(spark: SparkSession, root: str) -> DataFrame:
    """Tenants due for the timed sync at the run time, stalest first."""
    apply_defaults(spark)
    return T.tenants_due(read_table(spark, root, "empresas"), params.now(spark))


def sync_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every manual sync request."""
    apply_defaults(spark)
    return T.sync_eligibility(read_table(spark, root, "pedidos_sync"),
                              read_table(spark, root, "empresas"))


def list_tenants(spark: SparkSession, root: str) -> DataFrame:
    """All tenants by name with their sync settings."""
    apply_defaults(spark)
    return T.list_tenants(read_table(spark, root, "empresas"), collation=params.collation(spark))


def tenant_overview(spark: SparkSession, root: str) -> DataFrame:
    """Active tenants with their installment counts."""
    apply_defaults(spark)
    return T.tenant_overview(read_table(spark, root, "empresas"),
                             read_table(spark, root, "fato_parcela"), params.collation(spark))
