"""The BI dashboard of chosen tenants, reading only their rows."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from finmart.operators import reports as R
from finmart.operators.tables import export_json
from finmart.plans import params
from finmart.plans.concurrency import run_all
from finmart.plans.store import stored_rows
from finmart.session import apply_defaults, run_dir
from finmart.sources.tables import mark_committed, read_table


def dashboard_reports(tables: dict[str, DataFrame], tenants: Sequence[str], as_of) -> dict[str, DataFrame]:
    """The dashboard's reports for ``tenants``, each with a ``posicao``; NULL
    amounts are shown as 0."""
    facts, sales, categories = (R.for_tenants(tables[n], tenants) for n in ("fato_parcela", "fato_venda", "dim_categoria"))
    statement = R.monthly_income_statement(facts, categories)
    order = Window.partitionBy("empresa_id").orderBy(
        F.desc_nulls_first("mes"), F.asc_nulls_last("tipo_categoria"), F.asc_nulls_last("categoria"))
    reports = {
        "financial_kpis": R.financial_kpis(facts, R.for_tenants(tables["empresas"], tenants, "id"), as_of)
        .withColumn("posicao", F.lit(1)),
        "cash_flow_series": R.cash_flow_series(facts),
        "aging_detail": R.aging_detail(facts, as_of),
        "monthly_income_statement": statement.withColumn("posicao", F.row_number().over(order)),
        "latest_installments": R.latest_installments(facts, as_of, 500),
        "latest_sales": R.latest_sales(sales, 500),
        "top_categories": R.top_categories(statement, "RECEITA", 10),
    }
    return {name: df.withColumns({f.name: F.coalesce(f.name, F.lit(0).cast(f.dataType))
                                  for f in df.schema if isinstance(f.dataType, DecimalType)})
            for name, df in reports.items()}


def largest_tenants(tables: dict[str, DataFrame], count: int) -> list[str]:
    """The ``count`` known tenants with the most installments, ties to the smaller id."""
    sizes = tables["fato_parcela"].groupBy(F.col("empresa_id").alias("id")).count()
    ranked = tables["empresas"].select("id").join(sizes, "id", "left").orderBy(F.desc_nulls_last("count"), "id")
    return [r.id for r in ranked.limit(count).collect()]


def tenant_dashboard(spark: SparkSession, root: str, tenants: Sequence[str] | None = None) -> DataFrame:
    """Write every dashboard report of ``tenants`` (the two largest if none are
    chosen) as JSON records per tenant, and return them as one row per field."""
    apply_defaults(spark)
    tables = {n: read_table(spark, root, n) for n in ("empresas", "fato_parcela", "fato_venda", "dim_categoria")}
    chosen = largest_tenants(tables, 2) if tenants is None else tenants
    tables |= {n: stored_rows(spark, root, n, chosen) for n in tables if n != "empresas"}
    reports = dashboard_reports(tables, chosen, params.as_of(spark))
    run = run_dir(spark, "tenant_dashboard")
    run_all({name: lambda name=name, df=df: export_json(df, os.path.join(run, name), ("empresa_id",))
             for name, df in reports.items()})
    mark_committed(spark, run)
    fields = None
    for name, df in reports.items():
        delivered = spark.read.schema(df.schema).json(os.path.join(run, name))
        shown = [F.struct(F.lit(c).alias("campo"), F.col(c).cast("string").alias("valor"))
                 for c in df.columns if c not in ("empresa_id", "posicao")]
        rows = delivered.select("empresa_id", F.lit(name).alias("relatorio"), F.col("posicao").cast("int").alias("posicao"),
                                F.explode(F.array(*shown)).alias("f")).select("empresa_id", "relatorio", "posicao", "f.*")
        fields = rows if fields is None else fields.unionByName(rows)
    return fields
