"""BI reports over the installment and sales facts, for all tenants at once.

Sums of ``decimal(18,2)`` money are ``decimal(28,2)``. Reports that the
relational views left undefined use these decisions, kept here in one place:

* installment situation (``installment_status``): first match wins:
  ``CANCELADO`` (status CANCELADA), ``LIQUIDADO`` (payment date set or status
  PAGA), ``VENCIDO`` (due before ``as_of``), ``A_VENCER`` (due on or after),
  else ``ABERTO``; ``saldo_aberto`` = forecast - paid (NULL paid as 0);
* financial KPIs: gross totals over non-cancelled rows (NULL status kept);
* aging detail: the receivables-aging filter and edges for both types;
* monthly income statement: non-cancelled rows left-joined to categories,
  month of the payment date else due date, unmatched type by ledger side.

Status labels are compared exactly (``closed_statuses`` parameters).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.operators.ranking import by_text, top_per_tenant
from finmart.operators.tables import shape_for_export
from finmart.schemas import MONEY_SUM

RECEIVABLE, PAYABLE = "RECEBER", "PAGAR"
CLOSED_STATUSES = ("PAGA", "CANCELADA")
CANCELLED = "CANCELADA"
PAID = "PAGA"

# Aging bucket labels, youngest first: receivables aging and aging detail.
AGING_LABELS = ("A vencer", "01-30 dias", "31-60 dias", "61-90 dias", "90+ dias")
AGING_DETAIL_LABELS = ("A_Vencer", "01-30d", "31-60d", "61-90d", "90d+")
NO_CATEGORY = "(sem categoria)"

MEASURES = ("entrada_realizada", "saida_realizada", "entrada_prevista", "saida_prevista")


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def _sum28(c: Column) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def _fed_sum(feeds: Column, amount: Column) -> Column:
    """Sum of ``amount`` over rows where ``feeds``, other rows giving 0: NULL
    only when every row of the group feeds a NULL amount."""
    return F.sum(F.when(feeds, amount).otherwise(F.lit(0))).cast(MONEY_SUM)


def data_ref() -> Column:
    """Cash date of an installment: payment date, else due date."""
    return F.coalesce(F.col("data_pagamento"), F.col("data_vencimento"))


def _cash_flow_measures() -> list[Column]:
    paid = F.col("data_pagamento").isNotNull()
    recv, pay = F.col("tipo") == RECEIVABLE, F.col("tipo") == PAYABLE
    return [
        _fed_sum(recv & paid, F.col("valor_pago")).alias("entrada_realizada"),
        _fed_sum(pay & paid, F.col("valor_pago")).alias("saida_realizada"),
        _fed_sum(recv & ~paid, F.col("valor_previsto")).alias("entrada_prevista"),
        _fed_sum(pay & ~paid, F.col("valor_previsto")).alias("saida_prevista"),
    ]


def daily_cash_flow(installments: DataFrame) -> DataFrame:
    """Actual and forecast inflows and outflows per tenant and cash date.

    Paid-in-full rows (with a payment date) are actual at ``valor_pago``; the
    rest, part-paid included, are forecast at ``valor_previsto``. Every status
    counts, cancelled too; rows with no date form one NULL-date group; missing
    days are not filled."""
    return (installments.groupBy(F.col("empresa_id"), data_ref().alias("data_ref"))
            .agg(*_cash_flow_measures()))


def cash_flow_series(installments: DataFrame) -> DataFrame:
    """Daily cash flow as the dashboard reads it: ``data``, measures with NULL
    as 0, numbered by date ascending with the undated group last."""
    daily = daily_cash_flow(installments)
    series = daily.select("empresa_id", F.col("data_ref").alias("data"),
                          *[F.coalesce(F.col(m), F.lit(0)).cast(MONEY_SUM).alias(m)
                            for m in MEASURES])
    ranked = top_per_tenant(series, [F.asc_nulls_last("data")], None)
    return ranked.select("empresa_id", "data", "posicao", *MEASURES)


def cash_flow_totals(installments: DataFrame) -> DataFrame:
    """Per tenant with installments: the four measures summed over all dates
    (never NULL) and the actual and forecast net balances."""
    daily = daily_cash_flow(installments)
    totals = daily.groupBy("empresa_id").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY_SUM).alias(f"total_{m}") for m in MEASURES])
    return totals.select(
        "*",
        (F.col("total_entrada_realizada") - F.col("total_saida_realizada"))
        .cast(MONEY_SUM).alias("saldo_realizado"),
        (F.col("total_entrada_prevista") - F.col("total_saida_prevista"))
        .cast(MONEY_SUM).alias("saldo_previsto"))


def running_balance(series: DataFrame) -> DataFrame:
    """Accumulated actual balance (inflow - outflow) per tenant along the
    cash-flow series, from 0; account opening balances are not used.

    The window runs over daily aggregates, so a tenant's partition holds at
    most one row per distinct date."""
    w = (Window.partitionBy("empresa_id").orderBy("posicao")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    net = F.col("entrada_realizada") - F.col("saida_realizada")
    return series.select("empresa_id", "data", "posicao",
                         F.sum(net).over(w).cast(MONEY_SUM).alias("saldo_acumulado"))


def cash_flow_horizon(installments: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Daily cash flow from ``as_of`` to ``as_of + days`` (both included) with
    ``saldo`` = inflows - outflows (NULL when any measure is NULL)."""
    start = _date(as_of)
    end = F.date_add(start, days)
    pay, due = F.col("data_pagamento"), F.col("data_vencimento")
    # Written on the base columns so the date range reaches the Parquet scan.
    in_range = pay.between(start, end) | (pay.isNull() & due.between(start, end))
    daily = daily_cash_flow(installments.filter(in_range))
    saldo = ((F.col("entrada_prevista") + F.col("entrada_realizada"))
             - (F.col("saida_prevista") + F.col("saida_realizada")))
    return daily.select("empresa_id", "data_ref", "entrada_prevista", "entrada_realizada",
                        "saida_prevista", "saida_realizada", saldo.cast(MONEY_SUM).alias("saldo"))


def _aging_bucket(as_of, labels: tuple[str, ...]) -> Column:
    days = F.datediff(_date(as_of), F.col("data_vencimento"))
    return (F.when(F.col("data_vencimento").isNull(), F.lit(None).cast("string"))
            .when(days <= 0, labels[0])
            .when(days <= 30, labels[1])
            .when(days <= 60, labels[2])
            .when(days <= 90, labels[3])
            .otherwise(labels[4]))


def _open_items(installments: DataFrame, closed_statuses) -> DataFrame:
    status = F.col("status")
    return installments.filter(status.isNotNull() & ~status.isin(*closed_statuses))


def open_balance() -> Column:
    """Forecast minus paid, NULL paid as 0 (NULL when the forecast is NULL)."""
    return F.col("valor_previsto") - F.coalesce(F.col("valor_pago"), F.lit(0))


def receivables_aging(installments: DataFrame, as_of,
                      closed_statuses=CLOSED_STATUSES) -> DataFrame:
    """Open receivables (status neither PAGA nor CANCELADA, NULL dropped)
    counted and summed by days overdue at ``as_of``."""
    rows = _open_items(installments.filter(F.col("tipo") == RECEIVABLE), closed_statuses)
    return (rows.groupBy(F.col("empresa_id"), _aging_bucket(as_of, AGING_LABELS).alias("faixa"))
            .agg(F.count(F.lit(1)).alias("qtd_parcelas"),
                 _sum28(open_balance()).alias("saldo_aberto")))


def for_tenants(df: DataFrame, tenants=None, column: str = "empresa_id") -> DataFrame:
    """Rows of the given tenants (ids, or a DataFrame with ``empresa_id``);
    all rows when ``tenants`` is None."""
    if tenants is None:
        return df
    if isinstance(tenants, DataFrame):
        ids = tenants.select(F.col("empresa_id").alias(column)).distinct()
        return df.join(ids, column, "left_semi")
    return df.filter(F.col(column).isin(*list(tenants)))


def aging_detail(installments: DataFrame, as_of, closed_statuses=CLOSED_STATUSES,
                 tipo: str | None = None) -> DataFrame:
    """Aging of both types (or only ``tipo``) by bucket with count, open
    balance, forecast and paid; ``posicao`` orders each tenant by type, then
    bucket (undated last)."""
    rows = _open_items(installments, closed_statuses)
    if tipo is not None:
        rows = rows.filter(F.col("tipo") == tipo)
    agg = (rows.groupBy(F.col("empresa_id"), F.col("tipo"),
                        _aging_bucket(as_of, AGING_DETAIL_LABELS).alias("faixa"))
           .agg(F.count(F.lit(1)).alias("qtd_parcelas"),
                _sum28(open_balance()).alias("saldo_aberto"),
                _sum28(F.col("valor_previsto")).alias("valor_previsto"),
                _sum28(F.col("valor_pago")).alias("valor_pago")))
    rank = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in AGING_DETAIL_LABELS]),
                                       F.col("faixa")), F.lit(len(AGING_DETAIL_LABELS) + 1))
    ranked = top_per_tenant(agg, [F.asc_nulls_last("tipo"), rank], None)
    return ranked.select("empresa_id", "tipo", "faixa", "posicao", "qtd_parcelas",
                         "saldo_aberto", "valor_previsto", "valor_pago")


def situation(as_of) -> Column:
    """Computed situation of an installment at ``as_of`` (first match wins)."""
    status, due = F.col("status"), F.col("data_vencimento")
    return (F.when(status == CANCELLED, "CANCELADO")
            .when(F.col("data_pagamento").isNotNull() | (status == PAID), "LIQUIDADO")
            .when(due < _date(as_of), "VENCIDO")
            .when(due >= _date(as_of), "A_VENCER")
            .otherwise("ABERTO"))


def installment_status(installments: DataFrame, as_of) -> DataFrame:
    """Every installment with ``saldo_aberto``, ``situacao_calculada`` and
    ``dias_atraso`` (days past due when VENCIDO, else 0)."""
    sit = situation(as_of)
    return installments.select(
        "empresa_id", "parcela_id", "tipo", "pessoa_nome", "data_vencimento", "data_pagamento",
        "valor_previsto", "valor_pago", open_balance().alias("saldo_aberto"), "status",
        sit.alias("situacao_calculada"),
        F.when(sit == "VENCIDO", F.datediff(_date(as_of), F.col("data_vencimento")))
        .otherwise(0).cast("int").alias("dias_atraso"),
        "descricao")


def latest_installments(installments: DataFrame, as_of, limit: int | None = 500,
                        tipo: str | None = None) -> DataFrame:
    """Per tenant, the ``limit`` installments with the latest due dates (NULL
    last, then ``parcela_id``); payables and receivables share the limit, and
    ``tipo`` filters after it, as the dashboard's type switch does."""
    ranked = top_per_tenant(installment_status(installments, as_of),
                            [F.desc_nulls_last("data_vencimento"), F.asc("parcela_id")], limit)
    if tipo is not None:
        ranked = ranked.filter(F.col("tipo") == tipo)
    return ranked.select("empresa_id", "parcela_id", "posicao", "tipo", "pessoa_nome",
                         "data_vencimento", "data_pagamento", "valor_previsto", "valor_pago",
                         "saldo_aberto", "status", "situacao_calculada", "dias_atraso",
                         "descricao")


def installment_totals(latest: DataFrame) -> DataFrame:
    """Per tenant and type over the listed installments: count, forecast total
    and open balance, NULL amounts as 0."""
    return (latest.groupBy("empresa_id", "tipo")
            .agg(F.count(F.lit(1)).alias("qtd"),
                 _sum28(F.coalesce(F.col("valor_previsto"), F.lit(0))).alias("total_previsto"),
                 _sum28(F.coalesce(F.col("saldo_aberto"), F.lit(0))).alias("total_aberto")))


def financial_kpis(installments: DataFrame, tenants: DataFrame, as_of) -> DataFrame:
    """One row per tenant: gross receivable and payable totals and settled
    amounts over non-cancelled rows (NULL status kept), overdue open balances,
    counts and ``saldo_projetado``; tenants without rows get zeros."""
    status = F.col("status")
    rows = installments.filter(status.isNull() | (status != CANCELLED))
    recv, pay = F.col("tipo") == RECEIVABLE, F.col("tipo") == PAYABLE
    overdue = situation(as_of) == "VENCIDO"

    def total(cond, amount):
        return F.sum(F.when(cond, amount))

    agg = rows.groupBy("empresa_id").agg(
        total(recv, F.col("valor_previsto")).alias("total_a_receber"),
        total(recv, F.col("valor_pago")).alias("total_recebido"),
        total(pay, F.col("valor_previsto")).alias("total_a_pagar"),
        total(pay, F.col("valor_pago")).alias("total_pago"),
        total(recv & overdue, open_balance()).alias("receber_vencido"),
        total(pay & overdue, open_balance()).alias("pagar_vencido"),
        F.count_if(recv).alias("qtd_receber"),
        F.count_if(pay).alias("qtd_pagar"))
    money_cols = ("total_a_receber", "total_recebido", "total_a_pagar", "total_pago",
                  "receber_vencido", "pagar_vencido")
    joined = tenants.select(F.col("id").alias("empresa_id")).join(agg, "empresa_id", "left")
    out = joined.select(
        "empresa_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in money_cols],
        F.coalesce("qtd_receber", F.lit(0)).cast("bigint").alias("qtd_receber"),
        F.coalesce("qtd_pagar", F.lit(0)).cast("bigint").alias("qtd_pagar"))
    projected = ((F.col("total_a_receber") - F.col("total_recebido"))
                 - (F.col("total_a_pagar") - F.col("total_pago")))
    return out.withColumn("saldo_projetado", projected.cast(MONEY_SUM))


def collection_kpis(installments: DataFrame, tenants: DataFrame, as_of, days: int = 360) -> DataFrame:
    """Per tenant, from installments that are not cancelled: the overdue share
    of receivables already due, in percent, and the average days to collect
    (``pmr``) and to pay (``pmp``): open balance over what fell due in the last
    ``days`` days, times ``days``. NULL where nothing fell due."""
    today, due = _date(as_of), F.col("data_vencimento")
    rows = installment_status(installments, as_of).filter("situacao_calculada <> 'CANCELADO'")
    unpaid = F.col("situacao_calculada") != "LIQUIDADO"
    recent = (due >= F.date_sub(today, days)) & (due < today)

    def ratio(factor, tipo, open_rows, due_rows):
        part = F.sum(F.when((F.col("tipo") == tipo) & open_rows, F.col("saldo_aberto"))).cast("double")
        whole = F.sum(F.when((F.col("tipo") == tipo) & due_rows, F.col("valor_previsto"))).cast("double")
        return F.lit(float(factor)) * F.coalesce(part, F.lit(0.0)) / F.nullif(whole, F.lit(0.0))

    measures = rows.groupBy("empresa_id").agg(
        ratio(100, RECEIVABLE, F.col("situacao_calculada") == "VENCIDO", due < today).alias("inadimplencia_pct"),
        ratio(days, RECEIVABLE, unpaid, recent).alias("pmr"),
        ratio(days, PAYABLE, unpaid, recent).alias("pmp"))
    return tenants.select(F.col("id").alias("empresa_id")).join(measures, "empresa_id", "left")


def _join_categories(rows: DataFrame, categories: DataFrame, how: str) -> DataFrame:
    """Join pre-aggregated fact rows to the category dimension on tenant and
    category id. The facts are summed per category id first, so rows without
    a category are already collapsed to a few groups per tenant and cannot
    pile up on one join key."""
    dim = categories.select("empresa_id", "categoria_id", F.col("nome").alias("cat_nome"),
                            F.col("tipo").alias("cat_tipo"), F.lit(True).alias("matched"))
    return rows.join(dim, ["empresa_id", "categoria_id"], how)


def monthly_income_statement(installments: DataFrame, categories: DataFrame) -> DataFrame:
    """Per tenant, month, category type and category name: forecast, realized
    and entry count over non-cancelled rows (NULL status kept).

    Facts are first summed per category id and month, so the join to the
    category dimension sees pre-aggregated rows; categories sharing a name
    merge in the final grouping."""
    status = F.col("status")
    rows = installments.filter(status.isNull() | (status != CANCELLED))
    pre = (rows.groupBy(F.col("empresa_id"), F.col("categoria_id"), F.col("tipo"),
                        F.trunc(data_ref(), "month").alias("mes"))
           .agg(F.sum("valor_previsto").alias("prev"), F.sum("valor_pago").alias("real"),
                F.count(F.lit(1)).alias("n")))
    joined = _join_categories(pre, categories, "left")
    default_type = (F.when(F.col("tipo") == RECEIVABLE, "RECEITA")
                    .when(F.col("tipo") == PAYABLE, "DESPESA"))
    matched = F.col("matched").isNotNull()
    return (joined.groupBy(
                F.col("empresa_id"), F.col("mes"),
                F.when(matched, F.col("cat_tipo")).otherwise(default_type).alias("tipo_categoria"),
                F.when(matched, F.col("cat_nome")).alias("categoria"))
            .agg(_sum28(F.col("prev")).alias("valor_previsto"),
                 _sum28(F.col("real")).alias("valor_realizado"),
                 F.sum("n").cast("bigint").alias("qtd_lancamentos")))


def realized_by_category(installments: DataFrame, categories: DataFrame, as_of,
                         days: int = 30, collation: str | None = None) -> DataFrame:
    """Amounts paid since ``as_of - days`` (no upper bound, any status) per
    tenant, category name and type; uncategorized rows drop out."""
    since = F.date_sub(_date(as_of), days)
    pre = (installments.filter(F.col("data_pagamento") >= since)
           .groupBy("empresa_id", "categoria_id").agg(F.sum("valor_pago").alias("real")))
    joined = _join_categories(pre, categories, "inner")
    agg = (joined.groupBy(F.col("empresa_id"), F.col("cat_nome").alias("categoria"),
                          F.col("cat_tipo").alias("tipo"))
           .agg(_sum28(F.col("real")).alias("realizado")))
    ranked = top_per_tenant(agg, [F.asc_nulls_last("tipo"), F.desc_nulls_first("realizado"),
                                  by_text("categoria", collation).asc_nulls_last(), F.asc("categoria")], None)
    return ranked.select("empresa_id", "categoria", "tipo", "posicao", "realizado")


def top_categories(statement: DataFrame, tipo: str = "RECEITA", top: int = 10,
                   collation: str | None = None) -> DataFrame:
    """Largest categories of one type per tenant by realized amount across all
    months; a NULL or empty name shows as ``(sem categoria)`` after ranking."""
    rows = statement.filter(F.col("tipo_categoria") == tipo.upper())
    agg = (rows.groupBy("empresa_id", "categoria")
           .agg(_sum28(F.col("valor_realizado")).alias("realizado"),
                _sum28(F.col("valor_previsto")).alias("previsto")))
    ranked = top_per_tenant(agg, [F.desc_nulls_last("realizado"),
                                  by_text("categoria", collation).asc_nulls_last(), F.asc("categoria")], top)
    name = F.when(F.col("categoria").isNull() | (F.col("categoria") == ""), NO_CATEGORY)
    return ranked.select(
        "empresa_id", "posicao", name.otherwise(F.col("categoria")).alias("categoria"),
        F.coalesce("realizado", F.lit(0)).cast(MONEY_SUM).alias("realizado"),
        F.coalesce("previsto", F.lit(0)).cast(MONEY_SUM).alias("previsto"))


def latest_sales(sales: DataFrame, limit: int | None = 500) -> DataFrame:
    """Per tenant, the ``limit`` most recent sales: date descending (NULL
    last), then number descending (NULL first), then ``venda_id``."""
    ranked = top_per_tenant(sales, [F.desc_nulls_last("data_venda"),
                                    F.desc_nulls_first("numero"), F.asc("venda_id")], limit)
    return ranked.select("empresa_id", "venda_id", "posicao", "numero", "data_venda",
                         "cliente_nome", "valor_total", "status", "descricao")


def sales_kpis(latest: DataFrame) -> DataFrame:
    """Per tenant over the listed sales: count, gross revenue (NULL as 0),
    average ticket (half up to cents) and count of upper-cased ``APROVADO``."""
    agg = latest.groupBy("empresa_id").agg(
        F.count(F.lit(1)).alias("qtd_vendas"),
        _sum28(F.coalesce(F.col("valor_total"), F.lit(0))).alias("faturamento"),
        F.count_if(F.upper(F.col("status")) == "APROVADO").alias("aprovadas"))
    ticket = F.round(F.try_divide(F.col("faturamento"), F.col("qtd_vendas")), 2)
    return agg.select("empresa_id", "qtd_vendas", "faturamento",
                      F.coalesce(ticket, F.lit(0)).cast(MONEY_SUM).alias("ticket_medio"),
                      F.col("aprovadas").cast("bigint").alias("aprovadas"))


def sync_history(log: DataFrame, limit: int | None = 20) -> DataFrame:
    """Per tenant, the ``limit`` latest run-log rows (newest start first, then
    ``run_id`` descending), with ``mensagem_erro`` exposed as ``erro``."""
    ranked = top_per_tenant(log, [F.desc("iniciado_em"), F.desc("run_id")], limit)
    return ranked.select("empresa_id", "run_id", "posicao", "endpoint", "iniciado_em",
                         "finalizado_em", "status", "registros",
                         F.col("mensagem_erro").alias("erro"))


def cash_flow_export(series: DataFrame) -> DataFrame:
    """Cash-flow series shaped for report consumers: ISO date text (NULL kept)
    and floating-point measures with NULL as 0."""
    return shape_for_export(series.select("empresa_id", "data", *MEASURES))


# Feeds of the accounting API that every sync fetches.
SYNC_FEEDS = ("categorias", "centros_custo", "contas_financeiras", "contas_pagar", "contas_receber", "vendas")


def feed_freshness(tenants: DataFrame, log: DataFrame) -> DataFrame:
    """Since when each feed of every synced tenant is out of date.

    A failing feed does not keep its tenant's last-sync time from advancing. Per
    feed, ``ultimo_sucesso`` is the start of its last successful run; ``falhas``,
    ``interrompidos`` and ``erro`` (the last one's text) are about the runs after it,
    or about all runs if none succeeded. Feeds that never ran are listed too."""
    feed, place = ["empresa_id", "endpoint"], F.struct("iniciado_em", "run_id")
    last = log.where("status = 'success'").groupBy(*feed).agg(F.max(place).alias("ok"))
    failed = F.when(F.col("status") == "error", place)
    since = log.join(last, feed, "left").where(F.col("ok").isNull() | (place > F.col("ok"))).groupBy(*feed).agg(
        F.count(failed).alias("falhas"), F.count_if(F.col("status") == "running").alias("interrompidos"),
        F.max_by("mensagem_erro", failed).alias("erro"))
    feeds = tenants.where("ativo and sync_ativo").select(
        F.col("id").alias("empresa_id"), F.explode(F.array(*[F.lit(f) for f in SYNC_FEEDS])).alias("endpoint"), "ultimo_sync_em")
    return feeds.join(last, feed, "left").join(since, feed, "left").select(
        *feed, "ultimo_sync_em", F.col("ok.iniciado_em").alias("ultimo_sucesso"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("falhas", "interrompidos")], "erro")


def account_statement(accounts: DataFrame, installments: DataFrame) -> DataFrame:
    """Statement of every financial account: its opening balance (``data`` NULL), then
    per payment day what came in and went out and the balance after it.

    ``installments`` name the account they were paid through. Accounts that only
    they know begin at 0, as do those without an opening balance."""
    key, money = ["empresa_id", "conta_id"], MONEY_SUM
    paid = F.coalesce("valor_pago", F.lit(0))
    days = (installments.where("data_pagamento is not null and conta_id is not null and tipo in ('RECEBER', 'PAGAR')")
            .groupBy(*key, F.col("data_pagamento").alias("data"))
            .agg(*[F.sum(F.when(F.col("tipo") == kind, paid).otherwise(0)).cast(money).alias(name)
                   for kind, name in (("RECEBER", "entradas"), ("PAGAR", "saidas"))]))
    known = accounts.select(*key, "nome", F.coalesce("saldo_inicial", F.lit(0)).cast(money).alias("inicial"))
    none = F.lit(0).cast(money)
    opening = days.select(*key).distinct().join(known, key, "full").select(
        *key, F.lit(None).cast("date").alias("data"), none.alias("entradas"), none.alias("saidas"), "nome", F.coalesce("inicial", none).alias("inicial"))
    # An account has one row a day, so its rows are few.
    account = Window.partitionBy(*key)
    upto = account.orderBy(F.asc_nulls_first("data")).rowsBetween(Window.unboundedPreceding, 0)
    rows = opening.unionByName(days, allowMissingColumns=True)
    balance = F.sum(F.coalesce("inicial", none) + F.col("entradas") - F.col("saidas")).over(upto)
    return rows.select(*key, "data", F.max("nome").over(account).alias("nome"), "entradas", "saidas", balance.cast(money).alias("saldo"))
