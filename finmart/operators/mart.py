"""Build the star schema (three dimensions, two facts) from staged payloads.

Every tenant is rebuilt in the same job. A tenant is *blocked* when one of its
payload values fails a cast (``cast_failures``) or when one external id is
staged under both the payable and receivable feeds (the fact key would
repeat); a blocked tenant keeps its whole current mart, so one bad value never
stops the other tenants.

Staged keys are unique, so every output is a map-side projection of the
staging scan. Scale notes: payloads are parsed once into narrow field
columns; the shuffles are the upsert join on the dimension key (unique keys,
so a large tenant spreads over all partitions), the grouping that finds keys
staged under both ledgers, and tenant-level anti-joins against small
per-tenant sets, which adaptive execution turns into broadcasts after
measuring them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.functions import casts
from finmart.operators.fields import (LEDGER_ENDPOINTS, MART_CHECKS, MART_FIELDS, cast_failures,
                                      exact_of, money_of, paid_in_full, payload_fields)
from finmart.schemas import KEYS, MART_TABLES, MONEY


def _typed_null(dtype) -> Column:
    return F.lit(None).cast(dtype)


def cross_ledger_keys(staging: DataFrame) -> DataFrame:
    """(empresa_id, id_externo) staged under both payables and receivables."""
    flags = [F.max((F.col("endpoint") == e).cast("int")) for e in LEDGER_ENDPOINTS]
    return (staging.filter(F.col("endpoint").isin(*LEDGER_ENDPOINTS))
            .groupBy("empresa_id", "id_externo")
            .agg((flags[0] + flags[1]).alias("feeds"))
            .filter(F.col("feeds") == 2)
            .select("empresa_id", "id_externo"))


def blocked_tenants(rejects: DataFrame, staging: DataFrame) -> DataFrame:
    """Tenants whose mart must not be rebuilt: a cast reject or a key staged
    under both ledgers."""
    return (rejects.select("empresa_id")
            .unionByName(cross_ledger_keys(staging).select("empresa_id"))
            .distinct())


def rebuilt_tenants(staging: DataFrame, blocked: DataFrame) -> DataFrame:
    """Tenants with any staged row that are not blocked."""
    return (staging.select("empresa_id").distinct()
            .join(blocked, "empresa_id", "left_anti"))


def _unblocked(fields: DataFrame, blocked: DataFrame, endpoints: tuple[str, ...]) -> DataFrame:
    return (fields.filter(F.col("endpoint").isin(*endpoints))
            .join(blocked, "empresa_id", "left_anti"))


def fact_installments(fields: DataFrame, blocked: DataFrame) -> DataFrame:
    """Installment fact rows (payables ``PAGAR``, receivables ``RECEBER``).

    ``data_pagamento`` is the date of ``data_alteracao`` only when the item is
    paid in full (``pago >= total`` and ``pago > 0`` before rounding), so a
    part-paid item has none. Only the first category and cost centre are kept.
    """
    rows = _unblocked(fields, blocked, LEDGER_ENDPOINTS).select(
        "empresa_id",
        F.col("id_externo").alias("parcela_id"),
        F.col("id_externo").alias("evento_id"),
        F.when(F.col("endpoint") == "contas_pagar", "PAGAR").otherwise("RECEBER").alias("tipo"),
        _typed_null("int").alias("numero"),
        casts.date(F.col("data_vencimento")).alias("data_vencimento"),
        F.when(paid_in_full(), casts.date(F.col("data_alteracao"))).alias("data_pagamento"),
        money_of("total").alias("valor_previsto"),
        money_of("pago").alias("valor_pago"),
        F.coalesce("status_traduzido", "status").alias("status"),
        F.col("categoria0_id").alias("categoria_id"),
        F.col("centro0_id").alias("centro_custo_id"),
        _typed_null("string").alias("conta_id"),
        F.col("cliente_nome").alias("pessoa_nome"),
        F.col("descricao"),
    )
    return rows


def fact_sales(fields: DataFrame, blocked: DataFrame) -> DataFrame:
    """Sales fact rows, whatever the payload's shape."""
    sale_date = casts.date(F.col("data"))
    rows = _unblocked(fields, blocked, ("vendas",)).select(
        "empresa_id",
        F.col("id_externo").alias("venda_id"),
        casts.integer(F.col("numero")).alias("numero"),
        sale_date.alias("data_venda"),
        F.col("cliente_nome"),
        money_of("total").alias("valor_total"),
        _typed_null(MONEY).alias("valor_desconto"),
        F.col("situacao_nome").alias("status"),
        F.col("cliente_id"),
        _typed_null(MONEY).alias("valor_pago"),
        _typed_null(MONEY).alias("valor_aberto"),
        _typed_null("date").alias("data_vencimento"),
        sale_date.alias("data_competencia"),
        _typed_null("string").alias("categoria_principal"),
        F.col("tipo").alias("descricao"),
    )
    return rows


def upsert_table(current: DataFrame, batch: DataFrame, keys: tuple[str, ...],
                 update_cols: tuple[str, ...], insert_values: dict[str, Column] | None = None
                 ) -> DataFrame:
    """Type-1 upsert that never deletes.

    Keys only in ``current`` stay as they are. Keys in ``batch`` get
    ``update_cols`` overwritten with the batch values, NULLs included, and keep
    their other columns. New keys take the batch values, or ``insert_values``
    for the columns listed there.
    """
    insert_values = insert_values or {}
    out_cols = current.columns
    c = current.withColumn("__in_current", F.lit(True)).alias("c")
    b = batch.withColumn("__in_batch", F.lit(True)).alias("b")
    joined = c.join(b, list(keys), "full_outer")
    in_batch = F.col("b.__in_batch").isNotNull()
    in_current = F.col("c.__in_current").isNotNull()
    select = []
    for name in out_cols:
        if name in keys:
            select.append(F.col(name))
            continue
        batch_value = F.col(f"b.{name}") if name in batch.columns else F.lit(None)
        new_value = insert_values.get(name, batch_value)
        if name in update_cols:
            value = F.when(in_batch, batch_value).otherwise(F.col(f"c.{name}"))
        else:
            value = F.when(in_current, F.col(f"c.{name}")).otherwise(new_value)
        select.append(F.when(in_current | in_batch, value).cast(current.schema[name].dataType)
                      .alias(name))
    return joined.select(*select)


def staged_categories(fields: DataFrame, blocked: DataFrame) -> DataFrame:
    """Category rows from staged ``categorias`` payloads of unblocked tenants."""
    rows = _unblocked(fields, blocked, ("categorias",)).select(
        "empresa_id",
        F.col("id_externo").alias("categoria_id"),
        F.col("nome"),
        F.coalesce(F.upper("tipo"), F.lit("")).alias("tipo"),
        F.col("categoria_pai").alias("categoria_pai_id"),
        F.coalesce(casts.boolean(F.col("considera_custo_dre")), F.lit(False))
        .alias("considera_custo_dre"),
    )
    return rows


def dim_category(fields: DataFrame, blocked: DataFrame, current: DataFrame) -> DataFrame:
    """Upsert staged categories into the current category dimension.

    A new category is active; an existing one gets name, type, parent and
    income-statement flag overwritten and keeps its ``ativo``."""
    return upsert_table(current, staged_categories(fields, blocked),
                        KEYS["dim_categoria"],
                        ("nome", "tipo", "categoria_pai_id", "considera_custo_dre"),
                        {"ativo": F.lit(True)})


def dim_cost_center(fields: DataFrame, blocked: DataFrame) -> DataFrame:
    """Cost-centre dimension from staged ``centros_custo``; missing ``ativo`` is true."""
    rows = _unblocked(fields, blocked, ("centros_custo",)).select(
        "empresa_id",
        F.col("id_externo").alias("centro_id"),
        F.col("nome"),
        F.coalesce(casts.boolean(F.col("ativo")), F.lit(True)).alias("ativo"),
    )
    return rows


def dim_financial_account(fields: DataFrame, blocked: DataFrame,
                          balance_field: str = "saldo_inicial") -> DataFrame:
    """Financial-account dimension from staged ``contas_financeiras``, with the
    opening balance as money (blank is NULL); missing ``ativo`` is true."""
    rows = _unblocked(fields, blocked, ("contas_financeiras",)).select(
        "empresa_id",
        F.col("id_externo").alias("conta_id"),
        F.col("nome"),
        F.col("tipo"),
        money_of(balance_field).alias("saldo_inicial"),
        F.coalesce(casts.boolean(F.col("ativo")), F.lit(True)).alias("ativo"),
    )
    return rows


def replace_tenant_facts(current: DataFrame, rebuilt_rows: DataFrame,
                         rebuilt: DataFrame) -> DataFrame:
    """Rows of tenants not rebuilt, unchanged, plus every rebuilt row.

    A rebuilt tenant with no new rows ends with none."""
    kept = current.join(rebuilt, "empresa_id", "left_anti")
    return kept.unionByName(rebuilt_rows)


@dataclass
class MartBuild:
    """The outputs of one mart rebuild; all lazy DataFrames."""
    rejects: DataFrame
    blocked: DataFrame
    rebuilt: DataFrame
    tables: dict[str, DataFrame]
    rebuild: Callable[[DataFrame], MartBuild] | None = None

    def summary(self, staging: DataFrame) -> DataFrame:
        """One row per staged tenant and mart table: ``linhas`` in the new table."""
        tenants = staging.select("empresa_id").distinct()
        counts = None
        for name in MART_TABLES:
            c = (self.tables[name].groupBy("empresa_id").count()
                 .select("empresa_id", F.lit(name).alias("tabela"), F.col("count").alias("linhas")))
            counts = c if counts is None else counts.unionByName(c)
        names = F.array(*[F.lit(n) for n in MART_TABLES])
        grid = tenants.select("empresa_id", F.explode(names).alias("tabela"))
        return (grid.join(counts, ["empresa_id", "tabela"], "left")
                .select("empresa_id", "tabela",
                        F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas")))


def build_mart(staging: DataFrame, dim_categoria: DataFrame, fato_parcela: DataFrame,
               fato_venda: DataFrame, rejects: DataFrame | None = None,
               fields: DataFrame | None = None, dim_centro_custo: DataFrame | None = None,
               dim_conta_financeira: DataFrame | None = None,
               also_blocked: DataFrame | None = None) -> MartBuild:
    """Rebuild all five mart tables of every staged tenant from staging.

    Staged cost centres and accounts are upserted into the current dimensions,
    which start empty when not given; blocked tenants keep their
    category and fact rows as they were. ``fields`` (``payload_fields`` of
    this staging) and ``rejects`` may be passed in when already computed, so
    payloads are parsed once for all five tables."""
    if fields is None:
        fields = payload_fields(staging, MART_FIELDS)
    if rejects is None:
        rejects = cast_failures(fields, MART_CHECKS)
    blocked = blocked_tenants(rejects, staging)
    if also_blocked is not None:
        blocked = blocked.unionByName(also_blocked).distinct()
    rebuilt = rebuilt_tenants(staging, blocked)

    def upserted(name: str, staged: DataFrame, current: DataFrame | None) -> DataFrame:
        if current is None:
            return staged
        return upsert_table(current, staged, KEYS[name],
                            tuple(c for c in current.columns if c not in KEYS[name]))

    tables = {
        "dim_categoria": dim_category(fields, blocked, dim_categoria),
        "dim_centro_custo": upserted("dim_centro_custo", dim_cost_center(fields, blocked),
                                     dim_centro_custo),
        "dim_conta_financeira": upserted("dim_conta_financeira",
                                         dim_financial_account(fields, blocked),
                                         dim_conta_financeira),
        "fato_parcela": replace_tenant_facts(
            fato_parcela, fact_installments(fields, blocked), rebuilt),
        "fato_venda": replace_tenant_facts(
            fato_venda, fact_sales(fields, blocked), rebuilt),
    }
    return MartBuild(
        rejects=rejects, blocked=blocked, rebuilt=rebuilt, tables=tables,
        rebuild=lambda bad: build_mart(staging, dim_categoria, fato_parcela, fato_venda, rejects,
                                       fields, dim_centro_custo, dim_conta_financeira, bad))


def without_repeated_keys(build: MartBuild, store: Callable[[DataFrame], DataFrame]) -> MartBuild:
    """``build`` with every tenant blocked for which a key would repeat or be NULL.

    ``store`` keeps the tenants found and returns them, so they are found once,
    before any mart table is written."""
    bad = None
    for name in MART_TABLES:
        keys = KEYS[name]
        rows = build.tables[name].join(build.rebuilt, "empresa_id", "left_semi")
        no_key = F.greatest(*[F.col(k).isNull() for k in keys])
        repeated = (rows.groupBy(*keys).count().filter((F.col("count") > 1) | no_key)
                    .select("empresa_id"))
        bad = repeated if bad is None else bad.unionByName(repeated)
    return build.rebuild(store(bad.distinct()))


__all__ = ["build_mart", "fact_installments", "fact_sales", "dim_category", "dim_cost_center",
           "dim_financial_account", "replace_tenant_facts", "upsert_table", "blocked_tenants",
           "rebuilt_tenants", "cross_ledger_keys", "MartBuild", "exact_of"]
