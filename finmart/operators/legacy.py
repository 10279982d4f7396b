"""Mappings of the older ETL versions, kept for tenants still staged in
those shapes: child installments staged as feed ``parcelas``, camelCase
sales (first version) and accrual-dated sales (second version), and the first
version's category and account dimensions.

Each legacy mapping checks its own casts; a tenant with a failed cast gets
no rows from that mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions import casts
from finmart.operators.fields import CastCheck, cast_failures, money_of
from finmart.operators.mart import upsert_table
from finmart.schemas import KEYS, MONEY

CHILD_FEED = "parcelas"

INSTALLMENT_CHECKS = (
    CastCheck((CHILD_FEED,), "numero", "numero", "integer"),
    CastCheck((CHILD_FEED,), "dataVencimento", "data_vencimento", "date"),
    CastCheck((CHILD_FEED,), "dataPagamento", "data_pagamento", "date"),
    CastCheck((CHILD_FEED,), "valor", "valor_previsto", "money"),
    CastCheck((CHILD_FEED,), "valorPago", "valor_pago", "money"),
)
SALES_V1_CHECKS = (
    CastCheck(("vendas",), "dataVenda", "data_venda", "date"),
    CastCheck(("vendas",), "valorTotal", "valor_total", "money"),
    CastCheck(("vendas",), "valorDesconto", "valor_desconto", "money"),
)
SALES_V2_CHECKS = (
    CastCheck(("vendas",), "data_competencia", "data_competencia", "date"),
    CastCheck(("vendas",), "data_vencimento", "data_vencimento", "date"),
    CastCheck(("vendas",), "total", "valor_total", "money"),
    CastCheck(("vendas",), "pago", "valor_pago", "money"),
    CastCheck(("vendas",), "nao_pago", "valor_aberto", "money"),
)


# The payload fields that child installments are mapped from.
INSTALLMENT_FIELDS = ("_evento_id", "_evento_tipo", "tipo", "numero", "dataVencimento", "dataPagamento", "valor", "valorPago",
                      "status", "categoriaId", "centroCustoId", "contaFinanceiraId", "pessoaNome", "descricao")


def _clean_tenants(fields: DataFrame, endpoint: str, checks, extra_bad=None) -> DataFrame:
    rows = fields.filter(F.col("endpoint") == endpoint)
    bad = cast_failures(rows, checks).select("empresa_id")
    if extra_bad is not None:
        bad = bad.unionByName(rows.filter(extra_bad).select("empresa_id"))
    return rows.join(bad.distinct(), "empresa_id", "left_anti")


def _upper_or_empty(name: str):
    return F.coalesce(F.upper(F.col(name)), F.lit(""))


def legacy_installments(fields: DataFrame) -> DataFrame:
    """Installment facts from staged ``parcelas`` items with their real
    parent, number, payment date and account."""
    rows = _clean_tenants(fields, CHILD_FEED, INSTALLMENT_CHECKS,
                          extra_bad=F.col("_evento_id").isNull())
    parent = F.col("_evento_tipo")
    tipo = (F.when(parent == "contas_pagar", "PAGAR").when(parent == "contas_receber", "RECEBER")
            .otherwise(_upper_or_empty("tipo")))
    return rows.select(
        "empresa_id", F.col("id_externo").alias("parcela_id"),
        F.col("_evento_id").alias("evento_id"), tipo.alias("tipo"),
        casts.integer(F.col("numero")).alias("numero"),
        casts.date(F.col("dataVencimento")).alias("data_vencimento"),
        casts.date(F.col("dataPagamento")).alias("data_pagamento"),
        money_of("valor").alias("valor_previsto"), money_of("valorPago").alias("valor_pago"),
        _upper_or_empty("status").alias("status"),
        F.col("categoriaId").alias("categoria_id"), F.col("centroCustoId").alias("centro_custo_id"),
        F.col("contaFinanceiraId").alias("conta_id"), F.col("pessoaNome").alias("pessoa_nome"),
        F.col("descricao"))


def legacy_sales_v1(fields: DataFrame) -> DataFrame:
    """First sales mapping: flat camelCase fields, text number, discount."""
    rows = _clean_tenants(fields, "vendas", SALES_V1_CHECKS)
    return rows.select(
        "empresa_id", F.col("id_externo").alias("venda_id"), F.col("numero"),
        casts.date(F.col("dataVenda")).alias("data_venda"),
        F.col("clienteNome").alias("cliente_nome"),
        money_of("valorTotal").alias("valor_total"),
        money_of("valorDesconto").alias("valor_desconto"),
        _upper_or_empty("status").alias("status"))


def legacy_sales_v2(fields: DataFrame) -> DataFrame:
    """Second sales mapping: dated by accrual date, with paid, open, due date
    and the first category's name."""
    rows = _clean_tenants(fields, "vendas", SALES_V2_CHECKS)
    accrual = casts.date(F.col("data_competencia"))
    return rows.select(
        "empresa_id", F.col("id_externo").alias("venda_id"),
        F.lit(None).cast("int").alias("numero"), accrual.alias("data_venda"),
        F.col("cliente_nome"), money_of("total").alias("valor_total"),
        F.lit(None).cast(MONEY).alias("valor_desconto"),
        F.coalesce("status_traduzido", "status").alias("status"), F.col("cliente_id"),
        money_of("pago").alias("valor_pago"), money_of("nao_pago").alias("valor_aberto"),
        casts.date(F.col("data_vencimento")).alias("data_vencimento"),
        accrual.alias("data_competencia"),
        F.col("categoria0_nome").alias("categoria_principal"), F.col("descricao"))


def legacy_fact_upsert(current: DataFrame, installments: DataFrame) -> DataFrame:
    """Upsert mapped child installments into the installment fact: matched
    keys get every non-key column overwritten, nothing is deleted."""
    keys = KEYS["fato_parcela"]
    update = tuple(c for c in current.columns if c not in keys)
    return upsert_table(current, installments.select(*current.columns), keys, update)


def legacy_dim_category(fields: DataFrame, blocked: DataFrame, current: DataFrame) -> DataFrame:
    """First category mapping: ``ativo`` read from the payload (missing as
    true) and overwritten, ``tipo`` NULL when missing, parent and
    income-statement flag not written."""
    rows = (fields.filter(F.col("endpoint") == "categorias")
            .join(blocked, "empresa_id", "left_anti")
            .select("empresa_id", F.col("id_externo").alias("categoria_id"), F.col("nome"),
                    F.upper(F.col("tipo")).alias("tipo"),
                    F.coalesce(casts.boolean(F.col("ativo")), F.lit(True)).alias("ativo")))
    return upsert_table(current, rows, KEYS["dim_categoria"], ("nome", "tipo", "ativo"))
