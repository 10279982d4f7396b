"""Typed access to staged payload fields, and the cast checks that guard them.

``payload_fields`` parses every staged payload once and projects the field
texts the mart needs, so later steps work on narrow string columns instead of
JSON. ``cast_failures`` turns a list of ``CastCheck`` rules into one reject
row per failing field; a tenant with any reject is *blocked* and keeps its
current mart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.functions import casts
from finmart.functions import json as js

# Field name -> JSON path inside a staged payload.
PAYLOAD_FIELDS = {
    "nome": "$.nome",
    "tipo": "$.tipo",
    "ativo": "$.ativo",
    "categoria_pai": "$.categoria_pai",
    "considera_custo_dre": "$.considera_custo_dre",
    "saldo_inicial": "$.saldo_inicial",
    "saldoInicial": "$.saldoInicial",
    "numero": "$.numero",
    "data": "$.data",
    "total": "$.total",
    "pago": "$.pago",
    "nao_pago": "$.nao_pago",
    "cliente_id": "$.cliente.id",
    "cliente_nome": "$.cliente.nome",
    "situacao_nome": "$.situacao.nome",
    "data_vencimento": "$.data_vencimento",
    "data_competencia": "$.data_competencia",
    "data_alteracao": "$.data_alteracao",
    "status": "$.status",
    "status_traduzido": "$.status_traduzido",
    "descricao": "$.descricao",
    "categoria0_id": "$.categorias[0].id",
    "categoria0_nome": "$.categorias[0].nome",
    "centro0_id": "$.centros_de_custo[0].id",
    # camelCase fields of older payload shapes
    "_evento_id": "$._evento_id",
    "_evento_tipo": "$._evento_tipo",
    "dataVencimento": "$.dataVencimento",
    "dataPagamento": "$.dataPagamento",
    "valor": "$.valor",
    "valorPago": "$.valorPago",
    "categoriaId": "$.categoriaId",
    "centroCustoId": "$.centroCustoId",
    "contaFinanceiraId": "$.contaFinanceiraId",
    "pessoaNome": "$.pessoaNome",
    "dataVenda": "$.dataVenda",
    "clienteNome": "$.clienteNome",
    "valorTotal": "$.valorTotal",
    "valorDesconto": "$.valorDesconto",
}

# Fields the current mart reads (dimensions, facts and their cast checks).
MART_FIELDS = ("nome", "tipo", "ativo", "categoria_pai", "considera_custo_dre", "saldo_inicial",
               "numero", "data", "total", "pago", "cliente_id", "cliente_nome", "situacao_nome",
               "data_vencimento", "data_alteracao", "status", "status_traduzido", "descricao",
               "categoria0_id", "centro0_id")

# Fields read as money, whose JSON kind (number or string) matters.
MONEY_FIELDS = ("saldo_inicial", "saldoInicial", "total", "pago", "nao_pago", "valor",
                "valorPago", "valorTotal", "valorDesconto")

LEDGER_ENDPOINTS = ("contas_pagar", "contas_receber")


def kind_col(name: str) -> str:
    return f"{name}__kind"


def payload_fields(staging: DataFrame, names: tuple[str, ...] | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging keys plus one text column per payload field (and the JSON kind
    of money fields), parsing each payload once. ``keep`` lists other columns to
    carry."""
    wanted = names or tuple(PAYLOAD_FIELDS)
    kept = ("empresa_id", "endpoint", "id_externo", *keep)
    parsed = staging.select(*kept, js.parse(F.col("payload")).alias("__v"))
    cols = [F.col(name) for name in kept]
    for name in wanted:
        cols.append(js.text(F.col("__v"), PAYLOAD_FIELDS[name]).alias(name))
        if name in MONEY_FIELDS:
            cols.append(js.kind(js.field(F.col("__v"), PAYLOAD_FIELDS[name])).alias(kind_col(name)))
    return parsed.select(*cols)


def money_of(name: str) -> Column:
    return casts.money(F.col(name), F.col(kind_col(name)))


def exact_of(name: str) -> Column:
    return casts.exact_decimal(F.col(name), F.col(kind_col(name)))


def paid_in_full() -> Column:
    """``pago >= total and pago > 0``, compared before rounding to cents."""
    pago, total = exact_of("pago"), exact_of("total")
    return F.coalesce((pago >= total) & (pago > 0), F.lit(False))


@dataclass(frozen=True)
class CastCheck:
    """One cast guarded by the reject rules: ``field`` of ``endpoints`` must
    cast to ``kind`` (money, date, integer, boolean) for mart column ``column``.
    ``only_when`` limits the check to rows where that condition holds."""
    endpoints: tuple[str, ...]
    field: str
    column: str
    kind: str
    only_when: str | None = None


# The casts the current mart performs.
MART_CHECKS = (
    CastCheck(("contas_financeiras",), "saldo_inicial", "saldo_inicial", "money"),
    CastCheck(("contas_financeiras",), "ativo", "ativo", "boolean"),
    CastCheck(("centros_custo",), "ativo", "ativo", "boolean"),
    CastCheck(("categorias",), "considera_custo_dre", "considera_custo_dre", "boolean"),
    CastCheck(("vendas",), "numero", "numero", "integer"),
    CastCheck(("vendas",), "data", "data_venda", "date"),
    CastCheck(("vendas",), "total", "valor_total", "money"),
    CastCheck(LEDGER_ENDPOINTS, "total", "valor_previsto", "money"),
    CastCheck(LEDGER_ENDPOINTS, "pago", "valor_pago", "money"),
    CastCheck(LEDGER_ENDPOINTS, "data_vencimento", "data_vencimento", "date"),
    CastCheck(LEDGER_ENDPOINTS, "data_alteracao", "data_pagamento", "date", only_when="paid"),
)


def _is_valid(check: CastCheck) -> Column:
    text = F.col(check.field)
    if check.kind == "money":
        return casts.money_ok(text, F.col(kind_col(check.field)))
    if check.kind == "date":
        return casts.date_ok(text)
    if check.kind == "integer":
        return casts.integer_ok(text)
    if check.kind == "boolean":
        return casts.boolean_ok(text)
    raise ValueError(f"unknown cast kind {check.kind!r}")


def cast_failures(fields: DataFrame, checks=MART_CHECKS) -> DataFrame:
    """One row per failing field: empresa_id, endpoint, id_externo, coluna, valor.

    Copies of a staged row give one reject row."""
    failures = []
    for check in checks:
        applies = F.col("endpoint").isin(*check.endpoints)
        if check.only_when == "paid":
            applies = applies & paid_in_full()
        failed = applies & ~_is_valid(check)
        failures.append(F.when(failed, F.struct(F.lit(check.column).alias("coluna"),
                                                F.col(check.field).alias("valor"))))
    found = F.filter(F.array(*failures), lambda x: x.isNotNull())
    return (fields.select("empresa_id", "endpoint", "id_externo", F.explode(found).alias("r"))
            .select("empresa_id", "endpoint", "id_externo", "r.coluna", "r.valor")
            .dropDuplicates(["empresa_id", "endpoint", "id_externo", "coluna"]))


def fields_for_checks(checks) -> tuple[str, ...]:
    return tuple(dict.fromkeys(c.field for c in checks))
