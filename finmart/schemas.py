"""Explicit schemas of every table finmart reads or writes.

Tables are always read with these schemas, never inferred: ids are opaque
text, money is ``decimal(18,2)`` and timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def _schema(spec: str) -> StructType:
    types = {"string": StringType(), "bool": BooleanType(), "int": IntegerType(),
             "long": LongType(), "date": DateType(), "ts": TimestampType(),
             "money": MONEY, "binary": BinaryType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


EMPRESAS = _schema(
    "id string, nome string, cnpj string, email_contato string, ativo bool, ca_client_id string,"
    " ca_client_secret_enc binary, ca_refresh_token_enc binary, ca_access_token_enc binary,"
    " ca_access_token_expira ts, sync_ativo bool, sync_frequencia_min int, ultimo_sync_em ts,"
    " criado_em ts, atualizado_em ts")

EMPRESA_ALTERACOES = _schema(
    "alteracao_id long, empresa_id string, operacao string, nome string, cnpj string,"
    " email_contato string, sync_ativo bool, sync_frequencia_min int, solicitado_em ts")

PEDIDOS_SYNC = _schema("pedido_id long, empresa_id string, solicitado_em ts")

PAGINAS = _schema(
    "empresa_id string, endpoint string, batch_id long, request_no int, page int,"
    " parametros string, recebido_em ts, body string, error string")

RAW_EVENTOS = _schema(
    "empresa_id string, endpoint string, id_externo string, payload string,"
    " hash_payload string, sincronizado_em ts")

SYNC_CONTROL = _schema(
    "run_id long, empresa_id string, endpoint string, iniciado_em ts, finalizado_em ts,"
    " status string, registros int, mensagem_erro string")

# Run-log rows as a sync produces them: the log plus the run's batch.
SYNC_LOG = _schema(
    "run_id long, empresa_id string, batch_id long, endpoint string, iniciado_em ts,"
    " finalizado_em ts, status string, registros int, mensagem_erro string")

DIM_CATEGORIA = _schema(
    "empresa_id string, categoria_id string, nome string, tipo string, ativo bool,"
    " categoria_pai_id string, considera_custo_dre bool")

DIM_CENTRO_CUSTO = _schema("empresa_id string, centro_id string, nome string, ativo bool")

DIM_CONTA_FINANCEIRA = _schema(
    "empresa_id string, conta_id string, nome string, tipo string, saldo_inicial money, ativo bool")

FATO_PARCELA = _schema(
    "empresa_id string, parcela_id string, evento_id string, tipo string, numero int,"
    " data_vencimento date, data_pagamento date, valor_previsto money, valor_pago money,"
    " status string, categoria_id string, centro_custo_id string, conta_id string,"
    " pessoa_nome string, descricao string")

FATO_VENDA = _schema(
    "empresa_id string, venda_id string, numero int, data_venda date, cliente_nome string,"
    " valor_total money, valor_desconto money, status string, cliente_id string,"
    " valor_pago money, valor_aberto money, data_vencimento date, data_competencia date,"
    " categoria_principal string, descricao string")

CAST_REJECTS = _schema(
    "empresa_id string, endpoint string, id_externo string, coluna string, valor string")

TABLES: dict[str, StructType] = {
    "empresas": EMPRESAS,
    "empresa_alteracoes": EMPRESA_ALTERACOES,
    "pedidos_sync": PEDIDOS_SYNC,
    "paginas": PAGINAS,
    "raw_eventos": RAW_EVENTOS,
    "sync_control": SYNC_CONTROL,
    "dim_categoria": DIM_CATEGORIA,
    "dim_centro_custo": DIM_CENTRO_CUSTO,
    "dim_conta_financeira": DIM_CONTA_FINANCEIRA,
    "fato_parcela": FATO_PARCELA,
    "fato_venda": FATO_VENDA,
    "payload_cast_rejects": CAST_REJECTS,
}

# The mart tables rebuilt from staging, in load order.
MART_TABLES = ("dim_categoria", "dim_centro_custo", "dim_conta_financeira",
               "fato_parcela", "fato_venda")

# Keys of the tables whose rows are identified by a key.
KEYS: dict[str, tuple[str, ...]] = {
    "empresas": ("id",),
    "raw_eventos": ("empresa_id", "endpoint", "id_externo"),
    "dim_categoria": ("empresa_id", "categoria_id"),
    "dim_centro_custo": ("empresa_id", "centro_id"),
    "dim_conta_financeira": ("empresa_id", "conta_id"),
    "fato_parcela": ("empresa_id", "parcela_id"),
    "fato_venda": ("empresa_id", "venda_id"),
}
