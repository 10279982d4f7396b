"""Tenant master operators: who syncs when, manual requests, listings.

Tenant-wide orderings (``posicao``) use ``global_position`` so that no step
sorts the whole tenant table in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.operators.ranking import by_text, global_position

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def has_token() -> Column:
    return F.col("ca_refresh_token_enc").isNotNull()


def tenants_due(tenants: DataFrame, now) -> DataFrame:
    """Active, sync-enabled tenants with a refresh token that never synced or
    last synced strictly before ``now - sync_frequencia_min`` minutes; stalest
    first (never synced counts as the epoch), then id."""
    interval = F.make_dt_interval(F.lit(0), F.lit(0), F.col("sync_frequencia_min"), F.lit(0))
    last = F.col("ultimo_sync_em")
    due = (F.col("ativo") & F.col("sync_ativo") & has_token()
           & (last.isNull() | (last < _ts(now) - interval)))
    rows = tenants.filter(due).select(
        "id", "nome", F.coalesce(last, _ts(EPOCH)).alias("__since"))
    return (global_position(rows, [F.asc("__since"), F.asc("id")])
            .select("id", "nome", "posicao"))


def sync_eligibility(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Judge each manual sync request, first match wins: ``nao_encontrado``,
    ``inativo``, ``sem_token``, else ``agendado``. Schedule settings are ignored."""
    t = tenants.select(F.col("id").alias("empresa_id"), "ativo",
                       has_token().alias("__token"), F.lit(True).alias("__known"))
    judged = requests.join(t, "empresa_id", "left")
    result = (F.when(F.col("__known").isNull(), "nao_encontrado")
              .when(~F.col("ativo"), "inativo")
              .when(~F.col("__token"), "sem_token")
              .otherwise("agendado"))
    return judged.select("pedido_id", "empresa_id", result.alias("resultado"))


def list_tenants(tenants: DataFrame, active_only: bool = False, ids=None,
                 collation: str | None = None) -> DataFrame:
    """Tenants by name (binary order unless a collation is named) then id, with ``tem_refresh_token``
    instead of any token bytes."""
    rows = tenants
    if active_only:
        rows = rows.filter(F.col("ativo"))
    if ids is not None:
        rows = rows.filter(F.col("id").isin(*list(ids)))
    rows = rows.select("id", "nome", "cnpj", "email_contato", "ativo", "sync_ativo",
                       "sync_frequencia_min", has_token().alias("tem_refresh_token"),
                       "ultimo_sync_em")
    ranked = global_position(rows, [by_text("nome", collation).asc(), F.asc("id")])
    return ranked.select("id", "posicao", "nome", "cnpj", "email_contato", "ativo", "sync_ativo",
                         "sync_frequencia_min", "tem_refresh_token", "ultimo_sync_em")


def tenant_overview(tenants: DataFrame, installments: DataFrame,
                    collation: str | None = None) -> DataFrame:
    """Active tenants with token flag, last sync and installment count."""
    counts = installments.groupBy("empresa_id").agg(F.count(F.lit(1)).alias("__n"))
    rows = (tenants.filter(F.col("ativo"))
            .join(counts.withColumnRenamed("empresa_id", "id"), "id", "left")
            .select("id", "nome", "cnpj", "ativo", has_token().alias("tem_token"),
                    "ultimo_sync_em", F.coalesce("__n", F.lit(0)).cast("bigint")
                    .alias("qtd_parcelas")))
    ranked = global_position(rows, [by_text("nome", collation).asc(), F.asc("id")])
    return ranked.select("id", "posicao", "nome", "cnpj", "ativo", "tem_token",
                         "ultimo_sync_em", "qtd_parcelas")


def mark_synced(tenants: DataFrame, synced: DataFrame, now) -> DataFrame:
    """Stamp ``ultimo_sync_em`` and ``atualizado_em`` with ``now`` for the
    tenants in ``synced`` (column ``empresa_id``); others stay as they were."""
    flags = synced.select(F.col("empresa_id").alias("id")).distinct() \
        .withColumn("__synced", F.lit(True))
    joined = tenants.join(flags, "id", "left")
    hit = F.col("__synced").isNotNull()
    cols = []
    for name in tenants.columns:
        if name in ("ultimo_sync_em", "atualizado_em"):
            cols.append(F.when(hit, _ts(now)).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)
