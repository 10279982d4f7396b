"""What the landed pages tell beyond the staging table, which keeps only the latest
payload of each record and never drops one: how records changed, and which of them
the accounting system no longer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions import casts
from finmart.functions import json as js
from finmart.operators.fields import LEDGER_ENDPOINTS, money_of, paid_in_full, payload_fields
from finmart.operators.staging import STAGING_KEY, run_items

DELETABLE_ENDPOINTS = (*LEDGER_ENDPOINTS, "vendas")
_HISTORY_FIELDS = ("data_vencimento", "data_alteracao", "total", "pago", "status", "status_traduzido")


def installment_history(staging: DataFrame, pages: DataFrame) -> DataFrame:
    """Every version of each payable and receivable, with the time it was valid.

    The staged row is a record's first version; feed runs that did not fail follow in
    ``batch_id`` order, each with the last item it brought. Only an item that differs
    from the one before as a JSON value begins a version, so a return to an older value
    does, too. Values that cannot be cast are NULL.

    Payloads are cut to their few typed fields before versions are put in order, so the
    shuffle by record carries no JSON.
    """
    of_ledgers = F.col("endpoint").isin(*LEDGER_ENDPOINTS)
    place = F.struct("request_no", "page", "recebido_em", "posicao")
    brought = (run_items(pages.where(of_ledgers)).groupBy(*STAGING_KEY, "batch_id")
               .agg(F.max_by(F.struct("item", "recebido_em"), place).alias("last"))
               .select(*STAGING_KEY, "batch_id", F.col("last.recebido_em").alias("valido_de"), F.col("last.item").alias("payload"),
                       F.sha2("last.item", 256).alias("digest")))
    # Staged rows come before every run: their batch_id is NULL.
    staged = staging.where(of_ledgers).select(
        *STAGING_KEY, F.lit(None).cast("bigint").alias("batch_id"), F.col("sincronizado_em").alias("valido_de"), "payload",
        js.digest(js.parse(F.col("payload"))).alias("digest"))
    seen = payload_fields(staged.unionByName(brought), _HISTORY_FIELDS, keep=("batch_id", "valido_de", "digest")).select(
        *STAGING_KEY, "batch_id", "valido_de", "digest",
        casts.date(F.col("data_vencimento")).alias("data_vencimento"),
        F.when(paid_in_full(), casts.date(F.col("data_alteracao"))).alias("data_pagamento"),
        money_of("total").alias("valor_previsto"), money_of("pago").alias("valor_pago"),
        F.coalesce("status_traduzido", "status").alias("status"))
    in_order = Window.partitionBy(*STAGING_KEY).orderBy(F.asc_nulls_first("batch_id"))
    is_first = F.row_number().over(in_order) == 1
    versions = seen.withColumn("begins", is_first | ~F.lag("digest").over(in_order).eqNullSafe(F.col("digest"))).where("begins")
    return versions.select(
        *STAGING_KEY, F.row_number().over(in_order).alias("versao"), "valido_de", F.lead("valido_de").over(in_order).alias("valido_ate"),
        "data_vencimento", "data_pagamento", "valor_previsto", "valor_pago", "status")


def _due_date_windows(pages: DataFrame) -> DataFrame:
    """The ranges of due dates that each run of a ledger feed asked for; a run has a few."""
    bound = lambda name: casts.date(F.get_json_object("parametros", f"$.{name}"))
    return (pages.where(F.col("endpoint").isin(*LEDGER_ENDPOINTS))
            .select("empresa_id", "endpoint", "batch_id", F.struct(
                bound("data_vencimento_de").alias("first"), bound("data_vencimento_ate").alias("last")).alias("window"))
            .groupBy("empresa_id", "endpoint", "batch_id").agg(F.collect_set("window").alias("windows")))


def source_deletions(staging: DataFrame, pages: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Staged payables, receivables and sales that the accounting system no longer has.

    A feed run that did not fail lists every record it asks for. So a staged record is
    deleted if the latest run of its tenant's feed that brought any record lacks it.
    Payables and receivables are asked for by due date: one whose due date the run did
    not ask for, or that has none, is never taken for deleted.

    ``staging`` is the table after all runs of ``pages``. One row per deleted record,
    with the run that lacked it and the record's total.
    """
    is_deletable = F.col("endpoint").isin(*DELETABLE_ENDPOINTS)
    items = run_items(pages.where(is_deletable), landed=landed.where(is_deletable) if landed is not None else None)
    last_seen = items.groupBy(*STAGING_KEY).agg(F.max("batch_id").alias("seen"))
    latest = last_seen.groupBy("empresa_id", "endpoint").agg(F.max("seen").alias("batch_id"))
    fields = payload_fields(staging.where(is_deletable), ("data_vencimento", "total"))
    absent = (fields.join(last_seen, list(STAGING_KEY), "left").join(latest, ["empresa_id", "endpoint"])
              .where(F.col("seen").isNull() | (F.col("seen") < F.col("batch_id"))))
    due = casts.date(F.col("data_vencimento"))

    def asked_for(window: Column) -> Column:
        return due.between(window["first"], window["last"])

    return (absent.join(_due_date_windows(pages), ["empresa_id", "endpoint", "batch_id"], "left")
            .where((F.col("endpoint") == "vendas") | F.exists("windows", asked_for))
            .select(*STAGING_KEY, "batch_id", money_of("total").alias("valor")))
