"""Sync runs: landed pages -> staging -> mart -> run log -> tenant stamps.

A run works for a chosen set of tenants, for all of them in one job. Their good
feed runs are recorded in staging (a failed feed run is skipped whole and logged),
their mart is rebuilt from it unless they are blocked, and exactly the rebuilt
tenants get ``ultimo_sync_em = now``. Only these tenants' rows are read, and all
that is written is added to the store, so nothing of other tenants changes.

Each run goes on from the tables that the last one left when
``spark.finmart.store.dir`` names the folder that keeps them. Without it, a job has
a store of its own. Running again over the same pages changes nothing: payloads
compare as JSON values, and run-log ids derive from the feed run's key.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.operators import mart as M
from finmart.operators import tenants as T
from finmart.operators.fields import MART_CHECKS, MART_FIELDS, cast_failures, payload_fields
from finmart.plans import params
from finmart.plans.store import SyncStore
from finmart.schemas import KEYS, MART_TABLES, MONEY
from finmart.session import apply_defaults, checkpoint_root, run_dir
from finmart.sources.tables import mark_committed, read_path, read_table, table_path, write_table

STORE_CONF = "spark.finmart.store.dir"


def open_store(spark: SparkSession, root: str, job: str) -> SyncStore:
    """The store that the session names, or a new one for this job."""
    apply_defaults(spark)
    folder = spark.conf.get(STORE_CONF, None)
    return SyncStore(spark, root, folder or os.path.join(run_dir(spark, job), "tabelas"))


def rebuild_marts(store: SyncStore, tenants: DataFrame | None, now, names=MART_TABLES, reports=None,
                  unique_keys: bool = True) -> DataFrame:
    """Rebuild mart tables of ``tenants`` (every staged one if None) from staging.

    A blocked tenant keeps the rows it has. Returns the blocked tenants. With
    ``unique_keys``, a tenant is also blocked when a key of its mart would repeat.
    ``reports`` are made from the tenants' new installments and stored by name."""
    load = store.new_load()
    checkpoint_root(store.spark)
    fields = payload_fields(store.staging(tenants), MART_FIELDS).checkpoint()
    rejects = store.keep("payload_cast_rejects", cast_failures(fields, MART_CHECKS), load)
    current = {name: store.mart(name, tenants) for name in MART_TABLES}
    build = M.build_mart(fields, current["dim_categoria"], current["fato_parcela"], current["fato_venda"],
                         rejects=rejects, fields=fields, dim_centro_custo=current["dim_centro_custo"],
                         dim_conta_financeira=current["dim_conta_financeira"])
    if unique_keys:
        build = M.without_repeated_keys(build, lambda bad: store.keep("chaves_repetidas", bad, load))
    blocked = store.keep("bloqueadas", build.blocked, load)
    rebuilt = store.keep("reconstruidas", M.rebuilt_tenants(fields, blocked), load)
    for name in names:
        rows = store.keep(name, build.tables[name].join(rebuilt, "empresa_id", "left_semi"), load)
        for report, make in (reports or {}).items() if name == "fato_parcela" else ():
            store.keep(report, make(rows), load)
    store.publish(rebuilt, load, now)
    return blocked


def sync_tenants(store: SyncStore, pages: DataFrame, selected: DataFrame, now) -> DataFrame:
    """Sync the tenants in ``selected`` (column ``empresa_id``) from their landed pages.

    Returns the status and item count of each of their feed runs, and one row per
    tenant for its mart."""
    ids = store.keep("selecionadas", selected.select("empresa_id").distinct(), store.new_load())
    log = store.record(pages.join(ids, "empresa_id", "left_semi"))
    blocked = rebuild_marts(store, ids, now).withColumn("__blocked", F.lit(True))
    mart_rows = ids.join(blocked, "empresa_id", "left").select(
        "empresa_id", F.lit(None).cast("bigint").alias("batch_id"), F.lit("mart").alias("endpoint"),
        F.when(F.col("__blocked"), "error").otherwise("success").alias("status"),
        F.lit(None).cast("int").alias("registros"))
    return log.select("empresa_id", "batch_id", "endpoint", "status", "registros").unionByName(mart_rows)


def _summary(spark: SparkSession, summary: DataFrame, job: str) -> DataFrame:
    run = run_dir(spark, job)
    write_table(summary, run, "resumo")
    mark_committed(spark, run)
    return read_table(spark, run, "resumo")


def sync_due(store: SyncStore, pages: DataFrame, now) -> DataFrame:
    """Sync every tenant due at ``now``."""
    return sync_tenants(store, pages, T.tenants_due(store.tenants(), now).select(F.col("id").alias("empresa_id")), now)


def scheduled_sync(spark: SparkSession, root: str) -> DataFrame:
    """The timed run: every tenant due at the run time is synced."""
    store = open_store(spark, root, "scheduled_sync")
    return _summary(spark, sync_due(store, read_table(spark, root, "paginas"), params.now(spark)), "scheduled_sync")


def manual_sync(spark: SparkSession, root: str) -> DataFrame:
    """On-demand run: every tenant with an accepted manual request is synced
    once, regardless of its schedule; each request's verdict is written."""
    store = open_store(spark, root, "manual_sync")
    verdicts = T.sync_eligibility(read_table(spark, root, "pedidos_sync"), store.tenants())
    write_table(verdicts, run_dir(spark, "manual_sync"), "pedidos_julgados")
    accepted = verdicts.filter(F.col("resultado") == "agendado").select("empresa_id")
    return _summary(spark, sync_tenants(store, read_table(spark, root, "paginas"), accepted, params.now(spark)), "manual_sync")


def consecutive_syncs(spark: SparkSession, root: str) -> DataFrame:
    """Two timed runs a day apart, the second over the next day's pages and
    starting from the tables the first left; returns the rows of the final mart."""
    store = open_store(spark, root, "consecutive_syncs")
    for day, pages in enumerate(("paginas", "paginas_seguintes")):
        landed = read_path(spark, table_path(root, pages), "paginas")
        sync_due(store, landed, params.now(spark) + dt.timedelta(days=day))
    return mart_rows(store)


def mart_rows(store: SyncStore) -> DataFrame:
    """One row per row of the five mart tables, with the columns they have in common."""
    missing = F.lit(None).cast("string")
    names = {"dim_conta_financeira": "saldo_inicial", "fato_parcela": "valor_previsto",
             "fato_venda": "valor_total"}
    rows = None
    for name in MART_TABLES:
        table = store.mart(name)
        person = next(c for c in ("pessoa_nome", "cliente_nome", "nome") if c in table.columns)
        part = table.select(
            F.lit(name).alias("tabela"), "empresa_id", F.col(KEYS[name][1]).alias("chave"),
            F.col(person).alias("nome"),
            (F.col(names[name]) if name in names else missing).cast(MONEY).alias("valor"),
            (F.col("valor_pago") if "valor_pago" in table.columns else missing).cast(MONEY)
            .alias("valor_pago"),
            (F.col("status") if "status" in table.columns else missing).alias("status"))
        rows = part if rows is None else rows.unionByName(part)
    return rows
