"""Load jobs: landed pages -> staging -> mart, and table maintenance.

Every function takes ``(spark, root)`` with the current tables under
``root``. Jobs that change tables write the new tables into a fresh run
folder (``finmart.session.run_dir``), check them, mark the run committed, and
return a DataFrame read back from what was written.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.operators import history
from finmart.operators import mart as M
from finmart.operators import staging as S
from finmart.operators import tables as TB
from finmart.operators import tenants as T
from finmart.operators.fields import MART_CHECKS, MART_FIELDS, cast_failures, payload_fields
from finmart.operators.tenant_changes import apply_tenant_changes as fold_tenant_changes
from finmart.plans import params
from finmart.plans.concurrency import run_all
from finmart.schemas import MART_TABLES, TABLES
from finmart.session import apply_defaults, run_dir
from finmart.sources import pages as P
from finmart.sources.tables import (mark_committed, read_path, read_table, table_path,
                                    write_table)

SECRET_COLUMNS = ("ca_client_secret_enc", "ca_refresh_token_enc", "ca_access_token_enc")
# Spark blanks out settings with "secret" in their name in its logs.
COLUMN_KEY_CONF = "spark.finmart.column_secret"

def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, root, name)


def _written(spark: SparkSession, run: str, name: str, df: DataFrame) -> DataFrame:
    write_table(df, run, name)
    return read_table(spark, run, name)


def _staging_build(spark: SparkSession, root: str, names=MART_FIELDS, keep: bool = False):
    """Staging, its parsed fields, rejects and blocked tenants. With ``keep``
    the parsed fields are persisted for reuse (the caller unpersists them
    once its writes are done); lazily returned results never keep them."""
    staging = _read(spark, root, "raw_eventos")
    fields = payload_fields(staging, names)
    if keep:
        fields = fields.persist(StorageLevel.MEMORY_AND_DISK)
    rejects = cast_failures(fields, MART_CHECKS)
    blocked = M.blocked_tenants(rejects, staging)
    return staging, fields, rejects, blocked


# -- staging ---------------------------------------------------------------

def unwrap_envelope(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of every landed page, whatever the envelope."""
    return P.unwrap_envelope(_read(spark, root, "paginas"))


def extract_external_id(spark: SparkSession, root: str) -> DataFrame:
    """Unwrapped items with their external id."""
    return P.extract_external_id(_read(spark, root, "paginas"))


def fingerprint_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Items with external id and canonical digest."""
    return P.fingerprint_payloads(_read(spark, root, "paginas"))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Last item per tenant, feed, run and external id, over all landed runs."""
    landed = P.landed_pages(_read(spark, root, "paginas"))
    items = P.with_external_id(P.unwrap(landed, keep=("recebido_em",)))
    return (S.latest_per_key(items)
            .select("empresa_id", "endpoint", "batch_id", "id_externo", "request_no", "page",
                    "posicao", "item"))


def _merge(spark: SparkSession, root: str, keep_parse: bool):
    """The staging merge of every landed page; with ``keep_parse`` the parsed
    pages are persisted so each body is parsed once (the caller unpersists)."""
    pages = _read(spark, root, "paginas")
    landed = P.landed_pages(pages)
    if keep_parse:
        landed = landed.persist(StorageLevel.MEMORY_AND_DISK)
    return S.upsert_staging(_read(spark, root, "raw_eventos"), pages, landed), landed


def upsert_staging(spark: SparkSession, root: str) -> DataFrame:
    """Merge every good landed feed run into staging; writes the new staging."""
    merged, landed = _merge(spark, root, keep_parse=True)
    run = run_dir(spark, "upsert_staging")
    out = _written(spark, run, "staging_merge", merged)
    landed.unpersist()
    write_table(out.drop("change"), run, "raw_eventos")
    mark_committed(spark, run)
    return out


def staging_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keys per tenant, feed and change label of the staging merge."""
    merged, _ = _merge(spark, root, keep_parse=False)
    return S.staging_change_counts(merged)


def scan_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staged payables and receivables of every tenant."""
    return S.scan_staging(_read(spark, root, "raw_eventos"))


def sync_log(spark: SparkSession, root: str) -> DataFrame:
    """Run-log rows of every landed feed run; appended to the run log."""
    log = S.sync_log(_read(spark, root, "paginas"))
    run = run_dir(spark, "sync_log")
    out = _written(spark, run, "sync_log", log)
    appended = (_read(spark, root, "sync_control")
                .unionByName(out.drop("batch_id").select(*TABLES["sync_control"].fieldNames())))
    write_table(appended, run, "sync_control")
    mark_committed(spark, run)
    return out


def _all_pages(spark: SparkSession, root: str) -> DataFrame:
    """The landed pages of every run, those of the next day included."""
    return _read(spark, root, "paginas").unionByName(
        read_path(spark, table_path(root, "paginas_seguintes"), "paginas"))


def sync_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each run-log row with how many staging keys its run inserted, updated,
    left unchanged or retained, for the sync history panel."""
    pages = _all_pages(spark, root)
    landed = P.landed_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    run = run_dir(spark, "sync_run_summary")
    out = _written(spark, run, "resumo_execucoes",
                   S.run_summary(_read(spark, root, "raw_eventos"), pages, landed))
    landed.unpersist()
    mark_committed(spark, run)
    return out


def installment_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version that each payable and receivable had, from staging and all landed pages."""
    return history.installment_history(_read(spark, root, "raw_eventos"), _all_pages(spark, root))


def source_deletions(spark: SparkSession, root: str) -> DataFrame:
    """Records that the accounting system no longer has; they leave staging and the facts.

    The run folder gets staging without them, and the facts that their tenants then
    have (``tenants_refeitos`` lists these). A blocked tenant's facts stay as they are."""
    pages = _all_pages(spark, root)
    run = run_dir(spark, "source_deletions")
    landed = P.landed_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    merged = S.upsert_staging(_read(spark, root, "raw_eventos"), pages, landed).drop("change").persist(StorageLevel.MEMORY_AND_DISK)
    deleted = _written(spark, run, "excluidos", history.source_deletions(merged, pages, landed))
    staging = _written(spark, run, "raw_eventos", merged.join(deleted, list(S.STAGING_KEY), "left_anti"))
    merged.unpersist()
    landed.unpersist()
    affected = staging.join(deleted.select("empresa_id").distinct(), "empresa_id", "left_semi")
    fields = payload_fields(affected, MART_FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
    blocked = M.blocked_tenants(cast_failures(fields, MART_CHECKS), affected)
    rebuilt = deleted.select("empresa_id").distinct().join(blocked, "empresa_id", "left_anti")
    write_table(rebuilt, run, "tenants_refeitos")
    write_table(M.fact_installments(fields, blocked), run, "fato_parcela")
    write_table(M.fact_sales(fields, blocked), run, "fato_venda")
    fields.unpersist()
    mark_committed(spark, run)
    return deleted


def landing_validation(spark: SparkSession, root: str) -> DataFrame:
    """Problems found per landed page; writes clean and quarantined pages apart."""
    pages = _read(spark, root, "paginas")
    run = run_dir(spark, "landing_validation")
    clean, quarantined = P.quarantine_split(pages)
    write_table(clean, run, "paginas_limpas")
    write_table(quarantined, run, "paginas_quarentena")
    out = _written(spark, run, "problemas", P.landing_problems(pages))
    mark_committed(spark, run)
    return out


# -- mart ------------------------------------------------------------------

def payload_cast_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Staged values that cannot be cast to their mart column; writes them."""
    _, _, rejects, _ = _staging_build(spark, root)
    run = run_dir(spark, "payload_cast_rejects")
    out = _written(spark, run, "payload_cast_rejects", rejects)
    mark_committed(spark, run)
    return out


def fact_installments_build(spark: SparkSession, root: str) -> DataFrame:
    """Installment fact rows mapped from staged payables and receivables."""
    _, fields, _, blocked = _staging_build(spark, root)
    return M.fact_installments(fields, blocked)


def fact_sales_build(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact rows mapped from staged sales."""
    _, fields, _, blocked = _staging_build(spark, root)
    return M.fact_sales(fields, blocked)


def dim_category_load(spark: SparkSession, root: str) -> DataFrame:
    """Category dimension after the type-1 upsert of staged categories."""
    _, fields, _, blocked = _staging_build(spark, root, keep=True)
    dim = M.dim_category(fields, blocked, _read(spark, root, "dim_categoria"))
    run = run_dir(spark, "dim_category_load")
    out = _written(spark, run, "dim_categoria", dim)
    fields.unpersist()
    mark_committed(spark, run)
    return out


def dim_cost_center_load(spark: SparkSession, root: str) -> DataFrame:
    """Cost-centre dimension built from staged cost centres."""
    _, fields, _, blocked = _staging_build(spark, root, keep=True)
    run = run_dir(spark, "dim_cost_center_load")
    out = _written(spark, run, "dim_centro_custo", M.dim_cost_center(fields, blocked))
    fields.unpersist()
    mark_committed(spark, run)
    return out


def dim_financial_account_load(spark: SparkSession, root: str) -> DataFrame:
    """Financial-account dimension built from staged accounts."""
    _, fields, _, blocked = _staging_build(spark, root, keep=True)
    run = run_dir(spark, "dim_financial_account_load")
    out = _written(spark, run, "dim_conta_financeira", M.dim_financial_account(fields, blocked))
    fields.unpersist()
    mark_committed(spark, run)
    return out


def replace_tenant_facts(spark: SparkSession, root: str) -> DataFrame:
    """Installment fact with the rebuilt tenants' rows replaced."""
    staging, fields, _, blocked = _staging_build(spark, root, keep=True)
    rebuilt = M.rebuilt_tenants(staging, blocked)
    facts = M.replace_tenant_facts(_read(spark, root, "fato_parcela"),
                                   M.fact_installments(fields, blocked), rebuilt)
    run = run_dir(spark, "replace_tenant_facts")
    out = _written(spark, run, "fato_parcela", facts)
    fields.unpersist()
    mark_committed(spark, run)
    return out


def write_mart(spark: SparkSession, build: M.MartBuild, run: str) -> dict[str, DataFrame]:
    """Write the five mart tables of ``build`` into ``run`` and mark it
    committed. Returns the written tables read back."""
    written = {name: _written(spark, run, name, build.tables[name]) for name in MART_TABLES}
    mark_committed(spark, run)
    return written


def materialize_mart(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the five mart tables of every staged tenant; per tenant and
    table, the row count in the new table."""
    staging = _read(spark, root, "raw_eventos")
    run = run_dir(spark, "materialize_mart")
    fields = payload_fields(staging, MART_FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
    rejects = _written(spark, run, "payload_cast_rejects", cast_failures(fields, MART_CHECKS))
    build = M.build_mart(staging, _read(spark, root, "dim_categoria"),
                         _read(spark, root, "fato_parcela"), _read(spark, root, "fato_venda"),
                         rejects=rejects, fields=fields)
    build = M.without_repeated_keys(build, lambda bad: _written(spark, run, "chaves_repetidas", bad))
    written = write_mart(spark, build, run)
    fields.unpersist()
    summary = M.MartBuild(build.rejects, build.blocked, build.rebuilt,
                          {n: written[n] for n in MART_TABLES}).summary(staging)
    return summary


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Records the relational source would reject."""
    tables = {n: _read(spark, root, n) for n in
              ("raw_eventos", "sync_control", "dim_categoria", "fato_parcela", "fato_venda")}
    return TB.constraint_violations(_read(spark, root, "empresas"), tables)


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Hard-delete every inactive tenant from the log, staging and mart;
    per tenant and table, the rows removed. Writes the rewritten tables."""
    tenants = _read(spark, root, "empresas")
    deleted = tenants.filter(~F.col("ativo")).select(F.col("id").alias("empresa_id"))
    names = ("empresas", "sync_control", "raw_eventos", "dim_categoria", "fato_parcela",
             "fato_venda")
    tables = {n: _read(spark, root, n) for n in names}
    columns = {"empresas": "id"}
    run = run_dir(spark, "cascade_delete")
    counts = _written(spark, run, "removidas", TB.tenant_row_counts(tables, deleted, columns))
    run_all({name: (lambda n=name, t=table: write_table(
        TB.without_tenants(t, deleted, columns.get(n, "empresa_id")), run, n))
        for name, table in tables.items()})
    mark_committed(spark, run)
    return counts


def mark_synced(spark: SparkSession, root: str) -> DataFrame:
    """Stamp the tenants whose mart is rebuilt from their landed pages."""
    staging, _, _, blocked = _staging_build(spark, root)
    landed = _read(spark, root, "paginas").select("empresa_id").distinct()
    synced = landed.join(blocked, "empresa_id", "left_anti")
    stamped = T.mark_synced(_read(spark, root, "empresas"), synced, params.now(spark))
    run = run_dir(spark, "mark_synced")
    out = _written(spark, run, "empresas", stamped)
    mark_committed(spark, run)
    return out.select("id", "ultimo_sync_em", "atualizado_em")


def apply_tenant_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply every tenant change request in order; writes the rejected
    requests with their reason and the new tenant table."""
    result = fold_tenant_changes(_read(spark, root, "empresas"),
                                 _read(spark, root, "empresa_alteracoes"))
    run = run_dir(spark, "apply_tenant_changes")
    write_table(result.rejected, run, "alteracoes_rejeitadas")
    out = _written(spark, run, "empresas", result.tenants)
    mark_committed(spark, run)
    return out


def protect_columns(spark: SparkSession, root: str) -> DataFrame:
    """Encrypt the tenant secret columns with the caller's key
    (``spark.finmart.column_secret``, 16/24/32 bytes) and check the round trip.
    When no key is set, a new one is made and left in that setting."""
    if not spark.conf.get(COLUMN_KEY_CONF, None):
        spark.conf.set(COLUMN_KEY_CONF, os.urandom(16).hex())
    key = TB.hidden_key(spark, spark.conf.get(COLUMN_KEY_CONF).encode())
    tenants = _read(spark, root, "empresas")
    sealed = tenants.select("id", *[F.struct(F.col(c).alias("plain"), TB.protect(F.col(c), key).alias("sealed")).alias(c)
                                    for c in SECRET_COLUMNS])
    same = [TB.unprotect(F.col(c)["sealed"], key).eqNullSafe(
        F.when(F.length(F.col(c)["plain"]) > 0, F.col(c)["plain"])) for c in SECRET_COLUMNS]
    return sealed.select("id", *[F.col(c)["sealed"].alias(c) for c in SECRET_COLUMNS],
                         reduce(and_, same).alias("ida_e_volta_ok"))


def rotate_secret_key(tenants: DataFrame, old: bytes, new: bytes) -> DataFrame:
    """Write the tenants with every secret encrypted under the ``new`` key; per
    tenant and secret column, the digest of what the new key opens and whether
    the old key still opens the stored value (both NULL without a secret).

    Values that the old key cannot open stay as they are; the run folder's
    ``segredos_nao_abertos`` lists their tenants and columns."""
    spark = tenants.sparkSession
    apply_defaults(spark)
    before, after = TB.hidden_key(spark, old), TB.hidden_key(spark, new)
    run = run_dir(spark, "rotate_secret_key")
    stored = _written(spark, run, "empresas", tenants.withColumns({
        c: F.coalesce(TB.protect(TB.unprotect(F.col(c), before), after), F.col(c)) for c in SECRET_COLUMNS}))

    def secrets(df: DataFrame) -> DataFrame:
        return df.select("id", F.explode(F.array(*[
            F.struct(F.lit(c).alias("coluna"), F.when(F.length(c) > 0, F.col(c)).alias("valor"))
            for c in SECRET_COLUMNS])).alias("s")).select("id", "s.*")

    unopened = secrets(tenants).where(F.col("valor").isNotNull() & TB.unprotect(F.col("valor"), before).isNull())
    write_table(unopened.select("id", "coluna"), run, "segredos_nao_abertos")
    mark_committed(spark, run)
    return secrets(stored).select(
        "id", "coluna", F.sha2(TB.unprotect(F.col("valor"), after), 256).alias("impressao"),
        F.when(F.col("valor").isNotNull(), TB.unprotect(F.col("valor"), before).isNotNull()).alias("abre_com_antiga"))


def feed_requests(spark: SparkSession, root: str) -> DataFrame:
    """The seven API requests of every tenant due at the run time."""
    from finmart.sources.requests import feed_requests as build_requests
    due = T.tenants_due(_read(spark, root, "empresas"), params.now(spark))
    return build_requests(due.select(F.col("id").alias("empresa_id")), params.now(spark).date())


# -- older flows -----------------------------------------------------------

def _fields(spark: SparkSession, root: str) -> DataFrame:
    return payload_fields(_read(spark, root, "raw_eventos"))


def legacy_installments(spark: SparkSession, root: str) -> DataFrame:
    """Installment facts from staged child installments (older flow)."""
    from finmart.operators.legacy import legacy_installments as mapping
    return mapping(_fields(spark, root))


def legacy_sales_v1(spark: SparkSession, root: str) -> DataFrame:
    """First sales mapping over every staged sale."""
    from finmart.operators.legacy import legacy_sales_v1 as mapping
    return mapping(_fields(spark, root))


def legacy_sales_v2(spark: SparkSession, root: str) -> DataFrame:
    """Second sales mapping over every staged sale."""
    from finmart.operators.legacy import legacy_sales_v2 as mapping
    return mapping(_fields(spark, root))


def legacy_fact_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Older load path: child installments upserted into the installment fact."""
    from finmart.operators.legacy import legacy_fact_upsert as upsert
    from finmart.operators.legacy import legacy_installments as mapping
    facts = upsert(_read(spark, root, "fato_parcela"), mapping(_fields(spark, root)))
    run = run_dir(spark, "legacy_fact_upsert")
    out = _written(spark, run, "fato_parcela", facts)
    mark_committed(spark, run)
    return out


def legacy_dim_category_v1(spark: SparkSession, root: str) -> DataFrame:
    """First category mapping upserted into the category dimension."""
    from finmart.operators.legacy import legacy_dim_category
    _, fields, _, blocked = _staging_build(spark, root, MART_FIELDS)
    return legacy_dim_category(fields, blocked, _read(spark, root, "dim_categoria"))


def legacy_dim_account_v1(spark: SparkSession, root: str) -> DataFrame:
    """First account mapping: opening balance from the camelCase key."""
    _, fields, _, blocked = _staging_build(spark, root, MART_FIELDS + ("saldoInicial",))
    return M.dim_financial_account(fields, blocked, balance_field="saldoInicial")


def fan_out_installments(spark: SparkSession, root: str) -> DataFrame:
    """Child installments of every landed parent request, staged as feed
    ``parcelas`` (merged into staging, newer payloads replacing older)."""
    from finmart.sources.child_pages import fan_out_installments as fan_out
    children = fan_out(_read(spark, root, "paginas"))
    run = run_dir(spark, "fan_out_installments")
    out = _written(spark, run, "parcelas", children)
    merged = S.stage_children(_read(spark, root, "raw_eventos"), out, params.now(spark))
    write_table(merged, run, "raw_eventos")
    mark_committed(spark, run)
    return out


def installment_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests the installments of every staged payable and receivable, and
    shows what came back for each. Answered installments are staged as feed
    ``parcelas`` and the feed is logged per tenant."""
    from finmart.sources import child_pages as C
    from finmart.sources.requests import installment_requests as expand
    staging = _read(spark, root, "raw_eventos")
    run = run_dir(spark, "installment_requests")
    requests = _written(spark, run, "pedidos_parcelas", expand(staging))
    answers = _written(spark, run, "respostas_parcelas",
                       C.answers_to(requests, _all_pages(spark, root)))
    children = C.fan_out_installments(answers.drop("evento_tipo", "evento_id"))
    write_table(S.stage_children(staging, children, params.now(spark)), run, "raw_eventos")
    key = [F.col("empresa_id"), F.col("batch_id"), F.lit(P.LEGACY_CHILD_ENDPOINT)]
    log = C.child_log(answers).select(
        S.run_id(*key).alias("run_id"), "empresa_id", key[2].alias("endpoint"), "iniciado_em",
        "finalizado_em", F.lit("success").alias("status"), "registros",
        F.lit(None).cast("string").alias("mensagem_erro"))
    write_table(_read(spark, root, "sync_control").unionByName(log), run, "sync_control")
    out = _written(spark, run, "resultado_pedidos", C.request_results(requests, answers))
    mark_committed(spark, run)
    return out


def account_statement(spark: SparkSession, root: str) -> DataFrame:
    """Statement of every financial account, from the staged child installments and
    all that were fetched since, which alone name the account they were paid through."""
    from finmart.operators.legacy import INSTALLMENT_FIELDS
    from finmart.operators.legacy import legacy_installments as mapping
    from finmart.operators.reports import account_statement as statement
    from finmart.sources.child_pages import fan_out_installments as fan_out
    fetched = fan_out(_all_pages(spark, root), arrival=("batch_id", "request_no", "page", "recebido_em", "posicao"))
    run = run_dir(spark, "account_statement")
    fetched = _written(spark, run, "parcelas", fetched)
    staged = _read(spark, root, "raw_eventos").where(F.col("endpoint") == P.LEGACY_CHILD_ENDPOINT)
    older = staged.join(fetched, ["empresa_id", "id_externo"], "left_anti")
    children = older.unionByName(fetched.withColumn("endpoint", F.lit(P.LEGACY_CHILD_ENDPOINT)), allowMissingColumns=True)
    paid = _written(spark, run, "parcelas_mapeadas", mapping(payload_fields(children, INSTALLMENT_FIELDS)))
    mark_committed(spark, run)
    return statement(_read(spark, root, "dim_conta_financeira"), paid)
