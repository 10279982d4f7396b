"""Apply tenant create / update / deactivate requests in request order.

Requests apply one at a time in (``solicitado_em``, ``alteracao_id``) order.
Per tenant the sequential rules reduce to window functions over that
tenant's requests: a tenant exists from the start or from its first valid
``criar``; an update or deactivation needs it to exist; a later ``criar`` is
rejected. The one rule that couples tenants, a ``cnpj`` already held by
another tenant at that moment, is resolved by fixpoint iteration: each round
derives every tenant's ``cnpj`` holding intervals from the current decisions
and re-checks each request against the other tenants' intervals with a
sweep over each ``cnpj``'s events in moment order (no pairwise join).
Decisions only depend on earlier moments, so the rounds settle on the
sequential result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.session import checkpoint_root

DEFAULT_FREQUENCY = 60
MIN_FREQUENCY = 5
EDITABLE = ("nome", "cnpj", "email_contato", "sync_ativo", "sync_frequencia_min")


@dataclass
class TenantChanges:
    tenants: DataFrame
    decisions: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.decisions.filter(~F.col("aceita"))


def _moment(ts: str, seq: str) -> Column:
    return F.struct(F.col(ts).alias("t"), F.col(seq).alias("s"))


def _decide(changes: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Decisions per request given the set of requests that hit a cnpj held
    by another tenant."""
    c = changes.join(conflicts.withColumn("__conflict", F.lit(True)), "alteracao_id", "left")
    op = F.col("operacao")
    writes = op.isin("criar", "atualizar")
    self_ok = (F.col("nome").isNotNull() & (F.col("freq") >= MIN_FREQUENCY))
    c = c.withColumn("__valid", writes & self_ok & F.col("__conflict").isNull())
    # First valid create per tenant: a partial aggregate joined back, so a
    # tenant with many requests is never buffered in one window partition.
    first_create = (c.filter((op == "criar") & F.col("__valid")).groupBy("empresa_id")
                    .agg(F.min("__m").alias("__first_create")))
    c = c.join(first_create, "empresa_id", "left")
    exists_before = F.col("__initial") | F.coalesce(F.col("__first_create") < F.col("__m"),
                                                    F.lit(False))
    reason = (F.when((op == "criar") & exists_before, "id_existente")
              .when((op != "criar") & ~exists_before, "id_desconhecido")
              .when(writes & F.col("nome").isNull(), "nome_nulo")
              .when(writes & (F.col("freq") < MIN_FREQUENCY), "frequencia_invalida")
              .when(writes & F.col("__conflict").isNotNull(), "cnpj_duplicado")
              .when(~op.isin("criar", "atualizar", "desativar"), "operacao_invalida"))
    return c.withColumn("motivo", reason).withColumn("aceita", F.col("motivo").isNull())


def _holdings(decided: DataFrame, initial: DataFrame) -> DataFrame:
    """cnpj holding intervals (empresa_id, cnpj, start, end) from the initial
    tenants and the accepted writes; start/end are request moments, NULL
    meaning open."""
    writes = decided.filter(F.col("aceita") & F.col("operacao").isin("criar", "atualizar")) \
        .select("empresa_id", F.col("cnpj_new").alias("cnpj"), F.col("__m").alias("start"))
    first = (initial.select(F.col("id").alias("empresa_id"), "cnpj",
                            F.lit(None).cast(writes.schema["start"].dataType).alias("start")))
    all_rows = first.unionByName(writes)
    w = Window.partitionBy("empresa_id").orderBy(F.asc_nulls_first("start"))
    return (all_rows.withColumn("end", F.lead("start").over(w))
            .filter(F.col("cnpj").isNotNull()))


def _conflicts(decided: DataFrame, holdings: DataFrame) -> DataFrame:
    """Requests whose new cnpj another tenant holds at the request's moment.

    A sweep per cnpj instead of a join: holding starts (+1), ends (-1) and
    requests are ordered by moment, and a request conflicts when the running
    count of open holdings of all tenants exceeds its own tenant's. Moments
    are unique per request, so ties only involve the requester's own
    holdings, which both counts see alike."""
    cand = (decided.filter(F.col("operacao").isin("criar", "atualizar")
                           & F.col("cnpj_new").isNotNull())
            .select(F.col("cnpj_new").alias("cnpj"), "empresa_id", F.col("__m").alias("at"),
                    F.lit(1).alias("kind"), F.lit(0).alias("delta"), "alteracao_id"))
    none = F.lit(None).cast("bigint")
    starts = holdings.select("cnpj", "empresa_id", F.col("start").alias("at"),
                             F.lit(2).alias("kind"), F.lit(1).alias("delta"),
                             none.alias("alteracao_id"))
    ends = holdings.filter(F.col("end").isNotNull()).select(
        "cnpj", "empresa_id", F.col("end").alias("at"), F.lit(0).alias("kind"),
        F.lit(-1).alias("delta"), none.alias("alteracao_id"))
    events = cand.unionByName(starts).unionByName(ends)
    order = [F.asc_nulls_first("at"), F.asc("kind")]
    upto = (Window.unboundedPreceding, Window.currentRow)
    open_all = F.sum("delta").over(Window.partitionBy("cnpj").orderBy(*order).rowsBetween(*upto))
    open_own = F.sum("delta").over(
        Window.partitionBy("cnpj", "empresa_id").orderBy(*order).rowsBetween(*upto))
    swept = events.select("kind", "alteracao_id", (open_all - open_own).alias("others"))
    return swept.filter((F.col("kind") == 1) & (F.col("others") > 0)).select("alteracao_id") \
        .distinct()


def apply_tenant_changes(tenants: DataFrame, changes: DataFrame) -> TenantChanges:
    """Final tenant table and one decision row per request (``aceita``,
    ``motivo``: id_existente, id_desconhecido, nome_nulo, frequencia_invalida,
    cnpj_duplicado)."""
    initial_ids = tenants.select(F.col("id").alias("empresa_id"), F.lit(True).alias("__initial"))
    checkpoint_root(changes.sparkSession)
    base = (changes.join(initial_ids, "empresa_id", "left")
            .withColumn("__initial", F.coalesce("__initial", F.lit(False)))
            .withColumn("__m", _moment("solicitado_em", "alteracao_id"))
            .withColumn("freq", F.coalesce("sync_frequencia_min", F.lit(DEFAULT_FREQUENCY)))
            .withColumn("cnpj_new", F.col("cnpj"))
            .checkpoint(eager=True))
    spark = changes.sparkSession
    conflicts = spark.createDataFrame([], "alteracao_id bigint")
    # Each round settles at least the earliest unsettled request, so the
    # number of requests bounds the rounds needed.
    rounds_left = base.count() + 1
    while True:
        decided = _decide(base, conflicts)
        found = _conflicts(decided, _holdings(decided, tenants)).checkpoint(eager=True)
        moved = found.exceptAll(conflicts).count() + conflicts.exceptAll(found).count()
        conflicts = found
        if moved == 0:
            break
        rounds_left -= 1
        if rounds_left <= 0:
            raise RuntimeError("tenant change decisions did not settle")
    decided = _decide(base, conflicts).checkpoint(eager=True)
    return TenantChanges(tenants=_final_tenants(tenants, decided),
                         decisions=decided.select("alteracao_id", "empresa_id", "operacao",
                                                  "solicitado_em", "aceita", "motivo"))


def _final_tenants(tenants: DataFrame, decided: DataFrame) -> DataFrame:
    acc = decided.filter(F.col("aceita"))
    last = F.max_by
    w_fields = acc.filter(F.col("operacao").isin("criar", "atualizar"))
    fields = w_fields.groupBy("empresa_id").agg(
        last(F.struct(F.col("nome"), F.col("cnpj"), F.col("email_contato"),
                      F.coalesce("sync_ativo", F.lit(True)).alias("sync_ativo"),
                      F.col("freq").alias("sync_frequencia_min")), F.col("__m")).alias("f"))
    active = acc.filter(F.col("operacao").isin("criar", "desativar")).groupBy("empresa_id").agg(
        last(F.col("operacao") == "criar", F.col("__m")).alias("ativo_new"))
    stamps = acc.groupBy("empresa_id").agg(
        last(F.col("solicitado_em"), F.col("__m")).alias("atualizado_new"),
        F.min(F.when(F.col("operacao") == "criar", F.col("solicitado_em"))).alias("criado_new"))
    changed = stamps.join(fields, "empresa_id", "left").join(active, "empresa_id", "left")
    cur = tenants.withColumn("__cur", F.lit(True))
    j = cur.join(changed.withColumnRenamed("empresa_id", "id"), "id", "full_outer")
    has_f = F.col("f").isNotNull()
    cols = []
    for name in tenants.columns:
        col = F.col(name)
        if name in EDITABLE:
            col = F.when(has_f, F.col(f"f.{name}")).otherwise(col)
        elif name == "ativo":
            col = F.coalesce(F.col("ativo_new"), col)
        elif name == "atualizado_em":
            col = F.coalesce(F.col("atualizado_new"), col)
        elif name == "criado_em":
            col = F.when(F.col("__cur").isNull(), F.col("criado_new")).otherwise(col)
        cols.append(col.cast(tenants.schema[name].dataType).alias(name))
    return j.select(*cols)
