"""The staging table: latest payload per tenant, feed and external id.

A *feed run* is one tenant's pages of one feed in one sync run
(``empresa_id``, ``batch_id``, ``endpoint``). A run fails when any of its rows
is a request error or carries a body that is not valid JSON; a failed run is
skipped whole and the other runs still apply.

``upsert_staging`` applies the good runs in ``batch_id`` order. Within a run
the last item per key wins (arrival order: request, page, position). Applying
an item replaces the stored payload only when it differs as a JSON value, so
replays and reordered keys change nothing. All of this is one shuffle on the
staging key: the windows and the final grouping share its partitioning, and
tenants or feeds without new items bypass the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions import json as js
from finmart.sources.pages import (LEGACY_CHILD_ENDPOINT, PAGE_KEY, RUN_KEY, item_id,
                                   items_with_id_count, landed_pages, unwrap, with_external_id)

STAGING_KEY = ("empresa_id", "endpoint", "id_externo")
STAGING_COLUMNS = ("empresa_id", "endpoint", "id_externo", "payload", "hash_payload",
                   "sincronizado_em")
# The order in which items arrive: by run, and within it by request, page and position.
ARRIVAL = ("batch_id", "request_no", "page", "posicao", "recebido_em")
INVALID_JSON_MESSAGE = "corpo da resposta não é JSON válido"


def run_id(empresa_id: Column, batch_id: Column, endpoint: Column) -> Column:
    """Stable 63-bit id of a feed run, derived from its key so that a replayed
    run gets the same id (and is logged once)."""
    digest = F.sha2(F.concat_ws("|", empresa_id, batch_id.cast("string"), endpoint), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def failed_runs(landed: DataFrame) -> DataFrame:
    """Feed runs with a failing row: (empresa_id, batch_id, endpoint)."""
    return (landed.filter(F.col("failed")).select(*RUN_KEY).distinct())


def run_items(pages: DataFrame, include_failed: bool = False,
              landed: DataFrame | None = None) -> DataFrame:
    """Items with an external id from the feed runs that did not fail,
    excluding the child-installment feed; carries ``recebido_em``.
    ``landed`` is ``landed_pages(pages)`` when the caller already has it."""
    landed = (landed if landed is not None else landed_pages(pages)) \
        .filter(F.col("endpoint") != LEGACY_CHILD_ENDPOINT)
    items = with_external_id(unwrap(landed, keep=("recebido_em",)))
    if not include_failed:
        items = items.join(failed_runs(landed), list(RUN_KEY), "left_anti")
    return items


def latest_per_key(items: DataFrame) -> DataFrame:
    """Per tenant, feed, run and external id, the last item seen: greatest
    ``request_no``, then ``page``, then ``posicao`` (arrival time breaks the
    tie between two landings of one page). Partial aggregation keeps the
    shuffle to one row per key and map task."""
    last = F.max(F.struct("request_no", "page", "posicao", "recebido_em", "item")).alias("m")
    return (items.groupBy("empresa_id", "endpoint", "batch_id", "id_externo").agg(last)
            .select("empresa_id", "endpoint", "batch_id", "id_externo", "m.request_no",
                    "m.page", "m.posicao", "m.item", "m.recebido_em"))


def upsert_staging(current: DataFrame, pages: DataFrame,
                   landed: DataFrame | None = None) -> DataFrame:
    """Merge the good feed runs of ``pages`` into staging ``current``.

    Returns the final staging rows with ``change``: ``inserted`` (new key),
    ``updated`` (payload differs from the initial one as a JSON value),
    ``unchanged`` (in an applied run, same value) or ``retained`` (in none).
    ``sincronizado_em`` is the arrival time of the run that last changed the
    value; ``hash_payload`` of a new value is its canonical SHA-256.
    Feeds without landed pages pass through without a shuffle.
    """
    items = run_items(pages, landed=landed)
    touched = (pages.filter(F.col("endpoint") != LEGACY_CHILD_ENDPOINT)
               .select("empresa_id", "endpoint").distinct())
    cur = current.select(*STAGING_COLUMNS)
    passthrough = (cur.join(touched, ["empresa_id", "endpoint"], "left_anti")
                   .withColumn("change", F.lit("retained")))
    affected = cur.join(touched, ["empresa_id", "endpoint"], "left_semi")

    arrived = items.select(
        *STAGING_KEY, *ARRIVAL, F.col("item").alias("payload"),
        F.sha2("item", 256).alias("digest"), F.sha2("item", 256).alias("hash_payload"),
        F.col("recebido_em").alias("sincronizado_em"), F.lit(False).alias("is_initial"))
    return merge_versions(initial_versions(affected).unionByName(arrived)).unionByName(passthrough)


def initial_versions(staging: DataFrame) -> DataFrame:
    """Staged rows as the first version of their keys, before every run."""
    return staging.select(
        *STAGING_KEY,
        F.lit(-1).cast("bigint").alias("batch_id"), F.lit(0).alias("request_no"),
        F.lit(0).alias("page"), F.lit(0).alias("posicao"),
        F.lit(None).cast("timestamp").alias("recebido_em"),
        F.col("payload"), js.digest(js.parse(F.col("payload"))).alias("digest"),
        F.col("hash_payload"), F.col("sincronizado_em"), F.lit(True).alias("is_initial"))


def merge_versions(events: DataFrame) -> DataFrame:
    """Staging rows with ``change`` from all versions of each key, whatever order they are in."""
    by_key = Window.partitionBy(*STAGING_KEY)
    in_order = by_key.orderBy(*[F.asc_nulls_first(c) for c in ARRIVAL])
    # The last item of each run is the version that run applies.
    versions = (events.withColumn("__next_batch", F.lead("batch_id").over(in_order))
                .filter(F.col("__next_batch").isNull()
                        | (F.col("__next_batch") != F.col("batch_id"))))
    by_run = by_key.orderBy("batch_id")
    versions = versions.withColumn("__prev_digest", F.lag("digest").over(by_run))
    # A version replaces the stored value only when it differs from the previous one.
    versions = versions.withColumn(
        "__starts", F.col("__prev_digest").isNull() | (F.col("__prev_digest") != F.col("digest")))

    winner = F.struct("batch_id", "payload", "hash_payload", "sincronizado_em")
    merged = versions.groupBy(*STAGING_KEY).agg(
        F.max(F.when(F.col("__starts"), winner)).alias("w"),
        F.max_by("digest", "batch_id").alias("final_digest"),
        F.max(F.when(F.col("is_initial"), F.col("digest"))).alias("initial_digest"),
        F.max(F.col("is_initial").cast("int")).alias("has_initial"),
        F.max((~F.col("is_initial")).cast("int")).alias("has_items"))
    change = (F.when(F.col("has_initial") == 0, "inserted")
              .when(F.col("has_items") == 0, "retained")
              .when(F.col("final_digest") != F.col("initial_digest"), "updated")
              .otherwise("unchanged"))
    return merged.select(*STAGING_KEY, "w.payload", "w.hash_payload", "w.sincronizado_em",
                         change.alias("change"))


def staging_change_counts(upserted: DataFrame) -> DataFrame:
    """Keys per tenant, feed and change label of one staging merge."""
    return (upserted.groupBy("empresa_id", "endpoint", "change")
            .agg(F.count(F.lit(1)).cast("bigint").alias("qtd")))


def stage_children(staging: DataFrame, children: DataFrame, now) -> DataFrame:
    """Staging with the fetched child installments (empresa_id, id_externo,
    payload) as feed ``parcelas``. A staged row is replaced, and stamped
    ``now``, only when its payload differs as a JSON value."""
    digest = js.digest(js.parse(F.col("payload")))
    arrived = children.select(
        "empresa_id", F.lit(LEGACY_CHILD_ENDPOINT).alias("endpoint"), "id_externo", "payload",
        digest.alias("hash_payload"), F.lit(now).cast("timestamp").alias("sincronizado_em"))
    is_child = F.col("endpoint") == LEGACY_CHILD_ENDPOINT
    staged = staging.select(*STAGING_COLUMNS).filter(is_child)
    same = staged.select(*STAGING_KEY, digest.alias("hash_payload"))
    changed = arrived.join(same, [*STAGING_KEY, "hash_payload"], "left_anti") \
        .select(*STAGING_COLUMNS)
    return (staging.select(*STAGING_COLUMNS).filter(~is_child)
            .unionByName(staged.join(changed, list(STAGING_KEY), "left_anti"))
            .unionByName(changed))


def run_summary(staging: DataFrame, pages: DataFrame, landed: DataFrame | None = None
                ) -> DataFrame:
    """Run-log rows with what each feed run did to the staged keys of its feed.

    Runs apply in ``batch_id`` order on top of ``staging``. ``inseridos``,
    ``atualizados`` and ``inalterados`` count the keys a run brought, by whether
    they were staged before and with an equal JSON value; ``retidos`` are the
    staged keys that it did not bring. A failed run brings nothing. Of a page
    landed twice, the later landing counts."""
    landed = landed if landed is not None else landed_pages(pages)
    log = sync_log(pages, landed)
    feed = ["empresa_id", "endpoint"]
    place = F.struct("request_no", "page", "recebido_em", "posicao")
    brought = (run_items(pages, landed=landed).withColumn("digest", js.digest(F.col("__v")))
               .groupBy(*STAGING_KEY, "batch_id").agg(F.max_by("digest", place).alias("digest")))
    # Staged rows come before every run: their batch_id is NULL.
    staged = staging.join(pages.select(*feed).distinct(), feed, "left_semi").select(
        *STAGING_KEY, F.lit(None).cast("bigint").alias("batch_id"),
        js.digest(js.parse(F.col("payload"))).alias("digest"))
    by_key = Window.partitionBy(*STAGING_KEY).orderBy("batch_id")
    is_new = F.lag(F.lit(True)).over(by_key).isNull()
    versions = staged.unionByName(brought).select(
        *feed, "batch_id", is_new.alias("is_new"),
        F.lag("digest").over(by_key).eqNullSafe(F.col("digest")).alias("is_same"))
    counts = versions.groupBy(*feed, "batch_id").agg(
        F.count_if("is_new").alias("inseridos"),
        F.count_if(~F.col("is_new") & ~F.col("is_same")).alias("atualizados"),
        F.count_if(~F.col("is_new") & F.col("is_same")).alias("inalterados"))
    initial = counts.filter(F.col("batch_id").isNull()).select(
        *feed, F.col("inseridos").alias("__initial"))
    earlier = Window.partitionBy(*feed).orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1)
    runs = (log.join(counts, list(RUN_KEY), "left").join(initial, feed, "left")
            .fillna(0, ["inseridos", "atualizados", "inalterados", "__initial"]))
    before = F.col("__initial") + F.coalesce(F.sum("inseridos").over(earlier), F.lit(0))
    return runs.select(
        *RUN_KEY, "iniciado_em", "finalizado_em", "status", "registros",
        F.col("mensagem_erro").alias("erro"), "inseridos", "atualizados", "inalterados",
        (before - F.col("atualizados") - F.col("inalterados")).alias("retidos"))


def scan_staging(staging: DataFrame, endpoints=("contas_pagar", "contas_receber"),
                 tenants=None) -> DataFrame:
    """Staged rows of the given feeds (exact match) and tenants (all if None;
    a list of ids or a DataFrame with ``empresa_id``)."""
    rows = staging.filter(F.col("endpoint").isin(*endpoints))
    if tenants is None:
        return rows
    if isinstance(tenants, DataFrame):
        return rows.join(tenants.select("empresa_id").distinct(), "empresa_id", "left_semi")
    return rows.filter(F.col("empresa_id").isin(*list(tenants)))


def sync_log(pages: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """One run-log row per feed run (child-installment feed excluded).

    ``registros`` counts items with an id on the run's valid pages before its
    first failing row (in request and page order), repeats and unchanged
    items included; identical repeated page rows count once."""
    landed = (landed if landed is not None else landed_pages(pages)) \
        .filter(F.col("endpoint") != LEGACY_CHILD_ENDPOINT)
    page_rows = (landed.select(*PAGE_KEY, "recebido_em", "error", "failed", "row_digest",
                               items_with_id_count(F.col("items")).alias("n_ids"))
                 .dropDuplicates([*PAGE_KEY, "row_digest"]))
    seq = F.struct("request_no", "page", "recebido_em")
    # First failing position per run: a partial aggregate with one row per
    # failed run, joined back, so a run of any size is spread over many tasks.
    first_fail = (page_rows.filter(F.col("failed"))
                  .groupBy(*RUN_KEY).agg(F.min(seq).alias("__first_fail")))
    with_fail = page_rows.join(first_fail, list(RUN_KEY), "left")
    counted = F.when(~F.col("failed") & (F.col("__first_fail").isNull()
                                         | (seq < F.col("__first_fail"))), F.col("n_ids"))
    first_fail_row = F.when(F.col("failed") & (seq == F.col("__first_fail")),
                            F.coalesce(F.col("error"), F.lit(INVALID_JSON_MESSAGE)))
    agg = with_fail.groupBy(*RUN_KEY).agg(
        F.min("recebido_em").alias("iniciado_em"),
        F.max("recebido_em").alias("finalizado_em"),
        F.max(F.col("failed").cast("int")).alias("any_failed"),
        F.coalesce(F.sum(counted), F.lit(0)).cast("int").alias("registros"),
        F.max(first_fail_row).alias("mensagem_erro"))
    return agg.select(
        run_id(F.col("empresa_id"), F.col("batch_id"), F.col("endpoint")).alias("run_id"),
        "empresa_id", "batch_id", "endpoint", "iniciado_em", "finalizado_em",
        F.when(F.col("any_failed") == 1, "error").otherwise("success").alias("status"),
        "registros", "mensagem_erro")


__all__ = ["upsert_staging", "latest_per_key", "run_items", "staging_change_counts",
           "stage_children", "run_summary", "scan_staging", "sync_log", "failed_runs", "run_id", "item_id", "STAGING_COLUMNS"]
