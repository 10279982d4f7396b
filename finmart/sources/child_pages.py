"""Child-installment pages of the older flow: for each payable or
receivable, the API was asked for its installments, one request per parent
(``parametros`` names the parent's ``evento_id`` and ``evento_tipo``). Each
fetched item is staged as feed ``parcelas`` with the parent written into the
payload as ``_evento_id`` and ``_evento_tipo``. A parent whose request failed
is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions import json as js
from finmart.sources.pages import (LEGACY_CHILD_ENDPOINT, PAGE_KEY, items_with_id_count,
                                   landed_pages, unwrap, with_external_id)

PARENT_KEY = ("empresa_id", "evento_tipo", "evento_id")


def _as_variant(value):
    """A text column as a JSON string Variant (NULL stays JSON null)."""
    return js.field(F.to_variant_object(F.struct(value.alias("x"))), "$.x")


def fan_out_installments(pages: DataFrame, arrival=("batch_id", "request_no", "posicao", "recebido_em")) -> DataFrame:
    """One row per child installment key: empresa_id, id_externo, evento_id,
    evento_tipo, payload (canonical JSON). When a key repeats, the item that is
    last by ``arrival`` wins."""
    child = pages.filter(F.col("endpoint") == LEGACY_CHILD_ENDPOINT)
    failed = (child.filter(F.col("error").isNotNull())
              .select("empresa_id", "batch_id", "request_no").distinct())
    landed = landed_pages(child.join(failed, ["empresa_id", "batch_id", "request_no"],
                                     "left_anti"))
    landed = landed.filter(F.col("json_valid"))
    params = js.parse(F.col("parametros"))
    landed = landed.select("*", js.text(params, "$.evento_id").alias("evento_id"),
                           js.text(params, "$.evento_tipo").alias("evento_tipo"))
    items = with_external_id(unwrap(landed, keep=("evento_id", "evento_tipo", "recebido_em")))
    members = F.try_variant_get(F.col("__v"), "$", "map<string,variant>")
    tagged = F.map_concat(
        F.map_filter(members, lambda k, v: ~k.isin("_evento_id", "_evento_tipo")),
        F.create_map(F.lit("_evento_id"), _as_variant(F.col("evento_id")),
                     F.lit("_evento_tipo"), _as_variant(F.col("evento_tipo"))))
    rows = items.select("empresa_id", "id_externo", "evento_id", "evento_tipo", "batch_id",
                        "request_no", "page", "posicao", "recebido_em",
                        js.canonical(F.to_variant_object(tagged)).alias("payload"))
    best = F.max(F.struct(*arrival, "evento_id",
                          "evento_tipo", "payload")).alias("m")
    return (rows.groupBy("empresa_id", "id_externo").agg(best)
            .select("empresa_id", "id_externo", "m.evento_id", "m.evento_tipo", "m.payload"))


def answers_to(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """The child-installment pages that answer one of ``requests``: those whose
    parameters name its tenant's parent. Adds ``evento_tipo`` and ``evento_id``."""
    params = js.parse(F.col("parametros"))
    named = pages.filter(F.col("endpoint") == LEGACY_CHILD_ENDPOINT).select(
        "*", *[js.text(params, f"$.{c}").alias(c) for c in PARENT_KEY[1:]])
    return named.join(requests.select(*PARENT_KEY), list(PARENT_KEY), "left_semi")


def _counted(answers: DataFrame) -> DataFrame:
    """Answers with ``valid`` and ``n_ids``, the items with an external id."""
    return landed_pages(answers).select(
        *PARENT_KEY, "batch_id", "request_no", "recebido_em",
        (F.col("error").isNull() & F.col("json_valid")).alias("valid"),
        items_with_id_count(F.col("items")).cast("bigint").alias("n_ids"))


def request_results(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """What came back for each request: ``status`` is ``success`` when any answer
    is valid, ``error`` when all failed, NULL without one; ``registros`` counts
    the latest valid answer's items with an external id."""
    latest = F.max(F.when(F.col("valid"), F.struct("batch_id", "request_no", "recebido_em",
                                                   "n_ids")))
    results = _counted(answers).groupBy(*PARENT_KEY).agg(latest.alias("latest")).select(
        *PARENT_KEY, F.when(F.col("latest").isNull(), "error").otherwise("success").alias("status"),
        F.coalesce("latest.n_ids", F.lit(0)).cast("bigint").alias("registros"))
    return (requests.select(*PARENT_KEY).join(results, list(PARENT_KEY), "left")
            .select(*PARENT_KEY, "status", "registros"))


def child_log(answers: DataFrame) -> DataFrame:
    """Per tenant and run, the child feed's start, end and number of items. One
    parent's failure is skipped, so it does not fail the feed."""
    return (_counted(answers).groupBy("empresa_id", "batch_id").agg(
        F.min("recebido_em").alias("iniciado_em"), F.max("recebido_em").alias("finalizado_em"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("n_ids"))), F.lit(0)).cast("int")
        .alias("registros")))


__all__ = ["fan_out_installments", "answers_to", "request_results", "child_log", "PAGE_KEY"]
