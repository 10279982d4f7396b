"""Landed API pages: one row per fetched page or failed request.

``landed_pages`` parses each page body once (map-side) and adds the row
digest used to collapse identical re-landed rows, the validity flags, and the
item list found in the body's envelope. Everything downstream works from it:
unwrapping items, extracting their external ids, fingerprints, validation and
run-log counts.

Every landing of a page counts; only rows equal in all columns count once. The
staging merge and the run log let their key-level aggregations absorb repeated
rows, and ``without_repeats`` finds them elsewhere, so that page bodies stay where
they were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions import json as js

PAGE_KEY = ("empresa_id", "endpoint", "batch_id", "request_no", "page")
RUN_KEY = ("empresa_id", "batch_id", "endpoint")
ID_MEMBERS = ("id", "uuid", "codigo")
LEGACY_CHILD_ENDPOINT = "parcelas"
# Groups of pages in which repeated rows are looked for; their numbers are broadcast.
REPEAT_GROUPS = 1 << 18


def row_digest(df: DataFrame) -> Column:
    """SHA-256 over every column of a page row (NULL-aware): equal exactly for
    identical rows."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n"))
             for c in df.columns]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def without_repeats(pages: DataFrame) -> DataFrame:
    """The page rows, of equal ones one.

    Equal rows agree in all that stands beside the body, which is read first, without
    the bodies. Only rows in a group where that repeats are then shuffled and compared."""
    group = F.pmod(F.xxhash64(*[c for c in pages.columns if c != "body"]), F.lit(REPEAT_GROUPS)).cast("int")
    beside = pages.drop("body")
    repeated = F.broadcast(beside.groupBy(*beside.columns).count().where("count > 1").select(group.alias("__group")).distinct())
    grouped = pages.withColumn("__group", group)
    return (grouped.join(repeated, "__group", "left_anti").select(*pages.columns).unionByName(
        grouped.join(repeated, "__group", "left_semi").select(*pages.columns).dropDuplicates()))


def landed_pages(pages: DataFrame) -> DataFrame:
    """Page rows with ``row_digest``, ``json_valid``, ``failed`` and ``items``.

    ``failed`` marks a row that fails its feed run: a request error, or a body
    that is not valid JSON. A NULL body without error is valid and empty."""
    body_text = F.col("body")
    parsed = pages.select(*pages.columns, row_digest(pages).alias("row_digest"),
                          js.once(js.parse(body_text)).alias("__body"))
    json_valid = F.col("__body").isNotNull()
    invalid = body_text.isNotNull() & ~json_valid
    return parsed.select(
        *pages.columns, "row_digest",
        json_valid.alias("json_valid"),
        (F.col("error").isNotNull() | invalid).alias("failed"),
        js.once(F.when(json_valid, js.item_list(body_text, F.col("__body")))).alias("items"))


def item_id(v: Column) -> Column:
    """External id of an item: first non-null of ``id``, ``uuid``, ``codigo``
    as text (``""`` and ``"0"`` are valid ids); NULL for non-objects."""
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    return F.when(is_object, F.coalesce(*[js.text(v, f"$.{m}") for m in ID_MEMBERS]))


def items_with_id_count(items: Column) -> Column:
    """Number of items in a page's list that carry an external id."""
    return F.size(F.filter(F.coalesce(items, F.array()), lambda x: item_id(x).isNotNull()))


def unwrap(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per list element of every valid page: page key, ``posicao``
    (from 0), the element as Variant ``__v`` and its canonical text ``item``.
    ``keep`` lists extra page columns to carry."""
    base = landed.filter(F.col("items").isNotNull())
    exploded = base.select(*PAGE_KEY, *keep, F.posexplode("items").alias("posicao", "__v"))
    return exploded.select(*PAGE_KEY, *keep, F.col("posicao").cast("int").alias("posicao"),
                           "__v", js.canonical(F.col("__v")).alias("item"))


def page_items(pages: DataFrame) -> DataFrame:
    """Unwrapped items of every landing, with its arrival time."""
    return unwrap(landed_pages(without_repeats(pages)), keep=("recebido_em",))


def unwrap_envelope(pages: DataFrame) -> DataFrame:
    """One row per item of every landed page, whatever the envelope shape;
    identical repeated page rows count once."""
    return page_items(pages).select(*PAGE_KEY, "posicao", "item")


def with_external_id(items: DataFrame) -> DataFrame:
    """Unwrapped items that are objects with an external id, plus ``id_externo``."""
    return (items.withColumn("id_externo", item_id(F.col("__v")))
            .filter(F.col("id_externo").isNotNull()))


def extract_external_id(pages: DataFrame) -> DataFrame:
    """Unwrapped items with their external id; items without one are dropped."""
    return with_external_id(page_items(pages)).select(*PAGE_KEY, "posicao", "id_externo", "item")


def fingerprint_payloads(pages: DataFrame) -> DataFrame:
    """Items with external id and a SHA-256 digest of their canonical JSON:
    equal digests exactly for equal JSON values. Repeated page rows are dropped by
    the digests of their items."""
    items = with_external_id(unwrap(landed_pages(pages), keep=("row_digest",)))
    return (items.select(*PAGE_KEY, "row_digest", "posicao", "id_externo", F.sha2("item", 256).alias("digest"))
            .distinct().drop("row_digest"))


def landing_problems(pages: DataFrame) -> DataFrame:
    """Per landed page and problem found: failed request (``erro_requisicao``),
    invalid JSON (``json_invalido``), valid JSON without a list (``sem_lista``;
    an empty list is fine), and extra identical copies (``duplicada``)."""
    landed = landed_pages(pages)
    body = F.col("body")
    problems = F.array(
        F.when(F.col("error").isNotNull(), F.lit("erro_requisicao")),
        F.when(body.isNotNull() & ~F.col("json_valid"), F.lit("json_invalido")),
        F.when(F.col("json_valid") & F.col("items").isNull(), F.lit("sem_lista")))
    per_row = (landed.select(*PAGE_KEY, F.explode(F.filter(problems, lambda p: p.isNotNull()))
                             .alias("problema"))
               .groupBy(*PAGE_KEY, "problema").agg(F.count(F.lit(1)).alias("qtd")))
    copies = (landed.groupBy(*PAGE_KEY, "row_digest").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1)
              .groupBy(*PAGE_KEY).agg(F.sum(F.col("n") - 1).alias("qtd"))
              .select(*PAGE_KEY, F.lit("duplicada").alias("problema"), "qtd"))
    return per_row.unionByName(copies).withColumn("qtd", F.col("qtd").cast("bigint"))


def quarantine_split(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) page rows: each identical group keeps one copy;
    rows with a problem and the extra copies go to quarantine."""
    landed = landed_pages(pages)
    bad = F.col("error").isNotNull() | (F.col("body").isNotNull() & ~F.col("json_valid")) | (
        F.col("json_valid") & F.col("items").isNull())
    w = Window.partitionBy(*PAGE_KEY, "row_digest").orderBy("recebido_em")
    ranked = landed.withColumn("__copy", F.row_number().over(w))
    clean = ranked.filter(~bad & (F.col("__copy") == 1)).select(*pages.columns)
    quarantined = ranked.filter(bad | (F.col("__copy") > 1)).select(
        *pages.columns,
        F.when(F.col("__copy") > 1, "duplicada")
        .when(F.col("error").isNotNull(), "erro_requisicao")
        .when(~F.col("json_valid"), "json_invalido")
        .otherwise("sem_lista").alias("problema"))
    return clean, quarantined
