"""The API requests of one sync run: seven per tenant over six feeds.

Categories are fetched once per type, cost centres and accounts with the
``TODOS`` quick filter, payables and receivables over a due-date window from
1,095 days back to 730 days ahead, sales without parameters. Caller
overrides replace same-named defaults per feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.sources.pages import LEGACY_CHILD_ENDPOINT

WINDOW_DAYS_BACK = 1095
WINDOW_DAYS_AHEAD = 730
FEEDS = ("categorias", "centros_custo", "contas_financeiras", "contas_pagar",
         "contas_receber", "vendas")

PARENT_FEEDS = ("contas_pagar", "contas_receber")
REQUEST_GROUPS = 1024


def _map(pairs: dict[str, Column]) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    flat = []
    for k, v in pairs.items():
        flat += [F.lit(k), v]
    return F.create_map(*flat)


def default_requests(as_of: Column) -> list[tuple[int, str, dict[str, Column]]]:
    """(request_no, endpoint, default parameters) in request order."""
    window = {
        "data_vencimento_de": F.date_format(F.date_sub(as_of, WINDOW_DAYS_BACK), "yyyy-MM-dd"),
        "data_vencimento_ate": F.date_format(F.date_add(as_of, WINDOW_DAYS_AHEAD), "yyyy-MM-dd"),
    }
    return [
        (1, "categorias", {"tipo": F.lit("RECEITA")}),
        (2, "categorias", {"tipo": F.lit("DESPESA")}),
        (3, "centros_custo", {"filtro_rapido": F.lit("TODOS")}),
        (4, "contas_financeiras", {"filtro_rapido": F.lit("TODOS")}),
        (5, "contas_pagar", dict(window)),
        (6, "contas_receber", dict(window)),
        (7, "vendas", {}),
    ]


def feed_requests(tenants: DataFrame, as_of, overrides: dict[str, dict[str, str]] | None = None
                  ) -> DataFrame:
    """One row per tenant and request: empresa_id, request_no, endpoint,
    parametros (map). ``tenants`` has ``empresa_id``."""
    if isinstance(as_of, (dt.date, str)):
        as_of = F.lit(as_of).cast("date")
    overrides = overrides or {}
    specs = []
    for no, endpoint, defaults in default_requests(as_of):
        extra = {k: F.lit(v) for k, v in overrides.get(endpoint, {}).items()}
        merged = {**defaults, **extra}
        specs.append(F.struct(F.lit(no).alias("request_no"), F.lit(endpoint).alias("endpoint"),
                              _map(merged).alias("parametros")))
    return (tenants.select("empresa_id", F.explode(F.array(*specs)).alias("r"))
            .select("empresa_id", "r.request_no", "r.endpoint", "r.parametros"))


def installment_requests(staging: DataFrame) -> DataFrame:
    """One request per staged payable and receivable for its installments:
    empresa_id, request_no, endpoint, parametros (map), evento_tipo, evento_id.

    ``request_no`` is unique within a tenant. It is counted in groups of
    parents, so that a large tenant's requests are numbered by many tasks."""
    parents = (staging.filter(F.col("endpoint").isin(*PARENT_FEEDS))
               .select("empresa_id", F.col("endpoint").alias("evento_tipo"),
                       F.col("id_externo").alias("evento_id")).distinct()
               .withColumn("__group", F.pmod(F.xxhash64("evento_tipo", "evento_id"),
                                             F.lit(REQUEST_GROUPS)).cast("int")))
    in_group = Window.partitionBy("empresa_id", "__group").orderBy("evento_tipo", "evento_id")
    number = (F.row_number().over(in_group) - 1) * REQUEST_GROUPS + F.col("__group") + 1
    return parents.select(
        "empresa_id", number.alias("request_no"), F.lit(LEGACY_CHILD_ENDPOINT).alias("endpoint"),
        _map({"evento_id": F.col("evento_id"), "evento_tipo": F.col("evento_tipo")})
        .alias("parametros"), "evento_tipo", "evento_id")
