"""Cash-flow NULLs, exact JSON handling and state that sync runs carry forward.

Expected values are worked out by hand; all rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finmart.functions import json as js
from finmart.operators import mart as M
from finmart.operators import reports as R
from finmart.plans import sync
from finmart.schemas import MART_TABLES, TABLES
from finmart.sources import pages as P


def test_cash_flow_is_null_only_when_every_row_feeds_null(spark):
    day = dt.date(2025, 7, 1)
    rows = [("a", "RECEBER", None), ("a", "PAGAR", Decimal("5.00")), ("b", "RECEBER", None)]
    facts = spark.createDataFrame(
        [(t, kind, day, day, None, paid) for t, kind, paid in rows],
        "empresa_id string, tipo string, data_vencimento date, data_pagamento date, "
        "valor_previsto decimal(18,2), valor_pago decimal(18,2)")
    got = {r["empresa_id"]: (r["entrada_realizada"], r["saida_realizada"])
           for r in R.daily_cash_flow(facts).collect()}
    assert got == {"a": (0, 5), "b": (None, 0)}


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (" [1] ", True), ("null", True), ('"x"', True), ("[1] garbage", False),
    ('{"a":1}{"b":2}', False), ("1,2", False), ("1] [2", False), ("", False), ('{"a":', False)])
def test_only_whole_texts_are_json(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(js.parse(F.col("t")).isNotNull())
    assert row.first()[0] is valid


def test_ids_keep_numbers_as_written_and_digests_compare_values(spark):
    body = '[{"id":1.50,"v":"say \\"1.50\\""},{"id":1.5},{"id":7,"v":1e3},{"id":7,"v":1000},{"id":7,"v":1000.0}]'
    pages = spark.createDataFrame(
        [("t", "vendas", 1, 1, 1, "{}", dt.datetime(2025, 7, 1), body, None)], TABLES["paginas"])
    ids = [r["id_externo"] for r in P.extract_external_id(pages).orderBy("posicao").collect()]
    assert ids == ["1.50", "1.5", "7", "7", "7"]
    digests = [r["digest"] for r in P.fingerprint_payloads(pages).orderBy("posicao").collect()]
    assert len(set(digests[2:])) == 1 and len(set(digests)) == 3


def test_every_landing_of_a_page_counts(spark):
    at = dt.datetime(2025, 7, 1)
    page = ("t", "vendas", 1, 1, 1, "{}")
    rows = [(*page, at, '[{"id":"a"}]', None), (*page, at, '[{"id":"a"}]', None),
            (*page, at + dt.timedelta(seconds=5), None, "HTTP 500")]
    pages = spark.createDataFrame(rows, TABLES["paginas"])
    assert [r["item"] for r in P.unwrap_envelope(pages).collect()] == ['{"id":"a"}']


def test_a_tenant_with_a_repeated_key_is_blocked_alone(spark):
    staged = [(t, "centros_custo", i, '{"id":"%s","nome":"n"}' % i, "h", dt.datetime(2025, 7, 1))
              for t, i in (("bad", "1"), ("bad", "1"), ("good", "1"))]
    staging = spark.createDataFrame(staged, TABLES["raw_eventos"])
    empty = {n: spark.createDataFrame([], TABLES[n]) for n in MART_TABLES}
    build = M.build_mart(staging, empty["dim_categoria"], empty["fato_parcela"], empty["fato_venda"])
    build = M.without_repeated_keys(build, lambda bad: bad)
    assert [r["empresa_id"] for r in build.tables["dim_centro_custo"].collect()] == ["good"]
    assert [r["empresa_id"] for r in build.blocked.collect()] == ["bad"]
