"""Edge cases of envelopes, external ids, casts and the staging merge,
on rows built here. The page bodies and payloads are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from finmart.functions import casts
from finmart.operators import staging as S
from finmart.operators.fields import MART_CHECKS, cast_failures, payload_fields
from finmart.schemas import PAGINAS, RAW_EVENTOS
from finmart.sources import pages as P

T0 = dt.datetime(2025, 6, 30, 12, 0)


def _pages(spark, rows):
    full = [(r[0], r[1], r[2], r[3], r[4], "{}", r[5] if len(r) > 5 else T0, r[6] if len(r) > 6
             else None, r[7] if len(r) > 7 else None) for r in rows]
    return spark.createDataFrame(full, PAGINAS)


def test_envelopes(spark):
    bodies = {
        "bare": '[{"id": 1}, {"id": 2}]',
        "itens": '{"itens": [{"id": 1}]}', "items": '{"items": [{"id": 1}]}',
        "data": '{"data": [{"id": 1}]}', "result": '{"result": [{"id": 1}]}',
        "content": '{"content": [{"id": 1}]}',
        "empty_itens": '{"itens": [], "data": [{"id": 1}, {"id": 2}]}',
        "scalar_data": '{"data": 3, "lista": [{"id": 1}]}',
        "written_order": '{"z": [{"id": "z"}], "a": [{"id": "a1"}, {"id": "a2"}]}',
        "no_list": '{"total": 0}', "bad": '{"itens": [', "null_body": None,
    }
    rows = [("t", k, 1, 1, 1, T0, v, None) for k, v in bodies.items()]
    got = {}
    for r in P.unwrap_envelope(_pages(spark, rows)).collect():
        got.setdefault(r.endpoint, []).append((r.posicao, json.loads(r.item)))
    counts = {k: len(v) for k, v in got.items()}
    assert counts == {"bare": 2, "itens": 1, "items": 1, "data": 1, "result": 1, "content": 1,
                      "scalar_data": 1, "written_order": 1}
    assert got["written_order"][0][1] == {"id": "z"}
    problems = {(r.endpoint, r.problema) for r in P.landing_problems(_pages(spark, rows)).collect()}
    assert ("no_list", "sem_lista") in problems and ("bad", "json_invalido") in problems
    assert ("empty_itens", "sem_lista") not in problems


def test_external_ids(spark):
    body = json.dumps([{"uuid": "u"}, {"codigo": 7}, {"id": 0}, {"id": ""}, {"nome": "x"},
                       {"id": None, "uuid": "v"}, 5, {"id": "AbC "}])
    ids = [r.id_externo for r in P.extract_external_id(
        _pages(spark, [("t", "vendas", 1, 1, 1, T0, body)])).orderBy("posicao").collect()]
    assert ids == ["u", "7", "0", "", "v", "AbC "]


def test_casts(spark):
    df = spark.createDataFrame(
        [("", "STRING"), ("  ", "STRING"), ("abc", "STRING"), ("1.005", "NUMBER"),
         (" 12.50 ", "STRING"), ("12,50", "STRING"), ("R$ 10", "STRING"),
         ("1234567890123456.78", "NUMBER"), ("9999999999999999.995", "STRING"),
         ("-1.005", "STRING")], "t string, k string")
    got = [(r.t, r.m, r.ok) for r in df.select(
        "t", casts.money(F.col("t"), F.col("k")).alias("m"),
        casts.money_ok(F.col("t"), F.col("k")).alias("ok")).collect()]
    assert got == [("", None, True), ("  ", None, True), ("abc", None, False),
                   ("1.005", Decimal("1.01"), True), (" 12.50 ", Decimal("12.50"), True),
                   ("12,50", None, False), ("R$ 10", None, False),
                   ("1234567890123456.78", Decimal("1234567890123456.78"), True),
                   ("9999999999999999.995", None, False), ("-1.005", Decimal("-1.01"), True)]
    dates = spark.createDataFrame([("2024-02-30",), ("2024",), ("31/12/2024",),
                                   ("2024-12-31T10:00:00-03:00",), ("",)], "t string")
    assert [(r.d, r.ok) for r in dates.select(
        casts.date(F.col("t")).alias("d"), casts.date_ok(F.col("t")).alias("ok")).collect()] == [
        (None, False), (None, False), (None, False), (dt.date(2024, 12, 31), True), (None, True)]
    words = spark.createDataFrame([("on",), (" OFF ",), ("sim",), ("1",), ("f",)], "t string")
    assert [r.b for r in words.select(casts.boolean(F.col("t")).alias("b")).collect()] == [
        True, False, None, True, False]


def test_paid_in_full_compares_before_rounding(spark):
    payloads = [("a", {"total": "10.004", "pago": "10.001", "data_alteracao": "2024-01-02"}),
                ("b", {"total": 0, "pago": 0, "data_alteracao": "2024-02-30"}),
                ("c", {"total": "5", "pago": "6", "data_alteracao": "2024-02-30"})]
    staging = spark.createDataFrame(
        [("t", "contas_pagar", i, json.dumps(p), "h", T0) for i, p in payloads], RAW_EVENTOS)
    rejects = {(r.id_externo, r.coluna) for r in
               cast_failures(payload_fields(staging), MART_CHECKS).collect()}
    assert rejects == {("c", "data_pagamento")}   # only a paid item needs its payment date


def test_merge_rules(spark):
    current = spark.createDataFrame([
        ("t", "vendas", "k1", '{"id": "k1", "a": 1, "b": 2}', "h1", T0),
        ("t", "vendas", "k2", '{"id": "k2", "a": 1}', "h2", T0),
        ("t", "vendas", "k3", '{"id": "k3"}', "h3", T0),
        ("u", "vendas", "k1", '{"id": "k1"}', "h4", T0)], RAW_EVENTOS)
    t1, t2 = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    pages = _pages(spark, [
        # run 1: k1 reordered and respaced (same value), k2 changed, k4 new twice (last wins)
        ("t", "vendas", 1, 1, 1, t1, json.dumps([{"b": 2.0, "id": "k1", "a": 1},
                                                 {"id": "k2", "a": 9}, {"id": "k4", "n": 1}])),
        ("t", "vendas", 1, 1, 2, t1, json.dumps([{"id": "k4", "n": 2}])),
        # run 2 fails on its second page: skipped whole
        ("t", "vendas", 2, 1, 1, t2, json.dumps([{"id": "k3", "x": 1}])),
        ("t", "vendas", 2, 1, 2, t2, None, "HTTP 500: erro"),
    ])
    out = {r.id_externo + r.empresa_id: r for r in S.upsert_staging(current, pages).collect()}
    assert out["k1t"].change == "unchanged" and out["k1t"].sincronizado_em == T0
    assert out["k2t"].change == "updated" and json.loads(out["k2t"].payload)["a"] == 9
    assert out["k2t"].sincronizado_em == t1
    assert out["k3t"].change == "retained"
    assert out["k4t"].change == "inserted" and json.loads(out["k4t"].payload)["n"] == 2
    assert out["k1u"].change == "retained"
    log = {r.batch_id: r for r in S.sync_log(pages).collect()}
    assert log[1].registros == 4 and log[1].status == "success"
    assert log[2].status == "error" and log[2].registros == 1
    assert log[2].mensagem_erro == "HTTP 500: erro"
