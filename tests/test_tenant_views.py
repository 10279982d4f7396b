"""Key rotation, collection measures and the dashboard of chosen tenants."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from finmart.operators import reports as R
from finmart.operators.tables import hidden_key, protect
from finmart.plans import dashboard
from finmart.plans.load_jobs import SECRET_COLUMNS, rotate_secret_key
from finmart.schemas import TABLES
from finmart.sources.tables import read_table

# Keys and secrets are made up for the test.
OLD, NEW = b"old-key-for-test", b"new-key-for-test"


def test_rotation_keeps_every_secret_and_hides_keys(spark):
    plain = spark.createDataFrame([("t1", b"one", b""), ("t2", b"two", b"three")],
                                  f"id string, {SECRET_COLUMNS[0]} binary, {SECRET_COLUMNS[1]} binary")
    old = hidden_key(spark, OLD)
    tenants = plain.select("id", *[protect(plain[c], old).alias(c) for c in SECRET_COLUMNS[:2]])
    tenants = tenants.selectExpr("*", f"binary('not encrypted') as {SECRET_COLUMNS[2]}")
    for field in TABLES["empresas"]:
        if field.name not in tenants.columns:
            tenants = tenants.selectExpr("*", f"cast(null as {field.dataType.simpleString()}) as {field.name}")
    result = rotate_secret_key(tenants, OLD, NEW)
    got = {(r.id, r.coluna): (r.impressao, r.abre_com_antiga) for r in result.collect()}
    digest = lambda secret: hashlib.sha256(secret).hexdigest()
    first, second, third = SECRET_COLUMNS
    assert got == {("t1", first): (digest(b"one"), False), ("t1", second): (None, None), ("t1", third): (None, False),
                   ("t2", first): (digest(b"two"), False), ("t2", second): (digest(b"three"), False), ("t2", third): (None, False)}
    plan = result._jdf.queryExecution().toString()
    for key in (OLD, NEW):
        assert key.decode() not in plan and key.hex() not in plan.lower()


def test_collection_measures_by_hand(spark):
    day = dt.date(2025, 7, 1)
    rows = [  # tenant, type, due, paid on, forecast, paid, status
        ("t1", "RECEBER", day - dt.timedelta(10), None, 100, 0, "ABERTA"),
        ("t1", "RECEBER", day - dt.timedelta(360), day, 300, 300, "PAGA"),
        ("t1", "RECEBER", day - dt.timedelta(361), day, 100, 100, "PAGA"),
        ("t1", "RECEBER", day, None, 40, 0, "ABERTA"),
        ("t1", "RECEBER", None, None, 60, 0, "ABERTA"),
        ("t1", "RECEBER", day - dt.timedelta(5), None, 999, 0, "CANCELADA"),
        ("t1", "PAGAR", day + dt.timedelta(5), None, 10, 0, "ABERTA")]
    facts = spark.createDataFrame(
        rows, "empresa_id string, tipo string, data_vencimento date, data_pagamento date, previsto int, pago int, status string"
    ).selectExpr("*", "cast(previsto as decimal(18,2)) valor_previsto", "cast(pago as decimal(18,2)) valor_pago",
                 "'p' parcela_id", "'n' pessoa_nome", "'d' descricao")
    tenants = spark.createDataFrame([("t1",), ("t2",)], "id string")
    got = {r.empresa_id: tuple(r)[1:] for r in R.collection_kpis(facts, tenants, day).collect()}
    assert got == {"t1": (pytest.approx(100 * 100 / 500), pytest.approx(360 * 200 / 400), None), "t2": (None, None, None)}


def test_dashboard_shows_each_report_and_only_chosen_tenants(spark, sf0001):
    names = ("empresas", "fato_parcela", "fato_venda", "dim_categoria")
    tables = {n: read_table(spark, sf0001, n) for n in names}
    chosen = dashboard.largest_tenants(tables, 2)
    rows = dashboard.tenant_dashboard(spark, sf0001, chosen).collect()
    keys = {(r.empresa_id, r.relatorio, r.posicao, r.campo) for r in rows}
    assert len(keys) == len(rows) and {r.empresa_id for r in rows} == set(chosen)
    alone = dashboard.tenant_dashboard(spark, sf0001, chosen[:1]).collect()
    assert sorted(map(str, alone)) == sorted(str(r) for r in rows if r.empresa_id == chosen[0])
    day = dt.date(2025, 7, 1)
    shown = {(r.relatorio, r.posicao, r.campo): r.valor for r in alone}
    for r in R.latest_installments(tables["fato_parcela"], day).where(f"empresa_id = '{chosen[0]}'").collect():
        assert shown["latest_installments", r.posicao, "descricao"] == r.descricao
        assert shown["latest_installments", r.posicao, "valor_previsto"] == str(r.valor_previsto or "0.00")
    plan = dashboard.dashboard_reports(tables, chosen, day)["cash_flow_series"]._jdf.queryExecution().toString()
    assert "PushedFilters: [In(empresa_id" in plan
