"""Account statements and feed freshness on rows made up for the tests, with
expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from finmart.operators import reports as R
from finmart.schemas import TABLES

AT = lambda hour: dt.datetime(2025, 7, 1, hour)


def test_statement_carries_the_balance_from_day_to_day(spark):
    accounts = spark.createDataFrame([("t", "k", "Bank", None, Decimal(100), True), ("t", "idle", "Cash", None, None, True)],
                                     TABLES["dim_conta_financeira"])
    day = lambda n: dt.date(2025, 7, n)
    rows = [("t", "k", "RECEBER", day(2), 50), ("t", "k", "PAGAR", day(2), 20), ("t", "k", "PAGAR", day(1), 200), ("t", "k", "PAGAR", None, 9),
            ("t", "k", "", day(3), 9), ("t", None, "PAGAR", day(3), 9), ("t", "new", "RECEBER", day(1), None), ("u", "k", "RECEBER", day(1), 7)]
    paid = spark.createDataFrame([(*r[:4], r[4] and Decimal(r[4])) for r in rows],
                                 "empresa_id string, conta_id string, tipo string, data_pagamento date, valor_pago decimal(18,2)")
    got = {(r.empresa_id, r.conta_id, r.data): (r.nome, int(r.entradas), int(r.saidas), int(r.saldo))
           for r in R.account_statement(accounts, paid).collect()}
    assert got == {
        ("t", "k", None): ("Bank", 0, 0, 100), ("t", "k", day(1)): ("Bank", 0, 200, -100), ("t", "k", day(2)): ("Bank", 50, 20, -70),
        ("t", "idle", None): ("Cash", 0, 0, 0), ("t", "new", None): (None, 0, 0, 0), ("t", "new", day(1)): (None, 0, 0, 0),
        ("u", "k", None): (None, 0, 0, 0), ("u", "k", day(1)): (None, 7, 0, 7)}


def test_only_runs_after_the_last_success_make_a_feed_stale(spark):
    tenant = lambda i, active, synced: (i, i, None, None, active, None, None, None, None, None, synced, 60, AT(9), AT(0), AT(0))
    tenants = spark.createDataFrame([tenant("t", True, True), tenant("off", False, True), tenant("paused", True, False)], TABLES["empresas"])
    runs = [("vendas", 1, "error", "old"), ("vendas", 2, "success", None), ("vendas", 3, "error", "first"), ("vendas", 4, "running", None),
            ("vendas", 4, "error", "last"), ("categorias", 1, "error", "x"), ("categorias", 2, "success", None), ("contas_pagar", 1, "error", None)]
    log = spark.createDataFrame([(n, "t", feed, AT(hour), None, status, None, text) for n, (feed, hour, status, text) in enumerate(runs)],
                                TABLES["sync_control"])
    got = {r.endpoint: (r.empresa_id, r.ultimo_sync_em, r.ultimo_sucesso, r.falhas, r.interrompidos, r.erro) for r in R.feed_freshness(tenants, log).collect()}
    never = ("t", AT(9), None, 0, 0, None)
    assert got == {"vendas": ("t", AT(9), AT(2), 2, 1, "last"), "categorias": ("t", AT(9), AT(2), 0, 0, None), "contas_pagar": ("t", AT(9), None, 1, 0, None),
                   "contas_receber": never, "centros_custo": never, "contas_financeiras": never}
