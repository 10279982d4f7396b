"""A small hand-built ledger with hand-computed expectations.

Tenant A has categories c1 Serviços and c2 Produtos (RECEITA) and d1 Aluguel
(DESPESA); tenant B reuses A's ids. The reporting day is 2024-06-30.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from finmart.operators import mart as M
from finmart.operators import reports as R
from finmart.operators.fields import MART_CHECKS, cast_failures, payload_fields

AS_OF = dt.date(2024, 6, 30)
D = Decimal


def _item(i, due, total, pago, status, cat, alter=None):
    p = {"id": i, "data_vencimento": due, "total": total, "pago": pago, "status": status,
         "categorias": [{"id": cat}] if cat else []}
    if alter:
        p["data_alteracao"] = alter
    return p


LEDGER = [
    ("A", "contas_receber", _item("r1", "2024-06-30", 100, 0, "ABERTA", "c1")),
    ("A", "contas_receber", _item("r2", "2024-06-29", 200, 50, "PARCIAL", "c1", "2024-06-20")),
    ("A", "contas_receber", _item("r3", "2024-05-31", 300, None, "ABERTA", "c2")),
    ("A", "contas_receber", _item("r4", "2024-05-30", 400, 0, "ABERTA", None)),
    ("A", "contas_receber", _item("r5", "2024-04-01", 500, 0, "ABERTA", "c1")),
    ("A", "contas_receber", _item("r6", "2024-03-31", 600, 0, "ABERTA", "c1")),
    ("A", "contas_receber", _item("r7", "2024-06-10", 700, 700, "PAGA", "c1",
                                  "2024-06-12T10:00:00")),
    ("A", "contas_receber", _item("r8", "2024-06-15", 800, 0, "CANCELADA", "c1")),
    ("A", "contas_receber", _item("r9", "", 900, 0, "ABERTA", "c2")),
    ("A", "contas_receber", _item("r10", "2024-06-20", 50, 0, None, "c2")),
    ("A", "contas_pagar", _item("p1", "2024-06-05", 250, 250, "PAGA", "d1", "2024-06-12")),
    ("A", "contas_pagar", _item("p2", "2024-07-30", 120, 0, "ABERTA", "d1")),
    ("B", "contas_receber", _item("r1", "2024-06-29", 10, 0, "ABERTA", "c1")),
]
CATEGORIES = [("A", "c1", "Serviços", "RECEITA"), ("A", "c2", "Produtos", "RECEITA"),
              ("A", "d1", "Aluguel", "DESPESA"), ("B", "c1", "Royalties", "RECEITA")]


@pytest.fixture(scope="module")
def facts(spark):
    staging = spark.createDataFrame(
        [(t, ep, p["id"], json.dumps(p), "h", dt.datetime(2024, 7, 1)) for t, ep, p in LEDGER],
        "empresa_id string, endpoint string, id_externo string, payload string, "
        "hash_payload string, sincronizado_em timestamp")
    fields = payload_fields(staging)
    blocked = M.blocked_tenants(cast_failures(fields, MART_CHECKS), staging)
    return M.fact_installments(fields, blocked).cache()


@pytest.fixture(scope="module")
def categories(spark):
    return spark.createDataFrame(
        [(t, c, n, tp, True, None, False) for t, c, n, tp in CATEGORIES],
        "empresa_id string, categoria_id string, nome string, tipo string, ativo boolean, "
        "categoria_pai_id string, considera_custo_dre boolean")


def _by(df, *cols):
    return {tuple(r[c] for c in cols): r for r in df.collect()}


def test_facts_mapping(facts):
    rows = _by(facts, "empresa_id", "parcela_id")
    assert len(rows) == 13
    assert rows[("A", "r2")].data_pagamento is None          # part-paid: no payment date
    assert rows[("A", "r7")].data_pagamento == dt.date(2024, 6, 12)
    assert rows[("A", "r9")].data_vencimento is None
    assert rows[("A", "p1")].tipo == "PAGAR"
    assert rows[("B", "r1")].valor_previsto == D("10.00")


def test_receivables_aging(facts):
    got = {(r.empresa_id, r.faixa): (r.qtd_parcelas, r.saldo_aberto)
           for r in R.receivables_aging(facts, AS_OF).collect()}
    assert got == {("A", "A vencer"): (1, D("100")), ("A", "01-30 dias"): (2, D("450")),
                   ("A", "31-60 dias"): (1, D("400")), ("A", "61-90 dias"): (1, D("500")),
                   ("A", "90+ dias"): (1, D("600")), ("A", None): (1, D("900")),
                   ("B", "01-30 dias"): (1, D("10"))}


def test_cash_flow(facts):
    daily = _by(R.daily_cash_flow(facts).filter("empresa_id = 'A'"), "data_ref")
    assert len(daily) == 11
    assert daily[(dt.date(2024, 6, 12),)].entrada_realizada == D("700")
    assert daily[(dt.date(2024, 6, 12),)].saida_realizada == D("250")
    assert daily[(dt.date(2024, 6, 29),)].entrada_prevista == D("200")
    assert daily[(dt.date(2024, 6, 15),)].entrada_prevista == D("800")
    assert daily[(None,)].entrada_prevista == D("900")
    t = _by(R.cash_flow_totals(facts), "empresa_id")[("A",)]
    assert (t.total_entrada_realizada, t.total_saida_realizada, t.saldo_realizado) == (
        D("700"), D("250"), D("450"))
    assert (t.total_entrada_prevista, t.total_saida_prevista, t.saldo_previsto) == (
        D("3850"), D("120"), D("3730"))
    series = R.cash_flow_series(facts)
    balance = sorted((r.posicao, r.data, r.saldo_acumulado)
                     for r in R.running_balance(series).filter("empresa_id = 'A'").collect())
    assert all(b == 0 for _, d, b in balance if d is not None and d < dt.date(2024, 6, 12))
    assert all(b == D("450") for _, d, b in balance if d is None or d >= dt.date(2024, 6, 12))
    assert balance[-1][1] is None                                # undated group last
    horizon = _by(R.cash_flow_horizon(facts, AS_OF).filter("empresa_id = 'A'"), "data_ref")
    assert horizon[(dt.date(2024, 6, 30),)].saldo == D("100")
    assert horizon[(dt.date(2024, 7, 30),)].saldo == D("-120")
    assert len(horizon) == 2


def test_realized_and_top_categories(facts, categories):
    got = {(r.empresa_id, r.categoria): r.realizado
           for r in R.realized_by_category(facts, categories, AS_OF).collect()}
    assert got == {("A", "Aluguel"): D("250"), ("A", "Serviços"): D("700")}
    statement = R.monthly_income_statement(facts, categories)
    top = sorted((r.posicao, r.categoria, r.realizado, r.previsto)
                 for r in R.top_categories(statement).filter("empresa_id = 'A'").collect())
    assert top == [(1, "Serviços", D("750"), D("2100")), (2, "Produtos", D("0"), D("1250")),
                   (3, "(sem categoria)", D("0"), D("400"))]


def test_financial_kpis(spark, facts):
    tenants = spark.createDataFrame([("A",), ("B",), ("C",)], "id string")
    k = _by(R.financial_kpis(facts, tenants, AS_OF), "empresa_id")
    a = k[("A",)]
    assert (a.total_a_receber, a.total_recebido, a.receber_vencido, a.qtd_receber) == (
        D("3750"), D("750"), D("2000"), 9)
    assert (a.total_a_pagar, a.total_pago, a.pagar_vencido, a.qtd_pagar) == (
        D("370"), D("250"), D("0"), 2)
    assert a.saldo_projetado == D("2880")
    assert k[("C",)].saldo_projetado == 0 and k[("C",)].qtd_receber == 0


def test_situation_and_latest(facts):
    status = _by(R.installment_status(facts, AS_OF), "empresa_id", "parcela_id")
    assert status[("A", "r8")].situacao_calculada == "CANCELADO"
    assert status[("A", "r7")].situacao_calculada == "LIQUIDADO"
    assert status[("A", "r2")].situacao_calculada == "VENCIDO"
    assert status[("A", "r2")].dias_atraso == 1
    assert status[("A", "r1")].situacao_calculada == "A_VENCER"
    assert status[("A", "r9")].situacao_calculada == "ABERTO"
    latest = R.latest_installments(facts, AS_OF, 3).filter("empresa_id = 'A'")
    assert [r.parcela_id for r in latest.orderBy("posicao").collect()] == ["p2", "r1", "r2"]


def test_type_filters_and_tenant_filter(facts):
    latest = R.latest_installments(facts, AS_OF, 3, tipo="RECEBER").filter("empresa_id = 'A'")
    assert [r.parcela_id for r in latest.orderBy("posicao").collect()] == ["r1", "r2"]
    aging = R.aging_detail(facts, AS_OF, tipo="PAGAR")
    assert {r.tipo for r in aging.collect()} == {"PAGAR"}
    assert {r.empresa_id for r in R.for_tenants(facts, ["B"]).collect()} == {"B"}
