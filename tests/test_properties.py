"""Properties: replays change nothing, tenants are independent, reports
reconcile with each other, and the money cast agrees with exact decimals."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from finmart.functions import casts
from finmart.operators import reports as R
from finmart.operators import staging as S
from finmart.sources.tables import read_table
from tests.compare import rows_of_spark


def test_replayed_pages_change_nothing(spark, sf001):
    pages = read_table(spark, sf001, "paginas")
    once = S.upsert_staging(read_table(spark, sf001, "raw_eventos"), pages).drop("change")
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = S.upsert_staging(once, pages)
    assert twice.filter(~F.col("change").isin("unchanged", "retained")).count() == 0
    cols = ["empresa_id", "endpoint", "id_externo", "payload", "sincronizado_em"]
    assert rows_of_spark(twice.select(*cols)) == rows_of_spark(once.select(*cols))


def test_one_tenant_never_affects_another(spark, sf001):
    facts = read_table(spark, sf001, "fato_parcela")
    tenant = facts.select("empresa_id").orderBy("empresa_id").first()[0]
    alone = facts.filter(F.col("empresa_id") == tenant)
    for report in (R.daily_cash_flow, lambda f: R.receivables_aging(f, "2025-07-01"),
                   lambda f: R.latest_installments(f, "2025-07-01", 500)):
        full = report(facts).filter(F.col("empresa_id") == tenant)
        assert rows_of_spark(full) == rows_of_spark(report(alone))


def test_aging_detail_reconciles_with_receivables_aging(spark, sf001):
    facts = read_table(spark, sf001, "fato_parcela")
    labels = dict(zip(R.AGING_DETAIL_LABELS, R.AGING_LABELS))
    detail = {(r.empresa_id, labels.get(r.faixa)): (r.qtd_parcelas, r.saldo_aberto)
              for r in R.aging_detail(facts, "2025-07-01").filter("tipo = 'RECEBER'").collect()}
    aging = {(r.empresa_id, r.faixa): (r.qtd_parcelas, r.saldo_aberto)
             for r in R.receivables_aging(facts, "2025-07-01").collect()}
    assert detail == aging


def test_running_balance_ends_at_actual_net(spark, sf001):
    facts = read_table(spark, sf001, "fato_parcela")
    series = R.cash_flow_series(facts)
    last = {r.empresa_id: r.saldo_acumulado for r in R.running_balance(series)
            .withColumn("n", F.max("posicao").over(Window.partitionBy("empresa_id")))
            .filter("posicao = n").collect()}
    totals = {r.empresa_id: r.saldo_realizado for r in R.cash_flow_totals(facts).collect()}
    assert last == totals


def _expected_money(text: str):
    s = text.strip(" \t\n\r\x0b\x0c")
    if not s:
        return None
    try:
        value = Decimal(s)
    except Exception:
        return "bad"
    if not all(c.isdigit() or c in "+-." for c in s) or s.count(".") > 1 or s.endswith(".") \
            or s.startswith(".") or s.lstrip("+-").startswith("."):
        return "bad"
    rounded = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return rounded if abs(rounded) < Decimal(10) ** 16 else "bad"


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=3,
                min_value=Decimal("-1e17"), max_value=Decimal("1e17")).map(str),
    st.from_regex(r"[ \t]?[+-]?[0-9]{1,18}(\.[0-9]{1,4})?[ \t]?", fullmatch=True),
    st.text(alphabet="0123456789.,-R$ e", max_size=8)), min_size=1, max_size=60))
def test_money_cast_matches_exact_decimals(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.v, r.ok) for r in df.select(
        casts.money(F.col("t"), F.lit("STRING")).alias("v"),
        casts.money_ok(F.col("t"), F.lit("STRING")).alias("ok")).collect()]
    for text, (value, ok) in zip(texts, got):
        want = _expected_money(text)
        if want == "bad":
            assert not ok and value is None, text
        else:
            assert ok and value == want, text


def test_report_refresh_counts_match_each_report(spark, sf001):
    from finmart.plans import refresh
    from finmart.plans.params import as_of
    got = {(r.relatorio, r.empresa_id): r.linhas
           for r in refresh.report_refresh(spark, sf001).collect()}
    tables = {n: read_table(spark, sf001, n) for n in
              ("empresas", "fato_parcela", "fato_venda", "dim_categoria", "sync_control")}
    want = {}
    for name, df in refresh.all_reports(tables, as_of(spark)).items():
        for r in df.groupBy("empresa_id").count().collect():
            want[(name, r.empresa_id)] = r["count"]
    assert got == want
    assert {name for name, _ in got} == set(refresh.all_reports(tables, as_of(spark)))
