"""How records changed and which were deleted at their source. All small rows are
made up for the tests; expected values are worked out by hand or by a plain loop."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from finmart.operators import history
from finmart.operators import staging as S
from finmart.plans import load_jobs
from finmart.schemas import TABLES
from finmart.sources.tables import read_path, read_table, table_path
from tests import brute

AT = dt.datetime(2025, 7, 1)
ASKED = '{"data_vencimento_de": "2025-01-01", "data_vencimento_ate": "2025-12-31", "pagina": 1}'


def after(seconds):
    return AT + dt.timedelta(seconds=seconds)


def page(batch, body, error=None, endpoint="contas_pagar", number=1, seconds=None, params=ASKED):
    return ("t", endpoint, batch, 1, number, params, after(batch if seconds is None else seconds), body, error)


def tables(spark, staged, pages):
    return (spark.createDataFrame([("t", feed, key, payload, "h", AT) for feed, key, payload in staged], TABLES["raw_eventos"]),
            spark.createDataFrame(pages, TABLES["paginas"]))


def all_tables(spark, root):
    pages = read_table(spark, root, "paginas").unionByName(read_path(spark, table_path(root, "paginas_seguintes"), "paginas"))
    return read_table(spark, root, "raw_eventos"), pages


def good_runs(pages):
    """Runs that did not fail, by (batch, tenant, feed) in order, each with its last items by id."""
    runs = defaultdict(list)
    for r in pages.collect():
        runs[r["batch_id"], r["empresa_id"], r["endpoint"]].append(r)
    for key, rows in sorted(runs.items()):
        if all(r["error"] is None and (r["body"] is None or brute.loads(r["body"]) is not None) for r in rows):
            items = {}
            for r in sorted(rows, key=lambda r: (r["request_no"], r["page"], r["recebido_em"])):
                items |= {brute.item_id(i): (i, r) for i in brute.item_list(r["body"]) or [] if brute.item_id(i) is not None}
            yield key, items


def test_versions_by_hand(spark):
    staging, pages = tables(spark, [
        ("contas_pagar", "a", '{"id":"a","total":10,"pago":0,"status":"ABERTO"}'), ("vendas", "v", '{"id":"v"}')], [
        page(1, '[{"status":"ABERTO","pago":0.0,"total":1e1,"id":"a"},{"id":"b","total":"R$ 5"}]'),
        page(2, '[{"id":"a","total":10,"pago":10,"status":"PAGO","data_alteracao":"2025-07-02T10:00:00"}]'),
        page(3, '[{"id":"a","total":99}]'), page(3, None, "HTTP 500", number=2),
        page(4, '[{"id":"a","total":7},{"id":"a","total":10,"pago":0,"status":"ABERTO"}]')])
    got = [tuple(r)[2:] for r in history.installment_history(staging, pages).orderBy("id_externo", "versao").collect()]
    ten, nought = Decimal("10.00"), Decimal("0.00")
    assert got == [("a", 1, AT, after(2), None, None, ten, nought, "ABERTO"),
                   ("a", 2, after(2), after(4), None, dt.date(2025, 7, 2), ten, ten, "PAGO"),
                   ("a", 3, after(4), None, None, None, ten, nought, "ABERTO"),
                   ("b", 1, after(1), None, None, None, None, None, None)]


def test_versions_against_a_loop(spark, sf0001):
    staging, pages = all_tables(spark, sf0001)
    ledgers = "endpoint in ('contas_pagar', 'contas_receber')"
    versions = {(r["empresa_id"], r["endpoint"], r["id_externo"]): [(brute.canonical(brute.loads(r["payload"])), r["sincronizado_em"])]
                for r in staging.where(ledgers).collect()}
    for (_, tenant, feed), items in good_runs(pages.where(ledgers)):
        for key, (item, source) in items.items():
            known = versions.setdefault((tenant, feed, key), [])
            if not known or known[-1][0] != brute.canonical(item):
                known.append((brute.canonical(item), source["recebido_em"]))
    expected = {(*key, n + 1): (at, known[n + 1][1] if n + 1 < len(known) else None)
                for key, known in versions.items() for n, (_, at) in enumerate(known)}
    rows = history.installment_history(staging, pages).collect()
    got = {tuple(r)[:4]: (r["valido_de"], r["valido_ate"]) for r in rows}
    assert got == expected and len(rows) == len(got)
    assert any(key[3] > 1 for key in got)


def test_deletions_by_hand(spark):
    due = lambda key, day: '{"id":"%s","total":5,"data_vencimento":"%s"}' % (key, day)
    staging, pages = tables(spark, [
        ("contas_pagar", "gone", due("gone", "2025-12-31")), ("contas_pagar", "not asked for", due("x", "2026-01-01")),
        ("contas_pagar", "no date", '{"total":1}'), ("contas_pagar", "bad date", due("x", "soon")),
        ("contas_receber", "nothing known", due("x", "2025-05-05")), ("vendas", "sold", '{"total":"1.005"}'),
        ("vendas", "Sold", '{"total":"?"}'), ("categorias", "c", "{}")], [
        page(1, f'[{due("seen once", "2025-03-01")},{due("back", "2025-03-01")}]'),
        page(2, f'[{due("kept", "2025-03-01")}]'), page(3, f'[{due("kept", "2025-03-01")},{due("back", "2025-03-01")}]'),
        page(4, "[]"), page(5, "[{}]"), page(6, f'[{due("failed", "2025-03-01")}]'), page(6, "{", number=2),
        page(1, None, "HTTP 500", "contas_receber"), page(1, '[{"id":"other"}]', endpoint="vendas", params="{}"),
        page(1, '[{"id":"d"}]', endpoint="categorias", params="{}")])
    found = history.source_deletions(S.upsert_staging(staging, pages), pages)
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("contas_pagar", "gone", 3, Decimal("5.00")), ("contas_pagar", "seen once", 3, Decimal("5.00")),
        ("vendas", "sold", 1, Decimal("1.01")), ("vendas", "Sold", 1, None)}


def test_deleted_records_leave_staging_and_facts(spark, sf0001, monkeypatch, tmp_path):
    run = str(tmp_path / "run")
    monkeypatch.setattr(load_jobs, "run_dir", lambda spark, job: run)
    deleted = {tuple(r)[:3]: r["batch_id"] for r in load_jobs.source_deletions(spark, sf0001).collect()}
    staging, pages = all_tables(spark, sf0001)
    merged = {(r["empresa_id"], r["endpoint"], r["id_externo"]): brute.loads(r["payload"]) for r in S.upsert_staging(staging, pages).collect()}
    latest = {(tenant, feed): (batch, items) for (batch, tenant, feed), items in good_runs(pages) if items}
    expected = {}
    for (tenant, feed, key), payload in merged.items():
        batch, items = latest.get((tenant, feed), (None, {key: None}))
        if feed in history.DELETABLE_ENDPOINTS and key not in items:
            asked = brute.loads(next(iter(items.values()))[1]["parametros"])
            day = str(payload.get("data_vencimento") or "")[:10]
            if feed == "vendas" or asked["data_vencimento_de"] <= day <= asked["data_vencimento_ate"]:
                expected[tenant, feed, key] = batch
    assert deleted == expected
    left = {(r["empresa_id"], r["endpoint"], r["id_externo"]) for r in read_table(spark, run, "raw_eventos").collect()}
    assert left == merged.keys() - deleted.keys()
    rebuilt = {r[0] for r in read_table(spark, run, "tenants_refeitos").collect()}
    sales = {(r["empresa_id"], r["venda_id"]) for r in read_table(spark, run, "fato_venda").collect()}
    assert sales == {(t, key) for t, feed, key in left if feed == "vendas" and t in rebuilt}
