"""What each sync run did to staging, and the installments asked for per parent.

Expected values are worked out by hand or by a plain loop; small rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from finmart.operators import staging as S
from finmart.schemas import TABLES
from finmart.sources import child_pages as C
from finmart.sources.requests import installment_requests
from finmart.sources.tables import read_path, read_table, table_path
from tests import brute

AT = dt.datetime(2025, 7, 1)


def page(batch, body, error=None, endpoint="vendas", number=1, request=1, after=0, params="{}"):
    return ("t", endpoint, batch, request, number, params, AT + dt.timedelta(seconds=after), body, error)


def staged(key, payload, endpoint="vendas", at=AT):
    return ("t", endpoint, key, payload, "h", at)


def test_run_summary_by_hand(spark):
    staging = spark.createDataFrame(
        [staged("a", '{"id":"a","v":1}'), staged("b", '{"id":"b"}'), staged("x", "{}", "categorias")],
        TABLES["raw_eventos"])
    pages = spark.createDataFrame([
        page(1, '[{"id":"a","v":1.0},{"id":"c"},{"id":"c"}]'),
        page(2, None, "HTTP 500"),
        page(2, '[{"id":"d"}]', number=2),
        # The page fetched again holds the item at another position; the later landing counts.
        page(3, '[{"id":"b"},{"id":"a","v":1}]'), page(3, '[{"id":"a","v":2}]', after=5),
        page(4, "[]")], TABLES["paginas"])
    got = {r["batch_id"]: (r["status"], r["inseridos"], r["atualizados"], r["inalterados"], r["retidos"])
           for r in S.run_summary(staging, pages).collect()}
    assert got == {1: ("success", 1, 0, 1, 1), 2: ("error", 0, 0, 0, 3),
                   3: ("success", 0, 1, 1, 1), 4: ("success", 0, 0, 0, 3)}


def test_run_summary_against_a_loop(spark, sf0001):
    pages = read_table(spark, sf0001, "paginas").unionByName(
        read_path(spark, table_path(sf0001, "paginas_seguintes"), "paginas"))
    staging = read_table(spark, sf0001, "raw_eventos")
    now = defaultdict(dict)
    for r in staging.collect():
        now[r["empresa_id"], r["endpoint"]][r["id_externo"]] = brute.canonical(brute.loads(r["payload"]))
    runs = defaultdict(list)
    for r in pages.where("endpoint <> 'parcelas'").collect():
        runs[r["batch_id"], r["empresa_id"], r["endpoint"]].append(r)
    expected = {}
    for (batch, tenant, feed), rows in sorted(runs.items()):
        table, brought = now[tenant, feed], {}
        if all(r["error"] is None and (r["body"] is None or brute.loads(r["body"]) is not None) for r in rows):
            for r in sorted(rows, key=lambda r: (r["request_no"], r["page"], r["recebido_em"])):
                for item in brute.item_list(r["body"]) or []:
                    if brute.item_id(item) is not None:
                        brought[brute.item_id(item)] = brute.canonical(item)
        new, same = brought.keys() - table.keys(), sum(table.get(k) == v for k, v in brought.items())
        expected[tenant, batch, feed] = (len(new), len(brought) - len(new) - same, same, len(table.keys() - brought.keys()))
        table.update(brought)
    got = {(r["empresa_id"], r["batch_id"], r["endpoint"]): (r["inseridos"], r["atualizados"], r["inalterados"], r["retidos"])
           for r in S.run_summary(staging, pages).collect()}
    assert got == expected


def test_installments_asked_for_per_parent(spark):
    staging = spark.createDataFrame(
        [staged(k, "{}", feed) for k, feed in (("1", "contas_pagar"), ("1", "contas_receber"),
                                               ("2", "contas_pagar"), ("3", "contas_pagar"), ("9", "vendas"))],
        TABLES["raw_eventos"])

    def answer(parent, feed, request, body, error=None, batch=1):
        return page(batch, body, error, "parcelas", request=request,
                    params='{"evento_id": "%s", "evento_tipo": "%s"}' % (parent, feed))

    pages = spark.createDataFrame([
        answer("1", "contas_pagar", 1, '[{"id":"p"},{"nome":"no id"},{"id":"q"}]'),
        answer("1", "contas_pagar", 1, None, "HTTP 500", batch=2),
        answer("2", "contas_pagar", 2, '[{"id":'), answer("3", "contas_pagar", 3, "[]"),
        answer("4", "contas_pagar", 4, '[{"id":"z"}]')], TABLES["paginas"])
    requests = installment_requests(staging)
    assert requests.select("request_no").distinct().count() == 4
    answers = C.answers_to(requests, pages)
    got = {(r["evento_id"], r["evento_tipo"]): (r["status"], r["registros"])
           for r in C.request_results(requests, answers).collect()}
    assert got == {("1", "contas_pagar"): ("success", 2), ("1", "contas_receber"): (None, None),
                   ("2", "contas_pagar"): ("error", 0), ("3", "contas_pagar"): ("success", 0)}
    assert {r["batch_id"]: r["registros"] for r in C.child_log(answers).collect()} == {1: 2, 2: 0}


def test_only_changed_child_installments_are_restamped(spark):
    later = AT + dt.timedelta(days=1)
    staging = spark.createDataFrame([staged("a", '{"v": 1.0, "id": "a"}', "parcelas"), staged("b", '{"id":"b"}', "parcelas"),
                                     staged("a", "{}")], TABLES["raw_eventos"])
    children = spark.createDataFrame([("t", "a", '{"id":"a","v":1}'), ("t", "b", '{"id":"b","v":2}'), ("t", "c", '{"id":"c"}')],
                                     "empresa_id string, id_externo string, payload string")
    got = {(r["endpoint"], r["id_externo"]): r["sincronizado_em"] for r in S.stage_children(staging, children, later).collect()}
    assert got == {("parcelas", "a"): AT, ("parcelas", "b"): later, ("parcelas", "c"): later, ("vendas", "a"): AT}
