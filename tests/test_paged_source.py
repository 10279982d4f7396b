"""The paged reader against an in-process fake API (no network)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from finmart.sources.paged import (Response, RetryPolicy, TransportError, count_items,
                                   read_paged_source)


class FakeApi:
    """Made-up feeds for the test: item counts per (tenant, endpoint) and
    scripted failures per (tenant, endpoint, page)."""

    def __init__(self, sizes, script=None, calls=None):
        self.sizes = sizes
        self.script = script or {}

    def __call__(self, request, page):
        key = (request["empresa_id"], request["endpoint"], page)
        plan = self.script.get(key)
        if plan:
            outcome = plan.pop(0)
            if outcome == "drop":
                raise TransportError("connection reset")
            return Response(outcome, "falhou")
        total = self.sizes[(request["empresa_id"], request["endpoint"])]
        start = (page - 1) * 100
        items = [{"id": f"{request['endpoint']}-{i}"} for i in range(start, min(total, start + 100))]
        return Response(200, json.dumps({"itens": items}))


def _requests(spark, rows):
    return spark.createDataFrame(
        [(t, n, e, {"x": "1"}) for t, n, e in rows],
        "empresa_id string, request_no int, endpoint string, parametros map<string,string>")


def test_count_items_envelopes():
    assert count_items("[1,2]") == 2
    assert count_items('{"itens": [], "data": [1]}') == 0
    assert count_items('{"z": [1], "a": [1, 2]}') == 1
    assert count_items('{"data": 3}') is None
    assert count_items('{"a"') is None


def test_paging_and_retries(spark):
    sizes = {("t1", "vendas"): 0, ("t1", "categorias"): 99, ("t2", "vendas"): 100,
             ("t2", "categorias"): 101, ("t3", "vendas"): 150, ("t3", "categorias"): 5,
             ("t4", "vendas"): 10}
    script = {("t1", "vendas", 1): [429], ("t3", "vendas", 2): [500, 500, 500],
              ("t3", "categorias", 1): [404], ("t4", "vendas", 1): ["drop", 503]}
    requests = _requests(spark, [("t1", 1, "vendas"), ("t1", 2, "categorias"),
                                 ("t2", 1, "vendas"), ("t2", 2, "categorias"),
                                 ("t3", 1, "vendas"), ("t3", 2, "categorias"),
                                 ("t4", 1, "vendas")])
    api = FakeApi(sizes, script)
    landed = read_paged_source(requests, lambda: api, batch_id=7,
                               policy=RetryPolicy(3, 0, 0), concurrency=1,
                               sleep=lambda s: None)
    rows = {(r.empresa_id, r.endpoint, r.page): r for r in landed.collect()}
    pages = {k: (count_items(r.body), r.error is not None) for k, r in rows.items()}
    assert pages[("t1", "vendas", 1)] == (0, False)           # 429 then success, empty page
    assert pages[("t1", "categorias", 1)] == (99, False)      # short page ends paging
    assert pages[("t2", "vendas", 1)] == (100, False)         # full page asks for the next
    assert pages[("t2", "vendas", 2)] == (0, False)
    assert pages[("t2", "categorias", 2)] == (1, False)
    assert ("t2", "categorias", 3) not in pages
    assert pages[("t3", "vendas", 1)] == (100, False)
    assert pages[("t3", "vendas", 2)] == (None, True)         # three 500s: error row
    assert rows[("t3", "categorias", 1)].error.startswith("HTTP 404")  # not retried
    assert pages[("t4", "vendas", 1)] == (10, False)          # drop, 503, then success
    assert {r.batch_id for r in rows.values()} == {7}
    params = json.loads(rows[("t2", "vendas", 2)].parametros)
    assert params == {"x": "1", "pagina": 2, "tamanho_pagina": 100}
    assert landed.filter(F.col("error").isNotNull()).count() == 2
