"""Tenant change requests and the run log against sequential versions."""

from __future__ import annotations

import pytest

from finmart.operators import staging as S
from finmart.operators.tenant_changes import apply_tenant_changes
from finmart.sources.tables import read_table
from tests import brute
from tests.test_brute_force import _rows


@pytest.fixture(params=["sf001", "odd", "sf01"])
def root(request):
    if request.param == "sf01":
        from tests.conftest import data_dir
        return data_dir("sf0.1")
    return request.getfixturevalue(request.param)


def _plain(v):
    return bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v


def test_tenant_changes_match_sequential(spark, root):
    result = apply_tenant_changes(read_table(spark, root, "empresas"),
                                  read_table(spark, root, "empresa_alteracoes"))
    got = {r["id"]: {k: _plain(v) for k, v in r.asDict().items()}
           for r in result.tenants.collect()}
    want, accepted = brute.apply_tenant_changes(_rows(root, "empresas"),
                                                _rows(root, "empresa_alteracoes"))
    want = {k: {c: _plain(v) for c, v in row.items()} for k, row in want.items()}
    assert set(got) == set(want)
    diff = [(k, {c: (got[k][c], want[k][c]) for c in want[k] if got[k][c] != want[k][c]})
            for k in want if got[k] != want[k]]
    assert not diff, diff[:3]
    decided = {r.alteracao_id: r.aceita for r in result.decisions.collect()}
    assert decided == accepted


def test_sync_log_matches_sequential(spark, root):
    log = S.sync_log(read_table(spark, root, "paginas"))
    got = {(r.empresa_id, r.batch_id, r.endpoint):
           (r.iniciado_em, r.finalizado_em, r.status, r.registros, r.mensagem_erro is not None)
           for r in log.collect()}
    assert got == brute.sync_log(_rows(root, "paginas"))
    assert log.select("run_id").distinct().count() == log.count()
