"""Staging and mart operators against plain-Python versions of the rules,
over the stored tables and the odd copy."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from finmart.operators import mart as M
from finmart.operators import staging as S
from finmart.operators.fields import MART_CHECKS, cast_failures, payload_fields
from finmart.sources.tables import read_table
from tests import brute


def _rows(root, name):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    cur = con.execute(f"select * from read_parquet('{root}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        d = dict(zip(cols, r))
        for k, v in d.items():
            if isinstance(v, dt.datetime) and v.tzinfo:
                d[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(d)
    return out


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_cast_rejects(spark, root):
    staging = read_table(spark, root, "raw_eventos")
    got = {tuple(r) for r in cast_failures(payload_fields(staging), MART_CHECKS).collect()}
    assert got == brute.rejects(_rows(root, "raw_eventos"))


def test_fact_installments(spark, root):
    staging = read_table(spark, root, "raw_eventos")
    fields = payload_fields(staging)
    blocked = M.blocked_tenants(cast_failures(fields, MART_CHECKS), staging)
    got = {tuple(r) for r in M.fact_installments(fields, blocked).collect()}
    assert got == brute.fact_installments(_rows(root, "raw_eventos"))


def test_upsert_staging(spark, root):
    merged = S.upsert_staging(read_table(spark, root, "raw_eventos"),
                              read_table(spark, root, "paginas"))
    got = {}
    for r in merged.collect():
        got[(r.empresa_id, r.endpoint, r.id_externo)] = (
            brute.canonical(brute.loads(r.payload)), r.sincronizado_em, r.change)
    want = brute.upsert_staging(_rows(root, "raw_eventos"), _rows(root, "paginas"))
    assert set(got) == set(want)
    diff = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diff, diff[:3]


def test_fact_sales(spark, root):
    staging = read_table(spark, root, "raw_eventos")
    fields = payload_fields(staging)
    blocked = M.blocked_tenants(cast_failures(fields, MART_CHECKS), staging)
    got = {tuple(r) for r in M.fact_sales(fields, blocked).collect()}
    assert got == brute.fact_sales(_rows(root, "raw_eventos"))


def test_dim_category(spark, root):
    staging = read_table(spark, root, "raw_eventos")
    fields = payload_fields(staging)
    blocked = M.blocked_tenants(cast_failures(fields, MART_CHECKS), staging)
    got = {tuple(r) for r in M.dim_category(fields, blocked,
                                            read_table(spark, root, "dim_categoria")).collect()}
    assert got == brute.dim_category(_rows(root, "raw_eventos"), _rows(root, "dim_categoria"))


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_fan_out(spark, scale):
    from finmart.sources.child_pages import fan_out_installments
    from tests.conftest import data_dir
    root = data_dir(scale)
    got = {(r.empresa_id, r.id_externo): (r.evento_id, r.evento_tipo,
                                          brute.canonical(brute.loads(r.payload)))
           for r in fan_out_installments(read_table(spark, root, "paginas")).collect()}
    assert got == brute.fan_out(_rows(root, "paginas"))


def test_legacy_installments(spark):
    from finmart.operators.legacy import legacy_installments
    from tests.conftest import data_dir
    root = data_dir("sf0.1")
    got = {tuple(r) for r in legacy_installments(
        payload_fields(read_table(spark, root, "raw_eventos"))).collect()}
    want = brute.legacy_installments(_rows(root, "raw_eventos"))
    assert want and got == want
