"""Names in the order of a language. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from finmart.operators import reports as R
from finmart.operators import tenants as T
from finmart.plans import params, report_jobs
from finmart.schemas import TABLES
from finmart.sources.tables import write_table

NAMES = ["Zebra", "Água", "agua", "Agua", "Bar"]
BINARY, PORTUGUESE = ["Agua", "Bar", "Zebra", "agua", "Água"], ["agua", "Agua", "Água", "Bar", "Zebra"]


@pytest.fixture
def tenants(spark):
    return spark.createDataFrame([(str(i), n, True) for i, n in enumerate(NAMES)], "id string, nome string, ativo boolean").selectExpr(*[
        f.name if f.name in ("id", "nome", "ativo") else f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in TABLES["empresas"]])


def by_position(df, name):
    return [r[name] for r in sorted(df.collect(), key=lambda r: r.posicao)]


@pytest.mark.parametrize("collation, expected", [(None, BINARY), ("pt", PORTUGUESE)])
def test_tenants_and_categories_by_name(spark, tenants, collation, expected):
    assert by_position(T.list_tenants(tenants, collation=collation), "nome") == expected
    facts = spark.createDataFrame([], "empresa_id string")
    assert by_position(T.tenant_overview(tenants, facts, collation), "nome") == expected
    statement = spark.createDataFrame([("t", "RECEITA", n, 1, 1) for n in NAMES],
                                      "empresa_id string, tipo_categoria string, categoria string, valor_realizado int, valor_previsto int")
    assert by_position(R.top_categories(statement, collation=collation), "categoria") == expected


def test_jobs_take_the_collation_from_the_session(spark, tenants, tmp_path):
    write_table(tenants, str(tmp_path), "empresas")
    assert by_position(report_jobs.list_tenants(spark, str(tmp_path)), "nome") == BINARY
    spark.conf.set(params.COLLATION_CONF, "pt")
    try:
        assert by_position(report_jobs.list_tenants(spark, str(tmp_path)), "nome") == PORTUGUESE
    finally:
        spark.conf.unset(params.COLLATION_CONF)
