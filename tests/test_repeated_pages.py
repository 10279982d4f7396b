"""Pages landed twice count once, without their bodies being moved. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from finmart.schemas import TABLES
from finmart.sources import pages as P

AT = dt.datetime(2025, 7, 1)


def page(body, number=1, at=AT, error=None):
    return ("t", "vendas", 1, 1, number, "{}", at, body, error)


ONE, TWO = '[{"id":"a"},{"id":"a"},{}]', '[{"id":"b"}]'
ROWS = [page(ONE), page(ONE), page(ONE), page(TWO), page(ONE, at=AT + dt.timedelta(1)), page(TWO, 2), page(None, 3), page(None, 3),
        page(None, 4, error="HTTP 500")]


def test_only_equal_rows_count_once(spark):
    pages = spark.createDataFrame(ROWS, TABLES["paginas"])
    assert sorted(map(str, P.without_repeats(pages).collect())) == sorted(map(str, pages.distinct().collect()))
    items = P.unwrap_envelope(pages).collect()
    assert sorted((r.page, r.posicao, r.item) for r in items) == sorted(
        2 * [(1, 0, '{"id":"a"}'), (1, 1, '{"id":"a"}'), (1, 2, "{}")] + [(1, 0, '{"id":"b"}'), (2, 0, '{"id":"b"}')])
    ids = sorted((r.page, r.posicao, r.id_externo) for r in P.extract_external_id(pages).collect())
    assert ids == sorted((r.page, r.posicao, r.id_externo) for r in P.fingerprint_payloads(pages).collect())
    assert ids == [(1, 0, "a"), (1, 0, "a"), (1, 0, "b"), (1, 1, "a"), (1, 1, "a"), (2, 0, "b")]


def test_pages_are_compared_without_their_bodies(spark, tmp_path):
    spark.createDataFrame(ROWS, TABLES["paginas"]).write.parquet(str(tmp_path / "pages"))
    pages = spark.read.schema(TABLES["paginas"]).parquet(str(tmp_path / "pages"))
    digests = P.fingerprint_payloads(pages)._jdf.queryExecution().executedPlan().toString()
    assert not any("body" in line for line in digests.splitlines() if "Exchange" in line or "Aggregate" in line)
    plan = P.without_repeats(pages)._jdf.queryExecution().executedPlan().toString()
    scans = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "ReadSchema:" in line]
    assert any("body" not in scan for scan in scans)
    kept, compared = plan.split("LeftSemi")[0].split("LeftAnti")
    assert "Exchange hashpartitioning" not in kept
