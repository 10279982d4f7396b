"""The income statement along the category tree, by hand and against a plain walk.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from finmart.operators.categories import category_branches, income_statement_tree

MAY, JUNE = dt.date(2025, 5, 1), dt.date(2025, 6, 1)
FACTS = "empresa_id string, categoria_id string, data_pagamento date, data_vencimento date, valor_previsto decimal(18,2), valor_pago decimal(18,2), status string"
CATEGORIES = "empresa_id string, categoria_id string, nome string, tipo string, categoria_pai_id string"


def test_branches_by_hand(spark):
    categories = spark.createDataFrame([
        ("t", "top", "Top", "DESPESA", None), ("t", "mid", "Same", "DESPESA", "top"), ("t", "leaf", "Same", None, "mid"),
        ("t", "orphan", None, "RECEITA", "unknown"), ("u", "mid", "Other tenant", "RECEITA", None),
        ("t", "x", "X", "A", "y"), ("t", "y", "Y", "A", "x"), ("t", "under", "U", "A", "x"), ("t", "self", "S", "A", "self")], CATEGORIES)
    day = lambda month: month + dt.timedelta(10)
    facts = spark.createDataFrame([
        ("t", "leaf", None, day(MAY), 10, None, None), ("t", "leaf", day(JUNE), day(MAY), 5, 5, "PAGA"),
        ("t", "mid", None, day(MAY), 1, 2, "ABERTA"), ("t", "mid", None, day(MAY), 99, 99, "CANCELADA"),
        ("t", None, None, day(MAY), 99, 0, None), ("t", "unknown", None, day(MAY), 99, 0, None),
        ("t", "orphan", None, None, None, None, None), ("u", "mid", None, day(MAY), 3, 0, None),
        ("t", "under", None, day(MAY), 4, 0, None), ("t", "y", None, day(MAY), 2, 0, None), ("t", "self", None, day(MAY), 7, 0, None)],
        FACTS.replace("decimal(18,2)", "int")).selectExpr(*[
            f"cast({c.rsplit(' ', 1)[0]} as {c.rsplit(' ', 1)[1]}) {c.rsplit(' ', 1)[0]}" for c in FACTS.split(", ")])
    got = {(r.empresa_id, r.mes, r.categoria_id): (r.categoria, r.nivel, *map(int, tuple(r)[6:]))
           for r in income_statement_tree(facts, categories).collect()}
    assert got == {
        ("t", MAY, "leaf"): ("Same", 2, 10, 0, 10, 0, 1), ("t", MAY, "mid"): ("Same", 1, 1, 2, 11, 2, 2),
        ("t", MAY, "top"): ("Top", 0, 0, 0, 11, 2, 2), ("t", JUNE, "leaf"): ("Same", 2, 5, 5, 5, 5, 1),
        ("t", JUNE, "mid"): ("Same", 1, 0, 0, 5, 5, 1), ("t", JUNE, "top"): ("Top", 0, 0, 0, 5, 5, 1),
        ("t", None, "orphan"): (None, 0, 0, 0, 0, 0, 1), ("u", MAY, "mid"): ("Other tenant", 0, 3, 0, 3, 0, 1),
        ("t", MAY, "under"): ("U", 2, 4, 0, 4, 0, 1), ("t", MAY, "x"): ("X", 1, 0, 0, 6, 0, 2),
        ("t", MAY, "y"): ("Y", 1, 2, 0, 6, 0, 2), ("t", MAY, "self"): ("S", 0, 7, 0, 7, 0, 1)}


def test_branches_against_a_walk(spark):
    rng = random.Random(4)
    parents = {str(i): str(rng.randrange(60)) if rng.random() < .9 else None for i in range(60)}
    parents |= {f"chain {i}": f"chain {i + 1}" for i in range(40)}
    above = defaultdict(set)
    for category in parents:
        at = category
        while at in parents and at not in above[category]:
            above[category].add(at)
            at = parents[at]
    categories = spark.createDataFrame([("t", c, c, "A", p) for c, p in parents.items()], CATEGORIES)
    rows = category_branches(categories).collect()
    assert {(r.categoria_id, r.acima) for r in rows} == {(c, a) for c, found in above.items() for a in found}
    assert len(rows) == sum(map(len, above.values()))
    assert category_branches(categories.limit(0)).count() == 0
