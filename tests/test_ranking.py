"""Tenant-wide positions against a plain sort, and the mart key check."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from finmart.operators.ranking import global_position, top_per_tenant


def test_global_position_matches_a_sort(spark):
    rng = random.Random(7)
    rows = [(f"id{i:04d}", rng.choice(["Ana", "ana", " Bia", "Bia", None, "Çaia", "Zé"]))
            for i in range(1500)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id string, nome string").repartition(7)
    got = {r.id: r.posicao for r in
           global_position(df, [F.asc("nome"), F.asc("id")]).collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered)}


def test_top_per_tenant_keeps_k_per_tenant(spark):
    df = spark.createDataFrame([(t, i) for t in ("a", "b") for i in range(10)] + [("c", 1)],
                               "empresa_id string, v int")
    got = sorted((r.empresa_id, r.v, r.posicao) for r in
                 top_per_tenant(df, [F.desc("v")], 3).collect())
    assert got == sorted([("a", 9, 1), ("a", 8, 2), ("a", 7, 3), ("b", 9, 1), ("b", 8, 2),
                          ("b", 7, 3), ("c", 1, 1)])
