"""Integrity checks, secret columns and report export on rows built here.
The tenant ids, tax numbers and secrets below are made up for the test."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from finmart.operators.tables import (check_constraints, export_report, protect_columns,
                                      unprotect_columns)


def test_check_constraints(spark):
    df = spark.createDataFrame(
        [("t1", "a", "11"), ("t1", "a", "22"), ("t1", None, "33"), ("t2", "b", "11"),
         ("zz", "c", None)], "empresa_id string, chave string, cnpj string")
    tenants = spark.createDataFrame([("t1",), ("t2",)], "id string")
    got = sorted((r.regra, r.empresa_id, r.chave, r.cnpj) for r in check_constraints(
        df, keys=("empresa_id", "chave"), unique=("cnpj",), tenants=tenants).collect())
    assert got == sorted([
        ("chave_repetida", "t1", "a", "11"), ("chave_repetida", "t1", "a", "22"),
        ("chave_nula", "t1", None, "33"),
        ("valor_repetido", "t1", "a", "11"), ("valor_repetido", "t2", "b", "11"),
        ("tenant_desconhecido", "zz", "c", None)], key=str)


def test_protect_round_trip(spark):
    key = F.lit(b"0123456789abcdef0123456789abcdef")
    df = spark.createDataFrame([("t1", b"segredo"), ("t2", b""), ("t3", None)],
                               "id string, s binary")
    sealed = protect_columns(df, ("s",), key)
    rows = {r.id: r.s for r in sealed.collect()}
    assert rows["t1"] is not None and bytes(rows["t1"]) != b"segredo"
    assert rows["t2"] is None and rows["t3"] is None
    opened = {r.id: r.s for r in unprotect_columns(sealed, ("s",), key).collect()}
    assert bytes(opened["t1"]) == b"segredo" and opened["t2"] is None


def test_export_report(spark):
    df = spark.sql("select 't1' as empresa_id, date'2024-01-02' as data, "
                   "cast(null as decimal(28,2)) as v union all "
                   "select 't1', null, cast(1.50 as decimal(28,2))")
    path = export_report(df, os.path.join(tempfile.mkdtemp(), "out"))
    lines = []
    for folder, _, files in os.walk(path):
        for f in files:
            if f.endswith(".json"):
                lines += [json.loads(x) for x in open(os.path.join(folder, f))]
    assert sorted(lines, key=str) == sorted([{"data": "2024-01-02", "v": 0.0},
                                             {"data": None, "v": 1.5}], key=str)
