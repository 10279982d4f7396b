"""JSON numbers of any length and spelling compare by value; texts, ids and
payloads keep what was written. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finmart.functions import json as js
from finmart.operators import staging as S
from finmart.schemas import TABLES

SAME = [
    ["1e7", "10000000", "1.0E7", "10000000.000", "0.1e8", "100000e+2"], ["15000000", "1.5e7"], ["1e-4", "0.0001", "0.00010", "10E-5"],
    ["0", "-0", "0.0", "-0.00", "0e5", "0E-999"], ["-12.5", "-12.50", "-1.25e1"], ["1e400", "1" + "0" * 400, "10e399"],
    ["12345678901234567890123456789012345678901"], ["12345678901234567890123456789012345678902"], ["0.1"], ["0.10000000000000000555"],
    ["1e-400", "0." + "0" * 399 + "1"], ["1e99999999999999999999"], ["7", "7e0", "7.0"],
    ['"7"'], ['"7.0"'], ['"\\u00017"'], ['"\\u0001\\u00017"'], ['"say \\"1.0\\""'], ['"1e7"'], ["true"], ["null"], ['{"a":1,"b":[2.0]}', '{ "b" : [2], "a":1e0 }']]


def test_digests_are_equal_exactly_for_equal_values(spark):
    rows = [(i, text) for i, group in enumerate(SAME) for text in group]
    parsed = spark.createDataFrame(rows, "i int, t string").select("i", "t", js.parse(F.col("t")).alias("v"))
    got = parsed.select("i", "t", js.digest("v").alias("d"), js.canonical("v").alias("c")).collect()
    of = {}
    for r in got:
        assert of.setdefault(r.d, r.i) == r.i, (r.t, SAME[of[r.d]])
    assert len(of) == len(SAME)
    for r in got:
        if "e999" not in r.t:
            assert json.loads(r.c, parse_float=Decimal, parse_int=Decimal) == json.loads(r.t, parse_float=Decimal, parse_int=Decimal), r.t


@pytest.mark.parametrize("text", ["01", "-", "1.", ".5", "+1", "1e", "--1", "1 2", "[1.e3]", "[1,]", "NaN", '{"a":01}'])
def test_numbers_that_json_has_not_stay_invalid(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(js.parse(F.col("t")).isNull()).first()[0]


def test_field_texts_and_kinds_are_as_written(spark):
    text = '{"a":1.50,"b":"1.50","c":[1e3,"x"],"d":"\\u0001-1","e":true,"f":null,"g":{"h":-0}}'
    v = spark.createDataFrame([(text,)], "t string").select(js.parse(F.col("t")).alias("v"))
    row = v.select(*[js.text(F.col("v"), f"$.{c}").alias(c) for c in "abcdefg"]).first()
    assert tuple(row) == ("1.50", "1.50", '[1e3,"x"]', "\x01-1", "true", None, '{"h":-0}')
    kinds = v.select(*[js.kind(js.field(F.col("v"), f"$.{c}")).alias(c) for c in "abcdefgz"]).first()
    assert tuple(kinds) == ("NUMBER", "STRING", "ARRAY", "STRING", "BOOLEAN", "NULL", "OBJECT", None)


def test_a_respelled_number_is_no_change_of_a_staged_payload(spark):
    old, new = dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)
    staged = [("t", "vendas", i, '{"id":"%s","total":%s}' % (i, total), "h", old) for i, total in
              [("a", "15000000"), ("b", "0.0001"), ("c", "12345678901234567890123456789012345678901")]]
    body = '[{"total":1.5e7,"id":"a"},{"id":"b","total":1e-4},{"id":"c","total":12345678901234567890123456789012345678902}]'
    pages = spark.createDataFrame([("t", "vendas", 1, 1, 1, "{}", new, body, None)], TABLES["paginas"])
    merged = S.upsert_staging(spark.createDataFrame(staged, TABLES["raw_eventos"]), pages)
    got = {r.id_externo: (r.change, r.payload) for r in merged.collect()}
    assert got["a"] == ("unchanged", staged[0][3]) and got["b"] == ("unchanged", staged[1][3])
    assert got["c"] == ("updated", '{"id":"c","total":12345678901234567890123456789012345678902}')
