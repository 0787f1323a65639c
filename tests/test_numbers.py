import random

from pyspark.sql import functions as F

from aerograph.functions.numbers import decimal_text_to_double, double_text, one_decimal_text
from aerograph.operators import decode as D
from aerograph.sources import tables
from tests import brute
from tests.conftest import message_tuples


def _values():
    rng = random.Random(7)
    values = [0.0, -0.0, 45.0, -10.3, 1040.5, -999.0, 1e7, 12345678.9, 1e-4, 0.00012, 40.25, 40.15, 39.95, 1e16]
    values += [round(rng.uniform(-60, 1100), rng.randint(0, 4)) for _ in range(3000)]
    values += [rng.uniform(-60, 1100) for _ in range(2000)]
    return values


def test_shortest_text_matches_round_trip_repr(spark):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(double_text(F.col("v")).alias("t")).collect()]
    for v, t in zip(values, got):
        assert float(t) == v and "E" not in t and "." in t, (v, t)
        if abs(v) < 1e16:
            assert t == repr(v), (v, t)


def test_one_decimal_rounds_the_binary_value(spark):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(one_decimal_text(F.col("v")).alias("t")).collect()]
    assert got == [f"{v:.1f}" for v in values]


def test_decimal_text(spark):
    cases = {" 12.5 ": 12.5, "7.5": 7.5, "-3": -3.0, "+1e2": 100.0, ".5": 0.5, "1.": 1.0, "n/a": None, "": None,
             "NaN": None, "inf": None, "Infinity": None, "1e400": None, "1,5": None, "12.5 mb": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", decimal_text_to_double(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_rejection_reasons_match_row_by_row_rules(spark, any_dir):
    want = []
    for p, o, _, value in message_tuples(any_dir):
        obj = brute.load_object(value)
        if obj is None:
            want.append((p, o, "not_json"))
        elif brute.strict_instant(brute._text(obj.get("timestamp"))) is None:
            want.append((p, o, "bad_time"))
    got = [tuple(r) for r in D.rejected_messages(tables.messages(spark, any_dir)).collect()]
    assert sorted(got) == sorted(want)
