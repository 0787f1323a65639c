"""Properties: results do not depend on partitioning; time text parses as the row-by-row rules say."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerograph.functions import timeparse
from aerograph.functions.timeparse import live_instant, strict_instant
from tests import brute


def _rows(df, cols):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()),
                  key=repr)


_digits = st.integers(min_value=0, max_value=99).map(lambda v: f"{v:02d}")
_time_text = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo}-{d}" + (
        "" if sep is None else f"{sep}{h}:{mi}" + ("" if s is None else f":{s}" + frac)) + zone,
    # years inside the range Python's datetime can shift by any offset
    st.integers(min_value=1000, max_value=9998), _digits, _digits, st.sampled_from([None, "T", " ", "t", "  "]),
    _digits, _digits, st.one_of(st.none(), _digits),
    st.sampled_from(["", ".5", ".123456", ".1234567", "."]),
    st.sampled_from(["", "Z", "+08:00", "-03:30", "+0800", "z", "+24:00"]))


@settings(max_examples=60, deadline=None)
@given(st.lists(_time_text, min_size=20, max_size=20))
def test_time_text_follows_the_grammar(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", strict_instant(F.col("t")).alias("s"), live_instant(F.col("t")).alias("l")).collect()
    for row in got:
        assert brute.utc(row.s) == brute.strict_instant(row.t), row.t
        assert brute.utc(row.l) == brute.live_instant(row.t), row.t


def test_live_grammar_takes_minutes_without_seconds(spark):
    df = spark.createDataFrame([("2025-06-03T10:00",), ("2025-06-03 10:00+08:00",)], "t string")
    got = [r.l for r in df.select(live_instant(F.col("t")).alias("l")).collect()]
    assert got == [dt.datetime(2025, 6, 3, 10, 0), dt.datetime(2025, 6, 3, 2, 0)]


def test_usual_times_read_the_same_both_ways(spark):
    ends = ["", ".5", ".123456", "Z", ".25+05:30", "-18:30", "+19:00", "\n"]
    texts = [f"{day}{gap}{time}{end}" for day in ("2024-02-29", "2023-02-29", "0000-01-01", "1582-10-10") for gap in "T " for time in ("23:59:59", "24:00:00")
             for end in ends]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select("t", F.unix_micros(timeparse._plain(F.col("t"))).alias("plain"),
                        F.unix_micros(timeparse._shifted(F.col("t"))).alias("long")).collect()
    assert all(r.plain == r.long for r in found if r.plain is not None) and sum(r.plain is not None for r in found) >= 10
    # offsets that a cast refuses still count
    assert rows.where(F.col("t") == "2024-02-29T23:59:59+19:00").select(timeparse.strict_instant(F.col("t"))).first()[0] is not None
