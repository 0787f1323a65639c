import datetime as dt

from aerograph.operators import decode as D
from aerograph.sources import tables
from tests import brute
from tests.conftest import message_tuples, utc_rows

FIELDS = ["partition", "offset", "timestamp", "location", "temperature_c", "humidity", "pressure_mb", "wind_kph",
          "condition"]


def test_stream_readings_match_row_by_row_rules(spark, any_dir):
    got = utc_rows(D.stream_readings(tables.messages(spark, any_dir)).collect(), FIELDS)
    want = [tuple(r[f] for f in FIELDS) for r in brute.stream_readings(message_tuples(any_dir))]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_every_message_is_a_reading_or_rejected_once(spark, any_dir):
    messages = tables.messages(spark, any_dir)
    readings = D.stream_readings(messages).count()
    rejected = D.rejected_messages(messages)
    assert readings + rejected.count() == messages.count()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"not_json", "bad_time"}


def _decode_one(spark, payload):
    df = spark.createDataFrame([(0, 1, dt.datetime(2025, 6, 1), payload)],
                               "partition int, offset long, timestamp timestamp, value binary")
    return D.decode_readings(df).collect()[0]


def test_decoding_keeps_kinds_apart(spark):
    # made-up payloads for the test
    row = _decode_one(spark, b'{"timestamp": 1750164733, "location": "K\\u014dhama", "temperature_c": 21, '
                             b'"humidity": "7.5", "pressure_mb": NaN, "wind_kph": -999.0, "extra": 1}')
    assert row.timestamp_text == "1750164733"
    assert row.location == "Kōhama"
    assert row.temperature_c == 21.0
    assert row.humidity is None and row.pressure_mb is None
    assert row.wind_kph == -999.0
    assert row.condition is None


def test_non_objects_decode_to_nulls(spark):
    for payload in [None, b"", b"ping", b"[1, 2]", b'{"timestamp": "2025-06-01T00:00:00Z", "loc',
                    b'\xff\xfe{\x00"\x00', b'"text"']:
        row = _decode_one(spark, payload)
        assert all(row[f] is None for f in ["timestamp_text", "location", "temperature_c", "condition"]), payload


def test_strict_time_grammar(spark):
    from pyspark.sql import functions as F
    from aerograph.functions.timeparse import strict_instant

    cases = {
        "2025-06-03T10:00:07.179575+00:00": dt.datetime(2025, 6, 3, 10, 0, 7, 179575),
        "2025-06-03T10:00:07.5Z": dt.datetime(2025, 6, 3, 10, 0, 7, 500000),
        "2025-06-03 10:00:07": dt.datetime(2025, 6, 3, 10, 0, 7),
        "2025-06-03T18:00:07+08:00": dt.datetime(2025, 6, 3, 10, 0, 7),
        "2025-06-03T06:30:07-03:30": dt.datetime(2025, 6, 3, 10, 0, 7),
        "2025-06-03": dt.datetime(2025, 6, 3),
        "2025-06-31T10:00:00": None, "0000-00-00 00:00:00": None, "12:30:00": None, "2024": None,
        "yesterday": None, "": None, "Tue, 03 Jun 2025 10:00:07 GMT": None, "2025-06-03T10:00": None,
        "2025-06-03T24:00:00": None, "2025-06-03T10:00:07.1234567": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", strict_instant(F.col("t")).alias("ts")).collect()}
    assert got == cases
