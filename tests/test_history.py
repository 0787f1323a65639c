import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerograph.operators import history as H
from aerograph.operators.selection import filter_locations
from aerograph.sources import tables
from tests import brute
from tests.conftest import table_rows, utc_rows

AS_OF = "2025-07-01 00:00:00"
AS_OF_DT = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
FIELDS = ["_id", "timestamp", "location", "temperature_c", "humidity", "pressure_mb", "wind_kph", "condition"]


def _clean(spark, d):
    return H.clean_history(tables.stored_readings(spark, d))


def test_clean_history_matches_row_by_row_rules(spark, any_dir):
    got = utc_rows(_clean(spark, any_dir).collect(), FIELDS)
    want = [tuple(r[f] for f in FIELDS) for r in brute.clean_history(table_rows(any_dir, "stored_readings"))]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("time_range", ["1h", "24h", "7d", "30d"])
def test_range_counts_agree_with_the_range_filter(spark, any_dir, time_range):
    clean = _clean(spark, any_dir)
    cut = AS_OF_DT - dt.timedelta(minutes=H.TIME_RANGES[time_range])
    want = {}
    for r in brute.clean_history(table_rows(any_dir, "stored_readings")):
        if r["timestamp"] >= cut:
            want[r["location"]] = want.get(r["location"], 0) + 1
    counts = H.history_range_counts(clean, AS_OF).where(F.col("time_range") == time_range).collect()
    assert {r.location: r.reading_count for r in counts} == want
    assert H.filter_time_range(clean, time_range, AS_OF).count() == sum(want.values())


def test_unknown_range_is_an_error(spark, small_dir):
    for bad in ["2h", "1H", " 24h", "", None, "7 d"]:
        with pytest.raises(ValueError):
            H.filter_time_range(_clean(spark, small_dir), bad, AS_OF)


def test_mixed_range_compares_instants(spark):
    # made-up documents: the same instant written three ways, one just before the cutoff
    docs = [("a", None, "2025-06-30T23:00:00+00:00"), ("b", None, "2025-07-01T07:00:00+08:00"),
            ("c", None, "2025-06-30T23:00:00Z"), ("d", None, "2025-06-30T22:59:59.999999"),
            ("e", dt.datetime(2025, 6, 30, 23, 0), None), ("f", None, "2025-06-31T10:00:00"),
            ("g", dt.datetime(2025, 7, 3), None)]
    rows = [(i, n, t, "X", "1", "2", "3", "4", "c") for i, n, t in docs]
    df = spark.createDataFrame(rows, "_id string, timestamp_native timestamp, timestamp_text string, location string, "
                                     "temperature_c string, humidity string, pressure_mb string, wind_kph string, "
                                     "condition string")
    kept = sorted(r._id for r in H.filter_mixed_time_range(df, "1h", AS_OF).collect())
    assert kept == ["a", "b", "c", "e", "g"]


def test_requests_batch_matches_a_scan_of_every_request(spark, any_dir):
    clean = _clean(spark, any_dir)
    got = {(r.request_id, r.location): (r.reading_count, brute.utc(r.first_timestamp), brute.utc(r.last_timestamp))
           for r in H.history_requests_batch(tables.view_requests(spark, any_dir), clean).collect()}
    want = brute.requests_batch(table_rows(any_dir, "view_requests"),
                                brute.clean_history(table_rows(any_dir, "stored_readings")))
    assert got == want


def test_requests_batch_with_small_buckets(spark, small_dir):
    clean = _clean(spark, small_dir)
    a = H.history_requests_batch(tables.view_requests(spark, small_dir), clean, bucket_seconds=60)
    b = H.history_requests_batch(tables.view_requests(spark, small_dir), clean, bucket_seconds=86400)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_chronological_positions(spark, any_dir):
    rows = H.sort_chronological(_clean(spark, any_dir)).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.timestamp, r._id) for r in rows]
    assert keys == sorted(keys)


def test_exact_location_membership(spark):
    df = spark.createDataFrame([("1", "Port Alder"), ("2", "port alder"), ("3", "Port Alder "), ("4", None),
                                ("5", "Sélène-sur-Mer"), ("6", "Sélène-sur-Mer")],
                               "_id string, location string")
    sel = spark.createDataFrame([("Port Alder",), ("Port Alder",), ("Sélène-sur-Mer",)], "location string")
    assert sorted(r._id for r in filter_locations(df, sel).collect()) == ["1", "6"]
    assert filter_locations(df, sel.where(F.lit(False))).count() == 0
