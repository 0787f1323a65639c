"""Scans along an order, spread over several ranges, against plain loops."""

import datetime as dt

from pyspark.sql import functions as F

from aerograph.operators import decode as D
from aerograph.operators import history as H
from aerograph.operators import live as L
from aerograph.operators.scans import count_since, number_rows, running_max_before
from aerograph.sources import tables
from aerograph.schemas import ARRIVAL_ORDER


def test_row_numbers_follow_the_order(spark, any_dir):
    clean = H.clean_history(tables.stored_readings(spark, any_dir))
    rows = H.sort_chronological(clean).collect()
    assert [r.position for r in rows] == list(range(1, clean.count() + 1))
    keys = [(r.timestamp, r._id) for r in rows]
    assert keys == sorted(keys)


def test_one_full_shuffle_sorts_and_numbers(spark, small_dir):
    plan = H.sort_chronological(H.clean_history(tables.stored_readings(spark, small_dir)))._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and "SortMergeJoin" not in plan


def test_running_max_of_earlier_rows(spark, any_dir):
    readings = D.stream_readings(tables.messages(spark, any_dir))
    rows = running_max_before(readings, "timestamp", [F.col(c).asc() for c in ARRIVAL_ORDER], "seen").collect()
    assert len(rows) == readings.count()
    by_key = {}
    for r in rows:
        by_key.setdefault(tuple(r[c] for c in ARRIVAL_ORDER), []).append(r)
    seen = None
    for key in sorted(by_key):
        assert {r.seen for r in by_key[key]} == {seen}
        seen = max([t for t in (seen, *(r.timestamp for r in by_key[key])) if t is not None])


def test_count_since_at_any_width(spark, any_dir):
    clean = H.clean_history(tables.stored_readings(spark, any_dir)).where(F.col("location").isNotNull())
    probes = H.request_cutoffs(tables.view_requests(spark, any_dir)).select("request_id", "location", "cutoff")
    base = sorted(tuple(r) for r in count_since(clean, probes, "location", "timestamp", "cutoff").collect())
    wide = sorted(tuple(r) for r in count_since(clean, probes, "location", "timestamp", "cutoff", bucket_seconds=7200).collect())
    assert base == wide


def test_repeated_instants_are_weighted(spark):
    t = dt.datetime(2025, 6, 1, 12)
    rows = spark.createDataFrame([("A", t)] * 5 + [("A", t + dt.timedelta(hours=3))], "location string, timestamp timestamp")
    probes = spark.createDataFrame([(1, "A", t), (2, "A", t + dt.timedelta(seconds=1)), (3, "B", t)],
                                   "id int, location string, cutoff timestamp")
    got = {r.id: (r.reading_count, r.first_timestamp, r.last_timestamp)
           for r in count_since(rows, probes, "location", "timestamp", "cutoff").collect()}
    assert got == {1: (6, t, t + dt.timedelta(hours=3)), 2: (1, t + dt.timedelta(hours=3), t + dt.timedelta(hours=3)),
                   3: (0, None, None)}


def test_descending_row_numbers(spark, any_dir):
    live = L.live_readings(tables.messages(spark, any_dir), "2025-07-01 00:00:00")
    order = [F.col("timestamp").desc(), *[F.col(c).desc() for c in ARRIVAL_ORDER]]
    rows = [tuple(r) for r in number_rows(live, order).select("position", "timestamp", *ARRIVAL_ORDER).collect()]
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    keys = [r[1:] for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_tables_without_rows(spark, small_dir):
    none = H.clean_history(tables.stored_readings(spark, small_dir)).where(F.lit(False))
    assert H.sort_chronological(none).collect() == []
    assert running_max_before(none, "timestamp", [F.col("_id")], "seen").collect() == []
