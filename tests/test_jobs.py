"""Whole jobs: what they write beside their result, and how they wait and recover."""

import pytest

from aerograph.functions.payload import json_object_check, typed_reading
from aerograph.functions.timeparse import strict_instant
from aerograph.operators.observations import flatten_observations, skipped_responses
from aerograph.plans import history, live
from aerograph.sources.stores import  Store

GOOD = '{"timestamp": "2025-06-03T10:00:07+19:00", "temperature_c": 7.5}'


@pytest.mark.parametrize("text, accepted", [
    (GOOD, True), (f" {GOOD}\n", True), ("{}", True), (GOOD + GOOD, False), (GOOD + " junk }", False), (f"{GOOD},{GOOD}", False),
    (GOOD.replace('"', "'"), False), (f"[{GOOD}]", False), (GOOD[:-1], False),
    (GOOD + "] junk }", False), (GOOD + "],[" + GOOD, False), (GOOD + "]", False), (GOOD + "] {}", False), (GOOD + ',{"_end":true}', False),
    (GOOD + ',{"_end":true}]', False)])  # made-up broken payloads
def test_exactly_one_object(spark, text, accepted):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(text,)], "t string").select(
        json_object_check(F.col("t")), typed_reading(F.col("t")).isNotNull()).first()
    assert tuple(row) == (accepted, accepted)


def test_replies_are_exactly_one_object(spark):
    # made-up reply, then the same with text after it
    body = ('{"location": {"name": "X"}, "current": {"temp_c": 1, "humidity": 2, "pressure_mb": 3, "wind_kph": 4, '
            '"condition": {"text": "Sunny"}}}')
    texts = [body, f" {body}\n", body + "] junk", body + "]", body + body, body + "," + body, body + ',{"_end":true}', body[:-1]]
    replies = spark.createDataFrame([(i, None, 200, t) for i, t in enumerate(texts)], "response_id long, fetched_at timestamp, status int, body string")
    assert sorted(r.response_id for r in flatten_observations(replies).collect()) == [0, 1]
    assert {r.reason for r in skipped_responses(replies).collect()} == {"bad_json"}


def test_offsets_below_a_day_shift_the_time(spark):
    from pyspark.sql import functions as F

    texts = [("2025-06-03T10:00:07+19:00",), ("2025-06-03 10:00:07-23:59",), ("2025-06-03T10:00:07+24:00",)]
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(F.date_format(strict_instant(F.col("t")), "dd HH:mm")).collect()]
    assert got == ["02 15:00", "04 09:59", None]


def test_jobs_write_their_other_outputs(spark, small_dir, tmp_path):
    out = str(tmp_path)
    latest = live.live_dashboard_refresh(spark, small_dir, out=out)
    feed = spark.read.parquet(f"{out}/feed")
    assert 0 < latest.count() <= feed.count() <= 200
    assert spark.read.parquet(f"{out}/series").count() == 4 * feed.count()
    assert spark.read.parquet(f"{out}/banner").count() <= 1
    readings = history.historical_view_job(spark, small_dir, "30d", out=f"{out}/history")
    assert spark.read.parquet(f"{out}/history/series").count() == 4 * readings.count() > 0
    history.history_requests_batch(spark, small_dir, out=out)
    assert spark.read.parquet(f"{out}/invalid_requests").count() == history.invalid_history_requests(spark, small_dir).count()


def test_one_time_field_of_both_kinds(spark, tmp_path):
    # made-up documents, as a collection with native and text times is read
    texts = ['{"$date": "2025-06-03T10:00:07Z"}', "2025-06-03T12:00:07+02:00", "soon", None]
    spark.createDataFrame([(str(i), t, "1", "2", "3", "4") for i, t in enumerate(texts)],
                          "_id string, timestamp string, temperature_c string, humidity string, pressure_mb string, wind_kph string"
                          ).write.parquet(str(tmp_path / "docs"))
    rows = history.stored_range(spark, Store(path=str(tmp_path / "docs")), "1h", "2025-06-03 11:00:00").collect()
    assert sorted(r._id for r in rows) == ["0", "1"] and len({r.timestamp for r in rows}) == 1
