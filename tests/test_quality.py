import datetime as dt
import json

from aerograph.operators import decode as D
from aerograph.operators import history as H
from aerograph.operators import quality as Q
from aerograph.sources import tables
from tests import brute
from tests.conftest import message_tuples, table_rows


def test_duplicate_payloads_match_brute_force(spark, any_dir):
    offsets = {}
    for p, o, _, value in message_tuples(any_dir):
        if value is not None:
            offsets.setdefault(bytes(value), set()).add((p, o))
    want = {}
    for value, where in offsets.items():
        if len(where) < 2:
            continue
        obj = brute.load_object(value)
        try:
            loc = json.loads(bytes(value).decode("utf-8")).get("location") if obj is not None else None
        except (ValueError, AttributeError):
            loc = None
        loc = brute._text(loc) if obj is not None else None
        got = want.setdefault(loc, [0, 0])
        got[0] += 1
        got[1] += len(where) - 1
    rows = Q.duplicate_payloads(tables.messages(spark, any_dir)).collect()
    assert {r.location: [r.retried_payloads, r.extra_messages] for r in rows} == want


def test_daily_summary_counts(spark, small_dir):
    readings = D.stream_readings(tables.messages(spark, small_dir))
    rows = Q.daily_location_summary(readings).collect()
    assert sum(r.reading_count for r in rows) == readings.count()
    want = {}
    for r in brute.stream_readings(message_tuples(small_dir)):
        key = (r["location"], r["timestamp"].date())
        want[key] = want.get(key, 0) + (1 if brute.stream_alert(r) else 0)
    assert {(r.location, r.event_date): r.alert_count for r in rows} == want


def test_invalid_requests(spark, any_dir):
    bad = {r.request_id for r in H.invalid_requests(tables.view_requests(spark, any_dir)).collect()}
    want = {r["request_id"] for r in table_rows(any_dir, "view_requests") if r["time_range"] not in H.TIME_RANGES}
    assert bad == want


def test_reporting_gaps_match_brute_force(spark, any_dir):
    readings = D.stream_readings(tables.messages(spark, any_dir))
    got = sorted((r.location, brute.utc(r.gap_start), brute.utc(r.gap_end)) for r in
                 Q.reporting_gaps(readings, 30).collect())
    by_place = {}
    for r in brute.stream_readings(message_tuples(any_dir)):
        if r["location"] is not None:
            by_place.setdefault(r["location"], []).append(r["timestamp"])
    want = []
    for place, times in by_place.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            if b - a > dt.timedelta(minutes=30):
                want.append((place, a, b))
    assert got == sorted(want)
