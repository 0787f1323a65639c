"""Reports on the topic and the history against plain row-by-row versions."""

import datetime as dt
import re
import statistics
import unicodedata

import pytest
from pyspark.sql import functions as F
from aerograph.operators import live as L
from aerograph.operators.quality import field_profile
from aerograph.plans import archive, history, live, stream_batch
from aerograph.sources import tables
from tests import brute
from tests.conftest import message_tuples, table_rows, utc_rows


def in_order(r):
    return r["timestamp"], r["arrival"], r["partition"], r["offset"]


def test_latest_by_request(spark, any_dir):
    readings = {}
    for p, o, arrival, value in message_tuples(any_dir):
        for r in brute.live_readings([(p, o, arrival, value)], brute.utc(arrival)):
            readings.setdefault(r["location"], []).append(r)
    want = set()
    for q in table_rows(any_dir, "view_requests"):
        for place in set(q["locations"] or ()) - {None}:
            held = [r for r in readings.get(place, ()) if r["arrival"] <= brute.utc(q["requested_at"])]
            if held:
                best = max(held, key=in_order)
                want.add((q["request_id"], place, best["partition"], best["offset"], best["timestamp"], best["wind_kph"], best["condition"]))
    got = live.live_view_per_request(spark, any_dir).collect()
    fields = ["request_id", "location", "partition", "offset", "timestamp", "wind_kph", "condition"]
    assert sorted(utc_rows(got, fields), key=str) == sorted(want, key=str) and want


def test_later_messages_change_no_earlier_request(spark, small_dir):
    readings = L.live_readings(tables.messages(spark, small_dir), F.col("timestamp"))
    requests = tables.view_requests(spark, small_dir)
    middle = requests.agg(F.timestamp_micros(F.avg(F.unix_micros("requested_at")).cast("long"))).first()[0]
    before = requests.where(F.col("requested_at") <= F.lit(middle))
    whole = L.latest_by_request(readings, before)
    cut = L.latest_by_request(readings.where(F.col("arrival_ts") <= F.lit(middle)), before)
    assert whole.exceptAll(cut).count() == cut.exceptAll(whole).count() == 0 < cut.count()


def incidents(readings):
    places, out = {}, []
    for r in readings:
        places.setdefault(r["location"], []).append(r)
    for place, rows in places.items():
        run = []
        for r in [*sorted(rows, key=in_order), None]:
            alert = r and brute.stream_alert(r)
            if alert:
                run.append((r, alert[1]))
            elif run:
                first = run[0][0]
                out.append((first["partition"], first["offset"], place, first["timestamp"], run[-1][0]["timestamp"],
                            r and r["timestamp"], len(run), "CRITICAL" if "CRITICAL" in [s for _, s in run] else "WARNING"))
                run = []
    return sorted(out, key=str)


def test_incidents(spark, any_dir):
    want = incidents(brute.stream_readings(message_tuples(any_dir)))
    got = stream_batch.alert_incidents(spark, any_dir)
    assert sorted(utc_rows(got.collect(), got.columns), key=str) == want and want


def test_topic_audit(spark, any_dir, tmp_path):
    got = {r.partition: r for r in stream_batch.topic_audit(spark, any_dir, out=str(tmp_path)).collect()}
    messages = {(p, o): v for p, o, _, v in message_tuples(any_dir)}
    read = {(r["partition"], r["offset"]): r for r in brute.stream_readings([(p, o, dt.datetime(2025, 6, 1), v) for (p, o), v in messages.items()])}
    gaps = {(r.partition, o) for r in spark.read.parquet(str(tmp_path / "missing_offsets")).collect() for o in range(r.first_offset, r.last_offset + 1)}
    want_gaps = set()
    for p in {p for p, _ in messages}:
        offsets = {o for q, o in messages if q == p}
        lost = {(p, o) for o in range(min(offsets), max(offsets) + 1)} - set(messages)
        want_gaps |= lost
        mine = [r for k, r in read.items() if k[0] == p]
        bad = [k for k in messages if k[0] == p and k not in read]
        not_json = sum(brute.load_object(messages[k]) is None for k in bad)
        assert tuple(got.pop(p))[1:] == (min(offsets), max(offsets), len(offsets), len(lost), len(mine), not_json, len(bad) - not_json,
                                         sum(brute.stream_alert(r) is not None for r in mine))
    assert not got and gaps == want_gaps


def test_missing_offsets_across_spans(spark):
    from aerograph.operators.quality import audit_offsets

    held = [o for o in range(5, 400) if not (20 <= o < 95 or o in (150, 151, 299, 300))]
    table = spark.createDataFrame([(2, o, None, None) for o in held * 2], tables.MESSAGES)
    totals, missing = audit_offsets(table, span=10)
    assert sorted(tuple(r) for r in missing.collect()) == [(2, 20, 94), (2, 150, 151), (2, 299, 300)]
    assert tuple(totals.first()) == (2, 5, 399, len(held), 79, 0, len(held), 0, 0)


def test_delays_are_near_the_exact_quantiles(spark, any_dir):
    delays = {}
    for r in brute.stream_readings(message_tuples(any_dir)):
        delays.setdefault(r["location"], []).append((r["arrival"] - r["timestamp"]) / dt.timedelta(seconds=1))
    rows = stream_batch.arrival_delays(spark, any_dir).collect()
    assert {r.location: (r.reading_count, r.max_delay) for r in rows} == {k: (len(v), max(v)) for k, v in delays.items()}
    for r in rows:
        mine = delays[r.location]
        assert r.p50 <= r.p95 <= r.p99 <= r.max_delay
        for share, d in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert d in mine and sum(x < d for x in mine) <= (share + 0.001) * len(mine) and sum(x <= d for x in mine) >= (share - 0.001) * len(mine)


def test_lost_spellings(spark, any_dir):
    plain = lambda name: unicodedata.normalize("NFC", " ".join(re.split(r"\s+", name.strip())).lower())
    watched, want = {r["location"] for r in table_rows(any_dir, "city_watchlist")} - {None}, {}
    for r in brute.stream_readings(message_tuples(any_dir)):
        for name in watched if r["location"] is not None else ():
            if r["location"] != name and plain(r["location"]) == plain(name):
                n, last = want.get((name, r["location"]), (0, r["timestamp"]))
                want[name, r["location"]] = n + 1, max(last, r["timestamp"])
    got = stream_batch.lost_place_spellings(spark, any_dir)
    assert {(a, b): (n, t) for a, b, n, t in utc_rows(got.collect(), got.columns)} == want


def test_unusual_readings(spark, any_dir):
    groups, want = {}, {}
    for r in brute.clean_history(table_rows(any_dir, "stored_readings")):
        if r["location"] is not None:
            groups.setdefault((r["location"], r["timestamp"].hour), []).append(r)
    for rows in groups.values():
        for m in brute.METRICS:
            values = [r[m] for r in rows]
            if len(set(values)) > 1:
                mean, spread = statistics.fmean(values), statistics.stdev(values)
                want |= {(r["_id"], m): round((r[m] - mean) / spread, 6) for r in rows if abs(r[m] - mean) > 2 * spread}
    got = {(r._id, r.metric): round(r.deviation, 6) for r in history.unusual_readings(spark, any_dir, deviations=2).collect()}
    assert got == want and want


def test_migration_keeps_each_reading_once(spark, any_dir, tmp_path):
    stored = table_rows(any_dir, "stored_readings")
    first = archive.migrate_history_job(spark, any_dir, str(tmp_path))
    rows, want, undated = [tuple(r) for r in utc_rows(first.collect(), archive.MIGRATED)], {}, 0
    for d in stored:
        at = brute.utc(d["timestamp_native"]) if d["timestamp_native"] is not None else brute.strict_instant(d["timestamp_text"])
        if at is None:
            undated += 1
            continue
        key = (at, d["location"], *(brute.decimal(d[m]) for m in brute.METRICS), d["condition"])
        ids = want.setdefault(key, [])
        ids.append(d["_id"])
    assert sorted(rows, key=str) == sorted(((min(ids), *key, key[0].date(), len(ids)) for key, ids in want.items()), key=str)
    again = archive.migrate_history_job(spark, any_dir, str(tmp_path))
    readings, aside = archive.read_migrated(spark, str(tmp_path))
    assert again.exceptAll(first).count() == 0 and readings.count() == len(rows)
    assert readings.agg(F.sum("copies")).first()[0] + aside.count() == len(stored) and aside.count() == undated
    assert aside.columns == [f.name for f in tables.STORED_READINGS.fields]
    assert "PartitionFilters: [isnotnull(event_date" in readings.where("event_date = '2025-06-10'")._jdf.queryExecution().executedPlan().toString()


def test_repaired_names(spark, any_dir):
    replies, _ = brute.flatten(table_rows(any_dir, "responses"))
    asked, own = {}, {r["location"] for r in replies.values()}
    for r in table_rows(any_dir, "responses"):
        if r["response_id"] in replies and replies[r["response_id"]]["location"] is not None:
            asked.setdefault(r["requested"], set()).add(replies[r["response_id"]]["location"])
    want = [(r["partition"], r["offset"], r["timestamp"], *asked[r["location"]], r["location"], r["humidity"])
            for r in brute.stream_readings(message_tuples(any_dir))
            if r["location"] is not None and r["location"] not in own and len(asked.get(r["location"], ())) == 1]
    got = stream_batch.repaired_place_names(spark, any_dir).collect()
    assert sorted(utc_rows(got, ["partition", "offset", "timestamp", "location", "spelling", "humidity"]), key=str) == sorted(want, key=str) and want


def kind_of(value):
    if isinstance(value, float) and value != value:
        return "nan"
    return {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}.get(type(value), "number")


def test_field_profile(spark, any_dir):
    # made-up payloads with repeated keys, nested values and odd names
    odd = ['{"a": 1, "a": "x", "b": {"c": 1}, "A ": [1], "": NaN}', '{"a": null, "\\u00e9": true, "a": 1e3}', "{}", '{"a": 1} x', "[1]"]
    at = dt.datetime(2025, 6, 3, tzinfo=brute.UTC)
    more = [(9, i, at + dt.timedelta(seconds=i), v.encode()) for i, v in enumerate(odd)]
    want = {}
    for _, _, arrival, value in message_tuples(any_dir) + more:
        for field, v in (brute.load_object(value) or {}).items():
            n, first, last = want.get((field, kind_of(v)), (0, brute.utc(arrival), brute.utc(arrival)))
            want[field, kind_of(v)] = n + 1, min(first, brute.utc(arrival)), max(last, brute.utc(arrival))
    table = tables.messages(spark, any_dir).union(spark.createDataFrame(more, tables.MESSAGES))
    got = field_profile(table)
    assert {(a, b): tuple(rest) for a, b, *rest in utc_rows(got.collect(), got.columns)} == want


def test_hourly_means(spark, any_dir):
    end, hour, places, want = dt.datetime(2025, 6, 20, 10, 30, tzinfo=brute.UTC), dt.timedelta(hours=1), {}, {}
    watched = {r["location"] for r in table_rows(any_dir, "city_watchlist")} - {None}
    for r in brute.clean_history(table_rows(any_dir, "stored_readings")):
        if r["location"] in watched and r["timestamp"] < end:
            places.setdefault(r["location"], []).append(r)
    for place, rows in places.items():
        rows.sort(key=lambda r: (r["timestamp"], r["_id"], *(r[m] for m in brute.METRICS)))
        for r, after in zip(rows, [*(r["timestamp"] for r in rows[1:]), end]):
            at, own = r["timestamp"], r["timestamp"].replace(minute=0, second=0, microsecond=0)
            cell = want.setdefault((place, own), [0, 0.0, 0.0])
            cell[0] += 1
            while at < after:
                own = at.replace(minute=0, second=0, microsecond=0)
                held = (min(after, own + hour) - at) / hour
                cell = want.setdefault((place, own), [0, 0.0, 0.0])
                cell[1], cell[2], at = cell[1] + held, cell[2] + held * r["humidity"], own + hour
    got = {(r.location, brute.utc(r.hour_start)): (r.reading_count, r.humidity)
           for r in history.hourly_city_comparison(spark, any_dir, end).collect()}
    assert got == {k: (n, pytest.approx(total / held)) for k, (n, held, total) in want.items()} and want


def test_forecast_is_better_than_the_mean(spark, small_dir):
    watched = {r["location"] for r in table_rows(small_dir, "city_watchlist")}
    rows = [r for r in brute.clean_history(table_rows(small_dir, "stored_readings")) if r["location"] in watched]
    errors = []
    for day in (14, 18, 22, 26, 30):
        start = dt.datetime(2025, 6, day, tzinfo=brute.UTC)
        told = {(r.location, brute.utc(r.hour_start)): r.forecast for r in history.temperature_forecast(spark, small_dir, start).collect()}
        earlier = {p: statistics.fmean(r["temperature_c"] for r in rows if r["location"] == p and r["timestamp"] < start) for p, _ in told}
        assert len(told) == 24 * len(earlier)
        actual = {}
        for r in rows:
            actual.setdefault((r["location"], r["timestamp"].replace(minute=0, second=0, microsecond=0)), []).append(r["temperature_c"])
        errors += [(abs(told[k] - statistics.fmean(v)), abs(earlier[k[0]] - statistics.fmean(v))) for k, v in actual.items() if k in told]
    assert len(errors) >= 50 and sum(e for e, _ in errors) <= 0.65 * sum(m for _, m in errors)
