import datetime as dt

from pyspark.sql import functions as F

from aerograph.operators import live as L
from aerograph.sources import tables
from tests import brute
from tests.conftest import message_tuples, table_rows, utc_rows

AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
FIELDS = ["partition", "offset", "timestamp", "location", "temperature_c", "humidity", "pressure_mb", "wind_kph",
          "condition"]


def _live(spark, data_dir):
    return L.live_readings(tables.messages(spark, data_dir), "2025-07-01 00:00:00")


def test_live_readings_match_row_by_row_rules(spark, any_dir):
    got = utc_rows(_live(spark, any_dir).collect(), FIELDS)
    want = [tuple(r[f] for f in FIELDS) for r in brute.live_readings(message_tuples(any_dir), AS_OF)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_latest_and_last_condition(spark, any_dir):
    live = brute.live_readings(message_tuples(any_dir), AS_OF)
    latest = L.latest_per_location(_live(spark, any_dir)).collect()
    want = brute.latest_per_location(live)
    assert {r.location: (r.partition, r.offset) for r in latest} == {
        k: (v["partition"], v["offset"]) for k, v in want.items()}
    conds = {r.location: r.condition for r in L.last_condition(_live(spark, any_dir)).collect()}
    assert conds == brute.last_condition(live)


def test_view_outputs(spark, any_dir):
    live_rows = brute.live_readings(message_tuples(any_dir), AS_OF)
    watch = table_rows(any_dir, "city_watchlist")
    positions = {}
    for w in sorted(watch, key=lambda w: w["position"]):
        positions.setdefault(w["location"], w["position"])
    latest = {k: v for k, v in brute.latest_per_location(live_rows).items() if k in positions}

    wl = tables.city_watchlist(spark, any_dir)
    table = L.sort_by_location(L.latest_per_location(_live(spark, any_dir)), wl)
    rows = table.collect()
    assert [r.location for r in rows] == sorted(latest)
    assert [r.position for r in rows] == list(range(1, len(latest) + 1))

    alerts = [tuple(r) for r in L.live_alerts(table, wl).collect()]
    assert alerts == brute.live_alerts(latest, positions)

    banner = L.prevailing_condition(_live(spark, any_dir), wl).collect()
    assert len(banner) == 1
    assert banner[0].prevailing_condition == brute.prevailing(live_rows, set(positions))
    assert (banner[0].condition_class, banner[0].icon) == brute.condition_class(banner[0].prevailing_condition)


def test_newest_first_positions(spark, any_dir):
    wl = tables.city_watchlist(spark, any_dir)
    names = {w["location"] for w in table_rows(any_dir, "city_watchlist")}
    rows = L.sort_newest_first(_live(spark, any_dir), wl).collect()
    live_rows = [r for r in brute.live_readings(message_tuples(any_dir), AS_OF) if r["location"] in names]
    assert [r.position for r in rows] == list(range(1, len(live_rows) + 1))
    keys = [(brute.utc(r.timestamp), brute.utc(r.arrival_ts) if "arrival_ts" in r else None) for r in rows]
    assert keys == sorted(keys, reverse=True) or all(k[1] is None for k in keys)
    want = sorted(live_rows, key=brute.newest_key, reverse=True)
    assert [(r.partition, r.offset) for r in rows] == [(r["partition"], r["offset"]) for r in want]


def test_bounded_batch_takes_the_first_arrivals(spark, any_dir):
    live_rows = brute.live_readings(message_tuples(any_dir), AS_OF)
    first = sorted(live_rows, key=lambda r: (r["arrival"], r["partition"], r["offset"]))[:200]
    got = L.bounded_batch(_live(spark, any_dir), 200).orderBy("arrival_rank").collect()
    assert [(r.partition, r.offset) for r in got] == [(r["partition"], r["offset"]) for r in first]
    assert [r.arrival_rank for r in got] == list(range(1, len(first) + 1))


def _frame(spark, rows):
    schema = ("partition int, offset long, arrival_ts timestamp, timestamp timestamp, location string, "
              "temperature_c double, humidity double, pressure_mb double, wind_kph double, condition string")
    return spark.createDataFrame(rows, schema)


T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def test_live_rule_thresholds(spark):
    # made-up latest readings for three places
    rows = [(0, 1, T0, T0, "A", 39.0, 50.0, 995.0, 40.0, "Sunny"),
            (0, 2, T0, T0, "B", 39.25, 50.0, 994.5, 40.5, "Mist"),
            (0, 3, T0, T0, "C", 0.0, 0.0, 0.0, 0.0, "")]
    watch = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "position int, location string")
    table = L.sort_by_location(L.latest_per_location(_frame(spark, rows)), watch)
    got = [tuple(r) for r in L.live_alerts(table, watch).collect()]
    assert got == [
        (2, "B", 1, "\U0001F525 Extreme Heat Index: 40.2°C"),
        (2, "B", 2, "⛈️ Storm Warning: Low Pressure 994.5 mb"),
        (2, "B", 3, "\U0001F4A8 Strong Winds: 40.5 kph"),
        (3, "C", 2, "⛈️ Storm Warning: Low Pressure 0.0 mb"),
    ]


def test_ties_nulls_and_votes(spark):
    later = T0 + dt.timedelta(seconds=1)
    rows = [(0, 1, T0, T0, "A", 1.0, 1.0, 1000.0, 1.0, "Sunny"),
            (0, 2, later, T0, "A", 2.0, 1.0, 1000.0, 1.0, None),
            (0, 3, T0, T0, "B", 1.0, 1.0, 1000.0, 1.0, "Mist"),
            (0, 4, T0, T0, "C", 1.0, 1.0, 1000.0, 1.0, "Sunny"),
            (0, 5, T0, T0, "D", 1.0, 1.0, 1000.0, 1.0, "Mist")]
    df = _frame(spark, rows)
    latest = {r.location: r for r in L.latest_per_location(df).collect()}
    assert latest["A"].offset == 2 and latest["A"].condition is None
    assert {r.location: r.condition for r in L.last_condition(df).collect()}["A"] == "Sunny"
    watch = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "position int, location string")
    banner = L.prevailing_condition(df, watch).collect()[0]
    assert banner.prevailing_condition == "Mist" and banner.condition_class == "default"
    empty = L.prevailing_condition(df.where(F.lit(False)), watch).collect()
    assert [tuple(r) for r in empty] == [("", "default", "\U0001F30D")]


def test_condition_classes(spark):
    from aerograph.functions.conditions import condition_class, condition_icon

    texts = ["SUNNY", "Partly cloudy", "Heavy rain with thunder", "Thundery outbreaks", "Windy", "Overcast", None]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r.k for r in df.select(condition_class(F.col("c")).alias("k")).collect()]
    assert got == ["clear", "cloud", "rain", "storm", "wind", "default", "default"]
    icons = [r.i for r in df.select(condition_icon(F.col("c")).alias("i")).collect()]
    assert icons[0] == "☀️" and icons[2] == "\U0001F327️" and icons[-1] == "\U0001F30D"


def test_one_refresh_uses_one_batch(spark, small_dir):
    from aerograph.plans.live import live_view

    wl = tables.city_watchlist(spark, small_dir)
    view = live_view(_live(spark, small_dir), wl, max_messages=200)
    batch = L.bounded_batch(_live(spark, small_dir), 200)
    keys = {(r.partition, r.offset) for r in batch.collect()}
    names = {w["location"] for w in table_rows(small_dir, "city_watchlist")}
    feed = view["feed"].collect()
    assert {(r.partition, r.offset) for r in feed} == {(r.partition, r.offset) for r in batch.collect()
                                                       if r.location in names}
    assert all((r.partition, r.offset) in keys for r in view["series"].collect())
    latest = view["latest"].collect()
    assert {r.location for r in latest} == {r.location for r in batch.collect() if r.location in names}
    assert len(view["banner"].collect()) == 1
    view["alerts"].collect()
    empty = live_view(_live(spark, small_dir).where(F.lit(False)), wl)
    assert empty["latest"].count() == 0 and empty["alerts"].count() == 0
    assert [tuple(r) for r in empty["banner"].collect()] == [("", "default", "\U0001F30D")]
