from aerograph.operators import decode as D
from aerograph.operators import observations as O
from aerograph.sources import tables
from tests import brute
from tests.conftest import table_rows

FIELDS = ["timestamp", "location", "temperature_c", "humidity", "pressure_mb", "wind_kph", "condition"]


def test_flatten_and_skip_match_brute_force(spark, any_dir):
    replies = tables.responses(spark, any_dir)
    want_readings, want_skipped = brute.flatten(table_rows(any_dir, "responses"))
    got = {r.response_id: {f: (brute.utc(r[f]) if f == "timestamp" else r[f]) for f in FIELDS}
           for r in O.flatten_observations(replies).collect()}
    assert got == want_readings
    skipped = {r.response_id: r.reason for r in O.skipped_responses(replies).collect()}
    assert skipped == want_skipped


def test_encoding_round_trips(spark, any_dir):
    flat = O.flatten_observations(tables.responses(spark, any_dir))
    encoded = O.encode_readings(flat)
    messages = encoded.selectExpr("0 as partition", "response_id as offset", "timestamp", "value")
    back = D.stream_readings(messages).withColumnRenamed("offset", "response_id")
    a = sorted(tuple(r) for r in flat.select("response_id", *FIELDS).collect())
    b = sorted(tuple(r) for r in back.select("response_id", *FIELDS).collect())
    assert a == b
    sample = encoded.first().value.decode("utf-8")
    assert '"timestamp":"' in sample and "+00:00" in sample
