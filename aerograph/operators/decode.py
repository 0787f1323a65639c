"""The streaming path's decoding: message bytes to stream readings.

Shared by batch and streaming plans: these are stateless projections and
filters, so they run inside the scan's stage with no shuffle, and each
payload is parsed once (see ``functions.payload.fence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.functions import payload as P
from aerograph.functions.numbers import finite_or_null
from aerograph.functions.timeparse import strict_instant
from aerograph.schemas import ARRIVAL_TS, METRICS


def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode each message's JSON payload into the seven reading fields.

    Not an object (null, empty, invalid UTF-8 or JSON, array, bare word):
    every field null, the row stays. Keys match exactly. Metrics take a JSON
    number as a double; absent, null, any string (even ``"7.5"``) and NaN give
    null. ``timestamp_text`` is the field's text (a JSON number gives its
    digits). One row per message; repeated payloads stay separate rows.
    """
    # parse into one struct column first: referencing its fields in the same
    # projection would let Catalyst split it into one parse per field
    parsed = messages.select("partition", "offset", F.col("timestamp").alias(ARRIVAL_TS),
                             P.typed_reading(F.col("value").cast("string")).alias("_r"))
    decoded = parsed.select(
        "partition", "offset", ARRIVAL_TS,
        F.col("_r.timestamp").alias("timestamp_text"), F.col("_r.location").alias("location"),
        *[finite_or_null(F.col(f"_r.{m}")).alias(m) for m in METRICS],
        F.col("_r.condition").alias("condition"),
    )
    return P.fence(decoded)


def parse_event_time(decoded: DataFrame) -> DataFrame:
    """Keep rows whose ``timestamp_text`` is a valid instant; the stream readings.

    Valid: ``yyyy-MM-dd`` alone (midnight) or followed by ``T`` or one space
    and ``HH:mm:ss``, up to six fraction digits, then optionally ``Z`` or
    ``+-HH:mm``; no zone means UTC. Null metrics and locations stay.
    """
    ts = strict_instant(F.col("timestamp_text"))
    return (P.fence(decoded.withColumn("timestamp", ts))
            .where(F.col("timestamp").isNotNull())
            .select("partition", "offset", ARRIVAL_TS, "timestamp", "location",
                    *METRICS, "condition"))


def stream_readings(messages: DataFrame) -> DataFrame:
    """``parse_event_time(decode_readings(messages))``."""
    return parse_event_time(decode_readings(messages))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that give no stream reading, with the reason.

    ``not_json`` when the value is not one JSON object, otherwise ``bad_time``
    (timestamp key absent, null or not a valid instant). Together with the
    stream readings every message appears exactly once.
    """
    text = F.col("value").cast("string")
    checked = messages.select("partition", "offset", P.json_object_check(text).alias("_object"),
                              P.typed_reading(text).alias("_r"))
    judged = P.fence(checked.select("partition", "offset", "_object",
                                    strict_instant(F.col("_r.timestamp")).alias("_ts")))
    return (judged.where(~F.col("_object") | F.col("_ts").isNull())
            .select("partition", "offset",
                    F.when(~F.col("_object"), F.lit("not_json")).otherwise(F.lit("bad_time")).alias("reason")))
