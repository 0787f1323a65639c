"""Data-quality reports over the reading topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.functions.numbers import finite_or_null
from aerograph.functions.payload import fence, json_object_check, typed_reading
from aerograph.functions.rules import any_rule
from aerograph.functions.timeparse import strict_instant
from aerograph.operators.scans import fixed, time_bucket
from aerograph.schemas import ARRIVAL_TS, METRICS


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Producer retries per place: payloads carried by more than one message.

    A retry is the same payload bytes at another (partition, offset); copies
    of one (partition, offset) are one message. Per decoded place (a null or
    undecodable place is its own group): ``retried_payloads`` distinct
    payloads sent more than once and ``extra_messages`` the messages beyond
    the first of each.

    Only 8-byte hashes are shuffled for every message; payload bytes are
    compared exactly only for the few hashes seen at two or more offsets.
    """
    coords = messages.where(F.col("value").isNotNull()).select(
        F.xxhash64("value").alias("_h"), "partition", "offset", "value")
    per_hash = (coords.select("_h", "partition", "offset").distinct()
                .groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    candidates = coords.join(per_hash.select("_h"), "_h", "left_semi").select("partition", "offset", "value")
    repeated = (candidates.distinct().groupBy("value").agg(F.count(F.lit(1)).alias("messages"))
                .where(F.col("messages") > 1))
    located = repeated.withColumn(
        "location", F.from_json(F.col("value").cast("string"), "`location` string")["location"])
    return (located.groupBy("location")
            .agg(F.count(F.lit(1)).alias("retried_payloads"),
                 F.sum(F.col("messages") - 1).cast("long").alias("extra_messages")))


def daily_location_summary(readings: DataFrame) -> DataFrame:
    """Per place and UTC day: readings, temperature range and mean, and stream alerts raised."""
    day = F.to_date("timestamp").alias("event_date")
    alert = any_rule()
    return (readings.groupBy("location", day)
            .agg(F.count(F.lit(1)).alias("reading_count"),
                 F.min("temperature_c").alias("min_temp"), F.max("temperature_c").alias("max_temp"),
                 F.avg("temperature_c").alias("avg_temp"),
                 F.count(F.when(alert, F.lit(1))).alias("alert_count")))


def reporting_gaps(readings: DataFrame, min_gap_minutes: int = 30) -> DataFrame:
    """Per place, each stretch longer than ``min_gap_minutes`` without a reading.

    One row per gap: ``gap_start`` (the reading before it), ``gap_end`` (the
    next reading) and ``gap_minutes``. Places are grouped by exact text; null
    places are skipped.

    A gap of a minute or more lies between the last reading of one minute and
    the first of the next minute that has any. So readings are first reduced to
    the first and last time per place and minute, a table whose size is set by
    the time span, and only these are put in order.
    """
    if min_gap_minutes < 1:
        raise ValueError("gaps are found between minutes; min_gap_minutes must be 1 or more")
    minutes = (readings.where(F.col("location").isNotNull())
               .groupBy("location", time_bucket(F.col("timestamp"), 60).alias("_minute"))
               .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("gap_start")))
    gaps = minutes.withColumn("gap_end", F.lead("_first").over(Window.partitionBy("location").orderBy("_minute")))
    length = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (gaps.where(length > min_gap_minutes * 60_000_000)
            .select("location", "gap_start", "gap_end", (length / F.lit(60_000_000.0)).alias("gap_minutes")))


def arrival_delays(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per place (exact text, null its own group): how many seconds after their event time its readings arrive.

    ``p50``, ``p95`` and ``p99`` are delays that occur, whose rank is off by one part in ``accuracy`` at most;
    ``max_delay`` is exact. Each task sketches its share, and only the sketches are shuffled.
    """
    delay = F.unix_micros(ARRIVAL_TS) - F.unix_micros("timestamp")
    told = readings.select("location", delay.alias("_delay")).groupBy("location").agg(
        F.count(F.lit(1)).alias("reading_count"), F.percentile_approx("_delay", [0.5, 0.95, 0.99], accuracy).alias("_p"),
        F.max("_delay").alias("_max"))
    seconds = lambda micros: micros / F.lit(1_000_000.0)
    return told.select("location", "reading_count", *[seconds(F.get("_p", F.lit(i))).alias(n) for i, n in enumerate(("p50", "p95", "p99"))],
                       seconds(F.col("_max")).alias("max_delay"))


def judged_messages(messages: DataFrame) -> DataFrame:
    """Every message's ``partition``, ``offset`` and ``state``: ``reading``, ``alert`` (a reading that raises one), ``not_json`` or ``bad_time``."""
    text = F.col("value").cast("string")
    parsed = messages.select("partition", "offset", json_object_check(text).alias("_object"), typed_reading(text).alias("_r"))
    fields = fence(parsed.select("partition", "offset", "_object", strict_instant(F.col("_r.timestamp")).alias("_ts"),
                                 *[finite_or_null(F.col(f"_r.{m}")).alias(m) for m in METRICS]))
    state = (F.when(~F.col("_object"), "not_json").when(F.col("_ts").isNull(), "bad_time")
             .when(any_rule(), "alert").otherwise("reading"))
    return fields.select("partition", "offset", state.alias("state"))


def audit_offsets(messages: DataFrame, span: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Account for every offset of the topic: a row per partition, and the stretches of offsets without a message.

    The first frame has ``first_offset``, ``last_offset``, ``message_count``, ``missing_offsets`` and the counts of readings,
    unusable messages by reason and alerts. The second lists each missing stretch by ``partition`` with its
    ``first_offset`` and ``last_offset``. Copies of one offset are one message.

    A partition's offsets are split into spans of ``span``, each checked in a task; what lies between two spans is seen
    from their first and last offsets.
    """
    part = ["partition", "_span"]
    offsets = judged_messages(messages).groupBy("partition", "offset", F.floor(F.col("offset") / span).alias("_span")).agg(F.min("state").alias("state"))
    before = F.lag("offset").over(Window.partitionBy(*part).orderBy("offset"))
    gap = F.when(F.col("offset") > F.col("_before") + 1, F.struct((F.col("_before") + 1).alias("first_offset"), (F.col("offset") - 1).alias("last_offset")))
    count = lambda *states: F.count_if(F.col("state").isin(*states))
    spans = fixed(offsets.withColumn("_before", before).groupBy(*part).agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.count(F.lit(1)).alias("message_count"),
        count("reading", "alert").alias("reading_count"), count("not_json").alias("not_json_count"),
        count("bad_time").alias("bad_time_count"), count("alert").alias("alert_count"), F.collect_list(gap).alias("gaps")))

    previous = F.lag("last").over(Window.partitionBy("partition").orderBy("_span"))
    between = (spans.select("partition", (previous + 1).alias("first_offset"), (F.col("first") - 1).alias("last_offset"))
               .where("first_offset <= last_offset"))
    missing = spans.select("partition", F.inline("gaps")).union(between)
    counts = ["message_count", "reading_count", "not_json_count", "bad_time_count", "alert_count"]
    totals = spans.groupBy("partition").agg(F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
                                            *[F.sum(c).alias(c) for c in counts])
    lost = F.col("last_offset") - F.col("first_offset") + 1 - F.col("message_count")
    return totals.select("partition", "first_offset", "last_offset", "message_count", lost.alias("missing_offsets"), *counts[1:]), missing


def field_profile(messages: DataFrame) -> DataFrame:
    """Top-level fields of the JSON payloads, whatever they are, by the ``kind`` of value they hold.

    ``kind`` is ``string``, ``number``, ``boolean``, ``null``, ``object``, ``array`` or ``nan`` for the bare token. Of a key
    that a payload repeats, the last value counts. Payloads that are not one JSON object give nothing.
    """
    text = F.col("value").cast("string")
    fields = F.map_entries(F.from_json(text, "map<string,variant>", {"allowSingleQuotes": "false"}))
    parsed = fence(messages.where(json_object_check(text)).select("timestamp", fields.alias("_fields")))
    keys = F.transform("_fields", lambda f: f["key"])
    from_end = F.reverse(keys)
    last_only = F.filter("_fields", lambda f, i: F.array_position(from_end, f["key"]) == F.size(keys) - i)
    listed = F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.col("_fields")).otherwise(last_only)
    found = parsed.select("timestamp", F.explode(listed).alias("f")).select("timestamp", F.col("f.key").alias("field"), F.col("f.value").alias("v"))
    told = F.schema_of_variant("v")
    kind = (F.when(told.isNull() | (told == "VOID"), "null").when(told == "STRING", "string").when(told == "BOOLEAN", "boolean")
            .when(told.startswith("OBJECT"), "object").when(told.startswith("ARRAY"), "array")
            .when((told == "DOUBLE") & F.isnan(F.try_variant_get("v", "$", "double")), "nan").otherwise("number"))
    return found.groupBy("field", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("message_count"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
