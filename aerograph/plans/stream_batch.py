"""The streaming job's operators run over the whole landed topic in one batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.operators import alerts as A
from aerograph.operators import decode as D
from aerograph.operators import quality as Q
from aerograph.operators import windows as W
from aerograph.operators.observations import flatten_observations
from aerograph.operators.places import lost_spellings, repaired_names
from aerograph.schemas import ALERT, DECODED, METRICS, STREAM_READING, WINDOW_STATS
from aerograph.session import ensure_utc, scratch_path
from aerograph.sources import tables
from aerograph.sources import topic as TP
from aerograph.sources.stores import write_version
from aerograph.streaming.window_store import BATCH, REBUILT, read_window_store


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.stream_readings(tables.messages(ensure_utc(spark), data_dir))


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.decode_readings(tables.messages(ensure_utc(spark), data_dir)).select(*DECODED)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _readings(spark, data_dir).select(*STREAM_READING)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.rejected_messages(tables.messages(ensure_utc(spark), data_dir))


def filter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.filter_anomalies(_readings(spark, data_dir)).select(*STREAM_READING)


def classify_alert_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.classify_alert_type(A.filter_anomalies(_readings(spark, data_dir))).select(
        "partition", "offset", "alert_type")


def grade_alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.grade_alert_severity(A.filter_anomalies(_readings(spark, data_dir))).select(
        "partition", "offset", "severity")


def format_alert_message(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = A.classify_alert_type(A.filter_anomalies(_readings(spark, data_dir)))
    return A.format_alert_message(typed).select("partition", "offset", "alert_message")


def stamp_processing_time(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return A.stamp_processing_time(A.filter_anomalies(_readings(spark, data_dir)), "detected_at", as_of).select(
        "partition", "offset", "detected_at")


def alerts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The graded alerts of every stream reading, in one batch."""
    return A.stream_alerts(_readings(spark, data_dir), as_of).select(*STREAM_READING, *ALERT, "detected_at")


def alert_counts_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alert_counts_by_location(A.graded_alerts(_readings(spark, data_dir)))


def assign_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.assign_sliding_windows(_readings(spark, data_dir)).select(
        "partition", "offset", "window_start", "window_end")


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_stats(_readings(spark, data_dir)).select(*WINDOW_STATS)


def watermark_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.watermark_late_data(_readings(spark, data_dir)).select(
        "partition", "offset", "timestamp", "location", "watermark", "dropped_windows")


def late_readings_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.late_readings_by_location(W.watermark_late_data(_readings(spark, data_dir)))


def watermarked_window_stats(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Closed-window statistics as a message-by-message stream would emit them."""
    judged = W.watermark_late_data(_readings(spark, data_dir))
    return A.stamp_processing_time(W.watermarked_window_stats(judged), "computed_at", as_of).select(
        *WINDOW_STATS, "computed_at")


def replayed_windows(readings: DataFrame, as_of=None) -> DataFrame:
    """Windows closed by the final watermark of ``readings``, all of them counted (nothing is late)."""
    closed = W.closed_windows(W.window_stats(readings), readings)
    return A.stamp_processing_time(closed, "computed_at", as_of).select(*WINDOW_STATS, "computed_at")


def rebuild_window_store(spark: SparkSession, source: TP.TopicSource, store_path: str, as_of=None) -> DataFrame:
    """Rebuild the window store from the whole topic in one batch, as after losing the stream's state.

    The topic is read from ``source`` (Kafka from the earliest offsets, or a
    folder) and the rebuilt statistics become the store's newest version,
    which every later read of the store sees in place of the old one. A streaming
    job with this store appends the windows that it closes from then on.
    """
    readings = D.stream_readings(TP.read_messages(ensure_utc(spark), source))
    write_version(replayed_windows(readings, as_of), store_path, part=f"{BATCH}={REBUILT}")
    return read_window_store(spark, store_path)


def replay_window_stats(spark: SparkSession, data_dir: str, as_of=None, store_path: str | None = None) -> DataFrame:
    """Rebuild a window store from the landed topic; a fresh store unless ``store_path`` is given."""
    path = store_path or scratch_path(spark, "window_store", uuid.uuid4().hex)
    return rebuild_window_store(spark, TP.table_topic(data_dir), path, as_of)


def event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date(F.col("timestamp")))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries per place over the whole topic."""
    return Q.duplicate_payloads(tables.messages(ensure_utc(spark), data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str, min_gap_minutes: int = 30) -> DataFrame:
    """Per place, the stretches of more than ``min_gap_minutes`` without a stream reading."""
    return Q.reporting_gaps(_readings(spark, data_dir), min_gap_minutes)


def daily_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and UTC day of the stream readings: counts, temperatures and alerts."""
    return Q.daily_location_summary(_readings(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place's alerts joined into incidents, each lasting until the place reads normal again."""
    return A.alert_incidents(_readings(spark, data_dir)).select(
        "partition", "offset", "location", "opened_at", "last_alert_at", "closed_at", "alert_count", "severity")


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each place's readings arrive, to judge whether the watermark suits them."""
    return Q.arrival_delays(_readings(spark, data_dir))


def topic_audit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """What became of every offset of the topic, by partition; stretches without messages go to ``out``/missing_offsets."""
    totals, missing = Q.audit_offsets(tables.messages(ensure_utc(spark), data_dir))
    missing.write.parquet(f"{out or scratch_path(spark, 'topic_audit', uuid.uuid4().hex)}/missing_offsets")
    return totals


def lost_place_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of watched places that the exact-name filter loses, and how many readings each one costs."""
    return lost_spellings(_readings(spark, data_dir), tables.city_watchlist(spark, data_dir))


def repaired_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose place name only the weather service's replies can explain, under the service's name."""
    replies = flatten_observations(tables.responses(spark, data_dir), keep=("requested",))
    return repaired_names(_readings(spark, data_dir), replies).select(
        "partition", "offset", "timestamp", "location", "spelling", *METRICS, "condition")


def topic_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields and kinds of values the producers really send."""
    return Q.field_profile(tables.messages(ensure_utc(spark), data_dir))
