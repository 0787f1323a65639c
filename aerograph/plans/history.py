"""Jobs over the stored readings archive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.operators import history as H
from aerograph.operators import alerts as A
from aerograph.operators import windows as W
from aerograph.operators.hourly import forecast_temperature, hourly_means
from aerograph.operators.live import live_alerts
from aerograph.operators.selection import filter_locations as keep_selected
from aerograph.plans import PERIOD_END
from aerograph.schemas import ALERT, HISTORY_ROW, METRICS, WINDOW_STATS
from aerograph.session import ensure_utc, scratch_path
from aerograph.sources import tables
from aerograph.sources.stores import Store, read_store

# the dashboard's preselected history range
DEFAULT_RANGE = "1h"
# the last day of the reporting period, so that a forecast can be held against what came
FORECAST_START = "2025-06-30 00:00:00"


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.clean_history(tables.stored_readings(ensure_utc(spark), data_dir))


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.scan_history(tables.stored_readings(ensure_utc(spark), data_dir))


def scan_history_store(spark: SparkSession, store: Store) -> DataFrame:
    """The stored documents of a readings store (Parquet or MongoDB) with the fixed schema.

    A store may lack fields or hold other types; every field is read as
    declared, so absent fields become null. A single ``timestamp`` field, as the
    streaming job writes it, may hold native times, texts or both.
    """
    return _as_documents(read_store(ensure_utc(spark), store))


def stored_range(spark: SparkSession, store: Store, time_range: str = DEFAULT_RANGE, as_of=None) -> DataFrame:
    """The clean readings of a store in a named range; of an archive by ``event_date``, only the days in range are read."""
    docs = read_store(ensure_utc(spark), store)
    if "event_date" in docs.columns:
        docs = H.archive_range(docs, time_range, as_of)
    return H.filter_time_range(H.clean_history(H.prefilter_stored(_as_documents(docs), time_range, as_of)), time_range, as_of)


def _as_documents(docs: DataFrame) -> DataFrame:
    if "timestamp" in docs.columns and "timestamp_native" not in docs.columns:
        if isinstance(docs.schema["timestamp"].dataType, T.StringType):
            # a collection with times of both kinds is read as text, native ones as {"$date": "..."}
            native = F.get_json_object("timestamp", "$['$date']")
            docs = docs.withColumn("timestamp_text", F.coalesce(native, F.col("timestamp")))
        else:
            docs = docs.withColumnRenamed("timestamp", "timestamp_native")
    for field in tables.STORED_READINGS.fields:
        if field.name not in docs.columns:
            docs = docs.withColumn(field.name, F.lit(None).cast(field.dataType))
    return H.scan_history(docs.select(*[F.col(f.name).cast(f.dataType) for f in tables.STORED_READINGS.fields]))


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.clean_timestamps(tables.stored_readings(ensure_utc(spark), data_dir))


def coerce_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.coerce_metrics(clean_timestamps(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def filter_time_range(spark: SparkSession, data_dir: str, time_range: str = DEFAULT_RANGE,
                      as_of=PERIOD_END) -> DataFrame:
    stored = H.prefilter_stored(tables.stored_readings(ensure_utc(spark), data_dir), time_range, as_of)
    return H.filter_time_range(H.clean_history(stored), time_range, as_of)


def filter_mixed_time_range(spark: SparkSession, data_dir: str, time_range: str = DEFAULT_RANGE,
                            as_of=PERIOD_END) -> DataFrame:
    return H.filter_mixed_time_range(tables.stored_readings(ensure_utc(spark), data_dir), time_range, as_of)


def filter_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_selected(_clean(spark, data_dir), tables.city_watchlist(spark, data_dir))


def metric_series(spark: SparkSession, data_dir: str, metrics=tuple(METRICS)) -> DataFrame:
    return H.metric_series(filter_locations(spark, data_dir), metrics)


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.sort_chronological(_clean(spark, data_dir))


def history_range_counts(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    return H.history_range_counts(_clean(spark, data_dir), as_of)


def historical_view(spark: SparkSession, data_dir: str, time_range: str = DEFAULT_RANGE,
                    as_of=PERIOD_END, metrics=tuple(METRICS)) -> tuple[DataFrame, DataFrame]:
    """A history request: the clean, numbered readings of the selected places and their series."""
    stored = H.prefilter_stored(tables.stored_readings(ensure_utc(spark), data_dir), time_range, as_of)
    rows = keep_selected(H.filter_time_range(H.clean_history(stored), time_range, as_of),
                         tables.city_watchlist(spark, data_dir))
    ordered = H.sort_chronological(rows)
    return ordered, H.metric_series(ordered.select(*HISTORY_ROW), metrics)


def historical_view_job(spark: SparkSession, data_dir: str, time_range: str = DEFAULT_RANGE,
                        as_of=PERIOD_END, out: str | None = None) -> DataFrame:
    """Answer a history request: returns the readings and writes their series to ``out``/series."""
    readings, series = historical_view(spark, data_dir, time_range, as_of)
    series.write.parquet(f"{out or scratch_path(spark, 'history_view', uuid.uuid4().hex)}/series")
    return readings


def history_requests_batch(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Answer all logged requests at once; those with another range are written to ``out``/invalid_requests."""
    requests = tables.view_requests(ensure_utc(spark), data_dir)
    folder = out or scratch_path(spark, "history_requests", uuid.uuid4().hex)
    H.invalid_requests(requests).write.parquet(f"{folder}/invalid_requests")
    return H.history_requests_batch(requests, _clean(spark, data_dir))


def invalid_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests whose range is not one of the four; they get no answer."""
    return H.invalid_requests(tables.view_requests(ensure_utc(spark), data_dir))


def history_latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    watch = tables.city_watchlist(spark, data_dir)
    newest = H.newest_per_location(keep_selected(_clean(spark, data_dir), watch), tie="_id")
    return live_alerts(newest, watch)


def history_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_stats(_clean(spark, data_dir)).select(*WINDOW_STATS)


def backfill_alerts_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.graded_alerts(_clean(spark, data_dir)).select(*HISTORY_ROW, *ALERT)


def unusual_readings(spark: SparkSession, data_dir: str, deviations: float = 3.0) -> DataFrame:
    """Stored readings that are unusual for their own place and hour of the day."""
    return H.unusual_readings(_clean(spark, data_dir), deviations)


def hourly_city_comparison(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """The watched places on one hourly scale, values carried over hours without readings."""
    return hourly_means(filter_locations(spark, data_dir), as_of)


def temperature_forecast(spark: SparkSession, data_dir: str, as_of=FORECAST_START) -> DataFrame:
    """The watched places' temperature in the 24 hours from ``as_of``, from what they had before."""
    return forecast_temperature(filter_locations(spark, data_dir), as_of)
