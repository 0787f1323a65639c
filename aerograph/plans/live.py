"""Live-view jobs over the landed topic, taken as one poll."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aerograph.operators import live as L
from aerograph.operators.scans import fixed
from aerograph.plans import PERIOD_END
from aerograph.schemas import METRICS
from aerograph.session import ensure_utc, scratch_path
from aerograph.sources import tables

KEY_COLUMNS = ["partition", "offset"]


def _live(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    return L.live_readings(tables.messages(ensure_utc(spark), data_dir), as_of)


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.require_keys(tables.messages(ensure_utc(spark), data_dir)).select(*KEY_COLUMNS)


def fill_event_time(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    accepted = L.require_keys(tables.messages(ensure_utc(spark), data_dir))
    return L.fill_event_time(accepted, as_of).select(*KEY_COLUMNS, L.F.col("_event_ts").alias("timestamp"))


def coerce_with_defaults(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    return _live(spark, data_dir, as_of).select(*L.LIVE_COLUMNS)


def bounded_batch(spark: SparkSession, data_dir: str, max_messages: int = L.MAX_MESSAGES,
                  as_of=PERIOD_END) -> DataFrame:
    batch = L.bounded_batch(_live(spark, data_dir, as_of), max_messages)
    return batch.select("partition", "offset", L.F.col("arrival_rank").cast("int"), "timestamp", "location",
                        *METRICS, "condition")


def heat_index(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    return L.heat_index(_live(spark, data_dir, as_of)).select(*KEY_COLUMNS, "heat_index")


def latest_per_location(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    return L.latest_per_location(_live(spark, data_dir, as_of)).select(
        "location", "partition", "offset", "timestamp", *METRICS, "condition")


def last_condition(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    return L.last_condition(_live(spark, data_dir, as_of))


def condition_icon(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    return L.classify_conditions(_live(spark, data_dir, as_of)).select(*KEY_COLUMNS, "condition_class", "icon")


def prevailing_condition(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    return L.prevailing_condition(_live(spark, data_dir, as_of), tables.city_watchlist(spark, data_dir))


def sort_by_location(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    latest = L.latest_per_location(_live(spark, data_dir, as_of))
    return L.sort_by_location(latest, tables.city_watchlist(spark, data_dir))


def live_alerts(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    watch = tables.city_watchlist(spark, data_dir)
    return L.live_alerts(L.sort_by_location(L.latest_per_location(_live(spark, data_dir, as_of)), watch), watch)


def sort_newest_first(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    return L.sort_newest_first(_live(spark, data_dir, as_of), tables.city_watchlist(spark, data_dir))


def live_metric_series(spark: SparkSession, data_dir: str, as_of=PERIOD_END, metrics=tuple(METRICS)) -> DataFrame:
    return L.live_metric_series(_live(spark, data_dir, as_of), tables.city_watchlist(spark, data_dir), metrics)


def live_view(live: DataFrame, watchlist: DataFrame, max_messages: int | None = L.MAX_MESSAGES) -> dict:
    """Every output of one live refresh, computed over the same batch.

    The batch is the first ``max_messages`` live readings in arrival order,
    taken before any place filter (``None``: all readings). A batch without
    live readings gives empty tables and an empty banner, never invented rows.
    """
    # the capped batch is materialised once so all five outputs read the same rows
    batch = live if max_messages is None else fixed(L.bounded_batch(live, max_messages).drop("arrival_rank"))
    table = L.sort_by_location(L.latest_per_location(batch), watchlist)
    return {
        "latest": table,
        "alerts": L.live_alerts(table, watchlist),
        "banner": L.prevailing_condition(batch, watchlist),
        "series": L.live_metric_series(batch, watchlist),
        "feed": L.sort_newest_first(batch, watchlist),
    }


def live_dashboard_refresh(spark: SparkSession, data_dir: str, max_messages: int = L.MAX_MESSAGES,
                           as_of=PERIOD_END, out: str | None = None) -> DataFrame:
    """One refresh: returns the latest table and writes the alerts, banner, series and feed of the same batch.

    They go to folders of these names under ``out``, by default a new one in the checkpoint folder.
    """
    view = live_view(_live(spark, data_dir, as_of), tables.city_watchlist(spark, data_dir), max_messages)
    out = out or scratch_path(spark, "live_refresh", uuid.uuid4().hex)
    for name in ("alerts", "banner", "series", "feed"):
        view[name].write.parquet(f"{out}/{name}")
    return view["latest"]


def live_view_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged dashboard refresh, the latest reading of each selected place as it stood at that moment.

    A message without a usable time counts as read when it arrived.
    """
    live = _live(spark, data_dir, L.F.col("timestamp"))
    return L.latest_by_request(live, tables.view_requests(spark, data_dir))
