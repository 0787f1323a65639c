"""The live view kept current from the reading stream.

A streaming aggregate keeps, per place, the newest live reading and the
newest non-null condition; its state holds one row per place, however long
the stream runs. Each refresh (a fixed processing-time interval, or once on
demand) receives the whole state and recomputes the latest table, the alerts
and the condition banner for the selected places. Intake is throttled at the
source (``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``), so no message is
dropped; the result never depends on how the stream was split into refreshes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.operators import live as L
from aerograph.plans import PERIOD_END
from aerograph.schemas import ARRIVAL_TS, LATEST_TABLE, LIVE_ALERT, METRICS
from aerograph.session import ensure_utc
from aerograph.sources import tables
from aerograph.sources import topic as TP
from aerograph.sources.stores import newest_version, remove_folder, write_version
from aerograph.streaming.pipeline import fresh_paths

DEFAULT_REFRESH_SECONDS = 10
REFRESH_RANGE = (5, 60)
_ROW = ["partition", "offset", ARRIVAL_TS, "timestamp", *METRICS, "condition"]


def live_state(live: DataFrame) -> DataFrame:
    """Per place: the newest reading whole, and the newest non-null condition."""
    key = [F.col("timestamp").alias("_o1"), F.col(ARRIVAL_TS).alias("_o2"), F.col("partition").alias("_o3"),
           F.col("offset").alias("_o4")]
    newest = F.max(F.struct(*key, *[F.col(c) for c in _ROW])).alias("_latest")
    last_cond = F.max(F.when(F.col("condition").isNotNull(), F.struct(*key, F.col("condition")))).alias("_cond")
    return live.where(F.col("location").isNotNull()).groupBy("location").agg(newest, last_cond)


class LiveViewRefresher:
    """``foreachBatch`` function: recompute the view from the whole state.

    Each refresh writes a new version of every output, and readers take the newest, so nobody reads a folder that is being
    replaced. The versions before the last two are removed if this run wrote them.
    """

    def __init__(self, view_path: str, watchlist: DataFrame):
        self.view_path = view_path
        self.watchlist = watchlist
        self.written: dict[str, list[str]] = {}

    def outputs(self, state: DataFrame) -> dict:
        latest = state.select("location", *[F.col(f"_latest.{c}").alias(c) for c in _ROW])
        table = L.sort_by_location(latest, self.watchlist)
        conditions = state.select("location", F.col("_cond.condition").alias("condition"))
        selected = L.filter_locations(conditions, self.watchlist).where(F.col("condition").isNotNull())
        tally = selected.groupBy("condition").agg(F.count(F.lit(1)).alias("_votes"))
        winner = tally.agg(F.min_by(F.col("condition"), F.struct((-F.col("_votes")).alias("v"),
                                                                 F.col("condition").alias("c"))).alias("c"))
        banner = winner.select(F.coalesce(F.col("c"), F.lit("")).alias("prevailing_condition"))
        banner = banner.select("prevailing_condition",
                               L.condition_class(F.col("prevailing_condition")).alias("condition_class"),
                               L.condition_icon(F.col("prevailing_condition")).alias("icon"))
        return {"latest": table, "alerts": L.live_alerts(table, self.watchlist), "banner": banner}

    def __call__(self, state: DataFrame, batch_id: int) -> None:
        state = state.persist()
        try:
            for name, df in self.outputs(state).items():
                versions = self.written.setdefault(name, [])
                versions.append(write_version(df.coalesce(1), os.path.join(self.view_path, name)))
                while len(versions) > 2:
                    remove_folder(state.sparkSession, versions.pop(0))
        finally:
            state.unpersist()


def start_live_view(spark: SparkSession, source: TP.TopicSource, watchlist: DataFrame, view_path: str,
                    checkpoint: str, refresh_seconds: int | None = DEFAULT_REFRESH_SECONDS, as_of=None,
                    state_partitions: int | None = None):
    """Start the live view; ``refresh_seconds=None`` refreshes once on demand over what is available.

    The state holds one row per place, so it needs few partitions:
    ``state_partitions`` (the session's shuffle partitions when not given) is
    fixed when the query first starts and kept by its checkpoint.
    """
    if refresh_seconds is not None and not REFRESH_RANGE[0] <= refresh_seconds <= REFRESH_RANGE[1]:
        raise ValueError(f"refresh interval must be {REFRESH_RANGE[0]} to {REFRESH_RANGE[1]} seconds")
    live = L.live_readings(TP.read_message_stream(ensure_utc(spark), source), as_of)
    writer = (live_state(live).writeStream.outputMode("complete")
              .foreachBatch(LiveViewRefresher(view_path, watchlist))
              .option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if refresh_seconds is None else {"processingTime": f"{refresh_seconds} seconds"}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        # the query copies the session's settings when it starts
        return writer.trigger(**trigger).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def read_view(spark: SparkSession, view_path: str, name: str) -> DataFrame:
    columns = {"latest": LATEST_TABLE, "alerts": LIVE_ALERT,
               "banner": ["prevailing_condition", "condition_class", "icon"]}[name]
    path = newest_version(spark, os.path.join(view_path, name))
    if path is None:
        raise FileNotFoundError(f"the live view has not refreshed yet: {view_path}/{name}")
    df = spark.read.parquet(path).select(*columns)
    return df.orderBy("position") if name == "latest" else df


def stream_live_view(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Stream the whole topic through the live view once; returns the final latest table."""
    paths = fresh_paths(spark)
    view = os.path.join(paths.root, "view")
    cores = spark.sparkContext.defaultParallelism
    query = start_live_view(spark, TP.table_topic(data_dir), tables.city_watchlist(spark, data_dir),
                            view, paths.checkpoint("live"), refresh_seconds=None, as_of=as_of,
                            state_partitions=cores)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"live view failed: {query.exception()}")
    return read_view(spark, view, "latest")
