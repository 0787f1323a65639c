"""Bring the streaming job's stores up to date after messages passed it by.

The job passes over messages while it is down for longer than it can go back, or when offsets are
lost for a time. Once the topic holds them again, ``catch_up`` adds what the stores lack and leaves the rest as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.operators import decode as D
from aerograph.operators import windows as W
from aerograph.operators.alerts import stamp_processing_time
from aerograph.operators.scans import fixed
from aerograph.schemas import MESSAGE_KEY, WINDOW_STATS
from aerograph.session import ensure_utc
from aerograph.sources import topic as TP
from aerograph.sources.stores import add_rows, read_store, write_version
from aerograph.streaming import pipeline as PL
from aerograph.streaming.window_store import BATCH, REBUILT, STORE_SCHEMA, read_window_store

WINDOW_KEY = ["window_start", "location"]
STORED_WINDOW = [*WINDOW_STATS, "computed_at"]


def lacking(rows: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is not among the stored ones; null equals null."""
    known = stored.select(*[F.col(c).alias(f"_{c}") for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    return rows.join(known, same, "left_anti")


def corrected_windows(archive: DataFrame, missing: DataFrame) -> DataFrame:
    """Statistics of the closed windows that hold a missing reading, over the archive and the missing readings.

    A mark on each reading tells these windows apart, so readings are grouped once and joined with nothing. Of the
    archive only the days around missing readings are grouped; the archive lists its days by folder anyway.
    """
    reach = F.expr(f"INTERVAL {W.WINDOW_SIZE}")
    near = F.array(F.to_date(F.col("timestamp") - reach), F.to_date(F.col("timestamp") + reach))
    days = [row.day for row in missing.select(F.explode(near).alias("day")).distinct().collect()]
    needed = ["timestamp", "location", "temperature_c", "humidity", "pressure_mb", "wind_kph"]
    marked = (archive.where(F.col("event_date").isin(days)).select(*needed, F.lit(False).alias("_missing"))
              .union(missing.select(*needed, F.lit(True))))
    stats = (marked.groupBy(W.window_column().alias("_w"), "location").agg(*W.stats_aggregates(), F.bool_or("_missing").alias("_missing"))
             .where("_missing").select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "location", *W.STAT_COLUMNS))
    return W.closed_windows(stats, archive.select("timestamp").union(missing.select("timestamp")))


def catch_up(messages: DataFrame, paths: PL.JobPaths, as_of=None) -> DataFrame:
    """Add the readings that the archive lacks, with their alerts, and correct their windows; returns those windows.

    A reading is missing when the archive has none with its partition and offset. Windows are corrected once they end
    ten minutes or more before the archive's newest reading, and then count all their readings, late ones too. With nothing
    missing, no store changes.

    The archive gets its rows last, so a run that breaks off leaves them missing and the next run does all of it again:
    alerts that are stored already are left out, and windows replaced once more.

    Run it while the streaming job is stopped. A job that still has its checkpoint must have read the topic to its end
    before, or it will append the same messages again when it goes on.
    """
    spark = ensure_utc(messages.sparkSession)
    columns = PL.archive_rows(D.stream_readings(messages)).schema
    archive = read_store(spark, paths.readings, columns).select(*PL.ARCHIVE_COLUMNS)
    # archived messages are left out before their payloads are decoded
    missing = fixed(D.stream_readings(lacking(messages, archive, MESSAGE_KEY)))
    if missing.isEmpty():
        return spark.createDataFrame([], T.StructType([STORE_SCHEMA[c] for c in STORED_WINDOW]))

    alerts = PL.alert_rows(missing, as_of)
    add_rows(lacking(alerts, read_store(spark, paths.alerts, alerts.schema), MESSAGE_KEY), paths.alerts)

    windows = fixed(stamp_processing_time(corrected_windows(archive, missing), "computed_at", as_of).select(*STORED_WINDOW))
    if not windows.isEmpty():
        others = lacking(read_window_store(spark, paths.windows), windows, WINDOW_KEY)
        write_version(others.unionByName(windows), paths.windows, part=f"{BATCH}={REBUILT}")

    add_rows(PL.archive_rows(missing).hint("rebalance", "event_date"), paths.readings)
    return windows


def outage_catch_up_job(spark: SparkSession, data_dir: str, root: str, as_of=None) -> DataFrame:
    """Catch the stores of the deployment in ``root`` up with the landed topic; returns the corrected windows."""
    messages = TP.read_messages(ensure_utc(spark), TP.table_topic(data_dir))
    return catch_up(messages, PL.JobPaths(root), as_of)
