"""Jobs over the readings archive, a folder by ``event_date``: moving old documents into one, and reading from it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.functions.payload import fence
from aerograph.functions.timeparse import strict_instant
from aerograph.operators import history as H
from aerograph.operators.quality import daily_location_summary
from aerograph.operators.scans import number_rows
from aerograph.operators.selection import filter_locations
from aerograph.plans import PERIOD_END
from aerograph.schemas import HISTORY_ROW, METRICS, STREAM_READING
from aerograph.session import ensure_utc, scratch_path
from aerograph.sources import tables
from aerograph.sources.stores import Store, newest_version, read_store, write_version
from aerograph.streaming import pipeline

MIGRATED = [*HISTORY_ROW, "event_date", "copies"]


def migrate_history(stored: DataFrame, archive: str) -> str:
    """Write the stored documents into a typed archive by date, each reading once; returns the new version's folder.

    ``readings`` in it is partitioned by ``event_date``; ``undated`` holds the documents without a usable time as they
    were stored. Readers take the newest version, so they never see half an archive, and a second run over the same
    documents leaves them the same rows.
    """
    dated = H.distinct_documents(H.coerce_metrics(H.clean_timestamps(stored)))
    # few files a day, and a busy day spread over several
    return write_version(dated.hint("rebalance", "event_date"), archive, part="readings", partition_by=("event_date",),
                         beside={"undated": H.undated_documents(H.scan_history(stored))})


def read_migrated(spark: SparkSession, archive: str) -> tuple[DataFrame, DataFrame]:
    """The archive's readings, and the documents that were set aside."""
    version = newest_version(spark, archive)
    return spark.read.parquet(f"{version}/readings").select(*MIGRATED), spark.read.parquet(f"{version}/undated")


def migrate_history_job(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Move the landed documents into an archive, a new one unless ``archive`` names it; returns its readings."""
    archive = archive or scratch_path(ensure_utc(spark), "history_archive", uuid.uuid4().hex)
    migrate_history(tables.stored_readings(spark, data_dir), archive)
    return read_migrated(spark, archive)[0]


def _archive(spark: SparkSession, data_dir: str, archive: str | Store | None) -> DataFrame:
    """The readings archive; without one, the topic is archived first."""
    if archive is None:
        return pipeline.append_readings(spark, data_dir)
    return read_store(ensure_utc(spark), archive if isinstance(archive, Store) else Store(path=archive))


def archived_range(archive: DataFrame, time_range: str, as_of=None) -> DataFrame:
    """Complete archived readings in a named range; of an archive by ``event_date``, only the days in range are read.

    A collection may keep native times and ISO texts in its one ``timestamp`` field, which is then read as text.
    """
    if archive.schema["timestamp"].dataType.typeName() == "string":
        native = F.get_json_object("timestamp", "$['$date']")
        at = strict_instant(F.coalesce(native, F.col("timestamp")))
        archive = fence(archive.withColumn("timestamp", at))
    found = H.archive_range(archive, time_range, as_of) if "event_date" in archive.columns else H.filter_time_range(archive, time_range, as_of)
    return H.drop_incomplete(found).select(*STREAM_READING)


def archived_history_view(spark: SparkSession, data_dir: str, archive: str | Store | None = None, time_range: str = "30d",
                          as_of=PERIOD_END, out: str | None = None) -> DataFrame:
    """Answer a history request for the watched places from the archive that the streaming job writes.

    Returns the readings numbered by time, partition and offset, and writes their series to ``out``/series. ``archive`` is
    the job's readings folder or a collection; without one, the topic is archived first.
    """
    H.range_minutes(time_range)
    rows = filter_locations(archived_range(_archive(spark, data_dir, archive), time_range, as_of), tables.city_watchlist(spark, data_dir))
    ordered = number_rows(rows, [F.col(c).asc() for c in ("timestamp", "partition", "offset")])
    series = H.metric_series(ordered, METRICS, keys=("partition", "offset", "location", "timestamp"))
    series.write.parquet(f"{out or scratch_path(spark, 'archived_view', uuid.uuid4().hex)}/series")
    return ordered.select("position", *STREAM_READING)


def archive_daily_summary(spark: SparkSession, data_dir: str, archive: str | Store | None = None, first_date: str | None = None,
                          last_date: str | None = None) -> DataFrame:
    """Readings, temperatures and alerts of every place and archived day.

    ``first_date`` and ``last_date`` (both included) leave other days' folders unread. Without an ``archive``, the topic is
    archived first.
    """
    days = _archive(spark, data_dir, archive)
    for bound, within in ((first_date, F.col("event_date").__ge__), (last_date, F.col("event_date").__le__)):
        if bound is not None:
            days = days.where(within(F.lit(str(bound)).cast("date")))
    return daily_location_summary(days)
