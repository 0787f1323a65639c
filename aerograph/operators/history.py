"""The history path: stored documents to the clean, ordered history.

Stored documents hold a native time or an ISO text time, and the metrics as
text. Cleaning never drops a document for a reason other than an unusable
time or a missing metric; places are kept exactly as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.functions.numbers import decimal_text_to_double
from aerograph.functions.payload import fence
from aerograph.functions.timeparse import strict_instant
from aerograph.operators.scans import count_since, fixed, number_rows
from aerograph.operators.selection import checked_broadcast
from aerograph.schemas import HISTORY_ROW, METRICS, STORED_DOC

# the dashboard's named history ranges, in minutes
TIME_RANGES = {"1h": 60, "24h": 1440, "7d": 10080, "30d": 43200}
RANGE_ORDER = ["1h", "24h", "7d", "30d"]


def range_minutes(time_range: str) -> int:
    """Minutes of a named range; anything but exactly 1h, 24h, 7d or 30d is an error."""
    if not isinstance(time_range, str) or time_range not in TIME_RANGES:
        raise ValueError(f"unknown time range {time_range!r}; expected one of {RANGE_ORDER}")
    return TIME_RANGES[time_range]


def clock(as_of) -> Column:
    """The as-of instant: a fixed clock when given, else the query's current time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    return F.lit(str(as_of)).cast("timestamp")


def cutoff(time_range: str, as_of) -> Column:
    return clock(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(range_minutes(time_range)))


def scan_history(stored: DataFrame) -> DataFrame:
    """Every stored document as stored, the id as text; nothing cleaned or dropped."""
    return stored.select(F.col("_id").cast("string").alias("_id"),
                         *[c for c in STORED_DOC if c != "_id"])


def document_instant() -> Column:
    """The native time when present, else the text time read strictly as an instant."""
    return F.coalesce(F.col("timestamp_native"), strict_instant(F.col("timestamp_text")))


def clean_timestamps(stored: DataFrame) -> DataFrame:
    """One event instant per document; documents without a usable time give no row."""
    timed = fence(stored.select(*[c for c in HISTORY_ROW if c != "timestamp"], document_instant().alias("timestamp")))
    return timed.where(F.col("timestamp").isNotNull()).select(*HISTORY_ROW)


def coerce_metrics(df: DataFrame) -> DataFrame:
    """The four metric texts as doubles; anything but a decimal number becomes null."""
    return fence(df.select("_id", "timestamp", "location",
                           *[decimal_text_to_double(F.col(m).cast("string")).alias(m) for m in METRICS],
                           "condition"))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with all four metrics; location and condition may be null."""
    return df.na.drop("any", subset=METRICS)


def clean_history(stored: DataFrame) -> DataFrame:
    """``drop_incomplete(coerce_metrics(clean_timestamps(stored)))``: the clean history."""
    return drop_incomplete(coerce_metrics(clean_timestamps(stored)))


def filter_time_range(df: DataFrame, time_range: str, as_of=None) -> DataFrame:
    """Rows at or after ``as_of`` minus the range; no upper bound (future rows stay)."""
    return df.where(F.col("timestamp") >= cutoff(time_range, as_of))


def prefilter_stored(stored: DataFrame, time_range: str, as_of=None) -> DataFrame:
    """A filter on the stored columns that Parquet can evaluate during the scan.

    It only removes documents whose native time is before the cutoff; text
    times are judged after parsing. The exact filter must still follow.
    """
    at = cutoff(time_range, as_of)
    return stored.where(F.col("timestamp_native").isNull() | (F.col("timestamp_native") >= at))


def archive_range(archive: DataFrame, time_range: str, as_of=None) -> DataFrame:
    """Rows of the readings archive (partitioned by ``event_date``) in a named range.

    The date predicate prunes whole ``event_date`` folders before any file is
    opened; the exact instant filter follows.
    """
    at = cutoff(time_range, as_of)
    return archive.where((F.col("event_date") >= F.to_date(at)) & (F.col("timestamp") >= at))


def filter_mixed_time_range(stored: DataFrame, time_range: str, as_of=None) -> DataFrame:
    """Documents whose instant (native or ISO text, zones honoured) is in range.

    Metrics stay as stored text and are not checked.
    """
    return filter_time_range(clean_timestamps(prefilter_stored(stored, time_range, as_of)),
                             time_range, as_of)


def metric_series(df: DataFrame, metrics=tuple(METRICS), keys=("_id", "location", "timestamp")) -> DataFrame:
    """One row per reading and chosen metric: ``metric`` is its name, ``value`` its value."""
    metrics = list(metrics)
    return df.unpivot(list(keys), metrics, "metric", "value")


def sort_chronological(df: DataFrame) -> DataFrame:
    """Number rows oldest first (ties by ``_id`` in byte order) and return them in that order."""
    order = [F.col("timestamp").asc(), F.col("_id").asc()]
    return number_rows(df, order).select("position", *HISTORY_ROW)


def history_range_counts(df: DataFrame, as_of=None) -> DataFrame:
    """Readings per place in each of the four ranges (a null place is its own group).

    Ranges nest, so each row is first counted once under the narrowest range
    holding it; each range's count is then the sum over narrower tiers, on a
    table of at most four rows per place.
    """
    now = clock(as_of)
    tier = F.lit(None).cast("int")
    for index in reversed(range(len(RANGE_ORDER))):
        minutes = TIME_RANGES[RANGE_ORDER[index]]
        edge = now - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
        tier = F.when(F.col("timestamp") >= edge, F.lit(index)).otherwise(tier)
    tiers = (df.select("location", tier.alias("tier")).where(F.col("tier").isNotNull())
             .groupBy("location", "tier").agg(F.count(F.lit(1)).alias("n")))
    ranges = F.array(*[F.lit(r) for r in RANGE_ORDER])
    widened = tiers.select("location", "n", F.explode(
        F.slice(ranges, F.col("tier") + 1, F.lit(len(RANGE_ORDER)) - F.col("tier"))).alias("time_range"))
    return (widened.groupBy("time_range", "location").agg(F.sum("n").cast("long").alias("reading_count"))
            .select("time_range", "location", "reading_count"))


def request_cutoffs(requests: DataFrame) -> DataFrame:
    """Valid history requests, one row per request and distinct selected name, with the cutoff."""
    minutes = F.create_map(*[x for r in RANGE_ORDER for x in (F.lit(r), F.lit(TIME_RANGES[r]))])
    valid = requests.where(F.col("time_range").isin(*RANGE_ORDER) & (F.size("locations") > 0))
    return (valid.select("request_id", "requested_at", "time_range",
                         F.explode(F.array_distinct("locations")).alias("location"))
            .where(F.col("location").isNotNull())
            .withColumn("cutoff", F.col("requested_at") - F.make_dt_interval(
                F.lit(0), F.lit(0), minutes[F.col("time_range")])))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests whose range is not exactly one of the four (null included)."""
    return (requests.where(~F.coalesce(F.col("time_range").isin(*RANGE_ORDER), F.lit(False)))
            .select("request_id", "requested_at", "time_range"))


def history_requests_batch(requests: DataFrame, clean: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per valid request and selected place: count, first and last clean reading in range."""
    probes = request_cutoffs(requests).select("request_id", "location", "cutoff")
    answered = count_since(clean.where(F.col("location").isNotNull()), probes,
                           key="location", ts="timestamp", cutoff="cutoff", bucket_seconds=bucket_seconds)
    return (answered.where(F.col("reading_count") > 0)
            .select("request_id", "location", "reading_count", "first_timestamp", "last_timestamp"))


def newest_per_location(df: DataFrame, tie: str = "_id") -> DataFrame:
    """Each place's newest row by timestamp, ties to the larger ``tie``; null places skipped.

    ``max`` over a struct led by the ordering keys is an ordinary aggregate,
    so each task pre-aggregates its share before the shuffle and a hot place
    costs no more than any other.
    """
    cols = [c for c in df.columns if c not in ("location",)]
    best = F.max(F.struct(F.col("timestamp").alias("_o1"), F.col(tie).alias("_o2"),
                          *[F.col(c) for c in cols])).alias("_best")
    return (df.where(F.col("location").isNotNull()).groupBy("location").agg(best)
            .select("location", *[F.col(f"_best.{c}").alias(c) for c in cols]))


def unusual_readings(df: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Clean readings with a metric that is unusual for their own place and UTC hour of the day.

    One row per reading and ``metric`` whose ``value`` lies more than ``deviations`` sample standard deviations from
    ``expected``, the mean of all readings of that place and hour; ``deviation`` says how many, negative below. Groups of
    one reading or of equal values give nothing, nor do null places. Repeated readings count like any other.

    The readings are reduced to one row per place and hour where they lie. This table is joined back to them, and
    broadcast if it is small, so that no place's readings are moved together.
    """
    readings = df.where(F.col("location").isNotNull()).withColumn("_hour", F.hour("timestamp"))
    usual = readings.groupBy("location", "_hour").agg(*[f(F.col(m)).alias(f"_{n}_{m}") for m in METRICS for n, f in (
        ("mean", F.avg), ("spread", F.stddev_samp))])
    judged = readings.join(checked_broadcast(fixed(usual)), ["location", "_hour"])
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"_mean_{m}").alias("expected"),
                                        F.col(f"_spread_{m}").alias("spread")) for m in METRICS])).alias("m")
    found = judged.select("_id", "location", "timestamp", each).select("_id", "location", "timestamp", "m.*")
    return (found.where((F.col("spread") > 0) & (F.abs(F.col("value") - F.col("expected")) > F.lit(float(deviations)) * F.col("spread")))
            .select("_id", "metric", "location", "timestamp", "value", "expected",
                    ((F.col("value") - F.col("expected")) / F.col("spread")).alias("deviation")))


def distinct_documents(df: DataFrame) -> DataFrame:
    """Each reading once: documents that agree in all but their id are copies.

    ``_id`` is the smallest of the copies' ids, ``copies`` their number and ``event_date`` the UTC date of the reading.
    Times agree as instants, numbers by value, texts exactly, and null agrees with null.
    """
    content = [c for c in HISTORY_ROW if c != "_id"]
    return (df.groupBy(*content).agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("copies"))
            .select(*HISTORY_ROW, F.to_date("timestamp").alias("event_date"), "copies"))


def undated_documents(stored: DataFrame) -> DataFrame:
    """Documents without a usable time, all fields as stored."""
    return fence(stored.withColumn("_at", document_instant())).where(F.col("_at").isNull()).drop("_at")
