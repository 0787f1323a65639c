"""The stored history on an hourly scale, and what it says of the hours to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.operators.history import clock
from aerograph.operators.scans import time_bucket
from aerograph.schemas import METRICS

HOUR = 3600
HOUR_MICROS = HOUR * 1_000_000


def hour_start(hour) -> F.Column:
    """The instant at which an hour begins that is counted since the epoch."""
    return F.timestamp_seconds(hour * HOUR)


def hourly_means(df: DataFrame, as_of=None) -> DataFrame:
    """Each place's metrics hour by hour, from its first reading before ``as_of`` up to then, without gaps.

    A reading holds until the place's next one; of several at one instant, the one with the largest ``_id`` does. An hour's
    value is the mean of what holds in it, weighted by how long. ``reading_count`` is 0 where values are only carried over.
    Null places give nothing.

    Readings are reduced inside each place's hours, so a place with most of them is spread over many tasks. Only the hours,
    with the values that each one ends on, are then put in order.
    """
    end = F.unix_micros(clock(as_of))
    at = F.unix_micros("timestamp")
    hours = df.where(F.col("location").isNotNull() & (at < end)).withColumn("hour", time_bucket(F.col("timestamp"), HOUR))
    closes = lambda hour: F.least((hour + 1) * HOUR_MICROS, end)
    in_order = Window.partitionBy("location", "hour").orderBy("timestamp", "_id", *METRICS)
    held = F.coalesce(F.lead(at).over(in_order), closes(F.col("hour"))) - at
    told = hours.withColumn("_held", held.cast("double")).groupBy("location", "hour").agg(
        *[F.sum(F.col(m) * F.col("_held")).alias(f"_{m}") for m in METRICS], F.min(at).alias("_first"),
        F.max(F.struct("timestamp", "_id", *METRICS)).alias("_last"), F.count(F.lit(1)).alias("reading_count"))

    along = Window.partitionBy("location").orderBy("hour")
    until = F.coalesce(F.lead("hour").over(along) - 1, F.floor((end - 1) / HOUR_MICROS))
    told = told.withColumn("_before", F.lag("_last").over(along)).withColumn("_until", until)
    told = told.select("*", F.posexplode(F.sequence("hour", "_until")).alias("_n", "_hour"))
    opens = F.col("hour") * HOUR_MICROS
    waited = F.when(F.col("_before").isNull(), 0).otherwise(F.col("_first") - opens).cast("double")
    span = closes(F.col("hour")) - F.col("_first") + waited
    mean = lambda m: F.when(F.col("_n") > 0, F.col(f"_last.{m}")).otherwise(
        (F.col(f"_{m}") + F.coalesce(F.col(f"_before.{m}") * waited, F.lit(0.0))) / span)
    return told.select("location", hour_start(F.col("_hour")).alias("hour_start"), *[mean(m).alias(m) for m in METRICS],
                       F.when(F.col("_n") > 0, 0).otherwise(F.col("reading_count")).cast("long").alias("reading_count"))


def forecast_temperature(df: DataFrame, as_of=None, hours: int = 24, memory_days: float = 3.0) -> DataFrame:
    """Each place's expected temperature in the ``hours`` hours from ``as_of``, a whole hour.

    An hour is expected to be as the same hour of earlier days was, on average; a reading's weight falls with the square of
    its age, counted in ``memory_days``. Where no earlier reading has that hour of the day, the mean over all hours stands
    in. Readings from ``as_of`` on are not looked at. Null places give nothing.
    """
    start = F.unix_micros(clock(as_of))
    age = (start - F.unix_micros("timestamp")) / F.lit(24.0 * HOUR_MICROS * memory_days)
    weighed = df.where(F.col("location").isNotNull() & (F.unix_micros("timestamp") < start)).withColumn("_w", 1 / F.pow(1 + age, F.lit(2.0)))
    usual = weighed.groupBy("location", F.hour("timestamp").alias("hour")).agg(
        F.sum(F.col("temperature_c") * F.col("_w")).alias("t"), F.sum("_w").alias("w"))
    places = usual.groupBy("location").agg((F.sum("t") / F.sum("w")).alias("mean"),
                                           F.map_from_entries(F.collect_list(F.struct("hour", F.col("t") / F.col("w")))).alias("by_hour"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("ahead")
    told = places.select("*", ahead).withColumn("hour_start", F.timestamp_micros(start + F.col("ahead") * HOUR_MICROS))
    return told.select("location", "hour_start", F.coalesce(F.try_element_at("by_hour", F.hour("hour_start")), "mean").alias("forecast"))
