"""Batch readers for the landed tables, each with an explicit schema.

Declaring the schema avoids inference and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("requested", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STORED_READINGS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("timestamp_native", T.TimestampType()),
    T.StructField("timestamp_text", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("temperature_c", T.StringType()),
    T.StructField("humidity", T.StringType()),
    T.StructField("pressure_mb", T.StringType()),
    T.StructField("wind_kph", T.StringType()),
    T.StructField("condition", T.StringType()),
])

VIEW_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("time_range", T.StringType()),
    T.StructField("locations", T.ArrayType(T.StringType())),
])

CITY_WATCHLIST = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("location", T.StringType()),
])

SCHEMAS = {
    "messages": MESSAGES,
    "responses": RESPONSES,
    "stored_readings": STORED_READINGS,
    "view_requests": VIEW_REQUESTS,
    "city_watchlist": CITY_WATCHLIST,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_readings")


def view_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "view_requests")


def city_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_watchlist")
