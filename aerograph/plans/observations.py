"""Jobs over the landed weather-API replies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aerograph.operators import observations as O
from aerograph.schemas import READING
from aerograph.session import ensure_utc, scratch_path
from aerograph.sources import tables
from aerograph.sources.stores import TopicSink, publish_messages as publish


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.flatten_observations(tables.responses(ensure_utc(spark), data_dir))


def skipped_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.skipped_responses(tables.responses(ensure_utc(spark), data_dir))


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.encode_readings(flatten_observations(spark, data_dir)).select("response_id", "value")


def offline_sink(spark: SparkSession) -> TopicSink:
    """A fresh JSON-lines folder under the shared checkpoint folder."""
    return TopicSink(format="json-lines", path=scratch_path(spark, "published", uuid.uuid4().hex))


def publish_observations(spark: SparkSession, data_dir: str, sink: TopicSink | None = None) -> DataFrame:
    """Flatten, encode and publish every reading; returns the readings with their payloads."""
    encoded = O.encode_readings(flatten_observations(spark, data_dir))
    publish(encoded, sink or offline_sink(spark))
    return encoded.select("response_id", *READING, "value")


def publish_messages(spark: SparkSession, data_dir: str, sink: TopicSink | None = None) -> DataFrame:
    return publish_observations(spark, data_dir, sink).select("response_id", "value")


def publish_observations_job(spark: SparkSession, data_dir: str, sink: TopicSink | None = None) -> DataFrame:
    return publish_observations(spark, data_dir, sink)
