"""Stores of a streaming job that missed part of the topic, brought up to date."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from aerograph.sources.stores import newest_version, write_version
from tests import brute

GAP = [brute.utc(dt.datetime(2025, 6, day)) for day in (10, 12)]
KEY = ["window_start", "location"]


def in_gap(arrival):
    return arrival is not None and GAP[0] <= brute.utc(arrival) < GAP[1]


def test_versions_count_once_they_are_whole(spark, tmp_path):
    path = str(tmp_path / "store")
    first = write_version(spark.range(3), path)
    os.makedirs(f"{path}/version=2/part-{uuid.uuid4().hex}")  # made up: a writer that broke off
    assert newest_version(spark, path) == first
    assert write_version(spark.range(4), path, beside={"more": spark.range(1)}).endswith("version=3")
    assert newest_version(spark, path).endswith("version=3")
