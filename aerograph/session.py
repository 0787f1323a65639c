"""Spark session helpers.

All times are UTC instants. Spark interprets session-local conversions
(calendar dates, window alignment, text without a zone) in the session time
zone, so every job pins it to UTC before it builds a plan.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "aerograph",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the telemetry jobs.

    Adaptive execution stays on so Spark coalesces small shuffles, splits
    skewed partitions (one place can hold a large share of all readings) and
    turns joins with a small measured side into broadcasts at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # lineage cuts of small derived tables are removed once nothing refers to them
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (window alignment and dates depend on it)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage cuts.

    On a cluster this is the durable shared folder named by
    ``spark.checkpoint.dir``. Only when the setting is absent in a local-mode
    session (a local run or a test) is a fresh private folder created and
    registered; a cluster session without the setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    root, context = spark.conf.get(CHECKPOINT_CONF, None), spark.sparkContext
    if root:
        context.setCheckpointDir(root)
        return root
    if not context.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a shared, durable folder for checkpoints and stores")
    # the setting is fixed once a session runs, so the context keeps the folder
    if not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="aerograph-ckpt-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for stores a job owns."""
    return os.path.join(checkpoint_root(spark), *parts)
