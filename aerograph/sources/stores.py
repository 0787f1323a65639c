"""The three stores (readings, window statistics, alerts) and the publishing sink.

Parquet on any Hadoop-compatible path is the default; MongoDB is an option
through its Spark connector (``format="mongodb"``), which must be on the
class path. Without a database, a document collection is a folder of JSON
documents, one per line (``format="json"``). File sinks are exactly-once; Kafka
and MongoDB may repeat readings and alerts when a batch is retried.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_DATABASE = "WeatherDB"
READINGS = "Readings"
WINDOWED = "WindowedStats"
ALERTS = "Alerts"

# an empty file in a folder whose writing has ended; Spark's readers pass over such names
COMPLETE = "_COMPLETE"
# rows that batch jobs add to a streaming query's store
ADDED = "_added"

# times in JSON documents keep their microseconds
DOCUMENT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


@dataclass
class Store:
    """One collection: a folder (``path``) of Parquet files or JSON documents, or a MongoDB collection."""

    path: str | None = None
    format: str = "parquet"
    database: str = DEFAULT_DATABASE
    collection: str | None = None
    partition_by: tuple = ()
    options: dict = field(default_factory=dict)

    def writer_options(self) -> dict:
        if self.format == "mongodb":
            opts = {"database": self.database, "collection": self.collection}
        else:
            opts = {"path": self.path, **(DOCUMENT_OPTIONS if self.format == "json" else {})}
        opts.update(self.options)
        return opts


def read_store(spark: SparkSession, store: Store, schema=None) -> DataFrame:
    """Read a store back; for MongoDB the document id is turned into text.

    With a ``schema``, a folder that does not exist yet is an empty store.
    """
    reader = spark.read.format(store.format)
    if schema is not None:
        if store.path and not path_exists(spark, store.path):
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    if store.format == "mongodb":
        df = reader.options(**store.writer_options()).load()
        return df.withColumn("_id", F.col("_id").cast("string")) if "_id" in df.columns else df
    if store.format == "json":
        reader = reader.options(**DOCUMENT_OPTIONS)
    rows, added = reader.load(store.path), f"{store.path}/{ADDED}"
    runs = [f"{added}/{run}" for run in _entries(spark, added)[1] if path_exists(spark, f"{added}/{run}/{COMPLETE}")]
    if not runs:
        return rows
    return rows.unionByName(reader.schema(rows.schema).option("basePath", added).load(runs).select(*rows.columns))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _entries(spark: SparkSession, path: str) -> tuple:
    """The file system of ``path``, and the names directly under it (none when it does not exist)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def _versions(names: list[str]) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version=") and n[8:].isdigit())


def _finish(spark: SparkSession, folder: str) -> None:
    """Mark a folder as whole; readers pass over it until then."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMPLETE}")
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath).close()


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest ``version=<n>`` folder under ``path`` that is whole, or None.

    Version 0 has no end: a streaming job adds its batches to it one by one.
    """
    for number in reversed(_versions(_entries(spark, path)[1])):
        if number == 0 or path_exists(spark, f"{path}/version={number}/{COMPLETE}"):
            return f"{path}/version={number}"
    return None


def write_version(df: DataFrame, path: str, part: str = "", partition_by: tuple = (), beside: dict[str, DataFrame] | None = None) -> str:
    """Write ``df`` as a new version of the folder store at ``path``; returns the version's folder.

    Readers take the newest version that is whole, so a rebuilt store replaces the old one
    for every later read without deleting anything, and one whose writing broke off is never
    read. ``part`` names a folder inside the version for the rows; ``beside`` holds more tables
    by the name of their folder.
    """
    spark = df.sparkSession
    target = f"{path}/version={max([0, *_versions(_entries(spark, path)[1])]) + 1}"
    write_batch(df, Store(path=f"{target}/{part}".rstrip("/"), partition_by=partition_by), mode="errorifexists")
    for name, more in (beside or {}).items():
        write_batch(more, Store(path=f"{target}/{name}"), mode="errorifexists")
    _finish(spark, target)
    return target


def add_rows(df: DataFrame, store: Store) -> None:
    """Add a batch of rows to a store that a streaming query writes.

    The query keeps a list of its own files, and readers of the folder see only those. So the rows go into a folder
    of their own inside the store, where ``read_store`` finds them once all are written.
    """
    if store.format == "mongodb":
        write_batch(df, store)
        return
    target = f"{store.path}/{ADDED}/run={uuid.uuid4().hex}"
    write_batch(df, replace(store, path=target), mode="errorifexists")
    _finish(df.sparkSession, target)


def write_batch(df: DataFrame, store: Store, mode: str = "append") -> None:
    """One bulk write of a batch frame to the store."""
    writer = df.write.format(store.format).mode(mode)
    if store.partition_by and store.format != "mongodb":
        writer = writer.partitionBy(*store.partition_by)
    writer.options(**store.writer_options()).save()


def start_append(df: DataFrame, store: Store, checkpoint: str, name: str | None = None, trigger=None):
    """Start an append-mode streaming write of ``df`` into ``store`` with its own checkpoint."""
    writer = df.writeStream.format(store.format).outputMode("append").option("checkpointLocation", checkpoint)
    if store.partition_by and store.format != "mongodb":
        writer = writer.partitionBy(*store.partition_by)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.options(**store.writer_options()).start()


@dataclass
class TopicSink:
    """Where payloads are published: a Kafka topic, or a folder of JSON lines offline."""

    format: str = "kafka"
    topic: str = "streaming-data"
    bootstrap: str = "localhost:9092"
    path: str | None = None
    options: dict = field(default_factory=dict)


def publish_messages(encoded: DataFrame, sink: TopicSink) -> DataFrame:
    """Publish every payload once, unkeyed, in one bulk write; returns the written rows.

    A JSON-lines folder is replaced as a whole, so a rerun after a failure
    writes every payload exactly once. Kafka writes are at-least-once.
    """
    if sink.format == "kafka":
        (encoded.select(F.col("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", sink.bootstrap).option("topic", sink.topic)
         .options(**sink.options).save())
    else:
        (encoded.select(F.col("value").cast("string").alias("value")).write.mode("overwrite")
         .options(**sink.options).text(sink.path))
    return encoded.select("response_id", "value") if "response_id" in encoded.columns else encoded


def read_published(spark: SparkSession, sink: TopicSink) -> DataFrame:
    """Read a JSON-lines folder back as message values (one payload per line)."""
    return spark.read.text(sink.path).select(F.col("value").cast("binary").alias("value"))
