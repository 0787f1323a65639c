"""Reading the corpus tables, and helpers that several operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# a word is a run of characters other than ASCII white space
WORD = r"[^\x20\x09-\x0D]+"
# rows of a lookup table that every executor may hold
BROADCAST_ROWS = 100_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def schema_with(df: DataFrame, more: str) -> T.StructType:
    """The schema of ``df`` with further columns, given like ``name type, name type``."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(more).fields])


def word_count(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a computed lookup table for broadcast if it has at most ``rows`` rows.

    ``df`` should be cut from its lineage, as it is counted here. A larger
    table is joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
