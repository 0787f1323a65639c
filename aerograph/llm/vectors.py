"""Vectors of a table as matrices, and the best rows of two tables that meet in a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerograph.operators.scans import fixed


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that have both, repeated rows once.

    Vectors that are null, empty or hold a null or a component that is not finite are left out. Shorter vectors are
    filled up with zeros to the longest one.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = fixed(rows.select("vec_id", "embedding").distinct())
    length = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    filled = F.concat(F.col("embedding").cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(length) - F.size("embedding")))
    return rows.select("vec_id", filled.alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column as a matrix, a row for each list; all lists must have one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller ``vec_id``, ranked from 1; each candidate once."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    place: Column = F.row_number().over(order)
    return (found.distinct().withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
