"""Order-dependent computations spread over the cluster.

Global row numbers and "everything earlier than this row" aggregates would
need one task if written as a window without ``partitionBy``. Here the rows
are cut into ranges of the full ordering: Spark samples the keys, so ranges
are balanced however many rows a place or a minute has. One total per range,
carried along the ranges, gives each its starting point. The ranges are
checkpointed, so that the totals and the result see the same rows. The input
should be materialised before, as sampling its keys would read and parse it once more.

Counts since a cutoff use time buckets instead, whose totals form a table
that grows with the time span, not with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerograph.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Bucket number of an instant: whole ``width_seconds`` since the epoch (floor)."""
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("long")


def fixed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` over the whole frame, without gaps; rows come in that order.

    One shuffle by range sorts the rows. A last key from the rest of the row splits rows tied in ``order``.
    """
    tie = F.xxhash64(*df.columns)
    ranged = fixed(fixed(df).repartitionByRange(*order, tie).sortWithinPartitions(*order, tie)
                   .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    # no more rows than spark.sql.shuffle.partitions, and a broadcast keeps the order
    return (ranged.join(F.broadcast(bases), part == F.col("_part"))
            .withColumn(name, F.col("_base") + F.col("_at").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1))
            .drop("_at", "_part", "_base"))


def running_max_before(df: DataFrame, value: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = max of ``value`` over all rows strictly earlier in ``order``.

    Null for the first row; rows tied on every ordering key share one value, and one range. ``df`` is read twice, so it
    should be cached or checkpointed.
    """
    inside = Window.partitionBy("_part").orderBy("_rank").rangeBetween(Window.unboundedPreceding, -1)
    ranged = fixed(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
                   .withColumn("_rank", F.dense_rank().over(Window.partitionBy("_part").orderBy(*order)))
                   .withColumn("_in", F.max(value).over(inside)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("_part").agg(F.max(value).alias("_top"))
               .select("_part", F.max("_top").over(before).alias("_carried")))
    # no more rows than spark.sql.shuffle.partitions
    return (ranged.join(F.broadcast(carried), "_part")
            .withColumn(name, F.greatest("_carried", "_in"))
            .drop("_part", "_rank", "_in", "_carried"))


def count_since(rows: DataFrame, probes: DataFrame, key: str, ts: str, cutoff: str,
                bucket_seconds: int = 60) -> DataFrame:
    """For each probe (key, cutoff): rows of that key with ``ts >= cutoff``.

    Returns the probe columns plus ``reading_count``, ``first_timestamp``
    (smallest such ``ts``) and ``last_timestamp`` (largest). Probes with no
    such row are kept with a count of 0.

    Rows and probes are never paired with each other. Rows are first reduced
    to one weighted row per (key, instant), so repeated instants cost one
    row. Inside the probe's own time bucket, rows and probes are merged in one
    sort per (key, bucket) and a running sum from the newest end answers each
    probe. Later buckets are summed from per-bucket totals, merged with the
    distinct probe buckets in one window per key over a table whose size is
    set by the time span.
    """
    # the narrow weighted table feeds both halves below; cutting it once means the
    # rows (and whatever parsing produced them) are computed once
    weighted = fixed(rows.select(F.col(key).alias("_k"), F.col(ts).alias("_t"))
                     .groupBy("_k", "_t").agg(F.count(F.lit(1)).alias("_w")))
    probe_cols = probes.columns
    rows_b = weighted.withColumn("_b", time_bucket(F.col("_t"), bucket_seconds))
    totals = rows_b.groupBy("_k", "_b").agg(F.sum("_w").alias("_n"), F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    probes_b = probes.withColumn("_k", F.col(key)).withColumn("_t", F.col(cutoff)).withColumn(
        "_b", time_bucket(F.col(cutoff), bucket_seconds))

    # inside the cutoff's bucket: rows at or after the cutoff
    merged = (rows_b.select("_k", "_b", "_t", "_w", F.lit(0).alias("_probe"),
                            *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols])
              .unionByName(probes_b.select("_k", "_b", "_t", F.lit(0).cast("long").alias("_w"),
                                           F.lit(1).alias("_probe"), *probe_cols)))
    newest_first = (Window.partitionBy("_k", "_b").orderBy(F.col("_t").desc(), F.col("_probe").asc())
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_row = F.col("_probe") == 0
    inside = (merged
              .withColumn("_in_n", F.sum("_w").over(newest_first))
              .withColumn("_in_first", F.min(F.when(is_row, F.col("_t"))).over(newest_first))
              .where(F.col("_probe") == 1))

    # buckets after the cutoff's bucket, from per-bucket totals
    asked = probes_b.select("_k", "_b").distinct()
    grid = (totals.select("_k", "_b", "_n", "_lo", "_hi", F.lit(0).alias("_probe"))
            .unionByName(asked.select("_k", "_b", F.lit(0).cast("long").alias("_n"),
                                      F.lit(None).cast("timestamp").alias("_lo"),
                                      F.lit(None).cast("timestamp").alias("_hi"),
                                      F.lit(1).alias("_probe"))))
    later = (Window.partitionBy("_k").orderBy(F.col("_b").desc(), F.col("_probe").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy("_k")
    after = (grid
             .withColumn("_after_n", F.sum("_n").over(later))
             .withColumn("_after_first", F.min("_lo").over(later))
             .withColumn("_last", F.max("_hi").over(whole))
             .where(F.col("_probe") == 1)
             .select("_k", "_b", "_after_n", "_after_first", "_last"))

    n = F.coalesce(F.col("_in_n"), F.lit(0)) + F.coalesce(F.col("_after_n"), F.lit(0))
    return (inside.join(after, ["_k", "_b"], "left")
            .select(*probe_cols,
                    n.cast("long").alias("reading_count"),
                    F.when(n > 0, F.coalesce(F.col("_in_first"), F.col("_after_first"))).alias("first_timestamp"),
                    F.when(n > 0, F.col("_last")).alias("last_timestamp")))


def best_before(rows: DataFrame, probes: DataFrame, key: str, at: str, value: str, bucket_seconds: int = 60) -> DataFrame:
    """For each probe (``key``, ``at``): the largest ``value`` among rows of that key whose ``at`` is not later.

    Returns the probe's columns and ``value``; probes without such a row are left out. ``value`` may be a struct whose first
    fields say what is largest, so that whole rows can be picked.

    Rows and probes are never paired with each other. They are merged in one sort per key and time bucket, where a running
    maximum answers for the bucket itself. What each bucket comes to is then carried over to later ones, in a table whose
    size is set by the time span and the probes.
    """
    columns = [c for c in probes.columns]
    bucket = time_bucket(F.col(at), bucket_seconds).alias("_b")
    probe = F.struct(*columns)
    merged = (rows.select(F.col(key).alias("_k"), bucket, F.col(at).alias("_t"), F.col(value).alias("_v"),
                          F.lit(None).cast(probes.select(probe.alias("p")).schema["p"].dataType).alias("_probe"))
              .unionByName(probes.select(F.col(key).alias("_k"), bucket, F.col(at).alias("_t"),
                                         F.lit(None).cast(rows.schema[value].dataType).alias("_v"), probe.alias("_probe"))))
    inside = Window.partitionBy("_k", "_b").orderBy("_t", F.col("_probe").isNotNull())
    running = F.max("_v").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    told = fixed(merged.select("_k", "_b", "_probe", running.alias("_v"), F.lead("_k").over(inside).isNull().alias("_last"))
                 .where(F.col("_last") | F.col("_probe").isNotNull()))
    earlier = Window.partitionBy("_k").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    found = told.withColumn("_v", F.greatest("_v", F.max(F.when(F.col("_last"), F.col("_v"))).over(earlier)))
    return found.where(F.col("_probe").isNotNull() & F.col("_v").isNotNull()).select("_probe.*", F.col("_v").alias(value))
