"""Approximate nearest neighbours along shifted space-filling curves.

Each curve is a Hilbert ordering of the vectors' directions, projected at random
to a few dimensions and shifted. The orderings are cut into ranges; a query meets the rows of
its own range and of the neighbouring ones on every curve, where exact cosines rank them.
Ranges, shifts and scales are fitted on a bounded sample; every row is indexed.

How far a query must look along a curve depends on the data. Vectors with structure have their
neighbours close by; where every direction is as common as any other, as in random data, a high recall takes a
large part of each curve, which is what ``reach`` is set for here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.llm.vectors import best, matrix, usable

RANGES = 32
DIMENSIONS, BITS = 6, 10
# vectors that curves are fitted on
FIT_ROWS = 20_000
# rows of a range that meet in one task
CELL_ROWS = 4_096


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points with whole coordinates below ``2**bits`` (a row each).

    Works from the highest bit down: coordinates are exchanged or mirrored as the curve turns, then Gray-coded,
    and their bits are interleaved.
    """
    x = points.T.astype(np.uint64).copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        high, rest = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for i in range(len(x)):
            set_here = (x[i] & high) > 0
            swap = np.where(set_here, np.uint64(0), (x[0] ^ x[i]) & rest)
            x[0] ^= np.where(set_here, rest, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] & np.uint64(1 << bit)) > 0, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turned
    key = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << one | (row >> np.uint64(bit) & one)
    return key


class Curve:
    """One shifted Hilbert ordering and the bounds of its ranges."""

    def __init__(self, sample: np.ndarray, seed: int):
        draw = np.random.default_rng(seed)
        self.axes = np.linalg.qr(draw.normal(size=(sample.shape[1], min(DIMENSIONS, sample.shape[1]))))[0]
        spread = sample @ self.axes
        self.low, self.width = spread.min(axis=0), np.ptp(spread, axis=0) + 1e-9
        self.shift = draw.random(self.axes.shape[1])
        keys = np.sort(self.keys(sample))
        self.bounds = keys[np.arange(1, RANGES) * len(keys) // RANGES]

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        at = ((vectors @ self.axes - self.low) / self.width + self.shift) / 2
        return hilbert_keys(np.clip(at * (1 << BITS), 0, (1 << BITS) - 1), BITS)

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, self.keys(vectors), "right")


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest(rows: DataFrame, every: int = 50, k: int = 5, curves: int = 3, reach: int = 9, seed: int = 5) -> DataFrame:
    """The ``k`` rows of largest cosine found for each query.

    ``rows`` has ``vec_id`` and ``embedding``; queries are the rows whose id is divisible by ``every``. A query looks
    ``reach`` ranges (of 32) to either side on each of ``curves`` curves. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the cosine of the original vectors in double precision; ties go to the smaller id. Zero vectors and those
    that ``usable`` leaves out take no part; a query is no candidate of its own, and repeated rows count once.
    """
    usables = usable(rows).where(F.exists("vector", lambda x: x != 0))
    sample = usables.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("vector").toArrow()
    found = "query_id long, vec_id long, score double"
    if not len(sample):
        return best(rows.sparkSession.createDataFrame([], found), k)
    known = [Curve(directions(matrix(sample["vector"])), seed + c) for c in range(curves)]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                unit = directions(matrix(batch.column("vector")))
                at = np.stack([c.ranges(unit) for c in known], axis=1).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * curves, at.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "ranges"])

    indexed = usables.mapInArrow(placed, "vec_id long, vector array<double>, ranges array<int>")
    shown = indexed.select("vec_id", "vector", F.posexplode("ranges").alias("curve", "range"))
    # full ranges are cut into cells; there are as many counts as ranges
    cells = np.ones((curves, RANGES), int)
    for row in shown.groupBy("curve", "range").count().collect():
        cells[row["curve"], row["range"]] = -(-row["count"] // CELL_ROWS)
    cut = F.get(F.lit([int(c) for c in cells.ravel()]), F.col("curve") * RANGES + F.col("range"))
    stored = shown.withColumn("cell", F.pmod(F.xxhash64("vec_id"), cut).cast("int"))
    width = min(2 * reach + 1, RANGES)
    first = F.greatest(F.lit(0), F.least(F.col("range") - reach, F.lit(RANGES - width)))
    asked = (shown.where(F.col("vec_id") % every == 0)
             .withColumn("range", F.explode(F.sequence(first, first + width - 1)))
             .withColumn("cell", F.explode(F.sequence(F.lit(0), (cut - 1).cast("int")))))

    def ranked(queries: pa.Table, near: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(queries) and len(near):
            ids, own = near["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            x, q = matrix(near["vector"]), matrix(queries["vector"])
            norms = np.sqrt((x * x).sum(axis=1))
            rough = directions(q) @ directions(x).T
            rough[own[:, None] == ids[None, :]] = -2
            last = np.partition(rough, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
            row, at = np.nonzero((rough >= last[:, None] - 1e-9) & (rough > -2))
            score = (q[row] * x[at]).sum(axis=1) / (np.sqrt((q * q).sum(axis=1))[row] * norms[at])
            order = np.lexsort((ids[at], -score, row))
            row, at, score = row[order], at[order], score[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            out = [own[row][place < k], ids[at][place < k], score[place < k]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out)))

    key = ("curve", "range", "cell")
    return best(asked.groupBy(*key).cogroup(stored.groupBy(*key)).applyInArrow(ranked, found), k)
