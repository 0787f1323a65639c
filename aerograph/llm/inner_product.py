"""Exact top-k search by inner product with a table of pivot distances.

Distances of every vector to a number of pivots are worked out once. For a query ``q`` and a
vector ``x`` the largest ``|d(q, p) - d(x, p)|`` over all pivots ``p`` is a lower bound of ``d(q, x)``,
and so an upper bound of their inner product, ``(|q|^2 + |x|^2 - d^2) / 2``. Candidates are scored in
the order of their bounds until the next bound is below the k-th score found: no later one can
be among the best.

Queries and vectors meet in blocks of bounded size, each pair of blocks in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.llm.vectors import best, matrix, usable

PIVOTS = 32
QUERY_BLOCK, VECTOR_BLOCK = 1_024, 8_192
# candidates scored at a time
STEP = 512


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)[None, :] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def top_of_block(q: np.ndarray, x: np.ndarray, ids: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of one query's best vectors; ``bound`` is at least the score, and -inf for those to leave out."""
    order = np.argsort(-bound, kind="stable")
    order = order[:np.count_nonzero(bound > -np.inf)]
    at, score = order[:0], np.zeros(0, np.int64)
    for start in range(0, len(order), STEP):
        if len(score) >= k and bound[order[start]] < score[-1]:
            break
        new = order[start:start + STEP]
        at, score = np.append(at, new), np.append(score, x[new] @ q)
        chosen = np.lexsort((ids[at], -score))[:k]
        at, score = at[chosen], score[chosen]
    return at, score


def highest(rows: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows, exactly.

    ``rows`` has ``vec_id`` and ``embedding``; components become whole numbers, ``floor(scale * x)``. Queries are the rows
    whose id is divisible by ``every``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    id. Rows that ``usable`` leaves out take no part; zero vectors do. Repeated rows count once. Scores must fit 63 bits.
    """
    whole = usable(rows).select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toArrow()
    found = "query_id long, vec_id long, score long"
    if not len(sample):
        return best(rows.sparkSession.createDataFrame([], found), k)
    pivots = matrix(sample["vector"]).astype(float)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                table = distances(matrix(batch.column("vector")).astype(float), pivots)
                lists = pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * len(pivots), table.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "pivots"])

    table = whole.mapInArrow(measured, "vec_id long, vector array<long>, pivots array<double>")
    is_query = F.col("vec_id") % every == 0
    total, asked = whole.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    blocks, query_blocks = -(-total // VECTOR_BLOCK), max(1, -(-asked // QUERY_BLOCK))
    place = F.xxhash64("vec_id")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = table.where(is_query).select("*", F.pmod(place, F.lit(query_blocks)).cast("int").alias("i"), all_of(blocks).alias("j"))
    vectors = table.select("*", all_of(query_blocks).alias("i"), F.pmod(place, F.lit(blocks)).cast("int").alias("j"))

    def scored(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(asked) and len(stored):
            ids, x, to_pivots = stored["vec_id"].to_numpy(), matrix(stored["vector"]), matrix(stored["pivots"])
            squares = (x.astype(float)**2).sum(axis=1)
            for own, q, d in zip(asked["vec_id"].to_numpy(), matrix(asked["vector"]), matrix(asked["pivots"])):
                both = squares + (q.astype(float)**2).sum()
                # a little above the true bound, for rounding
                bound = (both - np.abs(to_pivots - d).max(axis=1)**2) / 2 + 1 + 1e-9 * both
                at, score = top_of_block(q, x, ids, np.where(ids == own, -np.inf, bound), k)
                out.append((np.full(len(at), own), ids[at], score))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    return best(queries.groupBy("i", "j").cogroup(vectors.groupBy("i", "j")).applyInArrow(scored, found), k)
