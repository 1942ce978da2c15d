"""Search of a set of query vectors against all rows, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16
BLOCK_QUERIES = 1 << 12

# ids and vectors of candidates, ids and vectors of queries, k -> for each query, ids and scores
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], list[tuple[np.ndarray, np.ndarray]]]


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = rows["vec_id"].to_numpy()
    flat = np.concatenate([c.flatten().to_numpy() for c in rows["vector"].chunks])
    return ids, flat.reshape(len(ids), -1)


def usable(vectors: DataFrame, nonzero: bool) -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows whose vector can take part."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    if nonzero:
        fine &= F.exists(vector, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fine).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).distinct()


def nearest(vectors: DataFrame, queries: DataFrame, k: int, search: Search, score_type: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows of ``vectors`` for each of ``queries``.

    Both have the columns ``vec_id`` and ``vector``; a row is no match for its own
    id, and vectors of different lengths are not compared.  Of equal vectors
    only the ``k + 1`` smallest ids can be among the best, so no more are kept.
    Every block of rows meets every block of queries in a task of its own.
    """
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = vectors.withColumn("copy", rank).where(F.col("copy") <= k + 1).drop("copy")
    blocks, groups = (df.count() // size + 1 for df, size in ((rows, BLOCK_ROWS), (queries, BLOCK_QUERIES)))

    def spread(df: DataFrame, own: str, of: int, other: str, copies: int) -> DataFrame:
        return df.select("vec_id", "vector", F.size("vector").alias("length"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(of)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias(other)
                         ).groupBy("length", "block", "group")

    kind = pa.int64() if score_type == "long" else pa.float64()

    def meet(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(queries):
            asked, points = _matrix(queries)
            found = list(zip(asked, search(*_matrix(rows), asked, points, k)))
        return pa.table({
            "query_id": pa.array([q for q, (ids, _) in found for _ in ids], pa.int64()),
            "vec_id": pa.array([i for _, (ids, _) in found for i in ids], pa.int64()),
            "score": pa.array([s for _, (_, scores) in found for s in scores], kind)})

    pairs = spread(rows, "block", blocks, "group", groups).cogroup(
        spread(queries, "group", groups, "block", blocks)).applyInArrow(meet, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
