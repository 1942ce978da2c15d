"""Exact top-k inner products by norm buckets.

Rows are sorted by length and cut into buckets.  The ``k``-th best product so
far gives each bucket a threshold on the cosine with the query.  Above 1 the
bucket and all shorter ones are done with.  A high threshold confines the
coordinates in which the query is largest to narrow ranges, and only rows in
them are verified; under a low one, rows are verified that are long enough.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasket.llm.vectors import nearest, usable

BUCKET_ROWS = 2048
BY_COORDINATE = 0.6  # the cosine threshold from which coordinates prune better than lengths
FOCUS = 3  # coordinates that are looked at
SCALE = 256


def _in_range(unit: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Rows whose largest query coordinates allow the cosine: |u - t q| is at most sqrt((1 - t^2)(1 - q^2)) there."""
    keep = np.ones(len(unit), bool)
    for f in np.argsort(-np.abs(query))[:FOCUS]:
        q = float(query[f])
        reach = np.sqrt(max(0.0, (1 - cosine**2) * (1 - q**2))) + 1e-9
        # Cosines above the threshold move the range towards the query's own coordinate and beyond it.
        low = -1.0 if -q >= cosine else cosine * q - reach
        high = 1.0 if q >= cosine else cosine * q + reach
        keep &= (unit[:, f] >= low) & (unit[:, f] <= high)
    return np.flatnonzero(keep)


def search(ids: np.ndarray, rows: np.ndarray, asked: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """The best rows for each query, with their integer inner products."""
    lengths = np.linalg.norm(rows, axis=1)
    order = np.lexsort((ids, -lengths))
    ids, rows, lengths = ids[order], rows[order], lengths[order]
    units = rows / np.maximum(lengths, 1e-300)[:, None]
    exact = float(lengths[0]) * float(np.linalg.norm(queries, axis=1).max()) < 2**52  # then doubles hold all sums
    if not exact:
        rows, queries = rows.astype(np.int64), queries.astype(np.int64)
    out = []
    for own, query in zip(asked, queries):
        length = float(np.linalg.norm(query.astype(float)))
        unit = query / max(length, 1e-300)
        best, scores = ids[:0], rows[:0, 0]
        for at in range(0, len(ids), BUCKET_ROWS):
            bucket = slice(at, at + BUCKET_ROWS)
            longest, near = float(lengths[at]), None
            if len(best) == k and length * longest:
                cosine = float(scores[-1]) / (length * longest) - 1e-9
                if cosine > 1:
                    break
                if cosine >= BY_COORDINATE:
                    near = at + _in_range(units[bucket], unit, cosine)
                elif cosine > 0:
                    near = slice(at, at + int(np.searchsorted(-lengths[bucket], -cosine * longest, "right")))
            near = bucket if near is None else near
            found, products = ids[near], rows[near] @ query
            fits = found != own
            if len(best) == k:
                fits &= products >= scores[-1]
            best, scores = np.r_[best, found[fits]], np.r_[scores, products[fits]]
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
        out.append((best, scores.astype(np.int64)))
    return out


def largest_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the rows with the largest integer inner products.

    A component ``x`` of ``embedding`` counts as ``floor(256 x)``.  Queries are the
    rows of ``vectors`` (``vec_id``, ``embedding``) whose id is divisible by
    ``every``; all rows but the query's own are candidates.  Null vectors, those
    with a null or non-finite component, and rows without an id take no part.
    Ties go to the smaller id; repeated rows count once; other columns are
    ignored; an empty table gives no rows.
    """
    rows = usable(vectors, nonzero=False).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")).alias("vector")).distinct()
    return nearest(rows, rows.where(F.col("vec_id") % every == 0), k, search, "long")
