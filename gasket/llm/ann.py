"""Approximate nearest neighbours by collision-counting hashing.

Each of many random projections keeps the rows of a block in a sorted array.
Around a query's own projection a window is opened in every array; a row that
lies in enough of the windows is verified by its inner product.  The windows
widen with the search radius (virtual rehashing: wider buckets of the same
arrays) until the ``k``-th best verified row lies within the radius.  Inner
products become distances on the unit sphere by one more coordinate, which
fills every row up to the longest one's length.
"""

from __future__ import annotations

from math import sqrt, sumprod

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasket.llm.vectors import nearest, usable

PROJECTIONS = 64
HALF_WIDTH = 1.07  # of a window, for radius 1
SHARE = 0.7154  # of the windows that hold a row at exactly the radius: P(|N(0, 1)| < HALF_WIDTH)
SLACK = 1.8  # standard deviations below that share that still count
FIRST_RADIUS = 0.7


def search(ids: np.ndarray, rows: np.ndarray, asked: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """The best rows found for each query, with their inner products."""
    lengths = np.linalg.norm(rows, axis=1)
    longest = lengths.max()
    sphere = np.c_[rows / longest, np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))]
    lines = np.random.default_rng(13).standard_normal((sphere.shape[1], PROJECTIONS))
    along = (sphere @ lines).T
    order = np.argsort(along, axis=1)
    along = np.take_along_axis(along, order, axis=1)
    enough = PROJECTIONS * SHARE - SLACK * sqrt(PROJECTIONS * SHARE * (1 - SHARE))
    out = []
    for own, query in zip(asked, queries):
        length = np.linalg.norm(query)
        centre = (query / length) @ lines[:-1]
        radius, counts, products = FIRST_RADIUS, np.zeros(len(ids), np.int64), np.full(len(ids), -np.inf)
        low = high = [int(a.searchsorted(c)) for a, c in zip(along, centre)]
        wanted = min(k, len(ids) - int((ids == own).sum()))
        while wanted:
            wider = [(int(a.searchsorted(c - HALF_WIDTH * radius)), int(a.searchsorted(c + HALF_WIDTH * radius, "right")))
                     for a, c in zip(along, centre)]
            fresh = [part for o, a, b, (x, y) in zip(order, low, high, wider) for part in (o[x:a], o[b:y])]
            counts += np.bincount(np.concatenate(fresh), minlength=len(ids))
            low, high = zip(*wider)
            new = np.flatnonzero((counts >= enough) & (products == -np.inf) & (ids != own))
            products[new] = rows[new] @ query
            found = int(np.count_nonzero(products > -np.inf))
            if found >= wanted:
                last = np.partition(products, -wanted)[-wanted]
                distance = sqrt(max(0.0, 2 - 2 * last / (length * longest)))
                if distance <= radius * (1 + 1e-9) or found == len(ids) - int((ids == own).sum()):
                    break
                radius = min(distance, 1.5 * radius)
            else:
                radius *= 1.25
        if not wanted:
            out.append((ids[:0], products[:0]))
            continue
        near = np.flatnonzero(products >= last - 1e-9 * length * longest)  # equal ones may differ by rounding
        exact = np.array([sumprod(rows[i].tolist(), query.tolist()) for i in near])
        best = np.lexsort((ids[near], -exact))[:k]
        out.append((ids[near][best], exact[best]))
    return out


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: rows with the largest inner products, as far as found.

    Queries are the rows of ``vectors`` (``vec_id``, ``embedding``) whose id is
    divisible by ``every``; all rows but the query's own are candidates, and
    scores are exact.  Null and zero vectors, vectors with a null or non-finite
    component, and rows without an id take no part.  Ties go to the smaller id;
    repeated rows count once; other columns are ignored; an empty table gives no
    rows.
    """
    rows = usable(vectors, nonzero=True)
    return nearest(rows, rows.where(F.col("vec_id") % every == 0), k, search, "double")
