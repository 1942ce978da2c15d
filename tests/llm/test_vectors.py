"""Vector searches against all products, on made-up vectors."""

from collections import defaultdict

import numpy as np
import pytest

from gasket.llm import ann, top_k, vectors

SCHEMA = "vector string, vec_id long, embedding array<float>, block int, score double"


def table(spark, count=2500, size=24):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, size))
    rows = centres[rng.integers(0, 20, count)] + rng.standard_normal((count, size))
    rows *= rng.lognormal(0, 0.4, (count, 1)) / 6
    rows[1000:1400] = rows[7]  # a large group of copies
    data = [(i, r.astype(np.float32).tolist()) for i, r in enumerate(rows)]
    odd = [(5000, None), (5020, [0.0] * size), (5040, [1.0] * (size - 1) + [None]), (None, [1.0] * size), (5050, []),
           (5060, [float("nan")] * size), (5100, [float("inf")] + [1.0] * (size - 1)), (5200, [1.0, 2.0]), *data[:3]]
    return spark.createDataFrame([("x", i, v, 1, 0.5) for i, v in data + odd], SCHEMA), data


def brute(data, every, k, of):
    ids, rows = np.array([i for i, _ in data]), of(np.array([v for _, v in data], float))
    for i in ids[ids % every == 0]:
        products = np.array([np.dot(r, rows[i]) for r in rows])
        order = [j for j in np.lexsort((ids, -np.round(products, 9))) if j != i][:k]
        yield from ((int(i), n, int(ids[j]), products[j]) for n, j in enumerate(order, 1))


@pytest.fixture(params=[(1 << 16, 1 << 12), (700, 30)])
def blocks(request, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", request.param[0])
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", request.param[1])


def test_exact_products(spark, blocks):
    df, data = table(spark)
    want = list(brute(data, 50, 5, lambda v: np.floor(256 * v)))
    got = sorted(tuple(r) for r in top_k.largest_products(df).collect() if r.query_id < 5000)
    assert got == want


def test_nearest_recall(spark, blocks):
    df, data = table(spark)
    want, got = defaultdict(dict), defaultdict(dict)
    for q, _, i, s in brute(data, 20, 20, lambda v: v):
        want[q][i] = s
    for r in sorted(ann.nearest_neighbours(df).collect()):
        got[r.query_id][r.vec_id] = r.score
        assert r.rank == len(got[r.query_id])
    assert set(want) == {q for q in got if q < 5000}
    assert np.mean([len(want[q].keys() & got[q].keys()) / 20 for q in want]) >= 0.9
    for q in want:
        assert list(got[q].values()) == sorted(got[q].values(), reverse=True) and len(got[q]) == 20
        assert all(abs(got[q][i] - s) < 1e-9 for i, s in want[q].items() if i in got[q])


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([("x", i, [1.0, float(i)], 1, 0.5) for i in (0, 1, 2)], SCHEMA)
    assert [tuple(r) for r in ann.nearest_neighbours(df).collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert [tuple(r) for r in top_k.largest_products(df).collect()] == [(0, 1, 1, 65536), (0, 2, 2, 65536)]
    for run in (ann.nearest_neighbours, top_k.largest_products):
        assert run(df.limit(0)).collect() == [] and run(df.where("vec_id = 0")).collect() == []
