"""Consecutive ids and per-key numbering: exact, gap-free, independent of partitioning."""

from pyspark.sql import functions as F

from gasket.operators.keyed import assign_ids, number_within, pick


def _rows(spark, n=3000):
    # One hot key holds a third of the rows; the rest spread over 200 keys.
    data = [("hot" if i % 3 == 0 else f"k{i % 200:03d}", f"f{i:06d}") for i in range(n)]
    return spark.createDataFrame(data, "key string, file string")


def test_assign_ids_same_at_any_partitioning(spark):
    base = _rows(spark)
    expected = {f"f{i:06d}": 101 + i for i in range(3000)}
    for parts in (1, 7, 64):
        out = assign_ids(base.repartition(parts), ["file"], 101, "id")
        assert {r.file: r.id for r in out.collect()} == expected


def test_number_within_hot_key_and_offsets(spark):
    base = _rows(spark)
    offsets = spark.createDataFrame([("hot", 5), ("k001", 2)], "key string, offset long")
    expected = {}
    counts = {}
    for key, f in sorted((r.key, r.file) for r in base.collect()):
        counts[key] = counts.get(key, 0) + 1
        expected[f] = counts[key] + {"hot": 5, "k001": 2}.get(key, 0)
    for parts in (1, 13, 64):
        out = number_within(base.repartition(parts), ["key"], ["file"], "n", offsets=offsets)
        assert {r.file: r.n for r in out.collect()} == expected


def test_number_within_null_keys(spark):
    df = spark.createDataFrame([(None, "b"), (None, "a"), ("x", "c")], "key string, file string")
    out = {r.file: r.n for r in number_within(df, ["key"], ["file"], "n").collect()}
    assert out == {"a": 1, "b": 2, "c": 1}


def test_pick_first_and_last(spark):
    df = spark.createDataFrame([("a", "2", 20), ("a", "1", 10), ("b", "9", 90)], "k string, o string, v int")
    first = {r.k: r.v for r in pick(df, ["k"], ["o"], "first").collect()}
    last = {r.k: r.v for r in pick(df, ["k"], ["o"], "last").collect()}
    assert first == {"a": 10, "b": 90} and last == {"a": 20, "b": 90}
    assert pick(df, ["k"], [F.col("o")], "first").columns == ["k", "o", "v"]
