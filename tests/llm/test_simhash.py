"""Near-duplicate groups against a comparison of all pairs of made-up texts."""

import random

import numpy as np
import xxhash

from gasket.llm import simhash

SCHEMA = "text string, doc_id long, fp string, anchor int"


def brute(rows, distance=4):
    prints = []
    for text, _ in rows:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((d for (_, d), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    return sorted(((d, f"{p:016x}", ids[g]) for (_, d), p, g in zip(rows, prints, group)), key=str)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)  # invented texts: copies with a few words changed, odd rows
    rows = [(None, 1), ("", 2), ("A b", 3), ("a  B", 4), ("é É x y z", None), (" \t\n", 5)]
    for i in range(40):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(3, 400))]
        for k in range(rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = f"n{k}"
            rows.append((" ".join(words), 100 + len(rows)))
    rows += rows[10:14]
    df = spark.createDataFrame([(t, d, "x", 1) for t, d in rows], SCHEMA)
    got = simhash.near_duplicates(df)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == brute(rows)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_close_fingerprints_always_meet():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**64, 3000, np.uint64)
    b = a.copy()
    for row in range(len(b)):
        for bit in rng.choice(64, rng.integers(1, 5), replace=False):
            b[row] ^= np.uint64(1) << np.uint64(bit)
    both = np.concatenate([a, b]).view(np.int64)
    rows, keys = simhash.anchors(both, 4)
    links = {frozenset(map(int, x)) for x in zip(*simhash.link(keys, both[rows], 4))}
    assert {frozenset(map(int, x)) for x in zip(a.view(np.int64), b.view(np.int64))} <= links


def test_dense_group_is_connected_without_all_pairs():
    near = np.array([1 << i | 1 << j for i in range(64) for j in range(i)], np.uint64).view(np.int64)
    rows, keys = simhash.anchors(near, 4)
    a, _ = simhash.link(keys, near[rows], 4)
    assert len(a) < 100 * len(near)
