"""The Merkle manifest against a plain Python version, and its proofs."""

import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gasket.llm import merkle, queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, arity):
    """The top of a tree, and for each leaf its siblings level by level as (left, right)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + arity] for i in range(0, len(nodes), arity)]
        for leaf, place in enumerate(at):
            run, slot = runs[place // arity], place % arity
            paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1:])))
            at[leaf] = place // arity
        nodes = [H(*run) for run in runs]
    return nodes[0], paths


def expected(rows, arity):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops, below = [], []
    for g in order:
        found = sorted(((r[0] is not None, r[0] or 0), leaf_of(r), r) for r in groups[g])
        top, paths = tree([leaf for _, leaf, _ in found], arity)
        tops.append(top)
        below.append([(r, leaf, path) for (_, leaf, r), path in zip(found, paths)])
    root, upper = tree(tops, arity)
    for top, leaves, above in zip(tops, below, upper):
        for row, leaf, path in leaves:
            yield row, leaf, top, root, path + above


# Made-up rows with a null group, a lone one, names that sort by bytes, nulls, a repeated key and a repeated row.
ODD = ([(i, "big", "en", i, f"text {i}") for i in range(37)] + [(i, None, None, None, None) for i in range(100, 103)]
       + [(200, "", "en", 0, ""), (201, "É", "fr", 1, "é" * 500), (202, "Z", "en", 3, "Abc"), (203, "a", "en", 3, "abc"), (5, "big", "en", 5, "other"),
          (7, "big", "en", 7, "text 7"), (None, "big", "en", 1, "no id")])


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_manifest_equals_plain_python(spark, arity):
    docs = spark.createDataFrame(ODD, SCHEMA).withColumn("tree", F.lit(1)).withColumn("place", F.lit("x"))
    found = merkle.manifest(docs, "source", "doc_id", COLUMNS, keep=("doc_id", "text"), arity=arity)
    found = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).withColumn("proof", merkle.proof(F.col("path")))
    got = sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, r.folded, r.proof) for r in found.collect())
    want = sorted((repr(r[0]), leaf, top, root, root, "".join(a + b for a, b in path)) for r, leaf, top, root, path in expected(ODD, arity))
    assert got == want


@pytest.mark.parametrize("rows", [[], ODD[:1], [(1, "a", None, 1, "x"), (2, "b", None, 1, "x")]])
def test_tables_without_siblings(spark, rows):
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), "source", "doc_id", COLUMNS, keep=("doc_id",)).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root) for r in found) == sorted(
        (r[0], leaf, top, root) for r, leaf, top, root, _ in (expected(rows, 16) if rows else []))


def test_tampered_documents_fail(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select(*COLUMNS).collect()]
    want = {}
    for row, leaf, top, root, path in expected(rows, 16):
        lower = row[4] and "".join(c.lower() if c.isascii() else c for c in row[4])
        node = leaf_of((*row[:4], lower)) if zlib.crc32(str(row[0]).encode()) % 5 == 0 else leaf
        for left, right in path:
            node = H(left, node, right)
        want[row[0]] = leaf, top, root, H(*(a + b for a, b in path)), node, node == root
    found = {r.doc_id: tuple(r)[1:] for r in queries.documents_with_proofs(spark, small).collect()}
    assert found == want and {r[-1] for r in found.values()} == {True, False}
