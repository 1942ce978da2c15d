"""Merkle manifest of a table: one digest for all rows, and a proof for each row.

Rows of one group (a source, say) are the leaves of a tree; the groups' tops
are the leaves of a last tree, whose top vouches for the whole table.  A row can
be checked later with its own digest and those of its siblings alone.

On every level each node joins its siblings by their computed places: the place
with its last bit flipped in a binary tree, the other slots of its run in wider
ones.  The node in slot zero then knows its whole run and emits the parent.
All steps are DataFrame operations on equal keys that no group dominates, so
one source with a third of all rows is spread over as many tasks as the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasket.operators.keyed import assign_ids, number_within
from gasket.operators.lookup import bounded
from gasket.session import reliable_checkpoint

PATH = "array<struct<left: binary, right: binary>>"


def row_digest(*columns: Column) -> Column:
    """Lowercase hex SHA-256 of a row: each value as its length in bytes, ``:`` and text, or ``-`` if null.

    Lengths keep the values apart: no two different rows give the same input.
    """
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path of siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(_text(step["left"]), node, _text(step["right"])), 256))


def proof(path: Column) -> Column:
    """The siblings' digests of all levels as one hex text, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(_text(step["left"]), _text(step["right"]))), "")


def _siblings(place: Column, arity: int) -> Column:
    """Places of a node's siblings in its run of ``arity`` nodes."""
    if arity == 2:
        return F.array(place.bitwiseXOR(F.lit(1)))
    first, slot = place - place % arity, place % arity
    return F.transform(F.sequence(F.lit(1), F.lit(arity - 1)), lambda shift: first + (slot + shift) % arity)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes (``tree, place, size, node, row``) with their siblings' digests to the ``left`` and ``right``."""
    sent = nodes.select("tree", "size", F.explode(_siblings(F.col("place"), arity)).alias("to"),
                        F.struct("place", "node").alias("sibling")).where("to < size")
    met = (nodes.join(sent.select("tree", F.col("to").alias("place"), "sibling"), ["tree", "place"], "left")
           .groupBy("tree", "place").agg(*[F.first(c).alias(c) for c in ("size", "node", "row")],
                                         F.sort_array(F.collect_list("sibling")).alias("run")))  # at most arity - 1

    def side(test) -> Column:
        return F.aggregate(F.filter("run", test), F.lit(b""), lambda all_, one: F.concat(all_, one["node"]))

    return met.select("tree", "place", "size", "node", "row", side(lambda s: s["place"] < F.col("place")).alias("left"),
                      side(lambda s: s["place"] > F.col("place")).alias("right"))


def _climb(leaves: DataFrame, largest: int, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees, and their tops (``tree, node``).  A tree that has one node left keeps it as it is."""
    levels, nodes = [], leaves
    while largest > 1:
        level = reliable_checkpoint(_with_siblings(nodes, arity))
        levels.append(level)
        parent = F.unhex(F.sha2(F.concat(_text(F.col("left")), _text(F.col("node")), _text(F.col("right"))), 256))
        nodes = level.where(F.col("place") % arity == 0).select(
            "tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("size") / arity).alias("size"),
            F.when(F.col("size") > 1, parent).otherwise(F.col("node")).alias("node"), F.lit(None).alias("row"))
        largest = -(-largest // arity)
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """Hand each top's columns and ``path`` down to its leaves; every level puts its siblings before the path."""
    found = tops.withColumn("place", F.lit(0).cast("long"))
    step = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(PATH))
    for level in reversed(levels):
        own = level.select("tree", F.floor(F.col("place") / arity).alias("parent"), F.col("place").alias("_place"), step.alias("_step"),
                           F.col("node").alias("leaf"), "row")
        found = (own.join(found.withColumnRenamed("place", "parent").drop("leaf", "row"), ["tree", "parent"])
                 .withColumn("path", F.concat("_step", "path")).drop("_step", "parent").withColumnRenamed("_place", "place"))
    return found


def manifest(rows: DataFrame, group: str, order: str, columns: list[str], keep: tuple[str, ...] = (), arity: int = 16) -> DataFrame:
    """Each row's digest over ``columns`` and its proof: the ``keep`` columns, ``leaf, subroot, root, path``.

    A group's rows are its tree's leaves, in ascending ``order``; runs of
    ``arity`` nodes become their parent's digest until one is left, the
    ``subroot``.  Subroots, in the groups' byte order, lead to ``root`` in the
    same way.  ``path`` holds the siblings on each level, for :func:`fold` and
    :func:`proof`.

    A null group is a group of its own and comes first; null values count as
    such in the digest and come first in the order.  Rows alike in ``order``
    stand in the order of their digests, so repeated rows can't change the
    root.  A lone row is its group's subroot.  Other columns have no effect,
    whatever their names.  An empty table gives no rows.
    """
    groups = rows.groupBy(F.col(group).alias("group")).agg(F.count(F.lit(1)).alias("size"))
    groups = reliable_checkpoint(assign_ids(groups, ["group"], 0, "tree"))
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()

    kept = F.struct(F.lit(0).alias("_"), *[F.col(c) for c in keep]).alias("row")
    leaves = rows.select(F.col(group).alias("_group"), F.col(order).alias("order"), F.unhex(row_digest(*map(F.col, columns))).alias("node"), kept)
    leaves = leaves.join(bounded(groups), F.col("_group").eqNullSafe(F.col("group"))).drop("_group", "group")
    leaves = number_within(leaves, ["tree"], ["order", "node"], "place").select("tree", F.col("place") - 1, "size", "node", "row")
    leaves = leaves.toDF("tree", "place", "size", "node", "row")

    if largest <= 1:  # no group has siblings, so its row is its top
        leaves = reliable_checkpoint(leaves)
    levels, tops = _climb(leaves, largest, arity)
    subroots = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_groups).cast("long").alias("size"),
                           "node", F.lit(None).alias("row"))
    upper, top = _climb(subroots, n_groups, arity)
    found = _descend(upper, top.select("tree", F.col("node").alias("root"), F.array().cast(PATH).alias("path"), F.col("node").alias("leaf")), arity)
    found = found.select(F.col("place").alias("tree"), "root", "path", F.col("leaf").alias("subroot"))
    if levels:
        found = _descend(levels, found, arity)
    else:
        found = found.join(leaves.select("tree", F.col("node").alias("leaf"), "row"), "tree")
    return found.select(*[F.col("row")[c].alias(c) for c in keep], _text(F.col("leaf")).alias("leaf"),
                        _text(F.col("subroot")).alias("subroot"), _text(F.col("root")).alias("root"), "path")
