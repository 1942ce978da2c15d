"""Keyed selection and numbering: first/last per key, consecutive ids.

Numbering is exact and repeatable at any partition count and survives one
very hot key: rows are range-partitioned on the sort order (so a key holding
a third of all rows spreads over many tasks), checkpointed so the partitioning
holds still, and each row's number is its position inside its partition plus
the rows of earlier partitions.  No step gathers the rows, or one key's rows,
into a single task.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasket.session import reliable_checkpoint

_POS_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def pick(df: DataFrame, keys: list[str], order: list[str | Column], keep: str = "first") -> DataFrame:
    """One row per key: the first (inserts) or last (updates) in ``order``.

    Runs as a partial and final aggregation over a struct whose leading
    fields are the order columns, so a hot key is reduced before the shuffle.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c) for c in others])
    agg = F.min(packed) if keep == "first" else F.max(packed)
    return df.groupBy(*keys).agg(agg.alias("_w")).select(*keys, *[F.col("_w." + c).alias(c) for c in others])


def _positions(df: DataFrame, sort_cols: list[Column]) -> DataFrame:
    ordered = reliable_checkpoint(df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols))
    rid = F.monotonically_increasing_id()
    return (ordered.withColumn("_rid", rid)
            .withColumn("_part", F.shiftright("_rid", _POS_BITS))
            .withColumn("_pos", F.col("_rid").bitwiseAND((1 << _POS_BITS) - 1))
            .drop("_rid"))


def assign_ids(df: DataFrame, order: list[str | Column], start: Column | int, name: str) -> DataFrame:
    """Give rows consecutive ids ``start, start + 1, ...`` in ``order``.

    ``order`` must be a total order of the rows.  ``start`` may be a literal
    or a one-row scalar column expression (for example a maximum plus one).
    """
    sort_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    pos = _positions(df, sort_cols)
    # One row per partition: bounded by the partition count, so it is
    # broadcast and its running sum runs in one small task.
    per_part = pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_before"))
    base = F.lit(start) if isinstance(start, int) else start
    out = pos.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (base + F.col("_before") + F.col("_pos")).cast("long")).drop("_part", "_pos", "_before")


def rank_and_total(df: DataFrame, order: list[Column], value: str, rank: str, before: str) -> tuple[DataFrame, Decimal | None]:
    """Number rows ``1, 2, ...`` in ``order``, each with the exact sum of ``value`` over the rows before it.

    ``order`` must be a total order of the rows.  The sum over all rows comes
    second (NULL without rows).
    """
    pos = _positions(df, order)
    per_part = pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"), F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_rows"),
                              F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_total"))
    within = F.sum(value).over(Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1))
    out = (pos.withColumn(before, F.coalesce(within, F.lit(0))).join(F.broadcast(offsets), "_part")
           .withColumn(rank, (F.col("_rows") + F.col("_pos") + 1).cast("long"))
           .withColumn(before, F.col(before) + F.col("_total")))
    return out.drop("_part", "_pos", "_rows", "_total"), per_part.agg(F.sum("_sum")).first()[0]


def number_within(df: DataFrame, keys: list[str], order: list[str | Column], name: str,
                  offsets: DataFrame | None = None) -> DataFrame:
    """Number rows ``1, 2, ...`` within each key in ``order``.

    ``offsets`` (columns ``keys`` + ``offset``) continues an existing
    numbering: a key's rows then start at ``offset + 1``.  Keys may be NULL
    and match each other.
    """
    sort_cols = [F.col(k) for k in keys] + [F.col(o) if isinstance(o, str) else o for o in order]
    pos = _positions(df, sort_cols)
    spans = pos.groupBy("_part", *keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    spans = spans.select(*[F.col(c).alias("_s_" + c) for c in spans.columns])
    cond = (F.col("_part") == F.col("_s__part")) & reduce(
        lambda a, b: a & b, [F.col(k).eqNullSafe(F.col("_s_" + k)) for k in keys])
    out = pos.join(spans, cond)
    number = F.col("_s__before") + F.col("_pos") - F.col("_s__first") + 1
    if offsets is not None:
        offs = offsets.select(*[F.col(k).alias("_o_" + k) for k in keys], F.col("offset").alias("_o_offset"))
        ocond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col("_o_" + k)) for k in keys])
        out = out.join(offs, ocond, "left")
        number = number + F.coalesce(F.col("_o_offset"), F.lit(0))
    out = out.withColumn(name, number.cast("long"))
    return out.drop(*[c for c in out.columns if c.startswith("_s_") or c.startswith("_o_")], "_part", "_pos")
