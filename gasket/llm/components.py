"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasket.session import reliable_checkpoint


def _toward_smallest(links: DataFrame) -> DataFrame:
    """One round: hang every node's larger, then its smaller neighbours on its smallest one."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    smallest = large.groupBy("a").agg(F.min("b").alias("low"))
    joined = large.join(smallest, "a")
    return (joined.select("a", F.col("low").alias("b"))
            .union(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each linked node can reach, roots included.

    ``links`` has the columns ``a`` and ``b`` (long, not null).  Stars are
    merged until every node hangs on its root, in a number of rounds that
    grows with the logarithm of the longest chain.  Each round is a pair of
    partial aggregations and joins, written to the checkpoint folder.
    """
    links = reliable_checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                             F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        links = reliable_checkpoint(_toward_smallest(links))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(links.select("b", "b").distinct()))
