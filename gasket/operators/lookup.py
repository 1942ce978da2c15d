"""Lookup joins against master data of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is shipped whole to every executor.  Master data
# (areas, branches, drivers, products, payment methods, salespeople) is a few
# thousand rows; anything larger is joined with a shuffle.
BROADCAST_MAX_ROWS = 200_000


def growing(df: DataFrame) -> DataFrame:
    """``df`` marked to meet the other side of a join in a shuffle.

    Cylinders and accounts grow with the business, but their files are
    compressed so well that Spark takes millions of rows for a small table,
    builds it on the driver and sends it whole to every executor.
    """
    return df.hint("merge")


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for a
    large table; a table over the bound is joined with a shuffle, however
    small its files are.
    """
    files = tuple(sorted(df.inputFiles()))
    key = (id(df.sparkSession), df.semanticHash(), files, max_rows) if files else None
    small = _CHECKED.get(key) if key else None
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        if key:
            _CHECKED[key] = small
    return F.broadcast(df) if small else growing(df)


# Size checks already made in this process, for plans over stored files (by
# plan and file list).  Master data changes rarely; a new session or a
# rewritten table gives a new key.  Plans over in-memory or checkpointed
# data are always counted.
_CHECKED: dict = {}
