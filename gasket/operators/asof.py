"""As-of lookups: the nearest event on or before, or on or after, a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest(wanted: DataFrame, events: DataFrame, keys: list[str], day: str, later: bool = False) -> DataFrame:
    """Each different key and ``day`` of ``wanted`` with the nearest event of that key.

    ``events`` holds at most one row per key and day.  The last event on or
    before the wanted day counts, or the first one on or after it if
    ``later``; ``event`` is a struct of its ``day`` and other columns, NULL
    where there is none.  NULL keys match each other.

    Both sides form one stream per key, sorted by day, that carries the latest
    event along: there is no range join, and no key has more than two rows a
    day, however many orders or complaints it draws.
    """
    others = [c for c in events.columns if c not in keys]
    stream = events.select(*keys, day, F.lit(0).alias("_asks"), F.struct(*others).alias("event")).unionByName(
        wanted.select(*keys, day).distinct().withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    order = F.col(day).desc() if later else F.col(day).asc()
    so_far = Window.partitionBy(*keys).orderBy(order, "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (stream.withColumn("event", F.last("event", ignorenulls=True).over(so_far))
            .where("_asks = 1").select(*keys, day, "event"))
