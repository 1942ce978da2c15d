"""JSON encoding of result rows for clients of the query service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_json_rows(df: DataFrame, drop_nulls: bool = False) -> DataFrame:
    """One ``json`` text per row: an object with the columns in order.

    Decimals keep their fraction, dates become ``yyyy-MM-dd`` text, arrays
    become lists.  NULLs are written as ``null`` unless ``drop_nulls``.
    """
    opts = {"ignoreNullFields": "true" if drop_nulls else "false"}
    return df.select(F.to_json(F.struct(*df.columns), opts).alias("json"))
