"""The star schema as session views: user SQL and a catalog census."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = ["customerdimension", "branchdimension", "productdimension", "areadimension",
              "cylindertypedimension", "paymentdimension", "driverdimension", "datedimension"]
FACTS = ["salesfacttable", "inventoryfacttable", "logisticsfacttable"]


def register(tables: dict[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def query(spark: SparkSession, text: str) -> DataFrame:
    """Run a read-only SQL query over the registered views.

    A trailing semicolon is dropped and the text is wrapped as a subquery,
    so Spark's parser refuses anything but a single query (``DROP``,
    ``INSERT``, stacked statements).  Lower-case ``select`` and ``WITH``
    queries run.  This guards against mistakes; it is not access control.
    """
    body = re.sub(r";\s*$", "", text.strip())
    return spark.sql(f"SELECT * FROM (\n{body}\n) AS user_query")


def census(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per warehouse table and column: kind, position and row count.

    Covers the given warehouse tables, whatever else the session has views of.
    Row counts run as one Spark job over the tables.
    """
    names = sorted(n for n in tables if re.search(r"(dimension|facttable)$", n))
    counts = []
    for name in names:
        kind = "dimension" if name.endswith("dimension") else "fact"
        cols, spark = tables[name].columns, tables[name].sparkSession
        meta = spark.createDataFrame([(name, kind, c, i + 1) for i, c in enumerate(cols)],
                                     "table_name string, kind string, column_name string, position int")
        rows = tables[name].agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        counts.append(meta.join(rows, "table_name"))
    return reduce(lambda a, b: a.unionByName(b), counts).select(
        "table_name", "kind", "column_name", "position", "row_count")
