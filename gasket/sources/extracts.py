"""Monthly extracts: gold CSV for analysts, work Parquet for modelling.

An extract is a folder named ``<Dataset>_<Month>_<Year>`` under the zone
folder (``gold/`` or ``work/``).  Its data is written in parallel as part
files, so no extract passes through one task; a month with no rows still
gets a header-only CSV file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

GOLD_DATASETS = {"sales": "SalesFactTable", "inventory": "InventoryFactTable", "logistics": "LogisticsFactTable"}
WORK_DATASETS = {"customer_order": "CustomerOrder", "logistics": "Logistics"}
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]

# Column types of the gold extracts, in file order.
GOLD_TYPES = {
    "sales": [("dateid", "int"), ("customerid", "bigint"), ("branchid", "bigint"), ("paymentid", "bigint"),
              ("areaid", "bigint"), ("productid", "bigint"), ("cylindertypeid", "bigint"),
              ("quantity", "bigint"), ("revenue", "decimal(22,2)")],
    "inventory": [("dateid", "int"), ("productid", "bigint"), ("cylindertypeid", "bigint"),
                  ("availablequantity", "bigint"), ("unavailablequantity", "bigint")],
    "logistics": [("dateid", "int"), ("customerid", "bigint"), ("areaid", "bigint"), ("productid", "bigint"),
                  ("cylindertypeid", "bigint"), ("driverid", "bigint"), ("deliveryquantity", "bigint"),
                  ("pickupquantity", "bigint")],
}


def extract_name(dataset: str, label: str) -> str:
    return f"{dataset}_{label}"


def _label(month: str, year: int) -> str:
    name = month.strip().title()
    if name not in MONTHS:
        raise ValueError(f"unknown month {month!r}")
    return f"{name}_{int(year)}"


def _counted_write(df: DataFrame, write) -> int:
    """Run ``write`` on ``df`` and return the rows written, counted on the way."""
    obs = Observation("rows")
    write(df.observe(obs, F.count(F.lit(1)).alias("n")))
    return int(obs.get["n"])


def write_gold(df: DataFrame, root: str, fact: str, label: str) -> tuple[str, int]:
    """Write a gold CSV extract with a header and no index column.

    Returns the extract name and the number of data rows written.  NULLs are
    written as empty fields.  A failed write raises.
    """
    name = extract_name(GOLD_DATASETS[fact], label)
    path = f"{root.rstrip('/')}/gold/{name}"
    n = _counted_write(df, lambda d: d.write.mode("overwrite").option("header", True).csv(path))
    return name, n


def write_work(df: DataFrame, root: str, table: str, label: str) -> tuple[str, int]:
    """Write a work Parquet extract, replacing one of the same name."""
    name = extract_name(WORK_DATASETS[table], label)
    path = f"{root.rstrip('/')}/work/{name}"
    n = _counted_write(df, lambda d: d.write.mode("overwrite").parquet(path))
    return name, n


def read_gold(spark: SparkSession, root: str, fact: str, month: str, year: int) -> DataFrame:
    """Load a gold extract by fact, month name in any case and year.

    Accepts files with an unnamed leading index column and ids written like
    ``3.0``; a header-only file gives an empty, typed DataFrame; a missing
    extract raises.
    """
    fact = fact.strip().lower()
    path = f"{root.rstrip('/')}/gold/{extract_name(GOLD_DATASETS[fact], _label(month, year))}"
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(*_typed(raw, fact))


def read_all_gold(spark: SparkSession, root: str, fact: str) -> DataFrame:
    """Every published extract of a fact in one DataFrame, with its name in ``file_name``."""
    raw = spark.read.option("header", True).csv(f"{root.rstrip('/')}/gold/{GOLD_DATASETS[fact]}_*")
    name = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return raw.select(name.alias("file_name"), *_typed(raw, fact))


def _typed(raw: DataFrame, fact: str) -> list[Column]:
    """An extract's columns by name, with their types."""
    cols = []
    for name, typ in GOLD_TYPES[fact]:
        text = F.col(name) if name in raw.columns else F.lit(None).cast("string")
        if typ == "bigint" or typ == "int":
            typed = F.when(text.rlike(r"^-?\d+$"), text.try_cast(typ)).otherwise(
                text.try_cast("double").try_cast(typ))
        else:
            typed = text.try_cast(typ)
        cols.append(typed.alias(name))
    return cols


def read_work(spark: SparkSession, root: str, table: str, month: str, year: int) -> DataFrame:
    """Load a work extract by table (``customer_order`` or ``logistics``), month and year."""
    name = extract_name(WORK_DATASETS[table.strip().lower()], _label(month, year))
    return spark.read.parquet(f"{root.rstrip('/')}/work/{name}")


_NAME_PATTERN = (r"/(gold|work)/((" + "|".join(list(GOLD_DATASETS.values()) + list(WORK_DATASETS.values()))
                 + r")_(" + "|".join(MONTHS) + r")_(\d{4}))/")


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """What is published under ``gold/`` and ``work/``: one row per extract.

    Files are listed, not read; folders that do not follow the extract
    naming pattern are left out.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(root.rstrip("/")).select("path"))
    p = F.col("path")
    found = files.select(F.regexp_extract(p, _NAME_PATTERN, 1).alias("zone"),
                         F.regexp_extract(p, _NAME_PATTERN, 3).alias("dataset"),
                         F.regexp_extract(p, _NAME_PATTERN, 4).alias("month"),
                         F.regexp_extract(p, _NAME_PATTERN, 5).alias("year"),
                         F.regexp_extract(p, r"^(.*/(gold|work)/[^/]+)/", 1).alias("path"))
    found = found.where(F.length("zone") > 0)
    return (found.groupBy("zone", "dataset", "month", F.col("year").cast("int").alias("year"))
            .agg(F.min("path").alias("path")))
