"""The operational store: one Parquet dataset per table under a root folder.

Table names follow the store's layout.  Readers select columns by name so
that Parquet scans read only what a plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasket.sources.tables import VersionedTable

# Operational tables of the store, by file name.
AREAS = "areas"
SALESPEOPLE = "salespeople"
BRANCHES = "branches"
DRIVERS = "drivers"
PRODUCTS = "products"
PAYMENT_METHODS = "payment_methods"
CYLINDERS = "cylinders"
ACCOUNTS = "accounts"
ORDERS = "cylinder_orders"
ORDER_LINES = "order_lines"
DELIVERIES = "deliveries"
CYLINDER_TYPES = "cylinder_types"
LANDING_FILES = "landing_files"


class Store:
    """Read access to the tables of one store folder.

    ``updates`` is the output folder of the daily loads: a table that they have
    published there is read in its latest version instead of the store's own.
    """

    def __init__(self, spark: SparkSession, root: str, updates: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.updates = updates and updates.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if self.updates:
            published = VersionedTable(self.spark, f"{self.updates}/{name}")
            if published.exists():
                return published.read()
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
