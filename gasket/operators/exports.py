"""Monthly extracts: last month's facts for analysts, widened lines for modelling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasket.functions.dates import key_of, previous_month
from gasket.operators.lookup import bounded, growing

WORK_ORDER_COLUMNS = ["orderid", "logisticsid", "orderdate", "serialno", "price", "productid",
                      "cylinderstatus", "producttype", "productcategory", "customerstatus",
                      "customerid", "region", "province", "city", "barangay", "branchname"]
WORK_LOGISTICS_COLUMNS = ["logisticsid", "driverid", "deliverydate", "pickupdate", "restrictionno"]


def in_previous_month(df: DataFrame, column: str, as_of: dt.date | str | None) -> DataFrame:
    """Rows whose date column falls in the month before ``as_of`` (both ends in)."""
    first, last, _ = previous_month(as_of)
    return df.where(F.col(column).between(F.lit(first), F.lit(last)))


def fact_month(fact: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Fact rows whose ``dateid`` key falls in the month before ``as_of``.

    A range on the integer key reaches the Parquet scan as a pushed filter.
    """
    first, last, _ = previous_month(as_of)
    return fact.where(F.col("dateid").between(key_of(first), key_of(last)))


def work_customer_order(orders: DataFrame, order_lines: DataFrame, branches: DataFrame,
                        accounts: DataFrame, areas: DataFrame, cylinders: DataFrame,
                        products: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Last month's order lines with order, customer, customer area, cylinder,
    product and branch attributes; each line once (joined to its own order).

    Lines of all time stream past the few orders of the month, which a task
    can hold; sorting both sides would fill its memory with lines that drop out.
    """
    month = in_previous_month(
        orders.select("orderid", "logisticsid", "orderdate", "branchid", "customerid"), "orderdate", as_of).hint("shuffle_hash")
    lines = order_lines.select("orderid", "serialno", "price").join(month, "orderid")
    cust = growing(accounts.select("customerid", "customerstatus", "areaid"))
    area = bounded(areas.select("areaid", "region", "province", "city", "barangay"))
    cyl = growing(cylinders.select("serialno", "productid", "cylinderstatus"))
    prod = bounded(products.select("productid", "producttype", "productcategory"))
    br = bounded(branches.select("branchid", "branchname"))
    wide = (lines.join(br, "branchid").join(cust, "customerid").join(area, "areaid")
            .join(cyl, "serialno").join(prod, "productid"))
    return wide.select(*WORK_ORDER_COLUMNS)


def work_logistics(deliveries: DataFrame, drivers: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Last month's deliveries with the driver's restriction number."""
    month = in_previous_month(deliveries.select("logisticsid", "driverid", "deliverydate", "pickupdate"),
                              "deliverydate", as_of)
    drv = bounded(drivers.select("driverid", "restrictionno"))
    return month.join(drv, "driverid").select(*WORK_LOGISTICS_COLUMNS)
