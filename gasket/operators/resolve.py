"""Name-to-id lookups of form submissions against master data.

Names match exactly: case-sensitive, untrimmed, Unicode as written.  Small
master tables are broadcast after a size check; the customer table grows
with the business, so it is joined with a shuffle (AQE splits the hot
dealer's many orders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasket.functions.dates import strict_date
from gasket.functions.text import integer_text
from gasket.operators.lookup import bounded, growing


def resolve_customers(customers: DataFrame, areas: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Adds ``areaid`` (from the four area names) and ``salespersonid`` (from the name)."""
    area = bounded(areas.select(F.col("region").alias("AreaRegion"), F.col("province").alias("AreaProvince"),
                                F.col("city").alias("AreaCity"), F.col("barangay").alias("AreaBarangay"),
                                "areaid"))
    people = bounded(salespeople.select(F.col("salespersonname").alias("SalesPersonName"), "salespersonid"))
    return (customers.join(area, ["AreaRegion", "AreaProvince", "AreaCity", "AreaBarangay"], "left")
            .join(people, "SalesPersonName", "left"))


def resolve_orders(orders: DataFrame, branches: DataFrame, accounts: DataFrame,
                   payment_methods: DataFrame) -> DataFrame:
    """Adds ``branchid``, ``customerid`` and ``paymentid``; NULL on a miss."""
    br = bounded(branches.select(F.col("branchname").alias("BranchName"), "branchid"))
    pay = bounded(payment_methods.select(F.col("paymenttype").alias("PaymentType"), "paymentid"))
    cust = growing(accounts.select(F.col("customername").alias("OrderName"), "customerid"))
    return (orders.join(br, "BranchName", "left").join(pay, "PaymentType", "left")
            .join(cust, "OrderName", "left"))


def resolve_logistics(logistics: DataFrame, drivers: DataFrame) -> DataFrame:
    """Adds typed ``logisticsid``, ``driverid``, ``deliverydate`` and ``pickupdate``."""
    drv = bounded(drivers.select(F.col("drivername").alias("DriverName"), "driverid"))
    return (logistics.join(drv, "DriverName", "left")
            .withColumn("logisticsid", integer_text("LogisticsID"))
            .withColumn("deliverydate", strict_date("DeliveryDate"))
            .withColumn("pickupdate", strict_date("PickUpDate")))
