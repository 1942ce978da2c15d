"""Star schema: dimensions, the three facts, cylinder status and publication.

Facts are grouped aggregates over the order lines.  Spark runs them as a
partial aggregation before the shuffle and a final one after it, so the hot
dealer's many lines are summed map-side.  Line-to-order and line-to-cylinder
joins shuffle on their keys (AQE splits a skewed serial or order); master
data is broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasket.functions.dates import as_date, date_key, key_of
from gasket.operators.lookup import bounded, growing

SALES_KEYS = ["dateid", "customerid", "branchid", "paymentid", "areaid", "productid", "cylindertypeid"]
SALES_COLUMNS = SALES_KEYS + ["quantity", "revenue"]
INVENTORY_KEYS = ["dateid", "productid", "cylindertypeid"]
INVENTORY_COLUMNS = INVENTORY_KEYS + ["availablequantity", "unavailablequantity"]
LOGISTICS_KEYS = ["dateid", "customerid", "areaid", "productid", "cylindertypeid", "driverid"]
LOGISTICS_COLUMNS = LOGISTICS_KEYS + ["deliveryquantity", "pickupquantity"]

AVAILABLE = "Available"
UNAVAILABLE = "Unavailable"


# ---------------------------------------------------------------- dimensions

def dim_customer(accounts: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Customers with their salesperson's name; no known salesperson, no row."""
    people = bounded(salespeople.select("salespersonid", "salespersonname"))
    return (accounts.select("customerid", "customername", "customertype", "salespersonid")
            .join(people, "salespersonid")
            .select("customerid", "customername", "customertype", "salespersonname"))


def dim_branch(branches: DataFrame) -> DataFrame:
    return branches.select("branchid", "branchname", "branchmanager")


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("productid", "producttype", "productcategory")


def dim_area(areas: DataFrame) -> DataFrame:
    return areas.select("areaid", "region", "province", "city", "barangay")


def dim_payment(payment_methods: DataFrame) -> DataFrame:
    return payment_methods.select("paymentid", "paymenttype", "paymentdescription")


def dim_driver(drivers: DataFrame) -> DataFrame:
    return drivers.select("driverid", "drivername", "hiredate", "licenseno", "restrictionno")


def dim_cylindertype(types: DataFrame) -> DataFrame:
    """Cylinder types: id, name and volume, as in the master table."""
    return types.select("cylindertypeid", "cylindertype", "cylindervolume")


def calendar(orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The calendar that joins facts to dates: every day from the first to the last order date or ``as_of``."""
    day = as_date(as_of)
    first, last = orders.agg(F.min("orderdate"), F.max("orderdate")).first()
    return dim_date(orders.sparkSession, min(first or day, day), max(last or day, day))


def dim_date(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Calendar of ``dateid`` and ``date`` from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("date"))
    return days.select(date_key("date").alias("dateid"), "date")


# --------------------------------------------------------------------- facts

def exact_money_sum(col: str) -> F.Column:
    """Exact sum of a two-decimal amount as ``decimal(22,2)``.

    Sums whole cents as a long, which stays inside generated code (a wide
    decimal buffer does not); under ANSI mode an overflow raises.
    """
    cents = F.sum((F.col(col) * 100).cast("long"))
    return (cents.cast("decimal(22,0)") / 100).cast("decimal(22,2)")


def lines_with_orders(order_lines: DataFrame, orders: DataFrame, cylinders: DataFrame,
                      all_orders: bool = False) -> DataFrame:
    """Lines with their order and cylinder, which both facts start from; lines missing either drop out.

    Lines meet their orders first, since a month's orders leave few of them.
    With ``all_orders`` they meet their cylinders first, while they are
    narrow, and go on without the serial number.
    """
    lines = order_lines.select("orderid", "serialno", "price")
    heads = orders.select("orderid", "orderdate", "customerid", "branchid", "paymentid", "logisticsid")
    cyl = growing(cylinders.select("serialno", "productid", "cylindertypeid"))
    if all_orders:
        return lines.join(cyl, "serialno").drop("serialno").join(heads, "orderid")
    return lines.join(heads, "orderid").join(cyl, "serialno").drop("serialno")


def fact_sales(orders: DataFrame, branches: DataFrame, order_lines: DataFrame,
               cylinders: DataFrame) -> DataFrame:
    """Lines counted and revenue summed per date, customer, branch, payment,
    branch area, product and cylinder type."""
    return sales_of(lines_with_orders(order_lines, orders, cylinders), branches)


def in_date_order(lines: DataFrame) -> DataFrame:
    """Lines with ``dateid`` dealt to tasks by ranges of days, for a fact that is written by month.

    Grouping by day and customer then needs no further shuffle, nor does
    bringing a month's rows together for its files.
    """
    return lines.repartitionByRange("dateid", "customerid")


def sales_of(lines: DataFrame, branches: DataFrame, by_month: bool = False) -> DataFrame:
    """The sales fact of :func:`lines_with_orders`; :func:`in_date_order` if it is to be written ``by_month``."""
    br = bounded(branches.select("branchid", "areaid"))
    rows = lines.join(br, "branchid").select(date_key("orderdate").alias("dateid"), *SALES_KEYS[1:], "price")
    return ((in_date_order(rows) if by_month else rows).groupBy(*SALES_KEYS)
            .agg(F.count(F.lit(1)).alias("quantity"), exact_money_sum("price").alias("revenue")))


def fact_inventory(cylinders: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Available and unavailable cylinders per product and type, dated ``as_of``."""
    stamp = key_of(as_date(as_of))
    status = F.col("cylinderstatus")
    return (cylinders.groupBy("productid", "cylindertypeid")
            .agg(F.count_if(status == AVAILABLE).alias("availablequantity"),
                 F.count_if(status == UNAVAILABLE).alias("unavailablequantity"))
            .select(F.lit(stamp).cast("int").alias("dateid"), *INVENTORY_COLUMNS[1:]))


def fact_logistics(orders: DataFrame, order_lines: DataFrame, cylinders: DataFrame,
                   deliveries: DataFrame, branches: DataFrame) -> DataFrame:
    """Lines delivered and picked up on the order date itself.

    Only a delivery or pickup dated the same day as the order counts; a NULL
    driver is a group of its own.
    """
    return logistics_of(lines_with_orders(order_lines, orders, cylinders), deliveries, branches)


def logistics_of(lines: DataFrame, deliveries: DataFrame, branches: DataFrame, by_month: bool = False) -> DataFrame:
    """The logistics fact of :func:`lines_with_orders`; :func:`in_date_order` if it is to be written ``by_month``."""
    br = bounded(branches.select("branchid", "areaid"))
    trips = deliveries.select("logisticsid", "driverid", "deliverydate", "pickupdate")
    rows = lines.join(trips, "logisticsid").join(br, "branchid").select(
        date_key("orderdate").alias("dateid"), *LOGISTICS_KEYS[1:],
        (F.col("deliverydate") == F.col("orderdate")).alias("delivered"), (F.col("pickupdate") == F.col("orderdate")).alias("returned"))
    return ((in_date_order(rows) if by_month else rows).groupBy(*LOGISTICS_KEYS)
            .agg(F.count_if("delivered").alias("deliveryquantity"), F.count_if("returned").alias("pickupquantity")))


def cylinder_status(cylinders: DataFrame, order_lines: DataFrame, orders: DataFrame,
                    deliveries: DataFrame) -> DataFrame:
    """Each cylinder's status recomputed from its deliveries.

    Any delivery not yet picked up makes it ``Unavailable`` whatever the
    dates; otherwise a delivered and picked-up one makes it ``Available``;
    otherwise the stored status stays.  Returns all cylinder columns.
    """
    # Only delivered orders count, and of their dates only whether the pickup is known.
    trips = deliveries.where("deliverydate is not null").select("logisticsid", F.col("pickupdate").isNotNull().alias("_back"))
    delivered = orders.select("orderid", "logisticsid").join(trips, "logisticsid").drop("logisticsid")
    per_serial = (order_lines.select("orderid", "serialno").join(delivered, "orderid").groupBy("serialno")
                  .agg(F.bool_or(~F.col("_back")).alias("_out"), F.bool_or("_back").alias("_back")))
    joined = cylinders.join(per_serial, "serialno", "left")
    status = (F.when(F.col("_out"), F.lit(UNAVAILABLE))
              .when(F.col("_back"), F.lit(AVAILABLE))
              .otherwise(F.col("cylinderstatus")))
    return joined.select(*[status.alias(c) if c == "cylinderstatus" else F.col(c) for c in cylinders.columns])


# -------------------------------------------------------------- publication

def new_rows(stored: DataFrame, fresh: DataFrame, columns: list[str]) -> DataFrame:
    """The fresh rows equal to no stored row on all columns.

    NULLs match NULLs, so a fresh row with a NULL driver is left out only when
    a stored row equals it everywhere.  A fresh row that differs only in a
    measure is a new row at the same grain.
    """
    s = stored.select(*columns)
    f = fresh.select(*columns)
    cond = reduce(lambda a, b: a & b, [f[c].eqNullSafe(s[c]) for c in columns])
    return f.join(s, cond, "left_anti")


def append_new(stored: DataFrame, fresh: DataFrame, columns: list[str]) -> DataFrame:
    """The stored rows and the :func:`new_rows`."""
    return stored.select(*columns).unionByName(new_rows(stored, fresh, columns))


def in_months(df: DataFrame, column: str, months: list[dt.date] | None) -> DataFrame:
    """Rows dated in one of the ``months`` (first days), or all rows; date ranges, which reach the Parquet scan."""
    if months is None:
        return df
    ranges = []
    for month in sorted(months):
        end = (month + dt.timedelta(days=31)).replace(day=1)
        if ranges and ranges[-1][1] == month:
            ranges[-1][1] = end
        else:
            ranges.append([month, end])
    tests = [(F.col(column) >= F.lit(a)) & (F.col(column) < F.lit(b)) for a, b in ranges]
    return df.where(reduce(lambda a, b: a | b, tests, F.lit(False)))
