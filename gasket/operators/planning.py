"""Looking ahead: next month's demand per branch and product, and customers due for a refill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasket.functions.dates import as_date
from gasket.operators.lookup import growing
from gasket.session import reliable_checkpoint

HISTORY_MONTHS = 12  # months that the forecast looks back on
HALF_LIFE = 6.0  # months after which a month counts half
PRIOR_LINES = 10.0  # weighted lines from which on a pair's own sales outweigh its branch's and product's


def monthly_demand(order_lines: DataFrame, orders: DataFrame, cylinders: DataFrame) -> DataFrame:
    """Order lines per branch, product and month of the order; lines without an order or cylinder drop out."""
    return (order_lines.select("orderid", "serialno")
            .join(orders.select("orderid", "branchid", "orderdate"), "orderid")
            .join(growing(cylinders.select("serialno", "productid")), "serialno")
            .groupBy("branchid", "productid", F.trunc("orderdate", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines")))


def forecast_demand(demand: DataFrame, branches: DataFrame, products: DataFrame, month: dt.date | str) -> DataFrame:
    """Expected and actual order lines in ``month`` for every branch and product.

    The company's total follows the straight line through the last twelve
    months before ``month``.  It is shared out by recent sales, of which a
    month counts half as much every six months.  A pair sells only a few
    cylinders a month, so its share starts from what its branch and its
    product sell overall and moves to its own sales as these add up.  Lines
    of ``month`` itself or later have no effect on the forecast.

    Branches and products are master data, so their grid is small; the order
    lines are counted per pair and month before anything else happens.
    """
    demand = reliable_checkpoint(demand)  # few rows, which all steps below share
    month = F.lit(as_date(month))
    age = F.months_between(month, "month")
    recent = demand.where((F.col("month") < month) & (age <= HISTORY_MONTHS)).withColumn(
        "level", F.col("lines") * F.pow(F.lit(0.5), age / HALF_LIFE))

    def level(name: str, *keys: str) -> DataFrame:
        return recent.groupBy(*keys).agg(F.sum("level").alias(name))

    company = (recent.groupBy("month").agg(F.sum("lines").alias("lines"), F.sum("level").alias("level"))
               .agg(F.coalesce(F.regr_intercept("lines", -age), F.avg("lines")).alias("next"), F.sum("level").alias("level")))
    per_level = company.select(F.greatest(F.col("next"), F.lit(0.0)) / F.col("level")).scalar()  # one number
    level_of_all = company.select("level").scalar()
    catalogue = products.agg(F.collect_set("productid")).scalar()  # master data: a short list
    actual = demand.where(F.col("month") == month).select("branchid", "productid", F.col("lines").alias("actual"))
    grid = (branches.select("branchid", F.explode(catalogue).alias("productid"))
            .join(level("branch_level", "branchid"), "branchid", "left")
            .join(level("product_level", "productid"), "productid", "left")
            .join(level("own_level", "branchid", "productid"), ["branchid", "productid"], "left")
            .join(actual, ["branchid", "productid"], "left").na.fill(0))
    usual = F.col("branch_level") * F.col("product_level") / level_of_all
    expected = per_level * usual * (F.col("own_level") + PRIOR_LINES) / (usual + PRIOR_LINES)
    return grid.select("branchid", "productid", F.col("actual").cast("bigint").alias("actual"),
                       F.coalesce(expected, F.lit(0.0)).alias("predicted"))


def refill_due(accounts: DataFrame, orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Active customers who have gone longer without an order than they usually do.

    A customer's usual gap is the median number of days between consecutive
    order days up to ``as_of``; several orders on one day count once.  Days
    are made distinct before any customer's are brought together, so a
    customer who places a third of all orders has one row a day.
    """
    day = F.lit(as_date(as_of))
    days = orders.where(F.col("orderdate") <= day).select("customerid", "orderdate").distinct()
    gap = F.date_diff("orderdate", F.lag("orderdate").over(Window.partitionBy("customerid").orderBy("orderdate")))
    usual = (days.withColumn("gap", gap).groupBy("customerid")
             .agg(F.max("orderdate").alias("last_orderdate"), F.median("gap").alias("usual_gap")))
    overdue = F.date_diff(day, "last_orderdate") - F.col("usual_gap")
    return (accounts.where("customerstatus = 'Active'").select("customerid", "customername", "salespersonid")
            .join(usual, "customerid").withColumn("overdue_days", overdue).where("overdue_days > 0")
            .select("customerid", "customername", "salespersonid", "last_orderdate", "usual_gap", "overdue_days"))
