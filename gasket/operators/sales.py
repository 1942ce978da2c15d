"""Sales reports for managers: waiting times, odd prices, top customers and growth by area."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasket.operators.keyed import rank_and_total
from gasket.operators.lookup import bounded, growing
from gasket.operators.warehouse import fact_sales

PLACE = ["region", "province", "city"]


def order_lead_time(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days from order to delivery per branch and month of the order.

    Orders without a delivery date count in ``orders`` only.  Orders are
    counted per number of days first, so the quantiles of a branch are taken
    from a few hundred counts, however many orders it has.
    """
    dates = deliveries.select("logisticsid", "deliverydate")
    waits = (orders.select("branchid", "orderdate", "logisticsid").join(dates, "logisticsid", "left")
             .groupBy("branchid", F.trunc("orderdate", "month").alias("month"),
                      F.date_diff("deliverydate", "orderdate").alias("days"))
             .agg(F.count(F.lit(1)).alias("orders")))

    def quantile(p: float):
        return F.percentile("days", F.lit(p), F.col("orders"))

    delivered = F.coalesce(F.sum(F.when(F.col("days").isNotNull(), F.col("orders"))), F.lit(0))
    return waits.groupBy("branchid", "month").agg(
        F.sum("orders").alias("orders"), delivered.cast("bigint").alias("delivered"),
        quantile(0.5).alias("median_days"), quantile(0.9).alias("p90_days"))


def usual_prices(lines: DataFrame) -> DataFrame:
    """The median price of each product and month, exact to half a cent.

    Equal prices are counted before a product's are sorted, so its window
    holds its different prices, not its lines.
    """
    keys = ["productid", "month"]
    prices = lines.groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("lines"))
    upto = F.sum("lines").over(Window.partitionBy(*keys).orderBy("price"))
    total = F.sum("lines").over(Window.partitionBy(*keys))
    ranked = prices.select(*keys, "price", upto.alias("upto"), total.alias("total"))
    lower = F.min(F.when(F.col("upto") * 2 >= F.col("total"), F.col("price")))
    upper = F.min(F.when(F.col("upto") * 2 > F.col("total"), F.col("price")))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).cast("decimal(14,3)").alias("usual_price"))


def price_deviations(order_lines: DataFrame, orders: DataFrame, cylinders: DataFrame, percent: int = 10) -> DataFrame:
    """Order lines whose price is more than ``percent`` % off the median of their product and month.

    Lines without an order or a cylinder drop out; a difference of just
    ``percent`` % is no deviation.
    """
    lines = (order_lines.select("orderid", "serialno", "price")
             .join(orders.select("orderid", F.trunc("orderdate", "month").alias("month")), "orderid")
             .join(growing(cylinders.select("serialno", "productid")), "serialno"))
    difference = (F.col("price") - F.col("usual_price")).cast("decimal(15,3)")
    return (lines.join(usual_prices(lines), ["productid", "month"]).withColumn("difference", difference)
            .where(F.abs("difference") * 100 > F.col("usual_price") * percent)
            .select("orderid", "serialno", "productid", "price", "usual_price", "difference"))


def _sales_of_years(first: int, last: int, orders: DataFrame, branches: DataFrame, order_lines: DataFrame,
                    cylinders: DataFrame) -> DataFrame:
    """The sales fact of some years; only their orders are read."""
    days = F.col("orderdate").between(dt.date(first, 1, 1), dt.date(last, 12, 31))
    return fact_sales(orders.where(days), branches, order_lines, cylinders)


def customer_abc(orders: DataFrame, branches: DataFrame, order_lines: DataFrame, cylinders: DataFrame, year: int) -> DataFrame:
    """Customers by their revenue of a year, with the classes A, B and C.

    A customer is in class A if those before hold less than 80 % of all
    revenue, in B if less than 95 %, otherwise in C.  Customers are sorted
    across the cluster; no task ranks them all.
    """
    revenue = (_sales_of_years(year, year, orders, branches, order_lines, cylinders)
               .groupBy("customerid").agg(F.sum("revenue").alias("revenue")))
    ranked, total = rank_and_total(revenue, [F.desc("revenue"), F.asc("customerid")], "revenue", "position", "before")
    before, everything = F.col("before"), F.lit(total)
    grade = (F.when(F.lit(not total or total <= 0), "C").when(before * 5 < everything * 4, "A")
             .when(before * 20 < everything * 19, "B").otherwise("C"))
    share = (before + F.col("revenue")).cast("double") / F.lit(float(total) if total and total > 0 else None).cast("double")
    return ranked.select("customerid", "revenue", "position", share.alias("running_share"), grade.alias("class"))


def area_revenue_growth(orders: DataFrame, branches: DataFrame, order_lines: DataFrame, cylinders: DataFrame,
                        accounts: DataFrame, areas: DataFrame, year: int) -> DataFrame:
    """Revenue of ``year`` and the year before by the customers' own city, province and region, and in total.

    Subtotals have NULL for the finer levels.  Sales to customers without a
    known area count in the grand total only, which is always there.
    """
    now = F.col("dateid") >= year * 10000
    customers = (_sales_of_years(year - 1, year, orders, branches, order_lines, cylinders)
                 .groupBy("customerid").agg(F.max(now.cast("int")).alias("customers"),
                                            F.sum(F.when(now, F.col("revenue"))).alias("revenue"),
                                            F.sum(F.when(~now, F.col("revenue"))).alias("revenue_before")))
    placed = (customers.join(growing(accounts.select("customerid", "areaid")), "customerid", "left")
              .join(bounded(areas.select("areaid", *PLACE)), "areaid", "left").drop("areaid", "customerid"))
    nobody = orders.sparkSession.range(1).select(F.lit(0).alias("customers"))  # so that there is a total without any sale

    def money(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(32,2)").alias(column)

    level = F.grouping_id()
    sums = (placed.unionByName(nobody, allowMissingColumns=True).rollup(*PLACE)
            .agg(F.sum("customers").alias("customers"), money("revenue"), money("revenue_before"), level.alias("level"))
            .where("region is not null or level = 7"))
    growth = F.when(F.col("revenue_before") != 0, F.col("revenue").cast("double") / F.col("revenue_before").cast("double") - 1)
    return sums.select(*PLACE, "customers", "revenue", "revenue_before", growth.alias("growth"))
