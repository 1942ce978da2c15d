"""Where cylinders have been: deliveries to customers, pickups and the time between them.

A cylinder's trips are its order lines with the dates of their order's
delivery record.  Questions about one moment need only the days on which
something happened to a cylinder, so trips are first reduced to one row per
cylinder and day.  A cylinder that a third of all orders name is then still no
more than the days of its history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasket.functions.dates import as_date, date_key
from gasket.operators.asof import nearest
from gasket.operators.lookup import bounded, growing
from gasket.session import reliable_checkpoint


def trips(order_lines: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each order line with its order's branch and customer, and its delivery's driver and dates.

    Lines without an order or a delivery record drop out.
    """
    return (order_lines.select("orderid", "serialno")
            .join(orders.select("orderid", "branchid", "customerid", "logisticsid"), "orderid")
            .join(deliveries.select("logisticsid", "driverid", "deliverydate", "pickupdate"), "logisticsid"))


# ------------------------------------------------------------ last delivery

def trace_complaints(items: DataFrame, order_lines: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each complaint with the delivery that last brought its cylinder out.

    The latest delivery on or before the complaint's date counts, the highest
    order id among several on one day.  Complaints without one keep NULLs;
    items without a date (made by a resolution alone) are left out.  Serial
    numbers match exactly.
    """
    complaints = items.where(F.col("Date").isNotNull()).select(
        "SerialNo", "ComplaintID", F.to_date("Date").alias("day"))
    named = complaints.select(F.col("SerialNo").alias("serialno")).distinct()
    delivered = trips(order_lines.join(named, "serialno", "left_semi"), orders, deliveries).where("deliverydate is not null")
    last = F.max(F.struct("orderid", "customerid", "branchid", "driverid", "pickupdate")).alias("trip")
    days = delivered.groupBy(F.col("serialno").alias("SerialNo"), F.col("deliverydate").alias("day")).agg(last)
    found = nearest(complaints, days, ["SerialNo"], "day").where("event is not null")
    trip = F.col("event.trip")
    returned = F.when(F.col("event").isNotNull(), F.coalesce(trip["pickupdate"] <= F.col("day"), F.lit(False)))
    return complaints.join(found, ["SerialNo", "day"], "left").select(
        "SerialNo", "ComplaintID", *[trip[c].alias(c) for c in ("orderid", "customerid", "branchid", "driverid")],
        F.col("event.day").alias("deliverydate"), F.date_diff("day", F.col("event.day")).alias("days_since_delivery"),
        returned.alias("returned"))


def locate_recalled(items: DataFrame, order_lines: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Where each cylinder is that a complaint marks for replacement, by its last delivery.

    It is with the customer until that delivery's pickup, then at the branch;
    ``unknown`` without any delivery.  ``pending_orders`` are still to be
    delivered.  Serial numbers match exactly.  Each cylinder's orders are
    reduced to one row before the shuffle.
    """
    recalled = items.where(F.col("IsReplaced") & (F.col("SerialNo") != "")).groupBy(F.col("SerialNo").alias("serialno")).agg(
        F.count(F.lit(1)).alias("complaints"))
    named = order_lines.select("orderid", "serialno").join(recalled.select("serialno"), "serialno", "left_semi").distinct()
    moves = (named.join(orders.select("orderid", "customerid", "branchid", "logisticsid"), "orderid")
             .join(deliveries.select("logisticsid", "deliverydate", "pickupdate"), "logisticsid", "left"))
    trip = F.struct("deliverydate", "orderid", "customerid", "branchid", "pickupdate")
    delivered = F.col("deliverydate").isNotNull()
    last = moves.groupBy("serialno").agg(F.max(F.when(delivered, trip)).alias("last"), F.count_if(~delivered).alias("pending"))
    location = (F.when(F.col("last").isNull(), "unknown").when(F.col("last.pickupdate").isNull(), "customer").otherwise("branch"))
    return recalled.join(last, "serialno", "left").select(
        "serialno", "complaints", location.alias("location"), "last.orderid", "last.customerid", "last.branchid",
        "last.deliverydate", F.coalesce("pending", F.lit(0).cast("bigint")).alias("pending_orders"))


# ------------------------------------------------------------ next delivery

def stock_turnover(branches: DataFrame, order_lines: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per branch: pickups, those delivered again, and the mean days until then.

    A pickup's next delivery is the earliest one on or after the pickup date,
    by any branch, on another order.  An order is delivered on one day only,
    so where that day has no other order, the next delivery day does.
    """
    moves = reliable_checkpoint(trips(order_lines, orders, deliveries).select(
        "serialno", "orderid", "branchid", "deliverydate", "pickupdate"))
    days = (moves.where("deliverydate is not null").groupBy("serialno", F.col("deliverydate").alias("day"))
            .agg(F.min("orderid").alias("first"), F.max("orderid").alias("last")))
    days = days.withColumn("following", F.lead("day").over(Window.partitionBy("serialno").orderBy("day")))
    pickups = moves.where("pickupdate is not null").select("serialno", "orderid", "branchid", F.col("pickupdate").alias("day"))
    found = nearest(pickups, days, ["serialno"], "day", later=True)
    alone = (F.col("event.first") == F.col("orderid")) & (F.col("event.last") == F.col("orderid"))
    again = F.when(alone, F.col("event.following")).otherwise(F.col("event.day"))
    waits = pickups.join(found, ["serialno", "day"]).select("branchid", F.date_diff(again, "day").alias("days"))
    per_branch = waits.groupBy("branchid").agg(F.count(F.lit(1)).alias("pickups"), F.count("days").alias("redelivered"),
                                               F.avg("days").alias("mean_days"))
    zero = F.lit(0).cast("bigint")
    return branches.select("branchid", "branchname").join(per_branch, "branchid", "left").select(
        "branchid", "branchname", F.coalesce("pickups", zero).alias("pickups"),
        F.coalesce("redelivered", zero).alias("redelivered"), "mean_days")


# ------------------------------------------------------------- cylinders out

def open_orders(moves: DataFrame) -> DataFrame:
    """On how many orders each cylinder is out at the end of a day.

    One row per cylinder and day with a delivery or a pickup: ``serialno``,
    ``day``, ``open``.  A cylinder is out from its delivery until the day
    before its pickup; a pickup on or before the delivery day means never.
    """
    lasting = F.coalesce(F.col("pickupdate") > F.col("deliverydate"), F.lit(True))
    steps = F.array(F.struct(F.col("deliverydate").alias("day"), F.when(lasting, 1).otherwise(0).alias("step")),
                    F.struct(F.when(lasting, F.col("pickupdate")).alias("day"), F.lit(-1).alias("step")))
    daily = (moves.where("deliverydate is not null").select("serialno", F.inline(steps)).where("day is not null")
             .groupBy("serialno", "day").agg(F.sum("step").alias("step")))
    so_far = Window.partitionBy("serialno").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("serialno", "day", F.sum("step").over(so_far).alias("open"))


def out_daily(cylinders: DataFrame, order_lines: DataFrame, orders: DataFrame, deliveries: DataFrame,
              first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Cylinders out with customers at the end of each day, per product and cylinder type.

    Every day from ``first`` to ``last`` and every pair of product and type
    in ``cylinders`` has a row.  A cylinder out on several orders counts once.
    Only the days on which a cylinder leaves or comes back are joined and
    summed, not the days in between.
    """
    first, last = F.lit(as_date(first)), F.lit(as_date(last))
    out = (F.col("open") > 0).cast("int")
    before = F.coalesce(F.lag(out).over(Window.partitionBy("serialno").orderBy("day")), F.lit(0))
    turns = (open_orders(trips(order_lines, orders, deliveries)).withColumn("turn", out - before)
             .where((F.col("turn") != 0) & (F.col("day") <= last)))
    pair = ["productid", "cylindertypeid"]
    changes = (turns.join(growing(cylinders.select("serialno", *pair)), "serialno")
               .groupBy(*pair, F.greatest("day", first).alias("day")).agg(F.sum("turn").alias("turn")))
    grid = cylinders.select(*pair).distinct().withColumn("day", F.explode(F.sequence(first, last)))
    so_far = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(F.coalesce("turn", F.lit(0))).over(so_far).cast("bigint")
    return grid.join(changes, [*pair, "day"], "left").select(date_key("day").alias("dateid"), *pair, total.alias("outquantity"))


# -------------------------------------------------------------------- audit

def audit(orders: DataFrame, order_lines: DataFrame, deliveries: DataFrame, cylinders: DataFrame, accounts: DataFrame,
          branches: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """Stored orders and lines that contradict each other or the master tables.

    One row per broken rule and record: ``rule``, ``orderid`` and, for rules
    on lines, ``serialno``.  A NULL date breaks no rule unless the rule is
    about its absence.
    """
    def known(df: DataFrame, key: str) -> DataFrame:
        return df.select(key, F.lit(True).alias(f"has_{key}"))

    dates = deliveries.select("logisticsid", "deliverydate", "pickupdate", F.lit(True).alias("has_logisticsid"))
    delivered, picked_up = F.col("deliverydate"), F.col("pickupdate")

    heads = (orders.select("orderid", "orderdate", "customerid", "branchid", "paymentid", "logisticsid")
             .join(order_lines.select("orderid").distinct().withColumn("has_lines", F.lit(True)), "orderid", "left")
             .join(growing(known(accounts, "customerid")), "customerid", "left")
             .join(bounded(known(branches, "branchid")), "branchid", "left")
             .join(bounded(known(payment_methods, "paymentid")), "paymentid", "left")
             .join(dates, "logisticsid", "left"))
    on_orders = {
        "no_lines": F.col("has_lines").isNull(),
        "unknown_customer": F.col("has_customerid").isNull(),
        "unknown_branch": F.col("has_branchid").isNull(),
        "unknown_payment": F.col("has_paymentid").isNull(),
        "unknown_delivery": F.col("has_logisticsid").isNull(),
        "delivered_before_order": delivered < F.col("orderdate"),
        "picked_up_before_delivery": picked_up < delivered,
        "picked_up_undelivered": picked_up.isNotNull() & delivered.isNull(),
    }

    lines = (order_lines.select("orderid", "serialno")
             .join(orders.select("orderid", "logisticsid", F.lit(True).alias("has_order")), "orderid", "left")
             .dropDuplicates(["orderid", "serialno"])
             .join(dates, "logisticsid", "left").join(growing(known(cylinders, "serialno")), "serialno", "left"))
    lines = reliable_checkpoint(lines.select("orderid", "serialno", "deliverydate", "pickupdate", "has_order", "has_serialno"))
    counted = open_orders(lines).withColumnRenamed("day", "deliverydate")
    own = F.coalesce(picked_up > delivered, delivered.isNotNull()).cast("int")
    on_lines = {
        "unknown_order": F.col("has_order").isNull(),
        "unknown_cylinder": F.col("has_serialno").isNull(),
        "delivered_while_out": F.col("open") > own,
    }

    def broken(df: DataFrame, rules: dict, serial) -> DataFrame:
        names = F.array_compact(F.array(*[F.when(fails, F.lit(rule)) for rule, fails in rules.items()]))
        return df.select(F.explode(names).alias("rule"), "orderid", serial.alias("serialno"))

    return broken(heads, on_orders, F.lit(None).cast("string")).unionByName(
        broken(lines.join(counted, ["serialno", "deliverydate"], "left"), on_lines, F.col("serialno"))).distinct()
