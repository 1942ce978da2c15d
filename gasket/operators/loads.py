"""Keyed loads of the customer, order and logistics feeds into the store.

Each load is a pure function from the current table and a batch of parsed
feed files to the next table (plus the rows it added).  File order is the
ascending file name, the order the object store lists the files in.  Loading
the same batch again adds nothing, because new rows are those whose natural
key is not yet stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gasket.functions.dates import strict_date
from gasket.functions.text import price_decimal
from gasket.operators.keyed import assign_ids, pick
from gasket.operators.lookup import growing
from gasket.operators.resolve import resolve_customers, resolve_logistics, resolve_orders

FILE_ORDER = ["file_name", "object_key"]

CUSTOMER_COLUMNS = ["customerid", "customername", "customertype", "customeraddress", "areaid",
                    "contactnumber", "customerstatus", "salespersonid"]
ORDER_COLUMNS = ["orderid", "branchid", "customerid", "documentreferencenumber", "orderdate",
                 "logisticsid", "paymentid"]
ORDER_KEY = ["branchid", "customerid", "documentreferencenumber", "orderdate", "paymentid"]
DELIVERY_COLUMNS = ["logisticsid", "driverid", "deliverydate", "pickupdate"]


def _max_id(df: DataFrame, column: str) -> int:
    """The largest stored id (0 for an empty table); one scalar to the driver."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per entry of each order file's price map: serial, price text and price.

    An empty or absent map gives no rows; a price that is not plain digits
    with at most two decimals gives a NULL price.
    """
    entries = orders.where(~F.col("corrupt")).select("object_key", F.explode("prices").alias("serialno", "price_text"))
    return entries.withColumn("price", price_decimal("price_text"))


# ------------------------------------------------------------------ customers

def load_customers(accounts: DataFrame, batch: DataFrame, areas: DataFrame,
                   salespeople: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Register customers with a new name as ``Active``.

    ``batch`` is the checked customer feed.  Returns the next customer table,
    the added rows, and every file with its ``outcome`` and ``reason``.
    The first file per name wins; stored customers never change.
    """
    resolved = resolve_customers(batch, areas, salespeople)
    reason = (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
              .when(F.col("areaid").isNull(), F.lit("unknown area"))
              .when(F.col("salespersonid").isNull(), F.lit("unknown salesperson")))
    resolved = resolved.withColumn("reason", reason)
    candidates = resolved.where(F.col("reason").isNull())
    first = pick(candidates.select("CustomerName", "file_name", "object_key", "CustomerType",
                                   "CustomerAddress", "areaid", "ContactNumber", "salespersonid"),
                 ["CustomerName"], FILE_ORDER, keep="first")
    known = accounts.select(F.col("customername").alias("CustomerName"))
    fresh = first.join(known, "CustomerName", "left_anti")
    numbered = assign_ids(fresh, FILE_ORDER, _max_id(accounts, "customerid") + 1, "customerid")
    added = numbered.select("customerid", F.col("CustomerName").alias("customername"),
                            F.col("CustomerType").alias("customertype"),
                            F.col("CustomerAddress").alias("customeraddress"), "areaid",
                            F.col("ContactNumber").alias("contactnumber"),
                            F.lit("Active").alias("customerstatus"), "salespersonid")
    nxt = accounts.select(*CUSTOMER_COLUMNS).unionByName(added)
    outcomes = _outcomes(resolved, numbered.select("object_key"))
    return nxt, added, outcomes


def _outcomes(resolved: DataFrame, loaded_keys: DataFrame) -> DataFrame:
    loaded = loaded_keys.select("object_key", F.lit(True).alias("_loaded"))
    out = resolved.select("object_key", "reason").join(loaded, "object_key", "left")
    outcome = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
               .when(F.col("_loaded"), F.lit("loaded")).otherwise(F.lit("skipped")))
    return out.select("object_key", outcome.alias("outcome"),
                      F.coalesce(F.col("reason"), F.when(~F.coalesce(F.col("_loaded"), F.lit(False)),
                                                         F.lit("already stored"))).alias("reason"))


# ------------------------------------------------------------------ documents

def load_documents(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """Document numbers first seen in order files, with the first file's type.

    Every parsed order file counts, even one rejected later.  ``orders`` is
    the stored order table; its numbers are already known.
    """
    docs = batch.where(~F.col("corrupt") & (F.length("DocumentReferenceNumber") > 0)).select(
        "file_name", "object_key", F.col("DocumentReferenceNumber").alias("documentreferencenumber"),
        F.col("DocumentReferenceType").alias("documentreferencetype"))
    first = pick(docs, ["documentreferencenumber"], FILE_ORDER, keep="first")
    known = orders.select("documentreferencenumber")
    return (first.join(known, "documentreferencenumber", "left_anti")
            .select("documentreferencenumber", "documentreferencetype"))


# --------------------------------------------------------------------- orders

def load_orders(orders: DataFrame, batch: DataFrame, branches: DataFrame, accounts: DataFrame,
                payment_methods: DataFrame, cylinders: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert orders that are new on branch, customer, document, date and payment.

    An order is accepted or rejected whole: a failed check, an unresolved
    name or any unknown serial rejects it.  New orders get consecutive order
    and logistics ids above the stored maxima, in file order.  Returns the
    next order table, the new orders (with ``object_key``) and the outcomes.
    """
    resolved = resolve_orders(batch, branches, accounts, payment_methods)
    serials = (batch.where(~F.col("corrupt")).select("object_key", F.explode(F.map_keys("prices")).alias("serialno")))
    unknown = (serials.join(growing(cylinders.select("serialno")), "serialno", "left_anti")
               .select("object_key").distinct().withColumn("_unknown_serial", F.lit(True)))
    resolved = resolved.join(unknown, "object_key", "left")
    reason = (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
              .when(F.col("branchid").isNull(), F.lit("unknown branch"))
              .when(F.col("customerid").isNull(), F.lit("unknown customer"))
              .when(F.col("paymentid").isNull(), F.lit("unknown payment type"))
              .when(F.col("_unknown_serial"), F.lit("unknown serial")))
    resolved = resolved.withColumn("reason", reason).withColumn("orderdate", strict_date("OrderDate"))
    candidates = resolved.where(F.col("reason").isNull()).select(
        "object_key", "file_name", "branchid", "customerid",
        F.col("DocumentReferenceNumber").alias("documentreferencenumber"), "orderdate", "paymentid")
    first = pick(candidates, ORDER_KEY, FILE_ORDER, keep="first")
    fresh = first.join(orders.select(*ORDER_KEY), ORDER_KEY, "left_anti")
    ranked = assign_ids(fresh, FILE_ORDER, 0, "_rank")
    max_order, max_trip = (n or 0 for n in orders.agg(F.max("orderid"), F.max("logisticsid")).first())
    new = ranked.select((F.col("_rank") + max_order + 1).alias("orderid"), "branchid", "customerid",
                        "documentreferencenumber", "orderdate",
                        (F.col("_rank") + max_trip + 1).alias("logisticsid"), "paymentid", "object_key")
    nxt = orders.select(*ORDER_COLUMNS).unionByName(new.select(*ORDER_COLUMNS))
    outcomes = _outcomes(resolved, new.select("object_key"))
    return nxt, new, outcomes


def load_children(new_orders: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order lines and empty delivery rows of newly inserted orders only."""
    lines = (order_lines(batch).join(new_orders.select("object_key", "orderid"), "object_key")
             .select("orderid", "serialno", "price"))
    trips = new_orders.select("logisticsid", F.lit(None).cast(T.LongType()).alias("driverid"),
                              F.lit(None).cast(T.DateType()).alias("deliverydate"),
                              F.lit(None).cast(T.DateType()).alias("pickupdate"))
    return lines, trips


# ------------------------------------------------------------------ logistics

def logistics_updates(batch: DataFrame, drivers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The last usable file per logistics id, and every file with its ``reason`` if it can't be used."""
    resolved = resolve_logistics(batch, drivers)
    reason = (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
              .when(F.col("driverid").isNull(), F.lit("unknown driver")))
    resolved = resolved.withColumn("reason", reason)
    usable = resolved.where(F.col("reason").isNull()).select(
        "logisticsid", "file_name", "object_key", "driverid", "deliverydate", "pickupdate")
    return pick(usable, ["logisticsid"], FILE_ORDER, keep="last"), resolved


def update_logistics(deliveries: DataFrame, batch: DataFrame, drivers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrite driver, delivery and pickup dates by logistics id.

    Per id the last usable file wins, and its values replace the stored ones
    even where they are NULL (an empty pickup date clears a stored one).
    Files naming an unknown id change nothing.  Returns the next deliveries
    table and each file's outcome.
    """
    last, resolved = logistics_updates(batch, drivers)
    upd = last.select("logisticsid", F.lit(True).alias("_hit"), F.col("driverid").alias("_driverid"),
                      F.col("deliverydate").alias("_deliverydate"), F.col("pickupdate").alias("_pickupdate"))
    joined = deliveries.select(*DELIVERY_COLUMNS).join(upd, "logisticsid", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    nxt = joined.select("logisticsid", *[F.when(hit, F.col("_" + c)).otherwise(F.col(c)).alias(c)
                                         for c in DELIVERY_COLUMNS[1:]])
    known = deliveries.select("logisticsid").withColumn("_known", F.lit(True))
    fate = (resolved.select("object_key", "logisticsid", "reason").join(known, "logisticsid", "left")
            .join(last.select("object_key", F.lit(True).alias("_last")), "object_key", "left"))
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.col("_known").isNull(), F.lit("unknown logistics id"))
              .when(F.col("_last").isNull(), F.lit("replaced by a later file")))
    outcome = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
               .when(F.col("_known") & F.col("_last"), F.lit("loaded")).otherwise(F.lit("skipped")))
    return nxt, fate.select("object_key", outcome.alias("outcome"), reason.alias("reason"))


def changed_deliveries(deliveries: DataFrame, batch: DataFrame, drivers: DataFrame) -> DataFrame:
    """Ids of the stored deliveries to which the batch gives other values."""
    last, _ = logistics_updates(batch, drivers)
    values = DELIVERY_COLUMNS[1:]
    stored = deliveries.select("logisticsid", F.struct(*values).alias("_stored"))
    return (last.join(stored, "logisticsid").where(~F.struct(*values).eqNullSafe(F.col("_stored"))).select("logisticsid"))
