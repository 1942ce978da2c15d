"""Order forms that name master data in other case or with stray spaces, mended so that they can load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasket.operators.validate import reject_reason

CLASH = "two prices for one cylinder"


def folded(value: Column | str) -> Column:
    """Text in lower case without white space around it."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def only_matches(wanted: DataFrame, master: DataFrame, column: str) -> DataFrame:
    """``value, meant``: the master row that each wanted ``value`` can only mean.

    That is the one whose ``column`` equals it without regard to case and
    surrounding white space.  Values that no row or several rows fit are left
    out.  Only master rows that fit a wanted value are counted.
    """
    values = wanted.select("value").distinct().withColumn("_folded", folded("value"))
    fits = master.select(folded(column).alias("_folded"), F.col(column).alias("meant")).join(values, "_folded", "left_semi")
    single = fits.groupBy("_folded").agg(F.min("meant").alias("meant"), F.count(F.lit(1)).alias("rows")).where("rows = 1")
    return values.join(single, "_folded").select("value", "meant")


def mend_orders(rejected: DataFrame, branches: DataFrame, accounts: DataFrame, payment_methods: DataFrame,
                cylinders: DataFrame) -> DataFrame:
    """Order files with the names and serial numbers that they can only mean, checked anew.

    Nothing else is mended.  Two prices that end up on one cylinder reject the
    file, since one of them must be wrong.
    """
    out = rejected.drop("reject_reason")
    for field, master, column in (("BranchName", branches, "branchname"), ("OrderName", accounts, "customername"),
                                  ("PaymentType", payment_methods, "paymenttype")):
        found = only_matches(out.select(F.col(field).alias("value")), master, column).withColumnRenamed("value", field)
        out = out.join(found, field, "left").withColumn(field, F.coalesce("meant", field)).drop("meant")
    entries = out.select("object_key", F.explode("prices").alias("value", "price"))
    meant = entries.join(only_matches(entries, cylinders, "serialno"), "value", "left").select(
        "object_key", F.coalesce("meant", "value").alias("serial"), "price")
    mended = meant.groupBy("object_key", "serial").agg(F.max("price").alias("price"), F.count(F.lit(1)).alias("prices")).groupBy(
        "object_key").agg(F.map_from_entries(F.collect_list(F.struct("serial", "price"))).alias("_prices"),
                          (F.max("prices") > 1).alias("_clash"))
    out = out.join(mended, "object_key", "left").withColumn("prices", F.coalesce("_prices", "prices"))
    reason = F.when(F.col("_clash"), F.lit(CLASH)).otherwise(reject_reason("Orders"))
    return out.withColumn("reject_reason", reason).drop("_prices", "_clash")
