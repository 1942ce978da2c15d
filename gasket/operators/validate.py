"""Data-quality checks of form submissions, and routing into accepted/rejected.

The rules are the web forms' own: required fields, allowed values and date,
integer and price formats.  No master data is consulted here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasket.functions.dates import minute_timestamp, strict_date
from gasket.functions.text import INTEGER_PATTERN, is_price_text, non_empty
from gasket.sources.landing import FEEDS, feed_files, parse_feed

# Allowed values of the enumerated form fields (case-sensitive).
CUSTOMER_TYPES = ["Direct Customer", "Dealer"]
PAYMENT_TYPES = ["Cash", "GCash", "Credit Card", "Debit Card"]
DOCUMENT_TYPES = ["DeliveryReceipt", "SalesInvoice"]
REPLACEMENT_ANSWERS = ["Yes", "No"]

REQUIRED = {
    "Customer": ["CustomerName", "CustomerType", "CustomerAddress", "AreaRegion", "AreaProvince",
                 "AreaCity", "AreaBarangay", "ContactNumber", "SalesPersonName"],
    "Orders": ["BranchName", "OrderName", "DocumentReferenceType", "DocumentReferenceNumber",
               "OrderDate", "PaymentType"],
    "Logistics": ["LogisticsID", "DriverName", "DeliveryDate"],
    "CustomerComplaint": ["CustomerComplaintName", "ComplaintSerialNo", "CustomerComplaintContactNumber",
                          "ComplaintDetails", "ComplaintDateTime", "picture"],
    "CustomerResolution": ["ComplaintID", "SerialNo", "ForReplacement", "ResComment"],
}


def _checks(feed: str) -> list[tuple[Column, str]]:
    """(failure condition, message) pairs for one feed, beyond parsing."""
    c = F.col
    checks = [(~non_empty(c(f)), f"missing {f}") for f in REQUIRED[feed]]

    def allowed(field, values):
        return (non_empty(c(field)) & ~c(field).isin(values), f"{field} not allowed")

    def date_ok(field):
        return (non_empty(c(field)) & strict_date(c(field)).isNull(), f"{field} not a yyyy-MM-dd date")

    def integer_ok(field):
        return (non_empty(c(field)) & ~c(field).rlike(INTEGER_PATTERN), f"{field} not an integer")

    if feed == "Customer":
        checks.append(allowed("CustomerType", CUSTOMER_TYPES))
    elif feed == "Orders":
        checks += [allowed("PaymentType", PAYMENT_TYPES), allowed("DocumentReferenceType", DOCUMENT_TYPES),
                   date_ok("OrderDate"), (c("prices").isNull(), "Prices not an object"),
                   (~F.coalesce(F.forall(F.map_values(c("prices")), lambda v: F.coalesce(is_price_text(v), F.lit(False))),
                                F.lit(True)), "bad price")]
    elif feed == "Logistics":
        checks += [integer_ok("LogisticsID"), date_ok("DeliveryDate"), date_ok("PickUpDate")]
    elif feed == "CustomerComplaint":
        checks.append((non_empty(c("ComplaintDateTime")) & minute_timestamp(c("ComplaintDateTime")).isNull(),
                       "ComplaintDateTime not yyyy-MM-dd'T'HH:mm"))
    elif feed == "CustomerResolution":
        checks += [integer_ok("ComplaintID"), allowed("ForReplacement", REPLACEMENT_ANSWERS)]
    return checks


def reject_reason(feed: str) -> Column:
    """NULL for a valid record, else the failed checks joined by ``'; '``."""
    corrupt = F.col("corrupt")
    fails = [F.when(cond, F.lit(msg)) for cond, msg in _checks(feed)]
    joined = F.concat_ws("; ", *fails)
    return F.when(corrupt, F.lit("not a JSON object")).otherwise(F.nullif(joined, F.lit("")))


def checked(files: DataFrame, feed: str) -> DataFrame:
    """One feed parsed, with ``reject_reason`` (NULL when valid)."""
    return parse_feed(files, feed).withColumn("reject_reason", reject_reason(feed))


def validate(listing: DataFrame) -> DataFrame:
    """Every feed file with ``valid`` and ``reason``, in one pass over the listing."""
    reason = F.coalesce(*[F.when(F.col("feed") == feed, reject_reason(feed)) for feed in FEEDS])
    return parse_feed(feed_files(listing)).select("object_key", "feed", reason.alias("reason")).select(
        "object_key", "feed", F.col("reason").isNull().alias("valid"), "reason")


def route(df: DataFrame, reason: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Split records into accepted (no reason) and rejected (with a reason)."""
    return df.where(F.col(reason).isNull()), df.where(F.col(reason).isNotNull())


def write_routed(df: DataFrame, path: str, reason: str = "reject_reason") -> None:
    """Write accepted and rejected records side by side under ``outcome=``."""
    outcome = F.when(F.col(reason).isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    df.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
