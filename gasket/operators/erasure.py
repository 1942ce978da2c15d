"""Removal of the personal data of customers who have left, while their sales still count.

Web forms name their files after the customer: the name, ``_``, then a date or
a time in digits.  So a customer's files are found by name alone, whether or
not they can be read.  Names are compared in lower case, with white space and
``_`` alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasket.sources.landing import FEEDS, file_name

REPORTED = {"registration_files": "Customer", "order_files": "Orders", "complaint_files": "CustomerComplaint"}
ACCOUNT_DATA = ["customername", "customeraddress", "contactnumber"]
COMPLAINT_DATA = ["CustomerName", "CustomerContactNumber", "PictureS3Path", "CustomerReviews", "source_file"]


def plain(name: Column | str) -> Column:
    return F.btrim(F.regexp_replace(F.lower(name), r"(?U)[\s_]+", "_"), F.lit("_"))


def names_meant(key: Column) -> Column:
    """The plain customer names that a file's key may start with: all but the last parts, which hold digits alone."""
    full = plain(file_name(key))

    def heads(text: Column) -> Column:
        parts = F.split(text, "_")
        ends = F.filter(F.sequence(F.lit(1), F.size(parts)), lambda k: (k < F.size(parts)) & F.forall(
            F.slice(parts, k + 1, F.size(parts)), lambda part: part.rlike(r"^[0-9-]*\z")))
        return F.transform(ends, lambda k: F.array_join(F.slice(parts, 1, k), "_"))

    return F.array_distinct(F.concat(heads(full), heads(F.regexp_replace(full, r"\.[^.]*\z", ""))))


def files_of(listing: DataFrame, accounts: DataFrame, erased: DataFrame) -> DataFrame:
    """``object_key, customerid`` of the files to remove.

    ``erased`` holds the ``customerid`` of the customers who left.  Only
    registrations, orders and complaints are looked at, subfolders included.
    A file that also fits a customer who stays is left alone.
    """
    folder = F.coalesce(*[F.when(F.startswith("object_key", F.lit(f"{FEEDS[f]}/")), True) for f in REPORTED.values()])
    leaving = erased.select("customerid", F.lit(True).alias("leaves")).distinct()
    names = accounts.select("customerid", plain("customername").alias("name")).where("name <> ''").join(leaving, "customerid", "left")
    owners = (listing.where(folder).select("object_key").distinct()
              .select("object_key", F.explode(names_meant(F.col("object_key"))).alias("name")).join(names, "name"))
    return owners.where("leaves").join(owners.where("leaves is null"), "object_key", "left_anti").select("object_key", "customerid")


def erasure_report(files: DataFrame, erased: DataFrame) -> DataFrame:
    """The number of removed files of each kind, for every erased customer."""
    counts = files.groupBy("customerid").agg(*[
        F.count_if(F.startswith("object_key", F.lit(f"{FEEDS[feed]}/"))).alias(name) for name, feed in REPORTED.items()])
    return erased.select("customerid").distinct().join(counts, "customerid", "left").na.fill(0)


def _blank(rows: DataFrame, fields: list[str], hit: Column) -> DataFrame:
    return rows.select(*[F.when(~hit, F.col(c)).alias(c) if c in fields else F.col(c) for c in rows.columns if c != "_hit"])


def erase_accounts(accounts: DataFrame, erased: DataFrame) -> DataFrame:
    """Customers as before, the erased ones without name, address and contact number."""
    marked = accounts.join(erased.select("customerid", F.lit(True).alias("_hit")).distinct(), "customerid", "left")
    return _blank(marked, ACCOUNT_DATA, F.col("_hit").isNotNull()).select(*accounts.columns)


def erase_complaints(items: DataFrame, files: DataFrame, accounts: DataFrame, erased: DataFrame) -> DataFrame:
    """Complaints as before, those of erased customers without anything that tells who complained.

    A complaint is theirs if its file is, or if it bears their name and no
    remaining customer's.
    """
    leaving = erased.select("customerid", F.lit(1).alias("leaves")).distinct()
    names = (accounts.join(leaving, "customerid", "left").groupBy(plain("customername").alias("_name"))
             .agg(F.count_if(F.col("leaves").isNull()).alias("stay")).where("stay = 0 and _name <> ''").select("_name", F.lit(True).alias("_named")))
    theirs = files.select(file_name(F.col("object_key")).alias("source_file"), F.lit(True).alias("_filed")).distinct()
    marked = (items.withColumn("_name", plain("CustomerName")).join(names, "_name", "left").join(theirs, "source_file", "left")
              .withColumn("_hit", F.coalesce("_named", "_filed", F.lit(False))).select(*items.columns, "_hit"))
    return _blank(marked, COMPLAINT_DATA, F.col("_hit"))
