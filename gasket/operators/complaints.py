"""The keyed complaint table: complaints numbered per cylinder, resolutions by key.

An item is keyed by ``(SerialNo, ComplaintID)``.  Complaints are numbered
1, 2, ... per serial number in file order, continuing above the largest id
already stored for that serial.  Resolutions set ``IsReplaced`` and
``MaintenanceComments``; the last file per key wins, whatever order files
arrive in, and a key with no complaint becomes a stub item.  ``source_file`` records which complaint file
an item came from, so replaying a file adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gasket.functions.dates import minute_timestamp
from gasket.functions.text import integer_text, is_yes, tag_set
from gasket.operators.keyed import number_within, pick
from gasket.sources.tables import VersionedTable

KEY = ["SerialNo", "ComplaintID"]
ITEM_COLUMNS = ["SerialNo", "ComplaintID", "CustomerName", "Date", "Time", "CustomerContactNumber",
                "ChiefComplaints", "PictureS3Path", "CustomerReviews", "IsReplaced", "MaintenanceComments"]
COMPLAINT_SCHEMA = T.StructType([
    T.StructField("SerialNo", T.StringType()), T.StructField("ComplaintID", T.LongType()),
    T.StructField("CustomerName", T.StringType()), T.StructField("Date", T.StringType()),
    T.StructField("Time", T.StringType()), T.StructField("CustomerContactNumber", T.StringType()),
    T.StructField("ChiefComplaints", T.ArrayType(T.StringType())),
    T.StructField("PictureS3Path", T.StringType()), T.StructField("CustomerReviews", T.StringType()),
    T.StructField("IsReplaced", T.BooleanType()), T.StructField("MaintenanceComments", T.StringType()),
    T.StructField("source_file", T.StringType()),
])
TABLE_COLUMNS = [f.name for f in COMPLAINT_SCHEMA.fields]


def empty_table(spark) -> DataFrame:
    return spark.createDataFrame([], COMPLAINT_SCHEMA)


def complaint_reason() -> F.Column:
    """Why a complaint file cannot be loaded: not JSON, or a bad timestamp."""
    return (F.when(F.col("corrupt"), F.lit("not a JSON object"))
            .when(minute_timestamp("ComplaintDateTime").isNull(),
                  F.lit("ComplaintDateTime not yyyy-MM-dd'T'HH:mm")))


def normalize_complaints(parsed: DataFrame) -> DataFrame:
    """Complaint records from parsed complaint files, with ``reject_reason``.

    The timestamp splits into ``Date`` (``yyyy-MM-dd``) and ``Time``
    (``HH:mm:00``); the tags become a distinct sorted set.
    """
    ts = minute_timestamp("ComplaintDateTime")
    return parsed.select(
        F.col("file_name").alias("source_file"), "object_key",
        F.col("ComplaintSerialNo").alias("SerialNo"),
        F.col("CustomerComplaintName").alias("CustomerName"),
        F.date_format(ts, "yyyy-MM-dd").alias("Date"), F.date_format(ts, "HH:mm:00").alias("Time"),
        F.col("CustomerComplaintContactNumber").alias("CustomerContactNumber"),
        tag_set("ChiefComplaint").alias("ChiefComplaints"),
        F.col("picture").alias("PictureS3Path"), F.col("ComplaintDetails").alias("CustomerReviews"),
        complaint_reason().alias("reject_reason"))


def normalize_resolutions(parsed: DataFrame) -> DataFrame:
    """Typed resolution records; a non-integer ``ComplaintID`` is a rejection."""
    cid = integer_text("ComplaintID")
    reason = (F.when(F.col("corrupt"), F.lit("not a JSON object"))
              .when(cid.isNull(), F.lit("ComplaintID not an integer")))
    return parsed.select(F.col("file_name").alias("source_file"), "object_key", "SerialNo",
                         cid.alias("ComplaintID"), is_yes("ForReplacement").alias("IsReplaced"),
                         F.col("ResComment").alias("MaintenanceComments"), "last_modified", reason.alias("reject_reason"))


def load_complaints(current: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append accepted complaints numbered per serial; returns (next table, added rows).

    Files already stored (same ``source_file``) are skipped, so a replayed
    batch changes nothing.  Identical complaints from two files are two items.
    """
    accepted = batch.where(F.col("reject_reason").isNull())
    stored_files = current.select("source_file").where(F.col("source_file").isNotNull())
    fresh = accepted.join(stored_files, "source_file", "left_anti")
    offsets = current.groupBy("SerialNo").agg(F.max("ComplaintID").alias("offset"))
    numbered = number_within(fresh, ["SerialNo"], ["source_file"], "ComplaintID", offsets=offsets)
    added = numbered.select(
        "SerialNo", "ComplaintID", "CustomerName", "Date", "Time", "CustomerContactNumber",
        "ChiefComplaints", "PictureS3Path", "CustomerReviews",
        F.lit(None).cast("boolean").alias("IsReplaced"), F.lit(None).cast("string").alias("MaintenanceComments"),
        "source_file")
    return current.select(*TABLE_COLUMNS).unionByName(added), added


def apply_resolutions(current: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set ``IsReplaced`` and ``MaintenanceComments`` by key; returns (next table, changes).

    The last accepted file per key wins.  A key with no item becomes a stub
    with every other field NULL.  ``changes`` has one row per key of either
    side with ``stub`` (no complaint had the key) and NULL resolution fields
    where none applied.
    """
    accepted = batch.where(F.col("reject_reason").isNull())
    order = [c for c in ("source_file", "last_modified") if c in batch.columns]  # a file may have been written again
    last = pick(accepted.select(*KEY, *order, "IsReplaced", "MaintenanceComments"), KEY, order, keep="last")
    res = last.select(F.col("SerialNo").alias("_r_serial"), F.col("ComplaintID").alias("_r_id"),
                      F.lit(True).alias("_r_hit"), F.col("IsReplaced").alias("_r_replaced"),
                      F.col("MaintenanceComments").alias("_r_comments"))
    cur = current.select(*TABLE_COLUMNS).withColumn("_c_hit", F.lit(True))
    cond = cur["SerialNo"].eqNullSafe(res["_r_serial"]) & cur["ComplaintID"].eqNullSafe(res["_r_id"])
    joined = cur.join(res, cond, "full_outer")
    hit = F.coalesce(F.col("_r_hit"), F.lit(False))
    cols = []
    for c in TABLE_COLUMNS:
        if c == "SerialNo":
            cols.append(F.when(F.col("_c_hit"), F.col("SerialNo")).otherwise(F.col("_r_serial")).alias(c))
        elif c == "ComplaintID":
            cols.append(F.when(F.col("_c_hit"), F.col("ComplaintID")).otherwise(F.col("_r_id")).alias(c))
        elif c == "IsReplaced":
            cols.append(F.when(hit, F.col("_r_replaced")).otherwise(F.col(c)).alias(c))
        elif c == "MaintenanceComments":
            cols.append(F.when(hit, F.col("_r_comments")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    stub = F.col("_c_hit").isNull()
    # A stored stub counts as no complaint as well.
    stub = stub | (F.col("source_file").isNull() & F.col("CustomerName").isNull() & F.col("Date").isNull())
    out = joined.select(*cols, stub.alias("stub"), hit.alias("_applied"))
    changes = out.select("SerialNo", "ComplaintID",
                         F.when(F.col("_applied"), F.col("IsReplaced")).alias("IsReplaced"),
                         F.when(F.col("_applied"), F.col("MaintenanceComments")).alias("MaintenanceComments"),
                         "stub")
    return out.select(*TABLE_COLUMNS), changes


class ComplaintTable:
    """The stored complaint table: complaints and resolutions, both only ever added to.

    :meth:`items` brings them together on reading, so a new resolution
    rewrites nothing, and one that arrives late takes its place by file name.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._complaints = VersionedTable(spark, f"{root.rstrip('/')}/complaints")
        self._resolutions = VersionedTable(spark, f"{root.rstrip('/')}/resolutions")

    def items(self) -> DataFrame:
        """Every item with the resolution that applies to it."""
        items = self._complaints.read() if self._complaints.exists() else empty_table(self.spark)
        return apply_resolutions(items, self._resolutions.read())[0] if self._resolutions.exists() else items

    def add_complaints(self, batch: DataFrame) -> None:
        """Number and add the accepted complaints of files that are not stored yet."""
        self._complaints.append(load_complaints(self.items(), batch)[1])

    def add_resolutions(self, batch: DataFrame) -> None:
        """Add the accepted resolutions."""
        self._resolutions.append(batch.where("reject_reason is null"))

    def rewrite(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Publish the stored complaints as ``change`` returns them; resolutions stay."""
        if self._complaints.exists():
            self._complaints.write(change(self._complaints.read()))


def find(items: DataFrame, serial: str, complaint_id: int) -> DataFrame:
    """The item with this exact serial number and id, or no row."""
    return items.where((F.col("SerialNo") == F.lit(serial)) & (F.col("ComplaintID") == F.lit(complaint_id)))



def query_item(items: DataFrame, serial: str, attributes: list[str]) -> DataFrame:
    """All items of one cylinder with the chosen attributes, by ascending id.

    Every attribute gives the same shape: ``ComplaintID`` plus the chosen
    columns, NULL where an item lacks the attribute.
    """
    rows = items.where(F.col("SerialNo") == F.lit(serial))
    return rows.select("ComplaintID", *attributes).orderBy("ComplaintID")


def tags(items: DataFrame) -> DataFrame:
    """One row per chief-complaint tag of each item; NULL or empty sets give one NULL tag."""
    return items.select("SerialNo", "ComplaintID", F.explode_outer("ChiefComplaints").alias("tag"),
                        "CustomerName", "Date")


def tag_counts(items: DataFrame) -> DataFrame:
    """Items and distinct cylinders per tag, most frequent first."""
    exploded = items.select("SerialNo", F.explode("ChiefComplaints").alias("tag"))
    counts = exploded.groupBy("tag").agg(F.count(F.lit(1)).alias("complaints"),
                                         F.count_distinct("SerialNo").alias("cylinders"))
    return counts.orderBy(F.col("complaints").desc(), F.col("tag").asc())


def scan(items: DataFrame) -> DataFrame:
    """Every item, resolved or not, with the fixed eleven columns."""
    return items.select(*ITEM_COLUMNS)


def complaint_rate_by_product(items: DataFrame, cylinders: DataFrame, products: DataFrame) -> DataFrame:
    """Complaints per product against the fleet size, worst first.

    Items join cylinders on the exact serial number (stubs and unknown
    serials count nowhere); ``per_thousand`` is complaints per thousand
    cylinders of the product.
    """
    from gasket.operators.lookup import bounded, growing
    complaints = (items.where(F.col("CustomerName").isNotNull() | F.col("Date").isNotNull())
                  .select(F.col("SerialNo").alias("serialno"))
                  .join(growing(cylinders.select("serialno", "productid")), "serialno")
                  .groupBy("productid")
                  .agg(F.count(F.lit(1)).alias("complaints"),
                       F.count_distinct("serialno").alias("complained_cylinders")))
    fleet = cylinders.groupBy("productid").agg(F.count(F.lit(1)).alias("fleet"))
    prod = bounded(products.select("productid", "producttype"))
    out = (fleet.join(complaints, "productid", "left").join(prod, "productid", "left")
           .select("productid", "producttype", F.coalesce("complaints", F.lit(0)).alias("complaints"),
                   F.coalesce("complained_cylinders", F.lit(0)).alias("complained_cylinders"), "fleet"))
    out = out.withColumn("per_thousand", (F.col("complaints") * 1000.0 / F.col("fleet")).cast("double"))
    return out.orderBy(F.col("per_thousand").desc(), F.col("productid"))
