"""The landing zone: web-form submissions, one JSON object per file.

A landing *listing* is a DataFrame of ``object_key``, ``last_modified`` and
``body``: either an object-store inventory table, or files read from a folder
with :func:`read_landing_dir`.  Feed files are the objects lying directly in
one of the five feed folders; subfolders (``Processed/``, ``Error/``,
``images/``) are never part of a feed.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gasket.sources.files import empty_files, relocate
from gasket.sources.tables import path_exists

# Feed name -> folder (relative to the landing root) that the web forms write.
FEEDS = {
    "Customer": "sensitive/Customer",
    "Orders": "landing/Orders",
    "Logistics": "landing/Logistics",
    "CustomerComplaint": "landing/CustomerComplaint",
    "CustomerResolution": "landing/CustomerResolution",
}


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Explicit schemas of the five feeds.  Every leaf is read as text: a JSON
# number keeps its text, and ``Prices`` keeps its raw JSON so that a price map
# of the wrong type cannot void the rest of the record.
FEED_SCHEMAS = {
    "Customer": _strings("CustomerName", "CustomerType", "CustomerAddress", "AreaRegion",
                         "AreaProvince", "AreaCity", "AreaBarangay", "ContactNumber",
                         "SalesPersonName"),
    "Orders": _strings("BranchName", "OrderName", "DocumentReferenceType",
                       "DocumentReferenceNumber", "OrderDate", "PaymentType", "Prices"),
    "Logistics": _strings("LogisticsID", "DriverName", "DeliveryDate", "PickUpDate"),
    "CustomerComplaint": _strings("CustomerComplaintName", "ComplaintSerialNo",
                                  "CustomerComplaintContactNumber", "ChiefComplaint",
                                  "ComplaintDetails", "ComplaintDateTime", "picture"),
    "CustomerResolution": _strings("ComplaintID", "SerialNo", "ForReplacement", "ResComment"),
}

PRICE_MAP = T.MapType(T.StringType(), T.StringType())

LISTING_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def feed_of(key: Column) -> Column:
    """The feed a key belongs to, or NULL when it is not directly in a feed folder."""
    expr = None
    for feed, folder in FEEDS.items():
        hit = key.startswith(folder + "/") & ~F.substr(key, F.lit(len(folder) + 2)).contains("/")
        expr = F.when(hit, F.lit(feed)) if expr is None else expr.when(hit, F.lit(feed))
    return expr


def file_name(key: Column) -> Column:
    """The text after the last ``/`` of an object key, as written."""
    return F.substring_index(key, "/", -1)


def feed_files(listing: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """Current files of the feeds: one row per object key.

    Exact repeats of a listing row count once; when a key was written again,
    the row with the latest ``last_modified`` wins (the body breaks a tie so
    the choice is repeatable).  Adds ``feed`` and ``file_name``.
    """
    # A plain prefix test reaches the scan; the exact rule follows.
    prefixes = [F.col("object_key").startswith(FEEDS[f] + "/") for f in feeds or FEEDS]
    listing = listing.where(reduce(or_, prefixes))
    keyed = listing.select("object_key", "last_modified", "body",
                           feed_of(F.col("object_key")).alias("feed"))
    keyed = keyed.where(F.col("feed").isNotNull())
    if feeds:
        keyed = keyed.where(F.col("feed").isin(list(feeds)))
    latest = (keyed.groupBy("object_key", "feed")
              .agg(F.max(F.struct("last_modified", "body")).alias("w")))
    return latest.select("object_key", "feed", file_name(F.col("object_key")).alias("file_name"),
                         F.col("w.last_modified").alias("last_modified"),
                         F.col("w.body").alias("body"))


def clean_body(body: Column) -> Column:
    """The body without a leading byte-order mark and surrounding white space."""
    return F.regexp_replace(body, r"^[\x{FEFF}\s]+|\s+$", "")


def is_corrupt(body: Column) -> Column:
    """True unless the body is one well-formed JSON object.

    The JSON reader stops after the first complete value, so the text is
    also parsed wrapped in ``[...]``: trailing text or a second object then
    fails, or yields more than one element.
    """
    text = clean_body(body)
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return (body.isNull() | F.json_object_keys(text).isNull()
            | ~text.startswith("{") | ~text.endswith("}")
            | ~F.coalesce(F.size(wrapped) == 1, F.lit(False)))


def parse_feed(files: DataFrame, feed: str | None = None) -> DataFrame:
    """Parse one feed's bodies with its schema, or those of all feeds in one pass.

    Keeps ``object_key``, ``file_name``, ``last_modified``, adds ``corrupt``
    and one column per schema field (NULL when the body is corrupt).  Order
    files also get ``prices``, the price object as a map, NULL unless
    ``Prices`` is an object.  Without ``feed``, the column ``feed`` stays and
    the fields of all feeds stand side by side: no two feeds share a name.
    """
    rows = files.where(F.col("feed") == feed) if feed and "feed" in files.columns else files
    kept = ["object_key", "file_name", "last_modified", *([] if feed else ["feed"])]
    schema = T.StructType([f for name in ([feed] if feed else FEEDS) for f in FEED_SCHEMAS[name].fields])
    corrupt = is_corrupt(F.col("body"))
    parsed = F.from_json(clean_body(F.col("body")), schema)
    out = rows.select(*kept, corrupt.alias("corrupt"), F.when(~corrupt, parsed).alias("j"))
    out = out.select(*kept, "corrupt", *[F.col("j." + f.name).alias(f.name) for f in schema.fields])
    if feed in (None, "Orders"):
        out = out.withColumn(
            "prices",
            F.when(F.json_object_keys(F.col("Prices")).isNotNull(),
                   price_map(F.from_json(F.col("Prices"), PRICE_MAP))))
    return out


def price_map(prices: Column) -> Column:
    """Prices by serial: the last one where a serial repeats, and plain digits.

    The JSON reader gives a large number such as ``12345678.5`` as
    ``1.23456785E7``; it is written out again so that it counts as a price.
    """
    entries = F.reverse(F.map_entries(prices))
    serials = F.transform(entries, lambda e: e["key"])
    last = F.reverse(F.filter(entries, lambda e, i: F.array_position(serials, e["key"]) == i + 1))
    digits = lambda v: F.regexp_replace(v.cast("decimal(38,10)").cast("string"), r"\.?0+\z", "")
    return F.map_from_entries(F.transform(last, lambda e: F.struct(
        e["key"], F.when(e["value"].rlike(r"^-?\d\.\d+E\d{1,2}\z"), digits(e["value"])).otherwise(e["value"]))))


def scan_landing(listing: DataFrame) -> DataFrame:
    """One row per feed file: key, feed, file name, last modified and a corrupt flag."""
    files = feed_files(listing)
    return files.select("object_key", "feed", "file_name", "last_modified",
                        is_corrupt(F.col("body")).alias("corrupt"))


def read_landing_dir(spark: SparkSession, root: str, feeds: list[str] | None = None) -> DataFrame:
    """A listing of the feed files found under a landing folder.

    Each file is read whole as one text value; only files lying directly in a
    feed folder are read.  A feed without a folder is an error, since a wrong
    path would otherwise look like a quiet day; name the ``feeds`` that exist.
    ``object_key`` is the path relative to ``root``.
    """
    from gasket.session import scratch_dir
    root, copies = root.rstrip("/"), scratch_dir(spark, "renamed")
    frames = []
    for feed in feeds or list(FEEDS):
        folder = f"{root}/{FEEDS[feed]}"
        if not path_exists(spark, folder):
            raise FileNotFoundError(f"no folder for the {feed} feed: {folder}")
        folders = [folder]
        if copy_hidden(spark, folder, f"{copies}/{feed}"):
            folders.append(f"{copies}/{feed}")
        frames.append(spark.read.option("wholetext", True).text(folders).select(*listing_columns(FEEDS[feed])))
        frames.append(empty_submissions(spark, root, feed))
    return reduce(DataFrame.unionByName, frames)


def empty_submissions(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Listing rows of a feed's empty files, which Spark's readers leave out; a failed upload must not go unseen."""
    folder = FEEDS[feed]
    found = [(f"{folder}/{name}", written, "") for name, written in empty_files(f"{root.rstrip('/')}/{folder}")]
    return spark.createDataFrame(found, LISTING_SCHEMA)


# Name of a copy that readers see: the original's time of writing in milliseconds, then its name.
RENAMED = r"^renamed-(\d+)-(?=[_.])"


def copy_hidden(spark: SparkSession, folder: str, target: str) -> bool:
    """Copy the files ``_*.json`` and ``.*.json`` of a feed folder to ``target``, under names that Spark reads.

    Spark's readers skip such names, but a form whose first field starts with
    a space is saved as ``_...json``.  :func:`listing_columns` gives each copy
    the key and time of its original.  Files copied before are left alone.
    Returns whether ``target`` exists, that is, holds copies.
    """
    context = spark.sparkContext
    path, conf = context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
    hidden = path(folder).getFileSystem(conf).globStatus(path(folder, "[_.]*.json")) or []
    pairs = [(s.getPath().getName(), f"renamed-{s.getModificationTime()}-{s.getPath().getName()}") for s in hidden if s.isFile()]
    if pairs:
        relocate(spark.createDataFrame(pairs, "source string, target string"), folder, target, copy=True).foreach(lambda row: None)
    return path_exists(spark, target)


def listing_columns(folder: str) -> list[Column]:
    """``object_key``, ``last_modified`` and ``body`` of files that are read whole as text."""
    path = F.col("_metadata.file_path")
    original = F.regexp_extract(F.substring_index(path, "/", -1), RENAMED, 1)
    written = F.when(original != "", F.timestamp_millis(original.try_cast("long"))).otherwise(
        F.col("_metadata.file_modification_time"))
    return [object_key_from_path(path, folder), written.alias("last_modified"), F.col("value").alias("body")]


def object_key_from_path(path: Column, folder: str) -> Column:
    """``<folder>/<decoded file name>`` from a file URI."""
    name = F.url_decode(F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B")))
    return F.concat(F.lit(folder + "/"), F.regexp_replace(name, RENAMED, "")).alias("object_key")
