"""Ready-made runs over a store folder, each a function of ``(spark, store_dir)``.

These are the day-to-day questions and job steps of the business, wired to
the store's tables.  Each returns a lazy DataFrame.  Runs that depend on a
date take ``as_of`` (default :data:`CLOSE_DATE`); runs that look up one
complaint take the serial and id to look up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasket import store as st
from gasket.operators import analytics, custody, exports, planning, sales, warehouse
from gasket.store import Store

# Default run date: the 15th of January 2026, whose monthly close covers
# December 2025 and whose inventory snapshot is dated 20260115.
CLOSE_DATE = dt.date(2026, 1, 15)


def _table(spark: SparkSession, name: str, out_root: str | None):
    """A versioned table ``name`` under ``out_root`` (default: a fresh folder
    in the session's checkpoint folder)."""
    from gasket.session import scratch_dir
    from gasket.sources.tables import VersionedTable
    root = out_root or scratch_dir(spark, "store")
    return VersionedTable(spark, f"{root.rstrip('/')}/{name}"), root


def _replace(spark: SparkSession, name: str, df: DataFrame, out_root: str | None) -> DataFrame:
    """Publish ``df`` as the next whole version of a table; return it as published."""
    table, _ = _table(spark, name, out_root)
    table.write(df)
    return table.read()


def _append(spark: SparkSession, name: str, rows: DataFrame, base: str | None,
            out_root: str | None) -> DataFrame:
    """Append ``rows`` to a table (starting from ``base``); return the rows as written."""
    table, _ = _table(spark, name, out_root)
    version = table.append(rows, [base] if base else None)
    return spark.read.parquet(table.path(version))


def _write_outcomes(df: DataFrame, path: str) -> None:
    """Each file's outcome (loaded, skipped, rejected) and reason, by outcome."""
    df.write.mode("overwrite").partitionBy("outcome").parquet(path)


# ---------------------------------------------------------------- warehouse

def fact_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    """Sales fact over all history."""
    s = Store(spark, store_dir)
    return warehouse.fact_sales(s.table(st.ORDERS), s.table(st.BRANCHES), s.table(st.ORDER_LINES),
                                s.table(st.CYLINDERS))


def fact_inventory(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE, publish: bool = True,
                   out_root: str | None = None) -> DataFrame:
    """Inventory snapshot of the stored cylinder statuses, dated ``as_of``,
    appended to the inventory fact table when ``publish``."""
    snapshot = warehouse.fact_inventory(Store(spark, store_dir).table(st.CYLINDERS), as_of)
    if not publish:
        return snapshot
    return _append(spark, "inventoryfacttable", snapshot, None, out_root).select(*warehouse.INVENTORY_COLUMNS)


def fact_logistics(spark: SparkSession, store_dir: str) -> DataFrame:
    """Logistics fact over all history."""
    s = Store(spark, store_dir)
    return warehouse.fact_logistics(s.table(st.ORDERS), s.table(st.ORDER_LINES), s.table(st.CYLINDERS),
                                    s.table(st.DELIVERIES), s.table(st.BRANCHES))


def _dimension(spark: SparkSession, name: str, df: DataFrame, publish: bool, out_root: str | None) -> DataFrame:
    """A rebuilt dimension, published as the next whole version when ``publish``
    (readers keep seeing the previous version until then)."""
    return _replace(spark, name, df, out_root) if publish else df


def dim_customer(spark: SparkSession, store_dir: str, publish: bool = True, out_root: str | None = None) -> DataFrame:
    s = Store(spark, store_dir)
    return _dimension(spark, "customerdimension",
                      warehouse.dim_customer(s.table(st.ACCOUNTS), s.table(st.SALESPEOPLE)), publish, out_root)


def dim_branch(spark: SparkSession, store_dir: str, publish: bool = True, out_root: str | None = None) -> DataFrame:
    return _dimension(spark, "branchdimension", warehouse.dim_branch(Store(spark, store_dir).table(st.BRANCHES)),
                      publish, out_root)


def dim_product(spark: SparkSession, store_dir: str, publish: bool = True, out_root: str | None = None) -> DataFrame:
    return _dimension(spark, "productdimension", warehouse.dim_product(Store(spark, store_dir).table(st.PRODUCTS)),
                      publish, out_root)


def dim_area(spark: SparkSession, store_dir: str, publish: bool = True, out_root: str | None = None) -> DataFrame:
    return _dimension(spark, "areadimension", warehouse.dim_area(Store(spark, store_dir).table(st.AREAS)),
                      publish, out_root)


def dim_payment(spark: SparkSession, store_dir: str, publish: bool = True, out_root: str | None = None) -> DataFrame:
    return _dimension(spark, "paymentdimension",
                      warehouse.dim_payment(Store(spark, store_dir).table(st.PAYMENT_METHODS)), publish, out_root)


def dim_driver(spark: SparkSession, store_dir: str, publish: bool = True, out_root: str | None = None) -> DataFrame:
    return _dimension(spark, "driverdimension", warehouse.dim_driver(Store(spark, store_dir).table(st.DRIVERS)),
                      publish, out_root)


def dim_cylindertype(spark: SparkSession, store_dir: str, publish: bool = True,
                     out_root: str | None = None) -> DataFrame:
    """Cylinder types: id, name and volume."""
    return _dimension(spark, "cylindertypedimension",
                      warehouse.dim_cylindertype(Store(spark, store_dir).table(st.CYLINDER_TYPES)), publish, out_root)


def dim_date(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE, publish: bool = True,
             out_root: str | None = None) -> DataFrame:
    """The calendar: every day from the first to the last order date or ``as_of``."""
    return _dimension(spark, "datedimension", warehouse.calendar(Store(spark, store_dir).table(st.ORDERS), as_of), publish, out_root)


def cylinder_status(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """Every cylinder's serial number and recomputed status, written as the
    next version of the cylinder table."""
    s = Store(spark, store_dir)
    cyl = warehouse.cylinder_status(s.table(st.CYLINDERS), s.table(st.ORDER_LINES), s.table(st.ORDERS),
                                    s.table(st.DELIVERIES))
    return _replace(spark, st.CYLINDERS, cyl, out_root).select("serialno", "cylinderstatus")


# ------------------------------------------------------------------ extracts

def _month_orders(spark: SparkSession, store_dir: str, as_of) -> DataFrame:
    """Orders of the month before ``as_of``: a date range pushed to the Parquet scan."""
    return exports.in_previous_month(Store(spark, store_dir).table(st.ORDERS), "orderdate", as_of)


def gold_sales_month(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    """Last month's sales facts, computed from last month's orders only."""
    s = Store(spark, store_dir)
    fact = warehouse.fact_sales(_month_orders(spark, store_dir, as_of), s.table(st.BRANCHES),
                                s.table(st.ORDER_LINES), s.table(st.CYLINDERS))
    return exports.fact_month(fact, as_of)


def gold_inventory_month(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    """Last month's rows of the snapshot taken on ``as_of`` (none in a normal run,
    since the snapshot is dated in the current month)."""
    return exports.fact_month(fact_inventory(spark, store_dir, as_of, publish=False), as_of)


def gold_logistics_month(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    """Last month's logistics facts, computed from last month's orders only."""
    s = Store(spark, store_dir)
    fact = warehouse.fact_logistics(_month_orders(spark, store_dir, as_of), s.table(st.ORDER_LINES),
                                    s.table(st.CYLINDERS), s.table(st.DELIVERIES), s.table(st.BRANCHES))
    return exports.fact_month(fact, as_of)


def work_customer_order(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    s = Store(spark, store_dir)
    return exports.work_customer_order(s.table(st.ORDERS), s.table(st.ORDER_LINES), s.table(st.BRANCHES),
                                       s.table(st.ACCOUNTS), s.table(st.AREAS), s.table(st.CYLINDERS),
                                       s.table(st.PRODUCTS), as_of)


def work_logistics(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    s = Store(spark, store_dir)
    return exports.work_logistics(s.table(st.DELIVERIES), s.table(st.DRIVERS), as_of)


# ------------------------------------------------------------------ analysis

def sales_product_join(spark: SparkSession, store_dir: str) -> DataFrame:
    return analytics.sales_with_product(fact_sales(spark, store_dir), Store(spark, store_dir).table(st.PRODUCTS))


def avg_revenue_by_type(spark: SparkSession, store_dir: str) -> DataFrame:
    return analytics.mean_by(sales_product_join(spark, store_dir), "producttype", "revenue")


def avg_revenue_by_category(spark: SparkSession, store_dir: str) -> DataFrame:
    return analytics.mean_by(sales_product_join(spark, store_dir), "productcategory", "revenue")


def revenue_by_date(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    return analytics.revenue_by_date(gold_sales_month(spark, store_dir, as_of))


def preview(spark: SparkSession, store_dir: str) -> DataFrame:
    """The first five sales facts in key order."""
    return analytics.preview(fact_sales(spark, store_dir))


def _month_measures(spark: SparkSession, store_dir: str, as_of) -> list:
    return [(gold_sales_month(spark, store_dir, as_of), ["revenue", "quantity"]),
            (gold_logistics_month(spark, store_dir, as_of), ["deliveryquantity", "pickupquantity"])]


def describe_measures(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    """Summary statistics of last month's measures with exact quartiles."""
    return analytics.describe(_month_measures(spark, store_dir, as_of), exact=True)


def describe_measures_approx(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    """The same statistics with sketch-based quartiles."""
    return analytics.describe(_month_measures(spark, store_dir, as_of), exact=False)


# -------------------------------------------------------------- landing zone

def _listing(spark: SparkSession, store_dir: str) -> DataFrame:
    return Store(spark, store_dir).table(st.LANDING_FILES)


def _checked(spark: SparkSession, store_dir: str, feed: str) -> DataFrame:
    from gasket.operators.validate import checked
    from gasket.sources.landing import feed_files
    return checked(feed_files(_listing(spark, store_dir), [feed]), feed)


def landing_json_scan(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current feed files with their feed, file name and a corrupt flag."""
    from gasket.sources.landing import scan_landing
    return scan_landing(_listing(spark, store_dir))


def validate_submissions(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """Every feed file checked against the form rules: valid and reason.

    Accepted and rejected files are written as two outputs
    (``outcome=accepted`` and ``outcome=rejected``) and read back.
    """
    from gasket.operators.validate import validate, write_routed
    from gasket.session import scratch_dir
    path = f"{(out_root or scratch_dir(spark, 'validation')).rstrip('/')}/submissions"
    write_routed(validate(_listing(spark, store_dir)), path, "reason")
    return spark.read.parquet(path).select("object_key", "feed", "valid", "reason")


def order_lines_explode(spark: SparkSession, store_dir: str) -> DataFrame:
    from gasket.operators.loads import order_lines
    return order_lines(_checked(spark, store_dir, "Orders")).select("object_key", "serialno", "price_text", "price")


def customer_resolve(spark: SparkSession, store_dir: str) -> DataFrame:
    from gasket.operators.resolve import resolve_customers
    s = Store(spark, store_dir)
    files = _checked(spark, store_dir, "Customer").where(~F.col("corrupt"))
    out = resolve_customers(files, s.table(st.AREAS), s.table(st.SALESPEOPLE))
    return out.select("object_key", "areaid", "salespersonid",
                      (F.col("areaid").isNull() | F.col("salespersonid").isNull()).alias("rejected"))


def order_resolve(spark: SparkSession, store_dir: str) -> DataFrame:
    from gasket.operators.resolve import resolve_orders
    s = Store(spark, store_dir)
    files = _checked(spark, store_dir, "Orders").where(~F.col("corrupt"))
    out = resolve_orders(files, s.table(st.BRANCHES), s.table(st.ACCOUNTS), s.table(st.PAYMENT_METHODS))
    resolved = F.col("branchid").isNotNull() & F.col("customerid").isNotNull() & F.col("paymentid").isNotNull()
    return out.select("object_key", "branchid", "customerid", "paymentid", resolved.alias("resolved"))


def logistics_resolve(spark: SparkSession, store_dir: str) -> DataFrame:
    from gasket.operators.resolve import resolve_logistics
    s = Store(spark, store_dir)
    files = _checked(spark, store_dir, "Logistics").where(~F.col("corrupt"))
    return resolve_logistics(files, s.table(st.DRIVERS)).select(
        "object_key", "logisticsid", "driverid", "deliverydate", "pickupdate")


def customer_load(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """The next customer table after loading the customer feed.

    New customers are appended next to the stored table; every file's
    outcome, with the reason of each rejection, is written beside it.
    """
    from gasket.operators.loads import CUSTOMER_COLUMNS, load_customers
    s = Store(spark, store_dir, out_root)
    _, added, outcomes = load_customers(s.table(st.ACCOUNTS), _checked(spark, store_dir, "Customer"),
                                        s.table(st.AREAS), s.table(st.SALESPEOPLE))
    table, root = _table(spark, st.ACCOUNTS, out_root)
    table.append(added, [s.path(st.ACCOUNTS)])
    _write_outcomes(outcomes, f"{root}/customer_outcomes")
    return table.read().select(*CUSTOMER_COLUMNS)


def document_load(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """Document numbers first seen in the order feed, with their type,
    appended to the document table."""
    from gasket.operators.loads import load_documents
    from gasket.plans import jobs
    docs = load_documents(jobs.known_documents(Store(spark, store_dir, out_root)), _checked(spark, store_dir, "Orders"))
    return _append(spark, "documents", docs, None, out_root)


def _order_load(spark: SparkSession, store_dir: str, out_root: str | None):
    from gasket.operators.loads import load_orders
    from gasket.session import reliable_checkpoint
    s = Store(spark, store_dir, out_root)
    batch = reliable_checkpoint(_checked(spark, store_dir, "Orders"))  # parsed once for orders, serials and outcomes
    nxt, new, outcomes = load_orders(s.table(st.ORDERS), batch, s.table(st.BRANCHES), s.table(st.ACCOUNTS),
                                     s.table(st.PAYMENT_METHODS), s.table(st.CYLINDERS))
    return batch, nxt, new, outcomes


def order_load(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """The new orders of the order feed with their order and logistics ids,
    appended to the order table; rejected files are written with a reason."""
    from gasket.operators.loads import ORDER_COLUMNS
    s = Store(spark, store_dir, out_root)
    _, _, new, outcomes = _order_load(spark, store_dir, out_root)
    table, root = _table(spark, st.ORDERS, out_root)
    version = table.append(new.select(*ORDER_COLUMNS), [s.path(st.ORDERS)])
    _write_outcomes(outcomes, f"{root}/order_outcomes")
    return spark.read.parquet(table.path(version))


def order_children_load(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """Order lines of the orders that the order feed adds, appended to the
    line table, with one empty delivery row per new order appended too."""
    from gasket.operators.loads import load_children
    from gasket.session import reliable_checkpoint
    s = Store(spark, store_dir, out_root)
    batch, _, new, _ = _order_load(spark, store_dir, out_root)
    lines, trips = load_children(reliable_checkpoint(new), batch)
    _, root = _table(spark, st.ORDER_LINES, out_root)
    _append(spark, st.DELIVERIES, trips, s.path(st.DELIVERIES), root)
    return _append(spark, st.ORDER_LINES, lines, s.path(st.ORDER_LINES), root)


def logistics_update(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """The next deliveries table after applying the logistics feed, written
    as a new version; rejected files are written with a reason."""
    from gasket.operators.loads import update_logistics
    s = Store(spark, store_dir, out_root)
    nxt, outcomes = update_logistics(s.table(st.DELIVERIES), _checked(spark, store_dir, "Logistics"),
                                     s.table(st.DRIVERS))
    table, root = _table(spark, st.DELIVERIES, out_root)
    table.write(nxt)
    _write_outcomes(outcomes, f"{root}/logistics_outcomes")
    return table.read()


# ---------------------------------------------------------------- complaints

def complaint_normalize(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """Complaint records of the complaint files; files with a bad body or
    timestamp are written to an error output with their reason."""
    from gasket.operators.complaints import normalize_complaints
    from gasket.session import scratch_dir
    rows = normalize_complaints(_checked(spark, store_dir, "CustomerComplaint"))
    errors = f"{(out_root or scratch_dir(spark, 'complaints')).rstrip('/')}/errors"
    rows.where(F.col("reject_reason").isNotNull()).select("object_key", "source_file", "reject_reason") \
        .write.mode("append").parquet(errors)
    return rows.where(F.col("reject_reason").isNull()).select(
        "source_file", "SerialNo", "CustomerName", "Date", "Time", "CustomerContactNumber",
        "ChiefComplaints", "PictureS3Path", "CustomerReviews")


def resolution_normalize(spark: SparkSession, store_dir: str) -> DataFrame:
    from gasket.operators.complaints import normalize_resolutions
    parsed = _checked(spark, store_dir, "CustomerResolution").where(~F.col("corrupt"))
    return normalize_resolutions(parsed).select("source_file", "SerialNo", "ComplaintID", "IsReplaced",
                                                "MaintenanceComments")


def _of_serial(records: DataFrame, serial: str | None) -> DataFrame:
    """One cylinder's records, or all; numbers within a cylinder do not depend on other ones."""
    return records if serial is None else records.where(F.col("SerialNo") == serial)


def _complaints_loaded(spark: SparkSession, store_dir: str, current: DataFrame | None = None, serial: str | None = None):
    from gasket.operators import complaints as cp
    batch = cp.normalize_complaints(_checked(spark, store_dir, "CustomerComplaint"))
    return cp.load_complaints(current or cp.empty_table(spark), _of_serial(batch, serial))


def complaint_load(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """New complaints of the complaint feed, numbered per cylinder after the
    stored ones and appended to the complaint table."""
    table, _ = _table(spark, "complaints", out_root)
    _, added = _complaints_loaded(spark, store_dir, table.read() if table.exists() else None)
    table.append(added)
    return table.read().select("SerialNo", "ComplaintID", "source_file", "CustomerName", "Date", "Time",
                               "ChiefComplaints", "CustomerReviews")


def _complaint_items(spark: SparkSession, store_dir: str, serial: str | None = None):
    from gasket.operators import complaints as cp
    loaded, _ = _complaints_loaded(spark, store_dir, serial=serial)
    res = cp.normalize_resolutions(_checked(spark, store_dir, "CustomerResolution"))
    return cp.apply_resolutions(loaded, _of_serial(res, serial))


def resolution_upsert(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """Per key of either side: the applied resolution and whether it made a stub.

    The updated complaint table is written as a new version; resolution
    files that cannot apply (non-integer id) go to an error output.
    """
    from gasket.operators import complaints as cp
    from gasket.session import reliable_checkpoint
    loaded, _ = _complaints_loaded(spark, store_dir)
    res = cp.normalize_resolutions(_checked(spark, store_dir, "CustomerResolution"))
    items, changes = cp.apply_resolutions(reliable_checkpoint(loaded), res)
    table, root = _table(spark, "complaints", out_root)
    table.write(items)
    res.where(F.col("reject_reason").isNotNull()).select("object_key", "source_file", "reject_reason") \
        .write.mode("append").parquet(f"{root}/errors")
    return changes


def complaint_table(spark: SparkSession, store_dir: str, serial: str | None = None) -> DataFrame:
    """The complaint table built from an empty start: complaints, then resolutions (of one cylinder, if given)."""
    from gasket.operators.complaints import ITEM_COLUMNS
    items, _ = _complaint_items(spark, store_dir, serial)
    return items.select(*ITEM_COLUMNS)


def complaint_scan(spark: SparkSession, store_dir: str) -> DataFrame:
    from gasket.operators.complaints import scan
    return scan(complaint_table(spark, store_dir))


def complaint_find(spark: SparkSession, store_dir: str, serial: str = "KX00-0000000",
                   complaint_id: int = 2) -> DataFrame:
    from gasket.operators.complaints import find
    return find(complaint_table(spark, store_dir, serial), serial, complaint_id)


def complaint_query_item(spark: SparkSession, store_dir: str, serial: str = "KX00-0000000",
                         attributes: tuple = ("Date", "MaintenanceComments")) -> DataFrame:
    from gasket.operators.complaints import query_item
    return query_item(complaint_table(spark, store_dir, serial), serial, list(attributes))


def complaint_tags_explode(spark: SparkSession, store_dir: str) -> DataFrame:
    from gasket.operators.complaints import tags
    return tags(complaint_table(spark, store_dir))


def complaint_tag_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    from gasket.operators.complaints import tag_counts
    return tag_counts(complaint_table(spark, store_dir))


# ------------------------------------------------------------ jobs and files

def job_gold_export(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE, out_root: str | None = None) -> DataFrame:
    """Write last month's three gold CSV extracts; one row per extract written."""
    from gasket.plans import jobs
    from gasket.session import scratch_dir
    root = out_root or scratch_dir(spark, "exports")
    return jobs.export_gold(spark, jobs.store_facts(Store(spark, store_dir), as_of, month_only=True), root, as_of)


def job_work_export(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE, out_root: str | None = None) -> DataFrame:
    """Write last month's two work Parquet extracts; one row per extract written."""
    from gasket.plans import jobs
    from gasket.session import scratch_dir
    root = out_root or scratch_dir(spark, "exports")
    return jobs.export_work(spark, Store(spark, store_dir), root, as_of)


def gold_csv_read(spark: SparkSession, store_dir: str, fact: str = "SALES", month: str = "december",
                  year: int = 2025) -> DataFrame:
    """Publish the gold extracts of ``CLOSE_DATE`` and load one back by name."""
    from gasket.session import scratch_dir
    from gasket.sources.extracts import read_gold
    root = scratch_dir(spark, "exports")
    job_gold_export(spark, store_dir, CLOSE_DATE, root)
    return read_gold(spark, root, fact, month, year)


def work_parquet_read(spark: SparkSession, store_dir: str, table: str = "customer_order",
                      month: str = "DECEMBER", year: int = 2025) -> DataFrame:
    """Publish the work extracts of ``CLOSE_DATE`` and load one back by name."""
    from gasket.session import scratch_dir
    from gasket.sources.extracts import read_work
    root = scratch_dir(spark, "exports")
    job_work_export(spark, store_dir, CLOSE_DATE, root)
    return read_work(spark, root, table, month, year)


def export_manifest(spark: SparkSession, store_dir: str,
                    runs_on: tuple = (dt.date(2025, 12, 15), CLOSE_DATE)) -> DataFrame:
    """Run both monthly exports for each date in ``runs_on``, then list what is published."""
    from gasket.session import scratch_dir
    from gasket.sources.extracts import manifest
    root = scratch_dir(spark, "exports")
    for day in runs_on:
        job_gold_export(spark, store_dir, day, root)
        job_work_export(spark, store_dir, day, root)
    return manifest(spark, root)


def json_export(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    """Last month's sales extract rows as JSON text, written to a folder and returned."""
    from gasket.session import scratch_dir
    from gasket.sources.jsonout import to_json_rows
    path = scratch_dir(spark, "json")
    encoded = to_json_rows(gold_sales_month(spark, store_dir, as_of))
    encoded.write.mode("overwrite").text(path)
    return spark.read.text(path).select(F.col("value").alias("json"))


def job_warehouse_build(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Refresh the dimensions and publish the facts; one row per table."""
    from gasket.plans import jobs
    from gasket.session import scratch_dir
    root = warehouse_dir or scratch_dir(spark, "warehouse")
    return jobs.build_warehouse(spark, Store(spark, store_dir), root, as_of)


def warehouse_census(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    """Build the warehouse, register its tables and report their columns and sizes."""
    from gasket.plans import catalog, jobs
    from gasket.session import scratch_dir
    root = scratch_dir(spark, "warehouse")
    jobs.build_warehouse(spark, Store(spark, store_dir), root, as_of)
    return catalog.census(jobs.warehouse_tables(spark, root))


# Revenue per product type and category over the sales fact: the question
# analysts ask the query service most.
SAMPLE_SQL = """
select p.producttype, p.productcategory, count(*) as factrows, sum(s.quantity) as quantity,
       sum(s.revenue) as revenue
from salesfacttable s join productdimension p on s.productid = p.productid
group by p.producttype, p.productcategory
order by revenue desc, p.producttype
"""


def star_schema(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> dict[str, DataFrame]:
    """The star schema computed lazily from the store (no warehouse folder needed)."""
    from gasket.plans import jobs
    s = Store(spark, store_dir)
    facts = jobs.store_facts(s, as_of)
    return {
        "customerdimension": dim_customer(spark, store_dir, publish=False),
        "branchdimension": dim_branch(spark, store_dir, publish=False),
        "productdimension": dim_product(spark, store_dir, publish=False),
        "areadimension": dim_area(spark, store_dir, publish=False),
        "cylindertypedimension": dim_cylindertype(spark, store_dir, publish=False),
        "paymentdimension": dim_payment(spark, store_dir, publish=False),
        "driverdimension": dim_driver(spark, store_dir, publish=False),
        "datedimension": dim_date(spark, store_dir, as_of, publish=False),
        "salesfacttable": facts["sales"], "inventoryfacttable": facts["inventory"],
        "logisticsfacttable": facts["logistics"],
    }


def sql_query(spark: SparkSession, store_dir: str, text: str = SAMPLE_SQL) -> DataFrame:
    """Run read-only SQL over the star schema views of the store."""
    from gasket.plans import catalog
    catalog.register(star_schema(spark, store_dir))
    return catalog.query(spark, text)


def job_complaint_load(spark: SparkSession, store_dir: str, table_root: str | None = None) -> DataFrame:
    """Load the complaint and resolution feeds into a complaint table and return it."""
    from gasket.operators.complaints import ITEM_COLUMNS
    from gasket.plans import jobs
    from gasket.session import scratch_dir
    root = table_root or scratch_dir(spark, "complaints")
    return jobs.load_complaint_feeds(spark, _listing(spark, store_dir), root).select(*ITEM_COLUMNS)


def job_operational_load(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the customer, order and logistics feeds into next versions of the store."""
    from gasket.plans import jobs
    from gasket.session import scratch_dir
    root = out_root or scratch_dir(spark, "store")
    return jobs.load_operational(spark, Store(spark, store_dir), _listing(spark, store_dir), root)


def job_daily_refresh(spark: SparkSession, store_dir: str, as_of=dt.date(2026, 1, 31), out_root: str | None = None) -> DataFrame:
    """Load the landing files and bring the warehouse up to date; each fact's rows and control total per day."""
    from gasket.plans import jobs
    from gasket.session import scratch_dir
    root = (out_root or scratch_dir(spark, "daily")).rstrip("/")
    return jobs.refresh_daily(spark, Store(spark, store_dir), _listing(spark, store_dir), f"{root}/store",
                              f"{root}/warehouse", as_of)


# -------------------------------------------------------------- price model

def price_training_set(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    from gasket.operators.model import training_set
    return training_set(work_customer_order(spark, store_dir, as_of))


def price_one_hot(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    from gasket.operators.model import encode
    return encode(price_training_set(spark, store_dir, as_of))


def price_split(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    from gasket.operators.model import split
    return split(price_training_set(spark, store_dir, as_of)).select("orderid", "serialno", "side")


def _forest(spark: SparkSession, store_dir: str, as_of):
    from gasket.operators.model import encode, fit, split
    from gasket.session import reliable_checkpoint
    rows = reliable_checkpoint(split(encode(price_training_set(spark, store_dir, as_of))))
    train = rows.where(F.col("side") == "train")
    return fit(train), rows


def price_forest_fit(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    """Fit the forest on the training side; one row describing it."""
    from gasket.operators.model import describe_forest
    model, rows = _forest(spark, store_dir, as_of)
    return describe_forest(spark, model, rows.where(F.col("side") == "train").count())


def price_forest_predict(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    """Predicted beside true price for each held-out row."""
    from gasket.operators.model import predict
    model, rows = _forest(spark, store_dir, as_of)
    return predict(model, rows.where(F.col("side") == "test"))


def price_forest_score(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    """Held-out row count and R²."""
    from gasket.operators.model import predict, score
    model, rows = _forest(spark, store_dir, as_of)
    return score(predict(model, rows.where(F.col("side") == "test")))


# ---------------------------------------------------------- further reports

def branch_monthly_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    """Lines and revenue per branch and month over all history."""
    return analytics.branch_monthly_sales(fact_sales(spark, store_dir), Store(spark, store_dir).table(st.BRANCHES))


def driver_turnaround(spark: SparkSession, store_dir: str) -> DataFrame:
    """Deliveries, returns, deliveries not yet picked up and mean days out per driver and month."""
    s = Store(spark, store_dir)
    return analytics.driver_turnaround(s.table(st.DELIVERIES), s.table(st.DRIVERS))


def complaint_rate_by_product(spark: SparkSession, store_dir: str) -> DataFrame:
    """Complaints per thousand cylinders of each product."""
    from gasket.operators.complaints import complaint_rate_by_product as rate
    s = Store(spark, store_dir)
    return rate(complaint_table(spark, store_dir), s.table(st.CYLINDERS), s.table(st.PRODUCTS))


def overdue_cylinders(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE, days: int = 30) -> DataFrame:
    """Cylinders out with each customer for ``days`` days or more, for collection runs."""
    s = Store(spark, store_dir)
    return analytics.overdue_cylinders(s.table(st.ORDER_LINES), s.table(st.ORDERS), s.table(st.DELIVERIES),
                                       s.table(st.ACCOUNTS), as_of, days)


# ------------------------------------------------- cylinders, audit, planning

def complaint_delivery_trace(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each complaint with the order, branch and driver that last brought the cylinder out, for safety follow-up."""
    s = Store(spark, store_dir)
    return custody.trace_complaints(complaint_table(spark, store_dir), s.table(st.ORDER_LINES), s.table(st.ORDERS),
                                    s.table(st.DELIVERIES))


def branch_stock_turnover(spark: SparkSession, store_dir: str) -> DataFrame:
    """Days that cylinders wait between pickup and next delivery, per branch, to size branch stock."""
    s = Store(spark, store_dir)
    return custody.stock_turnover(s.table(st.BRANCHES), s.table(st.ORDER_LINES), s.table(st.ORDERS), s.table(st.DELIVERIES))


def cylinders_out_daily(spark: SparkSession, store_dir: str, first=dt.date(2022, 1, 1), last=dt.date(2025, 12, 31)) -> DataFrame:
    """Cylinders out with customers on each day, for the years before inventory snapshots began."""
    s = Store(spark, store_dir)
    return custody.out_daily(s.table(st.CYLINDERS), s.table(st.ORDER_LINES), s.table(st.ORDERS), s.table(st.DELIVERIES), first, last)


def operational_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored orders and lines that facts would silently drop or miscount, with the rule that each breaks."""
    s = Store(spark, store_dir)
    return custody.audit(*map(s.table, (st.ORDERS, st.ORDER_LINES, st.DELIVERIES, st.CYLINDERS, st.ACCOUNTS, st.BRANCHES,
                                        st.PAYMENT_METHODS)))


def branch_demand_forecast(spark: SparkSession, store_dir: str, month=dt.date(2025, 12, 1)) -> DataFrame:
    """Expected order lines per branch and product in ``month``, beside what was sold."""
    s = Store(spark, store_dir)
    demand = planning.monthly_demand(s.table(st.ORDER_LINES), s.table(st.ORDERS), s.table(st.CYLINDERS))
    return planning.forecast_demand(demand, s.table(st.BRANCHES), s.table(st.PRODUCTS), month)


def refill_due(spark: SparkSession, store_dir: str, as_of=CLOSE_DATE) -> DataFrame:
    """Active customers who have gone longer than usual without ordering, for salespeople to call."""
    s = Store(spark, store_dir)
    return planning.refill_due(s.table(st.ACCOUNTS), s.table(st.ORDERS), as_of)


def order_lead_time(spark: SparkSession, store_dir: str) -> DataFrame:
    """Days that customers wait from order to delivery, per branch and month."""
    s = Store(spark, store_dir)
    return sales.order_lead_time(s.table(st.ORDERS), s.table(st.DELIVERIES))


def price_deviations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Order lines priced more than a tenth off what their product usually cost that month: typing errors or discounts."""
    s = Store(spark, store_dir)
    return sales.price_deviations(s.table(st.ORDER_LINES), s.table(st.ORDERS), s.table(st.CYLINDERS))


def customer_abc(spark: SparkSession, store_dir: str, year: int = 2025) -> DataFrame:
    """Customers ranked by a year's revenue, to see which few carry most of the sales."""
    s = Store(spark, store_dir)
    return sales.customer_abc(*map(s.table, (st.ORDERS, st.BRANCHES, st.ORDER_LINES, st.CYLINDERS)), year)


def area_revenue_growth(spark: SparkSession, store_dir: str, year: int = 2025) -> DataFrame:
    """Revenue by region, province and city where customers live, with growth on the year before."""
    s = Store(spark, store_dir)
    return sales.area_revenue_growth(*map(s.table, (st.ORDERS, st.BRANCHES, st.ORDER_LINES, st.CYLINDERS, st.ACCOUNTS,
                                                    st.AREAS)), year)


def job_cylinder_recall(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the landing files, then find where every cylinder marked for replacement is now, to withdraw it."""
    from gasket.session import scratch_dir
    root = (out_root or scratch_dir(spark, "recall")).rstrip("/")
    items = job_complaint_load(spark, store_dir, f"{root}/complaints")
    job_operational_load(spark, store_dir, f"{root}/store")
    s = Store(spark, store_dir, f"{root}/store")
    return custody.locate_recalled(items, s.table(st.ORDER_LINES), s.table(st.ORDERS), s.table(st.DELIVERIES))


def job_order_recovery(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the order forms that fail only because a name or serial number is in other case or has stray spaces."""
    from gasket.plans import jobs
    from gasket.session import scratch_dir
    return jobs.recover_orders(spark, Store(spark, store_dir), _listing(spark, store_dir), out_root or scratch_dir(spark, "store"))


def job_customer_erasure(spark: SparkSession, store_dir: str, out_root: str | None = None) -> DataFrame:
    """Erase the personal data of inactive customers from landing files, customers and complaints; their sales still count."""
    from gasket.plans import jobs
    from gasket.session import scratch_dir
    root = (out_root or scratch_dir(spark, "erasure")).rstrip("/")
    job_complaint_load(spark, store_dir, f"{root}/complaints")
    s = Store(spark, store_dir, f"{root}/store")
    inactive = s.table(st.ACCOUNTS).where("customerstatus = 'Inactive'")
    return jobs.erase_customers(spark, s, inactive, f"{root}/store", f"{root}/complaints")
