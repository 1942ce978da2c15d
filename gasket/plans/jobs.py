"""The scheduled jobs: operational load, warehouse build, complaint load and
the two monthly exports.  Each reads its inputs, computes the next state as
DataFrames and writes it; none keeps state outside its output folders.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasket import store as st
from gasket.functions.dates import as_date, key_of, month_bounds, previous_month
from gasket.operators import complaints as cp
from gasket.operators import erasure, exports, loads, warehouse
from gasket.operators.recovery import mend_orders
from gasket.operators.resolve import resolve_orders
from gasket.operators.settlement import FEEDS, SettledFiles, records_of, settlement
from gasket.operators.validate import checked
from gasket.session import reliable_checkpoint, scratch_dir
from gasket.sources import extracts
from gasket.sources.landing import FEEDS as FEED_FOLDERS
from gasket.sources.landing import feed_files, file_name, read_landing_dir
from gasket.sources.tables import VersionedTable, path_exists
from gasket.store import Store


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ----------------------------------------------------------- operational load

def known_documents(store: Store) -> DataFrame:
    """Document numbers of the stored orders, and those that earlier loads registered."""
    known = store.table(st.ORDERS).select("documentreferencenumber")
    if not store.updates:
        return known
    earlier = VersionedTable(store.spark, f"{store.updates}/documents")
    return known.union(earlier.read().select("documentreferencenumber")) if earlier.exists() else known


CHANGED_MONTHS = "changed_months"


def note_months(changes: VersionedTable, orders: DataFrame) -> None:
    """Record the months of the given orders as changed, under a load id of their own."""
    months = [r.month for r in orders.select(F.trunc("orderdate", "month").alias("month")).distinct().collect()]
    if months:
        load = uuid.uuid4().hex
        changes.append(changes.spark.createDataFrame([(load, m) for m in months], "load string, month date"))


def load_operational(spark: SparkSession, store: Store, listing: DataFrame, out_root: str) -> DataFrame:
    """Load the customer, order and logistics feeds, then refresh cylinder status.

    Order matters: customers first (so their orders resolve), documents
    before orders (a skipped order still registers its document), orders,
    their lines and empty deliveries, then the logistics updates, then the
    cylinder statuses from the updated tables.  Every table's next version
    and every file's outcome are written under ``out_root``.  Customers,
    documents, orders and order lines only grow, so their versions add a
    folder of new rows next to the stored data instead of rewriting it.
    Tables that an earlier run published there are the ones that this run
    continues, so a repeated batch adds nothing.  The months whose facts the
    load changes are recorded under ``changed_months`` before the change
    itself, so that the warehouse build can't miss one.
    Returns one row per written table with its row count.
    """
    files = reliable_checkpoint(feed_files(listing, ["Customer", "Orders", "Logistics"]))
    out = out_root.rstrip("/")
    store = Store(spark, store.root, out)
    written = []

    def publish(name: str, df: DataFrame) -> DataFrame:
        """Replace a table that changes in place (deliveries, cylinders)."""
        table = VersionedTable(spark, f"{out}/{name}")
        table.write(df)
        result = table.read()
        written.append((name, result.count()))
        return result

    def add(name: str, rows: DataFrame, base: str | None) -> DataFrame:
        """Append new rows to an append-only table; stored rows are not rewritten."""
        table = VersionedTable(spark, f"{out}/{name}")
        table.append(rows, [base] if base else None)
        result = table.read()
        written.append((name, result.count()))
        return result

    cust_batch = checked(files, "Customer")
    _, new_customers, cust_out = loads.load_customers(store.table(st.ACCOUNTS), cust_batch,
                                                      store.table(st.AREAS), store.table(st.SALESPEOPLE))
    customers = add(st.ACCOUNTS, new_customers, store.path(st.ACCOUNTS))

    order_batch = reliable_checkpoint(checked(files, "Orders"))
    add("documents", loads.load_documents(known_documents(store), order_batch), None)
    _, new_orders, order_out = loads.load_orders(
        store.table(st.ORDERS), order_batch, store.table(st.BRANCHES), customers,
        store.table(st.PAYMENT_METHODS), store.table(st.CYLINDERS))
    new_orders = reliable_checkpoint(new_orders)
    changes = VersionedTable(spark, f"{out}/{CHANGED_MONTHS}")
    note_months(changes, new_orders)
    orders = add(st.ORDERS, new_orders.select(*loads.ORDER_COLUMNS), store.path(st.ORDERS))
    lines, trips = loads.load_children(new_orders, order_batch)
    order_lines = add(st.ORDER_LINES, lines, store.path(st.ORDER_LINES))

    deliveries = store.table(st.DELIVERIES).select(*loads.DELIVERY_COLUMNS).unionByName(trips)
    trip_batch, drivers = reliable_checkpoint(checked(files, "Logistics")), store.table(st.DRIVERS)
    note_months(changes, orders.join(loads.changed_deliveries(deliveries, trip_batch, drivers), "logisticsid"))
    deliveries, trip_out = loads.update_logistics(deliveries, trip_batch, drivers)
    deliveries = publish(st.DELIVERIES, deliveries)

    cylinders = warehouse.cylinder_status(store.table(st.CYLINDERS), order_lines, orders, deliveries)
    publish(st.CYLINDERS, cylinders)

    outcomes = (cust_out.withColumn("feed", F.lit("Customer"))
                .unionByName(order_out.withColumn("feed", F.lit("Orders")))
                .unionByName(trip_out.withColumn("feed", F.lit("Logistics"))))
    outcomes.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/outcomes")
    return _summary(spark, written, "table string, row_count bigint")



def recover_orders(spark: SparkSession, store: Store, listing: DataFrame, out_root: str) -> DataFrame:
    """Load the order feed, then the forms that it rejects only for the writing of a name or serial number.

    One row per rejected form that can be read: ``object_key``, ``outcome``
    (``recovered``, ``repeated`` or ``rejected``), ``customerid``, ``branchid``
    and ``order_value``.  Orders, their lines and empty delivery records are
    added to the tables under ``out_root``, with the changed months for the
    next warehouse build.  Each run's outcomes, with reasons, are a version of
    the table ``recovered_orders`` there.  A repeated run recovers nothing.
    """
    out = out_root.rstrip("/")
    store = Store(spark, store.root, out)
    masters = [store.table(name) for name in (st.BRANCHES, st.ACCOUNTS, st.PAYMENT_METHODS, st.CYLINDERS)]
    batch = reliable_checkpoint(checked(feed_files(listing, ["Orders"]), "Orders"))
    _, new, outcomes = loads.load_orders(store.table(st.ORDERS), batch, *masters)
    new = reliable_checkpoint(new)
    rejected = batch.where(~F.col("corrupt")).join(outcomes.where("outcome = 'rejected'"), "object_key", "left_semi")
    mended = reliable_checkpoint(mend_orders(rejected, *masters))
    stored = store.table(st.ORDERS).select(*loads.ORDER_COLUMNS).unionByName(new.select(*loads.ORDER_COLUMNS))
    _, recovered, fates = loads.load_orders(stored, mended, *masters)
    recovered = reliable_checkpoint(recovered)

    fate = F.col("outcome")
    outcome = F.when(fate == "loaded", "recovered").when(fate == "skipped", "repeated").otherwise(fate)
    ids = resolve_orders(mended, *masters[:3]).select("object_key", "customerid", "branchid")
    sums = loads.order_lines(mended).groupBy("object_key").agg(warehouse.exact_money_sum("price").alias("sum"))
    value = F.when(fate == "loaded", F.coalesce("sum", F.lit(0))).cast("decimal(22,2)")
    report = fates.join(ids, "object_key").join(sums, "object_key", "left").select(
        "object_key", outcome.alias("outcome"), "reason", "customerid", "branchid", value.alias("order_value"))
    outcome_table = VersionedTable(spark, f"{out}/recovered_orders")
    outcome_table.write(report)

    added = new.unionByName(recovered)
    lines, trips = (a.unionByName(b) for a, b in zip(loads.load_children(new, batch), loads.load_children(recovered, mended)))
    note_months(VersionedTable(spark, f"{out}/{CHANGED_MONTHS}"), added)
    for name, rows in ((st.ORDERS, added.select(*loads.ORDER_COLUMNS)), (st.ORDER_LINES, lines), (st.DELIVERIES, trips)):
        VersionedTable(spark, f"{out}/{name}").append(rows, [store.path(name)])
    return outcome_table.read().drop("reason")


# ------------------------------------------------------------ warehouse build

def build_warehouse(spark: SparkSession, store: Store, warehouse_dir: str, as_of: dt.date | str | None) -> DataFrame:
    """Refresh the dimensions and bring the three facts up to date.

    Dimensions are rebuilt whole.  Facts lie in one folder per month.  A first
    build computes all of history; a later one, over a store with daily loads,
    computes and replaces only the months that loads have changed since, and
    leaves the other months' files alone.  The inventory snapshot of ``as_of``
    replaces one of the same day, so daily snapshots accumulate.
    Returns one row per table.
    """
    root = warehouse_dir.rstrip("/")
    day = as_date(as_of)
    dims = {
        "customerdimension": warehouse.dim_customer(store.table(st.ACCOUNTS), store.table(st.SALESPEOPLE)),
        "branchdimension": warehouse.dim_branch(store.table(st.BRANCHES)),
        "productdimension": warehouse.dim_product(store.table(st.PRODUCTS)),
        "areadimension": warehouse.dim_area(store.table(st.AREAS)),
        "cylindertypedimension": warehouse.dim_cylindertype(store.table(st.CYLINDER_TYPES)),
        "paymentdimension": warehouse.dim_payment(store.table(st.PAYMENT_METHODS)),
        "driverdimension": warehouse.dim_driver(store.table(st.DRIVERS)),
        "datedimension": warehouse.calendar(store.table(st.ORDERS), day),
    }
    written = []
    for name, df in dims.items():
        table = VersionedTable(spark, f"{root}/{name}")
        table.write(df)
        written.append((name, "dimension", table.read().count()))

    def publish(name: str, fresh: DataFrame, months: list[dt.date] | None, gathered: bool = False) -> None:
        table = VersionedTable(spark, f"{root}/{name}")
        if months is None or months:
            table.replace_parts(fresh.withColumn("month", (F.col("dateid") / 100).cast("int")), "month",
                                None if months is None else [m.year * 100 + m.month for m in months], gathered)
        written.append((name, "fact", table.read().count()))

    built = VersionedTable(spark, f"{root}/loads_built")
    loads_done, months = changes_since(store, built)
    orders = warehouse.in_months(store.table(st.ORDERS), "orderdate", months)
    # Both facts start from the same joins, so these run once; the result is far smaller than what they shuffle.
    joined = scratch_dir(spark, "lines")
    warehouse.lines_with_orders(store.table(st.ORDER_LINES), orders, store.table(st.CYLINDERS), months is None) \
        .drop("orderid").write.option("compression", "zstd").parquet(joined)
    lines = spark.read.parquet(joined)
    branches = store.table(st.BRANCHES)
    publish("salesfacttable", warehouse.sales_of(lines, branches, by_month=True), months, gathered=True)
    publish("logisticsfacttable", warehouse.logistics_of(lines, store.table(st.DELIVERIES), branches, by_month=True), months, gathered=True)
    built.append(spark.createDataFrame([(load,) for load in loads_done], "load string"))

    snapshots = VersionedTable(spark, f"{root}/inventoryfacttable")
    snapshot = warehouse.fact_inventory(store.table(st.CYLINDERS), day)
    if snapshots.exists():  # the month's other days stay
        others = F.col("dateid").between(key_of(day.replace(day=1)), key_of(day.replace(day=1)) + 30) & (F.col("dateid") != key_of(day))
        snapshot = snapshot.unionByName(snapshots.read().where(others))
    publish("inventoryfacttable", snapshot, [day.replace(day=1)] if snapshots.exists() else None)
    return _summary(spark, written, "table string, kind string, row_count bigint")


def changes_since(store: Store, built: VersionedTable) -> tuple[list[str], list[dt.date] | None]:
    """Loads that a warehouse hasn't taken in yet and the months they changed; None for all months.

    Without earlier facts, or over a store without daily loads, everything
    counts as changed.
    """
    changes = VersionedTable(store.spark, f"{store.updates}/{CHANGED_MONTHS}") if store.updates else None
    if changes is None:
        return [], None
    rows = changes.read() if changes.exists() else store.spark.createDataFrame([], "load string, month date")
    if built.exists():
        rows = rows.join(built.read(), "load", "left_anti")
    found = rows.distinct().collect()  # a few months for each daily load
    return sorted({r.load for r in found}), sorted({r.month for r in found}) if built.exists() else None


def refresh_daily(spark: SparkSession, store: Store, listing: DataFrame, out_root: str, warehouse_dir: str,
                  as_of: dt.date | str | None) -> DataFrame:
    """The daily run: load the landing files, then bring the warehouse up to date with them.

    Both steps start from what the last run wrote, so repeating a day adds
    nothing and rewrites no month.  Returns each fact's rows and control total
    per day: revenue, available cylinders, or delivered lines.
    """
    load_operational(spark, store, listing, out_root)
    build_warehouse(spark, Store(spark, store.root, out_root), warehouse_dir, as_of)
    facts = warehouse_facts(spark, warehouse_dir)
    totals = [("sales", "revenue"), ("inventory", "availablequantity"), ("logistics", "deliveryquantity")]
    return reduce(DataFrame.unionByName, [
        facts[fact].groupBy(F.lit(fact).alias("fact"), "dateid").agg(
            F.count(F.lit(1)).alias("fact_rows"), F.sum(measure).cast("decimal(32,2)").alias("control_total"))
        for fact, measure in totals])


def warehouse_tables(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The published warehouse tables (latest versions), without partition columns."""
    from gasket.plans.catalog import DIMENSIONS, FACTS
    out = {}
    for name in DIMENSIONS + FACTS:
        table = VersionedTable(spark, f"{warehouse_dir.rstrip('/')}/{name}")
        if table.exists():
            df = table.read()
            out[name] = df.drop("month") if name in FACTS else df
    return out


def warehouse_facts(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The published facts by the names that exports use."""
    tables = warehouse_tables(spark, warehouse_dir)
    return {fact: tables[f"{fact}facttable"] for fact in ("sales", "inventory", "logistics")}


# ------------------------------------------------------------- complaint load

def load_complaint_feeds(spark: SparkSession, listing: DataFrame, table_root: str) -> DataFrame:
    """Load complaint files, then resolution files, into the complaint table.

    Every file of both feeds is recorded under ``consumed`` by key and time of
    writing and read once only, so a rerun adds no item and no error.  Files
    that fail are written with their reason under ``errors``; where each file
    belongs now (``Processed/`` or ``Error/``) is recorded under ``settled``.
    Returns the table.
    """
    consumed = VersionedTable(spark, f"{table_root.rstrip('/')}/consumed")
    files = feed_files(listing, ["CustomerComplaint", "CustomerResolution"])
    if consumed.exists():
        files = files.join(consumed.read(), ["object_key", "last_modified"], "left_anti")
    files = reliable_checkpoint(files)
    items = _add_complaint_records(spark, cp.normalize_complaints(checked(files, "CustomerComplaint")),
                                   cp.normalize_resolutions(checked(files, "CustomerResolution")), table_root)
    consumed.append(files.select("object_key", "last_modified"))
    return items


def _add_complaint_records(spark: SparkSession, complaints: DataFrame, resolutions: DataFrame, table_root: str) -> DataFrame:
    table = cp.ComplaintTable(spark, table_root)
    table.add_complaints(complaints)
    table.add_resolutions(resolutions)
    settled = settlement(complaints).unionByName(settlement(resolutions))
    SettledFiles(spark, table_root).record(settled)
    failed = settled.where("outcome = 'Error'").select(
        "object_key", file_name(F.col("object_key")).alias("source_file"), F.col("reason").alias("reject_reason"))
    failed.write.mode("append").parquet(f"{table_root.rstrip('/')}/errors")
    return table.items()


def erase_customers(spark: SparkSession, store: Store, erased: DataFrame, out_root: str, table_root: str) -> DataFrame:
    """Remove the personal data of customers (``erased``: their ``customerid``) from the landing files and tables.

    Writes new versions, under ``out_root``, of the landing listing without any
    version of their files, of the customer table and of the customer
    dimension, and rewrites the complaint table under ``table_root``.  The
    files go first and the names that find them last, so a run that was cut
    off can be repeated.  Facts hold ids only and stay as they are.  Earlier
    versions of the tables still hold the data until they are deleted.
    Returns one row per erased customer with the number of files removed.
    """
    out = out_root.rstrip("/")
    store = Store(spark, store.root, out)
    accounts, listing = store.table(st.ACCOUNTS), store.table(st.LANDING_FILES)
    erased = reliable_checkpoint(erased.select("customerid").distinct())
    files = reliable_checkpoint(erasure.files_of(listing, accounts, erased))
    cp.ComplaintTable(spark, table_root).rewrite(lambda items: erasure.erase_complaints(items, files, accounts, erased))
    VersionedTable(spark, f"{out}/{st.LANDING_FILES}").write(listing.join(files, "object_key", "left_anti").select(*listing.columns))
    remaining = VersionedTable(spark, f"{out}/{st.ACCOUNTS}")
    remaining.write(erasure.erase_accounts(accounts, erased))
    VersionedTable(spark, f"{out}/customerdimension").write(warehouse.dim_customer(remaining.read(), store.table(st.SALESPEOPLE)))
    return erasure.erasure_report(files, erased)


def settle_complaint_files(spark: SparkSession, landing_root: str, table_root: str) -> DataFrame:
    """Load the complaint and resolution files of a landing folder, and set every one of them aside.

    A file that loads moves to ``Processed/`` in its feed's folder; one that
    is not a JSON object, names no cylinder, or has a bad time or complaint id
    moves to ``Error/``, and the record says why.  Returns one row per file
    found: ``object_key, outcome, target_key, reason``.  Running it again
    finds no file and moves nothing; after a failure it finishes the moves.
    """
    feeds = [feed for feed in FEEDS if path_exists(spark, f"{landing_root.rstrip('/')}/{FEED_FOLDERS[feed]}")]
    files = reliable_checkpoint(feed_files(read_landing_dir(spark, landing_root, feeds), feeds))
    complaints, resolutions = records_of(files)
    _add_complaint_records(spark, complaints, resolutions, table_root)
    SettledFiles(spark, table_root).move(landing_root)
    return settlement(complaints).unionByName(settlement(resolutions))


# -------------------------------------------------------------------- exports

def export_gold(spark: SparkSession, facts: dict[str, DataFrame], root: str,
                as_of: dt.date | str | None) -> DataFrame:
    """Write last month's sales, inventory and logistics facts as CSV extracts."""
    _, _, label = previous_month(as_of)
    rows = []
    for fact in ("sales", "inventory", "logistics"):
        month = exports.fact_month(facts[fact], as_of)
        name, n = extracts.write_gold(month, root, fact, label)
        rows.append((fact, name, n))
    return _summary(spark, rows, "fact string, file_name string, row_count bigint")


EXPORTS_AT_ONCE = 8


def export_months(facts: dict[str, DataFrame], root: str, wanted: list[tuple[str, dt.date]]) -> None:
    """Write the gold extracts of the given facts and months (first days), several at a time."""
    def export(item: tuple[str, dt.date]) -> None:
        fact, month = item
        first, last, label = month_bounds(month.year, month.month)
        extracts.write_gold(facts[fact].where(F.col("dateid").between(key_of(first), key_of(last))), root, fact, label)

    with ThreadPoolExecutor(EXPORTS_AT_ONCE) as pool:
        list(pool.map(export, wanted))


def differences(rows: DataFrame, part: str, columns: list[str]) -> DataFrame:
    """The parts whose ``published`` and ``current`` rows are not the same multiset, by sums of two 64-bit hashes.

    Hashes pass over NULLs, so which columns are NULL is hashed as well.  They
    are summed in halves, which no number of rows that a part holds overflows.
    """
    nulls = [F.col(c).isNull() for c in columns]
    hashes = [F.xxhash64(F.lit(seed), *columns, *nulls) for seed in (1, 2)]
    halves = [half for h in hashes for half in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    sign = F.when(F.col("published").isNotNull(), 1).otherwise(-1)
    sums = [F.sum(sign * half).alias(f"_{i}") for i, half in enumerate([F.lit(1), *halves])]
    differs = reduce(lambda a, b: a | b, [F.col(f"_{i}") != 0 for i in range(len(sums))])
    return rows.groupBy(part).agg(*sums).where(differs).select(part)


def restate_gold(spark: SparkSession, facts: dict[str, DataFrame], root: str, as_of: dt.date | str | None) -> DataFrame:
    """Correct the published sales and logistics extracts of the months before ``as_of``.

    Late orders and deliveries change months that are already published.  A
    digest of each extract and of its month's current rows, taken where the
    rows lie, shows which ones differ.  Only their rows are moved to be
    compared as multisets, and only they are written again.  Returns one row
    for each of them: ``fact, file_name``, the published rows that no longer
    hold (``removed_rows``) and the current rows that were missing
    (``added_rows``).
    """
    this_month = key_of(as_date(as_of).replace(day=1))
    found = []
    for fact in ("sales", "logistics"):
        columns = [name for name, _ in extracts.GOLD_TYPES[fact]]
        day = F.to_date(F.col("dateid").cast("string"), "yyyyMMdd")
        name = F.concat(F.lit(extracts.GOLD_DATASETS[fact] + "_"), F.date_format(day, "MMMM_yyyy"))
        current = facts[fact].where(F.col("dateid") < this_month).select(name.alias("file_name"), *columns)
        rows = (extracts.read_all_gold(spark, root, fact).withColumn("published", F.lit(1))
                .unionByName(current.withColumn("current", F.lit(1)), allowMissingColumns=True))
        differing = [r.file_name for r in differences(rows, "file_name", columns).collect()]  # at most one row a month
        counted = (rows.where(F.col("file_name").isin(differing)).groupBy("file_name", *columns)
                   .agg(F.count("published").alias("published"), F.count("current").alias("current")))
        changed = (counted.where("published <> current").groupBy("file_name")
                   .agg(F.sum(F.when(F.col("current") == 0, F.col("published")).otherwise(0)).alias("removed_rows"),
                        F.sum(F.when(F.col("published") == 0, F.col("current")).otherwise(0)).alias("added_rows"),
                        F.trunc(F.min(day), "month").alias("month")))
        found += [(fact, *row) for row in changed.collect()]  # one row per changed extract
    export_months(facts, root, [(fact, month) for fact, *_, month in found])
    return _summary(spark, [row[:-1] for row in found], "fact string, file_name string, removed_rows bigint, added_rows bigint")


def store_facts(store: Store, as_of: dt.date | str | None, month_only: bool = False) -> dict[str, DataFrame]:
    """The three facts computed straight from the operational store.

    With ``month_only`` the sales and logistics facts cover only the orders
    of the month before ``as_of`` (a range filter pushed to the order scan),
    which is all a monthly export needs.
    """
    orders = store.table(st.ORDERS)
    if month_only:
        orders = exports.in_previous_month(orders, "orderdate", as_of)
    return {
        "sales": warehouse.fact_sales(orders, store.table(st.BRANCHES),
                                      store.table(st.ORDER_LINES), store.table(st.CYLINDERS)),
        "inventory": warehouse.fact_inventory(store.table(st.CYLINDERS), as_of),
        "logistics": warehouse.fact_logistics(orders, store.table(st.ORDER_LINES),
                                              store.table(st.CYLINDERS), store.table(st.DELIVERIES),
                                              store.table(st.BRANCHES)),
    }


def export_work(spark: SparkSession, store: Store, root: str, as_of: dt.date | str | None) -> DataFrame:
    """Write last month's widened order lines and deliveries as Parquet extracts."""
    _, _, label = previous_month(as_of)
    wco = exports.work_customer_order(store.table(st.ORDERS), store.table(st.ORDER_LINES),
                                      store.table(st.BRANCHES), store.table(st.ACCOUNTS), store.table(st.AREAS),
                                      store.table(st.CYLINDERS), store.table(st.PRODUCTS), as_of)
    wl = exports.work_logistics(store.table(st.DELIVERIES), store.table(st.DRIVERS), as_of)
    rows = []
    for table, df in (("customer_order", wco), ("logistics", wl)):
        name, n = extracts.write_work(df, root, table, label)
        rows.append((table, name, n))
    return _summary(spark, rows, "extract string, file_name string, row_count bigint")

