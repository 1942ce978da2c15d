"""Physical plan checks: no cartesian products, no Python UDFs, no single-partition
windows over row data, and filters and column pruning at the Parquet scans."""

import contextlib
import io
from collections import Counter

import pytest

from gasket import store as st
from gasket.operators import loads, warehouse
from gasket.operators.validate import checked, validate
from gasket.plans import runs
from gasket.sources.landing import feed_files
from gasket.sources.tables import VersionedTable
from gasket.store import Store


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _computed(spark, store_dir, name):
    """The computing plan of a run (before any write of its result)."""
    s = Store(spark, store_dir)
    feed = lambda f: checked(feed_files(s.table(st.LANDING_FILES), [f]), f)
    if name == "cylinder_status":
        return warehouse.cylinder_status(s.table(st.CYLINDERS), s.table(st.ORDER_LINES), s.table(st.ORDERS),
                                         s.table(st.DELIVERIES))
    if name == "order_load":
        return loads.load_orders(s.table(st.ORDERS), feed("Orders"), s.table(st.BRANCHES), s.table(st.ACCOUNTS),
                                 s.table(st.PAYMENT_METHODS), s.table(st.CYLINDERS))[1]
    if name == "customer_load":
        return loads.load_customers(s.table(st.ACCOUNTS), feed("Customer"), s.table(st.AREAS),
                                    s.table(st.SALESPEOPLE))[0]
    if name == "logistics_update":
        return loads.update_logistics(s.table(st.DELIVERIES), feed("Logistics"), s.table(st.DRIVERS))[0]
    if name == "validate_submissions":
        return validate(s.table(st.LANDING_FILES))
    return getattr(runs, name)(spark, store_dir)


@pytest.mark.parametrize("name", ["fact_sales", "fact_logistics", "cylinder_status", "work_customer_order",
                                  "gold_sales_month", "order_load", "customer_load", "logistics_update",
                                  "complaint_scan", "validate_submissions", "describe_measures"])
def test_no_cartesian_or_python(spark, small, name):
    text = plan(_computed(spark, small, name))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # A window without a partition key may only run over the table of
    # per-partition row counts (one row per partition, column ``_part``).
    blocks = text.split("\n(")
    for block in blocks:
        if block.split("\n")[0].split(") ")[-1].strip() == "Window":
            args = [ln for ln in block.splitlines() if ln.startswith("Arguments:")][0]
            if "], [], [" in args:
                assert "_part" in args and "_cnt" in args, args


def test_month_filter_reaches_scan(spark, small):
    text = plan(runs.work_customer_order(spark, small))
    assert "GreaterThanOrEqual(orderdate,2025-12-01)" in text
    assert "LessThanOrEqual(orderdate,2025-12-31)" in text


def test_landing_files_are_read_once_and_by_folder(spark, small):
    assert plan(validate(Store(spark, small).table(st.LANDING_FILES))).count(") Scan parquet") == 1
    assert "StringStartsWith(object_key,landing/Orders/)" in plan(runs.order_resolve(spark, small))


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(runs.fact_inventory(spark, small, publish=False))
    assert "ReadSchema: struct<productid:bigint,cylindertypeid:bigint,cylinderstatus:string>" in text


def test_cylinder_status_moves_delivered_orders_only(spark, small):
    assert "IsNotNull(deliverydate)" in plan(_computed(spark, small, "cylinder_status"))


def test_facts_are_shuffled_once_to_be_grouped_and_written_by_month(spark, small, tmp_path, monkeypatch):
    plans, write = {}, VersionedTable.replace_parts

    def noted(table, df, *args):
        plans[table.root.rsplit("/", 1)[1]] = plan(df)
        return write(table, df, *args)

    monkeypatch.setattr(VersionedTable, "replace_parts", noted)
    runs.job_warehouse_build(spark, small, warehouse_dir=str(tmp_path))
    for name, fact in (("salesfacttable", runs.fact_sales), ("logisticsfacttable", runs.fact_logistics)):
        assert "rangepartitioning(dateid" in plans[name] and "hashpartitioning(dateid" not in plans[name]
        published = VersionedTable(spark, f"{tmp_path}/{name}").read()
        assert Counter(published.collect()) == Counter(fact(spark, small).select(*published.columns).collect())
