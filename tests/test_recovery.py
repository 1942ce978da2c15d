"""Recovery of order forms with names in other case or with stray spaces."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

from gasket.plans import jobs, runs
from gasket.sources.landing import LISTING_SCHEMA
from gasket.store import Store


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def small_store(spark, folder):
    write(spark, folder, "branches", [(1, "North"), (2, "South"), (3, "south")], "branchid long, branchname string")
    write(spark, folder, "accounts", [(1, "Ana Cruz"), (2, "Élan Gas")], "customerid long, customername string")
    write(spark, folder, "payment_methods", [(1, "Cash")], "paymentid long, paymenttype string")
    write(spark, folder, "cylinders", [("KX-1",), ("KX-2",), ("kx-2",)], "serialno string")
    write(spark, folder, "cylinder_orders", [(7, 1, 1, "OLD", dt.date(2025, 1, 2), 70, 1)],
          "orderid long, branchid long, customerid long, documentreferencenumber string, orderdate date, logisticsid long, paymentid long")
    write(spark, folder, "order_lines", [(7, "KX-1", Decimal(5))], "orderid long, serialno string, price decimal(12,2)")
    write(spark, folder, "deliveries", [(70, None, None, None)], "logisticsid long, driverid long, deliverydate date, pickupdate date")
    return Store(spark, folder)


def form(number, **changes):
    """An order form made up for the test."""
    body = {"BranchName": "North", "OrderName": "Ana Cruz", "PaymentType": "Cash", "DocumentReferenceType": "SalesInvoice",
            "DocumentReferenceNumber": f"D{number}", "OrderDate": "2025-01-02", "Prices": {"KX-1": "10.50"}} | changes
    return f"landing/Orders/{number:02}.json", dt.datetime(2025, 1, 3), json.dumps(body)


def test_rules(spark, tmp_path):
    store, out = small_store(spark, str(tmp_path / "given")), str(tmp_path / "out")
    files = [
        form(1),                                                                     # loads as it is
        form(2, BranchName=" NORTH\t", OrderName="élan gas", PaymentType="cash", Prices={"kx-1 ": "1", "KX-2": "2.25"}),
        form(3, BranchName="SOUTH"),                                                 # two branches fit
        form(4, OrderName="Ana  Cruz"),                                              # a space inside is another name
        form(5, Prices={"KX-1": "1", "kx-1": "1"}),                                  # two prices for one cylinder
        form(6, Prices={"Kx-2": "1"}),                                               # two cylinders fit
        form(7, OrderName="ANA CRUZ", DocumentReferenceNumber="OLD"),                # stored long ago
        form(8, OrderName="ANA CRUZ", DocumentReferenceNumber="D1"),                 # just loaded
        form(9, OrderName="ana cruz", Prices={}),
        form(10, OrderName="ana cruz ", DocumentReferenceNumber="D9"),               # recovered before
        form(11, OrderName="ana cruz", OrderDate="2 January"),                       # wrong in another way, too
        ("landing/Orders/12.json", dt.datetime(2025, 1, 3), "{broken for the test"),
    ]
    listing = spark.createDataFrame(files, LISTING_SCHEMA)
    run = lambda: {int(r.object_key[-7:-5]): tuple(r)[1:] for r in jobs.recover_orders(spark, store, listing, out).collect()}
    no = lambda customer, branch: ("rejected", customer, branch, None)
    expected = {2: ("recovered", 2, 1, Decimal("3.25")), 3: no(1, None), 4: no(None, 1), 5: no(1, 1), 6: no(1, 1),
                7: ("repeated", 1, 1, None), 8: ("repeated", 1, 1, None), 9: ("recovered", 1, 1, Decimal(0)),
                10: ("repeated", 1, 1, None), 11: no(1, 1)}
    assert run() == expected
    now = Store(spark, store.root, out)
    tables = lambda: [Counter(map(tuple, now_.table(n).collect())) for now_ in [Store(spark, store.root, out)]
                      for n in ("cylinder_orders", "order_lines", "deliveries")]
    assert sorted((o.orderid, o.documentreferencenumber, o.logisticsid) for o in now.cylinder_orders.collect()) == [
        (7, "OLD", 70), (8, "D1", 71), (9, "D2", 72), (10, "D9", 73)]
    assert sorted((x.orderid, x.serialno, x.price) for x in now.order_lines.collect()) == [
        (7, "KX-1", 5), (8, "KX-1", Decimal("10.50")), (9, "KX-1", 1), (9, "KX-2", Decimal("2.25"))]
    assert now.deliveries.count() == 4
    before = tables()
    again = run()
    assert {k: v[0] for k, v in again.items()} == {k: v[0].replace("recovered", "repeated") for k, v in expected.items()}
    assert tables() == before


def test_given_tables(spark, medium, tmp_path):
    found = runs.job_order_recovery(spark, medium, str(tmp_path)).collect()
    assert len({r.object_key for r in found}) == len(found) > 0
    outcomes = Counter(r.outcome for r in found)
    assert outcomes["recovered"] > 0 and outcomes["rejected"] > 0
    given, now = Store(spark, medium), Store(spark, medium, str(tmp_path))
    new = runs.order_load(spark, medium).count()
    assert now.cylinder_orders.count() == given.cylinder_orders.count() + new + outcomes["recovered"]


def test_customer_names_are_looked_up_by_shuffle(spark, small):
    from gasket import store as st
    from gasket.operators.resolve import resolve_orders
    from gasket.store import Store
    from tests.helpers import joins_on
    forms = spark.createDataFrame([("B", "Ana", "Cash")], "BranchName string, OrderName string, PaymentType string")  # made up
    s = Store(spark, small)
    found = resolve_orders(forms, s.table(st.BRANCHES), s.table(st.ACCOUNTS), s.table(st.PAYMENT_METHODS))
    assert joins_on(found, "OrderName") == {"SortMergeJoin"}
