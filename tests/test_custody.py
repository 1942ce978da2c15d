"""Deliveries and pickups of cylinders, against plain Python over the same tables and small made-up ones."""

import datetime as dt
from collections import defaultdict

import pytest

from gasket.operators import custody
from gasket.plans import runs
from tests import brute
from tests.helpers import joins_on

DAY = dt.date(2025, 3, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(n)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def store(data_root, request):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def trips(store):
    return moves(*(brute.table(store, t) for t in ("order_lines", "cylinder_orders", "deliveries")))


def moves(lines, orders, deliveries):
    """(serial, order id, branch, customer, driver, delivered, picked up) of each line, by serial."""
    orders, deliveries = {o["orderid"]: o for o in orders}, {d["logisticsid"]: d for d in deliveries}
    found = defaultdict(set)
    for line in lines:
        o = orders.get(line["orderid"])
        d = o and deliveries.get(o["logisticsid"])
        if d:
            found[line["serialno"]].add((o["orderid"], o["branchid"], o["customerid"], d["driverid"], d["deliverydate"], d["pickupdate"]))
    return found


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_complaints_find_their_last_delivery(spark, store, trips):
    _, _, items = brute.complaint_table(brute.feed_files(store))
    expected = []
    for (serial, number), item in items.items():
        if item["Date"] is None:
            continue
        date = dt.date.fromisoformat(item["Date"])
        known = [t for t in trips.get(serial, ()) if t[4] and t[4] <= date]
        t = max(known, key=lambda t: (t[4], t[0]), default=None)
        expected.append((serial, number, *((t[0], t[2], t[1], t[3], t[4], (date - t[4]).days, bool(t[5] and t[5] <= date)) if t else [None] * 7)))
    assert rows(runs.complaint_delivery_trace(spark, store)) == sorted(map(repr, expected)) and expected


def turnover(branches, trips):
    waits = defaultdict(list)
    for found in trips.values():
        for t in found:
            if t[5]:
                after = [u[4] for u in found if u[0] != t[0] and u[4] and u[4] >= t[5]]
                waits[t[1]].append((min(after) - t[5]).days if after else None)
    for b in branches:
        w = waits[b["branchid"]]
        again = [x for x in w if x is not None]
        yield b["branchid"], len(w), len(again), round(sum(again) / len(again), 6) if again else None


def test_branch_stock_turnover(spark, store, trips):
    found = [(r.branchid, r.pickups, r.redelivered, r.mean_days and round(r.mean_days, 6))
             for r in runs.branch_stock_turnover(spark, store).collect()]
    assert sorted(found) == sorted(turnover(brute.table(store, "branches"), trips))


def test_cylinders_out_on_sampled_days(spark, store, trips):
    pair = {c["serialno"]: (c["productid"], c["cylindertypeid"]) for c in brute.table(store, "cylinders")}
    found = {(r.dateid, r.productid, r.cylindertypeid): r.outquantity for r in runs.cylinders_out_daily(spark, store).collect()}
    assert len(found) == 1461 * len(set(pair.values()))
    for date in [dt.date(2022, 1, 1), dt.date(2023, 6, 30), dt.date(2024, 2, 29), dt.date(2025, 12, 31)]:
        out = defaultdict(int)
        for serial, p in pair.items():
            out[p] += any(t[4] and t[4] <= date and (t[5] is None or t[5] > date) for t in trips.get(serial, ()))
        assert {p: found[int(date.strftime("%Y%m%d")), *p] for p in out} == dict(out)


def broken_rules(t):
    """The audit by its rules, record by record."""
    ids = {name: {r[key] for r in t[name]} for name, key in (("accounts", "customerid"), ("branches", "branchid"), (
        "payment_methods", "paymentid"), ("deliveries", "logisticsid"), ("cylinders", "serialno"), ("order_lines", "orderid"), ("cylinder_orders", "orderid"))}
    dates = {d["logisticsid"]: (d["deliverydate"], d["pickupdate"]) for d in t["deliveries"]}
    for o in t["cylinder_orders"]:
        out, back = dates.get(o["logisticsid"], (None, None))
        for rule, fails in {
            "no_lines": o["orderid"] not in ids["order_lines"], "unknown_customer": o["customerid"] not in ids["accounts"],
            "unknown_branch": o["branchid"] not in ids["branches"], "unknown_payment": o["paymentid"] not in ids["payment_methods"],
            "unknown_delivery": o["logisticsid"] not in dates, "delivered_before_order": out and out < o["orderdate"],
            "picked_up_before_delivery": out and back and back < out, "picked_up_undelivered": back and not out,
        }.items():
            if fails:
                yield rule, o["orderid"], None
    trips = moves(t["order_lines"], t["cylinder_orders"], t["deliveries"])
    for line in t["order_lines"]:
        key = line["orderid"], line["serialno"]
        if key[0] not in ids["cylinder_orders"]:
            yield "unknown_order", *key
        if key[1] not in ids["cylinders"]:
            yield "unknown_cylinder", *key
        own = next((m for m in trips.get(key[1], ()) if m[0] == key[0]), None)
        if own and own[4] and any(m[0] != key[0] and m[4] and m[4] <= own[4] and (m[5] is None or m[5] > own[4]) for m in trips[key[1]]):
            yield "delivered_while_out", *key


def test_audit_of_the_store(spark, store):
    t = {name: brute.table(store, name) for name in ("cylinder_orders", "order_lines", "deliveries", "cylinders", "accounts",
                                                     "branches", "payment_methods")}
    assert rows(runs.operational_audit(spark, store)) == sorted(map(repr, set(broken_rules(t))))


# Made-up orders for the tests below: (order, branch, serial, days of order, delivery and pickup).
ORDERS = [(1, 1, "A", 0, 0, 5), (2, 1, "A", 4, 5, 5), (3, 2, "A", 8, 9, None), (4, 2, "A", 9, 9, 12), (5, 1, "B", 3, 2, 1),
          (6, 9, "B", 5, None, 6), (7, 1, "a", 5, 20, None), (8, 1, None, 6, None, None)]


@pytest.fixture(scope="module")
def tables(spark):
    make = spark.createDataFrame
    return {
        "cylinder_orders": make([(o, b, 1 if o != 4 else 77, o + 100 if o != 8 else 999, 1 if o != 3 else 5, day(d)) for o, b, s, d, _, _ in ORDERS],
                                "orderid long, branchid long, customerid long, logisticsid long, paymentid long, orderdate date"),
        "order_lines": make([(o, s) for o, _, s, *_ in ORDERS if s] + [(50, "A")], "orderid long, serialno string"),
        "deliveries": make([(o + 100, 7, day(out), day(back)) for o, *_, out, back in ORDERS],
                           "logisticsid long, driverid long, deliverydate date, pickupdate date"),
        "cylinders": make([("A", 1, 1), ("B", 1, 1), ("C", 2, 1)], "serialno string, productid long, cylindertypeid long"),
        "accounts": make([(1,)], "customerid long"), "payment_methods": make([(1,)], "paymentid long"),
        "branches": make([(1, "one"), (2, "two"), (3, "idle")], "branchid long, branchname string"),
    }


def test_each_audit_rule_has_a_record_that_breaks_it(spark, tables):
    plain = {name: [r.asDict() for r in df.collect()] for name, df in tables.items()}
    found = custody.audit(*(tables[t] for t in ("cylinder_orders", "order_lines", "deliveries", "cylinders", "accounts", "branches", "payment_methods")))
    assert rows(found) == sorted(map(repr, set(broken_rules(plain))))
    assert len({r.rule for r in found.collect()}) == 11


def test_turnover_with_shared_and_same_day_deliveries(spark, tables):
    lines = tables["order_lines"], tables["cylinder_orders"], tables["deliveries"]
    found = {r.branchid: tuple(r)[2:] for r in custody.stock_turnover(tables["branches"], *lines).collect()}
    # Branch 1: order 1 is followed on the same day by order 2, which itself waits four days; order 5's pickup by no other order.
    assert found == {1: (3, 2, 2.0), 2: (1, 0, None), 3: (0, 0, None)}


def test_cylinder_out_twice_counts_once(spark, tables):
    lines = tables["order_lines"], tables["cylinder_orders"], tables["deliveries"]
    found = custody.out_daily(tables["cylinders"], *lines, day(3), day(13)).where("productid = 1").orderBy("dateid").collect()
    assert [r.outquantity for r in found] == [1, 1, 0, 0, 0, 0, 1, 1, 1, 1, 1]


def test_no_range_joins(spark, small):
    from tests.test_plans import plan
    for run in (runs.complaint_delivery_trace, runs.branch_stock_turnover, runs.cylinders_out_daily, runs.operational_audit):
        text = plan(run(spark, small))
        assert "NestedLoop" not in text and "Cartesian" not in text and "EvalPython" not in text


def test_audit_joins_customers_by_shuffle(spark, small):
    assert joins_on(runs.operational_audit(spark, small), "customerid") == {"SortMergeJoin"}
