"""Sales reports and recalled cylinders, against plain Python."""

import datetime as dt
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gasket.operators import custody, keyed, sales
from gasket.plans import runs
from gasket.store import Store
from tests import brute
from tests.helpers import joins_on


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_price_deviations(spark, data_root, scale):
    folder = str(data_root / scale)
    dates = {o["orderid"]: o["orderdate"] for o in brute.table(folder, "cylinder_orders")}
    products = {c["serialno"]: c["productid"] for c in brute.table(folder, "cylinders")}
    prices, lines = defaultdict(list), []
    for line in brute.table(folder, "order_lines"):
        if line["orderid"] in dates and line["serialno"] in products:
            key = products[line["serialno"]], dates[line["orderid"]].replace(day=1)
            prices[key].append(line["price"])
            lines.append((key, line))
    usual = {key: statistics.median(p) for key, p in prices.items()}
    expected = [(x["orderid"], x["serialno"], key[0], x["price"], usual[key], x["price"] - usual[key])
                for key, x in lines if abs(x["price"] - usual[key]) * 10 > usual[key]]
    found = [tuple(r) for r in runs.price_deviations(spark, folder).collect()]
    assert sorted(found) == sorted(expected) and expected


def test_just_the_limit_is_no_deviation(spark):
    day = dt.date(2025, 3, 9)
    prices = ["100.00", "110.00", "110.01", "90.00", "89.99", "100.00", "0.00"]
    lines = spark.createDataFrame([(i, "S", Decimal(p)) for i, p in enumerate(prices)], "orderid long, serialno string, price decimal(12,2)")
    orders = spark.createDataFrame([(i, day) for i in range(len(prices))], "orderid long, orderdate date")
    found = sales.price_deviations(lines, orders, spark.createDataFrame([("S", 1)], "serialno string, productid long"))
    assert sorted((r.orderid, r.difference) for r in found.collect()) == [
        (2, Decimal("10.010")), (4, Decimal("-10.010")), (6, Decimal("-100.000"))]


def test_rank_and_total(spark):
    values = [(i, Decimal(i * 37 % 11)) for i in range(500)]
    df = spark.createDataFrame(values, "id long, v decimal(12,2)").repartition(7)
    ranked, total = keyed.rank_and_total(df, [F.desc("v"), F.asc("id")], "v", "rank", "before")
    before, expected = Decimal(0), []
    for rank, (i, v) in enumerate(sorted(values, key=lambda x: (-x[1], x[0])), 1):
        expected.append((i, v, before, rank))
        before += v
    assert sorted(tuple(r) for r in ranked.select("id", "v", "before", "rank").collect()) == sorted(expected)
    assert total == before


@pytest.mark.parametrize("year", [1990])
def test_a_year_without_sales(spark, small, year):
    assert runs.customer_abc(spark, small, year).collect() == []
    assert [tuple(r) for r in runs.area_revenue_growth(spark, small, year).collect()] == [
        (None, None, None, 0, Decimal(0), Decimal(0), None)]


def test_classes_and_free_cylinders(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)
    def run(prices):
        orders = table([(i, dt.date(2025, 5, 1), i, 1, 1, i) for i in range(len(prices))],
                       "orderid long, orderdate date, customerid long, branchid long, paymentid long, logisticsid long")
        found = sales.customer_abc(orders, table([(1, 1)], "branchid long, areaid long"),
                                   table([(i, "S", Decimal(p)) for i, p in enumerate(prices)], "orderid long, serialno string, price decimal(12,2)"),
                                   table([("S", 1, 1)], "serialno string, productid long, cylindertypeid long"), 2025)
        return [(r.customerid, r.position, r.running_share, r["class"]) for r in found.orderBy("position").collect()]
    assert run([5, 80, 15]) == [(1, 1, 0.8, "A"), (2, 2, 0.95, "B"), (0, 3, 1.0, "C")]  # a limit reached exactly is passed
    assert run([0, 0]) == [(0, 1, None, "C"), (1, 2, None, "C")]


def test_recalled_cylinders(spark, small, tmp_path):
    root = str(tmp_path)
    found = {r.serialno: tuple(r)[1:] for r in runs.job_cylinder_recall(spark, small, root).collect()}
    s = Store(spark, small, f"{root}/store")
    orders = {o.orderid: o for o in s.cylinder_orders.collect()}
    trips = {d.logisticsid: d for d in s.deliveries.collect()}
    named = defaultdict(set)
    for line in s.order_lines.collect():
        named[line.serialno].add(line.orderid)
    recalled = Counter(i.SerialNo for i in runs.complaint_table(spark, small).collect() if i.IsReplaced and i.SerialNo)
    expected = {}
    for serial, complaints in recalled.items():
        done = [(trips[orders[i].logisticsid].deliverydate, i) for i in named[serial]
                if orders[i].logisticsid in trips and trips[orders[i].logisticsid].deliverydate]
        last = ("unknown", None, None, None, None)
        if done:
            day, i = max(done)
            place = "branch" if trips[orders[i].logisticsid].pickupdate else "customer"
            last = (place, i, orders[i].customerid, orders[i].branchid, day)
        expected[serial] = (complaints, *last, len(named[serial]) - len(done))
    assert found == expected and expected


def test_recall_rules(spark):
    day = dt.date(2025, 3, 9)
    items = spark.createDataFrame([("A", True), ("A", True), ("B", True), ("", True), ("C", False), ("D", None), ("a", True)],
                                  "SerialNo string, IsReplaced boolean")
    lines = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "A"), (2, "A"), (5, "a")], "orderid long, serialno string")
    orders = spark.createDataFrame([(i, 10 + i, 20 + i, 30 + i) for i in range(1, 6)],
                                   "orderid long, customerid long, branchid long, logisticsid long")
    trips = spark.createDataFrame([(31, day, None), (32, day, day), (33, None, None), (35, day, None)],
                                  "logisticsid long, deliverydate date, pickupdate date")
    assert sorted(tuple(r) for r in custody.locate_recalled(items, lines, orders, trips).collect()) == [
        ("A", 2, "branch", 2, 12, 22, day, 2), ("B", 1, "unknown", None, None, None, None, 0),
        ("a", 1, "customer", 5, 15, 25, day, 0)]


def test_price_deviations_join_cylinders_by_shuffle(spark, small):
    assert joins_on(runs.price_deviations(spark, small), "serialno") == {"SortMergeJoin"}
