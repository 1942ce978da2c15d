"""Facts, cylinder status and reports on a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from gasket.operators import analytics, warehouse

DAY = dt.date(2025, 12, 1)


@pytest.fixture(scope="module")
def shop(spark):
    """Two orders of one customer; one line names an unknown cylinder, one cylinder was never ordered."""
    make = spark.createDataFrame
    price = lambda text: Decimal(text)
    return {
        "orders": make([(1, 1, 7, "D1", DAY, 11, 1), (2, 1, 7, "D2", DAY, 12, 1), (3, 1, 7, "D3", DAY, 13, 1)],
                       "orderid long, branchid long, customerid long, documentreferencenumber string, orderdate date, "
                       "logisticsid long, paymentid long"),
        "lines": make([(1, "A", price("100.10")), (1, "B", price("50.00")), (2, "A", price("20.05")), (2, "Z", price("1.00")),
                       (3, "A", price("0.05"))], "orderid long, serialno string, price decimal(10,2)"),
        "cylinders": make([("A", 1, 1, "Available"), ("B", 2, 1, "Unavailable"), ("C", 1, 1, "Available")],
                          "serialno string, productid long, cylindertypeid long, cylinderstatus string"),
        "deliveries": make([(11, 3, DAY, dt.date(2025, 12, 5)), (12, 3, dt.date(2025, 12, 2), None),
                            (13, 3, dt.date(2025, 12, 3), None)],
                           "logisticsid long, driverid long, deliverydate date, pickupdate date"),
        "branches": make([(1, 5)], "branchid long, areaid long"),
        "accounts": make([(7, "Ana")], "customerid long, customername string"),
    }


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sales(shop):
    fact = warehouse.fact_sales(shop["orders"], shop["branches"], shop["lines"], shop["cylinders"])
    assert rows(fact) == [(20251201, 7, 1, 1, 5, 1, 1, 3, Decimal("120.20")), (20251201, 7, 1, 1, 5, 2, 1, 1, Decimal("50.00"))]


def test_logistics_count_on_the_order_date_only(shop):
    fact = warehouse.fact_logistics(shop["orders"], shop["lines"], shop["cylinders"], shop["deliveries"], shop["branches"])
    assert rows(fact) == [(20251201, 7, 5, 1, 1, 3, 1, 0), (20251201, 7, 5, 2, 1, 3, 1, 0)]


def test_cylinder_status_and_inventory(shop):
    found = warehouse.cylinder_status(shop["cylinders"], shop["lines"], shop["orders"], shop["deliveries"])
    assert rows(found.select("serialno", "cylinderstatus")) == [("A", "Unavailable"), ("B", "Available"), ("C", "Available")]
    assert rows(warehouse.fact_inventory(found, "2026-01-15")) == [(20260115, 1, 1, 1, 1), (20260115, 2, 1, 1, 0)]


def test_overdue_counts_each_cylinder_once(shop):
    found = analytics.overdue_cylinders(shop["lines"], shop["orders"], shop["deliveries"], shop["accounts"], "2026-01-15")
    assert rows(found) == [(7, "Ana", 2, dt.date(2025, 12, 2), 44)]


@pytest.mark.parametrize("exact, quartiles", [(True, (1.75, 2.5, 3.25)), (False, (1.0, 2.0, 3.0))])
def test_describe(spark, exact, quartiles):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, None)], "v int, w int")
    v, w = analytics.describe([(df, ["v", "w"])], exact=exact).collect()
    assert tuple(v) == ("v", 4, 2.5, pytest.approx(1.2909944), 1.0, *quartiles, 4.0)
    assert tuple(w) == ("w", 3, 5.0, 0.0, 5.0, 5.0, 5.0, 5.0, 5.0)
