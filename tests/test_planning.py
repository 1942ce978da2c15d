"""Demand forecast and customers due for a refill."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gasket.operators import planning
from gasket.plans import runs
from gasket.store import Store
from tests import brute
from tests.helpers import joins_on


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_last_month(spark, data_root, scale):
    folder = str(data_root / scale)
    s = Store(spark, folder)
    demand = planning.monthly_demand(s.order_lines, s.cylinder_orders, s.cylinders)
    for month, before in ((dt.date(2025, 12, 1), dt.date(2025, 11, 1)), (dt.date(2025, 7, 1), dt.date(2025, 6, 1))):
        last = {(r.branchid, r.productid): r.lines for r in demand.where(F.col("month") == before).collect()}
        found = runs.branch_demand_forecast(spark, folder, month).collect()
        assert len(found) == len(brute.table(folder, "branches")) * len(brute.table(folder, "products"))
        assert all(r.predicted >= 0 for r in found)
        assert sum((r.predicted - r.actual) ** 2 for r in found) < sum((last.get((r.branchid, r.productid), 0) - r.actual) ** 2 for r in found)


def test_forecast_ignores_the_month_itself(spark):
    months = [(1, 1, dt.date(2025, m, 1), 10 + m) for m in range(1, 12)]
    schema = "branchid long, productid long, month date, lines long"
    branches, products = spark.createDataFrame([(1,), (2,)], "branchid long"), spark.createDataFrame([(1,), (2,)], "productid long")
    def run(rows):
        found = planning.forecast_demand(spark.createDataFrame(rows, schema), branches, products, "2025-12-01").collect()
        return {(r.branchid, r.productid): (r.actual, round(r.predicted, 6)) for r in found}
    without, with_december = run(months), run(months + [(1, 1, dt.date(2025, 12, 1), 999), (2, 1, dt.date(2026, 1, 1), 5)])
    assert {k: v[1] for k, v in without.items()} == {k: v[1] for k, v in with_december.items()}
    assert without == {(1, 1): (0, 22.0), (1, 2): (0, 0.0), (2, 1): (0, 0.0), (2, 2): (0, 0.0)}
    assert with_december[1, 1][0] == 999
    assert run([]) == {k: (0, 0.0) for k in without}


def test_cylinders_are_not_sent_whole_to_every_executor(spark, small):
    s = Store(spark, small)
    assert joins_on(planning.monthly_demand(s.order_lines, s.cylinder_orders, s.cylinders), "serialno") == {"SortMergeJoin"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refill_due(spark, data_root, scale):
    folder, as_of = str(data_root / scale), runs.CLOSE_DATE
    days = defaultdict(set)
    for o in brute.table(folder, "cylinder_orders"):
        if o["orderdate"] <= as_of:
            days[o["customerid"]].add(o["orderdate"])
    expected = []
    for a in brute.table(folder, "accounts"):
        dates = sorted(days[a["customerid"]])
        if a["customerstatus"] == "Active" and len(dates) > 1:
            usual = float(statistics.median((b - a).days for a, b in zip(dates, dates[1:])))
            over = (as_of - dates[-1]).days - usual
            if over > 0:
                expected.append((a["customerid"], a["customername"], a["salespersonid"], dates[-1], usual, over))
    found = [tuple(r) for r in runs.refill_due(spark, folder).collect()]
    assert sorted(found) == sorted(expected) and expected


def test_predicted_prices_of_held_out_lines(spark, small):
    lines = {(r.orderid, r.serialno) for r in runs.price_split(spark, small).where("side = 'test'").collect()}
    prices = [r.price for r in runs.price_training_set(spark, small).collect()]
    found = runs.price_forest_predict(spark, small).collect()
    assert {(r.orderid, r.serialno) for r in found} == lines and len(found) == len(lines) > 0
    assert all(min(prices) <= r.prediction <= max(prices) for r in found)


def test_price_forest_explains_most_of_the_price(spark, medium):
    result = runs.price_forest_score(spark, medium).first()
    assert result.r2 >= 0.7
    assert result.n_test == runs.price_split(spark, medium).where("side = 'test'").count()


def test_price_features_need_no_python_workers(spark, small):
    features = runs.price_one_hot(spark, small)
    held_out = runs.price_forest_predict(spark, small)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (features, held_out)]
    assert ["BatchEvalPython" in plan for plan in plans] == [False, False]
