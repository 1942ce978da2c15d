"""Properties of the loads and facts: idempotent reloads, conservation of rows."""

import random

import pyarrow as pa
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from gasket import store as st
from gasket.operators import complaints as cp
from gasket.operators import loads, warehouse
from gasket.operators.model import describe_forest, encode, fit, predict, score, split, training_set
from gasket.operators.validate import checked, route
from gasket.sources.landing import feed_files
from gasket.store import Store
from tests.helpers import joins_on


def _batch(spark, store_dir, feed):
    return checked(feed_files(Store(spark, store_dir).table(st.LANDING_FILES), [feed]), feed)


def _sorted(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_customer_reload_adds_nothing(spark, small):
    s = Store(spark, small)
    batch = _batch(spark, small, "Customer")
    once, added, _ = loads.load_customers(s.table(st.ACCOUNTS), batch, s.table(st.AREAS), s.table(st.SALESPEOPLE))
    once = spark.createDataFrame(once.collect(), once.schema)
    twice, again, _ = loads.load_customers(once, batch, s.table(st.AREAS), s.table(st.SALESPEOPLE))
    assert again.count() == 0 and _sorted(twice) == _sorted(once)
    ids = [r.customerid for r in once.collect()]
    assert len(ids) == len(set(ids))


def test_order_reload_adds_nothing(spark, small):
    s = Store(spark, small)
    batch = _batch(spark, small, "Orders")
    args = (s.table(st.BRANCHES), s.table(st.ACCOUNTS), s.table(st.PAYMENT_METHODS), s.table(st.CYLINDERS))
    nxt, new, _ = loads.load_orders(s.table(st.ORDERS), batch, *args)
    nxt = spark.createDataFrame(nxt.collect(), nxt.schema)
    _, again, _ = loads.load_orders(nxt, batch, *args)
    assert new.count() > 0 and again.count() == 0
    ids = [r.orderid for r in nxt.collect()]
    assert len(ids) == len(set(ids))


def test_complaint_reload_adds_nothing(spark, small):
    batch = cp.normalize_complaints(_batch(spark, small, "CustomerComplaint"))
    once, _ = cp.load_complaints(cp.empty_table(spark), batch)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice, added = cp.load_complaints(once, batch)
    assert added.count() == 0 and _sorted(twice) == _sorted(once)


def test_sales_quantity_counts_joined_lines(spark, small):
    s = Store(spark, small)
    fact = warehouse.fact_sales(s.table(st.ORDERS), s.table(st.BRANCHES), s.table(st.ORDER_LINES),
                                s.table(st.CYLINDERS))
    joined = (s.table(st.ORDER_LINES).join(s.table(st.ORDERS), "orderid").join(s.table(st.BRANCHES), "branchid")
              .join(s.table(st.CYLINDERS), "serialno").count())
    assert fact.agg(F.sum("quantity")).first()[0] == joined


def test_accepted_plus_rejected_is_input(spark, small):
    batch = _batch(spark, small, "Orders")
    ok, bad = route(batch)
    assert ok.count() + bad.count() == batch.count()
    assert bad.where(F.col("reject_reason").isNull()).count() == 0


def test_forest_learns_a_planted_price(spark):
    # Made-up order lines whose price follows the product type, plus noise.
    rng = random.Random(7)
    base = {f"Brand{k} LPG {w}kg": 400.0 + 150 * k + 30 * w for k in range(6) for w in (2, 11, 22)}
    rows = []
    for i in range(2400):
        t = rng.choice(sorted(base))
        rows.append((i, f"SN-{i}", base[t] + rng.gauss(0, 20), t, "Household" if "2kg" in t else "Commercial",
                     str(rng.randrange(300)), "Active"))
    df = spark.createDataFrame(rows, "orderid long, serialno string, price double, producttype string, "
                                     "productcategory string, customerid string, customerstatus string")
    enc = split(encode(training_set(df)))
    model = fit(enc.where(F.col("side") == "train"), trees=20, depth=8)
    result = score(predict(model, enc.where(F.col("side") == "test"))).first()
    assert 0.30 * 2400 < result.n_test < 0.36 * 2400
    assert result.r2 > 0.8


def test_forest_over_millions_of_features(spark):
    # Made-up rows: the price depends on one of two features, the other feature differs from row to row.
    rows = [(i, "S", Vectors.sparse(50_000_000, [i % 2, 1000 + 7919 * i], [1.0, 1.0]), 500.0 + 300 * (i % 2)) for i in range(400)]
    df = spark.createDataFrame(rows, ["orderid", "serialno", "features", "price"])
    model = fit(df)
    assert describe_forest(spark, model, 400).first()[:1] == (100,) and model.features == 50_000_000
    found = predict(model, df).collect()
    assert all(500 <= r.prediction <= 800 for r in found)
    assert score(predict(model, df)).first().r2 > 0.8


def test_versioned_table_write_and_append(spark):
    import tempfile
    from gasket.sources.tables import VersionedTable
    root = tempfile.mkdtemp(prefix="gasket-table-")
    base = f"{root}/base"
    spark.range(3).write.parquet(base)
    t = VersionedTable(spark, f"{root}/t")
    assert not t.exists()
    t.append(spark.range(3, 5), [base])
    assert sorted(r.id for r in t.read().collect()) == [0, 1, 2, 3, 4] and t.version() == 1
    t.append(spark.range(5, 6))
    assert t.read().count() == 6 and len(t.paths()) == 3
    t.write(spark.range(10, 12))
    assert sorted(r.id for r in t.read().collect()) == [10, 11] and t.version() == 3


def test_operational_load_tables(spark, small):
    import tempfile
    from gasket.plans import runs
    from gasket.sources.tables import VersionedTable
    out = tempfile.mkdtemp(prefix="gasket-store-")
    summary = {r.table: r.row_count for r in runs.job_operational_load(spark, small, out).collect()}
    s = Store(spark, small)
    # Orders resolve against the customer table after today's registrations.
    customers = runs.customer_load(spark, small)
    batch = _batch(spark, small, "Orders")
    _, new, _ = loads.load_orders(s.table(st.ORDERS), batch, s.table(st.BRANCHES), customers,
                                  s.table(st.PAYMENT_METHODS), s.table(st.CYLINDERS))
    new_orders = new.count()
    lines, _ = loads.load_children(new, batch)
    assert summary[st.ORDERS] == s.table(st.ORDERS).count() + new_orders
    assert summary[st.DELIVERIES] == s.table(st.DELIVERIES).count() + new_orders
    assert summary[st.CYLINDERS] == s.table(st.CYLINDERS).count()
    assert summary[st.ORDER_LINES] == s.table(st.ORDER_LINES).count() + lines.count()
    assert summary[st.ACCOUNTS] == runs.customer_load(spark, small).count()
    orders = VersionedTable(spark, f"{out}/{st.ORDERS}").read()
    assert orders.select("orderid").distinct().count() == orders.count()
    outcomes = spark.read.parquet(f"{out}/outcomes")
    listing = feed_files(s.table(st.LANDING_FILES), ["Customer", "Orders", "Logistics"])
    assert outcomes.count() == listing.count()


def test_failed_write_keeps_previous_version(spark):
    import tempfile
    import pytest
    from gasket.sources.tables import VersionedTable
    t = VersionedTable(spark, tempfile.mkdtemp(prefix="gasket-dim-"))
    t.write(spark.range(3))
    broken = spark.range(5).select(F.when(F.col("id") < 10, F.raise_error(F.lit("disk full"))).alias("id"))
    with pytest.raises(Exception):
        t.write(broken)
    assert t.version() == 1 and sorted(r.id for r in t.read().collect()) == [0, 1, 2]


def test_complaint_after_stub_is_numbered_above_it(spark):
    # Made-up complaint and resolution records for the test.
    res = spark.createDataFrame([("r1.json", "o/r1.json", "SN-7", 2, True, "swap", None)],
                                "source_file string, object_key string, SerialNo string, ComplaintID long, "
                                "IsReplaced boolean, MaintenanceComments string, reject_reason string")
    items, changes = cp.apply_resolutions(cp.empty_table(spark), res)
    assert [tuple(r) for r in changes.collect()] == [("SN-7", 2, True, "swap", True)]
    batch = spark.createDataFrame(
        [("c1.json", "o/c1.json", "SN-7", "Ana", "2026-01-02", "08:00:00", "09", ["Leak"], "p", "text", None)],
        "source_file string, object_key string, SerialNo string, CustomerName string, Date string, Time string, "
        "CustomerContactNumber string, ChiefComplaints array<string>, PictureS3Path string, "
        "CustomerReviews string, reject_reason string")
    nxt, added = cp.load_complaints(items, batch)
    assert [(r.SerialNo, r.ComplaintID) for r in added.collect()] == [("SN-7", 3)]
    assert sorted((r.ComplaintID, r.IsReplaced) for r in nxt.collect()) == [(2, True), (3, None)]


def test_one_hot_levels_sorted_and_null_sets_nothing(spark):
    from gasket.operators.model import encode, encoder, KEY
    # Made-up training rows for the test.
    rows = spark.createDataFrame(
        [(1, "a", 1.0, "T2", None, "10"), (2, "b", 2.0, "T1", "Cat", "9"), (3, "c", 3.0, "T2", "Bar", "10")],
        "orderid long, serialno string, price double, producttype string, productcategory string, customer string")
    got = {r.orderid: r.features.toArray().tolist() for r in encode(rows).collect()}
    # Levels: T1, T2 | Bar, Cat | 10, 9 (ascending by code point).
    assert got == {1: [0, 1, 0, 0, 1, 0], 2: [1, 0, 0, 1, 0, 1], 3: [0, 1, 1, 0, 1, 0]}
    mllib = {r.orderid: r.features.toArray().tolist()
             for r in encoder().fit(rows).transform(rows).select(*KEY, "features").collect()}
    assert got == mllib
    # The plan does not list the levels, of which there may be millions.
    assert not encode(rows).schema["features"].metadata


def test_training_rows_join_cylinders_and_customers_by_shuffle(spark, small):
    from gasket.plans import runs
    rows = runs.price_training_set(spark, small)
    assert joins_on(rows, "serialno") == joins_on(rows, "customerid") == {"SortMergeJoin"}


def test_split_joins_cylinders_and_customers_by_shuffle(spark, small):
    from gasket.plans import runs
    sides = runs.price_split(spark, small)
    assert joins_on(sides, "serialno") == joins_on(sides, "customerid") == {"SortMergeJoin"}


def test_lines_of_all_time_are_not_sorted_for_one_month(spark, small):
    from gasket.plans import runs
    assert joins_on(runs.price_split(spark, small), "orderid") == {"ShuffledHashJoin"}


def test_exact_quantiles_interpolate_like_pandas(spark):
    from gasket.operators.analytics import exact_quantiles
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_quantiles(df, "x") == [1.75, 2.5, 4.75]
    assert exact_quantiles(df.where(F.col("x") == 2.0), "x") == [2.0, 2.0, 2.0]
    assert exact_quantiles(df.where(F.col("x") > 100), "x") == [None, None, None]
