"""Loads that run again on the same store, and the warehouse built from what they wrote."""

import pytest
from pyspark.sql import functions as F

from gasket.operators import warehouse
from gasket.operators.analytics import exact_quantiles
from gasket.plans import catalog, jobs, runs
from gasket.sources.tables import VersionedTable
from gasket.store import LANDING_FILES, Store


def test_second_operational_load_adds_nothing_and_feeds_the_warehouse(spark, small, tmp_path):
    store, out = Store(spark, small), str(tmp_path / "next")
    listing = store.table(LANDING_FILES)
    first = {r.table: r.row_count for r in jobs.load_operational(spark, store, listing, out).collect()}
    again = {r.table: r.row_count for r in jobs.load_operational(spark, store, listing, out).collect()}
    assert again == first
    built = jobs.build_warehouse(spark, Store(spark, small, out), str(tmp_path / "warehouse"), "2026-01-15")
    rows = {r.table: r.row_count for r in built.collect()}
    assert rows["customerdimension"] > runs.dim_customer(spark, small, publish=False).count() and len(rows) == 11
    tables = jobs.warehouse_tables(spark, str(tmp_path / "warehouse"))
    late = tables["salesfacttable"].join(tables["datedimension"], "dateid", "left_anti")
    assert late.count() == 0
    assert {r.table_name for r in catalog.census(tables).select("table_name").distinct().collect()} == set(rows)


def test_both_facts_are_built_from_one_join(spark, small, tmp_path, monkeypatch):
    joins, join = [], warehouse.lines_with_orders
    monkeypatch.setattr(warehouse, "lines_with_orders", lambda *args: joins.append(args) or join(*args))
    jobs.build_warehouse(spark, Store(spark, small), str(tmp_path), "2026-01-15")
    assert len(joins) == 1
    facts = jobs.warehouse_facts(spark, str(tmp_path))
    for fact, expected in (("sales", runs.fact_sales(spark, small)), ("logistics", runs.fact_logistics(spark, small))):
        found = facts[fact].select(*expected.columns)
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_complaint_loads_repeat_without_effect(spark, small, tmp_path):
    a, b = (runs.complaint_load(spark, small, str(tmp_path / "one")).count() for _ in range(2))
    assert a == b > 0
    for _ in range(2):
        runs.job_complaint_load(spark, small, str(tmp_path / "two"))
        errors = spark.read.parquet(str(tmp_path / "two" / "errors"))
        assert errors.count() == errors.distinct().count()


def test_unreadable_log_is_an_error(spark, tmp_path):
    (tmp_path / "t" / "commits").mkdir(parents=True)
    (tmp_path / "t" / "commits" / "part-0.parquet").write_text("deliberately corrupted for this test")
    with pytest.raises(Exception):
        VersionedTable(spark, str(tmp_path / "t")).write(spark.range(1))
    assert not (tmp_path / "t" / "v00000001").exists()


def test_quartiles_of_a_value_that_most_rows_share(spark):
    df = spark.range(10000).select(F.when(F.col("id") < 9800, 1).otherwise(F.col("id")).alias("v"))
    assert exact_quantiles(df, "v", [0.25, 0.5, 0.98, 1.0]) == pytest.approx([1, 1, 1 + 0.02 * 9799, 9999])


def test_user_sql_with_a_semicolon_and_the_calendar(spark, small):
    assert runs.sql_query(spark, small, "select 'a;b' as x").first().x == "a;b"
    found = runs.sql_query(spark, small, "select count(*) as n from salesfacttable join datedimension using (dateid)").first().n
    assert found == runs.fact_sales(spark, small).count()
