"""Extract files: write, read back by name, odd layouts, manifest; JSON rows; SQL gate."""

import datetime as dt
import json
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from gasket.functions.dates import previous_month
from gasket.plans import catalog
from gasket.sources import extracts
from gasket.sources.jsonout import to_json_rows


def test_previous_month_label_and_january():
    assert previous_month(dt.date(2025, 1, 15)) == (dt.date(2024, 12, 1), dt.date(2024, 12, 31), "December_2024")
    assert previous_month("2024-03-31")[1] == dt.date(2024, 2, 29)


def _sales(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in extracts.GOLD_TYPES["sales"]))


def test_gold_round_trip_and_manifest(spark):
    root = tempfile.mkdtemp(prefix="gasket-test-")
    # Made-up sales fact rows for the test.
    rows = [(20241201, 1, 2, 3, 4, 5, 1, 2, Decimal("10.75")), (20241202, 0, 2, 1, 4, 5, 1, 1, Decimal("0.00"))]
    name, n = extracts.write_gold(_sales(spark, rows), root, "sales", "December_2024")
    assert (name, n) == ("SalesFactTable_December_2024", 2)
    back = extracts.read_gold(spark, root, "SALES", "december", 2024)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    name, n = extracts.write_gold(_sales(spark, []), root, "sales", "November_2024")
    empty = extracts.read_gold(spark, root, "sales", "NOVEMBER", 2024)
    assert n == 0 and empty.count() == 0 and empty.columns == [c for c, _ in extracts.GOLD_TYPES["sales"]]
    assert [str(f.dataType) for f in empty.schema.fields][-1] == "DecimalType(22,2)"
    extracts.write_work(spark.range(3), root, "logistics", "December_2024")
    found = {(r.zone, r.dataset, r.month, r.year) for r in extracts.manifest(spark, root).collect()}
    assert found == {("gold", "SalesFactTable", "December", 2024), ("gold", "SalesFactTable", "November", 2024),
                     ("work", "Logistics", "December", 2024)}
    with pytest.raises(Exception):
        extracts.read_gold(spark, root, "sales", "March", 2024).collect()


def test_gold_reader_accepts_index_column_and_float_ids(spark):
    root = Path(tempfile.mkdtemp(prefix="gasket-test-"))
    folder = root / "gold" / "LogisticsFactTable_August_2024"
    folder.mkdir(parents=True)
    # A made-up extract in the older layout: unnamed index column, ids written as 3.0.
    (folder / "part-0.csv").write_text(
        ",dateid,customerid,areaid,productid,cylindertypeid,driverid,deliveryquantity,pickupquantity\n"
        "0,20240801,7,3,2,1,3.0,0,0\n1,20240802,8,3,2,1,,1,0\n")
    df = extracts.read_gold(spark, str(root), "logistics", "august", 2024)
    assert [tuple(r) for r in df.orderBy("dateid").collect()] == [
        (20240801, 7, 3, 2, 1, 3, 0, 0), (20240802, 8, 3, 2, 1, None, 1, 0)]


def test_json_rows_keep_fractions_and_nulls(spark):
    df = spark.createDataFrame([(1, Decimal("10.75"), None)], "id bigint, revenue decimal(22,2), note string")
    text = to_json_rows(df).first().json
    assert json.loads(text) == {"id": 1, "revenue": 10.75, "note": None}


def test_sql_gate(spark):
    catalog.register({"salesfacttable": spark.createDataFrame([(1, 2)], "dateid int, quantity long")})
    assert catalog.query(spark, "select sum(quantity) as q from salesfacttable;").first().q == 2
    assert catalog.query(spark, "WITH s AS (SELECT * FROM salesfacttable) SELECT count(*) AS n FROM s").first().n == 1
    with pytest.raises(Exception):
        catalog.query(spark, "DROP TABLE salesfacttable")
    with pytest.raises(Exception):
        catalog.query(spark, "SELECT 1; DROP TABLE salesfacttable")
