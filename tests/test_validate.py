"""Form rules on hand-made landing rows, including odd bodies."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gasket.operators.validate import validate
from gasket.functions.text import integer_text, price_decimal
from gasket.sources.landing import feed_files, parse_feed, scan_landing

T0 = dt.datetime(2026, 1, 5, 8, 0)

# Made-up submissions for the test; none is a real customer or order.
ORDER = {"BranchName": "North Branch", "OrderName": "Test Store", "DocumentReferenceType": "SalesInvoice",
         "DocumentReferenceNumber": "SI-1", "OrderDate": "2026-01-04", "PaymentType": "Cash",
         "Prices": {"SN-1": "950.00", "SN-2": "1000"}}


def _listing(spark, rows):
    return spark.createDataFrame(rows, "object_key string, last_modified timestamp, body string")


def _order(**changes):
    body = dict(ORDER)
    body.update(changes)
    return json.dumps(body)


def test_order_rules(spark):
    rows = [
        ("landing/Orders/a.json", T0, _order()),
        ("landing/Orders/b.json", T0, "﻿  " + json.dumps(ORDER, indent=2) + "\n"),
        ("landing/Orders/c.json", T0, _order(Prices={"SN-1": "1,250.00"})),
        ("landing/Orders/d.json", T0, _order(Prices={})),
        ("landing/Orders/e.json", T0, _order(OrderDate="01/04/2026")),
        ("landing/Orders/f.json", T0, _order(PaymentType="Cash ")),
        ("landing/Orders/g.json", T0, _order()[:40]),
        ("landing/Orders/h.json", T0, _order(Prices="none")),
        ("landing/Orders/i.json", T0, _order(Prices={"SN-1": 950})),
        ("landing/Orders/j.json", T0, _order(OrderDate="2025-02-30")),
        ("landing/Orders/l.json", T0, _order() + " trailing"),
        ("landing/Orders/m.json", T0, _order() + _order()),
        ("landing/Orders/n.json", T0, _order() + "]"),
        ("landing/Orders/Processed/k.json", T0, _order()),
    ]
    got = {r.object_key.split("/")[-1]: r.valid for r in validate(_listing(spark, rows)).collect()}
    assert got == {"a.json": True, "b.json": True, "c.json": False, "d.json": True, "e.json": False,
                   "f.json": False, "g.json": False, "h.json": False, "i.json": True, "j.json": False,
                   "l.json": False, "m.json": False, "n.json": False}


def test_logistics_and_resolution_rules(spark):
    trip = {"LogisticsID": "5000000001", "DriverName": "Test Driver", "DeliveryDate": "2026-01-02", "PickUpDate": ""}
    res = {"ComplaintID": "2", "SerialNo": "SN-1", "ForReplacement": "Yes", "ResComment": "ok"}
    rows = [
        ("landing/Logistics/a.json", T0, json.dumps(trip)),
        ("landing/Logistics/b.json", T0, json.dumps(dict(trip, LogisticsID=5000000001))),
        ("landing/Logistics/c.json", T0, json.dumps(dict(trip, DeliveryDate="2026/01/02"))),
        ("landing/Logistics/d.json", T0, json.dumps({k: v for k, v in trip.items() if k != "PickUpDate"})),
        ("landing/Logistics/e.json", T0, json.dumps(dict(trip, LogisticsID="12a"))),
        ("landing/CustomerResolution/a.json", T0, json.dumps(res)),
        ("landing/CustomerResolution/b.json", T0, json.dumps(dict(res, ForReplacement="yes"))),
        ("landing/CustomerResolution/c.json", T0, json.dumps(dict(res, ComplaintID="1a"))),
    ]
    got = {r.object_key: r.valid for r in validate(_listing(spark, rows)).collect()}
    assert got == {"landing/Logistics/a.json": True, "landing/Logistics/b.json": True,
                   "landing/Logistics/c.json": False, "landing/Logistics/d.json": True,
                   "landing/Logistics/e.json": False, "landing/CustomerResolution/a.json": True,
                   "landing/CustomerResolution/b.json": False, "landing/CustomerResolution/c.json": False}


def test_latest_write_wins_and_repeats_count_once(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [("landing/Orders/a.json", T0, "{"), ("landing/Orders/a.json", later, _order()),
            ("landing/Orders/a.json", later, _order()), ("landing/CustomerComplaint/images/x.jpg", T0, None)]
    out = scan_landing(_listing(spark, rows)).collect()
    assert [(r.object_key, r.last_modified, r.corrupt) for r in out] == [("landing/Orders/a.json", later, False)]


def test_folder_reader_keeps_file_names(spark, tmp_path):
    from gasket.sources.landing import read_landing_dir
    # Made-up customer file names with a space, Unicode, a plus sign and a percent sign.
    names = ["Peñafrancia Daan+Store_1.json", "Zoë 100%_2.json", "plain_3.json"]
    folder = tmp_path / "sensitive" / "Customer"
    folder.mkdir(parents=True)
    for n in names:
        (folder / n).write_text('{"CustomerName": "x"}', encoding="utf-8")
    (folder / "Processed").mkdir()
    (folder / "Processed" / "old_0.json").write_text("{}")
    got = sorted(r.object_key for r in read_landing_dir(spark, str(tmp_path), ["Customer"]).collect())
    assert got == sorted(f"sensitive/Customer/{n}" for n in names)
    with pytest.raises(FileNotFoundError):
        read_landing_dir(spark, str(tmp_path), ["Orders"])


def test_strict_bodies_folders_and_prices(spark):
    body = _order()
    rows = [("landing/Orders/landing/Orders/x.json", T0, body), ("landing/Orders/q.json", T0, "{'BranchName': 'N'}"),
            ("landing/Orders/p.json", T0, '{"Prices": {"A": "1.00", "B": 12345678.5, "A": "2.00", "C": "3.00\\n"}}')]
    out = {r.object_key: r.corrupt for r in scan_landing(_listing(spark, rows)).collect()}
    assert out == {"landing/Orders/q.json": True, "landing/Orders/p.json": False}
    files = feed_files(_listing(spark, rows), ["Orders"]).where("file_name = 'p.json'")
    prices = parse_feed(files, "Orders").first().prices
    assert prices == {"A": "2.00", "B": "12345678.5", "C": "3.00\n"}
    checks = spark.createDataFrame([("950.00",), ("950.00\n",)], "p string").select(price_decimal("p").isNotNull(), integer_text(F.lit("2\n")).isNull())
    assert [tuple(r) for r in checks.collect()] == [(True, True), (False, True)]
