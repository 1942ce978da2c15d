"""The daily refresh, the restatement of published extracts and the settlement of complaint files."""

import datetime as dt
import json
import os
from collections import Counter

from gasket.plans import jobs, runs
from gasket.sources import extracts
from gasket.sources.landing import LISTING_SCHEMA
from gasket.sources.tables import VersionedTable
from gasket.store import LANDING_FILES, Store

AS_OF = dt.date(2026, 1, 31)


def files_below(folder):
    return {p: os.stat(p).st_mtime_ns for d, _, names in os.walk(folder) for n in names if n.endswith((".parquet", ".csv"))
            for p in [os.path.join(d, n)]}


def order_file(spark, store, day):
    """A listing with one more order form, made up for the test from names in the store."""
    first = lambda name, column: store.table(name).select(column).first()[0]
    body = {"BranchName": first("branches", "branchname"), "OrderName": first("accounts", "customername"), "PaymentType": "Cash",
            "DocumentReferenceType": "SalesInvoice", "DocumentReferenceNumber": "SI-LATE-1", "OrderDate": day,
            "Prices": {store.table("cylinders").selectExpr("min(serialno)").first()[0]: "100.00"}}
    return spark.createDataFrame([("landing/Orders/late_1.json", dt.datetime(2026, 2, 1), json.dumps(body))], LISTING_SCHEMA)


def test_daily_refresh_and_restatement(spark, small, tmp_path):
    store, root = Store(spark, small), str(tmp_path)
    listing, wh = store.table(LANDING_FILES), f"{root}/warehouse"
    day = lambda files: sorted(map(tuple, jobs.refresh_daily(spark, store, files, f"{root}/store", wh, AS_OF).collect()))
    # The extracts of the given tables, before any file is loaded.
    jobs.build_warehouse(spark, store, wh, AS_OF)
    months = [dt.date(y, m, 1) for y in (2022, 2023, 2024, 2025) for m in range(1, 13)]
    before = jobs.warehouse_facts(spark, wh)
    jobs.export_months(before, root, [(fact, m) for fact in ("sales", "logistics") for m in months])
    stored = {fact: Counter(map(tuple, before[fact].where(f"dateid < 20260101").collect())) for fact in ("sales", "logistics")}

    first = day(listing)
    current = Store(spark, small, f"{root}/store")
    full = jobs.store_facts(current, AS_OF)  # all of history, computed at once
    facts = jobs.warehouse_facts(spark, wh)
    for fact in facts:
        assert Counter(map(tuple, facts[fact].collect())) == Counter(map(tuple, full[fact].select(*facts[fact].columns).collect()))
    assert sum(r[2] for r in first) == sum(f.count() for f in full.values())

    found = {r.file_name: (r.removed_rows, r.added_rows) for r in jobs.restate_gold(spark, facts, root, AS_OF).collect()}
    expected = {}
    for fact in ("sales", "logistics"):
        now = Counter(map(tuple, facts[fact].where("dateid < 20260101").collect()))
        for m in months:
            of = lambda rows: {r for r in rows if r[0] // 100 == m.year * 100 + m.month}
            gone, new = of(stored[fact] - now), of(now - stored[fact])
            if gone or new:
                expected[f"{extracts.GOLD_DATASETS[fact]}_{m:%B_%Y}"] = len(gone), len(new)
    assert found == expected and len(found) > 1

    # The same day again: the same rows, no month and no extract is written anew.
    written = files_below(f"{wh}/salesfacttable/"), files_below(f"{wh}/logisticsfacttable/"), files_below(f"{root}/gold")
    assert day(listing) == first
    assert jobs.restate_gold(spark, jobs.warehouse_facts(spark, wh), root, AS_OF).count() == 0
    assert written == (files_below(f"{wh}/salesfacttable/"), files_below(f"{wh}/logisticsfacttable/"), files_below(f"{root}/gold"))

    # A late order changes its own month only.
    sales = VersionedTable(spark, f"{wh}/salesfacttable").paths()
    again = day(listing.unionByName(order_file(spark, store, "2023-05-17")))
    now = VersionedTable(spark, f"{wh}/salesfacttable").paths()
    assert [p.rsplit("/", 1)[1] for p in set(now) - set(sales)] == ["month=202305"]
    assert sum(r[2] for r in again) - sum(r[2] for r in first) == 2  # one sales row and one logistics row
    late = jobs.restate_gold(spark, jobs.warehouse_facts(spark, wh), root, AS_OF).collect()
    assert sorted(tuple(r) for r in late) == [("logistics", "LogisticsFactTable_May_2023", 0, 1), ("sales", "SalesFactTable_May_2023", 0, 1)]


def test_digests_tell_which_extracts_differ(spark):
    # Made-up published and current rows: the same in another order, one repeated, a NULL in another place, sums alike.
    published = [("same", 1, None), ("same", 2, 3), ("twice", 1, 1), ("null", None, 5), ("sum", 1, 4), ("sum", 2, 3), ("gone", 1, 1)]
    current = [("same", 2, 3), ("same", 1, None), ("twice", 1, 1), ("twice", 1, 1), ("null", 5, None), ("sum", 1, 3), ("sum", 2, 4)]
    rows = spark.createDataFrame([(*r, 1, None) for r in published] + [(*r, None, 1) for r in current],
                                 "file_name string, a long, b long, published int, current int")
    assert {r.file_name for r in jobs.differences(rows, "file_name", ["a", "b"]).collect()} == {"twice", "null", "sum", "gone"}


def test_calendar_covers_every_order_and_the_run_date(spark, small):
    days = [r.date for r in runs.dim_date(spark, small).orderBy("date").collect()]
    first = Store(spark, small).table("cylinder_orders").selectExpr("min(orderdate)").first()[0]
    assert days == [first + dt.timedelta(n) for n in range((dt.date(2026, 1, 15) - first).days + 1)]


# Made-up complaint and resolution files, and where each belongs.
GOOD = {"CustomerComplaintName": "Ana", "ComplaintSerialNo": "SN-1", "ComplaintDateTime": "2026-01-02T08:05"}
FORMS = {
    "CustomerComplaint/a b&ñ.json": (json.dumps(GOOD), "Processed"), "CustomerComplaint/_b.json": ("﻿" + json.dumps(GOOD), "Processed"),
    "CustomerComplaint/no_ending": (json.dumps(GOOD), "Processed"), "CustomerComplaint/c.json": ("{broken", "Error"),
    "CustomerComplaint/d.json": (json.dumps(GOOD | {"ComplaintDateTime": "2026-02-30T08:05"}), "Error"),
    "CustomerComplaint/e.json": (json.dumps(GOOD | {"ComplaintSerialNo": ""}), "Error"), "CustomerComplaint/f.json": ("", "Error"),
    "CustomerResolution/g.json": (json.dumps({"ComplaintID": "1", "SerialNo": "SN-1", "ForReplacement": "Yes"}), "Processed"),
    "CustomerResolution/.h.json": (json.dumps({"ComplaintID": "one", "SerialNo": "SN-1"}), "Error"),
}


def test_every_complaint_file_is_set_aside_once(spark, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    for key, (body, _) in FORMS.items():
        path = landing / "landing" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body, encoding="utf-8")
    (landing / "landing/CustomerComplaint/images").mkdir()
    (landing / "landing/CustomerComplaint/images/photo.json").write_text("{}")
    found = jobs.settle_complaint_files(spark, str(landing), table).collect()
    target = lambda key, outcome: "landing/{}/{}/{}".format(*key.split("/")[:1], outcome, key.split("/")[1])
    assert {(r.object_key, r.outcome, r.target_key) for r in found} == {("landing/" + k, o, target(k, o)) for k, (_, o) in FORMS.items()}
    assert all((r.reason is None) == (r.outcome == "Processed") for r in found) and len(found) == len(FORMS)
    lie = {str(p.relative_to(landing)) for p in landing.rglob("*") if p.is_file() and not p.name.endswith(".crc")}
    assert lie == {target(k, o) for k, (_, o) in FORMS.items()} | {"landing/CustomerComplaint/images/photo.json"}
    for key, (body, outcome) in FORMS.items():
        assert (landing / target(key, outcome)).read_text(encoding="utf-8") == body
    from gasket.operators.complaints import ComplaintTable
    items = sorted(map(repr, ComplaintTable(spark, table).items().collect()))
    assert len(items) == 3
    assert jobs.settle_complaint_files(spark, str(landing), table).count() == 0
    assert sorted(map(repr, ComplaintTable(spark, table).items().collect())) == items


def test_appended_folders_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gasket.sources.tables.MERGE_AFTER", 3)
    table = VersionedTable(spark, str(tmp_path / "t"))
    for n in range(9):
        table.append(spark.range(n, n + 1))
    assert sorted(r.id for r in table.read().collect()) == list(range(9)) and len(table.paths()) < 6
