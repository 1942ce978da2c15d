"""Landing-zone runs compared with the plain-Python rules in tests/brute.py."""

import pytest

from gasket.plans import runs
from tests import brute

ITEM_COLUMNS = ["SerialNo", "ComplaintID", "CustomerName", "Date", "Time", "CustomerContactNumber",
                "ChiefComplaints", "PictureS3Path", "CustomerReviews", "IsReplaced", "MaintenanceComments"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def store(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def files(store):
    return brute.feed_files(store)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, expected):
    assert rows(df) == sorted((tuple(r) for r in expected), key=repr)


def test_landing_json_scan(spark, store, files):
    df = runs.landing_json_scan(spark, store)
    same(df, [(f["object_key"], f["feed"], f["file_name"], f["last_modified"], f["corrupt"]) for f in files])


def test_validate_submissions(spark, store, files):
    got = {r.object_key: (r.feed, r.valid) for r in runs.validate_submissions(spark, store).collect()}
    assert got == {f["object_key"]: (f["feed"], brute.valid(f)) for f in files}
    assert all((r.reason is None) == r.valid for r in runs.validate_submissions(spark, store).collect())


def test_order_lines_explode(spark, store, files):
    exp = []
    for f in files:
        if f["feed"] == "Orders" and not f["corrupt"] and brute.prices(f):
            for k, v in brute.prices(f).items():
                exp.append((f["object_key"], k, v, brute.as_price(v)))
    same(runs.order_lines_explode(spark, store), exp)


def test_customer_resolve(spark, store, files):
    areas = {(a["region"], a["province"], a["city"], a["barangay"]): a["areaid"] for a in brute.table(store, "areas")}
    people = brute.by_name(brute.table(store, "salespeople"), "salespersonname", "salespersonid")
    exp = []
    for f in files:
        if f["feed"] != "Customer" or f["corrupt"]:
            continue
        g = lambda n: brute.field(f, n)
        a = areas.get((g("AreaRegion"), g("AreaProvince"), g("AreaCity"), g("AreaBarangay")))
        p = people.get(g("SalesPersonName"))
        exp.append((f["object_key"], a, p, a is None or p is None))
    same(runs.customer_resolve(spark, store), exp)


def test_order_resolve(spark, store, files):
    br = brute.by_name(brute.table(store, "branches"), "branchname", "branchid")
    cu = brute.by_name(brute.table(store, "accounts"), "customername", "customerid")
    pa = brute.by_name(brute.table(store, "payment_methods"), "paymenttype", "paymentid")
    exp = []
    for f in files:
        if f["feed"] != "Orders" or f["corrupt"]:
            continue
        g = lambda n: brute.field(f, n)
        ids = (br.get(g("BranchName")), cu.get(g("OrderName")), pa.get(g("PaymentType")))
        exp.append((f["object_key"], *ids, all(i is not None for i in ids)))
    same(runs.order_resolve(spark, store), exp)


def test_logistics_resolve(spark, store, files):
    dr = brute.by_name(brute.table(store, "drivers"), "drivername", "driverid")
    exp = []
    for f in files:
        if f["feed"] != "Logistics" or f["corrupt"]:
            continue
        g = lambda n: brute.field(f, n)
        exp.append((f["object_key"], brute.as_int(g("LogisticsID")), dr.get(g("DriverName")),
                    brute.is_date(g("DeliveryDate")), brute.is_date(g("PickUpDate"))))
    same(runs.logistics_resolve(spark, store), exp)


def test_customer_load(spark, store, files):
    accounts = brute.table(store, "accounts")
    areas = {(a["region"], a["province"], a["city"], a["barangay"]): a["areaid"] for a in brute.table(store, "areas")}
    people = brute.by_name(brute.table(store, "salespeople"), "salespersonname", "salespersonid")
    known = {a["customername"] for a in accounts}
    next_id = max(a["customerid"] for a in accounts) + 1
    exp = [tuple(a[c] for c in ["customerid", "customername", "customertype", "customeraddress", "areaid",
                                "contactnumber", "customerstatus", "salespersonid"]) for a in accounts]
    for f in sorted(files, key=brute.order_key):
        if f["feed"] != "Customer" or not brute.valid(f):
            continue
        g = lambda n: brute.field(f, n)
        a = areas.get((g("AreaRegion"), g("AreaProvince"), g("AreaCity"), g("AreaBarangay")))
        p = people.get(g("SalesPersonName"))
        if a is None or p is None or g("CustomerName") in known:
            continue
        known.add(g("CustomerName"))
        exp.append((next_id, g("CustomerName"), g("CustomerType"), g("CustomerAddress"), a, g("ContactNumber"),
                    "Active", p))
        next_id += 1
    same(runs.customer_load(spark, store), exp)


def _new_orders(store, files):
    orders = brute.table(store, "cylinder_orders")
    br = brute.by_name(brute.table(store, "branches"), "branchname", "branchid")
    cu = brute.by_name(brute.table(store, "accounts"), "customername", "customerid")
    pa = brute.by_name(brute.table(store, "payment_methods"), "paymenttype", "paymentid")
    serials = {c["serialno"] for c in brute.table(store, "cylinders")}
    seen = {(o["branchid"], o["customerid"], o["documentreferencenumber"], o["orderdate"], o["paymentid"])
            for o in orders}
    oid = max(o["orderid"] for o in orders) + 1
    lid = max(o["logisticsid"] for o in orders) + 1
    new = []
    for f in sorted(files, key=brute.order_key):
        if f["feed"] != "Orders" or not brute.valid(f):
            continue
        g = lambda n: brute.field(f, n)
        b, c, p = br.get(g("BranchName")), cu.get(g("OrderName")), pa.get(g("PaymentType"))
        if b is None or c is None or p is None or any(k not in serials for k in brute.prices(f)):
            continue
        key = (b, c, g("DocumentReferenceNumber"), brute.is_date(g("OrderDate")), p)
        if key in seen:
            continue
        seen.add(key)
        new.append(((oid, b, c, key[2], key[3], lid, p), f))
        oid += 1
        lid += 1
    return new


def test_order_load(spark, store, files):
    same(runs.order_load(spark, store), [o for o, _ in _new_orders(store, files)])


def test_order_children_load(spark, store, files):
    exp = [(o[0], k, brute.as_price(v)) for o, f in _new_orders(store, files) for k, v in brute.prices(f).items()]
    same(runs.order_children_load(spark, store), exp)


def test_document_load(spark, store, files):
    known = {o["documentreferencenumber"] for o in brute.table(store, "cylinder_orders")}
    exp = {}
    for f in sorted(files, key=brute.order_key):
        if f["feed"] != "Orders" or f["corrupt"]:
            continue
        num = brute.field(f, "DocumentReferenceNumber")
        if num and num not in known and num not in exp:
            exp[num] = brute.field(f, "DocumentReferenceType")
    same(runs.document_load(spark, store), list(exp.items()))


def test_logistics_update(spark, store, files):
    dr = brute.by_name(brute.table(store, "drivers"), "drivername", "driverid")
    last = {}
    for f in sorted(files, key=brute.order_key):
        if f["feed"] != "Logistics" or not brute.valid(f) or brute.field(f, "DriverName") not in dr:
            continue
        g = lambda n: brute.field(f, n)
        last[brute.as_int(g("LogisticsID"))] = (dr[g("DriverName")], brute.is_date(g("DeliveryDate")),
                                                brute.is_date(g("PickUpDate")))
    exp = []
    for d in brute.table(store, "deliveries"):
        new = last.get(d["logisticsid"])
        exp.append((d["logisticsid"], *(new or (d["driverid"], d["deliverydate"], d["pickupdate"]))))
    same(runs.logistics_update(spark, store), exp)


def test_complaint_normalize(spark, store, files):
    cols = ["source_file", "SerialNo", "CustomerName", "Date", "Time", "CustomerContactNumber",
            "ChiefComplaints", "PictureS3Path", "CustomerReviews"]
    exp = [tuple(r[c] for c in cols) for r in brute.complaint_records(files)]
    got = [tuple(x if not isinstance(x, list) else x for x in r) for r in runs.complaint_normalize(spark, store).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, exp))


def test_resolution_normalize(spark, store, files):
    cols = ["source_file", "SerialNo", "ComplaintID", "IsReplaced", "MaintenanceComments"]
    same(runs.resolution_normalize(spark, store), [tuple(r[c] for c in cols) for r in brute.resolution_records(files)])


def test_complaint_load(spark, store, files):
    loaded, _, _ = brute.complaint_table(files)
    cols = ["SerialNo", "ComplaintID", "source_file", "CustomerName", "Date", "Time", "ChiefComplaints",
            "CustomerReviews"]
    got = sorted(map(repr, (tuple(r) for r in runs.complaint_load(spark, store).collect())))
    assert got == sorted(map(repr, (tuple(v[c] for c in cols) for v in loaded.values())))


def test_resolution_upsert(spark, store, files):
    loaded, applied, items = brute.complaint_table(files)
    exp = []
    for key in items:
        r = applied.get(key)
        exp.append((key[0], key[1], r["IsReplaced"] if r else None, r["MaintenanceComments"] if r else None,
                    key not in loaded))
    same(runs.resolution_upsert(spark, store), exp)


def test_complaint_table_and_lookups(spark, store, files):
    _, _, items = brute.complaint_table(files)
    exp = [tuple(v[c] for c in ITEM_COLUMNS) for v in items.values()]
    got = sorted(map(repr, (tuple(r) for r in runs.complaint_scan(spark, store).collect())))
    assert got == sorted(map(repr, exp))
    job = sorted(map(repr, (tuple(r) for r in runs.job_complaint_load(spark, store).collect())))
    assert job == got
    serial = "KX00-0000000"
    found = [tuple(r) for r in runs.complaint_find(spark, store).collect()]
    assert found == [tuple(v[c] for c in ITEM_COLUMNS) for k, v in items.items() if k == (serial, 2)]
    q = [tuple(r) for r in runs.complaint_query_item(spark, store).collect()]
    assert q == sorted((v["ComplaintID"], v["Date"], v["MaintenanceComments"])
                       for k, v in items.items() if k[0] == serial)
    tags = runs.complaint_tags_explode(spark, store).collect()
    assert len(tags) == sum(max(1, len(v["ChiefComplaints"] or [])) for v in items.values())
    counts = {r.tag: (r.complaints, r.cylinders) for r in runs.complaint_tag_counts(spark, store).collect()}
    exp_counts = {}
    for v in items.values():
        for t in v["ChiefComplaints"] or []:
            n, s = exp_counts.get(t, (0, set()))
            exp_counts[t] = (n + 1, s | {v["SerialNo"]})
    assert counts == {t: (n, len(s)) for t, (n, s) in exp_counts.items()}


def test_complaint_rate_by_product(spark, store, files):
    _, _, items = brute.complaint_table(files)
    cyl = {c["serialno"]: c["productid"] for c in brute.table(store, "cylinders")}
    fleet = {}
    for c in brute.table(store, "cylinders"):
        fleet[c["productid"]] = fleet.get(c["productid"], 0) + 1
    per = {}
    for v in items.values():
        if v["CustomerName"] is None and v["Date"] is None:
            continue
        p = cyl.get(v["SerialNo"])
        if p is None:
            continue
        n, s = per.get(p, (0, set()))
        per[p] = (n + 1, s | {v["SerialNo"]})
    got = {r.productid: (r.complaints, r.complained_cylinders, r.fleet)
           for r in runs.complaint_rate_by_product(spark, store).collect()}
    assert got == {p: (per.get(p, (0, set()))[0], len(per.get(p, (0, set()))[1]), n) for p, n in fleet.items()}
