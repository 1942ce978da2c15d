"""Plain-Python versions of the landing-zone rules, used as test oracles.

They read the same Parquet tables through DuckDB and apply the rules row by
row, with no Spark involved, so a Spark result can be compared with an
independent computation.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal

import duckdb

FEEDS = {"sensitive/Customer": "Customer", "landing/Orders": "Orders", "landing/Logistics": "Logistics",
         "landing/CustomerComplaint": "CustomerComplaint", "landing/CustomerResolution": "CustomerResolution"}


def table(store_dir, name):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{store_dir}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse(body):
    if body is None:
        return None
    s = body.lstrip("﻿").strip()
    s = re.sub(r"^[﻿\s]+", "", s)
    try:
        obj = json.loads(s)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def feed_files(store_dir):
    latest = {}
    for r in table(store_dir, "landing_files"):
        key = r["object_key"]
        folder, _, name = key.rpartition("/")
        if folder not in FEEDS:
            continue
        cand = (r["last_modified"], r["body"] or "")
        if key not in latest or cand > latest[key][0]:
            latest[key] = (cand, r)
    out = []
    for key, (_, r) in latest.items():
        folder, _, name = key.rpartition("/")
        obj = parse(r["body"])
        out.append({"object_key": key, "feed": FEEDS[folder], "file_name": name,
                    "last_modified": r["last_modified"], "corrupt": obj is None, "obj": obj})
    return out


def field(f, name):
    return text(f["obj"].get(name)) if f["obj"] is not None else None


def is_date(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def is_minute(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def as_int(s):
    if s is None or not re.fullmatch(r"-?\d+", s):
        return None
    v = int(s)
    return v if -2**63 <= v < 2**63 else None


def as_price(s):
    if s is None or not re.fullmatch(r"\d+(\.\d{0,2})?", s):
        return None
    v = Decimal(s).quantize(Decimal("0.01"))
    return v if v < Decimal("1e10") else None


REQUIRED = {
    "Customer": ["CustomerName", "CustomerType", "CustomerAddress", "AreaRegion", "AreaProvince", "AreaCity",
                 "AreaBarangay", "ContactNumber", "SalesPersonName"],
    "Orders": ["BranchName", "OrderName", "DocumentReferenceType", "DocumentReferenceNumber", "OrderDate",
               "PaymentType"],
    "Logistics": ["LogisticsID", "DriverName", "DeliveryDate"],
    "CustomerComplaint": ["CustomerComplaintName", "ComplaintSerialNo", "CustomerComplaintContactNumber",
                          "ComplaintDetails", "ComplaintDateTime", "picture"],
    "CustomerResolution": ["ComplaintID", "SerialNo", "ForReplacement", "ResComment"],
}


def prices(f):
    p = f["obj"].get("Prices") if f["obj"] is not None else None
    return {k: text(v) for k, v in p.items()} if isinstance(p, dict) else None


def valid(f):
    if f["corrupt"]:
        return False
    g = lambda n: field(f, n)
    if any(not g(n) for n in REQUIRED[f["feed"]]):
        return False
    feed = f["feed"]
    if feed == "Customer":
        return g("CustomerType") in ("Direct Customer", "Dealer")
    if feed == "Orders":
        p = prices(f)
        return (g("PaymentType") in ("Cash", "GCash", "Credit Card", "Debit Card")
                and g("DocumentReferenceType") in ("DeliveryReceipt", "SalesInvoice")
                and is_date(g("OrderDate")) is not None and p is not None
                and all(v is not None and re.fullmatch(r"\d+(\.\d{0,2})?", v) for v in p.values()))
    if feed == "Logistics":
        return (as_int(g("LogisticsID")) is not None and is_date(g("DeliveryDate")) is not None
                and (not g("PickUpDate") or is_date(g("PickUpDate")) is not None))
    if feed == "CustomerComplaint":
        return is_minute(g("ComplaintDateTime")) is not None
    return g("ForReplacement") in ("Yes", "No") and as_int(g("ComplaintID")) is not None


def by_name(rows, key, value):
    return {r[key]: r[value] for r in rows}


def order_key(f):
    return (f["file_name"], f["object_key"])


# ------------------------------------------------------------------ complaints

def complaint_records(files):
    out = []
    for f in files:
        if f["feed"] != "CustomerComplaint" or f["corrupt"]:
            continue
        ts = is_minute(field(f, "ComplaintDateTime"))
        if ts is None:
            continue
        tags = field(f, "ChiefComplaint")
        out.append({"source_file": f["file_name"], "object_key": f["object_key"],
                    "SerialNo": field(f, "ComplaintSerialNo"), "CustomerName": field(f, "CustomerComplaintName"),
                    "Date": ts.strftime("%Y-%m-%d"), "Time": ts.strftime("%H:%M:00"),
                    "CustomerContactNumber": field(f, "CustomerComplaintContactNumber"),
                    "ChiefComplaints": None if tags is None else sorted(set(tags.split(", "))),
                    "PictureS3Path": field(f, "picture"), "CustomerReviews": field(f, "ComplaintDetails")})
    return out


def resolution_records(files):
    out = []
    for f in files:
        if f["feed"] != "CustomerResolution" or f["corrupt"]:
            continue
        out.append({"source_file": f["file_name"], "SerialNo": field(f, "SerialNo"),
                    "ComplaintID": as_int(field(f, "ComplaintID")),
                    "IsReplaced": field(f, "ForReplacement") == "Yes",
                    "MaintenanceComments": field(f, "ResComment")})
    return out


def complaint_table(files):
    items = {}
    counter = defaultdict(int)
    for c in sorted(complaint_records(files), key=lambda r: r["source_file"]):
        counter[c["SerialNo"]] += 1
        item = dict(c, ComplaintID=counter[c["SerialNo"]], IsReplaced=None, MaintenanceComments=None)
        items[(c["SerialNo"], item["ComplaintID"])] = item
    loaded = {k: dict(v) for k, v in items.items()}
    applied = {}
    for r in sorted(resolution_records(files), key=lambda r: r["source_file"]):
        if r["ComplaintID"] is None:
            continue
        applied[(r["SerialNo"], r["ComplaintID"])] = r
    for key, r in applied.items():
        base = items.get(key) or {"SerialNo": key[0], "ComplaintID": key[1], "CustomerName": None, "Date": None,
                                  "Time": None, "CustomerContactNumber": None, "ChiefComplaints": None,
                                  "PictureS3Path": None, "CustomerReviews": None}
        items[key] = dict(base, IsReplaced=r["IsReplaced"], MaintenanceComments=r["MaintenanceComments"])
    return loaded, applied, items
