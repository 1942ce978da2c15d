"""Erasure of customers who have left, against plain Python."""

import re

import pytest
from pyspark.sql import functions as F

from gasket.operators import erasure
from gasket.operators.complaints import ComplaintTable
from gasket.plans import runs
from gasket.store import Store
from tests import brute

FOLDERS = ["sensitive/Customer/", "landing/Orders/", "landing/CustomerComplaint/"]


def plain(text):
    return re.sub(r"[\s_]+", "_", text.lower()).strip("_")


def fits(key, name):
    return re.fullmatch(re.escape(plain(name)) + r"_[0-9_-]*(\.[^.]*)?", plain(key.rsplit("/", 1)[-1])) is not None


def test_whose_file(spark):
    names = {1: "Ana Cruz", 2: "Shop 24", 3: "Shop", 4: "J. Co", 5: "ana  CRUZ Gas", 6: None, 7: "__"}  # invented
    files = ["Ana Cruz_1.json", "ana_cruz_2025-01-02_17.json", " Ana__Cruz _5", "Ana Cruz.json", "Ana Cruz_x1.json", "Ana Cruz_.jpg",
             "Shop 24_7.json", "Shop_24.json", "shop_7.json", "J. Co_12", "J. Co_12.json", "Ana Cruz Gas_3.json", "_9.json", ""]
    keys = [f"{folder}{f}" for folder in ("landing/Orders/", "landing/Orders/Processed/", "landing/Logistics/") for f in files]
    listing = spark.createDataFrame([(k,) for k in keys + keys[:3]], "object_key string")
    accounts = spark.createDataFrame(list(names.items()), "customerid long, customername string")
    for leaving in ([1, 2], [1, 3, 4], [2, 3], list(names)):
        erased = spark.createDataFrame([(i,) for i in leaving], "customerid long")
        expected = set()
        for key in keys:
            owners = {i for i, n in names.items() if n and plain(n) and fits(key, n)}
            if "Logistics" not in key and owners <= set(leaving):
                expected |= {(key, i) for i in owners}
        got = [tuple(r) for r in erasure.files_of(listing, accounts, erased).collect()]
        assert sorted(got) == sorted(expected) and expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erased_everywhere(spark, data_root, tmp_path, scale):
    folder, root = str(data_root / scale), str(tmp_path)
    found = {r[0]: tuple(r)[1:] for r in runs.job_customer_erasure(spark, folder, root).collect()}
    accounts = brute.table(folder, "accounts")
    gone = {a["customerid"]: a["customername"] for a in accounts if a["customerstatus"] == "Inactive"}
    stay = [a["customername"] for a in accounts if a["customerid"] not in gone]
    keys = {f["object_key"] for f in brute.table(folder, "landing_files")}
    named = {k: [i for i, n in gone.items() if fits(k, n)] for k in keys if k.startswith(tuple(FOLDERS))}
    removed = {k for k, owners in named.items() if owners and not any(fits(k, n) for n in stay)}
    assert found == {i: tuple(sum(k.startswith(f) and i in named[k] for k in removed) for f in FOLDERS) for i in gone}

    now = Store(spark, folder, f"{root}/store")
    assert {r.object_key for r in now.landing_files.select("object_key").collect()} == keys - removed
    for a in now.accounts.collect():
        assert (a.customername is None and a.contactnumber is None and a.customeraddress is None) == (a.customerid in gone)
    before = runs.job_complaint_load(spark, folder).collect()
    after = ComplaintTable(spark, f"{root}/complaints").items().collect()
    left = {plain(n) for n in gone.values()} - {plain(n) for n in stay}
    assert len(after) == len(before)
    assert not left & {plain(r.CustomerName) for r in after if r.CustomerName}
    blank = sum(r.CustomerName is None for r in after) - sum(r.CustomerName is None for r in before)
    assert blank >= sum(r.CustomerName is not None and plain(r.CustomerName) in left for r in before)
    again = runs.job_customer_erasure(spark, folder, root).select(F.sum("order_files")).first()[0]
    assert again == 0
