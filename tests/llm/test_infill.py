"""Fill-in-the-middle documents against a plain Python version, and back."""

from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gasket.llm import infill, queries


def plain_version(doc_id, text):
    text = text or ""
    digits = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made-up texts: empty, null, with sentinels and parts of them, with long characters, and longer than a chunk.
ODD = [(1, ""), (2, None), (3, "a"), (4, "with <S> inside"), (5, "<P<S<M>>P>S>M" * 3), (5, "<P<S<M" * 3), (None, "no id"),
       *((i, "né 日本 😀<" * (i % 7)) for i in range(10, 90)), (7, "<" * 5), (7, "<" * 5), (91, "ñ long " * 1_500_000), (92, "after it")]


def test_documents_equal_plain_python(spark):
    docs = spark.createDataFrame([(*r, "x", 1) for r in ODD], "doc_id long, text string, form string, n int")
    found = infill.cut_middles(docs)
    rows = found.withColumn("restored", infill.restored(found.output, found.form)).collect()
    assert sorted(map(repr, (tuple(r)[:-1] for r in rows))) == sorted(map(repr, (plain_version(*r) for r in ODD)))
    assert sorted(r.restored for r in rows) == sorted(text or "" for _, text in ODD)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert infill.cut_middles(docs.limit(0)).count() == 0


def test_digests_of_stored_documents(spark, small):
    digest = lambda text: sha256(text.encode()).hexdigest()
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    want = [(*row[:5], digest(row[5]), digest(text or "")) for doc_id, text in docs for row in [plain_version(doc_id, text)]]
    assert sorted(map(tuple, queries.infilling_documents(spark, small).collect()), key=repr) == sorted(want, key=repr)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.text("<>PSMé😀", max_size=12), st.integers(0, 12), st.integers(0, 12), st.sampled_from(["plain", "psm", "spm"])), max_size=6))
def test_any_batch_comes_back(rows):
    rows = [(t, min(a, len(t)), min(b, len(t) - min(a, len(t))), f if not any(m in t for m in ("<P>", "<S>", "<M>")) else "plain") for t, a, b, f in rows]
    texts, forms = [t.encode() for t, *_ in rows], np.array([f for *_, f in rows], object)
    prefix, middle = (np.array([r[i] for r in rows], np.int64) for i in (1, 2))
    assert infill.recover(infill.arrange(texts, prefix, middle, forms), forms) == texts
