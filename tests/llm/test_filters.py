"""Line dedup, URL filter and quality selection on made-up rows."""

import random
from itertools import permutations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from gasket.llm import line_dedup, quality, url_filter

DOCS = "lines string, doc_id long, text string, mark int, id string, row string"


def frame(spark, rows):
    return spark.createDataFrame([("l", i, t, 1, "i", "r") for i, t in rows], DOCS)


def brute_lines(rows, n=3, size=20):
    seen, out = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        full = [k for k, x in enumerate(lines) if x.strip(" \t\r\v\f")]
        gone = set()
        runs = [full[s:s + n] for s in range(max(1, len(full) - n + 1))]
        for places in runs + [[k] for k in full if len(lines[k].strip(" \t\r\v\f").encode()) >= size]:
            run = tuple(lines[k] for k in places)
            if seen.setdefault(run, (i, places)) != (i, places):
                gone.update(places)
        out[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else text, len(gone)
    return out


def test_repeated_lines_match_a_plain_scan(spark):
    rng = random.Random(4)
    rows = [(i, "\n".join(rng.choice("abcde ") for _ in range(rng.randrange(30)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "a\na\na\na\na\na"), (103, "\n".join(map(str, range(5000))))]
    rows += [(104, "x\n" + rows[-1][1]), (105, rows[-1][1])]
    got = line_dedup.drop_repeated_lines(frame(spark, rows))
    assert got.columns == [*DOCS.replace(" string", "").replace(" long", "").replace(" int", "").split(", "), "removed_lines"]
    assert {r.doc_id: (r.text, r.removed_lines) for r in got.collect()} == brute_lines(rows)


def test_single_lines_and_short_texts(spark):
    line, other = "One line of quite a few words.", "日本語の長い一行です"
    rows = [(1, f"a\n{line}\nb"), (2, f"c\n\n{line}\nd\n{other}"), (3, "Hi.\nYou."), (4, "Hi.\n\nYou."), (5, "Hi."), (6, "Hi."),
            (7, "Hi.\nMe."), (8, line), (9, f"{other}\ne\n{other}"), (10, "a\nz")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == brute_lines(rows)
    assert {i: n for i, (_, n) in got.items()} == {1: 0, 2: 1, 3: 0, 4: 2, 5: 0, 6: 1, 7: 0, 8: 1, 9: 2, 10: 0}


def test_blank_lines_of_other_systems_and_any_line(spark):
    rows = [(1, "a\r\n\r\nb\r\n\t\r\nc\r\nd"), (2, "z\r\na\r\nb\r\n\r\nc\r\n"), (3, "\r\n\r\n\r\n"), (4, "\r\n\r\n\r\n\t"), (5, "d\nq\nd")]
    for size, gone in ((20, {1: 0, 2: 3, 3: 0, 4: 0, 5: 0}), (1, {1: 0, 2: 3, 3: 0, 4: 0, 5: 2})):
        got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(frame(spark, rows), line_bytes=size).collect()}
        assert got == brute_lines(rows, size=size)
        assert {i: n for i, (_, n) in got.items()} == gone


def test_repeated_rows_and_null_ids_keep_their_lines(spark):
    rows = [(1, "p\nq\nr\ns")] * 2 + [(None, "t\nu\nv"), (None, "t\nu\nv")]
    assert {r.removed_lines for r in line_dedup.drop_repeated_lines(frame(spark, rows)).collect()} == {0}
    assert line_dedup.drop_repeated_lines(frame(spark, [])).collect() == []


BLOCKED = "casino slots porn viagra pills loans".split()
ALLOWED = "news wiki docs science courses recipes".split()


@pytest.fixture(scope="module")
def url_model(spark):
    rows = [(f"http://{a}-{b}.example/{c}/{i}", label)  # invented
            for words, label in ((BLOCKED, 1), (ALLOWED, 0)) for i, (a, b, c) in enumerate(permutations(words, 3))]
    return url_filter.train(spark.createDataFrame([*rows, (None, 0), ("http://x.example", None)], "url string, label int"))


def test_url_parts_and_rules(spark, url_model):
    given = {
        "https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#y": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/fr/?://y": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://x.org?q=/": ("x.org", "", None, None),
        "no scheme": ("", "", None, None), None: ("", "", None, None),
        "a\nb://h\nk/p\nq": ("h\nk", "/p\nq", None, None),
    }
    pages = spark.createDataFrame([(i, u, "g", 1.0) for i, u in enumerate(given)], "page_id long, url string, grams string, host double")
    got = {r.page_id: r for r in url_filter.judge(pages, url_model).collect()}
    for i, (host, path, rule, verdict) in enumerate(given.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert url_filter.judge(pages.limit(0), url_model).collect() == []


def test_url_classifier_on_unseen_urls(spark, url_model):
    urls = ["https://mega-casino.example/bonus/slots", "https://free-porn.example/watch", "https://buy-viagra.example/pills",
            "https://evening-news.example/science/article/77", "https://www.wiki.example/wiki/Botany", "https://docs.example/guide/courses"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [r.verdict for r in url_filter.judge(pages, url_model, rules=()).orderBy("page_id").collect()]
    assert got == ["block"] * 3 + ["allow"] * 3


def test_quality_on_held_out_documents(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    rows, labels = [], []
    for i in range(900):  # invented: a quarter shout, a quarter insult
        text, kind = rng.choices(words, k=rng.randrange(20, 200)), i % 4
        if kind == 1:
            text = [w.upper() + "!!" for w in text]
        if kind == 2:
            text[3:6] = ["dolt", "oaf", "dolt"]
        rows.append((i, " ".join(text)))
        labels.append((i, int(kind != 1), int(kind == 2)))
    docs = frame(spark, [*rows, (None, None), (5000, ""), (5001, "w1 " * 9)])
    model = quality.fit(docs, spark.createDataFrame(labels[:600], "doc_id long, quality int, toxic int"))
    got = quality.select(docs, model)
    assert got.columns == [*docs.columns, "log_weight"]
    kept = {r.doc_id for r in got.collect()}
    clean = {i for i, q, t in labels[600:] if q and not t}
    foul = {i for i, *_ in labels[600:]} - clean
    assert len(kept & clean) >= 0.97 * len(clean) and len(kept & foul) <= 0.03 * len(foul)
    assert abs(quality.select(docs, model, keep=100).count() - 100) <= 2
    assert quality.select(docs.limit(0), model).collect() == []
    none = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert quality.select(docs, none).count() == docs.count()


def test_urls_after_an_observed_write(spark):
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get == {"n": 3}
    urls = spark.createDataFrame([("http://bad.example/x", 1), ("http://good.example/y", 0)], "url string, label int")
    found = url_filter.judge(urls.withColumn("page_id", F.lit(1)), url_filter.train(urls), rules=()).collect()
    assert len(found) == 2
