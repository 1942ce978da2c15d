"""Removal of repeated passages and strings against plain scans of made-up texts."""

import random
from collections import Counter

import pytest

from gasket.llm import phrase_dedup, repeats, suffix_dedup

SCHEMA = "text string, doc_id long, shard int, seed string, _n double"


def texts():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)] + ["é", "日本", "a"]
    shared = [" ".join(rng.choices(words, k=rng.randrange(8, 90))) for _ in range(6)]
    out = []
    for i in range(80):
        parts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(shared))
        out.append(rng.choice([" ", "\n", "  "]).join(parts))
    long = " ".join(rng.choices(words, k=20000))
    return [*out, *out[:5], None, None, "", " \t ", "the " * 300, "x" * 700, "ab" * 300, "ba" * 250, long, "y " + long[:9000]]


def frame(spark, given):
    return spark.createDataFrame([(t, i if i % 9 else None, 7, "s", 0.5) for i, t in enumerate(given)], SCHEMA)


def brute(items, length):
    times = Counter(tuple(x[i:i + length]) for x in items for i in range(len(x) - length + 1))
    for x in items:
        gone = [False] * len(x)
        for i in range(len(x) - length + 1):
            if times[tuple(x[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        yield gone


@pytest.fixture(params=[(1 << 23, 2000), (20_000, 2000), (1 << 23, 3), (20_000, 3)])
def shard_bytes(request, monkeypatch):
    size, places = request.param
    monkeypatch.setattr(repeats, "SHARD_BYTES", size)
    monkeypatch.setattr(repeats, "CHUNK_BYTES", size // 8)
    monkeypatch.setattr(repeats, "MANY_PLACES", places)


def test_passages(spark, shard_bytes):
    given = texts()
    items = [(t or "").encode().split() for t in given]
    want = [(i if i % 9 else None, b" ".join(w for w, g in zip(x, gone) if not g).decode(), len(x), sum(gone))
            for i, (x, gone) in enumerate(zip(items, brute(items, 20)))]
    got = phrase_dedup.drop_repeated_passages(frame(spark, given), 20)
    assert got.columns == ["text", "doc_id", "shard", "seed", "_n", "n_words", "n_removed"]
    assert sorted(((r.doc_id, " ".join(r.text.split()), r.n_words, r.n_removed) for r in got.collect()), key=str) == sorted(want, key=str)


def test_strings(spark, shard_bytes):
    given = texts()
    items = [(t or "").encode() for t in given]
    want = [(i if i % 9 else None, bytes(b for b, g in zip(x, gone) if not g), len(x), sum(gone),
             sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)))
            for i, (x, gone) in enumerate(zip(items, brute(items, 100)))]
    got = suffix_dedup.drop_repeated_strings(frame(spark, given), 100).collect()
    assert sorted(((r.doc_id, bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in got), key=str) == sorted(want, key=str)


def test_a_common_phrase_does_not_gather_its_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 100_000)
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 2500)
    monkeypatch.setattr(repeats, "MANY_PLACES", 200)
    rng = random.Random(3)
    phrase = " ".join(f"p{i}" for i in range(19))
    given = [" ".join([*(f"w{rng.randrange(10**9)}" for _ in range(19)), phrase, *(f"w{rng.randrange(10**9)}" for _ in range(19))])
             for _ in range(2500)]
    given.append(given[7])
    plain = phrase_dedup._confirm

    def confirm(length):
        def find(pieces, counts):
            assert len(pieces) < 500, "too many pieces in one task"
            return plain(length)(pieces, counts)
        return find

    monkeypatch.setattr(phrase_dedup, "_confirm", confirm)
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in phrase_dedup.drop_repeated_passages(docs, 20).collect()}
    assert {i: n for i, n in got.items() if n} == {7: 57, 2500: 57}


def test_unchanged_texts_keep_their_spacing(spark):
    got = phrase_dedup.drop_repeated_passages(frame(spark, [" a\n b  c\t"])).collect()
    assert got[0].text == " a\n b  c\t"


def test_empty_table(spark):
    assert phrase_dedup.drop_repeated_passages(frame(spark, [])).collect() == []
    assert suffix_dedup.drop_repeated_strings(frame(spark, [])).collect() == []


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    for alphabet in (b"a", b"ab", b"abc\xff\x00", bytes(range(256))):
        text = bytes(rng.choices(alphabet, k=600))
        assert suffix_dedup.suffix_array(text, 600).tolist() == sorted(range(600), key=lambda i: text[i:])
