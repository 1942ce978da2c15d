"""The stages of the corpus pipeline, on a small store and on made-up rows."""

import random

import corpus_pipeline


def test_stages_on_a_store(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    labels = {r.doc_id: r for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, small)
        assert found.columns == columns and found.schema == docs.schema, name
        docs = spark.createDataFrame(found.collect(), docs.schema)
        assert 0 < docs.count() <= before
        before = docs.count()
        if name == "quality classifier":
            kept = {r.doc_id for r in docs.collect()}
            clean = {i for i, r in labels.items() if r.quality and not r.toxic}
            assert len(kept & clean) > 0.9 * len(clean)
    packed = corpus_pipeline.run(spark, small).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}


def test_one_of_each_group(spark, small):
    rng = random.Random(2)  # invented texts
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(80)) for _ in range(6)]
    rows = [(i, t, "en", None, 1) for i, t in enumerate(texts + texts[:3])] + [(0, texts[0], "en", None, 1), (None, texts[1], "en", None, 1)]
    alone = " ".join(f"v{rng.randrange(900)}" for _ in range(80))
    rows += [(None, alone, "en", None, 1)] * 2 + [(None, alone, "en", "other", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, small).collect()
    assert sorted((r.doc_id for r in got), key=str) == [0, 1, 2, 3, 4, 5, None]
    assert len({r.text for r in got}) == 7
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small).collect() == [], name


def test_documents_of_repeated_passages_alone_go(spark, small):
    passage = " ".join(f"word{i}" for i in range(60))  # invented
    rows = [(1, passage, "k"), (2, f"{passage} and more", "k"), (3, "", "k"), (4, None, "k"), (5, "alone", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string")
    got = corpus_pipeline.drop_repeated_passages(spark, docs, small)
    assert {r.doc_id: r.text for r in got.collect()} == {2: "and more", 3: "", 4: "", 5: "alone"}
    assert {r._key for r in corpus_pipeline.keep_one_of_each_group(spark, docs, small).collect()} == {"k"}
