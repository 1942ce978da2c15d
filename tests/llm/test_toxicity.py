"""The recurrent network's slopes, and toxicity scores of unseen and odd documents."""

import random

import numpy as np
import pytest

from gasket.llm import queries, toxicity
from gasket.llm.recurrent import Network


def test_slopes_equal_differences():
    rng = np.random.default_rng(3)
    net = Network({"bad": 1, "the": 2})
    net.weights = {k: rng.normal(0, 0.5, v.shape) for k, v in net.weights.items()}
    words = net.look_up(["bad", "the", "a", "clown", "é"])
    windows, labels = np.array([[0, 1, 2, 3], [4, 4, -1, -1], [-1] * 4, [2, 0, 3, -1]]), np.array([1.0, 0, 0, 1])
    _, slopes = net.gradients(words, windows, labels)
    for name, weights in net.weights.items():
        flat = weights.reshape(-1)
        for i in np.argsort(-np.abs(slopes[name]).ravel())[:3]:
            value, losses = flat[i], []
            for step in (1e-3, -1e-3):
                flat[i] = value + step
                losses.append(net.gradients(words, windows, labels)[0])
            flat[i] = value
            assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(slopes[name].ravel()[i], rel=1e-2, abs=1e-4), name


def test_windows_cover_every_word():
    for n in (0, 1, 16, 32, 33, 48, 49, 1000):
        starts, counts = toxicity.window_starts(np.array([n, 5]))
        covered = {w for s in starts[:counts[0]] for w in range(s, s + toxicity.WINDOW)}
        assert covered >= set(range(n)) and counts[1] == 1 and (starts[:counts[0]] < max(n, 1)).all()


def made_up(rng, n):
    """Made-up texts of invented words; a third is labelled 1 and holds one of three invented insults here and there."""
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 6))) for _ in range(300)]
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(20, 300))
        if i % 3 == 0:
            for at in range(rng.randint(0, 9), len(words), 30):
                words[at] = rng.choice(["Zorkhead", "grubwit,", "FLIMBAG"])
        yield i, " ".join(words), int(i % 3 == 0)


def test_unseen_and_odd_documents(spark):
    rows = list(made_up(random.Random(5), 600))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400] + [(1, None), (9999, 1)], "doc_id long, toxic int")
    scorer = toxicity.fit(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.score(docs, scorer).collect()}
    right = [(found[i] >= 0.5) == y for i, _, y in rows if i >= 400]
    assert sum(right) >= 0.95 * len(right)

    end = "lona mire " * 400_000 + "zorkhead flimbag grubwit zorkhead"
    odd = [(1, None), (2, ""), (3, "?! --"), (4, rows[3][1]), (4, rows[3][1]), (None, "lona"), (5, end)]
    scores = toxicity.score(spark.createDataFrame([(*r, 1.0, 0) for r in odd], "doc_id long, text string, score double, toxic int"), scorer)
    assert scores.columns == ["doc_id", "score"]
    got = [(r.doc_id, r.score) for r in scores.collect()]
    by_id = dict(got)
    assert len(got) == len(odd) and by_id[1] == by_id[2] == by_id[3] < 0.5 and by_id[5] > 0.5 and got.count((4, by_id[4])) == 2
    assert all(0 <= s <= 1 for s in by_id.values())
    assert toxicity.score(docs.limit(0), scorer).count() == 0
    alone = toxicity.fit(docs, labels.where("toxic = 0"))  # one class only: nothing to learn
    assert [r.score for r in toxicity.score(docs.limit(5), alone).collect()] == pytest.approx([0.01] * 5)
    assert scorer.scores([None, ""]) == pytest.approx([by_id[1]] * 2)


def test_scores_of_stored_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    found = queries.toxicity_scores(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id", "left").collect()
    assert len(found) == docs.count() and {r.predicted for r in found} == {0, 1}
    mean = lambda toxic: np.mean([r.score for r in found if r.held_out and r.toxic == toxic])
    assert mean(1) > mean(0) + 0.3
