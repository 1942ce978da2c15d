"""Selection of documents like a target, by importance resampling.

A document's features are hashed word n-grams: its words, and runs of one
repeated word with the word left out.  Two generative models give each feature
a probability: one of the target (labelled good and not toxic), one of raw text
(all labelled documents).  The log of their ratio, drawn towards zero by its
own standard errors, is the feature's weight; a document's log weight is the
sum.  The best ``k`` documents by log weight plus Gumbel noise are a sample
without replacement in proportion to the (sharpened) importance weights.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasket.operators.keyed import assign_ids
from gasket.session import reliable_checkpoint

BUCKETS = 1 << 18
MAX_LABELLED = 200_000
ERRORS = 1.5  # standard errors that a weight gives up
SHARPNESS = 50.0
_TOKENS = re.compile(rb"[^\s!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+").findall


def features(text: bytes | None) -> np.ndarray:
    """The distinct hashed n-grams of a text; none for a null or empty one."""
    words = _TOKENS((text or b"").lower())
    same = bytes(map(operator.eq, words, words[1:]))
    runs = [b"\0" * n for n in (2, 4, 8) if b"\1" * n in same]
    return np.unique(np.fromiter((crc32(w) % BUCKETS for w in (*set(words), *runs)), np.int64))


@dataclass(frozen=True)
class Model:
    """A weight for each feature, and the log weight that best parts the labelled documents."""

    weights: np.ndarray
    cut: float

    def log_weight(self, text: Column) -> Column:
        """The log importance weight of a text column."""
        weights = self.weights  # sent with the function: BUCKETS numbers

        @F.pandas_udf("double")
        def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                yield pd.Series([float(weights[features(t)].sum()) for t in batch], dtype="float64")

        return score(text.cast("binary"))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Learn the two models from ``docs`` joined to ``labels`` (``doc_id, quality, toxic``).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their id; their ids are broadcast.  Rows without an id or a label are left
    out.  Without labelled documents every document weighs the same.
    """
    known = labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy("doc_id").agg(
        F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(known), "doc_id")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, BUCKETS + 1), np.int64)  # the last place counts documents
        for frame in frames:
            for text, good in zip(frame["text"], frame["good"]):
                seen[int(good), features(text)] += 1
                seen[int(good), BUCKETS] += 1
        for good in (0, 1):
            at = np.flatnonzero(seen[good])
            yield pd.DataFrame({"good": good, "feature": at, "n": seen[good, at]})

    counts = rows.select("text", "good").mapInPandas(count, "good int, feature int, n long")
    found = counts.groupBy("feature").agg(F.sum("n"), F.sum(F.col("n") * F.col("good"))).toPandas()  # BUCKETS + 1 rows
    raw, target = np.full((2, BUCKETS + 1), 0.5)
    raw[found.iloc[:, 0]] += found.iloc[:, 1]
    target[found.iloc[:, 0]] += found.iloc[:, 2]
    ratio = np.log(target / target[-1]) - np.log(raw / raw[-1])
    error = ERRORS * np.sqrt(1 / target + 1 / raw)
    weights = (np.sign(ratio) * np.maximum(0, np.abs(ratio) - error))[:-1]
    weighed = rows.select("good", Model(weights, 0.0).log_weight(F.col("text")).alias("w"))
    best = weighed.groupBy(F.round("w", 2).alias("w")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("w")
    if not len(best) or not best.good.sum() or not best.bad.sum():
        return Model(weights, -np.inf)
    # Below each value: bad ones caught less good ones lost, as shares.
    gain = (best.bad.cumsum() / best.bad.sum() - best.good.cumsum() / best.good.sum()).to_numpy()
    at = int(gain.argmax())
    return Model(weights, float(best.w.iloc[at]) + 0.005 if gain[at] > 0 else -np.inf)


def _key(log_weight: str, seed: int) -> Column:
    """Sharpened log weight plus Gumbel noise that depends on the document alone."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.coalesce(F.length("text"), F.lit(-1))), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return SHARPNESS * F.col(log_weight) - F.log(-F.log(uniform))


def select(docs: DataFrame, model: Model, keep: int | None = None, seed: int = 0) -> DataFrame:
    """The ``keep`` documents of ``docs`` (``doc_id``, ``text``) that importance resampling draws.

    Without ``keep``, as many as have a log weight above the model's cut.  All
    columns pass through; ``log_weight`` is added or replaced.  Null and empty
    texts have log weight 0.  Equal rows are drawn together, so the sample can
    exceed ``keep`` by ties; an empty table gives no rows.
    """
    weighed = docs.withColumn("log_weight", model.log_weight(F.col("text")))
    keys = reliable_checkpoint(weighed.select("log_weight", _key("log_weight", seed).alias("key")))
    if keep is None:
        keep = keys.where(F.col("log_weight") > model.cut).count()
    last = assign_ids(keys.select("key"), [F.desc("key")], 1, "rank").where(F.col("rank") == keep).first()
    if not last:
        return weighed if keep else weighed.limit(0)
    return weighed.where(_key("log_weight", seed) >= last["key"])
