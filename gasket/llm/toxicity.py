"""Toxicity scores of whole documents, by a recurrent network that reads every overlapping window of words."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gasket.llm.recurrent import Network

WINDOW, STEP = 32, 16  # words in a window, and between the starts of two
FIT_DOCUMENTS = 1_500  # labelled documents of each class that the network is fitted to, at most
FIT_WINDOWS = 10  # windows of each of them, at most, spread evenly over its text
KNOWN_SHARE = 0.01  # a known word occurs in this share of them, and in three at least
CHUNK_WORDS = 500_000  # words scored at once; a longer text is scored alone
_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits."""
    return _WORD.findall((text or "").lower())


def window_starts(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each text's windows, counted from its first word, and the number of windows of each text (one at least)."""
    windows = np.maximum(1, -(-(n_words - (WINDOW - STEP)) // STEP))
    before = np.cumsum(windows) - windows
    return (np.arange(windows.sum()) - np.repeat(before, windows)) * STEP, windows


def _windows(texts: list[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words, the windows of all texts as their numbers (-1 is padding), and how many each text has."""
    numbers: dict[str, int] = {}
    flat = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words] + [-1], np.int64)
    lengths = np.array([len(words) for words in texts], np.int64)
    starts, counts = window_starts(lengths)
    ends = np.repeat(np.cumsum(lengths), counts)
    places = (ends - np.repeat(lengths, counts) + starts)[:, None] + np.arange(WINDOW)
    return list(numbers), np.where(places < ends[:, None], flat[np.minimum(places, len(flat) - 1)], -1), counts


@dataclass
class Scorer:
    """A fitted network, and the line that turns a text's highest window into a score."""

    network: Network
    slope: float = 1.0
    offset: float = 0.0

    def highest(self, texts: list[str | None]) -> np.ndarray:
        """Each text's highest window."""
        found, part, size = [], [], 0
        for i, text in enumerate(texts):
            part.append(words_of(text))
            size += len(part[-1])
            if size >= CHUNK_WORDS or i == len(texts) - 1:
                words, windows, counts = _windows(part)
                gates = self.network.gates(self.network.vectors(self.network.look_up(words)))
                logits = np.concatenate([self.network.logits(gates, windows[at:at + 2048]) for at in range(0, len(windows), 2048)])
                found.append(np.maximum.reduceat(logits, np.cumsum(counts) - counts))
                part, size = [], 0
        return np.concatenate(found) if found else np.zeros(0)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.highest(texts).astype(float) + self.offset, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Scorer:
    """Train on the labelled rows of ``docs`` (``doc_id``, ``text``), of which a bounded sample reaches the driver.

    At most ``FIT_DOCUMENTS`` labels of each class, the same ones each time,
    give at most ``FIT_WINDOWS`` windows each.  A window has its document's label; the
    line from highest window to score is fitted to these documents, weighted
    as the classes are among all labels.  Null
    labels and texts are left out.  Without both classes every score is the
    share of toxic rows.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("_label"))
    totals = dict(known.groupBy("_label").count().collect())
    chosen = [known.where(F.col("_label") == value).orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(FIT_DOCUMENTS)
              for value in (0, 1)]
    spread = F.udf(_sampled, "array<string>", useArrow=False)
    # The chosen ids are few, so the documents stay where they are and only the windows leave their tasks.
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    found = sorted(rows.select("_label", spread("text").alias("windows")).collect())
    targets = np.array([r["_label"] for r in found], np.float32)
    if len(set(targets)) < 2:
        share = min(max(float(targets.mean()) if len(targets) else 0.0, 0.01), 0.99)
        return Scorer(Network({}), 0.0, float(np.log(share / (1 - share))))

    return fitted([r["windows"] for r in found], targets, totals)


def fitted(sampled: list[list[str]], targets: np.ndarray, totals: dict[int, int]) -> Scorer:
    """A scorer trained on windows of texts, their labels and the number of labels of each class."""
    texts = [[window.split(" ") if window else [] for window in text] for text in sampled]
    seen = Counter(w for text in texts for w in {w for window in text for w in window})
    common = sorted(w for w, n in seen.items() if n >= max(3, KNOWN_SHARE * len(texts)))
    scorer = Scorer(Network({w: i for i, w in enumerate(common, 1)}))
    words, windows, counts = _windows([window for text in texts for window in text])
    per_text = np.array([len(text) for text in texts])
    found = scorer.network.look_up(words)
    scorer.network.train(found, windows, np.repeat(targets, per_text), np.repeat(np.arange(len(texts)), per_text))
    gates = scorer.network.gates(scorer.network.vectors(found))
    highest = np.maximum.reduceat(scorer.network.logits(gates, windows), np.cumsum(per_text) - per_text)
    weights = np.where(targets == 1, totals[1] / targets.sum(), totals[0] / (1 - targets).sum())
    scorer.slope, scorer.offset = _line(highest.astype(float), targets, weights / weights.mean())
    return scorer


def _sampled(text: str) -> list[str]:
    """Up to ``FIT_WINDOWS`` windows of a text, spread evenly."""
    words = words_of(text)
    starts, _ = window_starts(np.array([len(words)]))
    picked = starts[np.unique(np.linspace(0, len(starts) - 1, FIT_WINDOWS).astype(int))]
    return [" ".join(words[s:s + WINDOW]) for s in picked]


def _line(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope (above 0) and offset of a weighted logistic regression on one number, by Newton's method."""
    slope, offset = 1.0, 0.0
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        spread = weights * chance * (1 - chance) + 1e-6
        columns = np.stack([x, np.ones_like(x)])
        gradient = columns @ (weights * (chance - labels)) + 0.01 * np.array([slope - 1, 0])
        change = np.linalg.solve((columns * spread) @ columns.T + 0.01 * np.eye(2), gradient)
        slope, offset = max(slope - change[0], 0.05), offset - change[1]
    return slope, offset


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``, from its whole text alone.

    A null or empty text, and one without letters or digits, is scored as an
    empty window.  Repeated rows each get a row; other columns are ignored.
    The network is sent to the executors once; its size is bounded by the
    number of known words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf(DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(sent.value.scores(texts.tolist()))

    return docs.select("doc_id", scored("text").alias("score"))
