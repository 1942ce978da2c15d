"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words.  A word enters as two vectors side by side: its own,
if it is in the vocabulary, and the mean of those of its character trigrams.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

TRIGRAMS = 1 << 13
EPOCHS, LEAST_STEPS, RATE = 6, 700, 0.015  # passes over the windows (small sets get more), and the size of a step
DAMPING = 0.01  # keeps steps small for inputs that few texts have, so that texts are not learnt by heart
WORD, CHARACTERS, HIDDEN = 12, 12, 12  # sizes of the two inputs and of each direction's state


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summed(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows: the sum of the rows of each key; keys below 0 are padding."""
    order = np.argsort(keys, kind="stable")
    order = order[np.searchsorted(keys[order], 0):]
    table, (found, starts) = np.zeros((size, rows.shape[1]), rows.dtype), np.unique(keys[order], return_index=True)
    if len(found):
        table[found] = np.add.reduceat(rows[order], starts)
    return table


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the words' bytes, end marks included, and where each word's begin."""
    joined = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode(), np.uint8).astype(np.uint32)
    starts = np.flatnonzero(joined == 2)
    hashed = ((joined[:-2] * 961 + joined[1:-1] * 31 + joined[2:]) * np.uint32(2654435761) >> np.uint32(19)) % TRIGRAMS
    inside = np.ones(len(hashed), bool)
    inside[np.concatenate([starts[1:] - 1, starts[1:] - 2])] = False  # these reach into the next word
    return hashed[inside].astype(np.int64), starts - 2 * np.arange(len(starts))


@dataclass
class Words:
    """Distinct words as places in the tables: one each for the word, ``counts`` of them for its trigrams."""

    known: np.ndarray
    grams: np.ndarray
    counts: np.ndarray

    def __getitem__(self, numbers: np.ndarray) -> Words:
        counts = self.counts[numbers]
        first = (np.cumsum(self.counts) - self.counts)[numbers]
        places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        return Words(self.known[numbers], self.grams[places], counts)


@dataclass
class Network:
    """Weights by name, and the vocabulary that numbers the known words from 1."""

    vocabulary: dict[str, int]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if not self.weights:
            rng = np.random.default_rng(0)
            small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
            self.weights = {"words": small(len(self.vocabulary) + 1, WORD), "characters": small(TRIGRAMS, CHARACTERS),
                            "attention": small(2 * HIDDEN), "out": small(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
            for way in ("ahead", "back"):
                self.weights |= {f"{way}_in": small(WORD + CHARACTERS, 3 * HIDDEN) * 3, f"{way}_state": small(HIDDEN, 3 * HIDDEN) * 3,
                                 f"{way}_bias": np.zeros(3 * HIDDEN, np.float32)}

    def look_up(self, words: list[str]) -> Words:
        """Where the tables hold the inputs of distinct words."""
        grams, starts = trigrams(words)
        return Words(np.array([self.vocabulary.get(w, 0) for w in words], np.int64), grams, np.diff(starts, append=len(grams)))

    def vectors(self, words: Words) -> np.ndarray:
        """The words' input vectors."""
        mean = np.add.reduceat(self.weights["characters"][words.grams], np.cumsum(words.counts) - words.counts) / words.counts[:, None]
        return np.hstack([self.weights["words"][words.known], mean]).astype(np.float32)

    def _read(self, way: str, gates: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """One direction's state after each word (steps x windows x state); places below 0 are padding."""
        steps = range(windows.shape[1]) if way == "ahead" else reversed(range(windows.shape[1]))
        state, out = np.zeros((len(windows), HIDDEN), np.float32), np.zeros((windows.shape[1], len(windows), HIDDEN), np.float32)
        weights = self.weights[f"{way}_state"]
        for t in steps:
            given, own = gates[windows[:, t]], state @ weights
            both = _sigmoid(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            reset, stay = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            there = (windows[:, t] >= 0)[:, None]
            before, state = state, np.where(there, new + stay * (state - new), state)
            out[t] = state
            if keep is not None:
                keep.append((t, before, own, reset, stay, new, there))
        return out

    def gates(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """What the words alone add to the gates of either direction; the last row is for padding."""
        return {way: np.vstack([vectors @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"], np.zeros((1, 3 * HIDDEN), np.float32)])
                for way in ("ahead", "back")}

    def logits(self, gates: dict[str, np.ndarray], windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The network's answer for windows of word numbers; an empty window gets the bias alone."""
        notes = {way: [] if keep is not None else None for way in gates}
        states = np.concatenate([self._read(way, gates[way], windows, notes[way]) for way in ("ahead", "back")], 2)
        appeal = np.where(windows.T >= 0, states @ self.weights["attention"], -1e9)
        weight = np.exp(appeal - appeal.max(0)) * (windows.T >= 0)
        weight = (weight / np.maximum(weight.sum(0), 1e-9)).astype(np.float32)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep |= {"notes": notes, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["bias"]

    def gradients(self, words: Words, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean logistic loss over the windows, and its slope for every weight."""
        w, kept = self.weights, {}
        vectors = self.vectors(words)
        chance = _sigmoid(self.logits(self.gates(vectors), windows, kept))
        loss = -np.mean(np.log(np.where(labels == 1, chance, 1 - chance) + 1e-9))
        slope = ((chance - labels) / len(labels)).astype(np.float32)
        states, weight, pooled = kept["states"], kept["weight"], kept["pooled"]
        found = {"out": pooled.T @ slope, "bias": slope.sum(keepdims=True)}
        to_pooled = slope[:, None] * w["out"]
        to_weight = np.einsum("bh,tbh->tb", to_pooled, states)
        to_appeal = weight * (to_weight - (weight * to_weight).sum(0))
        found["attention"] = np.einsum("tb,tbh->h", to_appeal, states)
        to_states = weight[:, :, None] * to_pooled + to_appeal[:, :, None] * w["attention"]
        to_vectors = np.zeros_like(vectors)
        for way, part in (("ahead", slice(HIDDEN)), ("back", slice(HIDDEN, None))):
            to_places, to_own_weights = np.zeros((*states.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(w[f"{way}_state"])
            carried = np.zeros((len(windows), HIDDEN), np.float32)
            for t, before, own, reset, stay, new, there in reversed(kept["notes"][way]):
                carried = carried + to_states[t][:, part]
                passed = np.where(there, carried, 0)
                to_new = passed * (1 - stay) * (1 - new * new)
                to_stay = passed * (before - new) * stay * (1 - stay)
                to_reset = to_new * own[:, 2 * HIDDEN:] * reset * (1 - reset)
                to_given = np.hstack([to_reset, to_stay, to_new])
                to_own = np.hstack([to_reset, to_stay, to_new * reset])
                to_places[t] = to_given
                to_own_weights += before.T @ to_own
                carried = np.where(there, passed * stay + to_own @ w[f"{way}_state"].T, carried)
            to_gates = _summed(windows.T.ravel(), to_places.reshape(-1, 3 * HIDDEN), len(vectors))
            found |= {f"{way}_in": vectors.T @ to_gates, f"{way}_bias": to_gates.sum(0), f"{way}_state": to_own_weights}
            to_vectors += to_gates @ w[f"{way}_in"].T
        found["words"] = _summed(words.known, to_vectors[:, :WORD], len(w["words"]))
        found["characters"] = _summed(words.grams, np.repeat(to_vectors[:, WORD:] / words.counts[:, None], words.counts, 0), TRIGRAMS)
        return float(loss), found

    def train(self, words: Words, windows: np.ndarray, labels: np.ndarray, texts: np.ndarray, batch: int = 128) -> None:
        """Fit to windows of numbers into ``words`` that have the labels of their ``texts`` (ascending numbers).

        Most windows of a text labelled 1 may be harmless.  So after a first
        third of the passes, only those count that the network itself finds
        telling, or else the text's highest one.
        """
        starts = np.flatnonzero(np.diff(texts, prepend=-1))
        chosen = np.arange(len(windows))
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        rng, step = np.random.default_rng(1), 0
        epochs = max(EPOCHS, LEAST_STEPS * batch // len(windows))
        for epoch in range(epochs):
            if epoch >= epochs / 3:
                logits = self.logits(self.gates(self.vectors(words)), windows)
                highest = np.repeat(np.maximum.reduceat(logits, starts), np.diff(starts, append=len(windows)))
                chosen = np.flatnonzero((labels == 0) | (logits >= np.minimum(highest, 2)))
            order = rng.permutation(chosen)
            for start in range(0, len(order), batch):
                these = order[start:start + batch]
                numbers, local = np.unique(windows[these], return_inverse=True)
                local = local.reshape(len(these), -1)
                if numbers[0] < 0:  # padding keeps its number
                    numbers, local = numbers[1:], local - 1
                if not len(numbers):
                    continue
                _, slopes = self.gradients(words[numbers], local, labels[these])
                step += 1
                for name, slope in slopes.items():
                    first[name] += 0.1 * (slope - first[name])
                    second[name] += 0.01 * (slope * slope - second[name])
                    scale = second[name] + (DAMPING * second[name].max() if name in ("words", "characters") else 0)
                    change = first[name] / (1 - 0.9 ** step) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-6)
                    self.weights[name] -= (RATE * (1 - epoch / epochs) * change).astype(np.float32)
