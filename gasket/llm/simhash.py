"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint has 64 bits.  Two fingerprints that differ in at most ``d`` bits
differ in at most ``d // 3`` bits in one of three segments of 22, 21 and 21
bits.  The anchors of a segment are the codewords of the perfect binary Golay
code of length 23: every value lies within 3 bits of an anchor.  A fingerprint
is sent to each anchor within ``3 + d // 3`` bits of its segment, so both ends
of any such pair meet at the anchor nearest to one of them.  Fingerprints are
compared only with others at the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gasket.llm.components import connected_components
from gasket.session import reliable_checkpoint

SEED = 42
CODE_LENGTH, RADIUS = 23, 3
GENERATOR = 0b110001110101  # of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
CHUNK_ROWS = 1_000_000
LONG_RUN = 32
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    A-Z count as a-z.  Shingles are runs of ``shingle_words`` words (a shorter
    text is one shingle), repeats included; a bit is 1 if more than half of
    the shingles' XXH64 values have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = [b" ".join(words)] if len(words) < shingle_words else map(
        b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), "<u8", n)
    places = hashes.view(np.uint8).reshape(n, 8) + 256 * np.arange(8)
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fp`` for every row of ``docs`` (``doc_id``, ``text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, fp long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word, as a polynomial over GF(2), divided by the generator."""
    words = words.copy()
    for bit in range(CODE_LENGTH - 1, 10, -1):
        words ^= ((words >> bit) & 1) * (GENERATOR << (bit - 11))
    return words


@cache
def _patterns(weight: int) -> tuple[np.ndarray, np.ndarray]:
    """All 23-bit patterns of at most ``weight`` ones, sorted by syndrome, and where each syndrome's begin."""
    found = np.array([sum(1 << i for i in c) for w in range(weight + 1)
                      for c in combinations(range(CODE_LENGTH), w)], np.int64)
    order = np.argsort(syndromes := _syndrome(found), kind="stable")
    return found[order], np.searchsorted(syndromes[order], np.arange(2049))


def anchors(fps: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor that a fingerprint is sent to: the fingerprint's index and the anchor's number."""
    patterns, starts = _patterns(RADIUS + max_distance // len(SEGMENTS))
    rows, keys = [], []
    for i, (first, length) in enumerate(SEGMENTS):
        words = ((fps.view(np.uint64) >> np.uint64(first)) & np.uint64((1 << length) - 1)).astype(np.int64)
        syndromes = _syndrome(words)
        counts = starts[syndromes + 1] - starts[syndromes]
        row = np.repeat(np.arange(len(fps)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        rows.append(row)
        keys.append((words[row] ^ patterns[starts[syndromes][row] + within]) | (i << CODE_LENGTH))
    return np.concatenate(rows), np.concatenate(keys)


def _spread(fps: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within one run of fingerprints, as trees: each newly reached one and where its tree began."""
    left = np.unique(fps)
    while len(left) > 1:
        root, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            near = (np.bitwise_count(frontier[:64, None] ^ left) <= max_distance).any(axis=0)
            if near.any():
                yield left[near], np.full(near.sum(), root)
            frontier, left = np.concatenate([frontier[64:], left[near]]), left[~near]


def link(keys: np.ndarray, fps: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints at one anchor within ``max_distance`` bits of each other.

    Of ``max_distance + 1`` slices of the 64 bits, such a pair shares one
    exactly, so only fingerprints with the same anchor and slice are compared.
    """
    fps, out = fps.view(np.uint64), [(np.empty(0, np.uint64),) * 2]
    cuts = np.linspace(0, 64, max_distance + 2).astype(int)
    for low, high in zip(cuts, cuts[1:]):
        part = (fps >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)
        order = np.lexsort((part, keys))
        k, p, f = keys[order], part[order], fps[order]
        edges = np.flatnonzero(np.r_[True, (k[1:] != k[:-1]) | (p[1:] != p[:-1]), True])
        size = np.diff(edges)
        for at in np.flatnonzero(size > LONG_RUN):
            out += _spread(f[edges[at]:edges[at + 1]], max_distance)
        run = np.repeat(np.where(size > LONG_RUN, -1, np.arange(len(size))), size)
        for lag in range(1, min(LONG_RUN, size.max(initial=0))):
            at = np.flatnonzero((run[lag:] == run[:-lag]) & (run[lag:] >= 0))
            at = at[np.bitwise_count(f[at] ^ f[at + lag]) <= max_distance]
            out.append((f[at], f[at + lag]))
    return tuple(np.concatenate(x).view(np.int64) for x in zip(*out))


def _links(distinct: DataFrame, max_distance: int) -> DataFrame:
    def replicate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fps = frame["fp"].to_numpy()
            rows, keys = anchors(fps, max_distance)
            yield pd.DataFrame({"anchor": keys, "fp": fps[rows]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [np.empty((2, 0), np.int64)]
        for frame in frames:
            held.append(frame[["anchor", "fp"]].to_numpy().T)
            if sum(x.shape[1] for x in held) >= CHUNK_ROWS:
                keys, fps = np.concatenate(held, axis=1)
                whole = np.searchsorted(keys, keys[-1])  # the last anchor may go on
                yield linked(keys[:whole], fps[:whole])
                held = [np.stack([keys[whole:], fps[whole:]])]
        yield linked(*np.concatenate(held, axis=1))

    def linked(keys: np.ndarray, fps: np.ndarray) -> pd.DataFrame:
        a, b = link(np.ascontiguousarray(keys), np.ascontiguousarray(fps), max_distance)
        return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)}).drop_duplicates()

    spread = distinct.select("fp").mapInPandas(replicate, "anchor long, fp long")
    return spread.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest ``doc_id``
    reachable over links.  Equal fingerprints are merged before anything is
    compared, so a group of copies costs as much as one document.  Null and
    empty texts have fingerprint zero and link like any other.  Repeated rows
    each give a row; a null ``doc_id`` never names a component.  Columns other
    than the two are ignored; an empty table gives no rows.
    """
    fps = reliable_checkpoint(fingerprints(docs, shingle_words))
    distinct = fps.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(_links(distinct, max_distance))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return fps.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
