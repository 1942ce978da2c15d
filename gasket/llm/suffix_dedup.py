"""Removal of byte strings that occur elsewhere, by suffix arrays built in two stages."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from gasket.llm.repeats import Units, drop_repeats

STRING_BYTES = 400
_TABLE = np.random.default_rng(5).integers(0, 2**63, 256, np.uint64)


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """The starts of all suffixes of ``text``, sorted by at least their first ``depth`` bytes.

    Suffixes smaller than the one that starts a byte later are sorted directly.
    The others follow from a scan of the buckets of first bytes in order: a
    suffix that has its place gives the one that starts a byte earlier the next
    free place at the front of its own bucket.
    """
    t = np.frombuffer(text, np.uint8)
    n = len(t)
    if not n:
        return np.empty(0, np.int64)
    step = np.r_[np.diff(t.astype(np.int16)), -1]
    turn = np.minimum.accumulate(np.where(step != 0, np.arange(n), n - 1)[::-1])[::-1]
    rises = step[turn] > 0
    up = np.flatnonzero(rises)
    up = up[np.argsort(t[up], kind="stable")]
    edges = np.searchsorted(t[up], np.arange(257))
    front: dict[int, list[np.ndarray]] = defaultdict(list, {int(t[-1]): [np.array([n - 1])]})

    def induce(placed: np.ndarray) -> np.ndarray:
        """Hand the suffixes before ``placed`` to their buckets; returns those of the same bucket."""
        before = placed[placed > 0] - 1
        before = before[~rises[before]]
        same = t[before] == t[before + 1]
        own, before = before[same], before[~same]
        if len(before):
            before = before[np.argsort(t[before], kind="stable")]
            first = t[before]
            for part in np.split(before, np.flatnonzero(first[1:] != first[:-1]) + 1):
                front[int(t[part[0]])].append(part)
        return own

    out = []
    for byte in range(256):
        wave = np.concatenate(front.pop(byte)) if byte in front else up[:0]
        while len(wave):
            out.append(wave)
            wave = induce(wave)
        direct = up[edges[byte]:edges[byte + 1]]
        if len(direct):
            direct = np.array(sorted(direct.tolist(), key=lambda i: text[i:i + depth]))
            out.append(direct)
            induce(direct)
    return np.concatenate(out)


def _find(length: int):
    """Which strings of ``length`` bytes start twice in the pieces: neighbours in the suffix array share them."""
    def find(pieces: list[bytes], counts: list[int]) -> list[list[tuple[int, int]]]:
        text = b"".join(pieces)
        begins = np.cumsum([0, *map(len, pieces)])
        twice = np.zeros(len(text) + 1, bool)
        whole = np.zeros(len(text) + 1, bool)  # a string starts here and ends in the same piece
        for begin, end, n in zip(begins, begins[1:], counts):
            whole[begin:end - length + 1] = True
            twice[begin:end - length + 1] = n > 1
        order = suffix_array(text, length)
        order = order[whole[order]]
        places = order.tolist()
        same = np.fromiter((text[a:a + length] == text[b:b + length] for a, b in zip(places, places[1:])), bool, max(0, len(places) - 1))
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        edges = np.flatnonzero(np.diff(np.r_[False, twice].astype(np.int8))).reshape(-1, 2)
        found: list[list[tuple[int, int]]] = [[] for _ in pieces]
        for (a, b), i in zip(edges.tolist(), (np.searchsorted(begins, edges[:, 0], "right") - 1).tolist()):
            found[i].append((a - int(begins[i]), b - 1 - int(begins[i])))
        return found

    return find


def _cut(length: int):
    def cut(texts: list[bytes], strings: list[tuple[int, int, int]]) -> list[tuple]:
        by: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for row, first, last in strings:
            by[row].append((first, last + length))
        out = []
        for row, text in enumerate(texts):
            kept, end, spans, removed = [], 0, 0, 0
            for a, b in sorted(by.get(row, ())):
                if a > end or not spans:
                    kept.append(text[end:a])
                    spans += 1
                    end = a
                removed += max(0, b - end)
                end = max(end, b)
            out.append((b"".join([*kept, text[end:]]), len(text), removed, spans))
        return out

    return cut


def drop_repeated_strings(docs: DataFrame, string_bytes: int = STRING_BYTES) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without bytes in any string that also starts elsewhere.

    A string is ``string_bytes`` consecutive bytes of one document's UTF-8
    text; it repeats if it starts at any other place, in the same document or
    another, as the texts were given.  ``text`` becomes binary, since a cut can
    fall inside a character.  ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of
    removed bytes) are added or replaced.  Null texts come out empty.  Repeated
    rows repeat each other; other columns pass through; an empty table gives no
    rows.
    """
    units = Units(lambda text: text, lambda text: _TABLE[np.frombuffer(text, np.uint8)], lambda text: text,
                  string_bytes, min(5, string_bytes.bit_length() - 1))
    return drop_repeats(docs, units, _find(string_bytes), _cut(string_bytes), "n_bytes long, n_removed long, n_spans long", places=True)
