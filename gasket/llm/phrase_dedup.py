"""Removal of word passages that occur elsewhere, by repeated-phrase automata."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate, compress
from zlib import crc32

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasket.llm.repeats import Units, drop_repeats

PASSAGE_WORDS = 35
_WITH_SPACE = re.compile(rb"[^ \t-\r]+[ \t-\r]*").findall


def _confirm(length: int):
    """Which passages of pieces around the same seeds occur twice, compared as text."""
    def find(pieces: list[bytes], counts: list[int]) -> list[list[tuple[int, int]]]:
        passages, times = [], Counter()
        for piece, n in zip(pieces, counts):
            edges = [-1, *(i for i, c in enumerate(piece) if c == 32), len(piece)]
            own = [piece[a + 1:b] for a, b in zip(edges, edges[length:])]
            passages.append(own)
            for passage in own:
                times[passage] += n
        return [_spans([times[p] > 1 for p in own]) for own in passages]

    return find


def _spans(flags: list[bool]) -> list[tuple[int, int]]:
    """The first and last place of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.r_[0, np.asarray(flags, np.int8), 0]))
    return [(int(a), int(b) - 1) for a, b in edges.reshape(-1, 2)]


class _Codes(dict):
    """Two characters for each word of the phrases, from alphabets of their own.

    A node of the automaton is left by searching its edges one by one, so few
    symbols after each other are much faster than one symbol for each word.
    """

    def __missing__(self, word: bytes) -> str:
        code = self[word] = chr(0x10001 + len(self) // 256) + chr(len(self) % 256)
        return code


def _locate(length: int):
    """Find every occurrence of a shard's repeated phrases with one automaton, and cut them out."""
    def cut(texts: list[bytes], phrases: list[tuple[int, int, int]]) -> list[tuple]:
        words, codes = [t.split() for t in texts], _Codes()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for row, first, last in phrases:
            phrase = words[row][first:last + length]
            automaton.add_word("".join(map(codes.__getitem__, phrase)), len(phrase))
        automaton.make_automaton()
        out = []
        for text, own in zip(texts, words):
            depth = [0] * (len(own) + 1)
            hit = False
            if phrases and len(own) >= length:
                for end, size in automaton.iter("".join([codes.get(w, "\U00010000\0") for w in own])):
                    depth[end // 2 + 1 - size] += 1
                    depth[end // 2 + 1] -= 1
                    hit = True
            if hit:
                keep = [not d for d in accumulate(depth[:-1])]
                text = b"".join(compress(_WITH_SPACE(text.lstrip(b" \t\n\r\x0b\f")), keep))
            out.append((text, len(own), len(own) - sum(keep) if hit else 0))
        return out

    return cut


def drop_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without words in any passage that also stands elsewhere.

    A passage is ``passage_words`` consecutive words; it repeats if it starts
    at any other place, in the same document or another, as the texts were
    given.  All its words go, at every place.  White space separates words and
    stays with the word before it.  ``n_words`` and ``n_removed`` are added or
    replaced.  Passages that repeat are confirmed as text and compiled into one
    Aho-Corasick automaton for each shard of documents, through which every
    document of the shard runs.  Null and empty texts have no words and come
    out empty.  Repeated rows repeat each other; other columns pass through; an
    empty table gives no rows.
    """
    units = Units(bytes.split, lambda words: np.fromiter(map(crc32, words), np.uint32, len(words)), b" ".join,
                  passage_words, min(3, passage_words.bit_length() - 1))
    found = drop_repeats(docs, units, _confirm(passage_words), _locate(passage_words), "n_words long, n_removed long", places=False)
    return found.withColumn("text", F.col("text").cast("string"))
