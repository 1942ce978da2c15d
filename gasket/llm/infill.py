"""Fill-in-the-middle documents: a text's middle moves behind its prefix and suffix, marked by sentinels.

A batch of texts is one run of bytes.  The cuts are found by one scan for the
first bytes of characters; a difference array then says by how much each
segment is displaced, its running sum by how much each byte is, and all bytes of
the batch are put in their new places at once.  The way back takes the segments'
bounds from the sentinels and fetches every byte from where it went.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)  # all three have this length
# The order of segments after each form's sentinels; 0, 1 and 2 are prefix, middle and suffix.
LAYOUTS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}
CHUNK_BYTES = 8 << 20  # texts moved at once; a longer one is moved alone


def _starts(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start if each follows the one before; the last entry is the total."""
    return np.concatenate(([0], np.cumsum(lengths)))


def _displaced(size: int, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """The place of each of ``size`` bytes if the segments that start ``at`` ascending bytes start at ``to`` instead."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, at, np.diff(to - at, prepend=0))
    return np.arange(size) + np.cumsum(change)[:-1]


def _layout(forms: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[bytes, np.ndarray]]:
    """For segment ``lengths`` (texts x 3): each output's start, each segment's place in it, and the sentinels' places."""
    size = lengths.sum(1)
    outputs = _starts(size + np.where(forms == "plain", 0, 3 * MARK))
    places, marks = _starts(lengths.ravel())[:-1].reshape(-1, 3), {m: [] for m in (PREFIX, SUFFIX, MIDDLE)}
    places = places - _starts(size)[:-1, None] + outputs[:-1, None]  # as in a plain text
    for form, order in LAYOUTS.items():
        these = np.flatnonzero(forms == form)
        at = outputs[these]
        for mark, segment in order:
            marks[mark].append(at)
            places[these, segment] = at + MARK
            at = at + MARK + lengths[these, segment]
    return outputs, places, {m: np.concatenate(found) for m, found in marks.items()}


def arrange(texts: list[bytes], prefix: np.ndarray, middle: np.ndarray, forms: np.ndarray) -> list[bytes]:
    """The texts in their forms; ``prefix`` and ``middle`` are lengths in characters."""
    data, ends = np.frombuffer(b"".join(texts), np.uint8), _starts(np.array([len(t) for t in texts], np.int64))
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(characters, ends[:-1])
    cuts = np.stack([ends[:-1], characters[first + prefix], characters[first + prefix + middle], ends[1:]], 1)
    outputs, places, marks = _layout(forms, np.diff(cuts, axis=1))
    out = np.empty(outputs[-1], np.uint8)
    out[_displaced(len(data), cuts[:, :3].ravel(), places.ravel())] = data
    for mark, at in marks.items():
        out[at[:, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
    return [out[a:b].tobytes() for a, b in zip(outputs, outputs[1:])]


def recover(outputs: list[bytes], forms: np.ndarray) -> list[bytes]:
    """The texts that :func:`arrange` put in these forms."""
    out, ends = np.frombuffer(b"".join(outputs), np.uint8), _starts(np.array([len(t) for t in outputs], np.int64))
    cut = forms != "plain"
    lengths = np.stack([np.diff(ends), np.zeros(len(forms), np.int64), np.zeros(len(forms), np.int64)], 1)
    opening = np.flatnonzero((out[:-2] == ord("<")) & (out[2:] == ord(">")) & np.isin(out[1:-1], np.frombuffer(b"PSM", np.uint8)))
    opening = opening[cut[np.searchsorted(ends, opening, "right") - 1]].reshape(-1, 3)  # a cut text has no other sentinel
    found = np.diff(np.concatenate([opening, ends[1:][cut, None]], 1), axis=1) - MARK
    for form, order in LAYOUTS.items():
        these = forms[cut] == form
        for n, (_, segment) in enumerate(order):
            lengths[np.flatnonzero(cut)[these], segment] = found[these, n]
    _, places, _ = _layout(forms, lengths)
    ends = _starts(lengths.sum(1))
    data = out[_displaced(ends[-1], _starts(lengths.ravel())[:-1], places.ravel())]
    return [data[a:b].tobytes() for a, b in zip(ends, ends[1:])]


def _chunks(texts: pa.Array) -> Iterator[slice]:
    """Slices of a batch that hold about ``CHUNK_BYTES``."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text.as_buffer()) if text.is_valid else 0
        if size >= CHUNK_BYTES:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


@F.arrow_udf(BinaryType())
def _arranged(text: pa.Array, prefix: pa.Array, middle: pa.Array, form: pa.Array) -> pa.Array:
    numbers = [a.to_numpy(zero_copy_only=False).astype(np.int64) for a in (prefix, middle)]
    forms = np.array(form.to_pylist(), object)
    return pa.array([t for s in _chunks(text) for t in arrange(text[s.start:s.stop].to_pylist(), *(a[s] for a in numbers), forms[s])], pa.binary())


@F.arrow_udf(BinaryType())
def _recovered(output: pa.Array, form: pa.Array) -> pa.Array:
    forms = np.array(form.to_pylist(), object)
    return pa.array([t for s in _chunks(output) for t in recover(output[s.start:s.stop].to_pylist(), forms[s])], pa.binary())


def restored(output: Column, form: Column) -> Column:
    """The exact text behind an output and its form."""
    return _recovered(output.cast("binary"), form).cast("string")


def cut_middles(docs: DataFrame, plain: int = 10, spm: int = 20, seed: int = 1) -> DataFrame:
    """Each document with its middle moved: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    Two cuts are drawn evenly from the ``n + 1`` places between a text's
    characters, by a hash of ``seed`` and ``doc_id``, so the same document is
    always cut alike.  ``plain`` percent of the texts stay whole; of the
    others, ``spm`` percent give the suffix first.  An empty or null text and
    one that contains a sentinel stay whole, too.  Repeated rows give repeated
    results; a null ``doc_id`` counts as an empty one.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(key, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    length = F.length(text).cast("long")
    marked = text.contains(PREFIX.decode()) | text.contains(SUFFIX.decode()) | text.contains(MIDDLE.decode())
    form = (F.when((length == 0) | marked | (draws[2] % 100 >= 100 - plain), "plain")
            .when(draws[3] % 100 < spm, "spm").otherwise("psm"))
    one, other = (draw % (length + 1) for draw in draws[:2])
    cut = docs.select("doc_id", text.alias("text"), length.alias("n"), form.alias("form"), F.least(one, other).alias("first"),
                      F.greatest(one, other).alias("second"))
    whole = F.col("form") == "plain"
    cut = cut.select("doc_id", "n", "form", "text", F.when(~whole, F.col("first")).alias("prefix_chars"),
                     F.when(~whole, F.col("second") - F.col("first")).alias("middle_chars"))
    zero = F.lit(0).cast("long")
    output = _arranged(F.col("text").cast("binary"), F.coalesce("prefix_chars", zero), F.coalesce("middle_chars", zero), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", output.cast("string").alias("output"))
