"""Packing of tokenised documents into fixed windows by non-negative least squares.

Documents are cut only where they pass a multiple of the window.  The lengths
of all pieces form a histogram of at most ``window`` rows, which is all that
the planning needs: combinations of up to three length classes that fill a
window are the columns of a least-squares problem whose solution says how
often to use each; the counts are rounded down, and what they leave over is
packed greedily, longest first.  The plan is a small table of ranges: the
pieces of a class, numbered, take their places from it by a join.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasket.llm import tokens
from gasket.operators.keyed import number_within
from gasket.session import reliable_checkpoint

WINDOW = 2048
END = 1
CLASSES = 256  # of lengths, for the least-squares problem
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pieces(docs: DataFrame, window: int = WINDOW, end_id: int = END, tokenizer: str | None = None) -> DataFrame:
    """The pieces of every tokenised document, each at most ``window`` ids long."""
    schema = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokens.load(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokens.encode(encoding, text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), window):
                    part = ids[start:start + window]
                    rows.append((doc_id, start, len(part), zlib.crc32(part), len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                             [pa.array([], pa.int64())] * 5, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` that minimises ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(a.T @ b).max(initial=0))
    for _ in range(3 * a.shape[0]):
        slope = np.where(active, -np.inf, a.T @ (b - a @ x))
        if slope.max(initial=-np.inf) <= tolerance:
            break
        active[slope.argmax()] = True
        while True:
            on = np.flatnonzero(active)
            best = np.linalg.lstsq(a[:, on].T @ a[:, on], a[:, on].T @ b, rcond=None)[0]
            if (best > 0).all():
                x[:] = 0
                x[on] = best
                break
            down = best <= 0
            step = (x[on][down] / np.maximum(x[on][down] - best[down], 1e-300)).min()
            x[on] += step * (best - x[on])
            active[on[(x[on] <= 1e-12) & down]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def _combinations(classes: int) -> list[tuple[int, ...]]:
    """Up to three classes, largest first, that fill ``classes`` exactly."""
    return [(classes,), *((classes - b, b) for b in range(1, classes // 2 + 1)),
            *((classes - b - c, b, c) for c in range(1, classes // 3 + 1)
              for b in range(c, (classes - c) // 2 + 1) if classes - b - c >= b)]


def plan(lengths: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Places for pieces of the given lengths (length: how many), as ``kind, low, high, sequence, place``.

    Pieces of a kind (``-(-length // width)``) are numbered from 1, longest
    first; number ``n`` in ``low..high`` goes to sequence ``sequence + n - low``.
    """
    width = -(-window // CLASSES)
    classes = window // width
    left: dict[int, list[list[int]]] = defaultdict(list)  # by kind: length, how many, longest first
    for length in sorted(lengths, reverse=True):
        left[-(-length // width)].append([length, lengths[length]])
    free = Counter({k: sum(n for _, n in v) for k, v in left.items()})
    used, out, sequence = Counter(), [], 0

    def place(kinds: tuple[int, ...], times: int) -> None:
        nonlocal sequence
        for i, kind in enumerate(kinds):
            out.append((kind, used[kind] + 1, used[kind] + times, sequence, i))
            used[kind] += times
            free[kind] -= times
        sequence += times

    options = [c for c in _combinations(classes) if all(free[k] for k in c)]
    matrix = np.zeros((classes + 1, len(options)))
    for i, option in enumerate(options):
        np.add.at(matrix[:, i], list(option), 1)
    counts = np.array([free[k] for k in range(classes + 1)], float)
    weight = np.sqrt(np.arange(classes + 1) / classes)[:, None]  # long pieces left over cost the most
    repeats = nonnegative_least_squares(matrix * weight, counts * weight[:, 0]) if options else []
    for i in np.argsort(-np.asarray(repeats), kind="stable"):
        need = Counter(options[i])
        if times := min(int(repeats[i] + 1e-6), *(free[k] // n for k, n in need.items())):
            place(options[i], times)
    for kind, taken in used.items():  # what is left, by exact length
        for entry in left[kind]:
            entry[1], taken = max(0, entry[1] - taken), max(0, taken - entry[1])
    rest = Counter({length: n for v in left.values() for length, n in v if n})
    order = sorted(rest, reverse=True)
    while order:
        room, chosen = window, []
        for length in order:
            if fits := min(room // length, rest[length]):
                chosen.append((length, fits))
                room -= fits * length
        times = min(rest[length] // n for length, n in chosen)
        # Within a kind, pieces are handed out longest first; a shorter one may wait for its turn.
        for length, n in chosen:
            for _ in range(n):
                out.append((-length, rest[length] - times + 1, rest[length], sequence, len(out)))
                rest[length] -= times
        sequence += times
        order = [length for length in order if rest[length]]
    # Numbers among the last pieces of a length become numbers within its kind.
    first = {}
    for kind, entries in left.items():
        at = used[kind]
        for length, n in entries:
            first[length] = at
            at += n
    return [(-(k // width), low + first[-k], high + first[-k], s, i) if k < 0 else (k, low, high, s, i)
            for k, low, high, s, i in out]


def pack(docs: DataFrame, window: int = WINDOW, end_id: int = END, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document (``doc_id``, ``text``) with its place in a sequence of ``window`` ids.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``: the piece's first id and length within its document, the CRC-32
    of its ids (little-endian unsigned 32-bit), the document's ids in all
    (``end_id`` closes each), and where it stands.  Null and empty texts hold
    ``end_id`` alone.  Repeated rows are packed each; other columns are
    ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    width = -(-window // CLASSES)
    cut = reliable_checkpoint(pieces(docs, window, end_id, tokenizer))
    lengths = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most `window` rows
    places = spark.createDataFrame(plan(lengths, window), "kind long, low long, high long, sequence long, place long")
    numbered = number_within(cut.withColumn("kind", F.ceil(F.col("length") / width)), ["kind"],
                             [F.desc("length"), "doc_id", "start"], "number")
    placed = numbered.join(F.broadcast(places), "kind").where("number between low and high").withColumn(
        "sequence_id", F.expr("sequence + number - low"))
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
