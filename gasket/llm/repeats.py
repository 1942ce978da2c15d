"""Routing of repeated passages: the parts of a corpus that can repeat meet in one task.

A passage of ``length`` units (words or bytes) is known by its *seed*: the
smallest hash of the short runs of units in it.  Equal passages have equal
seeds, so only passages whose seed occurs at two places can repeat.  Documents
are dealt into shards of a few megabytes, and each shard reports its seeds.
For those found twice anywhere it sends out the text around them, each
distinct piece once, and all pieces of one seed meet.  An operator then decides
which passages repeat, and every shard gets its own ones back.  A seed with more
than ``MANY_PLACES`` places, such as a common phrase in ever new surroundings,
would bring too much text together: each passage around it goes by a 128-bit
digest of its own instead, and repeats if its digest does.  The shuffled documents are read again for each of these steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_BYTES = 8 << 20
CHUNK_BYTES = 1 << 20  # of distinct pieces that are examined together
MANY_PLACES = 2000  # of a seed, from which on its passages are compared by digest
TOP = np.uint64(2**64 - 1)
_MIX = np.random.default_rng(11).integers(0, 2**63, 8, np.uint64) * np.uint64(2) + np.uint64(1)

# Runs of repeated passages, for each of some pieces: (first, last) starts.
Find = Callable[[list[bytes], list[int]], list[list[tuple[int, int]]]]


@dataclass(frozen=True)
class Units:
    """How a text divides into units, and what makes a repeated passage."""

    split: Callable[[bytes], object]  # a sequence of units
    hashes: Callable[[object], np.ndarray]
    join: Callable[[object], bytes]
    length: int  # units of a passage
    doublings: int  # a short run has 2 ** doublings units

    @property
    def width(self) -> int:
        """The short runs in a passage."""
        return self.length - (1 << self.doublings) + 1

    def runs(self, units: object) -> np.ndarray:
        """The hash of each short run; none if the text is shorter than a passage."""
        if len(units) < self.length:
            return np.empty(0, np.uint64)
        found = self.hashes(units).astype(np.uint64) * _MIX[0]
        for i in range(self.doublings):
            found = found[:-(1 << i)] * _MIX[i + 1] + found[1 << i:]
        found ^= found >> np.uint64(31)
        found *= _MIX[-1]
        return found ^ (found >> np.uint64(32))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, TOP)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def _seeds(units: Units, text: bytes) -> np.ndarray:
    """The hash of every short run that is the smallest of some passage, once for each place."""
    runs = units.runs(units.split(text))
    if not len(runs):
        return runs
    least = sliding_min(runs, units.width)
    edge = np.full(units.width - 1, TOP)
    most = ~sliding_min(np.concatenate([edge, ~least, edge]), units.width)  # of the passages around a run
    return runs[runs == most]


def rows_in_order(docs: pa.Table) -> list[int]:
    """The rows of a shard in an order that is the same each time; equal rows are interchangeable."""
    ids, texts = docs["c_doc_id"].to_pylist(), docs["_text"].to_pylist()
    return sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i]))


def _digests(units: Units, pieces: dict[bytes, list[int]], shard: int) -> pa.Table:
    """A row for each distinct passage in pieces of a shard, known by ``seed`` and ``rest``, with all its places."""
    keys, places = [np.empty((0, 2), "<i8")], [np.empty(0, "<i8")]
    for piece, begins in pieces.items():
        text = units.split(piece)
        n = len(text) - units.length + 1
        found = b"".join([blake2b(units.join(text[i:i + units.length]), digest_size=16).digest() for i in range(n)])
        keys.append(np.tile(np.frombuffer(found, "<i8").reshape(-1, 2), (len(begins), 1)))
        places.append((np.array(begins, "<i8")[:, None] + np.arange(n)).ravel())
    key, place = np.concatenate(keys), np.concatenate(places)
    order = np.lexsort(key.T)
    key, place = key[order], place[order]
    first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)][:len(key)])
    edges = np.r_[first, len(key)]
    where = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((edges * 8).astype("<i4")), pa.py_buffer(place)])
    return pa.table({"seed": key[first, 0], "rest": key[first, 1], "piece": pa.nulls(len(first), pa.binary()),
                     "shard": np.full(len(first), shard), "n": np.diff(edges), "places": where})


def _twice(held: pa.Table, rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Of rows sorted by digest, those whose passage has several places, and the last row, held until its successor is known."""
    rows = pa.concat_tables([held, rows])
    seed, rest, several = rows["seed"].to_numpy(), rows["rest"].to_numpy(), rows["n"].to_numpy() > 1
    same = (seed[1:] == seed[:-1]) & (rest[1:] == rest[:-1])
    several[1:] |= same
    several[:-1] |= same
    last = rows[max(0, len(rows) - 1):]
    last = last.set_column(last.schema.get_field_index("n"), "n", pa.array(several[-1:] + 1, pa.int64()))
    return rows[:max(0, len(rows) - 1)].filter(pa.array(several[:-1])), last


def drop_repeats(docs: DataFrame, units: Units, find: Find, cut: Callable[[list[bytes], list], list[tuple]],
                 added: str, places: bool) -> DataFrame:
    """``docs`` with ``text`` and further columns from ``cut``.

    ``find`` gets pieces of text and how often each occurs, and says where
    repeated passages start in them.  ``cut`` gets the texts of a shard and
    ``(text, first, last)`` for repeated passages in them: every one, or one of
    each (without ``places``), and returns the new text (bytes) and values for
    ``added`` (a schema) of each text.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total // SHARD_BYTES + 1
    names = {c: f"c_{c}" for c in docs.columns if c != "text"}
    sharded = docs.select(
        *[F.col(c).alias(n) for c, n in names.items()], F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("_text"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"))

    def seeds(docs: pa.Table) -> pa.Table:
        found, counts = np.unique(np.concatenate([_seeds(units, t.as_py()) for t in docs["_text"]]), return_counts=True)
        return pa.table({"shard": pa.repeat(docs["shard"][0], len(found)), "seed": found.view(np.int64), "n": counts})

    def pieces(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        wanted = wanted.take(pa.array(np.argsort(wanted["seed"].to_numpy().view(np.uint64))))
        known, many = wanted["seed"].to_numpy().view(np.uint64), wanted["many"].to_numpy()
        found, common = defaultdict(list), defaultdict(list)
        for row, at in enumerate(rows_in_order(docs) if len(known) else []):
            text = units.split(docs["_text"][at].as_py())
            runs = units.runs(text)
            if not len(runs):
                continue
            least = sliding_min(runs, units.width)
            starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
            ends = np.r_[starts[1:], len(least)]
            of = least[starts]
            at = np.minimum(np.searchsorted(known, of), len(known) - 1)
            hit = known[at] == of
            for seed, often, start, end in zip(of[hit].view(np.int64).tolist(), many[at[hit]].tolist(), starts[hit].tolist(), ends[hit].tolist()):
                for begin in range(start, end, units.width):
                    stop = min(end, begin + units.width)
                    piece = units.join(text[begin:stop + units.length - 1])
                    (common[piece] if often else found[seed, piece]).append(row << 32 | begin)
        shard = docs["shard"][0].as_py()
        return pa.concat_tables([_digests(units, common, shard), pa.table({
            "seed": pa.array([k[0] for k in found], pa.int64()), "rest": pa.array([0] * len(found), pa.int64()), "piece": pa.array([k[1] for k in found], pa.binary()),
            "shard": pa.array([shard] * len(found), pa.int64()),
            "n": pa.array(map(len, found.values()), pa.int64()),
            "places": pa.array([np.array(v if places else v[:1], "<i8").tobytes() for v in found.values()], pa.binary())})])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last, waiting = defaultdict(list), 0, None, None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            texts = pc.is_valid(rows["piece"])
            digests = rows.filter(pc.invert(texts))
            found, waiting = _twice(digests[:0] if waiting is None else waiting, digests)
            yield from alone(found)
            for seed, piece, *where in zip(*(c.to_pylist() for c in rows.filter(texts).drop_columns("rest").columns)):
                if size > CHUNK_BYTES and seed != last:
                    yield from repeated(held)
                    held, size = defaultdict(list), 0
                if (seed, piece) not in held:
                    size += len(piece)
                held[seed, piece].append(where)
                last = seed
        if waiting is not None:
            yield from alone(waiting.filter(pc.greater(waiting["n"], 1)))
        yield from repeated(held)

    def alone(rows: pa.Table) -> list[pa.RecordBatch]:
        """Passages known by digest: without first and last, as each place is the start of one."""
        none = pa.nulls(len(rows), pa.int32())
        return pa.table({"shard": rows["shard"], "places": rows["places"], "first": none, "last": none}).to_batches()

    def repeated(held: dict) -> Iterator[pa.RecordBatch]:
        spans = find([piece for _, piece in held], [sum(n for _, n, _ in v) for v in held.values()])
        rows = [(shard, where, first, last) for found, v in zip(spans, held.values())
                for first, last in found for shard, _, where in v]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int32(), pa.int32()))],
                                         ["shard", "places", "first", "last"])

    fields = [f.split() for f in added.split(", ")]
    kinds = {"long": pa.int64()}

    def apply(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        order, texts = rows_in_order(docs), docs["_text"].to_pylist()
        single = pc.is_null(repeats["first"])
        starts = np.sort(np.frombuffer(b"".join(repeats["places"].filter(single).to_pylist()), "<i8"))
        edges = np.flatnonzero(np.diff(starts) != 1)
        spans = [(a >> 32, a & 0xFFFFFFFF, b & 0xFFFFFFFF) for a, b in zip(
            starts[np.r_[0, edges + 1]].tolist(), starts[np.r_[edges, -1]].tolist())] if len(starts) else []
        several = repeats.filter(pc.invert(single))
        spans += [(at >> 32, (at & 0xFFFFFFFF) + first, (at & 0xFFFFFFFF) + last)
                 for where, first, last in zip(*(several[c].to_pylist() for c in ("places", "first", "last")))
                 for at in np.frombuffer(where, "<i8").tolist()]
        values = list(zip(*cut([texts[i] for i in order], spans))) or [[]] * (len(fields) + 1)
        out = docs.take(pa.array(order, pa.int64())).drop_columns(["_text", "shard"])
        for (name, kind), v in zip([("_text", None), *fields], values):
            out = out.append_column(name, pa.array(v, kinds.get(kind, pa.binary())))
        return out

    every = sharded.groupBy("shard")
    found = every.applyInArrow(seeds, "shard long, seed long, n long")
    several = found.withColumn("all", F.sum("n").over(Window.partitionBy("seed"))).where("all > 1").select(
        "shard", "seed", (F.col("all") > MANY_PLACES).alias("many"))
    around = every.cogroup(several.groupBy("shard")).applyInArrow(
        pieces, "seed long, rest long, piece binary, shard long, n long, places binary")
    repeats = around.repartition("seed").sortWithinPartitions("seed", "rest").mapInArrow(
        confirm, "shard long, places binary, first int, last int")
    schema = ", ".join([f"`{n}` {docs.schema[c].dataType.simpleString()}" for c, n in names.items()] + ["_text binary", added])
    done = every.cogroup(repeats.groupBy("shard")).applyInArrow(apply, schema)
    extra = [f[0] for f in fields]
    return done.select(*[F.col("_text").alias("text") if c == "text" else F.col(names[c]).alias(c)
                         for c in docs.columns if c not in extra], *extra)
