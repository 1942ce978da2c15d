"""BPE encoding and decoding that encodes passages shared between documents once.

Texts are cut where a rolling hash of the last 16 bytes says so, so a passage
is cut alike wherever it stands.  A chunk's inner part, from its first to its
last *agreement point*, is encoded once and reused.  An agreement point is a
space between two visible ASCII characters: no token of the tokenizer's split
pattern spans it, and the split starts anew there whatever came before.  A
join is repaired by encoding the text around it afresh, out to the nearest
agreement point on either side (over whole chunks that have none), so that the
ids agree exactly with those of the undivided text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasket.llm import tokens

CHUNK_BYTES = 1024  # on average; a power of two
KEPT_BYTES = 48 << 20  # of reused chunks in each task's memory
OUT_ROWS = 500
_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)
_AGREE = re.compile(rb"(?<=[!-~]) (?=[!-~])")


def cuts(text: bytes) -> list[int]:
    """Where chunks of a text begin, its end included."""
    raw = np.frombuffer(text, np.uint8)
    rolled = _GEAR[raw]
    for step in (1, 2, 4, 8):
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    at = np.flatnonzero((rolled >> np.uint32(8)) % np.uint32(CHUNK_BYTES) == 0) + 1
    at = at[(at >= 16) & (at < len(raw))]
    return [0, *at[(raw[at] & 0xC0) != 0x80].tolist(), len(raw)]  # never inside a character


def _agreement(chunk: bytes) -> tuple[int, int] | None:
    """The first and last agreement points of a chunk."""
    if not (first := _AGREE.search(chunk)):
        return None
    last = len(chunk)
    while not _AGREE.match(chunk, last := chunk.rfind(b" ", 0, last)):
        pass
    return first.start(), last


class Encoder:
    """Encodes texts to little-endian 32-bit ids and back, with a bounded memory of earlier chunks."""

    def __init__(self, path: str | None = None):
        self.encoding, self.known, self.size = tokens.load(path), {}, 0

    def _part(self, part: bytes) -> tuple[bytes, bytes]:
        """Ids and decoded bytes of a part that is tokenised on its own."""
        found = self.known.get(part)
        if found is None:
            ids = tokens.encode(self.encoding, part.decode())
            found = ids.tobytes(), self.encoding.decode_bytes(ids.tolist())
            self.size += 6 * len(part) + 300
            if self.size > KEPT_BYTES:
                self.known, self.size = {}, 0
            self.known[part] = found
        return found

    def __call__(self, text: bytes | None) -> tuple[bytes, bytes]:
        """The ids of a text, and the UTF-8 text that they decode to; both empty for a null or empty text."""
        text = text or b""
        parts, begin, places = [], 0, cuts(text)
        for start, end in zip(places, places[1:]):
            if points := _agreement(text[start:end]):
                parts += text[begin:start + points[0]], text[start + points[0]:start + points[1]]
                begin = start + points[1]
        found = [self._part(p) for p in (*parts, text[begin:]) if p]
        return b"".join(i for i, _ in found), b"".join(d for _, d in found).decode("utf-8", "replace").encode()


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id``, ``text``).

    ``ids`` holds the whole text's token ids as little-endian unsigned 32-bit
    integers, ``decoded`` the UTF-8 bytes of the text that they decode to.
    ``tokenizer`` is the path of a tokenizer file that every executor has.
    Null and empty texts have no ids.  Repeated rows each give a row; other
    columns are ignored; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, OUT_ROWS):
                part = batch.slice(at, OUT_ROWS)
                ids, decoded = zip(*(encoder(t.as_py()) for t in part.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, ids binary, decoded binary")
