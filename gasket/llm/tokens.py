"""Byte-level BPE from a tokenizer file, at the speed a whole corpus needs."""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _printable() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@cache
def load(path: str | None = None) -> tiktoken.Encoding:
    """The tokenizer of a JSON file of the tokenizers library (default: ``$TOKENIZER_DIR/byte_bpe_50k.json``).

    Only byte-level BPE whose ids follow the merge order can be read; then the
    ids are those of the tokenizers library, and found several times faster.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    merges = [m.replace(" ", "", 1) if isinstance(m, str) else "".join(m) for m in spec["model"]["merges"]]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    order = [vocabulary[m] for m in merges]
    before = spec["pre_tokenizer"] or {}
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"] or order != sorted(order):
        raise ValueError(f"not a plain byte-level BPE with ids in merge order: {path}")
    letters = _printable()
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items()}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text; a special token's string in it counts as that token."""
    return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
