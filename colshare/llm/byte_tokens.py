"""Encode texts with a byte-level tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
import sys
from types import ModuleType

import numpy as np

from colshare.llm.tokens import BYTE_LETTERS

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Merging takes the square of a piece's length in the one library, but not in the other.
LONG = 1000
LONG_BLANK = re.compile(r"\s{1000}")


def merge_ranks(parts: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes and ids, if ids rise in the order of the merges; else None."""
    model, split = parts["model"], parts.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or parts.get("normalizer") or split.get("type") != "ByteLevel" \
            or split.get("add_prefix_space") or not split.get("use_regex", True) \
            or model.get("dropout") or model.get("ignore_merges"):
        return None
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    order = [model["vocab"]["".join(p)] for p in pairs]
    if order != sorted(order):
        return None
    letters = {chr(BYTE_LETTERS.get(b, b)): b for b in range(256)}
    special = {t["content"] for t in parts.get("added_tokens") or []}
    return {bytes(letters[c] for c in word): i for word, i in model["vocab"].items() if word not in special}


class ByteTokenizer:
    """Ids of whole texts, equal to ``encode(text, add_special_tokens=False).ids``.

    ``tiktoken`` merges the same vocabulary several times faster, so it encodes most texts. Texts with
    special tokens or very long pieces, and tokenizers of other kinds, are left to ``tokenizers``.
    """

    def __init__(self, definition: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts.get("added_tokens") or []]
        ranks = merge_ranks(parts)
        self.fast = ranks and Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def _plain(self, text: str) -> bool:
        return (not any(s in text for s in self.special) and not LONG_BLANK.search(text)
                and max(map(len, text.split()), default=0) < LONG)

    def encode(self, text: str) -> np.ndarray:
        """The ids as little-endian unsigned 32-bit integers."""
        if self.fast and self._plain(text):
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")


def worker_tokenizer(definition: str) -> ByteTokenizer:
    """The tokenizer of this Python worker, kept for the worker's later tasks."""
    kept = sys.modules.setdefault("_colshare_byte_worker", ModuleType("_colshare_byte_worker")).__dict__
    if kept.get("definition") != definition:
        kept.update(tokenizer=ByteTokenizer(definition), definition=definition)
    return kept["tokenizer"]
