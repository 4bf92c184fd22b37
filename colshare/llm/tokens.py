"""Encode texts with a tokenizer of the ``tokenizers`` library, remembering words."""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Iterable
from types import ModuleType
from unicodedata import normalize

import numpy as np

# What the library treats as blank or special may differ from Python's view of these.
UNUSUAL = re.compile("[\x00-\x08\x0e-\x1f\x7f\x85Σ᠎﻿]")
SPECIAL = "<|"
MEMORY_WORDS = 600_000
# Byte-level vocabularies write a byte as the Latin-1 character of its value if that is visible, and
# the others, in order, as the characters from 256 on.
_HIDDEN = [b for b in range(256) if b < 33 or 127 <= b <= 160 or b == 173]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class WordTokenizer:
    """Ids of whole texts, equal to ``encode(text, add_special_tokens=False).ids``.

    Where the tokenizer drops white space and splits words by a regular expression, each
    distinct word is encoded once: its pieces go straight to the library's model, without the
    library's slower normalising and splitting of the same words again and again. Texts with
    control characters or special tokens, and tokenizers of other kinds, are encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.size = self.library.get_vocab_size(with_added_tokens=True)
        parts = json.loads(definition)
        steps = [x.get("type") for x in (parts.get("normalizer") or {}).get("normalizers", [])]
        split = ((parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        self.by_word = steps == ["NFC", "Replace", "Lowercase"] and split.get("type") == "Split" and split.get("invert")
        if self.by_word:
            import regex

            self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        # Words met lately, and those met before them.
        self.words: dict[str, bytes] = {}
        self.old_words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = self.known[piece] = array("I", [t.id for t in self.library.model.tokenize(text)]).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        low = (word if word.isascii() else normalize("NFC", word)).lower()
        if low.isalpha():
            return self.known.get(low) or self._piece(low)
        return b"".join([self.known.get(p) or self._piece(p) for p in self.pieces(low)])

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not self.by_word or SPECIAL in text or UNUSUAL.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) > MEMORY_WORDS:
            self.old_words, self.words, self.known = self.words, {}, {}
        words, old, out = self.words, self.old_words, []
        for w in text.split():
            ids = words.get(w)
            if ids is None:
                ids = words[w] = old.get(w) or self._word(w)
            out.append(ids)
        return b"".join(out)

    def encode_all(self, texts: Iterable[str | None], end: int | None = None) -> list[bytes]:
        """Ids of each text (None is an empty one), with the id ``end`` after each."""
        last = b"" if end is None else np.array([end], "<u4").tobytes()
        return [self.encode(t or "") + last for t in texts]


def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker.

    Spark keeps workers for later tasks but sends them this package anew with each, so the
    tokenizer, with the words that it remembers, stands in a module of its own.
    """
    kept = sys.modules.setdefault("_colshare_worker", ModuleType("_colshare_worker")).__dict__
    if kept.get("definition") != definition:
        kept.update(tokenizer=WordTokenizer(definition), definition=definition)
    return kept["tokenizer"]
