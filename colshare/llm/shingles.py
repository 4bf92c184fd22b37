"""Words and shingles of many texts at once, as arrays of hashes."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
# Longer stretches get a cryptographic hash: sums of powers modulo 2^64 are equal for some pairs of
# different stretches of about a thousand bytes, whatever the factor.
SUM_BYTES = 64
_STEP = 0x9E3779B97F4A7C15  # odd, so that powers have inverses modulo 2^64


def byte_classes(separators: bytes | None = None, letters: bytes | None = None) -> np.ndarray:
    """A table from byte to lower-case byte, with 0 for bytes that separate words."""
    table = np.arange(256, dtype="uint8")
    table[65:91] += 32
    if separators is not None:
        table[list(separators)] = 0
    else:
        table[[b for b in range(128) if b not in letters]] = 0
    return table


BLANK_SEPARATED = byte_classes(b" \t\n\x0b\f\r")


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with about 1 MB of text each: (rows, all bytes, ends of the texts).
    A longer text is a part of its own; NULL is an empty text."""
    for batch in batches:
        column = batch[text].cast(pa.large_string())
        column = column.fill_null("")
        offsets = np.frombuffer(column.buffers()[1], "int64")[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", "uint8")
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
            yield batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at + 1:to + 1] - offsets[at]
            at = to


class Hasher:
    """Hashes every word of a chunk from running sums, without making Python strings."""

    def __init__(self, classes: np.ndarray = BLANK_SEPARATED):
        self.classes = classes
        self.powers = self.inverse = np.ones(1, "uint64")

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            back = pow(_STEP, -1, 1 << 64)
            self.powers, self.inverse = (np.cumprod(np.concatenate([np.ones(1, "uint64"), np.full(n - 1, x, "uint64")]))
                                         for x in (_STEP, back))

    def words(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For all words in order: text index, first byte, end byte, 64-bit hash."""
        low = self.classes[data]
        inside = np.concatenate([[False], low > 0, [False]])
        cut = np.zeros(len(data) + 1, bool)  # texts end here, so words do
        cut[ends] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut) & np.append(low > 0, False))
        stops = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        return np.searchsorted(ends, starts, "right"), starts, stops, self.spans(low, starts, stops)

    def spans(self, low: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hashes of stretches of a chunk's bytes; equal bytes give equal hashes wherever they stand."""
        self._grow(len(low) + 1)
        run = np.zeros(len(low) + 1, "uint64")
        np.cumsum((low + np.uint64(1)) * self.powers[: len(low)], out=run[1:])
        hashes = mix((run[stops] - run[starts]) * self.inverse[starts] + np.uint64(1))
        long = np.flatnonzero(stops - starts > SUM_BYTES)
        hashes[long] = np.array([int.from_bytes(blake2b(low[a:b].tobytes(), digest_size=8).digest(), "little")
                                 for a, b in zip(starts[long].tolist(), stops[long].tolist())], "uint64")
        return hashes


def shingle_sets(text: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``size`` words of every text, as (text index, hash) in that order.
    A text with fewer words has one shingle of all of them; one without words has none."""
    n = len(words)
    if not n:
        return text, words
    first = np.flatnonzero(np.diff(text, prepend=-1))
    counts = np.diff(np.append(first, n))
    left = np.repeat(first + counts, counts) - np.arange(n)  # words from here to the end of the text
    hashes, used = words.copy(), np.ones(n, "int64")
    for k in range(1, size):
        more = np.flatnonzero(left > k)
        hashes[more] = mix(hashes[more] * np.uint64(3) + words[more + k])
        used[more] += 1
    whole = (left >= size) | ((np.repeat(counts, counts) < size) & (left == np.repeat(counts, counts)))
    text, hashes = text[whole], mix(hashes[whole] + used[whole].astype("uint64"))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]
