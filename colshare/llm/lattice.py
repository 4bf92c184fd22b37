"""Encode texts into subword pieces by merges in a lattice of words, and decode them.

The lattice is handled as tables. A batch's distinct words are exploded into all their substrings
up to the longest piece's length, an equi-join on hashes with the piece table keeps those that are
pieces. The scores of a byte-pair model are the ranks of its merges: a word starts as single
characters, and of all neighbours that make up an edge those with the best score are merged first, until
none are left. All words of a batch are folded side by side, and a word that was seen before is not
folded again, so the lattice never leaves the task that holds its texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshare.llm.columns import text_or_empty
from colshare.llm.shingles import Hasher

BLANK = "▁"  # pieces write a blank like this
# No piece goes on after a blank that follows another character, or across a line feed.
UNITS = re.compile(f" *[^ \n{BLANK}]+| +|\n|{BLANK}").findall
MEMORY_UNITS = 500_000
SEGMENT_CHARS = 300_000  # an edge table takes about 200 bytes for each character
GATE_BITS = 22
LONG_UNIT = 40


@dataclass
class PieceTable:
    """Pieces with blanks as blanks, their ids and scores, and the ids of the 256 single bytes."""

    pieces: list[str]
    ids: list[int]
    scores: list[float]
    byte_ids: list[int]

    @classmethod
    def from_model(cls, path: str) -> "PieceTable":
        """The table of a SentencePiece BPE model file that has pieces for all bytes."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        byte_ids = [i for i in every if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the model has no pieces for single bytes")
        return cls([model.id_to_piece(i).replace(BLANK, " ") for i in plain], plain, [model.get_score(i) for i in plain], byte_ids)

    def texts(self) -> list[bytes]:
        """What each id stands for."""
        out = [b""] * (max(self.ids + self.byte_ids) + 1)
        for i, piece in zip(self.ids, self.pieces):
            out[i] = piece.encode()
        for value, i in enumerate(self.byte_ids):
            out[i] = bytes([value])
        return out


def _points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), np.array([len(t) for t in texts], "int64")


class Lattice:
    def __init__(self, table: PieceTable):
        self.table, self.hasher, self.memory = table, Hasher(), {}
        points, sizes = _points(table.pieces)
        ends = np.cumsum(sizes)
        hashes = self.hasher.spans(points, ends - sizes, ends)
        order = np.argsort(hashes)
        self.hashes, self.longest = hashes[order], int(sizes.max())
        self.ids, self.scores = np.array(table.ids)[order], np.array(table.scores, "float64")[order]
        self.gate = np.zeros(1 << GATE_BITS, bool)
        self.gate[self.hashes >> np.uint64(64 - GATE_BITS)] = True

    def _edges(self, points: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the piece of every length (row) at every character, -inf if there is none;
        a character that is no piece has an edge with id -1."""
        score = np.full((self.longest + 1, len(points)), -np.inf)
        piece = np.full((self.longest + 1, len(points)), -1, "int32")
        for n in range(1, self.longest + 1):
            start = np.flatnonzero(left >= n)
            hashes = self.hasher.spans(points, start, start + n)
            maybe = self.gate[hashes >> np.uint64(64 - GATE_BITS)]
            start, hashes = start[maybe], hashes[maybe]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = self.hashes[at] == hashes
            score[n, start[hit]], piece[n, start[hit]] = self.scores[at[hit]], self.ids[at[hit]]
        return score, piece

    def segment(self, units: list[str]) -> list[bytes]:
        """The ids of every unit's pieces, as little-endian 32-bit integers."""
        points, sizes = _points(units)
        ends = np.cumsum(sizes)
        score, piece = self._edges(points, np.repeat(ends, sizes) - np.arange(len(points)))
        size = np.ones(len(points), "int64")  # of the piece that starts at a character, 0 inside a piece
        long = sizes > LONG_UNIT
        self._merge_side_by_side(score, size, (ends - sizes)[~long], sizes[~long])
        for end, n in zip(ends[long].tolist(), sizes[long].tolist()):
            self._merge_long(score, size, end - n, end)
        start = np.flatnonzero(size)
        ids, char = piece[size[start], start], points[start]
        cut = np.searchsorted(start, np.append(0, ends))
        strange = np.zeros(len(units), bool)
        strange[np.searchsorted(ends, start[ids < 0], "right")] = True
        return [self._spell(ids[a:b], char[a:b]) if odd else ids[a:b].tobytes() for a, b, odd in zip(cut, cut[1:], strange)]

    def _merge_side_by_side(self, score: np.ndarray, size: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> None:
        """Merge in every unit the neighbours with the best edge, the first of equal ones, until none has one.
        Units of a size form a table with a row for each."""
        for n in np.unique(sizes[sizes > 1]).tolist():
            begin = begins[sizes == n]
            row = np.arange(len(begin))
            # Lengths of the pieces in order, 0 after the last, their starts, and the scores of merging with the next.
            length, start = np.ones((len(begin), n), "int64"), begin[:, None] + np.arange(n)
            pair = np.full((len(begin), n), -np.inf)
            pair[:, :-1] = score[2, start[:, :-1]] if self.longest > 1 else -np.inf
            while len(row):
                at = pair.argmax(1)
                live = pair[np.arange(len(at)), at] > -np.inf
                if not live.all():
                    row, at, length, start, pair = row[live], at[live], length[live], start[live], pair[live]
                    if not len(row):
                        break
                i = np.arange(len(row))
                gone = start[i, at + 1]
                length[i, at] += length[i, at + 1]
                size[start[i, at]], size[gone] = length[i, at], 0
                # Close the gap.
                width = length.shape[1]
                stay = np.arange(width) != (at + 1)[:, None]
                length, start, pair = (x[stay].reshape(-1, width - 1) for x in (length, start, pair))
                for left in (at - 1, at):
                    ok = (left >= 0) & (left + 1 < width - 1)
                    r, c = i[ok], left[ok]
                    both = length[r, c] + length[r, c + 1]
                    pair[r, c] = np.where(both <= self.longest, score[np.minimum(both, self.longest), start[r, c]], -np.inf)
                pair[:, -1] = -np.inf

    def _merge_long(self, score: np.ndarray, size: np.ndarray, begin: int, end: int) -> None:
        """The same for one long unit, with a queue of neighbours."""
        before, queue = {i + 1: i for i in range(begin, end)}, []

        def offer(a: int) -> None:
            b = a + int(size[a])
            if b < end and b + size[b] - a <= self.longest and (value := score[b + size[b] - a, a]) > -np.inf:
                heappush(queue, (-value, a, b, int(b + size[b])))

        for a in range(begin, end - 1):
            offer(a)
        while queue:
            _, a, b, to = heappop(queue)
            if size[a] != b - a or size[b] != to - b:
                continue  # one of them has been merged since
            size[a], size[b], before[to] = to - a, 0, a
            offer(a)
            if a > begin:
                offer(before[a])

    def _spell(self, ids: np.ndarray, char: np.ndarray) -> bytes:
        """Write characters that are no piece byte by byte."""
        out: list[int] = []
        for i, c in zip(ids.tolist(), char.tolist()):
            out += [i] if i >= 0 else [self.table.byte_ids[b] for b in chr(c).encode()]
        return np.array(out, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts. Each text begins as if a blank stood before it; an empty one has none."""
        if len(self.memory) > MEMORY_UNITS:
            self.memory.clear()
        dealt = [UNITS(" " + t) if t else [] for t in texts]
        new = list({u for units in dealt for u in units if u not in self.memory})
        ends, at = np.cumsum([len(u) for u in new]), 0
        while at < len(new):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SEGMENT_CHARS, "right")))
            self.memory.update(zip(new[at:to], self.segment(new[at:to])))
            at = to
        return [np.frombuffer(b"".join([self.memory[u] for u in units]), "<i4") for units in dealt]


def encode_pieces(docs: DataFrame, table: PieceTable, text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``row`` (all its columns) and ``ids``, the pieces of its whole text (NULL: empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(table)
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                ids = lattice.encode(part["text"].to_pylist())
                ends = np.cumsum([0] + [len(x) for x in ids]).astype("int32")
                flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, "int32"), pa.int32())
                yield pa.record_batch([part["row"], pa.ListArray.from_arrays(pa.array(ends), flat)], ["row", "ids"])
    rows = docs.select(F.struct("*").alias("row"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>")


def decode_pieces(coded: DataFrame, table: PieceTable) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to rows of (row, ids)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = table.texts()
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                # One text's ids at a time become Python integers.
                out = [b"".join([texts[i] for i in ids.values.to_numpy().tolist()])[1:] for ids in part["ids"]]
                yield pa.record_batch([part["row"], part["ids"], pa.array(out, pa.binary()).cast(pa.string())], ["row", "ids", "decoded"])
    return coded.mapInArrow(run, f"row {coded.schema['row'].dataType.simpleString()}, ids array<int>, decoded string")
