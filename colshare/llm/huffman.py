"""Token ids in files, coded by one canonical Huffman code for the whole corpus.

The code follows the global counts of the ids; no code word is longer than a limit, so decoding
looks each one up in a table. The files hold blocks in ascending order of document ids. A block
can be read on its own: it names its documents and their sizes, and a mark at every 128th id
gives its bit offset, so all stretches between marks decode side by side.

Layout below the folder: ``codes`` (id, count) defines the code; ``blocks`` has rows of (part,
before, doc_ids, sizes, bits, marks): the range of the documents, the number of ids before the block
in that range, and per document its id and number of ids. ``bits`` are big-endian 32-bit words, in
which each document starts a new word; ``marks`` are little-endian 32-bit bit offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colshare.llm.tokens import WordTokenizer, worker_tokenizer
from colshare.session import materialize, new_work_dir, shuffle_partitions

MAX_BITS = 16
STRETCH = 128
BLOCK_IDS = 1 << 18


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for positive counts (package-merge).

    Level by level, the sorted counts are merged with the sums of neighbouring pairs of the level
    before. Going back from the last level, the counts among the items in use gain a bit.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, "int64")
    if 1 << max_bits < n:
        raise ValueError(f"{n} symbols don't fit into {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype("float64")
    items, levels = leaves, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        items = both[rank]
        levels.append(rank < n)
    lengths, use = np.zeros(n, "int64"), 2 * n - 2
    for level in reversed(levels):
        own = int(level[:use].sum())
        lengths[:own] += 1
        use = 2 * (use - own)
    out = np.empty(n, "int64")
    out[order] = lengths
    return out


class Code:
    """The canonical code for ids with the given counts: shorter words first, then lower ids."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, max_bits: int = MAX_BITS):
        lengths = code_lengths(counts, max_bits)
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype("int64"), lengths[order]
        self.max_bits = max_bits
        spans = np.left_shift(1, max_bits - lengths)
        starts = np.cumsum(spans) - spans
        size = int(ids.max(initial=0)) + 1
        self.words, self.lengths = np.zeros(size, "uint64"), np.zeros(size, "int64")
        self.words[ids] = starts >> (max_bits - lengths)
        self.lengths[ids] = lengths
        # Every value of max_bits bits leads to the id whose word it begins with.
        room = (1 << max_bits) - int(spans.sum())
        self.table_ids = np.concatenate([np.repeat(ids, spans), np.zeros(room, "int64")]).astype("uint32")
        self.table_lengths = np.concatenate([np.repeat(lengths, spans), np.ones(room, "int64")])

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code documents of ``sizes`` ids, at least one each. Returns the 32-bit words, the index
        of each document's first word and one past the end, and every id's bit offset in its document."""
        lengths = self.lengths[ids]
        ends = np.cumsum(sizes)
        run = np.cumsum(lengths)
        before = run - lengths
        first = before[ends - sizes]
        starts = np.concatenate([[0], np.cumsum((run[ends - 1] - first + 31) >> 5)])
        offset = before - np.repeat(first, sizes)
        place = offset + np.repeat(starts[:-1] << 5, sizes)
        bits = self.words[ids] << (64 - (place & 31) - lengths).astype("uint64")
        word = place >> 5
        # A code word is shorter than 32 bits, so one begins in every 32-bit word but the last of a
        # document, which may only hold the rest of one.
        new = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(starts[-1]) + 1, "uint64")
        out[word[new]] = np.add.reduceat(bits >> np.uint64(32), new)
        out[word[new] + 1] += np.add.reduceat(bits & np.uint64(0xFFFFFFFF), new)
        return out[:-1].astype(">u4"), starts, offset

    def decode(self, bits: bytes, marks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of documents of ``sizes`` ids; ``marks`` has the offset of every stretch."""
        words = np.frombuffer(bits + bytes(8), ">u4").astype("uint64")
        place = marks.astype("int64")
        stretches = (sizes + STRETCH - 1) // STRETCH
        left = np.full(len(place), STRETCH)
        left[np.cumsum(stretches) - 1] = sizes - (stretches - 1) * STRETCH
        out = np.zeros((len(place), STRETCH), "uint32")
        down, mask = np.uint64(64 - self.max_bits), np.uint64((1 << self.max_bits) - 1)
        for step in range(int(left.max(initial=0))):
            at = np.minimum(place >> 5, len(words) - 2)
            pair = (words[at] << np.uint64(32)) | words[at + 1]
            value = (pair >> (down - (place & 31).astype("uint64"))) & mask
            out[:, step] = self.table_ids[value]
            place += self.table_lengths[value]
        return out[np.arange(STRETCH) < left[:, None]]


def _tokenize(definition: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition)
        narrow = tokenizer.size <= 1 << 16
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = tokenizer.encode_all(part["text"].to_pylist(), end)
                if narrow:
                    ids = [np.frombuffer(x, "<u4").astype("<u2").tobytes() for x in ids]
                yield pa.record_batch([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])
    return run


def _flat(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column and the number of each row."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), f"<u{width}"), np.array([len(x) // width for x in rows], "int64")


def _count(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, "int64")
        for batch in batches:
            if len(batch):
                own = np.bincount(_flat(batch["ids"], width)[0], minlength=len(total))
                own[: len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "count"])
    return run


def _encode(code: Code, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids, sizes = _flat(part["ids"], width)
                words, starts, offset = code.encode(ids, sizes)
                first = np.cumsum(sizes) - sizes
                marks = [offset[a:a + n:STRETCH].astype("<u4").tobytes() for a, n in zip(first, sizes)]
                bits = [words[a:b].tobytes() for a, b in zip(starts, starts[1:])]
                yield pa.record_batch([part["doc_id"], pa.array(sizes), pa.array(bits, pa.binary()),
                                       pa.array(marks, pa.binary())], ["doc_id", "size", "bits", "marks"])
    return run


def _block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, before, rows, held = TaskContext.get().partitionId(), 0, [], 0
    names = ["part", "before", "doc_ids", "sizes", "bits", "marks"]
    kind = pa.list_(pa.int64())

    def block() -> pa.RecordBatch:
        ids, sizes, bits, marks = zip(*rows)
        shift = np.cumsum([0, *(8 * len(x) for x in bits)])
        moved = [np.frombuffer(m, "<u4") + s for m, s in zip(marks, shift)]
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([before]), pa.array([list(ids)], kind),
                                pa.array([list(sizes)], kind), pa.array([b"".join(bits)], pa.binary()),
                                pa.array([np.concatenate(moved).astype("<u4").tobytes()], pa.binary())], names)

    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "size", "bits", "marks"))):
            rows.append(row)
            held += row[1]
            if held >= BLOCK_IDS:
                yield block()
                before, rows, held = before + held, [], 0
    if rows:
        yield block()


def _read(code: Code):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], "int64")
                ids = code.decode(row["bits"], np.frombuffer(row["marks"], "<u4"), sizes).astype("<u4")
                ends = np.cumsum(sizes)
                docs = [ids[e - n:e].tobytes() for n, e in zip(sizes, ends)]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes),
                                       pa.array(sizes), pa.array(docs, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
    return run


def write_tokens(docs: DataFrame, path: str, definition: str, end: int, id_col: str = "doc_id",
                 text_col: str = "text", max_bits: int = MAX_BITS) -> None:
    """Tokenize whole texts (NULL: empty) by the tokenizer that the JSON text ``definition`` gives, append
    the id ``end`` to each, and write them below ``path``.

    Documents with a NULL id come first; those with equal ids are all kept, in no promised order.
    """
    spark = docs.sparkSession
    staged = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(_tokenize(definition, end), "doc_id long, ids binary")
    work = new_work_dir(spark, "token-ids") + "/ids"
    staged.write.option("compression", "zstd").parquet(work)
    staged = spark.read.parquet(work)
    width = 2 if WordTokenizer(definition).size <= 1 << 16 else 4
    # At most one row for each id of the vocabulary.
    counts = staged.select("ids").mapInArrow(_count(width), "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    materialize(counts, f"{path}/codes")
    # Spark samples what it splits into ranges, so the coding comes after that.
    staged.repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(_encode(read_code(spark, path, max_bits), width), "doc_id long, size long, bits binary, marks binary") \
        .mapInArrow(_block, "part int, before long, doc_ids array<long>, sizes array<long>, bits binary, marks binary") \
        .write.parquet(f"{path}/blocks")


def read_code(spark: SparkSession, path: str, max_bits: int = MAX_BITS) -> Code:
    rows = spark.read.parquet(f"{path}/codes").orderBy("id").collect()
    return Code(np.array([r["id"] for r in rows], "int64"), np.array([r["count"] for r in rows], "int64"), max_bits)


def read_tokens(spark: SparkSession, path: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Documents from the files: doc_id, start (ids of all documents before it), n_tokens, and ids as
    little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    # One row for each range of documents.
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return blocks.join(F.broadcast(parts), "part").select(
        (F.col("base") + F.col("before")).alias("start"), "doc_ids", "sizes", "bits", "marks") \
        .mapInArrow(_read(read_code(spark, path, max_bits)), "doc_id long, start long, n_tokens long, ids binary")
