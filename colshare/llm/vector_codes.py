"""Compress vectors to one byte per part, comparing through dictionaries of their integers.

Components are scaled and floored to integers, and each part position of the vectors has its own
codebook. Vectors are kept in blocks, which hold a dictionary of the distinct integers of every
dimension and the vectors as places in it. To compare a block with a codebook, the squared differences
of every dictionary integer to all entries are tabulated once; the distance of a part is then a sum of
looked-up numbers. A block has a bounded number of vectors, and so have its dictionaries and tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colshare.session import materialize, new_work_dir

BLOCK_VALUES = 1 << 20
# Sums of squares of larger integers may not fit into 64 bits.
LARGEST = 1 << 26


def _integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """The vectors' scaled components as rows of integers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype("float64")
    sizes = np.unique(vectors.value_lengths().to_numpy())
    if len(sizes) > 1:
        raise ValueError(f"vectors have {sizes.min()} to {sizes.max()} components")
    scaled = np.floor(flat * scale)
    if (np.abs(scaled) >= LARGEST).any():
        raise ValueError(f"a component times {scale} isn't below {LARGEST}")
    return scaled.astype("int64").reshape(len(vectors), -1)


def _to_blocks(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = len(batch["vector"][0]) if len(batch) else 1
            step = min(max(1, BLOCK_VALUES // width), 1 << 16)
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                pairs = [np.unique(c, return_inverse=True) for c in _integers(part["vector"], scale).T]
                sizes = [len(values) for values, _ in pairs]
                places = np.array([p for _, p in pairs]).astype("u1" if max(sizes) <= 256 else "<u2")
                one = pa.array([0, len(part)], pa.int32())
                yield pa.record_batch([
                    pa.ListArray.from_arrays(one, part["row"]),
                    pa.array([np.concatenate([values for values, _ in pairs])], pa.list_(pa.int64())),
                    pa.array([sizes], pa.list_(pa.int32())), pa.array([places.tobytes()], pa.binary())],
                    ["rows", "values", "sizes", "places"])
    return run


class _Block:
    def __init__(self, values: list[int], sizes: list[int], places: bytes):
        self.values = np.split(np.array(values, "int64"), np.cumsum(sizes)[:-1])
        self.places = np.frombuffer(places, "u1" if max(sizes) <= 256 else "<u2").reshape(len(sizes), -1)

    def nearest(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per part and vector, the nearest entry (the lowest of equals) and its squared distance."""
        parts, entries, width = books.shape
        if parts * width != len(self.values):
            raise ValueError(f"vectors have {parts * width} and {len(self.values)} components")
        n = self.places.shape[1]
        codes, errors = np.zeros((parts, n), "int64"), np.zeros((parts, n), "int64")
        for p in range(parts):
            own = range(p * width, (p + 1) * width)
            tables = [(self.values[d][:, None] - books[p, :, d - p * width]) ** 2 for d in own]
            narrow = sum(int(t.max()) for t in tables) < 1 << 31
            far = np.zeros((n, entries), "int32" if narrow else "int64")
            for d, table in zip(own, tables):
                far += table.astype(far.dtype)[self.places[d]]
            codes[p] = far.argmin(1)
            errors[p] = far[np.arange(n), codes[p]]
        return codes, errors


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, _Block]]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch, i, _Block(*(batch[c][i].as_py() for c in ("values", "sizes", "places")))


def _sums(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        counts, sums = np.zeros((parts, entries), "int64"), np.zeros(books.shape, "int64")
        for _, _, block in _blocks(batches):
            codes, _ = block.nearest(books)
            for p in range(parts):
                counts[p] += np.bincount(codes[p], minlength=entries)
                for k in range(width):
                    d = p * width + k
                    # Exact, since a block's sums stay below 2^53.
                    sums[p, :, k] += np.bincount(codes[p], block.values[d][block.places[d]], entries).astype("int64")
        used = np.argwhere(np.repeat(counts[:, :, None], width, 2))
        yield pa.record_batch([*map(pa.array, used.T), pa.array(sums[tuple(used.T)]), pa.array(counts[tuple(used.T[:2])])],
                              ["part", "entry", "place", "total", "n"])
    return run


def _encode(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, block in _blocks(batches):
            codes, errors = block.nearest(books)
            yield pa.record_batch([batch["rows"][i].values, pa.array([c.tobytes() for c in codes.T.astype("u1")], pa.binary()),
                                   pa.array(errors.sum(0))], ["row", "code", "error"])
    return run


def compress_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16,
                     entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Each vector's code and squared error, and the codebooks (parts, entries, integers of an entry).

    Returns rows of (row, code, error): ``row`` has the input's other columns, ``code`` a byte per part.
    The codebooks start with the vectors of the smallest ids; ``rounds`` times, every entry becomes the
    floored mean of the parts next to it. Only the codebooks and their sums reach the driver.

    Rows are left out if the vector is NULL, empty, or has NULL or non-finite components. Repeated rows
    count each time; NULL ids come last, equal ones in the order of their vectors. The other vectors must
    all have one length that ``parts`` divides, and scaled components below 2^26, else ValueError or a
    failed task tells so. An empty table gives no rows and codebooks without entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a byte holds 1 to 256 entries")
    vector = F.col(vector_col)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = df.where(vector.isNotNull() & (F.size(vector) > 0) & ~bad)
    first = kept.orderBy(F.col(id_col).asc_nulls_last(), vector).limit(entries).select(vector.alias("v")).collect()
    rows = kept.select(F.struct(*[c for c in df.columns if c != vector_col]).alias("row"), vector.alias("vector"))
    kind = rows.schema["row"].dataType
    if not first:
        return rows.select("row", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), "int64")
    seeds = _integers(pa.array([r["v"] for r in first], pa.list_(pa.float64())), scale)
    if seeds.shape[1] % parts:
        raise ValueError(f"{seeds.shape[1]} components can't be cut into {parts} equal parts")
    books = seeds.reshape(len(seeds), parts, -1).transpose(1, 0, 2).copy()

    schema = T.StructType([T.StructField("rows", T.ArrayType(kind)), T.StructField("values", T.ArrayType(T.LongType())),
                           T.StructField("sizes", T.ArrayType(T.IntegerType())), T.StructField("places", T.BinaryType())])
    blocks = materialize(rows.mapInArrow(_to_blocks(scale), schema), new_work_dir(df.sparkSession, "vector-blocks"))
    for _ in range(rounds):
        sums = blocks.select("values", "sizes", "places") \
            .mapInArrow(_sums(books), "part long, entry long, place long, total long, n long") \
            .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        for r in sums.collect():
            books[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
    out = T.StructType([T.StructField("row", kind), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return blocks.mapInArrow(_encode(books), out), books


def restore_vector(code: bytes, books: np.ndarray, scale: int = 256) -> np.ndarray:
    """The vector that a code stands for."""
    return books[np.arange(len(books)), np.frombuffer(code, "u1")].ravel() / scale
