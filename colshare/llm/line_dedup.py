"""Drop lines that many documents share, with an index that can forget documents.

The index counts, for every line, the documents that hold it. It is dealt into shards by the line's
hash. A shard has an exact table of hashes and counts and, before it, a cuckoo filter: of a batch's
lines most are new, and the filter tells so without a search in the table. Documents can be
added and removed in any order; a line whose count falls to zero leaves both. So the lines that are
dropped always follow from the documents that are in the index now.

An update writes a new version of the index and leaves the old one as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshare.llm.columns import text_or_empty
from colshare.llm.cuckoo import CuckooFilter
from colshare.llm.shingles import Hasher, chunks
from colshare.session import materialize, new_work_dir

SHARD_LINES = 250_000
INDEX = "shard long, shards long, keys binary, counts binary, filter binary"
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def _lines(data: np.ndarray, ends: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """All lines of a chunk: text index, first byte, end byte, whether it has a key, and the key: the hash
    of the line in lower case without blanks at its ends."""
    feeds = np.flatnonzero(data == 10)
    starts = np.concatenate([np.concatenate([[0], ends[:-1]]), feeds + 1])
    text = np.concatenate([np.arange(len(ends)), np.searchsorted(ends, feeds, "right")])
    order = np.lexsort((starts, text))
    text, starts = text[order], starts[order]
    last = np.append(text[1:] != text[:-1], True)
    stops = np.where(last, ends[text], np.append(starts[1:], 0) - 1)
    solid = np.append(np.flatnonzero(~BLANK[data]), len(data))
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, stops)
    filled = b > a
    first, end = np.where(filled, solid[a], 0), np.where(filled, solid[b - 1] + 1, 0)
    return text, starts, stops, filled, hasher.spans(hasher.classes[data], first, end)


def _line_hasher() -> Hasher:
    lower = np.arange(256, dtype="uint8")
    lower[65:91] += 32
    return Hasher(lower)


def _document_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct keys, once."""
    hasher = _line_hasher()
    for rows, data, ends in chunks(batches):
        text, _, _, filled, keys = _lines(data, ends, hasher)
        text, keys = text[filled], keys[filled]
        order = np.lexsort((keys, text))
        text, keys = text[order], keys[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])
        yield pa.record_batch([rows["text_key"].take(pa.array(text[new])), pa.array(keys[new].view("int64"))], ["text_key", "line"])


def document_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(text_key, line) for every distinct line with a visible character of every row."""
    text = text_or_empty(text_col)
    return docs.select(F.md5(text).alias("text_key"), text.alias("text")).mapInArrow(_document_lines, "text_key string, line long")


def _merge(shard: int, shards: int, lines: np.ndarray, change: np.ndarray, old: dict | None) -> pa.Table:
    order = np.argsort(lines)
    lines, change = lines[order], change[order]
    keys = np.frombuffer(old["keys"], "<u8") if old else np.zeros(0, "uint64")
    counts = np.frombuffer(old["counts"], "<i8").copy() if old else np.zeros(0, "int64")
    held = CuckooFilter.from_bytes(old["filter"]) if old else CuckooFilter.of(keys)
    known = held.contains(lines)
    at = np.searchsorted(keys, lines[known])
    exact = np.zeros(len(at), bool)
    inside = at < len(keys)
    exact[inside] = keys[at[inside]] == lines[known][inside]
    counts[at[exact]] += change[known][exact]
    known[known] = exact  # the filter took some new lines for known ones
    fresh = ~known & (change > 0)
    gone = counts <= 0
    held.delete(keys[gone])
    whole = np.concatenate([keys[~gone], lines[fresh]])
    counts = np.concatenate([counts[~gone], change[fresh]])
    if len(whole) > 0.8 * held.table.size or not held.insert(lines[fresh]):
        held = CuckooFilter.of(whole, room=len(whole) // 2)
    order = np.argsort(whole)
    return pa.table({"shard": [shard], "shards": [shards], "keys": [whole[order].astype("<u8").tobytes()],
                     "counts": [counts[order].astype("<i8").tobytes()], "filter": [held.to_bytes()]})


def _update(changes: pa.Table, old: pa.Table) -> pa.Table:
    rows = old.to_pylist()
    shard = rows[0]["shard"] if rows else changes["shard"][0].as_py()
    shards = rows[0]["shards"] if rows else changes["shards"][0].as_py()
    return _merge(shard, shards, changes["line"].to_numpy().astype("int64").view("uint64"),
                  changes["change"].to_numpy().astype("int64"), rows[0] if rows else None)


def update_index(docs: DataFrame, path: str, index: DataFrame | None = None, remove: bool = False,
                 text_col: str = "text") -> DataFrame:
    """Add documents to ``index`` (None: a new one), or remove them, and write the result to ``path``.

    Remove only documents that were added before. Each row counts as a document. A shard holds about
    250,000 lines; when shards have grown to twice that, the exact tables are dealt into more.
    """
    spark = docs.sparkSession
    changes = document_lines(docs, text_col).groupBy("line").agg((F.count(F.lit(1)) * (-1 if remove else 1)).alias("change"))
    changes = materialize(changes, new_work_dir(spark, "line-changes"))
    known = index.select("shards").first() if index is not None else None
    held = index.agg(F.sum(F.length("keys") / 8)).first()[0] if known else 0
    lines, shards = int(held) + changes.count(), known["shards"] if known else 0
    if not known:
        index, shards = spark.createDataFrame([], INDEX), max(1, -(-lines // SHARD_LINES))
    elif lines > 2 * SHARD_LINES * shards:
        whole = changes.unionByName(counted_lines(index, 1).withColumnRenamed("n", "change"))
        changes = whole.groupBy("line").agg(F.sum("change").alias("change"))
        index, shards = spark.createDataFrame([], INDEX), -(-lines // SHARD_LINES)
    changes = changes.withColumns({"shard": F.pmod(F.shiftright("line", 20), F.lit(shards)).cast("long"), "shards": F.lit(shards).cast("long")})
    merged = changes.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(_update, INDEX)
    return materialize(merged, path)


def counted_lines(index: DataFrame, min_docs: int) -> DataFrame:
    """(line, n) for the lines that at least ``min_docs`` documents of the index hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist()):
                lines, n = np.frombuffer(keys, "<i8"), np.frombuffer(counts, "<i8")
                yield pa.record_batch([pa.array(lines[n >= min_docs]), pa.array(n[n >= min_docs])], ["line", "n"])
    return index.select("keys", "counts").mapInArrow(run, "line long, n long")


def shared_lines(index: DataFrame, min_docs: int) -> DataFrame:
    """The lines that at least ``min_docs`` documents of the index hold."""
    return counted_lines(index, min_docs).select("line")


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = _line_hasher()
    for rows, data, ends in chunks(batches):
        text, starts, stops, filled, keys = _lines(data, ends, hasher)
        n_lines = np.bincount(text, minlength=len(rows))
        at, drops, dropped, kept = np.cumsum(n_lines) - n_lines, rows["drop"].to_pylist(), np.zeros(len(rows), "int64"), []
        begins = np.concatenate([[0], ends[:-1]])
        for i, drop in enumerate(drops):
            if not drop:
                kept.append(data[begins[i]:ends[i]].tobytes())
                continue
            own = slice(at[i], at[i] + n_lines[i])
            stay = ~(filled[own] & np.isin(keys[own], np.array(drop, "int64").view("uint64")))
            dropped[i] = n_lines[i] - stay.sum()
            kept.append(b"\n".join(data[a:b].tobytes() for a, b in zip(starts[own][stay], stops[own][stay])))
        yield pa.record_batch([rows["row"], pa.array(n_lines, pa.int64()), pa.array(dropped), pa.array(kept, pa.binary()).cast(pa.string())],
                              ["row", "n_lines", "n_dropped", "kept"])


def drop_shared_lines(docs: DataFrame, index: DataFrame, min_docs: int, text_col: str = "text",
                      keep_in_first: str | None = None) -> DataFrame:
    """Per row of ``docs``: ``row`` (all its columns but the text), ``n_lines``, ``n_dropped`` and ``kept``, the
    text without the lines that at least ``min_docs`` documents of the index hold.

    A NULL text is an empty one, which has one empty line. Lines without a visible character are
    never dropped. Equal texts are looked up once. With ``keep_in_first``, the name of an id column, a
    shared line stays in the row of ``docs`` with the smallest id that holds it (NULL comes last).
    """
    text = text_or_empty(text_col)
    shared = document_lines(docs, text_col).distinct().join(shared_lines(index, min_docs), "line")
    if keep_in_first:
        shared = materialize(shared, new_work_dir(docs.sparkSession, "shared-lines"))
    found = shared.groupBy("text_key").agg(F.collect_list("line").alias("drop"))
    drop = F.col("drop")
    if keep_in_first:
        number = F.struct(F.col(keep_in_first).isNull().alias("none"), F.col(keep_in_first).alias("id"))
        firsts = docs.groupBy(F.md5(text).alias("text_key")).agg(F.min(number).alias("first"))
        keep = shared.join(firsts, "text_key").groupBy("line").agg(F.min(F.struct("first", "text_key")).alias("at")) \
            .groupBy("at").agg(F.collect_list("line").alias("keep")).select("at.*", "keep")
        found = found.join(keep, "text_key", "left")
        own = F.col("keep").isNotNull() & F.col(f"row.{keep_in_first}").eqNullSafe(F.col("first.id"))
        drop = F.when(own, F.array_except("drop", "keep")).otherwise(drop)
    found = found.withColumnRenamed("text_key", "_key")
    rest = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*rest).alias("row"), text.alias("text"), F.md5(text).alias("text_key"))
    joined = rows.join(found, F.col("text_key") == F.col("_key"), "left").select("row", "text", drop.alias("drop"))
    kind = rows.schema["row"].dataType.simpleString()
    return joined.mapInArrow(_drop, f"row {kind}, n_lines long, n_dropped long, kept string")
