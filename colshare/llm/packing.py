"""Pack tokenized documents into training sequences without padding and without mixing documents.

The number of ids of a document is written as a sum of powers of two: as many of the longest length
as fit, then one piece for each set bit of the rest, long ones first. Every piece is a sequence of its
own. Sequences of equal length share a folder, so a training step reads a batch of one shape, in which
no sequence attends from one document to another.

Layout below the folder: ``length=<n>`` with rows of (doc_id, start, ids, doc_tokens, sequence_id).
``ids`` are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshare.llm.byte_tokens import worker_tokenizer

LONGEST = 2048
SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, length int"


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two of at most ``longest`` that add up to ``n``, in falling order."""
    full, rest = divmod(n, longest)
    return [longest] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def _cut(definition: str, end: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition)
        # As in monotonically_increasing_id, the task's number stands in the upper bits.
        turn = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, rows = batch.slice(at, 200), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids, start = np.append(tokenizer.encode(text or ""), np.array([end], "<u4")), 0
                    for length in piece_lengths(len(ids), longest):
                        rows.append((doc_id, start, ids[start:start + length].tobytes(), len(ids), turn, length))
                        start, turn = start + length, turn + 1
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "length"])
    return run


def write_sequences(docs: DataFrame, path: str, definition: str, end: int, longest: int = LONGEST,
                    id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize whole texts (NULL: empty) by the tokenizer that the JSON text ``definition`` gives,
    append the id ``end`` to each, and write their sequences of at most ``longest`` ids, a power of two.

    Nothing is shuffled: every task cuts its own documents. Rows with equal or NULL ids are documents
    of their own, an empty text is a sequence of one id, and an empty table gives no sequences.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"{longest} isn't a power of two")
    docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(_cut(definition, end, longest), SCHEMA) \
        .write.partitionBy("length").option("compression", "zstd").parquet(path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """All sequences; a filter on ``length`` reads the files of that length alone."""
    return spark.read.schema(SCHEMA).parquet(path)
