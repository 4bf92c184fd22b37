"""Place rows on shards through a lookup table that the shards fill in turns.

Every shard has its own permutation of the slots of a table of prime size. The shards take
turns, each claiming the first free slot in its order, until the table is full. All shards get
almost the same number of slots, and a change of the shard list moves few slots of the others.
A row hashes to a slot, and a broadcast of the table (its size is fixed by a parameter, not by
the data) gives its shard.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard index of every slot. ``slots`` must be a prime of at least the shard count;
    with 100 slots or more for each shard, loads differ by about one per cent at most."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, and there must be one at least")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError(f"{slots} isn't a prime of at least {len(shards)}")
    starts, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        starts.append(int.from_bytes(digest[:8], "big") % slots)
        steps.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    table, free, turn = [-1] * slots, slots, 0
    while free:
        at = starts[turn]
        while table[at] >= 0:
            at = (at + steps[turn]) % slots
        table[at], free = turn, free - 1
        starts[turn] = (at + steps[turn]) % slots
        turn = (turn + 1) % len(shards)
    return table


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Rows of (slot, shard) for every slot of the table."""
    names = F.from_json(F.lit(json.dumps([shards[i] for i in fill_slots(shards, slots)])), "array<string>")
    return spark.range(1).select(F.posexplode(names).alias("slot", "shard"))


def place(df: DataFrame, shards: Sequence[str], key_cols: Sequence[str], slots: int = SLOTS,
          shard_col: str = "shard") -> DataFrame:
    """Add ``shard_col``, the shard that the key columns' hash leads to; no shuffle.

    Rows with equal keys share a shard, NULLs count as a value like any other. A column of the
    input that has the name ``shard_col`` is replaced.
    """
    rows = df.select(F.struct(*[c for c in df.columns if c != shard_col]).alias("row"),
                     F.pmod(F.xxhash64(*key_cols), F.lit(slots)).cast("int").alias("slot"))
    table = F.broadcast(slot_table(df.sparkSession, shards, slots))
    return rows.join(table, "slot").select("row.*", F.col("shard").alias(shard_col))


def write_shards(df: DataFrame, path: str, shards: Sequence[str], key_cols: Sequence[str],
                 files_per_shard: int = 1, slots: int = SLOTS, shard_col: str = "shard") -> DataFrame:
    """Write ``df`` with one folder per shard of ``files_per_shard`` files or fewer, and return
    what was written. Raise ``files_per_shard`` with the data, so that a file stays a task's work."""
    placed = place(df, shards, key_cols, slots, shard_col)
    part = F.pmod(F.xxhash64(F.lit(1), *key_cols), F.lit(files_per_shard))
    schema = placed.schema
    placed.repartition(F.col(shard_col), part).write.partitionBy(shard_col).parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
