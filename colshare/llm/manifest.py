"""A Merkle tree over a table, with the proof of every row.

The rows of each group, in the order of their keys, are the leaves of a tree in which ``fanout``
consecutive nodes become their digest. The groups' roots are in turn the leaves of the last tree.

Leaves are dealt into aligned partitions of ``fanout ** height``, whose subtrees are hashed at once.
Then the partitions exchange roots like a butterfly: in the first round, ``fanout`` neighbours swap the
roots of their subtrees; in the next one, each of them swaps the root above with the partitions at the
same place in the neighbouring sets, and so on. Every partition hashes its own ancestors on the way and
so meets all siblings on its path to the root: no pass leads down again, and no task holds a level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colshare.session import materialize, new_work_dir, shuffle_partitions

FANOUT = 8
HEIGHT = 4
SLICE = 500


def record_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 in hex of all values, each as its UTF-8 size, a colon and its text; NULL is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), leaf,
                       lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _levels(leaves: list[str], total: int, fanout: int, height: int) -> list[list[str]]:
    """The nodes of a partition level by level, up to the only one of its tree or of the partition."""
    levels = [leaves]
    while total > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
        total = -(-total // fanout)
    return levels


def _roots(fanout: int, height: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [_levels(leaves.as_py(), total, fanout, height)[-1][0] for leaves, total in zip(batch["leaves"], batch["total"].to_pylist())]
            yield pa.record_batch([batch["group"], batch["part"], batch["total"], pa.array(roots, pa.string())],
                                  ["group", "part", "total", "node"])
    return run


def _proofs(fanout: int, height: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, total in enumerate(batch["total"].to_pylist()):
                leaves = batch["leaves"][i].as_py()
                above = {side: batch[side][i].as_py() for side in ("before", "after")}
                paths = {"before": [], "after": []}
                for level in _levels(leaves, total, fanout, height)[:-1]:
                    starts = [n // fanout * fanout for n in range(len(level))]
                    paths["before"].append(["".join(level[s:n]) for n, s in enumerate(starts)])
                    paths["after"].append(["".join(level[n + 1:s + fanout]) for n, s in enumerate(starts)])
                for at in range(0, len(leaves), SLICE):
                    own = range(at, min(at + SLICE, len(leaves)))
                    sides = [pa.array([[nodes[n // fanout ** k] for k, nodes in enumerate(paths[s])] + above[s] for n in own],
                                      pa.list_(pa.string())) for s in paths]
                    same = [pa.array([batch[c][i].as_py()] * len(own), pa.string()) for c in ("subroot", "root")]
                    yield pa.record_batch([batch["rows"][i].values.slice(at, len(own)), pa.array(leaves[at:at + SLICE]), *same, *sides],
                                          ["row", "leaf", "subroot", "root", "before", "after"])
    return run


def _partitions(leaves: DataFrame, path: str, fanout: int, height: int) -> DataFrame:
    """Leaves (group, key, leaf, row) in order, dealt into aligned partitions with the sizes of their trees."""
    order = ["group", "key", "leaf"]
    # Spark samples what it splits into ranges, so the digests are made before that.
    leaves = materialize(leaves, f"{path}/leaves")
    ranged = leaves.repartitionByRange(shuffle_partitions(leaves.sparkSession), *order).sortWithinPartitions(*order)
    # The upper bits of the number are the task's, the others count its rows.
    ranged = materialize(ranged.withColumn("turn", F.monotonically_increasing_id()), f"{path}/ordered")
    task = F.shiftright("turn", 33).alias("task")
    runs = ranged.groupBy("group", task).agg(F.count("*").alias("n"), F.min("turn").alias("first"))
    whole = Window.partitionBy("group")
    before = F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = materialize(runs.select(F.col("group").alias("_group"), F.col("task").alias("_task"), (before - F.col("first")).alias("shift"),
                                   F.sum("n").over(whole).alias("total")), f"{path}/runs")
    placed = ranged.join(runs, F.col("group").eqNullSafe(F.col("_group")) & (F.shiftright("turn", 33) == F.col("_task"))) \
        .withColumn("place", F.col("turn") + F.col("shift"))
    dealt = placed.groupBy("group", F.floor(F.col("place") / fanout ** height).alias("part"), "total") \
        .agg(F.collect_list(F.struct("place", "leaf", "row")).alias("all")) \
        .withColumn("all", F.array_sort("all", lambda a, b: (a["place"] - b["place"]).cast("int")))
    return materialize(dealt.select("group", "part", "total", F.col("all.leaf").alias("leaves"), F.col("all.row").alias("rows")), f"{path}/partitions")


def _exchange(parts: DataFrame, path: str, fanout: int, height: int) -> DataFrame:
    """The siblings above each partition and its tree's root, from rows of (group, part, total, node)."""
    none = F.array().cast("array<string>")
    state = parts.select("group", "part", F.ceil(F.col("total") / fanout ** height).alias("parts"), "node", none.alias("before"), none.alias("after"))
    most, span = state.agg(F.max("parts")).first()[0] or 0, 1
    while span < most:
        # A set is the partitions below one node. The last one may have fewer than ``span``, which then
        # serve several places of the other sets.
        nth, place = F.floor(F.col("part") / span), F.col("part") % span
        members = F.least(F.lit(span), F.col("parts") - nth * span)
        sent = state.withColumn("nth", nth).withColumn("own", place).withColumn("place", F.explode(F.sequence(place, F.lit(span - 1), members)))
        met = F.collect_list(F.struct("nth", "node")).over(Window.partitionBy("group", F.floor(F.col("nth") / fanout), "place"))
        sent = sent.withColumn("met", F.array_sort(met)).where("own = place")
        side = lambda keep: F.array_join(F.transform(F.filter("met", keep), lambda m: m["node"]), "")
        before, after = side(lambda m: m["nth"] < F.col("nth")), side(lambda m: m["nth"] > F.col("nth"))
        going = F.col("parts") > span
        state = sent.withColumn("b", before).withColumn("a", after).select(
            "group", "part", "parts", F.when(going, F.sha2(F.concat("b", "node", "a"), 256)).otherwise(F.col("node")).alias("node"),
            F.when(going, F.concat("before", F.array("b"))).otherwise(F.col("before")).alias("before"),
            F.when(going, F.concat("after", F.array("a"))).otherwise(F.col("after")).alias("after"))
        span *= fanout
    return materialize(state.drop("parts"), f"{path}/exchanged")


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(right, same).drop(*[f"_{k}" for k in keys])


def prove_rows(leaves: DataFrame, group_col: str, key_col: str, leaf_col: str, fanout: int = FANOUT,
               height: int = HEIGHT) -> DataFrame:
    """Each row's proof: (row, leaf, subroot, root, before, after).

    ``leaf_col`` has the rows' digests, such as :func:`record_digest` gives. ``before`` and ``after`` are the
    joined digests of a node's siblings on either side, level by level from the leaf to ``root``;
    ``subroot`` is the root of the row's group. ``row`` has all columns of the input.

    Groups follow each other in the order of their values, NULL first. So do keys; rows with equal keys
    follow their digests. A tree of one leaf is that leaf. An empty table gives no rows.
    """
    path = new_work_dir(leaves.sparkSession, "manifest")
    own = leaves.select(F.col(group_col).alias("group"), F.col(key_col).alias("key"), F.col(leaf_col).alias("leaf"), F.struct("*").alias("row"))
    parts, above = _subtrees(own, f"{path}/rows", fanout, height)
    roots = above.where("part = 0").select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("node").alias("leaf"),
                                           F.struct("group").alias("row"))
    tops, above_tops = _subtrees(roots, f"{path}/groups", fanout, height)
    top = _unfold(tops, above_tops.withColumn("subroot", F.col("node")), fanout, height)
    top = materialize(top.select(F.col("row.group").alias("group"), "root", F.col("before").alias("b"), F.col("after").alias("a")), f"{path}/tops")
    above = _join(above, top, ["group"]).select("group", "part", F.col("node").alias("subroot"), F.col("root").alias("node"),
                                                F.concat("before", "b").alias("before"), F.concat("after", "a").alias("after"))
    return _unfold(parts, materialize(above, f"{path}/above"), fanout, height)


def _subtrees(leaves: DataFrame, path: str, fanout: int, height: int) -> tuple[DataFrame, DataFrame]:
    parts = _partitions(leaves, path, fanout, height)
    kinds = T.StructType([parts.schema["group"], parts.schema["part"], parts.schema["total"], T.StructField("node", T.StringType())])
    roots = parts.select("group", "part", "total", "leaves").mapInArrow(_roots(fanout, height), kinds)
    return parts, _exchange(materialize(roots, f"{path}/roots"), path, fanout, height)


def _unfold(parts: DataFrame, above: DataFrame, fanout: int, height: int) -> DataFrame:
    row = parts.schema["rows"].dataType.elementType
    text, texts = T.StringType(), T.ArrayType(T.StringType())
    kinds = [("row", row), ("leaf", text), ("subroot", text), ("root", text), ("before", texts), ("after", texts)]
    return _join(parts, above.withColumnRenamed("node", "root"), ["group", "part"]) \
        .mapInArrow(_proofs(fanout, height), T.StructType([T.StructField(n, k) for n, k in kinds]))
