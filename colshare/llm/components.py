"""Connected components of an edge table, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshare.session import materialize


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """Rows of (node, root) for every node of ``edges`` (columns a, b), ``root`` being the smallest node
    of its component.

    A hash ranks the nodes. In each round every node moves to the neighbour of the lowest rank, if that
    is below its own, and from there once more; edges then join the places that their ends moved
    to, and those within one place are gone. Stars are gone after two rounds, and ranks that do not
    follow the ids keep chains short. A round is a few written tables, so Spark knows their sizes
    and shuffles only the large ones.
    """
    moves, turn = [], 0
    while turn == 0 or not edges.isEmpty():
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = [F.struct(F.xxhash64(x).alias("rank"), F.col(x).alias("node")) for x in ("a", "b")]
        lowest = both.groupBy("a").agg(F.min(ranked[1]).alias("low"))
        step = materialize(lowest.select(F.col("a").alias("node"), F.least(ranked[0], "low")["node"].alias("to")), f"{work_dir}/step-{turn}")
        moved = materialize(follow(step, step, "to").withColumnRenamed("to", "root"), f"{work_dir}/moved-{turn}")
        ends = edges.join(moved.toDF("a", "root_a"), "a").join(moved.toDF("b", "root_b"), "b")
        edges = materialize(ends.where("root_a != root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")),
                            f"{work_dir}/edges-{turn}")
        moves.append(moved)
        turn += 1
    roots = moves[0]
    for moved in moves[1:]:
        roots = follow(roots, moved, "root")
    roots = materialize(roots, f"{work_dir}/places")
    return materialize(follow(roots, roots.groupBy("root").agg(F.min("node")), "root"), f"{work_dir}/roots")


def follow(rows: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    """``rows`` with each node in ``column`` replaced by the one that it moved to, if it did."""
    after = moves.toDF("_from", "_to")
    return rows.join(after, F.col(column) == F.col("_from"), "left").withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")
