"""Global running aggregates and positions over ordered rows, without a single-task window.

An unpartitioned window (``Window.orderBy(...)``) moves every row into one task. Here rows
are range-partitioned on the ordering, each partition computes its local running values in
one pass, and a small table of per-partition totals supplies the offsets. The totals table
has at most (partitions + groups) rows, so a hot group spread over many partitions costs no
more than many small groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colshare.session import materialize, new_work_dir, shuffle_partitions

# Offset tables up to this many rows are broadcast; larger ones are shuffle-joined.
BROADCAST_OFFSET_ROWS = 200_000


def _local_pass(group_cols: Sequence[str], value_cols: Sequence[str], how: str):
    """Per-partition pass over rows sorted by (group, order): local running values.

    State carried between Arrow batches is only the last group's running values, because a
    sorted partition holds each group's rows contiguously.
    """
    def run(batches):
        pid = TaskContext.get().partitionId()
        carry_key, carry_pos, carry_vals = None, 0, {}
        for pdf in batches:
            if pdf.empty:
                continue
            if group_cols:
                gk = pdf[list(group_cols)].astype(object)
                gk = gk.where(gk.notna(), None)
                keys = list(gk.itertuples(index=False, name=None))
                grp = pdf.groupby([gk[g] for g in group_cols], sort=False, dropna=False)
            else:
                keys = [()] * len(pdf)
                grp = pdf.groupby(lambda _: 0, sort=False)
            nhead = 0
            if carry_key is not None:
                while nhead < len(keys) and keys[nhead] == carry_key:
                    nhead += 1
            lpos = grp.cumcount().to_numpy().astype("int64")
            lpos[:nhead] += carry_pos
            out = pdf.copy()
            out["_pid"] = pid
            out["_lpos"] = lpos
            for v in value_cols:
                series = grp[v].cumsum() if how == "sum" else grp[v].cummax()
                arr = series.to_numpy(dtype="float64", na_value=float("nan")).copy()
                if nhead and v in carry_vals:
                    if how == "sum":
                        arr[:nhead] += carry_vals[v]
                    else:
                        arr[:nhead] = pd.Series(arr[:nhead]).clip(lower=carry_vals[v]).to_numpy()
                out[f"_l_{v}"] = arr
            carry_key = keys[-1]
            carry_pos = int(lpos[-1]) + 1
            carry_vals = {v: float(out[f"_l_{v}"].iloc[-1]) for v in value_cols}
            yield out
    return run


def running_aggregate(df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str] = (),
                      group_cols: Sequence[str] = (), how: str = "sum",
                      work_dir: str | None = None, max_groups: int | None = None) -> DataFrame:
    """Add ``position`` (0-based row number within the group, in order) and, for every value
    column ``v``, ``cum_v``: the sum (``how="sum"``) or maximum (``how="max"``) of ``v`` over
    the group's rows up to and including this one.

    ``order_cols`` should identify a row within its group so that positions are repeatable.
    Value columns are numeric without NULLs; results are doubles. ``max_groups``, when the
    caller knows it, bounds the offset table (partitions + groups) without counting it.
    """
    if how not in ("sum", "max"):
        raise ValueError(f"how must be 'sum' or 'max', not {how!r}")
    spark = df.sparkSession
    group_cols, order_cols, value_cols = list(group_cols), list(order_cols), list(value_cols)
    keys = group_cols + order_cols
    ranged = df.repartitionByRange(shuffle_partitions(spark), *keys).sortWithinPartitions(*keys)
    fields = list(ranged.schema.fields) + [T.StructField("_pid", T.IntegerType()),
                                           T.StructField("_lpos", T.LongType())]
    fields += [T.StructField(f"_l_{v}", T.DoubleType()) for v in value_cols]
    local = ranged.mapInPandas(_local_pass(group_cols, value_cols, how), T.StructType(fields))
    # Partition ids must stay fixed between the pass that counts and the pass that offsets.
    local = materialize(local, (work_dir or new_work_dir(spark, "running")) + "/local")

    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [(F.sum(v) if how == "sum" else F.max(v)).cast("double").alias(f"_t_{v}")
             for v in value_cols]
    totals = local.groupBy("_pid", *group_cols).agg(*aggs)
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_o_pid"),
        *[F.col(g).alias(f"_o_g{i}") for i, g in enumerate(group_cols)],
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_o_pos"),
        *[(F.sum(f"_t_{v}") if how == "sum" else F.max(f"_t_{v}")).over(w).alias(f"_ov_{v}")
          for v in value_cols])
    bound = (shuffle_partitions(spark) + max_groups) if max_groups is not None \
        else offsets.count()
    if bound <= BROADCAST_OFFSET_ROWS:
        offsets = F.broadcast(offsets)
    cond = [F.col("_pid") == F.col("_o_pid")] + [
        F.col(g).eqNullSafe(F.col(f"_o_g{i}")) for i, g in enumerate(group_cols)]
    joined = local.join(offsets, cond, "inner")
    outs = [F.col(c) for c in df.columns]
    outs.append((F.col("_lpos") + F.col("_o_pos")).alias("position"))
    for v in value_cols:
        if how == "sum":
            val = F.col(f"_l_{v}") + F.coalesce(F.col(f"_ov_{v}"), F.lit(0.0))
        else:
            val = F.greatest(F.col(f"_l_{v}"), F.col(f"_ov_{v}"))
        outs.append(val.alias(f"cum_{v}"))
    return joined.select(*outs)


# Inputs with up to this many rows are accumulated in one window partition.
SINGLE_TASK_ROWS = 1_000_000


def cumulative(df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str],
               group_cols: Sequence[str] = (), how: str = "sum",
               single_task_rows: int = SINGLE_TASK_ROWS, max_groups: int | None = None) -> DataFrame:
    """:func:`running_aggregate` with a measured shortcut: when the whole input has at most
    ``single_task_rows`` rows (typically a histogram of distinct values), a plain window
    does the work in one pass; larger inputs take the range-partitioned path."""
    n = df.count()
    if n <= single_task_rows:
        w = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))) \
            .orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        agg = F.sum if how == "sum" else F.max
        return df.select("*", (F.row_number().over(w) - 1).cast("long").alias("position"),
                         *[agg(F.col(v).cast("double")).over(w).alias(f"cum_{v}")
                           for v in value_cols])
    return running_aggregate(df, order_cols, value_cols, group_cols, how, max_groups=max_groups)
