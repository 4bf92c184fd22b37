"""Exact and approximate quantiles of many columns or groups in one pass.

Exact quantiles are linearly interpolated between order statistics at position p * (n - 1),
as pandas and DuckDB compute them. Instead of buffering every value of a group in one task
(as the built-in ``percentile`` aggregate does), values are first reduced to a histogram of
distinct values with map-side partial aggregation, then ranked with global running counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshare.functions.ordering import BROADCAST_OFFSET_ROWS, running_aggregate
from colshare.functions.values import as_double


def long_values(df: DataFrame, columns: Sequence[str], name_col: str = "column",
                value_col: str = "value") -> DataFrame:
    """Unpivot numeric ``columns`` into (name_col, value_col) rows, NaN and NULL removed."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(*[F.struct(F.lit(c).alias(name_col), as_double(c, types[c]).alias(value_col))
                      for c in columns])
    return (df.select(F.inline(cells))
              .where(F.col(value_col).isNotNull()))


# Groups with up to this many distinct values are reduced by the built-in ``percentile``
# aggregate, whose buffer holds one entry per distinct value of a group.
MAX_BUFFERED_DISTINCT = 2_000_000


def exact_quantiles(values: DataFrame, probs: Sequence[float], group_cols: Sequence[str],
                    value_col: str = "value", work_dir: str | None = None,
                    max_groups: int | None = None,
                    max_buffered_distinct: int = MAX_BUFFERED_DISTINCT) -> DataFrame:
    """Interpolated quantiles of ``value_col`` per group.

    Returns one row per group and probability: the group columns, ``p_index``, ``p`` and
    ``q``. Groups without values produce no rows.

    The number of distinct values per group is measured first. When every group has few
    enough for one task's buffer, the built-in ``percentile`` aggregate runs (with map-side
    partial aggregation); otherwise the distinct values are ranked globally by
    :func:`ranked_quantiles`, which has no per-group memory bound.
    """
    group_cols = list(group_cols)
    widest = (values.groupBy(*group_cols)
                    .agg(F.approx_count_distinct(value_col).alias("nd"))
                    .agg(F.max("nd")).first()[0])
    if widest is None:
        return values.sparkSession.createDataFrame(
            [], values.select(*group_cols).schema.add("p_index", "integer").add("p", "double")
            .add("q", "double"))
    if widest <= max_buffered_distinct:
        arr = F.percentile(F.col(value_col), F.array(*[F.lit(float(p)) for p in probs]))
        per = values.groupBy(*group_cols).agg(arr.alias("qs"))
        return per.select(*group_cols, F.posexplode("qs").alias("p_index", "q")).select(
            *group_cols, F.col("p_index").cast("int").alias("p_index"),
            F.element_at(F.array(*[F.lit(float(p)) for p in probs]),
                         F.col("p_index") + 1).alias("p"), "q")
    return ranked_quantiles(values, probs, group_cols, value_col, work_dir, max_groups)


def ranked_quantiles(values: DataFrame, probs: Sequence[float], group_cols: Sequence[str],
                     value_col: str = "value", work_dir: str | None = None,
                     max_groups: int | None = None) -> DataFrame:
    """Interpolated quantiles from a globally ranked histogram of distinct values."""
    group_cols = list(group_cols)
    hist = values.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n_v"))
    ranked = running_aggregate(hist, [value_col], ["n_v"], group_cols, work_dir=work_dir,
                               max_groups=max_groups)
    totals = ranked.groupBy(*group_cols).agg(F.max("cum_n_v").alias("n_total")).select(
        *[F.col(g).alias(f"_t_g{i}") for i, g in enumerate(group_cols)], "n_total")
    if (max_groups if max_groups is not None else totals.count()) <= BROADCAST_OFFSET_ROWS:
        totals = F.broadcast(totals)
    cond = [F.col(g).eqNullSafe(F.col(f"_t_g{i}")) for i, g in enumerate(group_cols)]
    joined = (ranked.join(totals, cond, "inner") if cond else ranked.crossJoin(totals)).select(
        *group_cols, value_col, "n_v", "cum_n_v", "n_total")
    before = F.col("cum_n_v") - F.col("n_v")
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n_total") - 1)
        for side, k in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            targets.append(F.struct(F.lit(i).alias("p_index"), F.lit(side).alias("side"),
                                    pos.alias("pos"), k.alias("k")))
    hit = F.filter(F.array(*targets), lambda t: (t["k"] >= before) & (t["k"] < F.col("cum_n_v")))
    picked = joined.select(*group_cols, value_col, F.explode(hit).alias("t"))
    per = picked.groupBy(*group_cols, F.col("t.p_index").alias("p_index")).agg(
        F.max(F.when(F.col("t.side") == "lo", F.col(value_col))).alias("v_lo"),
        F.max(F.when(F.col("t.side") == "hi", F.col(value_col))).alias("v_hi"),
        F.max("t.pos").alias("pos"))
    p_of = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("p_index") + 1)
    frac = F.col("pos") - F.floor(F.col("pos"))
    return per.select(*group_cols, F.col("p_index").cast("int").alias("p_index"), p_of.alias("p"),
                      (F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))).alias("q"))


def approx_quantiles(values: DataFrame, probs: Sequence[float], group_cols: Sequence[str],
                     value_col: str = "value", accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch (relative rank error about
    1 / accuracy); same output shape as :func:`exact_quantiles`."""
    arr = F.percentile_approx(value_col, [float(p) for p in probs], accuracy)
    per = values.groupBy(*group_cols).agg(arr.alias("qs"))
    return per.select(*group_cols, F.posexplode("qs").alias("p_index", "q")).withColumn(
        "p", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("p_index") + 1))
