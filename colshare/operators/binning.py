"""Equal-width and equal-frequency (quantile) binning.

Fitting is one aggregate (min/max) or one quantile pass over all columns; applying is a
projection that counts the fitted inner edges strictly below each value, so bins are
right-closed and the lowest edge belongs to bin 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshare.functions.quantiles import approx_quantiles, exact_quantiles, long_values
from colshare.functions.values import as_double, column_types, require_columns


def _count_below(x, edges: list[float]):
    if not edges:
        return F.lit(0)
    total = None
    for e in edges:
        term = (x > F.lit(float(e))).cast("int")
        total = term if total is None else total + term
    return total


@dataclass
class BinningModel:
    """Per column: its distinct increasing edges (first and last included), or a constant
    bin for a constant column (equal width) or NULL bins (quantile, fewer than two edges)."""

    columns: list[str]
    edges: dict[str, list[float]]
    constant_bin: dict[str, int | None]

    def bin_expr(self, c: str, dtype):
        x = as_double(c, dtype)
        edges = self.edges.get(c) or []
        if c in self.constant_bin:
            fixed = self.constant_bin[c]
            return F.when(x.isNotNull(), F.lit(fixed).cast("int")).otherwise(F.lit(None).cast("int"))
        inner = edges[1:-1]
        return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(_count_below(x, inner)).cast("int")

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        types = column_types(df)
        return df.withColumns({c: self.bin_expr(c, types[c]) for c in self.columns})


def fit_equal_width(df: DataFrame, columns: list[str], n_bins: int = 5) -> BinningModel:
    """Edges min + i * (max - min) / n_bins; a constant column lands in bin (n_bins - 1) // 2.
    Infinite values are an error."""
    if n_bins < 1:
        raise ValueError("n_bins must be at least 1")
    require_columns(df, columns)
    types = column_types(df)
    aggs = []
    for i, c in enumerate(columns):
        x = as_double(c, types[c])
        aggs += [F.min(x).alias(f"a{i}"), F.max(x).alias(f"b{i}"),
                 F.count_if(F.abs(x) == F.lit(float("inf"))).alias(f"i{i}")]
    row = df.agg(*aggs).first()
    edges, const = {}, {}
    for i, c in enumerate(columns):
        if row[f"i{i}"]:
            raise ValueError(f"column {c!r} holds infinite values")
        lo, hi = row[f"a{i}"], row[f"b{i}"]
        if lo is None:
            const[c] = None
        elif lo == hi:
            const[c] = (n_bins - 1) // 2
        else:
            edges[c] = [lo] + [lo + k * (hi - lo) / n_bins for k in range(1, n_bins)] + [hi]
    return BinningModel(list(columns), edges, const)


def quantile_edges(df: DataFrame, columns: list[str], n_bins: int, approximate: bool = False,
                   accuracy: int = 10000) -> dict[str, list[float]]:
    """Distinct increasing quantile edges at i / n_bins, i = 0..n_bins, per column."""
    probs = [k / n_bins for k in range(n_bins + 1)]
    vals = long_values(df, columns)
    if approximate:
        q = approx_quantiles(vals, probs, ["column"], accuracy=accuracy)
        extremes = vals.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        ext = {r["column"]: (r["lo"], r["hi"]) for r in extremes.collect()}
    else:
        q = exact_quantiles(vals, probs, ["column"], max_groups=len(columns))
        ext = {}
    raw: dict[str, dict[int, float]] = {c: {} for c in columns}
    for r in q.collect():
        raw[r["column"]][r["p_index"]] = r["q"]
    out = {}
    for c in columns:
        qs = [raw[c][k] for k in sorted(raw[c])]
        if approximate and c in ext and qs:
            qs[0], qs[-1] = ext[c]
        edges: list[float] = []
        for e in qs:
            if e is None or (isinstance(e, float) and math.isnan(e)):
                continue
            if not edges or e > edges[-1]:
                edges.append(e)
        out[c] = edges
    return out


def fit_quantile(df: DataFrame, columns: list[str], n_bins: int = 5, approximate: bool = False,
                 accuracy: int = 10000) -> BinningModel:
    """Equal-frequency edges with repeated edges collapsed; bins are numbered densely and a
    column with fewer than two distinct edges (constant or empty) bins to NULL."""
    if n_bins < 1:
        raise ValueError("n_bins must be at least 1")
    require_columns(df, columns)
    edges = quantile_edges(df, columns, n_bins, approximate, accuracy)
    const = {c: None for c, e in edges.items() if len(e) < 2}
    return BinningModel(list(columns), {c: e for c, e in edges.items() if len(e) >= 2}, const)


def bin_summary(df: DataFrame, model: BinningModel) -> DataFrame:
    """(column, bin, lower, upper, rows) for every column and non-empty bin of ``model``."""
    types = column_types(df)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), model.bin_expr(c, types[c]).alias("bin"))
                      for c in model.columns])
    counts = df.select(F.inline(cells)).where(F.col("bin").isNotNull()).groupBy(
        "column", "bin").agg(F.count(F.lit(1)).alias("rows"))
    bounds = [(c, j, e[j], e[j + 1]) for c, e in model.edges.items() for j in range(len(e) - 1)]
    spark = df.sparkSession
    edges = spark.createDataFrame(bounds, "column string, bin int, lower double, upper double")
    return F.broadcast(edges).join(counts, ["column", "bin"], "inner").select(
        "column", "bin", "lower", "upper", "rows")
