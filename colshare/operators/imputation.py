"""Missing-value imputation: mean, median, mode or a constant per column.

NaN counts as missing. Fill values are reduced in one pass over all columns (mean, mode) or
one quantile pass (median) and applied as literals with ``coalesce``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshare.functions.quantiles import exact_quantiles, long_values
from colshare.functions.values import (INTEGRAL_TYPES, as_double, column_types, is_numeric,
                                       nan_to_null, require_columns)

STRATEGIES = ("mean", "median", "mode", "constant")


@dataclass
class FillModel:
    """Fill value per column; ``as_double`` columns are cast to double before filling."""

    columns: list[str]
    values: dict[str, object]
    to_double: bool

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        types = column_types(df)
        out = {}
        for c in self.columns:
            v = self.values.get(c)
            if self.to_double:
                x = as_double(c, types[c])
                out[c] = F.coalesce(x, F.lit(v).cast("double")) if v is not None else x
            else:
                x = nan_to_null(c, types[c])
                out[c] = F.coalesce(x, F.lit(v).cast(types[c])) if v is not None else x
        return df.withColumns(out)


def mode_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, num, txt, present, whole): the most frequent present value of each column,
    the smallest on ties (numeric order for numbers, code-point order for text)."""
    types = column_types(df)
    cells = []
    for c in columns:
        dt = types[c]
        # Integers stay integers: doubles cannot tell large ones apart.
        whole = F.col(c).cast("long") if isinstance(dt, INTEGRAL_TYPES) else F.lit(None).cast("long")
        num = as_double(c, dt) if is_numeric(dt) else F.lit(None).cast("double")
        txt = F.lit(None).cast("string") if is_numeric(dt) else F.col(c).cast("string")
        cells.append(F.struct(F.lit(c).alias("column"), num.alias("num"),
                              whole.alias("whole"), txt.alias("txt")))
    long = df.select(F.inline(F.array(*cells))).where(
        F.col("num").isNotNull() | F.col("txt").isNotNull())
    hist = long.groupBy("column", "num", "whole", "txt").agg(F.count(F.lit(1)).alias("n"))
    best = hist.groupBy("column").agg(
        F.min_by(F.struct("num", "whole", "txt"),
                 F.struct((-F.col("n")).alias("k"), "whole", "num", "txt")).alias("m"),
        F.sum("n").alias("present"))
    return best.select("column", F.col("m.num").alias("num"), F.col("m.txt").alias("txt"),
                       "present", F.col("m.whole").alias("whole"))


def fit_fill(df: DataFrame, columns: list[str], strategy: str = "mean",
             fill_value=None) -> FillModel:
    """Fit fill values. ``fill_value`` is one value or a {column: value} map for
    ``constant``; mean and median columns become double, mode and constant keep their type."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; use one of {STRATEGIES}")
    require_columns(df, columns)
    types = column_types(df)
    if strategy == "constant":
        if fill_value is None:
            raise ValueError("strategy 'constant' needs a fill_value")
        vals = {c: (fill_value.get(c) if isinstance(fill_value, dict) else fill_value)
                for c in columns}
        if any(v is None for v in vals.values()):
            raise ValueError("strategy 'constant' needs a fill_value for every column")
        return FillModel(list(columns), vals, False)
    if strategy == "mean":
        row = df.agg(*[F.avg(as_double(c, types[c])).alias(f"m{i}")
                       for i, c in enumerate(columns)]).first()
        return FillModel(list(columns), {c: row[f"m{i}"] for i, c in enumerate(columns)}, True)
    if strategy == "median":
        q = exact_quantiles(long_values(df, columns), [0.5], ["column"],
                            max_groups=len(columns)).collect()
        got = {r["column"]: r["q"] for r in q}
        return FillModel(list(columns), {c: got.get(c) for c in columns}, True)
    modes = {r["column"]: r for r in mode_values(df, columns).collect()}
    vals = {}
    for c in columns:
        r = modes.get(c)
        if r is None:
            vals[c] = None
        elif is_numeric(types[c]):
            vals[c] = r["whole"] if isinstance(types[c], INTEGRAL_TYPES) else r["num"]
        else:
            vals[c] = r["txt"]
    return FillModel(list(columns), vals, False)
