"""Standard and min-max scaling, fitted in one aggregate pass and applied as literals.

Fitting reduces every requested column in a single ``agg`` (partial aggregation on the
executors, a one-row result on the driver); applying is one projection with the fitted
numbers folded in as constants, so it never shuffles and streams as well as it batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshare.functions.values import as_double, column_types, is_numeric, require_columns


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


@dataclass
class StandardScalerModel:
    """Fitted means and deviations: x -> (x - mean) / std. A zero deviation counts as 1."""

    columns: list[str]
    mean: dict[str, float | None]
    std: dict[str, float | None]
    with_mean: bool = True
    with_std: bool = True

    def expr(self, c: str, dtype, source: str | None = None):
        x = as_double(source or c, dtype)
        if self.with_mean:
            m = self.mean.get(c)
            x = x - F.lit(m if m is not None else 0.0)
        if self.with_std:
            s = self.std.get(c)
            x = x / F.lit(s if s not in (None, 0.0) else 1.0)
        return x

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace each fitted column (or add ``column + suffix``) by its scaled double."""
        require_columns(df, self.columns)
        types = column_types(df)
        return df.withColumns({c + suffix: self.expr(c, types[c]) for c in self.columns})

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.mean.get(c), self.std.get(c), self.with_mean, self.with_std)
                for c in self.columns]
        return spark.createDataFrame(
            rows, "column string, mean double, std double, with_mean boolean, with_std boolean")

    @classmethod
    def from_table(cls, table: DataFrame) -> "StandardScalerModel":
        rows = table.collect()
        return cls([r["column"] for r in rows], {r["column"]: r["mean"] for r in rows},
                   {r["column"]: r["std"] for r in rows},
                   bool(rows[0]["with_mean"]) if rows else True,
                   bool(rows[0]["with_std"]) if rows else True)


def fit_standard_scaler(df: DataFrame, columns: list[str] | None = None, with_mean: bool = True,
                        with_std: bool = True, ddof: int = 0,
                        exclude=()) -> StandardScalerModel:
    """Means and deviations (population by default, ``ddof=1`` for sample) of the non-NULL,
    non-NaN values. ``columns=None`` takes every numeric column not in ``exclude``."""
    columns = list(columns) if columns is not None else numeric_columns(df, exclude)
    require_columns(df, columns)
    types = column_types(df)
    std_fn = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = []
    for i, c in enumerate(columns):
        x = as_double(c, types[c])
        aggs += [F.avg(x).alias(f"m{i}"), std_fn(x).alias(f"s{i}")]
    row = df.agg(*aggs).first() if aggs else None
    mean = {c: row[f"m{i}"] for i, c in enumerate(columns)} if row else {}
    std = {c: row[f"s{i}"] for i, c in enumerate(columns)} if row else {}
    return StandardScalerModel(columns, mean, std, with_mean, with_std)


@dataclass
class MinMaxScalerModel:
    """Fitted ranges: x -> (x - min) / (max - min) * (hi - lo) + lo; a zero range counts as 1,
    so a constant column maps to ``lo``."""

    columns: list[str]
    minimum: dict[str, float | None]
    maximum: dict[str, float | None]
    low: float = 0.0
    high: float = 1.0

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        types = column_types(df)
        out = {}
        for c in self.columns:
            lo_v, hi_v = self.minimum.get(c), self.maximum.get(c)
            rng = (hi_v - lo_v) if lo_v is not None and hi_v is not None else None
            rng = rng if rng not in (None, 0.0) else 1.0
            x = as_double(c, types[c])
            out[c] = (x - F.lit(lo_v if lo_v is not None else 0.0)) / F.lit(rng) \
                * F.lit(self.high - self.low) + F.lit(self.low)
        return df.withColumns(out)


def fit_minmax_scaler(df: DataFrame, columns: list[str] | None = None,
                      feature_range: tuple[float, float] = (0.0, 1.0),
                      exclude=()) -> MinMaxScalerModel:
    lo, hi = float(feature_range[0]), float(feature_range[1])
    if not lo < hi:
        raise ValueError(f"feature_range low end {lo} must be below its high end {hi}")
    columns = list(columns) if columns is not None else numeric_columns(df, exclude)
    require_columns(df, columns)
    types = column_types(df)
    aggs = []
    for i, c in enumerate(columns):
        x = as_double(c, types[c])
        aggs += [F.min(x).alias(f"a{i}"), F.max(x).alias(f"b{i}")]
    row = df.agg(*aggs).first() if aggs else None
    return MinMaxScalerModel(columns, {c: row[f"a{i}"] for i, c in enumerate(columns)},
                             {c: row[f"b{i}"] for i, c in enumerate(columns)}, lo, hi)
