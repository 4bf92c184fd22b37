"""Column profiles, correlation matrices and variance inflation factors.

Every statistic of every column comes from one ``agg`` (partial aggregation per task) plus
one quantile pass; only the O(columns) or O(columns^2) results reach the driver, where the
small d x d linear algebra of the VIF runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshare.functions.quantiles import approx_quantiles, exact_quantiles, long_values
from colshare.functions.values import as_double, column_types, is_numeric, require_columns
from colshare.session import shuffle_partitions

PROFILE_SCHEMA = ("column string, dtype string, total_count bigint, count bigint, "
                  "null_count bigint, null_ratio double, min double, max double, mean double, "
                  "variance double, std double, skewness double, kurtosis double, q1 double, "
                  "median double, q3 double")


def _finite(v):
    return None if v is None or (isinstance(v, float) and (math.isnan(v) or math.isinf(v))) else v


def adjusted_skewness(g1, n, m2):
    """Bias-adjusted sample skewness from Spark's population skewness."""
    if g1 is None or n is None or n < 3 or not m2:
        return None
    return _finite(g1 * math.sqrt(n * (n - 1)) / (n - 2))


def adjusted_kurtosis(g2, n, m2):
    """Bias-adjusted sample excess kurtosis from Spark's population excess kurtosis."""
    if g2 is None or n is None or n < 4 or not m2:
        return None
    return _finite(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def table_statistics(df: DataFrame, columns: list[str] | None = None,
                     approximate: bool = False) -> DataFrame:
    """One row per column: type, counts, missing values, range, moments and quartiles.

    NaN counts as missing. Variance and deviation are the sample forms; skewness and
    kurtosis are bias adjusted; quartiles are interpolated (or approximate). Non-numeric
    columns get counts only. Undefined statistics are NULL.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    require_columns(df, columns)
    types = column_types(df)
    numeric = [c for c in columns if is_numeric(types[c])]
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(columns):
        x = as_double(c, types[c]) if is_numeric(types[c]) else F.col(c)
        aggs.append(F.count(x).alias(f"n{i}"))
        if is_numeric(types[c]):
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.avg(x).alias(f"mu{i}"),
                     F.var_samp(x).alias(f"v{i}"), F.var_pop(x).alias(f"vp{i}"),
                     F.skewness(x).alias(f"g1{i}"), F.kurtosis(x).alias(f"g2{i}")]
    row = df.agg(*aggs).first()
    quart: dict[str, dict[int, float]] = {c: {} for c in numeric}
    if numeric:
        vals = long_values(df, numeric)
        probs = [0.25, 0.5, 0.75]
        q = (approx_quantiles(vals, probs, ["column"]) if approximate
             else exact_quantiles(vals, probs, ["column"], max_groups=len(numeric)))
        for r in q.collect():
            quart[r["column"]][r["p_index"]] = r["q"]
    total = row["_total"]
    out = []
    for i, c in enumerate(columns):
        n = row[f"n{i}"]
        rec = [c, types[c].simpleString(), total, n, total - n,
               (total - n) / total if total else None]
        if is_numeric(types[c]) and n:
            var, vp = row[f"v{i}"], row[f"vp{i}"]
            rec += [row[f"lo{i}"], row[f"hi{i}"], row[f"mu{i}"], _finite(var),
                    _finite(math.sqrt(var)) if var is not None and not math.isnan(var) else None,
                    adjusted_skewness(row[f"g1{i}"], n, vp), adjusted_kurtosis(row[f"g2{i}"], n, vp),
                    quart[c].get(0), quart[c].get(1), quart[c].get(2)]
        else:
            rec += [None] * 10
        out.append(tuple(rec))
    return df.sparkSession.createDataFrame(out, PROFILE_SCHEMA)


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no NULL or NaN in any of ``columns``, those columns as double."""
    types = column_types(df)
    out = df.select(*[as_double(c, types[c]).alias(c) for c in columns])
    return out.dropna(subset=columns) if columns else out


Moments = tuple[int, np.ndarray, np.ndarray]
MERGED_AT_ONCE = 32


def _merged(a: Moments | None, b: Moments) -> Moments:
    """Row count, means and centred cross products of two sets of rows together."""
    if a is None:
        return b
    n, apart = a[0] + b[0], b[1] - a[1]
    return n, a[1] + apart * (b[0] / n), a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / n)


def _moments_row(m: Moments | None) -> Iterator[pa.RecordBatch]:
    if m is not None:
        yield pa.record_batch([pa.array([m[0]]), pa.array([m[1].tobytes()]), pa.array([m[2].tobytes()])], ["n", "mean", "products"])


def _read_moments(n: int, mean: bytes, products: bytes) -> Moments:
    mean = np.frombuffer(mean)
    return n, mean, np.frombuffer(products).reshape(len(mean), len(mean))


def _own_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if len(batch):
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            # Measured from the first row, a constant column is exactly 0.
            first, x = x[0], x - x[0]
            mean = x.mean(0)
            x -= mean
            total = _merged(total, (len(x), first + mean, x.T @ x))
    yield from _moments_row(total)


def _merge_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            total = _merged(total, _read_moments(*row))
    yield from _moments_row(total)


def covariance_moments(df: DataFrame, columns: list[str]) -> Moments:
    """Row count, means and the population covariance matrix of NULL-free double columns.

    One pass: every task folds its rows into one matrix, and the matrices merge step by step, so that
    the number of columns, not of rows, bounds what a task or the driver holds.
    """
    schema, parts = "n long, mean binary, products binary", shuffle_partitions(df.sparkSession)
    rows = df.select(*columns).mapInArrow(_own_moments, schema)
    while parts > 0:
        parts //= MERGED_AT_ONCE
        rows = rows.repartition(max(1, parts)).mapInArrow(_merge_moments, schema)
    row = rows.first()
    if row is None:
        return 0, np.full(len(columns), np.nan), np.full((len(columns), len(columns)), np.nan)
    n, mean, products = _read_moments(*row)
    return n, mean, products / n


def correlation_matrix(cov: np.ndarray, n: int) -> np.ndarray:
    d = cov.shape[0]
    r = np.full((d, d), np.nan)
    if n is None or n < 2:
        return r
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    for i in range(d):
        for j in range(d):
            if sd[i] > 0 and sd[j] > 0 and np.isfinite(cov[i, j]):
                r[i, j] = 1.0 if i == j else float(np.clip(cov[i, j] / (sd[i] * sd[j]), -1, 1))
    return r


def pearson_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair, diagonal included, over rows without NULL or
    NaN in any column. r is NULL for a constant column or fewer than two rows."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    require_columns(df, columns)
    n, _, cov = covariance_moments(complete_rows(df, columns), columns)
    r = correlation_matrix(cov, n)
    rows = [(a, b, None if np.isnan(r[i, j]) else float(r[i, j]))
            for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def collinearity_label(v):
    if v is None:
        return "not computable"
    if v > 10:
        return "severe"
    if v > 5:
        return "moderate"
    return "none"


def vif_values(r: np.ndarray) -> list[float | None]:
    """VIF_j = 1 / (1 - R2_j) from the correlation matrix of the kept (non-constant) columns,
    R2_j being that of the least-squares fit of column j on the others. Exact dependence gives
    infinity."""
    d = r.shape[0]
    out: list[float | None] = []
    for j in range(d):
        if d == 1:
            out.append(1.0)
            continue
        others = [k for k in range(d) if k != j]
        a = r[np.ix_(others, others)]
        b = r[others, j]
        coef, *_ = np.linalg.lstsq(a, b, rcond=None)
        r2 = float(b @ coef)
        resid = 1.0 - r2
        out.append(math.inf if resid <= 1e-12 else 1.0 / resid)
    return out


def vif(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column, vif, collinearity): variance inflation factor of every column over rows
    without NULL or NaN; constant columns get NULL and are left out of the others' fits."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    require_columns(df, columns)
    n, _, cov = covariance_moments(complete_rows(df, columns), columns)
    r = correlation_matrix(cov, n)
    kept = [i for i in range(len(columns)) if not np.isnan(r[i, i])]
    values: dict[int, float | None] = {i: None for i in range(len(columns))}
    if kept:
        for i, v in zip(kept, vif_values(r[np.ix_(kept, kept)])):
            values[i] = v
    rows = [(c, values[i], collinearity_label(values[i])) for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "column string, vif double, collinearity string")
