"""Linear and logistic regression across parties' features.

Two trainers:

* :func:`gradient_descent` runs full-batch steps; each step is one aggregate of the
  gradient over all rows (weights enter as literals), so every intermediate weight is
  reproducible exactly.
* :func:`train_sgd` runs mini-batch SGD. A hash of the key deals the rows into blocks of about
  ``BLOCK_ROWS``, in an order that follows the hash too. In every epoch, one Spark job walks each
  block in mini-batches of ``batch_size`` rows from the current weights and averages the blocks'
  weights by row count (iterative parameter mixing). So the batches, and with them the model,
  follow from the data alone, however many cores and partitions there are.

Scoring is a column expression (dot product and link), with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshare.functions.links import SIG_TYPES, sigmoid_col, sigmoid_np
from colshare.functions.values import as_double, column_types, require_columns
from colshare.session import materialize, new_work_dir

INTERCEPT = "_intercept"
REG_TYPES = ("logistic", "linear")
PENALTIES = ("none", "l1", "l2")
DEFAULT_PARAMS = {"epochs": 5, "learning_rate": 0.3, "batch_size": 32, "sig_type": "t1",
                  "reg_type": "logistic", "penalty": "l2", "l2_norm": 0.1}


def check_params(params: dict | None) -> dict:
    """Defaults filled in; unknown names and bad values are rejected."""
    params = dict(params or {})
    unknown = sorted(set(params) - set(DEFAULT_PARAMS))
    if unknown:
        raise ValueError(f"unknown parameter(s) {unknown}; known: {sorted(DEFAULT_PARAMS)}")
    out = {**DEFAULT_PARAMS, **params}
    if out["reg_type"] not in REG_TYPES:
        raise ValueError(f"reg_type must be one of {REG_TYPES}")
    if out["sig_type"] not in SIG_TYPES:
        raise ValueError(f"sig_type must be one of {SIG_TYPES}")
    if out["penalty"] not in PENALTIES:
        raise ValueError(f"penalty must be one of {PENALTIES}")
    if int(out["epochs"]) < 1 or int(out["batch_size"]) < 1:
        raise ValueError("epochs and batch_size must be positive")
    return out


@dataclass
class LinearModel:
    """Weights per feature, the intercept, the link and who owns each feature."""

    features: list[str]
    weights: dict[str, float]
    intercept: float
    reg_type: str = "logistic"
    sig_type: str = "real"
    owners: dict[str, str] = field(default_factory=dict)
    label: str | None = None
    label_party: str | None = None
    params: dict = field(default_factory=dict)
    train_rows: int | None = None

    def margin(self, df: DataFrame) -> "F.Column":
        types = column_types(df)
        z = F.lit(float(self.intercept))
        for f in self.features:
            z = z + F.lit(float(self.weights[f])) * as_double(f, types[f])
        return z

    def complete(self, df: DataFrame) -> DataFrame:
        """Rows with every model feature present (not NULL, not NaN)."""
        require_columns(df, self.features)
        types = column_types(df)
        out = df
        for f in self.features:
            out = out.where(as_double(f, types[f]).isNotNull())
        return out

    def score(self, df: DataFrame, prob_col: str = "probability",
              pred_col: str = "prediction") -> DataFrame:
        """Add the score columns to the rows that have every feature. Logistic models add a
        probability and a 0/1 prediction (probability >= 0.5); linear models add the
        numeric prediction only."""
        rows = self.complete(df)
        z = self.margin(rows)
        if self.reg_type == "linear":
            return rows.withColumn(pred_col, z)
        p = sigmoid_col(z, self.sig_type)
        return rows.withColumn(prob_col, p).withColumn(
            pred_col, (F.col(prob_col) >= F.lit(0.5)).cast("int"))

    def weight_rows(self) -> list[tuple[str, str, float]]:
        rows = [(self.owners.get(f), f, float(self.weights[f])) for f in self.features]
        rows.append((self.label_party, INTERCEPT, float(self.intercept)))
        return rows

    def weight_table(self, spark) -> DataFrame:
        return spark.createDataFrame(self.weight_rows(), "party string, feature string, weight double")


def training_rows(df: DataFrame, features: list[str], label: str,
                  key: list[str] | None = None) -> DataFrame:
    """Key, NaN-free double features and the label; rows with a missing value dropped."""
    require_columns(df, features + [label] + (key or []))
    types = column_types(df)
    cols = [F.col(k) for k in (key or [])]
    cols += [as_double(f, types[f]).alias(f"x{i}") for i, f in enumerate(features)]
    cols.append(as_double(label, types[label]).alias("y"))
    return df.select(*cols).dropna(subset=[f"x{i}" for i in range(len(features))] + ["y"])


def _check_finite(w: np.ndarray, b: float) -> None:
    if not (np.all(np.isfinite(w)) and math.isfinite(b)):
        raise ArithmeticError("training diverged: weights are not finite; scale the features "
                              "or lower the learning rate")


def _prox(w: np.ndarray, lr: float, penalty: str, strength: float, grad: np.ndarray) -> np.ndarray:
    if penalty == "l2":
        return w - lr * (grad + strength * w)
    w = w - lr * grad
    if penalty == "l1":
        w = np.sign(w) * np.maximum(np.abs(w) - lr * strength, 0.0)
    return w


def gradient_descent(df: DataFrame, features: list[str], label: str, steps: int = 5,
                     learning_rate: float = 0.3, penalty: str = "l2", strength: float = 0.1,
                     reg_type: str = "logistic", sig_type: str = "real") -> list[tuple[np.ndarray, float]]:
    """Full-batch descent from zero weights; returns (weights, intercept) after each step.

    Each step: w := w - lr * (mean((link(z) - y) * x) + strength * w) for l2 (soft
    thresholding for l1), b := b - lr * mean(link(z) - y).
    """
    rows = training_rows(df, features, label)
    d = len(features)
    w, b = np.zeros(d), 0.0
    out = []
    for _ in range(steps):
        z = F.lit(b)
        for i in range(d):
            z = z + F.lit(float(w[i])) * F.col(f"x{i}")
        link = z if reg_type == "linear" else sigmoid_col(z, sig_type)
        r = F.col("_r")
        g = rows.select((link - F.col("y")).alias("_r"), *[F.col(f"x{i}") for i in range(d)]).agg(
            F.avg(r).alias("gb"), *[F.avg(r * F.col(f"x{i}")).alias(f"g{i}") for i in range(d)]).first()
        grad = np.array([g[f"g{i}"] for i in range(d)], dtype=float)
        w = _prox(w, learning_rate, penalty, strength, grad)
        b = b - learning_rate * g["gb"]
        _check_finite(w, b)
        out.append((w.copy(), float(b)))
    return out


# Rows of a block, which one task walks in turn; fewer give more tasks, more give steadier steps.
BLOCK_ROWS = 4096


def training_blocks(rows: DataFrame, d: int, key: list[str]) -> DataFrame:
    """Blocks of about ``BLOCK_ROWS`` rows of :func:`training_rows`, each one row: the features and the
    label of all its rows, one after another. Equal rows go by their values, so nothing is left to chance."""
    blocks = -(-rows.count() // BLOCK_ROWS)
    turn = F.xxhash64(*key)
    values = F.array(*[f"x{i}" for i in range(d)], "y")
    dealt = rows.select(F.pmod(F.xxhash64(turn), F.lit(max(1, blocks))).alias("block"), F.struct(turn.alias("turn"), values.alias("v")).alias("row"))
    return dealt.groupBy("block").agg(F.flatten(F.sort_array(F.collect_list("row"))["v"]).alias("v")).select("v")


def _epoch_pass(d: int, w: np.ndarray, b: float, p: dict):
    """Walk every block from the same weights. Yields its row count, and that times its intercept and weights."""
    lr, bs = float(p["learning_rate"]), int(p["batch_size"])
    penalty, strength = p["penalty"], float(p["l2_norm"])
    linear, sig = p["reg_type"] == "linear", p["sig_type"]

    def run(batches):
        for batch in batches:
            for block in batch["v"]:
                rows = block.values.to_numpy().reshape(-1, d + 1)
                ww, bb = w.copy(), float(b)
                for at in range(0, len(rows), bs):
                    x, y = rows[at:at + bs, :d], rows[at:at + bs, d]
                    z = bb + x @ ww
                    r = (z if linear else sigmoid_np(z, sig)) - y
                    ww, bb = _prox(ww, lr, penalty, strength, x.T @ r / len(y)), bb - lr * float(r.mean())
                total = len(rows) * np.array([1.0, bb, *ww])
                yield pa.record_batch([pa.array([total.tolist()], pa.list_(pa.float64()))], ["total"])
    return run


def train_sgd(df: DataFrame, features: list[str], label: str, key: list[str],
              params: dict | None = None, owners: dict[str, str] | None = None,
              label_party: str | None = None, work_dir: str | None = None) -> LinearModel:
    """Mini-batch SGD (see the module notes); fails clearly on non-finite weights."""
    p = check_params(params)
    spark = df.sparkSession
    d = len(features)
    work = work_dir or new_work_dir(spark, "sgd")
    rows = materialize(training_rows(df, features, label, key), f"{work}/rows")
    blocks = materialize(training_blocks(rows, d, key), f"{work}/blocks")
    w, b, n_rows = np.zeros(d), 0.0, 0
    sums = [F.expr(f"sum(total[{i}])") for i in range(d + 2)]
    for _ in range(int(p["epochs"])):
        total = blocks.mapInArrow(_epoch_pass(d, w, b, p), "total array<double>").agg(*sums).first()
        if not total[0]:
            raise ValueError("no training rows: every row misses a feature or the label")
        n_rows = int(total[0])
        b, *mean = [x / n_rows for x in total[1:]]
        w = np.array(mean)
        _check_finite(w, b)
    return LinearModel(list(features), {f: float(w[i]) for i, f in enumerate(features)}, float(b),
                       p["reg_type"], p["sig_type"] if p["reg_type"] == "logistic" else "real",
                       dict(owners or {}), label, label_party, p, n_rows)
