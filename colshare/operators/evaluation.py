"""Evaluation of binary and regression predictions.

AUC and KS need every score's rank. Rows are first reduced to a histogram of distinct
scores (positives and negatives per score, map-side partial aggregation), then running
sums over the sorted histogram give each score's cumulative counts; ties count half in the
AUC. Threshold metrics are four conditional counts in the same pass as P and N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshare.functions.ordering import cumulative
from colshare.functions.values import as_double, column_types, require_columns
from colshare.operators.binning import fit_quantile

BINARY_SCHEMA = ("auc double, ks double, f1_score double, precision double, recall double, "
                 "accuracy double, tp bigint, fp bigint, tn bigint, fn bigint, bucket_size int")
REGRESSION_SCHEMA = ("rows bigint, mse double, rmse double, mae double, mape double, "
                     "r2_score double, explained_variance double")


def labelled_scores(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """(label, score) rows with NULL or NaN in either dropped; label as long."""
    require_columns(df, [label_col, score_col])
    types = column_types(df)
    return (df.select(as_double(label_col, types[label_col]).cast("long").alias("label"),
                      as_double(score_col, types[score_col]).alias("score"))
              .dropna())


def _div(a, b):
    return None if a is None or not b else a / b


def binary_metrics(scored: DataFrame, threshold: float = 0.5) -> dict:
    """AUC, KS and threshold metrics of (label, score) rows as a dict."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("P"),
        F.count_if(F.col("label") == 0).alias("N"),
        F.count_if((F.col("score") >= threshold) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("score") >= threshold) & (F.col("label") == 0)).alias("fp"),
        F.count_if((F.col("score") < threshold) & (F.col("label") == 0)).alias("tn"),
        F.count_if((F.col("score") < threshold) & (F.col("label") == 1)).alias("fn")).first()
    P, N = counts["P"], counts["N"]
    auc = ks = None
    if P and N:
        hist = scored.groupBy("score").agg(
            F.count_if(F.col("label") == 1).cast("double").alias("pos"),
            F.count_if(F.col("label") == 0).cast("double").alias("neg"))
        run = cumulative(hist, ["score"], ["pos", "neg"])
        res = run.agg(
            F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2)).alias("area"),
            F.max(F.abs(F.col("cum_pos") / P - F.col("cum_neg") / N)).alias("ks")).first()
        auc = res["area"] / (P * N)
        ks = res["ks"]
    tp, fp, tn, fn = counts["tp"], counts["fp"], counts["tn"], counts["fn"]
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    f1 = (2 * precision * recall / (precision + recall)
          if precision is not None and recall is not None and (precision + recall) else None)
    return {"rows": counts["rows"], "auc": auc, "ks": ks, "f1_score": f1, "precision": precision,
            "recall": recall, "accuracy": _div(tp + tn, counts["rows"]),
            "tp": tp, "fp": fp, "tn": tn, "fn": fn}


def binary_eval(df: DataFrame, label_col: str = "label", score_col: str = "probability",
                threshold: float = 0.5, bucket_size: int = 10) -> DataFrame:
    """One-row binary classification report."""
    m = binary_metrics(labelled_scores(df, label_col, score_col), threshold)
    row = (m["auc"], m["ks"], m["f1_score"], m["precision"], m["recall"], m["accuracy"],
           m["tp"], m["fp"], m["tn"], m["fn"], int(bucket_size))
    return df.sparkSession.createDataFrame([row], BINARY_SCHEMA)


def regression_metrics(df: DataFrame, label_col: str, pred_col: str) -> dict:
    require_columns(df, [label_col, pred_col])
    types = column_types(df)
    kept = df.select(as_double(label_col, types[label_col]).alias("y"),
                     as_double(pred_col, types[pred_col]).alias("yhat")).dropna()
    e = F.col("y") - F.col("yhat")
    r = kept.agg(F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"),
                 F.avg(F.abs(e)).alias("mae"),
                 F.avg(F.when(F.col("y") != 0, F.abs(e / F.col("y")))).alias("mape"),
                 F.var_pop("y").alias("vy"), F.var_pop(e).alias("ve")).first()
    rows, mse = r["rows"], r["mse"]
    if not rows:
        return {"rows": 0, "mse": None, "rmse": None, "mae": None, "mape": None,
                "r2_score": None, "explained_variance": None}
    return {"rows": rows, "mse": mse, "rmse": mse ** 0.5, "mae": r["mae"], "mape": r["mape"],
            "r2_score": (1 - mse / r["vy"]) if r["vy"] else None,
            "explained_variance": (1 - r["ve"] / r["vy"]) if r["vy"] else None}


def regression_eval(df: DataFrame, label_col: str = "actual_value",
                    pred_col: str = "predicted_value") -> DataFrame:
    """One-row regression report; e = label - prediction; MAPE skips zero labels."""
    m = regression_metrics(df, label_col, pred_col)
    row = tuple(m[k] for k in ("rows", "mse", "rmse", "mae", "mape", "r2_score",
                               "explained_variance"))
    return df.sparkSession.createDataFrame([row], REGRESSION_SCHEMA)


def score_buckets(df: DataFrame, label_col: str = "label", score_col: str = "probability",
                  bucket_size: int = 10) -> DataFrame:
    """Equal-frequency score buckets: (bucket, min_score, max_score, rows, positives,
    positive_rate) for every non-empty bucket."""
    scored = labelled_scores(df, label_col, score_col)
    model = fit_quantile(scored, ["score"], bucket_size)
    types = column_types(scored)
    b = scored.select(model.bin_expr("score", types["score"]).alias("bucket"), "score", "label")
    return (b.where(F.col("bucket").isNotNull()).groupBy("bucket").agg(
                F.min("score").alias("min_score"), F.max("score").alias("max_score"),
                F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives"))
             .withColumn("positive_rate", F.col("positives") / F.col("rows"))
             .select(F.col("bucket").cast("int"), "min_score", "max_score", "rows", "positives",
                     "positive_rate"))
