"""Statistics and evaluation jobs: profiles, correlations, VIF, prediction reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshare.functions.quantiles import approx_quantiles, exact_quantiles, long_values
from colshare.functions.values import as_double, column_types
from colshare.operators.evaluation import binary_eval, regression_eval, score_buckets
from colshare.operators.matching import intersect
from colshare.operators.scaling import fit_standard_scaler
from colshare.operators.statistics import pearson_matrix, table_statistics, vif
from colshare.plans.common import (MEMBER_KEY, PARTY_A, PARTY_B, PARTY_C, job_dir, load,
                                   load_party, matched_members, matched_table)
from colshare.plans.preparation import NUMERIC_FEATURES
from colshare.session import materialize
from colshare.sources.reports import read_report, write_report

RECEIVER = PARTY_B


def reported(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as the job's JSON report and return the report read back."""
    spark = df.sparkSession
    path = write_report(df, job_dir(spark, job) + "/report")
    return read_report(spark, path, df.schema)


def table_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every non-key column of the matched member table, written as a report."""
    m = matched_table(spark, folder, job_dir(spark, "table_statistics")).df
    cols = [c for c in m.columns if c != MEMBER_KEY]
    return reported(table_statistics(m, cols), "table_statistics")


def pearson_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    m = matched_members(spark, folder).df
    return reported(pearson_matrix(m, NUMERIC_FEATURES), "pearson_correlation")


def vif_job(spark: SparkSession, folder: str) -> DataFrame:
    m = matched_members(spark, folder).df
    work = job_dir(spark, "vif")
    factors = materialize(vif(m, NUMERIC_FEATURES), work + "/factors")
    write_report(factors, work + "/report")  # JSON has no infinity; the returned rows do
    return factors


def report_json(spark: SparkSession, folder: str) -> DataFrame:
    """The regression report of the regression prediction file as a JSON document: one
    row holding the document text."""
    rep = regression_eval(load(spark, folder, "regression_rows"))
    path = write_report(rep, job_dir(spark, "report_json") + "/report")
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("report"))


def biclassification_eval_job(spark: SparkSession, folder: str) -> DataFrame:
    rep = binary_eval(load(spark, folder, "scored_rows"), "label", "probability", 0.5, 10)
    return reported(rep, "biclassification_eval")


def regression_eval_job(spark: SparkSession, folder: str) -> DataFrame:
    rep = regression_eval(load(spark, folder, "regression_rows"), "actual_value",
                          "predicted_value")
    return reported(rep, "regression_eval")


def score_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-frequency probability buckets of the scored rows with positive rates."""
    return score_buckets(load(spark, folder, "scored_rows"), "label", "probability", 10)


def member_profile_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise income, f0, work_years, f6 over matched members and profile raw and
    scaled values per column."""
    cols = ["income", "f0", "work_years", "f6"]
    m = matched_table(spark, folder, job_dir(spark, "member_profile")).df
    model = fit_standard_scaler(m, cols)
    scaled = model.transform(m, suffix="_s")
    types = column_types(scaled)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"{c}_s")
        aggs += [F.count(as_double(c, types[c])).alias(f"n{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    row = scaled.agg(*aggs).first()
    med = {r["column"]: r["q"] for r in exact_quantiles(
        long_values(scaled, [f"{c}_s" for c in cols]), [0.5], ["column"],
        max_groups=len(cols)).collect()}
    rows = [(c, row[f"n{i}"], model.mean[c], model.std[c], row[f"lo{i}"], row[f"hi{i}"],
             med.get(f"{c}_s")) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "column string, count bigint, raw_mean double, "
                                       "raw_std double, scaled_min double, scaled_max double, "
                                       "scaled_median double")


def multi_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Party C's usage for member-months that party A also holds (C's user_key, month
    against A's uid, month), profiled per plan."""
    a, c = load_party(spark, folder, PARTY_A), load_party(spark, folder, PARTY_C)
    res = intersect({PARTY_A: a, PARTY_C: c},
                    {PARTY_A: ["uid", "month"], PARTY_C: ["user_key", "month"]},
                    receiver=PARTY_C)
    rows = res.outputs[PARTY_C]
    per_plan = rows.groupBy("plan").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_key").alias("users"),
        F.avg("score").alias("mean_score"), F.avg(as_double("usage_minutes",
                                                             column_types(rows)["usage_minutes"])
                                                   ).alias("mean_usage"))
    med = exact_quantiles(rows.select("plan", as_double("usage_minutes", column_types(rows)[
        "usage_minutes"]).alias("value")).where(F.col("value").isNotNull()), [0.5], ["plan"])
    med = med.select(F.col("plan").alias("_plan"), F.col("q").alias("median_usage"))
    return per_plan.join(med, per_plan["plan"].eqNullSafe(med["_plan"]), "left").select(
        "plan", "rows", "users", "mean_score", "mean_usage", "median_usage")


APPROX_PROFILE = {PARTY_A: ["age", "income", "f0", "f1"], PARTY_B: ["claim_amount", "f7"],
                  PARTY_C: ["usage_minutes", "score"]}


def table_statistics_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact counts with sketch-based distinct counts and quartiles of eight columns of
    parties A, B and C, each over its own table."""
    out = None
    for party, cols in APPROX_PROFILE.items():
        df = load_party(spark, folder, party)
        vals = long_values(df, cols)
        counts = vals.groupBy("column").agg(F.count(F.lit(1)).alias("count"),
                                            F.approx_count_distinct("value", 0.01).alias("distinct"))
        q = approx_quantiles(vals, [0.25, 0.5, 0.75], ["column"]).groupBy("column").agg(
            *[F.max(F.when(F.col("p_index") == i, F.col("q"))).alias(n)
              for i, n in enumerate(["q1", "median", "q3"])])
        part = counts.join(q, "column", "left")
        out = part if out is None else out.unionByName(part)
    return out.select("column", "count", "distinct", "q1", "median", "q3")


def prediction_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scored rows to the receiver's output alone; return only the row count."""
    from colshare.sources.models import deliver_predictions

    scores = load(spark, folder, "scored_rows").select("row_id", "label", "probability",
                                                       "prediction")
    path = job_dir(spark, "prediction_delivery") + f"/{RECEIVER}"
    n = deliver_predictions(scores, path)
    return spark.createDataFrame([(RECEIVER, n)], "receiver string, row_count bigint")
