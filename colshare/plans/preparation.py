"""Feature-preparation jobs: scaling, encoding, binning and imputation.

The matched jobs run on the member table of parties A and B (see
:func:`colshare.plans.common.matched_members`), update each column at its owner and write
every party's updated table once, straight from the matched one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshare.functions.values import INTEGRAL_TYPES, column_types, plain_double_text
from colshare.operators.binning import bin_summary, fit_equal_width, fit_quantile
from colshare.operators.encoding import (LabelEncoderModel, class_counts, fit_label_encoder,
                                         fit_onehot, rank_classes)
from colshare.operators.imputation import fit_fill, mode_values
from colshare.operators.preparation import Preparation, fit_preparation
from colshare.operators.scaling import (StandardScalerModel, fit_minmax_scaler,
                                        fit_standard_scaler)
from colshare.operators.woe import fit_woe
from colshare.plans.common import (MEMBER_KEY, PARTY_A, PARTY_B, PARTY_C, TABLES, job_dir, load_party,
                                   matched_members, matched_table, output_paths, write_and_reload)
from colshare.plans.requests import apply_task, run_preparation
from colshare.sources.tables import table_path, write_parties

NUMERIC_FEATURES = ["age", "income", "f0", "f1", "f2", "education_years", "work_years", "f6", "f7"]
FIRST_HALF = ["Jan", "Feb", "Mar", "Apr", "May", "Jun"]


def apply(model, df: DataFrame) -> DataFrame:
    """Apply a model fitted on ``df`` itself; label encoders then cannot meet unseen
    values, so the check for them is skipped."""
    if isinstance(model, LabelEncoderModel):
        return model.transform(df, unseen="null")
    return model.transform(df)


def run_matched(spark: SparkSession, folder: str, job: str, columns: list[str], fit) -> DataFrame:
    """Fit on the matched table, apply, write per-party outputs, return id + ``columns``."""
    work = job_dir(spark, job)
    frame = matched_table(spark, folder, work)
    out = frame.with_df(apply(fit(frame.df), frame.df))
    write_parties(out, output_paths(work, out))
    return out.df.select(MEMBER_KEY, *columns)


def standard_scaler_job(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the numeric member features (population deviation) at their owners."""
    return run_matched(spark, folder, "standard_scaler", NUMERIC_FEATURES,
                       lambda df: fit_standard_scaler(df, NUMERIC_FEATURES))


def minmax_scaler_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rescale the numeric member features to [0, 1] at their owners."""
    return run_matched(spark, folder, "minmax_scaler", NUMERIC_FEATURES,
                       lambda df: fit_minmax_scaler(df, NUMERIC_FEATURES, (0.0, 1.0)))


LABEL_COLUMNS = ["gender", "city", "age", "education", "occupation"]


def label_encoder_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace categorical and integer member columns by the rank of their text."""
    return run_matched(spark, folder, "label_encoder", LABEL_COLUMNS,
                       lambda df: fit_label_encoder(df, LABEL_COLUMNS))


def onehot_encoder_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace education (party B) and gender (party A) by 0/1 indicator columns."""
    work = job_dir(spark, "onehot_encoder")
    frame = matched_table(spark, folder, work)
    columns = ["education", "gender"]
    out = apply_task(frame, {"task": "onehot", "columns": columns})
    write_parties(out, output_paths(work, out))
    new = [c for c in out.df.columns if c not in frame.df.columns]
    return out.df.select(MEMBER_KEY, *sorted(new, key=lambda c: columns.index(c.split("_")[0])))


def equal_width_binning_job(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["age", "income", "f6", "claim_amount"]
    return run_matched(spark, folder, "equal_width_binning", cols,
                       lambda df: fit_equal_width(df, cols, 5))


def quantile_binning_job(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["f0", "f7", "education_years", "work_years"]
    return run_matched(spark, folder, "quantile_binning", cols,
                       lambda df: fit_quantile(df, cols, 5))


def fillna_job(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["age", "income", "f1", "education_years", "work_years"]
    return run_matched(spark, folder, "fillna", cols, lambda df: fit_fill(df, cols, "mean"))


def fill_mode_job_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing member values with each column's most frequent one, at its owner."""
    cols = ["age", "gender", "city", "education_years", "work_years", "education", "occupation"]
    return run_matched(spark, folder, "fill_mode_matched", cols, lambda df: fit_fill(df, cols, "mode"))


def encode_later_rows(spark: SparkSession, fit_rows: DataFrame, later: DataFrame, columns: list[str],
                      unseen: str = "error") -> DataFrame:
    """Save the categories of ``fit_rows``, load them and encode ``later``; a category that they lack
    is an error, or zeros in every indicator if ``unseen`` is ``zeros``."""
    fitted = fit_preparation(fit_rows, [("onehot", {"columns": columns})])
    (_, model), = Preparation.load(spark, fitted.save(spark, job_dir(spark, "onehot_categories"))).steps
    return model.transform(later, unseen)


def quantile_binning_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate equal-frequency bins of high-cardinality member columns, summarised as
    (column, bin, lower, upper, rows)."""
    cols = ["f0", "income", "claim_amount"]
    df = matched_members(spark, folder).df
    model = fit_quantile(df, cols, 10, approximate=True)
    return bin_summary(df, model)


def preprocess_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Mean imputation, then standardisation, then 4 quantile bins, each step reading the
    previous step's per-party outputs."""
    cols = ["income", "f1", "work_years", "f7"]
    work = job_dir(spark, "preprocess_chain")
    frame = matched_table(spark, folder, work)
    filled = frame.with_df(fit_fill(frame.df, cols, "mean").transform(frame.df))
    step1 = write_and_reload(spark, filled, work, "filled")
    scaled = step1.with_df(fit_standard_scaler(step1.df, cols).transform(step1.df))
    step2 = write_and_reload(spark, scaled, work, "scaled")
    binned = step2.with_df(fit_quantile(step2.df, cols, 4).transform(step2.df))
    step3 = write_and_reload(spark, binned, work, "binned")
    return step3.df.select(MEMBER_KEY, *cols)


def preparation_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the months of members of parties A and C as a caller asks: fill, rescale, bin and encode."""
    work, keys = job_dir(spark, "preparation_request"), {PARTY_A: ["uid", "month"], PARTY_C: ["user_key", "month"]}
    request = {
        "inputs": {p: table_path(folder, TABLES[p]) for p in keys}, "keys": keys, "outputs": {p: f"{work}/{p}" for p in keys},
        "tasks": [{"task": "fill", "columns": ["income", "score", "usage_minutes"], "params": {"strategy": "mean"}},
                  {"task": "rescale", "columns": ["score", "usage_minutes"], "params": {"feature_range": [0, 1]}},
                  {"task": "equal_width_bins", "columns": ["income"], "params": {"n_bins": 4}},
                  {"task": "label_codes", "columns": ["city", "plan"]}]}
    return run_preparation(spark, request).df.select("uid", "month", "income", "score", "usage_minutes", "city", "plan")


WOE_NUMBERS = ["age", "income", "f0", "f1", "work_years", "f6", "f7"]
WOE_TEXTS = ["gender", "education", "occupation"]


def woe_iv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of evidence of every bin and information value of every column against B's label.

    Each party gets its table with weights in place of its binned columns; the bins are kept with their
    edges, to encode later rows alike."""
    work = job_dir(spark, "woe_iv")
    frame = matched_table(spark, folder, work)
    labelled = frame.df.where(F.col("label").isin(0, 1))
    model = fit_woe(labelled, WOE_NUMBERS, WOE_TEXTS, "label", 5, work)
    model.save(f"{work}/model")
    write_parties(frame.with_df(model.transform(labelled)), output_paths(work, frame))
    return model.bins.where("rows > 0").select("column", "bin", "rows", "positives", "woe", "iv")


# Jobs over one party's whole table (repeats kept).

def scaler_fit_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Fit standardisation on party A's first-half months, save the statistics as a table,
    reload them and apply them to all other rows."""
    cols = ["age", "income", "f0", "f1", "f2"]
    a = load_party(spark, folder, PARTY_A)
    fit_rows = a.where(F.col("month").isin(FIRST_HALF))
    apply_rows = a.where(~F.col("month").isin(FIRST_HALF) | F.col("month").isNull())
    stats_path = job_dir(spark, "scaler_fit") + "/stats"
    fit_standard_scaler(fit_rows, cols).to_table(spark).write.parquet(stats_path)
    model = StandardScalerModel.from_table(spark.read.parquet(stats_path))
    return model.transform(apply_rows).select("id", "month", *cols)


def standard_scale_options(spark: SparkSession, folder: str) -> DataFrame:
    """Party A's income and f1 centred only (``_center``) and scaled only (``_scale``)."""
    a = load_party(spark, folder, PARTY_A)
    cols = ["income", "f1"]
    center = fit_standard_scaler(a, cols, with_mean=True, with_std=False)
    scale = StandardScalerModel(cols, center.mean, center.std, with_mean=False, with_std=True)
    out = center.transform(a, suffix="_center")
    out = scale.transform(out, suffix="_scale")
    return out.select("id", "income_center", "income_scale", "f1_center", "f1_scale")


def minmax_custom_range(spark: SparkSession, folder: str) -> DataFrame:
    """Party C's score and usage rescaled to [-1, 1]."""
    c = load_party(spark, folder, PARTY_C)
    model = fit_minmax_scaler(c, ["score", "usage_minutes"], (-1.0, 1.0))
    return model.transform(c).select("user_key", "month", "score", "usage_minutes")


def label_encode_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered class lists (column, class, code, rows) of A's city, gender, age and C's plan,
    month over the whole tables."""
    a = class_counts(load_party(spark, folder, PARTY_A), ["city", "gender", "age"])
    c = class_counts(load_party(spark, folder, PARTY_C), ["plan", "month"])
    ranked = rank_classes(a.unionByName(c), 5)
    return ranked.select("column", "class", F.col("code").cast("int"), "rows")


def label_encode_double(spark: SparkSession, folder: str) -> DataFrame:
    """Party B's f7 and claim_amount coded through their shortest decimal text."""
    b = load_party(spark, folder, PARTY_B)
    model = fit_label_encoder(b, ["f7", "claim_amount"])
    return model.transform(b).select("id", "f7", "claim_amount")


def encoder_fit_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Fit city classes on A's first-half months, save them, code all other rows; texts
    never seen in fitting get a NULL code."""
    a = load_party(spark, folder, PARTY_A)
    fit_rows = a.where(F.col("month").isin(FIRST_HALF))
    apply_rows = a.where(~F.col("month").isin(FIRST_HALF) | F.col("month").isNull())
    model = fit_label_encoder(fit_rows, ["city"])
    path = job_dir(spark, "encoder_fit") + "/classes"
    model.classes.write.parquet(path)
    model.classes = spark.read.parquet(path)
    out = model.transform(apply_rows, unseen="null", suffix="_code", keep_seen=True)
    return out.select("id", "month", "city", F.col("city_code").cast("int"),
                      F.col("city_seen").alias("seen"))


def onehot_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form indicators of party B: education and occupation dropping the first
    category, label dropping it only when binary."""
    b = load_party(spark, folder, PARTY_B)
    first = fit_onehot(b, ["education", "occupation"], drop="first")
    binary = fit_onehot(b, ["label"], drop="if_binary")
    return first.long_form(b, ["id"]).unionByName(binary.long_form(b, ["id"]))


def fill_median(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["education_years", "work_years", "f7", "claim_amount"]
    b = load_party(spark, folder, PARTY_B)
    return fit_fill(b, cols, "median").transform(b).select("id", *cols)


def fill_constant(spark: SparkSession, folder: str) -> DataFrame:
    a = load_party(spark, folder, PARTY_A)
    model = fit_fill(a, ["income", "f1", "city"], "constant",
                     {"income": 0, "f1": -1.0, "city": "unknown"})
    return model.transform(a).select("id", "income", "f1", "city")


def fill_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Mode of A's gender, city, age and B's education, occupation over their whole tables,
    with the number of values each fill replaces."""
    out = None
    for party, cols in ((PARTY_A, ["gender", "city", "age"]),
                        (PARTY_B, ["education", "occupation"])):
        df = load_party(spark, folder, party)
        types = column_types(df)
        integral = [c for c in cols if isinstance(types[c], INTEGRAL_TYPES)]
        total = df.count()
        names = spark.createDataFrame([(c,) for c in cols], "column string")
        modes = mode_values(df, cols)
        text = F.when(F.col("column").isin(integral), F.col("whole").cast("string")) \
            .otherwise(F.coalesce(F.col("txt"), plain_double_text(F.col("num"))))
        part = F.broadcast(names).join(modes, "column", "left").select(
            "column", text.alias("mode"),
            F.coalesce(F.lit(total) - F.col("present"), F.lit(0)).cast("bigint").alias("filled"))
        part = part.withColumn("filled", F.when(F.col("mode").isNull(), F.lit(0).cast("bigint"))
                               .otherwise(F.col("filled")))
        out = part if out is None else out.unionByName(part)
    return out
