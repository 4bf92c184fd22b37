"""Model jobs: training, saving, loading, scoring and evaluating linear and tree models on
the matched member table, plus the end-to-end workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshare.functions.links import sigmoid_col
from colshare.functions.values import as_double, column_types
from colshare.operators.boosting import log_loss, stump_splits, train_boosted_trees
from colshare.operators.evaluation import binary_metrics, regression_metrics
from colshare.operators.linear import INTERCEPT, gradient_descent, train_sgd
from colshare.operators.matching import intersect
from colshare.operators.preparation import Preparation, fit_preparation
from colshare.operators.scaling import fit_standard_scaler
from colshare.operators.stability import stability_index
from colshare.operators.statistics import table_statistics
from colshare.plans.common import (MEMBER_KEY, PARTY_A, PARTY_B, TABLES, job_dir, load, load_party,
                                   matched_members, matched_table, write_and_reload)
from colshare.plans.requests import delivered, run_prediction
from colshare.sources.models import (deliver_predictions, linear_from_rows, load_linear,
                                     load_trees, save_linear, save_trees)
from colshare.sources.reports import write_report
from colshare.sources.tables import table_path
from colshare.operators.assemble import assemble
from colshare.operators.evaluation import binary_eval

MEMBER_FEATURES = ["f0", "f1", "f2", "f6", "f7"]
LABEL = "label"
RECEIVER = PARTY_B
LR_PARAMS = {"epochs": 5, "learning_rate": 0.3, "batch_size": 32, "sig_type": "t1",
             "reg_type": "logistic", "penalty": "l2", "l2_norm": 0.1}
XGB_PARAMS = {"num_boost_round": 10, "max_depth": 5, "learning_rate": 0.3,
              "objective": "logistic", "reg_lambda": 0.1, "subsample": 1.0,
              "colsample_by_tree": 1.0, "base_score": 0.0, "seed": 42}
SCORE_COLUMNS = ["id", "label", "probability", "prediction"]


def train_linear(spark: SparkSession, folder: str, job: str, features: list[str], target: str,
                 params: dict) -> DataFrame:
    """Train on the matched table, save the model per party, return (party, feature, weight)."""
    frame = matched_members(spark, folder)
    work = job_dir(spark, job)
    model = train_sgd(frame.df, features, target, [MEMBER_KEY], params,
                      owners={f: frame.owner(f) for f in features},
                      label_party=frame.owner(target), work_dir=work)
    save_linear(model, f"{work}/model", spark)
    return load_linear(spark, f"{work}/model").weight_table(spark)


def lr_train_job(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression on f0, f1, f2 (A) and f6, f7 (B) against B's label."""
    return train_linear(spark, folder, "lr_train", MEMBER_FEATURES, LABEL, LR_PARAMS)


def linear_regression_train(spark: SparkSession, folder: str) -> DataFrame:
    """Identity-link regression of B's claim amount on the same features."""
    return train_linear(spark, folder, "linear_regression", MEMBER_FEATURES, "claim_amount",
                        {**LR_PARAMS, "reg_type": "linear"})


def lr_l1_train(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression with an L1 penalty (exact sigmoid, strength 0.01)."""
    return train_linear(spark, folder, "lr_l1", MEMBER_FEATURES, LABEL,
                        {**LR_PARAMS, "sig_type": "real", "penalty": "l1", "l2_norm": 0.01})


def lr_gd_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Five full-batch logistic steps from zero; weights after every step."""
    m = matched_members(spark, folder).df
    steps = gradient_descent(m, MEMBER_FEATURES, LABEL, 5, 0.3, "l2", 0.1, "logistic", "real")
    rows = []
    for s, (w, b) in enumerate(steps, start=1):
        rows += [(s, f, float(w[i])) for i, f in enumerate(MEMBER_FEATURES)]
        rows.append((s, INTERCEPT, float(b)))
    return spark.createDataFrame(rows, "step int, feature string, weight double")


def model_rows(spark: SparkSession, folder: str, model_id: str):
    return (load(spark, folder, "lr_models").where(F.col("model_id") == model_id)
            .select("reg_type", "sig_type", "party", "feature", "weight").collect())


def store_linear(spark: SparkSession, folder: str, model_id: str, job: str) -> str:
    """Save a model of the ``lr_models`` table in the per-party store; returns its path."""
    model = linear_from_rows(model_rows(spark, folder, model_id), RECEIVER)
    return save_linear(model, job_dir(spark, job) + "/model", spark)


def stored_linear(spark: SparkSession, folder: str, model_id: str, job: str):
    return load_linear(spark, store_linear(spark, folder, model_id, job))


def member_prediction(spark: SparkSession, folder: str, model_path: str, job: str, **options) -> tuple[str, DataFrame]:
    """Have a stored model score the members of parties A and B; returns the receiver and what it got."""
    work = job_dir(spark, job)
    request = {"model": model_path, "inputs": {p: table_path(folder, TABLES[p]) for p in (PARTY_A, PARTY_B)},
               "keys": {p: [MEMBER_KEY] for p in (PARTY_A, PARTY_B)},
               "outputs": {p: f"{work}/{p}" for p in (PARTY_A, PARTY_B)}, **options}
    receiver, _ = run_prediction(spark, request)
    return receiver, delivered(spark, request, receiver)


def lr_predict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score matched members with the stored linear model and deliver (id, label,
    probability, prediction) to party B only; the result is the delivered table."""
    model = store_linear(spark, folder, "lr-member-risk-v1", "lr_predict")
    return member_prediction(spark, folder, model, "lr_predict", carry=[LABEL])[1]


def prediction_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two requests: model v2 for the label party, which is the default, and model v1 for party A."""
    out = None
    for turn, (model_id, options) in enumerate([("lr-member-risk-v2", {}), ("lr-member-risk-v1", {"receiver": PARTY_A})], 1):
        model = store_linear(spark, folder, model_id, "prediction_requests")
        receiver, got = member_prediction(spark, folder, model, "prediction_requests", **options)
        rows = got.select(F.lit(turn).alias("request"), F.lit(receiver).alias("receiver"), "id", "probability", "prediction")
        out = rows if out is None else out.unionByName(rows)
    return out


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def score_stability_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far model v2's scores of July to December have moved from those of the first half-year."""
    model = stored_linear(spark, folder, "lr-member-risk-v2", "score_stability")
    scores = model.score(matched_members(spark, folder).df).select("month", "probability")
    return stability_index(scores, "month", "probability", MONTHS[:6], MONTHS[6:]).select(
        F.col("period").alias("month"), "rows", F.col("mean_score").alias("mean_probability"), "stability_index")


HOLDOUT_NUMBERS = ["age", "income", "f0", "f1", "f2", "work_years", "f6", "f7"]
HOLDOUT_CATEGORIES = ["education", "occupation"]


def holdout_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn preparation and model from labelled members of January to September, then score all others.

    Both are saved and loaded again before they score. Party B alone receives the scores, and a report
    evaluates those that have a label."""
    work = job_dir(spark, "holdout_model")
    frame = matched_table(spark, folder, work)
    early = F.coalesce(F.col("month").isin(MONTHS[:9]), F.lit(False))
    train, holdout = frame.df.where(early & F.col(LABEL).isNotNull()), frame.df.where(~early)
    fitted = fit_preparation(train, [("fill", {"columns": HOLDOUT_NUMBERS, "strategy": "mean"}),
                                     ("standardise", {"columns": HOLDOUT_NUMBERS}), ("onehot", {"columns": HOLDOUT_CATEGORIES})])
    preparation = Preparation.load(spark, fitted.save(spark, f"{work}/preparation"))
    owners = {f: frame.owner(c) for c in HOLDOUT_NUMBERS + HOLDOUT_CATEGORIES for f in preparation.columns(c)}
    model = train_sgd(preparation.transform(train), list(owners), LABEL, [MEMBER_KEY], LR_PARAMS, owners, frame.owner(LABEL), work)
    model = load_linear(spark, save_linear(model, f"{work}/model", spark))
    deliver_predictions(model.score(preparation.transform(holdout)).select(*SCORE_COLUMNS), f"{work}/scores/{RECEIVER}")
    delivered = spark.read.parquet(f"{work}/scores/{RECEIVER}")
    write_report(binary_eval(delivered.where(F.col(LABEL).isNotNull()), LABEL, "probability", 0.5), f"{work}/evaluation")
    return delivered


def sigmoid_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Margins of model v2 on party A's rows (party B's features at 0) under every link."""
    model = linear_from_rows(model_rows(spark, folder, "lr-member-risk-v2"))
    a = load_party(spark, folder, PARTY_A)
    types = column_types(a)
    a_feats = [f for f in model.features if model.owners.get(f) == PARTY_A]
    kept = a
    for f in ["f0", "f1", "f2"]:
        kept = kept.where(as_double(f, types[f]).isNotNull())
    z = F.lit(model.intercept)
    for f in a_feats:
        z = z + F.lit(model.weights[f]) * as_double(f, types[f])
    return kept.select("id", z.alias("z")).select(
        "id", "z", *[sigmoid_col(F.col("z"), s).alias(n) for s, n in
                     (("t1", "t1"), ("t3", "t3"), ("t5", "t5"), ("real", "sig_real"))])


def _eval_row(spark, m: dict, extra: list) -> list:
    return extra + [m["auc"], m["ks"], m["accuracy"], m["tp"], m["fp"], m["tn"], m["fn"]]


def score_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Score matched members with logistic model v2 and evaluate against B's label."""
    model = stored_linear(spark, folder, "lr-member-risk-v2", "score_and_evaluate")
    scored = model.score(matched_members(spark, folder).df)
    scored = scored.select("label", "probability")
    n_scored = scored.count()
    m = binary_metrics(scored.where(F.col("label").isNotNull()).select(
        F.col("label").cast("long").alias("label"), F.col("probability").alias("score")))
    return spark.createDataFrame(
        [tuple(_eval_row(spark, m, [n_scored, m["rows"]]))],
        "scored bigint, evaluated bigint, auc double, ks double, accuracy double, tp bigint, "
        "fp bigint, tn bigint, fn bigint")


def claim_model_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Predict claim amounts with the stored linear regression and evaluate them."""
    model = stored_linear(spark, folder, "lr-claim-amount-v1", "claim_model")
    pred = model.score(matched_members(spark, folder).df, pred_col="_pred")
    return _regression_report(spark, pred, "claim_amount", "_pred")


def _regression_report(spark, df, label, pred) -> DataFrame:
    m = regression_metrics(df, label, pred)
    return spark.createDataFrame(
        [tuple(m[k] for k in ("rows", "mse", "rmse", "mae", "mape", "r2_score",
                              "explained_variance"))],
        "rows bigint, mse double, rmse double, mae double, mape double, r2_score double, "
        "explained_variance double")


def tree_model_rows(spark, folder, model_id):
    return load(spark, folder, "tree_nodes").where(F.col("model_id") == model_id)


def store_trees(spark: SparkSession, folder: str, model_id: str, job: str) -> str:
    """Save a model of the ``tree_nodes`` table in the per-party store; returns its path."""
    from colshare.operators.boosting import from_node_rows

    rows = tree_model_rows(spark, folder, model_id).collect()
    if not rows:
        raise ValueError(f"no tree model {model_id!r}")
    owners = {r["feature"]: r["party"] for r in rows if r["feature"]}
    model = from_node_rows(rows, rows[0]["base_score"], rows[0]["objective"], owners)
    model.label_party = RECEIVER
    return save_trees(model, job_dir(spark, job) + "/model", spark)


def stored_trees(spark: SparkSession, folder: str, model_id: str, job: str):
    return load_trees(spark, store_trees(spark, folder, model_id, job))


def xgb_predict_job(spark: SparkSession, folder: str) -> DataFrame:
    model = store_trees(spark, folder, "xgb-member-risk-v1", "xgb_predict")
    return member_prediction(spark, folder, model, "xgb_predict", carry=[LABEL])[1]


def xgb_score_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    model = stored_trees(spark, folder, "xgb-member-risk-v1", "xgb_score")
    scored = model.score(matched_members(spark, folder).df).where(F.col("label").isNotNull())
    m = binary_metrics(scored.select(F.col("label").cast("long").alias("label"),
                                     F.col("probability").alias("score")))
    return spark.createDataFrame(
        [tuple(_eval_row(spark, m, [m["rows"]]))],
        "evaluated bigint, auc double, ks double, accuracy double, tp bigint, fp bigint, "
        "tn bigint, fn bigint")


def xgb_claim_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    model = stored_trees(spark, folder, "xgb-claim-amount-v1", "xgb_claim")
    pred = model.score(matched_members(spark, folder).df, pred_col="_pred")
    return _regression_report(spark, pred, "claim_amount", "_pred")


def train_trees(spark: SparkSession, folder: str, job: str, features: list[str], target: str,
                params: dict):
    frame = matched_members(spark, folder)
    work = job_dir(spark, job)
    model = train_boosted_trees(frame.df, features, target, [MEMBER_KEY], params,
                                owners={f: frame.owner(f) for f in features},
                                label_party=frame.owner(target), work_dir=work)
    save_trees(model, f"{work}/model", spark)
    return load_trees(spark, f"{work}/model"), model


def xgb_train_job(spark: SparkSession, folder: str) -> DataFrame:
    loaded, _ = train_trees(spark, folder, "xgb_train", MEMBER_FEATURES, LABEL, XGB_PARAMS)
    return loaded.node_table(spark)


def boost_regression(spark: SparkSession, folder: str) -> DataFrame:
    loaded, _ = train_trees(spark, folder, "boost_regression", MEMBER_FEATURES + ["education_years"],
                            "claim_amount", {**XGB_PARAMS, "objective": "linear"})
    return loaded.node_table(spark)


def boost_sampled(spark: SparkSession, folder: str) -> DataFrame:
    _, model = train_trees(spark, folder, "boost_sampled", MEMBER_FEATURES, LABEL,
                           {**XGB_PARAMS, "subsample": 0.8, "colsample_by_tree": 0.6})
    per_tree = spark.createDataFrame([(t, len(f)) for t, f in enumerate(model.sampled_features)],
                                     "tree int, sampled_features int")
    return model.node_table(spark).join(F.broadcast(per_tree), "tree").select(
        "tree", "node", "party", "feature", "threshold", "default_left", "leaf_weight",
        "sampled_features")


def boost_stump(spark: SparkSession, folder: str) -> DataFrame:
    """The exact best depth-1 split of the first logistic tree over complete rows."""
    m = matched_members(spark, folder).df
    types = column_types(m)
    complete = m
    for c in MEMBER_FEATURES + [LABEL]:
        complete = complete.where(as_double(c, types[c]).isNotNull())
    return stump_splits(complete, MEMBER_FEATURES, LABEL, 0.1, 0.3)


def linear_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Every model of ``lr_models`` saved per party and loaded back, as rows."""
    table = load(spark, folder, "lr_models")
    ids = [r["model_id"] for r in table.select("model_id").distinct().orderBy("model_id").collect()]
    out = []
    for mid in ids:
        model = stored_linear(spark, folder, mid, "linear_roundtrip")
        for party, feature, weight in model.weight_rows():
            out.append((mid, model.reg_type, model.sig_type, party, feature, weight))
    return spark.createDataFrame(out, "model_id string, reg_type string, sig_type string, "
                                      "party string, feature string, weight double")


def boost_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Every ensemble of ``tree_nodes`` saved as metadata plus per-tree, per-party fragments
    and loaded back, as node rows."""
    table = load(spark, folder, "tree_nodes")
    ids = [r["model_id"] for r in table.select("model_id").distinct().orderBy("model_id").collect()]
    out = None
    for mid in ids:
        model = stored_trees(spark, folder, mid, "boost_roundtrip")
        nodes = model.node_table(spark).select(
            F.lit(mid).alias("model_id"), F.lit(model.objective).alias("objective"),
            F.lit(float(model.base_score)).alias("base_score"), "*")
        out = nodes if out is None else out.unionByName(nodes)
    return out


def workflow_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Intersect, assemble, standardise, profile, train, score and evaluate, each step
    writing its per-party outputs where the next one reads them."""
    work = job_dir(spark, "workflow")
    a, b = load_party(spark, folder, PARTY_A), load_party(spark, folder, PARTY_B)
    res = intersect({PARTY_A: a, PARTY_B: b}, {PARTY_A: [MEMBER_KEY], PARTY_B: [MEMBER_KEY]},
                    broadcast_result=True)
    matched_ids = res.common.count()
    for p, out in res.outputs.items():
        out.write.parquet(f"{work}/intersect/{p}")
    frame = assemble({p: spark.read.parquet(f"{work}/intersect/{p}") for p in res.outputs},
                     [MEMBER_KEY])
    types = column_types(frame.df)
    complete = frame.df
    for c in MEMBER_FEATURES + [LABEL]:
        complete = complete.where(as_double(c, types[c]).isNotNull())
    frame = frame.with_df(complete)
    scaled = frame.with_df(fit_standard_scaler(frame.df, MEMBER_FEATURES).transform(frame.df))
    step = write_and_reload(spark, scaled, work, "scaled")
    write_report(table_statistics(step.df, MEMBER_FEATURES), f"{work}/profile")
    model = train_sgd(step.df, MEMBER_FEATURES, LABEL, [MEMBER_KEY], LR_PARAMS,
                      owners={f: step.owner(f) for f in MEMBER_FEATURES},
                      label_party=step.owner(LABEL), work_dir=work)
    save_linear(model, f"{work}/model", spark)
    loaded = load_linear(spark, f"{work}/model")
    scores = loaded.score(step.df).select(*SCORE_COLUMNS)
    deliver_predictions(scores, f"{work}/scores/{RECEIVER}")
    delivered = spark.read.parquet(f"{work}/scores/{RECEIVER}")
    report = binary_eval(delivered, "label", "probability", 0.5)
    write_report(report, f"{work}/evaluation")
    r = report.first()
    return spark.createDataFrame([(matched_ids, model.train_rows, r["auc"], r["accuracy"])],
                                 "matched_ids bigint, train_rows bigint, auc double, accuracy double")


def training_quality(spark: SparkSession, folder: str, model, target: str = LABEL) -> dict:
    """AUC (logistic) or R squared (linear) of ``model`` on its complete training rows."""
    m = matched_members(spark, folder).df
    if model.reg_type == "linear" if hasattr(model, "reg_type") else model.objective == "linear":
        pred = model.score(m, pred_col="_pred")
        return regression_metrics(pred, target, "_pred")
    scored = model.score(m).where(F.col(target).isNotNull())
    return binary_metrics(scored.select(F.col(target).cast("long").alias("label"),
                                        F.col("probability").alias("score")))


def mean_log_loss(df: DataFrame, label: str = LABEL, prob: str = "probability") -> float:
    return df.agg(F.avg(log_loss(F.col(label).cast("double"), F.col(prob)))).first()[0]
