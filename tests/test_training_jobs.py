"""The training jobs keep their promises on quality; approximate results stay within their errors."""

from __future__ import annotations

import json
from functools import partial

import numpy as np
import pytest

from colshare.functions.ordering import cumulative
from colshare.functions.quantiles import exact_quantiles
from colshare.operators import evaluation, statistics
from colshare.operators.boosting import from_node_rows
from colshare.operators.linear import LinearModel
from colshare.plans import modeling, preparation, profiling
from colshare.plans.common import matched_members


def linear_model(rows, reg_type="logistic", sig_type="t1") -> LinearModel:
    weights = {r["feature"]: r["weight"] for r in rows}
    bias = weights.pop("_intercept")
    assert {r["feature"]: r["party"] for r in rows}["_intercept"] == "party_b"
    return LinearModel(list(weights), weights, bias, reg_type, sig_type)


def test_logistic_jobs_learn_the_label(spark, sf001):
    model = linear_model(modeling.lr_train_job(spark, sf001).collect())
    assert modeling.training_quality(spark, sf001, model)["auc"] >= 0.85 and min(model.weights["f0"], model.weights["f6"]) > 0
    model = linear_model(modeling.lr_l1_train(spark, sf001).collect(), sig_type="real")
    w = {f: abs(x) for f, x in model.weights.items()}
    assert modeling.training_quality(spark, sf001, model)["auc"] >= 0.85
    assert max(w["f1"], w["f7"]) < min(w["f0"], w["f6"]) / 2 and min(model.weights["f0"], model.weights["f6"]) > 0


def test_linear_regression_job_explains_claims(spark, sf001):
    model = linear_model(modeling.linear_regression_train(spark, sf001).collect(), "linear", "real")
    assert modeling.training_quality(spark, sf001, model, "claim_amount")["r2_score"] >= 0.3
    assert min(model.weights["f0"], model.weights["f6"]) > 0


def test_boosted_job_beats_a_constant(spark, sf0001):
    model = from_node_rows(modeling.xgb_train_job(spark, sf0001).collect(), 0.0, "logistic")
    assert len(model.trees) == 10 and model.depth <= 5
    assert modeling.training_quality(spark, sf0001, model)["auc"] >= 0.9
    scored = model.score(matched_members(spark, sf0001).df).where("label is not null")
    assert modeling.mean_log_loss(scored) < np.log(2)


def test_boosted_regression_explains_claims(spark, sf0001):
    model = from_node_rows(modeling.boost_regression(spark, sf0001).collect(), 0.0, "linear")
    assert len(model.trees) == 10 and model.depth <= 5
    assert modeling.training_quality(spark, sf0001, model, "claim_amount")["r2_score"] >= 0.6


def test_sampled_trees_use_their_share_of_features(spark, sf0001, monkeypatch):
    monkeypatch.setattr(modeling, "XGB_PARAMS", {**modeling.XGB_PARAMS, "num_boost_round": 4})
    rows = modeling.boost_sampled(spark, sf0001).collect()
    assert {r["sampled_features"] for r in rows} == {3}
    assert all(len({r["feature"] for r in rows if r["tree"] == t} - {None}) <= 3 for t in range(4))
    assert modeling.training_quality(spark, sf0001, from_node_rows(rows, 0.0, "logistic"))["auc"] >= 0.85


def test_descent_steps_follow_numpy(spark, sf0001):
    features = modeling.MEMBER_FEATURES
    rows = matched_members(spark, sf0001).df.select(*features, "label").toPandas().astype(float).dropna().to_numpy()
    x, y, w, b = rows[:, :-1], rows[:, -1], np.zeros(len(features)), 0.0
    got = {(r["step"], r["feature"]): r["weight"] for r in modeling.lr_gd_steps(spark, sf0001).collect()}
    for step in range(1, 6):
        r = 1 / (1 + np.exp(-(b + x @ w))) - y
        w, b = w - 0.3 * (x.T @ r / len(y) + 0.1 * w), b - 0.3 * r.mean()
        assert [got[step, f] for f in [*features, "_intercept"]] == pytest.approx([*w, b])


def test_workflow_hands_on_its_steps(spark, sf001):
    a, b = (set(spark.read.parquet(f"{sf001}/{t}_features.parquet").select("id").toPandas()["id"]) for t in ("party_a", "party_b"))
    row = modeling.workflow_end_to_end(spark, sf001).first()
    assert row["matched_ids"] == len(a & b) and 0 < row["train_rows"] < row["matched_ids"]
    assert row["auc"] >= 0.85 and row["accuracy"] >= 0.7


def test_workflow_on_more_distinct_values_than_one_task_holds(spark, sf001, monkeypatch):
    small = modeling.workflow_end_to_end(spark, sf001).first()
    monkeypatch.setattr(statistics, "exact_quantiles", partial(exact_quantiles, max_buffered_distinct=10))
    monkeypatch.setattr(evaluation, "cumulative", partial(cumulative, single_task_rows=10))
    assert modeling.workflow_end_to_end(spark, sf001).first().asDict() == pytest.approx(small.asDict(), rel=1e-9)


def test_approximate_profiles_and_bins_stay_within_their_errors(spark, sf001):
    tables = {t: spark.read.parquet(f"{sf001}/{t}_features.parquet").toPandas() for t in ("party_a", "party_b", "party_c")}
    for r in profiling.table_statistics_approx(spark, sf001).collect():
        x = next(t[r["column"]] for t in tables.values() if r["column"] in t).astype(float).dropna()
        assert r["count"] == len(x) and r["distinct"] == pytest.approx(x.nunique(), rel=0.05)
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert (x < q).mean() <= p + 0.01 and (x <= q).mean() >= p - 0.01
    members = matched_members(spark, sf001).df.toPandas()
    rows = sorted(preparation.quantile_binning_approx(spark, sf001).collect())
    for c in ("f0", "income", "claim_amount"):
        x, own = members[c].astype(float).dropna(), [r for r in rows if r["column"] == c]
        assert own[0]["lower"] == x.min() and own[-1]["upper"] == x.max() and sum(r["rows"] for r in own) == len(x)
        for r in own[:-1]:
            assert (x < r["upper"]).mean() - 0.01 <= round((x <= r["upper"]).mean(), 1) <= (x <= r["upper"]).mean() + 0.01


def test_reports_write_undefined_numbers_as_null(spark):
    from colshare.session import new_work_dir
    from colshare.sources.reports import read_report, write_report

    df = spark.createDataFrame([("é", float("nan"), 1), ("b", float("-inf"), None), ("c", 0.5, 2)], "name string, x double, n int")
    path = write_report(df, new_work_dir(spark, "report-test"))
    text = spark.read.text(path, wholetext=True).first()[0]
    assert sorted(json.loads(text), key=lambda r: r["name"]) == [{"name": "b", "x": None, "n": None}, {"name": "c", "x": 0.5, "n": 2}, {"name": "é", "x": None, "n": 1}]
    assert read_report(spark, path).count() == 3
