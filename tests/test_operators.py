"""Exact small cases for matching, assembly, feature preparation, statistics and evaluation.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from colshare.functions.ordering import cumulative, running_aggregate
from colshare.functions.quantiles import exact_quantiles, long_values, ranked_quantiles
from colshare.operators import evaluation
from colshare.operators.assemble import assemble, unique_rows
from colshare.operators.binning import fit_equal_width, fit_quantile
from colshare.operators.encoding import fit_label_encoder, fit_onehot
from colshare.operators.evaluation import binary_eval, regression_eval
from colshare.operators.imputation import fit_fill
from colshare.operators.matching import intersect, intersect_checked, precheck
from colshare.operators.scaling import fit_minmax_scaler, fit_standard_scaler
from colshare.operators.statistics import pearson_matrix, table_statistics, vif
from colshare.operators.tokens import digest_keys, match_digests


def one_col(spark, values, dtype="double", name="x"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id long, {name} {dtype}")


def col_values(df, name="x"):
    return [r[name] for r in df.orderBy("id").collect()]


def test_intersection_keeps_repeats_without_multiplying(spark):
    a = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (3, 31), (None, 0)], "id long, age long")
    b = spark.createDataFrame([(3, 1), (3, 2), (4, 3), (2, 4), (None, 5)], "id long, income long")
    res = intersect({"a": a, "b": b}, {"a": ["id"], "b": ["id"]}, broadcast_result=True)
    assert sorted(r["id"] for r in res.outputs["a"].collect()) == [2, 3, 3]
    assert sorted(r["id"] for r in res.outputs["b"].collect()) == [2, 3, 3]
    assert sorted(r["_k0"] for r in res.common.collect()) == [2, 3]


def test_intersection_small_fixture_and_symmetry(spark):
    a = spark.createDataFrame([(i, 20 + i) for i in range(1, 6)], "id long, age long")
    b = spark.createDataFrame([(i, 1000 * i) for i in range(3, 8)], "id long, income long")
    r1 = intersect({"a": a, "b": b}, {"a": ["id"], "b": ["id"]}, receiver="b")
    r2 = intersect({"b": b, "a": a}, {"a": ["id"], "b": ["id"]}, receiver="b")
    assert r1.receivers == ["b"] and sorted(r["id"] for r in r1.outputs["b"].collect()) == [3, 4, 5]
    assert sorted(r.asDict()["_k0"] for r in r1.common.collect()) == \
        sorted(r.asDict()["_k0"] for r in r2.common.collect())
    with pytest.raises(ValueError):
        intersect({"a": a, "b": b}, {"a": ["id"], "b": ["id"]}, receiver="c")


def test_composite_keys_with_other_names_and_exact_text(spark):
    a = spark.createDataFrame([("u1", "Jan"), ("u1 ", "Jan"), ("U2", "Feb"), (None, "Jan")],
                              "uid string, month string")
    c = spark.createDataFrame([("u1", "Jan"), ("u1", "Jan"), ("u2", "Feb"), (None, "Jan")],
                              "user_key string, month string")
    res = intersect({"a": a, "c": c}, {"a": ["uid", "month"], "c": ["user_key", "month"]},
                    broadcast_result=True)
    assert res.outputs["a"].count() == 1
    assert res.outputs["c"].count() == 2


def test_precheck_keeps_keys_of_equal_text_apart(spark):
    df = spark.createDataFrame([("", None), (None, ""), (None, None), (None, None), ("a|b", "c"), ("a|b", "c"), ("a", "b|c"), ("a", "b|c")], "k string, m string")
    got = sorted((r["key_text"], r["reason"], r["rows"]) for r in precheck({"p": df}, {"p": ["k", "m"]}).collect())
    assert got == [("a|b|c", "duplicate_key", 2)] * 2 + [("|", "null_key", 1), ("|", "null_key", 1), ("|", "null_key", 2)]


def test_precheck_reports_null_and_repeated_keys(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    b = spark.createDataFrame([(1,), (2,)], "id long")
    bad = {(r["party"], r["key_text"], r["reason"]): r["rows"]
           for r in precheck({"a": a, "b": b}, {"a": ["id"], "b": ["id"]}).collect()}
    assert bad == {("a", "1", "duplicate_key"): 2, ("a", "", "null_key"): 1}
    with pytest.raises(ValueError):
        intersect_checked({"a": a, "b": b}, {"a": ["id"], "b": ["id"]})


def test_tokenised_matching_equals_plain(spark):
    a = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("x", None), ("", "y")], "k string, m string")
    c = spark.createDataFrame([("a", "bc"), ("a", "bc"), ("", "y"), ("x", None)], "k2 string, m string")
    # The secret below is made up for the test.
    out = {r["party"]: (r["matched_rows"], r["matched_keys"]) for r in match_digests({
        "a": digest_keys(a, ["k", "m"], "s3cret"), "c": digest_keys(c, ["k2", "m"], "s3cret")}).collect()}
    assert out == {"a": (2, 2), "c": (3, 2)}


def test_unique_rows_drops_repeats_then_ambiguous_keys(spark):
    df = spark.createDataFrame([(1, 1.0, "a"), (1, 1.0, "a"), (2, 2.0, "b"), (2, 3.0, "b"),
                                (3, float("nan"), None), (3, float("nan"), None)],
                               "id long, v double, s string")
    assert sorted(r["id"] for r in unique_rows(df, ["id"]).collect()) == [1, 3]


def test_assemble_rejects_shared_names(spark):
    a = spark.createDataFrame([(1, 1.0)], "id long, v double")
    b = spark.createDataFrame([(1, 2.0)], "id long, v double")
    with pytest.raises(ValueError):
        assemble({"a": a, "b": b}, ["id"])
    frame = assemble({"a": a, "b": b.withColumnRenamed("v", "w")}, ["id"])
    assert frame.owners == {"v": "a", "w": "b"}


def test_standard_scaler_population_and_constant(spark):
    df = spark.createDataFrame([(1, 1.0, 7), (2, 2.0, 7), (3, 3.0, 7), (4, None, 7),
                                (5, float("nan"), 7)], "id long, x double, c long")
    out = fit_standard_scaler(df, ["x", "c"]).transform(df).orderBy("id").collect()
    s = math.sqrt(2 / 3)
    assert [r["x"] for r in out[:3]] == pytest.approx([-1 / s, 0.0, 1 / s])
    assert out[3]["x"] is None and out[4]["x"] is None
    assert all(r["c"] == 0.0 for r in out)
    with pytest.raises(ValueError):
        fit_standard_scaler(df, ["nope"])


def test_minmax_constant_maps_to_low_end(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0), (3, None, 5.0)], "id long, x double, c double")
    out = fit_minmax_scaler(df, ["x", "c"], (-1, 1)).transform(df).orderBy("id").collect()
    assert [r["x"] for r in out] == [-1.0, 1.0, None]
    assert [r["c"] for r in out[:2]] == [-1.0, -1.0]
    with pytest.raises(ValueError):
        fit_minmax_scaler(df, ["x"], (1, 1))


def test_label_encoding_of_doubles_follows_text(spark):
    df = one_col(spark, [10.0, 2.0, 1.0, None])
    model = fit_label_encoder(df, ["x"])
    classes = [(r["class"], r["code"]) for r in model.classes.orderBy("code").collect()]
    assert classes == [("1.0", 0), ("10.0", 1), ("2.0", 2), ("nan", 3)]
    assert col_values(model.transform(df)) == [1, 2, 0, 3]


def test_label_encoding_unseen_values(spark):
    fit = spark.createDataFrame([(0, "b"), (1, "a")], "id long, x string")
    other = spark.createDataFrame([(0, "a"), (1, "zz")], "id long, x string")
    model = fit_label_encoder(fit, ["x"])
    with pytest.raises(ValueError):
        model.transform(other).collect()
    assert col_values(model.transform(other, unseen="null")) == [0, None]


def test_onehot_names_order_and_drops(spark):
    df = spark.createDataFrame([(0, "b"), (1, "a"), (2, None), (3, "a")], "id long, x string")
    m = fit_onehot(df, ["x"])
    out = m.transform(df).orderBy("id")
    assert out.columns == ["id", "x_a", "x_b", "x_nan"]
    assert [tuple(r)[1:] for r in out.collect()] == [(0.0, 1.0, 0.0), (1.0, 0.0, 0.0),
                                                     (0.0, 0.0, 1.0), (1.0, 0.0, 0.0)]
    assert fit_onehot(df, ["x"], drop="first").transform(df).columns == ["id", "x_b", "x_nan"]
    two = spark.createDataFrame([(0, 1), (1, 0)], "id long, y long")
    assert fit_onehot(two, ["y"], drop="if_binary").transform(two).columns == ["id", "y_1"]
    clash = spark.createDataFrame([(0, "A"), (1, "a")], "id long, x string")
    with pytest.raises(ValueError):
        fit_onehot(clash, ["x"]).transform(clash)


def test_equal_width_bins(spark):
    df = one_col(spark, [float(v) for v in range(11)] + [None])
    assert col_values(fit_equal_width(df, ["x"], 5).transform(df)) == \
        [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4, None]
    const = one_col(spark, [7.0, 7.0, 7.0])
    assert col_values(fit_equal_width(const, ["x"], 5).transform(const)) == [2, 2, 2]
    assert col_values(fit_equal_width(const, ["x"], 4).transform(const)) == [1, 1, 1]


def test_quantile_bins(spark):
    df = one_col(spark, [float(v) for v in range(1, 11)])
    assert col_values(fit_quantile(df, ["x"], 4).transform(df)) == [0, 0, 0, 1, 1, 2, 2, 3, 3, 3]
    rep = one_col(spark, [1.0] * 6 + [2.0, 3.0, 4.0, 5.0])
    model = fit_quantile(rep, ["x"], 4)
    assert model.edges["x"] == [1.0, 2.75, 5.0]
    assert col_values(model.transform(rep)) == [0] * 7 + [1, 1, 1]
    const = one_col(spark, [3.0] * 5)
    assert col_values(fit_quantile(const, ["x"], 4).transform(const)) == [None] * 5


def test_fill_strategies(spark):
    df = one_col(spark, [3.0, 3.0, 1.0, 1.0, 2.0, None])
    assert col_values(fit_fill(df, ["x"], "mode").transform(df))[-1] == 1.0
    assert col_values(fit_fill(df, ["x"], "mean").transform(df))[-1] == pytest.approx(2.0)
    assert col_values(fit_fill(df, ["x"], "median").transform(df))[-1] == pytest.approx(2.0)
    assert col_values(fit_fill(df, ["x"], "constant", 9.5).transform(df))[-1] == 9.5
    with pytest.raises(ValueError):
        fit_fill(df, ["x"], "constant")
    with pytest.raises(ValueError):
        fit_fill(df, ["x"], "average")
    ints = one_col(spark, [1, None], "long")
    assert col_values(fit_fill(ints, ["x"], "constant", 0).transform(ints)) == [1, 0]


def test_table_statistics_moments_and_quartiles(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, 10.0])
    r = table_statistics(df, ["x"]).first()
    assert r["variance"] == pytest.approx(12.5)
    assert r["skewness"] == pytest.approx(1.697056, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(3.152, abs=1e-6)
    assert r["q1"] == 2.0
    df = one_col(spark, [float(v) for v in range(1, 101)])
    r = table_statistics(df, ["x"]).first()
    assert (r["mean"], round(r["std"], 6)) == (50.5, 29.011492)
    assert (r["q1"], r["median"], r["q3"]) == (25.75, 50.5, 75.25)


def test_quantile_paths_agree_with_pandas(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"id": range(3000), "a": rng.integers(0, 40, 3000).astype(float),
                        "b": rng.normal(size=3000)})
    df = spark.createDataFrame(pdf)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    for fn in (exact_quantiles, ranked_quantiles):
        got = {(r["column"], r["p_index"]): r["q"] for r in
               fn(long_values(df, ["a", "b"]), probs, ["column"]).collect()}
        for c in ("a", "b"):
            for i, p in enumerate(probs):
                assert got[(c, i)] == pytest.approx(pdf[c].quantile(p))


def test_running_aggregate_matches_cumsum(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 5000), "o": rng.permutation(5000),
                        "v": rng.integers(0, 10, 5000).astype(float)})
    got = running_aggregate(spark.createDataFrame(pdf), ["o"], ["v"], ["g"]).toPandas()
    want = pdf.sort_values(["g", "o"]).assign(
        cum=lambda d: d.groupby("g")["v"].cumsum(), pos=lambda d: d.groupby("g").cumcount())
    merged = got.merge(want, on=["g", "o"])
    assert (merged["cum_v"] == merged["cum"]).all() and (merged["position"] == merged["pos"]).all()


def test_running_aggregate_takes_any_column_name(spark):
    df = spark.createDataFrame([(i, "ab"[i % 2], 1.0, 2.0, 3.0) for i in range(20)],
                               "o long, g string, pos double, pid double, g0 double")
    for how, want in (("sum", lambda n: (n, 2 * n, 3 * n)), ("max", lambda n: (1, 2, 3))):
        rows = running_aggregate(df, ["o"], ["pos", "pid", "g0"], ["g"], how).collect()
        assert len(rows) == 20
        for r in rows:
            assert r["position"] == r["o"] // 2
            assert (r["cum_pos"], r["cum_pid"], r["cum_g0"]) == want(r["position"] + 1)


def test_pearson_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0)], "x double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in pearson_matrix(df, ["x", "c"]).collect()}
    assert r[("x", "x")] == 1.0 and r[("x", "c")] is None and r[("c", "c")] is None


def test_vif_against_least_squares(spark):
    rng = np.random.default_rng(7)
    x1, x2 = rng.normal(size=400), rng.normal(size=400)
    x3 = x1 + 0.5 * x2 + 0.1 * rng.normal(size=400)
    pdf = pd.DataFrame({"x1": x1, "x2": x2, "x3": x3, "k": np.full(400, 2.0)})
    got = {r["column"]: (r["vif"], r["collinearity"]) for r in vif(spark.createDataFrame(pdf)).collect()}
    for c in ("x1", "x2", "x3"):
        others = [o for o in ("x1", "x2", "x3") if o != c]
        X = np.column_stack([np.ones(400)] + [pdf[o] for o in others])
        coef, *_ = np.linalg.lstsq(X, pdf[c], rcond=None)
        r2 = 1 - ((pdf[c] - X @ coef) ** 2).sum() / ((pdf[c] - pdf[c].mean()) ** 2).sum()
        assert got[c][0] == pytest.approx(1 / (1 - r2), rel=1e-6)
    assert got["k"] == (None, "not computable")
    assert got["x3"][1] == "severe"
    dup = pd.DataFrame({"a": x1, "b": 2 * x1})
    assert all(math.isinf(r["vif"]) for r in vif(spark.createDataFrame(dup)).collect())


def test_binary_eval_of_many_distinct_scores(spark, monkeypatch):
    rng = np.random.default_rng(11)
    df = spark.createDataFrame(pd.DataFrame({"label": rng.integers(0, 2, 2000),
                                             "probability": rng.random(2000).round(3)}))
    small = binary_eval(df).first()
    monkeypatch.setattr(evaluation, "cumulative", partial(cumulative, single_task_rows=10))
    large = binary_eval(df).first()
    assert large.asDict() == pytest.approx(small.asDict(), rel=1e-12)


def test_binary_eval_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8), (0, 0.6), (1, 0.5),
                                (None, 0.3), (1, float("nan"))], "label long, probability double")
    r = binary_eval(df).first()
    assert r["auc"] == pytest.approx(0.722222, abs=1e-6)
    assert r["ks"] == pytest.approx(0.333333, abs=1e-6)
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (2, 1, 2, 1)
    one = spark.createDataFrame([(1, 0.2), (1, 0.9)], "label long, probability double")
    assert binary_eval(one).first()["auc"] is None


def test_regression_eval_edge_cases(spark):
    df = spark.createDataFrame([(0.0, 1.0), (2.0, 1.0), (4.0, 5.0), (None, 1.0)],
                               "actual_value double, predicted_value double")
    r = regression_eval(df).first()
    assert r["rows"] == 3 and r["mse"] == pytest.approx(1.0)
    assert r["mape"] == pytest.approx((0.5 + 0.25) / 2)
    empty = spark.createDataFrame([(None, 1.0)], "actual_value double, predicted_value double")
    assert regression_eval(empty).first()["mse"] is None


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"id": range(2000), "x": rng.normal(size=2000)})
    base = spark.createDataFrame(pdf)
    outs = []
    for n in (1, 7):
        df = base.repartition(n)
        outs.append(sorted(tuple(r) for r in fit_quantile(df, ["x"], 5).transform(df).collect()))
    assert outs[0] == outs[1]




def test_wide_correlation_takes_one_pass(spark):
    """500 made-up columns: noise, a common part, a constant and one that hardly varies far from 0."""
    import numpy as np

    from colshare.operators.statistics import complete_rows, correlation_matrix, covariance_moments

    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 500)) + rng.normal(size=(400, 1))
    x[:, 7], x[:, 8] = 0.1, 1e9 + rng.normal(size=400)
    names = [f"c{i}" for i in range(500)]
    df = spark.createDataFrame([(r.tolist(),) for r in x] + [([None] * 500,)], "v array<double>").repartition(5)
    n, mean, cov = covariance_moments(complete_rows(df.selectExpr(*[f"v[{i}] AS {c}" for i, c in enumerate(names)]), names), names)
    r, own = correlation_matrix(cov, n), [i for i in range(500) if i != 7]
    assert n == 400 and np.isnan(r[7]).all() and np.allclose(mean, x.mean(0))
    assert np.allclose(r[np.ix_(own, own)], np.corrcoef(x[:, own].T), atol=1e-6)
