"""Linear and tree models: exact steps against numpy, splits against brute force, stores.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from colshare.functions.links import sigmoid_np
from colshare.operators.boosting import Node, TreeEnsemble, stump_splits, train_boosted_trees
from colshare.operators.evaluation import binary_metrics
from colshare.operators.linear import LinearModel, check_params, gradient_descent, train_sgd
from colshare.session import new_work_dir
from colshare.sources.models import load_linear, load_trees, save_linear, save_trees


def planted(spark, n=3000, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.random((n, 4))
    y = ((x[:, 0] + x[:, 2] + 0.2 * rng.normal(size=n)) > 1.0).astype(int)
    pdf = pd.DataFrame({"id": np.arange(n), "a": x[:, 0], "b": x[:, 1], "c": x[:, 2],
                        "d": x[:, 3], "y": y})
    pdf.loc[::97, "b"] = np.nan
    return pdf, spark.createDataFrame(pdf)


def test_gradient_descent_matches_numpy(spark):
    pdf, df = planted(spark, 500)
    feats = ["a", "b", "c", "d"]
    steps = gradient_descent(df, feats, "y", 3, 0.3, "l2", 0.1, "logistic", "real")
    keep = pdf.dropna()
    X, y = keep[feats].to_numpy(), keep["y"].to_numpy()
    w, b = np.zeros(4), 0.0
    for (gw, gb) in steps:
        r = sigmoid_np(b + X @ w) - y
        w = w - 0.3 * (X.T @ r / len(y) + 0.1 * w)
        b = b - 0.3 * r.mean()
        assert gw == pytest.approx(w, rel=1e-9) and gb == pytest.approx(b, rel=1e-9)


def test_sgd_learns_planted_signal_and_rejects_bad_params(spark):
    _, df = planted(spark)
    model = train_sgd(df, ["a", "b", "c", "d"], "y", ["id"],
                      {"sig_type": "real", "epochs": 5}, label_party="p")
    assert model.weights["a"] > 0 and model.weights["c"] > 0
    scored = model.score(df).select(F.col("y").alias("label"), F.col("probability").alias("score"))
    assert binary_metrics(scored)["auc"] > 0.9
    with pytest.raises(ValueError):
        check_params({"epoch": 3})
    with pytest.raises(ArithmeticError):
        train_sgd(df.withColumn("a", F.col("a") * 1e200), ["a"], "y", ["id"],
                  {"reg_type": "linear", "learning_rate": 10.0})


def test_batches_follow_the_data_alone(spark, monkeypatch):
    """Equal weights from any number and order of partitions, repeated keys included."""
    from colshare.operators import linear

    monkeypatch.setattr(linear, "BLOCK_ROWS", 500)
    pdf, df = planted(spark)
    df = df.unionByName(df.limit(0)).unionByName(spark.createDataFrame(pdf.head(40)).withColumn("a", F.lit(0.5)))
    models = []
    for parts, order in ((1, "id"), (7, "a"), (13, "d")):
        monkeypatch.setattr(linear, "materialize", lambda rows, path, n=parts: rows.repartition(n).persist())
        models.append(train_sgd(df.orderBy(order).repartition(parts), ["a", "b", "c", "d"], "y", ["id"], {"epochs": 2}))
    for m in models[1:]:
        assert m.train_rows == models[0].train_rows == len(pdf.dropna()) + len(pdf.head(40).dropna())
        assert [w for *_, w in m.weight_rows()] == pytest.approx([w for *_, w in models[0].weight_rows()], rel=1e-9)


def test_l1_shrinks_noise_features(spark):
    _, df = planted(spark)
    m = train_sgd(df, ["a", "b", "c", "d"], "y", ["id"],
                  {"sig_type": "real", "penalty": "l1", "l2_norm": 0.01})
    assert max(abs(m.weights["b"]), abs(m.weights["d"])) < 0.5 * min(m.weights["a"], m.weights["c"])


def test_stump_matches_brute_force(spark):
    pdf, df = planted(spark, 400)
    pdf = pdf.dropna()
    feats = ["a", "b", "c"]
    best = None
    g = 0.5 - pdf["y"].to_numpy()
    G, H = g.sum(), 0.25 * len(g)
    for fi, f in enumerate(feats):
        x = pdf[f].to_numpy()
        for t in np.unique(x)[1:]:
            left = x < t
            gl, hl = g[left].sum(), 0.25 * left.sum()
            gain = gl ** 2 / (hl + 0.1) + (G - gl) ** 2 / (H - hl + 0.1) - G ** 2 / (H + 0.1)
            key = (-round(gain, 9), fi, t)
            if best is None or key < best[0]:
                best = (key, f, t, gain, -0.3 * gl / (hl + 0.1), int(left.sum()))
    r = stump_splits(spark.createDataFrame(pdf), feats, "y", 0.1, 0.3).first()
    assert (r["feature"], r["threshold"]) == (best[1], best[2])
    assert r["gain"] == pytest.approx(best[3]) and r["left_weight"] == pytest.approx(best[4])
    assert r["left_rows"] == best[5] and r["left_rows"] + r["right_rows"] == len(pdf)


def test_best_splits_match_brute_force(spark):
    """Features with empty lowest buckets, without missing values and with nothing else."""
    from colshare.operators.boosting import best_splits

    rng, buckets, lam = np.random.default_rng(4), [5, 4, 3, 1], 0.1
    rows = [(n, f, b, float(rng.normal()), float(rng.random()) + 0.1) for n in range(12) for f in range(4) for b in range(-1, buckets[f])
            if rng.random() < 0.6 or (f == 0 and b == -1)]
    df = spark.createDataFrame(rows, "node int, f int, b int, G double, H double")
    got = {r["node"]: r for r in best_splits(df, buckets, lam).collect()}
    for node in range(12):
        best = None
        for f in range(4):
            own = {b: np.array([g, h]) for n, k, b, g, h in rows if (n, k) == (node, f)}
            for bound in range(1, buckets[f]):
                for left in (True, False):
                    gl, hl = sum([v for b, v in own.items() if 0 <= b < bound or (left and b < 0)], np.zeros(2))
                    gr, hr = sum([v for b, v in own.items() if b >= bound or (not left and b < 0)], np.zeros(2))
                    gain = gl ** 2 / (hl + lam) + gr ** 2 / (hr + lam) - (gl + gr) ** 2 / (hl + hr + lam)
                    if hl > 0 and hr > 1e-12 and round(gain, 9) > 0 and (best is None or (-round(gain, 9), f, bound, not left) < best[:4]):
                        best = (-round(gain, 9), f, bound, not left, gl, hl)
        row = got[node]["best"]
        assert (row is None) == (best is None)
        if best:
            assert (-row["gain"], row["f"], row["bound"], not row["default_left"], row["GL"], row["HL"]) == pytest.approx(best)


def test_boosted_trees_learn_and_respect_limits(spark):
    _, df = planted(spark, 2000)
    model = train_boosted_trees(df, ["a", "b", "c", "d"], "y", ["id"],
                                {"num_boost_round": 4, "max_depth": 3}, max_bins=16)
    assert len(model.trees) == 4 and model.depth <= 3
    scored = model.score(df).select(F.col("y").alias("label"), F.col("probability").alias("score"))
    assert binary_metrics(scored)["auc"] > 0.9
    sampled = train_boosted_trees(df, ["a", "b", "c", "d"], "y", ["id"],
                                  {"num_boost_round": 3, "max_depth": 2, "subsample": 0.8,
                                   "colsample_by_tree": 0.5, "seed": 7}, max_bins=8)
    again = train_boosted_trees(df, ["a", "b", "c", "d"], "y", ["id"],
                                {"num_boost_round": 3, "max_depth": 2, "subsample": 0.8,
                                 "colsample_by_tree": 0.5, "seed": 7}, max_bins=8)
    for r1, r2 in zip(sampled.node_rows(), again.node_rows(), strict=True):
        assert r1[:6] == r2[:6] and r1[6] == pytest.approx(r2[6])
    assert all(len(f) == 2 for f in sampled.sampled_features)


def test_tree_walk_follows_thresholds_and_default_side(spark):
    tree = {0: Node(0, "x", 0.5, True), 1: Node(1, leaf_weight=-1.0), 2: Node(2, leaf_weight=2.0)}
    model = TreeEnsemble([tree], 0.25, "linear", ["x"], {"x": "p"})
    df = spark.createDataFrame([(0.2,), (0.5,), (None,), (float("nan"),)], "x double")
    got = [r["prediction"] for r in model.score(df).collect()]
    assert got == [-0.75, 2.25, -0.75, -0.75]


def test_linear_store_roundtrip_and_failures(spark):
    model = LinearModel(["a", "c"], {"a": 1.5, "c": -2.0}, 0.25, "logistic", "t3",
                        {"a": "p1", "c": "p2"}, "y", "p2")
    path = new_work_dir(spark, "test_linear") + "/model"
    save_linear(model, path, spark)
    back = load_linear(spark, path)
    assert back.weight_rows() == model.weight_rows() and back.sig_type == "t3"
    tree_path = new_work_dir(spark, "test_tree") + "/model"
    save_trees(TreeEnsemble([{0: Node(0, leaf_weight=1.0)}], 0.0, "linear", [], {}, None, "p1"),
               tree_path, spark)
    with pytest.raises(ValueError):
        load_linear(spark, tree_path)
    import shutil
    local = path.replace("file:", "")
    if os.path.isdir(local):
        shutil.rmtree(f"{local}/weights/holder=p1")
        with pytest.raises(FileNotFoundError):
            load_linear(spark, path)


def test_tree_store_roundtrip_and_missing_fragment(spark):
    t0 = {0: Node(0, "a", 0.5, False), 1: Node(1, leaf_weight=-0.5), 2: Node(2, "c", 0.3, True),
          5: Node(5, leaf_weight=0.1), 6: Node(6, leaf_weight=0.7)}
    model = TreeEnsemble([t0, {0: Node(0, leaf_weight=0.2)}], 0.1, "logistic", ["a", "c"],
                         {"a": "p1", "c": "p2"}, "y", "p2")
    path = new_work_dir(spark, "test_trees") + "/model"
    save_trees(model, path, spark)
    back = load_trees(spark, path)
    assert back.node_rows() == model.node_rows() and back.base_score == 0.1
    import shutil
    local = path.replace("file:", "")
    if os.path.isdir(local):
        shutil.rmtree(f"{local}/fragments/tree=1/holder=p1")
        with pytest.raises(FileNotFoundError):
            load_trees(spark, path)
