"""Encoding by evidence, preparation saved as one model, and score drift; rows are made up for the test."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from colshare.plans import modeling
from colshare.session import new_work_dir
from tests.conftest import assert_same_rows


def test_weights_match_their_definition(spark):
    from colshare.operators.woe import WoeModel, fit_woe

    nan = float("nan")
    x = [None, nan, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 100.0, 100.0]
    rows = [(i, v, "ab"[i % 2] if i % 5 else None, 7.0, int(i in (2, 3, 4, 7, 10))) for i, v in enumerate(x)]
    df = spark.createDataFrame([*rows, (98, 5.0, "a", 7.0, None), (99, 5.0, "c", 7.0, 2)], "id long, x double, t string, same double, y int")
    model = fit_woe(df, ["x", "same"], ["t"], "y", 3)
    edges = np.quantile([v for v in x if v is not None and v == v], [0, 1 / 3, 2 / 3, 1])
    cells = defaultdict(list)
    for _, v, t, _, y in rows:
        missing = v is None or v != v
        cells["x", None if missing else str(sum(v > e for e in edges[1:-1]))].append(y)
        cells["t", t].append(y)
        cells["same", "0"].append(y)
    want, ones, zeros = {}, 5, 7
    for key, ys in cells.items():
        half = 0.5 if sum(ys) in (0, len(ys)) else 0
        p, n = (sum(ys) + half) / ones, (len(ys) - sum(ys) + half) / zeros
        want[key] = (len(ys), sum(ys), math.log(p / n), (p - n) * math.log(p / n))
    iv = {c: sum(w[3] for k, w in want.items() if k[0] == c) for c in ("x", "t", "same")}
    assert_same_rows(model.bins.where("rows > 0").select("column", "bin", "rows", "positives", "woe", "iv").collect(),
                     [(*k, *w[:3], iv[k[0]]) for k, w in want.items()])
    loaded = WoeModel.load(spark, model.save(new_work_dir(spark, "woe-test")), ["x", "same"], ["t"])
    later = spark.createDataFrame([(1, -50.0, "a", 7.0, 0), (2, 1e9, "new", 8.0, 1), (3, None, None, None, 1)], df.schema)
    got = {r["id"]: (r["x"], r["t"]) for r in loaded.transform(later).collect()}
    assert got[1] == pytest.approx((want["x", "0"][2], want["t", "a"][2]))
    assert got[2] == pytest.approx((want["x", "2"][2], 0.0))
    assert got[3] == pytest.approx((want["x", None][2], want["t", None][2]))


def test_one_label_alone_gives_no_evidence(spark):
    from colshare.operators.woe import fit_woe

    df = spark.createDataFrame([(1.0, "a", 1), (2.0, None, 1)], "x double, t string, y int")
    for rows in (df, df.where("false")):
        model = fit_woe(rows, ["x"], ["t"], "y")
        assert all(r["woe"] is None and r["iv"] is None for r in model.bins.collect())
        assert [tuple(r) for r in model.transform(df).select("x", "t").collect()] == [(0.0, 0.0)] * 2


def test_preparation_is_stored_as_one_model(spark):
    from colshare.operators.preparation import Preparation, fit_preparation

    df = spark.createDataFrame([(1.0, 4, "a"), (None, 8, None), (3.0, None, "b")], "x double, n int, t string")
    steps = [("fill", {"columns": ["x", "n"], "strategy": "mean"}), ("standardise", {"columns": ["x"]}),
             ("rescale", {"columns": ["n"]}), ("onehot", {"columns": ["t"]})]
    fitted = fit_preparation(df, steps)
    loaded = Preparation.load(spark, fitted.save(spark, new_work_dir(spark, "preparation-test")))
    later = spark.createDataFrame([(2.0, None, "new"), (None, 8, None)], df.schema)
    assert loaded.columns("t") == ["t_a", "t_b", "t_nan"] and loaded.columns("x") == ["x"]
    assert [tuple(r) for r in loaded.transform(later).collect()] == [(0.0, 0.5, 0.0, 0.0, 0.0), (0.0, 1.0, 0.0, 0.0, 1.0)]
    with pytest.raises(ValueError, match="unknown step"):
        fit_preparation(df, [("fil", {})])


def test_unseen_categories_fail_unless_asked_for(spark):
    from colshare.plans.preparation import encode_later_rows

    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "new")], "id int, t string")
    with pytest.raises(ValueError, match="not seen"):
        encode_later_rows(spark, rows.where("id < 3"), rows, ["t"])
    assert sorted(map(tuple, encode_later_rows(spark, rows.where("id < 3"), rows, ["t"], "zeros").collect())) == [(1, 1.0, 0.0), (2, 0.0, 1.0), (3, 0.0, 0.0)]


def test_drift_counts_empty_bands_and_needs_a_base(spark):
    from colshare.operators.stability import stability_index

    rows = [("a", 0.05), ("b", 0.3), ("b", 1.0), ("c", 0.3), ("c", 0.31), ("d", None), ("x", 0.5), (None, 0.5), ("c", float("nan"))]
    df = spark.createDataFrame(rows, "month string, score double")
    base, month = {0: 1 / 3, 3: 1 / 3, 9: 1 / 3}, {3: 1.0}
    share = lambda d, i: d.get(i, 0.0001)
    want = sum((share(month, i) - share(base, i)) * math.log(share(month, i) / share(base, i)) for i in range(10))
    assert_same_rows(stability_index(df, "month", "score", ["a", "b"], ["c", "d"]).collect(), [("c", 2, 0.305, want)])
    assert stability_index(df, "month", "score", ["z"], ["c"]).first()["stability_index"] is None


def test_holdout_scores_depend_on_their_own_row_alone(spark, sf001):
    from colshare.operators.evaluation import binary_metrics

    got = modeling.holdout_model_job(spark, sf001)
    m = binary_metrics(got.where("label is not null").select(F.col("label").cast("long").alias("label"), F.col("probability").alias("score")))
    assert m["auc"] >= 0.8 and m["accuracy"] >= 0.7
    scores = {r["id"]: r["probability"] for r in got.collect()}
    changed, folder = min(scores), new_work_dir(spark, "changed-tables")
    a = spark.read.parquet(f"{sf001}/party_a_features.parquet")
    own = F.col("id") == changed
    a.withColumn("income", F.when(own, F.lit(10**7)).otherwise(F.col("income"))).withColumn("city", F.when(own, F.lit("new")).otherwise(F.col("city"))) \
        .write.parquet(f"{folder}/party_a_features.parquet")
    spark.read.parquet(f"{sf001}/party_b_features.parquet").write.parquet(f"{folder}/party_b_features.parquet")
    again = {r["id"]: r["probability"] for r in modeling.holdout_model_job(spark, folder).collect()}
    assert set(again) == set(scores) and {i for i in scores if abs(scores[i] - again[i]) > 1e-9} == {changed}
