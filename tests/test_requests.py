"""Tasks that callers describe: what is refused, and who gets which output; tables are made up for the test."""

from __future__ import annotations

import pytest

from colshare.operators.linear import LinearModel
from colshare.plans.requests import run_prediction, run_preparation
from colshare.session import new_work_dir
from colshare.sources.models import path_exists, save_linear


@pytest.fixture(scope="module")
def request_of(spark):
    work = new_work_dir(spark, "request-test")
    spark.createDataFrame([(1, 2.0, "x"), (2, None, None), (3, 4.0, "y"), (None, 1.0, "x")], "id long, a double, t string").write.parquet(f"{work}/a.parquet")
    spark.createDataFrame([(1, 1.0, 0), (2, 3.0, 1), (3, 5.0, 1), (4, 9.0, 1)], "member long, b double, label int").write.parquet(f"{work}/b.parquet")
    model = LinearModel(["a", "b"], {"a": 1.0, "b": -0.5}, 0.25, "logistic", "real", {"a": "pa", "b": "pb"}, "label", "pb")
    save_linear(model, f"{work}/model", spark)

    def build(name, **fields):
        out = f"{work}/{name}"
        return {"inputs": {"pb": f"{work}/b.parquet", "pa": f"{work}/a.parquet"}, "keys": {"pa": ["id"], "pb": ["member"]},
                "outputs": {"pa": f"{out}/pa", "pb": f"{out}/pb"}, **fields}
    build.model = f"{work}/model"
    return build


def test_each_party_gets_its_own_columns_and_key(spark, request_of):
    tasks = [{"task": "fill", "columns": ["a"], "params": {"strategy": "mean"}}, {"task": "rescale", "columns": ["a"]},
             {"task": "onehot", "columns": ["t"]}, {"task": "label_codes", "columns": ["b"]}]
    request = request_of("prepared", tasks=tasks)
    run_preparation(spark, request)
    a, b = (spark.read.parquet(request["outputs"][p]) for p in ("pa", "pb"))
    assert a.columns == ["id", "a", "t_x", "t_y", "t_nan"] and b.columns == ["member", "b", "label"]
    assert sorted(map(tuple, a.collect())) == [(1, 0.0, 1.0, 0.0, 0.0), (2, 0.5, 0.0, 0.0, 1.0), (3, 1.0, 0.0, 1.0, 0.0)]
    assert sorted(map(tuple, b.collect())) == [(1, 0, 0), (2, 1, 1), (3, 2, 1)]


@pytest.mark.parametrize(("task", "message"), [
    ({"task": "fil", "columns": ["a"]}, "unknown task"), ({"task": "fill", "columns": ["z"]}, "unknown column"),
    ({"task": "fill", "columns": ["a"], "params": {"strateg": "mean"}}, "unknown field"), ({"task": "fill", "column": ["a"]}, "missing field")])
def test_unknown_names_fail_and_write_nothing(spark, request_of, task, message):
    request = request_of("refused", tasks=[task])
    with pytest.raises(ValueError, match=message):
        run_preparation(spark, request)
    assert not path_exists(spark, request["outputs"]["pa"])


def test_scores_go_to_the_receiver_alone(spark, request_of):
    default = request_of("default", model=request_of.model, carry=["label"])
    assert run_prediction(spark, default) == ("pb", 2)  # one row lacks a feature
    assert spark.read.parquet(default["outputs"]["pb"]).columns == ["member", "label", "probability", "prediction"]
    assert not path_exists(spark, default["outputs"]["pa"])
    named = request_of("named", model=request_of.model, receiver="pa")
    assert run_prediction(spark, named) == ("pa", 2)
    scores = [sorted((r[0], r["probability"]) for r in spark.read.parquet(x).collect()) for x in (default["outputs"]["pb"], named["outputs"]["pa"])]
    assert scores[0] == scores[1] and not path_exists(spark, named["outputs"]["pb"])


def test_receiver_needs_a_path_and_no_foreign_columns(spark, request_of):
    with pytest.raises(ValueError, match="no output path"):
        run_prediction(spark, request_of("none", model=request_of.model, receiver="pc"))
    with pytest.raises(ValueError, match="belong to other parties"):
        run_prediction(spark, request_of("foreign", model=request_of.model, receiver="pa", carry=["label"]))
