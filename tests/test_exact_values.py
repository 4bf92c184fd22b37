"""Values that conversions tend to damage, through files, models and encoders."""

from __future__ import annotations

import math
import uuid

import pytest


def path(spark) -> str:
    from colshare.session import shared_root

    return f"{shared_root(spark)}/exact-{uuid.uuid4().hex}"


def test_csv_keeps_quotes_and_empty_text(spark):
    from colshare.sources.tables import read_table, write_table

    rows = [(1, 'a "b" c'), (2, ""), (3, None), (4, "x,y\nz"), (5, "back\\slash"), (6, " blank ")]
    df = spark.createDataFrame(rows, "id long, text string")
    where = path(spark)
    write_table(df, where, "csv")
    assert sorted(map(tuple, read_table(spark, where, df.schema, "csv").collect())) == rows


def test_csv_reads_missing_numbers(spark, tmp_path):
    from colshare.sources.tables import read_table

    file = tmp_path / "made-up.csv"
    file.write_text('id,x,t\n1,,\n2,1.5,""\n3,NaN,"say ""hi"""\n')
    rows = read_table(spark, f"file://{file}", "id long, x double, t string", "csv").orderBy("id").collect()
    assert [r["t"] for r in rows] == [None, "", 'say "hi"']
    assert rows[0]["x"] is None and rows[1]["x"] == 1.5 and math.isnan(rows[2]["x"])


def test_delivered_predictions_hold_no_nan(spark):
    from colshare.sources.models import deliver_predictions

    where = path(spark)
    scores = spark.createDataFrame([(1, float("nan")), (2, 0.5), (3, None)], "row_id long, probability double")
    assert deliver_predictions(scores, where) == 3
    assert sorted(map(tuple, spark.read.parquet(where).collect())) == [(1, None), (2, 0.5), (3, None)]


def test_intercept_stays_with_its_party(spark):
    from pyspark.sql import Row

    from colshare.sources.models import linear_from_rows, load_linear, save_linear

    row = lambda party, feature, weight: Row(reg_type="linear", sig_type="real", party=party, feature=feature, weight=weight)
    model = linear_from_rows([row("party_b", "f6", 2.0), row("party_a", "_intercept", 1.0)], "party_b")
    where = path(spark)
    save_linear(model, where, spark)
    assert ("party_a", "_intercept", 1.0) in load_linear(spark, where).weight_rows()


@pytest.mark.parametrize("value, text", [
    (1.2345678901234568e-05, "0.000012345678901234568"), (1.5e20, "150000000000000000000.0"), (1e7, "10000000.0"),
    (-12345678.25, "-12345678.25"), (-1e-10, "-0.0000000001"), (0.5, "0.5"), (0.0, "0.0"), (123456789.0, "123456789.0")])
def test_text_of_doubles_reads_back(spark, value, text):
    from pyspark.sql import functions as F

    from colshare.functions.values import plain_double_text

    got = spark.range(1).select(plain_double_text(F.lit(value)).alias("t")).first()["t"]
    assert got == text and float(got) == value


def test_mode_of_large_integers(spark):
    from colshare.operators.imputation import fit_fill

    big = 2 ** 53
    df = spark.createDataFrame([(big + 1,), (big + 1,), (big,), (None,)], "x long")
    assert fit_fill(df, ["x"], "mode").transform(df).where(f"x = {big + 1}").count() == 3


def test_onehot_takes_many_categories_and_reports_unseen(spark):
    from colshare.operators.encoding import fit_onehot

    df = spark.range(1500).selectExpr("concat('c', id) AS x")
    model = fit_onehot(df, ["x"])
    assert len(model.kept("x")) == 1500
    few = fit_onehot(df.where("x IN ('c1', 'c2')"), ["x"])
    later = spark.createDataFrame([("c1",), ("other",)], "x string")
    with pytest.raises(ValueError, match="not seen"):
        few.transform(later)
    assert sorted(map(tuple, few.transform(later, unseen="zeros").collect())) == [(0.0, 0.0), (1.0, 0.0)]


def test_tree_expression_names_each_split_once():
    from colshare.operators.boosting import Node, TreeEnsemble

    depth = 8
    nodes = {n: Node(n, "x", float(n), n % 2 == 0) for n in range(2 ** depth - 1)}
    nodes |= {n: Node(n, leaf_weight=1.0) for n in range(2 ** depth - 1, 2 ** (depth + 1) - 1)}
    assert TreeEnsemble([nodes]).tree_sql(0, {"x": "x"}).count("CASE") == 2 ** depth - 1


def test_vif_job_keeps_infinity(spark):
    """Made-up members whose features depend on each other exactly."""
    from colshare.plans import profiling

    where = path(spark)
    spark.range(200).selectExpr("id", "concat('U', id) AS uid", "'Jan' AS month", "id AS age", "2 * id AS income", "'F' AS gender",
                                "'x' AS city", "rand(1) AS f0", "rand(2) AS f1", "rand(3) AS f2").write.parquet(f"{where}/party_a_features.parquet")
    spark.range(200).selectExpr("id", "id % 7 AS education_years", "id % 5 AS work_years", "'primary' AS education", "'x' AS occupation",
                                "rand(4) AS f6", "rand(5) AS f7", "rand(6) AS claim_amount", "id % 2 AS label").write.parquet(f"{where}/party_b_features.parquet")
    values = [r for r in profiling.vif_job(spark, where).collect() if math.inf in tuple(r)]
    assert len(values) == 2
