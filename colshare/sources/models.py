"""Model stores and prediction delivery.

A linear model is saved as one weight table per party (``<path>/weights/party=<p>``) plus a
metadata record (``<path>/meta``). A tree ensemble is saved as a metadata record plus one
fragment per tree and party (``<path>/fragments/tree=<t>/holder=<p>``) holding that party's
split nodes and the tree's leaf weights. Both are written with Spark's writers, so they
live on the same shared storage as the data, and loading checks the model type and that
every expected part exists.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshare.functions.values import nan_to_null_all
from colshare.operators.boosting import TreeEnsemble, from_node_rows
from colshare.operators.linear import INTERCEPT, LinearModel

LINEAR_TYPE = "linear_model"
TREES_TYPE = "boosted_trees"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_meta(spark: SparkSession, meta: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string") \
        .coalesce(1).write.mode("errorifexists").text(path)


def read_meta(spark: SparkSession, path: str) -> dict:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"model metadata not found at {path}")
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def save_linear(model: LinearModel, path: str, spark: SparkSession) -> str:
    parties = sorted({p for p in model.owners.values()} | ({model.label_party} - {None}))
    meta = {"model_type": LINEAR_TYPE, "reg_type": model.reg_type, "sig_type": model.sig_type,
            "features": model.features, "owners": model.owners, "label": model.label,
            "label_party": model.label_party, "parties": parties, "params": model.params,
            "train_rows": model.train_rows}
    rows = model.weight_table(spark).withColumn("holder", F.col("party"))
    rows.write.mode("errorifexists").partitionBy("holder").parquet(f"{path}/weights")
    write_meta(spark, meta, f"{path}/meta")
    return path


def load_linear(spark: SparkSession, path: str) -> LinearModel:
    meta = read_meta(spark, f"{path}/meta")
    if meta.get("model_type") != LINEAR_TYPE:
        raise ValueError(f"{path} holds a {meta.get('model_type')!r}, not a linear model")
    for p in meta["parties"]:
        if not path_exists(spark, f"{path}/weights/holder={p}"):
            raise FileNotFoundError(f"weight table of party {p!r} is missing under {path}")
    rows = {r["feature"]: r["weight"] for r in
            spark.read.parquet(f"{path}/weights").select("feature", "weight").collect()}
    missing = [f for f in meta["features"] + [INTERCEPT] if f not in rows]
    if missing:
        raise ValueError(f"weights missing for {missing}")
    return LinearModel(meta["features"], {f: rows[f] for f in meta["features"]}, rows[INTERCEPT],
                       meta["reg_type"], meta["sig_type"], meta["owners"], meta.get("label"),
                       meta.get("label_party"), meta.get("params") or {}, meta.get("train_rows"))


def linear_from_rows(rows, label_party: str | None = None) -> LinearModel:
    """A model from (reg_type, sig_type, party, feature, weight) records of one model. The
    intercept stays with the party of its row; ``label_party`` counts if that names none."""
    feats, weights, owners, b = [], {}, {}, 0.0
    reg = sig = None
    lp = label_party
    for r in rows:
        reg, sig = r["reg_type"], r["sig_type"]
        if r["feature"] == INTERCEPT:
            b = float(r["weight"])
            lp = r["party"] or lp
        else:
            feats.append(r["feature"])
            weights[r["feature"]] = float(r["weight"])
            owners[r["feature"]] = r["party"]
    return LinearModel(feats, weights, b, reg or "logistic", sig or "real", owners, None, lp)


def save_trees(model: TreeEnsemble, path: str, spark: SparkSession) -> str:
    parties = sorted(set(model.owners.values()) | ({model.label_party} - {None}))
    meta = {"model_type": TREES_TYPE, "objective": model.objective,
            "base_score": model.base_score, "trees": len(model.trees), "parties": parties,
            "features": model.features, "owners": model.owners, "label": model.label,
            "label_party": model.label_party, "params": model.params}
    nodes = model.node_table(spark)
    holders = spark.createDataFrame([(p,) for p in parties], "holder string")
    # Each party's fragment: its own split nodes plus the tree's leaves.
    frag = nodes.join(F.broadcast(holders),
                      F.col("feature").isNull() | (F.col("party") == F.col("holder")), "inner")
    frag.write.mode("errorifexists").partitionBy("tree", "holder").parquet(f"{path}/fragments")
    write_meta(spark, meta, f"{path}/meta")
    return path


def load_trees(spark: SparkSession, path: str) -> TreeEnsemble:
    meta = read_meta(spark, f"{path}/meta")
    if meta.get("model_type") != TREES_TYPE:
        raise ValueError(f"{path} holds a {meta.get('model_type')!r}, not a tree ensemble")
    for t in range(int(meta["trees"])):
        for p in meta["parties"]:
            if not path_exists(spark, f"{path}/fragments/tree={t}/holder={p}"):
                raise FileNotFoundError(f"fragment of tree {t} for party {p!r} is missing")
    nodes = (spark.read.parquet(f"{path}/fragments").drop("holder")
                  .dropDuplicates(["tree", "node"]).collect())
    model = from_node_rows(nodes, meta["base_score"], meta["objective"], meta["owners"])
    model.features = meta["features"]
    model.label, model.label_party, model.params = meta.get("label"), meta.get("label_party"), \
        meta.get("params") or {}
    return model


def load_model(spark: SparkSession, path: str) -> LinearModel | TreeEnsemble:
    """The model at ``path``, whichever of the two kinds it is."""
    return load_trees(spark, path) if read_meta(spark, f"{path}/meta").get("model_type") == TREES_TYPE else load_linear(spark, path)


def deliver_predictions(scores: DataFrame, path: str) -> int:
    """Write ``scores``, with NaN as NULL, to the receiver's output at ``path`` and return only the
    number of rows written (counted while writing, with no second pass over the data)."""
    from pyspark.sql import Observation

    obs = Observation("delivered")
    nan_to_null_all(scores).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])
