"""Run a task that a caller describes: which parties' tables, keys, columns, parameters and outputs.

A request is a dictionary, as parsed from JSON. Names that it may not hold, and tasks, columns and
parameters that do not exist, are refused before anything is written.

Preparation::

    {"inputs": {"a": "/data/a.parquet", "c": "/data/c.csv"},
     "keys": {"a": ["uid"], "c": ["user_key"]},
     "tasks": [{"task": "fill", "columns": ["income"], "params": {"strategy": "mean"}}, ...],
     "outputs": {"a": "/out/a", "c": "/out/c"}}

Prediction::

    {"model": "/models/risk", "inputs": {...}, "keys": {...}, "outputs": {"b": "/out/b"},
     "receiver": "b", "carry": ["label"]}

``receiver`` is the party that gets the scores, by default the one that owns the model's label. ``carry``
names columns of the receiver's own that stand beside the scores.
"""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession

from colshare.functions.values import require_columns
from colshare.operators.assemble import assemble
from colshare.operators.encoding import LabelEncoderModel, OneHotModel, fit_label_encoder
from colshare.operators.frame import PartyFrame
from colshare.operators.preparation import STEPS
from colshare.session import materialize, new_work_dir
from colshare.sources.models import deliver_predictions, load_model
from colshare.sources.tables import read_table, write_table

TASKS = {name: fit for name, (fit, _) in STEPS.items()} | {"label_codes": fit_label_encoder}


def check_fields(fields: dict, required: set[str], optional: set[str] = frozenset(), what: str = "request") -> None:
    unknown, missing = sorted(set(fields) - required - optional), sorted(required - set(fields))
    if unknown or missing:
        raise ValueError(f"{what}: unknown field(s) {unknown}, missing field(s) {missing}")


def read_inputs(spark: SparkSession, request: dict) -> PartyFrame:
    """The parties' unique rows joined on their keys, which take the names of the first party by name."""
    inputs, keys = request["inputs"], request["keys"]
    if set(keys) != set(inputs) or len({len(k) for k in keys.values()}) != 1:
        raise ValueError("every party needs as many key columns as the others")
    first = min(inputs)
    tables = {}
    for party in sorted(inputs):
        table = read_table(spark, inputs[party])
        require_columns(table, keys[party], f"key column of {party}")
        tables[party] = table.withColumnsRenamed(dict(zip(keys[party], keys[first])))
    return assemble(tables, list(keys[first]))


def write_outputs(frame: PartyFrame, request: dict) -> None:
    """Give each party its own columns, under the names that it has for its keys."""
    for party, path in request["outputs"].items():
        write_table(frame.party_view(party).withColumnsRenamed(dict(zip(frame.keys, request["keys"][party]))), path)


def apply_task(frame: PartyFrame, task: dict) -> PartyFrame:
    """Fit one task on the table and apply it; new columns belong to the owner of their source."""
    columns, params = task["columns"], task.get("params", {})
    require_columns(frame.df, columns)
    model, owners = TASKS[task["task"]](frame.df, columns, **params), dict(frame.owners)
    if isinstance(model, LabelEncoderModel):
        return frame.with_df(model.transform(frame.df, unseen="null"))  # fitted on these rows
    if isinstance(model, OneHotModel):
        for c, names in model.names([c for c in frame.df.columns if c not in columns]).items():
            owner = owners.pop(c)
            owners |= {n: owner for n, _ in names}
        return frame.with_df(model.transform(frame.df, unseen="zeros"), owners)
    return frame.with_df(model.transform(frame.df))


def run_preparation(spark: SparkSession, request: dict) -> PartyFrame:
    """Run the request's tasks, each on what the one before it made, and write each party's table once."""
    check_fields(request, {"inputs", "keys", "tasks", "outputs"})
    if set(request["outputs"]) != set(request["inputs"]):
        raise ValueError("every party needs an input and an output path")
    for task in request["tasks"]:
        check_fields(task, {"task", "columns"}, {"params"}, "task")
        if task["task"] not in TASKS:
            raise ValueError(f"unknown task {task['task']!r}; known: {sorted(TASKS)}")
        known = set(inspect.signature(TASKS[task["task"]]).parameters) - {"df", "columns"}
        check_fields(task.get("params", {}), set(), known, f"parameters of {task['task']}")
    frame = read_inputs(spark, request)
    frame = frame.with_df(materialize(frame.df, new_work_dir(spark, "preparation-request")))
    for task in request["tasks"]:
        frame = apply_task(frame, task)
    write_outputs(frame, request)
    return frame


def run_prediction(spark: SparkSession, request: dict) -> tuple[str, int]:
    """Score the matched rows and write them for the receiver alone. Returns the receiver and the number of rows."""
    check_fields(request, {"model", "inputs", "keys", "outputs"}, {"receiver", "carry"})
    model = load_model(spark, request["model"])
    receiver = request.get("receiver") or model.label_party
    if receiver not in request["outputs"]:
        raise ValueError(f"the receiver {receiver!r} has no output path")
    frame, carry = read_inputs(spark, request), list(request.get("carry", []))
    require_columns(frame.df, [*model.features, *carry])
    foreign = [c for c in carry if frame.owner(c) != receiver]
    if foreign:
        raise ValueError(f"{foreign} belong to other parties than the receiver {receiver!r}")
    scores = model.score(frame.df, "_probability", "_prediction")
    found = {"_probability": "probability", "_prediction": "prediction"}
    scores = scores.select(*frame.keys, *carry, *[c for c in found if c in scores.columns]) \
        .withColumnsRenamed(found | dict(zip(frame.keys, request["keys"][receiver])))
    return receiver, deliver_predictions(scores, request["outputs"][receiver])


def delivered(spark: SparkSession, request: dict, receiver: str) -> DataFrame:
    """What a prediction request wrote for its receiver."""
    return read_table(spark, request["outputs"][receiver], fmt="parquet")
