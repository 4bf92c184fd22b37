"""Several fitted preparation steps as one model: fitted in turn, stored and applied together."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from colshare.operators.binning import BinningModel, fit_equal_width, fit_quantile
from colshare.operators.encoding import OneHotModel, fit_onehot
from colshare.operators.imputation import FillModel, fit_fill
from colshare.operators.scaling import MinMaxScalerModel, StandardScalerModel, fit_minmax_scaler, fit_standard_scaler
from colshare.sources.models import read_meta, write_meta

# Name of a step: the function that fits it, and the model that it gives.
STEPS = {
    "fill": (fit_fill, FillModel),
    "standardise": (fit_standard_scaler, StandardScalerModel),
    "rescale": (fit_minmax_scaler, MinMaxScalerModel),
    "equal_width_bins": (fit_equal_width, BinningModel),
    "quantile_bins": (fit_quantile, BinningModel),
    "onehot": (fit_onehot, OneHotModel),
}
MODEL_TYPE = "preparation"


@dataclass
class Preparation:
    """Fitted steps in their order, as (name, model)."""

    steps: list[tuple[str, object]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply every step. All are projections; a category that fitting never saw gets zeros."""
        for _, model in self.steps:
            df = model.transform(df, unseen="zeros") if isinstance(model, OneHotModel) else model.transform(df)
        return df

    def columns(self, column: str) -> list[str]:
        """What a column of the input has become: its own name, or those of its indicators."""
        for _, model in self.steps:
            if isinstance(model, OneHotModel) and column in model.columns:
                return [name for name, _ in model.names()[column]]
        return [column]

    def save(self, spark: SparkSession, path: str) -> str:
        write_meta(spark, {"model_type": MODEL_TYPE, "steps": [[name, json.dumps(asdict(m))] for name, m in self.steps]}, path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        meta = read_meta(spark, path)
        if meta.get("model_type") != MODEL_TYPE:
            raise ValueError(f"{path} holds a {meta.get('model_type')!r}, not a preparation")
        return cls([(name, STEPS[name][1](**json.loads(text))) for name, text in meta["steps"]])


def fit_preparation(df: DataFrame, steps: Sequence[tuple[str, dict]]) -> Preparation:
    """Fit each (name, options) step on the rows as the steps before leave them.

    ``options`` are the keyword arguments of the step's fitting function, such as ``columns``. Unknown names
    fail before anything is read.
    """
    unknown = sorted({name for name, _ in steps} - set(STEPS))
    if unknown:
        raise ValueError(f"unknown step(s) {unknown}; known: {sorted(STEPS)}")
    fitted = Preparation([])
    for name, options in steps:
        fitted.steps.append((name, STEPS[name][0](fitted.transform(df), **options)))
    return fitted
