"""Link functions of the linear models, as Spark column expressions and numpy functions.

``t1``, ``t3`` and ``t5`` truncate the series 1/2 + z/4 - z^3/48 + z^5/480 after that
degree and clip to [0, 1]; ``real`` is the logistic function.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SIG_TYPES = ("t1", "t3", "t5", "real")


def _clip(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def sigmoid_col(z: Column, sig_type: str = "real") -> Column:
    if sig_type not in SIG_TYPES:
        raise ValueError(f"sig_type must be one of {SIG_TYPES}, not {sig_type!r}")
    if sig_type == "real":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    p = F.lit(0.5) + z / 4
    if sig_type in ("t3", "t5"):
        p = p - F.pow(z, 3) / 48
    if sig_type == "t5":
        p = p + F.pow(z, 5) / 480
    return _clip(p)


def sigmoid_np(z: np.ndarray, sig_type: str = "real") -> np.ndarray:
    if sig_type == "real":
        return 1.0 / (1.0 + np.exp(-z))
    p = 0.5 + z / 4
    if sig_type in ("t3", "t5"):
        p = p - z ** 3 / 48
    if sig_type == "t5":
        p = p + z ** 5 / 480
    return np.clip(p, 0.0, 1.0)
