"""How far score distributions of later periods have moved from a base period's."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SHARE = 0.0001


def score_band(score: Column, bands: int) -> Column:
    """The band of a score in [0, 1]: band i begins at i / bands, and the last one includes 1."""
    steps = [(score >= F.lit(i / bands)).cast("int") for i in range(1, bands)]
    return sum(steps, F.lit(0))


def stability_index(scores: DataFrame, period_col: str, score_col: str, base: Sequence[str], compared: Sequence[str],
                    bands: int = 10, least_share: float = LEAST_SHARE) -> DataFrame:
    """Per compared period that has rows: (period, rows, mean_score, stability_index).

    The population stability index adds up (m - b) * ln(m / b) over the bands' shares m of the period's rows
    and b of the base periods' rows together; a share of 0 counts as ``least_share``. Without base rows
    it is NULL. Rows without a score, or of any other period, count nowhere.

    One aggregate counts all periods and bands; one row, that of the base periods, reaches the driver.
    """
    period = F.when(F.col(period_col).isin(*base), F.lit(None)).otherwise(F.col(period_col))
    rows = scores.where(F.col(period_col).isin(*base, *compared) & F.col(score_col).isNotNull() & ~F.isnan(score_col))
    band = score_band(F.col("_score"), bands)
    counts = rows.select(period.alias("period"), F.col(score_col).alias("_score")).groupBy("period").agg(
        F.count("*").alias("rows"), F.avg("_score").alias("mean_score"), *[F.count_if(band == i).alias(f"_{i}") for i in range(bands)])
    first = counts.where("period is null").first()
    if first is None:
        index = F.lit(None).cast("double")
    else:
        index = F.lit(0.0)
        for i in range(bands):
            b = (first[f"_{i}"] / first["rows"]) or least_share
            m = F.when(F.col(f"_{i}") == 0, F.lit(least_share)).otherwise(F.col(f"_{i}") / F.col("rows"))
            index = index + (m - F.lit(b)) * F.log(m / F.lit(b))
    return counts.where("period is not null").select("period", "rows", "mean_score", index.alias("stability_index"))
