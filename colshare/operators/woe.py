"""Weight-of-evidence encoding: replace a feature's bins by how strongly they speak for label 1.

Numeric columns are cut at quantiles, every distinct text is a bin of its own, and missing values are
one more. A bin with p of all P rows of label 1 and n of all N rows of label 0 weighs
``ln((p / P) / (n / N))``; summed up with the differences of the shares, the weights give a column's
information value. All bins are counted in one aggregate. Only the few bins of numeric columns reach
the driver; texts are looked up by a join, so a column may have any number of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colshare.functions.values import as_double, column_types, require_columns
from colshare.operators.binning import BinningModel, fit_quantile
from colshare.session import materialize, new_work_dir

BIN_COLUMNS = ["column", "bin", "lower", "upper", "rows", "positives", "woe", "iv"]


@dataclass
class WoeModel:
    """``bins`` has a row for each column and bin. ``lower`` and ``upper`` are the edges of numeric bins,
    NULL for texts and missing values. A numeric bin that no row fell into has 0 rows and no weight."""

    numeric: list[str]
    texts: list[str]
    bins: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each column by its weights. Values beyond the edges count to the outermost bins;
        a bin that fitting never saw says nothing either way and weighs 0."""
        require_columns(df, self.numeric + self.texts)
        order, types = df.columns, column_types(df)
        known: dict[str, dict] = {c: {} for c in self.numeric}
        for r in self.bins.where(F.col("column").isin(self.numeric)).collect():
            known[r["column"]][None if r["bin"] is None else int(r["bin"])] = r
        df = df.withColumns({c: self._weight(as_double(c, types[c]), known[c]) for c in self.numeric})
        for c in self.texts:
            own = self.bins.where(F.col("column") == c).select(F.col("bin").alias("_bin"), F.col("woe").alias("_woe"))
            df = df.join(own, F.col(c).cast("string").eqNullSafe(F.col("_bin")), "left") \
                .withColumn(c, F.coalesce("_woe", F.lit(0.0))).drop("_bin", "_woe")
        return df.select(*order)

    @staticmethod
    def _weight(x: Column, bins: dict) -> Column:
        weigh = lambda b: F.lit(float(bins[b]["woe"] or 0.0) if b in bins else 0.0)
        numbers = sorted(b for b in bins if b is not None)
        weight = weigh(numbers[-1]) if numbers else F.lit(0.0)
        for b in reversed(numbers[:-1]):
            weight = F.when(x <= F.lit(bins[b]["upper"]), weigh(b)).otherwise(weight)
        return F.when(x.isNull(), weigh(None)).otherwise(weight)

    def save(self, path: str) -> str:
        """Write the bins, edges included, for later rows."""
        self.bins.write.parquet(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str, numeric: list[str], texts: list[str]) -> WoeModel:
        return cls(list(numeric), list(texts), spark.read.parquet(path))


def _numeric_bin(c: str, dtype, model: BinningModel) -> Column:
    """The bin as text; a column without two different values has the only bin 0."""
    if c in model.constant_bin:
        return F.when(as_double(c, dtype).isNotNull(), F.lit("0"))
    return model.bin_expr(c, dtype).cast("string")


def fit_woe(df: DataFrame, numeric: list[str], texts: list[str], label: str, n_bins: int = 5,
            work_dir: str | None = None) -> WoeModel:
    """Bins, weights and information values against a 0/1 ``label``; other labels aren't counted.

    Where a bin lacks one of the labels, half a row is added to both of its counts. Without rows of
    either label at all, weights and information values are NULL.
    """
    require_columns(df, [*numeric, *texts, label])
    spark, types = df.sparkSession, column_types(df)
    rows = df.where(F.col(label).isin(0, 1))
    model = fit_quantile(rows, numeric, n_bins)
    bin_of = {c: _numeric_bin(c, types[c], model) for c in numeric} | {c: F.col(c).cast("string") for c in texts}
    cells = F.array(*[F.struct(F.lit(c).alias("column"), b.alias("bin")) for c, b in bin_of.items()])
    positives = F.sum(F.col("_y")).cast("long")
    counts = rows.select(F.col(label).alias("_y"), F.inline(cells)).groupBy("column", "bin").agg(
        F.count("*").alias("rows"), positives.alias("positives"))
    edges = [(c, str(i), e[i], e[i + 1]) for c, e in model.edges.items() for i in range(len(e) - 1)]
    bounds = F.broadcast(spark.createDataFrame(edges, "_column string, _bin string, lower double, upper double"))
    same = (F.col("column") == F.col("_column")) & (F.col("bin") == F.col("_bin"))
    work = work_dir or new_work_dir(spark, "woe")
    counts = materialize(counts.join(bounds, same, "left").drop("_column", "_bin"), f"{work}/counts")
    # Every row has one bin in each column, so one column's bins tell how many rows there are.
    total = counts.where(F.col("column") == next(iter(bin_of))).agg(F.sum("rows").alias("n"), F.sum("positives").alias("p")).first()
    ones = total["p"] or 0
    zeros = (total["n"] or 0) - ones
    half = F.when((F.col("positives") == 0) | (F.col("positives") == F.col("rows")), 0.5).otherwise(0.0)
    share = (F.col("positives") + half) / F.lit(ones or None).cast("double")
    other = (F.col("rows") - F.col("positives") + half) / F.lit(zeros or None).cast("double")
    weighed = counts.withColumn("woe", F.log(share / other)).withColumn("_part", (share - other) * F.col("woe"))
    values = weighed.groupBy(F.col("column").alias("_column")).agg(F.sum("_part").alias("iv"))
    # Between interpolated edges there may be no value at all.
    empty = bounds.join(counts, same, "left_anti").select(
        F.col("_column").alias("column"), F.col("_bin").alias("bin"), "lower", "upper", F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("positives"))
    bins = weighed.unionByName(empty, allowMissingColumns=True).join(F.broadcast(values), F.col("column") == F.col("_column")).select(*BIN_COLUMNS)
    return WoeModel(list(numeric), list(texts), materialize(bins, f"{work}/bins"))
