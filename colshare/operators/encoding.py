"""Label and one-hot encoding.

Label codes are ranks of a value's text among the column's distinct texts in code-point
order (Spark's binary string order), so ``"10"`` precedes ``"2"``. The vocabulary is built
by a distributed ``groupBy``; a column with a vocabulary too large for one task is ranked
with global running counts instead of a per-column window. Codes are attached by joining
the vocabulary, broadcast when its measured size allows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colshare.functions.ordering import running_aggregate
from colshare.functions.values import (FLOATING_TYPES, column_types, nan_to_null, require_columns,
                                       value_text)

# A column's vocabulary up to this size is ranked inside one window partition.
WINDOW_VOCAB_LIMIT = 1_000_000
# Vocabularies up to this many entries are broadcast to the join.
BROADCAST_VOCAB_LIMIT = 1_000_000
UNSEEN = ("error", "null")


def class_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, class, rows): every distinct text of every column and its row count."""
    types = column_types(df)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), value_text(c, types[c]).alias("class"))
                      for c in columns])
    return df.select(F.inline(cells)).groupBy("column", "class").agg(
        F.count(F.lit(1)).alias("rows"))


def rank_classes(counts: DataFrame, n_columns: int) -> DataFrame:
    """Add ``code``: the 0-based rank of ``class`` within its ``column``."""
    widest = counts.groupBy("column").count().agg(F.max("count")).first()[0] or 0
    if widest <= WINDOW_VOCAB_LIMIT:
        w = Window.partitionBy("column").orderBy("class")
        return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
    ranked = running_aggregate(counts, ["class"], group_cols=["column"], max_groups=n_columns)
    return ranked.withColumn("code", F.col("position").cast("int")).drop("position")


@dataclass
class LabelEncoderModel:
    """Fitted classes as a table (column, class, code, rows)."""

    columns: list[str]
    classes: DataFrame

    def transform(self, df: DataFrame, unseen: str = "error", suffix: str = "",
                  keep_seen: bool = False) -> DataFrame:
        """Replace each column by its code (int), or add ``column + suffix``.

        ``unseen`` decides what a text never seen in fitting gets: ``error`` fails the job,
        ``null`` gives a NULL code. ``keep_seen`` adds ``{column}_seen`` booleans.
        """
        if unseen not in UNSEEN:
            raise ValueError(f"unseen handling must be one of {UNSEEN}, not {unseen!r}")
        require_columns(df, self.columns)
        types = column_types(df)
        out = df
        checks = []
        sizes = {r["column"]: r["count"] for r in
                 self.classes.groupBy("column").count().collect()}
        for i, c in enumerate(self.columns):
            vocab = self.classes.where(F.col("column") == c).select(
                F.col("class").alias(f"_cls{i}"), F.col("code").alias(f"_code{i}"))
            if sizes.get(c, 0) <= BROADCAST_VOCAB_LIMIT:
                vocab = F.broadcast(vocab)
            out = out.withColumn(f"_txt{i}", value_text(c, types[c]))
            out = out.join(vocab, F.col(f"_txt{i}") == F.col(f"_cls{i}"), "left")
            checks.append(F.col(f"_cls{i}").isNull())
        if unseen == "error" and checks:
            any_unseen = checks[0]
            for ch in checks[1:]:
                any_unseen = any_unseen | ch
            if out.where(any_unseen).limit(1).count():
                raise ValueError("values not seen when the encoder was fitted")
        repl = {}
        for i, c in enumerate(self.columns):
            repl[c + suffix] = F.col(f"_code{i}").cast("int")
            if keep_seen:
                repl[f"{c}_seen"] = F.col(f"_cls{i}").isNotNull()
        out = out.withColumns(repl)
        return out.drop(*[x for i in range(len(self.columns))
                          for x in (f"_txt{i}", f"_cls{i}", f"_code{i}")])


def fit_label_encoder(df: DataFrame, columns: list[str]) -> LabelEncoderModel:
    require_columns(df, columns)
    classes = rank_classes(class_counts(df, columns), len(columns))
    return LabelEncoderModel(list(columns), classes)


DROPS = (None, "first", "if_binary")


def category_text(v) -> str:
    if v is None or (isinstance(v, float) and v != v):
        return "nan"
    if isinstance(v, float) and v.is_integer():
        return repr(v)
    return str(v)


@dataclass
class OneHotModel:
    """Fitted categories per column, sorted by native type with NULL last."""

    columns: list[str]
    categories: dict[str, list]
    drop: str | None = None

    def kept(self, c: str) -> list:
        cats = self.categories[c]
        if self.drop == "first" or (self.drop == "if_binary" and len(cats) == 2):
            return cats[1:]
        return cats

    def names(self, existing=()) -> dict[str, list[tuple[str, object]]]:
        """Generated column names per source column; rejects case-insensitive collisions."""
        seen = {e.lower(): e for e in existing}
        out = {}
        for c in self.columns:
            pairs = []
            for v in self.kept(c):
                name = f"{c}_{category_text(v)}"
                if name.lower() in seen:
                    raise ValueError(f"generated column {name!r} collides with {seen[name.lower()]!r}")
                seen[name.lower()] = name
                pairs.append((name, v))
            out[c] = pairs
        return out

    def known(self, c: str, dtype):
        """Whether the column's value is among the fitted categories."""
        cats = self.categories[c]
        col = nan_to_null(c, dtype)
        found = F.coalesce(col.isin([v for v in cats if v is not None]), F.lit(False))
        return found | col.isNull() if None in cats else found

    def indicator(self, c: str, dtype, v):
        col = F.col(c)
        if isinstance(dtype, FLOATING_TYPES):
            col = F.when(F.isnan(col), F.lit(None)).otherwise(col)
        if v is None:
            return col.isNull().cast("double")
        return F.coalesce((col == F.lit(v)).cast("double"), F.lit(0.0))

    def transform(self, df: DataFrame, unseen: str = "error") -> DataFrame:
        """Replace each column by its indicator columns, placed where the column was.

        A category that fitting never saw is an error, for which the rows are read once more;
        ``unseen="zeros"`` gives it zeros in all its columns.
        """
        if unseen not in ("error", "zeros"):
            raise ValueError(f"unseen handling must be 'error' or 'zeros', not {unseen!r}")
        require_columns(df, self.columns)
        types = column_types(df)
        if unseen == "error":
            known = [self.known(c, types[c]) for c in self.columns]
            if known and not df.where(~reduce(and_, known)).isEmpty():
                raise ValueError("categories not seen when the encoder was fitted")
        names = self.names([x for x in df.columns if x not in self.columns])
        cols = []
        for x in df.columns:
            if x in self.categories:
                cols += [self.indicator(x, types[x], v).alias(n) for n, v in names[x]]
            else:
                cols.append(F.col(x))
        return df.select(*cols)

    def long_form(self, df: DataFrame, id_cols: list[str]) -> DataFrame:
        """One row per input row and kept indicator: id columns, column, category, value."""
        types = column_types(df)
        cells = []
        for c in self.columns:
            for v in self.kept(c):
                cells.append(F.struct(F.lit(c).alias("column"),
                                      F.lit(category_text(v)).alias("category"),
                                      self.indicator(c, types[c], v).alias("value")))
        return df.select(*id_cols, F.inline(F.array(*cells)))


def fit_onehot(df: DataFrame, columns: list[str], drop: str | None = None) -> OneHotModel:
    """Collect each column's categories. They reach the driver, since each becomes a column."""
    if drop not in DROPS:
        raise ValueError(f"drop must be one of {DROPS}, not {drop!r}")
    require_columns(df, columns)
    types = column_types(df)
    cats = {}
    for c in columns:
        col = F.col(c)
        if isinstance(types[c], FLOATING_TYPES):
            col = F.when(F.isnan(col), F.lit(None)).otherwise(col)
        vals = (df.select(col.alias("v")).distinct()
                  .orderBy(F.col("v").asc_nulls_last()).collect())
        cats[c] = [r["v"] for r in vals]
    return OneHotModel(list(columns), cats, drop)


