"""Value normalisation and text forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def column_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def nan_to_null(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """NaN becomes NULL; other values pass through. Only floating columns can hold NaN."""
    col = F.col(c) if isinstance(c, str) else c
    if dtype is not None and not isinstance(dtype, FLOATING_TYPES):
        return col
    return F.when(F.isnan(col), F.lit(None).cast(dtype or T.DoubleType())).otherwise(col)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column of ``df``."""
    fixes = {f.name: nan_to_null(f.name, f.dataType)
             for f in df.schema.fields if isinstance(f.dataType, FLOATING_TYPES)}
    return df.withColumns(fixes) if fixes else df


def as_double(c: str, dtype: T.DataType) -> Column:
    """A numeric column as double with NaN normalised to NULL."""
    return nan_to_null(F.col(c).cast("double"), T.DoubleType()) if isinstance(
        dtype, FLOATING_TYPES) else F.col(c).cast("double")


def require_columns(df: DataFrame, columns, what: str = "column") -> None:
    """Fail on a named column that the table does not have."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise ValueError(f"unknown {what}(s): {missing}; available: {sorted(have)}")


def plain_double_text(col: Column) -> Column:
    """Shortest round-tripping decimal text of a double, in plain (non-exponent) notation.

    Spark prints doubles outside [1e-3, 1e7) in scientific notation (``1.5E20``). The digits of
    those are kept as they are, and only the decimal point moves.
    """
    s = col.cast("string")
    part = lambda i: F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    digits = F.concat(part(2), F.when(part(3) == "0", "").otherwise(part(3)))
    power = F.coalesce(part(4).try_cast("int"), F.lit(0))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(part(2) != "", F.concat(part(1), F.when(power < 0, small).otherwise(large))).otherwise(s)


def value_text(c: str, dtype: T.DataType) -> Column:
    """Text form used by label encoding: integers in decimal digits, doubles in shortest
    plain form, strings unchanged, and NULL (or NaN) as the text ``nan``."""
    col = F.col(c)
    if isinstance(dtype, FLOATING_TYPES):
        txt = plain_double_text(nan_to_null(col.cast("double"), T.DoubleType()))
    elif isinstance(dtype, T.StringType):
        txt = col
    else:
        txt = col.cast("string")
    return F.coalesce(txt, F.lit("nan"))
