"""File round trips: reading party tables from headed CSV and writing them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from colshare.functions.values import nan_to_null_all
from colshare.sources.tables import read_table, write_table


def csv_roundtrip(spark: SparkSession, source: str, dest: str,
                  schema: T.StructType | str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a headed CSV table (declared schema, or inferred when none), turn NaN into
    NULL, write it to ``dest`` as Parquet or headed CSV and return what was written."""
    df = nan_to_null_all(read_table(spark, source, schema, fmt="csv"))
    write_table(df, dest, fmt)
    return read_table(spark, dest, df.schema, fmt=fmt)
