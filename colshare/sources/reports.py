"""JSON reports: small result tables written as one UTF-8 JSON document.

The document is a JSON array with one object per result row; NaN and infinite numbers are
written as null. It is produced by Spark's writer (one small task), so it lands on the same
shared storage as every other output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colshare.functions.values import FLOATING_TYPES


def json_safe(df: DataFrame) -> DataFrame:
    """NaN and +-infinity become NULL in every floating column."""
    fixes = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, FLOATING_TYPES):
            c = F.col(f.name)
            fixes[f.name] = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))),
                                   F.lit(None).cast(f.dataType)).otherwise(c)
    return df.withColumns(fixes) if fixes else df


def report_document(df: DataFrame) -> DataFrame:
    """One row, one string column ``report``: the JSON array of the rows of ``df``."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return json_safe(df).agg(
        F.to_json(F.collect_list(row), {"ignoreNullFields": "false"}).alias("report"))


def write_report(df: DataFrame, path: str) -> str:
    """Write ``df`` (a small result) as a UTF-8 JSON document under ``path``."""
    report_document(df).coalesce(1).write.mode("errorifexists").option(
        "encoding", "UTF-8").text(path)
    return path


def read_report(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a report written by :func:`write_report` back as rows."""
    reader = spark.read.option("multiLine", "true").option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
