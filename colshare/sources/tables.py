"""Party tables on storage: headed CSV or Parquet in, one output per party out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from colshare.functions.values import nan_to_null_all
from colshare.operators.frame import PartyFrame


# What the parser puts in place of a field with nothing in it, so that it differs from a quoted
# empty text; no text file holds it.
MISSING = "\x00missing\x00"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
               fmt: str | None = None, nan_as_null: bool = False) -> DataFrame:
    """Read one party's table.

    ``fmt`` is ``parquet`` or ``csv``; when omitted it follows the path's suffix (CSV
    otherwise). CSV is read with its header row and the declared ``schema``; a schema is
    inferred only when none is given. Nothing between two commas reads as NULL, quotes with
    nothing in them as empty text, two quotes inside quotes as one, and ``NaN`` as NaN, which
    ``nan_as_null`` turns into NULL. A missing path is an error.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "parquet":
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
    elif fmt == "csv":
        reader = spark.read.option("header", "true").option("mode", "FAILFAST") \
            .option("nanValue", "NaN").option("nullValue", MISSING).option("emptyValue", "") \
            .option("escape", "\"") \
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
            .option("multiLine", "true")
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
        df = reader.csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return nan_to_null_all(df) if nan_as_null else df


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet or headed CSV (NULL as empty text, NaN as ``NaN``)."""
    if fmt == "parquet":
        df.write.mode(mode).parquet(path)
    elif fmt == "csv":
        (df.write.mode(mode).option("header", "true").option("nullValue", "")
           .option("emptyValue", "\"\"").option("escape", "\"")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path


def write_parties(frame: PartyFrame, paths: dict[str, str], fmt: str = "parquet") -> dict[str, str]:
    """Give each party its own output: the key plus only the columns it owns.

    The output map must name exactly the parties that own columns of ``frame``.
    """
    if set(paths) != set(frame.parties):
        raise ValueError(f"output parties {sorted(paths)} differ from input parties "
                         f"{sorted(frame.parties)}")
    for party, path in paths.items():
        write_table(frame.party_view(party), path, fmt)
    return paths


def read_parties_back(spark: SparkSession, paths: dict[str, str], keys: list[str],
                      fmt: str = "parquet") -> DataFrame:
    """Join the per-party outputs written by :func:`write_parties` back on the key."""
    out = None
    for path in paths.values():
        df = read_table(spark, path, fmt=fmt)
        out = df if out is None else out.join(df, keys, "inner")
    return out
