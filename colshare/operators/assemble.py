"""Vertical assembly: one logical table from several parties' columns.

Keyed assembly first makes every party's key unique: exact repeat rows are collapsed and
keys that still carry differing rows are dropped as ambiguous. Both steps happen in one
aggregation per party: after collapsing exact repeats a key is unambiguous exactly when the
smallest and largest of its rows (as structs) are equal, and min/max aggregate map-side, so
a hot key costs one row per task in the shuffle. The aggregation leaves each party hash
partitioned by key, and the join reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshare.functions.values import nan_to_null_all
from colshare.operators.frame import PartyFrame

_ROW = "_row"


def unique_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` after dropping exact repeats and then every key still on several rows.

    NaN and NULL count as equal values when rows are compared, as in ``dropDuplicates``.
    """
    values = [c for c in df.columns if c not in keys]
    if not values:
        return df.dropDuplicates(keys)
    row = F.struct(*values)
    per_key = df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return (per_key.where(F.col("_lo").eqNullSafe(F.col("_hi")))
                   .select(*keys, *[F.col(f"_lo.{c}").alias(c) for c in values]))


def check_names(parties: dict[str, DataFrame], keys: list[str]) -> dict[str, str]:
    """Ownership map of the non-key columns; fails when a name occurs in two parties."""
    owners: dict[str, str] = {}
    for p, df in parties.items():
        missing = [k for k in keys if k not in df.columns]
        if missing:
            raise ValueError(f"party {p!r} lacks key column(s) {missing}")
        for c in df.columns:
            if c in keys:
                continue
            if c in owners:
                raise ValueError(f"column {c!r} is held by both {owners[c]!r} and {p!r}")
            lower = {o.lower(): o for o in owners}
            if c.lower() in lower:
                raise ValueError(f"column {c!r} of {p!r} differs only in case from "
                                 f"{lower[c.lower()]!r}")
            owners[c] = p
    return owners


def assemble(parties: dict[str, DataFrame], keys: list[str],
             normalise_nan: bool = True) -> PartyFrame:
    """Join the parties' unique rows on ``keys``; keys found in one party only are left out.

    Returns a :class:`PartyFrame` with the key once and every other column unchanged (NaN
    turned into NULL when ``normalise_nan``), columns in party order.
    """
    owners = check_names(parties, keys)
    out = None
    for df in parties.values():
        u = unique_rows(df, keys)
        out = u if out is None else out.join(u, keys, "inner")
    if normalise_nan:
        out = nan_to_null_all(out)
    return PartyFrame(out, list(keys), owners)


def with_ordinal(df: DataFrame, name: str = "ordinal") -> DataFrame:
    """Number rows 0.. in file order: by source file, then by row position inside it.

    Parquet carries each row's index within its file (``_metadata.row_index``); CSV has none,
    so rows are ordered by the split start and their order of reading within a split.
    Positions come from global running counts, never from a single-task window.
    """
    from colshare.functions.ordering import running_aggregate

    meta = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_seq"))
    ranked = running_aggregate(meta, ["_file", "_block", "_seq"])
    return ranked.select(F.col("position").alias(name), *df.columns)


def assemble_positional(parties: dict[str, DataFrame], ordinal: str = "ordinal") -> PartyFrame:
    """Pair the i-th row of every party, i counted across files in file order.

    Fails when the parties' row counts differ. The ordinal becomes the shared key, so every
    output carries it.
    """
    owners = check_names(parties, [])
    numbered = {p: with_ordinal(df, ordinal) for p, df in parties.items()}
    counts = {p: df.count() for p, df in parties.items()}
    if len(set(counts.values())) != 1:
        raise ValueError(f"parties have different row counts: {counts}")
    out = None
    for df in numbered.values():
        out = df if out is None else out.join(df, [ordinal], "inner")
    return PartyFrame(out, [ordinal], owners)
