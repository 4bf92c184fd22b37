"""Record matching across parties: key-set intersection and input prechecks.

A party's output is every one of its own rows whose key tuple every party holds. The common
key set is built from each party's *distinct* keys (map-side partial aggregation collapses
a hot key to one row per task before the shuffle), so a repeated key in one party never
multiplies the rows of another. Each party's output is then a left-semi join of its rows
with the common set; AQE splits skewed probe partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_PREFIX = "_k"


def _validate(parties: dict[str, DataFrame], keys: dict[str, list[str]],
              receiver: str | None) -> None:
    if len(parties) < 2:
        raise ValueError("intersection needs at least two parties")
    if set(parties) != set(keys):
        raise ValueError(f"key map names {sorted(keys)}, inputs name {sorted(parties)}")
    widths = set()
    for p, ks in keys.items():
        if not isinstance(ks, (list, tuple)) or not ks:
            raise ValueError(f"keys of {p!r} must be a non-empty list")
        missing = [k for k in ks if k not in parties[p].columns]
        if missing:
            raise ValueError(f"party {p!r} lacks key column(s) {missing}")
        widths.add(len(ks))
    if len(widths) != 1:
        raise ValueError("every party must give the same number of key columns")
    if receiver is not None and receiver not in parties:
        raise ValueError(f"receiver {receiver!r} is not one of the parties {sorted(parties)}")


def key_projection(df: DataFrame, keys: list[str]) -> DataFrame:
    """The party's distinct non-NULL key tuples under common positional names."""
    cols = [F.col(k).alias(f"{KEY_PREFIX}{i}") for i, k in enumerate(keys)]
    proj = df.select(*cols)
    for i in range(len(keys)):
        proj = proj.where(F.col(f"{KEY_PREFIX}{i}").isNotNull())
    return proj.distinct()


def common_keys(parties: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """Key tuples present in every party, as columns ``_k0.._kn``; NULL keys never match."""
    names = list(parties)
    common = key_projection(parties[names[0]], keys[names[0]])
    for p in names[1:]:
        common = common.join(key_projection(parties[p], keys[p]),
                             [f"{KEY_PREFIX}{i}" for i in range(len(keys[p]))], "left_semi")
    return common


def matched_rows(df: DataFrame, party_keys: list[str], common: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key tuple is in ``common``; repeats kept, never multiplied."""
    cond = [df[k] == common[f"{KEY_PREFIX}{i}"] for i, k in enumerate(party_keys)]
    return df.join(common, cond, "left_semi")


@dataclass
class Intersection:
    """Result of an intersection: per-party outputs (only for receiving parties) and the
    common key set. ``receivers`` lists the parties that get an output."""

    outputs: dict[str, DataFrame]
    common: DataFrame
    receiver: str
    receivers: list[str]
    keys: dict[str, list[str]]


def intersect(parties: dict[str, DataFrame], keys: dict[str, list[str]],
              receiver: str | None = None, broadcast_result: bool = False,
              sort: bool = False, common: DataFrame | None = None) -> Intersection:
    """Intersect parties on their key columns.

    With no receiver every party receives its output and the first party is the nominal
    receiver; with ``broadcast_result`` every party receives as well. ``sort`` orders each
    output by its key columns ascending, so that sorted outputs line up row by row.
    ``common`` may pass a key set already computed by :func:`common_keys` (for example a
    materialised one reused by several deliveries).
    """
    _validate(parties, keys, receiver)
    names = list(parties)
    if receiver is None:
        receiver, broadcast_result = names[0], True
    receivers = names if broadcast_result else [receiver]
    if common is None:
        common = common_keys(parties, keys)
    outputs = {}
    for p in receivers:
        out = matched_rows(parties[p], list(keys[p]), common)
        outputs[p] = out.orderBy(*keys[p]) if sort else out
    return Intersection(outputs, common, receiver, receivers, {p: list(keys[p]) for p in names})


def bad_keys(df: DataFrame, party_keys: list[str]) -> DataFrame:
    """Key values that make an intersection input invalid: a NULL in any key column
    (reason ``null_key``) or a full key on more than one row (``duplicate_key``).

    Returns (key_text, reason, rows); key_text joins the key columns as text with '|' and
    NULL as empty text. Different keys may have the same text; each keeps its own row.
    """
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in party_keys])
    has_null = None
    for k in party_keys:
        cond = F.col(k).isNull()
        has_null = cond if has_null is None else (has_null | cond)
    per_key = df.groupBy(*party_keys).agg(F.count(F.lit(1)).alias("rows"))
    flagged = per_key.select(
        text.alias("key_text"),
        F.when(has_null, F.lit("null_key"))
         .when(F.col("rows") > 1, F.lit("duplicate_key")).alias("reason"),
        "rows")
    return flagged.where(F.col("reason").isNotNull())


def precheck(parties: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """All bad key values of every party as (party, key_text, reason, rows)."""
    out = None
    for p, df in parties.items():
        b = bad_keys(df, list(keys[p])).select(F.lit(p).alias("party"), "key_text", "reason", "rows")
        out = b if out is None else out.unionByName(b)
    return out


def intersect_checked(parties: dict[str, DataFrame], keys: dict[str, list[str]],
                      **kwargs) -> Intersection:
    """:func:`intersect` after refusing inputs with NULL or repeated keys."""
    bad = precheck(parties, keys)
    first = bad.limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(f"intersection refused: party {r['party']} has {r['reason']} "
                         f"{r['key_text']!r} on {r['rows']} rows")
    return intersect(parties, keys, **kwargs)
