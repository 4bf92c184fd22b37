"""Keyed digests of key tuples, for matching without exchanging raw keys.

Each party turns its key tuple into ``sha2(secret, length-prefixed values)`` in its own job
and shares only the digests. Every value is written as its UTF-8 byte length, a colon and
the value, so no two different tuples give the same digest input. Rows with a NULL key
column get no digest and never match.

This is pseudonymisation, not a private protocol: anyone holding the secret can test
guessed keys, and a secret given as a literal appears in query plans and event logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGEST = "digest"


def encoded_tuple(keys: list[str]):
    parts = []
    for k in keys:
        v = F.col(k).cast("string")
        parts += [F.octet_length(v).cast("string"), F.lit(":"), v]
    return F.concat(*parts)


def digest_keys(df: DataFrame, keys: list[str], secret: str,
                keep: list[str] | None = None) -> DataFrame:
    """One row per input row with a complete key: its digest (hex SHA-256) and the
    optional ``keep`` columns as the party's own row references."""
    complete = df
    for k in keys:
        complete = complete.where(F.col(k).isNotNull())
    prefix = F.lit(f"{len(secret.encode('utf-8'))}:{secret}")
    return complete.select(F.sha2(F.concat(prefix, encoded_tuple(keys)), 256).alias(DIGEST),
                           *(keep or []))


def match_digests(digests: dict[str, DataFrame]) -> DataFrame:
    """Per party: matched_rows (its digest rows whose digest every other party has) and
    matched_keys (distinct matched digests)."""
    names = list(digests)
    common = digests[names[0]].select(DIGEST).distinct()
    for p in names[1:]:
        common = common.join(digests[p].select(DIGEST).distinct(), DIGEST, "left_semi")
    out = None
    for p in names:
        m = digests[p].join(common, DIGEST, "left_semi").agg(
            F.count(F.lit(1)).alias("matched_rows"),
            F.count_distinct(DIGEST).alias("matched_keys"))
        m = m.select(F.lit(p).alias("party"), "matched_rows", "matched_keys")
        out = m if out is None else out.unionByName(m)
    return out
