"""Intersection and assembly jobs over the party tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshare.operators.assemble import assemble_positional, unique_rows
from colshare.operators.matching import common_keys, intersect, intersect_checked, precheck
from colshare.session import materialize
from colshare.operators.tokens import digest_keys, match_digests
from colshare.plans.common import (MEMBER_KEY, PARTY_A, PARTY_B, PARTY_C, job_dir, load_party,
                                   matched_members, matched_table)
from colshare.sources.tables import read_table, write_parties, write_table

ID_KEYS = {PARTY_A: [MEMBER_KEY], PARTY_B: [MEMBER_KEY]}
MONTH_KEYS = {PARTY_A: ["uid", "month"], PARTY_C: ["user_key", "month"]}
COUNT_SCHEMA = "party string, original_count bigint, intersection_count bigint, receiver_count bigint"


def validate_maps(keys: dict, inputs: dict, outputs: dict, receiver: str | None) -> None:
    """Key, input and output maps must name the same parties; the receiver is one of them."""
    if not keys or not inputs or not outputs:
        raise ValueError("key, input and output maps must be non-empty")
    if not (set(keys) == set(inputs) == set(outputs)):
        raise ValueError(f"key, input and output maps name different parties: "
                         f"{sorted(keys)}, {sorted(inputs)}, {sorted(outputs)}")
    if receiver is not None and receiver not in inputs:
        raise ValueError(f"receiver {receiver!r} is not one of the parties")


def run_intersection(spark: SparkSession, inputs: dict[str, str], outputs: dict[str, str],
                     keys: dict[str, list[str]], receiver: str | None = None,
                     broadcast_result: bool = False, sort: bool = False,
                     precheck_input: bool = False, schemas: dict | None = None) -> DataFrame:
    """The intersection task end to end: read inputs, match, write the receiving parties'
    outputs, and return the count report (party, original_count, intersection_count,
    receiver_count); a party that receives nothing has intersection_count -1."""
    validate_maps(keys, inputs, outputs, receiver)
    parties = {p: read_table(spark, inputs[p], (schemas or {}).get(p)) for p in inputs}
    run = intersect_checked if precheck_input else intersect
    res = run(parties, keys, receiver=receiver, broadcast_result=broadcast_result, sort=sort)
    written = {}
    for p in res.receivers:
        write_table(res.outputs[p], outputs[p])
        written[p] = spark.read.parquet(outputs[p]).count()
    originals = {p: df.count() for p, df in parties.items()}
    rows = [(p, originals[p], written.get(p, -1), written[res.receiver]) for p in parties]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def psi_job(spark: SparkSession, folder: str) -> DataFrame:
    """Intersect A and B on id, deliver party A's matched rows sorted by id, report counts."""
    from colshare.plans.common import TABLES
    from colshare.sources.tables import table_path

    work = job_dir(spark, "psi")
    inputs = {p: table_path(folder, TABLES[p]) for p in (PARTY_A, PARTY_B)}
    outputs = {p: f"{work}/{p}" for p in inputs}
    return run_intersection(spark, inputs, outputs, ID_KEYS, receiver=PARTY_A,
                            broadcast_result=False, sort=True)


def intersect_single_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of A and of B whose id both hold, tagged by party, with A's f0 and B's f6."""
    a, b = load_party(spark, folder, PARTY_A), load_party(spark, folder, PARTY_B)
    res = intersect({PARTY_A: a, PARTY_B: b}, ID_KEYS, broadcast_result=True)
    oa = res.outputs[PARTY_A].select(F.lit(PARTY_A).alias("party"), "id", "f0",
                                     F.lit(None).cast("double").alias("f6"))
    ob = res.outputs[PARTY_B].select(F.lit(PARTY_B).alias("party"), "id",
                                     F.lit(None).cast("double").alias("f0"), "f6")
    return oa.unionByName(ob)


def intersect_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of A and C whose (uid, month) / (user_key, month) pair both hold."""
    a, c = load_party(spark, folder, PARTY_A), load_party(spark, folder, PARTY_C)
    res = intersect({PARTY_A: a, PARTY_C: c}, MONTH_KEYS, broadcast_result=True)
    return res.outputs[PARTY_A].select(F.lit(PARTY_A).alias("party"),
                                       F.col("uid").alias("key_text"), "month").unionByName(
        res.outputs[PARTY_C].select(F.lit(PARTY_C).alias("party"),
                                    F.col("user_key").alias("key_text"), "month"))


def intersect_receiver(spark: SparkSession, folder: str) -> DataFrame:
    """Three deliveries of the A-B intersection: to party B only, to everyone with party B
    as receiver, and with no receiver (everyone, party A nominal)."""
    parties = {PARTY_A: load_party(spark, folder, PARTY_A), PARTY_B: load_party(spark, folder, PARTY_B)}
    work = job_dir(spark, "intersect_receiver")
    common = materialize(common_keys(parties, ID_KEYS), f"{work}/common")
    rows = []
    for run, receiver, bcast in ((1, PARTY_B, False), (2, PARTY_B, True), (3, None, False)):
        res = intersect(parties, ID_KEYS, receiver=receiver, broadcast_result=bcast, common=common)
        for p in parties:
            if p in res.receivers:
                path = f"{work}/run{run}/{p}"
                write_table(res.outputs[p], path)
                n = spark.read.parquet(path).count()
            else:
                n = -1
            rows.append((run, p, p in res.receivers, n, res.receiver))
    return spark.createDataFrame(
        rows, "run int, party string, receives boolean, rows bigint, receiver string")


def intersect_precheck(spark: SparkSession, folder: str) -> DataFrame:
    """Bad key values (NULL or repeated) of A's id, B's id and C's (user_key, month)."""
    parties = {PARTY_A: load_party(spark, folder, PARTY_A),
               PARTY_B: load_party(spark, folder, PARTY_B),
               PARTY_C: load_party(spark, folder, PARTY_C)}
    keys = {PARTY_A: [MEMBER_KEY], PARTY_B: [MEMBER_KEY], PARTY_C: ["user_key", "month"]}
    return precheck(parties, keys)


def intersect_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Common ids (after unique rows per party) in ascending order with their position,
    A's f0 and B's f6; each party's sorted output is written."""
    from colshare.functions.ordering import cumulative

    a = unique_rows(load_party(spark, folder, PARTY_A), [MEMBER_KEY])
    b = unique_rows(load_party(spark, folder, PARTY_B), [MEMBER_KEY])
    res = intersect({PARTY_A: a, PARTY_B: b}, ID_KEYS, broadcast_result=True, sort=True)
    work = job_dir(spark, "intersect_sorted")
    for p, out in res.outputs.items():
        write_table(out, f"{work}/{p}")
    sa = spark.read.parquet(f"{work}/{PARTY_A}").select("id", "f0")
    sb = spark.read.parquet(f"{work}/{PARTY_B}").select("id", "f6")
    ranked = cumulative(sa.join(sb, "id"), ["id"], [])
    return ranked.select(F.col("position").cast("bigint"), "id", "f0", "f6")


def vertical_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """The matched member table: A's and B's columns on one row per common id."""
    return matched_members(spark, folder).df


def party_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write the matched table back out as one output per party (key plus own columns) and
    report (party, column, rows) for every column written."""
    work = job_dir(spark, "party_split")
    frame = matched_table(spark, folder, work)
    paths = write_parties(frame, {p: f"{work}/{p}" for p in frame.parties})
    rows = []
    for p, path in paths.items():
        back = spark.read.parquet(path)
        n = back.count()
        rows += [(p, c, n) for c in back.columns]
    return spark.createDataFrame(rows, "party string, column string, rows bigint")


def intersect_tokenised(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """A and C each export keyed digests of their (uid|user_key, month) tuples; the digests
    alone are matched. Returns per party the matched rows and distinct matched digests.
    Without a ``secret`` that the parties agreed on, the run draws one of its own."""
    secret = secret or secrets.token_hex(32)
    work = job_dir(spark, "intersect_tokenised")
    a, c = load_party(spark, folder, PARTY_A), load_party(spark, folder, PARTY_C)
    paths = {}
    for p, df in ((PARTY_A, a), (PARTY_C, c)):
        paths[p] = f"{work}/{p}_digests"
        digest_keys(df, MONTH_KEYS[p], secret).write.parquet(paths[p])
    digests = {p: spark.read.parquet(path) for p, path in paths.items()}
    return match_digests(digests)


def three_party_counts(parties: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """(party, original_count, intersection_count, common_keys) of an N-party intersection."""
    spark = next(iter(parties.values())).sparkSession
    res = intersect(parties, keys, broadcast_result=True)
    common = res.common.count()
    rows = [(p, parties[p].count(), res.outputs[p].count(), common) for p in parties]
    return spark.createDataFrame(
        rows, "party string, original_count bigint, intersection_count bigint, common_keys bigint")


def positional_assembly(parties: dict[str, DataFrame]) -> DataFrame:
    """Row-by-row assembly of keyless party files, with the 0-based ordinal."""
    return assemble_positional(parties).df


