"""Shared pieces of the jobs: party names, table loading and the matched member table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colshare.operators.assemble import assemble
from colshare.operators.frame import PartyFrame
from colshare.session import materialize, new_work_dir
from colshare.sources.tables import read_parties_back, read_table, table_path, write_parties

PARTY_A, PARTY_B, PARTY_C = "party_a", "party_b", "party_c"
TABLES = {PARTY_A: "party_a_features", PARTY_B: "party_b_features", PARTY_C: "party_c_features"}
MEMBER_KEY = "id"


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_table(spark, table_path(folder, table))


def load_party(spark: SparkSession, folder: str, party: str) -> DataFrame:
    return load(spark, folder, TABLES[party])


def matched_members(spark: SparkSession, folder: str) -> PartyFrame:
    """Parties A and B assembled on member id (unique rows per party, NaN as NULL)."""
    return assemble({PARTY_A: load_party(spark, folder, PARTY_A),
                     PARTY_B: load_party(spark, folder, PARTY_B)}, [MEMBER_KEY])


def matched_table(spark: SparkSession, folder: str, work: str) -> PartyFrame:
    """The matched member table written once under ``work`` and read back, for jobs that
    scan it several times (fit, then apply)."""
    frame = matched_members(spark, folder)
    return frame.with_df(materialize(frame.df, f"{work}/matched"))


def output_paths(work: str, frame: PartyFrame, step: str = "out") -> dict[str, str]:
    return {p: f"{work}/{step}/{p}" for p in frame.parties}


def write_and_reload(spark: SparkSession, frame: PartyFrame, work: str,
                     step: str = "out") -> PartyFrame:
    """Materialise ``frame`` once, write every party's own output from it, and return the
    table assembled back from those outputs (what the next job would read)."""
    fixed = frame.with_df(materialize(frame.df, f"{work}/{step}_table"))
    paths = write_parties(fixed, output_paths(work, fixed, step))
    back = read_parties_back(spark, paths, fixed.keys)
    return fixed.with_df(back.select(*fixed.df.columns))


def job_dir(spark: SparkSession, job: str) -> str:
    return new_work_dir(spark, job)
