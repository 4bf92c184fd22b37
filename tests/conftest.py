"""Shared fixtures: one local Spark session, the test-data folder, result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from colshare.session import build_session

    s = build_session("local[8]", 8, extra={"spark.ui.showConsoleProgress": "false"})
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def norm(v, digits: int = 6):
    """A hashable, rounding-tolerant form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows_of(records, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in records)


def rows_key(t):
    return tuple(float(f"{v:.4g}") if isinstance(v, float) else v for v in t)


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).fetchall()


def _close(x, y, rel: float = 1e-6) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return x == y


def assert_same_rows(got, want, digits: int = 6):
    """Rows equal as multisets, numbers within a relative 1e-6."""
    a, b = rows_of(got, digits), rows_of(want, digits)
    if a == b:
        return
    # Values rounded differently at the last digit: align sorted rows, compare with tolerance.
    ra = sorted((tuple(norm(x, 12) for x in r) for r in got), key=lambda t: tuple(map(str, rows_key(t))))
    rb = sorted((tuple(norm(x, 12) for x in r) for r in want), key=lambda t: tuple(map(str, rows_key(t))))
    if len(ra) == len(rb) and all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
                                  for x, y in zip(ra, rb)):
        return
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows; "
                             f"only in result: {only_a}; only in reference: {only_b}")
