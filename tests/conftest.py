"""Shared fixtures: one local Spark session and DuckDB access to the test tables.

The folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from strata.session import build_session, ensure_checkpoint_dir

    session = build_session(shuffle_partitions=8, app_name="strata-tests")
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="strata-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_rows(sql: str, root: str) -> list[tuple]:
    """Run DuckDB SQL with every Parquet table under ``root`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def assert_same_rows(df, expected: list[tuple], columns=None):
    """Compare a Spark DataFrame with expected rows as bags, floats to 6 decimals."""
    got = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    g, e = normalise(got), normalise(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
