"""Shared fixtures: a local Spark session and the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "event_dump", "op_changes", "envelope_changes", "change_lines", "dump_lines", "object_listing",
    "catalog_partitions", "manifest_versions", "merge_runs",
]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lakesync-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakesync-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duck(tables_dir)
    try:
        return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    finally:
        con.close()


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    got = rows_of(df)
    want = sql_rows(tables_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want


def run_history_days(tables_dir: str) -> tuple[object, list[tuple[object, str]]]:
    """Load time and (commit time, day) of each merge in commit order, from the run history."""
    con = duck(tables_dir)
    try:
        load = con.execute(
            "SELECT finished_at FROM merge_runs WHERE kind = 'full_load' AND finished_at IS NOT NULL "
            "ORDER BY (state = 'SUCCEEDED') DESC, finished_at DESC LIMIT 1"
        ).fetchone()[0]
        merges = con.execute(
            "SELECT min(finished_at) AS c, day_key FROM merge_runs WHERE kind = 'merge' AND state = 'SUCCEEDED' "
            "AND day_key IS NOT NULL GROUP BY day_key HAVING min(finished_at) IS NOT NULL ORDER BY c, day_key"
        ).fetchall()
    finally:
        con.close()
    return load, [(c, d) for c, d in merges]


def snapshots_by_sql(tables_dir: str, days: list[str]) -> list[list[tuple]]:
    """The curated table after 0, 1, ... len(days) op-feed day merges in the given order,
    one SQL statement per merge."""
    from lakesync.plans.expected_sql import CURATED_TABLE, MERGE_OP_DAY_INTO

    con = duck(tables_dir)
    try:
        con.execute(f"CREATE TABLE cur0 AS {CURATED_TABLE}")
        for i, day in enumerate(days):
            y, m, d = (int(x) for x in day.split("-"))
            sql = MERGE_OP_DAY_INTO.replace("{target}", f"SELECT * FROM cur{i}").format(y=y, m=m, d=d)
            con.execute(f"CREATE TABLE cur{i + 1} AS {sql}")
        return [
            sorted((tuple(_norm(v) for v in r) for r in con.execute(f"SELECT * FROM cur{i}").fetchall()), key=repr)
            for i in range(len(days) + 1)
        ]
    finally:
        con.close()
