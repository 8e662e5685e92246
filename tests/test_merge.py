"""One-day merges against a plain SQL statement of the same result."""

import pytest

from conftest import assert_same_rows
from lakesync.plans import curated
from lakesync.plans.expected_sql import COMPACT_CHANGE_LOG, CURATED_TABLE, MERGE_OP_DAY


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_load_full_dump_keeps_every_row(spark, which, request):
    tables = request.getfixturevalue(which)
    assert_same_rows(curated.load_full_dump(spark, tables), tables, CURATED_TABLE)


@pytest.mark.parametrize("which", ["tiny", "odd"])
@pytest.mark.parametrize("day", ["2022-09-01", "2022-09-05", "2022-09-18"])
def test_merge_op_day_matches_sql(spark, which, day, request):
    tables = request.getfixturevalue(which)
    y, m, d = (int(x) for x in day.split("-"))
    assert_same_rows(curated.merge_op_day(spark, tables, day), tables, MERGE_OP_DAY.format(y=y, m=m, d=d))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_compact_change_log_matches_sql(spark, which, request):
    tables = request.getfixturevalue(which)
    assert_same_rows(curated.compact_change_log(spark, tables), tables, COMPACT_CHANGE_LOG)


def brute_force_replay(tables: str) -> list[tuple]:
    """Merge every op-feed day in ascending order, one statement per day, in DuckDB."""
    from conftest import _norm, duck
    from lakesync.plans.expected_sql import MERGE_OP_DAY_INTO

    con = duck(tables)
    days = con.execute(
        "SELECT DISTINCT TRY_CAST(year AS INT), TRY_CAST(month AS INT), TRY_CAST(day AS INT) FROM op_changes ORDER BY 1, 2, 3"
    ).fetchall()
    con.execute(f"CREATE TABLE cur0 AS {CURATED_TABLE}")
    for i, (y, m, d) in enumerate(days):
        sql = MERGE_OP_DAY_INTO.replace("{target}", f"SELECT * FROM cur{i}").format(y=y, m=m, d=d)
        con.execute(f"CREATE TABLE cur{i + 1} AS {sql}")
    rows = con.execute(f"SELECT * FROM cur{len(days)}").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_replay_equals_day_by_day_merges(spark, which, request):
    from conftest import rows_of

    tables = request.getfixturevalue(which)
    want = brute_force_replay(tables)
    assert rows_of(curated.replay_op_feed(spark, tables)) == want
    assert rows_of(curated.final_curated(spark, tables)) == want


def brute_force_envelope_replay(tables: str) -> list[tuple]:
    """Merge every zero-padded envelope day in ascending order, one statement per day."""
    from conftest import _norm, duck
    from lakesync.plans.expected_sql import CURATED_TABLE, MERGE_ENVELOPE_DAY_INTO

    con = duck(tables)
    days = con.execute(
        "SELECT DISTINCT year, month, day FROM envelope_changes WHERE regexp_matches(year, '^\\d{4}$') "
        "AND regexp_matches(month, '^\\d{2}$') AND regexp_matches(day, '^\\d{2}$') ORDER BY 1, 2, 3"
    ).fetchall()
    con.execute(f"CREATE TABLE cur0 AS {CURATED_TABLE}")
    for i, (y, m, d) in enumerate(days):
        sql = MERGE_ENVELOPE_DAY_INTO.replace("{target}", f"SELECT * FROM cur{i}")
        sql = sql.replace("{y}", y).replace("{m}", m).replace("{d}", d)
        con.execute(f"CREATE TABLE cur{i + 1} AS {sql}")
    rows = con.execute(f"SELECT * FROM cur{len(days)}").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_envelope_replay_equals_day_by_day_merges(spark, which, request):
    from conftest import rows_of

    tables = request.getfixturevalue(which)
    assert rows_of(curated.replay_envelope_feed(spark, tables)) == brute_force_envelope_replay(tables)


def brute_force_merge(target: list[tuple], source: list[tuple]) -> list[tuple]:
    """Delete on 'D', else update v, for every matching pair; insert unmatched non-'D' rows."""
    out = []
    for tid, tv in target:
        matches = [s for s in source if tid is not None and s[0] == tid]
        if not matches:
            out.append((tid, tv))
        out.extend((tid, sv) for _, sv, op in matches if op != "D")
    target_ids = {tid for tid, _ in target if tid is not None}
    out.extend((sid, sv) for sid, sv, op in source if op != "D" and (sid is None or sid not in target_ids))
    return sorted(out, key=repr)


def test_days_merged_after_a_restored_snapshot_can_be_merged_again(spark):
    from lakesync.session import new_work_dir
    from lakesync.sources.snapshots import SnapshotStore

    store = SnapshotStore(spark, new_work_dir(spark, "restored"))
    row = spark.createDataFrame([(1,)], "id int")
    store.commit(row, "load")
    first = store.commit(row, "merge", "2022-09-01")
    store.commit(row, "merge", "2022-09-02")
    assert store.logged_days() == {"2022-09-01", "2022-09-02"}
    store.commit(store.read(first), "restore", restored=first)
    assert store.logged_days() == {"2022-09-01"}
