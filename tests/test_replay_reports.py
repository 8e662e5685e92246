"""Replay reports against day-by-day SQL: what each day's kept changes met and did."""

from collections import Counter, defaultdict

import pytest

from conftest import _norm, assert_same_rows, duck, rows_of, snapshots_by_sql
from pyspark.sql import functions as F
from lakesync.plans import curated
from lakesync.plans import expected_sql as q
from lakesync.schemas import OP_FEED
from lakesync.session import new_work_dir


def op_days(tables: str) -> list[str]:
    con = duck(tables)
    days = con.execute(
        "SELECT DISTINCT printf('%04d-%02d-%02d', TRY_CAST(year AS INT), TRY_CAST(month AS INT), TRY_CAST(day AS INT)) "
        "FROM op_changes ORDER BY 1"
    ).fetchall()
    con.close()
    return [d[0] for d in days]


def per_day_matches(tables: str) -> list[tuple]:
    """(day_key, id, op, cdc_timestamp, target_rows, outcome) of every kept row of every day,
    matched against the table just before that day's merge."""
    from lakesync.plans.expected_sql import CURATED_TABLE, MERGE_OP_DAY_INTO

    days = op_days(tables)
    con = duck(tables)
    out = []
    con.execute(f"CREATE TABLE cur0 AS {CURATED_TABLE}")
    for i, day in enumerate(days):
        y, m, d = (int(x) for x in day.split("-"))
        match = q.MATCH_OP_DAY_INTO.replace("{target}", f"SELECT * FROM cur{i}").format(y=y, m=m, d=d)
        out += [(day,) + tuple(_norm(v) for v in r) for r in con.execute(match).fetchall()]
        merge = MERGE_OP_DAY_INTO.replace("{target}", f"SELECT * FROM cur{i}").format(y=y, m=m, d=d)
        con.execute(f"CREATE TABLE cur{i + 1} AS {merge}")
    con.close()
    return out


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_match_changes_day(spark, which, request):
    tables = request.getfixturevalue(which)
    assert_same_rows(curated.match_changes_day(spark, tables, "2022-09-01"), tables,
                     q.MATCH_OP_DAY.format(y=2022, m=9, d=1))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_outcome_counts_and_unmatched_deletes(spark, which, request):
    tables = request.getfixturevalue(which)
    matches = per_day_matches(tables)
    counts = defaultdict(lambda: [0, 0])
    for day, _, op, _, target_rows, outcome in matches:
        counts[(day, outcome, op)][0] += 1
        counts[(day, outcome, op)][1] += 1 if outcome == "inserted" else target_rows
    want = sorted((k + tuple(v) for k, v in counts.items()), key=repr)
    assert rows_of(curated.merge_outcome_counts(spark, tables)) == want
    deletes = sorted(((day, i, ts) for day, i, op, ts, n, _ in matches if op == "D" and i is not None and n == 0), key=repr)
    assert rows_of(curated.unmatched_deletes(spark, tables)) == deletes


def multiset_diff(a: list[tuple], b: list[tuple], a_label: str, b_label: str) -> list[tuple]:
    ca, cb = Counter(a), Counter(b)
    out = []
    for row in set(ca) | set(cb):
        d = ca[row] - cb[row]
        if d:
            out.append(row + (a_label if d > 0 else b_label, abs(d)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_replay_table_reports(spark, which, request):
    tables = request.getfixturevalue(which)
    final = snapshots_by_sql(tables, op_days(tables))[-1]
    per_id = defaultdict(list)
    for r in final:
        per_id[r[0]].append(r)
    want = sorted(((i, len(rs), len(set(rs))) for i, rs in per_id.items() if i is None or len(rs) >= 2), key=repr)
    assert rows_of(curated.curated_duplicate_ids(spark, tables)) == want

    con = duck(tables)
    collapsed_sql = q.MERGE_OP_DAY_INTO.replace("{target}", q.CURATED_TABLE)
    collapsed_sql = collapsed_sql.replace(
        "SELECT * FROM op_changes\n  WHERE TRY_CAST(year AS INT) = {y} AND TRY_CAST(month AS INT) = {m} AND TRY_CAST(day AS INT) = {d}",
        f"SELECT * EXCLUDE (day_key), NULL AS year, NULL AS month, NULL AS day FROM ({q.COMPACT_CHANGE_LOG})",
    )
    collapsed = sorted((tuple(_norm(v) for v in r) for r in con.execute(collapsed_sql).fetchall()), key=repr)
    con.close()
    assert rows_of(curated.collapse_vs_replay_differences(spark, tables)) == multiset_diff(
        final, collapsed, "replay", "collapsed")


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_double_apply_differences(spark, which, request):
    tables = request.getfixturevalue(which)
    once, twice = snapshots_by_sql(tables, ["2022-09-01", "2022-09-01"])[1:]
    assert rows_of(curated.double_apply_differences(spark, tables, "2022-09-01")) == multiset_diff(
        once, twice, "only_once", "only_twice")


def test_kept_ops_come_in_parts_that_do_not_grow(spark, monkeypatch):
    tables = new_work_dir(spark, "kept-ops")
    rows = spark.range(4000).selectExpr("if(id % 5 = 0, 7, id) AS id", "if(id % 3 = 0, 'D', 'U') AS op", "'2022' AS year", "'9' AS month",
                                        "CAST(1 + id % 4 AS string) AS day", "TIMESTAMP_NTZ'2022-09-05 00:00:00' AS cdc_timestamp")
    for field in OP_FEED:
        if field.name not in rows.columns:
            rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
    rows.write.parquet(f"{tables}/op_changes.parquet")
    monkeypatch.setattr(curated, "ROWS_PER_PART", 100)
    kept = curated._kept_ops(spark, tables)
    assert sorted(kept.columns) == ["cdc_timestamp", "day_key", "id", "op"]
    parts = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 3203 and max(parts) < 300
