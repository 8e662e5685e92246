"""The table store: small commits, writers at the same time, rewrites, expiry, and the lasting view."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of, snapshots_by_sql
from lakesync.plans import curated
from lakesync.plans import expected_sql as q
from lakesync.session import new_work_dir
from lakesync.sources.snapshots import CommitConflict, SnapshotStore

DAYS = ["2022-09-01", "2022-09-02", "2022-09-03"]


def stored_bytes(root: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(f"{root}/data") for f in files)


@pytest.fixture(scope="module")
def merged(spark, tiny):
    """A store with the load and three merged days, and each snapshot's rows by SQL."""
    root = new_work_dir(spark, "merged")
    for day in DAYS:
        curated.merge_op_day(spark, tiny, day, root)
    return SnapshotStore(spark, root), snapshots_by_sql(tiny, DAYS)


def test_every_snapshot_reads_as_merged(merged):
    store, expected = merged
    assert [rows_of(store.read(i)) for i in range(4)] == expected


def test_a_merge_writes_its_keys_only(spark):
    root = new_work_dir(spark, "large")
    store = SnapshotStore(spark, root)
    table = spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("name"))
    store.commit(table, "load")
    loaded = stored_bytes(root)
    store.commit_changes(table.where("id < 10").withColumn("name", F.lit("new")), table.where("id < 20").select("id"), "merge", "d")
    assert stored_bytes(root) - loaded < loaded / 50
    assert store.read().count() == 199_990 and store.read(0).count() == 200_000
    assert store.read().where("name = 'new'").count() == 10


def test_of_two_commits_at_once_one_is_refused(spark):
    root = new_work_dir(spark, "writers")
    one = SnapshotStore(spark, root)
    one.commit(spark.range(3).select("id"), "load")
    other = SnapshotStore(spark, root)
    assert other.read().count() == 3
    one.commit(spark.range(4).select("id"), "merge", "a")
    with pytest.raises(CommitConflict):
        other.commit(spark.range(5).select("id"), "merge", "b")
    other.refresh()
    assert other.read().count() == 4 and other.logged_days() == {"a"}
    assert len(os.listdir(f"{root}/data")) == 2


def test_merges_from_two_jobs_are_both_kept(spark, tiny, merged):
    root = new_work_dir(spark, "two-jobs")
    curated.load_full_dump(spark, tiny, root)
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda day: curated.merge_op_day(spark, tiny, day, root), DAYS[:2]))
    store = SnapshotStore(spark, root)
    assert store.logged_days() == set(DAYS[:2]) and len(store.commits()) == 3
    order = [c.day_key for c in store.commits()][1:]
    assert rows_of(store.read()) == snapshots_by_sql(tiny, order)[-1]


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_concurrent_days_equal_the_replay(spark, which, request):
    tables, root = request.getfixturevalue(which), new_work_dir(spark, "concurrent")
    found = rows_of(curated.merge_concurrent_days(spark, tables, root))
    assert found == rows_of(curated.final_curated(spark, tables))
    days = [c.day_key for c in SnapshotStore(spark, root).commits()][1:]
    assert days == sorted(days) and len(days) == len(set(days)) > 1


def test_concurrent_days_are_laid_over_the_table_once(spark, tiny):
    root = new_work_dir(spark, "concurrent")
    curated.merge_concurrent_days(spark, tiny, root, at_once=2)
    store = SnapshotStore(spark, root)
    commits = store.commits()
    assert len(commits) > 3 and len(store.folders_of(commits[-1].snapshot)[1]) == 2


def test_a_failed_merge_is_reported(spark, tiny, monkeypatch):
    whole = curated.op_day_source

    def failing(feed, day):
        if day == DAYS[1]:
            raise OSError("made-up failure")
        return whole(feed, day)

    monkeypatch.setattr(curated, "op_day_source", failing)
    root = new_work_dir(spark, "failing")
    with pytest.raises(OSError, match="made-up"):
        curated.merge_concurrent_days(spark, tiny, root)
    assert SnapshotStore(spark, root).logged_days() == {DAYS[0]}
    monkeypatch.undo()
    assert rows_of(curated.merge_concurrent_days(spark, tiny, root)) == rows_of(curated.final_curated(spark, tiny))


def test_rewrites_and_expiry_keep_what_readers_see(spark, tiny):
    root = new_work_dir(spark, "rewritten")
    for day in DAYS[:2]:
        curated.merge_op_day(spark, tiny, day, root)
    store = SnapshotStore(spark, root)
    store.commit(store.read().where("location_id % 2 = 0 OR id IS NULL"), "delete")
    before = [rows_of(store.read(i)) for i in range(4)]
    files = len(store.folders_of(2)[1])
    store.rewrite()
    assert [rows_of(store.read(i)) for i in range(4)] == before and len(store.folders_of(2)[1]) == 1 < files
    curated.merge_op_day(spark, tiny, DAYS[2], root)
    store.refresh()
    after = [rows_of(store.read(i)) for i in (3, 4)]
    assert after[0] == before[3]
    size = stored_bytes(root)
    assert store.rewrite(keep=2) == [0, 1, 2] and store.remove_unused() == []
    assert stored_bytes(root) < size / 2
    assert [rows_of(store.read(i)) for i in (3, 4)] == after
    with pytest.raises(ValueError, match="expired"):
        store.read(2)


def test_the_view_follows_the_table(spark, tiny):
    root = new_work_dir(spark, "viewed")
    curated.load_full_dump(spark, tiny, root)
    view = curated.view_previous_state(spark, tiny, 0, "2100-01-01 00:00:00", root)

    def seen(session):
        return sorted(r.id or 0 for r in session.table(curated.PREVIOUS_STATE_VIEW).select("id").collect())

    def stored():
        return sorted(r.id or 0 for r in SnapshotStore(spark, root).read().select("id").collect())

    assert view.columns == curated.CURATED_COLUMNS and seen(spark) == stored()
    for day in DAYS[:2]:
        curated.merge_op_day(spark, tiny, day, root)
    assert seen(spark.newSession()) == stored()
    store = SnapshotStore(spark, root)
    store.commit(store.read(0), "restore", restored=0)
    assert seen(spark) == stored() == sorted(r.id or 0 for r in store.read(0).select("id").collect())
    curated.merge_op_day(spark, tiny, DAYS[2], root)
    SnapshotStore(spark, root).rewrite(2)
    assert seen(spark) == stored()


def test_compaction_changes_no_rows(spark, tiny):
    root = new_work_dir(spark, "compacted")
    expected = rows_of(curated.final_curated(spark, tiny))
    for _ in range(2):
        assert rows_of(curated.compact_curated_table(spark, tiny, root)) == expected


def test_table_from_text_equals_merging_day_by_day(spark, tiny):
    con = duck(tiny)
    con.execute(f"CREATE TABLE cur AS {q.CURATED_FROM_LINES}")
    con.execute(f"CREATE TABLE text_changes AS {q.PARSED_LINES}")
    con.execute("CREATE OR REPLACE VIEW op_changes AS SELECT op, cdc_timestamp, id, sport_type_name, home_team_id, away_team_id, location_id, "
                "start_date_time, start_date, sold_out, partition_date[1:4] AS year, partition_date[6:7] AS month, partition_date[9:10] AS day FROM text_changes")
    for (day,) in con.execute("SELECT DISTINCT partition_date FROM text_changes ORDER BY 1").fetchall():
        d = dt.date.fromisoformat(day)
        merge = q.MERGE_OP_DAY_INTO.replace("{target}", "SELECT * FROM cur").format(y=d.year, m=d.month, d=d.day)
        con.execute(f"CREATE OR REPLACE TABLE next AS {merge}")
        con.execute("CREATE OR REPLACE TABLE cur AS SELECT * FROM next")
    expected = sorted(con.execute("SELECT * FROM cur").fetchall(), key=repr)
    con.close()
    assert rows_of(curated.build_curated_from_text(spark, tiny)) == expected


def test_dump_lines_are_parsed_once(spark, monkeypatch):
    # Made-up dump: an unreadable number, a repeated line, an empty id, and lines of too few and too many fields.
    good = "I,2022-09-01 10:00:00,{},golf,3,4,5,2022-10-01 20:00:00,2022-10-01,0"
    lines = [good.format(1), good.format("x"), good.format(2), good.format(2) + "\r", good.format(""), "", "I,7", good.format(3) + ",0"]
    tables, root = new_work_dir(spark, "made-up"), new_work_dir(spark, "from-lines")
    spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string").write.parquet(
        f"{tables}/dump_lines.parquet")
    plans, whole = [], SnapshotStore.commit

    def noting(store, rows, *rest):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return whole(store, rows, *rest)

    monkeypatch.setattr(SnapshotStore, "commit", noting)
    found = curated.load_full_dump_csv(spark, tables, root)
    assert sorted(r.id or 0 for r in found.collect()) == [0, 0, 1, 2, 2]
    assert {r.sport_type_name for r in found.collect()} == {"golf"}
    assert sorted(r.line_no for r in spark.read.parquet(f"{root}/rejected-lines").collect()) == [6, 7]
    assert len(plans) == 1 and "regexp_replace" not in plans[0]
