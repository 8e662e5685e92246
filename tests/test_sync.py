"""Incremental syncs: the sync plan against SQL, a rerun that finds nothing to do, and the
merge of new days against day-by-day SQL merges."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of, snapshots_by_sql
from lakesync.plans import expected_sql as q
from lakesync.plans import curated, runs
from lakesync.session import new_work_dir
from lakesync.sources.catalog import PartitionCatalog
from lakesync.sources.snapshots import SnapshotStore
from lakesync.streaming import sync


def test_sync_plan_then_rerun_does_nothing(spark, tiny):
    root = tempfile.mkdtemp(prefix="sync-")
    assert_same_rows(runs.sync_plan(spark, tiny, root), tiny, q.SYNC_ACTIONS)
    assert runs.sync_plan(spark, tiny, root).count() == 0


def test_sync_new_days(spark, tiny):
    at = "2022-09-15 00:00:00"
    con = duck(tiny)
    listed = con.execute(
        "SELECT body FROM manifest_versions WHERE body IS NOT NULL AND last_modified <= ? "
        "ORDER BY last_modified DESC, version_id DESC LIMIT 1", [dt.datetime.fromisoformat(at)]
    ).fetchone()
    listed_days = set(con.execute("SELECT unnest(CAST(json_extract(?, '$.Partitions') AS VARCHAR[]))",
                                  [listed[0]]).fetchall()) if listed else set()
    feed = {r[0] for r in con.execute(q.FEED_DAYS_IN_LISTING).fetchall()}
    op_days = {r[0] for r in con.execute(
        "SELECT DISTINCT printf('%04d-%02d-%02d', TRY_CAST(year AS INT), TRY_CAST(month AS INT), TRY_CAST(day AS INT)) "
        "FROM op_changes").fetchall()}
    con.close()
    new = sorted((feed - {d[0] for d in listed_days}) & op_days)
    assert new
    want = snapshots_by_sql(tiny, new)[-1]
    assert rows_of(runs.sync_new_days(spark, tiny, at)) == want


def test_sync_plan_leaves_every_feed_day_merged(spark, tiny):
    root = tempfile.mkdtemp(prefix="sync-")
    merged = {r.day_key for r in runs.sync_plan(spark, tiny, root).collect() if r.action == "merge"}
    store = SnapshotStore(spark, f"{root}/curated")
    order = [c.day_key for c in store.commits()][1:]
    assert merged and merged <= set(order)
    assert rows_of(store.read()) == snapshots_by_sql(tiny, order)[-1]


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_a_first_sync_works_out_the_kept_changes_once(spark, which, request, monkeypatch):
    tables, reads, whole = request.getfixturevalue(which), [], curated.op_changes_by_day

    def noting(feed):
        reads.append(feed)
        return whole(feed)

    for module in (curated, runs):
        monkeypatch.setattr(module, "op_changes_by_day", noting, raising=False)
    root = new_work_dir(spark, "sync")
    days = [r.day_key for r in runs.sync_plan(spark, tables, root).collect() if r.action == "merge"]
    assert days and len(reads) == 1
    apart = curated.run_history(spark, tables, new_work_dir(spark, "apart"))
    assert rows_of(SnapshotStore(spark, f"{root}/curated").read()) == rows_of(curated.merge_op_days(spark, tables, apart, days))


@pytest.mark.parametrize("stopped_at", [None, "register_days", "unregister_days", "merge"])
def test_sync_stream_survives_a_stop_and_days_that_come_late(spark, tiny, monkeypatch, stopped_at):
    con = duck(tiny)
    feed = {r[0] for r in con.execute(q.FEED_DAYS_IN_LISTING).fetchall()}
    changed = {r[0] for r in con.execute(
        "SELECT DISTINCT printf('%04d-%02d-%02d', TRY_CAST(year AS INT), TRY_CAST(month AS INT), TRY_CAST(day AS INT)) FROM op_changes").fetchall()}
    con.close()
    root, landing = new_work_dir(spark, "sync-stream"), new_work_dir(spark, "listing")
    listing = spark.read.parquet(f"{tiny}/object_listing.parquet")
    early = F.col("key").rlike("month=0?9/day=0?[1-9]/")

    # The later days come first; the job stops between two steps and is started again.
    listing.where(~early).write.mode("append").parquet(landing)
    if stopped_at:
        def stop(*_):
            raise OSError("made-up stop")

        target = (sync, "merge_days_in_place") if stopped_at == "merge" else (PartitionCatalog, stopped_at)
        monkeypatch.setattr(*target, stop)
        with pytest.raises(OSError, match="made-up"):
            sync.stream_sync_days(spark, tiny, landing, None, root)
        monkeypatch.undo()
    sync.stream_sync_days(spark, tiny, landing, None, root)
    listing.where(early).write.mode("append").parquet(landing)
    found = rows_of(sync.stream_sync_days(spark, tiny, landing, None, root, files_per_batch=1))

    assert found == snapshots_by_sql(tiny, sorted(feed & changed))[-1]
    catalog = PartitionCatalog(spark, f"{root}/catalog", spark.read.parquet(f"{tiny}/catalog_partitions.parquet"))
    assert catalog.feed_days() == feed
    newest = spark.read.parquet(f"{root}/manifest/versions").orderBy(F.desc("last_modified")).first()
    assert set(json.loads(newest.body)["Partitions"]) == feed
    versions = spark.read.parquet(f"{root}/manifest/versions").count()
    assert rows_of(sync.stream_sync_days(spark, tiny, landing, None, root)) == found
    assert spark.read.parquet(f"{root}/manifest/versions").count() == versions
