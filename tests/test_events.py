"""Event reports and ticket alerts against SQL and against one-by-one folds of the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of, snapshots_by_sql, sql_rows
from lakesync.plans import events
from lakesync.plans import expected_sql as q
from lakesync.schemas import OP_FEED
from lakesync.session import materialize, new_work_dir
from lakesync.sources.tables import read_table
from lakesync.streaming import alerts
from lakesync.streaming.alerts import stream_ticket_alerts
from test_replay_reports import op_days


@pytest.fixture(params=["tiny", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_source_state(spark, tables):
    for instant in ("2022-09-20 12:00:00", "2022-09-03 00:00:00"):
        assert_same_rows(events.source_state_as_of(spark, tables, instant), tables, q.SOURCE_STATE.replace("{instant}", instant))


def test_unified_changes(spark, tables):
    assert_same_rows(events.unify_change_feeds(spark, tables), tables, q.UNIFIED_CHANGES)


def test_daily_inventory(spark, tables):
    days = op_days(tables)
    snapshots = []
    for rows in snapshots_by_sql(tables, days):
        sports = defaultdict(set)
        for r in rows:
            if r[0] is not None:
                sports[(r[1] or "").strip().lower() or None].add((r[0], r[7] == 1))
        snapshots.append(sports)
    want = []
    for day, before, after in zip(days, snapshots, snapshots[1:]):
        had, has = ({i for rows in s.values() for i, _ in rows} for s in (before, after))
        for sport in before.keys() | after.keys():
            was, now = ({i for i, _ in s.get(sport, ())} for s in (before, after))
            sold = {i for i, sold in after.get(sport, ()) if sold}
            want.append((day, sport, len(now), len(sold), len(now - had), len(was - has)))
    assert rows_of(events.daily_ticket_inventory(spark, tables)) == sorted(want, key=repr)


def one_by_one(tables):
    """Alerts from applying each event's changes in turn."""
    low = lambda row: tuple((v is not None, v if v is not None else 0) for v in row)
    listed, changes, found = {}, defaultdict(set), []
    for row in sql_rows(tables, "SELECT cdc_timestamp, * FROM event_dump WHERE id IS NOT NULL"):
        if row[3] not in listed or low(row) > low(listed[row[3]]):
            listed[row[3]] = row
    for row in sql_rows(tables, "SELECT cdc_timestamp, * EXCLUDE (year, month, day) FROM op_changes WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL"):
        changes[row[3]].add(row)
    for i, rows in changes.items():
        state = listed.get(i)
        since = state and state[0]
        for row in sorted(rows, key=low):
            if since is not None and row[0] < since:
                continue
            after = None if row[1] == "D" else row
            names = []
            if after and not state:
                names.append("New Ticket Listed")
            if state and not after:
                names.append("Ticket Cancelled")
            if after and after[10] == 1 and not (state and state[10] == 1):
                names.append("Ticket Sold Out")
            if state and after and None not in (state[8], after[8]) and state[8] != after[8]:
                names.append("Event Rescheduled")
            found += [(i, row[0], name, row[8]) for name in names]
            state = after
    return sorted(found, key=repr)


def test_alerts_hold_whatever_order_changes_arrive_in(spark, tables):
    want = one_by_one(tables)
    assert len({name for _, _, name, _ in want}) == 4
    assert rows_of(stream_ticket_alerts(spark, tables)) == want
    landing, state = new_work_dir(spark, "landing"), new_work_dir(spark, "alerts")
    feed = read_table(spark, tables, "op_changes").select(*OP_FEED.fieldNames())
    late, early = feed.randomSplit([0.3, 0.7], seed=5)
    early.coalesce(2).write.parquet(landing)
    stream_ticket_alerts(spark, tables, landing, "*.parquet", state, files_per_batch=1)
    late.coalesce(1).write.mode("append").parquet(landing)
    assert rows_of(stream_ticket_alerts(spark, tables, landing, "*.parquet", state, files_per_batch=1)) == want


def test_no_task_holds_all_changes_of_a_busy_event(spark, monkeypatch):
    monkeypatch.setattr(alerts, "ROWS_PER_PART", 50)
    rows = spark.range(400).selectExpr("7L AS id", "if(id % 2 = 0, 'U', 'D') AS op",
                                       "CAST(TIMESTAMP'2022-09-01 00:00:00' + make_interval(0, 0, 0, 0, CAST(id * 2 AS int)) AS timestamp_ntz) AS cdc_timestamp")
    for field in OP_FEED:
        if field.name not in rows.columns:
            rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
    rows = materialize(rows, "busy-event")
    found = alerts.find_alerts(rows.limit(0), rows, rows.select("id").distinct())
    parts = found.groupBy("alert", F.spark_partition_id().alias("part")).count().collect()
    assert sum(r["count"] for r in parts if r.alert == "New Ticket Listed") == 200 == sum(r["count"] for r in parts if r.alert == "Ticket Cancelled")
    assert max(r["count"] for r in parts) < 120
