"""Streams over files landing in two waves, with a restart between them and a late file for
a day already merged; the final results must equal the batch jobs over all rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of
from lakesync.functions.expressions import day_key_from_parts
from lakesync.operators.replay import op_feed_conditions
from lakesync.plans import curated
from lakesync.plans import expected_sql as q
from lakesync.schemas import OP_FEED
from lakesync.streaming import jobs

FIRST_WAVE_LAST_DAY = "2022-09-10"
LATE_DAY = "2022-09-03"


def land_in_waves(tables: str, table: str, day_expr: str, late_rows: str) -> tuple[str, list[list[str]]]:
    """Write ``table`` as three files in a new landing folder: days up to the first wave's
    last day (less the late rows), the later days, and the late rows of an early day.
    Returns the folder and the file names of each wave."""
    folder = tempfile.mkdtemp(prefix="landing-")
    staging = tempfile.mkdtemp(prefix="staging-")
    con = duck(tables)
    con.execute(f"CREATE TABLE t AS SELECT *, {day_expr} AS _day, {late_rows} AS _late FROM {table}")
    cols = ", ".join(r[0] for r in con.execute(f"DESCRIBE {table}").fetchall())
    parts = {
        "a.parquet": f"_day <= '{FIRST_WAVE_LAST_DAY}' AND NOT _late",
        "b.parquet": f"_day > '{FIRST_WAVE_LAST_DAY}' AND NOT _late",
        "c.parquet": "_late",
    }
    for name, cond in parts.items():
        con.execute(f"COPY (SELECT {cols} FROM t WHERE {cond}) TO '{staging}/{name}' (FORMAT PARQUET)")
    con.close()
    return folder, staging


def move_in(staging: str, folder: str, names: list[str]) -> None:
    for n in names:
        os.replace(os.path.join(staging, n), os.path.join(folder, n))


OP_DAY = "printf('%04d-%02d-%02d', TRY_CAST(year AS INT), TRY_CAST(month AS INT), TRY_CAST(day AS INT))"
OP_LATE = (f"COALESCE({OP_DAY} = '{LATE_DAY}' AND (cdc_timestamp IS NULL OR hour(cdc_timestamp) >= 12), false)")


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_stream_apply_op_changes_equals_replay(spark, which, request):
    tables = request.getfixturevalue(which)
    folder, staging = land_in_waves(tables, "op_changes", OP_DAY, OP_LATE)
    root = tempfile.mkdtemp(prefix="stream-state-")
    move_in(staging, folder, ["a.parquet"])
    jobs.stream_apply_op_changes(spark, tables, folder, "*.parquet", root).count()
    move_in(staging, folder, ["b.parquet", "c.parquet"])
    got = jobs.stream_apply_op_changes(spark, tables, folder, "*.parquet", root, files_per_batch=1)
    assert rows_of(got) == rows_of(curated.final_curated(spark, tables))


def test_a_batch_picks_the_newest_changes_once(spark, tiny):
    picked = spark.sparkContext.accumulator(0)

    def count(_):
        picked.add(1)
        return True

    counted = F.udf(count, "boolean").asNondeterministic()
    root = tempfile.mkdtemp(prefix="stream-state-")
    job = jobs.StreamingMerge(spark, tiny, root, lambda feed: curated.op_changes_by_day(feed).where(counted("id")),
                              day_key_from_parts("year", "month", "day"), op_feed_conditions(), OP_FEED)
    job.run(tiny, "op_changes.parquet", 10).count()
    assert picked.value == curated.op_changes_by_day(spark.read.parquet(f"{tiny}/op_changes.parquet")).count()


def test_stream_apply_envelope_changes_equals_replay(spark, tiny):
    day = "CASE WHEN regexp_matches(month, '^\\d{2}$') AND regexp_matches(day, '^\\d{2}$') " \
          "THEN year || '-' || month || '-' || day ELSE '9999-99-99' END"
    late = f"COALESCE({day} = '{LATE_DAY}' AND COALESCE(sport_type_name, '') < 'm', false)"
    folder, staging = land_in_waves(tiny, "envelope_changes", day, late)
    root = tempfile.mkdtemp(prefix="stream-state-")
    move_in(staging, folder, ["a.parquet"])
    jobs.stream_apply_envelope_changes(spark, tiny, folder, "*.parquet", root).count()
    move_in(staging, folder, ["b.parquet", "c.parquet"])
    got = jobs.stream_apply_envelope_changes(spark, tiny, folder, "*.parquet", root, files_per_batch=1)
    assert rows_of(got) == rows_of(curated.replay_envelope_feed(spark, tiny))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_stream_latest_change_per_key_equals_compaction(spark, which, request):
    tables = request.getfixturevalue(which)
    folder, staging = land_in_waves(tables, "op_changes", OP_DAY, OP_LATE)
    root = tempfile.mkdtemp(prefix="stream-state-")
    move_in(staging, folder, ["b.parquet"])
    jobs.stream_latest_change_per_key(spark, tables, folder, "*.parquet", root).count()
    move_in(staging, folder, ["a.parquet", "c.parquet"])
    got = jobs.stream_latest_change_per_key(spark, tables, folder, "*.parquet", root, files_per_batch=1)
    assert_same_rows(got, tables, q.COMPACT_CHANGE_LOG)


def test_stream_change_counts_equal_batch_counts(spark, odd):
    folder, staging = land_in_waves(odd, "op_changes", OP_DAY, OP_LATE)
    root = tempfile.mkdtemp(prefix="stream-state-")
    move_in(staging, folder, ["a.parquet", "c.parquet"])
    jobs.stream_change_counts(spark, odd, folder, "*.parquet", root).count()
    move_in(staging, folder, ["b.parquet"])
    got = jobs.stream_change_counts(spark, odd, folder, "*.parquet", root, files_per_batch=1)
    sql = f"""SELECT {OP_DAY} AS day_key, op, count(*), count(DISTINCT id), max(cdc_timestamp)
              FROM op_changes GROUP BY 1, 2"""
    assert_same_rows(got, odd, sql)


def test_stream_quarantine_equals_batch_quarantine(spark, odd):
    day = "partition_date"
    late = f"partition_date = '{LATE_DAY}' AND line_no > 20"
    folder, staging = land_in_waves(odd, "change_lines", day, late)
    root = tempfile.mkdtemp(prefix="stream-state-")
    move_in(staging, folder, ["a.parquet"])
    jobs.stream_quarantine_bad_lines(spark, odd, folder, "*.parquet", root).count()
    move_in(staging, folder, ["b.parquet", "c.parquet"])
    got = jobs.stream_quarantine_bad_lines(spark, odd, folder, "*.parquet", root, files_per_batch=1)
    assert_same_rows(got, odd, q.REJECTED_LINES)
    assert_same_rows(jobs.stream_parsed_lines(spark, root), odd, q.PARSED_LINES)


def test_stream_new_feed_files_equals_discovery(spark, tiny):
    day = "'x'"
    late = "size > 50000"
    folder, staging = land_in_waves(tiny, "object_listing", day, late)
    root = tempfile.mkdtemp(prefix="stream-state-")
    move_in(staging, folder, ["a.parquet"])
    jobs.stream_new_feed_files(spark, tiny, folder, "*.parquet", root).count()
    move_in(staging, folder, ["b.parquet", "c.parquet"])
    got = jobs.stream_new_feed_files(spark, tiny, folder, "*.parquet", root)
    sql = q.FEED_DAYS_IN_LISTING.replace("count(*) AS files, sum(size) AS bytes",
                                         "count(*) AS files, sum(size) AS bytes, min(last_modified), max(last_modified)")
    sql = sql.replace("SELECT key, size,", "SELECT key, size, last_modified,")
    assert_same_rows(got, tiny, sql)


@pytest.mark.parametrize("days", [(), ("year", "month", "day")])
def test_streams_read_tables_stored_as_folders(spark, tiny, days):
    """A table of part files, also in folders by day, streams like the single file."""
    from lakesync.plans.curated import compact_change_log

    root = tempfile.mkdtemp(prefix="folders-")
    feed = spark.read.parquet(f"{tiny}/op_changes.parquet")
    feed.repartition(5).write.partitionBy(*days).parquet(f"{root}/op_changes.parquet")
    assert rows_of(jobs.stream_latest_change_per_key(spark, root)) == rows_of(compact_change_log(spark, tiny))
