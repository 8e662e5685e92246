"""Jobs on the curated ticket-event table: load, merge, replay and time travel.

The curated table starts as the full-load dump and then takes one merge per change day.
Each job works on a ``SnapshotStore`` under the shared folder: the load is snapshot 0,
every merge commits the rows of the keys it changed as a new snapshot with a load-log entry,
and reads as of an instant go through the log.  Multi-day jobs (replays and the run history)
do not merge once per day: they fold all days per key in one plan (``operators.replay``) and
commit the resulting history at once, with one log entry per day.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.expressions import day_key_from_parts, day_key_from_string_parts
from lakesync.operators.changes import (
    compact_changes,
    curate,
    envelope_day_source,
    latest_per_key,
    op_day_source,
    parse_envelope,
    with_day_key,
)
from lakesync.operators.history import build_segments, row_value_intervals, rows_at, snapshot_counts
from lakesync.operators.merge import merge_envelope_changes, merge_op_changes
from lakesync.operators.replay import classify_changes, envelope_feed_conditions, op_feed_conditions
from lakesync.operators.text_lines import classify_lines, parsed_rows
from lakesync.plans.raw import stage_text_changes, staged_lines, write_quarantine
from lakesync.schemas import CURATED_COLUMNS, FULL_LOAD_COLUMNS, OP_FEED
from lakesync.session import apply_job_settings, materialize, new_work_dir
from lakesync.sources.snapshots import CommitConflict, SnapshotStore
from lakesync.sources.tables import read_table

DEFAULT_DAY = "2022-09-01"
#: Kept changes that one task folds, about.
ROWS_PER_PART = 500_000


def _ts(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def open_store(spark: SparkSession, store_root: str | None = None, purpose: str = "curated") -> SnapshotStore:
    """The curated table's store at ``store_root``, or a new one under the shared folder."""
    apply_job_settings(spark)
    return SnapshotStore(spark, store_root or new_work_dir(spark, purpose))


def curated_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table built from every row of the full-load dump."""
    return curate(read_table(spark, tables_dir, "event_dump"))


def _ensure_loaded(spark: SparkSession, tables_dir: str, store: SnapshotStore) -> None:
    if not store.commits(include_expired=True):
        store.commit(curated_table(spark, tables_dir), "load")


# Load and single-day merges.


def _merge_day(store: SnapshotStore, day: str, kept: DataFrame, merge) -> None:
    """Merge one day's kept changes into the latest snapshot, unless the log has the day.

    Only the table's rows of the changed ids take part, and only they are written.  If another job
    commits meanwhile, the merge starts again from that job's result."""
    if day in store.logged_days():
        return
    kept = materialize(kept, "kept-changes")
    ids = kept.where(F.col("id").isNotNull()).select("id")
    while day not in store.logged_days():
        touched = store.read().join(ids, "id", "left_semi")
        try:
            store.commit_changes(merge(touched, kept), ids, "merge", day)
        except CommitConflict:
            store.refresh()


def load_full_dump(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the full-load dump as the curated table's first snapshot and return its rows.

    The dump is read with its fixed ten-column schema; op and cdc_timestamp are dropped and
    the smallints widened.  No row is filtered or deduplicated.
    """
    store = open_store(spark, store_root)
    _ensure_loaded(spark, tables_dir, store)
    return store.read()


def load_full_dump_csv(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the full-load dump from its headerless text lines as the curated table's first snapshot.

    Every line with ten fields is a row, fields that cannot be read being NULL.  Other lines
    are set aside, as stored, in the store's ``rejected-lines`` folder.
    """
    store = open_store(spark, store_root)
    if not store.commits(include_expired=True):
        lines = read_table(spark, tables_dir, "dump_lines").withColumn("partition_date", F.lit(None).cast("string"))
        # Written once: a filter on the status would parse every line again for each of its uses.
        staged = materialize(classify_lines(lines, header=None), "dump-lines")
        rejected = staged.where(F.col("status") == "field_count").select("file_name", "line_no", "line")
        rejected.write.mode("append").parquet(f"{store.root}/rejected-lines")
        store.commit(curate(parsed_rows(staged)), "load")
    return store.read()


def merge_op_day(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, store_root: str | None = None
) -> DataFrame:
    """Merge one day of the op-code feed into the curated table as a new snapshot.

    The day's rows are those whose partition values read as integers equal the day; one
    change per id is kept (newest cdc_timestamp, then greatest row).  Matched rows are
    deleted on op 'D' and updated otherwise; unmatched changes are inserted.  A day already
    in the load log is skipped.
    """
    store = open_store(spark, store_root)
    _ensure_loaded(spark, tables_dir, store)
    _merge_day(store, day, op_day_source(read_table(spark, tables_dir, "op_changes"), day), merge_op_changes)
    return store.read()


def merge_envelope_day(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, store_root: str | None = None
) -> DataFrame:
    """Merge one day of the envelope feed (zero-padded partition strings) as a new snapshot.

    One change per id (greatest __source_ts_ms, then greatest raw row); 'd' deletes a
    matched row, other operations update it; only 'c' inserts an unmatched change.
    """
    store = open_store(spark, store_root)
    _ensure_loaded(spark, tables_dir, store)
    _merge_day(store, day, envelope_day_source(read_table(spark, tables_dir, "envelope_changes"), day), merge_envelope_changes)
    return store.read()


def delete_numeric_values(
    spark: SparkSession, tables_dir: str, column: str = "sport_type_name", store_root: str | None = None
) -> DataFrame:
    """Delete curated rows whose ``column`` reads as a number, as a new snapshot."""
    from lakesync.functions.expressions import reads_as_number

    store = open_store(spark, store_root)
    _ensure_loaded(spark, tables_dir, store)
    store.commit(store.read().where(~reads_as_number(F.col(column))), "delete")
    return store.read()


# Kept changes of many days.


def op_changes_by_day(op_feed: DataFrame) -> DataFrame:
    """Per (id, day) the change a day's merge keeps, plus every NULL-id row, with day_key.

    Grouping by (id, day) is a partial aggregate, so a hot id shrinks map-side."""
    keyed = op_feed.withColumn("day_key", day_key_from_parts("year", "month", "day"))
    return latest_per_key(keyed, ["id", "day_key"], ["cdc_timestamp"]).where(F.col("day_key").isNotNull())


def envelope_changes_by_day(envelope: DataFrame) -> DataFrame:
    """Per (id, day) the envelope change a day's merge keeps (zero-padded days only), plus
    every NULL-id row of those days, parsed."""
    keyed = envelope.withColumn("day_key", day_key_from_string_parts("year", "month", "day")).where(
        F.col("day_key").isNotNull()
    )
    return parse_envelope(latest_per_key(keyed, ["id", "day_key"], ["__source_ts_ms"]))


def _number_days(kept: DataFrame, days: list[str], first: int = 1) -> DataFrame:
    """Attach ``snap`` (first, first+1, ... in the order of ``days``) through a broadcast of
    the day list, which has one row per day."""
    spark = kept.sparkSession
    order = spark.createDataFrame([(d, first + i) for i, d in enumerate(days)], "day_key string, snap int")
    return kept.join(F.broadcast(order), "day_key", "inner")


def _feed_days(kept: DataFrame) -> list[str]:
    return sorted(r[0] for r in kept.select("day_key").distinct().collect())


def _replay(spark, tables_dir, store, feed, day_of, kept_by_day, conditions, days=None) -> DataFrame:
    """Merge the days of ``feed`` (only ``days`` if given) not yet in ``store``, ascending.

    Days are chosen on the feed itself, before the newest change per key is kept, so a feed
    partitioned by day is read only for them.  A given day without changes is committed too."""
    _ensure_loaded(spark, tables_dir, store)
    logged = store.logged_days()
    if days is not None:
        days = sorted(set(days) - logged)
        if not days:
            return store.read()
        feed = feed.where(day_of.isin(days))
    elif logged:
        feed = feed.where(~day_of.isin(sorted(logged)))
    # The kept changes feed the day list and several branches of the fold; they are
    # computed once and written to the shared folder.
    kept = materialize(kept_by_day(feed), "kept-changes")
    days = days or _feed_days(kept)
    if days:
        commit_days(store, kept, days, conditions)
    return store.read()


def commit_days(store: SnapshotStore, kept: DataFrame, days: list[str], conditions, base: int | None = None) -> None:
    """Merge the kept changes of ``days``, in this order, and commit one snapshot per day.

    They start from the latest snapshot, and only the changed ids are written; or from snapshot
    ``base``, for days that come late, and the table is written anew without what followed it."""
    numbered = _number_days(kept, days)
    delete_cond, insert_cond = conditions
    target = store.read(base)
    if base is None:
        target = target.join(numbered.where(F.col("id").isNotNull()).select("id").distinct(), "id", "left_semi")
    segments = build_segments(target, numbered, delete_cond, insert_cond, order="snap", changes_only=base is None)
    # Segment snapshot 0 is the table before; only snapshots 1.. are new commits.
    new = segments.where(F.col("to_snap").isNull() | (F.col("to_snap") > 1)).withColumns(
        {"from_snap": F.greatest("from_snap", F.lit(1)) - 1, "to_snap": F.col("to_snap") - 1})
    now = _now()
    store.commit_history(new, [(now, "merge", d) for d in days], complete=base is not None)


def merge_op_days(spark: SparkSession, tables_dir: str, store: SnapshotStore, days=None, kept: DataFrame | None = None) -> DataFrame:
    """Merge op-feed days (all, or the given ones) that ``store`` lacks, in ascending order.

    ``kept`` is what ``op_changes_by_day`` gives for the feed, where a caller has written it already."""
    if kept is not None:
        # A few days' rows lie in all files of the feed's; an id's are laid together again, in fewer files.
        return _replay(spark, tables_dir, store, kept, F.col("day_key"), lambda rows: rows.hint("rebalance", "id"), op_feed_conditions(), days)
    feed, day = read_table(spark, tables_dir, "op_changes"), day_key_from_parts("year", "month", "day")
    return _replay(spark, tables_dir, store, feed, day, op_changes_by_day, op_feed_conditions(), days)


def merge_days_in_place(spark: SparkSession, tables_dir: str, store: SnapshotStore, days: list[str]) -> DataFrame:
    """Merge the op-feed days among ``days`` that have changes and are not in the log, each at its place.

    When a later day was merged before, the table goes back to the day before the first new one, and all
    days from there on are merged again: the result never depends on the order in which days arrive."""
    _ensure_loaded(spark, tables_dir, store)
    load, merged = store.day_snapshots()
    day = day_key_from_parts("year", "month", "day")
    feed = read_table(spark, tables_dir, "op_changes").withColumn("day_key", day)
    new = _feed_days(feed.where(day.isin(sorted(set(days) - set(merged)))))
    if not new:
        return store.read()
    earlier = {d: s for d, s in merged.items() if d < new[0]}
    if len(earlier) == len(merged):
        return merge_op_days(spark, tables_dir, store, new)
    again = sorted({*new, *merged} - set(earlier))
    kept = materialize(op_changes_by_day(feed.where(day.isin(again)).drop("day_key")), "kept-changes")
    commit_days(store, kept, again, op_feed_conditions(), earlier[max(earlier)] if earlier else load)
    return store.read()


def merge_concurrent_days(spark: SparkSession, tables_dir: str, store_root: str | None = None, at_once: int = 16) -> DataFrame:
    """Merge every op-feed day with a job of its own, all submitted at once.

    A job reads its day and keeps one change per id; that is most of the work and runs side by side.
    Then the days take effect in order, one snapshot and log entry each, in one commit: the table is
    read once, however many days there are.  A failed job is reported, and no day after its own is merged."""
    store = open_store(spark, store_root)
    _ensure_loaded(spark, tables_dir, store)
    feed = with_day_key(read_table(spark, tables_dir, "op_changes")).where("day_key is not null")
    # Laid out by day once, so that a job reads the rows of its own day only.
    feed = materialize(feed, "feed-days", "day_key")
    days = _feed_days(feed)

    def kept_changes(day: str) -> DataFrame:
        rows = feed.where(F.col("day_key") == day).drop("day_key")
        return materialize(op_day_source(rows, day).withColumn("day_key", F.lit(day)), "kept-changes")

    with ThreadPoolExecutor(at_once) as pool:
        jobs = {day: pool.submit(kept_changes, day) for day in sorted(set(days) - store.logged_days())}
    ready = {day: jobs[day].result() for day in takewhile(lambda day: jobs[day].exception() is None, jobs)}
    while run := sorted(set(ready) - store.logged_days()):
        try:
            commit_days(store, reduce(DataFrame.unionByName, map(ready.get, run)), run, op_feed_conditions())
        except CommitConflict:  # another process merged meanwhile
            store.refresh()
    for job in jobs.values():
        job.result()
    return store.read()


def build_curated_from_text(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Build the curated table from text alone: the headerless dump, then the text change files by day.

    A line's day is the directory it lies in.  Per day one change per id takes part (newest
    cdc_timestamp, then the greatest fields), wherever in the files it is; lines that cannot be loaded
    are set aside under the store.  One snapshot and log entry per day; a rerun skips logged days."""
    store = open_store(spark, store_root)
    load_full_dump_csv(spark, tables_dir, store.root)
    store.refresh()
    staged = stage_text_changes(spark, read_table(spark, tables_dir, "change_lines"), f"{store.root}/text-changes-{uuid.uuid4().hex[:8]}")
    write_quarantine(spark, staged)
    changes = parsed_rows(staged_lines(spark, staged)).select(
        *[F.col(f.name).cast(f.dataType) for f in OP_FEED if f.name in FULL_LOAD_COLUMNS], F.col("partition_date").alias("day_key"))

    def newest_by_day(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, ["id", "day_key"], ["cdc_timestamp"])

    return _replay(spark, tables_dir, store, changes, F.col("day_key"), newest_by_day, op_feed_conditions())


def replay_op_feed(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the curated table by merging every op-feed day in ascending order.

    One snapshot and one log entry per day; a rerun skips days already logged.  The days
    are folded per key in a single plan rather than merged one table rewrite at a time.
    """
    store = open_store(spark, store_root)
    return merge_op_days(spark, tables_dir, store)


def replay_envelope_feed(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the curated table by merging every zero-padded envelope-feed day in order."""
    store = open_store(spark, store_root)
    feed, day = read_table(spark, tables_dir, "envelope_changes"), day_key_from_string_parts("year", "month", "day")
    return _replay(spark, tables_dir, store, feed, day, envelope_changes_by_day, envelope_feed_conditions())


def final_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table after replaying the whole op feed, computed without a store."""
    target = curated_table(spark, tables_dir)
    kept = materialize(op_changes_by_day(read_table(spark, tables_dir, "op_changes")), "kept-changes")
    from lakesync.operators.replay import fold_replay

    d, i = op_feed_conditions()
    return fold_replay(target, kept, d, i, order="day_key")


# The run history: snapshots committed by the recorded job runs.


def run_commits(spark: SparkSession, tables_dir: str) -> list[tuple[int, dt.datetime, str, str | None]]:
    """(snapshot, committed_at, operation, day_key) of every commit the job runs made.

    Snapshot 0 is the full load, committed when its run finished; then one merge per day
    with a succeeded merge run, committed at the earliest finish among them, in commit
    order.  The run history has one row per job run, so the list is small.
    """
    runs = read_table(spark, tables_dir, "merge_runs")
    load = (
        runs.where(F.col("kind") == "full_load")
        .orderBy(F.when(F.col("state") == "SUCCEEDED", 0).otherwise(1), F.col("finished_at").desc_nulls_last())
        .select("finished_at")
        .limit(1)
        .collect()
    )
    if not load or load[0][0] is None:
        raise ValueError("the run history has no finished full load")
    merges = (
        runs.where((F.col("kind") == "merge") & (F.col("state") == "SUCCEEDED") & F.col("day_key").isNotNull())
        .groupBy("day_key")
        .agg(F.min("finished_at").alias("committed_at"))
        .where(F.col("committed_at").isNotNull())
        .collect()
    )
    ordered = sorted(((r["committed_at"], r["day_key"]) for r in merges))
    out = [(0, load[0][0], "load", None)]
    out += [(i + 1, when, "merge", day) for i, (when, day) in enumerate(ordered)]
    return out


def run_history_segments(spark: SparkSession, tables_dir: str, commits=None, ids=None,
                         kept: DataFrame | None = None) -> tuple[DataFrame, DataFrame, list]:
    """Segments of the run history, the classified kept changes, and the commit list.

    An id's rows depend on its own changes alone, so with ``ids`` only theirs are read.  ``kept`` as in ``merge_op_days``."""
    commits = commits or run_commits(spark, tables_dir)
    wanted = F.lit(True) if ids is None else F.col("id").isin(ids)
    order = spark.createDataFrame([(c[3], c[0]) for c in commits[1:]], "day_key string, snap int")
    if kept is None:
        kept = materialize(op_changes_by_day(read_table(spark, tables_dir, "op_changes").where(wanted)).join(
            F.broadcast(order), "day_key", "inner"), "kept-changes")
    else:
        kept = kept.where(wanted).join(F.broadcast(order), "day_key", "inner")
    target = curated_table(spark, tables_dir).where(wanted)
    d, i = op_feed_conditions()
    classified = classify_changes(target, kept, d, i, order="snap")
    segments = build_segments(target, kept, d, i, order="snap", classified=classified)
    return segments, classified, commits


def run_history(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                until: dt.datetime | None = None, kept: DataFrame | None = None) -> SnapshotStore:
    """A store holding the curated table's history as the recorded job runs built it.

    A new store for one read (no ``store_root``) can stop at the commits made by ``until``.  ``kept`` as in ``merge_op_days``."""
    store = open_store(spark, store_root, "history")
    if not store.commits(include_expired=True):
        commits = run_commits(spark, tables_dir)
        if until is not None and store_root is None:
            commits = [c for c in commits if c[1] <= until]
            if not commits or commits[0][0] != 0:
                raise ValueError(f"no snapshot was committed at or before {until}")
        segments, _, commits = run_history_segments(spark, tables_dir, commits, kept=kept)
        store.commit_history(segments, [(c[1], c[2], c[3]) for c in commits])
    return store


def read_as_of(spark: SparkSession, tables_dir: str, instant: str = "2022-09-20 12:00:00",
               store_root: str | None = None) -> DataFrame:
    """The curated table as last committed at or before ``instant``; fails before the load."""
    return run_history(spark, tables_dir, store_root, _ts(instant)).read_as_of(_ts(instant))


PREVIOUS_STATE_VIEW = "curated_previous_state"


def view_previous_state(spark: SparkSession, tables_dir: str, minutes: int = 55,
                        now: str | None = "2022-09-21 05:00:00", store_root: str | None = None) -> DataFrame:
    """Define a lasting view of the curated table as it was ``minutes`` before each query.

    The view reads the table's log at query time, so a later query may show a later snapshot, and it
    follows merges, restores and rewrites made after it, from any session that shares the catalog.
    With ``now`` None the instant is the query's own local timestamp.  start_date_time is rounded to
    whole milliseconds, half up.
    """
    store = run_history(spark, tables_dir, store_root)
    instant = f"TIMESTAMP_NTZ '{_ts(now).isoformat(sep=' ')}'" if now is not None else "localtimestamp()"
    millis = "timestamp_micros(floor((unix_micros(CAST(start_date_time AS timestamp)) + 500) / 1000) * 1000)::timestamp_ntz AS start_date_time"
    columns = ", ".join(millis if c == "start_date_time" else c for c in CURATED_COLUMNS)
    query = store.select_as_of(f"{instant} - make_dt_interval(0, 0, {int(minutes)}, 0)", columns)
    spark.sql(f"CREATE OR REPLACE VIEW {PREVIOUS_STATE_VIEW} AS {query}")
    return spark.table(PREVIOUS_STATE_VIEW)


DEFAULT_IDS = (68719476738, 68719476744, 68719476750, 68719476800, None)


def lookup_current_ids(spark: SparkSession, tables_dir: str, ids=DEFAULT_IDS, store_root: str | None = None) -> DataFrame:
    """Rows of the latest snapshot whose id is in ``ids`` (NULL matches nothing)."""
    wanted = sorted({int(i) for i in ids if i is not None})
    if store_root is not None:
        return run_history(spark, tables_dir, store_root).read().where(F.col("id").isin(wanted))
    apply_job_settings(spark)
    segments, _, commits = run_history_segments(spark, tables_dir, ids=wanted)
    return rows_at(segments, commits[-1][0])


def id_presence_history(spark: SparkSession, tables_dir: str, ids=DEFAULT_IDS) -> DataFrame:
    """For each snapshot and listed id, how many rows hold the id (0 when absent).

    The listed ids and the commit list are both small; their product meets the history's
    segments of just those ids."""
    wanted = sorted({int(i) for i in ids if i is not None})
    segments, _, commits = run_history_segments(spark, tables_dir, ids=wanted)
    grid = spark.createDataFrame([(c[0], c[1], i) for c in commits for i in wanted],
                                 "snapshot int, committed_at timestamp_ntz, id bigint")
    segs = segments.select("id", "from_snap", "to_snap", "copies")
    joined = grid.join(
        segs.alias("s"),
        (grid["id"] == F.col("s.id")) & (F.col("s.from_snap") <= grid["snapshot"])
        & (F.col("s.to_snap").isNull() | (F.col("s.to_snap") > grid["snapshot"])),
        "left",
    )
    return joined.groupBy(grid["snapshot"], grid["committed_at"], grid["id"]).agg(
        F.coalesce(F.sum("s.copies"), F.lit(0)).cast("long").alias("copies")
    ).select("snapshot", "committed_at", "id", "copies")


def snapshot_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each committed snapshot with its day, operation, row count and distinct ids."""
    segments, _, commits = run_history_segments(spark, tables_dir)
    log = spark.createDataFrame([(c[0], c[1], c[3], c[2]) for c in commits],
                                "snap int, committed_at timestamp_ntz, day_key string, operation string")
    counts = snapshot_counts(segments, log)
    return log.join(counts, "snap").select(
        F.col("snap").alias("snapshot"), "committed_at", "day_key", "operation", "rows", "distinct_ids"
    )


def curated_table_profile(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Storage behind each live snapshot of the curated table: whether its commit wrote the whole
    table ('full') or only changes, and the files, bytes and stored rows that reading it takes.

    Snapshots share folders, so they report the same storage more than once.  The folders are scanned
    in one job through Spark's hidden ``_metadata`` column, so file sizes come from the tasks."""
    store = run_history(spark, tables_dir, store_root)
    read = [(c, *store.folders_of(c.snapshot)) for c in store.commits()]
    folder = F.regexp_extract("_metadata.file_path", "/(folder=[^/]+)/", 1)
    per_file = spark.read.parquet(*sorted({f for _, _, folders in read for f in folders})).groupBy(
        folder.alias("folder"), "_metadata.file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    per_folder = per_file.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("stored_rows"))
    log = spark.createDataFrame(
        [(c.snapshot, c.committed_at, c.operation, c.day_key, "full" if len(folders) == 1 else "changes", f.rsplit("/", 1)[1])
         for c, _, folders in read for f in folders],
        "snapshot int, committed_at timestamp_ntz, operation string, day_key string, storage_kind string, folder string")
    # A folder whose files hold no rows yields nothing in the scan and counts as zero.
    return log.join(per_folder, "folder", "left").groupBy("snapshot", "committed_at", "operation", "day_key", "storage_kind").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("files", "bytes", "stored_rows")])


def multiset_difference(a: DataFrame, b: DataFrame, a_label: str, b_label: str) -> DataFrame:
    """Rows whose multiplicity differs between ``a`` and ``b`` (NULLs equal), with ``side``
    (``a_label`` when ``a`` holds more copies) and ``copies`` (the absolute difference).

    Both sides are counted per distinct row (map-side partial aggregates) and meet in one
    aggregate over their union, so no join on nullable columns is needed."""
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_w")).unionByName(b.select(*cols, F.lit(-1).alias("_w")))
    diff = tagged.groupBy(*cols).agg(F.sum("_w").alias("_d")).where(F.col("_d") != 0)
    return diff.select(
        *cols,
        F.when(F.col("_d") > 0, F.lit(a_label)).otherwise(F.lit(b_label)).alias("side"),
        F.abs(F.col("_d")).cast("long").alias("copies"),
    )


def snapshot_diff(spark: SparkSession, tables_dir: str, first: str = "2022-09-05 12:00:00",
                  second: str = "2022-09-12 12:00:00", store_root: str | None = None) -> DataFrame:
    """Rows added and removed between the curated table at two instants."""
    store = run_history(spark, tables_dir, store_root)
    return multiset_difference(store.read_as_of(_ts(first)), store.read_as_of(_ts(second)), "removed", "added")


def restore_snapshot(spark: SparkSession, tables_dir: str, instant: str = "2022-09-10 12:00:00",
                     store_root: str | None = None) -> DataFrame:
    """Commit the table as of ``instant`` as a new snapshot marked 'restore'; earlier
    snapshots stay readable."""
    store = run_history(spark, tables_dir, store_root)
    restored = store.snapshot_as_of(_ts(instant)).snapshot
    store.commit(store.read(restored), "restore", committed_at=_now(), restored=restored)
    return store.read()


def expire_old_snapshots(spark: SparkSession, tables_dir: str, keep: int = 3, store_root: str | None = None) -> DataFrame:
    """Expire all but the ``keep`` newest snapshots and list those that stay readable.

    The rows they show are written to a new folder; the data behind it goes."""
    store = run_history(spark, tables_dir, store_root)
    store.rewrite(keep)
    store.remove_unused()
    rows = [(c.snapshot, c.committed_at, c.day_key) for c in store.commits()]
    listing = spark.createDataFrame(rows, "snap int, committed_at timestamp_ntz, day_key string")
    counts = snapshot_counts(spark.read.parquet(*store.folders_of(rows[-1][0])[1]), listing)
    return listing.join(counts, "snap").select(F.col("snap").alias("snapshot"), "committed_at", "day_key", "rows")


def compact_curated_table(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Lay the files that daily merges left in the curated table together into fewer, sorted by id.

    Returns the latest snapshot as read afterwards; every snapshot shows the same rows as before."""
    store = open_store(spark, store_root)
    merge_op_days(spark, tables_dir, store)
    store.rewrite()
    return store.read()


def key_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row value's maximal runs of consecutive snapshots, as commit-time intervals."""
    segments, _, commits = run_history_segments(spark, tables_dir)
    times = spark.createDataFrame([(c[0], c[1]) for c in commits], "snap int, at timestamp_ntz")
    runs = row_value_intervals(segments)
    start = F.broadcast(times.select(F.col("snap").alias("from_snap"), F.col("at").alias("valid_from")))
    end = F.broadcast(times.select(F.col("snap").alias("to_snap"), F.col("at").alias("valid_to")))
    return runs.join(start, "from_snap").join(end, "to_snap", "left").select(*CURATED_COLUMNS, "valid_from", "valid_to")


# Reports on the replay.


def _kept_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, day, time and op of the changes that the replay keeps.

    Of an id's changes in a day the greatest by time and then op is kept, so the values of the event
    never decide between two ops, and are not read.  They come in parts by id that grow in number with
    the feed, not in size, for the folds that sort each part."""
    feed = read_table(spark, tables_dir, "op_changes").select("op", "cdc_timestamp", "id", "year", "month", "day")
    kept = materialize(op_changes_by_day(feed).select("id", "day_key", "cdc_timestamp", "op"), "kept-changes")
    parts = max(kept.count() // ROWS_PER_PART + 1, spark.sparkContext.defaultParallelism)
    named = kept.where("id is not null").repartition(parts, "id")
    return named.unionByName(kept.where("id is null"))


def merge_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per replay day, outcome and op: kept changes and the table rows they acted on."""
    kept = _kept_ops(spark, tables_dir)
    target = curated_table(spark, tables_dir)
    d, i = op_feed_conditions()
    classified = classify_changes(target, kept, d, i, order="day_key")
    null_rows = kept.where(F.col("id").isNull()).select(
        "day_key", "op", F.lit("inserted").alias("outcome"), F.lit(1).cast("long").alias("target_rows")
    )
    acted = classified.select("day_key", "op", "outcome", "target_rows").unionByName(null_rows)
    return acted.groupBy("day_key", "outcome", "op").agg(
        F.count(F.lit(1)).alias("changes"), F.sum("target_rows").cast("long").alias("target_rows")
    )


def unmatched_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay deletes ('D') whose id had no row just before their day: inserted instead."""
    kept = _kept_ops(spark, tables_dir)
    target = curated_table(spark, tables_dir)
    d, i = op_feed_conditions()
    classified = classify_changes(target, kept, d, i, order="day_key")
    return classified.where((F.col("op") == "D") & ~F.col("present_before")).select("day_key", "id", "cdc_timestamp")


def match_changes_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's kept changes with how many curated rows each matches and what it would do."""
    from lakesync.operators.merge import match_classes

    kept = op_day_source(read_table(spark, tables_dir, "op_changes"), day)
    matched = match_classes(curated_table(spark, tables_dir), kept, ["id"])
    outcome = (
        F.when(F.col("target_rows") == 0, "inserted").when(F.col("op") == "D", "deleted").otherwise("updated")
    )
    return matched.select("id", "op", "cdc_timestamp", "target_rows", outcome.alias("outcome"))


def double_apply_differences(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """How merging one day twice (a retry) differs from merging it once."""
    kept = op_day_source(read_table(spark, tables_dir, "op_changes"), day)
    store = open_store(spark, None, "retry")
    _ensure_loaded(spark, tables_dir, store)
    store.commit(merge_op_changes(store.read(), kept), "merge", day)
    once = store.read()
    store.commit(merge_op_changes(once, kept), "merge", day)
    twice = store.read()
    return multiset_difference(once, twice, "only_once", "only_twice")


def collapse_vs_replay_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that differ between the day-by-day replay and one merge of each id's newest change."""
    replayed = final_curated(spark, tables_dir)
    newest = compact_changes(read_table(spark, tables_dir, "op_changes"))
    collapsed = merge_op_changes(curated_table(spark, tables_dir), newest)
    return multiset_difference(replayed, collapsed, "replay", "collapsed")


def curated_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by two or more rows of the replayed table, plus one row for NULL ids."""
    final = final_curated(spark, tables_dir)
    per_value = final.groupBy(*CURATED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_value.groupBy("id").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )
    return per_id.where(F.col("id").isNull() | (F.col("rows") >= 2))


def compact_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole op feed collapsed to the newest change per non-null id."""
    return compact_changes(read_table(spark, tables_dir, "op_changes")).select(
        "id", "op", "cdc_timestamp", *[c for c in CURATED_COLUMNS if c != "id"], "day_key"
    )


def export_query_result(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        day: str = DEFAULT_DAY) -> DataFrame:
    """Write one day's merge to ``out_dir`` as Parquet, replacing its content, and read it back."""
    result = merge_op_day(spark, tables_dir, day)
    out_dir = out_dir or new_work_dir(spark, "export")
    result.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)

