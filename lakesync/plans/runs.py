"""The job-run history and incremental syncs driven by it.

``merge_runs`` has one row per submitted load or merge run.  The reports here read it
with window functions partitioned by (kind, day), so each window holds the few runs of one
day.  The syncs combine it with storage, catalog and manifest (``plans.partitions``) to
decide which days to merge and then merge them, in ascending order, into the curated
table's store with the per-key fold of ``operators.replay``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions.expressions import day_key_from_parts
from lakesync.plans.curated import _ensure_loaded, merge_op_days, op_changes_by_day, open_store, run_history
from lakesync.plans.partitions import discover_feed_days
from lakesync.session import apply_job_settings, materialize, new_work_dir
from lakesync.sources.catalog import (
    ManifestStore,
    PartitionCatalog,
    catalog_rows,
    integer_day,
    manifest_days,
)
from lakesync.sources.tables import read_table

SUCCEEDED = "SUCCEEDED"


def _runs(spark, tables_dir):
    return read_table(spark, tables_dir, "merge_runs")


def merge_runs_of(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("kind") == "merge")


def succeeded_days(runs: DataFrame) -> DataFrame:
    """Days with a merge run whose state is exactly 'SUCCEEDED'."""
    return merge_runs_of(runs).where(F.col("state") == SUCCEEDED).select("day_key").where(
        F.col("day_key").isNotNull()
    ).distinct()


def merge_run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's duration in seconds (NULL while unfinished) and its attempt number among
    runs of the same kind and day; the full load counts alone."""
    runs = _runs(spark, tables_dir)
    seconds = (
        F.unix_micros(F.col("finished_at").cast("timestamp")) - F.unix_micros(F.col("submitted_at").cast("timestamp"))
    ) / F.lit(1_000_000.0)
    w = Window.partitionBy("kind", "day_key").orderBy("submitted_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = F.count(F.lit(1)).over(w) - F.count(F.lit(1)).over(
        Window.partitionBy("kind", "day_key", "submitted_at")
    )
    attempt = F.when(F.col("kind") == "full_load", F.lit(1)).otherwise(earlier + 1)
    return runs.select(
        "run_id", "kind", "day_key", "state", seconds.cast("double").alias("seconds"), attempt.cast("int").alias("attempt")
    )


def replayed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days merged successfully more than once, or whose first success came after a later
    day's.  One row per day reaches the final, day-ordered window, so it stays small."""
    merges = merge_runs_of(_runs(spark, tables_dir))
    per_day = merges.groupBy("day_key").agg(
        F.sum(F.when(F.col("state") == SUCCEEDED, 1).otherwise(0)).cast("long").alias("successes"),
        F.min(F.when(F.col("state") == SUCCEEDED, F.col("finished_at"))).alias("first_success"),
    )
    later = Window.orderBy(F.col("day_key").desc()).rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_day.withColumn(
        "out_of_order",
        F.coalesce(F.min("first_success").over(later) < F.col("first_success"), F.lit(False)),
    )
    return flagged.where((F.col("successes") > 1) | F.col("out_of_order")).select(
        "day_key", "successes", "first_success", "out_of_order"
    )


def resume_unfinished_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Op-feed days with no successful merge run, with attempts and the latest run's state."""
    feed = read_table(spark, tables_dir, "op_changes")
    days = feed.select(day_key_from_parts("year", "month", "day").alias("day_key")).where(
        F.col("day_key").isNotNull()
    ).distinct()
    merges = merge_runs_of(_runs(spark, tables_dir))
    per_day = merges.groupBy("day_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("submitted_at", "state"))["state"].alias("last_state"),
        F.max(F.when(F.col("state") == SUCCEEDED, 1).otherwise(0)).alias("_ok"),
    )
    return days.join(per_day, "day_key", "left").where(F.coalesce("_ok", F.lit(0)) == 0).select(
        "day_key", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_state"
    )


# Syncs.


def manifest_days_as_of(versions: DataFrame, instant: dt.datetime) -> DataFrame:
    """Days of the newest version with a body published at or before ``instant``."""
    parsed = manifest_days(versions).where(F.col("last_modified") <= F.lit(instant).cast("timestamp_ntz"))
    newest = parsed.agg(F.max(F.struct("last_modified", "version_id", "days")).alias("v"))
    return newest.select(F.explode("v.days").alias("day_key")).distinct()


def sync_new_days(spark: SparkSession, tables_dir: str, instant: str = "2022-09-15 00:00:00",
                  store_root: str | None = None) -> DataFrame:
    """Merge, ascending, each day with feed data that the manifest as of ``instant`` did not
    list and that has op-feed changes.  With no such day the table is returned unchanged;
    a failing merge raises."""
    at = dt.datetime.fromisoformat(instant)
    store = open_store(spark, store_root)
    _ensure_loaded(spark, tables_dir, store)
    listed = manifest_days_as_of(read_table(spark, tables_dir, "manifest_versions"), at)
    new = discover_feed_days(spark, tables_dir).select("day_key").join(listed, "day_key", "left_anti")
    # A row per day: the list prunes the feed's partitions.
    changed = read_table(spark, tables_dir, "op_changes").select(day_key_from_parts("year", "month", "day").alias("day_key")).distinct()
    return merge_op_days(spark, tables_dir, store, [r.day_key for r in new.join(changed, "day_key", "left_semi").collect()])


def plan_sync(feed: DataFrame, catalog: DataFrame, merged: DataFrame) -> DataFrame:
    """'register' F - R, 'unregister' R - F and 'merge' F - S over day keys."""
    f = feed.select("day_key").distinct()
    r = catalog_rows(catalog).select(integer_day().alias("day_key")).where(F.col("day_key").isNotNull()).distinct()
    s = merged.select("day_key").distinct()
    return (
        f.join(r, "day_key", "left_anti").withColumn("action", F.lit("register"))
        .unionByName(r.join(f, "day_key", "left_anti").withColumn("action", F.lit("unregister")))
        .unionByName(f.join(s, "day_key", "left_anti").withColumn("action", F.lit("merge")))
    )


def sync_plan(spark: SparkSession, tables_dir: str, state_root: str | None = None, execute: bool = True) -> DataFrame:
    """Plan one incremental sync and, with ``execute``, carry it out.

    The plan: register feed days the catalog lacks, unregister catalog days without feed
    data, merge feed days without a successful merge.  Carrying it out publishes a manifest
    version, registers, then unregisters, then merges the days ascending into the curated
    table, all under ``state_root``.  A rerun over the same state finds nothing to do.
    """
    apply_job_settings(spark)
    root = (state_root or new_work_dir(spark, "sync")).rstrip("/")
    catalog = PartitionCatalog(spark, f"{root}/catalog", read_table(spark, tables_dir, "catalog_partitions"))
    manifest = ManifestStore(spark, f"{root}/manifest", read_table(spark, tables_dir, "manifest_versions"))
    store = open_store(spark, f"{root}/curated")
    feed = discover_feed_days(spark, tables_dir)
    merged = succeeded_days(_runs(spark, tables_dir))
    logged = store.logged_days()
    if logged:
        merged = merged.unionByName(spark.createDataFrame([(d,) for d in sorted(logged)], "day_key string"))
    plan = plan_sync(feed, catalog.partitions(), merged)
    if not execute:
        return plan
    # The plan is fixed before any step changes the state it was computed from; it holds
    # at most three rows per day.
    steps = sorted((r["action"], r["day_key"]) for r in plan.collect())
    fixed = spark.createDataFrame([(d, a) for a, d in steps], "day_key string, action string")
    if not steps:
        return fixed
    manifest.publish(feed)
    catalog.register_days([d for a, d in steps if a == "register"])
    catalog.unregister_days([d for a, d in steps if a == "unregister"])
    kept = None
    if not store.commits(include_expired=True):
        # A first sync merges the days of the run history and the new ones: the feed is read once for both.
        kept = materialize(op_changes_by_day(read_table(spark, tables_dir, "op_changes")), "kept-changes")
    # The table starts as the successful runs left it.
    store = run_history(spark, tables_dir, store.root, kept=kept)
    merge_op_days(spark, tables_dir, store, [d for a, d in steps if a == "merge"], kept)
    return fixed
