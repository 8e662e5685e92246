"""Partition management: discover feed days in storage, publish the manifest, reconcile the
catalog with it, and plan incremental syncs.

Storage is known through its object listing, the catalog through its registered rows and
the manifest through its versions; all three are metadata tables, and every job here is a
handful of projections, partial aggregates and joins between sets of day keys.  Jobs that
change state (publish, register, unregister, sync) write to append-only logs under the
shared folder (``sources.catalog``), so they can be rerun after a failure and a second run
with nothing new changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lakesync.functions.expressions import DAY_KEY_PATTERN
from lakesync.session import apply_job_settings, new_work_dir
from lakesync.sources.catalog import (
    FEED_LOCATION_ROOT,
    FEED_TABLE,
    TEXT_LOCATION_ROOT,
    TEXT_TABLE,
    ManifestStore,
    PartitionCatalog,
    catalog_rows,
    dash_joined_day,
    feed_location,
    feed_partition_values,
    integer_day,
    manifest_days,
    version_days,
)
from lakesync.sources.listing import classify_objects, feed_days, storage_area
from lakesync.sources.tables import read_table


def _listing(spark, tables_dir):
    return read_table(spark, tables_dir, "object_listing")


def _catalog(spark, tables_dir):
    return read_table(spark, tables_dir, "catalog_partitions")


def _versions(spark, tables_dir):
    return read_table(spark, tables_dir, "manifest_versions")


# Storage.


def list_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed object, marked feed file or not, data or not, with its feed day."""
    return classify_objects(_listing(spark, tables_dir)).select("key", "size", "is_feed", "is_data", "day_key")


def discover_feed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the feed holding at least one non-empty data file, with files and bytes."""
    return feed_days(_listing(spark, tables_dir))


def feed_storage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes, zero-byte files and mean size per top-level area and feed day."""
    objs = classify_objects(_listing(spark, tables_dir)).withColumn("area", storage_area("key"))
    return objs.groupBy("area", "day_key").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("long").alias("bytes"),
        F.sum(F.when(F.col("size") == 0, 1).otherwise(0)).cast("long").alias("zero_byte"),
        (F.sum("size") / F.count(F.lit(1))).cast("double").alias("mean_bytes"),
    )


def detect_late_files(spark: SparkSession, tables_dir: str, grace_hours: float = 30) -> DataFrame:
    """Non-empty feed files last written more than ``grace_hours`` after their day began."""
    files = classify_objects(_listing(spark, tables_dir)).where(F.col("is_data"))
    day_start = F.col("day_key").try_cast("date").cast("timestamp_ntz")
    hours = F.timestamp_diff("MICROSECOND", day_start, F.col("last_modified")) / F.lit(3_600_000_000.0)
    return files.select("key", "day_key", "last_modified", hours.alias("hours_late")).where(
        F.col("hours_late") > F.lit(float(grace_hours))
    )


# Catalog.


def list_catalog_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed partitions of the catalog as dash-joined day keys, values as stored."""
    rows = catalog_rows(_catalog(spark, tables_dir))
    return rows.groupBy(dash_joined_day().alias("day_key")).agg(F.min("location").alias("location"))


def catalog_location_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog row's location against the one its values imply, and whether the values
    are zero-padded."""
    cat = _catalog(spark, tables_dir)
    parts = F.split("partition_values", "/")
    feed_expected = F.concat(
        F.lit(FEED_LOCATION_ROOT), F.lit("year="), parts[0], F.lit("/month="), parts[1], F.lit("/day="), parts[2], F.lit("/")
    )
    text_expected = F.concat(F.lit(TEXT_LOCATION_ROOT), F.col("partition_values"), F.lit("/"))
    expected = (
        F.when((F.col("table_name") == FEED_TABLE) & (F.size(parts) == 3), feed_expected)
        .when(F.col("table_name") == TEXT_TABLE, text_expected)
    )
    feed_padded = (F.size(parts) == 3) & parts[0].rlike(r"^\d{4}$") & parts[1].rlike(r"^\d{2}$") & parts[2].rlike(r"^\d{2}$")
    padded = F.when(F.col("table_name") == FEED_TABLE, feed_padded).otherwise(
        F.col("partition_values").rlike(DAY_KEY_PATTERN)
    )
    return cat.select(
        "table_name", "partition_values", "location",
        F.coalesce(F.col("location") == expected, F.lit(False)).alias("location_ok"),
        F.coalesce(padded, F.lit(False)).alias("padded"),
    ).distinct()


def partition_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed day: feed files, empty ones and catalog registrations, with a status."""
    files = classify_objects(_listing(spark, tables_dir)).where(F.col("is_feed")).groupBy("day_key").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(F.col("size") == 0, 1).otherwise(0)).cast("long").alias("empty_files"),
    )
    regs = catalog_rows(_catalog(spark, tables_dir)).select(integer_day().alias("day_key")).where(
        F.col("day_key").isNotNull()
    ).groupBy("day_key").agg(F.count(F.lit(1)).alias("registrations"))
    both = files.join(regs, "day_key", "full").select(
        "day_key",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("empty_files", F.lit(0)).cast("long").alias("empty_files"),
        F.coalesce("registrations", F.lit(0)).cast("long").alias("registrations"),
    )
    has_data = F.col("files") > F.col("empty_files")
    status = (
        F.when((F.col("registrations") > 0) & ~has_data, "missing_files")
        .when(has_data & (F.col("registrations") == 0), "unregistered")
        .when(F.col("registrations") >= 2, "duplicate_registration")
        .otherwise("ok")
    )
    return both.withColumn("status", status)


# Manifest.


def read_current_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day keys of the newest manifest version, as stored."""
    return version_days(_versions(spark, tables_dir), "current")


def read_previous_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day keys of the second-newest manifest version; empty when there is none."""
    return version_days(_versions(spark, tables_dir), "previous")


def publish_manifest(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish the discovered feed days as a new manifest version and return it."""
    apply_job_settings(spark)
    store = ManifestStore(spark, store_root or new_work_dir(spark, "manifest"), _versions(spark, tables_dir))
    return store.publish(discover_feed_days(spark, tables_dir))


def manifest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest version with its day count and the days it added, dropped and
    malformed.  Versions are one per publish, so ordering them uses one small window."""
    versions = manifest_days(_versions(spark, tables_dir))
    w = Window.orderBy("last_modified", "version_id")
    ordered = versions.select(
        "version_id", "last_modified", "days",
        F.row_number().over(w).cast("int").alias("seq"),
        F.coalesce(F.lag("days").over(w), F.array().cast("array<string>")).alias("_prev"),
    )
    real_date = F.filter("days", lambda d: ~(d.rlike(DAY_KEY_PATTERN) & F.try_to_date(d, "yyyy-MM-dd").isNotNull()))
    return ordered.select(
        "version_id", "last_modified", "seq",
        F.size("days").cast("int").alias("days"),
        F.array_sort(F.array_except("days", "_prev")).alias("added"),
        F.array_sort(F.array_except("_prev", "days")).alias("dropped"),
        F.array_sort(real_date).alias("malformed"),
    )


def reconcile_plan(catalog: DataFrame, versions: DataFrame) -> DataFrame:
    """'keep' (catalog and current manifest), 'delete' (catalog only) and 'add' (current but
    not previous manifest) days, compared as exact strings."""
    k = catalog_rows(catalog).select(dash_joined_day().alias("day_key")).distinct()
    m = version_days(versions, "current").distinct()
    p = version_days(versions, "previous").distinct()
    keep = k.join(m, "day_key", "left_semi").withColumn("action", F.lit("keep"))
    delete = k.join(m, "day_key", "left_anti").withColumn("action", F.lit("delete"))
    add = m.join(p, "day_key", "left_anti").withColumn("action", F.lit("add"))
    return keep.unionByName(delete).unionByName(add)


def reconcile_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sync plan of catalog days against the current and previous manifest versions."""
    return reconcile_plan(_catalog(spark, tables_dir), _versions(spark, tables_dir))


def _open_catalog(spark, tables_dir, store_root):
    apply_job_settings(spark)
    return PartitionCatalog(spark, store_root or new_work_dir(spark, "catalog"), _catalog(spark, tables_dir))


def _feed_partitions(catalog: PartitionCatalog) -> DataFrame:
    return catalog_rows(catalog.partitions())


def register_partitions(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Register each feed day with data in storage that no catalog partition covers.

    A partition covers the day its values give read as integers, so '2022/9/5' covers
    2022-09-05.  Output: the feed table's partitions after the job, new ones marked."""
    catalog = _open_catalog(spark, tables_dir, store_root)
    before = _feed_partitions(catalog)
    covered = before.select(integer_day().alias("day_key")).where(F.col("day_key").isNotNull())
    missing = discover_feed_days(spark, tables_dir).select("day_key").join(covered, "day_key", "left_anti")
    # The new days are few (at most one per day of feed); they are fixed before the catalog
    # changes, since ``missing`` is derived from the catalog itself.
    added_values = sorted(r[0] for r in missing.select(feed_partition_values(F.col("day_key"))).collect())
    if added_values:
        fixed = spark.createDataFrame([(v,) for v in added_values], "partition_values string")
        day = F.regexp_replace("partition_values", "/", "-")
        catalog.register(fixed.select(F.lit(FEED_TABLE).alias("table_name"), "partition_values",
                                      feed_location(day).alias("location")))
    after = _feed_partitions(catalog).select("partition_values", "location").distinct()
    return after.withColumn("added", F.col("partition_values").isin(added_values))


def unregister_partitions(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Drop the feed partitions whose days left the current manifest; files stay."""
    catalog = _open_catalog(spark, tables_dir, store_root)
    plan = reconcile_plan(catalog.partitions(), _versions(spark, tables_dir))
    gone = plan.where(F.col("action") == "delete").select("day_key")
    doomed = _feed_partitions(catalog).withColumn("day_key", dash_joined_day()).join(gone, "day_key", "left_semi")
    if doomed.limit(1).count() > 0:
        catalog.unregister(doomed)
    return _feed_partitions(catalog).select("partition_values", "location").distinct()
