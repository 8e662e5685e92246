"""The partition catalog and the versioned partition manifest.

Both are small metadata: one catalog row per registered partition, one manifest version
per publish.  They are kept as append-only Parquet logs under the shared folder, so a job
that dies mid-way leaves either its whole entry or none, and every earlier state stays
readable.

Catalog log rows are events ('add' or 'drop') of a partition; the catalog's current state
is, per (table, partition values), the latest event when it is an 'add'.  A new catalog is
seeded from a table of registered partitions (the input ``catalog_partitions``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lakesync.functions.expressions import day_key_from_parts

FEED_TABLE = "ticket_changes"
TEXT_TABLE = "ticket_changes_text"

# Location a newly registered feed day points at.
FEED_LOCATION_ROOT = "objstore://cdc-landing/topics/tix.events.ticket_event/"
TEXT_LOCATION_ROOT = "objstore://cdc-landing/cdc/"

MANIFEST_KEY = "manifests/partitions.json"
MANIFEST_BODY = StructType([StructField("Partitions", ArrayType(StringType()))])

CATALOG_EVENTS_SCHEMA = (
    "table_name string, partition_values string, location string, created_at timestamp_ntz, "
    "event string, event_seq bigint"
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# Catalog day keys.


def catalog_rows(catalog: DataFrame, table: str = FEED_TABLE) -> DataFrame:
    return catalog.where(F.col("table_name") == F.lit(table))


def dash_joined_day(values="partition_values") -> F.Column:
    """Partition values joined with '-' exactly as stored: '2022/9/5' -> '2022-9-5'."""
    v = F.col(values) if isinstance(values, str) else values
    return F.array_join(F.split(v, "/"), "-")


def integer_day(values="partition_values") -> F.Column:
    """The day three '/'-separated values give read as integers, zero-padded; NULL if they
    are not three integers."""
    v = F.col(values) if isinstance(values, str) else values
    parts = F.split(v, "/")
    return F.when(F.size(parts) == 3, day_key_from_parts(parts[0], parts[1], parts[2]))


def feed_partition_values(day_key: F.Column) -> F.Column:
    """'YYYY/MM/DD' of a zero-padded day key."""
    return F.regexp_replace(day_key, "-", "/")


def feed_location(day_key: F.Column, root: str = FEED_LOCATION_ROOT) -> F.Column:
    """Directory of a feed day: <root>year=YYYY/month=MM/day=DD/."""
    parts = F.split(day_key, "-")
    return F.concat(F.lit(root), F.lit("year="), parts[0], F.lit("/month="), parts[1], F.lit("/day="), parts[2],
                    F.lit("/"))


class PartitionCatalog:
    """Registered partitions of the tables, as an append-only event log under ``root``."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.events_path = f"{self.root}/events"
        self.seed = seed

    def _events(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(CATALOG_EVENTS_SCHEMA).parquet(self.events_path)
        except Exception as exc:  # nothing logged yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def _next_seq(self, events: DataFrame | None) -> int:
        if events is None:
            return 1
        top = events.agg(F.max("event_seq")).first()[0]
        return (top or 0) + 1

    def _append(self, rows: DataFrame, event: str) -> None:
        """Append one batch of events; the batch shares one sequence number."""
        seq = self._next_seq(self._events())
        batch = rows.select(
            "table_name", "partition_values", "location", "created_at",
            F.lit(event).alias("event"), F.lit(seq).cast("long").alias("event_seq"),
        )
        batch.coalesce(1).write.mode("append").parquet(self.events_path)

    def partitions(self) -> DataFrame:
        """Current rows: the seed rows plus every later add, less later drops.  The newest
        event of a (table, values) decides, so adding a partition again corrects its location."""
        events = self._events()
        seed = self.seed.select("table_name", "partition_values", "location", "created_at")
        if events is None:
            return seed
        latest = events.groupBy("table_name", "partition_values").agg(
            F.max(F.struct("event_seq", "event", "location", "created_at")).alias("_e")
        )
        keys = ["table_name", "partition_values"]
        untouched = seed.join(latest.select(*keys), keys, "left_anti")
        added = latest.where(F.col("_e.event") == "add").select(
            *keys, F.col("_e.location").alias("location"), F.col("_e.created_at").alias("created_at")
        )
        return untouched.unionByName(added)

    def register(self, rows: DataFrame) -> None:
        """Add partitions (table_name, partition_values, location)."""
        self._append(rows.withColumn("created_at", F.lit(_now()).cast("timestamp_ntz")), "add")

    def unregister(self, rows: DataFrame) -> None:
        """Drop partitions (table_name, partition_values); their files are not touched."""
        marked = rows.select("table_name", "partition_values").distinct().select(
            "table_name", "partition_values", F.lit(None).cast("string").alias("location"),
            F.lit(_now()).cast("timestamp_ntz").alias("created_at"),
        )
        self._append(marked, "drop")

    def feed_days(self) -> set[str]:
        """Days of the feed's partitions, their values read as integers.  One row per partition."""
        return {r[0] for r in catalog_rows(self.partitions()).select(integer_day()).collect() if r[0]}

    def register_days(self, days: list[str]) -> None:
        """Add a feed partition at its own directory for each day key."""
        if days:
            keys = self.spark.createDataFrame([(d,) for d in days], "day_key string")
            self.register(keys.select(F.lit(FEED_TABLE).alias("table_name"), feed_partition_values(F.col("day_key")).alias("partition_values"),
                                      feed_location(F.col("day_key")).alias("location")))

    def unregister_days(self, days: list[str]) -> None:
        """Drop every feed partition of the given day keys."""
        if days:
            self.unregister(catalog_rows(self.partitions()).where(integer_day().isin(days)))


# Locations.


def files_at_locations(files: DataFrame, locations: DataFrame) -> DataFrame:
    """``file_name, location`` for every file whose name starts with a location.

    Names are cut at the locations' lengths, of which there are few, so that both sides meet by
    equality however many files there are."""
    lengths = [r[0] for r in locations.select(F.length("location")).distinct().collect() if r[0]]
    if not lengths:
        return files.select("file_name", F.lit(None).cast("string").alias("location")).where(F.lit(False))
    cut = F.transform(F.array(*map(F.lit, lengths)), lambda n: F.substring(F.col("file_name"), F.lit(1), n))
    return files.select("file_name", F.explode(F.array_distinct(cut)).alias("location")).join(locations.distinct(), "location", "left_semi").select("file_name", "location")


# Manifest.


def manifest_days(versions: DataFrame) -> DataFrame:
    """Versions with a body, each with ``days``: the distinct strings of its Partitions list."""
    parsed = F.from_json(F.col("body"), MANIFEST_BODY)
    return versions.where(F.col("body").isNotNull()).select(
        "version_id", "object_key", "last_modified", "body",
        F.array_distinct(F.coalesce(parsed["Partitions"], F.array().cast("array<string>"))).alias("days"),
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """The two newest versions (by last_modified, then version_id) with ``age`` 1 for the
    current and 2 for the previous one.  ``orderBy`` + ``limit`` plans as a distributed
    top-k (two rows per partition, then one merge), so no task sees every version."""
    order = [F.col("last_modified").desc(), F.col("version_id").desc()]
    top = manifest_days(versions).orderBy(*order).limit(2)
    return top.withColumn("age", F.row_number().over(Window.orderBy(*order)))


def version_days(versions: DataFrame, which: str) -> DataFrame:
    """Day keys (as stored) of the ``which`` ('current' or 'previous') manifest version."""
    age = {"current": 1, "previous": 2}[which]
    return newest_versions(versions).where(F.col("age") == age).select(F.explode("days").alias("day_key"))


class ManifestStore:
    """Versions of the partition manifest: the given versions plus those published under
    ``root``, each an appended Parquet row; nothing is ever overwritten."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    def versions(self) -> DataFrame:
        cols = ["version_id", "object_key", "last_modified", "body"]
        try:
            published = self.spark.read.schema(self.seed.select(*cols).schema).parquet(f"{self.root}/versions")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.seed.select(*cols)
            raise
        return self.seed.select(*cols).unionByName(published)

    def publish(self, days: DataFrame, key: str = MANIFEST_KEY) -> DataFrame:
        """Publish the distinct ``day_key`` values of ``days`` as a new version.  Returns the
        published row: ``partitions`` (sorted list) and ``body`` (its JSON)."""
        listed = days.agg(F.array_sort(F.collect_set("day_key")).alias("partitions"))
        row = listed.select("partitions", F.to_json(F.struct(F.col("partitions").alias("Partitions"))).alias("body"))
        version = row.select(
            F.lit(uuid.uuid4().hex).alias("version_id"), F.lit(key).alias("object_key"),
            F.lit(_now()).cast("timestamp_ntz").alias("last_modified"), "body",
        )
        version.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return row
