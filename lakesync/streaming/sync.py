"""The whole sync as a stream: from files in the landing listing to the merged table.

The listing is read as a stream; each micro-batch notes the feed days it found, and a batch repeated
after a failure replaces its own note.  Once the available listing is read, catalog, manifest and table
are brought in line with all days noted so far.  Every one of these steps looks at what is already there
and does the rest, so a run that stopped between two of them is finished by the next, with or without
new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.plans.curated import merge_days_in_place, open_store
from lakesync.schemas import MANIFEST_VERSIONS, OBJECT_LISTING
from lakesync.session import new_work_dir
from lakesync.sources.catalog import ManifestStore, PartitionCatalog, version_days
from lakesync.sources.listing import feed_days
from lakesync.sources.tables import read_table
from lakesync.streaming.jobs import DEFAULT_FILES_PER_BATCH, _source, file_stream, read_batches, run_to_end, write_batch


def sync_days(spark: SparkSession, tables_dir: str, root: str, days: list[str]) -> DataFrame:
    """Bring catalog, manifest and table under ``root`` in line with the feed days ``days``.

    Publishes the days if the newest manifest lists others, registers and unregisters partitions, then
    merges the days that the table lacks, each at its place.  A failed merge raises."""
    catalog = PartitionCatalog(spark, f"{root}/catalog", read_table(spark, tables_dir, "catalog_partitions"))
    manifest = ManifestStore(spark, f"{root}/manifest", spark.createDataFrame([], MANIFEST_VERSIONS))
    if {r[0] for r in version_days(manifest.versions(), "current").collect()} != set(days):
        manifest.publish(spark.createDataFrame([(d,) for d in days], "day_key string"))
    registered = catalog.feed_days()
    catalog.register_days(sorted(set(days) - registered))
    catalog.unregister_days(sorted(registered - set(days)))
    return merge_days_in_place(spark, tables_dir, open_store(spark, f"{root}/curated"), days)


def stream_sync_days(spark: SparkSession, tables_dir: str, source: str | None = None, pattern: str | None = None,
                     state_root: str | None = None, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Run the sync over the listing files not yet read and return the curated table.

    The listing comes from the files in folder ``source`` that match ``pattern`` (default: the table's own).
    Progress, catalog, manifest and table lie under ``state_root``; a later run with it continues there."""
    root = (state_root or new_work_dir(spark, "sync-stream")).rstrip("/")
    open_store(spark, f"{root}/curated")
    folder, glob = _source(spark, tables_dir, source, pattern, "object_listing")

    def note_days(batch: DataFrame, batch_id: int) -> None:
        write_batch(feed_days(batch).select("day_key").coalesce(1), f"{root}/days", batch_id)

    listing = file_stream(spark, folder, OBJECT_LISTING, files_per_batch, glob)
    run_to_end(listing.writeStream.foreachBatch(note_days), f"{root}/progress")
    # One key per day of the feed.
    found = read_batches(spark, f"{root}/days", "day_key string").distinct().orderBy(F.col("day_key"))
    return sync_days(spark, tables_dir, root, [r[0] for r in found.collect()])
