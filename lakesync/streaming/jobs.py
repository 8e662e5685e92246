"""Structured Streaming jobs over the change feeds, the landing listing and the text files.

Every job reads its input as a file stream with a declared schema and keeps its progress
in a checkpoint under the job's state folder, so a restart resumes after the last
committed micro-batch.  Outputs are written per micro-batch into ``batch=<id>`` folders
with overwrite: a batch replayed after a crash replaces its own earlier attempt, so each
input row is counted exactly once whatever the restarts.

The merge streams keep the curated table as a snapshot store.  A batch may carry rows of
days already merged (late files); the batch is then re-folded from the earliest day it
touches, starting at the snapshot of the day before, over every row landed so far for the
later days, and the table is written anew.  A batch of later days only, the usual case, reads
its own rows and writes the ids that they change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from lakesync.functions.expressions import day_key_from_parts, day_key_from_string_parts
from lakesync.operators.changes import compact_changes, latest_per_key
from lakesync.operators.replay import envelope_feed_conditions, op_feed_conditions
from lakesync.operators.text_lines import classify_lines, parsed_rows, rejected_lines
from lakesync.plans.curated import _ensure_loaded, commit_days, envelope_changes_by_day, op_changes_by_day
from lakesync.schemas import CHANGE_LINES, ENVELOPE_FEED, OBJECT_LISTING, OP_FEED
from lakesync.session import apply_job_settings, is_folder, materialize, new_work_dir, table_path
from lakesync.sources.listing import classify_objects
from lakesync.sources.snapshots import SnapshotStore

DEFAULT_FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int,
                pattern: str | None = None) -> DataFrame:
    """A Parquet file stream over the files landing in ``folder`` whose names match the
    glob ``pattern`` (every file when None)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def _source(spark: SparkSession, tables_dir: str, source: str | None, pattern: str | None,
            table: str) -> tuple[str, str | None]:
    """The folder and file pattern to stream: ``source`` when given, else the table's own
    folder, or its single file inside the tables folder."""
    if source is not None:
        return source, pattern
    path = table_path(tables_dir, table)
    return (path, pattern) if is_folder(spark, path) else (tables_dir, f"{table}.parquet")


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/batch={batch_id:012d}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's output; a replay of the same batch replaces it."""
    df.write.mode("overwrite").parquet(batch_folder(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Every batch written under ``folder`` (none yet: an empty frame of ``schema``)."""
    try:
        return spark.read.parquet(folder).drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything available now, checkpointing progress, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# Merging a stream of change files into the curated table.


class StreamingMerge:
    """The merge of a change stream into a snapshot store, one snapshot per change day."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, kept_by_day, day_of: Column,
                 conditions: tuple[Column, Column], feed_schema: StructType):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root.rstrip("/")
        self.kept_by_day = kept_by_day
        self.day_of = day_of
        self.conditions = conditions
        self.feed_schema = feed_schema
        self.store = SnapshotStore(spark, f"{self.root}/curated")
        self.landed = f"{self.root}/landed"
        self.batches = f"{self.root}/batches"

    def _landed(self, path: str) -> DataFrame:
        """Landed rows under ``path``; ``_day`` and ``batch`` are partition directories."""
        schema = StructType(self.feed_schema.fields + [StructField("_day", StringType()),
                                                       StructField("batch", StringType())])
        return self.spark.read.schema(schema).option("basePath", self.landed).parquet(path)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        raw_cols = [f.name for f in self.feed_schema.fields]
        # Landed rows are partitioned by day, so a re-fold reads only the days it re-merges.
        batch.select(*raw_cols, self.day_of.alias("_day")).write.mode("overwrite").partitionBy("_day").parquet(
            batch_folder(self.landed, batch_id))
        # Counted here and read several times by the merge: each key's newest changes are picked once and written.
        batch_days = materialize(self.kept_by_day(self._landed(batch_folder(self.landed, batch_id)).select(*raw_cols)), "kept-changes")
        # A batch holds rows of a few days; their keys are all the driver needs.
        counts = batch_days.groupBy("day_key").count().collect()
        days_in_batch = sorted(r["day_key"] for r in counts)
        log = self.spark.createDataFrame([(batch_id, r["day_key"], r["count"], _now()) for r in counts],
                                         "batch_id long, day_key string, kept_changes long, applied_at timestamp_ntz")
        if not days_in_batch:
            write_batch(log, self.batches, batch_id)
            return
        first = days_in_batch[0]
        load, merged = self.store.day_snapshots()
        earlier = [d for d in merged if d < first]
        if len(earlier) == len(merged):
            commit_days(self.store, batch_days, days_in_batch, self.conditions)
            write_batch(log, self.batches, batch_id)
            return
        landed_since = self._landed(self.landed).where(F.col("_day") >= F.lit(first))
        kept = self.kept_by_day(landed_since.select(*raw_cols)).where(F.col("day_key") >= F.lit(first))
        # The days to re-merge are the landed day partitions from the first one on (the kept
        # changes hold a row for every day that has a landed row); reading the partition
        # column alone reads no column data.
        days = sorted(r[0] for r in landed_since.select("_day").distinct().collect())
        commit_days(self.store, materialize(kept, "kept-changes"), days, self.conditions, merged[max(earlier)] if earlier else load)
        write_batch(log, self.batches, batch_id)

    def run(self, folder: str, pattern: str | None, files_per_batch: int) -> DataFrame:
        apply_job_settings(self.spark)
        _ensure_loaded(self.spark, self.tables_dir, self.store)
        stream = file_stream(self.spark, folder, self.feed_schema, files_per_batch, pattern)
        run_to_end(stream.writeStream.foreachBatch(self.apply), f"{self.root}/checkpoint")
        return self.store.read()


def stream_apply_op_changes(spark: SparkSession, tables_dir: str, source: str | None = None, pattern: str | None = None,
                            state_root: str | None = None, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Merge the op feed, read as a file stream of the files in folder ``source`` matching
    ``pattern`` (default: the table's own file), into the curated table;
    returns the table once every available file is processed."""
    root = state_root or new_work_dir(spark, "stream-op")
    day = day_key_from_parts("year", "month", "day")
    job = StreamingMerge(spark, tables_dir, root, op_changes_by_day, day, op_feed_conditions(), OP_FEED)
    return job.run(*_source(spark, tables_dir, source, pattern, "op_changes"), files_per_batch)


def stream_apply_envelope_changes(spark: SparkSession, tables_dir: str, source: str | None = None, pattern: str | None = None,
                                  state_root: str | None = None,
                                  files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Merge the envelope feed, read as a file stream, into the curated table; rows of
    unpadded partition days are not merged."""
    root = state_root or new_work_dir(spark, "stream-envelope")
    day = day_key_from_string_parts("year", "month", "day")
    job = StreamingMerge(spark, tables_dir, root, envelope_changes_by_day, day, envelope_feed_conditions(),
                         ENVELOPE_FEED)
    return job.run(*_source(spark, tables_dir, source, pattern, "envelope_changes"), files_per_batch)


# Running counts.

def _counts(state: DataFrame) -> DataFrame:
    return state.groupBy("day_key", "op").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.countDistinct("id").cast("long").alias("ids"),
        F.max("last_change").alias("last_change"),
    )


def stream_change_counts(spark: SparkSession, tables_dir: str, source: str | None = None, pattern: str | None = None,
                         state_root: str | None = None, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Running rows, distinct ids and newest change time per partition day and op.

    The running state is the per (day, op, id) partial counts of every batch; exact
    distinct ids need the ids, and keeping them pre-aggregated bounds the state by the
    distinct keys rather than the rows.  After each batch the counts of the days it touched
    are emitted to ``updates``."""
    root = (state_root or new_work_dir(spark, "stream-counts")).rstrip("/")
    apply_job_settings(spark)

    state_schema = StructType([StructField("op", StringType()), StructField("id", LongType()),
                               StructField("rows", LongType()), StructField("last_change", TimestampNTZType()),
                               StructField("day_key", StringType()), StructField("batch", StringType())])

    def read_state(days: list[str] | None = None) -> DataFrame:
        try:
            state = spark.read.schema(state_schema).option("basePath", f"{root}/state").parquet(f"{root}/state")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return spark.createDataFrame([], state_schema)
            raise
        return state if days is None else state.where(F.col("day_key").isin(days))

    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("day_key", day_key_from_parts("year", "month", "day"))
        partial = keyed.groupBy("day_key", "op", "id").agg(
            F.count(F.lit(1)).alias("rows"), F.max("cdc_timestamp").alias("last_change")
        )
        # The state is partitioned by day, so the update of the touched days reads only them.
        target = batch_folder(f"{root}/state", batch_id)
        partial.write.mode("overwrite").partitionBy("day_key").parquet(target)
        touched = [r[0] for r in spark.read.schema(state_schema).option("basePath", f"{root}/state")
                   .parquet(target).select("day_key").distinct().collect()]
        write_batch(_counts(read_state(touched)), f"{root}/updates", batch_id)

    folder, glob = _source(spark, tables_dir, source, pattern, "op_changes")
    stream = file_stream(spark, folder, OP_FEED, files_per_batch, glob)
    run_to_end(stream.writeStream.foreachBatch(apply), f"{root}/checkpoint")
    return _counts(read_state())


# Feed files seen in the landing listing.

FILE_DAYS = "day_key string, files bigint, bytes bigint, first_written timestamp_ntz, last_written timestamp_ntz"


def stream_new_feed_files(spark: SparkSession, tables_dir: str, source: str | None = None, pattern: str | None = None,
                          state_root: str | None = None, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Per feed day, non-empty data files seen so far, their bytes and first and last write.

    A streaming aggregation keyed by day holds the running values in the state store; each
    batch emits the days it changed, and the newest emission of a day is its value."""
    root = (state_root or new_work_dir(spark, "stream-files")).rstrip("/")
    apply_job_settings(spark)
    folder, glob = _source(spark, tables_dir, source, pattern, "object_listing")
    listing = file_stream(spark, folder, OBJECT_LISTING, files_per_batch, glob)
    per_day = classify_objects(listing).where(F.col("is_data")).groupBy("day_key").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.sum("size").cast("long").alias("bytes"),
        F.min("last_modified").alias("first_written"),
        F.max("last_modified").alias("last_written"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{root}/updates", batch_id)

    run_to_end(per_day.writeStream.outputMode("update").foreachBatch(apply), f"{root}/checkpoint")
    updates = read_batches(spark, f"{root}/updates", FILE_DAYS + ", batch_id long")
    newest = updates.groupBy("day_key").agg(F.max(F.struct("batch_id", "files", "bytes", "first_written",
                                                           "last_written")).alias("v"))
    return newest.select("day_key", "v.files", "v.bytes", "v.first_written", "v.last_written")


# Text files: typed rows and quarantine.

QUARANTINE = "file_name string, line_no bigint, partition_date string, line string, reason string"


def stream_quarantine_bad_lines(spark: SparkSession, tables_dir: str, source: str | None = None, pattern: str | None = None,
                                state_root: str | None = None,
                                files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Parse text change lines as they arrive: typed rows go to ``changes``, rejected lines
    to ``quarantine``; returns the quarantine once every available file is processed."""
    root = (state_root or new_work_dir(spark, "stream-lines")).rstrip("/")
    apply_job_settings(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch)
        staged = batch_folder(f"{root}/staged", batch_id)
        classified.write.mode("overwrite").parquet(staged)
        lines = spark.read.parquet(staged)
        write_batch(parsed_rows(lines), f"{root}/changes", batch_id)
        write_batch(rejected_lines(lines), f"{root}/quarantine", batch_id)

    folder, glob = _source(spark, tables_dir, source, pattern, "change_lines")
    stream = file_stream(spark, folder, CHANGE_LINES, files_per_batch, glob)
    run_to_end(stream.writeStream.foreachBatch(apply), f"{root}/checkpoint")
    return read_batches(spark, f"{root}/quarantine", QUARANTINE)


def stream_parsed_lines(spark: SparkSession, state_root: str) -> DataFrame:
    """The typed change rows a ``stream_quarantine_bad_lines`` run wrote under ``state_root``."""
    return spark.read.parquet(f"{state_root.rstrip('/')}/changes").drop("batch")


# Newest change per id.

COMPACT_ORDER = ["cdc_timestamp", "day_key", "op", "id", "sport_type_name", "home_team_id", "away_team_id",
                 "location_id", "start_date_time", "start_date", "sold_out"]


def stream_latest_change_per_key(spark: SparkSession, tables_dir: str, source: str | None = None, pattern: str | None = None,
                                 state_root: str | None = None,
                                 files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """The newest op-feed change per non-null id, kept in the state store across batches.

    The streaming aggregation holds one row per id; each batch emits the ids whose newest
    change moved.  The newest emission per id, by the same ordering, is the answer."""
    root = (state_root or new_work_dir(spark, "stream-latest")).rstrip("/")
    apply_job_settings(spark)
    folder, glob = _source(spark, tables_dir, source, pattern, "op_changes")
    stream = file_stream(spark, folder, OP_FEED, files_per_batch, glob)
    newest = compact_changes(stream)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/updates", batch_id)

    run_to_end(newest.writeStream.outputMode("update").foreachBatch(apply), f"{root}/checkpoint")
    updates = read_batches(spark, f"{root}/updates", compact_changes(spark.createDataFrame([], OP_FEED)).schema)
    final = latest_per_key(updates.select(*COMPACT_ORDER), ["id"], ["cdc_timestamp", "day_key"], keep_null_keys=False)
    return final.select(*compact_changes(spark.createDataFrame([], OP_FEED)).columns)
