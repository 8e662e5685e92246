"""Alerts for ticket buyers, raised from the change feed as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.operators.changes import latest_per_key
from lakesync.schemas import FULL_LOAD_COLUMNS, OP_FEED
from lakesync.session import apply_job_settings, new_work_dir
from lakesync.sources.tables import read_table
from lakesync.streaming.jobs import DEFAULT_FILES_PER_BATCH, _source, file_stream, read_batches, run_to_end, write_batch

#: Changes that one task compares, about.
ROWS_PER_PART = 250_000
ALERTS = "id long, alerted_at timestamp_ntz, alert string, start_date_time timestamp_ntz"


def find_alerts(listed: DataFrame, changes: DataFrame, changed: DataFrame) -> DataFrame:
    """What ``changes`` mean to buyers of the events in ``changed(id)``; ``listed`` has one row per event.

    Changes apply in the order of their cdc_timestamp, then of their columns; those before the event
    was listed, without an id or without a time are left out, and equal ones count once.  Each change
    is compared with the one before it.  That is looked up within a day, and for a day's first change
    among the last ones of the event's days.  Changes are only ever brought together by event and day,
    so that no task holds all changes of a busy event."""
    rest = [c for c in FULL_LOAD_COLUMNS if c not in ("cdc_timestamp", "id")]
    types = {f.name: f.dataType for f in OP_FEED}
    there = lambda now: ~now["op"].eqNullSafe("D")
    state = lambda now, there: F.struct(there.alias("there"), now["sold_out"].alias("sold_out"), now["start_date_time"].alias("start_date_time"))
    rows = changes.where("id is not null and cdc_timestamp is not null")
    # The parts grow in number with the changes, not in size.
    parts = max(changes.count() // ROWS_PER_PART + 1, changes.sparkSession.sparkContext.defaultParallelism)
    rows = rows.select("id", F.to_date("cdc_timestamp").alias("date"), F.struct("cdc_timestamp", *rest).alias("now"))
    rows = rows.repartition(parts, "id", "date")
    values = F.struct(*(F.col(c).cast(types[c]).alias(c) for c in ("sold_out", "start_date_time")))
    first = listed.select("id", F.col("cdc_timestamp").alias("listed_at"), state(values, F.lit(True)).alias("first"))

    # An event's days: a day whose last change came before the listing has no change that counts.
    last = F.max("now")
    days = rows.groupBy("id", "date").agg(state(last, there(last)).alias("last"), F.max("now.cdc_timestamp").alias("last_at"))
    days = days.repartition(parts, "id").join(changed, "id", "left_semi").join(first, "id", "left")
    days = days.where("listed_at is null or last_at >= listed_at")
    earlier = F.lag("last").over(Window.partitionBy("id").orderBy("date"))
    days = days.select("id", "date", "listed_at", F.coalesce(earlier, "first").alias("earlier"))

    rows = rows.join(days, ["id", "date"]).where("listed_at is null or now.cdc_timestamp >= listed_at")
    rows = rows.withColumn("previous", F.lag("now").over(Window.partitionBy("id", "date").orderBy("now")))
    rows = rows.where("previous is null or previous != now").withColumn("there", there(F.col("now")))
    before = F.when(F.col("previous").isNull(), F.col("earlier")).otherwise(state(F.col("previous"), there(F.col("previous"))))
    rows = rows.withColumn("before", before)
    was = F.coalesce("before.there", F.lit(False))
    was_sold = was & F.col("before.sold_out").eqNullSafe(1)
    alerts = F.array_compact(F.array(
        F.when(~was & F.col("there"), "New Ticket Listed"),
        F.when(was & ~F.col("there"), "Ticket Cancelled"),
        F.when(F.col("there") & (F.col("now.sold_out") == 1) & ~was_sold, "Ticket Sold Out"),
        F.when(was & F.col("there") & (F.col("now.start_date_time") != F.col("before.start_date_time")), "Event Rescheduled"),
    ))
    return rows.select("id", F.col("now.cdc_timestamp").alias("alerted_at"), F.explode(alerts).alias("alert"), "now.start_date_time")


def stream_ticket_alerts(spark: SparkSession, tables_dir: str, source: str | None = None, pattern: str | None = None,
                         state_root: str | None = None, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Events newly listed, sold out, rescheduled or cancelled, from the op feed read as a file stream.

    Each micro-batch writes the alerts of the events it changes, which take the place of these events'
    earlier ones: a late change thereby corrects them.  A batch that is run again after a stop replaces
    its own output, so that no alert is lost or repeated.  Returns the alerts that hold in the end."""
    root = (state_root or new_work_dir(spark, "stream-alerts")).rstrip("/")
    apply_job_settings(spark)
    listed = latest_per_key(read_table(spark, tables_dir, "event_dump"), ["id"], ["cdc_timestamp"], keep_null_keys=False)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OP_FEED if f.name in FULL_LOAD_COLUMNS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*FULL_LOAD_COLUMNS).where("id is not null"), f"{root}/changes", batch_id)
        changed = spark.read.schema(schema).parquet(f"{root}/changes/batch={batch_id:012d}").select("id").distinct()
        landed = read_batches(spark, f"{root}/changes", schema)
        alerts = find_alerts(listed, landed, changed)
        # Every changed event has a row without an alert, which takes back the alerts it had.
        rows = alerts.unionByName(changed, allowMissingColumns=True)
        write_batch(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{root}/alerts", batch_id)

    folder, glob = _source(spark, tables_dir, source, pattern, "op_changes")
    stream = file_stream(spark, folder, OP_FEED, files_per_batch, glob)
    run_to_end(stream.writeStream.foreachBatch(apply), f"{root}/checkpoint")
    alerts = read_batches(spark, f"{root}/alerts", f"{ALERTS}, batch_id long")
    newest = alerts.groupBy("id").agg(F.max("batch_id").alias("batch_id"))
    return alerts.join(newest, ["id", "batch_id"], "left_semi").where("alert is not null").drop("batch_id")
