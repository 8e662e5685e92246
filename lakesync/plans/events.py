"""Reports on the ticketed events behind the feeds: how they stood at the source, how many were on
sale each day, and every feed's changes in one log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions.expressions import day_key_from_parts, tidy_name, wall_clock
from lakesync.operators.history import build_segments
from lakesync.operators.replay import op_feed_conditions
from lakesync.operators.text_lines import classify_lines, parsed_rows
from lakesync.plans.curated import _feed_days, _number_days, curated_table, op_changes_by_day
from lakesync.schemas import CURATED, FULL_LOAD_COLUMNS, OP_FEED
from lakesync.session import apply_job_settings, materialize
from lakesync.sources.tables import read_table

_TYPES = {f.name: f.dataType for f in OP_FEED}


def _feed_columns(rows: DataFrame, *more: Column) -> DataFrame:
    """The ten columns that all feeds share, in the op feed's types."""
    return rows.select(*more, *(F.col(c).cast(_TYPES[c]).alias(c) for c in FULL_LOAD_COLUMNS))


def source_state_as_of(spark: SparkSession, tables_dir: str, instant: str = "2022-09-20 12:00:00") -> DataFrame:
    """The events as they stood at the source at ``instant``, by when changes happened.

    An event is its newest version up to then, whichever day delivered it: the greatest cdc_timestamp
    (NULL oldest), a change before a dump row, then the greatest row.  An event whose newest version is
    a delete ('D') is gone; rows without an id are left out.  The newest version per id is a partial
    aggregate, so an id with many changes leaves one row per task."""
    apply_job_settings(spark)
    dump = _feed_columns(read_table(spark, tables_dir, "event_dump"), F.lit(0).alias("changed"))
    changes = _feed_columns(read_table(spark, tables_dir, "op_changes"), F.lit(1).alias("changed"))
    known = F.col("cdc_timestamp").isNull() | (F.col("cdc_timestamp") <= F.lit(instant).cast("timestamp_ntz"))
    versions = dump.union(changes).where(F.col("id").isNotNull() & known)
    version = F.struct("cdc_timestamp", "changed", *(c for c in FULL_LOAD_COLUMNS if c not in ("cdc_timestamp", "id")))
    newest = versions.groupBy("id").agg(F.max(version).alias("v")).select("id", "v.*")
    return newest.where((F.col("changed") == 0) | ~F.col("op").eqNullSafe("D")).select(*CURATED.fieldNames())


def unify_change_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text, op and envelope feeds as one typed change log, each change once.

    ``action`` is what a merge does with the change, ``deliveries`` how many rows brought it: these add
    up to the rows read.  Envelope times are text; their wall-clock part counts, and what reads as no
    time is NULL."""
    apply_job_settings(spark)
    none = F.lit(None).cast("long").alias("source_ts_ms")
    deleted = F.when(F.col("op").eqNullSafe("D"), "delete").otherwise("upsert").alias("action")
    day = day_key_from_parts("year", "month", "day").alias("day_key")
    text = parsed_rows(classify_lines(read_table(spark, tables_dir, "change_lines")))
    text = _feed_columns(text, F.lit("text").alias("feed"), F.col("partition_date").alias("day_key"), deleted, none)
    op = _feed_columns(read_table(spark, tables_dir, "op_changes"), F.lit("op").alias("feed"), day, deleted, none)
    envelope = read_table(spark, tables_dir, "envelope_changes")
    starts = wall_clock("start_date_time")
    envelope = envelope.withColumns({"cdc_timestamp": wall_clock("cdc_timestamp"), "start_date_time": starts, "start_date": starts.cast("date")})
    action = F.when(F.col("__op") == "d", "delete").when(F.col("__op") == "c", "upsert").otherwise("update").alias("action")
    envelope = _feed_columns(envelope, F.lit("envelope").alias("feed"), day, action, F.col("__source_ts_ms").alias("source_ts_ms"))
    columns = ["feed", "day_key", "action", "cdc_timestamp", "source_ts_ms", *(c for c in FULL_LOAD_COLUMNS if c not in ("op", "cdc_timestamp"))]
    changes = text.union(op).union(envelope).select(*columns)
    return changes.groupBy(*columns).agg(F.count("*").alias("deliveries"))


def daily_ticket_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events listed, sold out, new and cancelled per feed day and sport, as the days are merged.

    ``events`` and ``sold_out`` count ids with a row of the sport after the day's merge; ``new_events``
    those among them that had no row of any sport before it, ``cancelled`` those that lost their last.
    Sports count without case and white space around them.

    Events are not repeated for every day: each stretch of days in which an event keeps its rows adds
    one where it begins and takes one off where it ends, and these are summed along the days."""
    apply_job_settings(spark)
    kept = materialize(op_changes_by_day(read_table(spark, tables_dir, "op_changes")), "kept-changes")
    days = _feed_days(kept)
    history = build_segments(curated_table(spark, tables_dir), _number_days(kept, days), *op_feed_conditions())
    sold = F.max(F.coalesce((F.col("sold_out") == 1).cast("int"), F.lit(0))).alias("sold")
    stays = history.where("id is not null and copies > 0").groupBy("id", tidy_name("sport_type_name").alias("sport"), "from_snap", "to_snap").agg(sold)
    edges = F.explode(F.array(F.struct(F.col("from_snap").alias("at"), F.lit(1).alias("n")), F.struct(F.col("to_snap").alias("at"), F.lit(-1).alias("n"))))
    edges = stays.select("id", "sport", "sold", edges.alias("edge")).select("id", "sport", "sold", "edge.*").where("at is not null")
    # An event that both ends and begins a stretch on a day was there before and is there after.
    same = Window.partitionBy("id", "at")
    edges = edges.withColumns({"begins": F.max("n").over(same) == 1, "ends": F.min("n").over(same) == -1})
    per_day = edges.groupBy("sport", "at").agg(
        F.sum("n").alias("events"),
        F.sum(F.col("n") * F.col("sold")).alias("sold_out"),
        F.count_if((F.col("n") == 1) & ~F.col("ends")).alias("new_events"),
        F.count_if((F.col("n") == -1) & ~F.col("begins")).alias("cancelled"),
    )
    along = Window.partitionBy("sport").orderBy("at")
    per_day = per_day.withColumns({c: F.sum(c).over(along) for c in ("events", "sold_out")})
    per_day = per_day.withColumns({"before": F.lag("events", 1, 0).over(along), "until": F.lead("at", 1, len(days) + 1).over(along)})
    # Days without an edge repeat the counts of the day before.
    every_day = per_day.withColumn("day", F.explode(F.sequence("at", F.col("until") - 1)))
    changed = F.col("day") == F.col("at")
    every_day = every_day.where((F.col("day") > 0) & ((F.col("events") > 0) | (changed & (F.col("before") > 0))))
    names = spark.createDataFrame(list(enumerate(days, 1)), "day int, day_key string")
    flows = [F.when(changed, F.col(c)).otherwise(0).cast("long").alias(c) for c in ("new_events", "cancelled")]
    return every_day.join(F.broadcast(names), "day").select("day_key", "sport", "events", "sold_out", *flows)
