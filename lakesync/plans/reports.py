"""Reports over the change feeds and the curated table: data checks, lateness, key
statistics, the change dashboard, the before/after diff, and sketch-based estimates.

Every report is a short chain of aggregates.  Where a report needs something per key that
could be large for a hot key (distinct values, ties, set comparisons), it first aggregates
by (key, value) so Spark combines repeats map-side and the shuffle is spread over values,
then reduces per key over rows that are already distinct.  Per-key results are bounded
(counts, flags, at most one entry per table column), never a collected list of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions.expressions import (
    change_time,
    day_key_from_parts,
    epoch_millis,
    is_iso8601_datetime,
    strip,
)
from lakesync.operators.merge import MatchedDelete, MatchedUpdate, NotMatchedInsert, merge, s, t
from lakesync.operators.changes import day_filter_int, latest_per_key
from lakesync.plans.curated import curated_table, final_curated
from lakesync.schemas import CURATED_COLUMNS, ENVELOPE_FEED, FULL_LOAD_COLUMNS, OP_FEED
from lakesync.session import apply_job_settings, materialize, new_work_dir
from lakesync.sources.tables import read_table

ENVELOPE_OPS = ["c", "u", "d", "r"]


def _rules_array(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition holds (a NULL condition counts as broken)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )


# Feed checks.


def envelope_rules() -> list[tuple[str, Column]]:
    """Row rules of the envelope feed, each a condition that is true when the row breaks it."""
    op = F.col("__op")
    is_delete = F.coalesce(op == F.lit("d"), F.lit(False))
    return [
        ("null_id", F.col("id").isNull()),
        ("bad_op", op.isNull() | ~op.isin(*ENVELOPE_OPS)),
        ("deleted_mismatch", F.col("__deleted").isNull() | ((F.col("__deleted") == F.lit("true")) != is_delete)),
        ("bad_start_time", ~is_iso8601_datetime(F.col("start_date_time"))),
        ("bad_change_time", change_time(F.col("cdc_timestamp")).isNull()),
        ("unpadded_partition", ~(F.col("month").rlike(r"^\d{2}$") & F.col("day").rlike(r"^\d{2}$"))),
    ]


def validate_envelope_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per envelope rule: rows breaking it (0 if none does) and their distinct non-null ids.  Rows breaking
    any rule are written, with the list of their rules, to a quarantine table first."""
    apply_job_settings(spark)
    out_dir = out_dir or new_work_dir(spark, "envelope-quarantine")
    envelope = read_table(spark, tables_dir, "envelope_changes")
    checked = envelope.withColumn("broken_rules", _rules_array(envelope_rules()))
    checked.where(F.size("broken_rules") > 0).write.mode("errorifexists").parquet(out_dir)
    quarantined = spark.read.parquet(out_dir)
    per_rule = quarantined.select("id", F.explode("broken_rules").alias("rule")).groupBy("rule").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids")
    )
    rules = spark.createDataFrame([(name,) for name, _ in envelope_rules()], "rule string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "ids")]
    return rules.join(per_rule, "rule", "left").select("rule", *counts)


def ticket_status_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope rows whose trimmed, lower-cased ticket status contradicts sold_out or __op."""
    status = F.lower(strip("ticket_status"))
    op = F.col("__op")
    sold = F.col("sold_out")

    def not_eq(c: Column, v) -> Column:
        return F.coalesce(c != F.lit(v), F.lit(True))

    inconsistent = (
        ((status == "sold_out") & not_eq(sold, 1))
        | ((status == "on_sale") & not_eq(sold, 0))
        | ((status == "cancelled") & not_eq(op, "d"))
        | ((op == "d") & not_eq(status, "cancelled"))
    )
    envelope = read_table(spark, tables_dir, "envelope_changes")
    return envelope.where(F.coalesce(inconsistent, F.lit(False))).select(
        "id", "__op", "sold_out", "ticket_status", "year", "month", "day"
    )


def late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition day and lateness in days: op-feed rows whose change day is before the
    partition day, and their distinct ids."""
    feed = read_table(spark, tables_dir, "op_changes")
    day_key = day_key_from_parts("year", "month", "day")
    late = feed.select(
        "id", day_key.alias("day_key"),
        F.datediff(day_key.try_cast("date"), F.to_date("cdc_timestamp")).alias("days_late"),
    ).where(F.col("days_late") > 0)
    return late.groupBy("day_key", F.col("days_late").cast("int").alias("days_late")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.countDistinct("id").cast("long").alias("ids")
    )


def duplicate_keys_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and id with two or more op-feed rows: rows, distinct rows, and whether two
    distinct rows share the greatest cdc_timestamp (NULL oldest)."""
    feed = read_table(spark, tables_dir, "op_changes").where(F.col("id").isNotNull())
    keyed = feed.withColumn("day_key", day_key_from_parts("year", "month", "day"))
    cols = [f.name for f in OP_FEED.fields]
    per_value = keyed.groupBy("day_key", *cols).agg(F.count(F.lit(1)).alias("_n"))
    per_time = per_value.groupBy("day_key", "id", "cdc_timestamp").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_values")
    )
    newest = F.max(F.struct(F.col("cdc_timestamp").isNotNull(), F.col("cdc_timestamp"), F.col("_values")))
    per_key = per_time.groupBy("day_key", "id").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_values").cast("long").alias("distinct_rows"),
        newest.alias("_newest"),
    )
    return per_key.where(F.col("rows") >= 2).select(
        "day_key", "id", "rows", "distinct_rows", (F.col("_newest._values") >= 2).alias("tied")
    )


def most_changed_ids(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` ids with most op-feed rows (ties: smaller id first), with distinct days."""
    feed = read_table(spark, tables_dir, "op_changes").where(F.col("id").isNotNull())
    per_day = feed.groupBy("id", day_key_from_parts("year", "month", "day").alias("day_key")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_id = per_day.groupBy("id").agg(
        F.sum("_n").cast("long").alias("changes"), F.count("day_key").cast("long").alias("days")
    )
    # orderBy + limit plans as a distributed top-k: k rows per partition, then one merge.
    top = per_id.orderBy(F.col("changes").desc(), F.col("id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("id").asc())).cast("int")
    return top.select(rank.alias("rank"), "id", "changes", "days")


# Dashboard and diff against the replayed table.

DASHBOARD_LABELS = ["current_ticket_status", "ticket_cancelled", "new_tickets"]


def change_dashboard_rows(raw: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct raw rows with the dashboard's three labels, from pairing raw and current
    rows on equal id (a full outer pairing, NULL ids unmatched).

    The labels of a pair depend on the current side only through its sold_out and whether
    it exists, so the current table is reduced to its distinct (id, sold_out) pairs before
    the join.  Each raw row then meets a handful of rows, however many current rows share
    its id, and current-only rows collapse to at most two label rows.
    """
    c_vals = current.where(F.col("id").isNotNull()).groupBy("id", "sold_out").agg(F.lit(True).alias("_c"))
    c_vals = c_vals.select("id", F.col("sold_out").alias("c_sold_out"), "_c")
    raw_keyed = raw.where(F.col("id").isNotNull())
    paired = raw_keyed.join(c_vals, "id", "left")

    def labels(r_sold: Column, c_sold: Column, r_present: Column, c_present: Column) -> list[Column]:
        sold_out = F.when(r_sold.isNotNull() & c_sold.isNotNull() & (r_sold.cast("int") != c_sold),
                          F.lit("Ticket Sold Out")).otherwise(F.lit("Ticket Selling"))
        cancelled = F.when(c_present, F.lit("Ticket Valid")).otherwise(F.lit("Ticket Cancelled"))
        new = F.when(~r_present & c_present, F.lit("New Ticket Listed"))
        return [sold_out.alias(DASHBOARD_LABELS[0]), cancelled.alias(DASHBOARD_LABELS[1]),
                new.cast("string").alias(DASHBOARD_LABELS[2])]

    matched = paired.select(
        *FULL_LOAD_COLUMNS,
        *labels(F.col("sold_out"), F.col("c_sold_out"), F.lit(True), F.col("_c").isNotNull()),
    )
    null_raw = raw.where(F.col("id").isNull()).select(
        *FULL_LOAD_COLUMNS, *labels(F.col("sold_out"), F.lit(None).cast("int"), F.lit(True), F.lit(False))
    )
    raw_ids = raw_keyed.select("id").distinct()
    only_current = current.where(F.col("id").isNotNull()).join(raw_ids, "id", "left_anti").select(F.lit(True).alias("_c"))
    null_current = current.where(F.col("id").isNull()).select(F.lit(False).alias("_c"))
    raw_types = {f.name: f.dataType for f in raw.schema.fields}
    empty_raw = [F.lit(None).cast(raw_types[c]).alias(c) for c in FULL_LOAD_COLUMNS]
    current_only = only_current.unionByName(null_current).distinct().select(
        *empty_raw, *labels(F.lit(None).cast("int"), F.lit(None).cast("int"), F.lit(False), F.col("_c"))
    )
    return matched.unionByName(null_raw).unionByName(current_only).distinct()


def change_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change dashboard of the full-load dump against the table after the op replay."""
    # The replayed table feeds three branches; it is computed once and written.
    current = materialize(final_curated(spark, tables_dir), "replayed")
    return change_dashboard_rows(read_table(spark, tables_dir, "event_dump"), current)


def dashboard_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard rows and distinct raw ids per combination of the three labels."""
    rows = change_dashboard(spark, tables_dir)
    return rows.groupBy(*DASHBOARD_LABELS).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.countDistinct("id").cast("long").alias("ids")
    )


def column_set_diff(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Per non-null key on either side: 'inserted', 'deleted', 'unchanged' or 'updated', and
    the columns (table order) whose sets of values differ between the sides, NULLs equal.

    Sets are compared without collecting them: each (key, column, value) and each (key, row
    value) is counted once per side, so a value is in one set only when one side's flag is
    missing.  Only the changed column positions (at most one per column) reach a per-key list.
    """
    cols = [c for c in before.columns if c != key]
    b = before.where(F.col(key).isNotNull()).select(key, *cols, F.lit(1).alias("_b"), F.lit(0).alias("_a"))
    a = after.where(F.col(key).isNotNull()).select(key, *cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    both = b.unionByName(a)
    rows = both.groupBy(key, *cols).agg(F.max("_b").alias("_b"), F.max("_a").alias("_a"))
    per_key = rows.groupBy(key).agg(
        F.max("_b").alias("_in_b"), F.max("_a").alias("_in_a"),
        F.min(F.col("_b") * F.col("_a")).alias("_all_shared"),
    )
    # Only keys on both sides whose row sets differ need the per-column comparison; most
    # keys of a replay are unchanged, so far fewer rows are exploded into cells.
    differing = per_key.where((F.col("_in_b") == 1) & (F.col("_in_a") == 1) & (F.col("_all_shared") == 0)).select(key)
    cells = rows.join(differing, key, "left_semi").select(
        key, "_b", "_a",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("pos"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)
        ])).alias("cell"),
    )
    per_cell = cells.groupBy(key, "cell.pos", "cell.v").agg(F.max("_b").alias("_b"), F.max("_a").alias("_a"))
    changed_pos = per_cell.where(F.col("_b") != F.col("_a")).groupBy(key).agg(
        F.array_sort(F.collect_set("pos")).alias("_pos")
    )
    names = F.array(*[F.lit(c) for c in cols])
    changed = F.transform(F.coalesce(F.col("_pos"), F.array().cast("array<int>")), lambda p: F.element_at(names, p + 1))
    change = (
        F.when(F.col("_in_b") == 0, "inserted").when(F.col("_in_a") == 0, "deleted")
        .when(F.col("_all_shared") == 1, "unchanged").otherwise("updated")
    )
    return per_key.join(changed_pos, key, "left").select(
        key, change.alias("change"),
        F.when(F.col("_in_b") == 1, F.when(F.col("_in_a") == 1, changed)).alias("changed_columns"),
    )


def change_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id labelled by how the op replay changed it, with the columns that changed."""
    return column_set_diff(curated_table(spark, tables_dir), materialize(final_curated(spark, tables_dir), "replayed"))


# Estimates.


def approx_distinct_ids_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per envelope day: exact rows and a HyperLogLog++ estimate of distinct non-null ids
    (relative standard deviation ``rsd``)."""
    envelope = read_table(spark, tables_dir, "envelope_changes")
    return envelope.groupBy(day_key_from_parts("year", "month", "day").alias("day_key")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids"),
    )


def change_lag_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per envelope day: rows with a readable capture time and source time, and the 50th,
    90th and 99th percentile lag in milliseconds, by a quantile sketch whose rank error
    is at most ``1 / accuracy`` of the rows."""
    envelope = read_table(spark, tables_dir, "envelope_changes")
    lag = epoch_millis(change_time(F.col("cdc_timestamp"))) - F.col("__source_ts_ms")
    lags = envelope.select(day_key_from_parts("year", "month", "day").alias("day_key"), lag.alias("lag")).where(
        F.col("lag").isNotNull()
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("day_key").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")).select(
        "day_key", "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_heavy_ids(spark: SparkSession, tables_dir: str, share: float = 0.0075) -> DataFrame:
    """Ids holding at least ``share`` of the envelope rows with a non-null id, with counts.

    Counts are exact per id (a partial aggregate, so a hot id is pre-summed per task); the
    threshold sits between the share that must be reported (1%) and the share that must
    not (0.5%), so the answer is safe however the counts fall.
    """
    envelope = read_table(spark, tables_dir, "envelope_changes").where(F.col("id").isNotNull())
    counts = envelope.groupBy("id").agg(F.count(F.lit(1)).alias("est"))
    total = counts.agg(F.sum("est")).first()[0] or 0
    return counts.where(F.col("est") >= F.lit(share * total)).select("id", F.col("est").cast("long"))


# A merge with clauses chosen by the caller.


def merge_with_custom_clauses(spark: SparkSession, tables_dir: str, day: str = "2022-09-05") -> DataFrame:
    """Merge one op-feed day into the curated table under clauses a caller picked:

    * keys: id;
    * when matched and op is 'D' or 'd': delete;
    * when matched and the change's start differs from the row's: update the start columns;
    * when matched otherwise: update sold_out only;
    * when not matched and op is 'I' or 'U': insert every column the change carries.
    """
    source = latest_per_key(read_table(spark, tables_dir, "op_changes").where(day_filter_int(day)), ["id"],
                            ["cdc_timestamp"])
    source = source.select(*[c for c in source.columns if c in CURATED_COLUMNS or c == "op"])
    matched = [
        MatchedDelete(s("op").isin("D", "d")),
        MatchedUpdate({"start_date_time": s("start_date_time"), "start_date": s("start_date")},
                      ~s("start_date_time").eqNullSafe(t("start_date_time"))),
        MatchedUpdate({"sold_out": s("sold_out")}),
    ]
    not_matched = [NotMatchedInsert({c: s(c) for c in CURATED_COLUMNS}, s("op").isin("I", "U"))]
    return merge(curated_table(spark, tables_dir), source, ["id"], matched, not_matched)


__all__ = ["ENVELOPE_FEED"]


def sell_out_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each event first sold out after the full load, and how many hours before its start.

    A change that is not a delete ('D') and says sold out counts; events already sold out in the dump are
    left out.  Of changes at the same time, the latest start counts.  The earliest change per id is a
    partial aggregate, so an id with many changes leaves one row per task."""
    apply_job_settings(spark)
    sold = read_table(spark, tables_dir, "op_changes").where(
        (F.col("sold_out") == 1) & F.col("id").isNotNull() & F.col("cdc_timestamp").isNotNull() & ~F.col("op").eqNullSafe("D"))
    latest_start = -F.unix_micros(F.col("start_date_time").cast("timestamp"))
    first = sold.groupBy("id").agg(F.min(F.struct(
        F.col("cdc_timestamp").alias("sold_out_at"), F.col("start_date_time").isNull().alias("no_start"),
        latest_start.alias("latest"), "start_date_time")).alias("first"))
    loaded = read_table(spark, tables_dir, "event_dump").where("sold_out = 1").select("id").distinct()
    hours = F.timestamp_diff("MICROSECOND", F.col("first.sold_out_at"), F.col("first.start_date_time")) / F.lit(3_600_000_000.0)
    return first.join(loaded, "id", "left_anti").select(
        "id", "first.sold_out_at", "first.start_date_time", hours.alias("hours_before_start"))
