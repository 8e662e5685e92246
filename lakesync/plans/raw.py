"""Jobs on the raw inputs: read feed days, preview, validate and dedupe the dump, parse the
text change files, and declare the raw and curated tables in the catalog.

Reads select days with filters on the partition columns only, so on a feed stored in
year=/month=/day= directories Spark prunes every other day before opening a file.
Validation and dedupe are aggregates over whole rows: Spark combines repeats map-side
before the shuffle, so a hot id costs one row per distinct value per task, not one per
repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakesync.operators.changes import day_filter_int, day_filter_padded
from lakesync.operators.text_lines import classify_lines, parsed_rows, rejected_lines
from lakesync.schemas import CHANGE_LINES, CURATED, ENVELOPE_FEED, FULL_LOAD, FULL_LOAD_COLUMNS, PARTITION_COLUMNS
from lakesync.session import apply_job_settings, new_work_dir, shared_root
from lakesync.sources.catalog import TEXT_TABLE
from lakesync.sources.tables import read_table

DEFAULT_DAY = "2022-09-05"

# Where the catalog's locations point: the landing bucket's address, before the object key.
LANDING_ROOT = "objstore://cdc-landing/"


CLASSIFIED_LINES = StructType([*CHANGE_LINES.fields, StructField("status", StringType()), *FULL_LOAD.fields])


def read_op_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Every op-feed row of ``day``; partition values compare as integers ('9' = '09')."""
    return read_table(spark, tables_dir, "op_changes").where(day_filter_int(day))


def read_envelope_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Every envelope-feed row stored under ``day``'s exact zero-padded partition strings."""
    return read_table(spark, tables_dir, "envelope_changes").where(day_filter_padded(day))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """``n`` rows of the full-load dump as read with its declared schema."""
    return read_table(spark, tables_dir, "event_dump").limit(n)


def dedupe_full_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct dump row over all ten columns, NULLs equal, text byte for byte."""
    return read_table(spark, tables_dir, "event_dump").distinct()


def validate_full_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule and id, the dump rows failing it.

    Rules: 'null_id', 'duplicate_id' (an id with two or more different rows; every row of
    the id counts), 'date_mismatch' (start_date is not the date of start_date_time),
    'bad_op' (op is not exactly 'I') and 'bad_sold_out' (sold_out not NULL, 0 or 1).
    """
    dump = read_table(spark, tables_dir, "event_dump")
    row_rules = [
        ("null_id", F.col("id").isNull()),
        ("date_mismatch", F.col("start_date").isNotNull() & F.col("start_date_time").isNotNull()
         & (F.col("start_date") != F.to_date("start_date_time"))),
        ("bad_op", F.coalesce(F.col("op") != F.lit("I"), F.lit(True))),
        ("bad_sold_out", F.col("sold_out").isNotNull() & ~F.col("sold_out").isin(0, 1)),
    ]
    failing = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in row_rules]), lambda r: r.isNotNull()
    )
    per_row = (
        dump.select("id", F.explode(failing).alias("rule"))
        .groupBy("rule", "id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_value = dump.where(F.col("id").isNotNull()).groupBy(*FULL_LOAD_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    duplicates = (
        per_value.groupBy("id")
        .agg(F.count(F.lit(1)).alias("_values"), F.sum("_n").alias("rows"))
        .where(F.col("_values") >= 2)
        .select(F.lit("duplicate_id").alias("rule"), "id", "rows")
    )
    return per_row.unionByName(duplicates).select("rule", "id", F.col("rows").cast("long"))


# Text change files.


def stage_text_changes(spark: SparkSession, lines: DataFrame, out_dir: str | None = None) -> str:
    """Classify every line once and write the result under ``out_dir`` by status; returns
    the folder.  Parsed rows and the quarantine are then read from it without parsing again."""
    apply_job_settings(spark)
    out_dir = out_dir or new_work_dir(spark, "text-changes")
    classify_lines(lines).write.mode("errorifexists").partitionBy("status").parquet(f"{out_dir}/lines")
    return out_dir


def staged_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The classified lines that ``stage_text_changes`` wrote; none give an empty frame."""
    return spark.read.schema(CLASSIFIED_LINES).parquet(f"{out_dir}/lines")


def write_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write the rejected lines of a staged run to its quarantine table and read it back."""
    target = f"{out_dir}/quarantine"
    rejected = rejected_lines(staged_lines(spark, out_dir))
    rejected.write.mode("errorifexists").parquet(target)
    return spark.read.schema(rejected.schema).parquet(target)


def parse_change_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed change rows of every text line with ten fields, file, line and day kept.
    Rejected lines are set aside in the run's quarantine table."""
    out_dir = stage_text_changes(spark, read_table(spark, tables_dir, "change_lines"), out_dir)
    write_quarantine(spark, out_dir)
    return parsed_rows(staged_lines(spark, out_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text lines that cannot be loaded cleanly, with reason 'field_count' or 'bad_value',
    written to the quarantine table."""
    out_dir = stage_text_changes(spark, read_table(spark, tables_dir, "change_lines"), out_dir)
    return write_quarantine(spark, out_dir)


def read_text_changes_day(spark: SparkSession, tables_dir: str, day: str = "2022-09-22") -> DataFrame:
    """Parsed rows of the text table's partition ``day``, read from the files under the
    location the catalog records for it and labelled ``day`` wherever they sit."""
    catalog = read_table(spark, tables_dir, "catalog_partitions")
    # One catalog row per (table, partition): a handful of locations at most.
    rows = (
        catalog.where((F.col("table_name") == TEXT_TABLE) & (F.col("partition_values") == F.lit(day)))
        .select("location").distinct().collect()
    )
    lines = read_table(spark, tables_dir, "change_lines")
    prefixes = [r[0][len(LANDING_ROOT):] for r in rows if r[0].startswith(LANDING_ROOT)]
    if not prefixes:
        selected = lines.where(F.lit(False))
    else:
        cond = F.lit(False)
        for p in prefixes:
            cond = cond | F.col("file_name").startswith(p)
        selected = lines.where(cond)
    parsed = parsed_rows(classify_lines(selected))
    return parsed.withColumn("partition_date", F.lit(day))


# Catalog declarations.

RAW_NAMESPACE = "raw_tickets"
CURATED_NAMESPACE = "curated_tickets"

# Column comments of the declared tables.
COLUMN_COMMENTS = {
    "op": "change operation code of the source row",
    "cdc_timestamp": "time the change was captured",
    "id": "event id",
    "sport_type_name": "sport of the event",
    "home_team_id": "home team id",
    "away_team_id": "away team id",
    "location_id": "venue id",
    "start_date_time": "event start, wall clock",
    "start_date": "event start date",
    "sold_out": "1 when the event is sold out, else 0",
    "__deleted": "envelope flag: the row was deleted at the source",
    "__op": "envelope operation: c, u, d or r",
    "__source_ts_ms": "source commit time, epoch milliseconds",
    "ticket_status": "free-text ticket status",
    "partition_date": "day directory of the text file",
    "year": "feed partition year",
    "month": "feed partition month",
    "day": "feed partition day",
}


def _column_ddl(name: str, data_type: str) -> str:
    comment = COLUMN_COMMENTS.get(name, "").replace("'", "")
    return f"`{name}` {data_type} COMMENT '{comment}'"


def _escaped(text: str) -> str:
    for plain, written in (("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\0", "\\0")):
        text = text.replace(plain, written)
    return text


def declare_table(spark: SparkSession, namespace: str, table: str, columns: list[tuple[str, str]],
                  partitions: list[str], location: str, properties: dict[str, str], comment: str,
                  file_format: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Declare ``namespace.table`` as an external table over the files at ``location``.

    An earlier declaration is dropped first; an external table's files stay on drop."""
    spark.sql(f"DROP TABLE IF EXISTS {namespace}.{table}")
    cols = ", ".join(_column_ddl(n, t) for n, t in columns)
    parts = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    reading = f"OPTIONS ({', '.join(f"'{k}' = '{_escaped(v)}'" for k, v in options.items())})" if options else ""
    spark.sql(
        f"CREATE TABLE {namespace}.{table} ({cols}) USING {file_format} {reading} {parts} "
        f"LOCATION '{location}' COMMENT '{comment}' TBLPROPERTIES ({props})"
    )


def describe_raw_tables(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Declare the raw tables (full_load, text_changes, envelope_feed) and the curated table
    in their namespaces, and list every declared column with its type and role."""
    apply_job_settings(spark)
    warehouse = (warehouse or f"{shared_root(spark)}/warehouse").rstrip("/")
    for ns in (RAW_NAMESPACE, CURATED_NAMESPACE):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{warehouse}/{ns}'")
    dump = read_table(spark, tables_dir, "event_dump")
    envelope = read_table(spark, tables_dir, "envelope_changes")
    ten = [(f.name, f.dataType.simpleString()) for f in dump.schema.fields]
    env = [(f.name, f.dataType.simpleString()) for f in envelope.schema.fields]
    declared = [
        (RAW_NAMESPACE, "full_load", ten, [], {"layer": "raw", "format": "parquet", "source": "full-load dump"},
         "full-load dump of ticketed events"),
        (RAW_NAMESPACE, "text_changes", ten + [("partition_date", "string")], ["partition_date"],
         {"layer": "raw", "format": "text", "delimiter": ",", "skip.header.line.count": "1"},
         "positional text change files"),
        (RAW_NAMESPACE, "envelope_feed", env, list(PARTITION_COLUMNS),
         {"layer": "raw", "format": "parquet", "source": "envelope change feed"}, "envelope change feed"),
        (CURATED_NAMESPACE, "curated", [(f.name, f.dataType.simpleString()) for f in CURATED.fields], [],
         {"layer": "curated", "format": "parquet", "key": "id"}, "curated ticket events"),
    ]
    out = []
    for ns, table, cols, parts, props, comment in declared:
        declare_table(spark, ns, table, cols, parts, f"{warehouse}/{ns}/{table}", props, comment)
        for pos, c in enumerate(spark.catalog.listColumns(f"{ns}.{table}"), start=1):
            out.append((table, pos, c.name, c.dataType, bool(c.isPartition)))
    schema = "table_name string, position int, col_name string, data_type string, is_partition boolean"
    return spark.createDataFrame(out, schema)


__all__ = [
    "read_op_day", "read_envelope_day", "preview_rows", "dedupe_full_dump", "validate_full_dump",
    "parse_change_lines", "quarantine_bad_lines", "read_text_changes_day", "describe_raw_tables",
    "ENVELOPE_FEED", "FULL_LOAD",
]


# Storage profile.


def profile_files(df: DataFrame) -> DataFrame:
    """Files, bytes, rows and bytes per row of the files behind a file-based DataFrame.

    File paths and sizes come from Spark's hidden ``_metadata`` column, read by the tasks
    that scan the files, so nothing is listed on the driver."""
    per_file = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")).groupBy(
        "f"
    ).agg(F.count(F.lit(1)).alias("rows"), F.max("s").alias("bytes"))
    return per_file.agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
    ).withColumn("bytes_per_row", F.when(F.col("rows") > 0, F.col("bytes") / F.col("rows")))


def table_profile(spark: SparkSession, tables_dir: str, table: str = "envelope_changes") -> DataFrame:
    """Storage profile of an input table: files, bytes, rows and bytes per row."""
    profile = profile_files(read_table(spark, tables_dir, table))
    return profile.select(F.lit(table).alias("table_name"), "files", "bytes", "rows", "bytes_per_row")
