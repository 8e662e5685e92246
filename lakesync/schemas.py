"""Declared schemas.  Raw data is always read with these, never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The ten positional fields of the full-load dump and the text change files, in order.
FULL_LOAD_COLUMNS = [
    "op",
    "cdc_timestamp",
    "id",
    "sport_type_name",
    "home_team_id",
    "away_team_id",
    "location_id",
    "start_date_time",
    "start_date",
    "sold_out",
]

FULL_LOAD = StructType(
    [
        StructField("op", StringType()),
        StructField("cdc_timestamp", TimestampNTZType()),
        StructField("id", LongType()),
        StructField("sport_type_name", StringType()),
        StructField("home_team_id", IntegerType()),
        StructField("away_team_id", IntegerType()),
        StructField("location_id", ShortType()),
        StructField("start_date_time", TimestampNTZType()),
        StructField("start_date", DateType()),
        StructField("sold_out", ShortType()),
    ]
)

# The curated table: op and cdc_timestamp dropped, smallints widened.
CURATED_COLUMNS = [
    "id",
    "sport_type_name",
    "home_team_id",
    "away_team_id",
    "location_id",
    "start_date_time",
    "start_date",
    "sold_out",
]

CURATED = StructType(
    [
        StructField("id", LongType()),
        StructField("sport_type_name", StringType()),
        StructField("home_team_id", IntegerType()),
        StructField("away_team_id", IntegerType()),
        StructField("location_id", IntegerType()),
        StructField("start_date_time", TimestampNTZType()),
        StructField("start_date", DateType()),
        StructField("sold_out", IntegerType()),
    ]
)

# Columns a matched change overwrites; id and away_team_id are never updated.
UPDATED_COLUMNS = [
    "sport_type_name",
    "home_team_id",
    "location_id",
    "start_date_time",
    "start_date",
    "sold_out",
]

# Columns an unmatched change inserts; sold_out is left NULL.
INSERTED_COLUMNS = [
    "id",
    "sport_type_name",
    "home_team_id",
    "away_team_id",
    "location_id",
    "start_date_time",
    "start_date",
]

PARTITION_COLUMNS = ["year", "month", "day"]

OP_FEED = StructType(
    [
        StructField("op", StringType()),
        StructField("cdc_timestamp", TimestampNTZType()),
        StructField("id", LongType()),
        StructField("sport_type_name", StringType()),
        StructField("home_team_id", IntegerType()),
        StructField("away_team_id", IntegerType()),
        StructField("location_id", IntegerType()),
        StructField("start_date_time", TimestampNTZType()),
        StructField("start_date", DateType()),
        StructField("sold_out", IntegerType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField("day", StringType()),
    ]
)

ENVELOPE_FEED = StructType(
    [
        StructField("op", StringType()),
        StructField("cdc_timestamp", StringType()),
        StructField("id", LongType()),
        StructField("sport_type_name", StringType()),
        StructField("home_team_id", IntegerType()),
        StructField("away_team_id", IntegerType()),
        StructField("location_id", IntegerType()),
        StructField("start_date_time", StringType()),
        StructField("start_date", DateType()),
        StructField("sold_out", IntegerType()),
        StructField("__deleted", StringType()),
        StructField("__op", StringType()),
        StructField("__source_ts_ms", LongType()),
        StructField("ticket_status", StringType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField("day", StringType()),
    ]
)

CHANGE_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("partition_date", StringType()),
        StructField("line", StringType()),
    ]
)

OBJECT_LISTING = StructType(
    [
        StructField("key", StringType()),
        StructField("size", LongType()),
        StructField("last_modified", TimestampNTZType()),
        StructField("etag", StringType()),
    ]
)

CATALOG_PARTITIONS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("partition_values", StringType()),
        StructField("location", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

MANIFEST_VERSIONS = StructType(
    [
        StructField("version_id", StringType()),
        StructField("object_key", StringType()),
        StructField("last_modified", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

MERGE_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("kind", StringType()),
        StructField("day_key", StringType()),
        StructField("submitted_at", TimestampNTZType()),
        StructField("finished_at", TimestampNTZType()),
        StructField("state", StringType()),
        StructField("error_message", StringType()),
    ]
)

# One entry per snapshot of a versioned table, and per rewrite of its files (see sources.snapshots).
LOAD_LOG = StructType(
    [
        StructField("version", LongType()),
        StructField("generation", IntegerType()),
        StructField("snapshot_id", IntegerType()),
        StructField("committed_at", StringType()),
        StructField("operation", StringType()),
        StructField("day_key", StringType()),
        StructField("folder", StringType()),
        StructField("complete", BooleanType()),
        StructField("restored", IntegerType()),
    ]
)

DUMP_LINES = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType())])

TABLE_SCHEMAS = {
    "dump_lines": DUMP_LINES,
    "event_dump": FULL_LOAD,
    "op_changes": OP_FEED,
    "envelope_changes": ENVELOPE_FEED,
    "change_lines": CHANGE_LINES,
    "object_listing": OBJECT_LISTING,
    "catalog_partitions": CATALOG_PARTITIONS,
    "manifest_versions": MANIFEST_VERSIONS,
    "merge_runs": MERGE_RUNS,
}
