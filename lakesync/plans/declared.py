"""Raw tables declared in Spark's catalog, with each partition at the location registered for it.

The landing bucket's feeds are laid out by location: rows meet the registered locations by equality,
and each location becomes one folder of files in the feed's own format.  A partition then is a pointer to
a folder: one that points to another day's directory shows that day's rows, and what lies at no registered
location is not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators.text_lines import classify_lines, parsed_rows
from lakesync.plans.raw import LANDING_ROOT, RAW_NAMESPACE, declare_table, parse_change_lines
from lakesync.schemas import ENVELOPE_FEED, FULL_LOAD, FULL_LOAD_COLUMNS, PARTITION_COLUMNS
from lakesync.session import apply_job_settings, new_work_dir, shared_root
from lakesync.sources.catalog import FEED_TABLE, TEXT_TABLE, PartitionCatalog, catalog_rows, files_at_locations
from lakesync.sources.listing import FEED_PREFIX
from lakesync.sources.tables import read_table
from lakesync.sources.text_files import POSITIONAL_CSV

TEXT_TABLE_NAME, FEED_TABLE_NAME, DUMP_TABLE_NAME = "text_changes", "envelope_feed", "full_load"

def _landed_at(location) -> F.Column:
    """A registered location as a path inside the landing bucket; NULL if it lies elsewhere."""
    return F.when(location.startswith(LANDING_ROOT), F.substring(location, F.lit(len(LANDING_ROOT) + 1), F.length(location)))


def register_partition_location(spark: SparkSession, tables_dir: str, day: str = "2022-09-22",
                                location: str = f"{LANDING_ROOT}cdc/2022-09-22/", store_root: str | None = None) -> DataFrame:
    """Point the text table's partition ``day`` to ``location`` and count the rows each partition then holds.

    A missing partition is added, one that points elsewhere is corrected; others stay, and no file is
    touched.  A second run changes nothing."""
    apply_job_settings(spark)
    catalog = PartitionCatalog(spark, store_root or new_work_dir(spark, "catalog"), read_table(spark, tables_dir, "catalog_partitions"))
    partitions = catalog_rows(catalog.partitions(), TEXT_TABLE)
    if {r[0] for r in partitions.where(F.col("partition_values") == day).select("location").collect()} != {location}:
        catalog.register(spark.createDataFrame([(TEXT_TABLE, day, location)], "table_name string, partition_values string, location string"))
    partitions = catalog_rows(catalog.partitions(), TEXT_TABLE).select("partition_values", "location", _landed_at(F.col("location")).alias("path")).distinct()
    files = parsed_rows(classify_lines(read_table(spark, tables_dir, "change_lines"))).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    at = files_at_locations(files, partitions.select(F.col("path").alias("location")))
    held = files.join(at, "file_name").groupBy(F.col("location").alias("path")).agg(F.sum("rows").alias("rows"))
    return partitions.join(held, "path", "left").select("partition_values", "location", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def _folders(partitions: DataFrame) -> DataFrame:
    """``path, place``: a folder name for each location; the catalog has one row per partition."""
    paths = sorted(r[0] for r in partitions.select("path").where("path is not null").distinct().collect())
    return partitions.sparkSession.createDataFrame([(p, f"p{i:06d}") for i, p in enumerate(paths)], "path string, place string")


def _add_partitions(spark: SparkSession, table: str, names: list[str], partitions: DataFrame, folders: DataFrame, landing: str) -> None:
    rows = partitions.join(folders, "path", "left").select("partition_values", "place").distinct().collect()
    specs = []
    for values, place in rows:
        parts = values.split("/") if len(names) > 1 else [values]
        spec = ", ".join(f"`{name}` = '{value}'" for name, value in zip(names, parts, strict=True))
        specs.append(f"PARTITION ({spec}) LOCATION '{landing}/place={place or 'elsewhere'}'")
    if specs:
        spark.sql(f"ALTER TABLE {RAW_NAMESPACE}.{table} ADD IF NOT EXISTS {' '.join(specs)}")


def declare_raw_tables(spark: SparkSession, tables_dir: str, landing: str) -> None:
    """Declare ``full_load``, ``text_changes`` and ``envelope_feed`` over their files.

    The dump is declared where it lies.  The feeds' rows are laid out under ``landing`` by registered
    location, text as positional lines and envelopes as Parquet."""
    catalog = read_table(spark, tables_dir, "catalog_partitions").withColumn("path", _landed_at(F.col("location")))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {RAW_NAMESPACE} LOCATION '{shared_root(spark)}/warehouse/{RAW_NAMESPACE}'")
    ten = [(f.name, f.dataType.simpleString()) for f in FULL_LOAD]

    declare_table(spark, RAW_NAMESPACE, DUMP_TABLE_NAME, ten, [], f"{tables_dir}/event_dump.parquet", {"layer": "raw"}, "full-load dump of ticketed events")

    text = catalog_rows(catalog, TEXT_TABLE)
    folders = _folders(text)
    changes = parse_change_lines(spark, tables_dir)
    at = files_at_locations(changes.select("file_name").distinct(), folders.select(F.col("path").alias("location")))
    placed = changes.join(at.join(F.broadcast(folders), F.col("location") == F.col("path")).select("file_name", "place"), "file_name")
    placed.select(*FULL_LOAD_COLUMNS, "place").write.partitionBy("place").options(
        **dict(POSITIONAL_CSV, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")).csv(f"{landing}/text")
    declare_table(spark, RAW_NAMESPACE, TEXT_TABLE_NAME, [*ten, ("partition_date", "string")], ["partition_date"], f"{landing}/text",
                  {"layer": "raw"}, "positional text change files", "csv", POSITIONAL_CSV | {"lineSep": "\n"})
    _add_partitions(spark, TEXT_TABLE_NAME, ["partition_date"], text, folders, f"{landing}/text")

    feed = catalog_rows(catalog, FEED_TABLE)
    folders = _folders(feed)
    stored = F.concat(F.lit(FEED_PREFIX), *[x for c in PARTITION_COLUMNS for x in (F.lit(f"{c}="), F.col(c), F.lit("/"))])
    envelopes = read_table(spark, tables_dir, "envelope_changes").withColumn("path", stored).join(F.broadcast(folders), "path")
    envelopes.drop("path", *PARTITION_COLUMNS).write.partitionBy("place").parquet(f"{landing}/envelope")
    declare_table(spark, RAW_NAMESPACE, FEED_TABLE_NAME, [(f.name, f.dataType.simpleString()) for f in ENVELOPE_FEED], list(PARTITION_COLUMNS),
                  f"{landing}/envelope", {"layer": "raw"}, "envelope change feed")
    _add_partitions(spark, FEED_TABLE_NAME, PARTITION_COLUMNS, feed, folders, f"{landing}/envelope")


def query_declared_tables(spark: SparkSession, tables_dir: str, landing: str | None = None) -> DataFrame:
    """Declare the raw tables with the partitions the catalog registers, and count what each shows.

    One row for the dump and one per registered partition, empty ones included, read from the tables by
    name; they stay declared."""
    apply_job_settings(spark)
    declare_raw_tables(spark, tables_dir, landing or new_work_dir(spark, "landing"))
    counts = [F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids")]
    dump = spark.table(f"{RAW_NAMESPACE}.{DUMP_TABLE_NAME}").agg(*counts).select(
        F.lit(DUMP_TABLE_NAME).alias("table_name"), F.lit(None).cast("string").alias("partition_values"), "rows", "distinct_ids")
    catalog = read_table(spark, tables_dir, "catalog_partitions")
    for table, known, names in ((TEXT_TABLE_NAME, TEXT_TABLE, ["partition_date"]), (FEED_TABLE_NAME, FEED_TABLE, PARTITION_COLUMNS)):
        shown = spark.table(f"{RAW_NAMESPACE}.{table}").groupBy(F.concat_ws("/", *names).alias("partition_values")).agg(*counts)
        registered = catalog_rows(catalog, known).select("partition_values").distinct()
        dump = dump.unionByName(registered.join(shown, "partition_values", "left").select(
            F.lit(table).alias("table_name"), "partition_values", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "distinct_ids")]))
    return dump
