"""Readers of delimited text: the positional full-load dump and text change files.

Both layouts are headerless, comma-separated and unquoted: every comma splits a field.  The
dump is read with Spark's CSV source and its declared ten-column schema (a field that does
not read as its type becomes NULL).  Text change files are read as lines, keeping file
name and line number, so ``operators.text_lines`` can parse, skip and quarantine each line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.schemas import FULL_LOAD

# Options of the positional layout: no header, no quote or escape character, empty = NULL.
POSITIONAL_CSV = {
    "header": "false",
    "sep": ",",
    "quote": "\u0000",
    "escape": "\u0000",
    "nullValue": "",
    "emptyValue": "",
    "mode": "PERMISSIVE",
    # Seconds, with an optional fraction so that written sub-second times read back.
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_full_load_csv(spark: SparkSession, path: str) -> DataFrame:
    """The full-load dump from positional CSV files under ``path``, typed by its schema."""
    return spark.read.schema(FULL_LOAD).options(**POSITIONAL_CSV).csv(path)


def write_full_load_csv(df: DataFrame, path: str) -> None:
    """Write rows of the full-load schema in the same positional layout."""
    out = df.select(*[F.col(f.name) for f in FULL_LOAD.fields])
    options = dict(POSITIONAL_CSV, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
    out.write.mode("errorifexists").options(**options).csv(path)


def read_text_change_files(spark: SparkSession, path: str, partition_date: str) -> DataFrame:
    """Every physical line of the text change files under ``path`` as (file_name, line_no,
    partition_date, line), ``partition_date`` taken from the caller (the catalog).

    Each file is read whole and split into lines, so line numbers are exact; change files
    are small objects, one per capture batch, so a file always fits one task.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )
    # A final line ending ends the last line; it does not start an empty one.
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    return files.select(
        "file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    ).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), F.lit(partition_date).alias("partition_date"),
        "line",
    )
