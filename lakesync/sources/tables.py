"""Read the input tables with their declared schemas.

Every table is read with an explicit ``StructType`` so that a footer or a partition
directory can never change a column's type (``month=09`` must stay the string '09').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesync.schemas import TABLE_SCHEMAS
from lakesync.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))
