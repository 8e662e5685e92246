"""Python functions over Arrow batches, with this package at hand in the workers."""

from __future__ import annotations

import os
import shutil
import site
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKAGE = Path(__file__).resolve().parents[1]
#: Rows whose texts are read at a time.
ROWS = 256
_archive: list[tempfile.TemporaryDirectory] = []
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to the workers, as ``--py-files`` does, unless their path has it."""
    context = spark.sparkContext
    known = [*os.environ.get("PYTHONPATH", "").split(os.pathsep), *site.getsitepackages()]
    if context.applicationId in _shipped or str(PACKAGE.parent) in known:
        return
    if not _archive:
        _archive.append(tempfile.TemporaryDirectory(prefix="package-"))
        shutil.make_archive(f"{_archive[0].name}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)
    context.addPyFile(f"{_archive[0].name}/{PACKAGE.name}.zip")
    _shipped.add(context.applicationId)


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, so that few texts are held as Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``df.mapInArrow`` with the package shipped first."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
