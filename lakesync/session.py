"""Session helpers: the shared work folder and the settings the jobs rely on."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Whether Spark drops a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: dict[str, list[str]] = {}


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write snapshots, logs and stream checkpoints under it, so every executor can
    read what another one wrote.  Only a local session, whose tasks all run on this
    machine, gets a temporary folder when the setting is absent; any other raises.
    """
    root = _configured_root(spark)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; the jobs need a shared folder to write to")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakesync-"))
        root = _configured_root(spark)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/lakesync/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any storage that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def apply_job_settings(spark: SparkSession) -> None:
    """Settings every job expects: UTC session zone and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def materialize(df: DataFrame, purpose: str, *folders: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder, in folders by the columns ``folders``, and read it back.

    Used where one intermediate result feeds several branches of a plan: the branches read
    the written table instead of recomputing it, and its lineage ends at the files, so a
    lost executor re-reads them rather than recomputing the whole chain.  (An eager
    ``checkpoint()`` would compute the data twice unless it were also cached.)  The shuffle
    files of the write go with its end, so that those of many steps do not add up on disk.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.mode("errorifexists").partitionBy(*folders).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
    _written.setdefault(spark.sparkContext.applicationId, []).append(path)
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns) if folders else back


def materialize_alone(spark: SparkSession, build: Callable[[], DataFrame], purpose: str, *done: DataFrame) -> DataFrame:
    """``materialize(build(), purpose)``; then delete the tables that ``build`` wrote on the way, and ``done``.

    For steps of several rounds whose own tables nothing else reads, so that disk use does not add up.
    ``done`` are tables that ``materialize`` returned and that only ``build`` still needed."""
    written = _written.setdefault(spark.sparkContext.applicationId, [])
    before = set(written)
    result = materialize(build(), purpose)
    # Each folder's name is unique, however its address is written.
    names = {f.rsplit("/", 2)[1] for df in done for f in df.inputFiles()}
    _delete(spark, [p for p in written[:-1] if p not in before or p.rsplit("/", 1)[1] in names])
    return result


def _delete(spark: SparkSession, paths: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    for path in paths:
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        _written[spark.sparkContext.applicationId].remove(path)


def remove_intermediates(spark: SparkSession) -> int:
    """Delete every table that ``materialize`` wrote in this application; returns how many.

    Call it once the results that were built on them have been read or written.
    """
    paths = list(_written.get(spark.sparkContext.applicationId, []))
    _delete(spark, paths)
    return len(paths)
