"""Tables written on the way: what they leave on disk."""

import time

from pyspark.sql import functions as F

from lakesync.session import SHUFFLE_CLEANUP_KEY, materialize


def test_a_written_table_leaves_no_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for name in manager.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP_KEY)
    table = materialize(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    until = time.time() + 20
    while shuffled() - before and time.time() < until:  # Spark deletes them in the background
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 100
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == setting
