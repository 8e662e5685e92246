"""Catalog and manifest maintenance against SQL: registration, unregistration, publishing,
manifest history, storage profile and late files."""

import json
import tempfile

import pytest

from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of, sql_rows
from lakesync.plans import expected_sql as q
from lakesync.plans import partitions


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_register_partitions_twice(spark, which, request):
    tables = request.getfixturevalue(which)
    root = tempfile.mkdtemp(prefix="catalog-")
    assert_same_rows(partitions.register_partitions(spark, tables, root), tables, q.REGISTERED_AFTER)
    again = rows_of(partitions.register_partitions(spark, tables, root))
    assert not any(r[2] for r in again)
    assert sorted(r[:2] for r in again) == sorted(r[:2] for r in sql_rows(tables, q.REGISTERED_AFTER))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_unregister_partitions(spark, which, request):
    tables = request.getfixturevalue(which)
    assert_same_rows(partitions.unregister_partitions(spark, tables, tempfile.mkdtemp(prefix="catalog-")), tables,
                     q.UNREGISTERED_AFTER)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_publish_manifest(spark, which, request):
    tables = request.getfixturevalue(which)
    root = tempfile.mkdtemp(prefix="manifest-")
    got = partitions.publish_manifest(spark, tables, root).collect()
    days = sorted(r[0] for r in sql_rows(tables, q.FEED_DAYS_IN_LISTING))
    assert len(got) == 1
    assert list(got[0]["partitions"]) == days
    assert json.loads(got[0]["body"]) == {"Partitions": days}


@pytest.mark.parametrize("which", ["tiny", "odd"])
@pytest.mark.parametrize("name,job,sql", [
    ("manifest_history", partitions.manifest_history, q.MANIFEST_CHANGES),
    ("feed_storage_profile", partitions.feed_storage_profile, q.STORAGE_PROFILE),
    ("detect_late_files", partitions.detect_late_files, q.LATE_FEED_FILES.format(hours=30)),
])
def test_listing_reports(spark, which, name, job, sql, request):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def test_a_partition_added_again_takes_its_new_location(spark):
    from lakesync.session import new_work_dir
    from lakesync.sources.catalog import PartitionCatalog

    # Made-up catalog: one partition points at the wrong folder.
    seed = spark.sql("SELECT 't' AS table_name, '2022-09-22' AS partition_values, 'wrong' AS location, "
                     "TIMESTAMP_NTZ '2022-09-22 00:00:00' AS created_at")
    catalog = PartitionCatalog(spark, new_work_dir(spark, "catalog"), seed)
    catalog.unregister(seed)
    assert catalog.partitions().count() == 0
    catalog.register(seed.withColumn("location", F.lit("right")).drop("created_at"))
    assert [r.location for r in catalog.partitions().collect()] == ["right"]


def test_white_space_around_numbers_is_ignored(spark):
    from lakesync.functions.expressions import reads_as_number

    texts = spark.createDataFrame([("\t12.5\r\n", True), (" 7 ", True), ("1 2", False), ("", False), (None, False)], "x string, n boolean")
    assert texts.where(reads_as_number("x") != F.col("n")).count() == 0
