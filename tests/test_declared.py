"""Declared raw tables and partition locations against SQL, and jobs over an empty table of text lines."""

import pytest

from conftest import assert_same_rows, rows_of
from lakesync.plans import declared, raw, reports
from lakesync.plans import expected_sql as q
from lakesync.schemas import CHANGE_LINES
from lakesync.session import new_work_dir


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_declared_tables_show_what_lies_at_their_locations(spark, which, request):
    tables = request.getfixturevalue(which)
    assert_same_rows(declared.query_declared_tables(spark, tables), tables, q.DECLARED_TABLE_COUNTS)
    shown = spark.sql("SELECT * FROM raw_tickets.text_changes WHERE partition_date = '2022-09-22'").drop("partition_date")
    assert rows_of(shown) == rows_of(raw.read_text_changes_day(spark, tables).select(*shown.columns))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_a_partition_is_corrected_once(spark, which, request):
    tables, root = request.getfixturevalue(which), new_work_dir(spark, "locations")
    day, location = "2022-09-22", "objstore://cdc-landing/cdc/2022-09-22/"
    for _ in range(2):
        found = declared.register_partition_location(spark, tables, day, location, root)
        assert_same_rows(found, tables, q.TEXT_PARTITIONS_HELD.replace("{day}", day).replace("{location}", location))
    assert len(spark.read.parquet(f"{root}/events").collect()) == 1
    added = declared.register_partition_location(spark, tables, "2022-10-01", "objstore://cdc-landing/cdc/2022-09-2", root)
    rows = {r.partition_values: r.rows for r in added.collect()}
    assert rows["2022-10-01"] >= rows["2022-09-22"] + rows["2022-09-21"] and len(rows) == 4


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_sell_out_times(spark, which, request):
    tables = request.getfixturevalue(which)
    assert_same_rows(reports.sell_out_times(spark, tables), tables, q.SELL_OUT_TIMES)


def test_no_text_lines_give_no_rows(spark):
    tables = new_work_dir(spark, "no-lines")
    spark.createDataFrame([], CHANGE_LINES).write.parquet(f"{tables}/change_lines.parquet")
    assert raw.parse_change_lines(spark, tables).count() == 0
    assert raw.quarantine_bad_lines(spark, tables).count() == 0
