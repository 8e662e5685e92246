"""Day reads on a feed stored in year=/month=/day= directories prune the other days."""

import os
import tempfile

from conftest import assert_same_rows
from lakesync.plans import expected_sql as q
from lakesync.plans import raw
from lakesync.sources.tables import read_table


def partitioned_copy(spark, tables: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="partitioned-")
    read_table(spark, tables, name).write.partitionBy("year", "month", "day").parquet(
        os.path.join(folder, f"{name}.parquet"))
    return folder


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_prunes_by_day(plan: str) -> None:
    """The scan carries the day condition as a partition filter on all three columns."""
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    for column in ("year", "month", "day"):
        assert column in filters, plan


def test_op_day_read_prunes_partitions(spark, tiny):
    folder = partitioned_copy(spark, tiny, "op_changes")
    for day, (y, m, d) in [("2022-09-05", (2022, 9, 5)), ("2022-09-18", (2022, 9, 18))]:
        df = raw.read_op_day(spark, folder, day)
        assert_same_rows(df, tiny, q.OP_FEED_DAY.format(y=y, m=m, d=d))
        assert_prunes_by_day(executed_plan(df))


def test_envelope_day_read_prunes_partitions(spark, tiny):
    folder = partitioned_copy(spark, tiny, "envelope_changes")
    df = raw.read_envelope_day(spark, folder, "2022-09-05")
    assert_same_rows(df, tiny, q.ENVELOPE_FEED_DAY.format(y="2022", m="09", d="05"))
    assert_prunes_by_day(executed_plan(df))
