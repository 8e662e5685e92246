"""Readers and declarations: CSV and text-file round trips, the catalog-located text day,
table declarations, the storage profile and a merge under caller clauses."""

import os
import tempfile

import pytest

from conftest import assert_same_rows, rows_of, sql_rows
from lakesync.plans import expected_sql as q
from lakesync.plans import raw, reports
from lakesync.sources.tables import read_table
from lakesync.sources.text_files import read_full_load_csv, read_text_change_files, write_full_load_csv


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_full_load_csv_round_trip(spark, which, request):
    from pyspark.sql import functions as F

    tables = request.getfixturevalue(which)
    dump = read_table(spark, tables, "event_dump")
    # The positional layout has no quoting: rows whose text holds a comma, a line break or
    # is empty cannot survive it, so the round trip covers the others.
    plain = F.coalesce(~F.col("sport_type_name").rlike("[,\\r\\n]") & (F.col("sport_type_name") != ""), F.lit(True))
    plain = plain & F.coalesce(~F.col("op").rlike("[,\\r\\n]") & (F.col("op") != ""), F.lit(True))
    rows = dump.where(plain)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "dump")
    write_full_load_csv(rows, out)
    assert rows_of(read_full_load_csv(spark, out)) == rows_of(rows)


def test_text_change_files_round_trip(spark, tiny):
    lines = sql_rows(tiny, "SELECT file_name, line_no, line FROM change_lines ORDER BY file_name, line_no")
    folder = tempfile.mkdtemp(prefix="text-")
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append((n, line))
    names = {}
    for i, (f, numbered) in enumerate(sorted(by_file.items())):
        numbers = [n for n, _ in numbered]
        if numbers != list(range(1, len(numbers) + 1)) or any("\n" in x for _, x in numbered):
            continue
        path = os.path.join(folder, f"f{i:05d}.csv")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(x for _, x in numbered) + "\n")
        names[f"f{i:05d}.csv"] = f
    assert names
    got = read_text_change_files(spark, folder, "2022-09-01").collect()
    back = sorted((names[os.path.basename(r["file_name"])], r["line_no"], r["line"]) for r in got)
    want = sorted((f, n, x) for f, n, x in lines if f in names.values())
    assert back == want
    assert {r["partition_date"] for r in got} == {"2022-09-01"}


def test_read_text_changes_day_follows_catalog_location(spark, tiny):
    day = "2022-09-22"
    location = sql_rows(tiny, f"SELECT DISTINCT location FROM catalog_partitions WHERE table_name = "
                              f"'ticket_changes_text' AND partition_values = '{day}'")
    prefix = location[0][0][len("objstore://cdc-landing/"):]
    sql = q.PARSED_LINES.replace("FROM change_lines", f"FROM change_lines WHERE starts_with(file_name, '{prefix}')")
    want = [r[:2] + (day,) + r[3:] for r in sql_rows(tiny, sql)]
    assert want
    assert rows_of(raw.read_text_changes_day(spark, tiny, day)) == sorted(want, key=repr)
    assert raw.read_text_changes_day(spark, tiny, "1999-01-01").count() == 0


def test_describe_raw_tables(spark, tiny):
    got = sorted(tuple(r) for r in raw.describe_raw_tables(spark, tiny).collect())
    tables = {r[0] for r in got}
    assert tables == {"full_load", "text_changes", "envelope_feed", "curated"}
    text = sorted((r for r in got if r[0] == "text_changes"), key=lambda r: r[1])
    assert text[-1][2:] == ("partition_date", "string", True) and len(text) == 11
    env = sorted((r for r in got if r[0] == "envelope_feed"), key=lambda r: r[1])
    assert [r[2] for r in env[-3:]] == ["year", "month", "day"] and all(r[4] for r in env[-3:])
    curated = [(r[2], r[3]) for r in sorted((r for r in got if r[0] == "curated"), key=lambda r: r[1])]
    assert curated == [("id", "bigint"), ("sport_type_name", "string"), ("home_team_id", "int"),
                       ("away_team_id", "int"), ("location_id", "int"), ("start_date_time", "timestamp_ntz"),
                       ("start_date", "date"), ("sold_out", "int")]
    props = dict(spark.sql("SHOW TBLPROPERTIES raw_tickets.full_load").collect())
    assert props["layer"] == "raw"
    # Declaring again drops and redeclares without error.
    assert sorted(tuple(r) for r in raw.describe_raw_tables(spark, tiny).collect()) == got


def test_table_profile(spark, tiny):
    got = raw.table_profile(spark, tiny, "envelope_changes").collect()[0]
    rows = sql_rows(tiny, "SELECT count(*) FROM envelope_changes")[0][0]
    assert got["files"] == 1 and got["rows"] == rows
    assert got["bytes"] == os.path.getsize(os.path.join(tiny, "envelope_changes.parquet"))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_merge_with_custom_clauses(spark, which, request):
    tables = request.getfixturevalue(which)
    assert_same_rows(reports.merge_with_custom_clauses(spark, tables, "2022-09-05"), tables,
                     q.CUSTOM_CLAUSE_MERGE.format(y=2022, m=9, d=5))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_dump_loads_from_its_text_lines(spark, which, request):
    from lakesync.plans import curated, expected_sql
    from lakesync.session import new_work_dir

    tables, root = request.getfixturevalue(which), new_work_dir(spark, "from-lines")
    assert_same_rows(curated.load_full_dump_csv(spark, tables, root), tables, expected_sql.CURATED_FROM_LINES)
    (short,) = sql_rows(tables, "SELECT count(*) FROM dump_lines WHERE trim(line, chr(13) || ' ' || chr(65279)) <> '' "
                                "AND len(string_split(line, ',')) <> 10")
    assert spark.read.parquet(f"{root}/rejected-lines").count() == short[0]
