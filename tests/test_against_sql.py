"""Jobs against plain SQL statements of their results, on the small tables and the odd ones
(nulls, repeated rows, repeated keys)."""

import pytest

from conftest import assert_same_rows, rows_of, sql_rows
from lakesync.plans import expected_sql as q
from lakesync.plans import curated, partitions, raw, reports, runs

CASES = [
    ("read_op_day", lambda s, t: raw.read_op_day(s, t, "2022-09-05"), q.OP_FEED_DAY.format(y=2022, m=9, d=5)),
    ("read_op_day_unpadded", lambda s, t: raw.read_op_day(s, t, "2022-09-18"), q.OP_FEED_DAY.format(y=2022, m=9, d=18)),
    ("read_envelope_day", lambda s, t: raw.read_envelope_day(s, t, "2022-09-05"),
     q.ENVELOPE_FEED_DAY.format(y="2022", m="09", d="05")),
    ("dedupe_full_dump", raw.dedupe_full_dump, q.DISTINCT_DUMP_ROWS),
    ("validate_full_dump", raw.validate_full_dump, q.DUMP_RULE_FAILURES),
    ("parse_change_lines", raw.parse_change_lines, q.PARSED_LINES),
    ("quarantine_bad_lines", raw.quarantine_bad_lines, q.REJECTED_LINES),
    ("late_changes", reports.late_changes, q.LATE_CHANGE_COUNTS),
    ("duplicate_keys_per_day", reports.duplicate_keys_per_day, q.REPEATED_KEYS_PER_DAY),
    ("most_changed_ids", reports.most_changed_ids, q.TOP_CHANGED_IDS),
    ("ticket_status_consistency", reports.ticket_status_consistency, q.STATUS_CONTRADICTIONS),
    ("validate_envelope_changes", reports.validate_envelope_changes, q.ENVELOPE_RULE_COUNTS),
    ("discover_feed_days", partitions.discover_feed_days, q.FEED_DAYS_IN_LISTING),
    ("read_current_manifest", partitions.read_current_manifest, q.CURRENT_MANIFEST_DAYS),
    ("read_previous_manifest", partitions.read_previous_manifest, q.PREVIOUS_MANIFEST_DAYS),
    ("reconcile_partitions", partitions.reconcile_partitions, q.RECONCILE_ACTIONS),
    ("merge_envelope_day", lambda s, t: curated.merge_envelope_day(s, t, "2022-09-01"),
     q.MERGE_ENVELOPE_DAY.replace("{y}", "2022").replace("{m}", "09").replace("{d}", "01")),
    ("merge_envelope_day_late", lambda s, t: curated.merge_envelope_day(s, t, "2022-09-18"),
     q.MERGE_ENVELOPE_DAY.replace("{y}", "2022").replace("{m}", "09").replace("{d}", "18")),
    ("delete_numeric_values", curated.delete_numeric_values, q.ROWS_WITHOUT_NUMERIC_SPORT),
    ("merge_run_durations", runs.merge_run_durations, q.RUN_DURATIONS),
    ("resume_unfinished_merges", runs.resume_unfinished_merges, q.DAYS_NEVER_MERGED),
    ("replayed_days", runs.replayed_days, q.REPEATED_OR_REORDERED_DAYS),
    ("catalog_location_check", partitions.catalog_location_check, q.CATALOG_LOCATIONS),
    ("list_feed_files", partitions.list_feed_files, q.LISTED_FEED_FILES),
    ("partition_file_audit", partitions.partition_file_audit, q.FEED_DAY_AUDIT),
    ("read_text_changes_day", lambda s, t: raw.read_text_changes_day(s, t, "2022-09-22"),
     q.TEXT_PARTITION_ROWS.replace("{day}", "2022-09-22")),
    ("read_text_changes_day_plain", lambda s, t: raw.read_text_changes_day(s, t, "2022-09-05"),
     q.TEXT_PARTITION_ROWS.replace("{day}", "2022-09-05")),
]


@pytest.mark.parametrize("which", ["tiny", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, which, name, job, sql, request):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_preview_rows_are_dump_rows(spark, which, request):
    from collections import Counter

    tables = request.getfixturevalue(which)
    got = rows_of(raw.preview_rows(spark, tables, 5))
    dump = Counter(sql_rows(tables, "SELECT * FROM event_dump"))
    assert len(got) == min(5, sum(dump.values()))
    for row, n in Counter(got).items():
        assert dump[row] >= n


def test_list_catalog_days_keys(spark, tiny):
    got = sorted(r[0] for r in partitions.list_catalog_days(spark, tiny).collect())
    want = sorted(r[0] for r in sql_rows(tiny, "SELECT DISTINCT replace(partition_values, '/', '-') FROM catalog_partitions "
                                               "WHERE table_name = 'ticket_changes'"))
    assert got == want
    assert "2022-9-5" in got
