"""The change dashboard and the change diff against direct Python computations over the
full load and the table after a day-by-day SQL replay."""

from collections import defaultdict

import pytest

from conftest import duck, rows_of, sql_rows
from lakesync.plans import reports
from lakesync.plans.expected_sql import CURATED_TABLE
from test_merge import brute_force_replay


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_change_diff(spark, which, request):
    tables = request.getfixturevalue(which)
    before = sql_rows(tables, CURATED_TABLE)
    after = brute_force_replay(tables)
    cols = ["sport_type_name", "home_team_id", "away_team_id", "location_id", "start_date_time", "start_date", "sold_out"]
    sides = defaultdict(lambda: (set(), set()))
    for i, rows in enumerate([before, after]):
        for r in rows:
            if r[0] is not None:
                sides[r[0]][i].add(r[1:])
    want = []
    for key, (b, a) in sides.items():
        if not b:
            want.append((key, "inserted", None))
        elif not a:
            want.append((key, "deleted", None))
        else:
            changed = tuple(c for j, c in enumerate(cols) if {r[j] for r in b} != {r[j] for r in a})
            want.append((key, "unchanged" if a == b else "updated", changed))
    assert rows_of(reports.change_diff(spark, tables)) == sorted(want, key=repr)


def dashboard_rows(raw: list[tuple], current: list[tuple]) -> set[tuple]:
    by_id = defaultdict(list)
    for c in current:
        if c[0] is not None:
            by_id[c[0]].append(c)
    out = set()
    raw_ids = {r[2] for r in raw if r[2] is not None}

    def labels(r, c):
        r_sold = r[9] if r else None
        c_sold = c[7] if c else None
        status = "Ticket Sold Out" if r_sold is not None and c_sold is not None and r_sold != c_sold else "Ticket Selling"
        cancelled = "Ticket Cancelled" if c is None or c[0] is None else "Ticket Valid"
        new = "New Ticket Listed" if (r is None or r[2] is None) and c is not None and c[0] is not None else None
        return (status, cancelled, new)

    for r in raw:
        matches = by_id.get(r[2], []) if r[2] is not None else []
        for c in matches or [None]:
            out.add(tuple(r) + labels(r, c))
    for c in current:
        if c[0] is None or c[0] not in raw_ids:
            out.add((None,) * 10 + labels(None, c))
    return out


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_change_dashboard(spark, which, request):
    tables = request.getfixturevalue(which)
    raw = sql_rows(tables, "SELECT * FROM event_dump")
    want = dashboard_rows(raw, brute_force_replay(tables))
    got = rows_of(reports.change_dashboard(spark, tables))
    assert got == sorted(want, key=repr)
    counts = defaultdict(lambda: [0, set()])
    for r in want:
        counts[r[10:]][0] += 1
        if r[2] is not None:
            counts[r[10:]][1].add(r[2])
    assert rows_of(reports.dashboard_label_counts(spark, tables)) == sorted(
        (k + (v[0], len(v[1])) for k, v in counts.items()), key=repr
    )


def test_approximate_reports_within_bounds(spark, tiny):
    con = duck(tiny)
    day = "printf('%04d-%02d-%02d', TRY_CAST(year AS INT), TRY_CAST(month AS INT), TRY_CAST(day AS INT))"
    exact = dict(con.execute(f"SELECT {day}, count(DISTINCT id) FROM envelope_changes GROUP BY 1").fetchall())
    for r in reports.approx_distinct_ids_per_day(spark, tiny).collect():
        assert abs(r["distinct_ids"] - exact[r["day_key"]]) <= 0.05 * exact[r["day_key"]]

    lags = defaultdict(list)
    for d, lag in con.execute(
        f"SELECT {day}, CAST(floor(epoch_us(TRY_CAST(replace(cdc_timestamp, 'T', ' ') AS TIMESTAMP)) / 1000) AS BIGINT)"
        " - __source_ts_ms FROM envelope_changes WHERE __source_ts_ms IS NOT NULL AND regexp_matches(cdc_timestamp,"
        " '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?$') AND TRY_CAST(replace(cdc_timestamp, 'T', ' ') AS"
        " TIMESTAMP) IS NOT NULL"
    ).fetchall():
        lags[d].append(lag)
    for r in reports.change_lag_percentiles(spark, tiny).collect():
        values = sorted(lags[r["day_key"]])
        n = len(values)
        assert r["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            import math

            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(x - rank) for x in ranks) <= 0.01 * n + 1

    counts = dict(con.execute("SELECT id, count(*) FROM envelope_changes WHERE id IS NOT NULL GROUP BY id").fetchall())
    n = sum(counts.values())
    got = {r["id"]: r["est"] for r in reports.approx_heavy_ids(spark, tiny).collect()}
    for i, c in counts.items():
        if c >= 0.01 * n:
            assert i in got
        if c < 0.005 * n:
            assert i not in got
    for i, est in got.items():
        assert abs(est - counts[i]) <= 0.005 * n
    con.close()
