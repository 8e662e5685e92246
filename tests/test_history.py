"""Time travel over the run history against day-by-day SQL merges in commit order."""

import datetime as dt

import pytest

from conftest import rows_of, run_history_days, snapshots_by_sql
from lakesync.plans import curated


@pytest.fixture(scope="module")
def history(tiny):
    load, merges = run_history_days(tiny)
    snaps = snapshots_by_sql(tiny, [d for _, d in merges])
    return load, merges, snaps


def expected_at(history, instant: dt.datetime):
    load, merges, snaps = history
    assert instant >= load
    done = sum(1 for c, _ in merges if c <= instant)
    return snaps[done]


@pytest.mark.parametrize("instant", ["2022-09-05 12:00:00", "2022-09-20 12:00:00", "2022-10-30 00:00:00"])
def test_read_as_of(spark, tiny, history, instant):
    got = rows_of(curated.read_as_of(spark, tiny, instant))
    assert got == expected_at(history, dt.datetime.fromisoformat(instant))


def test_read_before_load_fails(spark, tiny):
    with pytest.raises(ValueError):
        curated.read_as_of(spark, tiny, "2000-01-01 00:00:00").collect()


def test_snapshot_row_counts(spark, tiny, history):
    load, merges, snaps = history
    got = sorted(tuple(r) for r in curated.snapshot_row_counts(spark, tiny).collect())
    want = [(0, load, None, "load", len(snaps[0]), len({r[0] for r in snaps[0] if r[0] is not None}))]
    for i, (c, d) in enumerate(merges, start=1):
        want.append((i, c, d, "merge", len(snaps[i]), len({r[0] for r in snaps[i] if r[0] is not None})))
    assert got == want


def test_restore_equals_read_as_of(spark, tiny, history):
    instant = "2022-09-10 12:00:00"
    got = rows_of(curated.restore_snapshot(spark, tiny, instant))
    assert got == expected_at(history, dt.datetime.fromisoformat(instant))


def test_expire_keeps_newest(spark, tiny, history):
    import tempfile

    load, merges, snaps = history
    root = tempfile.mkdtemp(prefix="expire-")
    got = sorted(tuple(r) for r in curated.expire_old_snapshots(spark, tiny, 3, root).collect())
    n = len(merges)
    want = [(i, merges[i - 1][0], merges[i - 1][1], len(snaps[i])) for i in range(n - 2, n + 1)]
    assert got == want
    store = curated.run_history(spark, tiny, root)
    assert rows_of(store.read()) == snaps[-1]
    with pytest.raises(ValueError):
        store.read_as_of(merges[0][0])


def test_id_presence_history(spark, tiny, history):
    load, merges, snaps = history
    ids = sorted({r[0] for r in snaps[0] if r[0] is not None})[:3] + [sorted({r[0] for r in snaps[-1] if r[0] is not None})[-1]]
    got = sorted(tuple(r) for r in curated.id_presence_history(spark, tiny, ids).collect())
    times = [load] + [c for c, _ in merges]
    want = sorted((k, times[k], i, sum(1 for r in snaps[k] if r[0] == i)) for k in range(len(snaps)) for i in ids)
    assert got == want


def test_key_state_history_covers_every_snapshot(spark, tiny, history):
    load, merges, snaps = history
    intervals = curated.key_state_history(spark, tiny).collect()
    times = [load] + [c for c, _ in merges]
    for k in [0, 1, len(times) // 2, len(times) - 1]:
        at = times[k]
        live = {tuple(r[:8]) for r in intervals if r["valid_from"] <= at and (r["valid_to"] is None or r["valid_to"] > at)}
        assert live == set(snaps[k]), k


def test_snapshot_diff(spark, tiny, history):
    from collections import Counter

    a = Counter(expected_at(history, dt.datetime(2022, 9, 5, 12)))
    b = Counter(expected_at(history, dt.datetime(2022, 9, 12, 12)))
    want = sorted(((r + ("added" if b[r] > a[r] else "removed", abs(b[r] - a[r]))) for r in set(a) | set(b)
                   if a[r] != b[r]), key=repr)
    got = rows_of(curated.snapshot_diff(spark, tiny, "2022-09-05 12:00:00", "2022-09-12 12:00:00"))
    assert got == want


def _round_millis(t: dt.datetime | None) -> dt.datetime | None:
    if t is None:
        return None
    micros = (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=(micros + 500) // 1000)


@pytest.mark.parametrize("now", ["2022-09-21 05:00:00", "2022-09-11 00:30:00"])
def test_view_previous_state(spark, tiny, history, now):
    got = rows_of(curated.view_previous_state(spark, tiny, 55, now))
    want = [r[:5] + (_round_millis(r[5]),) + r[6:]
            for r in expected_at(history, dt.datetime.fromisoformat(now) - dt.timedelta(minutes=55))]
    assert got == sorted(want, key=repr)
    assert rows_of(spark.table(curated.PREVIOUS_STATE_VIEW)) == got


def test_view_before_load_is_empty(spark, tiny):
    assert curated.view_previous_state(spark, tiny, 55, "2000-01-01 00:00:00").count() == 0


def test_lookup_current_ids(spark, tiny, history):
    last = history[2][-1]
    ids = [r[0] for r in last if r[0] is not None][:3] + [1, None]
    got = rows_of(curated.lookup_current_ids(spark, tiny, ids))
    assert got == sorted((r for r in last if r[0] in ids[:3]), key=repr)
