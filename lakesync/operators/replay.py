"""Replay many change days in one pass: a per-key fold instead of one merge per day.

Merging day after day rewrites the whole table once per day.  But a merge of day D only
touches the rows whose key has a kept change in D, and what happens to them depends only on
their own earlier state.  So the state of each key can be folded over its changes in day
order independently of every other key, and the whole replay becomes one plan:

1. keep one change per (key, day) (a partial aggregate, so hot keys shrink map-side);
2. per key, walk its changes in day order with window functions (at most one row per day,
   so no key can grow a large window partition);
3. join the per-key outcome back to the table once.

Each change moves a key between two states, present and absent.  With ``d`` the delete
condition and ``i`` the insert condition of the clauses, a change maps present to ``not d``
and absent to ``i``.  Over two states every such map is one of four: keep, flip, set present
or set absent.  The state after change k is therefore the value set by the last "set" change
at or before k (or the initial state), flipped once per "flip" change since then; all of it
is a running aggregate over an ordered window.

The result equals replaying the days one by one with ``merge`` (a test checks it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.session import materialize

from lakesync.schemas import CURATED_COLUMNS, INSERTED_COLUMNS, UPDATED_COLUMNS


def classify_changes(
    target: DataFrame,
    kept: DataFrame,
    delete_cond: Column,
    insert_cond: Column,
    key: str = "id",
    order: str = "day_key",
) -> DataFrame:
    """Each kept non-null-key change with the table state it met and what it did.

    ``kept`` holds at most one row per (key, order value).  Adds: ``present_before``,
    ``present_after``, ``target_rows`` (rows deleted or updated; 1 for an insert; 0 when
    ignored) and ``outcome`` ('deleted', 'updated', 'inserted' or 'ignored').
    """
    initial = target.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_t_rows"))
    d = F.coalesce(delete_cond, F.lit(False))
    i = F.coalesce(insert_cond, F.lit(False))
    changes = (
        kept.where(F.col(key).isNotNull())
        .join(initial, key, "left")
        .withColumn("_t_rows", F.coalesce("_t_rows", F.lit(0)))
        .withColumn("_d", d)
        .withColumn("_i", i)
    )
    # Transition kind: 'set' changes fix the state, 'flip' changes negate it.
    is_set = F.col("_i") == ~F.col("_d")
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_ordered = Window.partitionBy(key).orderBy(order)
    flips = F.sum(F.when(F.col("_i") & F.col("_d"), 1).otherwise(0)).over(w)
    staged = changes.withColumn("_flips", flips).withColumn(
        "_set_val", F.last(F.when(is_set, F.col("_i")), ignorenulls=True).over(w)
    ).withColumn("_set_flips", F.last(F.when(is_set, F.col("_flips")), ignorenulls=True).over(w))
    initial_present = F.col("_t_rows") > 0
    parity = (F.col("_flips") - F.coalesce(F.col("_set_flips"), F.lit(0))) % 2 == 1
    base = F.coalesce(F.col("_set_val"), initial_present)
    present_after = base != parity
    staged = staged.withColumn("present_after", present_after)
    staged = staged.withColumn("present_before", F.lag("present_after", 1).over(w_ordered))
    staged = staged.withColumn("present_before", F.coalesce("present_before", initial_present))
    outcome = (
        F.when(F.col("present_before") & F.col("_d"), "deleted")
        .when(F.col("present_before"), "updated")
        .when(F.col("_i"), "inserted")
        .otherwise("ignored")
    )
    staged = staged.withColumn("outcome", outcome)
    # Rows the key holds before this change: the initial rows until the first insert, one after.
    inserted_before = F.max(F.when(F.col("outcome") == "inserted", 1).otherwise(0)).over(
        w_ordered.rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = F.when(F.coalesce(inserted_before, F.lit(0)) == 1, F.lit(1)).otherwise(F.col("_t_rows"))
    target_rows = (
        F.when(F.col("outcome").isin("deleted", "updated"), rows_before)
        .when(F.col("outcome") == "inserted", F.lit(1))
        .otherwise(F.lit(0))
        .cast("long")
    )
    return staged.withColumn("target_rows", target_rows).drop("_d", "_i", "_flips", "_set_val", "_set_flips", "_t_rows")


def fold_replay(
    target: DataFrame,
    kept: DataFrame,
    delete_cond: Column,
    insert_cond: Column,
    key: str = "id",
    order: str = "day_key",
    updated: Sequence[str] = UPDATED_COLUMNS,
    inserted: Sequence[str] = INSERTED_COLUMNS,
    classified: DataFrame | None = None,
) -> DataFrame:
    """The table after merging every order value of ``kept`` in ascending order.

    ``kept`` rows with a NULL key never match anything: each is inserted when the insert
    condition holds for it.
    """
    cols = target.columns
    if classified is None:
        classified = classify_changes(target, kept, delete_cond, insert_cond, key, order)
    payload = [c for c in kept.columns if c in cols]
    last = F.max(F.struct(F.col(order), F.col("present_after"), F.col("outcome"), *[F.col(c) for c in payload]))
    last_insert = F.max(F.when(F.col("outcome") == "inserted", F.struct(F.col(order), *[F.col(c) for c in inserted])))
    # One row per changed key, read by two branches below: computed once and written.
    summary = materialize(classified.groupBy(key).agg(last.alias("_last"), last_insert.alias("_ins")), "key-summary")

    # Keys whose original rows survive: every change was an update.  Their rows take the
    # last change's values; keys a change re-created become one row built from the last insert.
    final_present = F.col("_last.present_after")
    survived = final_present & F.col("_ins").isNull()
    reborn = final_present & F.col("_ins").isNotNull()

    joined = target.join(summary.select(key, "_last", "_ins"), key, "left")
    unchanged = joined.where(F.col("_last").isNull())
    updated_rows = joined.where(survived)
    kept_original = unchanged.select(*cols).unionByName(
        updated_rows.select(*[F.col(f"_last.{c}").alias(c) if c in updated else F.col(c) for c in cols])
    )

    def _reborn_col(c: str) -> Column:
        if c == key:
            return F.col(key)
        if c in updated:
            # An update after the insert overwrote it; an insert leaves non-inserted columns NULL.
            last_val = F.col(f"_last.{c}")
            if c in inserted:
                return last_val
            return F.when(F.col("_last.outcome") == "updated", last_val)
        if c in inserted:
            return F.col(f"_ins.{c}")
        return F.lit(None)

    reborn_rows = summary.where(reborn).select(*[_reborn_col(c).cast(target.schema[c].dataType).alias(c) for c in cols])
    null_key_inserts = kept.where(F.col(key).isNull() & F.coalesce(insert_cond, F.lit(False))).select(
        *[(F.col(c) if c in inserted else F.lit(None)).cast(target.schema[c].dataType).alias(c) for c in cols]
    )
    return kept_original.unionByName(reborn_rows).unionByName(null_key_inserts)


def op_feed_conditions() -> tuple[Column, Column]:
    """Delete and insert conditions of the op feed: delete on op exactly 'D'; insert always."""
    return F.col("op") == F.lit("D"), F.lit(True)


def envelope_feed_conditions() -> tuple[Column, Column]:
    """Delete and insert conditions of the envelope feed: 'd' deletes, only 'c' inserts."""
    return F.col("__op") == F.lit("d"), F.col("__op") == F.lit("c")


__all__ = ["classify_changes", "fold_replay", "op_feed_conditions", "envelope_feed_conditions", "CURATED_COLUMNS"]
