"""The curated table's whole commit history as one temporal table.

A history is the table at snapshot 0 followed by a sequence of merges, snapshot ``n``
being the table after the ``n``-th merge.  Writing every snapshot out in full costs one
copy of the table per commit; instead the history is kept as *segments*: each distinct
row value with its multiplicity and the half-open range of snapshots ``[from_snap,
to_snap)`` in which it is present (``to_snap`` NULL: still present in the latest).  The
table at snapshot ``k`` is the segments whose range contains ``k``, repeated ``copies``
times.  The segments are at most the table plus one row per kept change, so the whole
history costs about as much as one snapshot.

They are computed in one pass from the per-key fold of ``replay.classify_changes``: per
key, each kept change fixes the key's rows until the key's next change.  The rows after a
change depend only on the key's earlier changes:

* absent: no rows;
* present and never (re-)inserted: the original rows, their updated columns taken from
  the last update, if any;
* present after an insert: one row built from the last insert, its updated columns from
  a later update, if any (an insert leaves ``sold_out`` NULL).

Rows with a NULL key never match, so a NULL-key row of snapshot 0 stays forever and a
NULL-key change that inserts adds a row from its snapshot on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.session import materialize

from lakesync.operators.replay import classify_changes
from lakesync.schemas import INSERTED_COLUMNS, UPDATED_COLUMNS

SEGMENT_COLUMNS = ["from_snap", "to_snap", "copies"]


def build_segments(
    target: DataFrame,
    kept: DataFrame,
    delete_cond: Column,
    insert_cond: Column,
    key: str = "id",
    order: str = "snap",
    updated: Sequence[str] = UPDATED_COLUMNS,
    inserted: Sequence[str] = INSERTED_COLUMNS,
    classified: DataFrame | None = None,
    changes_only: bool = False,
) -> DataFrame:
    """Segments of the history that starts at ``target`` (snapshot 0) and merges, for each
    value ``n >= 1`` of column ``order`` in ``kept``, the kept changes of snapshot ``n``.

    ``kept`` holds at most one row per (key, snapshot) among non-NULL keys.  Output: the
    table's columns plus ``from_snap``, ``to_snap`` and ``copies``.  With ``changes_only`` the rows
    of snapshot 0 are left out, and a key without rows after a change has a segment of no copies;
    ``target`` then needs only the rows of the changed keys.
    """
    cols = target.columns
    types = {f.name: f.dataType for f in target.schema.fields}
    if classified is None:
        classified = classify_changes(target, kept, delete_cond, insert_cond, key, order)
    payload_upd = [c for c in updated if c in kept.columns]
    w_run = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_ord = Window.partitionBy(key).orderBy(order)
    upd_struct = F.struct(F.col(order).alias("at"), *[F.col(c) for c in payload_upd])
    ins_struct = F.struct(F.col(order).alias("at"), *[F.col(c) for c in inserted])
    states = classified.select(
        key,
        order,
        "present_after",
        F.last(F.when(F.col("outcome") == "updated", upd_struct), ignorenulls=True).over(w_run).alias("_upd"),
        F.last(F.when(F.col("outcome") == "inserted", ins_struct), ignorenulls=True).over(w_run).alias("_ins"),
        F.lead(order, 1).over(w_ord).alias("_next"),
        F.min(order).over(Window.partitionBy(key)).alias("_first"),
    )
    # The states feed three branches below; they are computed once and written.
    states = materialize(states, "key-states")
    present = states.where(F.col("present_after"))

    # Rows of keys never (re-)inserted: the original rows with the last update applied.  It overwrites
    # all but a few columns, so a key's rows are counted by these before they meet its states.
    original_states = present.where(F.col("_ins").isNull()).select(key, order, "_upd", "_next")
    lasting = target.where(F.col(key).isNotNull()).groupBy(*[c for c in cols if c not in payload_upd]).agg(F.count(F.lit(1)).alias("copies"))
    originals = lasting.join(original_states, key, "inner").select(
        *[F.col(f"_upd.{c}" if c in payload_upd else c).cast(types[c]).alias(c) for c in cols],
        F.col(order).alias("from_snap"),
        F.col("_next").alias("to_snap"),
        "copies",
    )

    # Keys re-created by an insert: one row from the insert and any later update.
    def _reborn(c: str) -> Column:
        upd_after = F.col("_upd").isNotNull() & (F.col("_upd.at") > F.col("_ins.at"))
        if c == key:
            return F.col(key)
        if c in payload_upd:
            base = F.col(f"_ins.{c}") if c in inserted else F.lit(None)
            return F.when(upd_after, F.col(f"_upd.{c}")).otherwise(base)
        if c in inserted:
            return F.col(f"_ins.{c}")
        return F.lit(None)

    one = F.lit(1).cast("long").alias("copies")
    reborn = present.where(F.col("_ins").isNotNull()).select(
        *[_reborn(c).cast(types[c]).alias(c) for c in cols],
        F.col(order).alias("from_snap"),
        F.col("_next").alias("to_snap"),
        one,
    )

    null_inserts = kept.where(F.col(key).isNull() & F.coalesce(insert_cond, F.lit(False))).select(
        *[(F.col(c) if c in inserted else F.lit(None)).cast(types[c]).alias(c) for c in cols],
        F.col(order).alias("from_snap"),
        F.lit(None).cast("int").alias("to_snap"),
        one,
    )
    pieces = originals.unionByName(reborn).unionByName(null_inserts)
    if changes_only:
        rest = states.where(~F.col("present_after")).select(
            *[F.col(c) if c == key else F.lit(None).cast(types[c]).alias(c) for c in cols],
            F.col(order).alias("from_snap"), F.col("_next").alias("to_snap"), F.lit(0).cast("long").alias("copies"),
        )
    else:
        # Snapshot 0 rows: until the key's first change, or for ever.
        firsts = states.select(key, "_first").distinct()
        rest = target.join(firsts, key, "left").select(
            *[F.col(c) for c in cols], F.lit(0).alias("from_snap"), F.col("_first").alias("to_snap"), one
        )
    return pieces.unionByName(rest).groupBy(*cols, "from_snap", "to_snap").agg(F.sum("copies").alias("copies"))


def contains(snapshot: Column | int) -> Column:
    """Segment condition: present in ``snapshot``."""
    k = F.lit(snapshot) if isinstance(snapshot, int) else snapshot
    return (F.col("from_snap") <= k) & (F.col("to_snap").isNull() | (F.col("to_snap") > k))


def rows_at(segments: DataFrame, snapshot: int) -> DataFrame:
    """The table at ``snapshot``, one output row per table row."""
    cols = [c for c in segments.columns if c not in SEGMENT_COLUMNS]
    present = segments.where(contains(snapshot))
    return present.select(*cols, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy")).drop("_copy")


def snapshot_counts(segments: DataFrame, snapshots: DataFrame, key: str = "id") -> DataFrame:
    """Rows and distinct non-NULL keys of every snapshot in ``snapshots`` (column ``snap``).

    Each segment adds its copies at ``from_snap`` and removes them at ``to_snap``; a key
    state (all segments of a key sharing one range) adds and removes one key.  The deltas
    are summed per snapshot (a map-side partial aggregate) and accumulated over the small,
    ordered list of snapshots.
    """
    row_deltas = segments.select(
        F.explode(
            F.array(
                F.struct(F.col("from_snap").alias("snap"), F.col("copies").alias("d_rows")),
                F.struct(F.col("to_snap").alias("snap"), (-F.col("copies")).alias("d_rows")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("snap").isNotNull())
    key_states = segments.where(F.col(key).isNotNull()).select(key, "from_snap", "to_snap").distinct()
    key_deltas = key_states.select(
        F.explode(
            F.array(
                F.struct(F.col("from_snap").alias("snap"), F.lit(1).cast("long").alias("d_ids")),
                F.struct(F.col("to_snap").alias("snap"), F.lit(-1).cast("long").alias("d_ids")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("snap").isNotNull())
    per_row = row_deltas.groupBy("snap").agg(F.sum("d_rows").alias("d_rows"))
    per_key = key_deltas.groupBy("snap").agg(F.sum("d_ids").alias("d_ids"))
    w = Window.orderBy("snap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        snapshots.select("snap")
        .join(per_row, "snap", "left")
        .join(per_key, "snap", "left")
        .select(
            "snap",
            F.sum(F.coalesce("d_rows", F.lit(0))).over(w).cast("long").alias("rows"),
            F.sum(F.coalesce("d_ids", F.lit(0))).over(w).cast("long").alias("distinct_ids"),
        )
    )


def row_value_intervals(segments: DataFrame) -> DataFrame:
    """Maximal runs of consecutive snapshots holding each row value (multiplicity ignored).

    Segments of one value are sorted by ``from_snap``; a segment opens a new run when it
    starts after every earlier segment of the value has ended (gaps and islands over a
    running maximum of ``to_snap``, NULL meaning open).
    """
    cols = [c for c in segments.columns if c not in SEGMENT_COLUMNS]
    open_end = F.lit(2**31 - 1)
    spans = segments.select(*cols, "from_snap", F.coalesce("to_snap", open_end).alias("_to")).distinct()
    w = Window.partitionBy(*cols).orderBy("from_snap", "_to")
    prev_reach = F.max("_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("_new", F.when(prev_reach.isNull() | (prev_reach < F.col("from_snap")), 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = runs.groupBy(*cols, "_run").agg(F.min("from_snap").alias("from_snap"), F.max("_to").alias("_to"))
    return merged.select(*cols, "from_snap", F.when(F.col("_to") != open_end, F.col("_to")).alias("to_snap"))
