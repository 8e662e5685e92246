"""A versioned table on shared storage: changed rows laid over earlier ones, and a load log.

Layout under the table's folder::

    data/folder=<name>/   Parquet files of one commit
    log/<version>.json    load log, one small file per commit

Rows are stored with the range of snapshots that shows them: ``from_snap`` up to, not including,
``to_snap`` (NULL: until a later commit changes the row's key), how many ``copies`` the table holds,
and ``layer``, the first snapshot of the commit.  A commit writes either the whole table (a *complete*
one: loads, deletes, restores) or only the keys it changed, so a merge writes as much as the merged
day, not as the table.  A key that a commit deletes leaves a row with no copies.  Reading a snapshot
takes the newest layer of each key; rows without a key are never changed, only added.

A commit writes its rows first and its log file last, under the next free version.  Creating the file
fails when another writer took the version, so of two jobs that commit at once one is refused and
has to start again from the other's result; readers only ever see finished commits.

``rewrite`` lays all layers together into one folder, with rows sorted by key, and can leave out the
oldest snapshots.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.operators.history import contains
from lakesync.schemas import LOAD_LOG

STORED = ["from_snap", "to_snap", "copies", "layer"]

# Folders that this process wrote; only these are ever deleted.
_written: set[str] = set()
# Storage without an atomic rename (a local disk) is guarded within the process.
_log_lock = threading.Lock()


class CommitConflict(RuntimeError):
    """Another writer committed first; start again from the table as it is now."""


@dataclass(frozen=True)
class Commit:
    snapshot: int
    committed_at: dt.datetime
    operation: str
    day_key: str | None
    folder: str
    expired: bool
    restored: int | None = None


class SnapshotStore:
    """Snapshots of one table under ``root`` (a folder on storage every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str, key: str = "id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.log_path = f"{self.root}/log"
        self.data_path = f"{self.root}/data"
        self._entries: list | None = None

    # Log.

    def refresh(self) -> None:
        """Look at the log again, for commits that other writers made."""
        self._entries = None

    def _log(self) -> list:
        """Log entries in the order of their commits.  The log has one row per snapshot, so it is
        small and is read on the driver, once until this store commits or is refreshed."""
        if self._entries is None:
            try:
                rows = self.spark.read.schema(LOAD_LOG).json(self.log_path).collect()
            except Exception as exc:  # an empty table has no log folder yet
                if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                    raise
                rows = []
            self._entries = sorted(rows, key=lambda r: (r["version"], r["snapshot_id"]))
        return self._entries

    def commits(self, include_expired: bool = False) -> list[Commit]:
        """Committed snapshots in snapshot order."""
        log = self._log()
        first = max((r["snapshot_id"] for r in log if r["operation"] == "rewrite"), default=0)
        found = [
            Commit(r["snapshot_id"], dt.datetime.fromisoformat(r["committed_at"]), r["operation"], r["day_key"], r["folder"],
                   r["snapshot_id"] < first, r["restored"])
            for r in log if r["operation"] != "rewrite"
        ]
        return [c for c in found if include_expired or not c.expired]

    def logged_days(self) -> set[str]:
        """Days merged into the latest snapshot; a restore takes back those merged after what it restored."""
        days: set[str] = set()
        at: dict[int, set[str]] = {}
        for c in self.commits(True):
            if c.restored is not None:
                days = at[c.restored]
            elif c.operation == "merge" and c.day_key is not None:
                days = days | {c.day_key}
            at[c.snapshot] = days
        return days

    def day_snapshots(self) -> tuple[int, dict[str, int]]:
        """The load's snapshot and, for each merged day, its newest one."""
        commits, merged = self.commits(True), self.logged_days()
        load = min(c.snapshot for c in commits if c.operation == "load")
        return load, {c.day_key: c.snapshot for c in commits if c.operation == "merge" and c.day_key in merged}

    def _append_log(self, entries: list[dict]) -> None:
        """Write ``entries`` as the next version of the log, or raise ``CommitConflict``."""
        version = self._log()[-1]["version"] + 1 if self._log() else 0
        text = "".join(json.dumps(e | {"version": version}) + "\n" for e in entries)
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        target = jvm.org.apache.hadoop.fs.Path(f"{self.log_path}/{version:09d}.json")
        draft = jvm.org.apache.hadoop.fs.Path(f"{self.log_path}/.{version:09d}-{uuid.uuid4().hex}")
        files = target.getFileSystem(conf)
        out = files.create(draft)
        out.write(bytearray(text.encode()))
        out.close()
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf)
        never_replace = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        self._entries = None
        with _log_lock:
            try:
                context.rename(files.makeQualified(draft), files.makeQualified(target), never_replace)
            except Py4JJavaError as exc:
                files.delete(draft, False)
                if "FileAlreadyExistsException" in str(exc.java_exception):
                    raise CommitConflict(f"version {version} of {self.root} was committed by another writer") from exc
                raise

    # Commits.

    def next_snapshot(self) -> int:
        commits = self.commits(True)
        return commits[-1].snapshot + 1 if commits else 0

    def _generation(self) -> int:
        return max((r["generation"] for r in self._log()), default=0)

    def _write(self, segments: DataFrame, layer: int) -> str:
        folder = f"c{layer:06d}-{uuid.uuid4().hex[:8]}"
        _written.add(self._path(folder))
        segments.withColumn("layer", F.lit(layer)).write.mode("errorifexists").parquet(self._path(folder))
        return folder

    def _path(self, folder: str) -> str:
        return f"{self.data_path}/folder={folder}"

    def commit_history(self, segments: DataFrame, commits: list[tuple[dt.datetime, str, str | None]],
                       complete: bool = True, restored: int | None = None) -> list[int]:
        """Commit several snapshots at once; returns their numbers.

        ``commits[i]`` is (committed_at, operation, day_key) of the i-th new snapshot, and the ranges of
        ``segments`` (see ``operators.history``) count from the first one.  ``complete`` says that they
        hold the whole table, not only the keys that changed since the latest snapshot."""
        first, generation = self.next_snapshot(), self._generation()
        moved = segments.withColumns({c: (F.col(c) + F.lit(first)).cast("int") for c in ("from_snap", "to_snap")})
        folder = self._write(moved.withColumn("copies", F.col("copies").cast("long")), first)
        entries = [
            {"generation": generation, "snapshot_id": first + i, "committed_at": when.isoformat(sep=" "), "operation": operation,
             "day_key": day, "folder": folder, "complete": complete and i == 0, "restored": restored}
            for i, (when, operation, day) in enumerate(commits)
        ]
        try:
            self._append_log(entries)
        except CommitConflict:
            self._remove(folder)
            raise
        return [first + i for i in range(len(commits))]

    @staticmethod
    def _as_segments(rows: DataFrame, copies: int = 1) -> DataFrame:
        return rows.select("*", F.lit(0).alias("from_snap"), F.lit(None).cast("int").alias("to_snap"), F.lit(copies).cast("long").alias("copies"))

    def commit(self, rows: DataFrame, operation: str, day_key: str | None = None, committed_at: dt.datetime | None = None,
               restored: int | None = None) -> int:
        """Commit ``rows`` as the whole table; returns the snapshot number.

        ``restored`` names the snapshot whose rows a 'restore' brings back."""
        when = committed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return self.commit_history(self._as_segments(rows), [(when, operation, day_key)], restored=restored)[0]

    def commit_changes(self, rows: DataFrame, keys: DataFrame, operation: str, day_key: str | None = None,
                       committed_at: dt.datetime | None = None) -> int:
        """Commit the table with every row of ``keys`` (one column, no repeats) replaced by those in ``rows``.

        Rows without a key are added to the table.  Only the given rows and keys are written."""
        when = committed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name != self.key]
        gone = keys.where(F.col(self.key).isNotNull()).select(self.key, *others).select(*rows.columns)
        changes = self._as_segments(rows).unionByName(self._as_segments(gone, 0))
        return self.commit_history(changes, [(when, operation, day_key)], complete=False)[0]

    # Maintenance.

    def rewrite(self, keep: int | None = None) -> list[int]:
        """Lay all layers together into one folder sorted by key; returns the snapshots dropped.

        Every snapshot, or the ``keep`` latest ones, reads as before.  Folders no longer read are left
        for readers that began earlier; ``remove_unused`` deletes them."""
        live = self.commits()
        kept = live if keep is None else live[max(0, len(live) - keep):]
        if not kept:
            raise ValueError("a rewrite keeps at least one snapshot")
        first, generation = kept[0].snapshot, self._generation()
        current = [r for r in self._log() if r["generation"] == generation]
        complete = [r["snapshot_id"] for r in current if r["complete"]]
        rows = self.spark.read.parquet(*dict.fromkeys(self._path(r["folder"]) for r in current))
        # A range ends where the key's next one begins, or with the next complete commit.
        points = rows.where(F.col(self.key).isNotNull()).select(self.key, "from_snap").distinct().withColumn(
            "_next", F.lead("from_snap").over(Window.partitionBy(self.key).orderBy("from_snap")))
        renewed = F.array_min(F.filter(F.array(*map(F.lit, complete)), lambda c: c > F.col("from_snap")))
        ended = rows.join(points, [self.key, "from_snap"], "left").withColumn("to_snap", F.least("to_snap", "_next", renewed))
        shown = ended.where((F.col("copies") > 0) & (F.col("to_snap").isNull() | (F.col("to_snap") > first)))
        table = [c for c in rows.columns if c not in STORED]
        moved = shown.select(*table, F.greatest("from_snap", F.lit(first)).alias("from_snap"), "to_snap", "copies")
        folder = self._write(moved.repartitionByRange(self.key).sortWithinPartitions(self.key), first)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            self._append_log([{"generation": generation + 1, "snapshot_id": first, "committed_at": now.isoformat(sep=" "),
                               "operation": "rewrite", "day_key": None, "folder": folder, "complete": True, "restored": None}])
        except CommitConflict:
            self._remove(folder)
            raise
        return [c.snapshot for c in live if c.snapshot < first]

    def unused_folders(self) -> list[str]:
        """Data folders that no readable snapshot needs since the last rewrite."""
        generation = self._generation()
        used = {r["folder"] for r in self._log() if r["generation"] == generation}
        return sorted({self._path(r["folder"]) for r in self._log()} - {self._path(f) for f in used})

    def remove_unused(self) -> list[str]:
        """Delete the unused folders that this process wrote; returns those that others wrote, which
        are left to the storage's own clean-up."""
        left = []
        for path in self.unused_folders():
            if path in _written:
                self._remove(path.rsplit("folder=", 1)[1])
            else:
                left.append(path)
        return left

    def _remove(self, folder: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path(folder))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _written.discard(self._path(folder))

    # Reads.

    def folders_of(self, snapshot: int) -> tuple[int, list[str]]:
        """The layer that holds the whole table for ``snapshot``, and the folders read from it on."""
        generation = self._generation()
        current = [r for r in self._log() if r["generation"] == generation and r["snapshot_id"] <= snapshot]
        base = max(r["snapshot_id"] for r in current if r["complete"])
        return base, list(dict.fromkeys(self._path(r["folder"]) for r in current if r["snapshot_id"] >= base))

    def read(self, snapshot: int | None = None) -> DataFrame:
        """Rows of ``snapshot`` (default: the latest), exactly as committed."""
        commits = self.commits()
        if not commits:
            raise ValueError("the table has no committed snapshot")
        if snapshot is None:
            snapshot = commits[-1].snapshot
        elif snapshot not in {c.snapshot for c in commits}:
            raise ValueError(f"snapshot {snapshot} does not exist or has expired")
        base, folders = self.folders_of(snapshot)
        rows = self.spark.read.parquet(*folders).where(contains(snapshot))
        if len(folders) > 1:
            # The changed keys are few beside the table: it meets them in an anti join, unshuffled
            # where Spark finds them small enough to broadcast.
            whole = self.spark.read.parquet(folders[0]).where(contains(snapshot))
            later = self.spark.read.parquet(*folders[1:]).where(contains(snapshot))
            newest = later.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(F.max("layer").alias("layer"))
            if len(folders) > 2:
                later = later.join(newest, [self.key, "layer"], "left_semi").unionByName(later.where(F.col(self.key).isNull()))
            rows = whole.join(newest, self.key, "left_anti").unionByName(later)
        table = [c for c in rows.columns if c not in STORED]
        copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
        return rows.where(F.col("copies") > 0).select(*table, copies.alias("_copy")).drop("_copy")

    def snapshot_as_of(self, instant: dt.datetime) -> Commit:
        """The snapshot with the latest commit time at or before ``instant``."""
        eligible = [c for c in self.commits(True) if c.committed_at <= instant]
        if not eligible:
            raise ValueError(f"no snapshot was committed at or before {instant}")
        best = max(eligible, key=lambda c: (c.committed_at, c.snapshot))
        if best.expired:
            raise ValueError(f"snapshot {best.snapshot}, current at {instant}, has expired")
        return best

    def read_as_of(self, instant: dt.datetime) -> DataFrame:
        return self.read(self.snapshot_as_of(instant).snapshot)

    def select_as_of(self, instant: str, columns: str) -> str:
        """SQL that selects ``columns`` of the table as last committed at or before ``instant`` (SQL too).

        It reads the log anew each time it runs, so it sees later commits, restores and rewrites; an
        instant without a readable snapshot gives no rows."""
        current = "generation = (SELECT max(generation) FROM log)"
        return f"""
            WITH log AS (SELECT * FROM json.`{self.log_path}`),
            shown AS (
                SELECT max_by(snapshot_id, struct(CAST(committed_at AS timestamp_ntz), snapshot_id)) AS snapshot FROM log
                WHERE operation != 'rewrite' AND CAST(committed_at AS timestamp_ntz) <= {instant}),
            base AS (SELECT max(snapshot_id) AS layer FROM log WHERE complete AND {current} AND snapshot_id <= (SELECT snapshot FROM shown)),
            found AS (
                SELECT * FROM parquet.`{self.data_path}`
                WHERE folder IN (SELECT folder FROM log WHERE {current}) AND layer >= (SELECT layer FROM base)
                AND from_snap <= (SELECT snapshot FROM shown) AND (to_snap IS NULL OR to_snap > (SELECT snapshot FROM shown))),
            later AS (SELECT {self.key} AS key, max(layer) AS layer FROM found WHERE layer > (SELECT layer FROM base) GROUP BY 1)
            SELECT {columns} FROM found LEFT ANTI JOIN later ON found.{self.key} = later.key AND found.layer < later.layer
            LATERAL VIEW explode(sequence(1, CAST(copies AS int))) AS copy WHERE copies > 0"""
