"""How quality filters overlap, counted while documents stream in.

Five filters judge whole texts: few words (A), repeated words (B), many capitals (C), symbols (D)
and copies of a document with a smaller doc_id (E).  What a filter removes depends on those before
it, so the audit keeps, for each source and each combination of failed filters, a count of documents;
every order of the filters can be read off these counters.

Documents arrive as micro-batches of files, in any order.  Which of several equal texts is no copy is
only known once all have come, so the stream keeps a state per text: the smallest doc_id so far and
how it was counted.  When a smaller one arrives, the earlier document's count is taken back and given
again with filter E.  States and changes of the counters are written per batch, so a batch repeated
after a failure replaces its own, and rows reach the joins without their texts.  Copies of one text
are counted where they are read: however many there are, its state is a row.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakesync.llm.batches import map_batches
from lakesync.session import apply_job_settings, is_folder, new_work_dir, table_path
from lakesync.streaming.jobs import batch_folder, file_stream, read_batches, run_to_end, write_batch

FILTERS = "ABCDE"
A, B, C, D, E = (1 << i for i in range(5))
#: The states so far are read once a batch, so a batch should hold many files.
FILES_PER_BATCH = 10_000

_SYMBOL = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(65, 91))
_COUNTER = ["part", "mask", "good", "toxic"]
_COUNTERS = "part string, mask int, good boolean, toxic boolean, docs long"


def failed_filters(text: bytes) -> int:
    """Filters A to D that a UTF-8 text fails, as bits."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        A * (len(words) < 200)
        | B * (100 * len(set(words)) < 50 * len(words))
        | C * (100 * capitals > 2 * len(text.decode("utf-8", "replace")))
        | D * (_SYMBOL.search(text) is not None)
    )


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, part, text) to (doc_id, part, text_key, mask)."""
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch.column(2).cast(pa.binary())]
        keys = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
        masks = pa.array([failed_filters(t) for t in texts], pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), keys, masks], ["doc_id", "part", "text_key", "mask"])


def _as(rows: DataFrame, mask, docs) -> DataFrame:
    return rows.select("part", mask.alias("mask"), "good", "toxic", docs.cast("long").alias("docs"))


def _earlier(spark: SparkSession, folder: str, schema: StructType, batch_id: int) -> DataFrame:
    """Rows that the batches before ``batch_id`` wrote under ``folder``."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField("batch", StringType())])).parquet(folder)
    return rows.where(F.col("batch") < batch_folder("", batch_id).split("=")[1]).drop("batch")


def count_failures(docs: DataFrame, labels: DataFrame, root: str) -> DataFrame:
    """Run the stream ``docs(doc_id, text, source)`` to its end; returns the counters.

    One row per (part, mask, good, toxic): ``part`` is the source (NULL: ''), ``mask`` the failed
    filters as bits, ``docs`` the number of documents.  NULL texts count as empty.  Rows that repeat a
    doc_id and its text are no copies of each other; a row without a doc_id is never a copy and makes
    none.  ``labels(doc_id, quality, toxic)`` marks good and toxic documents, the higher label where a
    doc_id repeats.  The folder ``root`` keeps progress and states: a later run with it continues there.
    """
    spark = docs.sparkSession
    judged = map_batches(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text"), _judge,
                         "doc_id long, part string, text_key binary, mask int")
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    states = f"{root}/states"

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/judged", batch_id)
        marked = spark.read.schema(batch.schema).parquet(batch_folder(f"{root}/judged", batch_id)).join(marks, "doc_id", "left")
        rows = marked.fillna(False, ["good", "toxic"]).groupBy("text_key", "doc_id", *_COUNTER).agg(F.count(F.lit(1)).alias("docs"))
        named = rows.where("doc_id is not null")
        state = _earlier(spark, states, rows.schema, batch_id)
        firsts = named.select("text_key", F.col("doc_id").alias("new"), F.lit(None).cast("long").alias("old")).unionByName(
            state.select("text_key", F.lit(None).cast("long").alias("new"), F.col("doc_id").alias("old"))
        ).groupBy("text_key").agg(F.min("new").alias("new"), F.min("old").alias("old"))
        arrived = firsts.where("old is null or new <= old").where("new is not null").select("text_key", F.col("new").alias("doc_id"))
        write_batch(named.join(arrived, ["text_key", "doc_id"]).select(*rows.columns), states, batch_id)
        first = spark.read.schema(rows.schema).parquet(batch_folder(states, batch_id))
        overtaken = state.join(firsts.where("new < old").select("text_key", F.col("old").alias("doc_id")), ["text_key", "doc_id"])

        mask, docs_ = F.col("mask"), F.col("docs")
        copy = mask.bitwiseOR(F.lit(E))
        changes = _as(rows, F.when(F.col("doc_id").isNull(), mask).otherwise(copy), docs_)
        for moved, was, now in ((first, copy, mask), (overtaken, mask, copy)):
            changes = changes.unionByName(_as(moved, was, -docs_)).unionByName(_as(moved, now, docs_))
        write_batch(changes.groupBy(*_COUNTER).agg(F.sum("docs").alias("docs")), f"{root}/changes", batch_id)

    run_to_end(judged.writeStream.foreachBatch(add), f"{root}/progress")
    total = read_batches(spark, f"{root}/changes", _COUNTERS).groupBy(*_COUNTER).agg(F.sum("docs").alias("docs"))
    return total.where("docs != 0")


def every_order(counters: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per part, from ``count_failures``.

    Per order and step: documents kept after it, removed by it, failing its filter but removed
    earlier, failing no other filter, good and toxic ones removed, and ``shapley``, what its filter
    removes summed over all orders.
    """
    steps = [
        ("".join(order), i + 1, 1 << FILTERS.index(f), sum(1 << FILTERS.index(g) for g in order[:i]))
        for order in permutations(FILTERS)
        for i, f in enumerate(order)
    ]
    schema = "array<struct<filter_order:string,step:int,own:int,before:int>>"
    all_steps = F.from_json(F.lit(json.dumps([dict(zip(("filter_order", "step", "own", "before"), s)) for s in steps])), schema)
    per_mask = counters.groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"),
        F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"),
    )
    own = F.col("mask").bitwiseAND(F.col("own")) != 0
    earlier = F.col("mask").bitwiseAND(F.col("before")) != 0

    def docs(condition, column="docs"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")

    # A filter is the first of a document's k failed ones in 120 / k of the 120 orders.
    firsts = F.sum(F.when(own, F.col("docs") * (F.lit(120) / F.bit_count("mask")).cast("long")).otherwise(0)).cast("long")
    return per_mask.select("*", F.explode(all_steps).alias("s")).select("*", "s.*").groupBy("part", "filter_order", "step").agg(
        docs(~own & ~earlier).alias("kept"),
        docs(own & ~earlier).alias("removed"),
        docs(own & earlier).alias("redundant"),
        docs(F.col("mask") == F.col("own")).alias("unique_fails"),
        docs(own & ~earlier, "good").alias("good_lost"),
        docs(own & ~earlier, "toxic").alias("toxic_lost"),
        firsts.alias("shapley"),
    )


def filter_interactions(
    spark: SparkSession, tables_dir: str, state_root: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The audit of the whole ``documents`` table, its files read as a stream until none is left."""
    apply_job_settings(spark)
    path = table_path(tables_dir, "documents")
    folder, pattern = (path, None) if is_folder(spark, path) else (tables_dir, "documents.parquet")
    docs = file_stream(spark, folder, spark.read.parquet(path).schema, files_per_batch, pattern)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return every_order(count_failures(docs, labels, state_root or new_work_dir(spark, "filter-audit")))
