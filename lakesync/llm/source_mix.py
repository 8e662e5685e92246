"""Mixing documents of several sources to target weights that drift over a training run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.session import table_path

#: Weights of the sources in code point order, repeating; a missing source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: How a source's weight drifts, repeating in the same way: 0.5 doubles-and-more from start to end, -0.5 falls so.
DRIFTS = (-0.5, 0.0, 0.5)
MOST_COPIES = 3
#: Parts of a source whose sizes are summed apart, so that no source is one task's work.
_PARTS = 4096
_WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], drifts: Sequence[float], most_copies: int) -> DataFrame:
    """Targets for ``sizes(source, source_size)``: shares by weight, none above ``most_copies`` times its size.

    With the sources in order of the level at which they reach their limit, the common level
    of the others follows from running sums; nothing is shared out again and again.
    """
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.pmod("rank", F.lit(len(values))) + 1).cast("int"))
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.select("source", "source_size", pick(weights).alias("weight"), pick(drifts).alias("drift"))
    ranked = ranked.withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_first())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    ranked = ranked.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    common = F.max(fits).over(everything)
    return ranked.select("source", "source_size", "drift", F.least("most", common * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    drifts: Sequence[float] = DRIFTS,
    most_copies: int = MOST_COPIES,
) -> DataFrame:
    """Plan how often and when each document of ``docs(doc_id, text, source, ...)`` is trained on.

    A document's size is its number of words.  Sources share the sum of all sizes by weight,
    but none takes more than ``most_copies`` times its own size.  A source is read in a fixed
    random order, over and over until its target is met.  Its weight changes linearly over
    the run, by the factor ``1 - drift`` at the start to ``1 + drift`` at the end; integrated,
    that gives the words demanded by any moment, and inverted, the moment of every word.  A
    document is drawn each time that this demand reaches its middle word before the run ends.

    Appends ``size, source_size, target, positions, copies, taken, first_position``; columns of these
    names are replaced.  ``positions`` holds the moment (0 to 1) of every draw, and ``copies`` and ``taken``
    count them; ``first_position`` is NULL for documents never taken.  A NULL text has size 0 and
    is taken as often as its neighbours; a NULL source is a source of its own; repeated rows
    are rows like others.
    """
    added = ["size", "source_size", "target", "positions", "copies", "taken", "first_position", "drift", "part", "turn", "offset", "start"]
    docs = docs.drop(*added).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(_WORDS)), F.lit(0)).cast("long"))
    docs = docs.withColumn("turn", F.xxhash64("doc_id")).withColumn("part", F.pmod("turn", F.lit(_PARTS)))
    parts = docs.groupBy("source", "part").agg(F.sum("size").alias("words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, drifts, most_copies)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("source", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    offsets = offsets.withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("s")

    inside = Window.partitionBy("source", "part").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    docs = docs.withColumn("start", F.sum("size").over(inside) - F.col("size"))
    offsets = offsets.withColumnsRenamed({"source": "s", "part": "p"})
    docs = docs.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).drop("s", "p")
    docs = docs.withColumn("start", F.col("offset") + F.col("start"))
    middle = F.least(F.col("start") + F.col("size") / 2, F.greatest(F.col("source_size") - 0.5, F.lit(0.0)))
    # A source without words asks for none; its documents are read once.
    asked = lambda copy: (copy * F.col("source_size") + middle < F.col("target")) | ((F.col("source_size") == 0) & F.lit(copy == 0))
    draws = [F.when(asked(copy), _moment(F.lit(copy))) for copy in range(most_copies)]
    docs = docs.withColumn("positions", F.array_compact(F.array(*draws)))
    docs = docs.withColumn("copies", F.size("positions").cast("long")).withColumn("taken", F.col("copies") * F.col("size"))
    return docs.withColumn("first_position", F.get("positions", F.lit(0))).drop("turn", "part", "offset")


def _moment(copy):
    """When the source's demand reaches this copy: the root of drift*t*t + (1 - drift)*t = share met before."""
    share = F.least((copy * F.col("source_size") + F.col("start")) / F.greatest("target", F.lit(1.0)), F.lit(1.0))
    a, b = F.col("drift"), 1 - F.col("drift")
    return 2 * share / F.greatest(b + F.sqrt(b * b + 4 * a * share), F.lit(1e-12))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The documents as the run reads them: each as often as it is taken, sorted by position."""
    placed = mixed.withColumn("position", F.explode("positions"))
    placed = placed.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
    return placed.drop("positions", "copies", "size", "source_size", "target", "taken", "first_position", "drift", "start", "position")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes, targets and words taken of all documents, in the order in which the run first reads them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "source")
    mixed = mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "first_position", "positions")
    order = [F.col("first_position").asc_nulls_last(), F.col("doc_id")]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)
