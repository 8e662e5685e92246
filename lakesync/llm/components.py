"""Connected components of link tables, and complete linking inside large buckets.

Nothing here collects links, buckets or components: every step is a join or an aggregate
with map-side combine, written to the shared folder so that a lost executor's part is read
or recomputed from files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.session import materialize, materialize_alone

#: Ids up to which a bucket's ids are all compared in one round, each with fewer than this many others.
SMALL_BUCKET = 16


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``u`` of ``edges(u, v)`` has one ``v``, which is no ``u`` itself."""
    ends = edges.select("u", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("v", F.lit(0), F.lit(1)))
    ends = ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def star_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id it can reach.

    Alternates large-star and small-star steps: a large-star step links each node's larger
    neighbours to its smallest neighbour, a small-star step does the same with the smaller
    neighbours.  The edges end as one star per component; the number of rounds grows with
    the logarithm of the longest chain.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialize(large.where("u <> v").distinct(), "large-star")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = materialize(small.union(lowest.select("u", F.col("m").alias("v"))).distinct(), "small-star")
    stars = edges.toDF("id", "component")
    return stars.union(stars.select("component", "component").distinct())


def union_find(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id it can reach.

    A union-find forest kept as a table: each round hooks every root onto its smallest
    linked root, halves all paths until they end at a root, and puts the roots in place of
    the links' ends.  At least half of the linked roots vanish in a round.
    """
    links = links.where("a <> b")
    left = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    parents = None
    while not left.isEmpty():
        hooks = materialize(left.groupBy("a").agg(F.min("b").alias("root")), "hooks")
        while True:
            above = hooks.select(F.col("a").alias("root"), F.col("root").alias("next"))
            jumped = hooks.join(above, "root", "left")
            hooks = materialize(jumped.select("a", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "hooks")
            if hooks.where("moved").isEmpty():
                break
            hooks = hooks.select("a", "root")
        hooks = hooks.select("a", "root")
        if parents is None:
            parents = hooks
        else:
            above = hooks.select(F.col("a").alias("root"), F.col("root").alias("next"))
            parents = parents.join(above, "root", "left").select("a", F.coalesce("next", "root").alias("root")).union(hooks)
        parents = materialize(parents.distinct(), "parents")
        for end in ("a", "b"):
            left = left.join(hooks.toDF(end, "root"), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        left = left.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        left = materialize(left, "links")
    if parents is None:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = parents.toDF("id", "component")
    return found.union(found.select("component", "component").distinct())


def _joined(found: DataFrame, links: DataFrame, components: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``found(id, component)`` after ``links(a, b)`` joined some of its components.

    Only the components that the links touch are searched, each as one id.
    """
    for end in ("a", "b"):
        links = links.join(found.toDF(end, "component"), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    roots = components(links)
    moved = found.join(roots.toDF("component", "root"), "component", "left").select("id", F.coalesce("root", "component").alias("component"))
    return moved.union(roots.join(found, "id", "left_anti").select("id", "component"))


def link_buckets(
    buckets: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    components: Callable[[DataFrame], DataFrame],
    known: DataFrame | None = None,
) -> DataFrame:
    """``(id, component)`` of all ids linked through ``buckets(bucket, id)`` or already in ``known(id, component)``.

    Finds the components that comparing every pair inside every bucket would give, without
    emitting those pairs.  First each id is compared with the smallest id it shares the most
    buckets with.  Then, as long as a bucket holds ids of different components, some of its
    ids (four times as many in each round) are compared with all its ids of other components
    and leave the bucket; all ids do at once in a bucket of at most ``SMALL_BUCKET``.  A large
    group of copies is one component after the first steps, so nothing of it is left to
    compare.  ``confirm`` keeps the pairs ``(a, b)`` that are links.
    """
    spark = buckets.sparkSession
    crowded = buckets.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    left = materialize(buckets.join(crowded, "bucket").select("bucket", "id", "pivot"), "buckets")
    shared = left.where("id <> pivot").groupBy("id", "pivot").agg(F.count("*").alias("n"))
    nearest = shared.groupBy("id").agg(F.max(F.struct("n", (-F.col("pivot")).alias("p"))).alias("best"))
    links = materialize_alone(spark, lambda: confirm(nearest.select(F.col("id").alias("a"), (-F.col("best.p")).alias("b"))), "links")
    found = materialize_alone(spark, lambda: _joined(known, links, components) if known is not None else components(links), "components", links)
    done, left, pivots = [left], left.select("bucket", "id"), 1
    while True:
        labelled = left.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = labelled.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n"))
        mixed = mixed.where("lo < hi").select("bucket", "n")
        labelled = materialize_alone(spark, lambda: labelled.join(mixed, "bucket"), "mixed-buckets", *done)
        if labelled.isEmpty():
            return found
        # A component's ids share a slot: a link to any of them joins the two.
        slot = F.when(F.col("n") <= max(SMALL_BUCKET, pivots), F.col("id")).otherwise(F.pmod(F.xxhash64("component"), F.lit(pivots)))
        chosen = labelled.groupBy("bucket", slot.alias("slot")).agg(F.min(F.struct("component", "id")).alias("p"))
        chosen = materialize(chosen.select("bucket", F.col("p.id").alias("b"), F.col("p.component").alias("c")), "pivots")
        pairs = labelled.join(chosen, "bucket").where("component <> c")
        pairs = pairs.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()
        links = materialize_alone(spark, lambda: confirm(pairs), "links")
        left = labelled.join(chosen.withColumnRenamed("b", "id"), ["bucket", "id"], "left_anti").select("bucket", "id")
        done, pivots = [labelled, chosen, links], 4 * pivots
        if not links.isEmpty():
            done.append(found)
            found = materialize_alone(spark, lambda: _joined(found, links, components), "components")
