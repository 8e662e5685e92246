"""Near-duplicate embeddings by spherical-cap filters of a random product code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.batches import map_batches
from lakesync.llm.components import star_components
from lakesync.session import materialize, table_path

BLOCKS = 3
#: Independent codes, each in a differently turned space, so that no region is thinly covered.
CODES = 8
#: Filters of each code that a vector passes on average, and at least.  Of vectors at cosine
#: 0.95, fewer than one pair in a thousand shares none, also among 100 million vectors.
FILTERS_PER_CODE = 5


def cap_height(dimensions: int, share: float) -> float:
    """Smallest inner product with a direction that ``share`` of all unit vectors exceed."""
    heights = np.linspace(-1, 1, 200_001)[1:-1]
    density = (1 - heights**2) ** ((dimensions - 3) / 2)
    above = np.cumsum(density[::-1])[::-1] / density.sum()
    return float(heights[np.searchsorted(-above, -share)])


class ProductCode:
    """Filter directions made of one random code word per block of a randomly turned space."""

    def __init__(self, dimensions: int, vectors: int, number: int = 0):
        rng = np.random.default_rng((dimensions, number))
        self.blocks = min(BLOCKS, max(1, dimensions // 8))
        expected = FILTERS_PER_CODE * max(vectors, 1000)
        self.words = int(np.ceil(expected ** (1 / self.blocks)))
        # As many filters pass each vector whatever the number of vectors: caps shrink as the code grows.
        self.height = cap_height(max(dimensions, 4), min(0.5, FILTERS_PER_CODE / self.words**self.blocks))
        self.turn = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
        self.parts = np.array_split(np.arange(dimensions), self.blocks)
        codes = [rng.normal(size=(self.words, len(p))) for p in self.parts]
        norm = np.sqrt(self.blocks)
        self.codes = [c / np.linalg.norm(c, axis=1, keepdims=True) / norm for c in codes]

    def filters(self, unit: np.ndarray) -> np.ndarray:
        """Numbers of all directions whose cap holds the vector, or of the nearest few if these are more.

        Blocks are joined one by one; a partial sum that the best words of the blocks to come
        cannot lift over the cap's height is dropped.
        """
        turned = self.turn @ unit
        products = [c @ turned[p] for c, p in zip(self.codes, self.parts, strict=True)]
        best = [p.max() for p in products]
        sums, numbers = np.zeros(1), np.zeros(1, dtype=np.int64)
        for i, p in enumerate(products):
            found = sums[:, None] + p[None, :]
            at, word = np.nonzero(found >= self.height - sum(best[i + 1 :]))
            sums, numbers = found[at, word], numbers[at] * self.words + word
        return numbers if len(numbers) >= FILTERS_PER_CODE else self._nearest(products)

    def _nearest(self, products: list[np.ndarray]) -> np.ndarray:
        sums, numbers = np.zeros(1), np.zeros(1, dtype=np.int64)
        for p in products:
            words = np.argsort(-p, kind="stable")[:FILTERS_PER_CODE]
            found = (sums[:, None] + p[words]).ravel()
            order = np.argsort(-found, kind="stable")[:FILTERS_PER_CODE]
            sums, numbers = found[order], (numbers[:, None] * self.words + words).ravel()[order]
        return numbers


def _filtered(vectors: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, list[ProductCode]] = {}
        for batch in batches:
            ids, sizes, found = [], [], []
            for i, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                v = vector.values.to_numpy(zero_copy_only=False)
                if len(v) not in codes:
                    codes[len(v)] = [ProductCode(len(v), vectors, i) for i in range(CODES)]
                unit = v / np.linalg.norm(v)
                f = np.concatenate([c.filters(unit) * CODES + i for i, c in enumerate(codes[len(v)])])
                ids += [i] * len(f)
                sizes += [len(v)] * len(f)
                found.append(f)
            numbers = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(numbers)], ["id", "size", "filter"]
            )

    return run


def _verified(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (v.values.to_numpy(zero_copy_only=False) for v in (x, y))
                keep.append(bool(x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= threshold))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link all vectors of ``vectors(vec_id, embedding)`` whose cosine is ``threshold`` or more.

    Returns ``vec_id, n_links, component_id, kept``: how many other vectors a vector is linked
    with, the smallest vec_id it can reach, and whether it is that one.  Equal vectors are one
    class from the start.  Vectors that are NULL, empty, zero or hold NULL or non-finite
    components, and rows without a vec_id, link with nothing.  Repeated rows count once;
    a vec_id with two vectors stands for both.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    sound = F.expr(f"vec_id is not null and {finite} and exists(embedding, x -> x <> 0)")
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    classes = rows.where("sound").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("n"))
    # A vec_id may be the smallest of two classes; one class number serves both of its vectors.
    classes = materialize(classes.select(F.xxhash64("embedding").alias("class"), "id", "n", "embedding"), "vector-classes")
    total = classes.count()
    filters = map_batches(classes.select("class", "embedding"), _filtered(total), "id long, size int, filter long")
    filters = materialize(filters, "vector-filters")
    pairs = filters.toDF("a", "size", "filter").join(filters.toDF("b", "size", "filter"), ["size", "filter"]).where("a < b")
    pairs = pairs.select("a", "b").distinct()
    held = classes.select("class", "embedding")
    pairs = pairs.join(held.toDF("a", "x"), "a").join(held.toDF("b", "y"), "b").select("a", "b", "x", "y")
    links = materialize(map_batches(pairs, _verified(threshold), "a long, b long"), "vector-links")
    both = links.union(links.select("b", "a"))
    size = classes.select(F.col("class").alias("b"), F.col("n").alias("others"))
    linked = both.join(size, "b").groupBy(F.col("a").alias("class")).agg(F.sum("others").alias("others"))
    of = classes.select("class", "id")
    named = links.join(of.toDF("a", "p"), "a").join(of.toDF("b", "q"), "b").select(F.col("p").alias("a"), F.col("q").alias("b"))
    found = star_components(named)
    classes = classes.join(linked, "class", "left").join(found, "id", "left")
    classes = classes.select("embedding", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    joined = rows.join(classes.withColumn("sound", F.lit(True)), ["embedding", "sound"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
