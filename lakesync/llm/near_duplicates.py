"""Near-duplicate documents by MinHash over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.batches import map_batches
from lakesync.llm.components import link_buckets, star_components
from lakesync.llm.text import mix, word_shingles
from lakesync.session import materialize, table_path

MINIMA = 128
ROWS_PER_BAND = 5
#: Of 128 minima, pairs at similarity 0.8 agree on 102 with a deviation of 4.5: as many of these below.
SIGNATURE_SLACK = 4.5
_STEP = 1 << 15


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest 16 of 32 bits of 128 universal hash minima, four side by side in 64 bits."""
    seeds = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
    factor, shift = seeds[:MINIMA] | np.uint64(1), seeds[MINIMA:]
    lowest = np.full(MINIMA, np.uint64((1 << 64) - 1))
    for at in range(0, len(shingles), _STEP):
        hashed = shingles[at : at + _STEP, None] * factor + shift
        np.minimum(lowest, hashed.min(axis=0), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint16).view(np.int64)


def band_hashes(signed: np.ndarray) -> np.ndarray:
    """One hash for every five minima of a signature, each with its band's number."""
    minima = signed.view(np.uint16).astype(np.uint64)
    bands = minima[: MINIMA // ROWS_PER_BAND * ROWS_PER_BAND].reshape(-1, ROWS_PER_BAND)
    hashed = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + column)
    return hashed.view(np.int64)


def _bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, signature) to (id, one bucket per band)."""
    for batch in batches:
        buckets = [band_hashes(np.array(s, dtype=np.int64)) for s in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(buckets, pa.list_(pa.int64()))], ["id", "buckets"])


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, bands = [], [], [], []
            for s in word_shingles(batch.column(1).to_pylist(), shingle_words):
                sizes.append(len(s))
                low.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                high.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                bands.append(signature(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "low", "high", "bands"],
            )

    return run


def _confirmed(shingle_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Pairs of a group repeat its texts: each is cut into shingles once a batch.
            a, b = (batch.column(c).to_pylist() for c in (0, 1))
            texts = dict(zip(a, batch.column(2).to_pylist())) | dict(zip(b, batch.column(3).to_pylist()))
            sets = dict(zip(texts, word_shingles(list(texts.values()), shingle_words), strict=True))
            keep = []
            for x, y in zip(map(sets.get, a), map(sets.get, b)):
                both = np.intersect1d(x, y, assume_unique=True).size
                keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs(doc_id, text)`` that are near copies of each other.

    Two documents are linked when the Jaccard similarity of their distinct shingles of
    ``shingle_words`` lower-cased words is at least ``percent`` hundredths.  A text with
    fewer words is one shingle; a NULL text or one without words is linked with nothing.
    Returns ``doc_id, n_shingles, component_id, kept``: the smallest doc_id that can be
    reached by links, and whether the document is that one.  Repeated doc_ids are rows of
    the same document; rows with a NULL doc_id stand alone and are kept.

    Equal shingle sets are one class from the start.  Classes that agree on all five minima of any of
    25 bands are candidates (a pair at similarity 0.8 is missed once in twenty thousand, a closer one
    hardly ever), then the whole signatures and last the full shingle sets decide.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = materialize(
        map_batches(
            docs, _signatures(shingle_words), "doc_id long, n_shingles long, low long, high long, bands array<long>"
        ),
        "signatures",
    )
    content = ["n_shingles", "low", "high"]
    shingled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = shingled.groupBy(content).agg(F.min("doc_id").alias("id"), F.min("bands").alias("bands"))
    classes = materialize(classes, "shingle-classes")
    buckets = map_batches(classes.select("id", "bands"), _bucketed, "id long, buckets array<long>")
    buckets = buckets.select(F.explode("buckets").alias("bucket"), "id")

    minima = MINIMA * percent / 100
    least = int(minima - SIGNATURE_SLACK * (minima * (1 - percent / 100)) ** 0.5)
    agreeing = sum(
        F.expr(f"aggregate(zip_with(x, y, (p, q) -> int((shiftright(p ^ q, {at}) & 65535) = 0)), 0, (s, e) -> s + e)")
        for at in (0, 16, 32, 48)
    )

    def confirm(pairs: DataFrame) -> DataFrame:
        bands = classes.select("id", "bands", "n_shingles")
        close = pairs.join(bands.toDF("a", "x", "n"), "a").join(bands.toDF("b", "y", "m"), "b")
        # Sets of too different sizes can't be similar, whatever they share.
        close = close.where(f"100 * least(n, m) >= {percent} * greatest(n, m)").where(agreeing >= least)
        close = materialize(close.select("a", "b"), "candidates")
        texts = docs.where("doc_id is not null").join(
            close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi"
        )
        texts = materialize(texts.groupBy("doc_id").agg(F.min("text").alias("text")), "candidate-texts")
        pairs = close.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        pairs = pairs.select("a", "b", "text_a", "text_b")
        return map_batches(pairs, _confirmed(shingle_words, percent), "a long, b long")

    linked = link_buckets(buckets, confirm, star_components)
    found = classes.select(*content, "id").join(linked, "id", "left")
    found = found.select(*content, F.coalesce("component", "id").alias("component"))
    # Documents without words are in no class.
    return signed.join(found, content, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents, by shingles of two words."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), shingle_words=2)
