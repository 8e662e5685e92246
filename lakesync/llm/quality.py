"""Quality scores from supervised subword embeddings: averaged word and n-gram vectors under a softmax."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.batches import map_batches
from lakesync.llm.labelled import held_out, labelled_texts
from lakesync.llm.text import Block, blocks, span_hashes, words
from lakesync.session import table_path

#: Vectors shared by all features through hashing, and their length.
BUCKET_BITS = 15
DIMENSIONS = 16
#: Lengths of character n-grams; they stay within a word and the spaces around it.
GRAMS = (3, 4)
#: Labelled documents used for training; each takes at most 200 kB of the driver's memory.
MOST_DOCUMENTS = 4_000
EPOCHS, RATE = 5, 2.0


def _buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes ^ np.uint32(kind * 0x1ED270B)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each kind of feature in a block's texts, with each text's offsets into them.

    Kinds are character n-grams, words and pairs of words.  A pair is hashed by the difference
    of its words, so a word that is said twice in a row is one feature, whatever the word.
    """
    codes, offsets = block.codes, block.offsets
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    letters = np.where(space, np.uint32(32), codes)
    for n in GRAMS:
        starts = max(len(codes) - n + 1, 0)
        hashes, inside = np.zeros(starts, dtype=np.uint32), np.ones(starts, dtype=bool)
        for k in range(n):
            hashes = hashes * np.uint32(0x01000193) + letters[k : k + starts]
            if 0 < k < n - 1:
                inside &= ~space[k : k + starts]
        # An n-gram that begins this close to a text's end would reach into the next text.
        for k in range(1, n):
            late = offsets[1:] - k
            inside[late[(late >= 0) & (late < starts)]] = False
        at = np.flatnonzero(inside)
        yield _buckets(hashes[at], n), np.searchsorted(at, offsets)
    begins, ends, offsets = words(block)
    hashes = span_hashes(codes, begins, ends)
    yield _buckets((hashes >> np.uint64(32)).astype(np.uint32), 1), offsets
    pairs = ((hashes[1:] - hashes[:-1]) >> np.uint64(32)).astype(np.uint32)
    inside = np.ones(len(pairs), dtype=bool)
    last = offsets[1:] - 1
    inside[last[(last >= 0) & (last < len(pairs))]] = False
    at = np.flatnonzero(inside)
    yield _buckets(pairs[at], 2), np.searchsorted(at, offsets)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, counts = [], []
        for block in blocks(batch.column(0).to_pylist(), lower=False):
            kinds = list(features(block))
            for i in range(len(block)):
                n = np.bincount(np.concatenate([b[o[i] : o[i + 1]] for b, o in kinds]), minlength=1)
                found.append(np.flatnonzero(n).astype(np.uint16).tobytes())
                counts.append(n[n > 0].astype(np.float32).tobytes())
        columns = [pa.array(found, pa.binary()), pa.array(counts, pa.binary()), batch.column(1)]
        yield pa.RecordBatch.from_arrays(columns, ["features", "counts", "label"])


@dataclass(frozen=True)
class QualityModel:
    """A vector for each bucket, and one for each of the two labels."""

    vectors: np.ndarray
    outputs: np.ndarray

    def leanings(self) -> np.ndarray:
        """What a feature adds to the lead of label 1, before averaging.

        Averaging and the output layer are linear: one number per bucket gives the same
        scores as the vectors.
        """
        return (self.vectors @ (self.outputs[1] - self.outputs[0])).astype(np.float32)


def train(examples: Sequence[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, rate: float = RATE) -> QualityModel:
    """Fit vectors to ``examples`` of (features, counts, label) by stochastic gradient descent.

    Both labels weigh the same in total.  The steps shrink linearly to nothing.
    """
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    outputs = np.zeros((2, DIMENSIONS), dtype=np.float32)
    examples = [(f, c / c.sum(), label) for f, c, label in examples if len(f)]
    of_label = np.bincount([label for *_, label in examples], minlength=2)
    step, steps = 0, epochs * len(examples)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            found, share, label = examples[i]
            mean = share @ vectors[found]
            scores = outputs @ mean
            odds = np.exp(scores - scores.max())
            error = odds / odds.sum()
            error[label] -= 1
            error *= rate * (1 - step / steps) * min(len(examples) / (2 * of_label[label]), 10.0)
            pull = error @ outputs
            outputs -= np.outer(error, mean)
            vectors[found] -= np.outer(share, pull)
            step += 1
    return QualityModel(vectors, outputs)


def learn_quality(docs: DataFrame, labels: DataFrame, most_documents: int = MOST_DOCUMENTS) -> QualityModel:
    """Train on ``docs(doc_id, text)`` and ``labels(doc_id, quality)``.

    Tasks count the features of at most about ``most_documents`` labelled documents; only these
    counts reach the driver, which trains.  NULL labels and doc_ids are left out.  Without
    labels every text scores one half.
    """
    picked = labelled_texts(docs, labels, "quality", most_documents)
    counted = map_batches(picked, _feature_counts, "features binary, counts binary, label int").collect()
    counted.sort(key=lambda r: (bytes(r.features), bytes(r.counts)))
    return train([(np.frombuffer(r.features, np.uint16), np.frombuffer(r.counts, np.float32), r.label) for r in counted])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``text`` replaced by ``score``: the probability of label 1, 0 to 1.

    Whole texts are scored.  A NULL or empty text has no features and scores one half; a
    column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    at, leanings = docs.columns.index("text"), model.leanings()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for block in blocks(batch.column(at).to_pylist(), lower=False):
                total, n = np.zeros(len(block)), np.zeros(len(block))
                for found, offsets in features(block):
                    sums = np.concatenate(([0.0], np.cumsum(leanings[found], dtype=np.float64)))
                    total += np.diff(sums[offsets])
                    n += np.diff(offsets)
                scores.append(1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1), -500, 500))))
            scores = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield batch.set_column(at, "score", scores)

    schema = docs.select(*(F.lit(0.0).alias("score") if c == "text" else c for c in docs.columns)).schema
    return map_batches(docs, run, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from labels outside the held-out third."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scored = score_quality(docs, learn_quality(docs, labels.where(~held_out(3, 1))))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
