"""Fixed-size fingerprints of texts, whose agreement estimates how much two texts share."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.batches import ROWS, map_batches, slices
from lakesync.llm.text import mix, word_shingles

SHINGLE_WORDS = 5
#: One bin for each value of a hash's top byte; one byte is kept of each bin's minimum.
BINS = 256


def fingerprint(shingles: np.ndarray) -> bytes:
    """One byte per bin from sorted distinct 64-bit shingle hashes; empty without shingles.

    The one permutation is the order of the hashes.  An empty bin draws other bins by a hash
    of its number and the draw until it meets a filled one, whose minimum it copies.
    """
    if not len(shingles):
        return b""
    bins, first = np.unique(shingles >> np.uint64(56), return_index=True)
    bytes_, filled = np.zeros(BINS, dtype=np.uint8), np.zeros(BINS, dtype=bool)
    bins = bins.astype(np.int64)
    bytes_[bins] = (mix(shingles[first]) & np.uint64(255)).astype(np.uint8)
    filled[bins] = True
    empty, draw = np.flatnonzero(~filled), 0
    while len(empty):
        draw += 1
        drawn = (mix(empty.astype(np.uint64) + np.uint64(BINS * draw)) % np.uint64(BINS)).astype(np.int64)
        found = filled[drawn]
        bytes_[empty[found]] = bytes_[drawn[found]]
        empty = empty[~found]
    return bytes_.tobytes()


def likeness(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two lists of fingerprints.

    Bytes of different minima agree once in 256, which the estimate takes off.  Two empty
    fingerprints are alike, an empty one and another are not.
    """
    known = [i for i, (x, y) in enumerate(zip(a, b, strict=True)) if x and y]
    found = np.array([float(x == y) for x, y in zip(a, b, strict=True)])
    one, other = (np.frombuffer(bytes.fromhex("".join(c[i] for i in known)), np.uint8).reshape(-1, BINS) for c in (a, b))
    chance = 1 / 256
    found[known] = np.maximum(((one == other).mean(axis=1) - chance) / (1 - chance), 0.0)
    return found


def add_likeness(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Append the ``likeness`` of two fingerprint columns for each new column named in ``pairs``."""
    return add_fingerprints(df, {}, pairs)


def add_fingerprints(df: DataFrame, columns: Mapping[str, str], pairs: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Append a fingerprint, as hexadecimal text, for each text column named in ``columns``.

    ``columns`` maps a text column to the new column's name, which replaces one of that name.
    Texts count as their distinct shingles of five lower-cased words, a shorter text as one
    shingle.  NULL, empty and blank texts have the empty fingerprint.  ``pairs`` maps further new
    columns to the two fingerprint columns whose ``likeness`` they hold; NULL ones count as empty.
    """
    pairs = dict(pairs or {})
    added = [*columns.values(), *pairs]
    df = df.drop(*added)
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            texts = {name: batch.column(names.index(name)).to_pylist() for name in columns}
            # Texts that occur again among these rows, in whatever column, are read once.
            distinct = list(dict.fromkeys(t for column in texts.values() for t in column))
            known = dict(zip(distinct, (fingerprint(s).hex() for s in word_shingles(distinct, SHINGLE_WORDS)), strict=True))
            found = {new: [known[t] for t in texts[name]] for name, new in columns.items()}
            prints = lambda c: found[c] if c in found else [x or "" for x in batch.column(names.index(c)).to_pylist()]
            alike = [pa.array(likeness(prints(a), prints(b)), pa.float64()) for a, b in pairs.values()]
            arrays = [*batch.columns, *(pa.array(f, pa.string()) for f in found.values()), *alike]
            yield pa.RecordBatch.from_arrays(arrays, [*names, *added])

    new = [*(F.lit("").alias(c) for c in columns.values()), *(F.lit(0.0).alias(c) for c in pairs)]
    return map_batches(df, run, df.select("*", *new).schema)
