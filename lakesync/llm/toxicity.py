"""Toxicity scores from a weighted lexicon that is learned from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.batches import ROWS, map_batches, slices
from lakesync.llm.labelled import held_out, labelled_texts
from lakesync.session import table_path

#: Look-alikes of Latin letters: digits and signs, Cyrillic, Greek. "l" is folded like "1".
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x",
}
#: Harmless phrases that hold a word which is an insult elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "sore loser board")
STEM_LETTERS = range(4, 9)
#: Nats by which a stem's share of toxic documents must exceed chance.
EVIDENCE = 12.0
#: Labelled documents used for learning; more add nothing to a lexicon.
MOST_DOCUMENTS = 20_000


class _Folding(dict):
    def __missing__(self, code: int) -> str:
        c = chr(code)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms
            c = chr(code - 0xFEE0).lower()
            c = LOOKALIKES.get(c, c)
        self[code] = found = c if c.isalnum() else " "
        return found


_folding = _Folding({ord(a): b for a, b in LOOKALIKES.items()})


def fold(text: str | None) -> str:
    """Lower case, look-alikes as Latin letters, and a space for all that is no letter or digit."""
    return " " + (text or "").lower().translate(_folding)


@dataclass(frozen=True)
class Lexicon:
    """Weights of word stems, and the line that turns a text's weight into a score."""

    stems: tuple[tuple[str, float], ...]
    slope: float = 1.0
    intercept: float = 0.0
    exceptions: tuple[str, ...] = EXCEPTIONS


@lru_cache(maxsize=4)
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word(" ", (1, 0.0))
    for phrase in lexicon.exceptions:
        found.add_word(fold(phrase), (len(phrase) + 1, None))
    for stem, weight in lexicon.stems:
        found.add_word(" " + stem, (len(stem) + 1, weight))
    found.make_automaton()
    return found


def text_weight(text: str | None, lexicon: Lexicon) -> float:
    """Summed weight of the stems that begin words of a text, outside exception phrases, by its length.

    Of several stems in one word the heaviest counts.  The sum is taken per thousand words,
    with a hundred added to every length, and its logarithm returned.
    """
    folded = fold(text)
    words: dict[int, float] = {}
    spared: set[int] = set()
    if lexicon.stems:
        for end, (length, weight) in _automaton(lexicon).iter(folded):
            start = end + 1 - length
            if weight is None:
                spared.update(range(start, end + 1))
            elif weight:
                words[start] = max(weight, words.get(start, 0.0))
    total = sum(w for at, w in words.items() if at not in spared)
    return float(np.log1p(1000 * total / (folded.count(" ") + 100))) if total else 0.0


def _weights(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(weight, toxic)`` of ``docs(text, toxic)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = pa.array([text_weight(t.as_py(), lexicon) for t in batch.column(0)], pa.float64())
            yield pa.RecordBatch.from_arrays([weights, batch.column(1)], ["weight", "toxic"])

    return map_batches(docs.select("text", "toxic"), run, "weight double, toxic int")


def _stem_counts(docs: DataFrame) -> DataFrame:
    """``(stem, toxic, clean)``: how many texts of ``docs(text, toxic)`` hold each stem."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set(fold(text.as_py()).split())
                counts[toxic].update({w[:n] for w in words for n in STEM_LETTERS if len(w) >= n})
            stems = list(counts[0] | counts[1])
            columns = [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts[::-1])]
            yield pa.RecordBatch.from_arrays(columns, ["stem", "toxic", "clean"])

    found = map_batches(docs.select("text", "toxic"), run, "stem string, toxic long, clean long")
    return found.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, exceptions: Sequence[str] = EXCEPTIONS, most_documents: int = MOST_DOCUMENTS
) -> Lexicon:
    """Learn stems and their weights from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Equal texts count once.  Three quarters of at most ``most_documents`` labelled documents, picked by
    a hash, give the stems; the last quarter fits the score, so that a stem which is toxic by
    chance gains no trust.  Rows with a NULL label or doc_id are left out.  Without toxic
    examples the lexicon is empty and every score practically 0.
    """
    picked = labelled_texts(docs, labels, "toxic", most_documents)
    picked = picked.select("text", "toxic", (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("fits"))
    picked = picked.persist()
    known = {r.toxic: r.n for r in picked.where("not fits").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = known.get(1, 0), known.get(0, 0)
    if not toxic:
        picked.unpersist()
        return Lexicon((), 0.0, float("-inf"), tuple(exceptions))
    chance = F.lit(toxic / (toxic + clean + 1))
    n, share = F.col("toxic") + F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    other = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - chance))).otherwise(0.0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    stems = _stem_counts(picked.where("not fits")).where("toxic > 0").withColumn("evidence", n * (share * F.log(share / chance) + other))
    stems = stems.where((share > chance) & (F.col("evidence") > EVIDENCE)).select("stem", odds.alias("weight"), "evidence")
    stems = stems.orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").collect()
    lexicon = Lexicon(tuple((r.stem, r.weight) for r in stems), exceptions=tuple(exceptions))
    fitted = _weights(picked.where("fits"), lexicon).collect()
    picked.unpersist()
    return Lexicon(lexicon.stems, *_fit_line([r.weight for r in fitted], [r.toxic for r in fitted]), tuple(exceptions))


def _fit_line(weights: list[float], toxic: list[int]) -> tuple[float, float]:
    """Slope and intercept of a logistic regression with a weak pull to (1, -2), by Newton's method."""
    x = np.column_stack([np.array(weights, dtype=float), np.ones(len(weights))])
    y, prior, pull = np.array(toxic, dtype=float), np.array([1.0, -2.0]), 0.1
    line = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        gradient = x.T @ (p - y) + pull * (line - prior)
        line -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(2), gradient)
    return max(float(line[0]), 0.0), float(line[1])


def with_toxicity(docs: DataFrame, lexicon: Lexicon, column: str = "score") -> DataFrame:
    """``docs(text, ...)`` with a ``column`` from 0 to 1 appended; NULL and empty texts hold no toxic word.

    A column of that name is replaced.
    """
    docs = docs.drop(column)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            weights = np.array([text_weight(t.as_py(), lexicon) for t in batch.column(at)], dtype=float)
            scores = 1 / (1 + np.exp(-np.clip(lexicon.slope * weights + lexicon.intercept, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, column])

    return map_batches(docs, run, docs.select("*", F.lit(0.0).alias(column)).schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from labels outside the held-out fifth."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    lexicon = learn_lexicon(docs, labels.where(~held_out(5, 0)))
    scored = with_toxicity(docs, lexicon)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
