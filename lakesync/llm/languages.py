"""Tell the language of whole texts by the character n-grams they share with known ones.

The kernel of two texts counts the n-grams of one to three characters that both have, each once
however often it occurs, over the geometric mean of the texts' own numbers.  Nyström's method stands
in for the kernel between all documents: each text is compared with a few landmark texts only.  On these
similarities one ridge regression per language is solved, and batches of texts are scored by two
matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.batches import map_batches
from lakesync.llm.labelled import held_out
from lakesync.session import table_path

#: N-grams are told apart by a hash of this many bits.
BITS = 16
LONGEST = 3
#: Bounds of the labelled texts to learn from and of those that serve as landmarks, over all languages.
MOST_DOCUMENTS = 3000
LANDMARKS = 160
RIDGE = 1e-3
UNKNOWN = "und"
_LETTER = r"text rlike r'\p{L}'"
_BATCH = 64
_CHUNK = 1 << 20


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def ngrams_present(text: str) -> np.ndarray:
    """Which hashed n-grams the whole text has, letters in lower case; white space counts as one space."""
    present = np.zeros(1 << BITS, dtype=bool)
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for begin in range(0, len(codes), _CHUNK):
        part = codes[begin : begin + _CHUNK + LONGEST - 1]
        key = np.zeros(len(part), dtype=np.uint32)
        for n in range(LONGEST):
            key = key[: len(part) - n] * np.uint32(0x01000193) + part[n:] + np.uint32(1)
            present[(key * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
    return present


@dataclass(frozen=True)
class LanguageModel:
    """``columns``: the landmarks' n-grams; ``landmarks``: which each has, over the root of their number;
    ``weights``: one column per language."""

    languages: list[str]
    columns: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, present: np.ndarray) -> np.ndarray:
        """Similarity of texts, given as rows of present n-grams, with every landmark."""
        own = np.sqrt(np.maximum(1, present.sum(axis=1, dtype=np.int64)))
        return present[:, self.columns].astype(np.float32) @ self.landmarks / own[:, None]

    def scores(self, present: np.ndarray) -> np.ndarray:
        return self.kernel(present) @ self.weights


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, draw, text) to (lang, draw, packed n-grams)."""
    for batch in batches:
        packed = [np.packbits(ngrams_present(text.as_py())).tobytes() for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], ["lang", "draw", "ngrams"])


def learn_languages(docs: DataFrame, most: int = MOST_DOCUMENTS, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from the texts and non-NULL ``lang`` of ``docs(doc_id, text, lang)``.

    About ``most`` texts are taken at the most, as many of each language, picked by a hash; equal texts
    of one language count once.  Only their packed n-grams (8 kB each) leave the tasks.  Texts without a letter teach nothing.
    Without any text to learn from, the model knows no language.
    """
    known = docs.where("lang is not null").where(_LETTER).select("lang", F.xxhash64("text").alias("draw"))
    # Each language's texts are drawn by their hashes, at a rate that its number of texts gives.
    counts = known.distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    each = max(2, most // max(1, counts.count()))
    drawn = F.pmod("draw", F.lit(1 << 30)) * F.col("texts") < each * (1 << 30)
    picked = docs.select("lang", "text", F.xxhash64("text").alias("draw")).join(F.broadcast(counts), "lang").where(drawn)
    picked = picked.where(_LETTER).groupBy("lang", "draw").agg(F.min("text").alias("text"))
    rows = map_batches(picked, _profiles, "lang string, draw long, ngrams binary").toArrow().to_pylist()
    order = {lang: 0 for lang in sorted({r["lang"] for r in rows})}
    for r in sorted(rows, key=lambda r: r["draw"]):
        r["place"] = order[r["lang"]]
        order[r["lang"]] += 1
    rows.sort(key=lambda r: (r["place"], r["lang"]))
    if not rows:
        nothing = np.zeros((0, 0), dtype=np.float32)
        return LanguageModel([], np.zeros(0, dtype=np.int64), nothing, nothing)
    names = list(order)
    present = np.stack([np.unpackbits(np.frombuffer(r["ngrams"], dtype=np.uint8)) for r in rows]).astype(bool)
    marks = present[:landmarks]
    columns = np.flatnonzero(marks.any(axis=0))
    scaled = (marks[:, columns] / np.sqrt(marks.sum(axis=1))[:, None]).T.astype(np.float32)
    model = LanguageModel(names, columns, scaled, np.zeros((len(marks), len(names)), dtype=np.float32))
    similar = model.kernel(present).astype(np.float64)
    wanted = np.where(np.array([r["lang"] for r in rows])[:, None] == np.array(names), 1.0, -1.0)
    ridge = RIDGE * len(rows) * (similar[: len(marks)] + 1e-6 * np.eye(len(marks)))
    weights = np.linalg.lstsq(similar.T @ similar + ridge, similar.T @ wanted, rcond=None)[0]
    return LanguageModel(names, columns, scaled, weights.astype(np.float32))


def tell_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Append ``lang_pred`` and ``score`` to ``docs(..., text)``.

    ``score``, 0 to 1, says how surely the regression of the language takes the text for its own.  A text
    that is NULL or has no letter, or any text if the model knows no language, is 'und' with score 0.
    Other columns pass unchanged, but for two of these names, which are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sure = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            for begin in range(0, len(batch), _BATCH) if model.languages else ():
                texts = batch.column(at)[begin : begin + _BATCH].to_pylist()
                rows = [i for i, text in enumerate(texts) if has_letter(text)]
                if rows:
                    scores = model.scores(np.stack([ngrams_present(texts[i]) for i in rows]))
                    best = scores.argmax(axis=1)
                    found[np.add(rows, begin)] = np.array(model.languages, dtype=object)[best]
                    sure[np.add(rows, begin)] = np.clip((1 + scores[np.arange(len(rows)), best]) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(sure)], [*batch.schema.names, "lang_pred", "score"])

    return map_batches(docs, run, docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell the language of every document, having learned from three quarters of them.

    ``held_out`` marks the quarter, by a checksum of the doc_id, that nothing was learned from."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    apart = held_out(4, 2)
    model = learn_languages(docs.where(~apart))
    return tell_languages(docs.select("doc_id", apart.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score")
