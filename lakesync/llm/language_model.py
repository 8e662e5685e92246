"""A Katz backoff language model: counted, normalised and evaluated as Spark tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.batches import map_batches
from lakesync.llm.labelled import held_out
from lakesync.llm.text import Block, blocks, mix, span_hashes, words
from lakesync.session import materialize, materialize_alone, table_path

#: Counts up to here are discounted by Good-Turing estimates; higher ones are taken as they are.
DISCOUNTED = 5
#: The token that ends every text and, as a history, begins the next.
END = 0


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens and of the tokens before them, and each text's token offsets."""
    begins, ends, offsets = words(block)
    offsets = offsets + np.arange(len(offsets))
    tokens = np.full(offsets[-1], END, dtype=np.uint64)
    word = np.ones(len(tokens), dtype=bool)
    word[offsets[1:] - 1] = False
    tokens[word] = span_hashes(block.codes, begins, ends)
    return np.concatenate(([np.uint64(END)], tokens[:-1])), tokens, offsets


def _pairs(history: np.ndarray, tokens: np.ndarray, text: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """First places and numbers of the distinct (text, history, token)."""
    key = mix(mix(history + np.uint64(1)) + tokens) + np.uint64(0x9E3779B97F4A7C15) * np.asarray(text, dtype=np.uint64)
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    order = np.argsort(first)
    return first[order], n[order]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0).to_pylist()):
            history, tokens, _ = _tokens(block)
            at, n = _pairs(history, tokens)
            at, n = at[order := np.argsort(history[at], kind="stable")], n[order]
            columns = [history[at].view(np.int64), tokens[at].view(np.int64), n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["h", "w", "n"])


def _text_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        for block in blocks(batch.column(1).to_pylist()):
            history, tokens, offsets = _tokens(block)
            text = np.repeat(np.arange(len(block)), np.diff(offsets))
            at, n = _pairs(history, tokens, text)
            columns = [keys[block.first + text[at]], history[at].view(np.int64), tokens[at].view(np.int64), n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "h", "w", "m"])


def discounts(seen: dict[int, int]) -> list[float]:
    """Katz's factors for the counts 1 to ``DISCOUNTED``, from how many n-grams have each count.

    Where the numbers are too few or too uneven for Good-Turing, a constant is taken off instead.
    """
    n = [seen.get(r, 0) for r in range(DISCOUNTED + 2)]
    constant = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    rare = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    found = []
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - rare) / (1 - rare) if n[r] and rare < 1 else 0.0
        found.append(factor if 0 < factor < 1 else (r - constant) / r)
    return found


def _discounted(count: str, factors: list[float]) -> Column:
    factor = F.element_at(F.array(*map(F.lit, factors)), F.least(F.col(count), F.lit(DISCOUNTED)).cast("int"))
    return F.when(F.col(count) > DISCOUNTED, F.col(count).cast("double")).otherwise(F.col(count) * factor)


def _seen(counts: DataFrame, column: str) -> dict[int, int]:
    rows = counts.where(F.col(column) <= DISCOUNTED + 1).groupBy(column).agg(F.count("*").alias("k")).collect()
    return {r[column]: r.k for r in rows}


@dataclass(frozen=True)
class KatzModel:
    """Tables of a bigram model.

    ``pairs(h, w, logp, c)``: log10 P(w | h) of every pair seen, and how often w was seen.
    ``histories(h, backoff)``: log10 of the weight that unseen successors' lower order gets.
    ``words(w, c, p)``: count and probability of every token; ``unknown`` is that of all others.
    """

    pairs: DataFrame
    histories: DataFrame
    words: DataFrame
    unknown: float
    tokens: int
    types: int


def learn_model(docs: DataFrame) -> KatzModel:
    """Count the tokens and token pairs of all ``docs(text)`` and normalise them.

    Tokens are lower-cased words and one end per text (NULL: an empty text).  For every
    history, the probabilities of seen and unseen tokens add up to one: the weight of the
    lower order is what discounting took from the seen tokens, over the lower order's
    probability of all tokens unseen after it.
    """
    pairs = map_batches(docs.select("text"), _count_pairs, "h long, w long, n long")
    pairs = materialize(pairs.groupBy("h", "w").agg(F.sum("n").alias("n")), "pair-counts")
    words = materialize(pairs.groupBy("w").agg(F.sum("n").alias("c")), "word-counts")
    mass = _discounted("c", discounts(_seen(words, "c")))
    total = words.agg(F.sum("c").alias("n"), F.count("*").alias("v"), F.sum(mass).alias("mass"), F.min("c").alias("least")).first()
    tokens = total.n or 0
    # Without a rare token nothing is discounted: one more observation makes room for the unknown.
    size = tokens + (not tokens or total.least > DISCOUNTED)
    words = words.select("w", "c", (mass / size).alias("p"))
    unknown = 1 - (total.mass or 0.0) / size

    mass = _discounted("n", discounts(_seen(pairs, "n")))
    known = pairs.join(words, "w")
    histories = known.groupBy("h").agg(
        F.sum("n").alias("size"), F.sum(mass).alias("mass"), F.sum("p").alias("lower"), F.min("n").alias("least")
    )
    size = F.col("size") + (F.col("least") > DISCOUNTED).cast("int")
    rest = F.greatest(1 - F.col("lower"), F.lit(unknown))
    histories = histories.select("h", size.alias("size"), F.log10((1 - F.col("mass") / size) / rest).alias("backoff"))
    histories = materialize(histories, "histories")
    logp = F.log10(mass) - F.log10("size")
    # Written before any text is scored, so that the shuffles of both never share the disk.
    model = known.join(histories.select("h", "size"), "h").select("h", "w", logp.alias("logp"), "c")
    model = materialize_alone(docs.sparkSession, lambda: model, "pair-probabilities", pairs)
    return KatzModel(model, histories.select("h", "backoff"), words, unknown, tokens, total.v)


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Append ``n_tokens, n_known, base_score, score`` to ``docs(doc_id, text, ...)`` in place of ``text``.

    ``score`` is log10 of the whole text's probability: a token seen after the one before it
    has its own probability, any other the history's backoff weight times that of the lower
    order.  ``base_score`` is the same by single tokens with half a count added to each.  An
    empty or NULL text is its end token.  Repeated rows get equal scores; columns of the new
    names are replaced.
    """
    docs = docs.drop("n_tokens", "n_known", "base_score", "score").withColumn("key", F.xxhash64("doc_id", "text"))
    asked = map_batches(docs.select("key", "text"), _text_pairs, "key long, h long, w long, m long")
    found = asked.join(model.pairs, ["h", "w"], "left")
    seen = F.col("logp").isNotNull()
    base = lambda c: F.log10((c + 0.5) / F.lit(model.tokens + 0.5 * (model.types + 1)))
    # A text's seen pairs become one row before the shuffle; only unseen ones keep their tokens.
    found = found.groupBy("key", F.when(~seen, F.col("h")).alias("h"), F.when(~seen, F.col("w")).alias("w")).agg(
        F.sum("m").alias("m"),
        F.sum(F.when(F.col("w") == END, F.col("m")).otherwise(0)).alias("texts"),
        F.sum(F.col("m") * F.col("logp")).alias("score"),
        F.sum(F.col("m") * base(F.col("c"))).alias("base_score"),
    )
    found = materialize(found, "text-scores")
    columns = ["key", "m", "texts", "known", "base_score", "score"]
    unseen = found.where("h is not null").drop("score", "base_score").join(model.histories, "h", "left").join(model.words, "w", "left")
    logp = F.coalesce("backoff", F.lit(0.0)) + F.log10(F.coalesce("p", F.lit(model.unknown)))
    unseen = unseen.withColumns({
        "known": F.when(F.col("c") > 0, F.col("m")).otherwise(0),
        "base_score": F.col("m") * base(F.coalesce("c", F.lit(0))),
        "score": F.col("m") * logp,
    })
    both = found.where("h is null").withColumn("known", F.col("m")).select(columns).union(unseen.select(columns))
    sums = both.groupBy("key").agg(*(F.sum(c).alias(c) for c in columns[1:]))
    # Every row has one end token: their number tells how many equal rows a sum is of.
    sums = sums.select(
        "key",
        (F.col("m") / F.col("texts")).cast("long").alias("n_tokens"),
        (F.col("known") / F.col("texts")).cast("long").alias("n_known"),
        (F.col("base_score") / F.col("texts")).alias("base_score"),
        (F.col("score") / F.col("texts")).alias("score"),
    )
    return docs.drop("text").join(sums, "key").drop("key")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model learned without the held-out fifth."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    model = learn_model(docs.where(~held_out(5, 1)))
    scored = score_texts(docs, model).withColumn("held_out", held_out(5, 1))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
