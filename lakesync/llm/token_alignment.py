"""Which tokens of two tokenizers end at the same places, over a whole corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at one offset, the two are linked and
the text is cut; the tokens between two cuts form a group that says the same in both vocabularies.
How often two ids are linked in all documents tells which ids can stand for each other.

The ends of a batch of texts are merged in lockstep: one state vector holds, for every text (long
ones in stretches), the next token of either side; each step advances whichever ends first, emits a
link where both end together, and drops the texts that are finished.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakesync.llm.batches import map_batches
from lakesync.llm.piece_tokens import MODEL_FILE, SPACE, read_model
from lakesync.session import materialize, table_path

BYTE_FILE = "byte_bpe_50k.json"
#: Bytes of a long text that one entry of the state vector merges.
STRETCH = 1024
#: Texts are tokenized in blocks of about this many characters.
BLOCK_CHARS = 1 << 18
#: Stretches of text whose ids a worker keeps.  A full table is put aside, and what is met again is taken from it.
KEPT_STRETCHES = 80_000
_AT_ONCE = 2_000
TEXTS_PER_BATCH = 500

# Characters with the property White_Space.
_WHITE = r"\t-\r \x85\xa0  -     　"
#: A text is cut before every space that follows another character than white space: neither the byte
#: pattern nor a piece joins the two.
_UNITS = re.compile(f" (?:[^ ]+|(?<=[{_WHITE}]) )*")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, the characters from 256 on for the other bytes in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPairs(dict):
    """The ids that both tokenizers give a stretch of text that begins with a space, as packed 32-bit
    integers; those met before are looked up."""

    def __init__(self, byte_model: str, piece_model: bytes):
        super().__init__()
        self.a = Tokenizer.from_str(byte_model)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        byte = byte_characters()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.a_surface = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_surface[i] = bytes(byte[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_surface = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)
        ]
        self.space = array("i", [pieces.index(SPACE)]).tobytes()
        self.older: dict[str, tuple[bytes, bytes, bool]] = {}

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], list[bool]]:
        """Ids of both sides, and whether both give the text back, of texts that begin with a space."""
        if len(self) >= KEPT_STRETCHES:
            self.older = dict(self)
            self.clear()
        cut = [_UNITS.findall(text) for text in texts]
        new = [unit for unit in set().union(*cut) if unit not in self]
        self.update((unit, self.older[unit]) for unit in new if unit in self.older)
        new = [unit for unit in new if unit not in self.older]
        for begin in range(0, len(new), _AT_ONCE):
            self._learn(new[begin : begin + _AT_ONCE])
        packed = [[self[unit] for unit in units] for units in cut]
        sides = ([np.frombuffer(b"".join([pair[side] for pair in units]), dtype=np.int32) for units in packed] for side in (0, 1))
        return *sides, [all([pair[2] for pair in units]) for units in packed]

    def _learn(self, new: list[str]) -> None:
        a = self.a.encode_batch_fast(new, add_special_tokens=False)
        b = self.b.encode([unit[1:] for unit in new], num_threads=1)  # the piece model adds the space
        for unit, a_ids, b_ids in zip(new, (found.ids for found in a), b):
            b_packed = array("i", b_ids).tobytes() if len(unit) > 1 else self.space
            data = unit.encode("utf-8", "surrogatepass")
            same = b"".join([self.a_surface[i] for i in a_ids]) == data
            same &= len(unit) == 1 or b"".join([self.b_surface[i] for i in b_ids]) == data
            self[unit] = array("i", a_ids).tobytes(), b_packed, same


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of both sides that end together, in text order.

    All offsets count from the begin of the first text; every text's last tokens end at its end.
    """
    begins = np.concatenate(([0], text_ends[:-1]))
    stretches = np.maximum(1, -(-(text_ends - begins) // STRETCH))
    text = np.repeat(np.arange(len(text_ends)), stretches)
    number = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    begin = begins[text] + number * STRETCH
    end = np.minimum(begin + STRETCH, text_ends[text])
    state = np.stack([np.searchsorted(a_ends, begin, "right"), np.searchsorted(b_ends, begin, "right"),
                      np.searchsorted(a_ends, end, "right"), np.searchsorted(b_ends, end, "right")])
    links = []
    while True:
        state = state[:, (state[0] < state[2]) & (state[1] < state[3])]
        if not state.shape[1]:
            break
        a, b = a_ends[state[0]], b_ends[state[1]]
        links.append(state[:2, a == b])
        state[0] += a <= b
        state[1] += b <= a
    # Links never cross, so either side's positions in order are the pairs in order.
    linked = [np.zeros(len(ends), dtype=bool) for ends in (a_ends, b_ends)]
    for step in links:
        for side, at in zip(linked, step):
            side[at] = True
    return np.flatnonzero(linked[0]), np.flatnonzero(linked[1])


class _Aligner:
    def __init__(self, byte_model: str, piece_model: bytes):
        self.pairs = TokenPairs(byte_model, piece_model)
        self.a_bytes = np.array([len(s) for s in self.pairs.a_surface])
        self.b_bytes = np.array([len(s) for s in self.pairs.b_surface])
        self.written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.a_bytes), len(self.b_bytes)))], dtype=object)

    def align(self, texts: list[str | None]) -> list[tuple]:
        """(n_a, n_b, groups, links) of each text; zeros where a text has no tokens."""
        found: list[tuple] = [(0, 0, "", ())] * len(texts)
        some = [i for i, text in enumerate(texts) if text]
        a, b, same = self.pairs.encode([" " + texts[i] for i in some])
        if any(same):
            aligned = self._groups(*([ids for ids, whole in zip(side, same) if whole] for side in (a, b)))
            for i, row in zip((i for i, whole in zip(some, same) if whole), aligned):
                found[i] = row
        return found

    def _groups(self, a: list[np.ndarray], b: list[np.ndarray]) -> Iterator[tuple]:
        a_from, b_from = (np.concatenate(([0], np.cumsum([len(ids) for ids in side]))) for side in (a, b))
        a_ids, b_ids = np.concatenate(a), np.concatenate(b)
        a_ends, b_ends = np.cumsum(self.a_bytes[a_ids]), np.cumsum(self.b_bytes[b_ids])
        a_cut, b_cut = common_ends(a_ends, b_ends, a_ends[a_from[1:] - 1])
        # A group's tokens of the first side are written before those of the second.
        a_group, b_group = (np.repeat(np.arange(len(cut)), np.diff(cut, prepend=-1)) for cut in (a_cut, b_cut))
        size = len(self.written) // 3
        written = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        a_mark, b_mark = np.zeros(len(a_ids), dtype=np.int64), np.zeros(len(b_ids), dtype=np.int64)
        a_mark[a_cut], b_mark[b_cut] = size, 2 * size
        written[np.arange(len(a_ids)) + np.concatenate(([0], b_cut + 1))[a_group]] = a_ids + a_mark
        written[np.arange(len(b_ids)) + a_cut[b_group] + 1] = b_ids + b_mark
        links = a_ids[a_cut].astype(np.int64) << 32 | b_ids[b_cut]
        cuts = np.searchsorted(a_cut, a_from)
        for k in range(len(a)):
            text = "".join(self.written[written[a_from[k] + b_from[k] : a_from[k + 1] + b_from[k + 1]]])
            yield len(a[k]), len(b[k]), text[:-1], links[cuts[k] : cuts[k + 1]]


@lru_cache(maxsize=1)
def load_aligner(byte_model: str, piece_model: bytes) -> _Aligner:
    """The one aligner of a worker, which keeps what it has met from task to task."""
    return _Aligner(byte_model, piece_model)


_ALIGNED = "n_a long, n_b long, groups string, links array<long>"


def align_tokens(docs: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    """``doc_id, n_a, n_b, groups, links`` of ``docs(doc_id, text)``: how two tokenizers cut each text.

    ``n_a`` and ``n_b`` count the tokens of the byte-level and of the piece tokenizer, both of a space
    and the text.  ``groups`` writes their ids as ``a1,a2|b1;a3|b2,b3``; ``links`` holds, for each
    group, the two ids that end it, as ``a << 32 | b``.  A text that is NULL, empty or not given back by
    both tokenizers (the piece model reads U+2581 as a space) has no tokens: zeros, an empty string, no
    links.  Every row gives one row, also where a doc_id repeats or is NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_model, piece_model)
        for batch in batches:
            ends = np.cumsum(pa.compute.utf8_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
            cuts = [0, *np.flatnonzero(np.diff(ends // BLOCK_CHARS)) + 1, len(ends)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                rows = aligner.align(batch.column(1)[begin:end].to_pylist())
                offsets = pa.array(np.cumsum([0, *(len(r[3]) for r in rows)]), pa.int32())
                links = np.concatenate([np.asarray(r[3], dtype=np.int64) for r in rows])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[begin:end], *(pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))),
                     pa.ListArray.from_arrays(offsets, pa.array(links))],
                    ["doc_id", "n_a", "n_b", "groups", "links"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, f"doc_id long, {_ALIGNED}")


def linked_ids(aligned: DataFrame) -> DataFrame:
    """``link, count``: how often each pair of ids is linked in all texts.

    One of two linked tokens ends with the bytes of the other, so the vocabularies bound the number of
    pairs, however large the corpus: each token has a few ends that are tokens too.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("count"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Append ``n_best`` and ``count_sum`` to ``aligned``: a text's links whose pair is the most frequent
    of its second id (ties included), and the sum of its links' counts."""
    table = counts.orderBy("link").toArrow()
    link, count = (table.column(c).to_numpy().astype(np.int64) for c in ("link", "count"))
    ids, at = np.unique(link & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(ids), dtype=np.int64)
    np.maximum.at(highest, at, count)
    best = count == highest[at]
    place = aligned.columns.index("links")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column(place)
            rank = np.searchsorted(link, links.flatten().to_numpy(zero_copy_only=False))
            ends = np.cumsum(links.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            sums = [np.diff(np.concatenate(([0], np.cumsum(v[rank])))[np.concatenate(([0], ends))].astype(np.int64)) for v in (best, count)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, sums)], [*batch.schema.names, "n_best", "count_sum"])

    nothing = F.lit(None).cast("long")
    return map_batches(aligned, run, aligned.select("*", nothing.alias("n_best"), nothing.alias("count_sum")).schema)


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of every document: counts of tokens, groups and links, how usual its links are in
    the whole table, and a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as file:
        byte_model = json.dumps(json.load(file))
    piece_model = read_model(os.path.join(folder, MODEL_FILE))
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    aligned = align_tokens(docs, byte_model, piece_model).select(
        "doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), "links",
        F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    # Whole texts reach the workers in small batches, which bounds what a worker and its executor hold.
    rows_setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = spark.conf.get(rows_setting)
    spark.conf.set(rows_setting, TEXTS_PER_BATCH)
    try:
        aligned = materialize(aligned, "aligned-tokens")
    finally:
        spark.conf.set(rows_setting, rows)
    return rate_links(aligned, linked_ids(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
