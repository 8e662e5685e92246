"""SentencePiece byte-pair encoding in linear time, and decoding, as Spark jobs.

Merging pairs step by step is what defines the encoding, but it need not be replayed: the
last token of every prefix's encoding is unique, and a token can follow another exactly if
the two alone encode to themselves.  So one pass over an automaton's matches fills a table
of last tokens, and the ids are read off it backwards.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakesync.llm.batches import ROWS, map_batches, slices
from lakesync.session import table_path

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Encoded words kept by a worker to be looked up again; a full table is emptied.
KEPT_WORDS = 600_000
_LONGEST_KEPT = 64


class PieceModel(dict):
    """Ids by word, as packed 32-bit integers; words not yet seen are encoded on demand."""

    def __init__(self, model: bytes):
        super().__init__()
        source = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.surface: list[bytes] = []
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                self.surface.append(" ⁇ ".encode() if source.is_unknown(i) else b"")
            else:
                self.ids[piece], self.score[piece] = i, source.get_score(i)
                self.surface.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces that run across a space are not supported")
        self.known = {c for piece in self.ids for c in piece}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        # Texts are cut where no piece can lie across the cut: always before spaces, and
        # between letters and other characters if the model keeps these apart.
        letters = "[^\\W\\d_]"
        finer = re.compile(f"{SPACE}*(?:{letters}+|(?:(?!{letters})[^{SPACE}\n])+)|{SPACE}+|\n")
        whole = all(finer.fullmatch(piece) for piece in self.ids)
        self.words = finer if whole else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.pieces_by_id = {i: piece for piece, i in self.ids.items()} | {-1: ""}
        self.follows: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by the defining rule: merge the best pair, leftmost first."""
        symbols = list(text)
        while True:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                score = self.score.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return symbols
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether a piece can follow another (-1: begin a text)."""
        pair = [self.pieces_by_id[i] for i in (left, right) if i >= 0]
        if len(self.follows) >= 2 * KEPT_WORDS:
            self.follows.clear()
        self.follows[left << 32 | right] = found = self.merged("".join(pair)) == pair
        return found

    def encode_known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all known, in one pass and back."""
        last = [-1] + [-2] * len(text)
        lengths = last.copy()
        follows = self.follows.get
        for end, (length, piece) in self.automaton.iter(text):
            end += 1
            if last[end] == -2 and (before := last[end - length]) != -2:
                fits = follows(before << 32 | piece)
                if fits or fits is None and self.compatible(before, piece):
                    last[end], lengths[end] = piece, length
        found, at = [], len(text)
        while at:
            found.append(last[at])
            at -= lengths[at]
        found.reverse()
        return found

    def __missing__(self, word: str) -> bytes:
        if self.known.issuperset(word):
            found = self.encode_known(word)
        else:
            found = []
            for known, run in groupby(word, self.known.__contains__):
                if known:
                    found += self.encode_known("".join(run))
                else:
                    found += [self.byte_ids[b] for b in "".join(run).encode("utf-8", "replace")]
        packed = array("i", found).tobytes()
        if len(word) <= _LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def load_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def read_model(path: str | None = None) -> bytes:
    """The model's bytes; the default is the 32k model in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Append ``ids array<int>`` to ``docs(..., text)``: the ids of each whole text.

    No begin or end ids are added.  A NULL or empty text has no ids; a character that the
    model lacks becomes its bytes' ids.  Other columns pass unchanged, but for an ``ids``
    column, which is replaced.
    """
    docs = docs.drop("ids")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_model(model)
        for batch in slices(batches, ROWS):
            packed = [encoder.encode(text.as_py()) for text in batch.column(at)]
            offsets = np.concatenate(([0], np.cumsum([len(p) // 4 for p in packed]))).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return map_batches(docs, run, docs.select("*", F.lit(None).cast("array<int>").alias("ids")).schema)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace ``ids`` by ``decoded string``: the text the ids stand for (NULL ids: empty)."""
    encoded = encoded.drop("decoded")
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = load_model(model)
        for batch in slices(batches, ROWS):
            texts = pa.array([decoder.decode(ids.as_py() or []) for ids in batch.column(at)], pa.string())
            columns, names = list(batch.columns), list(batch.schema.names)
            del columns[at], names[at]
            yield pa.RecordBatch.from_arrays([*columns, texts], [*names, "decoded"])

    schema = encoded.drop("ids").select("*", F.lit(None).cast("string").alias("decoded")).schema
    return map_batches(encoded, run, schema)


def encode_and_decode(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token counts and digests of ids and text."""
    model = read_model(model_path)
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    encoded = encode_texts(docs, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    return decode_ids(encoded, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
