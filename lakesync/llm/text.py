"""Vectorised text primitives for Arrow batches: code points, words and shingle hashes.

Texts are handled in blocks of about a million characters, so a task's memory depends on
the block size and on its longest single text, not on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BLOCK_CHARS = 1 << 20
#: For work whose arrays are best kept in a processor's cache.
SMALL_BLOCK_CHARS = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table asked for so far is kept up to a block."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        table = np.full(max(n, BLOCK_CHARS // 4), base, dtype=np.uint64)
        table[0] = 1
        kept = np.multiply.accumulate(table)
        if n <= 2 * BLOCK_CHARS:
            _powers[base] = kept
    return kept[:n]


@dataclass
class Block:
    """Consecutive texts as one array of code points; text i spans offsets[i]:offsets[i + 1]."""

    first: int
    codes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: Sequence[str | None], lower: bool = True, chars: int = BLOCK_CHARS) -> Iterator[Block]:
    """Cut a batch's texts into blocks of about ``chars``; NULL counts as the empty text, ``lower`` folds A-Z."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= chars or i == len(texts) - 1:
            codes = np.frombuffer("".join(held).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            if lower:
                codes = np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)
            offsets = np.zeros(len(held) + 1, dtype=np.int64)
            np.cumsum([len(t) for t in held], out=offsets[1:])
            yield Block(first, codes, offsets)
            first, held, size = i + 1, [], 0


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every run without space, tab or line ends, and each text's word offsets."""
    codes, offsets = block.codes, block.offsets
    inside = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    edge = np.zeros(len(codes) + 1, dtype=bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return begins, ends, np.searchsorted(begins, offsets)


def span_hashes(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of code points, from one pass of prefix sums."""
    prefix = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(mix(codes + np.uint64(1)) * _powers_of(_BASE, len(codes)), out=prefix[1:])
    spans = (prefix[ends] - prefix[begins]) * _powers_of(_BASE_INVERSE, len(codes) + 1)[begins]
    return mix(spans + (ends - begins).astype(np.uint64))


def run_hashes(items: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive items of each text, and the runs' offsets.

    A text with fewer items gives its whole sequence as one run; one without items gives none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    run_offsets = np.concatenate(([0], np.cumsum(runs)))
    text = np.repeat(np.arange(len(counts)), runs)
    at = offsets[text] + np.arange(run_offsets[-1]) - run_offsets[text]
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        inside = at + k < offsets[text + 1]
        item = items[np.minimum(at + k, len(items) - 1)] if len(items) else items
        total = mix(total * np.uint64(_BASE) + np.where(inside, item, np.uint64(0)) + np.uint64(k + 1))
    return total, run_offsets


def char_shingles(lines: Sequence[str], size: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Block by block, hashes of every ``size`` consecutive characters of each line, and the lines' offsets in them.

    A line of fewer than ``least`` characters is one shingle; ``least`` is no less than ``size``, and no line is empty.
    """
    for block in blocks(lines, lower=False, chars=SMALL_BLOCK_CHARS):
        n, begins, ends = np.diff(block.offsets), block.offsets[:-1], block.offsets[1:]
        codes = np.concatenate((block.codes, np.zeros(least, dtype=np.uint32))).astype(np.uint64)
        # Runs of 1, 2, 4 ... characters, put together as the binary digits of the size say.
        total, done, run, length = np.zeros(len(block.codes), dtype=np.uint64), 0, codes, 1
        while length <= size:
            power = np.uint64(pow(_BASE, length, 1 << 64))
            if size & length:
                total = total * power + run[done : done + len(total)]
                done += length
            if 2 * length <= size:
                run = run[:-length] * power + run[length:]
            length *= 2
        short = n < least
        starts, length = begins[short], n[short]
        whole = length.astype(np.uint64)
        inside = np.ones(len(total), dtype=bool)
        for k in range(least - 1):
            whole = whole * np.uint64(_BASE) + np.where(k < length, codes[starts + k], np.uint64(0))
            if k:
                inside[starts[k < length] + k] = False
        total[starts] = np.where(length == size, total[starts], whole)
        for k in range(1, size):
            inside[ends[~short] - k] = False
        yield mix(total[inside]), np.concatenate(([0], np.cumsum(np.where(short, 1, n - size + 1))))


def word_shingles(texts: Sequence[str | None], size: int) -> Iterator[np.ndarray]:
    """Each text's distinct word shingles as sorted hashes."""
    for block in blocks(texts, chars=SMALL_BLOCK_CHARS):
        begins, ends, offsets = words(block)
        hashes, runs = run_hashes(span_hashes(block.codes, begins, ends), offsets, size)
        for i in range(len(block)):
            yield np.unique(hashes[runs[i] : runs[i + 1]])
