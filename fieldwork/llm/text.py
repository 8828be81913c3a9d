"""Vectorised words of Arrow text columns.

A column is read in blocks of about a megabyte of UTF-8, so memory stays flat
whatever the batch holds; a longer text is a block of its own and is never cut.
Words are maximal runs of the bytes in a 256-entry mask; each gets a 64-bit hash
from one running polynomial sum over the block, with A-Z read as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 12
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_bytes = np.arange(256)
#: Everything but ASCII white space.
VISIBLE = ~np.isin(_bytes, [0x20, *range(0x09, 0x0E)])
#: Digits, letters and everything outside ASCII.
ALPHANUMERIC = ((_bytes >= 0x30) & (_bytes <= 0x39)) | ((_bytes >= 0x41) & (_bytes <= 0x5A)) \
    | ((_bytes >= 0x61) & (_bytes <= 0x7A)) | (_bytes >= 0x80)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


EXACT_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_BYTES = EXACT_BYTES[np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes)]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, kept between blocks up to a block's length."""
    if len(_powers[0]) >= n:
        return _powers
    size = max(n, BLOCK_BYTES + 1)
    tables = []
    for base in (BASE, BASE_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if size == BLOCK_BYTES + 1:
        _powers[:] = tables
    return tables


@dataclass
class Block:
    """Consecutive texts of a column: rows ``first`` to ``first + len(bounds) - 1``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def texts(self) -> list[str]:
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(self.bounds[:-1], self.bounds[1:])]


@dataclass
class Words:
    """Byte spans of the words of a block; words ``first[i]:first[i + 1]`` are those of row i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in order; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, side="right")) - 1)
        stop = min(stop, row + BLOCK_ROWS, len(column))
        yield Block(row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row])
        row = stop


def find_words(block: Block, mask: np.ndarray = VISIBLE) -> Words:
    """Maximal runs of the mask's bytes within each text."""
    inside = np.zeros(len(block.data) + 2, np.int8)
    inside[1:-1] = mask[block.data]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cuts = block.bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(block.data)) & (np.diff(cuts, prepend=-1) > 0)]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # words that meet at the seam of two texts
    if len(cuts):
        start, end = np.sort(np.append(start, cuts)), np.sort(np.append(end, cuts))
    return Words(start, end, np.searchsorted(start, block.bounds))


def hash_spans(block: Block, start: np.ndarray, end: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes hash alike wherever they stand."""
    n = len(block.data)
    powers, inverses = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((FOLDED_BYTES if fold_case else EXACT_BYTES)[block.data] * powers[:n], out=total[1:])
    return mix((total[end] - total[start]) * inverses[start])


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``width`` words of each text; a shorter text with words is one run."""
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), runs)
    begin = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][row]
    length = np.minimum(counts[row], width)
    out = length.astype(np.uint64)
    padded = np.append(hashes, np.zeros(width, np.uint64))
    for k in range(width):
        out = np.where(k < length, mix(out * BASE + padded[begin + k]), out)
    return row, out


def shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, 52-bit hash) of the distinct shingles of each text, ordered by both."""
    words = find_words(block)
    row, shingle = shingles(hash_spans(block, words.start, words.end), words.first, width)
    keys = np.sort((row.astype(np.uint64) << np.uint64(52)) | (shingle >> np.uint64(12)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1)
