"""Arrow text columns as flat byte arrays, with 64-bit hashes of any span.

Operators that read every byte of a corpus work on blocks of whole
documents: one flat ``uint8`` array and the offsets of its documents.  No
step here runs once per document or word in Python.  Hashes are sums of
per-symbol random values times powers of an odd number, modulo 2**64, so the
hash of any span comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matcat.session import ship_with_tasks

BLOCK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


class Block(NamedTuple):
    """Documents ``first .. last-1`` of a batch; ``offsets`` has one entry more than documents."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole documents of a string column (null: empty) in blocks of about ``block_bytes``."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, off, data = column.buffers()
    offsets = np.frombuffer(off, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that order and remainders look random."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def symbol_values() -> np.ndarray:
    """One fixed random 64-bit value per byte value."""
    return np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class Spans:
    """Hashes of spans of one sequence of 64-bit symbol values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.full(n + 1, MULTIPLIER, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers[:n], out=self.sums[1:])
        self.inverse = np.full(n + 1, INVERSE, np.uint64)
        self.inverse[0] = 1
        np.cumprod(self.inverse, out=self.inverse)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def all_of_length(self, k: int) -> np.ndarray:
        """The hash of the ``k`` symbols from each position on."""
        n = len(self.sums) - k
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[k:] - self.sums[:n]) * self.inverse[:n])


def is_space(data: np.ndarray) -> np.ndarray:
    """Bytes that separate words: blank and the controls 0x09 to 0x0D."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each document."""
    inside = ~is_space(data)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


ship_with_tasks(__name__)
