"""Texts as numpy arrays: where their words are and what they hash to.

Works on the bytes of an Arrow string array, without one Python object a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time; a longer text is taken alone.
BLOCK_BYTES = 1 << 20

# An odd base has an inverse modulo 2**64, so any stretch of bytes can be hashed from prefix sums.
_BASE = 0x9E3779B97F4A7C15
# Spreads the hash of a single symbol over all bits.
_SCALE = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}

ASCII_SPACE = np.zeros(256, dtype=bool)
ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as (first row, their UTF-8 bytes, n + 1 offsets); NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes, so that any of their bits can be used."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, BLOCK_BYTES + 1)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


class Spans:
    """Hashes of any stretches of one array of symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        terms = (symbols.astype(np.uint64) + np.uint64(1)) * _SCALE
        terms *= _power_table(_BASE, n)
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = _power_table(pow(_BASE, -1, 1 << 64), n + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the symbols from each start to before its end; its first bits are its best."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without ASCII white space) and each text's first word.

    The third array has an entry more than there are texts.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(ASCII_SPACE[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:]
    # A word also ends with its text.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends_here[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, offsets)
