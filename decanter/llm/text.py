"""Texts as byte arrays: words, word hashes and window hashes for whole batches at once.

Words are runs of characters other than ASCII white space. UTF-8 never uses
white-space bytes inside a character, so words can be found on the bytes.

Hashes are polynomials modulo 2**64, taken from running sums, with a final mix.
They name words and windows; equal sequences always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once inside a task; a longer text is handled alone.
SLICE_BYTES = 4 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space 0, letters, digits and characters outside ASCII 1, marks 2.
KINDS = np.array([0 if w else 1 if b > 127 or chr(b).isalnum() else 2 for b, w in enumerate(WHITE_SPACE)], np.uint8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_ODD, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of every ``values[start:end]``."""
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def beginnings(words: Words, size: int) -> np.ndarray:
    """For every word, the hash of its first ``size`` bytes."""
    return run_hashes(BYTE_VALUES[words.data], words.starts, np.minimum(words.ends, words.starts + size))


@dataclass
class Words:
    """The words of a list of texts, in order. ``first[d]:first[d + 1]`` are those of text ``d``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def texts(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text starts and ends in them; a null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(column: pa.Array, lower: bool = False, split_marks: bool = False) -> Words:
    """The words of every text; ``lower`` turns A-Z into a-z first, ``split_marks`` makes runs of marks words of their own."""
    data, bounds = text_bytes(column)
    if lower:
        data = LOWER[data]
    kinds = KINDS[data] if split_marks else (~WHITE_SPACE[data]).view(np.uint8)
    inside = kinds > 0
    begins = inside.copy()
    begins[1:] &= kinds[1:] != kinds[:-1]
    finishes = inside.copy()
    finishes[:-1] &= kinds[:-1] != kinds[1:]
    # Texts touch each other in the buffer: a word at the end of one ends there.
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds), run_hashes(BYTE_VALUES[data], starts, ends))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` items, one for each possible start."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return run_hashes(hashes, starts, starts + size)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """For the word positions of :class:`Words`: true where a window of ``size`` words fits into its text."""
    n = int(first[-1])
    last_start = np.repeat(first[1:] - size, np.diff(first))
    return (np.arange(n) <= last_start)[: max(0, n - size + 1)]


def slices(batches: Iterable[pa.RecordBatch], text_col: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``limit`` bytes of text, at least one row each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
