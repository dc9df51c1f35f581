"""Vectorised helpers over the UTF-8 bytes of a text column.

Text jobs read Arrow batches and work on the flat byte buffer of a column, so a
task spends its time in numpy instead of one Python object per word.  Slices
are bounded in bytes (one text at least), which bounds a task's memory by the
slice size or the longest single text, whichever is larger.

Hashes are 64-bit polynomial prefix hashes, mixed at the end.  Any substring's
hash follows from two prefix sums, whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
_kept: dict[str, object] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of a word that only white space ends (space, tab, line feed, vertical tab, form feed, return).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of a word made of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        p = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        p[0] = 1
        _powers[base] = np.multiply.accumulate(p)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def remembered(job: str, make: Callable[[], object] = dict) -> object:
    """What this worker keeps between the tasks of a job; what other jobs kept is let go.

    A worker serves one job after another.  Text jobs that keep nothing call
    this too, so that their tasks have the memory to themselves.
    """
    if job not in _kept:
        _kept.clear()
        _kept[job] = make()
    return _kept[job]


def slices(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in runs of at most ``max_bytes`` of text, with the run's bytes and text bounds.

    A text longer than that makes a run of its own.  A null text has no bytes.
    """
    for batch in batches:
        text = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        data = text.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        i = 0
        while i < len(text):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + max_bytes, "right")) - 1)
            yield batch.slice(i, j - i), data[ends[i]:ends[j]], ends[i:j + 1] - ends[i]
            i = j


class PrefixHash:
    """Hashes of any substring of ``data``."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _power(_BASE_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Unmixed hash of every substring of ``length`` bytes, by start."""
        n = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:n]) * _power(_BASE_INVERSE, n)


def word_bounds(data: np.ndarray, ends: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; a word never crosses a text's bound."""
    inside = word_byte[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[ends] = False
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[ends] = False
    return np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1


def texts_of(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Index bounds into ``starts`` for each text, given the texts' byte bounds."""
    return np.searchsorted(starts, ends)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, start+length), one after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    first = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - first, lengths)


def pieces(data: np.ndarray, ends: np.ndarray, overlap: int,
           max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(offset, bytes, text bounds) of a slice; a single longer text comes in overlapping pieces."""
    if len(data) <= max_bytes:
        yield 0, data, ends
        return
    for at in range(0, len(data) - overlap, max_bytes):
        part = data[at:at + max_bytes + overlap]
        yield at, part, np.array([0, len(part)])


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[np.ndarray]]:
    """Columns of sorted rows, cut only where the key changes."""
    rest: list[np.ndarray] = []
    for batch in batches:
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        rows = [np.concatenate(x) for x in zip(rest, rows)] if rest else rows
        keys = rows[batch.schema.names.index(key)]
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        rest = [c[cut:] for c in rows]
        if cut:
            yield [c[:cut] for c in rows]
    if rest and len(rest[0]):
        yield rest
