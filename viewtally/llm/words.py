"""Words and word windows of whole Arrow text columns, as numpy arrays.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return.  Null texts count as empty ones.  All hashes are 64-bit and equal on
every machine, so they may be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
HASHED_BYTES = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (the SplitMix64 finalizer)."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_table(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        steps = np.full(max(size, HASHED_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:size]


@dataclass
class Words:
    """The words of several texts: text i has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """One hash per word, worked out for about half a megabyte of text at a time."""
        out = np.empty(len(self.start), np.uint64)
        edges = np.flatnonzero(np.diff(self.start // HASHED_BYTES, prepend=-1)).tolist()
        for head, tail in pairwise([*edges, len(out)]):
            start, stop = self.start[head:tail], self.stop[head:tail]
            low = int(start[0])
            part = BYTE_VALUES[self.data[low:int(stop[-1])]]
            part *= _power_table(_BASE, len(part))
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part, out=total[1:])
            sums = total[stop - low] - total[start - low]
            out[head:tail] = mix(sums * _power_table(_INVERSE, len(part) + 1)[start - low])
        return out

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def string_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column, nulls as empty strings."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z first, and ``gaps`` marks the bytes between words."""
    data, offsets = string_parts(texts)
    if lower:
        data = LOWER[data]
    size = len(data)
    inside = np.zeros(size + 2, bool)
    np.logical_not(gaps[data], out=inside[1:-1])
    starts, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # Texts lie side by side without a blank between them.
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[begins] = inside[1:-1][begins]
    ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[ends] = inside[1:-1][ends]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(stops) + 1, np.searchsorted(start, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values from each place on; windows may cross texts."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power_table(_BASE, len(hashes)), out=total[1:])
    return mix((total[size:] - total[:-size]) * _power_table(_INVERSE, count))


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """For each window place of ``window_hashes``, whether it lies within one text."""
    count = max(0, int(first[-1]) - size + 1)
    crossing = np.zeros(count + size + 1, np.int32)
    counts = np.diff(first)
    ends = first[1:]
    np.add.at(crossing, np.minimum(np.maximum(first[:-1], ends - size + 1), count), counts > 0)
    np.add.at(crossing, np.minimum(ends, count), -(counts > 0).astype(np.int32))
    return np.cumsum(crossing[:count]) == 0


def chunks(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text, a longer text alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        edges = np.cumsum(sizes) // limit
        cuts = np.flatnonzero(np.diff(edges)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
            if high > low:
                yield batch.slice(low, high - low)
