"""Texts of Arrow batches as numpy arrays: words, their hashes, and hashes of word spans."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes 0x09-0x0D and 0x20, which part words.
WHITE_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class Words(NamedTuple):
    """The words of several texts: byte range, row of the text, and a 64-bit hash of each."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts hold about `limit` bytes together, so memory stays bounded."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column end to end, and where each text begins; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        inverse = pow(_BASE, -1, 1 << 64)
        _powers, _inverses = (np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(n, b, np.uint64))))
                              for b in (_BASE, inverse))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each pair, equal wherever the sequence is equal."""
    _grow(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * _powers[:len(values)], out=total[1:])
    return _mixed((total[end] - total[start]) * _inverses[start] + (end - start).astype(np.uint64))


def words_of(data: np.ndarray, offsets: np.ndarray, parts: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes outside `parts`, a table of 256 flags; none spans two texts."""
    inside = ~parts[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(start, end, row, span_hashes(data.astype(np.uint64), start, end))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every `size` consecutive words, across texts too."""
    start = np.arange(max(0, len(hashes) - size + 1))
    return span_hashes(hashes, start, start + size)
