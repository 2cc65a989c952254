"""Words of whole text columns as NumPy arrays, for operators that work in Arrow batches.

A word is a run of characters other than the ASCII white space ``\\x20`` and
``\\x09``-``\\x0D``; the letters A-Z count as lower case. All words of a batch
are found and hashed together, without a Python loop over words or texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, so that memory does
#: not depend on the batch size. A longer single text is a slice of its own.
SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of some texts in order: byte spans in ``data``, 64-bit hashes, and per text the first word's place."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, equal for spans that differ only in the case of A-Z."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power("up", _STEP, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _power("down", _UNSTEP, len(data) + 1)[start] + (end - start).astype(np.uint64))


def word_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, the offset of each text in them, and where each word starts and ends."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    both = edge[inside[edge] & inside[edge + 1]]
    starts[both] = True
    ends[both] = True
    return data, offsets, np.flatnonzero(starts[: len(data)]), np.flatnonzero(ends)


def split_words(column: pa.Array) -> Words:
    """All words of a string column."""
    data, offsets, start, end = word_spans(column)
    return Words(data, offsets, start, end, hash_spans(data, start, end), np.searchsorted(start, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in order, and the place of each text's first run.

    A text of fewer words has one run of all its words; without words it has none.
    """
    count = words.count
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(count)), runs)
    at = words.first[text] + np.arange(first[-1]) - first[text]
    value = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    length = np.minimum(count, size)[text]
    for k in range(size):
        value = mix(value * _STEP + np.where(k < length, padded[at + k], np.uint64(k)))
    return value, first


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch between rows into parts with about ``limit`` bytes of text each."""
    ends = text_bytes(batch.column(column))[1][1:]
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def hash_runs(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of hashed values, such as words of a line, that depend on their order."""
    return RunHashes(values).whole(start, end)


class RunHashes:
    """Hashes of any runs of a sequence of hashed values, also of runs that lack one value."""

    def __init__(self, values: np.ndarray):
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power("up", _STEP, len(values)), out=self.total[1:])
        self.down = _power("down", _UNSTEP, len(values) + 2)

    def whole(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the runs [start, end)."""
        return mix((self.total[end] - self.total[start]) * self.down[start] + (end - start).astype(np.uint64))

    def without(self, start: np.ndarray, end: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hashes that the runs [start, end) have without their value at ``at``."""
        before = (self.total[at] - self.total[start]) * self.down[start]
        after = (self.total[end] - self.total[at + 1]) * self.down[start + 1]
        return mix(before + after + (end - start - 1).astype(np.uint64))
