"""Vectorised word scanning over Arrow text columns, shared by the text operators.

A text column is one byte buffer with row offsets.  Words are runs of the bytes
that a 256-entry table marks; they are found and hashed for a whole batch at
once, without creating Python strings.  A word never crosses a row boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once inside a task; bounds a task's memory unless one text is longer.
SLICE_BYTES = 1 << 20

#: What a task leaves to later tasks of its Python worker, such as an opened vocabulary. Tasks of other operators drop it.
KEPT: dict = {}

_CODES = np.arange(256)
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES).astype(np.uint8)
#: Digits, lower-case ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = ((_CODES >= 0x30) & (_CODES <= 0x39)) | ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80)
#: Everything but ASCII white space.
NON_SPACE = ~((_CODES == 0x20) | ((_CODES >= 0x09) & (_CODES <= 0x0D)))

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * _M2
    values = (values ^ (values >> np.uint64(29))) * _M1
    return values ^ (values >> np.uint64(32))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row offsets; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The text column made of UTF-8 ``data`` cut at ``offsets``."""
    if offsets[-1] >= 1 << 31:
        raise ValueError("more than 2 GiB of text in one batch; use smaller batches")
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))


def slice_bounds(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text or list column that hold about ``limit`` bytes or elements at most, or a single row."""
    sizes = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield at, upto
        at = upto


def in_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column`` at most, or a single row."""
    KEPT.clear()
    for batch in batches:
        for start, end in slice_bounds(batch.column(column), limit):
            yield batch.slice(start, end - start)


@dataclass
class Words:
    """Words of a batch in order: byte spans, 64-bit hashes, and per row the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """Row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def scan_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Find and hash the words of a batch, runs of bytes for which ``word_bytes`` is true."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(inside[cuts] & inside[cuts + 1]) > 0]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return Words(starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(data) + 1,), np.dtype("<u8"), buffer=padded, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) + _M1)
    live, at = slice(None), starts
    while len(at):
        out[live] = mix((out[live] ^ (lanes[at] & _KEEP[np.minimum(left, 8)])) * _M1)
        more = left > 8
        live = np.flatnonzero(more) if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive hashes, by start; runs may cross rows."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for step in range(1, size):
        out *= _M1
        out += hashes[step : step + count]
    return mix(out)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Indices of the words that start a run of ``size`` words inside their own row."""
    count = int(first[-1])
    ok = np.zeros(count + 1, np.int32)
    spans = np.maximum(np.diff(first) - size + 1, 0)
    has = spans > 0
    np.add.at(ok, first[:-1][has], 1)
    np.add.at(ok, first[:-1][has] + spans[has], -1)
    return np.flatnonzero(np.cumsum(ok[:-1]))


def covered(count: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Which of ``count`` words lie inside any of the runs given by start and length."""
    marks = np.zeros(count + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + lengths, -1)
    return np.cumsum(marks[:-1]) > 0


def per_row(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of true flags in each row's words."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]
