"""Exact removal of passages that repeat across or within documents.

Every run of ``window`` consecutive words is a suffix of its document cut at
that depth, so the trees over all suffixes never need to be deeper.  The
suffixes are split by the leading bits of their prefix fingerprint into groups
that fit a task's memory; inside a group a sorted run of equal fingerprints is
the subtree below one node of depth ``window``, and a node with two or more
leaves is a repeated passage.  A second, independent hash confirms that equal
fingerprints are equal passages.  Every occurrence but the earliest is removed,
and neighbouring removed windows join into the maximal repeat.

Data flow: documents are spread over segments by a hash; each segment sends one
packed array of its distinct suffixes to every group (copies inside a segment
collapse before the shuffle, so no passage is hot); each group answers with one
bit per suffix: does it start earlier somewhere else?
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.texts import KEPT, NON_SPACE, SLICE_BYTES, Words, covered, mix, per_row, scan_words, slice_bounds, text_array, text_bytes, window_hashes, window_starts
from quipu.session import read_input

#: Consecutive words that make a repeated passage.
WINDOW = 20
#: Bytes of text in one segment, and behind the suffixes of one group; both bound a task's memory.
SEGMENT_BYTES = 8 << 20
#: Bits of the second hash. With the fingerprint's 64, a false match among five billion passages has a chance of about 4e-8.
CHECK_BITS = 24

_LAST = np.iinfo(np.int64).max
_PACKED = pa.schema([("group", pa.int64()), ("segment", pa.int64()), ("suffixes", pa.binary())])


def remove_repeats(docs: DataFrame, id_col: str, text_col: str, window: int = WINDOW, keep_layout: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop each word covered by a ``window``-word passage that also starts earlier.

    Earlier means a smaller id, or the same document and an earlier start; rows
    that share an id are ordered by text, and a NULL id comes last.  Words are
    runs of anything but ASCII white space and are compared as two hashes of
    whole passages, 88 bits together.  Returns ``id_col``, ``text_col`` (the kept words joined
    by one space, or with their own white space when ``keep_layout``),
    ``n_words``, ``n_removed`` and the columns named in ``carry``.  A NULL or
    blank text has no words; its kept text is empty (with ``keep_layout``,
    blanks stay).
    """
    n_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = int(n_bytes // SEGMENT_BYTES) + 1
    rest = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(None).cast("struct<none:int>")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), rest.alias("rest"))
    rows = rows.withColumn("segment", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))

    def send(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        KEPT.clear()
        yield from _packed(_Suffixes(pa.Table.from_batches(batches), window), key[0].as_py(), parts)

    def judge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        by_segment = pc.sort_indices(table.column("segment")).to_pylist()
        blobs = [table.column("suffixes")[row].as_buffer() for row in by_segment]
        ends = np.cumsum([blob.size // 20 for blob in blobs])
        spans = list(zip([0, *ends.tolist()], ends.tolist()))
        prints, owner, checks = (np.empty(ends[-1], kind) for kind in (np.uint64, np.int64, np.uint32))
        for blob, (a, b) in zip(blobs, spans):
            prints[a:b], owner[a:b], checks[a:b] = _unpack(blob)
        late = _later_occurrences(prints, checks, owner)
        out = {"segment": [], "group": [], "late": []}
        for row, (a, b) in zip(by_segment, spans):
            if late[a:b].any():
                out["segment"].append(table.column("segment")[row].as_py())
                out["group"].append(key[0].as_py())
                out["late"].append(np.packbits(late[a:b]).tobytes())
        return pa.table(out, schema=pa.schema([("segment", pa.int64()), ("group", pa.int64()), ("late", pa.binary())]))

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Suffixes(table, window)
        late = np.zeros(np.count_nonzero(part.opens), bool)
        spans = dict(zip(*_group_slices(part.sorted[part.opens], parts)))
        for group, bits in zip(answers.column("group").to_pylist(), answers.column("late")):
            a, b = spans[group]
            late[a:b] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=b - a)
        return part.without(late, keep_layout)

    sent = rows.groupBy("segment").applyInArrow(send, "group long, segment long, suffixes binary")
    answers = sent.groupBy("group").applyInArrow(judge, "segment long, group long, late binary")
    kept = (
        rows.groupBy("segment")
        .cogroup(answers.groupBy("segment"))
        .applyInArrow(cut, f"id long, text string, rest {rows.schema['rest'].dataType.simpleString()}, n_words long, n_removed long")
    )
    return kept.select(F.col("id").alias(id_col), F.col("text").alias(text_col), *[F.col("rest")[c].alias(c) for c in carry], "n_words", "n_removed")


class _Suffixes:
    """The suffixes of one segment, cut at ``window`` words and sorted by fingerprint.

    ``opens`` marks the first leaf of every node; sorting is stable over rows
    ordered by id, so that leaf is the node's earliest occurrence here.  Words
    are found in a slice of the rows at a time, so that only what is kept of
    each suffix takes memory for the whole segment.
    """

    def __init__(self, table: pa.Table, window: int):
        self.table, self.window = table.sort_by([("id", "ascending"), ("text", "ascending")]), window
        self.ids = self.table.column("id").fill_null(_LAST).to_numpy()
        #: First row, bytes, row offsets and words of every slice.
        self.slices: list[tuple[int, np.ndarray, np.ndarray, Words]] = []
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.int32))]
        for start, end in slice_bounds(self.table.column("text")):
            data, offsets = text_bytes(self.table.column("text").slice(start, end - start))
            words = scan_words(data, offsets, NON_SPACE)
            at = window_starts(words.first, window)
            prints = window_hashes(words.hashes, window)[at]
            checks = (window_hashes(mix(words.hashes), window)[at] >> np.uint64(64 - CHECK_BITS)).astype(np.uint32)
            rows = np.searchsorted(words.first, at, side="right") - 1 + start
            found.append((prints, checks, rows.astype(np.int32)))
            self.slices.append((start, data, offsets, Words(words.starts.astype(np.int32), words.ends.astype(np.int32), np.zeros(0, np.uint64), words.first)))
        prints, self.checks, self.row_of = (np.concatenate(column) for column in zip(*found))
        del found
        self.order, self.opens = _nodes(prints, self.checks)
        self.sorted = prints[self.order]

    def without(self, late: np.ndarray, keep_layout: bool) -> pa.Table:
        """The rows without repeated passages; ``late`` tells which distinct ones start earlier in another segment."""
        repeated = ~self.opens
        repeated[self.opens] = late
        hit = np.zeros(len(repeated), bool)
        hit[self.order[repeated]] = True
        out, done = [], 0
        for start, data, offsets, words in self.slices:
            at = window_starts(words.first, self.window)
            gone = covered(len(words.starts), at[hit[done : done + len(at)]], self.window)
            done += len(at)
            rows = self.table.slice(start, len(offsets) - 1)
            out.append(
                pa.table(
                    {
                        "id": rows.column("id"),
                        "text": _kept_text(data, offsets, words, gone, keep_layout),
                        "rest": rows.column("rest"),
                        "n_words": np.diff(words.first).astype(np.int64),
                        "n_removed": per_row(gone, words.first),
                    }
                )
            )
        return pa.concat_tables(out)


def _packed(part: _Suffixes, segment: int, groups: int) -> Iterator[pa.RecordBatch]:
    """The distinct suffixes of a segment, a packed array for each group; about ``SLICE_BYTES`` at a time."""
    leaves, distinct = part.order[part.opens], part.sorted[part.opens]
    ready, size = {"group": [], "segment": [], "suffixes": []}, 0
    found, cuts = _group_slices(distinct, groups)
    for nth, (group, (a, b)) in enumerate(zip(found, cuts), 1):
        owner = part.ids[part.row_of[leaves[a:b]]]
        blob = _planes(np.diff(distinct[a:b], prepend=np.uint64(0))) + _planes(owner) + _planes(part.checks[leaves[a:b]])
        for column, value in zip(ready.values(), (group, segment, blob)):
            column.append(value)
        size += len(blob)
        if size >= SLICE_BYTES or nth == len(found):
            yield pa.record_batch(ready, schema=_PACKED)
            ready, size = {name: [] for name in ready}, 0


def _nodes(prints: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order by fingerprint and second hash, and where in it a new passage begins."""
    order = _argsort(prints)
    same = _repeats(prints, order)
    at = np.flatnonzero(same)
    if (checks[order[at]] != checks[order[at + 1]]).any():
        # Different passages share a fingerprint, which hardly ever happens: only then is the slower sort needed.
        order = np.lexsort((checks, prints))
        same = _repeats(prints, order) & _repeats(checks, order)
    return order, np.concatenate([[True], ~same])[: len(order)]


def _argsort(values: np.ndarray) -> np.ndarray:
    """The stable order, as 32-bit numbers where these suffice."""
    return np.argsort(values, kind="stable").astype(np.int32 if len(values) < 1 << 31 else np.int64)


def _repeats(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each value but the first equals the one before it in this order."""
    ranked = values[order]
    return ranked[1:] == ranked[:-1]


def _group_slices(prints: np.ndarray, groups: int) -> tuple[list[int], list[tuple[int, int]]]:
    """The groups that sorted fingerprints fall into by their leading bits, and the slice of each."""
    group = ((prints >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
    found, at = np.unique(group, return_index=True)
    return [int(g) for g in found], list(zip(at.tolist(), [*at[1:].tolist(), len(prints)]))


def _planes(values: np.ndarray) -> bytes:
    """Values with equal byte positions side by side, so that the shuffle's compression removes the leading zeros."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(blob: pa.Buffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints, owners and second hashes of one packed array."""
    planes = np.frombuffer(blob, np.uint8).reshape(20, -1)
    prints, owner, checks = (np.ascontiguousarray(planes[a:b].T) for a, b in ((0, 8), (8, 16), (16, 20)))
    return np.cumsum(prints.view(np.uint64).ravel(), dtype=np.uint64), owner.view(np.int64).ravel(), checks.view(np.uint32).ravel()


def _later_occurrences(prints: np.ndarray, checks: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which entries are not the earliest of their passage: smallest owner, then first given."""
    order, opens = _nodes(prints, checks)
    # Most passages stand in one segment only and need no comparison.
    shared = ~(opens & np.append(opens[1:], True)[: len(opens)])
    order, opens = order[shared], opens[shared]
    at, owner = np.flatnonzero(opens), owner[order]
    node = np.cumsum(opens) - 1
    least = np.flatnonzero(owner == np.minimum.reduceat(owner, at)[node]) if len(at) else at
    earliest = least[np.diff(node[least], prepend=-1) > 0]
    late = np.zeros(len(prints), bool)
    late[order] = True
    late[order[earliest]] = False
    return late


def _kept_text(data: np.ndarray, offsets: np.ndarray, words: Words, gone: np.ndarray, keep_layout: bool) -> pa.Array:
    """The texts without the removed words, as one byte mask over all rows given."""
    ends = offsets[1:][words.rows]
    marks = np.zeros(len(data) + 1, np.int8)
    if keep_layout:
        # A removed word takes the white space behind it along.
        behind = np.minimum(np.append(words.starts[1:], len(data)), ends)
        np.add.at(marks, words.starts[gone], 1)
        np.add.at(marks, behind[gone], -1)
        keep = np.cumsum(marks[:-1], dtype=np.int8) == 0
    else:
        kept = np.flatnonzero(~gone)
        rows = words.rows[kept]
        final = np.append(rows[1:] != rows[:-1], True)[: len(kept)]
        stops = words.ends[kept] + ~final
        np.add.at(marks, words.starts[kept], 1)
        np.add.at(marks, stops, -1)
        keep = np.cumsum(marks[:-1], dtype=np.int8) > 0
        data = data.copy()
        data[words.ends[kept][~final]] = 0x20
    sizes = np.zeros(len(keep) + 1, np.int32)
    np.cumsum(keep, out=sizes[1:])
    return text_array(data[keep], sizes[offsets])


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, words removed as repeated passages, and a digest of the kept text."""
    kept = remove_repeats(read_input(spark, data_dir, "documents"), "doc_id", "text")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
