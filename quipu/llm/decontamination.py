"""Find benchmark passages in a training corpus with a positional inverted index.

The index is split by document: each row is one segment, the postings of a few
megabytes of text sorted by term.  Building it needs no shuffle, and a written
index answers further test sets without reading the texts again.  A search
sends the test phrases to the segments, drops each phrase with a term that the
segment lacks, and intersects the offset-adjusted postings of the rest from the
rarest term up, so frequent words only confirm the few places that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.staging import Staging
from quipu.llm.texts import ALPHANUMERIC, LOWER, covered, hash_spans, in_slices, per_row, scan_words, text_bytes
from quipu.session import read_input

#: Consecutive words of a test item that count as a leak.
PHRASE_WORDS = 13
#: A document is contaminated when at least one word in this many lies in a leaked phrase.
CONTAMINATED_ONE_IN = 20
#: Characters of test text sent to the tasks at once; larger test sets are searched in several blocks.
BLOCK_CHARS = 8 << 20

INDEX_SCHEMA = "segment long, ids array<long>, n_words array<int>, terms binary, ends binary, positions binary"
FOUND_SCHEMA = "segment long, row int, id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def build_index(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Positional postings of every word of every document, one row per segment.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and non-ASCII
    characters.  ``terms`` holds the sorted 64-bit term hashes, ``ends`` where
    each term's list ends in ``positions``.  Positions count words through the
    segment and skip one at each document, so no phrase crosses documents.
    NULL and empty texts have no words but stay in ``ids``.  ``segment`` numbers
    the rows, so documents that share an id are told apart.
    """

    return _texts(docs, id_col, text_col).mapInArrow(_indexed, INDEX_SCHEMA)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A segment of the index for each slice of the texts."""
    first = TaskContext.get().partitionId() << 33
    for number, batch in enumerate(in_slices(batches, "text"), first):
        data, offsets = text_bytes(batch.column("text"))
        words = scan_words(LOWER[data], offsets, ALPHANUMERIC)
        order = np.argsort(words.hashes, kind="stable")
        ranked = words.hashes[order]
        last = np.flatnonzero(np.append(ranked[1:] != ranked[:-1], True)[: len(ranked)])
        yield pa.record_batch(
            {
                "segment": pa.array([number]),
                "ids": pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                "n_words": pa.array([np.diff(words.first).astype(np.int32)], pa.list_(pa.int32())),
                "terms": pa.array([ranked[last].tobytes()], pa.binary()),
                "ends": pa.array([(last + 1).astype(np.int32).tobytes()], pa.binary()),
                "positions": pa.array([(order + words.rows[order]).astype(np.int32).tobytes()], pa.binary()),
            }
        )


class _Segment:
    """One row of the index, opened for searching."""

    def __init__(self, row: dict):
        self.number = row["segment"]
        self.ids = row["ids"]
        self.first = np.concatenate([[0], np.cumsum(row["n_words"], dtype=np.int64)])
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.ends = np.concatenate([[0], np.frombuffer(row["ends"], np.int32)])
        self.positions = np.frombuffer(row["positions"], np.int32)

    def find_terms(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each term in this segment, -1 where it doesn't occur."""
        at = np.searchsorted(self.terms, hashes)
        at[at == len(self.terms)] = 0
        return np.where(self.terms[at] == hashes, at, -1) if len(self.terms) else np.full(len(hashes), -1)

    def postings(self, term: int) -> np.ndarray:
        return self.positions[self.ends[term] : self.ends[term + 1]]

    def phrase(self, terms: np.ndarray, slop: int = 0) -> np.ndarray:
        """Positions where the terms stand one after another; with ``slop``, each term may
        stand up to that many words from its place after the first of them found."""
        sizes = self.ends[terms + 1] - self.ends[terms]
        rarest = np.argsort(sizes, kind="stable")
        found = self.postings(terms[rarest[0]]) - rarest[0]
        for offset in rarest[1:]:
            if not len(found):
                break
            there = self.postings(terms[offset])
            wanted = found + offset - slop
            at = np.minimum(np.searchsorted(there, wanted), len(there) - 1)
            found = found[(there[at] >= wanted) & (there[at] <= wanted + 2 * slop)]
        return found

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Document row of each position, whose numbering skips one at each document."""
        return np.searchsorted(self.first[1:] + np.arange(1, len(self.first)), positions, side="right")


class Phrases:
    """Test items cut into phrases: all runs of ``size`` words, or the whole item if it is shorter."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.ids = [i for i, _ in items]
        data, offsets = text_bytes(pa.array([t for _, t in items], pa.string()))
        data = LOWER[data]
        words = scan_words(data, offsets, ALPHANUMERIC)
        lengths = np.diff(words.first)
        per_item = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
        self.words = words.hashes
        self.item = np.repeat(np.arange(len(items)), per_item)
        nth = np.arange(len(self.item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
        self.start = words.first[:-1][self.item] + nth
        self.length = np.minimum(lengths, size)[self.item]


def search(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Occurrences of the phrases per document, for every document of the index.

    Returns ``segment`` and ``row``, the document's place in the index, ``id``, ``n_words``, ``spans`` (the merged word ranges hit, end
    exclusive) and ``items`` (ids of the test items with occurring phrases).
    ``slop`` 0 finds exact phrases; above, each term may stand that many words
    from its place (a proximity match, reported at the phrase's length).
    """
    shared = index.sparkSession.sparkContext.broadcast(phrases)
    return index.mapInArrow(lambda segments: _found(segments, shared.value, slop), FOUND_SCHEMA)


def _found(segments: Iterator[pa.RecordBatch], asked: Phrases, slop: int = 0) -> Iterator[pa.RecordBatch]:
    for batch in segments:
        for row in range(batch.num_rows):
            yield _search_segment(_Segment({c: batch.column(c)[row].as_py() for c in batch.schema.names}), asked, slop)


def _search_segment(segment: _Segment, asked: Phrases, slop: int) -> pa.RecordBatch:
    terms = segment.find_terms(asked.words)
    lacking = np.concatenate([[0], np.cumsum(terms < 0)])
    possible = np.flatnonzero(lacking[asked.start + asked.length] == lacking[asked.start])
    starts, lengths, items = [], [], [set() for _ in segment.ids]
    for p in possible:
        found = segment.phrase(terms[asked.start[p] : asked.start[p] + asked.length[p]], slop)
        if len(found):
            rows = segment.rows_of(found)
            starts.append(found - rows)
            lengths.append(np.full(len(found), asked.length[p]))
            for row in np.unique(rows):
                items[row].add(asked.ids[asked.item[p]])
    spans = [[] for _ in segment.ids]
    if starts:
        hit = covered(int(segment.first[-1]), np.concatenate(starts), np.concatenate(lengths))
        for row in np.flatnonzero(per_row(hit, segment.first)):
            edge = np.diff(hit[segment.first[row] : segment.first[row + 1]].astype(np.int8), prepend=0, append=0)
            spans[row] = [{"start": int(a), "end": int(b)} for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]
    return pa.record_batch(
        {
            "segment": np.full(len(segment.ids), segment.number),
            "row": np.arange(len(segment.ids), dtype=np.int32),
            "id": pa.array(segment.ids, pa.int64()),
            "n_words": np.diff(segment.first),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "items": pa.array([sorted(i) for i in items], pa.list_(pa.string())),
        }
    )


def _search_once(texts: DataFrame, phrases: Phrases) -> DataFrame:
    """Search an index that is not kept: each task builds and searches its segments in one Python worker."""
    shared = texts.sparkSession.sparkContext.broadcast(phrases)
    return texts.mapInArrow(lambda batches: _found(_indexed(batches), shared.value), FOUND_SCHEMA)


def contamination(docs: DataFrame, id_col: str, text_col: str, tests: DataFrame, test_id: str, test_text: str, size: int = PHRASE_WORDS) -> DataFrame:
    """Words of each document that lie in a ``size``-word phrase of a test item.

    Returns ``id_col``, ``n_words``, ``spans``, ``items`` as ``search`` does.
    The test set is sent to the tasks in blocks of about ``BLOCK_CHARS``
    characters; if there are several, the index is written once and searched for
    each.  Test items without words, or with a NULL id, match nothing.  Documents
    that share an id have a row each.
    """
    tests = tests.select(F.col(test_id).cast("string").alias("item"), F.col(test_text).alias("text")).dropna()
    n_chars = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(n_chars // BLOCK_CHARS) + 1
    if blocks > 1:
        index = Staging(docs.sparkSession, "postings").write(build_index(docs, id_col, text_col), "index")
    found = None
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        phrases = Phrases([tuple(r) for r in rows], size)
        part = search(index, phrases) if blocks > 1 else _search_once(_texts(docs, id_col, text_col), phrases)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.groupBy("segment", "row").agg(
            F.max("id").alias("id"),
            F.max("n_words").alias("n_words"),
            _merged(F.array_sort(F.flatten(F.collect_list("spans")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    return found.drop("segment", "row").withColumnRenamed("id", id_col)


def _merged(spans):
    """Sorted spans with overlapping and touching ones joined."""
    return F.aggregate(
        spans,
        F.array().cast("array<struct<start:long,end:long>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )


def with_verdict(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` and ``contaminated`` to the result of ``contamination``."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside benchmark phrases, the items they come from, and the verdict."""
    found = contamination(read_input(spark, data_dir, "documents"), "doc_id", "text", read_input(spark, data_dir, "benchmark"), "item_id", "text")
    return with_verdict(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
