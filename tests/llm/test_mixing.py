"""Copies of a mix against targets worked out step by step, and their evenness."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quipu.llm import mixing

SCHEMA = "doc_id long, source string, text string"


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; cut what exceeds the most, share it among the others, and so on."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_sources, left = {}, set(names), sum(sizes.values())
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * unit > most * sizes[s]}
        for s in full or open_sources:
            target[s] = most * sizes[s] if full else weight[s] * unit
            left -= target[s]
        open_sources -= full or set(open_sources)
    return target


def _documents(seed, sources):
    draw = random.Random(seed)
    rows = []
    for source, count in sources.items():
        rows += [(len(rows) + i, source, " ".join(["w"] * int(draw.paretovariate(1.1) * 20))) for i in range(count)]
    return rows


def _copies(spark, rows, parts=4, **options):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    return mixing.with_copies(docs, F.col("source"), mixing.words_in("text"), **options)


def test_words_taken_come_near_their_targets(spark):
    rows = _documents(1, {"a": 900, "b": 300, "c": 40, "d": 2, "e": 500, None: 200})
    found = _copies(spark, rows).collect()
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    targets, taken, largest = expected_targets(sizes), Counter(), Counter()
    for r in found:
        assert r.size == len(r.doc.text.split()) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        rate = r.target / r.source_size
        assert int(rate) <= r.copies <= min(int(rate) + 1, 3)
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
    assert len(found) == len(rows)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(0.01 * target, largest[source])


def test_same_copies_however_rows_are_spread(spark):
    rows = _documents(2, {"a": 200, "b": 100})
    first, again = (sorted((r.doc.doc_id, r.copies) for r in _copies(spark, rows, parts).collect()) for parts in (2, 7))
    assert first == again
    assert first != sorted((r.doc.doc_id, r.copies) for r in _copies(spark, rows, seed=1).collect())


def test_odd_rows(spark):
    """Texts without words, NULLs in every column, and rows that are the same."""
    rows = [(None, None, None), (1, "a", ""), (2, "a", " \t"), (3, "b", "x y"), (3, "b", "x y"), (4, None, "x\n\ny z")]
    found = sorted((r.source or "", r.size, r.source_size, r.target) for r in _copies(spark, rows).collect())
    sizes = {"a": 0, "b": 4, None: 2}
    want = expected_targets(sizes)
    assert found == [("", 0, 2, want[None]), ("", 2, 2, want[None]), ("a", 0, 0, 0.0), ("a", 0, 0, 0.0), ("b", 2, 4, want["b"]), ("b", 2, 4, want["b"])]
    assert _copies(spark, []).collect() == []


def test_mixture_repeats_rows(spark):
    rows = [(i, "a" if i % 3 else "b", "w " * (i % 9 + 1)) for i in range(90)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("own")).withColumn("copies", F.lit(0))
    mixed = mixing.mixture(docs, "source", "text")
    assert mixed.columns == docs.columns
    copies = {r.doc.doc_id: r.copies for r in mixing.with_copies(docs, F.col("source"), mixing.words_in("text")).collect()}
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({k: n for k, n in copies.items() if n})
