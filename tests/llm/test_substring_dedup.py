import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quipu.llm import substring_dedup as sd
from quipu.session import read_input
from tests.conftest import ODD


def brute_force(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out.setdefault(doc_id, []).append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return {k: sorted(v) for k, v in out.items()}


def results(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["id"], []).append((r["n_words"], r["n_removed"], r["body"]))
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("segment_bytes", [1 << 20, 300])
def test_matches_brute_force(spark, monkeypatch, segment_bytes):
    monkeypatch.setattr(sd, "SEGMENT_BYTES", segment_bytes)
    draw = random.Random(3)
    words = ["a", "b", "é", "long-word-of-many-bytes", "ñ.", "x\x01"]
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(0, 40)))) for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(10)]  # copies
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "  a\n b  "), (None, rows[0][1]), (None, None), (5, rows[5][1])]
    rows += [(300, "a " * 3000)]
    df = spark.createDataFrame(rows, "id long, body string")
    assert results(sd.remove_repeats(df, "id", "body", window=4)) == brute_force(rows, 4)


def test_different_passages_with_one_fingerprint(monkeypatch):
    hashed, calls = sd.window_hashes, []

    def first_hash_constant(hashes, size):
        calls.append(size)
        return hashed(hashes, size) if len(calls) % 2 == 0 else np.zeros(len(hashes) - size + 1, np.uint64)

    monkeypatch.setattr(sd, "window_hashes", first_hash_constant)
    part = sd._Suffixes(pa.table({"id": [1, 2, 3], "text": ["a b c", "d e f", "a b c"]}), 3)
    assert not part.sorted.any() and part.opens.sum() == 2
    assert sd._later_occurrences(part.sorted, part.checks, part.ids).tolist() == [False, False, True]


def test_memory_for_a_segment():
    """Many texts take little more than what is kept of each suffix: at most 8 bytes for each byte of text, plus one slice's work."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(30_000)]
    table = pa.table({"id": range(2000), "text": [" ".join(draw.choices(words, k=700)) for _ in range(2000)], "rest": pa.nulls(2000)})
    tracemalloc.start()
    try:
        part = sd._Suffixes(table, sd.WINDOW)
        part.without(np.zeros(np.count_nonzero(part.opens), bool), keep_layout=True)
        assert tracemalloc.get_traced_memory()[1] < 8 * table["text"].nbytes
    finally:
        tracemalloc.stop()


def test_layout_and_extra_columns(spark):
    rows = [(1, "one two three\nfour", "s"), (2, "x\n one  two three\tfour\n y ", None)]
    df = spark.createDataFrame(rows, "id long, body string, segment string")
    got = sd.remove_repeats(df, "id", "body", window=4, keep_layout=True, carry=("segment",)).orderBy("id").collect()
    assert [(r["body"], r["segment"], r["n_removed"]) for r in got] == [("one two three\nfour", "s", 0), ("x\n y ", None, 4)]


def test_empty_table(spark):
    assert sd.remove_repeats(spark.createDataFrame([], "id long, body string"), "id", "body").count() == 0


def test_job_on_odd_rows(spark):
    rows = [(r["doc_id"], r["text"]) for r in read_input(spark, ODD, "documents").collect()]
    expected = brute_force(rows, sd.WINDOW)
    got = {}
    for r in sd.deduplicated_passages(spark, ODD).collect():
        got.setdefault(r["doc_id"], []).append((r["n_words"], r["n_removed"], r["kept_sha256"]))
    assert {k: sorted(v) for k, v in got.items()} == {
        k: sorted((n, g, hashlib.sha256(t.encode()).hexdigest()) for n, g, t in v) for k, v in expected.items()
    }
