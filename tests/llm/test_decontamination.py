import hashlib
import random
import re

import pytest

from quipu.llm import decontamination as dc
from quipu.session import read_input
from tests.conftest import ODD

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, tests, size):
    phrases = {}
    for item, text in tests:
        words = words_of(text)
        if item is None or not words:
            continue
        for i in range(max(1, len(words) - size + 1)):
            phrases.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    lengths = {len(p) for p in phrases}
    out = []
    for doc_id, text in docs:
        words, hit, items = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if found := phrases.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        out.append((doc_id, len(words), len(hit), sorted(items)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_chars", [1 << 20, 40])
def test_matches_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(dc, "BLOCK_CHARS", block_chars)
    draw = random.Random(5)
    text = lambda n: draw.choice([" ", "-", "\n"]).join(draw.choices(["a", "B", "é", "longerthaneight", "9"], k=n))
    tests = [(i, text(draw.randrange(1, 8))) for i in range(12)] + [(50, None), (51, "!?"), (None, "a a")]
    docs = [(i, text(draw.randrange(0, 60))) for i in range(80)] + [(90, None), (91, ""), (92, "a " * 500)]
    found = dc.contamination(
        spark.createDataFrame(docs, "id long, body string"), "id", "body", spark.createDataFrame(tests, "item int, q string"), "item", "q", size=4
    )
    got = [(r["id"], r["n_words"], r["n_hit"], r["items"]) for r in dc.with_verdict(found).collect()]
    assert sorted(got, key=repr) == brute_force(docs, tests, 4)


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red big fox runs"), (2, "red fox"), (3, "fox red")], "id long, body string")
    index = dc.build_index(docs, "id", "body")
    hits = lambda slop: {r["id"] for r in dc.search(index, dc.Phrases([("q", "red fox")], 2), slop).collect() if r["items"]}
    assert hits(0) == {2}
    assert hits(1) == {1, 2}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, body string")
    some = spark.createDataFrame([(1, "a b")], "id long, body string")
    assert dc.contamination(none, "id", "body", some, "id", "body").count() == 0
    assert dc.contamination(some, "id", "body", none, "id", "body").first()["items"] == []


def test_job_on_odd_rows(spark):
    rows = lambda t, c: [(r[c], r["text"]) for r in read_input(spark, ODD, t).collect()]
    expected = [
        (i, n, h, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), h > 0 and 20 * h >= n)
        for i, n, h, items in brute_force(rows("documents", "doc_id"), rows("benchmark", "item_id"), dc.PHRASE_WORDS)
    ]
    assert sorted(map(tuple, dc.contaminated_documents(spark, ODD).collect()), key=repr) == sorted(expected, key=repr)


def test_blocks_of_the_test_set_change_nothing(spark, monkeypatch):
    """Documents that share an id or have none keep a row each, however the test set is cut."""
    items = [(str(i), " ".join(f"w{i}x{k}" for k in range(15))) for i in range(6)]
    tests = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame([(1, items[0][1] + " so " + items[3][1]), (1, items[1][1]), (1, "clean"), (None, items[2][1]), (None, None), (2, "")], "doc_id long, text string").repartition(3)
    results = []
    for chars in (1 << 20, 100):
        monkeypatch.setattr(dc, "BLOCK_CHARS", chars)
        found = dc.contamination(docs, "doc_id", "text", tests, "item_id", "text")
        results.append(sorted(str(r.asDict(recursive=True)) for r in found.collect()))
    assert results[0] == results[1] and len(results[0]) == 6


def test_one_worker_builds_and_searches(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "id long, body string")
    found = dc.contamination(docs, "id", "body", docs, "id", "body", size=3)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [(r["id"], r["n_words"], r["items"]) for r in found.collect()] == [(1, 4, ["1"])]
