import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quipu.llm import near_dedup as nd
from quipu.llm.staging import Staging

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    label = {i: i for i in sets}
    while True:
        before = dict(label)
        for a in sets:
            for b in sets:
                if a < b and similarity(sets[a], sets[b]) >= 0.8:
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return sorted((i, label.get(i)) for i, _ in rows if i is not None)


def sample_rows():
    draw = random.Random(7)
    text = lambda n: [draw.choice(["Tar", "mel", "é1", "ox", "pia", "lum"]) + str(draw.randrange(30)) for _ in range(n)]
    rows = []
    for _ in range(12):
        base = text(draw.randrange(30, 200))
        for _ in range(draw.randrange(1, 8)):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 50)):
                copy[draw.randrange(len(copy))] = "changed"
            rows.append((len(rows), draw.choice([" ", "  ", ", "]).join(copy)))
    rows += [(500, None), (501, ""), (502, "!!"), (503, "one"), (504, "ONE!"), (505, "one two"), (506, "x " * 400), (507, "x " * 390)]
    return rows


def test_matches_brute_force(spark):
    rows = sample_rows()
    df = spark.createDataFrame(rows + [(None, rows[0][1])], "id long, body string")
    got = [(r["id"], r["class_id"]) for r in nd.near_duplicate_classes(df, "id", "body").collect()]
    assert (None, None) in got and len(got) == len(rows) + 1
    assert sorted(g for g in got if g[0] is not None) == brute_force(rows)


def test_large_family_is_one_class(spark):
    """Made-up family: each member changes one word of its own, so members differ from each other twice."""
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(base[: i % 100] + [f"own{i}"] + base[i % 100 + 1 :])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, body string")
    assert {r["class_id"] for r in nd.near_duplicate_classes(df, "id", "body").collect()} == {0}


@pytest.mark.parametrize("tile", [512, 8])
def test_family_of_members_too_different_to_be_linked(spark, monkeypatch, tile):
    """Made-up family: members change two words each, so most share buckets without being similar. They are compared at once, not in rounds."""
    monkeypatch.setattr(nd, "TILE_MEMBERS", tile, raising=False)
    draw, rows = random.Random(3), []
    for i in range(100):
        words = [f"w{k}" for k in range(100)]
        for at in draw.sample(range(100), 2) if i % 4 else [i]:
            words[at] = f"own{i}x{at}"
        rows.append((i, " ".join(words)))
    spark.sparkContext.setJobGroup(f"family-{tile}", "family")
    got = nd.near_duplicate_classes(spark.createDataFrame(rows, "id long, body string"), "id", "body").collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"family-{tile}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted((r["id"], r["class_id"]) for r in got) == brute_force(rows)
    assert jobs < 100, jobs


def test_members_of_large_buckets_with_repeated_ids(spark):
    """Made-up chains: neighbours differ in one word, ends are no longer similar. Every id also has a text of its own."""
    rows = []
    for chain in range(3):
        words = [f"c{chain}w{i}" for i in range(100)]
        for i in range(25):
            words[i * 4] = f"c{chain}new{i}"
            rows.append((chain * 100 + i, " ".join(words)))
    extra = [(i, " ".join(f"own{i}x{k}" for k in range(100))) for i, _ in rows]
    got = nd.near_duplicate_classes(spark.createDataFrame(rows + extra + rows[:5], "id long, body string"), "id", "body").distinct().collect()
    assert sorted((r["id"], r["class_id"]) for r in got) == [(i, i // 100 * 100) for i, _ in rows]


def test_signatures_estimate_weighted_similarity():
    a, b = "a b c d e f g h " * 30 + "q r s t u v w x y z " * 9, "a b c d e f g h " * 20 + "q r s t u v w x y z " * 12
    rows, units = nd.shingle_units(pa.array([a, b]))
    drawn = nd.signatures(np.searchsorted(rows, [0, 1, 2]), units, 2048)
    assert abs((drawn[0] == drawn[1]).mean() - similarity(shingles(a), shingles(b))) < 0.04


def test_chain_and_empty_table(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {(r["node"], r["label"]) for r in nd.connected_groups(links, Staging(spark, "test")).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
    assert nd.near_duplicate_classes(spark.createDataFrame([], "id long, body string"), "id", "body").count() == 0
