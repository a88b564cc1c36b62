"""The manifest against a tree built with plain lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quipu.llm import manifest as merkle

SCHEMA = "doc_id long, source string, text string"
COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climbed(leaves):
    """Root of the leaves, and for each leaf the siblings to its left and right on every level."""
    proofs, nodes, below = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 3, len(nodes))) for at in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                step = ("".join(nodes[i] for i in run if i < own), "".join(nodes[i] for i in run if i > own))
                for leaf in below[own]:
                    proofs[leaf].append(step)
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def expected(rows):
    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climbed([leaf(r) for r in groups[s]]) for s in sources}
    root, upper = climbed([trees[s][0] for s in sources])
    out = []
    for source, above in zip(sources, upper):
        for row, proof in zip(groups[source], trees[source][1]):
            out.append((row[0], leaf(row), trees[source][0], root, proof + above))
    return sorted(out, key=str)


def listed(spark, rows, **options):
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(4), "doc_id", "source", COLUMNS, **options)
    return sorted([(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found.collect()], key=str)


def test_equals_plain_tree(spark):
    """Sources of one row, of a full block, of several blocks, and one without a name; odd ids and texts."""
    rows = [(i, "large", f"text {i}\nñ") for i in range(1700)] + [(-i, "full", None) for i in range(1, 730)]
    rows += [(5, None, "a"), (6, None, ""), (7, "", "b"), (8, "ñ", "c"), (9, "z", "d"), (9, "z", "d"), (9, "z", "e"), (None, "z", "f")]
    assert listed(spark, rows) == expected(rows)


@pytest.mark.parametrize("count", [1, 2, 3, 4, 10])
def test_small_trees(spark, count):
    rows = [(i, f"s{i % 4}", "x") for i in range(count)]
    assert listed(spark, rows) == expected(rows)


def test_changed_text_breaks_its_own_proof_only(spark):
    """The changed text is made up for the test."""
    docs = spark.createDataFrame([(i, "s", "a\nb") for i in range(20)], SCHEMA)
    text = F.when(F.col("doc_id") == 7, "ab").otherwise(F.col("text"))
    docs = docs.withColumn("now", merkle.leaf_digest(F.col("doc_id"), F.col("source"), text))
    found = merkle.manifest(docs, "doc_id", "source", COLUMNS, carry=["now"])
    wrong = found.where(merkle.folded_root(F.col("now"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [7]


def test_no_rows(spark):
    assert listed(spark, []) == []
