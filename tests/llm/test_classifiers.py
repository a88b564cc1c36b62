"""Held-out quality of the text classifiers, and their behaviour on odd input."""

import os
import random
import zlib

import pytest

from quipu.llm import quality, toxicity
from quipu.llm.training import fold
from quipu.session import read_input

LARGE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("job,label,least", [(quality.scored_documents, "quality", 0.97), (toxicity.scored_documents, "toxic", 0.94)])
def test_held_out_accuracy(spark, job, label, least):
    scores = job(spark, LARGE)
    assert scores.count() == read_input(spark, LARGE, "documents").count()
    rows = scores.where("held_out").join(read_input(spark, LARGE, "labels"), "doc_id").collect()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    assert sum(r["predicted"] == r[label] for r in rows) / len(rows) >= least


@pytest.mark.parametrize("score,folds,held_out,label", [(quality.quality_score, 4, 2, "quality"), (toxicity.toxicity_score, 3, 1, "toxic")])
def test_odd_texts_and_unused_labels(spark, score, folds, held_out, label):
    texts = [None, "", " \n", "!!!", "word", "é" * 3, "a " * 20000] + [f"some plain text {i}" for i in range(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    labels = [(i, i % 2) for i in range(len(texts))]
    scored = lambda rows: [r[0] for r in docs.select(score(docs, spark.createDataFrame(rows, f"doc_id long, {label} int"), "doc_id", "text")).collect()]
    before = scored(labels)
    assert all(0 <= s <= 1 for s in before)
    # Labels of the held-out fold change nothing.
    flipped = [(i, 1 - y if zlib.crc32(str(i).encode()) % folds == held_out else y) for i, y in labels]
    assert scored(flipped) == pytest.approx(before)
    assert all(0 <= s <= 1 for s in scored([(1, None), (None, 1)]))


def test_rare_insults_are_caught(spark):
    """300 insults, all words made up for the test, each in about ten of the documents that the model is fitted on."""
    draw = random.Random(1)
    words, insults = (["".join(draw.choices("abcdefghijklmnoprstuvzñ", k=draw.randrange(*sizes))) for _ in range(count)] for sizes, count in (((3, 9), 3000), ((6, 10), 300)))
    rows = []
    for i in range(18000):
        text, toxic = draw.choices(words, k=draw.randrange(10, 40)), int(i % 4 == 0)
        if toxic:
            text[draw.randrange(len(text))] = draw.choice(insults)
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.toxicity_score(docs, docs.select("doc_id", "toxic"), "doc_id", "text")
    held_out = docs.where(fold("doc_id", toxicity.FOLDS) == toxicity.HELD_OUT).select("toxic", (score >= toxicity.TOXIC).alias("found")).collect()
    caught, wronged = ([r.found for r in held_out if r.toxic == toxic] for toxic in (1, 0))
    assert sum(caught) >= 0.95 * len(caught)
    assert sum(wronged) <= 0.02 * len(wronged)
