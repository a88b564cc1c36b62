"""Toxicity classifier: character n-grams scaled by naive Bayes log-count ratios.

Training counts in how many toxic and other documents each hashed n-gram
occurs, keeps all that tell the classes apart, scales each by its log-count
ratio and fits a linear model on them with Spark ML.  A text's score depends on
which n-grams it holds, not how often, so one insult in a long text weighs as much
as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.texts import LOWER, in_slices, slice_bounds, text_bytes
from quipu.llm.training import fold, feature_rows, labelled_texts, sigmoid, to_vectors
from quipu.session import read_input

#: Lengths of the n-grams in characters, and the buckets they are hashed into.
GRAMS = (4, 5, 6)
GRAM_BITS = 20
#: Bytes of text whose n-grams are held at once.
PIECE_BYTES = 1 << 20
#: The linear model gets every n-gram that is so many times as frequent in one class as in the other,
#: if chance is no explanation: the chi-squared statistic of its two counts is at least this.
LEAST_RATIO, LEAST_EVIDENCE = 2.0, 6.0
#: Documents scoring at least this are called toxic.
TOXIC = 0.7
#: One document in this many, by its id's checksum, is kept out of training to measure the model.
FOLDS, HELD_OUT = 3, 1

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def grams(codes: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the ``size`` characters that start at every character but the last few."""
    count = max(len(codes) - size + 1, 0)
    out = np.full(count, size, np.uint64)
    for ahead in range(size):
        out += codes[ahead : ahead + count]
        out *= _MULTIPLIER
    return (out >> np.uint64(64 - GRAM_BITS)).astype(np.int32)


def present(texts: pa.Array, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, n-gram) pairs of a text column in order; with ``slots``, only those that have
    one, by its number. N-grams don't cross rows."""
    data, offsets = text_bytes(texts)
    codes = np.frombuffer(LOWER[data].tobytes().decode().encode("utf-32-le"), np.uint32)
    # Row borders in characters: all bytes but those that continue a character begin one.
    offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    found = []
    for size in GRAMS:
        gram = grams(codes, size)
        if slots is None:
            at = np.arange(len(gram))
        else:
            gram = slots[gram]
            at = np.flatnonzero(gram >= 0)
            gram = gram[at]
        row = np.searchsorted(offsets, at, side="right") - 1
        inside = at + size <= offsets[row + 1]
        found.append(row[inside] << GRAM_BITS | gram[inside])
    pairs = np.unique(np.concatenate(found))
    return pairs >> GRAM_BITS, pairs & ((1 << GRAM_BITS) - 1)


@dataclass
class ToxicityModel:
    """Which n-gram buckets have a slot, and the weight of each slot."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity for every text, from 0 to 1."""
        rows, slots = present(texts, self.slots)
        return sigmoid(self.bias + np.bincount(rows, self.weights[slots], minlength=len(texts)))


def fit(texts: DataFrame) -> ToxicityModel:
    """Fit on rows of ``text`` and ``label`` (1 is toxic).

    Without rows of both classes, or n-grams that tell them apart, every text scores the share of toxic rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << GRAM_BITS), np.int32)
        for batch in in_slices(batches, "text", PIECE_BYTES):
            rows, gram = present(batch.column("text"))
            label = batch.column("label").to_numpy()[rows] > 0.5
            for kind in (0, 1):
                seen[kind] += np.bincount(gram[label == kind], minlength=1 << GRAM_BITS).astype(np.int32)
        used = np.flatnonzero(seen.sum(axis=0))
        for a in range(0, len(used), 1 << 16):
            part = used[a : a + (1 << 16)]
            yield pa.record_batch({"gram": part.astype(np.int32), "other": seen[0, part], "toxic": seen[1, part]})

    texts = texts.persist()
    try:
        classes = dict(texts.groupBy(F.col("label") > 0.5).count().collect())
        n_toxic, n_other = classes.get(True, 0), classes.get(False, 0)
        slots = np.full(1 << GRAM_BITS, -1, np.int32)
        share = (n_toxic + 1) / (n_toxic + n_other + 2)
        constant = ToxicityModel(slots, np.zeros(1), float(np.log(share / (1 - share))))
        if not (n_toxic and n_other):
            return constant
        toxic, other = (F.col("toxic") + 1) / (n_toxic + 2), (F.col("other") + 1) / (n_other + 2)
        ratio = F.log(toxic / other)
        # Of the documents that hold the n-gram, how many should be toxic if it told nothing.
        expected = (F.col("toxic") + F.col("other")) * n_toxic / (n_toxic + n_other)
        evidence = (F.col("toxic") - expected) ** 2 / (expected * n_other / (n_toxic + n_other))
        kept = (
            texts.mapInArrow(count, "gram int, other int, toxic int")
            .groupBy("gram")
            .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
            .where((F.abs(ratio) >= float(np.log(LEAST_RATIO))) & (evidence >= LEAST_EVIDENCE))
            .select("gram", ratio.alias("ratio"))
            .orderBy("gram")
            .collect()
        )
        if not kept:
            return constant
        ratios = np.array([r["ratio"] for r in kept])
        slots[[r["gram"] for r in kept]] = np.arange(len(kept))

        def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches, "text", PIECE_BYTES):
                rows, slot = present(batch.column("text"), slots)
                first = np.searchsorted(rows, np.arange(batch.num_rows + 1))
                indices, weights = feature_rows(first, slot, ratios[slot])
                yield pa.record_batch({"label": batch.column("label"), "indices": indices, "weights": weights})

        rows = to_vectors(texts.mapInArrow(extract, "label double, indices array<int>, weights array<double>"), len(kept))
        model = LogisticRegression(maxIter=60, regParam=5e-5, elasticNetParam=0.5, standardization=False).fit(rows)
    finally:
        texts.unpersist()
    return ToxicityModel(slots, model.coefficients.toArray() * ratios, float(model.intercept))


def scorer(spark: SparkSession, model: ToxicityModel):
    """A column function from texts to scores; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(texts.slice(a, b - a)) for a, b in slice_bounds(texts, PIECE_BYTES))]))

    return score


def toxicity_score(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> Column:
    """Fit on the labelled documents outside the held-out fold; the column that scores ``text_col``."""
    known = labels.where(fold(id_col, FOLDS) != HELD_OUT)
    return scorer(docs.sparkSession, fit(labelled_texts(docs, known, id_col, text_col, "toxic")))(text_col)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document and whether it counts as toxic."""
    docs = read_input(spark, data_dir, "documents")
    score = toxicity_score(docs, read_input(spark, data_dir, "labels"), "doc_id", "text")
    return docs.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int")
    )
