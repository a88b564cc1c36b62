"""Quality classifier: a factorisation machine over hashed words and text structure.

The machine is fitted on a bounded sample of labelled documents.  Scoring
sums each feature's low-rank vector once and takes all pairwise interactions
from the square of the sum less the sum of squares, so it is linear in the
length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.texts import ALPHANUMERIC, LOWER, in_slices, per_row, scan_words, slice_bounds, text_bytes
from quipu.llm.training import fold, feature_rows, labelled_texts, sigmoid
from quipu.session import read_input

#: Buckets that words are hashed into.
WORD_BUCKETS = 1 << 12
#: Length of each feature's interaction vector.
RANK = 4
#: Labelled documents that the machine is fitted on at most; their features go to the driver.
TRAINING_ROWS = 10_000
#: Passes over them, size of a step, and pull of the weights towards zero.
EPOCHS, STEP, DECAY = 15, 0.01, 1e-5
#: Documents scoring less are rejected.
ACCEPTED = 0.7
#: One document in this many, by its id's checksum, is kept out of training to measure the model.
FOLDS, HELD_OUT = 4, 2

_UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_DIGIT = np.isin(np.arange(256), np.arange(0x30, 0x3A))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".,;:'\"-()"])
_SYMBOL = ~(ALPHANUMERIC | _UPPER | _SPACE | _SENTENCE)


def _share(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return per_row(flags, offsets) / np.maximum(np.diff(offsets), 1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of a text column: row starts, indices, values.

    Structure statistics come first and are always there, so no row is empty:
    a constant, shares of capitals, digits, symbols and sentence marks, length,
    word length, share of distinct words, share of words equal to the one before.
    Word buckets follow, each with the square root of its share of the text.
    """
    raw, offsets = text_bytes(texts)
    words = scan_words(LOWER[raw], offsets, ALPHANUMERIC)
    counts = np.diff(words.first)
    some = np.maximum(counts, 1)
    rows = words.rows
    key, times = np.unique(rows * WORD_BUCKETS + (words.hashes >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS, return_counts=True)
    key_row = key // WORD_BUCKETS
    echo = np.zeros(len(rows), bool)
    echo[1:] = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    stats = np.stack(
        [
            np.ones(len(counts)),
            _share(_UPPER[raw], offsets),
            _share(_DIGIT[raw], offsets),
            _share(_SYMBOL[raw], offsets) * 4,
            _share(_SENTENCE[raw], offsets) * 4,
            np.log1p(np.diff(offsets)) / 10,
            np.minimum(np.diff(offsets) / some / 10, 3),
            np.bincount(key_row, minlength=len(counts)) / some,
            per_row(echo, words.first) / some,
        ],
        axis=1,
    )
    width = stats.shape[1]
    indices = np.concatenate([np.tile(np.arange(width), len(counts)), key % WORD_BUCKETS + width])
    values = np.concatenate([stats.ravel(), np.sqrt(times / some[key_row])])
    order = np.argsort(np.concatenate([np.repeat(np.arange(len(counts)), width), key_row]), kind="stable")
    first = np.concatenate([[0], np.cumsum(width + np.bincount(key_row, minlength=len(counts)))])
    return first, indices[order], values[order]


N_FEATURES = 9 + WORD_BUCKETS


@dataclass
class QualityModel:
    """A fitted factorisation machine."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for every text, from 0 to 1."""
        first, indices, values = features(texts)
        at = first[:-1]
        pulls = self.factors[indices] * values[:, None].astype(np.float32)
        pairs = np.add.reduceat(pulls, at) ** 2 - np.add.reduceat(pulls**2, at)
        return sigmoid(self.bias + np.add.reduceat(self.linear[indices] * values, at) + pairs.sum(axis=1) / 2)


def fit(texts: DataFrame) -> QualityModel:
    """Fit on rows of ``text`` and ``label`` (1 is good), few enough to fit the driver. Without
    any rows, every text scores one half.

    Spark extracts the features; the few thousand rows left are then descended
    in small batches, each step's size adapted to the feature (Adam).
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            indices, weights = feature_rows(*features(batch.column("text")))
            yield pa.record_batch({"label": batch.column("label"), "indices": indices, "weights": weights})

    rows = texts.mapInArrow(extract, "label double, indices array<int>, weights array<double>").toArrow().combine_chunks()
    model = QualityModel(0.0, np.zeros(N_FEATURES), np.zeros((N_FEATURES, RANK), np.float32))
    if not len(rows):
        return model
    labels, column = rows.column("label").to_numpy(), rows.column("indices").combine_chunks()
    first, indices = column.offsets.to_numpy(), column.flatten().to_numpy()
    values = rows.column("weights").combine_chunks().flatten().to_numpy()
    draw = np.random.default_rng(1)
    # Column 0 holds the linear weights, the others the factors.
    weights = np.concatenate([np.zeros((N_FEATURES, 1)), draw.normal(0, 0.05, (N_FEATURES, RANK))], axis=1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    step = 0
    for _ in range(EPOCHS):
        for docs in np.array_split(draw.permutation(len(labels)), len(labels) // 256 + 1):
            sizes = first[docs + 1] - first[docs]
            at = np.cumsum(sizes) - sizes
            entries = np.repeat(first[docs] - at, sizes) + np.arange(sizes.sum())
            i, x = indices[entries], values[entries, None]
            pulls = weights[i] * x
            total = np.add.reduceat(pulls, at)
            pairs = (total[:, 1:] ** 2 - np.add.reduceat(pulls[:, 1:] ** 2, at)).sum(axis=1) / 2
            error = np.repeat((sigmoid(total[:, 0] + pairs) - labels[docs]) / len(docs), sizes)[:, None]
            slope = np.repeat(total, sizes, axis=0) - pulls
            slope[:, 0] = 1
            slope *= error * x
            gradient = np.stack([np.bincount(i, c, minlength=N_FEATURES) for c in slope.T], axis=1) + DECAY * weights
            step += 1
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            weights -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(0.0, weights[:, 0], weights[:, 1:].astype(np.float32))


def scorer(spark: SparkSession, model: QualityModel):
    """A column function from texts to scores; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(texts.slice(a, b - a)) for a, b in slice_bounds(texts))]))

    return score


def quality_score(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> Column:
    """Fit on the labelled documents outside the held-out fold; the column that scores ``text_col``."""
    known = labels.where(fold(id_col, FOLDS) != HELD_OUT)
    return scorer(docs.sparkSession, fit(labelled_texts(docs, known, id_col, text_col, "quality", TRAINING_ROWS)))(text_col)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    docs = read_input(spark, data_dir, "documents")
    score = quality_score(docs, read_input(spark, data_dir, "labels"), "doc_id", "text")
    return docs.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int")
    )
