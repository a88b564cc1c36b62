"""Labelled training rows and sparse features shared by the text classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on at most; their ids and labels are broadcast.
TRAINING_ROWS = 20_000

FEATURES = "row long, label double, indices array<int>, weights array<double>"


def fold(id_col: str | Column, folds: int) -> Column:
    """The fold that an id falls into, by the CRC-32 of its decimal text."""
    return F.crc32((F.col(id_col) if isinstance(id_col, str) else id_col).cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` labelled documents, chosen by a hash of the id.

    Rows of ``labels`` with a NULL id or label are left out.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .dropna()
        .dropDuplicates(["id"])
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows)
    )
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text", "label")


def feature_rows(first: np.ndarray, indices: np.ndarray, values: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Arrow lists of feature indices and values, given where each row's features begin."""
    ends = pa.array(first, pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(indices, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(values, pa.float64()))


def to_vectors(rows: DataFrame, size: int) -> DataFrame:
    """Turn ``indices`` (ascending) and ``weights`` into the ``features`` vector that Spark ML fits on."""
    vector = F.udf(lambda i, v: Vectors.sparse(size, i, v), VectorUDT())
    return rows.select("label", vector("indices", "weights").alias("features"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
