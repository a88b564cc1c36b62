"""Applying a user's Python function to every value of a column."""

from __future__ import annotations

import sys

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# Functions of this module run in Python workers; ship them by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_rows(
    df: DataFrame,
    fn: Callable,
    cols: list[str],
    out: str,
    dtype: DataType = StringType(),
) -> DataFrame:
    """Append ``out`` = ``fn(*values)`` for every row.

    The function runs in Python workers with Arrow batches.  A row where any
    input is NULL gets NULL and the function is not called for it.
    """

    def guarded(*values):
        if any(v is None for v in values):
            return None
        return fn(*values)

    applied = F.udf(guarded, dtype, useArrow=True)
    return df.withColumn(out, applied(*[F.col(c) for c in cols]))


def unicode_upper(text: str) -> str:
    """Full Unicode upper-casing ('café' becomes 'CAFÉ', 'ß' becomes 'SS')."""
    return text.upper()
