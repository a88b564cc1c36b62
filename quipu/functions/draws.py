"""Repeatable pseudo-random draws keyed on a row's id.

``draw(seed, key)`` is the first eight hex digits of the MD5 digest of the
UTF-8 text ``"<seed>:<key>"``, read as an unsigned integer and divided by 2^32,
so it lies in [0, 1).  The value depends only on the seed and the key, never
on partitioning, ordering or task retries, and is computed by built-in
functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0

# The four US state codes the stand-in loans are spread over, in draw order.
LOAN_STATES = ["CA", "TX", "NY", "WA"]


def draw(seed: int, key: str | Column) -> Column:
    """Uniform value in [0, 1) for ``key`` under ``seed``."""
    k = (F.col(key) if isinstance(key, str) else key).cast("string")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def uniform_value(key: str | Column, low: float = 0.0, high: float = 1.0, seed: int = 0) -> Column:
    return draw(seed, key) * F.lit(float(high - low)) + F.lit(float(low))


def uniform_column(
    df: DataFrame, key: str, out: str, low: float = 0.0, high: float = 1.0, seed: int = 0
) -> DataFrame:
    """Append ``out``, a repeatable uniform draw in ``[low, high)`` keyed on ``key``."""
    return df.withColumn(out, uniform_value(key, low, high, seed))


def category_value(key: str | Column, choices: list[str], seed: int = 0) -> Column:
    labels = F.array(*[F.lit(c) for c in choices])
    index = F.floor(draw(seed, key) * F.lit(len(choices))).cast("int") + F.lit(1)
    return F.element_at(labels, index)


def assign_category(
    df: DataFrame, key: str, out: str, choices: list[str] = LOAN_STATES, seed: int = 0
) -> DataFrame:
    """Append ``out``, one of ``choices`` picked evenly and repeatably from ``key``."""
    return df.withColumn(out, category_value(key, choices, seed))
